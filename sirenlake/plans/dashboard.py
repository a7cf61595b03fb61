"""Dashboard queries. Panels use the default slice: incidents with a known severity."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sirenlake.jobs import exports
from sirenlake.operators import dashboard
from sirenlake.operators.dashboard import Slice
from sirenlake.plans.inputs import load_fact
from sirenlake.session import run_concurrently
from sirenlake.sources.recorded import load
from sirenlake.sources.storage import create_work_dir

SAVED_SLICES = {
    "wet_trauma": Slice(
        ("critical", "serious"), ("road_accident", "violence", "fall"), "rain"
    ),
    "dry_medical": Slice(("moderate", "minor"), ("cardiac", "respiratory"), "dry"),
    "critical_births": Slice(("critical",), ("maternity",)),
    "nothing": Slice((), ("cardiac",)),
}


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's JSON extract and read it back."""
    path = f"{create_work_dir(spark, 'dashboard')}/extract"
    exports.write_dashboard_extract(load_fact(spark, data_dir), path)
    return exports.read_dashboard_extract(spark, path)


def slice_incidents(
    spark: SparkSession, data_dir: str, slices: Mapping[str, Slice] = SAVED_SLICES
) -> DataFrame:
    """Return the incidents matching each saved slice's filters."""
    return dashboard.slice_incidents(load_fact(spark, data_dir), slices).select(
        "slice_name",
        "incident_id",
        "town",
        "incident_type",
        "severity",
        "minutes_to_scene",
    )


def dashboard_panels(
    spark: SparkSession, data_dir: str, slices: Mapping[str, Slice] = SAVED_SLICES
) -> DataFrame:
    """Write all six panels for each saved slice and read them back."""
    output_dir = create_work_dir(spark, "dashboard")
    fact = load_fact(spark, data_dir)

    def publish_slice(name: str) -> DataFrame:
        exports.write_dashboard_panels(fact, f"{output_dir}/{name}", slices[name])
        panels = exports.read_dashboard_panels(spark, f"{output_dir}/{name}")
        return panels.select(lit(name).alias("slice_name"), "*")

    slice_panels = run_concurrently(
        spark, *[partial(publish_slice, name) for name in slices]
    )
    return reduce(DataFrame.unionByName, slice_panels)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    return dashboard.kpi_summary(load_fact(spark, data_dir))


def kpi_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each of the 405 filter combinations."""
    return dashboard.kpi_filter_cube(load_fact(spark, data_dir))


def town_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's response time percentiles and status band."""
    return dashboard.town_profile(load_fact(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and mean response time for each hour of the day."""
    return dashboard.hourly_profile(load_fact(spark, data_dir))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and median response time for each type filter option."""
    return dashboard.type_counts(load_fact(spark, data_dir))


def severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incident count and share for each severity."""
    return dashboard.severity_mix(load_fact(spark, data_dir))


def station_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident counts per station, pivoted by hour of the day."""
    return dashboard.station_heatmap(load_fact(spark, data_dir))


def town_response_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reference town with its coordinates, median response time and colour band."""
    return dashboard.town_response_map(
        load_fact(spark, data_dir), load(spark, data_dir, "towns")
    )
