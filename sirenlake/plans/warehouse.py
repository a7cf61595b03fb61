"""Queries for the fact table, marts, data quality checks and alerts."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from sirenlake.functions.rounding import hundredths
from sirenlake.jobs import notices, restatement, warehouse
from sirenlake.operators import alerts, marts
from sirenlake.plans.inputs import (
    incident_table_as_of,
    load_events,
    load_fact,
    load_incidents,
    merge_arrivals_since,
)
from sirenlake.sources import lake
from sirenlake.sources.storage import create_work_dir

# The column summed as each model's control total, used to reconcile two builds.
CONTROL_COLUMNS = {
    warehouse.STAGING: "minutes_to_scene",
    warehouse.FACT: "total_minutes",
    "response_by_town": "median_response_min",
    "golden_hour": "golden_hour_pct",
    "station_hourly": "avg_response_min",
    "coverage_gaps": "worst_rank",
}


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incidents into a lake, build all six models, and return their control totals."""
    work_dir = create_work_dir(spark, "warehouse")
    incidents = lake.rebalance_by_date(load_incidents(spark, data_dir))
    lake.get_incident_table(spark, f"{work_dir}/lake").overwrite(incidents)
    models = warehouse.build_warehouse(
        spark, f"{work_dir}/lake", f"{work_dir}/models"
    ).models
    control_totals = [
        models[name].agg(
            lit(name).alias("model"),
            count("*").alias("row_count"),
            lit(len(models[name].columns)).cast("long").alias("column_count"),
            (zeroifnull(F.sum(hundredths(column))) / 100).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, control_totals)


def restate_marts(
    spark: SparkSession, data_dir: str, as_of_date: dt.date = dt.date(2025, 6, 1)
) -> DataFrame:
    """Build the warehouse as of ``as_of_date``, merge later data, and report restated metrics."""
    table = incident_table_as_of(spark, data_dir, as_of_date, for_merges=True)
    work_dir = create_work_dir(spark, "warehouse")
    initial = restatement.restate(spark, table.path, work_dir)
    merge_arrivals_since(data_dir, as_of_date, table)
    restated = restatement.restate(spark, table.path, work_dir)
    return restated.report or marts.restatements(initial.report, initial.report)


def fact_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per incident with its calendar fields and five stage durations."""
    return load_fact(spark, data_dir)


def response_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 90th-percentile and mean response time per town and month."""
    return marts.response_by_town(load_fact(spark, data_dir))


def golden_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly share of critical patients in hospital within an hour of the call."""
    return marts.golden_hour(load_fact(spark, data_dir))


def station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dispatch counts and mean durations per station and hour of day."""
    return marts.station_hourly(load_fact(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank towns by ambulance response time."""
    return marts.coverage_gaps(load_fact(spark, data_dir))


def slowest_town_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the town with the highest median response time in each month."""
    return marts.slowest_town_by_month(load_fact(spark, data_dir))


def stage_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration statistics for each stage from call to hospital, per severity."""
    return marts.stage_breakdown(load_fact(spark, data_dir))


def response_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the towns whose all-time response metrics breach the alert thresholds."""
    return alerts.response_alerts(marts.town_coverage(load_fact(spark, data_dir)))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one message listing all breaching towns to an alerts table, and return it."""
    path = f"{create_work_dir(spark, 'digest')}/alerts"
    notices.raise_response_alert(marts.town_coverage(load_fact(spark, data_dir)), path)
    return notices.read_alerts(spark, path).select("towns", "message")


def baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days a town was over 40 percent slower than its prior 30-day baseline."""
    return alerts.baseline_alerts(load_fact(spark, data_dir))


def quality_report(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Return the failure count for each of the warehouse's data quality checks."""
    return warehouse.quality_report(load_incidents(spark, data_dir), enforce)


def check_positive_response(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Check that response times are positive in the fact table and upstream of the quality gate."""
    fact = load_fact(spark, data_dir)
    events = load_events(spark, data_dir)
    return warehouse.check_positive_response(fact, events, enforce)
