"""Queries for station location planning."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators import siting
from sirenlake.plans.inputs import load_incidents
from sirenlake.sources.recorded import load


def out_of_area_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents in each station's area served by other stations; compare response times."""
    stations = load(spark, data_dir, "stations")
    return siting.out_of_area_dispatches(load_incidents(spark, data_dir), stations)


def station_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate sites for one additional station by driving minutes saved."""
    return siting.rank_sites(*_load_siting_inputs(spark, data_dir))


def station_expansion_plan(
    spark: SparkSession, data_dir: str, num_stations: int = 5
) -> DataFrame:
    """Greedily select new station sites, accounting for earlier selections in each round."""
    return siting.plan_expansion(*_load_siting_inputs(spark, data_dir), num_stations)


def station_relocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a new location for each existing station at its demand centroid."""
    incidents = load(spark, data_dir, "incident_records")
    return siting.relocate_stations(incidents, load(spark, data_dir, "stations"))


def dead_zone_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions where most calls miss the response time target."""
    return siting.dead_zones(load_incidents(spark, data_dir))


def _load_siting_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("incident_records", "stations", "candidate_sites")
    return [load(spark, data_dir, name) for name in table_names]
