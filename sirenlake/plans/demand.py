"""Queries that measure weather and calendar effects on demand."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators import demand
from sirenlake.plans.inputs import load_incidents
from sirenlake.sources.recorded import load


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incidents to daily weather, returning both the incident and daily rain flags."""
    incidents = load(spark, data_dir, "incident_records")
    return demand.attach_weather(incidents, load(spark, data_dir, "daily_weather"))


def calendar_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incident type distributions for the heat season, its peak and weekend nights."""
    return demand.type_mix_by_regime(load(spark, data_dir, "incident_records"))


def demand_vs_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly call counts with the demand expected from time of day and rain."""
    incidents = load(spark, data_dir, "incident_records")
    return demand.demand_vs_expected(incidents, load(spark, data_dir, "daily_weather"))


def rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each town's daily demand and median response time in rainy and dry weather."""
    weather = load(spark, data_dir, "daily_weather")
    return demand.rain_impact(load_incidents(spark, data_dir), weather)
