"""Approximate queries backed by compact, pre-aggregated sketches."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators import sketches
from sirenlake.plans.inputs import load_events, load_fact
from sirenlake.sources import lake
from sirenlake.sources.recorded import load
from sirenlake.sources.storage import create_work_dir


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist response-time sketches per town and month; return percentiles per grouping level."""
    path = f"{create_work_dir(spark, 'summaries')}/response"
    sketch_df = lake.save(sketches.response_summaries(load_fact(spark, data_dir)), path)
    return sketches.response_quantiles(sketch_df)


def approx_active_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist ID sketches per station and day; return trailing 30-day distinct counts."""
    path = f"{create_work_dir(spark, 'summaries')}/activity"
    sketch_df = lake.save(
        sketches.activity_summaries(load_events(spark, data_dir)), path
    )
    return sketches.trailing_activity(sketch_df)


def approx_call_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-metre grid cells that account for at least 0.2 percent of all calls."""
    return sketches.call_hotspots(load(spark, data_dir, "incident_records"))
