"""Shared input loaders and derived tables for the queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sirenlake.functions.clock import midnight
from sirenlake.jobs import incident_table
from sirenlake.operators.incidents import with_durations
from sirenlake.operators.marts import fact_incidents
from sirenlake.sources import lake
from sirenlake.sources.recorded import load, table_path
from sirenlake.sources.storage import create_work_dir


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "dispatch_events")


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load closed incidents and add duration columns to match the incident table schema."""
    return with_durations(load(spark, data_dir, "incident_records"))


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_incidents(load_incidents(spark, data_dir))


def incident_table_as_of(
    spark: SparkSession, data_dir: str, as_of_date: dt.date, for_merges: bool = False
) -> lake.DatedTable:
    """Build a new incident table from events received before ``as_of_date``."""
    path = f"{create_work_dir(spark, 'as-of')}/incidents"
    events = load_events(spark, data_dir).filter(col("kafka_ts") < midnight(as_of_date))
    incident_table.rebuild_from(events, path, for_merges)
    return lake.get_incident_table(spark, path)


def merge_arrivals_since(data_dir: str, day: dt.date, table: lake.DatedTable) -> None:
    """Merge events received on or after ``day`` into an incident table as a single batch."""
    batch = load_events(table.spark, data_dir).filter(col("kafka_ts") >= midnight(day))
    incident_table.merge(batch, table_path(data_dir, "dispatch_events"), table.path)
