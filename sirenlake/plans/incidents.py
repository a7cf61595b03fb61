"""Queries that build the incident table from the raw event log and keep it up to date."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sirenlake.functions.rounding import hundredths
from sirenlake.jobs import incident_table, refresh
from sirenlake.operators import emergencies, incidents
from sirenlake.operators.alerts import THRESHOLDS
from sirenlake.plans.inputs import (
    incident_table_as_of,
    load_events,
    merge_arrivals_since,
)
from sirenlake.schemas import MESSAGE
from sirenlake.sources import lake
from sirenlake.sources.recorded import load, table_path
from sirenlake.sources.storage import stored, create_work_dir
from sirenlake.streaming.replay import replay


def stitch_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the event log into one row per incident, before data quality checks."""
    return incidents.stitch(load_events(spark, data_dir))


def build_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incident table from the full event log and return it."""
    path = f"{create_work_dir(spark, 'rebuild')}/incidents"
    incident_table.rebuild(spark, table_path(data_dir, "dispatch_events"), path)
    return lake.get_incident_table(spark, path).read()


def messages_to_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the coverage pipeline on recorded messages and flag towns that breach thresholds."""
    stream = replay(spark, table_path(data_dir, "dispatch_messages"), MESSAGE)
    coverage = refresh.run_coverage_pipeline(stream, create_work_dir(spark, "platform"))
    return coverage.withColumn("alert", THRESHOLDS.breached())


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row reconciling event counts with valid and rejected incident counts."""
    return incidents.reconcile_counts(load_events(spark, data_dir))


def rejected_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incidents that fail data quality checks and return them with rejection reasons."""
    path = f"{create_work_dir(spark, 'quarantine')}/rejected"
    return incident_table.quarantine(
        spark, table_path(data_dir, "dispatch_events"), path
    )


def upsert_incident_table(
    spark: SparkSession, data_dir: str, as_of_date: dt.date = dt.date(2025, 4, 1)
) -> DataFrame:
    """Merge new events into the ``as_of_date`` snapshot and return each incident's change type."""
    table = incident_table_as_of(spark, data_dir, as_of_date, for_merges=True)
    before_merge = stored(table.read())
    merge_arrivals_since(data_dir, as_of_date, table)
    cols = [
        "severity",
        "hospital",
        "ts_call",
        "minutes_to_scene",
        "total_minutes",
        "event_date",
    ]
    changes = incidents.incident_changes(before_merge, table.read())
    return changes.select("incident_id", "change", *[f"new.{name}" for name in cols])


def backfill_incident_dates(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = dt.date(2025, 3, 18),
    last: dt.date = dt.date(2025, 3, 31),
    as_of_date: dt.date = dt.date(2025, 4, 1),
) -> DataFrame:
    """Backfill a date range in the ``as_of_date`` snapshot and return totals per date."""
    table = incident_table_as_of(spark, data_dir, as_of_date)
    incident_table.backfill(
        spark, table_path(data_dir, "dispatch_events"), table.path, first, last
    )
    by_date = table.read().groupBy("event_date")
    return by_date.agg(
        col("event_date").between(first, last).alias("rebuilt"),
        count("*").alias("incidents"),
        (F.sum(hundredths("minutes_to_scene")) / 100).alias("response_minutes"),
        (F.sum(hundredths("total_minutes")) / 100).alias("total_minutes"),
    )


def daily_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential incident IDs to waiting calls, ordered by call time within each day."""
    return incidents.assign_incident_ids(load(spark, data_dir, "waiting_calls"))


def mass_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents into emergencies, transitively linking calls within 200 m and 10 min."""
    return emergencies.group_calls(load(spark, data_dir, "incident_records"))
