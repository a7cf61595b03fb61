"""Data quality checks on data from upstream producers."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators import audits, spellings
from sirenlake.plans.inputs import load_events
from sirenlake.schemas import EVENT
from sirenlake.sources.recorded import load
from sirenlake.vocabulary import ACCEPTED_VALUES


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident IDs with more than one ``call_received`` event."""
    return audits.reopened_incidents(load_events(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each event field, by event type."""
    fields = [name for name in EVENT.names if name != "event_type"]
    return audits.null_counts(load_events(spark, data_dir), "event_type", fields)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event types, incident types and severities that are not accepted values."""
    return audits.unaccepted_values(load_events(spark, data_dir), ACCEPTED_VALUES)


def call_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with an invalid label, missing text or town, or an out-of-area position."""
    return audits.invalid_calls(load_events(spark, data_dir))


def lifecycle_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents whose events are not the five lifecycle stages, once each and in order."""
    return audits.lifecycle_violations(load_events(spark, data_dir))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributes with conflicting values across an incident's events."""
    return audits.attribute_conflicts(load_events(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ingestion lag and the number of earlier dates that received late events."""
    return audits.arrival_lag(load_events(spark, data_dir))


def town_spelling_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unrecognised town names on closed incidents."""
    incidents = load(spark, data_dir, "incident_records")
    repairs = spellings.spelling_repairs(
        incidents, load(spark, data_dir, "towns"), "town"
    )
    return repairs.withColumnRenamed("rows", "incidents")
