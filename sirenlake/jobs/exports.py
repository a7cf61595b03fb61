"""Exports to downstream systems: a message topic, a replayable log and the dashboard extract."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
)

from sirenlake.functions.json_text import to_json_line
from sirenlake.operators import dashboard
from sirenlake.operators.messages import (
    encode_events,
    is_publishable,
    with_event_fields,
)
from sirenlake.operators.ordering import number_rows_without_shuffle
from sirenlake.schemas import BOOLEAN, DOUBLE, EVENT, LONG, STRING, schema
from sirenlake.session import run_concurrently
from sirenlake.sources import files, storage
from sirenlake.sources.topics import Topic
from sirenlake.vocabulary import CALL

log = logging.getLogger(__name__)

EXTRACT_SCHEMA = schema(
    town=STRING,
    type=STRING,
    sev=STRING,
    hour=LONG,
    resp=DOUBLE,
    total=DOUBLE,
    station=STRING,
    rain=BOOLEAN,
)

# Caps log files at roughly 128 MB. Files may be smaller if that improves parallelism.
LINES_PER_LOG_FILE = 400_000
# Spark pads part-file numbers to five digits, so more tasks would break filename ordering. Beyond
# this limit, each task writes multiple files, which still sort correctly.
MAX_LOG_TASKS = 100_000


@dataclass(frozen=True)
class PublishCounts:
    published: int
    invalid: int


@dataclass(frozen=True)
class ExportCounts:
    events: int
    calls: int


@dataclass(frozen=True)
class SliceCounts:
    matched: int
    incidents: int


def publish_events(
    events_df: DataFrame, topic: Topic, invalid_path: str
) -> PublishCounts:
    """Publish valid events and append invalid ones to a dead-letter table for repair."""
    published_metrics = Observation()
    invalid_metrics = Observation()
    row_count = count("*").alias("rows")
    messages_df = encode_events(events_df.filter(is_publishable())).observe(
        published_metrics, row_count
    )
    invalid_df = events_df.filter(~is_publishable()).observe(invalid_metrics, row_count)
    run_concurrently(
        events_df.sparkSession,
        lambda: topic.publish(messages_df),
        lambda: invalid_df.write.parquet(invalid_path, mode="append"),
    )
    counts = PublishCounts(published_metrics.get["rows"], invalid_metrics.get["rows"])
    log.info("published %d events, set %d aside", counts.published, counts.invalid)
    return counts


def export_event_log(spark: SparkSession, events_path: str, path: str) -> ExportCounts:
    """Overwrite ``path`` with JSON Lines files that are chronological when read in filename order.

    Each row's position in the source table is the final range-partitioning key. It spreads events
    with identical sort keys across tasks to avoid skew, and is stable across task retries.
    """
    events_df = spark.read.schema(EVENT).parquet(events_path)
    sorted_df = (
        events_df.dropna(subset=["event_type", "event_ts"])
        .withColumn("place", monotonically_increasing_id())
        .repartitionByRange(
            _estimate_log_tasks(events_df), *event_log_sort_keys(), "place"
        )
        .sortWithinPartitions(*event_log_sort_keys())
    )
    metrics = Observation()
    observed_df = sorted_df.observe(
        metrics,
        count("*").alias("events"),
        count_if(col("event_type") == CALL).alias("calls"),
    )
    writer = storage.get_overwrite_writer(
        observed_df.select(to_json_line(*EVENT.names)), path
    )
    writer.option("maxRecordsPerFile", LINES_PER_LOG_FILE).text(path)
    counts = ExportCounts(**metrics.get)
    log.info(
        "%s: exported %d events, %d of them calls", path, counts.events, counts.calls
    )
    return counts


def read_event_log(
    spark: SparkSession, path: str, fields: Sequence[str] = tuple(EVENT.names)
) -> DataFrame:
    """Read an exported log, returning each ``line``, its global ``line_no`` and event ``fields``.

    Lines are numbered within their input partitions. Only per-split row counts are shuffled.
    """
    lines_df = spark.read.text(path).select(col("value").alias("line"))
    split_key = struct("_metadata.file_name", "_metadata.file_block_start")
    numbered_df = number_rows_without_shuffle(lines_df, "line_no", split_key).select(
        "line_no", "line"
    )
    return with_event_fields(numbered_df, "line", fields)


def write_dashboard_extract(fact_df: DataFrame, path: str) -> int:
    """Overwrite the dashboard's JSON extract and return its row count."""
    metrics = Observation()
    files.write_json(
        dashboard.extract(fact_df).observe(metrics, count("*").alias("rows")), path
    )
    log.info("%s: extracted %d incidents", path, metrics.get["rows"])
    return metrics.get["rows"]


def read_dashboard_extract(spark: SparkSession, path: str) -> DataFrame:
    return files.read_json(spark, path, EXTRACT_SCHEMA)


def write_dashboard_panels(
    fact_df: DataFrame, path: str, view: dashboard.Slice = dashboard.DEFAULT_SLICE
) -> SliceCounts:
    """Overwrite the JSON for a slice's six panels. Use if the extract is too big for a browser."""
    totals_df = fact_df.agg(count_if(view.matches()), count("*"))
    panels_df = dashboard.panels(fact_df, view)
    totals_row, _ = run_concurrently(
        fact_df.sparkSession, totals_df.first, lambda: files.write_json(panels_df, path)
    )
    counts = SliceCounts(*totals_row)
    log.info("%s: %d of %d incidents match", path, counts.matched, counts.incidents)
    return counts


def read_dashboard_panels(spark: SparkSession, path: str) -> DataFrame:
    return files.read_json(spark, path, dashboard.PANEL_SCHEMA)


def event_log_sort_keys() -> list[Column]:
    """Return the sort keys of the exported event log."""
    incident_key = coalesce("incident_id", lit("")).alias("incident_key")
    return [col("event_ts"), incident_key, col("event_type")]


def _estimate_log_tasks(events_df: DataFrame) -> int:
    """Estimate the number of write tasks from the row count.

    Spark sizes tasks by compressed bytes, which could put millions of duplicate rows in one file.
    """
    required_tasks = math.ceil(events_df.count() / LINES_PER_LOG_FILE)
    return min(
        max(required_tasks, events_df.sparkSession.sparkContext.defaultParallelism),
        MAX_LOG_TASKS,
    )
