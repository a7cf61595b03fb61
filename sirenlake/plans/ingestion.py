"""Queries that ingest events into the data lake and export them."""

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    json_object_keys,
    lit,
    octet_length,
    zeroifnull,
)

from sirenlake.functions.clock import midnight
from sirenlake.jobs import compaction, exports, migration
from sirenlake.operators import messages
from sirenlake.plans.inputs import load_events
from sirenlake.schemas import LONG, MESSAGE, schema
from sirenlake.sources.lake import get_raw_table
from sirenlake.sources.recorded import load, table_path
from sirenlake.sources.storage import checkpoint_df, create_work_dir
from sirenlake.sources.topics import DirectoryTopic
from sirenlake.streaming import ingest
from sirenlake.streaming.replay import split_into_batches, replay


def ingest_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all recorded messages into a new raw table and return it."""
    work_dir = create_work_dir(spark, "ingest")
    stream = replay(spark, table_path(data_dir, "dispatch_messages"), MESSAGE)
    ingest.drain(stream, f"{work_dir}/raw", f"{work_dir}/checkpoint")
    return get_raw_table(spark, f"{work_dir}/raw").read()


def ingest_continuous(
    spark: SparkSession,
    data_dir: str,
    interval: str = "100 milliseconds",
    parts: int = 3,
) -> DataFrame:
    """Publish message batches to a running stream and count ingested rows by date and type."""
    work_dir = create_work_dir(spark, "ingest")
    messages_df = load(spark, data_dir, "dispatch_messages")
    topic = DirectoryTopic(create_work_dir(spark, "topic"))
    query = ingest.start_ingest(
        topic.subscribe(spark), f"{work_dir}/raw", f"{work_dir}/checkpoint", interval
    )
    try:
        for batch in split_into_batches(messages_df, "kafka_ts", parts):
            topic.publish(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    raw = get_raw_table(spark, f"{work_dir}/raw").read()
    return raw.groupBy("event_date", "event_type").agg(
        count("*").alias("messages"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"),
    )


def ingest_restart(
    spark: SparkSession, data_dir: str, outage_start_date: dt.date = dt.date(2025, 4, 1)
) -> DataFrame:
    """Count rows per date before a simulated outage, after recovery and after a no-op run."""
    work_dir = create_work_dir(spark, "ingest")
    messages_df = load(spark, data_dir, "dispatch_messages")
    topic = DirectoryTopic(f"{work_dir}/topic")
    before_outage = col("kafka_ts") < midnight(outage_start_date)
    filters_by_run = {
        "rows_run1": before_outage,
        "rows_run2": ~before_outage,
        "rows_run3": None,
    }

    counts = []
    for run, predicate in filters_by_run.items():
        if predicate is not None:
            topic.publish(messages_df.filter(predicate))
        ingest.drain(
            topic.subscribe(spark), f"{work_dir}/raw", f"{work_dir}/checkpoint"
        )
        run_counts = (
            get_raw_table(spark, f"{work_dir}/raw").read().groupBy("event_date").count()
        )
        counts.append(checkpoint_df(run_counts).withColumn("run", lit(run)))
    by_date = reduce(DataFrame.unionByName, counts).groupBy("event_date")
    return by_date.pivot("run", list(filters_by_run)).sum("count").fillna(0)


def archive_raw_table(
    spark: SparkSession, data_dir: str, cutoff_date: dt.date = dt.date(2025, 4, 1)
) -> DataFrame:
    """Archive a running stream's table after each of two loads, then again with no new data.

    Returns archived row counts per date after each pass, plus the final archive statistics.
    """
    work_dir = create_work_dir(spark, "ingest")
    messages_df = load(spark, data_dir, "dispatch_messages")
    topic = DirectoryTopic(create_work_dir(spark, "topic"))
    raw = get_raw_table(spark, f"{work_dir}/raw")
    archive = get_raw_table(spark, create_work_dir(spark, "archive"))
    before_cutoff = col("kafka_ts") < midnight(cutoff_date)
    batches_by_pass = {
        "rows_pass1": split_into_batches(
            messages_df.filter(before_cutoff), "kafka_ts", 3
        ),
        "rows_pass2": [messages_df.filter(~before_cutoff)],
        "rows_pass3": [],
    }

    metrics = []
    stream = topic.subscribe(spark)
    query = ingest.start_ingest(
        stream, raw.path, f"{work_dir}/checkpoint", "100 milliseconds"
    )
    try:
        for name, batches in batches_by_pass.items():
            for batch in batches:
                topic.publish(batch)
                query.processAllAvailable()
            compaction.archive(raw, archive)
            archived_counts = (
                archive.read().groupBy("event_date").agg(count("*").alias(name))
            )
            metrics.append(checkpoint_df(archived_counts))
    finally:
        query.stop()

    payload_bytes = octet_length("raw_json").alias("payload_bytes")
    metrics.append(archive.read().select("event_date", payload_bytes, "kafka_ts"))
    metrics.append(archive.files().select("event_date", col("name").alias("file")))
    by_date = _union_by_name(metrics).groupBy("event_date")
    return by_date.agg(
        *map(_sum_or_zero, (*batches_by_pass, "payload_bytes")),
        F.max("kafka_ts").alias("last_kafka_ts"),
        count("file").alias("files"),
    )


def migrate_raw_schema(
    spark: SparkSession, data_dir: str, migration_date: dt.date = dt.date(2025, 5, 1)
) -> DataFrame:
    """Ingest until ``migration_date``, add and backfill ``crew_size``, then resume ingestion.

    Returns total and migrated message counts and distinct incidents per date and crew size.
    """
    new_fields = schema(crew_size=LONG)
    work_dir = create_work_dir(spark, "ingest")
    source_path = f"{work_dir}/old"
    checkpoint = f"{work_dir}/checkpoint"
    target = migration.evolved_raw_table(spark, f"{work_dir}/new", new_fields)
    messages_df = load(spark, data_dir, "dispatch_messages")
    topic = DirectoryTopic(f"{work_dir}/topic")
    before_migration = col("kafka_ts") < midnight(migration_date)
    keys = ["event_date", *new_fields.names]

    topic.publish(messages_df.filter(before_migration))
    ingest.drain(topic.subscribe(spark), source_path, checkpoint)
    migration.migrate(spark, source_path, target.path, new_fields)
    migrated_counts = checkpoint_df(
        target.read().groupBy(keys).agg(count("*").alias("migrated"))
    )
    topic.publish(messages_df.filter(~before_migration))
    query = migration.resume_ingest(
        topic.subscribe(spark), target.path, checkpoint, new_fields, None
    )
    query.awaitTermination()

    incident_count = count_distinct("incident_id").alias("incidents")
    final_counts = (
        target.read().groupBy(keys).agg(count("*").alias("messages"), incident_count)
    )
    groups = _union_by_name([final_counts, migrated_counts]).groupBy(keys)
    return groups.agg(*map(_sum_or_zero, ("messages", "migrated", "incidents")))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid events to a directory-backed topic and return the consumed messages."""
    work_dir = create_work_dir(spark, "publish")
    topic = DirectoryTopic(f"{work_dir}/topic")
    exports.publish_events(load_events(spark, data_dir), topic, f"{work_dir}/invalid")
    received = topic.read(spark).select(
        col("msg_key").cast("string"), col("msg_value").cast("string")
    )
    return messages.with_event_fields(
        received, "msg_value", ["event_type", "event_ts"]
    ).select(
        "msg_key",
        "msg_value",
        array_join(json_object_keys("msg_value"), ",").alias("json_keys"),
        "event_type",
        "event_ts",
    )


def export_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export events as time-ordered JSON Lines and read them back with line numbers."""
    path = f"{create_work_dir(spark, 'export')}/event_log"
    exports.export_event_log(spark, table_path(data_dir, "dispatch_events"), path)
    lines = exports.read_event_log(
        spark, path, ["event_type", "event_ts", "incident_id"]
    )
    return lines.select("line_no", *exports.event_log_sort_keys(), "line")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate recorded payloads against the strict event schema and return all violations."""
    return messages.payload_violations(load(spark, data_dir, "dispatch_messages"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload keys per day to detect when producers add or drop a field."""
    return messages.schema_drift(load(spark, data_dir, "dispatch_messages"))


def _union_by_name(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _sum_or_zero(name: str) -> Column:
    return zeroifnull(F.sum(name)).alias(name)
