"""Schema evolution: backfill fields added by producers, then resume ingestion with the new schema.

Stop the old ingestion, ``migrate`` its table, and ``resume_ingest`` from its checkpoint. A stream's
commit log cannot register files written by another job, so the new table does not use one. Each
append has a name that serves as its idempotency key, which makes every step safe to rerun.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sirenlake.operators.messages import decode_messages, with_added_fields
from sirenlake.schemas import RAW_EVENT, schema
from sirenlake.sources import lake, storage
from sirenlake.streaming.ingest import COMMIT_INTERVAL, with_trigger

# History is copied in batches, so only one batch has to be repeated after a failure.
DATES_PER_BATCH = 64


def evolved_raw_table(
    spark: SparkSession, path: str, added_fields: StructType
) -> lake.DatedTable:
    """Return a raw table whose schema includes the added fields."""
    return lake.DatedTable(spark, path, schema(RAW_EVENT, added_fields))


def migrate(
    spark: SparkSession, old_path: str, new_path: str, added_fields: StructType
) -> None:
    """Copy the old table's committed rows, parsing the added fields from their payloads."""
    old_table = lake.get_raw_table(spark, old_path)
    new_table = evolved_raw_table(spark, new_path, added_fields)
    evolved_df = with_added_fields(old_table.read(), added_fields)
    dates = sorted(
        lake.collect_distinct_dates(old_table.files(), lake.PARTITION_COLUMN), key=str
    )
    for batch_index, batch_dates in enumerate(batched(dates, DATES_PER_BATCH)):
        new_table.append_once(
            evolved_df.filter(lake.build_date_filter(batch_dates)),
            f"history-{batch_index}",
        )

    # A stream stopped between its sink commit and its checkpoint commit replays that batch, so
    # mark the last committed batch as already written.
    commit_paths = storage.glob_paths(spark, f"{old_path}/_spark_metadata/[0-9]*")
    batch_ids = (
        int(path.rpartition("/")[2].partition(".")[0]) for path in commit_paths
    )
    new_table.append_once(evolved_df.limit(0), _batch_name(max(batch_ids, default=-1)))


def resume_ingest(
    messages_df: DataFrame,
    new_path: str,
    checkpoint: str,
    added_fields: StructType,
    interval: str | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Resume ingestion from the old checkpoint, writing to the migrated table."""
    table = evolved_raw_table(messages_df.sparkSession, new_path, added_fields)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(batch_df, _batch_name(batch_id))

    writer = with_added_fields(
        decode_messages(messages_df), added_fields
    ).writeStream.foreachBatch(append_batch)
    return with_trigger(writer, interval).start(checkpointLocation=checkpoint)


def _batch_name(batch_id: int) -> str:
    return f"batch-{batch_id}"
