"""Raw ingestion: each message in a topic is written to the raw table exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sirenlake.operators.messages import decode_messages
from sirenlake.sources.lake import PARTITION_COLUMN, rebalance_by_date

COMMIT_INTERVAL = "30 seconds"


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger, or an ``availableNow`` trigger if no interval is given."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start_ingest(
    messages: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval: str | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Start appending a stream of messages to the raw table.

    There is no watermark: a late event is written to the partition for its event date. The
    checkpoint and the sink's commit log let the query restart without data loss or duplicates, and
    hide the files of an uncommitted batch from readers.
    """
    writer = with_trigger(
        rebalance_by_date(decode_messages(messages)).writeStream, interval
    )
    return writer.start(
        table_path,
        "parquet",
        partitionBy=PARTITION_COLUMN,
        checkpointLocation=checkpoint_path,
    )


def drain(messages: DataFrame, table_path: str, checkpoint_path: str) -> None:
    """Ingest all messages that have arrived since the last checkpoint, then stop."""
    start_ingest(
        messages, table_path, checkpoint_path, interval=None
    ).awaitTermination()
