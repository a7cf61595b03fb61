"""Base class for live tables: stateful aggregations whose updates are written after each batch."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sirenlake.session import is_local
from sirenlake.sources.versioned import VersionedTable
from sirenlake.streaming.ingest import with_trigger

# Corrections can arrive weeks late and must not be dropped, so there is no watermark and state is
# unbounded. RocksDB keeps it on disk, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# The settings above are session-wide, so only one live table may start at a time.
_QUERY_START_LOCK = threading.Lock()


class LiveTable(ABC):
    """A table updated incrementally from a stream, with its data and checkpoint under ``path``.

    State is managed by built-in operators. Rows are partially aggregated in each task before the
    shuffle, so hot keys cause no skew. Results do not depend on micro-batch boundaries.
    """

    # Required columns of the input stream.
    INPUTS: Sequence[str]

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    @abstractmethod
    def table(self) -> VersionedTable:
        """The versioned table that stores the output."""

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation. Each batch emits the rows whose state it updated."""

    def store(self, changes: DataFrame, batch_id: int) -> None:
        self.table.update(changes, batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        conf = dict(STATE_STORE_CONF)
        if is_local(self.spark):
            # Spark never coalesces state partitions, and the default of 200 is too many locally.
            num_cores = self.spark.sparkContext.defaultParallelism
            conf["spark.sql.shuffle.partitions"] = str(num_cores)
        with _QUERY_START_LOCK, _apply_default_conf(self.spark, conf):
            return with_trigger(writer, interval).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start(stream).awaitTermination()
        return self.read()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query keeps the config it started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
