"""Date-partitioned Parquet tables in the lake. Each table supports one writer at a time."""

import datetime as dt
import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from sirenlake.schemas import DATE, INCIDENT, LONG, RAW_EVENT, schema
from sirenlake.sources import storage
from sirenlake.sources.literals import create_literal_df

PARTITION_COLUMN = "event_date"
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Spark's readers skip directories that start with an underscore.
JOURNAL_PREFIX = "_rewrite"
STAGING_PREFIX = "_staged"
APPEND_MARKERS_DIR = "_appended"

# Commit a large backlog in several micro-batches, so a failure reprocesses only one of them.
MAX_FILES_PER_BATCH = 10_000

PartitionDate = dt.date | None


def build_date_filter(
    dates: Collection[PartitionDate], partition_col: str = PARTITION_COLUMN
) -> Column:
    """Build a partition filter for ``dates``; ``None`` matches the null partition."""
    date_literals = ", ".join(f"date'{day}'" for day in dates if day is not None)
    predicate = (
        expr(f"{partition_col} in ({date_literals})") if date_literals else lit(False)
    )
    return predicate | col(partition_col).isNull() if None in dates else predicate


def rebalance_by_date(
    rows: DataFrame, partition_col: str = PARTITION_COLUMN
) -> DataFrame:
    """Rebalance rows by date before writing; Spark splits skewed dates across tasks."""
    return rows.hint("rebalance", partition_col)


def collect_distinct_dates(
    rows: DataFrame, date_col: Column | str
) -> list[PartitionDate]:
    """Collect the distinct dates to the driver, which is safe given their low cardinality."""
    return [day for (day,) in rows.select(date_col).distinct().collect()]


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and read it back."""
    storage.get_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read an append-only Parquet table as a stream, starting from its earliest file."""
    # By default the file source ignores files over a week older than the newest it has seen.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(schema).parquet(path)


@dataclass(frozen=True)
class DatedTable:
    """A table with Hive-style date partitions, compatible with any Parquet reader."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = PARTITION_COLUMN

    def exists(self) -> bool:
        return storage.exists(self.spark, self.path)

    def is_stream_output(self) -> bool:
        """Return whether files are listed by a streaming sink's commit log, not by directory."""
        return storage.exists(self.spark, f"{self.path}/_spark_metadata")

    def read(self) -> DataFrame:
        """Read the table. Partitions with an interrupted rewrite are read from its journal."""
        rows = self._load(self.path)
        for journal_path in self._pending_journals():
            is_rewritten = build_date_filter(
                self._targets(journal_path), self.partition
            ).eqNullSafe(True)
            rows = rows.filter(~is_rewritten).unionByName(
                self._load(f"{journal_path}/rows")
            )
        return rows

    def read_if_any(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read()
            if self.exists()
            else create_literal_df(self.spark, [], self.schema)
        )

    def files(self) -> DataFrame:
        """List each data file's partition date, ``bytes`` and ``name`` without opening it."""
        listing = self.spark.read.load(
            self.path, format="binaryFile", pathGlobFilter="*.parquet"
        )
        partition_value = regexp_extract("path", f"/{self.partition}=([^/]+)/[^/]+$", 1)
        return listing.select(
            partition_value.try_cast("date").alias(self.partition),
            col("length").alias("bytes"),
            substring_index("path", "/", -1).alias("name"),
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Callers should apply ``rebalance_by_date`` first."""
        writer = storage.get_overwrite_writer(rows.select(self.schema.names), self.path)
        writer = writer.option("partitionOverwriteMode", "static")
        writer.parquet(self.path, partitionBy=self.partition)

    def append(self, rows: DataFrame) -> None:
        self.recover()
        self._write(rebalance_by_date(rows, self.partition), "append")

    def append_once(self, rows: DataFrame, idempotency_key: str) -> None:
        """Append rows once per ``idempotency_key``, resuming an interrupted append.

        Rows are written to a staging directory first. A marker file then commits them under the
        key, and only after that are the staged files moved into the table.
        """
        marker_path = f"{self.path}/{APPEND_MARKERS_DIR}/{idempotency_key}"
        staging = None
        if not storage.exists(self.spark, marker_path):
            staging = storage.NewFolder(self.spark, self.path, STAGING_PREFIX)
            replace(self, path=f"{staging.path}/rows").append(rows)
            storage.write_text(
                self.spark, f"{staging.path}/draft", staging.path.rpartition("/")[2]
            )
            storage.rename(self.spark, f"{staging.path}/draft", marker_path)
        staged_path = f"{self.path}/{storage.read_text(self.spark, marker_path)}/rows"
        for file in storage.glob_paths(self.spark, f"{staged_path}/*/*.parquet"):
            storage.rename(
                self.spark, file, "/".join([self.path, *file.split("/")[-2:]])
            )
        if staging:
            staging.remove()

    def replace_dates(self, rows: DataFrame, dates: Collection[PartitionDate]) -> None:
        """Overwrite the partitions for ``dates`` with ``rows``, leaving all others unchanged.

        A partition with no new rows is truncated. The rows must not be derived from this table,
        so that they can be recomputed after a failure; otherwise use ``rewrite_dates``.
        """
        self.recover()
        self._swap_in(rebalance_by_date(rows, self.partition), dates)

    def rewrite_dates(
        self,
        rows: DataFrame,
        dates: Collection[PartitionDate],
        file_counts: Mapping[PartitionDate, int] | None = None,
    ) -> None:
        """Like ``replace_dates``, but for rows derived from the partitions being overwritten.

        Overwriting a partition is not atomic, so an interruption would destroy the only copy of its
        data. The new rows first go to a write-ahead journal that ``recover`` can replay.
        Call ``recover`` before reading the rows. ``file_counts`` caps the files per partition.
        """
        journal = storage.NewFolder(self.spark, self.path, JOURNAL_PREFIX)
        rows.select(self.schema.names).write.parquet(f"{journal.path}/rows")
        targets = [
            (day and day.isoformat(), file_counts and file_counts[day]) for day in dates
        ]
        storage.write_text(self.spark, f"{journal.path}/draft", json.dumps(targets))
        storage.rename(self.spark, f"{journal.path}/draft", f"{journal.path}/pending")
        self._apply(journal.path)
        journal.remove()

    def recover(self) -> None:
        """Replay any rewrite that was interrupted after its journal was committed."""
        for journal_path in self._pending_journals():
            self._apply(journal_path)

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path)

    def _pending_journals(self) -> list[str]:
        return storage.find_dirs_with_marker(
            self.spark, f"{self.path}/{JOURNAL_PREFIX}-*", "pending"
        )

    def _targets(self, journal_path: str) -> dict[PartitionDate, int | None]:
        targets = json.loads(storage.read_text(self.spark, f"{journal_path}/pending"))
        return {
            day and dt.date.fromisoformat(day): file_count
            for day, file_count in targets
        }

    def _apply(self, journal_path: str) -> None:
        rows = self._load(f"{journal_path}/rows")
        file_counts = self._targets(journal_path)
        if any(file_counts.values()):
            self._swap_in(
                _repartition_for_compaction(rows, file_counts, self.partition),
                file_counts,
            )
        else:
            self._swap_in(rebalance_by_date(rows, self.partition), file_counts)
        storage.rename(self.spark, f"{journal_path}/pending", f"{journal_path}/applied")

    def _swap_in(self, rows: DataFrame, dates: Collection[PartitionDate]) -> None:
        observation = Observation()
        partition_value = coalesce(
            col(self.partition).cast("string"), lit(NULL_PARTITION_VALUE)
        )
        rows = rows.observe(observation, collect_set(partition_value).alias("folders"))
        self._write(
            rows, "overwrite", partitionOverwriteMode="dynamic", maxRecordsPerFile="0"
        )
        for value in {str(day or NULL_PARTITION_VALUE) for day in dates} - set(
            observation.get["folders"]
        ):
            stale_path = f"{self.path}/{self.partition}={value}"
            if storage.exists(self.spark, stale_path):
                save(
                    create_literal_df(self.spark, [], self.schema).drop(self.partition),
                    stale_path,
                )

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        writer = rows.select(self.schema.names).write.options(**options)
        writer.parquet(self.path, mode=mode, partitionBy=self.partition)


def get_raw_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table of all received messages, partitioned by event date."""
    return DatedTable(spark, path, RAW_EVENT)


def get_incident_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the table of cleaned incidents, partitioned by call date."""
    return DatedTable(spark, path, INCIDENT)


def _repartition_for_compaction(
    source_df: DataFrame, file_counts: Mapping[PartitionDate, int], partition_col: str
) -> DataFrame:
    """Repartition each date's rows according to its target file count.

    Rows are shuffled in contiguous chunks of their source file. This preserves compressibility
    and distributes even large numbers of identical rows, which hashing by value would not. The
    broadcast lookup table has one row per date.
    """
    file_counts_df = create_literal_df(
        source_df.sparkSession, file_counts.items(), schema(_day=DATE, _files=LONG)
    )
    chunk_hash = xxhash64("_metadata.file_path", shiftright("_metadata.row_index", 10))
    return (
        source_df.withColumn("_run", chunk_hash)
        .join(broadcast(file_counts_df), col(partition_col).eqNullSafe(col("_day")))
        .repartition(sum(file_counts.values()), partition_col, pmod("_run", "_files"))
    )
