"""Log-structured Parquet tables that support frequent small updates without full rewrites.

Each update is stored as a numbered delta directory, so its cost scales with the change rather than
the table. Tiered compaction merges every ``fan_in`` deltas into a run, every ``fan_in`` such runs
into a larger one, and so on. Over n updates, a row is written O(log n) times and a reader opens
O(log n) directories, found without a listing. Directories superseded by a run are not read again.

A directory is visible only once it has a ``_SUCCESS`` marker, and writing the same version again
overwrites it, which makes micro-batch replays and job restarts idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from sirenlake.schemas import LONG, schema
from sirenlake.sources import storage
from sirenlake.sources.literals import create_literal_df

VERSION_COLUMN = "version"
MAX_VERSIONS = 2**40

MergeStrategy = Callable[[DataFrame], DataFrame]


def upsert_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy that keeps the latest row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        values = struct(
            *[name for name in rows.columns if name not in (*keys, VERSION_COLUMN)]
        )
        latest_df = rows.groupBy(*keys).agg(
            max_by(values, VERSION_COLUMN).alias("newest")
        )
        return latest_df.select(*keys, "newest.*")

    return merge


def sum_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy that sums the counter columns for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        counter_cols = [
            name for name in rows.columns if name not in (*keys, VERSION_COLUMN)
        ]
        return rows.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in counter_cols]
        )

    return merge


@dataclass(frozen=True)
class VersionedTable:
    """A table with consecutive versions starting at 0. Append-only without a ``merge`` strategy.

    A row with a null ``deleted_if_null`` column is a tombstone for its key. ``fan_in=None``
    disables compaction, which suits tables that are only read one version at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: MergeStrategy | None = None
    deleted_if_null: str | None = None
    fan_in: int | None = 16

    def versions(self) -> int:
        """Return the number of committed versions, which is also the next version number."""
        return sum(map(len, self._longest_runs(range(MAX_VERSIONS))))

    def update(self, changes: DataFrame, version: int) -> None:
        """Write a version's changed rows and compact any runs that end at that version."""
        end = version + 1
        self._write(changes, range(version, end))
        for run in [
            range(end - span, end) for span in self._spans() if end % span == 0
        ]:
            if len(input_runs := self._longest_runs(run)) > 1:
                self._write(self._merged(input_runs), run)

    def read_version(self, version: int) -> DataFrame:
        """Read a single version's delta. A negative version returns an empty DataFrame."""
        return self._merged([range(version, version + 1)] if version >= 0 else [])

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        rows = self._merged(self._longest_runs(range(MAX_VERSIONS)))
        return (
            rows.dropna(subset=self.deleted_if_null) if self.deleted_if_null else rows
        )

    def _spans(self) -> list[int]:
        spans = [1]
        while self.fan_in and spans[-1] < MAX_VERSIONS:
            spans.append(spans[-1] * self.fan_in)
        return spans

    def _folder(self, run: range) -> str:
        return f"{self.path}/rows/span={len(run)}/{VERSION_COLUMN}={run.start}"

    def _longest_runs(self, versions: range) -> list[range]:
        """Return the fewest committed runs covering ``versions``, up to the first missing one."""
        runs, start = [], versions.start
        while True:
            valid_spans = [
                s
                for s in self._spans()
                if start % s == 0 and start + s <= versions.stop
            ]
            for run in (range(start, start + span) for span in reversed(valid_spans)):
                if storage.exists(self.spark, f"{self._folder(run)}/_SUCCESS"):
                    runs.append(run)
                    start = run.stop
                    break
            else:
                return runs

    def _merged(self, runs: list[range]) -> DataFrame:
        if not runs:
            return create_literal_df(self.spark, [], self.schema)
        read_schema = schema(self.schema, **{VERSION_COLUMN: LONG})
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.path}/rows"
        )
        rows = reader.parquet(*map(self._folder, runs)).select(read_schema.names)
        merged_df = self.merge(rows) if self.merge and len(runs) > 1 else rows
        return merged_df.select(self.schema.names)

    def _write(self, rows: DataFrame, run: range) -> None:
        writer = rows.select(self.schema.names).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(run), mode="overwrite")
