"""Skew-tolerant row numbers, ranks and running aggregates.

A plain window function sorts each group in a single task. These operators give the same results by
range-partitioning the rows, processing each partition locally, and combining the output with a
small summary of the preceding partitions.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from sirenlake.operators.joins import (
    HOT_KEY_THRESHOLD,
    broadcast_if_small,
    find_hot_keys,
)
from sirenlake.sources.storage import exists, stored, create_work_dir


def number_rows(
    rows: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 1, range-partitioning on the full sort key.

    Using the full key balances skewed groups and ties. Spark picks the range boundaries by random
    sampling, so the partitions are materialized before they are counted.
    """
    chunk_key = struct(*within, spark_partition_id())
    return number_rows_without_shuffle(
        rows.orderBy(*within, *order_by), output_col, chunk_key, within
    )


def number_rows_without_shuffle(
    rows: DataFrame, output_col: str, chunk_key: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 in their existing order, without shuffling them.

    ``chunk_key`` is a struct that identifies and orders chunks of rows. Each chunk must be
    contiguous and read by a single task. Numbering restarts when the struct's ``within`` fields
    change.
    """
    indexed = stored(
        rows.withColumns({"_piece": chunk_key, "_place": monotonically_increasing_id()})
    )
    chunks = indexed.groupBy("_piece").agg(
        count("*").alias("rows"), F.max("_place").alias("last")
    )
    window = Window.partitionBy(*[f"_piece.{key}" for key in within]).orderBy("_piece")
    offsets = chunks.select(
        "_piece", (F.sum("rows").over(window) - col("last")).alias("_shift")
    )
    joined = indexed.join(broadcast_if_small(offsets), "_piece")
    return joined.select(
        *rows.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def split_evenly(rows: DataFrame, num_parts: int) -> Iterator[DataFrame]:
    """Split rows round-robin into ``num_parts`` evenly sized, independently readable DataFrames."""
    if num_parts == 1:
        yield rows
    elif num_parts:
        spark = rows.sparkSession
        path = f"{create_work_dir(rows.sparkSession, 'parts')}/rows"
        numbered = number_rows_without_shuffle(
            rows, "part_no", struct(spark_partition_id())
        )
        assigned = numbered.withColumn("part_no", (col("part_no") - 1) % num_parts)
        assigned.hint("rebalance", "part_no").write.parquet(path, partitionBy="part_no")
        for part_no in range(num_parts):
            if exists(spark, part_path := f"{path}/part_no={part_no}"):
                yield spark.read.schema(rows.schema).parquet(part_path)


def rank_descending(rows: DataFrame, output_col: str, score: Column) -> DataFrame:
    """Rank by a rounded score, highest first; ties share a rank and leave gaps.

    Only the distinct scores are sorted globally, regardless of how many rows share them.
    """
    scored = rows.withColumn("_score", struct(score.alias("score")))
    tie_count = col("count")
    rank = F.sum(tie_count).over(Window.orderBy(desc("_score"))) - tie_count + 1
    ranks = scored.groupBy("_score").count().select("_score", rank.alias(output_col))
    return scored.join(ranks, "_score").select(*rows.columns, output_col)


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.min`` or ``F.max`` over the rows before or after the current row."""

    aggregate: Callable[[Column], Column]
    value: Column
    direction: Callable[[str], Column]

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(
            *map(self.direction, order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, local: Column, carry: Column) -> Column:
        if self.aggregate is F.sum:
            return coalesce(local + carry, local, carry)
        return {F.min: least, F.max: greatest}[self.aggregate](local, carry)


def before(aggregate: Callable[[Column], Column], value: Column) -> RunningAggregate:
    """Define an aggregate over a key's strictly preceding rows; null if there are none."""
    return RunningAggregate(aggregate, value, asc)


def after(aggregate: Callable[[Column], Column], value: Column) -> RunningAggregate:
    """Define an aggregate over a key's strictly following rows; null if there are none."""
    return RunningAggregate(aggregate, value, desc)


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by key and ordered by a non-null timestamp, then the ``ties`` columns.

    Hot keys with more than ``split_above_rows`` rows, such as an id shared by all hired vehicles,
    are range-partitioned into slices of about that size and sorted separately. Other keys are not
    split. Slicing affects only how the work is distributed, never the result.
    """

    key: str
    time: str
    ties: Sequence[str] = ()
    split_above_rows: int = HOT_KEY_THRESHOLD

    def scan(self, rows: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add running aggregates to rows with a non-null key.

        The input is materialized first because it is read more than once.
        """
        rows = stored(rows)
        order_by = [self.time, *self.ties]
        hot_keys = find_hot_keys(rows, [self.key], self.split_above_rows)
        hot_row_count = hot_keys.agg(F.sum("_rows")).first()[0]
        window_cols = {
            name: agg.over(agg.value, [self.key], order_by)
            for name, agg in aggs.items()
        }
        if not hot_row_count:
            return rows.withColumns(window_cols)

        # Spark picks range boundaries by random sampling, so materialize to keep the slices stable.
        sliced = stored(
            rows.join(hot_keys, self.key, "left_semi")
            .repartitionByRange(
                math.ceil(hot_row_count / self.split_above_rows), self.key, *order_by
            )
            .withColumn("_slice", spark_partition_id())
        )
        unsliced = rows.join(hot_keys, self.key, "left_anti").withColumns(window_cols)
        combined = unsliced.unionByName(self._scan_slices(sliced, order_by, aggs))
        return combined.select(*rows.columns, *aggs)

    def _scan_slices(
        self, sliced: DataFrame, order_by: list[str], aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        slice_keys = [self.key, "_slice"]
        slice_totals = sliced.groupBy(*slice_keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
        )
        cross_slice = slice_totals.select(
            *slice_keys,
            *[
                agg.over(col(name), [self.key], ["_slice"]).alias(f"_far_{name}")
                for name, agg in aggs.items()
            ],
        )
        within_slice = sliced.withColumns(
            {
                name: agg.over(agg.value, slice_keys, order_by)
                for name, agg in aggs.items()
            }
        )
        return within_slice.join(cross_slice, slice_keys).select(
            *sliced.drop("_slice").columns,
            *[
                agg.combine(col(name), col(f"_far_{name}")).alias(name)
                for name, agg in aggs.items()
            ],
        )
