import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    format_string,
    lit,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from sirenlake.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from sirenlake.operators.ordering import (
    Timeline,
    after,
    before,
    number_rows,
    rank_descending,
)
from tests.support import physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return an unsorted DataFrame with half its rows on one hot key and many tied timestamps."""
    return (
        spark.range(0, 3000, 1, 5)
        .select(
            "id",
            when(col("id") % 2 == 0, "hot").otherwise(
                format_string("k%d", col("id") % 14)
            ),
            timestamp_seconds(pmod(xxhash64("id"), 900)),
            when(col("id") % 5 < 2, pmod(xxhash64("id", lit(1)), 1000)),
        )
        .toDF("id", "key", "ts", "value")
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("within", [[], ["key"], ["value"]])
def test_number_rows_matches_window_row_number(skewed, within):
    expected_col = row_number().over(Window.partitionBy(*within).orderBy("ts", "id"))
    numbered_df = number_rows(skewed, "no", ["ts", "id"], within)
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        skewed.withColumn("no", expected_col)
    )


@pytest.mark.usefixtures("many_tasks")
def test_number_rows_distributes_hot_key_across_partitions(skewed):
    numbered_df = number_rows(skewed, "no", ["ts", "id"], ["key"])
    partition_sizes_df = numbered_df.groupBy(spark_partition_id().alias("task")).count()
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 3000 / 4


def test_rank_descending_matches_window_rank(skewed):
    expected_col = rank().over(Window.orderBy(desc("value")))
    ranked_df = rank_descending(skewed, "rank", col("value"))
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        skewed.withColumn("rank", expected_col)
    )


@pytest.mark.parametrize("split_above_rows", [100, 1000, 10**6])
def test_running_aggregates_are_independent_of_split_threshold(
    skewed, split_above_rows
):
    timeline = Timeline("key", "ts", ["id"], split_above_rows)
    window_spec = Window.partitionBy("key").orderBy("ts", "id")
    frames = {
        before: window_spec.rowsBetween(Window.unboundedPreceding, -1),
        after: window_spec.rowsBetween(1, Window.unboundedFollowing),
    }
    cases = {
        f"{direction.__name__}_{agg_fn.__name__}": (direction, agg_fn)
        for direction in frames
        for agg_fn in (F.sum, F.min, F.max)
    }
    value_col = col("value")

    actual_df = timeline.scan(
        skewed,
        **{
            name: direction(agg_fn, value_col)
            for name, (direction, agg_fn) in cases.items()
        },
    )

    expected_cols = {
        name: agg_fn(value_col).over(frames[direction])
        for name, (direction, agg_fn) in cases.items()
    }
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.withColumns(expected_cols)
    )


@pytest.mark.usefixtures("many_tasks")
def test_timeline_distributes_hot_key_with_identical_timestamps(skewed):
    same_ts_df = skewed.withColumns(
        {"key": lit("hot"), "ts": timestamp_seconds(lit(0))}
    )
    actual_df = Timeline("key", "ts", ["id"], 100).scan(
        same_ts_df, earlier=before(F.sum, lit(1))
    )
    partition_sizes = (
        actual_df.groupBy(spark_partition_id()).agg(count("earlier")).collect()
    )
    assert max(row_count for _, row_count in partition_sizes) < 3000 / 3


def test_find_hot_keys_returns_all_keys_above_threshold(spark):
    df = spark.range(6001).select((col("id") % 3000).alias("key"))
    assert find_hot_keys(df, ["key"], 1).count() == 3000
    assert find_hot_keys(df, ["key"], 2).collect() == [(0, 3)]


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    skewed, max_bytes, join
):
    joined_df = skewed.join(
        broadcast_if_small(skewed.groupBy("key").count(), max_bytes), "key"
    )
    assert join in physical_plan(joined_df)
    assert joined_df.count() == 3000


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, skewed, how):
    right_df = spark.sql(
        "values ('hot', 1), ('hot', 2), ('k1', 3), ('unused', 4)"
    ).toDF("key", "tag")
    joined_df = salted_join(skewed, right_df, ["key"], how, split_above_rows=100)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how)
    )
    partition_ids_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 'hot'")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 4
