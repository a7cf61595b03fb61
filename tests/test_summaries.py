"""Check that approximate and sampled queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, when

from sirenlake.operators import sampling, sketches
from sirenlake.plans import classification, summaries
from sirenlake.plans.common_sql import EVENTS, FACT
from sirenlake.sources.recorded import load
from tests.support import at, connect_duckdb, collect_sorted_rows


def assert_ranks_are_close(estimates, sorted_values: list[float]):
    n = len(sorted_values)
    assert (
        sorted_values[0]
        <= estimates[0]
        <= estimates[1]
        <= estimates[2]
        <= sorted_values[-1]
    )
    for estimate, p in zip(estimates, (0.5, 0.9, 0.99), strict=True):
        assert bisect_right(sorted_values, estimate) >= (p - 0.005) * n - 1
        assert bisect_left(sorted_values, estimate) <= (p + 0.005) * n + 1


def test_response_quantiles_are_accurate_at_every_grouping_level(spark, any_dir):
    groups = connect_duckdb(any_dir).sql(
        f"""select ['town_month', 'town', 'month', 'all'][grouping(town, call_month) + 1],
            town, call_month, list(minutes_to_scene order by minutes_to_scene)
        from {FACT} where town is not null group by cube (town, call_month) having count(*) > 0"""
    )
    values_by_group = {row[:3]: row[3] for row in groups.fetchall()}

    actual = summaries.approx_response_quantiles(spark, any_dir).collect()

    assert len(actual) == len(values_by_group)
    for row in actual:
        assert row.incidents == len(values_by_group[row[:3]])
        assert_ranks_are_close(row[4:], values_by_group[row[:3]])


def test_quantile_sketches_stay_small_and_accurate_for_large_groups(spark):
    fact_df = spark.range(0, 600_000, 1, 6).select(
        (col("id") % 3).cast("string").alias("town"),
        lit(at("00:00")).alias("call_month"),
        (col("id") / 100).alias("minutes_to_scene"),
    )
    sketches_df = sketches.response_summaries(fact_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 64 * 2**10
    overall_row = (
        sketches.response_quantiles(sketches_df).filter("level = 'all'").first()
    )
    assert_ranks_are_close(overall_row[4:], [n / 100 for n in range(600_000)])


def test_rolling_30_day_distinct_counts_are_within_tolerance(spark, any_dir):
    windows = connect_duckdb(any_dir).sql(
        f"""with events as (select *, event_ts::date as event_date from {EVENTS})
        select days.station, days.event_date, count(*),
            count(distinct nullif(ambulance_id, '')), count(distinct nullif(incident_id, ''))
        from (select distinct station, event_date from events) days
        join events on events.station = days.station
            and events.event_date between days.event_date - 29 and days.event_date
        group by all"""
    )
    exact_counts = {row[:2]: row[2:] for row in windows.fetchall()}

    actual = summaries.approx_active_units(spark, any_dir).collect()

    assert len(actual) == len(exact_counts)
    for row in actual:
        event_count, *distinct_counts = exact_counts[row[:2]]
        assert row.events == event_count
        for estimate, count in zip(row[3:], distinct_counts, strict=True):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_detects_hotspots_among_many_low_volume_cells(spark):
    cell_id = when(col("id") < 200, 0).when(col("id") < 399, 1).otherwise(col("id"))
    calls_df = spark.range(100_000).select(
        (24.80005 + cell_id % 1000 / 10_000).alias("lat"),
        (67.00005 + floor(cell_id / 1000) / 10_000).alias("lon"),
    )
    assert collect_sorted_rows(sketches.call_hotspots(calls_df)) == [
        (248_000, 670_000, 200, 100_000)
    ]


def test_sample_depends_on_seed_but_not_partitioning(spark, recorded_dir):
    incidents_df = load(spark, recorded_dir, "incident_records").select("incident_id")
    sample = collect_sorted_rows(sampling.seeded_sample(incidents_df, "incident_id"))
    assert sample == collect_sorted_rows(
        sampling.seeded_sample(incidents_df.repartition(7), "incident_id")
    )
    assert sample != collect_sorted_rows(
        sampling.seeded_sample(incidents_df, "incident_id", seed=43)
    )


@pytest.mark.parametrize("size", [100, 10**5])
def test_sample_has_exact_size_and_covers_time_range(spark, recorded_dir, size):
    sorted_df = load(spark, recorded_dir, "incident_records").orderBy(
        "ts_call", "incident_id"
    )
    ids = [row.incident_id for row in sorted_df.collect()]

    sample = sorted(classification.seeded_sample(spark, recorded_dir, size).collect())

    sampled_ids = [row.incident_id for row in sample]
    assert [row.sample_no for row in sample] == list(range(1, min(size, len(ids)) + 1))
    assert sampled_ids == sorted(set(sampled_ids))
    assert (
        0.3
        <= len(set(sampled_ids) & set(ids[: len(ids) // 2])) / len(sampled_ids)
        <= 0.7
    )
