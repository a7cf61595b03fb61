"""Incident fact table and data marts. Response time is measured from call to arrival on scene."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, struct, when

from sirenlake.functions.clock import utc_hour, utc_month, weekday_name
from sirenlake.functions.rounding import hundredths, percent, rounded_ratio
from sirenlake.operators.ordering import rank_descending
from sirenlake.operators.quantiles import (
    DURATION,
    MEDIAN,
    P90,
    WEIGHT,
    duration_histogram,
    group_duration_histograms,
    longer_than,
    rounded_quantile,
    tally,
    with_cumulative_counts,
)
from sirenlake.schemas import DURATIONS
from sirenlake.vocabulary import (
    CRITICAL,
    GOLDEN_HOUR_MINUTES,
    RESPONSE_TARGET_MINUTES,
    SEVERITIES,
)

RESPONSE_COLUMN = "minutes_to_scene"

# Minimum sample size needed to reliably rank or alert on a town.
MIN_INCIDENTS = 5


def sort_mart(mart: DataFrame, mart_name: str) -> DataFrame:
    """Apply the published sort order for the named mart."""
    sort_keys = {
        "response_by_town": ["call_month", desc("median_response_min"), "town"],
        "golden_hour": ["call_month"],
        "station_hourly": ["station", "call_hour"],
        "coverage_gaps": ["worst_rank", "town"],
    }
    return mart.orderBy(sort_keys[mart_name])


def fact_incidents(incidents: DataFrame) -> DataFrame:
    """Build the fact table, dropping free text and coordinates and adding call calendar fields."""
    return incidents.select(
        "incident_id",
        "town",
        "incident_type",
        "severity",
        "is_raining",
        "ambulance_id",
        "station",
        "hospital",
        "ts_call",
        utc_hour("ts_call").alias("call_hour"),
        weekday_name("ts_call").alias("call_day"),
        utc_month("ts_call").alias("call_month"),
        *DURATIONS,
        "event_date",
    )


def response_stats(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the incident count and published response time statistics for each group."""
    return _response_stats_from_histogram(
        duration_histogram(fact, keys, RESPONSE_COLUMN), keys
    )


def response_by_town(fact: DataFrame) -> DataFrame:
    """Compute response time statistics per town and month, slowest first within each month."""
    stats = response_stats(fact, ["town", "call_month"]).drop("pct_over_15min")
    return sort_mart(stats, "response_by_town")


def golden_hour(fact: DataFrame, minutes: float = GOLDEN_HOUR_MINUTES) -> DataFrame:
    """Compute the monthly share of critical patients in hospital within ``minutes`` of the call.

    Non-critical incidents are masked rather than filtered out, so months with no critical incidents
    still appear in the result.
    """
    critical_minutes = when(col("severity") == CRITICAL, col("total_minutes"))
    critical_count = tally(isnotnull(DURATION))
    monthly_stats = group_duration_histograms(
        fact, ["call_month"], critical_minutes
    ).agg(
        critical_count.alias("critical_incidents"),
        percent(tally(~longer_than(minutes)), critical_count).alias("golden_hour_pct"),
        rounded_quantile(MEDIAN).alias("median_critical_total_min"),
    )
    return sort_mart(monthly_stats, "golden_hour")


def station_hourly(fact: DataFrame) -> DataFrame:
    """Compute dispatch counts and average durations per station and call hour."""
    return station_hourly_of(station_totals(fact))


def station_totals(fact: DataFrame, *periods: str) -> DataFrame:
    """Pre-aggregate counts and sums for ``station_hourly``, also grouping by ``periods``."""
    return fact.groupBy(*periods, "station", "call_hour").agg(
        count("*").alias("dispatches"),
        count(RESPONSE_COLUMN).alias("responses"),
        F.sum(hundredths(RESPONSE_COLUMN)).alias("response_sum"),
        count("total_minutes").alias("totals"),
        F.sum(hundredths("total_minutes")).alias("total_sum"),
    )


def station_hourly_of(totals: DataFrame) -> DataFrame:
    """Roll up ``station_totals`` from any set of periods into ``station_hourly``."""
    hourly_stats = totals.groupBy("station", "call_hour").agg(
        F.sum("dispatches").alias("dispatches"),
        rounded_ratio(F.sum("response_sum"), F.sum("responses") * 100).alias(
            "avg_response_min"
        ),
        rounded_ratio(F.sum("total_sum"), F.sum("totals") * 100).alias("avg_total_min"),
    )
    return sort_mart(hourly_stats, "station_hourly")


def town_coverage(fact: DataFrame) -> DataFrame:
    """Compute all-time response statistics per town, with no minimum incident count."""
    return response_stats(fact, ["town"]).drop("avg_response_min")


def coverage_gaps(fact: DataFrame, min_incidents: int = MIN_INCIDENTS) -> DataFrame:
    """Rank towns by rounded median response time, slowest first."""
    return coverage_gaps_of(town_histograms(fact), min_incidents)


def town_histograms(fact: DataFrame, *periods: str) -> DataFrame:
    """Build response time histograms for ``coverage_gaps``, grouped by ``periods`` and town."""
    return duration_histogram(fact, [*periods, "town"], RESPONSE_COLUMN)


def coverage_gaps_of(
    histograms: DataFrame, min_incidents: int = MIN_INCIDENTS
) -> DataFrame:
    """Roll up ``town_histograms`` from any set of periods into ``coverage_gaps``."""
    all_time = histograms.groupBy("town", DURATION).agg(F.sum(WEIGHT).alias(WEIGHT))
    town_stats = _response_stats_from_histogram(all_time, ["town"]).drop(
        "avg_response_min"
    )
    town_stats = town_stats.filter(col("incidents") >= min_incidents)
    ranked = rank_descending(town_stats, "worst_rank", col("median_response_min"))
    return sort_mart(ranked, "coverage_gaps")


def restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of ``response_by_town``, returning each row's ``change`` and metrics."""
    metric_cols = [
        "incidents",
        "median_response_min",
        "p90_response_min",
        "avg_response_min",
    ]

    def pack_metrics(mart: DataFrame, alias: str) -> DataFrame:
        join_key = struct("town", "call_month").alias("key")
        return mart.select(join_key, struct(*metric_cols).alias(alias))

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("restated")
    )
    joined = pack_metrics(before, "old").join(pack_metrics(after, "new"), "key", "full")
    return joined.select(
        "key.*",
        change_type.alias("change"),
        col("old.incidents").alias("incidents_before"),
        col("old.median_response_min").alias("median_before_min"),
        "new.*",
    )


def slowest_town_by_month(
    fact: DataFrame, min_incidents: int = MIN_INCIDENTS
) -> DataFrame:
    """Return the non-null towns with the highest rounded median response time in each month."""
    stats = response_stats(fact.filter(isnotnull("town")), ["call_month", "town"])
    stats = stats.filter(col("incidents") >= min_incidents)
    median_col = "median_response_min"
    monthly_max = stats.groupBy("call_month").agg(F.max(median_col).alias(median_col))
    return stats.join(monthly_max, ["call_month", median_col]).select(
        "call_month", "town", "incidents", median_col
    )


def stage_breakdown(fact: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile of each stage duration per known severity."""
    known_severity = fact.filter(col("severity").isin(*SEVERITIES))
    stages = known_severity.unpivot("severity", list(DURATIONS), "stage", "minutes")
    return group_duration_histograms(stages, ["severity", "stage"], "minutes").agg(
        tally().alias("incidents"),
        rounded_quantile(MEDIAN).alias("median_min"),
        rounded_quantile(P90).alias("p90_min"),
    )


def _response_stats_from_histogram(
    histogram: DataFrame, keys: Sequence[str]
) -> DataFrame:
    duration_sum = F.sum(col(DURATION) * col(WEIGHT))
    grouped = with_cumulative_counts(histogram, keys).groupBy(*keys)
    return grouped.agg(
        tally().alias("incidents"),
        rounded_quantile(MEDIAN).alias("median_response_min"),
        rounded_quantile(P90).alias("p90_response_min"),
        rounded_ratio(duration_sum, tally(isnotnull(DURATION)) * 100).alias(
            "avg_response_min"
        ),
        percent(tally(longer_than(RESPONSE_TARGET_MINUTES)), tally()).alias(
            "pct_over_15min"
        ),
    )
