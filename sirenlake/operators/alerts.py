"""Detect towns with slow response times and build alerts for them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    format_string,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_date,
)

from sirenlake.operators.marts import MIN_INCIDENTS, RESPONSE_COLUMN
from sirenlake.operators.quantiles import (
    MEDIAN,
    group_duration_histograms,
    quantile,
    tally,
)

DIGEST_HEADLINE = "degraded response times detected"
DIGEST_LINE = "- %s: median %.1f min, %.1f%% over 15 min"


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds for a town's published metrics. A value exactly at a limit is not a breach."""

    median_minutes: float = 20
    pct_over_target: float = 80
    least_incidents: int = MIN_INCIDENTS

    def degraded(self) -> Column:
        return col("median_response_min") > self.median_minutes

    def breached(self) -> Column:
        is_slow = self.degraded() | (col("pct_over_15min") > self.pct_over_target)
        return (col("incidents") >= self.least_incidents) & is_slow


THRESHOLDS = Thresholds()


def response_alerts(
    coverage: DataFrame, thresholds: Thresholds = THRESHOLDS
) -> DataFrame:
    """Return the towns in a coverage table that breach the thresholds, highest median first."""
    return (
        coverage.filter(thresholds.breached())
        .select("town", "median_response_min", "pct_over_15min")
        .orderBy(desc("median_response_min"), asc_nulls_last("town"))
    )


def alert_digest(alerts: DataFrame) -> DataFrame:
    """Build one message with a line per alerted town. Return no rows if there are no alerts."""
    line = format_string(
        DIGEST_LINE,
        coalesce("town", lit("None")),
        "median_response_min",
        "pct_over_15min",
    )
    entry = struct(
        -col("median_response_min"), isnull("town"), "town", line.alias("line")
    )
    lines = sort_array(collect_list(entry))["line"]
    digest = alerts.agg(
        count("*").alias("towns"),
        concat_ws("\n", lit(DIGEST_HEADLINE), lines).alias("message"),
    )
    return digest.filter(col("towns") > 0)


def baseline_alerts(fact: DataFrame, days: int = 30, ratio: float = 1.4) -> DataFrame:
    """Return the days on which a town's median exceeded ``ratio`` times its rolling baseline.

    The baseline is the mean daily median over the preceding ``days``. Unlike fixed thresholds, this
    also catches a normally fast town that slows down.
    """
    with_town = fact.filter(isnotnull("town")).withColumnRenamed(
        "event_date", "call_date"
    )
    daily = group_duration_histograms(
        with_town, ["town", "call_date"], RESPONSE_COLUMN
    ).agg(tally().alias("incidents"), quantile(MEDIAN).alias("median_response_min"))
    baseline_window = (
        Window.partitionBy("town")
        .orderBy(unix_date("call_date"))
        .rangeBetween(-days, -1)
    )
    with_baseline = daily.withColumns(
        {
            "baseline_min": avg("median_response_min").over(baseline_window),
            "baseline_days": count("median_response_min").over(baseline_window),
        }
    ).withColumn("ratio", try_divide("median_response_min", "baseline_min"))
    # The tolerance stops floating-point error from flagging a day that is exactly at the ratio.
    return with_baseline.filter(
        (col("baseline_min") > 0) & (col("ratio") - ratio > 1e-9)
    )
