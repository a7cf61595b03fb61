"""Exact quantiles computed without shuffling a group's rows into a single task.

Stage durations are whole seconds, so a group of any size reduces to a histogram of a few thousand
distinct values. ``group_duration_histograms`` builds it, distributing skewed groups by value, and
the aggregates below compute statistics from it. Microsecond values have too high a cardinality for
this, so ``exact_quantiles`` uses two-pass bucketed selection instead.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from sirenlake.functions.rounding import hundredths, rounded_ratio
from sirenlake.operators.joins import broadcast_if_small

# Column names of a histogram bin.
DURATION = "hundredths"
WEIGHT = "weight"
BELOW = "below"
TOTAL = "total"

MEDIAN = Fraction(1, 2)
P90 = Fraction(9, 10)


def duration_histogram(
    df: DataFrame, keys: Sequence[str], minutes: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Compute row counts and ``extra_aggs`` per group and duration in hundredths of a minute."""
    bins = df.groupBy(*keys, hundredths(minutes).alias(DURATION))
    return bins.agg(count("*").alias(WEIGHT), *extra_aggs)


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str = DURATION
) -> DataFrame:
    """Add the count of non-null values below each bin and the non-null total for its group."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_count = F.sum(when(isnotnull(value_col), col(WEIGHT)))
    return histogram.withColumns(
        {
            BELOW: value_count.over(running_window) - col(WEIGHT),
            TOTAL: value_count.over(full_window),
        }
    )


def group_duration_histograms(
    df: DataFrame,
    keys: Sequence[str],
    minutes: Column | str,
    split_by: Sequence[str] = (),
) -> GroupedData:
    """Build duration histograms grouped by ``keys``, for use with this module's aggregates.

    With ``split_by``, each group holds several histograms; use a quantile's ``condition`` to select
    one.
    """
    histogram_keys = [*keys, *split_by]
    bins = duration_histogram(df, histogram_keys, minutes)
    return with_cumulative_counts(
        bins.repartition(*keys) if split_by else bins, histogram_keys
    ).groupBy(*keys)


def longer_than(minutes: float) -> Column:
    """Return a predicate matching histogram bins strictly above the given duration."""
    return col(DURATION) > round(minutes * 100)


def tally(condition: Column | None = None) -> Column:
    """Aggregate function: count the source rows in the matching bins."""
    return zeroifnull(F.sum(_masked_column(WEIGHT, condition)))


def quantile(p: Fraction, condition: Column | None = None) -> Column:
    """Aggregate function: compute the linearly interpolated quantile, in minutes."""
    return F.sum(_masked_column(DURATION, condition) * _interpolation_weight(p)) / (
        100 * p.denominator
    )


def rounded_quantile(p: Fraction, condition: Column | None = None) -> Column:
    """Aggregate function: compute ``quantile`` to one decimal without floating-point error."""
    return rounded_ratio(
        F.sum(_masked_column(DURATION, condition) * _interpolation_weight(p)),
        lit(100 * p.denominator),
    )


def exact_quantiles(
    df: DataFrame,
    key: str,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bucket_bits: int = 20,
) -> DataFrame:
    """Compute exact interpolated quantiles of an integer column per key, ignoring nulls.

    The first pass counts rows per value-range bucket and finds the few buckets containing the
    target ranks. The second pass counts individual values in those buckets only. Both passes
    shuffle only counts.
    """
    values = df.filter(isnotnull(value_col)).select(
        struct(key).alias("group"),
        _bucket(col(value_col), bucket_bits).alias("bucket"),
        col(value_col).alias("value"),
    )
    bucket_counts = values.groupBy("group", "bucket").agg(count("*").alias(WEIGHT))
    target_buckets = (
        with_cumulative_counts(bucket_counts, ["group"], "bucket")
        .filter(sum(map(_interpolation_weight, quantiles.values())) > 0)
        .drop(WEIGHT)
    )
    running_count = F.sum(WEIGHT).over(
        Window.partitionBy("group", "bucket").orderBy("value")
    )
    bins = (
        values.join(broadcast_if_small(target_buckets), ["group", "bucket"])
        .groupBy("group", "bucket", BELOW, TOTAL, "value")
        .agg(count("*").alias(WEIGHT))
        .withColumn(BELOW, col(BELOW) + running_count - col(WEIGHT))
    )
    return bins.groupBy(col("group")[key].alias(key)).agg(
        *[
            (F.sum(col("value") * _interpolation_weight(p)) / p.denominator).alias(name)
            for name, p in quantiles.items()
        ]
    )


def _interpolation_weight(p: Fraction) -> Column:
    """Return a bin's interpolation weight for quantile ``p``, scaled by ``p.denominator``.

    Treat the n sorted values as consecutive unit intervals. The interpolated quantile is their mean
    over the unit interval starting at ``p * (n - 1)``, and a bin's weight is its overlap with it.
    """
    scale = p.denominator
    bin_start = col(BELOW) * scale - (col(TOTAL) - 1) * p.numerator
    bin_end = bin_start + col(WEIGHT) * scale
    zero = lit(0)
    return greatest(least(bin_end, lit(scale)) - greatest(bin_start, zero), zero)


def _bucket(value: Column, max_shift: int) -> Column:
    """Truncate a value to its nine most significant bits, clearing at most ``max_shift`` bits.

    Buckets are narrow where small values cluster. For microsecond values, the default limit caps
    their width at about one second.
    """
    excess_bits = floor(log2(F.abs(value))) - 8
    shift = least(greatest(excess_bits, lit(0)), lit(max_shift)).cast("int")
    return call_function("shiftleft", call_function("shiftright", value, shift), shift)


def _masked_column(name: str, condition: Column | None) -> Column:
    return col(name) if condition is None else when(condition, col(name))
