"""Histogram-based quantiles of a score, computed over all rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

DECIMALS = 3


def quantiles(
    df: DataFrame, group_col: str, score: Column, **probabilities: float
) -> DataFrame:
    """Return score quantiles per group, with one column for each named probability.

    Each quantile is the smallest score whose cumulative fraction of rows reaches the probability.
    Scores are rounded to ``DECIMALS`` places and nulls are ignored. Only a group's distinct scores
    are gathered in one task, so they should be log-scaled or have a similarly narrow range.
    """
    scored = df.filter(score.isNotNull())
    histogram = scored.groupBy(
        group_col, F.round(score, DECIMALS).alias("score")
    ).count()
    group_window = Window.partitionBy(group_col)
    cdf = F.sum("count").over(group_window.orderBy("score")) / F.sum("count").over(
        group_window
    )
    quantile_aggs = [
        F.min(when(col("reached") >= probability, col("score"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return histogram.withColumn("reached", cdf).groupBy(group_col).agg(*quantile_aggs)
