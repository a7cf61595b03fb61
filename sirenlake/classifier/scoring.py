"""Metrics comparing predicted and ground-truth labels. A null in either counts as incorrect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    try_divide,
)

from sirenlake.functions.rounding import percent
from sirenlake.vocabulary import CRITICAL, GOLDEN_HOUR_MINUTES, SEVERITIES


def count_correct(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression that counts correct predictions."""
    return count_if(col(label_col) == col(prediction_col))


def compute_accuracy(label_col: str, prediction_col: str) -> Column:
    """Return an aggregate expression for accuracy over all rows; null for empty input."""
    return try_divide(count_correct(label_col, prediction_col), count("*"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the call count, null ``pred_type`` count and accuracy of both labels."""
    return predictions.agg(
        count("*").alias("calls"),
        count_if(isnull("pred_type")).alias("parse_fails"),
        compute_accuracy("incident_type", "pred_type").alias("type_accuracy"),
        compute_accuracy("severity", "pred_severity").alias("severity_accuracy"),
    )


def accuracy_per_type(predictions: DataFrame) -> DataFrame:
    """Compute accuracy for each true incident type (per-class recall)."""
    return (
        predictions.filter(isnotnull("incident_type"))
        .groupBy("incident_type")
        .agg(
            count("*").alias("calls"),
            count_correct("incident_type", "pred_type").alias("correct"),
            compute_accuracy("incident_type", "pred_type").alias("accuracy"),
        )
        .orderBy("incident_type")
    )


def top_confusions(predictions: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the most frequent misclassifications as (true type, predicted type) pairs."""
    sort_cols = [desc("calls"), "truth", "predicted"]
    top_pairs = (
        predictions.withColumnsRenamed(
            {"incident_type": "truth", "pred_type": "predicted"}
        )
        .groupBy("truth", "predicted")
        .agg(count_if(col("truth") != col("predicted")).alias("calls"))
        .filter(col("calls") > 0)
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_cols)).cast("long")
    return top_pairs.select(rank.alias("place"), "*")


def triage_errors(predictions: DataFrame) -> DataFrame:
    """Count correct, under-triaged, over-triaged and unrated calls per true severity.

    Accuracy weights all errors equally, but only under-triage delays care.
    """
    true_rank, pred_rank = (
        array_position(lit(list(SEVERITIES)), col(name))
        for name in ("severity", "pred_severity")
    )
    return (
        predictions.filter(col("severity").isin(*SEVERITIES))
        .groupBy("severity")
        .agg(
            count("*").alias("calls"),
            count_correct("severity", "pred_severity").alias("correct"),
            count_if(pred_rank > true_rank).alias("under_triaged"),
            count_if(pred_rank < true_rank).alias("over_triaged"),
            count_if(pred_rank.isNull()).alias("unrated"),
            percent(count_if(pred_rank > true_rank), count("*")).alias(
                "under_triaged_pct"
            ),
        )
    )


def golden_hour_by_label(predicted_fact: DataFrame) -> DataFrame:
    """Compare the monthly golden-hour rate using true versus predicted severity."""
    true_critical = col("severity") == CRITICAL
    pred_critical = col("pred_severity") == CRITICAL
    on_time = col("total_minutes") <= GOLDEN_HOUR_MINUTES
    return predicted_fact.groupBy("call_month").agg(
        count_if(true_critical).alias("true_critical"),
        count_if(pred_critical).alias("predicted_critical"),
        count_if(true_critical & pred_critical).alias("both_critical"),
        percent(count_if(true_critical & on_time), count_if(true_critical)).alias(
            "true_pct"
        ),
        percent(count_if(pred_critical & on_time), count_if(pred_critical)).alias(
            "predicted_pct"
        ),
    )
