"""Jobs that train on incidents before a cutoff date and evaluate on the held-out remainder.

Each job writes ``predictions`` (Parquet) and ``scores.jsonl`` to a new output directory.
"""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, to_json

from sirenlake.classifier.scoring import compute_accuracy
from sirenlake.functions.clock import midnight
from sirenlake.learning.call_text import CallTextModel
from sirenlake.learning.response_time import ResponseTimeModel
from sirenlake.operators.marts import RESPONSE_COLUMN
from sirenlake.operators.quantiles import MEDIAN, group_duration_histograms, quantile
from sirenlake.sources import lake, storage
from sirenlake.vocabulary import INCIDENT_TYPES, SEVERITIES

log = logging.getLogger(__name__)


def train_incident_type(
    incidents: DataFrame, cutoff_date: dt.date, output_dir: str
) -> DataFrame:
    """Train an incident type classifier, save it as ``model``, and classify the held-out calls.

    The scores have one line per type, plus one without a type for the overall accuracy.
    """
    train_df, test_df = _train_test_split(incidents, cutoff_date)
    model = _train_and_save_text_model(
        train_df, "incident_type", INCIDENT_TYPES, output_dir
    )
    labelled = model.label(test_df, "pred_type")
    predictions = lake.save(
        labelled.select("incident_id", "incident_type", "pred_type", "confidence"),
        f"{output_dir}/predictions",
    )
    by_type = predictions.filter(col("incident_type").isin(*INCIDENT_TYPES)).rollup(
        "incident_type"
    )
    accuracy = compute_accuracy("incident_type", "pred_type").alias("accuracy")
    _write_scores(by_type.agg(count("*").alias("calls"), accuracy), output_dir)
    return predictions


def train_severity(
    incidents: DataFrame, cutoff_date: dt.date, output_dir: str
) -> DataFrame:
    """Train a severity classifier, save it as ``model``, and compare it with the majority class.

    If it does not beat that baseline, the call text has no severity signal for any model to learn.
    """
    train_df, test_df = _train_test_split(incidents, cutoff_date)
    model = _train_and_save_text_model(train_df, "severity", SEVERITIES, output_dir)
    baseline = lit(model.commonest_label).alias("baseline_severity")
    labelled = model.label(test_df, "pred_severity")
    predictions = lake.save(
        labelled.select("incident_id", "severity", baseline, "pred_severity"),
        f"{output_dir}/predictions",
    )
    scores = predictions.filter(col("severity").isin(*SEVERITIES)).agg(
        compute_accuracy("severity", "pred_severity").alias("model_accuracy"),
        compute_accuracy("severity", "baseline_severity").alias("baseline_accuracy"),
    )
    _write_scores(scores, output_dir)
    return predictions


def train_response_time(
    incidents: DataFrame, stations: DataFrame, cutoff_date: dt.date, output_dir: str
) -> DataFrame:
    """Predict held-out response times and compare them with a training-set median baseline."""
    train_df, test_df = _train_test_split(incidents, cutoff_date)
    median = (
        group_duration_histograms(train_df, [], RESPONSE_COLUMN)
        .agg(quantile(MEDIAN))
        .scalar()
    )
    predicted = ResponseTimeModel.train(train_df, stations).predict(test_df)
    predictions = lake.save(
        predicted.select(
            "incident_id",
            col(RESPONSE_COLUMN).alias("actual_minutes"),
            median.alias("baseline_minutes"),
            "predicted_minutes",
        ),
        f"{output_dir}/predictions",
    )
    actual = col("actual_minutes")
    errors = predictions.agg(
        avg(F.abs(actual - col("predicted_minutes"))).alias("model_mean_error"),
        avg(F.abs(actual - col("baseline_minutes"))).alias("baseline_mean_error"),
    )
    _write_scores(errors, output_dir)
    return predictions


def _train_test_split(
    incidents: DataFrame, cutoff_date: dt.date
) -> tuple[DataFrame, DataFrame]:
    is_train = col("ts_call") < midnight(cutoff_date)
    return incidents.filter(is_train), incidents.filter(~is_train)


def _train_and_save_text_model(
    train_df: DataFrame, target_col: str, labels: Sequence[str], output_dir: str
) -> CallTextModel:
    CallTextModel.train(train_df, target_col, labels).save(
        train_df.sparkSession, f"{output_dir}/model"
    )
    return CallTextModel.load(train_df.sparkSession, f"{output_dir}/model")


def _write_scores(scores: DataFrame, output_dir: str) -> None:
    lines = [line for (line,) in scores.select(to_json(struct("*"))).collect()]
    text = "".join(f"{line}\n" for line in sorted(lines))
    log.info("scores on held-out incidents:\n%s", text)
    storage.write_text(scores.sparkSession, f"{output_dir}/scores.jsonl", text)
