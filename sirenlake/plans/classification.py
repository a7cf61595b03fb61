"""Queries that classify call text and evaluate predictions, using recorded model responses."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from sirenlake.classifier import prompt, replies, scoring
from sirenlake.classifier.client import OK
from sirenlake.classifier.services import RecordedService, ReplayedService
from sirenlake.functions.clock import midnight
from sirenlake.functions.labels import canonical_severity, canonical_type
from sirenlake.jobs import labelling
from sirenlake.operators import sampling
from sirenlake.plans.inputs import load_fact
from sirenlake.schemas import LABELLED_CALL
from sirenlake.sources.recorded import load
from sirenlake.sources.storage import create_work_dir


def classify_calls(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Classify every call, with retries, and return the predictions and request outcomes."""
    return labelling.label_all(
        load(spark, data_dir, "incident_records"),
        _load_recorded_service(spark, data_dir),
        create_work_dir(spark, "labels"),
        enforce=enforce,
    )


def hosted_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every call by replaying recorded exchanges through the hosted model's client."""
    service = ReplayedService(load(spark, data_dir, "model_exchanges"))
    incidents = load(spark, data_dir, "incident_records")
    return labelling.label_all(incidents, service, create_work_dir(spark, "labels"))


def classify_sample_and_score(
    spark: SparkSession,
    data_dir: str,
    limit: int = 100,
    seed: int = 42,
    model: str = prompt.DEFAULT_MODEL,
) -> DataFrame:
    """Classify a sample, write a report and return the predictions with overall metrics added."""
    incidents = load(spark, data_dir, "incident_records")
    output_dir = create_work_dir(spark, "evaluation")
    service = _load_recorded_service(spark, data_dir)
    evaluation = labelling.evaluate_sample(
        incidents, service, output_dir, limit, seed, model
    )
    return evaluation.predictions.select(
        row_number()
        .over(Window.orderBy("incident_id"))
        .cast("long")
        .alias("sample_no"),
        "*",
        lit(evaluation.overall.parse_fails).cast("long").alias("parse_fails"),
        lit(evaluation.overall.type_accuracy).cast("double").alias("type_accuracy"),
        lit(evaluation.overall.severity_accuracy)
        .cast("double")
        .alias("severity_accuracy"),
    )


def classify_new_incidents(
    spark: SparkSession, data_dir: str, first_run_date: dt.date = dt.date(2025, 4, 1)
) -> DataFrame:
    """Return predictions after three incremental runs: one on ``first_run_date`` and two today."""
    path = f"{create_work_dir(spark, 'labels')}/predictions"
    incidents = load(spark, data_dir, "incident_records")
    initial_snapshot = incidents.filter(col("ts_hospital") < midnight(first_run_date))
    for snapshot in (initial_snapshot, incidents, incidents):
        labelling.label_pending(snapshot, _load_recorded_service(spark, data_dir), path)
    return labelling.predictions_table(spark, path).read()


def build_requests(
    spark: SparkSession, data_dir: str, model: str = prompt.DEFAULT_MODEL
) -> DataFrame:
    """Build the chat completion request for each call."""
    return prompt.build_requests(load(spark, data_dir, "incident_records"), model)


def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse canonical labels from each successful reply."""
    ok_replies = load(spark, data_dir, "model_replies").filter(col("http_status") == OK)
    return replies.with_predictions(ok_replies.select("reply_id", "reply_text"))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each incident's stored labels to their canonical values."""
    return load(spark, data_dir, "incident_records").select(
        "incident_id",
        canonical_type("incident_type").alias("type_label"),
        canonical_severity("severity").alias("severity_label"),
    )


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's accuracy and parse failure count over all incidents."""
    return scoring.accuracy(_load_predictions(spark, data_dir))


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's accuracy (recall) for each true incident type."""
    return scoring.accuracy_per_type(_load_predictions(spark, data_dir))


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent incident type misclassifications."""
    return scoring.top_confusions(_load_predictions(spark, data_dir))


def triage_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count under-triaged and over-triaged calls for each true severity."""
    return scoring.triage_errors(_load_predictions(spark, data_dir))


def golden_hour_by_predicted_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare golden-hour rates for actual and predicted critical incidents."""
    return scoring.golden_hour_by_label(_load_predictions(spark, data_dir))


def seeded_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of incidents for labelling or manual review."""
    calls = load(spark, data_dir, "incident_records").select(LABELLED_CALL.names)
    return sampling.seeded_sample(calls, "incident_id", size, seed)


def _load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedService:
    return RecordedService(load(spark, data_dir, "model_replies"))


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = load(spark, data_dir, "model_replies")
    return replies.attach_outcomes(load_fact(spark, data_dir), responses)
