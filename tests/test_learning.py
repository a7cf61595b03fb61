"""Test that the models beat their baselines on holdout incidents without data leakage."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenlake.learning import hourly_demand
from sirenlake.learning.call_text import WORD_BUCKETS, CallTextModel
from sirenlake.plans import learning
from sirenlake.schemas import LABELLED_CALL
from sirenlake.sources.recorded import load
from sirenlake.vocabulary import INCIDENT_TYPES, SEVERITIES
from tests.awkward_tables import EdgeCaseTables, write_tables
from tests.support import assert_same_rows, at, make_incident_record, table

PREDICTION_COLUMNS = {
    learning.learn_incident_type: ["incident_id", "pred_type", "confidence"],
    learning.learn_severity: ["incident_id", "baseline_severity", "pred_severity"],
    learning.learn_response_time: [
        "incident_id",
        "baseline_minutes",
        "predicted_minutes",
    ],
    learning.forecast_hourly_demand: ["town", "hour_start", "forecast"],
}
parametrize_models = pytest.mark.parametrize(
    "query", PREDICTION_COLUMNS, ids=lambda query: query.__name__
)


def is_held_out(incident: dict) -> bool:
    return incident["ts_call"].date() >= learning.HOLDOUT_START_DATE


def assert_valid_predictions(rows):
    for value in (value for row in rows for value in row):
        assert value is not None
        assert not isinstance(value, float) or (math.isfinite(value) and value > 0)


def test_incident_type_is_learned_from_text(spark, recorded_dir):
    predictions_pdf = learning.learn_incident_type(spark, recorded_dir).toPandas()
    labelled_pdf = predictions_pdf[predictions_pdf.incident_type.isin(INCIDENT_TYPES)]
    assert (labelled_pdf.pred_type == labelled_pdf.incident_type).mean() >= 0.8
    assert (
        predictions_pdf.pred_type.isin(INCIDENT_TYPES).all()
        and predictions_pdf.confidence.between(0, 1).all()
    )


def test_severity_model_beats_majority_class_baseline(spark, recorded_dir):
    predictions_pdf = learning.learn_severity(spark, recorded_dir).toPandas()
    labelled_pdf = predictions_pdf[predictions_pdf.severity.isin(SEVERITIES)]
    assert set(predictions_pdf.baseline_severity) == {"moderate"}
    baseline_accuracy = (labelled_pdf.severity == labelled_pdf.baseline_severity).mean()
    assert (
        labelled_pdf.severity == labelled_pdf.pred_severity
    ).mean() >= baseline_accuracy + 0.15


def test_response_time_model_beats_median_baseline(spark, recorded_dir):
    predictions_pdf = learning.learn_response_time(spark, recorded_dir).toPandas()
    baseline_mae = (
        (predictions_pdf.actual_minutes - predictions_pdf.baseline_minutes).abs().mean()
    )
    assert (
        predictions_pdf.actual_minutes - predictions_pdf.predicted_minutes
    ).abs().mean() <= 0.65 * baseline_mae


def test_forecast_beats_per_town_constant_rate_baseline(spark, recorded_dir):
    forecast_pdf = learning.forecast_hourly_demand(spark, recorded_dir).toPandas()
    train_df = load(spark, recorded_dir, "incident_records").where(
        "ts_call < '2025-05-01'"
    )
    calls_by_town = dict(train_df.groupBy("town").count().collect())
    baseline_rate = (forecast_pdf.town.map(calls_by_town).fillna(0) + 0.5) / 2136

    def half_poisson_deviance(predicted):
        observed = forecast_pdf.observed
        return (
            observed * np.log(observed.clip(lower=1) / predicted) - observed + predicted
        ).mean()

    assert (
        len(forecast_pdf.drop_duplicates(["town", "hour_start"]))
        == len(forecast_pdf)
        == 72 * 31 * 24
    )
    assert forecast_pdf.forecast.sum() == pytest.approx(
        forecast_pdf.observed.sum(), rel=0.15
    )
    assert half_poisson_deviance(forecast_pdf.forecast) < half_poisson_deviance(
        baseline_rate
    )


def test_early_outlier_call_does_not_bias_forecast_downward(spark, recorded_dir):
    incidents_df, towns_df, weather_df = (
        load(spark, recorded_dir, name)
        for name in ("incident_records", "towns", "daily_weather")
    )
    outlier = make_incident_record(
        "stray", call=at("10:00", "2024-12-01"), town=towns_df.first().town
    )
    incidents_df = incidents_df.union(table(spark, "incident_records", [outlier]))
    hourly_calls_df = hourly_demand.hourly_calls(incidents_df, towns_df)

    forecast_df = hourly_demand.forecast(
        hourly_calls_df, towns_df, weather_df, dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    )

    observed_total = (
        hourly_calls_df.where("month(hour_start) = 5").agg(F.sum("observed")).first()[0]
    )
    assert forecast_df.agg(F.sum("forecast")).first()[0] == pytest.approx(
        observed_total, rel=0.1
    )


@parametrize_models
def test_holdout_targets_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query
):
    tables = EdgeCaseTables(7).tables()
    holdout_incidents = list(filter(is_held_out, tables["incident_records"]))
    target_overrides = {
        learning.learn_incident_type: {"incident_type": "fall"},
        learning.learn_severity: {"severity": "minor"},
        learning.learn_response_time: {
            "ts_scene": dt.datetime(2025, 7, 1, tzinfo=dt.UTC)
        },
        learning.forecast_hourly_demand: {"town": "Empty"},
    }
    for incident in holdout_incidents:
        incident.update(target_overrides[query])

    original_predictions, perturbed_predictions = (
        query(spark, data_dir).select(PREDICTION_COLUMNS[query]).collect()
        for data_dir in (awkward_dir, write_tables(tmp_path, tables))
    )
    assert len(original_predictions) >= len(holdout_incidents) > 0
    assert_valid_predictions(original_predictions)
    assert_same_rows(perturbed_predictions, original_predictions)


@parametrize_models
def test_model_predicts_without_training_data(spark, tmp_path, query):
    tables = EdgeCaseTables(7).tables()
    tables["incident_records"] = list(filter(is_held_out, tables["incident_records"]))
    data_dir = write_tables(tmp_path, tables)
    predictions = query(spark, data_dir).select(PREDICTION_COLUMNS[query][-1]).collect()
    assert predictions
    assert_valid_predictions(predictions)


def test_saved_text_model_is_case_insensitive_and_handles_unseen_text(spark, tmp_path):
    examples = [("no pulse", "critical"), ("small cut", "minor")] * 5
    train_df = table(
        spark, LABELLED_CALL, [{"call_text": t, "severity": s} for t, s in examples]
    )
    CallTextModel.train(train_df, "severity", SEVERITIES).save(
        spark, f"{tmp_path}/model"
    )
    model = CallTextModel.load(spark, f"{tmp_path}/model")

    texts = [
        "small cut",
        "SMALL Cut",
        "filler " * 5000 + "cut",
        "never heard",
        "",
        None,
    ]
    predictions_df = model.label(
        table(spark, LABELLED_CALL, [{"call_text": t} for t in texts]), "guess"
    )
    assert [row.guess for row in predictions_df.collect()] == ["minor"] * 3 + [
        "critical"
    ] * 3
    assert model.commonest_label == "critical"


def test_rare_token_affects_prediction_with_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(WORD_BUCKETS + 10_000))
    examples = [
        (common_text, "critical"),
        (common_text, "minor"),
        ("rarity", "critical"),
        ("", "minor"),
    ]
    train_df = table(
        spark, LABELLED_CALL, [{"call_text": t, "severity": s} for t, s in examples]
    )
    model = CallTextModel.train(train_df, "severity", ["critical", "minor"])

    calls_df = table(spark, LABELLED_CALL, [{"call_text": "rarity"}, {"call_text": ""}])
    rare_token_row, empty_text_row = model.label(calls_df, "guess").collect()
    assert (
        rare_token_row.guess == "critical"
        and rare_token_row.confidence > empty_text_row.confidence + 0.1
    )
