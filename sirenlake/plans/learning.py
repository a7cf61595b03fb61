"""Queries that train models on calls before a cutoff date and predict on the holdout period."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from sirenlake.jobs import training
from sirenlake.learning import hourly_demand
from sirenlake.plans.inputs import load_incidents
from sirenlake.sources.recorded import load
from sirenlake.sources.storage import checkpoint_df, create_work_dir

HOLDOUT_START_DATE = dt.date(2025, 5, 1)


def learn_incident_type(
    spark: SparkSession, data_dir: str, held_out_from: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train and save a text classifier, then predict incident types for the holdout calls."""
    incidents = load_incidents(spark, data_dir)
    return training.train_incident_type(
        incidents, held_out_from, create_work_dir(spark, "training")
    )


def learn_severity(
    spark: SparkSession, data_dir: str, held_out_from: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict severity from text for the holdout calls, alongside a majority-class baseline."""
    incidents = load_incidents(spark, data_dir)
    return training.train_severity(
        incidents, held_out_from, create_work_dir(spark, "training")
    )


def learn_response_time(
    spark: SparkSession, data_dir: str, held_out_from: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict response times for the holdout calls, alongside a historical median baseline."""
    return training.train_response_time(
        load_incidents(spark, data_dir),
        load(spark, data_dir, "stations"),
        held_out_from,
        create_work_dir(spark, "training"),
    )


def forecast_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = HOLDOUT_START_DATE,
    days: int = 31,
) -> DataFrame:
    """Forecast hourly call volume per town from ``start_date``, alongside observed counts."""
    towns = load(spark, data_dir, "towns")
    weather = load(spark, data_dir, "daily_weather")
    incidents = load(spark, data_dir, "incident_records")
    calls = checkpoint_df(hourly_demand.hourly_calls(incidents, towns))
    end_date = start_date + dt.timedelta(days=days)
    forecast = hourly_demand.forecast(calls, towns, weather, start_date, end_date)
    return forecast.join(calls, ["town", "hour_start"], "left").select(
        "town", "hour_start", zeroifnull("observed").alias("observed"), "forecast"
    )
