"""Forecasting calls per town and hour."""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    date_add,
    date_sub,
    explode,
    floor,
    lit,
    sequence,
    size,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from sirenlake.functions.clock import (
    SECONDS_PER_HOUR,
    midnight,
    utc_date,
    utc_hour,
    utc_weekday,
)
from sirenlake.learning.features import one_hot_encode, numbers
from sirenlake.operators.demand import with_day_rain
from sirenlake.sources.storage import checkpoint_df

# Additive smoothing of each town's call count, so a town with no history gets a nonzero forecast.
PRIOR_CALLS = 0.5
HOUR = dt.timedelta(hours=1)


def hourly_calls(incidents: DataFrame, towns: DataFrame) -> DataFrame:
    """Count ``observed`` calls per listed town and ``hour_start``, omitting hours with no calls."""
    epoch_hour = floor(unix_seconds("ts_call") / SECONDS_PER_HOUR)
    return (
        incidents.withColumn(
            "hour_start", timestamp_seconds(epoch_hour * SECONDS_PER_HOUR)
        )
        .groupBy("town", "hour_start")
        .agg(count("*").alias("observed"))
        .join(towns, "town", "left_semi")
    )


def forecast(
    calls: DataFrame,
    towns: DataFrame,
    weather: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Forecast calls for every town and hour from ``start_date`` to ``end_date`` (exclusive).

    Only the ``hourly_calls`` before ``start_date`` are used. Most towns have too few calls to
    estimate their own seasonality, so a Poisson regression fits citywide demand on hour, weekday
    and rain, and each town is allocated its historical share.
    """
    history = calls.filter(col("hour_start") < midnight(start_date))
    hours = _explode_hour_range(midnight(start_date), midnight(end_date))
    city_forecast = _fit_city_model(history, weather, start_date).transform(
        _with_features(calls.sparkSession.range(0, 1, 1, 1).select(hours), weather)
    )

    town_totals = history.groupBy("town").agg(F.sum("observed").alias("calls"))
    weights = towns.join(town_totals, "town", "left").select(
        "town", (zeroifnull("calls") + PRIOR_CALLS).alias("weight")
    )
    share = col("weight") / weights.agg(F.sum("weight")).scalar()
    # The city's forecast has one row per hour of the period, so it is safe to broadcast.
    return (
        weights.select("town", share.alias("share"))
        .select("*", hours)
        .join(broadcast(city_forecast.select("hour_start", "prediction")), "hour_start")
        .select(
            "town", "hour_start", (col("share") * col("prediction")).alias("forecast")
        )
    )


def _fit_city_model(history: DataFrame, weather: DataFrame, end_date: dt.date):
    """Fit on all 24 hours of each day with calls, or of the last day if the history is empty.

    A full day with no calls citywide is treated as missing data rather than zero demand.
    """
    hourly_totals = history.groupBy("hour_start").agg(F.sum("observed").alias("label"))
    call_dates = collect_set(utc_date("hour_start"))
    days = when(size(call_dates) > 0, call_dates).otherwise(
        array(date_sub(lit(end_date), 1))
    )
    day = col("day")
    all_hours = (
        hourly_totals.agg(days.alias("days"))
        .select(explode("days").alias("day"))
        .select(_explode_hour_range(midnight(day), midnight(date_add(day, 1))))
    )
    train_df = _with_features(
        all_hours.join(hourly_totals, "hour_start", "left").fillna(0), weather
    )
    regression = GeneralizedLinearRegression(family="poisson", regParam=1e-3, tol=1e-3)
    return regression.fit(checkpoint_df(train_df.select("features", "label")))


def _explode_hour_range(start: Column, end: Column) -> Column:
    return explode(sequence(start, end - HOUR, lit(HOUR))).alias("hour_start")


def _with_features(hours: DataFrame, weather: DataFrame) -> DataFrame:
    features = concat(
        one_hot_encode(col("hour"), range(24)),
        one_hot_encode(col("weekday"), range(7)),
        numbers(col("day_rain")),
    )
    date_parts = {"date": utc_date, "hour": utc_hour, "weekday": utc_weekday}
    df = hours.withColumns(
        {name: extract("hour_start") for name, extract in date_parts.items()}
    )
    return with_day_rain(df, weather, "date").withColumn(
        "features", array_to_vector(features)
    )
