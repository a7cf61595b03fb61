"""Predicting response time from the features available at dispatch."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exp,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from sirenlake.functions.clock import utc_hour
from sirenlake.functions.geo import SERVICE_AREA, km_from
from sirenlake.learning.features import one_hot_encode, numbers
from sirenlake.operators.marts import RESPONSE_COLUMN
from sirenlake.schemas import DOUBLE, schema
from sirenlake.sources.literals import create_literal_df
from sirenlake.vocabulary import RESPONSE_TARGET_MINUTES, SEVERITIES

# Non-positive response times have no logarithm, so training clamps them to one second.
MIN_RESPONSE_MINUTES = 1 / 60


@dataclass(frozen=True)
class ResponseTimeModel:
    """A regression of log response time on distance, hour, rain and severity.

    The log transform makes the multiplicative effects of traffic and rain additive. It also yields
    a typical response time rather than a mean skewed by the long tail. Fitting takes one pass.
    """

    stations: DataFrame
    fitted: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, incidents: DataFrame, stations: DataFrame) -> "ResponseTimeModel":
        """Fit the model, adding one synthetic row at the response target to support empty input."""
        seed_df = create_literal_df(
            incidents.sparkSession,
            [(RESPONSE_TARGET_MINUTES,)],
            schema(**{RESPONSE_COLUMN: DOUBLE}),
        )
        history = incidents.unionByName(seed_df, allowMissingColumns=True)
        train_df = _with_features(history, stations).select(
            "features",
            log(greatest(RESPONSE_COLUMN, lit(MIN_RESPONSE_MINUTES))).alias("label"),
        )
        regression = GeneralizedLinearRegression(family="gaussian", regParam=1e-3)
        return cls(stations, regression.fit(train_df))

    def predict(self, incidents: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` to every row, including rows with missing features."""
        scored = self.fitted.transform(_with_features(incidents, self.stations))
        return scored.select(
            *incidents.columns, exp("prediction").alias("predicted_minutes")
        )


def _with_features(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    origins = stations.select("station", struct("lat", "lon").alias("origin"))
    log_km = col("log_km")
    features = concat(
        numbers(log_km, log_km * log_km, log_km.isNull(), col("is_raining")),
        one_hot_encode(col("hour"), range(24)),
        one_hot_encode(col("severity"), SEVERITIES),
    )
    return (
        incidents.join(origins, "station", "left")
        .withColumn(
            "log_km", when(SERVICE_AREA.contains(), log1p(km_from(col("origin"))))
        )
        .withColumn("hour", utc_hour("ts_call"))
        .withColumn("features", array_to_vector(features))
    )
