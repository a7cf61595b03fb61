"""Weather and calendar effects on demand.

Incidents are aggregated to counts first, so downstream data size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    month,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from sirenlake.functions.clock import explode_hours, utc_date, utc_hour, utc_weekday
from sirenlake.operators.marts import RESPONSE_COLUMN
from sirenlake.operators.quantiles import (
    MEDIAN,
    group_duration_histograms,
    quantile,
    tally,
)

# Demand planning model: a base hourly call rate, with multipliers for hours 0-23 and for rain.
BASE_CALLS_PER_HOUR = 10.0
HOUR_FACTORS = (
    0.55,
    0.45,
    0.40,
    0.35,
    0.35,
    0.45,
    0.60,
    0.90,
    1.20,
    1.15,
    1.05,
    1.00,
    1.05,
    1.00,
    1.00,
    1.05,
    1.20,
    1.40,
    1.45,
    1.40,
    1.30,
    1.15,
    0.95,
    0.75,
)
RAIN_DEMAND_FACTOR = 1.5

HEAT_SEASON_MONTHS = (4, 9)
HEAT_PEAK_HOURS = (11, 17)
FRIDAY, SATURDAY = 4, 5


def with_day_rain(df: DataFrame, weather: DataFrame, date_col: str) -> DataFrame:
    """Add the daily rain flag as ``day_rain``, which is null if the weather is unknown.

    The weather table has one row per date, so it is always small enough to broadcast.
    """
    daily_rain = weather.select(
        col("weather_date").alias(date_col), col("is_raining").alias("day_rain")
    )
    return df.join(broadcast(daily_rain), date_col, "left").select(
        *df.columns, "day_rain"
    )


def attach_weather(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each incident's reported rain flag with the daily flag for its call date."""
    reported = incidents.select(
        "incident_id",
        utc_date("ts_call").alias("call_date"),
        col("is_raining").alias("reported_rain"),
    )
    joined = with_day_rain(reported, weather, "call_date")
    return joined.withColumn("agrees", col("reported_rain") == col("day_rain"))


def with_regimes(incidents: DataFrame) -> DataFrame:
    """Add flags for the periods in which the distribution of incident types is known to shift."""
    hour = utc_hour("ts_call")
    is_heat_season = month(utc_date("ts_call")).between(*HEAT_SEASON_MONTHS)
    is_weekend = utc_weekday("ts_call").isin(FRIDAY, SATURDAY)
    return incidents.withColumns(
        {
            "heat_season": is_heat_season,
            "heat_peak": is_heat_season & hour.between(*HEAT_PEAK_HOURS),
            "weekend_night": is_weekend & ((hour >= 20) | (hour <= 2)),
        }
    )


def type_mix_by_regime(incidents: DataFrame) -> DataFrame:
    """Compute each incident type's count and percentage per combination of regime flags."""
    regime_keys = ["heat_season", "heat_peak", "weekend_night"]
    counts = with_regimes(incidents).groupBy(*regime_keys, "incident_type").count()
    totals = counts.groupBy(regime_keys).agg(F.sum("count").alias("total"))
    # Safe to broadcast: three boolean flags produce at most eight totals.
    return counts.join(broadcast(totals), regime_keys).select(
        *regime_keys,
        "incident_type",
        col("count").alias("incidents"),
        (col("count") * 100 / col("total")).alias("share_pct"),
    )


def demand_vs_expected(
    incidents: DataFrame,
    weather: DataFrame,
    base_rate: float = BASE_CALLS_PER_HOUR,
    hour_factors: Sequence[float] = HOUR_FACTORS,
) -> DataFrame:
    """Compare observed call counts with the planning model for every hour in the date range.

    ``expected_scaled`` is normalized to the observed total, so only the distributions differ.
    """
    join_keys = ["call_date", "call_hour"]
    counts = incidents.groupBy(
        utc_date("ts_call").alias("call_date"), utc_hour("ts_call").alias("call_hour")
    ).agg(count("*").alias("observed"))

    rain_factor = when(col("day_rain"), RAIN_DEMAND_FACTOR).otherwise(1.0)
    hour_factor = get(lit(list(hour_factors)), col("call_hour").cast("int"))
    expected = (
        _build_date_spine(incidents, weather)
        .withColumn("call_hour", explode_hours())
        .withColumn("expected", base_rate * hour_factor * rain_factor)
    )
    scale = col("all_calls") / expected.agg(F.sum("expected")).scalar()
    return expected.join(counts, join_keys, "left").select(
        *join_keys,
        zeroifnull("observed").alias("observed"),
        "expected",
        (col("expected") * scale).alias("expected_scaled"),
    )


def rain_impact(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each town's calls per day and median response time on rainy and dry days."""
    with_weather = with_day_rain(fact, weather, "event_date").filter(
        isnotnull("day_rain")
    )
    is_rainy = col("day_rain")
    is_dry = ~col("day_rain")
    day_count_aggs = struct(
        count_if(is_rainy).alias("rain"), count_if(is_dry).alias("dry")
    )
    day_counts = _build_date_spine(fact, weather).agg(day_count_aggs).scalar()
    stats = group_duration_histograms(
        with_weather, ["town"], RESPONSE_COLUMN, split_by=["day_rain"]
    ).agg(
        tally(is_rainy).alias("rain_calls"),
        tally(is_dry).alias("dry_calls"),
        quantile(MEDIAN, is_rainy).alias("rain_median_min"),
        quantile(MEDIAN, is_dry).alias("dry_median_min"),
    )
    return stats.select(
        "town",
        try_divide("rain_calls", day_counts["rain"]).alias("rain_calls_per_day"),
        try_divide("dry_calls", day_counts["dry"]).alias("dry_calls_per_day"),
        "rain_median_min",
        "dry_median_min",
    )


def _build_date_spine(incidents: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each date from the first call to the last, with its rain flag and the overall count."""
    date_range = sequence(utc_date(F.min("ts_call")), utc_date(F.max("ts_call")))
    summary = incidents.agg(date_range.alias("dates"), count("*").alias("all_calls"))
    date_spine = summary.select(explode("dates").alias("call_date"), "all_calls")
    return with_day_rain(date_spine, weather, "call_date")
