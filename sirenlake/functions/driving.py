"""Ambulance travel-time model used for planning."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from sirenlake.functions.clock import utc_hour

# Road speeds in km/h by time of day, with adjustments for rain and road vs. straight-line distance.
RUSH_KMH = 16.0
DAY_KMH = 24.0
NIGHT_KMH = 34.0
RUSH_HOURS = (8, 9, 10, 11, 17, 18, 19, 20, 21)
NIGHT_HOURS = (23, 0, 1, 2, 3, 4, 5)
RAIN_SPEED_FACTOR = 0.65
ROAD_FACTOR = 1.4
MIN_DRIVE_MINUTES = 2.0

DRY_SPEEDS = (RUSH_KMH, DAY_KMH, NIGHT_KMH)


def dry_speed_kmh(departure_ts: Column | str) -> Column:
    hour = utc_hour(departure_ts)
    return (
        when(hour.isin(*RUSH_HOURS), RUSH_KMH)
        .when(hour.isin(*NIGHT_HOURS), NIGHT_KMH)
        .when(hour.isNotNull(), DAY_KMH)
    )


def weather_factor() -> Column:
    """Return the speed multiplier for the weather. A null ``is_raining`` is treated as dry."""
    return when(col("is_raining"), RAIN_SPEED_FACTOR).otherwise(1.0)


def speed_kmh(departure_ts: Column | str) -> Column:
    """Return the weather-adjusted speed for the departure hour."""
    return dry_speed_kmh(departure_ts) * weather_factor()


def driving_minutes(distance_km: Column, speed: Column) -> Column:
    """Estimate driving minutes from a straight-line distance; null if the distance is null."""
    minutes = distance_km * ROAD_FACTOR * 60 / speed
    return when(minutes < MIN_DRIVE_MINUTES, MIN_DRIVE_MINUTES).otherwise(minutes)


def km_covered(minutes: Column, speed: Column) -> Column:
    """Estimate the straight-line distance in km covered in ``minutes`` of driving."""
    return minutes * speed / (60 * ROAD_FACTOR)
