"""Calendar fields and durations in UTC.

They are computed from epoch time, so results do not depend on the session's time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    explode,
    floor,
    get,
    lit,
    pmod,
    rint,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return floor(pmod(unix_seconds(ts), SECONDS_PER_DAY) / SECONDS_PER_HOUR)


def utc_month(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC month."""
    return midnight(trunc(utc_date(ts), "month"))


def utc_weekday(ts: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(utc_date(ts))


def weekday_name(ts: Column | str) -> Column:
    return get(lit(WEEKDAYS), utc_weekday(ts))


def midnight(day: Column | dt.date) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(lit(day)).cast("long") * SECONDS_PER_DAY)


def explode_hours() -> Column:
    """Generate one row for each hour from 0 to 23."""
    return explode(sequence(lit(0).cast("long"), lit(23)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds, truncating both timestamps first (e.g. 00.9 to 01.1 returns 1)."""
    return unix_seconds(end) - unix_seconds(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return ``seconds_between`` in minutes, rounded to two decimal places.

    A second is 5/3 of a hundredth of a minute, so there are no rounding ties and ``rint`` is exact.
    """
    return rint(seconds_between(start, end) * (5 / 3)) / 100
