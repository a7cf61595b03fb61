"""Exact rounding for published metrics.

Alerts and rankings use rounded values, so a median of exactly 20.05 must always round to 20.1.
Floating point cannot guarantee that, so these helpers use integer arithmetic until the final step.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, nullifzero, rint, when


def hundredths(minutes: Column | str) -> Column:
    """Convert a two-decimal duration to integer hundredths of a minute."""
    minutes = col(minutes) if isinstance(minutes, str) else minutes
    return rint(minutes * 100).cast("long")


def rounded_ratio(numerator: Column, denominator: Column, places: int = 1) -> Column:
    """Divide an integer by a count, rounding half away from zero; return null if the count is 0."""
    scale = 10**places
    scaled_numerator = numerator.cast("decimal(24, 0)") * (2 * scale)
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return (
        call_function(
            "div", scaled_numerator + rounding_offset, nullifzero(denominator * 2)
        )
        / scale
    )


def percent(count: Column, total: Column, places: int = 1) -> Column:
    """Return ``count`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return rounded_ratio(count * 100, total, places)


def rounded_mean(minutes: Column | str) -> Column:
    """Aggregate two-decimal durations into their mean, rounded to one decimal place."""
    return rounded_ratio(F.sum(hundredths(minutes)), F.count(minutes) * 100)
