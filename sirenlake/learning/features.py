"""Helpers for building feature arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, zeroifnull


def numbers(*values: Column) -> Column:
    """Combine numeric and boolean columns into an array of doubles, replacing null with 0."""
    return array(*[zeroifnull(value.cast("double")) for value in values])


def one_hot_encode(value: Column, categories: Iterable) -> Column:
    """One-hot encode ``value`` over ``categories``. Unknown values encode as all zeros."""
    return array(*[value.eqNullSafe(category) for category in categories]).cast(
        "array<double>"
    )
