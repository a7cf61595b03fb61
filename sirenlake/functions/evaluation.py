"""Helpers for avoiding repeated evaluation of Spark expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so filtering on an expensive expression does not recompute it.

    Spark pushes a filter below a projection by inlining the expression at each reference. It does
    not do this for generators, and exploding a single-element array preserves the row count.
    """
    return explode(array(expr))
