"""Fuzzy matching of misspelt names against a reference list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode_outer,
    isnotnull,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from sirenlake.functions.labels import normalize_text


def spelling_repairs(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Return each spelling missing from ``reference_df``, with its row count and suggested name.

    Marts group by exact name, so each spelling variant is ranked as a separate town. A name is
    suggested if it is the unique closest match and within an edit distance of one, ignoring case,
    accents and surrounding whitespace. Names one edit apart become equal after deleting at most
    one character from each (symmetric delete), which allows an equi-join instead of a cross join.
    """
    names = reference_df.select(
        col(column).alias("name"), normalize_text(column).alias("plain_name")
    )
    unmatched = (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("rows"))
        .join(reference_df, column, "left_anti")
        .select(
            col(column).alias("spelling"), "rows", normalize_text(column).alias("plain")
        )
    )
    within_max_length = (
        length("plain") <= names.agg(F.max(length("plain_name"))).scalar() + 1
    )
    matches = (
        unmatched.withColumn("plain", when(within_max_length, col("plain")))
        .withColumn("stub", _deletion_hashes("plain"))
        .join(names.withColumn("stub", _deletion_hashes("plain_name")), "stub", "left")
        .withColumn("edits", levenshtein("plain", "plain_name"))
    )

    def find_unique_match(max_edits: int) -> Column:
        name = when(col("edits") <= max_edits, col("name"))
        return when(F.min(name) == F.max(name), F.min(name))

    suggestion = coalesce(find_unique_match(0), find_unique_match(1))
    return matches.groupBy("spelling", "rows").agg(
        suggestion.alias("suggestion"),
        when(suggestion.isNotNull(), F.min("edits")).cast("long").alias("edits"),
    )


def _deletion_hashes(column: str) -> Column:
    """Explode a string into distinct hashes of itself and its single-character deletions."""
    positions = sequence(lit(1), length(column) + 1)
    hashes = transform(
        positions, lambda pos: xxhash64(overlay(column, lit(""), pos, 1))
    )
    return explode_outer(array_distinct(hashes))
