"""Exact deduplication by two-pass Bloom filtering.

The first pass finds hashes that may be duplicated. In the second, rows with any other hash pass
straight through, and only the candidate duplicates are shuffled and compared by SHA-256. Duplicates
are combined map-side before either shuffle, which tolerates heavy skew, such as one text making up
a third of the table.

Texts are compared byte for byte, with null treated as empty. Among duplicates, the row with the
largest ``doc_id`` is kept, and null IDs sort first. Texts are hashed in full regardless of length,
other columns are ignored, and empty input produces empty output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    lit,
    max_by,
    struct,
    xxhash64,
)

from sirenlake.llm.bloom import (
    MAX_FILTER_BYTES,
    membership_test,
    find_candidate_duplicate_keys,
)
from sirenlake.llm.identity import text_digest
from sirenlake.operators.joins import measure
from sirenlake.sources.storage import stored


def mark_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Rows with the same ID and text are each counted and returned, with the same ``kept`` value.
    The texts are read once; both passes run over their digests.
    """
    digests = stored(docs.select("doc_id", text_digest()))
    keyed = digests.withColumn("key", xxhash64("digest"))
    unique, candidates = _split_candidate_duplicates(keyed, max_filter_bytes)
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    marked = singletons.unionByName(measure(groups).joined_to(candidates, ["digest"]))
    is_kept = equal_null("doc_id", "keep_id").alias("kept")
    return marked.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def drop_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns."""
    key = xxhash64(coalesce("text", lit(""))).alias("key")
    keyed = docs.select(struct("*").alias("row"), "doc_id", "text", key)
    unique, candidates = _split_candidate_duplicates(keyed, max_filter_bytes)
    deduped = candidates.groupBy(text_digest()).agg(
        max_by("row", struct("doc_id")).alias("row")
    )
    return unique.select("row.*").union(deduped.select("row.*"))


def _split_candidate_duplicates(
    keyed: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique ``key`` and candidate duplicates."""
    is_candidate = membership_test(
        find_candidate_duplicate_keys(keyed), max_filter_bytes
    )(col("key"))
    return keyed.filter(~is_candidate), keyed.filter(is_candidate)
