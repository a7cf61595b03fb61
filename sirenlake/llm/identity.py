"""Document keys that tolerate null or duplicate IDs, and helpers for filtering by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, sha2, struct, unhex, xxhash64

from sirenlake.llm.bloom import membership_test


def text_digest() -> Column:
    """Return the SHA-256 digest of the text's bytes, treating null as empty."""
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def document_key() -> Column:
    """Return the composite key that identifies a document: its ID and a hash of its text."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")


def might_contain_document(doc_keys: DataFrame) -> Column:
    """Return a predicate testing whether ``document`` is in ``doc_keys``, with rare false positives."""
    key = xxhash64("document")
    return membership_test(doc_keys.select(key.alias("key")))(key)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``document`` column of ``excluded``, which is read twice.

    Only rows that match a Bloom filter of the excluded keys are shuffled for the join.
    """
    keyed = docs.select(struct("*").alias("row"), document_key())
    might_match = might_contain_document(excluded)
    false_positives = keyed.filter(might_match).join(
        excluded.select("document"), "document", "left_anti"
    )
    return keyed.filter(~might_match).unionByName(false_positives).select("row.*")
