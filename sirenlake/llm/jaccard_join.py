"""Self-join of a corpus on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one node with a MinHash signature.
2. The Chosen Path search finds candidate pairs and dense buckets of mutually similar nodes.
3. ``verification`` compares the candidates' texts exactly and counts their links.
4. The connected components of the link graph form the clusters.

Every link is verified on the full texts, so there are no false positives; see ``ChosenPath`` for
the recall guarantee. Texts are lower-cased and split on whitespace. A text that is null or has no
words is never linked, even to an identical one. Otherwise, duplicate rows are linked to each other.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    zeroifnull,
)

from sirenlake.llm.arrays import to_binary_array
from sirenlake.llm.batches import measure_texts, sanitized_text
from sirenlake.llm.chosen_path import ChosenPath, find_candidates
from sirenlake.llm.identity import (
    document_key,
    might_contain_document,
    text_digest,
    exclude_documents,
)
from sirenlake.llm.shingles import minhash_signatures, shingle_hashes
from sirenlake.llm.verification import (
    TextComparator,
    assign_anchor_nodes,
    verify_candidate_links,
)
from sirenlake.operators.components import connected_components
from sirenlake.operators.joins import measure
from sirenlake.sources.storage import stored

SHINGLE_WORDS = 5


def find_similarity_clusters(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    ``n_links`` is the number of other rows with a similarity of at least ``search.similarity``.
    ``class_id`` is the smallest ID in the row's connected component, with nulls sorting first.
    """
    return _assign_clusters(docs, search, shingle_words).select(
        "document.doc_id", col("leader.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster, including any copies of its row."""
    clusters = _assign_clusters(docs, search, shingle_words)
    return exclude_documents(docs, clusters.filter(col("document") != col("leader")))


def _assign_clusters(
    docs: DataFrame, search: ChosenPath, shingle_words: int
) -> DataFrame:
    def compute_signatures(batch):
        shingles, bounds = shingle_hashes(batch["text"], shingle_words)
        tokens = minhash_signatures(shingles, bounds, search.tokens, search.seed)
        return {"has_words": np.diff(bounds) > 0, "tokens": to_binary_array(tokens)}

    texts = docs.select(document_key(), text_digest(), sanitized_text())
    signatures = stored(
        measure_texts(texts, compute_signatures, "has_words boolean, tokens binary")
    )
    nodes = stored(
        signatures.filter("has_words")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min("document").alias("document"),
            any_value("tokens").alias("tokens"),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    pairs, dense_buckets = find_candidates(nodes.select("node", "tokens"), search)
    candidates = stored(
        assign_anchor_nodes(pairs, dense_buckets).join(
            nodes.select("node", "document", "copies"), "node"
        )
    )
    candidate_texts = (
        texts.filter(might_contain_document(candidates))
        .select("document", "text")
        .distinct()
    )
    candidates = candidates.join(candidate_texts, "document").drop("document")
    comparator = TextComparator(search.similarity, shingle_words)
    links = stored(verify_candidate_links(candidates, pairs, dense_buckets, comparator))

    duplicates = measure(_summarize_duplicate_texts(nodes, links))
    return duplicates.joined_to(
        signatures.select("document", "digest"), ["digest"], "left"
    ).select(
        "document",
        coalesce("leader", "document").alias("leader"),
        zeroifnull("n_links").alias("n_links"),
    )


def _summarize_duplicate_texts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the cluster ``leader`` and ``n_links`` per ``digest`` with exact or near duplicates."""
    symmetric_edges = links.select("node", "root").union(links.select("root", "node"))
    components = connected_components(symmetric_edges.toDF("node", "neighbour"))
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node")
    )
    duplicates = stored(
        nodes.join(link_counts, "node", "left")
        .select(
            "digest",
            "document",
            coalesce("root", "node").alias("root"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )
        .filter(col("n_links") > 0)
    )
    leaders = duplicates.groupBy("root").agg(F.min("document").alias("leader"))
    return (
        measure(leaders)
        .joined_to(duplicates, ["root"])
        .select("digest", "leader", "n_links")
    )
