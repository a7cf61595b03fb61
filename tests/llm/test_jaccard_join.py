from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sirenlake.llm import jaccard_join, shingles, verification
from sirenlake.llm.arrays import to_list_array, mix
from sirenlake.llm.chosen_path import ChosenPath, find_candidates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


TEXTS = [
    *[prose(i) for i in range(100)],
    *[replace_random_words(prose(i), 1 + i % 4, i) for i in range(60)],
    *[prose(0)] * 80,
    prose(1).upper().replace(" ", "\t"),
    # A dense cluster of near-duplicates, and many unrelated texts that share a long passage.
    *[replace_random_words(prose(500, 200), i % 4, i) for i in range(200)],
    *[f"{prose(600, 60)} {prose(i, 60)}" for i in range(700, 850)],
    # Similarities of exactly 0.8 and just below, and a transitive chain whose ends are disjoint.
    *[make_numbered_words(0, end) for end in (54, 44, 35)],
    *[make_numbered_words(start, start + 100) for start in range(1000, 1120, 10)],
    replace_random_words(prose(-9, 60_000), 300, 1),
    "LONE",
]
ROWS = [*enumerate(TEXTS), *[row[:2] for row in EDGE_CASE_ROWS]]


def shingle_set(text: str | None) -> set:
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard(a: set, b: set) -> float:
    intersection_size = len(a & b)
    return intersection_size and intersection_size / (
        len(a) + len(b) - intersection_size
    )


@pytest.fixture(scope="module")
def brute_force():
    """Return each row's document ID, cluster ID and degree, computed by comparing all pairs."""
    shingle_sets = [shingle_set(text) for _, text in ROWS]
    clusters = [{i} for i in range(len(ROWS))]
    degrees = Counter()
    for a, b in combinations(range(len(ROWS)), 2):
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8:
            degrees.update([a, b])
            if clusters[a] is not clusters[b]:
                clusters[a] |= clusters[b]
                for member in clusters[b]:
                    clusters[member] = clusters[a]
    member_ids = [[ROWS[member][0] for member in members] for members in clusters]
    cluster_ids = [None if None in ids else min(ids) for ids in member_ids]
    return [(doc_id, cluster_ids[i], degrees[i]) for i, (doc_id, _) in enumerate(ROWS)]


def test_clusters_and_degrees_match_brute_force(spark, brute_force):
    clusters = jaccard_join.find_similarity_clusters(documents(spark, ROWS))
    assert collect_sorted_rows(clusters) == sort_rows(brute_force)


def test_oversized_buckets_and_candidate_groups_match_brute_force(
    spark, brute_force, monkeypatch
):
    monkeypatch.setattr(verification, "CELL_BYTES", 50_000)
    search = ChosenPath(small_bucket=8, task_bucket=60, max_depth=3, recall=0.9999)
    clusters = jaccard_join.find_similarity_clusters(documents(spark, ROWS), search)
    assert collect_sorted_rows(clusters) == sort_rows(brute_force)


def test_large_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(verification, "similarities", None)
    near_duplicates = [
        (i, replace_random_words(text, 1, i))
        for i, text in enumerate([prose(1, 150)] * 6000)
    ]
    unique_rows = [(i, prose(i)) for i in range(6000, 6100)]
    clusters = jaccard_join.find_similarity_clusters(
        documents(spark, near_duplicates + unique_rows)
    )
    expected = [(i, 0, 5999) for i, _ in near_duplicates] + [
        (i, i, 0) for i, _ in unique_rows
    ]
    assert collect_sorted_rows(clusters) == sort_rows(expected)


def test_recursive_bucket_splitting_does_not_rescan_input(spark):
    texts = [f"{prose(0, 80)} {prose(i, 20)}" for i in range(1, 300)]
    signatures = shingles.minhash_signatures(
        *shingles.shingle_hashes(pa.array(texts), 5), 64, 0
    )
    signatures_df = spark.createDataFrame(
        pa.table({"node": range(len(texts)), "tokens": to_list_array(signatures)})
    )

    def count_rows_read(max_depth: int) -> int:
        rows_read = spark.sparkContext.accumulator(0)

        def track_reads(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        search = ChosenPath(
            recall=0.9999, max_depth=max_depth, small_bucket=8, task_bucket=20
        )
        _, candidate_groups = find_candidates(
            signatures_df.mapInArrow(track_reads, signatures_df.schema), search
        )
        assert candidate_groups.count() > 0
        return rows_read.value

    assert count_rows_read(max_depth=3) == count_rows_read(max_depth=1)


def test_keeps_smallest_id_in_each_cluster(spark, brute_force):
    docs = documents(spark, ROWS)
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (doc_id, "theirs")
        for doc_id, cluster_id, _ in brute_force
        if doc_id == cluster_id
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "node") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.find_similarity_clusters(documents(spark, [])).count() == 0


def test_repetitions_reach_target_recall_for_threshold_pairs_at_max_depth():
    search, num_pairs = ChosenPath(recall=0.9), 2000
    texts = [
        make_numbered_words(i * 100, i * 100 + end)
        for i in range(num_pairs)
        for end in (54, 44)
    ]
    signatures = shingles.minhash_signatures(
        *shingles.shingle_hashes(pa.array(texts), 5), search.tokens, 0
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)

    row_indices = np.repeat(np.arange(len(texts)), search.repetitions)
    buckets = mix(
        row_indices // 2 * 1000 + np.arange(len(row_indices)) % search.repetitions
    )
    for _ in range(search.max_depth):
        buckets, row_indices = search.children(buckets, row_indices, signatures)
    shares_bucket = np.isin(buckets, buckets[row_indices % 2 == 0]) & (
        row_indices % 2 == 1
    )
    assert 0.89 <= len(set(row_indices[shares_bucket])) / num_pairs <= 0.97
    assert ChosenPath(recall=0.99).repetitions > search.repetitions


def run_bucket_search(texts: list[str]) -> pa.Table:
    search = ChosenPath()
    signatures = shingles.minhash_signatures(
        *shingles.shingle_hashes(pa.array(texts), 5), search.tokens, 0
    )
    members = {
        "bucket": [7] * len(texts),
        "node": range(len(texts)),
        "tokens": to_list_array(signatures),
    }
    return search.finish(pa.table(members), 1)


def test_dense_cluster_emits_one_row_per_member_instead_of_per_pair():
    candidates = run_bucket_search(
        [replace_random_words(prose(1, 300), 1, i) for i in range(1000)]
    )
    assert candidates["crowd"].to_pylist() == [7] * 1000


def test_texts_sharing_only_a_passage_produce_no_candidates():
    assert (
        len(run_bucket_search([f"{prose(0, 40)} {prose(i)}" for i in range(1, 1000)]))
        == 0
    )


def test_similarities_are_exact_when_computed_in_chunks(monkeypatch):
    monkeypatch.setattr(shingles, "MATRIX_ENTRIES", 50)
    texts = [
        prose(1),
        prose(1) * 2,
        replace_random_words(prose(1), 9, 0),
        prose(2),
        "a b",
        "A  b",
    ]
    hashed_shingles = shingles.shingle_hashes(pa.array(texts), 5)
    shingle_sets = list(map(shingle_set, texts))
    matrix = shingles.similarities(*hashed_shingles, slice(0, 6), slice(0, 6))
    for a, b in combinations(range(6), 2):
        assert matrix[a, b] == matrix[b, a] == jaccard(shingle_sets[a], shingle_sets[b])
    assert (
        shingles.similarities(*hashed_shingles, slice(0, 2), slice(2, 6))
        == matrix[:2, 2:]
    ).all()
