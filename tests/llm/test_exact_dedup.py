import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from sirenlake.llm.bloom import (
    MAX_FILTER_BYTES,
    BloomFilter,
    find_candidate_duplicate_keys,
)
from sirenlake.llm.exact_dedup import drop_duplicates, mark_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import sort_rows, physical_plan, collect_sorted_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *[(i, "hot" if i % 3 == 0 else f"text {i % 200}") for i in range(300)],
    *[(300, "Hot"), (301, "hot "), (None, "hot")],
]

parametrize_filter_sizes = pytest.mark.parametrize(
    "filter_bytes", [MAX_FILTER_BYTES, 8], ids=["roomy", "full"]
)


def group_ids_by_text() -> dict[str, list]:
    """Group document IDs by text. The last ID in each group is the one deduplication keeps."""
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        groups[text or ""].append(doc_id)
    return groups


@parametrize_filter_sizes
def test_marks_every_row_with_its_duplicate_group(spark, filter_bytes):
    expected = [
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            hashlib.sha256(text.encode()).digest(),
        )
        for text, ids in group_ids_by_text().items()
        for doc_id in ids
    ]
    assert collect_sorted_rows(
        mark_duplicates(documents(spark, ROWS), filter_bytes)
    ) == sort_rows(expected)


@parametrize_filter_sizes
def test_keeps_one_row_per_text_and_preserves_columns(spark, filter_bytes):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_duplicates(docs, filter_bytes)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and {row.key for row in rows} == {
        "theirs"
    }
    expected = [(ids[-1], text) for text, ids in group_ids_by_text().items()]
    assert sort_rows((row.doc_id, row.text or "") for row in rows) == sort_rows(
        expected
    )


def test_unique_rows_are_not_shuffled(spark):
    plan_lines = (
        physical_plan(drop_duplicates(documents(spark, ROWS)))
        .partition("\n\n")[0]
        .splitlines()
    )
    unique_branch = [line for line in plan_lines if line.lstrip().startswith(":")]
    assert unique_branch and not any("Exchange" in line for line in unique_branch)


def test_sharded_filter_finds_all_duplicates_with_few_false_positives(spark):
    keys_df = spark.range(0, 50_500, 1, 4).select(
        xxhash64(col("id") % 50_000).alias("key")
    )
    candidates = set(
        find_candidate_duplicate_keys(keys_df, keys_per_shard=7000).collect()
    )
    duplicates = set(
        keys_df.groupBy("key").count().filter("count > 1").select("key").collect()
    )
    assert len(duplicates) == 500 and duplicates <= candidates and len(candidates) < 600


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.arange(-50_000, 50_000)
    bloom = BloomFilter(np.zeros(BloomFilter.words_for(len(keys)), np.int64))
    bloom.add(keys)
    assert bloom.might_contain(keys).all()
    assert bloom.might_contain(keys + len(keys)).mean() < 0.003


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert mark_duplicates(empty_df).count() == drop_duplicates(empty_df).count() == 0
