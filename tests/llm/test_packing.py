import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from sirenlake.llm import packing
from sirenlake.llm.tokenizing import (
    TextEncoder,
    WordEncoder,
    get_encoder,
    read_tokenizer,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import sort_rows, collect_sorted_rows

END, CAPACITY = 2, 64
FRAGMENTS = [
    *"   \n\t\r'.1aé語😀\xa0\u2003\u3000\x85\x1c",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return get_encoder(read_tokenizer())


def assert_bins_contiguous(lengths, bins, offsets, capacity: int) -> int:
    """Assert that each bin is contiguous from offset 0 and within capacity; return the bin count."""
    bin_sizes = defaultdict(int)
    for bin_id, offset, length in sorted(zip(bins, offsets, lengths, strict=True)):
        assert offset == bin_sizes[bin_id]
        bin_sizes[bin_id] += length
    assert max(bin_sizes.values(), default=0) <= capacity
    return len(bin_sizes)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
def test_word_encoder_matches_tokenizer(encoder, plain_ids, texts):
    assert isinstance(encoder, WordEncoder)
    encoded = encoder.encode(pa.array(["left out", *texts]).slice(1))
    assert encoded.to_pylist() == list(map(plain_ids, texts))


def test_word_encoder_matches_tokenizer_across_code_points(encoder, plain_ids):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"a{c}'s 1{c}\n\n{c}" for c in batch)
        for batch in batched(characters, 500)
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(plain_ids, texts))


@pytest.mark.parametrize("run", [" ", "x"], ids=["blanks", "letters"])
def test_encodes_long_character_run_without_truncation(encoder, plain_ids, run):
    texts = [f"{prose(1)}{run * 1_100_000}end <|endoftext|>", "", prose(2)]
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_text_encoder():
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    encoder = get_encoder(tokenizer_json)
    text = "Two  Words"
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert isinstance(encoder, TextEncoder)
    assert encoder.encode(pa.array([text, ""])).to_pylist() == [expected, []]


def test_pairs_large_items_and_uses_best_fit_for_small_items():
    lengths = [70, 55, 45, 40, 35, 30, 25, 20]
    bins, offsets = packing.assign_bins(np.array(lengths), 100)
    assert bins == [0, 1, 1, 2, 2, 0, 2, 3]
    assert offsets == [0, 0, 55, 0, 40, 70, 75, 0]


@given(st.lists(st.integers(11, 30), max_size=9))
def test_large_items_use_optimal_bin_count(lengths):
    @cache
    def compute_min_bins(items: tuple) -> int:
        if not items:
            return 0
        first, *rest = items
        candidate_indices = [i for i, other in enumerate(rest) if first + other <= 30]
        remainders = [rest[:i] + rest[i + 1 :] for i in candidate_indices]
        return 1 + min(
            compute_min_bins(tuple(remaining)) for remaining in [rest, *remainders]
        )

    assignments = packing.assign_bins(np.array(lengths, int), 30)
    assert assert_bins_contiguous(lengths, *assignments, 30) == compute_min_bins(
        tuple(lengths)
    )


@pytest.mark.parametrize("length", [0, 31, np.nan])
def test_rejects_invalid_item_length(length):
    with pytest.raises(ValueError, match="from 1 to 30"):
        packing.assign_bins(np.array([5, length]), 30)


def test_grouped_packing_is_near_optimal_on_sorted_input(spark):
    rng = random.Random(1)
    lengths = sorted(
        min(round(rng.lognormvariate(5.5, 0.9)) + 1, 1024) for _ in range(8000)
    )
    pieces_df = spark.createDataFrame(pa.table({"length": lengths})).withColumn(
        "offset", lit("old")
    )
    runs = [
        collect_sorted_rows(packing.pack(pieces_df, pieces_per_group=1000))
        for _ in range(2)
    ]
    num_bins = assert_bins_contiguous(*zip(*runs[0], strict=True), 1024)
    assert sorted(length for length, _, _ in runs[0]) == lengths and runs[0] == runs[1]
    assert num_bins <= 1.005 * sum(lengths) / 1024


def test_packing_preserves_all_tokens_and_splits_only_long_documents(spark, plain_ids):
    boundary_rows = [
        (i, " the" * num_words) for i, num_words in enumerate([62, 63, 64, 127])
    ]
    rows = [*EDGE_CASE_ROWS, *boundary_rows, *[(i, prose(i, i)) for i in range(4, 60)]]
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = np.array([*plain_ids(text), END], "<u4")
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -CAPACITY))):
            start = max(end - CAPACITY, 0)
            expected.append(
                (doc_id, piece, start, end - start, token_ids[start:end].tobytes())
            )

    packed_df = packing.pack(
        packing.tokenize_and_split(documents(spark, rows), END, CAPACITY), CAPACITY
    )

    pieces = packed_df.collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    assert_bins_contiguous(
        *zip(*[(p.length, p.sequence_id, p.offset) for p in pieces]), CAPACITY
    )
    sequences_by_id = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences_by_id[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
    piece_counts = Counter(piece.doc_id for piece in pieces)
    assert [piece_counts[doc_id] for doc_id, _ in boundary_rows] == [1, 1, 2, 2]


def test_empty_input_returns_no_sequences(spark):
    packed_df = packing.pack(packing.tokenize_and_split(documents(spark, []), END))
    assert packing.assemble_sequences(packed_df).count() == 0
