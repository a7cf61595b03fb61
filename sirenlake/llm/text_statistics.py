"""Word, symbol and repetition counts used to check whether a text is prose."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sirenlake.llm.arrays import (
    GOLDEN_GAMMA,
    segment_ids,
    segment_positions,
    segment_sums,
)
from sirenlake.llm.words import WHITE_SPACE, Words, byte_class

STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

SYMBOLS = byte_class(b"#*$%&|<>")
CONTINUATION_BYTES = byte_class(bytes(range(0x80, 0xC0)))
WINDOW_WORDS = 3


def compute_statistics(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS_SCHEMA`` columns for a batch of texts and their words."""
    word_bytes = segment_sums(words.lengths, words.bounds)
    return {
        "n_words": words.per_text,
        "word_chars": word_bytes - words.bytes_per_text(CONTINUATION_BYTES),
        "n_symbols": words.bytes_per_text(SYMBOLS),
        "n_dup_lines": count_duplicate_lines(texts),
        "n_repeat_words": count_words_in_repeated_windows(words),
    }


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    text_ids = pc.list_parent_indices(split).to_numpy()
    line_ids = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(text_ids * len(lines) + line_ids).duplicated()
    has_word = pc.binary_length(pc.ascii_trim(lines, WHITE_SPACE)).to_numpy() > 0
    return np.bincount(text_ids[is_duplicate & has_word], minlength=len(texts))


def count_words_in_repeated_windows(words: Words) -> np.ndarray:
    """Count each text's words covered by a window of ``WINDOW_WORDS`` that repeats in that text."""
    *_, windows = words.ngram_hashes(WINDOW_WORDS)
    text_window_keys = windows * GOLDEN_GAMMA + segment_ids(words.bounds).astype(
        np.uint64
    )
    is_complete = segment_positions(words.bounds) >= WINDOW_WORDS - 1
    ends = np.flatnonzero(
        pd.Index(text_window_keys).duplicated(keep=False) & is_complete
    )
    covered = np.zeros(len(windows), bool)
    for offset in range(WINDOW_WORDS):
        covered[ends - offset] = True
    return segment_sums(covered, words.bounds)
