"""Word shingling, MinHash signatures and exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sirenlake.llm.arrays import mix, segment_ids, segment_positions
from sirenlake.llm.words import Words

# Maximum number of entries in each 0/1 incidence matrix used to count intersections.
MATRIX_ENTRIES = 2**22


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased word shingles and their offsets per text.

    A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
    """
    words = Words.of(pc.utf8_lower(texts))
    *_, hashes = words.ngram_hashes(shingle_words)
    first_end = np.minimum(words.per_text, shingle_words) - 1
    shingle_ends = np.flatnonzero(
        segment_positions(words.bounds) >= np.repeat(first_end, words.per_text)
    )
    return hashes[shingle_ends], np.searchsorted(shingle_ends, words.bounds)


def minhash_signatures(
    shingles: np.ndarray, bounds: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return each text's 32-bit MinHash values under ``count`` random permutations.

    The probability that two texts match in a given column equals their Jaccard similarity.
    """
    signatures = np.zeros((count, len(bounds) - 1), np.uint32)
    non_empty = np.flatnonzero(np.diff(bounds))
    values = (mix(shingles) >> 32).astype(np.uint32) | 1
    permuted = np.empty_like(values)
    multipliers = mix(mix(np.array([seed])) + np.arange(count, dtype=np.uint64)).astype(
        np.uint32
    )
    for column, multiplier in zip(signatures, multipliers | 1, strict=True):
        np.multiply(values, multiplier, out=permuted)
        column[non_empty] = np.minimum.reduceat(permuted, bounds[non_empty])
    # A product of odd numbers is always odd, so the lowest bit carries no information.
    return (signatures >> 1).T.view(np.int32)


def similarities(
    shingles: np.ndarray, bounds: np.ndarray, rows: slice, columns: slice
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities of the texts in ``rows`` and ``columns``."""
    num_texts = len(bounds) - 1
    shingle_ids = (
        pa.array(shingles).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    entries = np.sort(shingle_ids * num_texts + segment_ids(bounds))
    shingle_ids, text_ids = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], num_texts
    )
    sizes = np.bincount(text_ids, minlength=num_texts)

    def doc_frequency(text_range: slice) -> np.ndarray:
        in_range = (text_ids >= text_range.start) & (text_ids < text_range.stop)
        return np.bincount(shingle_ids[in_range], minlength=len(shingles))

    is_shared = (
        (doc_frequency(rows) > 0)
        & (doc_frequency(columns) > 0)
        & (doc_frequency(slice(0, num_texts)) > 1)
    )
    text_ids, shared_ids = (
        text_ids[is_shared[shingle_ids]],
        (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]],
    )
    intersections = np.zeros((len(sizes[rows]), len(sizes[columns])))
    chunk_size = max(MATRIX_ENTRIES // num_texts, 1)
    for start in range(0, is_shared.sum(), chunk_size):
        chunk = slice(*np.searchsorted(shared_ids, [start, start + chunk_size]))
        incidence = np.zeros((num_texts, shared_ids[chunk][-1] - start + 1), np.float32)
        incidence[text_ids[chunk], shared_ids[chunk] - start] = 1
        intersections += incidence[rows] @ incidence[columns].T
    return intersections / (sizes[rows, None] + sizes[columns] - intersections)
