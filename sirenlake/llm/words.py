"""Tokenize and hash batches of texts without creating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from sirenlake.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_from_lengths,
    mix,
    segment_ids,
    segment_positions,
    previous,
)
from sirenlake.llm.batches import set_default_arrow_batch_size

WHITE_SPACE = " \t\n\v\f\r"


def byte_class(members: bytes, negated: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in the class to 1 and all others to 0."""
    return bytes((byte in members) != negated for byte in range(256))


NOT_WHITE_SPACE = byte_class(WHITE_SPACE.encode(), negated=True)

# A word's shape encodes which of these byte classes it contains and which length thresholds it
# reaches. Non-ASCII characters count as lowercase letters. Words containing any other byte, which
# are rare in prose, all share the last shape.
SHAPE_KINDS = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:!?'\"()-",
)
SHAPE_LENGTHS = (3, 6, 10)
NUM_SHAPES = 2 ** len(SHAPE_KINDS) * (len(SHAPE_LENGTHS) + 1) + 1

_KIND_BITS = bytes(
    in_word << [*(byte in kind for kind in SHAPE_KINDS), True].index(True)
    for byte, in_word in enumerate(NOT_WHITE_SPACE)
)
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges into a UTF-8 buffer."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Tokenize texts into maximal runs of ``word_bytes``. The texts must not be null."""
        # Padding separates the texts and makes an 8-byte read safe from any offset in a word.
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), " " * 8, "")
        text_bounds = bounds_from_lengths(pc.binary_length(padded).to_numpy())
        data = padded.buffers()[2].slice(0, text_bounds[-1]).to_pybytes()
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = edges[::2].copy()
        bounds = np.searchsorted(starts, text_bounds)
        return cls(data, text_bounds, starts, edges[1::2] - starts, bounds)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def bytes_per_text(self, class_table: bytes) -> np.ndarray:
        """Count each text's bytes in a byte class, which must exclude the space used as padding."""
        offsets = np.flatnonzero(np.frombuffer(self.data.translate(class_table), bool))
        return np.diff(np.searchsorted(offsets, self.text_bounds))

    def shapes(self) -> np.ndarray:
        """Return each word's shape id, below ``NUM_SHAPES``, to distinguish ``Word.`` from ``w0rd###``."""
        kind_bits = np.frombuffer(self.data.translate(_KIND_BITS), np.uint8)
        shapes = np.bitwise_or.reduceat(kind_bits, self.starts) * np.uint8(
            len(SHAPE_LENGTHS) + 1
        )
        for length in SHAPE_LENGTHS:
            shapes += self.lengths >= length
        return np.minimum(shapes, NUM_SHAPES - 1).astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word, stable across batches."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=1
        )

        def read_chunks(starts, lengths):
            return uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]

        state = (
            read_chunks(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        tail_bounds = bounds_from_lengths((self.lengths[long_words] - 1) // 8)
        word_indices = long_words[segment_ids(tail_bounds)]
        offsets = 8 * segment_positions(tail_bounds) + 8
        tail_chunks = read_chunks(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        state[long_words] += np.add.reduceat(
            mix(tail_chunks ^ mix(offsets)), tail_bounds[:-1]
        )
        return mix(state)

    def ngram_hashes(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each word, for n from 1 to ``order``.

        N-grams near the start of a text are truncated to the available words.
        """
        ngrams = unigrams = self.hashes
        yield ngrams
        for _ in range(order - 1):
            ngrams = previous(ngrams, self.bounds) * GOLDEN_GAMMA + unigrams
            yield ngrams


def word_count(text: Column) -> Column:
    """Count the whitespace-separated words in a text, which must not be null."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        chunks = [texts.slice(start, 512) for start in range(0, len(texts), 512)]
        return pa.array(np.concatenate([Words.of(chunk).per_text for chunk in chunks]))

    set_default_arrow_batch_size(SparkSession.active())
    return count_words(text)
