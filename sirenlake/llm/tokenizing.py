"""Encode batches of texts as token ids using a ``tokenizers`` definition file."""

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from sirenlake.llm.arrays import bounds_from_lengths
from sirenlake.llm.words import byte_class

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pattern a byte-level pre-tokenizer uses to split text before BPE merges are applied.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# All possible UTF-8 lead bytes of whitespace and control characters.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to the byte-level BPE in ``TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def get_encoder(definition: str) -> "TextEncoder | WordEncoder":
    """Return the fastest encoder compatible with the definition. It adds no special tokens."""
    config = json.loads(definition)
    fallback = TextEncoder(definition)
    return WordEncoder(config, fallback) if WordEncoder.suits(config) else fallback


class TextEncoder:
    """Encodes one text at a time, with any kind of tokenizer."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encoded], TOKEN_IDS_TYPE
        )


class WordEncoder:
    """Produces the same ids as ``TextEncoder`` about five times faster by encoding each distinct
    word in a batch once, using ``tiktoken`` with the definition's vocabulary.

    A plain byte-level BPE always starts a new token at a space that precedes a visible character.
    A text can therefore be split at those positions and the ids of its segments concatenated.
    """

    @staticmethod
    def suits(config: dict) -> bool:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel"):
            return False
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        unsupported = [
            config["normalizer"],
            pre_tokenizer["add_prefix_space"],
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            ),
            *(
                t["lstrip"] or t["rstrip"] or t["single_word"]
                for t in config["added_tokens"]
            ),
            *(" " in token["content"] for token in config["added_tokens"]),
        ]
        return not any(unsupported) and all(
            prev < curr for prev, curr in pairwise(merge_ids)
        )

    def __init__(self, config: dict, fallback: TextEncoder):
        self._plain = fallback
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        to_byte = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        ranks = {
            token.translate(to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added
        }
        self._merger = tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=added,
        )
        vocab = ranks | {token.encode(): rank for token, rank in added.items()}
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        unsafe_bytes = WHITESPACE_LEAD_BYTES + bytes(
            token.encode()[0] for token in added
        )
        self._opens_word = np.frombuffer(byte_class(unsafe_bytes, negated=True), bool)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, bounds = self._cut(texts)
        words = words.dictionary_encode()
        try:
            ids_by_word = self._encode_distinct(words.dictionary)
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive spaces.
            ids_by_word = self._plain.encode(words.dictionary)
        ids = ids_by_word.take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        return spaces[self._opens_word[data[spaces + 1]]]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word starts, returning the segments and their offsets per text."""
        data, text_bounds = _get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._word_starts(data)] = is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(offsets, text_bounds.astype(np.int32))

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Encode each run of segments in one call, then split the ids by token byte offset."""
        data, bounds = _get_bytes_and_offsets(words)
        breaks = bounds[~np.isin(bounds, self._word_starts(data))]
        chunks = (
            data[start:end].tobytes().decode() for start, end in pairwise([0, *breaks])
        )
        ids = np.concatenate(
            [
                self._merger.encode_to_numpy(chunk, allowed_special="all")
                for chunk in chunks
            ]
        )
        token_offsets = bounds_from_lengths(self._token_bytes[ids])
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, bounds), ids)


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = pa.concat_arrays([texts.cast(pa.string())])
    bounds = bounds_from_lengths(pc.binary_length(texts).to_numpy())
    return np.frombuffer(texts.buffers()[2], np.uint8, bounds[-1]), bounds
