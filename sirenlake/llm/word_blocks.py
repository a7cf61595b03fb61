"""Dictionary-encode texts into blocks of word ids for algorithms that make several passes.

A block holds texts in one language that were read by one task. Each text is tokenized and hashed
once and never shuffled as raw text. Frequent words get the lowest ids, which take the least space.
"""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from sirenlake.llm.arrays import bounds_from_lengths
from sirenlake.llm.batches import (
    SLICE_BYTES,
    _release_memory,
    _slice_batch,
    set_default_arrow_batch_size,
)
from sirenlake.llm.stupid_backoff import _pack, _pack_sorted, _unpack, _unpack_sorted
from sirenlake.llm.words import Words
from sirenlake.sources.storage import stored

BLOCK_SCHEMA = (
    "language long, words long, hashes binary, numbers binary, lengths binary"
)

# A task buffers at most this many blocks' worth of words, regardless of the number of languages.
MAX_PENDING_BLOCKS = 3


def build_word_blocks(texts: DataFrame, words_per_block: int) -> DataFrame:
    """Encode the texts and materialize one row per ``block``, with its ``language``, its number of
    ``words``, and the remaining columns of its texts in ``rows``."""
    passthrough_schema = texts.drop("text").schema.toNullable()
    schema = StructType.fromDDL(BLOCK_SCHEMA).add("rows", ArrayType(passthrough_schema))
    arrow_schema = to_arrow_schema(schema)
    slice_bytes = min(SLICE_BYTES, words_per_block)
    set_default_arrow_batch_size(texts.sparkSession)

    def encode_partition(batches):
        buffers = defaultdict(list)
        buffer_sizes = Counter()
        for chunk in (
            chunk
            for batch in batches
            for chunk in _slice_batch(batch, "language", slice_bytes)
        ):
            language = chunk["language"][0].as_py()
            words = Words.of(chunk["text"])
            rows = chunk.drop_columns("text").to_struct_array()
            buffers[language].append((rows, words.per_text, words.hashes))
            buffer_sizes[language] += len(rows) + len(words.hashes)
            largest = max(buffer_sizes, key=buffer_sizes.get)
            if (
                max(buffer_sizes[largest], buffer_sizes.total() / MAX_PENDING_BLOCKS)
                >= words_per_block
            ):
                del buffer_sizes[largest]
                yield _encode_block(largest, buffers.pop(largest), arrow_schema)
        while buffers:
            yield _encode_block(*buffers.popitem(), arrow_schema)
        _release_memory()

    blocks = texts.mapInArrow(encode_partition, schema)
    return stored(blocks.withColumn("block", monotonically_increasing_id()))


def decode_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct word hashes, each word's index into them, and the text bounds."""
    word_ids, lengths = (
        _unpack(block[name][0]).view(np.int64) for name in ("numbers", "lengths")
    )
    return _unpack_sorted(block["hashes"][0]), word_ids, bounds_from_lengths(lengths)


def _encode_block(
    language: int, chunks: list[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    rows, lengths, hashes = zip(*chunks, strict=True)
    rows = pa.concat_arrays(rows)
    codes, unique_hashes = pd.factorize(np.concatenate(hashes))
    # Break frequency ties by hash to keep the deltas between consecutive hashes small.
    order = np.lexsort((unique_hashes, -np.bincount(codes)))
    columns = {
        "language": [language],
        "words": [len(codes)],
        "hashes": [_pack_sorted(unique_hashes[order])],
        "numbers": [_pack(np.argsort(order)[codes])],
        "lengths": [_pack(np.concatenate(lengths))],
        "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
    }
    return pa.RecordBatch.from_pydict(columns, schema)
