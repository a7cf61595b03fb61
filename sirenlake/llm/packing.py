"""Pack tokenized documents into training sequences, splitting only those that exceed one sequence.

``tokenize_and_split`` produces the pieces, ``pack`` assigns each a sequence and offset, and
``assemble_sequences`` concatenates their token ids. Token ids are stored as binary (little-endian
uint32), the format that data loaders memory-map.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sirenlake.llm.arrays import bounds_from_lengths, segment_ids, segment_positions
from sirenlake.llm.batches import map_texts, sanitized_text
from sirenlake.llm.tokenizing import get_encoder, read_tokenizer
from sirenlake.sources.storage import stored

MAX_SEQUENCE_LENGTH = 1024

# Each group leaves about one partially filled sequence, which is negligible at this group size.
PIECES_PER_GROUP = 2**14

# Larger batches let the encoder reuse more work across repeated words.
ENCODED_BYTES = 4 * 2**20

PIECE_SCHEMA = "piece int, start long, length long, ids binary"
PLACEMENT_SCHEMA = "sequence_id long, offset long"


def tokenize_and_split(
    docs: DataFrame,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Only a document's first piece can be partial. Null or empty text yields just
    ``eos_id``. Null ids are preserved, duplicate rows yield duplicate pieces, and other columns are
    dropped. The tokenizer file is only needed on the driver.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    texts = docs.select("doc_id", sanitized_text())
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(PIECE_SCHEMA)])
    return map_texts(
        texts,
        _DocumentSplitter(tokenizer_bc, eos_id, capacity),
        schema,
        None,
        ENCODED_BYTES,
    )


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Full pieces get their own sequence and are not shuffled. The rest are hash-partitioned into
    groups that reflect the corpus's length distribution, and each is packed by ``assign_bins``.
    All other columns pass through, and empty input produces empty output.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    # The input is materialized, so row ids are stable across task retries.
    row_id = monotonically_increasing_id().alias("number")
    indexed = pieces.select(struct("*").alias("row"), "length", row_id)
    is_full = col("length").eqNullSafe(capacity)
    num_groups = math.ceil(pieces.filter(~is_full).count() / pieces_per_group) or 1

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        order = np.argsort(group["number"].to_numpy())
        bin_ids, offsets = np.empty((2, len(group)), np.int64)
        bin_ids[order], offsets[order] = assign_bins(
            group["length"].to_numpy()[order], capacity
        )
        odd_sequence_ids = 2 * (bin_ids * num_groups + key[0].as_py()) + 1
        return pa.table(
            {"row": group["row"], "sequence_id": odd_sequence_ids, "offset": offsets}
        )

    schema = StructType([indexed.schema["row"], *StructType.fromDDL(PLACEMENT_SCHEMA)])
    bucketed = indexed.filter(~is_full).withColumn(
        "group", pmod(xxhash64("number"), num_groups)
    )
    packed_pieces = bucketed.groupBy("group").applyInArrow(
        pack_group, schema.toNullable()
    )
    full_pieces = indexed.filter(is_full).select("row", 2 * col("number"), lit(0))
    return packed_pieces.union(full_pieces).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def assign_bins(lengths: np.ndarray, capacity: int) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset, using large-item matching and then best-fit decreasing.

    A bin holds at most two items larger than a third of its capacity, so these only need pairing.
    Matching the largest remaining item with the largest one that fits maximises the number of
    pairs. Smaller items are then placed in descending order, each in the fullest bin with room for
    it. Ties in length are broken by input position.
    """
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"every length must be from 1 to {capacity}")
    sorted_indices = np.argsort(lengths, kind="stable")
    is_large = 3 * lengths[sorted_indices] > capacity
    sizes = lengths.tolist()
    bin_ids = [0] * len(sizes)
    offsets = [0] * len(sizes)
    bin_loads = []

    def place_item(item: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids[item], offsets[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += sizes[item]
        return bin_id

    large_items = _SizeIndex()
    bins_by_free_space = _SizeIndex()
    for item in sorted_indices[is_large].tolist():
        large_items.add(sizes[item], item)
    while (item := large_items.take_at_most(capacity)) is not None:
        new_bin = place_item(item, None)
        if (
            paired_item := large_items.take_at_most(capacity - sizes[item])
        ) is not None:
            place_item(paired_item, new_bin)
        bins_by_free_space.add(capacity - bin_loads[new_bin], new_bin)
    for item in sorted_indices[~is_large][::-1].tolist():
        best_bin = place_item(item, bins_by_free_space.take_at_least(sizes[item]))
        bins_by_free_space.add(capacity - bin_loads[best_bin], best_bin)
    return bin_ids, offsets


class _SizeIndex:
    """A sorted multimap from size to item ids, with removal by floor or ceiling lookup."""

    def __init__(self):
        self._sizes = []
        self._things = defaultdict(list)

    def add(self, size: int, item: int) -> None:
        if not self._things[size]:
            insort(self._sizes, size)
        self._things[size].append(item)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size + 1) - 1)

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        items = self._things[self._sizes[index]]
        if len(items) == 1:
            del self._sizes[index]
        return items.pop()


class _DocumentSplitter:
    """Tokenizes and splits batches of documents, reusing one encoder per task."""

    def __init__(self, tokenizer_bc, eos_id: int, capacity: int):
        self._definition = tokenizer_bc
        self._end_id = eos_id
        self._capacity = capacity
        self._encoder = None

    def __call__(self, batch: pa.RecordBatch) -> dict:
        self._encoder = self._encoder or get_encoder(self._definition.value)
        encoded = self._encoder.encode(batch["text"])
        doc_ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy(), doc_ends, self._end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(doc_ends, prepend=0).astype(np.int64) + 1

        bounds = bounds_from_lengths((doc_lengths - 1) // self._capacity + 1)
        doc_idx = segment_ids(bounds)
        piece_idx = segment_positions(bounds)
        first_lengths = (doc_lengths[doc_idx] - 1) % self._capacity + 1
        lengths = np.where(piece_idx == 0, first_lengths, self._capacity)
        byte_offsets = bounds_from_lengths(lengths * ids.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": first_lengths + piece_idx * self._capacity - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
