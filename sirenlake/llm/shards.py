"""Sharded sorted hash arrays, for lookup tables too large for one node. Lookups run as joins.

Texts are assigned to blocks. Each block sends each shard one packed run of the distinct keys it
needs, so frequent keys do not cause skew, and receives their values in the same order.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sirenlake.llm.arrays import SortedHashes, run_bounds
from sirenlake.llm.batches import SLICE_BYTES, _release_memory, _slice_batch
from sirenlake.llm.stupid_backoff import (
    _pack,
    _pack_sorted,
    _unpack,
    _unpack_sorted,
    assign_blocks,
)
from sirenlake.sources.storage import stored, materialize_with_cleanup

RUN_SCHEMA = "block long, shard long, keys binary, values binary"
LOOKUP_RESULT_SCHEMA = "block long, shard long, values binary"

# Each lookup group handles roughly this many blocks' worth of keys.
BLOCKS_PER_LOOKUP = 32

MAX_LOOKUP_ROUNDS = 3

MappedBatches = Iterable[tuple[pa.RecordBatch, Mapping[str, object]]]


@dataclass(frozen=True)
class Turns:
    """Splits a shuffle into ``count`` sequential rounds, so only one is on disk at a time."""

    spark: SparkSession
    count: int

    @classmethod
    def of(cls, spark: SparkSession, block_count: int) -> "Turns":
        """Choose a round count that leaves at least one block per core in each round."""
        blocks_per_core = block_count // spark.sparkContext.defaultParallelism
        return cls(spark, min(max(blocks_per_core, 1), MAX_LOOKUP_ROUNDS))

    def take(self, run_round: Callable[[Callable], DataFrame]) -> DataFrame:
        """Materialize each round and union the results. ``run_round`` receives a predicate that
        tests which non-negative numbers, in a column or an array, belong to the current round.
        """
        predicates = [
            partial(_is_in_round, index, self.count) for index in range(self.count)
        ]
        results = [
            materialize_with_cleanup(self.spark, partial(run_round, in_round))
            for in_round in predicates
        ]
        return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class ShardedHashes:
    """A map from 64-bit hashes to floats, with one row per ``shard`` of ``width`` hashes."""

    rows: DataFrame
    width: int

    @classmethod
    def of(cls, entries: DataFrame, num_shards: int) -> "ShardedHashes":
        """Build from long ``key`` and float ``value`` columns. Equal keys must share a value."""
        bits = max(math.ceil(math.log2(num_shards)), 1)

        def pack_shard(rows: pa.Table) -> pa.Table:
            keys = rows["key"].to_numpy()
            values = rows["value"].to_numpy()
            table = SortedHashes.of(keys.view(np.uint64), values.view(np.uint32))
            packed = {
                "keys": [_pack_sorted(table.keys)],
                "values": [_pack(table.values)],
            }
            return pa.table({"shard": rows["shard"][:1], **packed})

        by_shard = entries.withColumn("shard", shiftrightunsigned("key", 64 - bits))
        schema = "shard long, keys binary, values binary"
        return cls(
            stored(by_shard.groupBy("shard").applyInArrow(pack_shard, schema)),
            2 ** (64 - bits),
        )

    def measure_blocks(
        self,
        blocks: DataFrame,
        block_count: int,
        extract_keys: Callable[[pa.RecordBatch], np.ndarray],
        map_batch: Callable[[pa.RecordBatch, SortedHashes], Mapping[str, object]],
        schema: str,
        by: str | None,
    ) -> DataFrame:
        """Apply ``map_batch`` to each slice of texts, with a submap covering its ``extract_keys``.

        The map may stay small while the corpus grows, so each shard is replicated as needed to
        spread the lookups from about ``block_count`` blocks.
        """
        width = self.width
        rounds = Turns.of(blocks.sparkSession, block_count)
        num_replicas = (
            math.ceil(block_count / rounds.count * width / 2**64 / BLOCKS_PER_LOOKUP)
            or 1
        )

        def get_distinct_keys(block: pa.Table) -> np.ndarray:
            keys = np.sort(
                np.concatenate(list(map(extract_keys, iter_block_slices(block, by))))
            )
            return keys[run_bounds(keys)[:-1]]

        def build_requests(block: pa.Table) -> pa.Table:
            keys = get_distinct_keys(block)
            return cut(block["block"][0], keys, np.empty((0, len(keys))), width)

        def look_up(requests: pa.Table, shard: pa.Table) -> pa.Table:
            table = SortedHashes(*np.empty((2, 0), np.uint64))
            if len(shard):
                table = SortedHashes(
                    _unpack_sorted(shard["keys"][0]), _unpack(shard["values"][0])
                )
            missing = np.float32("nan").view(np.uint32)
            values = (table.get(keys, missing) for keys in unpack_keys(requests))
            return answer(requests.drop_columns("copy"), values)

        def map_block(block: pa.Table, responses: pa.Table) -> MappedBatches:
            values = (
                unpack_values(responses.sort_by("shard"), 1)[0]
                .astype(np.uint32)
                .view(np.float32)
            )
            lookup = SortedHashes(
                get_distinct_keys(block)[~np.isnan(values)], values[~np.isnan(values)]
            )
            return (
                (batch, map_batch(batch, lookup))
                for batch in iter_block_slices(block, by)
            )

        def run_round(in_round: Callable) -> DataFrame:
            round_blocks = blocks.where(in_round(col("block")))
            requests = round_blocks.groupBy("block").applyInArrow(
                build_requests, RUN_SCHEMA
            )
            requests = requests.withColumn(
                "copy", pmod(xxhash64("block"), num_replicas).cast("int")
            )
            replicas = self.rows.withColumn(
                "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
            )
            cogrouped = requests.groupBy("shard", "copy").cogroup(
                replicas.groupBy("shard", "copy")
            )
            return map_blocks_with_lookups(
                round_blocks,
                cogrouped.applyInArrow(look_up, LOOKUP_RESULT_SCHEMA),
                map_block,
                schema,
            )

        return rounds.take(run_round)


def split_into_blocks(texts: DataFrame, words_per_block: int) -> tuple[DataFrame, int]:
    """Run ``assign_blocks`` on any rows with a ``text``, using the other columns as the id."""
    composite_id = struct(*texts.drop("text").columns)
    return assign_blocks(
        texts.select(composite_id.alias("doc_id"), "text"), words_per_block
    )


def iter_block_slices(
    block: pa.Table, by: str | None, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Restore a block's original columns and slice its rows as ``map_texts`` does."""
    rows = pa.RecordBatch.from_struct_array(block["doc_id"].combine_chunks())
    return _slice_batch(
        rows.append_column("text", block["text"].combine_chunks()), by, max_bytes
    )


def map_blocks_with_lookups(
    blocks: DataFrame,
    responses: DataFrame,
    map_block: Callable[[pa.Table, pa.Table], MappedBatches],
    schema: str,
) -> DataFrame:
    """Replace ``text`` with the columns of ``schema``, computed per slice by ``map_block``."""
    passthrough_schema = blocks.schema["doc_id"].dataType.toNullable()
    output_schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(schema).fields
    )
    names = passthrough_schema.names
    arrow_schema = to_arrow_schema(output_schema)

    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        batches = [
            pa.RecordBatch.from_pydict(
                {**{n: batch[n] for n in names}, **columns}, arrow_schema
            )
            for batch, columns in map_block(block, block_responses)
        ]
        _release_memory()
        return pa.Table.from_batches(batches, arrow_schema)

    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(process_block, output_schema)


def cut(block: pa.Scalar, keys: np.ndarray, values: np.ndarray, width: int) -> pa.Table:
    """Pack sorted keys and integer ``values`` (one column per key) into one run per shard."""
    shard = (keys // width).view(np.int64)
    runs = [slice(*bounds) for bounds in pairwise(run_bounds(shard))]
    return pa.table(
        {
            "block": pa.repeat(block, len(runs)),
            "shard": shard[[run.start for run in runs]],
            "keys": pa.array([_pack_sorted(keys[run]) for run in runs], pa.binary()),
            "values": pa.array(
                [_pack(values[:, run].ravel()) for run in runs], pa.binary()
            ),
        }
    )


def answer(requests: pa.Table, values: Iterable[np.ndarray]) -> pa.Table:
    """Build lookup responses by dropping each request's keys and replacing its values."""
    packed = pa.array([_pack(run_values.ravel()) for run_values in values], pa.binary())
    return requests.drop_columns(["keys", "values"]).append_column("values", packed)


def unpack_keys(rows: pa.Table) -> Iterator[np.ndarray]:
    """Unpack the keys of each run."""
    return map(_unpack_sorted, rows["keys"])


def unpack_values(rows: pa.Table, values_per_key: int) -> np.ndarray:
    """Unpack and concatenate the values of runs or responses, with one column per key."""
    arrays = [
        _unpack(packed).view(np.int64).reshape(values_per_key, -1)
        for packed in rows["values"]
    ]
    return np.hstack([np.empty((values_per_key, 0), np.int64), *arrays])


def _is_in_round(turn: int, turns: int, numbers):
    return numbers % turns == turn
