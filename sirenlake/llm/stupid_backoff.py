"""Stupid-backoff language-model scores, computed as a join with a partitioned count table.

Based on Brants et al., "Large Language Models in Machine Translation" (2007). A word's score is the
relative frequency of the longest n-gram ending in it that occurs in the corpus, multiplied by
``BACKOFF_FACTOR`` for each context word dropped. The model is never collected on a single node:

1. Documents are assigned to blocks, and each block is exploded into its distinct n-gram hashes.
2. The hashes are range-partitioned, and each partition is aggregated into part of the count table.
3. Each partition of the exploded n-grams is joined to the same partition of the table.
4. The counts are shuffled back to their block, where scores are summed per document.

N-grams are deduplicated per block, so frequent ones do not cause skew. Each shuffled row holds a
run: all n-grams of one block and partition, sorted, delta-encoded and compressed to about four
bytes each. One row per n-gram would make the shuffle several times larger than the corpus.

Block and partition counts both grow with the corpus, so the number of runs would grow
quadratically. Each task therefore emits at most ``max_fan_out`` runs. If there are more partitions,
blocks send wider runs to intermediate relays, each of which merges the runs of many blocks and
splits them into narrower ranges. Counts return along the same route, and scores are unaffected.

Texts are lowercased and split on whitespace; a null text has no words. N-grams do not cross
document boundaries, and duplicate rows are each counted. Texts are never truncated, ids may be
null, other columns are dropped, and empty input gives empty output.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from sirenlake.llm.arrays import (
    SortedHashes,
    mix,
    segment_ids,
    segment_positions,
    previous,
    run_bounds,
    segment_sums,
)
from sirenlake.llm.batches import sanitized_text
from sirenlake.llm.words import Words, word_count
from sirenlake.operators.joins import broadcast_if_small
from sirenlake.sources.storage import stored

ORDER = 3
BACKOFF_FACTOR = 0.4

WORDS_PER_BLOCK = 750_000
BYTES_PER_BLOCK = 16 * 2**20
NGRAMS_PER_PARTITION = 3_000_000

# Above this fan-out, a block's runs are so short that their overhead exceeds that of a relay stage.
MAX_FAN_OUT = 2048

# Duplicates of a row are treated as a hot key if together they exceed this fraction of a block.
SKEW_THRESHOLD = 0.25

# The hash length is chosen so that only this fraction of n-grams collide.
MAX_COLLISION_RATE = 1e-5
KEY_BITS = range(48, 64)

SCORES_SCHEMA = "n_words long, log10_score double, perplexity double, n_backed_off long, n_unseen long"
RUN_SCHEMA = "block long, partition long, keys binary, counts binary"
LOOKUP_RESULT_SCHEMA = "block long, partition long, counts binary"


@dataclass(frozen=True)
class PartitionLayout:
    """N-gram hashing and partitioning scheme for a corpus with a total word count of ``words``."""

    order: int
    words: int
    grams_per_partition: int = NGRAMS_PER_PARTITION
    max_fan_out: int = MAX_FAN_OUT

    def __post_init__(self):
        if self.max_fan_out < 2:
            raise ValueError("max_fan_out must be 2 or more")

    @property
    def key_bits(self) -> int:
        required_bits = math.ceil(
            math.log2(max(self.order * self.words, 1) / MAX_COLLISION_RATE)
        )
        return min(max(required_bits, KEY_BITS[0]), KEY_BITS[-1])

    @property
    def partitions(self) -> int:
        return math.ceil(self.order * self.words / self.grams_per_partition) or 1

    @property
    def legs(self) -> int:
        """The number of shuffle stages between an n-gram's block and its partition."""
        return math.ceil(math.log2(self.partitions) / math.log2(self.max_fan_out)) or 1

    @property
    def fan_out(self) -> int:
        return math.ceil(self.partitions ** (1 / self.legs))

    @property
    def widths(self) -> list[int]:
        """The hash range width of a run at each stage. The last is the width of a partition."""
        partition_width = 2**self.key_bits // self.partitions + 1
        return [
            partition_width * self.fan_out**remaining
            for remaining in reversed(range(self.legs))
        ]

    def keys(self, words: Words) -> list[np.ndarray]:
        """Return, for each n, the hashes of all complete n-grams, ordered by end position."""
        positions = segment_positions(words.bounds)
        ngrams = words.ngram_hashes(self.order)
        return [
            mix(hashes[positions >= n]) >> (64 - self.key_bits)
            for n, hashes in enumerate(ngrams)
        ]


@dataclass(frozen=True)
class CountTable:
    """One row per ``partition``, with its sorted ``keys`` and their ``counts``, both packed."""

    rows: DataFrame
    layout: PartitionLayout


def count_ngrams(
    corpus: DataFrame,
    order: int = ORDER,
    words_per_block: int = WORDS_PER_BLOCK,
    max_fan_out: int = MAX_FAN_OUT,
) -> CountTable:
    """Count all n-grams of up to ``order`` words. Materialize the rows before reusing them."""
    blocks, num_words = assign_blocks(corpus, words_per_block)
    layout = _build_layout(corpus, order, num_words, max_fan_out)
    return CountTable(
        _sum_ngram_counts(_build_ngram_stages(blocks, layout)[-1], least_count=1),
        layout,
    )


def score(
    docs: DataFrame, table: CountTable, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Score each row against another corpus, returning ``doc_id`` and ``SCORES_SCHEMA`` columns.

    ``log10_score`` is the sum over all words, and ``perplexity`` is ``10 ** -mean``, or null if
    there are no words. ``n_backed_off`` counts words scored with a shortened context. ``n_unseen``
    counts out-of-vocabulary words, which score as a word seen once with one extra backoff.
    """
    blocks, _ = assign_blocks(docs, words_per_block)
    return _score(
        blocks, _build_ngram_stages(blocks, table.layout), table, is_own_corpus=False
    )


def score_leave_one_out(
    docs: DataFrame,
    order: int = ORDER,
    words_per_block: int = WORDS_PER_BLOCK,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Like ``score``, but score each row against the counts of all other rows."""
    blocks, num_words = assign_blocks(docs, words_per_block)
    layout = _build_layout(docs, order, num_words, max_fan_out)
    stages = _build_ngram_stages(blocks, layout)
    # Prune singleton n-grams: they occur in no other row, so they score the same as missing ones.
    table = CountTable(_sum_ngram_counts(stages[-1], least_count=2), layout)
    return _score(blocks, stages, table, is_own_corpus=True)


def assign_blocks(
    docs: DataFrame, words_per_block: int = WORDS_PER_BLOCK
) -> tuple[DataFrame, int]:
    """Return each row's ``doc_id``, ``text`` and ``block``, along with the total word count.

    Blocks are assigned by a hash of id and text. Heavily duplicated rows are salted to avoid skew.
    """
    texts = docs.select("doc_id", sanitized_text()).withColumn(
        "draw", xxhash64("doc_id", "text")
    )
    row_sizes = texts.select(
        "draw", lit(1), word_count(col("text")), octet_length("text")
    )
    metrics = "rows", "words", "bytes"
    totals = [zeroifnull(F.sum(name)).alias(name) for name in metrics]
    key_sizes = stored(row_sizes.toDF("draw", *metrics).groupBy("draw").agg(*totals))

    num_rows, num_words, num_bytes = map(col, metrics)
    load = greatest(
        (num_rows + num_words) / words_per_block, num_bytes / BYTES_PER_BLOCK
    )
    is_hot_key = (num_rows > 1) & (load > SKEW_THRESHOLD)
    num_hot_keys = count_if(is_hot_key).alias("floods")
    corpus_stats = key_sizes.agg(*totals, num_hot_keys).withColumn("load", load).first()
    if corpus_stats.floods:
        texts = _salt_hot_duplicates(texts, key_sizes.where(is_hot_key).select("draw"))
    num_blocks = max(
        math.ceil(corpus_stats.load), docs.sparkSession.sparkContext.defaultParallelism
    )
    blocks = texts.select("doc_id", "text", pmod("draw", num_blocks).alias("block"))
    return blocks.repartition("block"), corpus_stats.words


def _salt_hot_duplicates(texts: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt ``draw`` for each duplicate of a hot key, deterministically across task retries.

    Duplicates are counted map-side, then regenerated from sequence numbers, one range per task.
    """
    hot_keys = broadcast_if_small(hot_keys)
    count = col("count")
    first = col("first")
    step = ceil(sqrt(count))
    salted = (
        texts.join(hot_keys, "draw", "left_semi")
        .groupBy(texts.columns)
        .count()
        .withColumn("first", explode(sequence(lit(1), count, step)))
        .repartition(
            texts.sparkSession.sparkContext.defaultParallelism, "draw", "first"
        )
        .withColumn("repeat", explode(sequence(first, least(first + step - 1, count))))
        .select("doc_id", "text", xxhash64("draw", "repeat").alias("draw"))
    )
    return texts.join(hot_keys, "draw", "left_anti").unionByName(salted)


def _build_layout(
    corpus: DataFrame, order: int, num_words: int, max_fan_out: int
) -> PartitionLayout:
    ngrams_per_core = (
        order * num_words // corpus.sparkSession.sparkContext.defaultParallelism + 1
    )
    return PartitionLayout(
        order, num_words, min(NGRAMS_PER_PARTITION, ngrams_per_core), max_fan_out
    )


def _build_ngram_stages(blocks: DataFrame, layout: PartitionLayout) -> list[DataFrame]:
    """Build each stage's runs: distinct ``keys`` and ``counts`` per ``block`` and ``partition``.

    The blocks that share a ``relay`` are treated as a single block in the next stage.
    """
    first_width, *relay_widths = layout.widths

    def explode_ngrams(block: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate(layout.keys(_tokenize_block(block))))
        bounds = run_bounds(keys)
        return _cut(block["block"][0], keys[bounds[:-1]], np.diff(bounds), first_width)

    ngrams = blocks.groupBy("block").applyInArrow(explode_ngrams, RUN_SCHEMA)
    stages = []
    relay = expr(f"block div {layout.fan_out}")
    for width in relay_widths:
        stages.append(
            ngrams.withColumn("relay", relay).repartition("relay", "partition")
        )
        ngrams = _merge_relay_runs(stages[-1], width)
    return [*stages, ngrams.repartition("partition")]


def _merge_relay_runs(stage: DataFrame, width: int) -> DataFrame:
    def merge_and_split(rows: pa.Table) -> pa.Table:
        return _cut(rows["relay"][0], *_merged(rows), width)

    return stage.groupBy("relay", "partition").applyInArrow(merge_and_split, RUN_SCHEMA)


def _propagate_counts_back(
    stage: DataFrame, responses: DataFrame, fan_out: int
) -> DataFrame:
    """Derive the lookup responses for a stage's runs from the responses to its relays."""

    def resolve_requests(requests: pa.Table, relay_responses: pa.Table) -> pa.Table:
        keys = np.sort(
            np.concatenate([_unpack_sorted(packed) for packed in requests["keys"]])
        )
        return _answer(
            requests,
            SortedHashes(
                keys[run_bounds(keys)[:-1]], _unpack_ordered_counts(relay_responses)
            ),
        )

    with_parent = responses.withColumn("wider", expr(f"partition div {fan_out}"))
    cogrouped = stage.groupBy("relay", "partition").cogroup(
        with_parent.groupBy("block", "wider")
    )
    return cogrouped.applyInArrow(resolve_requests, LOOKUP_RESULT_SCHEMA)


def _sum_ngram_counts(ngrams: DataFrame, least_count: int) -> DataFrame:
    def aggregate_partition(rows: pa.Table) -> pa.Table:
        keys, counts = _merged(rows)
        frequent = np.flatnonzero(counts >= least_count)
        packed = {
            "keys": [_pack_sorted(keys[frequent])],
            "counts": [_pack(counts[frequent])],
        }
        return pa.table({"partition": rows["partition"][:1], **packed})

    schema = "partition long, keys binary, counts binary"
    return ngrams.groupBy("partition").applyInArrow(aggregate_partition, schema)


def _score(
    blocks: DataFrame, stages: list[DataFrame], table: CountTable, is_own_corpus: bool
) -> DataFrame:
    layout = table.layout

    def look_up(requests: pa.Table, partition: pa.Table) -> pa.Table:
        counts = SortedHashes(*np.empty((2, 0), np.uint64))
        if len(partition):
            counts = SortedHashes(
                _unpack_sorted(partition["keys"][0]), _unpack(partition["counts"][0])
            )
        return _answer(requests, counts)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        counts = _unpack_ordered_counts(responses)
        scores = _score_documents(_tokenize_block(block), counts, layout, is_own_corpus)
        return pa.table({"doc_id": block["doc_id"], **scores})

    joined = stages[-1].groupBy("partition").cogroup(table.rows.groupBy("partition"))
    responses = joined.applyInArrow(look_up, LOOKUP_RESULT_SCHEMA)
    for stage in reversed(stages[:-1]):
        responses = _propagate_counts_back(stage, responses, layout.fan_out)
    schema = StructType([blocks.schema["doc_id"], *StructType.fromDDL(SCORES_SCHEMA)])
    blocks_with_counts = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return blocks_with_counts.applyInArrow(score_block, schema)


def _cut(
    block: pa.Scalar, keys: np.ndarray, counts: np.ndarray, width: int
) -> pa.Table:
    """Pack sorted keys and their counts into one run per range of ``width`` hashes."""
    partition = (keys // width).view(np.int64)
    runs = [slice(*bounds) for bounds in pairwise(run_bounds(partition))]
    return pa.table(
        {
            "block": pa.repeat(block, len(runs)),
            "partition": partition[[run.start for run in runs]],
            "keys": pa.array([_pack_sorted(keys[run]) for run in runs], pa.binary()),
            "counts": pa.array([_pack(counts[run]) for run in runs], pa.binary()),
        }
    )


def _merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs into sorted distinct keys and their summed counts."""
    keys = np.concatenate([_unpack_sorted(packed) for packed in rows["keys"]])
    order = np.argsort(keys)
    keys = keys[order]
    bounds = run_bounds(keys)
    counts = segment_sums(
        np.concatenate([_unpack(packed) for packed in rows["counts"]])[order], bounds
    )
    return keys[bounds[:-1]], counts


def _answer(requests: pa.Table, counts: SortedHashes) -> pa.Table:
    packed_counts = [
        _pack(counts.get(_unpack_sorted(keys), 0)) for keys in requests["keys"]
    ]
    routing_keys = requests.select(["block", "partition"])
    return routing_keys.append_column("counts", pa.array(packed_counts, pa.binary()))


def _unpack_ordered_counts(responses: pa.Table) -> np.ndarray:
    packed = responses.sort_by("partition")["counts"]
    return np.concatenate([np.empty(0, np.uint64), *map(_unpack, packed)]).view(
        np.int64
    )


def _score_documents(
    words: Words,
    corpus_counts: np.ndarray,
    layout: PartitionLayout,
    is_own_corpus: bool,
) -> dict:
    """Score a block's documents, given ``corpus_counts`` for its distinct n-grams in hash order."""
    keys = layout.keys(words)
    ids_by_order = np.split(
        _dense_ranks(np.concatenate(keys)), np.cumsum(list(map(len, keys)))[:-1]
    )
    doc_index = segment_ids(words.bounds)
    positions = segment_positions(words.bounds)
    max_order = np.minimum(positions + 1, layout.order)

    context_counts = np.maximum(layout.words - is_own_corpus * words.per_text, 1)[
        doc_index
    ]
    frequency = 1 / context_counts
    matched_order = np.zeros(len(doc_index), np.int8)
    for n, ngram_ids in enumerate(ids_by_order, 1):
        is_complete = max_order >= n
        counts = np.zeros(len(doc_index), np.int64)
        counts[is_complete] = corpus_counts[ngram_ids]
        if is_own_corpus:
            doc_ngram_ids, _ = pd.factorize(
                doc_index[is_complete] * len(corpus_counts) + ngram_ids
            )
            counts[is_complete] -= np.bincount(doc_ngram_ids)[doc_ngram_ids]
        seen = np.flatnonzero((counts > 0) & (counts <= context_counts))
        frequency[seen], matched_order[seen] = counts[seen] / context_counts[seen], n
        context_counts = previous(counts, words.bounds)

    log10_score = segment_sums(
        np.log10(frequency) + (max_order - matched_order) * math.log10(BACKOFF_FACTOR),
        words.bounds,
    )
    perplexity = 10 ** (-log10_score / np.maximum(words.per_text, 1))
    return {
        "n_words": words.per_text,
        "log10_score": log10_score,
        "perplexity": pa.array(perplexity, mask=words.per_text == 0),
        "n_backed_off": segment_sums(matched_order < max_order, words.bounds),
        "n_unseen": segment_sums(matched_order == 0, words.bounds),
    }


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return each key's index among the sorted distinct keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = segment_ids(run_bounds(keys[order]))
    return ranks


def _tokenize_block(block: pa.Table) -> Words:
    return Words.of(pc.utf8_lower(block["text"].combine_chunks()))


def _pack(numbers: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, so zero high bytes take almost no space."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=8 * len(numbers))
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    end_block = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        stream.compress(plane.tobytes()) + stream.flush(end_block) for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(
        8, -1
    )
    return planes.T.ravel().view("<u8")


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpack(packed))
