"""Compute each text's cross-entropy under a per-language modified Kneser-Ney word bigram model.

The vocabulary is never pruned, so the model grows with the corpus. It exists only as sorted arrays
sharded by hash. Each block from ``build_word_blocks`` queries its language's shards twice:

1. The block sends its bigrams and receives their corpus counts. Exactly one of the blocks that
   contain a bigram is marked as its owner.
2. It sends its words, with partial statistics from the bigrams it owns, and receives the totals.

A bigram or word that occurs once could only make its own text look predictable. Such singletons
count toward the totals and discounts, but their probability mass goes to the back-off weight.
Unigrams back off to a uniform distribution over the vocabulary. The start of a text is treated as a
context word with key 0.
"""

from collections.abc import Callable
from contextvars import copy_context
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, isnotnull, lit, try_divide
from pyspark.sql.types import StructType

from sirenlake.llm import kneser_ney, shards
from sirenlake.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_from_lengths,
    mix,
    segment_ids,
    previous,
    run_bounds,
    segment_sums,
)
from sirenlake.llm.batches import _release_memory
from sirenlake.llm.shards import Turns
from sirenlake.llm.stupid_backoff import PartitionLayout
from sirenlake.llm.word_blocks import build_word_blocks, decode_block
from sirenlake.operators.joins import measure
from sirenlake.sources.storage import scratch, materialize_with_cleanup

# Each block sends a sorted run to every shard of its language, so both are as large as a task allows.
WORDS_PER_BLOCK = 1_250_000
WORDS_PER_SHARD = 3_000_000

RUN = f"{shards.RUN_SCHEMA}, language long"
LOOKUP_RESULT_SCHEMA = "block long, shard long, language long, values binary"

# Counts from 1 to 4 determine the discounts; the last class covers all higher counts.
COUNT_CLASSES = range(1, 6)

# Per word: its occurrence count, its continuation count (distinct preceding words), its count as a
# context, and the number of distinct bigrams it starts in each count class.
NUM_WORD_STATISTICS = 3 + len(COUNT_CLASSES)

COUNT_COLUMNS = [
    *["vocabulary", "continuations"],
    *[
        f"{kind}_{count}"
        for kind in ("pairs", "words", "repeated")
        for count in COUNT_CLASSES
    ],
]
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
SMOOTHING_COLUMNS = ["pair_discounts", "word_discounts", "continuations", "floor"]


@dataclass(frozen=True)
class Pairs:
    """A block's distinct words and bigrams in key order, with the bigram index of each position."""

    words: np.ndarray
    context_of: np.ndarray
    word_of: np.ndarray
    pair_at: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, key_bits: int) -> "Pairs":
        words, word_ids, bigram_keys, bounds = _compute_keys(block, key_bits)
        bigrams, bigram_ids = np.unique(bigram_keys, return_inverse=True)
        context_ids, target_ids = np.empty((2, len(bigrams)), np.int64)
        context_ids[bigram_ids], target_ids[bigram_ids] = (
            previous(word_ids, bounds),
            word_ids,
        )
        return cls(words, context_ids, target_ids, bigram_ids, bounds)


def cross_entropies(
    texts: DataFrame,
    words_per_block: int = WORDS_PER_BLOCK,
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Replace ``text`` with ``word_bits``, its cross-entropy in bits per word under a model trained
    on all rows with the same ``language``. Texts with no words get null."""
    spark = texts.sparkSession

    def fit_and_score() -> DataFrame:
        blocks = build_word_blocks(texts, words_per_block)
        sizes = measure(blocks.groupBy("language").agg(F.sum("words").alias("total")))
        num_words = sizes.rows.agg(F.sum("total")).first()[0] or 0
        key_bits = PartitionLayout(1, num_words).key_bits
        passes = Turns.of(spark, num_words // words_per_block)
        shard_count = F.floor(col("total") / words_per_shard) + 1
        blocks = sizes.joined_to(blocks, ["language"]).withColumn("shards", shard_count)
        bigram_counts = _lookup_bigram_counts(blocks.drop("rows"), key_bits, passes)
        word_stats = _lookup_word_statistics(
            blocks.drop("rows"), bigram_counts, key_bits, passes
        )
        return _scored(blocks, bigram_counts, word_stats, key_bits, passes)

    return materialize_with_cleanup(spark, fit_and_score)


def _lookup_bigram_counts(blocks: DataFrame, key_bits: int, passes: Turns) -> DataFrame:
    def run_pass(in_pass: Callable) -> DataFrame:
        def emit_bigram_runs(batches):
            for block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                keys = _compute_keys(block, key_bits)[2]
                keys = keys[in_pass(keys // _shard_width(block, key_bits))]
                bigrams, counts = np.unique(keys, return_counts=True)
                yield from _split_into_shard_runs(
                    block, bigrams, counts[None], key_bits
                ).to_batches()
            _release_memory()

        by_shard = blocks.mapInArrow(emit_bigram_runs, RUN).groupBy("language", "shard")
        return by_shard.applyInArrow(_aggregate_bigram_counts, LOOKUP_RESULT_SCHEMA)

    return passes.take(run_pass)


def _lookup_word_statistics(
    blocks: DataFrame, bigram_counts: DataFrame, key_bits: int, passes: Turns
) -> DataFrame:
    """Return each block's word statistics, plus a ``COUNT_COLUMNS`` row per shard with a null block."""

    def emit_word_runs(block: pa.Table, results: pa.Table) -> pa.Table:
        bigrams = Pairs.of(block, key_bits)
        statistics = _partial_word_statistics(
            bigrams, *shards.unpack_values(results.sort_by("shard"), 2)
        )
        return _split_into_shard_runs(block, bigrams.words, statistics, key_bits)

    def run_pass(in_pass: Callable) -> DataFrame:
        by_shard = runs.filter(in_pass(col("shard"))).groupBy("language", "shard")
        return by_shard.applyInArrow(
            _aggregate_word_statistics, f"{LOOKUP_RESULT_SCHEMA}, {COUNTS_SCHEMA}"
        )

    # The runs are deleted right after the lookup, so store the results outside their scratch scope.
    outer_context = copy_context()
    with scratch():
        runs = _apply_with_lookup_results(
            blocks, bigram_counts, emit_word_runs, RUN, passes
        )
        return outer_context.run(passes.take, run_pass)


def _scored(
    blocks: DataFrame,
    bigram_counts: DataFrame,
    word_stats: DataFrame,
    key_bits: int,
    passes: Turns,
) -> DataFrame:
    def score_block(block: pa.Table, results: pa.Table) -> pa.Table:
        smoothing = block.select(SMOOTHING_COLUMNS).to_pylist()[0]
        bits = _bits_per_word(
            Pairs.of(block, key_bits), results.sort_by("shard"), smoothing
        )
        _release_memory()
        return pa.Table.from_struct_array(block["rows"][0].values).append_column(
            "word_bits", bits
        )

    def tag_results(results: DataFrame, is_word_lookup: bool) -> DataFrame:
        return results.select(
            "block", "shard", "values", lit(is_word_lookup).alias("about_words")
        )

    blocks = measure(_compute_smoothing_params(word_stats)).joined_to(
        blocks, ["language"]
    )
    results = tag_results(bigram_counts, False).union(
        tag_results(word_stats.filter(isnotnull("block")), True)
    )
    schema = StructType([*blocks.schema["rows"].dataType.elementType]).add(
        "word_bits", "double"
    )
    return _apply_with_lookup_results(blocks, results, score_block, schema, passes)


def _apply_with_lookup_results(
    blocks: DataFrame,
    results: DataFrame,
    func: Callable,
    schema: str | StructType,
    passes: Turns,
) -> DataFrame:
    """Cogroup each block with its lookup results and apply ``func`` to them."""

    def run_pass(in_pass: Callable) -> DataFrame:
        predicate = in_pass(col("block"))
        cogrouped = (
            blocks.filter(predicate)
            .groupBy("block")
            .cogroup(results.filter(predicate).groupBy("block"))
        )
        return cogrouped.applyInArrow(func, schema)

    return passes.take(run_pass)


def _compute_keys(
    block: pa.Table, key_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word keys (including the start-of-text key), each word's index
    into them, the key of the bigram ending at each word, and the text bounds."""
    hashes, word_ids, bounds = decode_block(block)
    truncated_hashes = np.append(np.maximum(hashes >> (64 - key_bits), 1), np.uint64(0))
    unique_keys, inverse = np.unique(truncated_hashes, return_inverse=True)
    keys = truncated_hashes[word_ids]
    bigram_keys = mix(previous(keys, bounds) * GOLDEN_GAMMA + keys) >> (64 - key_bits)
    return unique_keys, inverse[word_ids], bigram_keys, bounds


def _shard_width(block: pa.Table, key_bits: int) -> int:
    return 2**key_bits // block["shards"][0].as_py() + 1


def _split_into_shard_runs(
    block: pa.Table, keys: np.ndarray, values: np.ndarray, key_bits: int
) -> pa.Table:
    """Range-partition a block's sorted keys and their values across its language's ``shards``."""
    runs = shards.cut(block["block"][0], keys, values, _shard_width(block, key_bits))
    return runs.append_column("language", pa.repeat(block["language"][0], len(runs)))


def _merged(rows: pa.Table, values_per_key: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum the runs' values by key, returning the totals and each run's indices into them."""
    run_keys = list(shards.unpack_keys(rows))
    keys = np.concatenate(run_keys)
    order = np.argsort(keys)
    bounds = run_bounds(keys[order])
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = segment_ids(bounds)
    totals = np.array(
        [
            segment_sums(values[order], bounds)
            for values in shards.unpack_values(rows, values_per_key)
        ]
    )
    return totals, np.split(
        inverse, bounds_from_lengths(list(map(len, run_keys)))[1:-1]
    )


def _aggregate_bigram_counts(rows: pa.Table) -> pa.Table:
    """Return each bigram's total count and an ownership flag, set for the last block containing it."""
    rows = rows.sort_by("block")
    (counts,), indices_by_run = _merged(rows, 1)
    owner = np.empty(len(counts), np.int64)
    for run_id, indices in enumerate(indices_by_run):
        owner[indices] = run_id
    results = (
        np.array([counts[indices], owner[indices] == run_id])
        for run_id, indices in enumerate(indices_by_run)
    )
    return shards.answer(rows, results)


def _partial_word_statistics(
    bigrams: Pairs, counts: np.ndarray, is_owned: np.ndarray
) -> np.ndarray:
    """Compute a block's contribution to the ``NUM_WORD_STATISTICS`` statistics of each of its words."""
    vocab_size = len(bigrams.words)
    owned = np.flatnonzero(is_owned)
    context = bigrams.context_of[owned]
    counts = counts[owned]
    classes = np.minimum(counts, COUNT_CLASSES[-1])
    return np.array(
        [
            np.bincount(bigrams.word_of[bigrams.pair_at], minlength=vocab_size),
            np.bincount(bigrams.word_of[owned], minlength=vocab_size),
            np.bincount(context, counts, vocab_size).astype(np.int64),
            *[
                np.bincount(context[classes == count], minlength=vocab_size)
                for count in COUNT_CLASSES
            ],
        ]
    )


def _aggregate_word_statistics(rows: pa.Table) -> pa.Table:
    """Return each word's continuation count (0 for singletons), its count as a context, and how many
    words follow it once, twice and more often. A final row holds the ``_compute_shard_counts`` totals.
    """
    statistics, indices_by_run = _merged(rows, NUM_WORD_STATISTICS)
    occurrences, continuations, context_counts, n1, n2, *n3_plus = statistics
    word_stats = np.array(
        [continuations * (occurrences > 1), context_counts, n1, n2, sum(n3_plus)]
    )
    results = shards.answer(
        rows, (word_stats[:, indices] for indices in indices_by_run)
    )
    shard_counts = pa.table(
        {"language": rows["language"][:1], **_compute_shard_counts(statistics)}
    )
    return pa.concat_tables([results, shard_counts], promote_options="default")


def _compute_shard_counts(statistics: np.ndarray) -> dict[str, list[int]]:
    """Compute a shard's subtotals of ``COUNT_COLUMNS``. Words are classed by continuation count."""
    occurrences, continuations, _, *bigrams_by_class = statistics
    classes = np.minimum(continuations, COUNT_CLASSES[-1])
    class_masks = [classes == count for count in COUNT_CLASSES]
    repeated = [is_in_class & (occurrences > 1) for is_in_class in class_masks]
    columns = zip(
        COUNT_COLUMNS,
        [occurrences > 0, continuations, *bigrams_by_class, *class_masks, *repeated],
        strict=True,
    )
    return {name: [int(values.sum())] for name, values in columns}


def _compute_smoothing_params(shard_counts: DataFrame) -> DataFrame:
    """Compute each language's discounts, total ``continuations`` and unigram probability ``floor``."""
    totals = shard_counts.groupBy("language").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )

    def estimate_discounts(kind: str) -> Column:
        counts_of_counts = {count: col(f"{kind}_{count}") for count in COUNT_CLASSES}
        return kneser_ney.discounts_from_counts(counts_of_counts, modified=True)

    backoff_mass = col("words_1") - col("repeated_1")
    for count in COUNT_CLASSES:
        backoff_mass += col(f"repeated_{count}") * element_at(
            "word_discounts", min(count, 3)
        )
    floor = try_divide(try_divide(backoff_mass, "continuations"), "vocabulary").alias(
        "floor"
    )
    discounts = {
        "pair_discounts": estimate_discounts("pairs"),
        "word_discounts": estimate_discounts("words"),
    }
    return totals.withColumns(discounts).select(
        "language", *discounts, "continuations", floor
    )


def _bits_per_word(bigrams: Pairs, results: pa.Table, smoothing: dict) -> pa.Array:
    """Compute each text's bits per word from its block's lookup results and ``SMOOTHING_COLUMNS``."""
    lengths = np.diff(bigrams.bounds)
    if not lengths.any():
        return pa.nulls(len(lengths), pa.float64())
    continuations, context_counts, n1, n2, n3_plus = shards.unpack_values(
        results.filter(results["about_words"]), 5
    )
    counts, _ = shards.unpack_values(
        results.filter(pc.invert(results["about_words"])), 2
    )

    def apply_discounts(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
        return counts - np.array([0, *discounts])[np.minimum(counts, 3)]

    unigram_probs = (
        apply_discounts(continuations, smoothing["word_discounts"])
        / smoothing["continuations"]
    )
    unigram_probs += smoothing["floor"]
    discounts = smoothing["pair_discounts"]
    context = bigrams.context_of
    backoff_mass = n1 + discounts[1] * n2 + discounts[2] * n3_plus
    discounted = apply_discounts(counts * (counts > 1), discounts)
    surprisals = -np.log2(
        (discounted + backoff_mass[context] * unigram_probs[bigrams.word_of])
        / context_counts[context]
    )
    bits = segment_sums(surprisals[bigrams.pair_at], bigrams.bounds) / np.maximum(
        lengths, 1
    )
    return pa.array(bits, mask=lengths == 0)
