"""Per-language Kneser-Ney n-gram models, trained in Spark and stored in sorted hash arrays.

A text is a sequence of symbols from 1 to ``alphabet``, left-padded with 0. An n-gram is bit-packed
into one integer with its last symbol in the lowest bits, so masking gives its suffix and shifting
gives its context. Languages are identified by arbitrary 64-bit integers.

The formulas follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998): ``P(s | context) = weight(context s) + backoff(context) P(s | shorter context)``.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    isnotnull,
    least,
    lit,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from sirenlake.llm import shards
from sirenlake.llm.arrays import SortedHashes, mix, previous, segment_sums
from sirenlake.llm.batches import map_texts, measure_texts
from sirenlake.llm.stupid_backoff import WORDS_PER_BLOCK
from sirenlake.operators.joins import measure
from sirenlake.sources.storage import stored

# Maximum n-grams in a broadcast model. Larger models are sharded and produce the same scores.
MAX_NGRAMS = 2**21

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

Symbolizer = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
ModelBatchMapper = Callable[[pa.RecordBatch, "KneserNeyModel"], Mapping[str, object]]


@dataclass(frozen=True)
class NgramSpace:
    """Integer encoding for n-grams of a given order over the symbols 1 to ``alphabet``."""

    order: int
    alphabet: int

    def __post_init__(self):
        if not 1 <= self.order * self.bits <= 63:
            raise ValueError(
                f"{self.order} symbols of {self.bits} bits do not fit in an integer"
            )

    @property
    def bits(self) -> int:
        return self.alphabet.bit_length()

    def mask(self, order: int) -> int:
        return 2 ** (self.bits * order) - 1

    def ending_at(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        ngrams = symbols = symbols.astype(np.int64, copy=False)
        for _ in range(self.order - 1):
            ngrams = previous(ngrams, bounds)
            ngrams <<= self.bits
            ngrams |= symbols
        return ngrams


@dataclass(frozen=True)
class KneserNeyModel:
    grams: NgramSpace
    weights: SortedHashes
    backoffs: SortedHashes

    def measure_texts(
        self,
        texts: DataFrame,
        batch_fn: ModelBatchMapper,
        schema: str,
        languages: np.ndarray | None = None,
    ) -> DataFrame:
        """Replace ``text`` with the ``schema`` columns that ``batch_fn`` computes for each batch.

        ``batch_fn`` receives a model that can score the batch in all of ``languages`` or, if those
        are omitted, in the batch's own ``language``.
        """
        group_col = "language" if languages is None else None
        return measure_texts(
            texts, lambda batch: batch_fn(batch, self), schema, group_col
        )

    def cross_entropies(
        self, languages: np.ndarray, symbols: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return bits per symbol, with shape (sequences, languages). Empty sequences score 0."""
        ngram_idx, unique_ngrams = pd.factorize(self.grams.ending_at(symbols, bounds))
        losses = -np.log2(
            self.probabilities(languages, unique_ngrams, self.grams.order)
        )
        totals = np.reshape(
            [segment_sums(loss[ngram_idx], bounds) for loss in losses],
            (-1, len(bounds) - 1),
        )
        return (totals / np.maximum(np.diff(bounds), 1)).T

    def probabilities(
        self, languages: np.ndarray, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        """Return P(last symbol | context) for each n-gram, with one row per language."""
        if order == 0:
            return np.full((len(languages), len(ngrams)), 1 / self.grams.alphabet)
        suffix_idx, suffixes = pd.factorize(ngrams & self.grams.mask(order - 1))
        context_idx, contexts = pd.factorize(ngrams >> self.grams.bits)
        lower_order_probs = self.probabilities(languages, suffixes, order - 1)
        weights = self.weights.get(_ngram_keys(languages[:, None], order, ngrams), 0.0)
        backoffs = self.backoffs.get(
            _context_keys(languages[:, None], order, contexts), 1.0
        )
        return weights + backoffs[:, context_idx] * lower_order_probs[:, suffix_idx]


@dataclass(frozen=True)
class ShardedModel:
    """A model too large to broadcast. Each block of texts fetches only the entries it needs."""

    grams: NgramSpace
    symbolize: Symbolizer
    table: shards.ShardedHashes

    def measure_texts(
        self,
        texts: DataFrame,
        batch_fn: ModelBatchMapper,
        schema: str,
        languages: np.ndarray | None = None,
    ) -> DataFrame:
        """Join-based equivalent of ``KneserNeyModel.measure_texts``."""
        ngram_space = self.grams
        symbolize = self.symbolize

        def get_lookup_keys(batch):
            lang_ids = (
                batch["language"].to_numpy()[:1] if languages is None else languages
            )[:, None]
            ngrams = ngram_space.ending_at(*symbolize(batch))
            keys = []
            for order in range(ngram_space.order, 0, -1):
                ngrams = pd.unique(ngrams & ngram_space.mask(order))
                contexts = pd.unique(ngrams >> ngram_space.bits)
                keys += [
                    _ngram_keys(lang_ids, order, ngrams),
                    _context_keys(lang_ids, order, contexts),
                ]
            return np.concatenate(keys, axis=None)

        def process_batch(batch, entries):
            return batch_fn(batch, KneserNeyModel(ngram_space, entries, entries))

        group_col, num_models = (
            ("language", 1) if languages is None else (None, len(languages))
        )
        words_per_block = math.ceil(WORDS_PER_BLOCK / num_models)
        blocks, num_words = shards.split_into_blocks(texts, words_per_block)
        num_blocks = math.ceil(num_words / words_per_block)
        return self.table.measure_blocks(
            blocks, num_blocks, get_lookup_keys, process_batch, schema, group_col
        )


def train(
    texts: DataFrame,
    symbolize: Symbolizer,
    ngram_space: NgramSpace,
    modified: bool,
    max_grams: int = MAX_NGRAMS,
    least_count: int = 1,
) -> KneserNeyModel | ShardedModel:
    """Train a model on all n-grams in ``texts``, which has ``language`` and ``text`` columns.

    ``symbolize`` returns the symbols and bounds for a single-language batch. Interpolated
    Kneser-Ney uses one discount per order; the ``modified`` variant uses three.

    Every n-gram occurring at least ``least_count`` times is stored, regardless of corpus size. The
    rest are pruned and their probability mass goes to the backoff weights. Models with up to
    ``max_grams`` n-grams are broadcast. Larger ones are sharded by hash, with identical results.
    """
    top_order_counts = count_by_language(
        texts, lambda batch: ngram_space.ending_at(*symbolize(batch)), "gram"
    )
    counts = _add_lower_orders(top_order_counts, ngram_space)
    discounts = counts.groupBy("language", "order").agg(
        _estimate_discounts(modified).alias("discounts")
    )

    context_window = Window.partitionBy(
        "language", "order", shiftright("gram", ngram_space.bits)
    )
    discount = element_at("discounts", least("count", lit(3)).cast("int"))
    meets_min_count = col("occurrences") >= least_count
    discounted_count = when(meets_min_count, col("count") - discount)
    total = F.sum("count").over(context_window)
    estimates = stored(
        measure(discounts)
        .joined_to(counts, ["language", "order"])
        .select(
            "language",
            "order",
            "gram",
            (discounted_count / total).alias("weight"),
            ((total - F.sum(discounted_count).over(context_window)) / total).alias(
                "backoff"
            ),
        )
        .where(isnotnull("weight"))
    )
    if (num_ngrams := estimates.count()) <= max_grams:
        return KneserNeyModel(
            ngram_space, *_weights_and_backoffs(estimates.toArrow(), ngram_space)
        )

    def build_entries(batches):
        for table in (
            table
            for batch in batches
            for table in _weights_and_backoffs(batch, ngram_space)
        ):
            yield pa.record_batch(
                {"key": table.keys.view(np.int64), "value": table.values}
            )

    entries = estimates.mapInArrow(build_entries, "key long, value float")
    table = shards.ShardedHashes.of(entries, math.ceil(num_ngrams / max_grams))
    return ShardedModel(ngram_space, symbolize, table)


def language_key() -> Column:
    """Hash the ``lang`` column, including nulls, to the language ID used by the models."""
    return xxhash64("lang").alias("language")


def count_by_language(
    texts: DataFrame, extract_values: Callable[[pa.RecordBatch], np.ndarray], name: str
) -> DataFrame:
    """Return the ``count`` of each extracted integer per ``language``; ``name`` is its column."""

    def count_batch(batch):
        values, counts = (
            pa.array(extract_values(batch).view(np.int64)).value_counts().flatten()
        )
        language = pa.repeat(batch["language"][0], len(values))
        return {"language": language, name: values, "count": counts}

    partial_counts = map_texts(
        texts, count_batch, f"language long, {name} long, count long", "language"
    )
    return stored(
        partial_counts.groupBy("language", name).agg(F.sum("count").alias("count"))
    )


def _ngram_keys(
    language: np.ndarray, order: np.ndarray | int, ngram: np.ndarray
) -> np.ndarray:
    return mix(ngram) ^ mix(mix(language) + np.uint64(order))


def _context_keys(
    language: np.ndarray, order: np.ndarray | int, context: np.ndarray
) -> np.ndarray:
    """Return context hash keys, which differ from n-gram keys so that both can share a table."""
    return ~_ngram_keys(language, order, context)


def _weights_and_backoffs(
    estimates: pa.Table | pa.RecordBatch, ngram_space: NgramSpace
) -> tuple[SortedHashes, SortedHashes]:
    language, order, ngram, weight, backoff = (
        column.to_numpy() for column in estimates.columns
    )
    contexts = _context_keys(language, order, ngram >> ngram_space.bits)
    return (
        SortedHashes.of(_ngram_keys(language, order, ngram), weight.astype(np.float32)),
        SortedHashes.of(contexts, backoff.astype(np.float32)),
    )


def _add_lower_orders(
    top_order_counts: DataFrame, ngram_space: NgramSpace
) -> DataFrame:
    """Add lower-order n-grams, with continuation counts (distinct preceding symbols) as ``count``."""
    levels = [
        top_order_counts.withColumns(
            {"occurrences": col("count"), "order": lit(ngram_space.order)}
        )
    ]
    for order in range(ngram_space.order - 1, 0, -1):
        suffix = col("gram").bitwiseAND(ngram_space.mask(order)).alias("gram")
        count_aggs = F.count("*").alias("count"), F.sum("occurrences").alias(
            "occurrences"
        )
        lower_order_counts = levels[-1].groupBy("language", suffix).agg(*count_aggs)
        levels.append(lower_order_counts.withColumn("order", lit(order)))
    return stored(reduce(DataFrame.unionByName, levels))


def _estimate_discounts(modified: bool) -> Column:
    count_freqs = {count: count_if(col("count") == count) for count in (1, 2, 3, 4)}
    return discounts_from_counts(count_freqs, modified)


def discounts_from_counts(count_freqs: Mapping[int, Column], modified: bool) -> Column:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with each count."""
    base_discount = try_divide(count_freqs[1], count_freqs[1] + 2 * count_freqs[2])

    def estimate_discount(count: int) -> Column:
        estimate = count - (count + 1) * base_discount * try_divide(
            count_freqs[count + 1], count_freqs[count]
        )
        is_valid = (estimate > 0) & (estimate < count)
        return when(is_valid, estimate).otherwise(FALLBACK_DISCOUNTS[count - 1])

    # The estimate for a count of 1 is also the single discount of the unmodified model.
    return array(*[estimate_discount(count if modified else 1) for count in (1, 2, 3)])
