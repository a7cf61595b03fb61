"""Quality filtering with basic heuristics and per-language n-gram perplexity bounds.

Two modified Kneser-Ney models are trained on the whole corpus. The first keeps common words and
replaces every other word with its shape, such as "long, uppercase, with a comma", so it models the
structure of a language's prose rather than its topic. Lists, menus, all-caps and repetitive text
are far more predictable than prose and fall below the lower bound; scrambled or foreign-language
text is far less predictable and exceeds the upper bound.

Gibberish mixed with ordinary function words has the same shapes as prose. To catch it, the second
model (``word_model``) scores the words themselves and has its own upper bound.

Heavily duplicated prose also has low perplexity, but should be left to deduplication. A text is
therefore exempt from the lower bound if its ``variety`` (unigram perplexity under its own word
frequencies) is not unusually low.

Words are whitespace-delimited. Null text has no words, so it fails the heuristics and has null
perplexity. A null ``lang`` is treated as a separate language. Duplicate rows are each counted and
get the same result. Bounds are inclusive, texts are never truncated, ids may be null, other columns
are ignored, and empty input produces empty output.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, struct, when

from sirenlake.llm import kneser_ney, word_model
from sirenlake.llm.arrays import (
    SortedHashes,
    mix,
    segment_ids,
    segment_positions,
    run_bounds,
)
from sirenlake.llm.batches import sanitized_text
from sirenlake.llm.histograms import quantiles
from sirenlake.llm.identity import document_key, exclude_documents
from sirenlake.llm.text_statistics import STATISTICS_SCHEMA, compute_statistics
from sirenlake.llm.words import NUM_SHAPES, Words
from sirenlake.operators.joins import measure
from sirenlake.sources.storage import stored, materialize_with_cleanup

MAX_COMMON_WORDS = 2**20


@dataclass(frozen=True)
class QualityRules:
    """Keeps documents with at least ``min_words`` words, at most ``max_repeated_percent`` of them
    in repeated trigrams, a perplexity within the language's bounds, and a word perplexity at or
    below its own upper bound.

    Bounds are centred on the median of the distinct texts that pass the heuristics. In log space,
    the margin is ``fence`` times the distance to the upper quartile, and at least ``log(min_ratio)``.
    A word is common if its relative frequency in its language is at least ``1 / common_one_in``.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    fence: float = 7.0
    min_ratio: float = 2.0
    order: int = 3
    common_one_in: int = 2000
    max_grams: int = kneser_ney.MAX_NGRAMS

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``STATISTICS_SCHEMA`` columns, ``base_failed``, ``kept``,
        ``perplexity`` with its ``lower`` and ``upper`` bounds, ``variety``, and
        ``word_perplexity`` with its upper bound ``word_upper``."""
        results = self._verdicts(docs)
        return results.select("document.doc_id", *results.drop("document").columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``report`` marks as ``kept``."""
        return exclude_documents(docs, self._verdicts(docs).filter(~col("kept")))

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        n_words = col("n_words")
        n_repeated = col("n_repeat_words")
        failed = (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeated_percent * n_words
        )
        texts = docs.select(document_key(), kneser_ney.language_key(), sanitized_text())
        word_scores = _compute_word_perplexities(texts)
        shape_scores = materialize_with_cleanup(
            docs.sparkSession, lambda: self._scored(texts)
        )
        joined = shape_scores.join(word_scores, ["document", "language"])
        scored = stored(joined).withColumn("base_failed", failed)
        bounds = measure(self._bands(scored.filter(~col("base_failed"))))
        perplexity = col("perplexity")
        too_low = (perplexity < col("lower")) & (col("variety") < col("least_variety"))
        too_high = (perplexity > col("upper")) | (
            col("word_perplexity") > col("word_upper")
        )
        is_rejected = col("base_failed") | too_low | too_high
        return bounds.joined_to(scored, ["language"], "left").select(
            *scored.drop(
                "language", "perplexity", "variety", "word_perplexity"
            ).columns,
            is_rejected.eqNullSafe(False).alias("kept"),
            *[
                "perplexity",
                "lower",
                "upper",
                "variety",
                "word_perplexity",
                "word_upper",
            ],
        )

    def _scored(self, texts: DataFrame) -> DataFrame:
        corpus = texts.drop("document")
        vocabulary = _find_common_words(corpus, self.common_one_in)

        def encode_batch(batch):
            words = Words.of(batch["text"])
            return (
                _encode_words(vocabulary, _get_batch_language(batch), words),
                words.bounds,
            )

        ngram_space = kneser_ney.NgramSpace(self.order, NUM_SHAPES + self.common_one_in)
        # Prune singleton n-grams, which would only lower their own document's perplexity.
        model = kneser_ney.train(
            corpus,
            encode_batch,
            ngram_space,
            modified=True,
            max_grams=self.max_grams,
            least_count=2,
        )

        def score_batch(batch, model):
            language = _get_batch_language(batch)
            words = Words.of(batch["text"])
            symbols = _encode_words(vocabulary, language, words)
            is_empty = words.per_text == 0
            cross_entropy = model.cross_entropies(language, symbols, words.bounds)[:, 0]
            return compute_statistics(batch["text"], words) | {
                "perplexity": pa.array(2**cross_entropy, mask=is_empty),
                "variety": pa.array(
                    2 ** _unigram_entropies(symbols, words.bounds), mask=is_empty
                ),
            }

        schema = f"{STATISTICS_SCHEMA}, perplexity double, variety double"
        return model.measure_texts(texts, score_batch, schema)

    def _bands(self, scored: DataFrame) -> DataFrame:
        """Compute per-language bounds: ``lower``, ``upper``, ``least_variety`` and ``word_upper``."""
        metrics = ["perplexity", "variety", "word_perplexity"]
        deduplicated = scored.select(
            "language", "document.text_hash", *metrics
        ).distinct()
        values = deduplicated.unpivot("language", metrics, "measure", "value")
        values = values.withColumn("of", struct("language", "measure"))
        log_quantiles = quantiles(values, "of", log("value"), median=0.5, quartile=0.75)
        median = col("median")
        min_margin = lit(math.log(self.min_ratio))
        margin = greatest(self.fence * (col("quartile") - median), min_margin)
        is_shape_ppl, is_variety, is_word_ppl = (
            col("of.measure") == name for name in metrics
        )
        return log_quantiles.groupBy("of.language").agg(
            F.max(when(is_shape_ppl, exp(median - margin))).alias("lower"),
            F.max(when(is_shape_ppl, exp(median + margin))).alias("upper"),
            F.max(when(is_variety, exp(median - margin))).alias("least_variety"),
            F.max(when(is_word_ppl, exp(median + margin))).alias("word_upper"),
        )


def _compute_word_perplexities(texts: DataFrame) -> DataFrame:
    """Return one word perplexity per ``document`` and ``language``; duplicates score identically."""
    grouped = word_model.cross_entropies(texts).groupBy("document", "language")
    return stored(grouped.agg(F.pow(2.0, F.max("word_bits")).alias("word_perplexity")))


def _find_common_words(texts: DataFrame, inv_freq: int) -> SortedHashes:
    """Map each language's words with relative frequency at least ``1 / inv_freq`` to symbol ids.

    A language has at most ``inv_freq`` such words. The frequency threshold is raised if the total
    across languages could exceed ``MAX_COMMON_WORDS``.
    """
    counts = kneser_ney.count_by_language(
        texts, lambda batch: Words.of(batch["text"]).hashes, "word"
    )
    totals = measure(counts.groupBy("language").agg(F.sum("count").alias("total")))
    inv_freq = min(inv_freq, MAX_COMMON_WORDS // (totals.rows.count() or 1))
    common = totals.joined_to(counts, ["language"]).filter(
        col("count") * inv_freq >= col("total")
    )
    vocabulary = common.select("language", "word").toArrow()
    vocabulary = vocabulary.sort_by([("language", "ascending"), ("word", "ascending")])
    language, word = (column.to_numpy() for column in vocabulary.columns)
    symbols = NUM_SHAPES + 1 + segment_positions(run_bounds(language))
    return SortedHashes.of(word.view(np.uint64) ^ mix(language), symbols)


def _encode_words(
    vocabulary: SortedHashes, language: np.ndarray, words: Words
) -> np.ndarray:
    return vocabulary.get(words.hashes ^ mix(language), words.shapes() + 1)


def _unigram_entropies(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the entropy, in bits, of each text's symbol distribution."""
    keys, counts = np.unique(segment_ids(bounds) << 32 | symbols, return_counts=True)
    doc_idx = keys >> 32
    frequencies = counts / np.diff(bounds)[doc_idx]
    return np.bincount(
        doc_idx, -frequencies * np.log2(frequencies), len(bounds) - 1
    ).astype(float)


def _get_batch_language(batch: pa.RecordBatch) -> np.ndarray:
    return batch["language"].to_numpy()[:1]
