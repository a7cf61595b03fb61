"""A logistic regression classifier that predicts document quality from the full text.

The features are word shape frequencies, hashed word frequencies, repetition and length.
``site_quality`` combines the classifier's evidence with site-level evidence.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, isnotnull, xxhash64

from sirenlake.llm.arrays import to_list_array, to_matrix, segment_ids
from sirenlake.llm.batches import measure_texts, sanitized_text
from sirenlake.llm.text_statistics import count_words_in_repeated_windows
from sirenlake.llm.words import NUM_SHAPES, Words

WORD_BUCKETS = 128
FEATURES = NUM_SHAPES + WORD_BUCKETS + 3

MAX_EXAMPLES = 20_000
NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model. ``base_log_odds`` is the prior log-odds of high quality."""

    weights: np.ndarray
    base_log_odds: float

    def with_evidence(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols``, ``text_score`` (the probability of high quality) and
        ``evidence`` (the text's log-likelihood ratio of high to low quality) for each row.

        Both scores are null if the text is null or contains no words.
        """

        def score_batch(batch):
            words = Words.of(batch["text"])
            evidence = _features(words) @ self.weights - self.base_log_odds
            return {"evidence": pa.array(evidence, mask=words.per_text == 0)}

        scored = measure_texts(
            docs.select(*passthrough_cols, sanitized_text()),
            score_batch,
            "evidence double",
        )
        return scored.withColumn(
            "text_score", probability(col("evidence") + self.base_log_odds)
        )


def probability(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    l2_penalty: float = 0.1,
) -> QualityClassifier:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled by id hash; their features, not their texts, are
    collected to the driver. Other label values are ignored, and multiple labels for a document are
    averaged. With no training examples, the model gives zero evidence for any text it scores.
    """
    id_hash = xxhash64("doc_id")
    valid_labels = labels.filter(col("quality").isin(0, 1) & isnotnull("doc_id"))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = broadcast(matched_labels.orderBy(id_hash).limit(max_examples))
    examples = measure_texts(
        docs.select("doc_id", sanitized_text()).join(sampled_labels, "doc_id"),
        lambda batch: {"features": to_list_array(_features(Words.of(batch["text"])))},
        "features array<float>",
    )
    # Deduplicate by id so that repeated ids cannot push the sample over max_examples.
    sample = (
        examples.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    sample = sample.sort_by("doc_id")
    targets = sample["label"].to_numpy()
    weights = _fit_logistic(
        to_matrix(sample["features"], FEATURES), targets, l2_penalty
    )
    return QualityClassifier(
        weights, float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    )


def _features(words: Words) -> np.ndarray:
    n_docs = len(words.per_text)
    doc_idx = segment_ids(words.bounds)

    def count_per_doc(bins: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(doc_idx * n_bins + bins, minlength=n_docs * n_bins).reshape(
            n_docs, n_bins
        )

    buckets = (words.hashes % WORD_BUCKETS).view(np.int64)
    counts = count_per_doc(words.shapes(), NUM_SHAPES), count_per_doc(
        buckets, WORD_BUCKETS
    )
    frequencies = np.column_stack(
        [*counts, count_words_in_repeated_windows(words)]
    ).astype(np.float32)
    frequencies /= np.maximum(words.per_text, 1)[:, None]
    log_length = np.log1p(words.per_text) / 10
    return np.column_stack([np.sqrt(frequencies), log_length, np.ones(n_docs)]).astype(
        np.float32
    )


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Minimise the L2-regularised log loss using Newton's method."""
    features = features.astype(np.float64)
    weights = np.zeros(FEATURES)
    for _ in range(NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (predicted - targets) + l2_penalty * weights
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(FEATURES), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights
