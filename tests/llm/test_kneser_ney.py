import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from sirenlake.llm import kneser_ney
from sirenlake.llm.arrays import bounds_from_lengths

GRAMS = kneser_ney.NgramSpace(order=3, alphabet=20)
SYMBOLS = range(1, GRAMS.alphabet + 1)


def generate_sequences(language: int) -> list[list[int]]:
    rng = random.Random(language)
    symbols = SYMBOLS[:-1]
    return [
        rng.choices(symbols, [1 / s**2 for s in symbols], k=length)
        for length in range(60)
    ]


def symbolize(batch):
    texts = batch["text"].to_pylist()
    return np.array(list("".join(texts).encode()), int), bounds_from_lengths(
        list(map(len, texts))
    )


def train(
    spark, modified: bool, max_grams: int = kneser_ney.MAX_NGRAMS, least_count: int = 1
):
    rows = [
        {"language": n, "text": bytes(s).decode()}
        for n in (1, 2)
        for s in generate_sequences(n)
    ]
    texts_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    return kneser_ney.train(
        texts_df, symbolize, GRAMS, modified, max_grams, least_count
    )


def probabilities(model, language: int, ngrams: list[tuple]) -> np.ndarray:
    packed = [(a << 2 * GRAMS.bits) + (b << GRAMS.bits) + c for a, b, c in ngrams]
    return model.probabilities(np.array([language]), np.array(packed), GRAMS.order)[0]


class ReferenceModel:
    def __init__(self, sequences: list[list[int]], modified: bool):
        padded = [(0, 0, *sequence) for sequence in sequences]
        self.counts = {
            3: Counter(s[i : i + 3] for s in padded for i in range(len(s) - 2))
        }
        for order in (2, 1):
            self.counts[order] = Counter(ngram[1:] for ngram in self.counts[order + 1])
        self.having = {
            order: Counter(counts.values()) for order, counts in self.counts.items()
        }
        self.classes = 3 if modified else 1

    def discount(self, order: int, count: int) -> float:
        n = self.having[order]
        k = min(count, self.classes)
        estimate = (
            n[1] and n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
        )
        return estimate if 0 < estimate < k else k / 2

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / GRAMS.alphabet
        order = len(ngram)
        backoff_prob = self.probability(ngram[1:])
        context_counts = [
            count
            for other, count in self.counts[order].items()
            if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return backoff_prob
        count = self.counts[order][ngram]
        backoff_mass = sum(self.discount(order, c) for c in context_counts)
        return (
            count - self.discount(order, count) + backoff_mass * backoff_prob
        ) / sum(context_counts)


@pytest.mark.parametrize("modified", [False, True], ids=["interpolated", "modified"])
def test_probabilities_match_reference_model(spark, modified):
    model = train(spark, modified)
    ngrams = list(product([0, 1, 7], [0, 1, 2, 20], SYMBOLS))
    for language in (1, 2):
        reference = ReferenceModel(generate_sequences(language), modified)
        expected = list(map(reference.probability, ngrams))
        assert probabilities(model, language, ngrams) == pytest.approx(
            expected, rel=1e-5
        )

    bits = model.cross_entropies(
        np.array([2, 3]), np.array([1, 20]), np.array([0, 0, 2])
    )
    expected_bits = -np.log2(
        [reference.probability(ngram) for ngram in [(0, 0, 1), (0, 1, 20)]]
    ).mean()
    assert bits == pytest.approx(
        np.array([[0, 0], [expected_bits, np.log2(GRAMS.alphabet)]])
    )


@pytest.mark.parametrize("least_count", [1, 2])
def test_sharded_model_scores_match_broadcast_model(spark, least_count):
    def score(batch, model):
        language = batch["language"].to_numpy()[:1]
        return {"bits": model.cross_entropies(language, *symbolize(batch))[:, 0]}

    cases = enumerate(product((1, 2, 3), [*generate_sequences(1), [20, 20, 1]]))
    rows = [{"no": i, "language": n, "text": bytes(s).decode()} for i, (n, s) in cases]
    texts_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    unsharded, sharded = (
        train(spark, True, limit, least_count) for limit in (kneser_ney.MAX_NGRAMS, 180)
    )
    expected_df, actual_df = (
        m.measure_texts(texts_df, score, "bits double") for m in (unsharded, sharded)
    )
    assert len(unsharded.weights.keys) > 180 and sharded.table.rows.count() > 1
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_probabilities_sum_to_one_after_pruning_singletons(spark):
    model = train(spark, modified=True, least_count=2)
    for context in [(0, 0), (1, 1), (2, 9), (20, 20)]:
        distribution = probabilities(
            model, 1, [(*context, symbol) for symbol in SYMBOLS]
        )
        assert (
            distribution.sum() == pytest.approx(1, abs=1e-5) and distribution.min() > 0
        )


def test_ngram_space_rejects_integer_overflow():
    with pytest.raises(ValueError, match="do not fit"):
        kneser_ney.NgramSpace(order=5, alphabet=2**15 - 1)
