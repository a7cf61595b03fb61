import math
import random
import time
from collections import Counter
from itertools import pairwise
from pathlib import Path
from statistics import mean

import pytest

from sirenlake.llm import word_model
from sirenlake.llm.batches import sanitized_text
from sirenlake.llm.kneser_ney import language_key
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, split_words

TEXTS = [
    *[(prose(i, i, lang), lang) for i, lang in enumerate(["north", "east"] * 60)],
    *[(text, lang) for _, text, lang, _ in EDGE_CASE_ROWS],
    ("", "silent"),
]


def discount_counts(counts: Counter, occurrences: Counter) -> Counter:
    n = Counter(counts.values())

    def discount(k: int) -> float:
        estimate = (
            n[1] and n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
        )
        return estimate if 0 < estimate < k else k / 2

    return Counter(
        {g: c - discount(min(c, 3)) for g, c in counts.items() if occurrences[g] > 1}
    )


def compute_reference_cross_entropy(
    words_by_doc: dict[int, list[str]],
) -> dict[int, float | None]:
    unigrams = Counter(word for words in words_by_doc.values() for word in words)
    bigrams = Counter(
        bigram for words in words_by_doc.values() for bigram in pairwise([None, *words])
    )
    discounted_unigrams = discount_counts(
        Counter(word for _, word in bigrams), unigrams
    )
    discounted_bigrams = discount_counts(bigrams, bigrams)
    context_totals = Counter()
    backoff_mass = Counter()
    for bigram, count in bigrams.items():
        context_totals[bigram[0]] += count
        backoff_mass[bigram[0]] += count - discounted_bigrams[bigram]
    uniform_mass = len(bigrams) - discounted_unigrams.total()

    def compute_surprisal(context: str | None, word: str) -> float:
        unigram_prob = (discounted_unigrams[word] + uniform_mass / len(unigrams)) / len(
            bigrams
        )
        return -math.log2(
            (discounted_bigrams[context, word] + backoff_mass[context] * unigram_prob)
            / context_totals[context]
        )

    return {
        doc_id: mean(map(compute_surprisal, [None, *words], words)) if words else None
        for doc_id, words in words_by_doc.items()
    }


@pytest.mark.parametrize("sizes", [(), (4000, 5000)], ids=["one shard", "many shards"])
def test_cross_entropies_match_reference(spark, sizes):
    docs_df = documents(spark, [(i, *row, "web") for i, row in enumerate(TEXTS)])
    texts_df = docs_df.select("doc_id", language_key(), sanitized_text())
    expected = {}
    for language in {lang for _, lang in TEXTS}:
        words_by_doc = {
            i: split_words(text)
            for i, (text, lang) in enumerate(TEXTS)
            if lang == language
        }
        expected |= compute_reference_cross_entropy(words_by_doc)
    actual = (
        word_model.cross_entropies(texts_df, *sizes)
        .select("doc_id", "word_bits")
        .collect()
    )
    assert len(actual) == len(TEXTS) and dict(actual) == pytest.approx(
        expected, abs=1e-9
    )


def test_raw_text_is_not_shuffled(spark):
    def get_shuffle_write_bytes() -> int:
        spark_context = spark.sparkContext._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    # Use long, random synthetic words so that compression cannot hide a shuffle of the text.
    rng = random.Random(0)
    rows = [
        (i, " ".join(rng.randbytes(500).hex() for _ in range(20))) for i in range(100)
    ]
    texts_df = documents(spark, rows).select("doc_id", language_key(), sanitized_text())
    texts_df = texts_df.localCheckpoint()
    bytes_before = get_shuffle_write_bytes()
    assert len(word_model.cross_entropies(texts_df).dropna().collect()) == len(rows)
    assert (
        0
        < get_shuffle_write_bytes() - bytes_before
        < sum(len(text) for _, text in rows) / 5
    )


def test_shuffle_files_are_cleaned_up_after_scoring(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    docs_df = documents(spark, [(i, prose(i)) for i in range(50)])
    files_before = list_shuffle_files()
    original_conf = spark.conf.getAll
    scores_df = word_model.cross_entropies(
        docs_df.select("doc_id", language_key(), sanitized_text())
    )
    assert len(scores_df.collect()) == 50
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    assert spark.conf.get(cleanup_key) == original_conf.get(cleanup_key, "false")
