import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from sirenlake.llm import stupid_backoff
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    prose,
    split_words,
)
from tests.support import assert_same_rows, physical_plan

ROWS = [
    *[(i, prose(i, 2 * i)) for i in range(80)],
    *[
        (i, replace_random_words(prose(70, 140), i % 3, i).upper())
        for i in range(80, 120)
    ],
    *EDGE_CASE_ROWS,
]


def count_ngrams(text: str | None, order: int) -> Counter:
    """Count all n-grams up to `order`. The empty tuple maps to the total word count."""
    words = tuple(split_words((text or "").lower()))
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(order, end) + 1)
    )


def compute_reference_scores(
    text: str | None, order: int, corpus_counts: Counter, held_out_counts: Counter
) -> tuple:
    def count(ngram):
        return corpus_counts[ngram] - held_out_counts[ngram]

    words = tuple(split_words((text or "").lower()))
    log_score = 0.0
    num_backed_off = 0
    num_unseen = 0
    for end in range(1, len(words) + 1):
        ngram, factor = words[max(end - order, 0) : end], 1.0
        while ngram and not count(ngram):
            ngram, factor = ngram[1:], factor * 0.4
        log_score += math.log10(
            factor * (count(ngram) if ngram else 1) / max(count(ngram[:-1]), 1)
        )
        num_backed_off = num_backed_off + (factor < 1)
        num_unseen = num_unseen + (not ngram)
    return (
        len(words),
        log_score,
        10 ** (-log_score / len(words)) if words else None,
        num_backed_off,
        num_unseen,
    )


def count_corpus_ngrams(rows, order: int) -> Counter:
    counts = Counter()
    for row in rows:
        counts.update(count_ngrams(row[1], order))
    return counts


def test_score_matches_hand_computed_value(spark):
    ngram_table = stupid_backoff.count_ngrams(
        documents(spark, enumerate(["a b c", "a b d", "c a"]))
    )
    [result] = stupid_backoff.score(
        documents(spark, [(1, "A b c a d z")]), ngram_table
    ).collect()
    word_scores = [3 / 8, 2 / 3, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 1 / 8, 0.4**3 * 1 / 8]
    assert result.log10_score == pytest.approx(math.log10(math.prod(word_scores)))
    assert (result.n_words, result.n_backed_off, result.n_unseen) == (6, 3, 1)


@pytest.mark.parametrize(
    ("order", "sizes"),
    [(3, [10**6]), (5, [2000]), (3, [2000, 2])],
    ids=["large blocks", "small blocks", "two relays"],
)
def test_leave_one_out_scores_match_reference(spark, order, sizes):
    corpus_counts = count_corpus_ngrams(ROWS, order)
    expected = [
        (
            doc_id,
            *compute_reference_scores(
                text, order, corpus_counts, count_ngrams(text, order)
            ),
        )
        for doc_id, text, *_ in ROWS
    ]
    actual_df = stupid_backoff.score_leave_one_out(
        documents(spark, ROWS), order, *sizes
    )
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize(
    ("known", "fan_out"),
    [(ROWS[:60], 99), (ROWS[:60], 3), ([], 99)],
    ids=["some", "relay", "none"],
)
def test_scores_rows_against_separate_training_corpus(spark, known, fan_out):
    corpus_counts = count_corpus_ngrams(known, 3)
    ngram_table = stupid_backoff.count_ngrams(
        documents(spark, known), max_fan_out=fan_out
    )
    expected = [
        (doc_id, *compute_reference_scores(text, 3, corpus_counts, Counter()))
        for doc_id, text, *_ in ROWS
    ]
    assert_same_rows(
        stupid_backoff.score(documents(spark, ROWS), ngram_table).collect(), expected
    )


@pytest.mark.parametrize(
    ("words", "legs"), [(0, 1), (10**9, 1), (10**10, 2), (3 * 10**13, 3)]
)
def test_task_fan_out_is_bounded_regardless_of_corpus_size(words, legs):
    layout = stupid_backoff.PartitionLayout(3, words)
    fan_outs = [
        width / next_width
        for width, next_width in pairwise([2**layout.key_bits, *layout.widths])
    ]
    assert len(fan_outs) == legs and max(fan_outs) <= stupid_backoff.MAX_FAN_OUT


def test_duplicate_rows_are_balanced_across_blocks_and_all_scored(spark):
    rows = [*ROWS[:80], *[(None, prose(1, 20))] * 1500, *[(7, None)] * 5000]
    docs_df = documents(spark, rows)
    corpus_counts = count_corpus_ngrams(rows, 3)
    block_sizes = Counter()
    for _, text, block in stupid_backoff.assign_blocks(docs_df, words_per_block=2000)[
        0
    ].collect():
        block_sizes[block] += len(split_words(text)) + 1
    assert max(block_sizes.values()) < 3000

    expected = [
        (
            row[0],
            *compute_reference_scores(
                row[1], 3, corpus_counts, count_ngrams(row[1], 3)
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        stupid_backoff.score_leave_one_out(docs_df, 3, 2000).collect(), expected
    )


def test_shuffles_texts_and_ngrams_once_without_broadcast(spark):
    scores_df = stupid_backoff.score_leave_one_out(documents(spark, ROWS[:20]))
    scores_df.collect()
    final_plan = physical_plan(scores_df).partition("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"[-:] Exchange", final_plan)) == 4
        and "Broadcast" not in final_plan
    )


def test_empty_input_returns_no_rows(spark):
    assert stupid_backoff.score_leave_one_out(documents(spark, [])).count() == 0
