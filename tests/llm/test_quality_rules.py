import random
import re
from collections import Counter
from dataclasses import replace
from string import ascii_lowercase

import pytest

from sirenlake.llm import kneser_ney, shards
from sirenlake.llm.quality_rules import QualityRules
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.llm.test_words import plain_statistics
from tests.support import sort_rows, collect_sorted_rows


def make_gibberish(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aZ7.#", k=rng.randint(1, 9))) for _ in range(60)
    )


def make_half_repeated_text(extra_words: int) -> str:
    return " ".join(
        [*[f"w{i}" for i in range(25)] * 2, *[f"x{i}" for i in range(extra_words)]]
    )


CLEAN_ROWS = [
    (i, prose(i, 150, lang), lang, "web")
    for i, lang in enumerate(["north", "east"] * 200)
]
DUPLICATE_ROWS = [(doc_id, prose(1000)) for doc_id in range(1000, 1200)]
# Deliberately corrupted texts.
LOW_QUALITY_TEXTS = {
    2000: " | ".join(word for word in prose(2000, 400).split() if len(word) > 5),
    2001: " ".join(f"{word.strip('.,')}###" for word in prose(2001, 300).split()),
    2002: make_gibberish(2002),
}
BOUNDARY_TEXTS = {
    3000: prose(3000, 49),
    3001: prose(3001, 50),
    3002: make_half_repeated_text(49),
    3003: make_half_repeated_text(50),
}
ROWS = [
    *CLEAN_ROWS,
    *DUPLICATE_ROWS,
    *LOW_QUALITY_TEXTS.items(),
    *BOUNDARY_TEXTS.items(),
    *EDGE_CASE_ROWS,
]
RULES = QualityRules(common_one_in=300)


@pytest.fixture(scope="module")
def report(spark):
    return RULES.report(documents(spark, ROWS)).collect()


@pytest.fixture(scope="module")
def verdict(report):
    return {row.doc_id: row for row in report}


def test_statistics_match_reference_for_every_row(report):
    expected = [(doc_id, *plain_statistics(text or "")) for doc_id, text, *_ in ROWS]
    assert sort_rows(row[:6] for row in report) == sort_rows(expected)


def test_base_thresholds_are_inclusive(verdict):
    assert [verdict[doc_id].base_failed for doc_id in BOUNDARY_TEXTS] == [
        True,
        False,
        True,
        False,
    ]
    assert not any(row.kept for row in verdict.values() if row.base_failed)


def test_clean_text_passes_per_language_perplexity_bounds(verdict):
    assert all(verdict[doc_id].kept for doc_id, *_ in CLEAN_ROWS)
    assert verdict[0].lower == verdict[2].lower != verdict[1].lower


def test_repetitive_text_and_gibberish_fall_outside_perplexity_bounds(verdict):
    menu, symbols, gibberish = (verdict[doc_id] for doc_id in LOW_QUALITY_TEXTS)
    assert not any(row.kept or row.base_failed for row in (menu, symbols, gibberish))
    assert menu.perplexity < menu.lower and symbols.perplexity < symbols.lower
    assert gibberish.perplexity > gibberish.upper


def test_rejects_text_with_corrupted_content_words(spark):
    rng = random.Random(0)
    counts = Counter(
        word
        for _, text, lang, _ in CLEAN_ROWS
        if lang == "north"
        for word in text.split()
    )
    common_words = {
        word for word, n in counts.items() if n * RULES.common_one_in >= counts.total()
    }

    def corrupt_if_rare(word: str) -> str:
        noise = re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), word)
        return word if word in common_words else noise

    # Synthetic corrupted texts: rare words keep their shapes but get random letters.
    corrupted = {
        i: " ".join(map(corrupt_if_rare, prose(i, 150).split()))
        for i in range(4000, 4005)
    }
    report = RULES.report(documents(spark, [*CLEAN_ROWS, *corrupted.items()])).collect()
    assert {row.doc_id for row in report if not row.kept} == corrupted.keys()
    for row in (row for row in report if row.doc_id in corrupted):
        assert not row.base_failed and row.lower < row.perplexity < row.upper
        assert row.word_perplexity > row.word_upper


def test_keeps_text_with_low_perplexity_caused_by_duplicates(verdict):
    assert verdict[1000].perplexity < verdict[1000].lower and verdict[1000].kept


def test_handles_edge_case_rows(verdict):
    assert {
        (verdict[doc_id].kept, verdict[doc_id].perplexity) for doc_id in (-1, -2, -3)
    } == {(False, None)}
    assert verdict[-5].kept and verdict[-9].kept


def test_apply_matches_report_and_preserves_input_columns(spark, report):
    docs_df = documents(spark, ROWS)
    filtered_df = RULES.apply(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [(row.doc_id, "theirs") for row in report if row.kept]
    assert collect_sorted_rows(filtered_df, "doc_id", "kept") == sort_rows(expected)


def test_each_shard_lookup_serves_at_most_half_the_blocks(spark, monkeypatch):
    num_blocks, original_lookup = 200, shards.answer

    def lookup_with_limit(requests, values):
        if len(requests) > num_blocks / 2:
            raise MemoryError(
                f"one look-up was sent the keys of {len(requests)} blocks"
            )
        return original_lookup(requests, values)

    docs_df = documents(spark, CLEAN_ROWS)
    expected = collect_sorted_rows(RULES.report(docs_df))
    monkeypatch.setattr(
        kneser_ney, "WORDS_PER_BLOCK", 150 * len(CLEAN_ROWS) // num_blocks
    )
    monkeypatch.setattr(shards, "answer", lookup_with_limit)
    assert (
        collect_sorted_rows(replace(RULES, max_grams=8000).report(docs_df)) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert RULES.report(documents(spark, [])).count() == 0
