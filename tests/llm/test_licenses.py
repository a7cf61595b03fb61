"""Tests for license notice matching. Notices are synthetic, and many are deliberately misspelt."""

import random
import re

import pyarrow as pa
import pytest

from sirenlake.llm.licenses import (
    LICENSE_NOTICES,
    LicenseNotice,
    NoticeMatcher,
    find_notices,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import sort_rows, physical_plan

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def matches(text: str, notices=LICENSE_NOTICES) -> list[tuple]:
    """Return the label, edit distance, starting word index and matched text of each match."""
    [text_matches] = NoticeMatcher(notices)(pa.record_batch({"text": [text]}))[
        "matches"
    ]
    return [
        (label, edits, word_index, text[start:end])
        for label, _, edits, word_index, start, end in text_matches
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 é: (MIT--\nLicense).", [("mit", 0, 2, "MIT--\nLicense")]),
        ("the Apachee Licence, 2.0", [("apache", 2, 1, "Apachee Licence")]),
        ("Genera1 PublicLicen se", [("gpl", 3, 0, "Genera1 PublicLicen se")]),
        (
            "mit license mit license",
            [("mit", 0, word_index, "mit license") for word_index in (0, 2)],
        ),
        ("a apache license b", [("apache", 0, 1, "apache license")]),
        ("CC BY-NC 4.0", [("cc-by-nc", 0, 0, "CC BY-NC")]),
        ("permit license, submit licenses, mat licence, cc by no", []),
    ],
)
def test_finds_notices_with_edit_distances_and_spans(text, expected):
    assert matches(text) == expected


def test_reports_position_of_each_repeated_notice():
    expected = [("gpl", 1, 4 * i + 1, "General Public Licence") for i in range(20_000)]
    assert (
        matches("GNU General Public Licence. " * 20_000, [LICENSE_NOTICES[3]])
        == expected
    )


def test_reports_nested_notices():
    assert [label for label, *_ in matches("Lesser General Public License")] == [
        "lgpl",
        "gpl",
    ]


@pytest.mark.parametrize(
    "notice", [n for n in LICENSE_NOTICES if n.max_edits], ids=lambda n: n.phrase
)
def test_seeded_search_matches_brute_force(notice):
    rng = random.Random(notice.phrase)
    for _ in range(40):
        characters = list(notice.phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            i = rng.randrange(len(characters))
            characters[i : i + rng.randint(0, 1)] = rng.choice(["", " ", "x", "é"])
        words = f"see {''.join(characters)} here".split()
        candidates = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_distance = min(
            edit_distance(notice.phrase, candidate) for candidate in candidates
        )
        actual = [edits for _, edits, _, _ in matches(", ".join(words), [notice])]
        assert actual == (
            [min_distance] if min_distance <= notice.max_edits else []
        ), words


def test_scans_full_text_of_every_row_without_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, (1, f"{prose(1, 100_000)} All rights reserved")]
    findings_df = find_notices(documents(spark, rows))
    actual = [
        (row.doc_id, row.n_words, [m.word for m in row.matches])
        for row in findings_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (
            doc_id,
            len(re.findall(WORD_PATTERN, text or "")),
            [100_000] if doc_id == 1 else [],
        )
        for doc_id, text, *_ in rows
    )
    assert "Exchange" not in physical_plan(findings_df)
    assert find_notices(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("phrase", "edits"), [("MIT license", 1), ("two  spaces", 0), ("gpl", 1)]
)
def test_rejects_invalid_notice(phrase, edits):
    with pytest.raises(ValueError):
        LicenseNotice("label", phrase, edits)
