"""Fuzzy matching of short license notices in full texts, tolerating a few typos or OCR errors.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, any match
leaves one seed intact, so an exact search for the seeds finds every candidate position. Candidates
are then verified with the ``regex`` library's fuzzy matching, which gives the edit distance.

Texts are normalized to words separated by single spaces, with ASCII letters lower-cased. A word is
a run of digits, ASCII letters and non-ASCII characters. Matches start and end on word boundaries.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from sirenlake.llm.arrays import bounds_from_lengths
from sirenlake.llm.batches import measure_texts, sanitized_text
from sirenlake.llm.words import Words, byte_class

WORD_BYTES = byte_class((ascii_letters + digits).encode() + bytes(range(128, 256)))
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

MATCHES_SCHEMA = """
    n_words long,
    matches array<struct<
        label: string, phrase: string, edits: int, word: long, start: long, end: long
    >>
"""


@dataclass(frozen=True)
class LicenseNotice:
    """A lower-case, single-spaced ``phrase`` to match with up to ``max_edits`` character
    insertions, deletions or substitutions."""

    label: str
    phrase: str
    max_edits: int

    def __post_init__(self):
        if (
            regex.sub(WORD_SEPARATOR_PATTERN, " ", self.phrase).strip(" ")
            != self.phrase
        ):
            raise ValueError(
                f"{self.phrase!r} is not lower-case words with single spaces"
            )
        if not 0 <= 2 * self.max_edits < len(self.phrase) - 1:
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the phrase into ``max_edits + 1`` seeds, as ``(offset, seed)`` pairs."""
        num_seeds = self.max_edits + 1
        bounds = [len(self.phrase) * i // num_seeds for i in range(num_seeds + 1)]
        return ((start, self.phrase[start:end]) for start, end in pairwise(bounds))


# Standard short names of common licenses. Names that are close to each other allow fewer edits.
LICENSE_NOTICES = (
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("gpl", "general public license", 3),
    LicenseNotice("lgpl", "lesser general public license", 3),
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc", "creative commons", 2),
    LicenseNotice("cc-by", "cc by 4 0", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-nd", "attribution noderivatives", 2),
    LicenseNotice("cc0", "cc0 1 0", 0),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and position-ordered ``matches`` per row, without a shuffle.

    Each match has the notice's ``label`` and ``phrase``, the number of ``edits``, the index of its
    first ``word``, and ``start`` and ``end`` code point offsets into the original text. Positions
    are zero-based. Every exact match is reported. A fuzzy match is dropped if it overlaps a match
    of the same notice that has fewer edits, or has the same number and comes earlier.

    Texts are searched in full regardless of length. A null text has no words and no matches.
    Duplicate rows and null IDs are preserved, other columns are dropped, and empty input produces
    empty output.
    """
    if not notices:
        raise ValueError("give at least one notice")
    return measure_texts(
        docs.select("doc_id", sanitized_text()), NoticeMatcher(notices), MATCHES_SCHEMA
    )


class _Match(NamedTuple):
    edits: int
    start: int
    end: int


class NoticeMatcher:
    """Finds notices in batches of texts. Only texts containing a seed are processed row by row."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices = list(dict.fromkeys(notices))
        seed_index = defaultdict(list)
        for notice_idx, notice in enumerate(self._notices):
            for offset, seed in notice.seeds():
                seed_index[seed].append((notice_idx, offset + len(seed) - 1))
        self._any_seed = "|".join(
            seed.strip(" ").replace(" ", WORD_SEPARATOR_PATTERN) for seed in seed_index
        )
        self._seeds = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            self._seeds.add_word(seed, postings)
        self._seeds.make_automaton()
        self._to_spaces = bytes(
            byte if in_word else 32 for byte, in_word in enumerate(WORD_BYTES)
        )

    def __call__(self, batch: pa.RecordBatch) -> dict:
        lowered = pc.ascii_lower(batch["text"])
        matches = [[]] * len(batch)
        has_seed = pc.match_substring_regex(lowered, self._any_seed)
        for row in pc.indices_nonzero(has_seed).to_pylist():
            matches[row] = self._matches(lowered[row].as_buffer().to_pybytes())
        return {"n_words": Words.of(lowered, WORD_BYTES).per_text, "matches": matches}

    def _matches(self, lowered: bytes) -> list[tuple]:
        cleaned = lowered.translate(self._to_spaces)
        normalized = b" ".join([b"", *cleaned.split(), b""]).decode()
        candidates = defaultdict(set)
        for seed_end, postings in self._seeds.iter(normalized):
            for notice_idx, end_offset in postings:
                candidates[self._notices[notice_idx]].add(seed_end - end_offset)
        hits = [
            (n, hit)
            for n, starts in candidates.items()
            for hit in _verify_candidates(n, normalized, starts)
        ]
        if not hits:
            return []

        code_points = np.frombuffer(f" {cleaned.decode()} ".encode("utf-32-le"), "<u4")
        starts, ends = np.flatnonzero(np.diff(code_points != ord(" "))).reshape(-1, 2).T
        normalized_starts = bounds_from_lengths(ends - starts + 1) + 1
        matches = []
        for notice, hit in hits:
            start_word, end_word = np.searchsorted(
                normalized_starts, [hit.start, hit.end]
            )
            position = start_word, starts[start_word], ends[end_word - 1]
            matches.append((notice.label, notice.phrase, hit.edits, *position))
        return sorted(matches, key=lambda match: (match[3:], match))


def _verify_candidates(
    notice: LicenseNotice, text: str, candidate_starts: set[int]
) -> list[_Match]:
    """Return the best matches of a notice near the start offsets implied by its seed hits."""
    margin, hits = notice.max_edits + 1, set()
    for start in candidate_starts:
        offset = max(start - margin, 0)
        window_hits = _find_window_matches(
            text[offset : start + len(notice.phrase) + margin], notice
        )
        hits.update(
            _Match(hit.edits, offset + hit.start, offset + hit.end)
            for hit in window_hits
        )
    best_hits, covered = [], set()
    for hit in sorted(hits):
        if hit.edits == 0 or covered.isdisjoint(range(hit.start, hit.end)):
            best_hits.append(hit)
            covered.update(range(hit.start, hit.end))
    return best_hits


@lru_cache(maxsize=2**14)
def _find_window_matches(window: str, notice: LicenseNotice) -> tuple[_Match, ...]:
    """Return all matches in a short text window. Cached because most windows repeat boilerplate."""
    hits = []
    for edits in range(notice.max_edits, -1, -1):
        pattern = f" ((?! )(?:{regex.escape(notice.phrase)}){{e<={edits}}}(?<! )) "
        matches = list(regex.finditer(pattern, window, overlapped=True))
        if not matches:
            break
        hits.extend(_Match(edits, *match.span(1)) for match in matches)
    return tuple(hits)
