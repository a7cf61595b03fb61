"""Normalization of free-form labels and names."""

import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    regexp_replace,
    str_to_map,
    translate,
    try_element_at,
)

from sirenlake.vocabulary import SEVERITY_SYNONYMS, TYPE_SYNONYMS

# All Unicode whitespace characters; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Maps lowercase accented Latin letters to their base letters.
UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text, and remove both precomposed and combining accents."""
    accented = "".join(UNACCENTED_LETTERS)
    unaccented = "".join(UNACCENTED_LETTERS.values())
    translated = translate(lower(strip_whitespace(text)), accented, unaccented)
    return regexp_replace(translated, r"\p{M}", "")


def canonical_type(text: Column | str) -> Column:
    """Return the canonical incident type, or null. Spaces and hyphens count as underscores."""
    return _lookup_synonym(
        translate(lower(strip_whitespace(text)), " -", "__"), TYPE_SYNONYMS
    )


def canonical_severity(text: Column | str) -> Column:
    """Return the canonical severity, or null if the text is not recognized."""
    return _lookup_synonym(lower(strip_whitespace(text)), SEVERITY_SYNONYMS)


def _lookup_synonym(key: Column, synonyms: Mapping[str, Sequence[str]]) -> Column:
    entries = [
        f"{name}:{label}"
        for label, aliases in synonyms.items()
        for name in (label, *aliases)
    ]
    return try_element_at(str_to_map(lit(",".join(entries))), key)
