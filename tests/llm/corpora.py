"""Small test corpora. All languages and texts are synthetic."""

import random
import re
from itertools import accumulate, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sirenlake.schemas import LONG, STRING, schema
from sirenlake.sources.literals import create_literal_df

DOCUMENT_SCHEMA = schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING)

SYLLABLES = {
    "north": "ka ri mu sen tol va ny bre ust om ig fa".split(),
    "south": "ñe qui zo dé la pou xi ché ur ba eño gi".split(),
    "east": "да ро ви ну ле шка по ти мо же ба сы".split(),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key digest size document language count block kept node weight draw origin copies length "
    "ids number score evidence tokens cell rate target n_words"
).split()


def prose(seed: int, num_words: int = 120, lang: str = "north") -> str:
    """Generate sentences whose word frequencies follow a Zipf distribution, as in real text."""
    rng = random.Random(f"prose {seed}")
    vocabulary = [
        "".join(w) for n in (1, 2, 3) for w in product(SYLLABLES[lang], repeat=n)
    ]
    cum_weights = list(accumulate(1 / rank for rank in range(1, len(vocabulary) + 1)))
    words = rng.choices(vocabulary, cum_weights=cum_weights, k=num_words)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1], k=num_words)
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).rstrip()


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (-1, None, "north", "web"),
    (-2, "", "north", "web"),
    (-3, " \t\r\n\v\f", "north", "web"),
    (-4, "lone", "north", "web"),
    (-5, prose(-5), None, None),
    (None, prose(-6), "north", "web"),
    (None, None, None, None),
    (-7, prose(-7), "north", "web"),
    (-7, prose(-7), "north", "web"),
    (-7, prose(-8), "north", "web"),
    (-9, prose(-9, 60_000), "north", "books"),
    (-10, "x" * 5000 + " " + "x" * 4999 + "y", "north", "web"),
    (-11, "no\xa0break 😀\x00 İ ß <|endoftext|> e\u0301\u2003", "south", "web"),
]


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples.

    Extra columns are added to expose column name collisions in the operators.
    """
    padded_rows = [(*row, "north", "web")[: len(DOCUMENT_SCHEMA)] for row in rows]
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "odd.name"], lit("theirs")
    )
    return create_literal_df(spark, padded_rows, DOCUMENT_SCHEMA).withColumns(
        extra_columns
    )
