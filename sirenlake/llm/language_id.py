"""Language identification with one interpolated Kneser-Ney character model per language.

The predicted language is the one with the lowest cross-entropy, in bits per character. Texts are
lower-cased, and each run of characters other than letters and combining marks becomes one space.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from sirenlake.llm import kneser_ney
from sirenlake.llm.arrays import to_list_array, bounds_from_lengths, previous
from sirenlake.llm.batches import sanitized_text
from sirenlake.llm.histograms import quantiles
from sirenlake.sources.storage import stored

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Code points above this wrap around and share a symbol with a lower code point.
ALPHABET = 2**15 - 1
SPACE = 1

# Calibration picks the value that maximizes the likelihood of the training labels.
INVERSE_TEMPERATURES = 2.0 ** np.arange(-4, 3.5, 0.5)

# Added to each rejection threshold, since a model fits unseen text worse than its training data.
MARGIN_BITS = 0.5

PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier for the languages in ``names``, created by ``train``."""

    names: list[str]
    numbers: np.ndarray
    model: kneser_ney.KneserNeyModel | kneser_ney.ShardedModel
    symbol_of: np.ndarray
    limits: np.ndarray
    sharpness: float = 1.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``PREDICTION_SCHEMA`` columns for each row.

        Each prediction depends only on the row's full text. ``lang_pred`` is the most likely known
        language, with ties broken alphabetically, and ``score`` is its probability among the known
        languages. ``rejected`` means the cross-entropy exceeds that language's threshold, so the
        text is probably in an unknown language or not natural language.

        A text that is null or has no letters is rejected as ``und`` with score 0, as is every text
        if no languages were trained. Duplicate rows and null IDs are preserved, and other columns
        are dropped.
        """
        texts = docs.select("doc_id", sanitized_text())
        return self.measure_texts(texts, LanguageIdentifier._predict, PREDICTION_SCHEMA)

    def measure_texts(
        self,
        texts: DataFrame,
        batch_fn: Callable[["LanguageIdentifier", pa.RecordBatch], dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``batch_fn`` to each batch, with an identifier that has its n-grams loaded."""
        without_model = replace(self, model=None)

        def process_batch(batch, model):
            return batch_fn(replace(without_model, model=model), batch)

        return self.model.measure_texts(texts, process_batch, schema, self.numbers)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character under each language, and the scaled gap to the best language.

        Gaps are multiplied by the square root of the text length, because the standard error of a
        mean shrinks at that rate.
        """
        symbols, bounds = _encode_characters(self.symbol_of, texts)
        entropies = self.model.cross_entropies(self.numbers, symbols, bounds)
        gaps = entropies - entropies.min(axis=1, keepdims=True)
        return entropies, gaps * np.sqrt(np.diff(bounds))[:, None]

    def _predict(self, batch: pa.RecordBatch) -> dict:
        entropies, gaps = self.cross_entropies(batch["text"])
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(False)
        predictions = np.where(has_letter, np.array(self.names)[best_idx], UNDETERMINED)
        is_unknown = ~has_letter | (self.names == [UNDETERMINED])
        return {
            "lang_pred": predictions,
            "score": np.where(
                is_unknown, 0.0, 1 / np.exp(-self.sharpness * gaps).sum(axis=1)
            ),
            "cross_entropy": pa.array(min_entropy, mask=is_unknown),
            "rejected": is_unknown | (min_entropy > self.limits[best_idx]),
        }


def train(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_grams: int = kneser_ney.MAX_NGRAMS,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row that has a ``lang`` label and at least one letter.

    A second pass over these rows calibrates the scores and sets each language's threshold so that
    the fraction of its rows rejected is at most ``false_rejection_rate``.
    """
    labeled = docs.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    texts = labeled.select(kneser_ney.language_key(), sanitized_text())
    languages = labeled.select("lang", kneser_ney.language_key()).distinct()
    language_rows = sorted(languages.limit(MAX_LANGUAGES + 1).collect())
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; does it hold language codes?"
        )
    names, lang_ids = zip(*(language_rows or [(UNDETERMINED, 0)]))

    symbol_table = _build_symbol_table()
    ngram_space = kneser_ney.NgramSpace(order, ALPHABET)
    model = kneser_ney.train(
        texts,
        lambda batch: _encode_characters(symbol_table, batch["text"]),
        ngram_space,
        False,
        max_grams,
    )
    thresholds = np.full(len(names), np.inf)
    identifier = LanguageIdentifier(
        list(names), np.array(lang_ids), model, symbol_table, thresholds
    )
    return (
        _calibrate(identifier, texts, false_rejection_rate)
        if language_rows
        else identifier
    )


def _calibrate(
    identifier: LanguageIdentifier, texts: DataFrame, false_rejection_rate: float
) -> LanguageIdentifier:
    def score_batch(identifier, batch):
        entropies, gaps = identifier.cross_entropies(batch["text"])
        is_true_label = batch["language"].to_numpy()[:, None] == identifier.numbers
        scaled = gaps[:, :, None] * INVERSE_TEMPERATURES
        losses = scaled[is_true_label] + np.log(np.exp(-scaled).sum(axis=1))
        return {"bits": entropies[is_true_label], "losses": to_list_array(losses)}

    scored = stored(
        identifier.measure_texts(
            texts, score_batch, "bits double, losses array<double>"
        )
    )
    losses = scored.agg(
        *[F.sum(col("losses")[i]) for i in range(len(INVERSE_TEMPERATURES))]
    ).first()
    thresholds = dict(
        quantiles(
            scored, "language", col("bits"), high=1 - false_rejection_rate
        ).collect()
    )
    return replace(
        identifier,
        limits=np.array([thresholds[lang_id] for lang_id in identifier.numbers])
        + MARGIN_BITS,
        sharpness=float(INVERSE_TEMPERATURES[np.argmin(losses)]),
    )


def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to symbol."""
    code_points = np.arange(0x110000, dtype="<u4")
    symbol_table = np.full(len(code_points), SPACE, np.int16)
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    for match in regex.finditer(r"[\p{L}\p{M}]+", all_chars):
        span = slice(*match.span())
        symbol_table[span] = code_points[span] % (ALPHABET - SPACE) + SPACE + 1
    return symbol_table


def _encode_characters(
    symbol_table: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts with one space after each word, returning the symbols and per-text bounds."""
    lowered = [f"{text.lower()} " for text in texts.to_pylist()]
    bounds = bounds_from_lengths(list(map(len, lowered)))
    symbols = symbol_table.take(
        np.frombuffer("".join(lowered).encode("utf-32-le"), "<i4")
    )
    in_word = symbols != SPACE
    keep_idx = np.flatnonzero(in_word | previous(in_word, bounds))
    return symbols[keep_idx], np.searchsorted(keep_idx, bounds)
