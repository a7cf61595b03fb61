import pytest

from sirenlake.llm import language_id
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, documents, prose
from tests.support import collect_sorted_rows

LANGUAGES = list(SYLLABLES)


def make_labelled_documents(
    first_id: int, docs_per_language: int, num_words: int
) -> list[tuple]:
    doc_languages = enumerate(LANGUAGES * docs_per_language, first_id)
    return [
        (doc_id, prose(doc_id, num_words, lang), lang, "web")
        for doc_id, lang in doc_languages
    ]


@pytest.fixture(scope="module")
def identify(spark):
    digit_rows = [(-20, "12345", "digits", "web")]
    identifier = language_id.train(
        documents(
            spark, [*make_labelled_documents(0, 60, 100), *EDGE_CASE_ROWS, *digit_rows]
        )
    )
    assert identifier.names == sorted(LANGUAGES)
    return lambda rows: identifier.identify(documents(spark, rows)).collect()


def test_identifies_long_and_short_held_out_texts(identify):
    held_out = make_labelled_documents(1000, 20, 200) + make_labelled_documents(
        2000, 20, 4
    )
    predictions = identify(
        [(doc_id, text, "misleading", "web") for doc_id, text, *_ in held_out]
    )
    assert [row.lang_pred for row in predictions] == [
        lang for _, _, lang, _ in held_out
    ]
    assert all(0.5 < row.score <= 1 for row in predictions)
    assert not any(row.rejected for row in predictions if row.doc_id < 2000)


def test_unknown_language_gets_closest_label_but_is_rejected(identify):
    predictions = identify(enumerate(["жълтъ ѣдъ щъркелъ цвѣтъ", "这是一个编造的句子"]))
    assert all(row.lang_pred in LANGUAGES and row.rejected for row in predictions)


def test_prediction_uses_full_text_and_ignores_case(identify):
    text = f"{prose(1, 2000, 'north')} {prose(2, 30_000, 'east')}"
    original, uppercased = identify(
        enumerate([text, text.upper().replace(" ", " 42 ")])
    )
    assert original.lang_pred == "east" and original[1:] == uppercased[1:]


def test_text_without_letters_is_undetermined(identify):
    predictions = identify([(None, None), (1, ""), (1, ""), (2, "12 + 3 😀́")])
    assert [row[1:] for row in predictions] == [("und", 0.0, None, True)] * 4
    assert identify([]) == []


def test_sharded_model_predictions_match_broadcast_model(spark):
    train_df = documents(spark, make_labelled_documents(0, 20, 100))
    test_df = documents(spark, [*make_labelled_documents(1000, 5, 30), *EDGE_CASE_ROWS])
    unsharded = language_id.train(train_df)
    sharded = language_id.train(train_df, max_grams=1000)
    assert len(unsharded.model.weights.keys) > 1000
    assert collect_sorted_rows(sharded.identify(test_df)) == collect_sorted_rows(
        unsharded.identify(test_df)
    )


def test_tie_splits_score_evenly_and_is_broken_alphabetically(spark):
    duplicates_df = documents(
        spark, [(1, prose(1), "b", "web"), (2, prose(1), "a", "web")]
    )
    predictions_df = language_id.train(duplicates_df).identify(duplicates_df)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("a", 0.5)] * 2


def test_text_is_undetermined_without_training_data(spark):
    identifier = language_id.train(documents(spark, []))
    assert collect_sorted_rows(
        identifier.identify(documents(spark, [(1, "text")]))
    ) == [(1, "und", 0.0, None, True)]
