import math
import random

import pytest
from pyspark.sql.functions import col, lit

from sirenlake.llm import quality_classifier, site_quality
from sirenlake.schemas import DOUBLE, INT, LONG, STRING, schema
from sirenlake.sources.literals import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import collect_sorted_rows

LABEL_SCHEMA = schema(doc_id=LONG, quality=INT)
EVIDENCE_SCHEMA = schema(
    doc_id=LONG, host=STRING, path=STRING, evidence=DOUBLE, text_score=DOUBLE
)
STRONG_EVIDENCE = 12.0


def make_text(doc_id: int) -> str:
    """Generate a document's text, deliberately corrupting every fourth document."""
    return prose(doc_id) if doc_id % 4 else prose(doc_id).upper().replace(" ", "!! ")


def compute_pooled_scores(spark, rows: list[tuple]) -> dict:
    """Pool (doc_id, host, path, evidence) rows with even prior odds and return results by doc_id."""
    scored_rows = [
        (*row, None if row[3] is None else 1 / (1 + math.exp(-row[3]))) for row in rows
    ]
    evidence_df = create_literal_df(spark, scored_rows, EVIDENCE_SCHEMA).withColumns(
        {"n": lit(0), "site": lit(0)}
    )
    results = site_quality.pool_evidence(evidence_df).collect()
    assert len(results) == len(rows)
    return {row.doc_id: row for row in results}


def site(
    host: str | None, path: str | None, num_good: int, num_bad: int
) -> list[tuple]:
    return [(0, host, path, STRONG_EVIDENCE)] * num_good + [
        (0, host, path, -STRONG_EVIDENCE)
    ] * num_bad


def test_classifier_trained_on_bounded_sample_predicts_held_out_texts(spark):
    docs_df = documents(
        spark, [*[(i, make_text(i)) for i in range(400)], *EDGE_CASE_ROWS]
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (-7, 1),
        (-1, 0),
        (10**6, 0),
    ]
    labels_df = create_literal_df(
        spark, [(i, min(i % 4, 1)) for i in range(200)] + edge_case_labels, LABEL_SCHEMA
    )

    classifier = quality_classifier.train(docs_df, labels_df, max_examples=50)

    num_good = 52 / (1 + math.exp(-classifier.base_log_odds)) - 1
    assert num_good == pytest.approx(round(num_good)) and 25 < num_good < 50
    scores = dict(
        collect_sorted_rows(
            classifier.with_evidence(docs_df, "doc_id"), "doc_id", "text_score"
        )
    )
    assert all((scores[doc_id] > 0.5) == bool(doc_id % 4) for doc_id in range(200, 400))
    assert (
        scores[-9] > 0.5 and [scores[doc_id] for doc_id in (-1, -2, -3)] == [None] * 3
    )


def test_classifier_without_labels_returns_neutral_score(spark):
    docs_df = documents(spark, [(1, "some words")])
    classifier = quality_classifier.train(
        docs_df, create_literal_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted_rows(classifier.with_evidence(docs_df)) == [(0.0, 0.5)]


def test_borderline_scores_shrink_toward_site_score_by_sample_size(spark):
    rng = random.Random(1)
    good_counts = [rng.randint(8, 32) for _ in range(30)]
    other_sites = [
        site(f"h{i}", p, num_good, 40 - num_good)
        for i, num_good in enumerate(good_counts)
        for p in "ab"
    ]
    probe_rows = [
        (1, "farm", "a", 0.5),
        (2, "tiny", "a", 0.5),
        (3, "paper", "news", -0.5),
        (4, "paper", "forum", 0.5),
        (5, "paper", "new", 0.0),
        (6, "farm", "a", STRONG_EVIDENCE),
        (7, "unheard", None, 0.0),
        (8, None, None, 0.0),
        (None, "paper", "news", None),
    ]
    rows = [
        *site("farm", "a", 0, 200),
        *site("tiny", "a", 0, 1),
        *site("paper", "news", 300, 0),
        *site("paper", "forum", 0, 100),
        *site(None, None, 0, 20),
        *[row for site_rows in other_sites for row in site_rows],
    ]

    results = compute_pooled_scores(spark, rows + probe_rows)

    assert [results[doc_id].kept for doc_id in range(1, 7)] == [
        False,
        True,
        True,
        False,
        True,
        True,
    ]
    corpus_score = results[7].score
    assert (
        results[1].path_score
        < 0.05
        < corpus_score / 2
        < results[2].path_score
        < corpus_score
    )
    assert results[5].host_score == pytest.approx(0.75, abs=0.02)
    assert results[5].path_score == pytest.approx(results[5].host_score)
    assert results[8].score == pytest.approx(corpus_score)
    assert (results[None].score, results[None].kept) == (0.0, False)


def test_prior_weight_is_estimated_from_between_host_variance(spark):
    rng, prior_weight = random.Random(2), 10
    good_counts = [
        rng.binomialvariate(20, rng.betavariate(prior_weight / 2, prior_weight / 2))
        for _ in range(600)
    ]
    rows = [
        row
        for i, num_good in enumerate(good_counts)
        for row in site(f"h{i}", "", num_good, 20 - num_good)
    ]
    probe = compute_pooled_scores(
        spark, [*rows, *site("probe", "a", 10, 0), (1, "probe", "b", 0.0)]
    )[1]
    assert probe.host_score == pytest.approx(
        (10 + prior_weight / 2) / (10 + prior_weight), abs=0.03
    )


def test_identical_sites_leave_scores_unchanged_and_ties_are_kept(spark):
    rows = [row for host in "abc" for row in site(host, "", 5, 5)]
    assert compute_pooled_scores(spark, [*rows, (1, "a", "", 1.0)])[
        1
    ].score == pytest.approx(0.731, abs=0.01)
    assert compute_pooled_scores(spark, [(1, "a", "", 0.0)])[1].kept
    assert compute_pooled_scores(spark, []) == {}


def test_parse_site_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.Example.org:80/en/a/1?x=/y/",
        "http://m.example.org/1",
        "not a url",
        None,
    ]
    urls_df = create_literal_df(spark, [(url,) for url in urls], schema(url=STRING))
    assert urls_df.select(*site_quality.parse_site(col("url"))).collect() == [
        ("example.org", "en"),
        ("m.example.org", ""),
        (None, None),
        (None, None),
    ]
