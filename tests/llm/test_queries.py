"""Tests for the built-in queries and the pipeline, using the recorded corpus with injected nulls."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, expr, when

import corpus_pipeline
from sirenlake.llm import language_id, queries, queries_sql
from sirenlake.llm.tables import SCHEMAS, load
from sirenlake.sources.storage import stored
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_random_words, prose
from tests.support import assert_same_rows

REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.quality_verdicts: queries_sql.PLAIN_QUALITY_COUNTS,
    queries.similarity_classes: queries_sql.SIMILARITY_CLUSTERS,
    queries.license_findings: queries_sql.BASE_LICENSE_PHRASES,
    queries.source_mix: queries_sql.SOURCE_TARGETS,
}


@pytest.fixture(scope="module")
def corpus_dir(spark, recorded_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    for table_name in SCHEMAS:
        df = load(spark, recorded_dir, table_name)
        if table_name == "documents":
            for i, column in enumerate(["text", "lang", "source"]):
                df = df.withColumn(column, when(col("doc_id") % 97 != i, col(column)))
        df.write.parquet(f"{output_dir}/{table_name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def result(spark, corpus_dir):
    results = {}

    def get_result(query):
        if query not in results:
            results[query] = stored(query(spark, corpus_dir))
        return results[query]

    return get_result


def share(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result, corpus_dir, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"create view documents as from '{corpus_dir}/documents.*/*.parquet'"
        )
        expected = connection.sql(REFERENCE_SQL[query])
        assert_same_rows(
            result(query).select(expected.columns).collect(), expected.fetchall()
        )


def test_quality_verdicts_agree_with_unseen_labels(spark, result, corpus_dir):
    base_passed_df = result(queries.quality_verdicts).filter("not base_failed")
    labelled_df = base_passed_df.join(load(spark, corpus_dir, "labels"), "doc_id")
    assert share(labelled_df.filter("quality = 1"), "kept") >= 0.99
    assert share(labelled_df.filter("quality = 0"), "kept") <= 0.1


def test_site_scores_agree_with_rules_on_unlabelled_documents(
    spark, result, corpus_dir
):
    scores_df = result(queries.site_quality_scores)
    rule_results_df = result(queries.quality_verdicts).filter("n_words >= 50")
    joined_df = scores_df.join(
        rule_results_df.select("doc_id", col("kept").alias("by_rules")), "doc_id"
    )
    unlabelled_df = joined_df.join(
        load(spark, corpus_dir, "labels"), "doc_id", "left_anti"
    )
    assert share(unlabelled_df, "kept = by_rules") >= 0.97
    assert (
        scores_df.count() == 1000
        and 0.1 < share(scores_df, "host like '%.example.%'") < 0.3
    )


def test_predicts_language_of_held_out_documents(spark, result, corpus_dir):
    predictions_df = result(queries.predicted_languages)
    joined_df = predictions_df.join(load(spark, corpus_dir, "documents"), "doc_id")
    assert 0.2 < share(joined_df, "held_out") < 0.3
    assert (
        share(joined_df.filter("held_out and text is not null"), "lang_pred = lang")
        >= 0.99
    )
    assert (
        share(
            joined_df, "(lang_pred = 'und') = (text is null) and score between 0 and 1"
        )
        == 1
    )


def test_rejects_unseen_language_despite_shared_script(spark, corpus_dir):
    docs_df = load(spark, corpus_dir, "documents").dropna(subset=["text", "lang"])
    identifier = language_id.train(docs_df.filter("doc_id % 2 = 0 and lang != 'fr'"))
    predictions_df = stored(
        identifier.identify(docs_df.filter("doc_id % 2 = 1")).join(docs_df, "doc_id")
    )
    assert share(predictions_df.filter("lang = 'fr'"), "rejected") >= 0.95
    assert share(predictions_df.filter("lang != 'fr'"), "rejected") <= 0.02


def test_packing_is_within_one_percent_of_lower_bound(result):
    aggregations = (
        count_distinct("sequence_id"),
        F.sum("length"),
        count_distinct("doc_id"),
    )
    num_sequences, num_tokens, num_docs = (
        result(queries.packed_pieces).agg(*aggregations).first()
    )
    assert (
        num_docs == 1000
        and num_tokens / 1024 <= num_sequences <= 1.01 * num_tokens / 1024
    )


def test_duplicates_never_back_off_and_unique_documents_usually_do(result):
    joined_df = result(queries.backoff_scores).join(
        result(queries.exact_copies), "doc_id"
    )
    assert share(joined_df.filter("group_size > 1"), "n_backed_off = 0") == 1
    assert share(joined_df.filter("group_size = 1"), "n_backed_off = 0") < 0.05


def test_each_pipeline_stage_processes_previous_stage_output(spark):
    clean_rows = [(i, prose(i, 150), "north", f"source {i % 3}") for i in range(300)]
    dirty_rows = [
        (300, prose(1, 150)),
        (301, replace_random_words(prose(2, 150), 1, 0)),
        (302, "spam " * 100),
    ]
    df = documents(spark, [*clean_rows, *dirty_rows, *EDGE_CASE_ROWS])
    ids_by_stage = {}
    columns = df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = stored(stage(spark, df, "unused"))
        per_doc_df = df.filter("piece = 0") if "piece" in df.columns else df
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in per_doc_df.select("doc_id").collect()
        )

    assert ids_by_stage["quality_rules"] == Counter(
        [*range(302), -5, None, -7, -7, -7, -9]
    )
    assert ids_by_stage["quality_rules"] - ids_by_stage["exact_dedup"] == {1: 1, -7: 1}
    assert ids_by_stage["exact_dedup"] - ids_by_stage["jaccard_join"] == {301: 1}
    assert ids_by_stage["source_mixing"].keys() <= ids_by_stage["jaccard_join"].keys()
    assert (
        1
        < ids_by_stage["source_mixing"].total() / ids_by_stage["jaccard_join"].total()
        <= 2
    )
    assert ids_by_stage["best_fit_packing"] == ids_by_stage["source_mixing"]


def test_pipeline_runs_on_empty_corpus(spark, corpus_dir, tmp_path, monkeypatch):
    load(spark, corpus_dir, "documents").limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), f"{tmp_path}/sequences"]
    )
    corpus_pipeline.main()
    output_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert output_df.isEmpty() and "ids" in output_df.columns
