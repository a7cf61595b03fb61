import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sirenlake.llm.mixing import MixConfig
from sirenlake.schemas import DOUBLE, STRING, schema
from sirenlake.sources.literals import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words
from tests.support import sort_rows, collect_sorted_rows


def weights(spark, weights_by_source: dict):
    return create_literal_df(
        spark, weights_by_source.items(), schema(source=STRING, weight=DOUBLE)
    )


def corpus() -> list[tuple]:
    """Build a skewed corpus: one dominant source of short documents and two of longer ones."""
    rng = random.Random(4)
    sources = [("web", 60)] * 2000 + [("news", 300)] * 300 + [(None, 400)] * 100
    return [
        (doc_id, "word " * rng.randint(1, max_words), "north", source)
        for doc_id, (source, max_words) in enumerate(sources)
    ]


ROWS = [*corpus(), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def mix(spark):
    return MixConfig(
        weights(spark, {"web": 1, "news": 3, None: 1, "books": 2}), volume=0.9
    )


@pytest.fixture(scope="module")
def plan(spark, mix):
    return mix.plan(documents(spark, ROWS)).toPandas()


def test_redistributes_source_shortfall(spark):
    sizes = {
        "a": 10,
        "b": 30,
        "c": 100,
        "d": 60,
        "unlisted": 40,
        "negative": 10,
        "empty": 0,
    }
    rows = [
        (i, "w " * size, "north", source)
        for i, (source, size) in enumerate(sizes.items())
    ]
    source_weights = {
        "a": 5,
        "b": 2,
        "c": 2,
        "d": 1,
        "negative": -1,
        "empty": 1,
        "absent": 9,
    }
    untilted_mix = MixConfig(weights(spark, source_weights), features=lambda size: [])
    plan_df = untilted_mix.plan(documents(spark, rows)).orderBy("doc_id")
    targets, copies = zip(*plan_df.select("target", "copies").collect(), strict=True)
    assert targets == pytest.approx([20, 60, 340 / 3, 170 / 3, 0, 0, 0])
    assert copies == (2, 2, 1, 1, 0, 0, 0)


def test_rates_meet_targets_with_rounding_error_within_half_a_document(plan):
    assert sorted(plan["size"]) == sorted(len(split_words(row[1])) for row in ROWS)
    assert plan.groupby("source", dropna=False).target.first().sum() == pytest.approx(
        0.9 * plan["size"].sum()
    )
    assert plan.rate.between(0, 2).all() and ((plan.copies - plan.rate).abs() < 1).all()
    for _, source_plan in plan.groupby("source", dropna=False):
        size = source_plan["size"]
        target = source_plan.target.iloc[0]
        assert (source_plan.source_size == size.sum()).all()
        assert size @ source_plan.rate == pytest.approx(target, rel=1e-6)
        assert abs(size @ source_plan.copies - target) <= size.max() / 2 + 0.1


def test_rates_balance_length_by_exponential_tilting(plan, mix):
    size = plan["size"]
    length = np.log1p(plan["size"])
    length -= np.average(length, weights=size)
    length /= np.sqrt(np.average(length**2, weights=size))
    drift = np.average(length, weights=size * plan.rate)
    untilted_drift = np.average(length, weights=size * plan.target / plan.source_size)
    assert abs(drift) < 0.9 * abs(untilted_drift)

    # At the minimum of the dual objective, the tilt coefficient equals -drift / slack.
    unclipped = plan.rate.between(0, 2, inclusive="neither")
    intercepts = (
        np.log(plan.rate[unclipped]) + drift / mix.slack * length[unclipped]
    ).groupby(plan.source)
    assert (intercepts.max() - intercepts.min()).max() < 1e-4


def test_apply_replicates_rows_as_planned_regardless_of_partitioning(spark, mix, plan):
    docs_df = documents(spark, ROWS).repartition(5)
    mixed_df = mix.apply(docs_df)
    expected_ids = plan.doc_id.repeat(plan.copies)
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_rows(mixed_df, "doc_id", "copies") == sort_rows(
        (None if np.isnan(doc_id) else int(doc_id), "theirs") for doc_id in expected_ids
    )


def test_balances_multiple_features_when_targets_allow(spark):
    def build_features(size):
        is_web = col("source").eqNullSafe("web")
        indicator = when(is_web, col("doc_id") % 4 == 0).otherwise(
            col("doc_id") % 4 > 0
        )
        return [indicator.cast("double"), when(size > 5, col("doc_id") % 7), lit(1)]

    low_slack_mix = MixConfig(
        weights(spark, {"web": 1, "news": 4}), 0.5, features=build_features, slack=1e-6
    )
    plan_df = low_slack_mix.plan(documents(spark, corpus()))
    size = col("size")
    indicator = build_features(col("size"))[0]
    shares = [
        F.sum(tokens * indicator) / F.sum(tokens)
        for tokens in (size, size * col("rate"))
    ]
    before, after = plan_df.agg(*shares).first()
    assert after == pytest.approx(before, abs=1e-4)


def test_empty_input_returns_no_rows(spark, mix):
    assert mix.plan(documents(spark, [])).count() == 0
