"""Document quality scoring with hierarchical empirical Bayes: corpus, host, path, document.

Each host's rate of good documents is drawn from a beta distribution centered on the corpus rate,
and each path's rate from one centered on its host's. The concentrations are estimated from the
variance between hosts, and between a host's paths, in excess of sampling noise. Sparse sites are
therefore shrunk toward their parent level, while large sites are dominated by their own data.

A document's prior is leave-one-out: it uses the classifier scores of the other documents in its
path, shrunk toward the other paths of its host, which are shrunk toward the corpus. Its own
evidence is added last to avoid double counting. All steps are grouped aggregations on narrow rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    zeroifnull,
)

from sirenlake.llm.quality_classifier import probability
from sirenlake.operators.joins import measure
from sirenlake.sources.storage import stored

# Lower and upper bounds on a parent level's prior weight, as a document pseudo-count.
WEAKEST_PRIOR, STRONGEST_PRIOR = 1.0, 1e6

# Keeps the prior away from 0 and 1, so a site alone never makes a classification certain.
PRIOR_MARGIN = 1e-4


def parse_site(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host (lowercased, without ``www.``) and the first directory of its path.

    Both are null if the URL is null or cannot be parsed.
    """
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def pool_evidence(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score rows from ``QualityClassifier.with_evidence`` that have ``host`` and ``path`` columns.

    Returns ``doc_id``, ``host``, ``path`` and the probability that the document is good given its
    text alone (``text_score``), its host (``host_score``), its host and path (``path_score``) and
    all of these (``score``). ``kept`` is true if ``score`` is at least ``threshold``.

    Rows with null evidence score 0 and do not affect their site's prior. A null path is treated as
    a regular path, but rows with a null host have no site and use the corpus prior. Duplicate rows
    are each counted and scored, other columns are dropped, and empty input gives empty output.
    """
    docs = stored(docs.select("doc_id", "host", "path", "evidence", "text_score"))
    docs = docs.withColumn("site", struct("host", "path"))
    paths = stored(
        docs.dropna(subset="evidence")
        .groupBy("site")
        .agg(count("*").alias("n"), F.sum("text_score").alias("good"))
        .withColumn("host", col("site.host"))
    )
    corpus_rate = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.0
    paths = paths.dropna(subset="host")
    totals = F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    hosts = measure(paths.groupBy("host").agg(*totals))
    paths = hosts.joined_to(paths, ["host"])
    host_weight = _estimate_prior_weight(
        hosts.rows.select(lit(0), "host_n", "host_good")
    )
    path_weight = _estimate_prior_weight(paths.select("host", "n", "good"))

    n, good = col("n"), col("good")
    host_score = _shrink_to_prior(
        col("host_good") - good, col("host_n") - n, corpus_rate, host_weight
    )
    doc_good = zeroifnull("text_score")
    doc_n = isnotnull("evidence").cast("int")
    prior = _shrink_to_prior(good - doc_good, n - doc_n, col("host_score"), path_weight)
    return (
        measure(paths.select("site", "n", "good", host_score.alias("host_score")))
        .joined_to(docs, ["site"], "left")
        .withColumn("path_score", prior)
        .fillna(corpus_rate, ["host_score", "path_score"])
        .withColumn(
            "score", probability(col("evidence") + _log_odds(col("path_score")))
        )
        .fillna(0.0, ["text_score", "score"])
        .select(
            "doc_id", "host", "path", "text_score", "host_score", "path_score", "score"
        )
        .withColumn("kept", col("score") >= threshold)
    )


def _estimate_prior_weight(groups: DataFrame) -> float:
    """Estimate the prior's pseudo-count from each group's parent, size and good-document count.

    This is the ANOVA estimator for the beta-binomial model: the lower the variance between a
    parent's groups relative to the variance within them, the more weight the parent gets.
    """
    n, good = col("n").cast("double"), col("good")
    parents = (
        groups.toDF("parent", "n", "good")
        .groupBy("parent")
        .agg(
            (F.sum(good * good / n) - F.sum(good) ** 2 / F.sum(n)).alias("between"),
            (count("*") - 1).alias("between_freedom"),
            F.sum(good - good * good / n).alias("within"),
            F.sum(n - 1).alias("within_freedom"),
            (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("size"),
        )
    )
    total = parents.agg(
        *[F.sum(name).alias(name) for name in parents.columns[1:]]
    ).first()
    if not (total.between_freedom and total.within_freedom):
        return STRONGEST_PRIOR
    within_var = total.within / total.within_freedom
    between_var = (total.between - total.between_freedom * within_var) / total.size
    return min(
        max(within_var / between_var if between_var > 0 else math.inf, WEAKEST_PRIOR),
        STRONGEST_PRIOR,
    )


def _shrink_to_prior(
    good: Column, n: Column, prior: Column | float, weight: float
) -> Column:
    return (good + weight * prior) / (n + weight)


def _log_odds(rate: Column) -> Column:
    return log((rate + PRIOR_MARGIN) / (1 - rate + PRIOR_MARGIN))
