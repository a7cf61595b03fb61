"""Resample sources to target mixture weights using entropy balancing.

Among all per-document sampling rates that meet every source's target token count, entropy balancing
selects those that minimise the token-level Kullback-Leibler divergence from the original corpus.
The rates are ``min(max_copies, exp(level[source] + coefs . features))``, where the per-source
intercepts (``level``) and the feature coefficients minimise a convex dual, solved with Newton's
method. The coefficients keep each feature's token-weighted mean close to the corpus mean. The only
default feature is log length, so upweighting a source does not also shift document lengths.

A document's size is its whitespace-delimited word count, or 0 for null text. A null source is
treated as a separate source. Duplicate rows are each counted and get the same number of copies.
Other ties are broken by a hash of the (nullable) id and the full text. Extra columns are ignored
unless a feature references them, and empty input produces empty output.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    max_by,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sirenlake.llm.batches import sanitized_text
from sirenlake.llm.words import word_count
from sirenlake.operators.joins import JoinSide, measure
from sirenlake.sources.storage import stored

NEWTON_STEPS = 60
TOLERANCE = 1e-7

# An intercept large enough to cap all of a source's rates or, when negated, make them effectively 0.
MAX_ABS_LEVEL = 100.0

# Rounding rates to copy counts sorts a source's documents in buckets of at most roughly this size.
DOCUMENTS_PER_SLICE = 100_000
MIN_SLICES = 256


def log_length(size: Column) -> list[Column]:
    return [log1p(size)]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for resampling a corpus to a target source mixture.

    ``weights`` has ``source`` and ``weight`` columns. Missing, null and negative weights count as
    0. A token budget of ``volume`` times the corpus size is allocated by weight, with each document
    capped at ``max_copies`` copies; any budget a source cannot fill is redistributed.
    ``features`` builds numeric columns from the size and the document columns; nulls are imputed
    with the mean. ``slack`` relaxes the feature mean constraints when the targets require it.
    """

    weights: DataFrame
    volume: float = 1.0
    max_copies: int = 2
    features: Callable[[Column], Sequence[Column]] = log_length
    slack: float = 0.05
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate`` and
        ``copies`` per row. Each source's sampled size is within half a document of its target.
        """
        sized_docs = stored(self._sized(docs, col("doc_id")))
        return self._solve(sized_docs)(sized_docs).select(
            "doc_id", "origin.source", "size", "source_size", "target", "rate", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Replicate each row according to ``plan``. Texts are scanned twice but not shuffled."""
        with_copies = self._solve(stored(self._sized(docs)))
        planned = with_copies(self._sized(docs, struct("*").alias("row")))
        return planned.select(inline(array_repeat("row", col("copies").cast("int"))))

    def _sized(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        size = word_count(sanitized_text())
        features = array(*self.features(size)).cast("array<double>")
        uniform_hash = xxhash64(lit(self.seed), "doc_id", "text") / 2.0**64 + 0.5
        return docs.select(
            *passthrough_cols,
            struct("source").alias("origin"),
            size.alias("size"),
            features.alias("features"),
            uniform_hash.alias("draw"),
        )

    def _solve(self, sized_docs: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that adds source statistics, ``rate`` and ``copies`` to sized rows."""
        totals = F.sum("size").alias("tokens"), count("*").alias("documents")
        cells = stored(sized_docs.groupBy("origin", "features").agg(*totals))
        dual = _DualProblem(
            cells, len(self.features(lit(0))), self.max_copies, self.slack
        )
        sources, rate = dual.minimise(self._targets(cells))

        def with_rates(df: DataFrame, stats: JoinSide) -> DataFrame:
            # Round away floating-point differences from summation order to keep reruns reproducible.
            df = stats.joined_to(df, ["origin"]).withColumn("rate", F.round(rate, 9))
            fraction = col("rate") - floor("rate")
            return df.withColumn("priority", when(fraction > 0, col("draw") - fraction))

        cutoffs = _compute_sampling_cutoffs(with_rates(sized_docs, sources))
        stats = measure(
            sources.rows.select(*_SOURCE_COLUMNS).join(cutoffs, "origin", "left")
        )
        extra_copy = when(col("priority") <= col("cutoff"), 1).otherwise(0)
        return lambda df: with_rates(df, stats).withColumn(
            "copies", floor("rate") + extra_copy
        )

    def _targets(self, cells: DataFrame) -> DataFrame:
        """Compute each source's token target and the intercept that meets it at zero coefficients."""
        weights = self.weights.groupBy(struct("source").alias("origin"))
        sources = (
            cells.groupBy("origin")
            .agg(
                F.sum("tokens").alias("source_size"),
                F.sum("documents").alias("source_documents"),
            )
            .join(weights.agg(F.sum("weight").alias("weight")), "origin", "left")
            .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        )
        size = col("source_size")
        weight = col("weight")
        cap = size * self.max_copies

        # Water-filling: sources saturate in this order. Assuming all preceding sources are saturated,
        # tokens per unit weight rise while that holds and then fall, so the maximum is correct.
        window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "origin")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        all_rows = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        budget = self.volume * F.sum(size).over(all_rows) - zeroifnull(
            F.sum(cap).over(preceding)
        )
        active_weight = F.sum(weight).over(all_rows) - zeroifnull(
            F.sum(weight).over(preceding)
        )
        quotas = sources.withColumn(
            "offer", when(weight > 0, try_divide(budget, active_weight))
        )
        target = least(cap, weight * zeroifnull(F.max("offer").over(all_rows)))

        level = (
            when(col("target") <= 0, -MAX_ABS_LEVEL)
            .when(col("target") >= cap, MAX_ABS_LEVEL)
            .otherwise(log(col("target") / size))
        )
        return (
            quotas.withColumn("target", target)
            .withColumn("level", level)
            .select(*_SOURCE_COLUMNS)
        )


_SOURCE_COLUMNS = ("origin", "source_size", "source_documents", "target", "level")


class _DualProblem:
    """The entropy balancing dual, over cells of documents grouped by source and features.

    The per-source block of the Hessian is diagonal, so the intercepts are eliminated in Spark (a
    Schur complement). The driver only solves a linear system with one unknown per feature.
    """

    def __init__(self, cells: DataFrame, features: int, max_copies: int, slack: float):
        self._cells = cells
        self._max_copies = max_copies
        self._slack = slack
        self._features = [
            self._standardised(col("features")[i]) for i in range(features)
        ]

    def minimise(self, initial_sources: DataFrame) -> tuple[JoinSide, Column]:
        """Return the sources with fitted intercepts and the rate column for rows joined to them."""
        sources = measure(initial_sources)
        coefs = np.zeros(len(self._features))
        best_loss = math.inf
        for _ in range(NEWTON_STEPS):
            sums = self._sums(sources, coefs)
            loss, error, direction = self._newton(sums.rows, coefs)
            if error <= TOLERANCE:
                return sums._replace(
                    rows=sums.rows.select(*_SOURCE_COLUMNS)
                ), self._rate(coefs)
            if loss <= best_loss + TOLERANCE:
                best_loss, best, best_coefs, step, step_size = (
                    loss,
                    sums,
                    coefs,
                    direction,
                    1.0,
                )
            else:
                step_size /= 2
            cross_term = sum(
                col("cross")[i] * float(delta) for i, delta in enumerate(step)
            )
            level = col("level") + step_size * (col("short") - cross_term) / col(
                "curve"
            )
            sources = best._replace(
                rows=best.rows.withColumn("level", level).select(*_SOURCE_COLUMNS)
            )
            coefs = best_coefs + step_size * step
        raise ArithmeticError("the features cannot be balanced; allow them more slack")

    def _standardised(self, feature: Column) -> Column:
        tokens = when(feature.isNotNull(), col("tokens"))
        moments = [
            try_divide(F.sum(feature**power * tokens), F.sum(tokens))
            for power in (1, 2)
        ]
        mean, mean_square = self._cells.agg(*map(zeroifnull, moments)).first()
        stddev = math.sqrt(max(mean_square - mean**2, 1e-9 * mean_square)) or 1.0
        return zeroifnull((feature - mean) / stddev)

    def _exponent(self, coefs: np.ndarray) -> Column:
        return sum(
            (z * float(coef) for z, coef in zip(self._features, coefs)), col("level")
        )

    def _rate(self, coefs: np.ndarray) -> Column:
        return least(exp(self._exponent(coefs)), lit(float(self._max_copies)))

    def _sums(self, sources: JoinSide, coefs: np.ndarray) -> JoinSide:
        """Aggregate each source's contribution to the dual objective, gradient and Hessian."""
        z = self._features
        excess = greatest(self._exponent(coefs) - math.log(self._max_copies), lit(0.0))
        sampled = self._rate(coefs) * col("tokens")
        uncapped = when(excess == 0, sampled).otherwise(0.0)
        residual = col("target") - F.sum(sampled)
        return measure(
            sources.joined_to(self._cells, ["origin"])
            .groupBy(*_SOURCE_COLUMNS)
            .agg(
                (F.sum(sampled * (1 + excess)) - col("level") * col("target")).alias(
                    "value"
                ),
                residual.alias("short"),
                # A lower bound on the curvature limits the step size when most rates are capped.
                greatest(F.sum(uncapped), F.abs(residual), lit(TOLERANCE)).alias(
                    "curve"
                ),
                _to_double_array(F.sum(sampled * a) for a in z).alias("moment"),
                _to_double_array(F.sum(uncapped * a) for a in z).alias("cross"),
                _to_double_array(
                    F.sum(uncapped * a * b) for a, b in product(z, z)
                ).alias("square"),
            )
        )

    def _newton(
        self, sums: DataFrame, coefs: np.ndarray
    ) -> tuple[float, float, np.ndarray]:
        """Return the per-token objective, maximum relative error and Newton step for ``coefs``."""
        dim = len(coefs)
        cross = col("cross")
        curvature = col("curve")
        residual = col("short")
        pairs = enumerate(product(range(dim), repeat=2))
        total = sums.agg(
            F.sum("target").alias("target"),
            F.sum("value").alias("value"),
            F.max(F.abs(residual) / greatest("target", lit(1.0))).alias("miss"),
            _to_double_array(F.sum(col("moment")[i]) for i in range(dim)).alias(
                "moment"
            ),
            _to_double_array(
                F.sum(cross[i] * residual / curvature) for i in range(dim)
            ).alias("shift"),
            _to_double_array(
                F.sum(col("square")[idx] - cross[i] * cross[j] / curvature)
                for idx, (i, j) in pairs
            ).alias("hessian"),
        ).first()
        if not total.target:
            return 0.0, 0.0, coefs
        gradient = np.array(total.moment) / total.target + self._slack * coefs
        hessian = np.reshape(total.hessian, (dim, dim)) / total.target
        reduced_gradient = gradient + np.array(total.shift) / total.target
        step = -np.linalg.lstsq(hessian + self._slack * np.eye(dim), reduced_gradient)[
            0
        ]
        loss = total.value / total.target + self._slack * (coefs @ coefs) / 2
        return loss, np.abs(gradient).max(initial=total.miss), step


def _compute_sampling_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """Compute each source's ``cutoff``: rows with ``priority`` at or below it get an extra copy.

    A cutoff of 0 is equivalent to stochastic rounding. It is adjusted so that the extra copies best
    match the remaining token budget. Priorities are bucketed and aggregated first, so only the
    bucket containing the cutoff is sorted.
    """
    num_buckets = greatest(
        col("source_documents") / DOCUMENTS_PER_SLICE, lit(MIN_SLICES)
    )
    candidates = doc_rates.filter(isnotnull("priority")).select(
        "origin",
        "priority",
        "size",
        floor(col("priority") * num_buckets).alias("slice"),
        (col("size") * (col("rate") - floor("rate"))).alias("owed"),
    )
    size = col("size")
    window = Window.partitionBy("origin")
    budget = (
        F.round(F.sum("owed").over(window), 3)
        - F.sum(size).over(window.orderBy("slice"))
        + size
    )
    cutoff_buckets = (
        candidates.groupBy("origin", "slice")
        .agg(F.sum(size).alias("size"), F.sum("owed").alias("owed"))
        .withColumn("owed", budget)
        .filter(col("owed") >= 0)
        .groupBy("origin")
        .agg(F.max("slice").alias("slice"), max_by("owed", "slice").alias("owed"))
    )
    # Select a document if the remaining budget covers at least half of it.
    is_selected = F.sum(size).over(window.orderBy("priority")) - size / 2 <= col("owed")
    below_min_priority = F.min("priority") - 1e-15
    return (
        measure(cutoff_buckets)
        .joined_to(candidates.drop("owed"), ["origin", "slice"])
        .groupBy("origin", "owed", "priority")
        .agg(F.sum(size).alias("size"))
        .withColumn("taken", when(is_selected, col("priority")))
        .groupBy("origin")
        .agg(coalesce(F.max("taken"), below_min_priority).alias("cutoff"))
    )


def _to_double_array(values) -> Column:
    return array(*values).cast("array<double>")
