"""The chosen-path search for similar sets.

After Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is
embedded as a fixed number of MinHash tokens. A run starts with all sets in one bucket. A bucket
samples, on average, ``1 / similarity`` token positions, and splits into the sets that share a token
there, so a similar pair expects to stay together in one child while a dissimilar one dies out.
Splitting ends at a small bucket, which is searched by brute force, or at a crowd: a bucket so alike
that splitting would only copy it.

A bucket too large for one task is split by a shuffle. Each of the others is finished in one task.
Most children hold a single set. So children are counted first, and only the sets that have company
move there with their tokens.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, zeroifnull

from sirenlake.llm.arrays import (
    to_list_array,
    to_matrix,
    mix,
    segment_ids,
    run_bounds,
    segment_sums,
)
from sirenlake.llm.bloom import broadcast_filter
from sirenlake.operators.joins import measure
from sirenlake.sources.storage import stored

ROWS_PER_TASK = 2**15
PATHS_PER_TASK = 2**20
MAX_REPETITIONS = 1000

# The children to which a batch of sets moves, and for each the row that moves there.
BranchFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ChosenPath:
    """A search that finds a pair of the least ``similarity`` with probability ``recall`` or more.

    That is the bound for a pair whose buckets stay large for all ``max_depth`` splits. Most pairs
    are alone after the first split, and are then all but certain to be found.
    """

    similarity: float = 0.8
    recall: float = 0.99
    tokens: int = 64
    max_depth: int = 10
    small_bucket: int = 48
    task_bucket: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("similarity must lie in (0, 1], and recall in (0, 1)")

    @property
    def least_shared(self) -> int:
        """Brute force passes pairs with so many equal tokens, at a fiftieth of the allowed loss."""
        return int(
            np.searchsorted(
                np.cumsum(self._chance_of_sharing()), (1 - self.recall) / 50
            )
        )

    @property
    def repetitions(self) -> int:
        """How many independent runs it takes to reach the recall."""
        agreement = np.arange(self.tokens + 1) / self.tokens
        agreement[: self.least_shared] = 0
        extra, whole = math.modf(1 / self.similarity)
        survival = np.ones(len(agreement))
        for _ in range(self.max_depth):
            lost = 1 - agreement * survival
            survival = 1 - lost**whole * (1 - extra + extra * lost)
        chances = self._chance_of_sharing()
        for made in range(1, MAX_REPETITIONS):
            if chances @ (1 - survival) ** made <= 1 - self.recall:
                return made
        raise ValueError(
            f"{self.tokens} tokens are too few for a recall of {self.recall}"
        )

    def children(
        self, buckets: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Move each of ``rows`` of the token matrix from its bucket to the bucket's children."""
        draws = mix(buckets)
        fan_out = 1 / self.similarity + draws / 2.0**64
        children, moved = [], []
        for branch in range(1, math.ceil(1 / self.similarity) + 1):
            takes = fan_out >= branch
            edge = mix(draws[takes] + np.uint64(branch))
            children.append(edge ^ mix(tokens[rows[takes], edge % self.tokens]))
            moved.append(rows[takes])
        return np.concatenate(children).view(np.int64), np.concatenate(moved)

    def is_crowd(self, odd_shares, depth: int):
        """From the share of odd tokens at each position, which tells the mean similarity.

        Works on columns and on arrays alike.
        """
        mean_similarity = (
            sum((2 * share - 1) ** 2 for share in odd_shares) / self.tokens
        )
        return (mean_similarity >= 0.9 * self.similarity) | (depth >= self.max_depth)

    def finish(self, members: pa.Table, first_depth: int) -> pa.Table:
        """Carry on the search of many whole buckets, level by level, to its end."""
        nodes, first, rows = np.unique(
            members["node"], return_index=True, return_inverse=True
        )
        tokens = to_matrix(members["tokens"], self.tokens)[first]
        buckets = members["bucket"].to_numpy()
        pairs, crowd_rows, crowds = [], [], []
        for depth in range(first_depth, self.max_depth + 1):
            order = np.lexsort((rows, buckets))
            buckets, rows = buckets[order], rows[order]
            sizes = np.diff(run_bounds(buckets))
            is_small = np.repeat(sizes <= self.small_bucket, sizes)
            pairs.append(self._brute_force(buckets[is_small], rows[is_small], tokens))
            buckets = buckets[~is_small]
            rows = rows[~is_small]

            bounds = run_bounds(buckets)
            odd = np.add.reduceat(
                tokens[rows] & 1, bounds[:-1], dtype=np.int32
            ).T / np.diff(bounds)
            in_crowd = self.is_crowd(odd, depth)[segment_ids(bounds)]
            crowd_rows.append(rows[in_crowd])
            crowds.append(buckets[in_crowd])
            buckets, rows = self.children(buckets[~in_crowd], rows[~in_crowd], tokens)

        lesser, greater = np.divmod(np.unique(np.concatenate(pairs)), len(nodes))
        paired = pa.table({"node": nodes[lesser], "other": nodes[greater]})
        crowded = {
            "node": nodes[np.concatenate(crowd_rows)],
            "crowd": np.concatenate(crowds),
        }
        return pa.concat_tables([paired, pa.table(crowded)], promote_options="default")

    def _chance_of_sharing(self) -> np.ndarray:
        """For a pair of the least similarity, the probability of each number of equal tokens."""
        one_token = [1 - self.similarity, self.similarity]
        return reduce(np.convolve, [one_token] * self.tokens)

    def _brute_force(
        self, buckets: np.ndarray, rows: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """The pairs within sorted buckets that share enough tokens, each as one number."""
        least_shared = self.least_shared
        pairs = [np.empty(0, np.int64)]
        left = np.arange(len(buckets))
        for distance in range(1, self.small_bucket):
            left = left[left + distance < len(buckets)]
            left = left[buckets[left] == buckets[left + distance]]
            lesser = rows[left]
            greater = rows[left + distance]
            is_likely = (
                np.count_nonzero(tokens[lesser] == tokens[greater], axis=1)
                >= least_shared
            )
            pairs.append(lesser[is_likely] * len(tokens) + greater[is_likely])
        return np.unique(np.concatenate(pairs))


def find_candidates(sets: DataFrame, search: ChosenPath) -> tuple[DataFrame, DataFrame]:
    """Search rows with a ``node`` number and its ``tokens``. All runs share their shuffles.

    Returns the likely pairs of small buckets, as ``node`` and a greater ``other``, and the members
    of crowds, as ``node`` and ``crowd``. A pair may be given more than once.
    """
    members = sets
    moves = _branch_from_roots(search)
    found = []
    paths = sets.count() * search.repetitions
    size = col("size")
    for depth in count(1):
        sizes, fits = (
            stored(_find_shared_child_buckets(members, moves, paths)),
            size <= search.task_bucket,
        )
        tally = [zeroifnull(F.sum(when(kind, size))) for kind in (fits, ~fits)]
        fitting, paths = sizes.agg(*tally).first()
        moved = _split_buckets(members, moves, sizes)
        if not paths:
            found.append(_finish_in_tasks(moved, fitting, search, depth))
            break
        moved = measure(sizes.filter(~fits)).joined_to(moved, ["bucket"], "left")
        found.append(
            _finish_in_tasks(moved.filter(size.isNull()), fitting, search, depth)
        )
        judged = _flag_oversized_buckets(
            stored(moved.filter(size.isNotNull())), search, depth
        )
        found.append(judged.filter("is_crowd").select("node", lit(None), "bucket"))
        members = judged.filter(~col("is_crowd")).select("bucket", "node", "tokens")
        moves = _branch_from_current_bucket(search)
    found = stored(reduce(DataFrame.union, found))
    return (
        found.select("node", "other").dropna(),
        found.select("node", "crowd").dropna(),
    )


def _branch_from_roots(search: ChosenPath) -> BranchFunction:
    roots = mix(
        mix(np.array([~search.seed])) + np.arange(search.repetitions, dtype=np.uint64)
    )

    def moves(batch):
        every = np.tile(roots, len(batch)), np.repeat(np.arange(len(batch)), len(roots))
        return search.children(*every, to_matrix(batch["tokens"], search.tokens))

    return moves


def _branch_from_current_bucket(search: ChosenPath) -> BranchFunction:
    def moves(batch):
        tokens = to_matrix(batch["tokens"], search.tokens)
        return search.children(
            batch["bucket"].to_numpy(), np.arange(len(batch)), tokens
        )

    return moves


def _find_shared_child_buckets(
    members: DataFrame, moves: BranchFunction, paths: int
) -> DataFrame:
    """Each ``bucket`` to which two or more of so many ``paths`` lead, with its ``size``.

    A batch names a bucket once, and sends all those of one share in one row.
    """
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    width = 2**64 // max(math.ceil(paths / PATHS_PER_TASK), 2 * parallelism) + 1

    def count_own(batches):
        for batch in batches:
            buckets, sizes = np.unique(
                moves(batch)[0].view(np.uint64), return_counts=True
            )
            share = (buckets // width).view(np.int64)
            bounds = run_bounds(share)
            lists = [
                pa.ListArray.from_arrays(bounds, of)
                for of in (buckets.view(np.int64), sizes)
            ]
            yield pa.record_batch(
                [share[bounds[:-1]], *lists], ["share", "buckets", "sizes"]
            )

    def add_up(rows: pa.Table) -> pa.Table:
        buckets, sizes = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("buckets", "sizes")
        )
        order = np.argsort(buckets)
        bounds = run_bounds(buckets[order])
        totals = segment_sums(sizes[order], bounds)
        return pa.table({"bucket": buckets[order[bounds[:-1]]], "size": totals}).filter(
            totals > 1
        )

    counted = members.mapInArrow(
        count_own, "share long, buckets array<long>, sizes array<long>"
    )
    return counted.groupBy("share").applyInArrow(add_up, "bucket long, size long")


def _split_buckets(
    members: DataFrame, moves: BranchFunction, shared: DataFrame
) -> DataFrame:
    """The members of the ``shared`` children, and a few that are alone and so find no pair."""
    wanted = broadcast_filter(shared.select(col("bucket").alias("key")))

    def split(batches):
        for batch in batches:
            buckets, rows = moves(batch)
            taken = np.flatnonzero(wanted.value.might_contain(buckets))
            for start in range(0, len(taken), len(batch)):
                part = taken[start : start + len(batch)]
                sets = batch.select(["node", "tokens"]).take(rows[part])
                yield sets.append_column("bucket", pa.array(buckets[part]))

    return members.mapInArrow(
        split, members.select("node", "tokens").schema.add("bucket", "long")
    )


def _finish_in_tasks(
    members: DataFrame, rows: int, search: ChosenPath, depth: int
) -> DataFrame:
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    share = pmod("bucket", max(math.ceil(rows / ROWS_PER_TASK), 2 * parallelism))
    return (
        members.select("bucket", "node", "tokens", share.alias("share"))
        .groupBy("share")
        .applyInArrow(
            lambda rows: search.finish(rows, depth), "node long, other long, crowd long"
        )
    )


def _flag_oversized_buckets(
    members: DataFrame, search: ChosenPath, depth: int
) -> DataFrame:
    def count_odd(batches):
        for batch in (batch.sort_by("bucket") for batch in batches):
            bounds = run_bounds(batch["bucket"].to_numpy())
            is_odd = to_matrix(batch["tokens"], search.tokens) & 1
            odd = to_list_array(np.add.reduceat(is_odd, bounds[:-1], dtype=np.int64))
            buckets = batch["bucket"].take(bounds[:-1])
            yield pa.record_batch(
                {"bucket": buckets, "size": np.diff(bounds), "odd": odd}
            )

    counted = members.mapInArrow(count_odd, "bucket long, size long, odd array<long>")
    odd = [
        F.sum(col("odd")[position]) / F.sum("size") for position in range(search.tokens)
    ]
    buckets = counted.groupBy("bucket").agg(
        search.is_crowd(odd, depth).alias("is_crowd")
    )
    return measure(buckets).joined_to(members, ["bucket"])
