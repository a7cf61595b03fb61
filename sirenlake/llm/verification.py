"""Verify and count similarity-search candidate links without materializing every pair.

Candidate nodes are grouped under an anchor node (``home``), and each anchor group is split into
cells of bounded size. A node is compared exactly with every node in its own cell and, as a guest,
with every node in each higher-ranked cell that holds one of its candidates. This compares each pair
at most once and spreads a very large candidate group (``crowd``) across many tasks.

Most pairs in such a group need no comparison. Its core, the texts close enough to the centroid (the
shingles that most texts contain), is fully linked by the triangle inequality.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sirenlake.llm.arrays import run_bounds
from sirenlake.llm.batches import SLICE_BYTES, measure_texts
from sirenlake.llm.shingles import shingle_hashes, similarities
from sirenlake.operators.joins import measure
from sirenlake.sources.storage import stored

# Target bytes of text per cell, and the minimum size that each text counts toward that target.
CELL_BYTES = 2**20
MIN_TEXT_BYTES = 2**11


@dataclass(frozen=True)
class TextComparator:
    """Shingle-based text comparisons that run on the executors."""

    similarity: float
    shingle_words: int

    def centre(self, sample: pa.Table) -> pa.Table:
        """Return an anchor group's centroid: the shingles found in most of the sampled texts."""
        shingle_sets = self._sets(sample["text"].combine_chunks())
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        return pa.table(
            {
                "home": sample["home"][:1],
                "centre": [shingles[2 * doc_freqs > len(shingle_sets)]],
            }
        )

    def core_flags(self, batch: pa.RecordBatch) -> dict:
        """Flag the texts that belong to their anchor group's core.

        Two sets containing k and l of a centroid's c shingles share at least k + l - c. A text is
        in the core if it contributes its half of the overlap required for a link.
        """
        flags = []
        for shingles, centroid in zip(
            self._sets(batch["text"]), batch["centre"], strict=True
        ):
            overlap = np.isin(
                shingles, centroid.values.to_numpy(), assume_unique=True
            ).sum()
            required_overlap = len(shingles) * self.similarity / (1 + self.similarity)
            flags.append(overlap - len(centroid) / 2 > required_overlap + 1e-6)
        return {"is_core": flags}

    def links(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Compare each tile's host nodes with its guests, and with each other when ``turn`` is 0."""
        members = tiles["members"].flatten()
        tile_bounds = tiles["members"].offsets.to_numpy()
        is_guest, node, copies = (members.field(i).to_numpy(False) for i in range(3))
        shingles, bounds = shingle_hashes(members.field("text"), self.shingle_words)
        link_counts = np.zeros(len(node), np.int64)
        root = node.copy()
        spans = pairwise(tile_bounds - tile_bounds[0])
        for (start, end), batch_index in zip(
            spans, tiles["turn"].to_pylist(), strict=True
        ):
            tile, size = slice(start, end), end - start
            num_host_nodes = size - is_guest[tile].sum()
            left = slice(0, num_host_nodes)
            right = slice(num_host_nodes if batch_index else 0, size)
            tile_shingles = (
                shingles[bounds[start] : bounds[end]],
                bounds[start : end + 1] - bounds[start],
            )
            is_link = np.triu(
                similarities(*tile_shingles, left, right) >= self.similarity,
                1 - right.start,
            )
            if is_link.any():
                link_counts[tile][left] += is_link @ copies[tile][right]
                link_counts[tile][right] += copies[tile][left] @ is_link
                _propagate_min_labels(root[tile], is_link, left, right)
        return pa.record_batch(
            {"node": node, "links": link_counts, "root": root}
        ).filter(link_counts > 0)

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingles, bounds = shingle_hashes(texts, self.shingle_words)
        return [
            np.unique(part) for part in np.split(shingles.view(np.int64), bounds[1:-1])
        ]


def assign_anchor_nodes(pairs: DataFrame, candidate_groups: DataFrame) -> DataFrame:
    """Assign each candidate ``node`` an anchor (``home``): a node with a low id within four hops.

    The more nodes of a group share an anchor, the fewer texts are replicated to other cells.
    """
    min_nodes = measure(
        candidate_groups.groupBy("crowd").agg(F.min("node").alias("other"))
    )
    edges = pairs.union(
        min_nodes.joined_to(candidate_groups, ["crowd"]).select("node", "other")
    )
    edges = stored(_symmetrize_pairs(edges).distinct())
    one_hop_min = edges.groupBy("node").agg(F.min(least("node", "other")))
    neighbour_mins = measure(one_hop_min.toDF("other", "via")).joined_to(
        edges, ["other"]
    )
    two_hop_min = stored(neighbour_mins.groupBy("node").agg(F.min("via").alias("via")))
    return (
        measure(two_hop_min.toDF("via", "home"))
        .joined_to(two_hop_min, ["via"])
        .select("node", "home")
    )


def verify_candidate_links(
    candidates: DataFrame,
    pairs: DataFrame,
    candidate_groups: DataFrame,
    comparator: TextComparator,
) -> DataFrame:
    """Verify the links between candidates with ``node``, ``home``, ``text`` and ``copies`` columns.

    Returns one or more rows per linked node. Their ``links`` sum to the total copies of the nodes
    it is linked to, and the ``node`` to ``root`` edges form the same components as the links do.
    """
    weight = greatest(octet_length("text"), lit(MIN_TEXT_BYTES))
    candidates = stored(candidates.withColumn("weight", weight))
    cells = _cells(_with_core_flag(candidates, comparator))
    assignments = _assign_comparison_batches(
        cells, _assign_host_cells(cells, pairs, candidate_groups)
    )
    members = sort_array(collect_list(struct("is_guest", "node", "copies", "text")))
    tiles = (
        assignments.join(candidates.select("node", "text"), "node")
        .groupBy("host", "turn")
        .agg(members.alias("members"), F.sum("weight").alias("weight"))
    )

    def compare_tiles(batches):
        for batch in batches:
            for start, end in pairwise(
                run_bounds(np.cumsum(batch["weight"]) // SLICE_BYTES)
            ):
                yield comparator.links(batch.slice(start, end - start))

    verified_links = tiles.mapInArrow(compare_tiles, "node long, links long, root long")
    return verified_links.union(_links_within_cores(cells.filter("cell.is_core")))


def _with_core_flag(candidates: DataFrame, comparator: TextComparator) -> DataFrame:
    """Replace ``text`` with ``is_core``. Only anchor groups larger than one cell have a core."""

    def compute_centroid(sample: pa.Table) -> pa.Table:
        return comparator.centre(sample)

    sizes = candidates.groupBy("home").agg(F.sum("weight").alias("total"))
    sized = measure(sizes.filter(col("total") > CELL_BYTES)).joined_to(
        candidates, ["home"], "left"
    )
    large = sized.filter(isnotnull("total"))
    small = sized.filter(isnull("total"))
    samples = large.filter(_cell_index(col("total")) == 0).groupBy("home")
    centroids = measure(
        samples.applyInArrow(compute_centroid, "home long, centre array<long>")
    )
    with_centroid = centroids.joined_to(large, ["home"], "left")
    with_centroid = with_centroid.withColumn("centre", coalesce("centre", array()))
    flagged = measure_texts(
        with_centroid, comparator.core_flags, "is_core boolean"
    ).drop("centre")
    combined = flagged.unionByName(small.drop("text").withColumn("is_core", lit(False)))
    return stored(combined.drop("total"))


def _cells(flagged: DataFrame) -> DataFrame:
    """Add each node's ``cell``. Core cells rank highest, then cells of larger anchor groups."""
    sizes = measure(
        flagged.groupBy("home", "is_core").agg(F.sum("weight").alias("total"))
    )
    cell = struct("is_core", "total", "home", _cell_index(col("total")).alias("share"))
    sized = sizes.joined_to(flagged, ["home", "is_core"])
    return sized.select("node", "copies", "weight", cell.alias("cell"))


def _links_within_cores(core: DataFrame) -> DataFrame:
    core = core.select("node", "copies", "cell.home")
    totals = core.groupBy("home").agg(
        F.sum("copies").alias("all"), F.min("node").alias("root")
    )
    link_count = (col("all") - col("copies")).alias("links")
    return measure(totals).joined_to(core, ["home"]).select("node", link_count, "root")


def _assign_host_cells(
    cells: DataFrame, pairs: DataFrame, candidate_groups: DataFrame
) -> DataFrame:
    """Pair each ``node`` with every ``host``: a higher-ranked cell holding one of its candidates.

    All cells of a core are treated as a single block, which is never compared with itself.
    """
    block_index = when(col("cell.is_core"), 0).otherwise(col("cell.share"))
    cells = cells.withColumn("block", col("cell").withField("share", block_index))
    node_blocks = measure(cells.select("node", "block"))
    pair_targets = node_blocks.joined_to(_symmetrize_pairs(pairs), ["node"]).select(
        "other", "block"
    )
    group_blocks = (
        node_blocks.joined_to(candidate_groups, ["node"])
        .select("crowd", "block")
        .distinct()
    )
    block_pairs = (
        group_blocks.join(group_blocks.toDF("crowd", "visited"), "crowd")
        .drop("crowd")
        .distinct()
    )
    group_targets = (
        measure(block_pairs).joined_to(cells, ["block"]).select("node", "visited")
    )
    targets = (
        node_blocks.joined_to(group_targets.union(pair_targets), ["node"])
        .filter(col("visited") > col("block"))
        .select("node", "visited")
        .distinct()
    )
    hosts = cells.select("block", "cell").distinct().toDF("visited", "host")
    return measure(hosts).joined_to(targets, ["visited"]).select("node", "host")


def _assign_comparison_batches(
    cells: DataFrame, host_assignments: DataFrame
) -> DataFrame:
    """Assign each node to the comparison batches (``host``, ``turn``) that need its text.

    A host's guests are split into cell-sized batches. Core nodes need no comparison with each
    other, so a core cell's batches start at 1, and it has none if it has no guests.
    """
    guests = stored(host_assignments.join(cells.drop("cell"), "node"))
    host_nodes = cells.withColumnRenamed("cell", "host").withColumn(
        "is_guest", lit(False)
    )
    members = host_nodes.unionByName(guests.withColumn("is_guest", lit(True)))
    guest_weights = measure(guests.groupBy("host").agg(F.sum("weight").alias("total")))
    total = coalesce("total", lit(1))
    is_core = col("host.is_core")
    all_batch_indices = sequence(lit(0), ceil(total / CELL_BYTES) - 1)
    batch_indices = when(col("is_guest"), array(_cell_index(total))).otherwise(
        all_batch_indices
    )
    return (
        guest_weights.joined_to(members, ["host"], "left")
        .filter(isnotnull("total") | ~is_core)
        .withColumn("turn", explode(batch_indices))
        .withColumn("turn", col("turn") + is_core.cast("int"))
    )


def _cell_index(total_weight: Column) -> Column:
    return pmod(xxhash64("node"), ceil(total_weight / CELL_BYTES))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select("other", "node"))


def _propagate_min_labels(
    labels: np.ndarray, is_link: np.ndarray, left: slice, right: slice
) -> None:
    """Set each label, in place, to the minimum label of its connected component."""
    sentinel = np.iinfo(labels.dtype).max
    while True:
        previous_labels = labels.copy()
        labels[left] = np.minimum(
            labels[left], np.where(is_link, labels[right], sentinel).min(1)
        )
        labels[right] = np.minimum(
            labels[right], np.where(is_link.T, labels[left], sentinel).min(1)
        )
        if np.array_equal(labels, previous_labels):
            return
