"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from sirenlake.operators.joins import BROADCAST_BYTES, JoinSide, measure
from sirenlake.sources.storage import checkpoint_df


def connected_components(
    edges: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` has ``node`` and ``neighbour`` columns and must list each edge in both directions.

    Uses min-label propagation with pointer jumping. In each iteration a node jumps to its root's
    root, adopts a neighbour's if that is smaller, and propagates the result to its previous root.
    A chain of n nodes converges in about log n iterations.
    """
    self_loops = edges.select("node", col("node").alias("neighbour"))
    edges = checkpoint_df(edges.unionByName(self_loops).distinct())
    roots = measure(
        edges.groupBy("node").agg(F.min("neighbour").alias("root")), broadcast_bytes
    )
    while True:
        observation = Observation()
        changed_count = count_if(col("root") < col("old_root")).alias("moved")
        updated_roots = _propagate_min_roots(edges, roots).observe(
            observation, changed_count
        )
        roots = measure(updated_roots.drop("old_root"), broadcast_bytes)
        if not observation.get["moved"]:
            return roots.rows


def _propagate_min_roots(edges: DataFrame, roots: JoinSide) -> DataFrame:
    def join_roots(df: DataFrame, join_key: str, output_column: str) -> DataFrame:
        lookup = roots._replace(rows=roots.rows.toDF(join_key, output_column))
        return lookup.joined_to(df, [join_key])

    candidate_roots = join_roots(
        join_roots(edges, "neighbour", "root"), "root", "offer"
    )
    current_root = when(col("node") == col("neighbour"), col("root"))
    min_candidates = candidate_roots.groupBy("node").agg(
        F.min("offer").alias("offer"), F.min(current_root).alias("old_root")
    )
    update_targets = array(
        struct("node", "old_root"),
        struct(col("old_root").alias("node"), lit(None).alias("old_root")),
    )
    return (
        min_candidates.select("offer", inline(update_targets))
        .groupBy("node")
        .agg(F.min("offer").alias("root"), F.min("old_root").alias("old_root"))
    )
