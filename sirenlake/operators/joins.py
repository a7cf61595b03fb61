"""Join helpers that guard against oversized broadcasts and skewed keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from sirenlake.sources.storage import checkpoint_df

BROADCAST_BYTES = 64 * 2**20

# Rows per key that a single task handles comfortably. Keys above this threshold are salted.
HOT_KEY_THRESHOLD = 50_000


class JoinSide(NamedTuple):
    rows: DataFrame
    is_broadcast: bool

    def joined_to(
        self, rows: DataFrame, keys: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` (left) to this side (right), salting hot keys if it is a shuffle join."""
        if self.is_broadcast:
            return rows.join(self.rows, keys, how)
        return salted_join(rows, self.rows, keys, how)


def measure(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> JoinSide:
    """Materialize ``rows`` and hint a broadcast join if small enough, else a sort-merge join.

    Spark estimates the size of an aggregate from its input. Without a hint, it would shuffle the
    large side of the join before discovering that the other side is small enough to broadcast.
    """
    observation = Observation()
    size_bytes = F.sum(octet_length(to_json(struct(*rows.columns)))).alias("bytes")
    rows = checkpoint_df(rows.observe(observation, size_bytes))
    is_small = (observation.get["bytes"] or 0) <= max_bytes
    return JoinSide(broadcast(rows) if is_small else rows.hint("merge"), is_small)


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    return measure(rows, max_bytes).rows


def find_hot_keys(rows: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Return the keys with more than ``threshold`` rows, with their row counts in ``_rows``."""
    key_counts = rows.groupBy(*keys).agg(count("*").alias("_rows"))
    return broadcast_if_small(key_counts.filter(col("_rows") > threshold))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: str = "inner",
    split_above_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``rows`` to spread them across tasks.

    Rows with a hot key are salted by a hash of their content, and the matching rows of ``other``
    are replicated for each salt value. All other keys are joined without splitting.
    """
    hot_keys = find_hot_keys(rows, keys, split_above_rows)
    num_salts = ceil(coalesce("_rows", lit(1)) / split_above_rows)
    salted = rows.join(hot_keys, keys, "left").select(
        *rows.columns, pmod(xxhash64(*rows.columns), num_salts).alias("_salt")
    )
    replicated = other.join(hot_keys, keys, "left").select(
        *other.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
