"""Deterministic fixed-size sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number, xxhash64


def seeded_sample(
    df: DataFrame, key: str, size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample ``size`` rows uniformly, or all rows if there are fewer, numbered in ``key`` order.

    Selects the rows with the smallest hashes of the seed and unique key, so the result is
    independent of row order and file layout. Each task emits only its local top ``size`` rows.
    """
    sampled = df.orderBy(xxhash64(lit(seed).cast("long"), key), key).limit(size)
    sample_no = row_number().over(Window.orderBy(key)).cast("long")
    return sampled.select(sample_no.alias("sample_no"), "*")
