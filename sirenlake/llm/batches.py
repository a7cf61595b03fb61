"""Computing vectorised text metrics inside Spark tasks, a few megabytes at a time."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

# Spark sends Python batches of up to 64 MB, and uses several times that in off-heap memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * 2**20

BatchMapper = Callable[[pa.RecordBatch], Mapping[str, object]]


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless the user has already set it."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_texts(
    df: DataFrame,
    mapper: BatchMapper,
    schema: str | StructType,
    by: str | None = None,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``mapper``, which returns named output columns, to each Arrow batch slice of ``df``.

    A slice holds whole ``text`` values, totalling at most ``slice_bytes`` excluding the first. If
    ``by`` names an integer column, all rows in a slice have the same value in that column.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    set_default_arrow_batch_size(df.sparkSession)

    def map_slices(batches):
        slices = (
            chunk for batch in batches for chunk in _slice_batch(batch, by, slice_bytes)
        )
        yield from (
            pa.RecordBatch.from_pydict(mapper(chunk), arrow_schema) for chunk in slices
        )
        _release_memory()

    return df.mapInArrow(map_slices, schema)


def measure_texts(
    df: DataFrame, mapper: BatchMapper, schema: str, by: str | None = None
) -> DataFrame:
    """Replace ``text`` with the ``schema`` columns. ``mapper`` returns one row per input row."""
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def map_with_passthrough(batch):
        return {name: batch[name] for name in passthrough_cols} | dict(mapper(batch))

    fields = passthrough_schema.toNullable().fields + StructType.fromDDL(schema).fields
    return map_texts(df, map_with_passthrough, StructType(fields), by)


def _slice_batch(
    batch: pa.RecordBatch, by: str | None, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    group_ids = batch[by].to_numpy() if by else np.zeros(len(batch))
    order = np.argsort(group_ids, kind="stable")
    byte_buckets = (
        np.cumsum(pc.binary_length(batch["text"]).to_numpy()[order]) // max_bytes
    )
    is_boundary = (np.diff(byte_buckets) != 0) | (np.diff(group_ids[order]) != 0)
    return (
        batch.take(idx)
        for idx in np.split(order, np.flatnonzero(is_boundary) + 1)
        if len(idx)
    )


def _release_memory() -> None:
    """Release unused memory, as reused Python workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
