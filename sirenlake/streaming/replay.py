"""Replay a recorded table as a stream, to rebuild live tables or simulate an outage."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from sirenlake.sources.lake import MAX_FILES_PER_BATCH, read_parquet_stream
from sirenlake.sources.storage import count_input_files, create_work_dir


def replay(
    spark: SparkSession, path: str, schema: StructType, batches: int = 1
) -> DataFrame:
    """Read a Parquet file or directory as a stream of about ``batches`` micro-batches.

    Very large inputs produce more batches, as each is capped at ``MAX_FILES_PER_BATCH`` files.
    A file cannot span batches, so a table with fewer files than ``batches`` is first copied into
    smaller files, in its stored order. Otherwise it is read in place.
    """
    df = spark.read.schema(schema).parquet(path)
    if count_input_files(df) < batches:
        path = f"{create_work_dir(spark, 'replay')}/slices"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        df = spark.read.schema(schema).parquet(path)
    files_per_batch = max(1, math.ceil(count_input_files(df) / batches))
    # The file stream source accepts a directory or a glob, but not the path of a single file.
    parent, _, name = path.rstrip("/").rpartition("/")
    return read_parquet_stream(
        spark, f"{parent}/{{{name}}}", schema, min(files_per_batch, MAX_FILES_PER_BATCH)
    )


def split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches of similar size by a non-null arrival timestamp."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    quantiles = df.select(unix_micros(arrival_col).alias("at")).approxQuantile(
        "at", probabilities, 0.01
    )
    cutoffs = [
        timestamp_micros(lit(int(micros)))
        for micros in quantiles or [0] * len(probabilities)
    ]
    # Compare the column directly so predicate pushdown can skip other batches' Parquet row groups.
    after_cutoff = [
        lit(True),
        *[col(arrival_col) > cutoff for cutoff in cutoffs],
        lit(False),
    ]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(after_cutoff)
    ]
