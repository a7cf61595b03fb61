"""Streaming deduplication without a watermark, so arbitrarily late duplicates are dropped."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, unix_micros
from pyspark.sql.types import StructField

from sirenlake.schemas import DOUBLE, TIMESTAMP


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    The state holds one SHA-256 digest per distinct row. ``dropDuplicates`` alone would shuffle all
    duplicates of a row to one task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            digest_codes = batch["_digest"].dictionary_encode().indices.to_numpy()
            yield batch.take(np.unique(digest_codes, return_index=True)[1])

    row_json = to_json(struct(*map(_canonicalize_field, stream.schema)))
    hashed_df = stream.withColumn("_digest", unhex(sha2(row_json, 256)))
    return (
        hashed_df.mapInArrow(deduplicate_batches, hashed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def _canonicalize_field(field: StructField) -> Column:
    """Normalize a column so that values have the same JSON if and only if they are equal.

    Timestamps are converted to epoch microseconds, and negative zero to zero.
    """
    column = col(field.name)
    if field.dataType == TIMESTAMP:
        column = unix_micros(column)
    elif field.dataType == DOUBLE:
        column += 0.0
    return column.alias(field.name)
