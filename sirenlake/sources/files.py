"""CSV and JSON I/O for consumers outside Spark. Strings round-trip unchanged in both formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sirenlake.sources.storage import get_overwrite_writer

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a CSV directory. Nulls become empty fields and empty strings are quoted."""
    get_overwrite_writer(rows, path).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # The default nullValue would also read empty strings as null. Use U+FFFF as a sentinel, since
    # Unicode reserves that code point for internal use.
    return spark.read.csv(
        path, schema, multiLine=True, nullValue="\uffff", **CSV_OPTIONS
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines directory, keeping null fields in every record."""
    get_overwrite_writer(rows, path).json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.json(path, schema, mode="FAILFAST")
