"""Test helpers for building small DataFrames and comparing results."""

import datetime as dt
import io
import math
from collections.abc import Callable
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from sirenlake.operators.incidents import with_durations
from sirenlake.operators.joins import JoinSide
from sirenlake.operators.marts import fact_incidents
from sirenlake.sources import lake
from sirenlake.sources.literals import create_literal_df
from sirenlake.sources.recorded import SCHEMAS
from sirenlake.vocabulary import STAGE_TIMESTAMP_COLUMNS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def at(time: str, day: str = "2025-03-10") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day}T{time}")


def table(spark, schema: StructType | str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from dicts, with missing keys as null. ``schema`` may name a recorded table."""
    schema = SCHEMAS[schema] if isinstance(schema, str) else schema
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_literal_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_stage_events(
    incident_id: str, *timestamps: dt.datetime | None, **attributes
) -> list[dict]:
    """Build one event for each incident stage that has a timestamp."""
    return [
        {"incident_id": incident_id, "event_type": stage, "event_ts": ts, **attributes}
        for stage, ts in zip(STAGE_TIMESTAMP_COLUMNS, timestamps, strict=False)
        if ts
    ]


def make_incident_record(
    incident_id, response: float = 10, total: float = 50, call=None, **attributes
) -> dict:
    """Build a closed incident record with the given response and total durations in minutes."""
    call = call or at("10:00")
    scene_ts = call + dt.timedelta(seconds=round(response * 60))
    return {
        "incident_id": str(incident_id),
        "ts_call": call,
        "ts_dispatch": call,
        "ts_scene": scene_ts,
        "ts_depart": scene_ts,
        "ts_hospital": call + dt.timedelta(seconds=round(total * 60)),
        **attributes,
    }


def build_fact_df(spark, records: list[dict]) -> DataFrame:
    return fact_incidents(with_durations(table(spark, "incident_records", records)))


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    half_dlat = math.radians(b[0] - a[0]) / 2
    half_dlon = math.radians(b[1] - a[1]) / 2
    cos_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    haversine = math.sin(half_dlat) ** 2 + cos_product * math.sin(half_dlon) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_float_keys = [(v is None, str(v)) for v in row if not isinstance(v, float)]
        return non_float_keys, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each recorded table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {name} as select * from '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())


def get_data_file_mtimes(path) -> dict[str, int]:
    """Map each non-hidden Parquet file under ``path`` to its modification time."""
    files = {file.relative_to(path): file for file in Path(path).rglob("*.parquet")}
    return {
        str(relative_path): file.stat().st_mtime_ns
        for relative_path, file in files.items()
        if not relative_path.parts[0].startswith(("_", "."))
    }


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def capture_physical_plans(spark, build_df: Callable[[], DataFrame]) -> str:
    """Return the physical plans of the result and of every intermediate checkpoint or Parquet write."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = DataFrameWriter.parquet

    def spy_checkpoint(df):
        captured_dfs.append(df)
        return original_checkpoint(df.select("*"))

    def spy_write(writer, *args, **options):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **options)

    with (
        mock.patch.object(df_class, "checkpoint", spy_checkpoint),
        mock.patch.object(DataFrameWriter, "parquet", spy_write),
    ):
        captured_dfs.append(build_df())
    return "\n".join(map(physical_plan, captured_dfs))


@contextmanager
def watched_lookups():
    """Capture the result of every ``JoinSide.joined_to`` call."""
    results, original_join = [], JoinSide.joined_to

    def spy_join(*args):
        results.append(original_join(*args))
        return results[-1]

    with mock.patch.object(JoinSide, "joined_to", spy_join):
        yield results


@contextmanager
def setting(spark, key: str, value: str):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def crash_during_overwrite():
    """Simulate a crash mid-overwrite, after old files are deleted but before new ones are in place."""

    def delete_partition_files_and_crash(table, df, dates):
        for day in dates:
            partition_dir = Path(
                table.path, f"{table.partition}={day or lake.NULL_PARTITION_VALUE}"
            )
            for file in partition_dir.glob("*.parquet"):
                file.unlink()
        raise Stopped

    return mock.patch.object(
        lake.DatedTable, "_swap_in", delete_partition_files_and_crash
    )


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b
