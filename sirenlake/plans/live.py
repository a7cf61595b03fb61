"""Queries that replay recorded data into a live table and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake.sources.recorded import load, table_path
from sirenlake.sources.storage import create_work_dir
from sirenlake.streaming import boards
from sirenlake.streaming.live_table import LiveTable
from sirenlake.streaming.replay import replay

NUM_BATCHES = 3


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events resent by the producer."""
    return _replay_into_board(spark, data_dir, "dispatch_events", boards.DistinctEvents)


def stream_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one row per incident with its status: open, clean or rejected."""
    return _replay_into_board(spark, data_dir, "dispatch_events", boards.IncidentBoard)


def stream_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per town over a one-hour sliding window."""
    return _replay_into_board(spark, data_dir, "dispatch_events", boards.CallWindows)


def stream_response_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls with no ambulance arrival within the response time target."""
    return _replay_into_board(
        spark, data_dir, "dispatch_events", boards.ResponseBreaches
    )


def stream_fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each ambulance."""
    return _replay_into_board(spark, data_dir, "dispatch_events", boards.FleetBoard)


def stream_town_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each town's daily metrics against the alert thresholds as incidents close."""
    return _replay_into_board(spark, data_dir, "incident_records", boards.TownAlerts)


def _replay_into_board(
    spark: SparkSession, data_dir: str, table: str, board_cls: type[LiveTable]
) -> DataFrame:
    input_schema = load(spark, data_dir, table).select(*board_cls.INPUTS).schema
    stream = replay(spark, table_path(data_dir, table), input_schema, NUM_BATCHES)
    return board_cls(spark, create_work_dir(spark, "live")).catch_up(stream)
