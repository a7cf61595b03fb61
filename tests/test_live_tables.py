from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, monotonically_increasing_id

from sirenlake.plans import live_sql
from sirenlake.schemas import EVENT, INCIDENT_RECORD
from sirenlake.sources.recorded import load
from sirenlake.streaming import boards
from sirenlake.streaming.live_table import STATE_STORE_CONF
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    make_incident_record,
    collect_sorted_rows,
    setting,
    make_stage_events,
    table,
)

FINAL_STATES = {
    boards.DistinctEvents: ("dispatch_events", live_sql.DISTINCT_EVENTS),
    boards.IncidentBoard: ("dispatch_events", live_sql.INCIDENT_BOARD),
    boards.CallWindows: ("dispatch_events", live_sql.CALL_WINDOWS),
    boards.ResponseBreaches: ("dispatch_events", live_sql.RESPONSE_BREACHES),
    boards.FleetBoard: ("dispatch_events", live_sql.FLEET_BOARD),
    boards.TownAlerts: ("incident_records", live_sql.TOWN_DAY_ALERTS),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source, restart a board from its checkpoint and process pending data."""

    def process_batch(board_cls, batch_df):
        batch_df.write.parquet(f"{tmp_path}/source", mode="append")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            f"{tmp_path}/source"
        )
        return board_cls(spark, f"{tmp_path}/board").catch_up(stream_df)

    # Each query start opens one state store per partition, and these tests start dozens of queries.
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield process_batch


@pytest.mark.parametrize("board", FINAL_STATES, ids=lambda board: board.__name__)
def test_restarts_and_batch_replay_do_not_change_result(
    spark, awkward_dir, deliver, board
):
    class CrashAfterWriteBoard(board):
        def store(self, changes, batch_id):
            super().store(changes, batch_id)
            raise Stopped

    source_table, expected_sql = FINAL_STATES[board]
    source_df = load(spark, awkward_dir, source_table).withColumn(
        "part", monotonically_increasing_id() % 3
    )
    first_df, second_df, third_df = (
        source_df.filter(col("part") == i).drop("part") for i in range(3)
    )

    deliver(board, first_df)
    with pytest.raises(StreamingQueryException):
        deliver(CrashAfterWriteBoard, second_df)
    assert_matches_sql(deliver(board, third_df), expected_sql, awkward_dir)


def test_incident_opens_closes_and_is_rejected_after_late_correction(spark, deliver):
    def ingest_and_get_status(*stage_times):
        events_df = table(
            spark,
            EVENT,
            make_stage_events("a", *[time and at(time) for time in stage_times]),
        )
        return deliver(boards.IncidentBoard, events_df).first().status

    assert ingest_and_get_status("10:00", "10:02") == "open"
    assert ingest_and_get_status(None, None, "10:10", "10:20", "10:40") == "clean"
    assert ingest_and_get_status(None, "09:00") == "rejected"


def test_breach_is_emitted_as_event_time_advances_and_retracted_by_late_event(
    spark, deliver
):
    def ingest_and_get_breaches(events):
        breaches_df = deliver(boards.ResponseBreaches, table(spark, EVENT, events))
        return dict(collect_sorted_rows(breaches_df, "incident_id", "breach"))

    call_events = make_stage_events("a", at("10:00")) + make_stage_events(
        "b", at("10:00")
    )
    assert ingest_and_get_breaches([*call_events, {"event_ts": at("10:15:00.9")}]) == {}
    assert ingest_and_get_breaches([{"event_ts": at("10:15:01")}]) == {
        "a": "no_arrival",
        "b": "no_arrival",
    }

    late_events = make_stage_events("a", None, None, at("10:05")) + make_stage_events(
        "c", at("09:59")
    )
    assert ingest_and_get_breaches(late_events) == {
        "b": "no_arrival",
        "c": "no_arrival",
    }
    assert (
        ingest_and_get_breaches(make_stage_events("b", None, None, at("10:20")))["b"]
        == "late"
    )


def test_call_windows_deduplicate_calls_and_severity_upgrades(spark, deliver):
    def ingest_and_get_counts(severity):
        call_events = make_stage_events("a", at("10:15"), town="t", severity=severity)
        windows_df = deliver(boards.CallWindows, table(spark, EVENT, call_events))
        return collect_sorted_rows(windows_df, "calls", "critical_calls")

    assert ingest_and_get_counts("minor") == [(1, 0)] * 4
    assert (
        ingest_and_get_counts("critical")
        == ingest_and_get_counts("critical")
        == [(1, 1)] * 4
    )


def test_late_incidents_clear_town_alert(spark, deliver, tmp_path):
    def ingest_and_get_alert(response_times):
        records = [
            make_incident_record(f"{minutes}", minutes, town="t")
            for minutes in response_times
        ]
        return (
            deliver(boards.TownAlerts, table(spark, INCIDENT_RECORD, records))
            .first()
            .alert
        )

    assert ingest_and_get_alert(range(30, 35)) is True
    assert ingest_and_get_alert(range(5, 11)) is False
    assert (
        ingest_and_get_alert(range(30, 35)) is False
    ), "a rebuilt table's files bring the same incidents"
    assert (
        "RocksDB" in Path(tmp_path, "board", "checkpoint", "offsets", "1").read_text()
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONF)
