import datetime as dt

import pytest
from pyspark.sql.functions import col, explode, lit

from sirenlake.operators import audits, incidents
from sirenlake.schemas import DURATIONS, EVENT
from tests.support import at, collect_sorted_rows, make_stage_events, table

NEXT_DAY = "2025-03-11"


def timed(incident_id: str, stage_times: str) -> list[dict]:
    return make_stage_events(
        incident_id,
        *[None if time == "-" else at(time) for time in stage_times.split()],
    )


@pytest.fixture
def events(spark):
    after_midnight = [at(time, NEXT_DAY) for time in ("00:10", "00:20", "00:55")]
    rows = [
        *timed("normal", "10:00 10:02 10:10:30 10:20:30 10:45"),
        *timed("repeated", "10:00 10:02 10:12 10:20:30 10:45"),
        *timed("repeated", "- - 10:10:30"),
        *timed("sub-second", "10:00:00.9 10:00:01.1 10:00:20 10:00:20 10:00:20"),
        *make_stage_events("midnight", at("23:55"), at("23:57"), *after_midnight),
        *timed("scene first", "10:00 10:08 10:05 10:15 10:30"),
        *timed("incomplete", "10:00 10:02 10:10 10:20"),
        *timed("early dispatch", "10:00 09:59 10:10 10:20 10:30"),
        *timed("no wait", "10:00 10:00 10:00:00.9 10:20 10:30"),
        {
            "event_type": "ambulance_available",
            "event_ts": at("11:00"),
            "ambulance_id": "A",
        },
    ]
    return table(spark, EVENT, rows)


def test_clean_incidents_computes_durations(events):
    assert collect_sorted_rows(
        incidents.clean_incidents(events), "incident_id", *DURATIONS
    ) == [
        ("midnight", 2.0, 15.0, 10.0, 35.0, 60.0),
        ("normal", 2.0, 10.5, 10.0, 24.5, 45.0),
        ("repeated", 2.0, 10.5, 10.0, 24.5, 45.0),
        ("scene first", 8.0, 5.0, 10.0, 15.0, 30.0),
        ("sub-second", 0.02, 0.33, 0.0, 0.0, 0.33),
    ]


def test_incident_event_date_is_call_date(events):
    dates = collect_sorted_rows(incidents.clean_incidents(events), "event_date")
    assert set(dates) == {(dt.date(2025, 3, 10),)}


def test_invalid_incidents_are_rejected_with_reason(events):
    assert collect_sorted_rows(
        incidents.rejected_incidents(events), "incident_id", "reason"
    ) == [
        ("early dispatch", "dispatch_before_call"),
        ("incomplete", "no_hospital"),
        ("no wait", "scene_not_after_call"),
    ]
    assert collect_sorted_rows(incidents.reconcile_counts(events)) == [
        (41, 8, 1, 8, 5, 3)
    ]


def test_lifecycle_audit_is_stricter_than_incident_validation(events):
    violation_columns = ["missing_stages", "repeated_stages", "out_of_order"]
    assert collect_sorted_rows(
        audits.lifecycle_violations(events), "incident_id", *violation_columns
    ) == [
        ("early dispatch", 0, 0, True),
        ("incomplete", 1, 0, False),
        ("repeated", 0, 1, False),
        ("scene first", 0, 0, True),
    ]


def test_attributes_use_earliest_non_null_value(spark):
    rows = [
        {"event_ts": None, "town": "a", "hospital": "only untimed"},
        {"event_ts": at("10:00"), "town": "c", "is_raining": True},
        {"event_ts": at("10:00"), "town": "b", "is_raining": False},
        {"event_ts": at("10:05"), "town": "a", "station": "later"},
    ]
    conflicting_df = table(spark, EVENT, [{"incident_id": "", **row} for row in rows])
    for input_df in (
        conflicting_df,
        conflicting_df.union(conflicting_df).repartition(5),
    ):
        actual = collect_sorted_rows(
            incidents.stitch(input_df), "town", "is_raining", "station", "hospital"
        )
        assert actual == [("b", False, "later", "only untimed")]


def test_same_id_in_different_feeds_is_not_merged(events):
    two_feeds_df = events.withColumn("feed", explode(lit(["east", "west"])))
    assert incidents.stitch(two_feeds_df).count() == 8
    assert incidents.stitch(two_feeds_df, feed=["feed"]).count() == 16


@pytest.mark.usefixtures("many_tasks")
def test_incident_id_sequence_supports_more_than_four_digits(spark):
    calls_df = spark.range(12_345).select(col("id").alias("call_id"), lit(at("10:00")))
    with_ids_df = incidents.assign_incident_ids(calls_df.toDF("call_id", "call_ts"))
    incident_ids = dict(with_ids_df.select("call_id", "incident_id").collect())
    assert (incident_ids[6], incident_ids[12_344]) == (
        "INC-20250310-0007",
        "INC-20250310-12345",
    )
    assert len(set(incident_ids.values())) == 12_345
