import datetime as dt
import random
from collections import Counter

import pytest

from sirenlake.operators import fleet, routing
from sirenlake.plans import fleet_sql
from sirenlake.schemas import EVENT
from sirenlake.sources.recorded import load
from sirenlake.vocabulary import AT_HOSPITAL, AVAILABLE, DISPATCHED
from tests.awkward_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_incident_record,
    collect_sorted_rows,
    table,
    watched_lookups,
)

EVENT_TYPE_ALIASES = {"out": DISPATCHED, "back": AVAILABLE, "ward": AT_HOSPITAL}


def make_unit_events(spark, **timelines: str):
    """Events from text such as ``"out@10:00 back@10:40"`` per unit, which also names a hospital."""
    steps = [
        (unit, *step.split("@"))
        for unit, timeline in timelines.items()
        for step in timeline.split()
    ]
    rows = [
        {
            "ambulance_id": unit,
            "hospital": unit,
            "event_type": EVENT_TYPE_ALIASES[alias],
            "event_ts": at(time),
        }
        for unit, alias, time in steps
    ]
    return table(spark, EVENT, rows)


def unit(ambulance_id: str, free_at: str, list_no: int, lon: float = 67.0) -> dict:
    return {
        "ambulance_id": ambulance_id,
        "station": "s",
        "lat": 25.0,
        "lon": lon,
        "free_at": at(free_at),
        "list_no": list_no,
    }


def test_double_booking_requires_distinct_consecutive_dispatches(spark):
    events_df = make_unit_events(
        spark,
        doubled="out@10:00 out@10:20 back@10:40",
        resent="out@10:00 out@10:00 back@10:40",
        same_instant="out@10:00 out@10:40 back@10:40",
    )
    actual = collect_sorted_rows(
        fleet.double_bookings(events_df), "ambulance_id", "dispatch_ts", "previous_ts"
    )
    assert actual == [("doubled", at("10:20"), at("10:00"))]


def test_turnaround_is_invalidated_only_by_dispatch_strictly_inside_interval(spark):
    events_df = make_unit_events(
        spark,
        edges="out@10:00 ward@10:00 back@10:30 out@10:30",
        instant="ward@10:00 back@10:00",
        interrupted="ward@10:00 out@10:10 back@10:30",
        never="ward@10:00",
        shared="ward@10:00 ward@10:00 ward@10:10 back@10:30",
    )
    result_df = fleet.turnaround_by_hospital(events_df)
    assert collect_sorted_rows(
        result_df, "hospital", "arrivals", "matched", "median_turnaround_min"
    ) == [
        ("edges", 1, 1, 30.0),
        ("instant", 1, 1, 0.0),
        ("interrupted", 1, 0, None),
        ("never", 1, 0, None),
        ("shared", 2, 2, 25.0),
    ]


def test_utilization_merges_overlaps_and_extends_open_intervals_to_period_end(spark):
    events_df = make_unit_events(
        spark, a="out@10:45 out@10:50 back@11:15 out@23:30", unlisted="out@01:00"
    )
    units_df = table(
        spark, "fleet_units", [unit("a", "00:00", 1), unit("idle", "00:00", 2)]
    )
    result_df = fleet.fleet_utilization(
        events_df, units_df, dt.date(2025, 3, 10), dt.date(2025, 3, 13)
    )

    first_day_minutes = {10: 15, 11: 15, 23: 30}
    expected_minutes = {
        hour: 120 + first_day_minutes.get(hour, 0) for hour in range(24)
    }
    assert (
        dict(collect_sorted_rows(result_df, "hour_of_day", "busy_minutes"))
        == expected_minutes
    )
    assert dict(collect_sorted_rows(result_df, "hour_of_day", "busy_pct"))[10] == 37.5


def test_peak_load_treats_incidents_as_half_open_intervals(spark):
    start_times = ["23:30", "23:30", "00:10", "00:30", "00:30"]
    days = ["2025-03-31"] * 2 + ["2025-04-01"] * 3
    records = [
        make_incident_record(i, total=60, call=at(*start), station="s")
        for i, start in enumerate(zip(start_times, days, strict=True))
    ]
    result_df = fleet.peak_station_load(
        table(spark, "incident_records", records), table(spark, "fleet_units", [])
    )
    assert collect_sorted_rows(
        result_df, "dispatches", "peak_load", "peak_ts", "units"
    ) == [
        (2, 2, at("23:30", "2025-03-31"), 0),
        (3, 3, at("00:10", "2025-04-01"), 0),
    ]


@pytest.mark.parametrize(
    ("units", "winner"),
    [
        (
            [unit("long idle", "08:00", 2), unit("first listed", "21:52:30", 1)],
            "first listed",
        ),
        (
            [unit("in traffic", "08:00", 1), unit("after traffic", "22:00", 2)],
            "after traffic",
        ),
        (
            [unit("near but busy", "23:59", 1, lon=67.1), unit("idle", "08:00", 2)],
            "idle",
        ),
        (
            [unit("here", "08:00", 2, 67.1), unit("next door", "08:00", 1, 67.101)],
            "next door",
        ),
        ([], None),
    ],
)
def test_earliest_arrival_selects_expected_unit(spark, units, winner):
    call = {"call_id": 1, "call_ts": at("21:50"), "lat": 25.0, "lon": 67.1}
    result_df = routing.earliest_arrival(
        table(spark, "waiting_calls", [call]), table(spark, "fleet_units", units)
    )
    assert collect_sorted_rows(result_df, "ambulance_id") == [(winner,)]


def test_earliest_arrival_prunes_candidates_and_matches_brute_force(spark, tmp_path):
    rng = random.Random(5)

    def random_location_and_time(time_column: str) -> dict:
        ts = at("20:00") + dt.timedelta(minutes=rng.randrange(240))
        return {
            "lat": rng.uniform(24.7, 25.2),
            "lon": rng.uniform(66.8, 67.4),
            time_column: ts,
        }

    calls = [{"call_id": i, **random_location_and_time("call_ts")} for i in range(300)]
    for call in calls[:50]:
        call.update(lat=call["lon"], lon=call["lat"])
    for call in calls[50:100]:
        call.update(lat=0.0, lon=0.0)
    units = [
        unit(f"u{i}", "00:00", i) | random_location_and_time("free_at")
        for i in range(5000)
    ]
    tables = {"waiting_calls": calls, "fleet_units": units}
    data_dir = write_tables(tmp_path, tables)

    with watched_lookups() as joined_dfs:
        result_df = routing.earliest_arrival(
            *[load(spark, data_dir, name) for name in tables]
        )

    assert_matches_sql(result_df, fleet_sql.EARLIEST_ARRIVAL, data_dir)
    pairs_per_call = Counter(
        row.call_id for df in joined_dfs for row in df.select("call_id").collect()
    )
    assert len(pairs_per_call) == 300 and max(pairs_per_call.values()) < 5000 / 10


def test_hospital_bypass_includes_all_hospitals_and_in_area_patients(spark):
    hospital_lats = {"near": 25.0, "twin": 25.0, "far": 25.1}
    hospitals = [
        {"hospital": name, "lat": lat, "lon": 67.0, "list_no": i}
        for i, (name, lat) in enumerate(hospital_lats.items())
    ]
    trips = [
        make_incident_record(name, hospital=name, lat=25.0, lon=67.0)
        for name in [*hospital_lats, "unlisted", None]
    ]
    trips.append(
        make_incident_record("on the edge", hospital="far", lat=24.7, lon=67.0)
    )
    result_df = routing.hospital_bypass(
        table(spark, "incident_records", trips), table(spark, "hospitals", hospitals)
    )
    zero_count_rows = [(name, 0, 0, 0, None, None) for name in ("twin", "far")]
    assert_same_rows(
        result_df.collect(), [("near", 5, 2, 1, 33.3, 11.11949266), *zero_count_rows]
    )
