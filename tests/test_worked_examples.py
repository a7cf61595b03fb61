"""Test siting, demand and audit queries on small inputs against hand-calculated results."""

import datetime as dt
import math

import pytest

from sirenlake.plans import audits, classification, demand, siting, warehouse
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, at, make_incident_record

# One step is 0.01 degrees of latitude: 1.112 km, or 3.89 minutes by road at the noon speed of 24 km/h.
STEP_KM = math.radians(0.01) * 6371
STEP_MINUTES = STEP_KM * 1.4 * 60 / 24


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, tables)
    ).collect()


def north(steps: float) -> dict:
    return {"lat": 24.9 + steps / 100, "lon": 67.0}


def station(name: str, steps: float, ambulances: int = 1) -> dict:
    return {
        "station": name,
        "short_code": name,
        "ambulance_count": ambulances,
        **north(steps),
    }


def make_noon_calls(*step_offsets: float) -> list[dict]:
    return [
        make_incident_record(i, call=at("12:00"), **north(steps))
        for i, steps in enumerate(step_offsets)
    ]


def weather(**rain_by_day: bool | None) -> list[dict]:
    return [
        {"weather_date": dt.date(2025, 3, int(day[-2:])), "is_raining": is_raining}
        for day, is_raining in rain_by_day.items()
    ]


SITING_TABLES = {
    "incident_records": [
        *make_noon_calls(10, 10, -4),
        make_incident_record("edge", lat=25.2, lon=67.0),
    ],
    "stations": [station("open", 0), station("unstaffed", 10, ambulances=0)],
    "candidate_sites": [
        {"site_id": site_id, **north(steps)}
        for site_id, steps in {7: 10, 3: 10, 5: -3, 1: 0}.items()
    ],
}


def test_placement_ranks_ties_equally_and_applies_two_minute_minimum_travel_time(
    answer,
):
    max_minutes_saved = 2 * (10 * STEP_MINUTES - 2)
    assert_same_rows(
        answer(siting.station_placement, **SITING_TABLES),
        [
            (3, 2, max_minutes_saved, 1),
            (7, 2, max_minutes_saved, 1),
            (5, 1, 3 * STEP_MINUTES, 3),
            (1, 0, 0.0, 4),
        ],
    )


def test_expansion_breaks_ties_by_lowest_id_and_stops_when_no_site_saves_time(answer):
    assert_same_rows(
        answer(siting.station_expansion_plan, **SITING_TABLES),
        [
            (1, 3, 2, 20 * STEP_MINUTES - 4, 4 + 4 * STEP_MINUTES),
            (2, 5, 1, 3 * STEP_MINUTES, 4 + STEP_MINUTES),
        ],
    )


def test_service_area_assignment_breaks_ties_by_station_name(answer):
    response_minutes_by_station = {"a": [10, 11], "b": [30], "A": [20], None: [99]}
    records = [
        make_incident_record(
            f"{station_name} {minutes}", minutes, station=station_name, **north(1)
        )
        for station_name, response_minutes in response_minutes_by_station.items()
        for minutes in response_minutes
    ]
    stations = [station("b", 0), station("a", 0, ambulances=0)]
    assert_same_rows(
        answer(
            siting.out_of_area_dispatches, incident_records=records, stations=stations
        ),
        [("a", 4, 2, 10.5, 25.0), ("b", 0, 0, None, None)],
    )


def test_relocation_reassigns_calls_to_nearest_station_after_initial_tie(answer):
    stations = [station("b", 0), station("a", 0), station("idle", -15)]
    records = make_noon_calls(1, 1, 16)
    assert_same_rows(
        answer(siting.station_relocation, incident_records=records, stations=stations),
        [
            ("a", 25.06, 67.0, 1, 16 * STEP_KM),
            ("b", 24.91, 67.0, 2, STEP_KM),
            ("idle", 24.75, 67.0, 0, 0.0),
        ],
    )


def test_dead_zones_connect_diagonally_and_exclude_cells_with_only_half_of_responses_late(
    answer,
):
    response_minutes_by_cell = {0: [16], 1: [16, 16, 1], 2: [15.02, 15], 3: [15.02]}
    records = [
        make_incident_record(
            f"{cell} {i}",
            minutes,
            lat=(5000.5 + cell) / 200,
            lon=(13400.5 + cell) / 200,
        )
        for cell, response_minutes in response_minutes_by_cell.items()
        for i, minutes in enumerate(response_minutes)
    ]
    assert sorted(answer(siting.dead_zone_regions, incident_records=records)) == [
        (5000, 13400, 1, 1, 5000, 13400, 2, 4),
        (5001, 13401, 3, 2, 5000, 13400, 2, 4),
        (5003, 13403, 1, 1, 5003, 13403, 1, 1),
    ]


def test_weather_is_joined_on_call_date(answer):
    records = [
        make_incident_record("late", call=at("23:59:59.999999"), is_raining=True),
        make_incident_record("next", call=at("00:00", "2025-03-11"), is_raining=True),
        make_incident_record("unsure"),
        make_incident_record(
            "unlisted", call=at("10:00", "2025-03-12"), is_raining=False
        ),
    ]
    weather_rows = weather(march_10=True, march_11=False)
    actual = answer(
        demand.attach_weather, incident_records=records, daily_weather=weather_rows
    )
    expected = {"late": True, "next": False, "unsure": None, "unlisted": None}
    assert {row.incident_id: row.agrees for row in actual} == expected


def test_calendar_regime_bounds_are_inclusive(answer):
    calls = [
        ("2025-03-31", "12:00", "fall"),
        ("2025-04-01", "11:00", "fall"),
        ("2025-09-30", "17:59", None),
        ("2025-04-04", "02:59", "fall"),
        ("2025-04-05", "20:00", "fall"),
        ("2025-04-06", "01:00", "fall"),
    ]
    records = [
        make_incident_record(day, call=at(time, day), incident_type=incident_type)
        for day, time, incident_type in calls
    ]
    assert_same_rows(
        answer(demand.calendar_regimes, incident_records=records),
        [
            (False, False, False, "fall", 1, 100.0),
            (True, True, False, "fall", 1, 50.0),
            (True, True, False, None, 1, 50.0),
            (True, False, True, "fall", 2, 100.0),
            (True, False, False, "fall", 1, 100.0),
        ],
    )


def test_expected_demand_includes_zero_call_days_and_increases_only_for_confirmed_rain(
    answer,
):
    records = [
        make_incident_record(1, call=at("00:59:59")),
        make_incident_record(2, call=at("23:00", "2025-03-12")),
    ]
    weather_rows = weather(march_10=True, march_11=None)
    actual = sorted(
        answer(
            demand.demand_vs_expected,
            incident_records=records,
            daily_weather=weather_rows,
        )
    )
    # The hourly factors sum to 22.15, and the three days have weights 1.5, 1 and 1.
    scale = 2 / (221.5 * 3.5)
    assert len(actual) == 72
    assert_same_rows(
        [actual[hour][1:] for hour in (0, 24, 71)],
        [
            (0, 1, 8.25, 8.25 * scale),
            (0, 0, 5.5, 5.5 * scale),
            (23, 1, 7.5, 7.5 * scale),
        ],
    )


def test_rain_impact_counts_zero_call_days_only_within_incident_date_range(answer):
    calls = [(10, 10), (10, 15), (12, 99), (13, 8)]
    records = [
        make_incident_record(r, r, call=at("10:00", f"2025-03-{day}"))
        for day, r in calls
    ]
    weather_rows = weather(
        march_09=True, march_10=True, march_11=True, march_12=None, march_13=False
    )
    actual = answer(
        demand.rain_impact, incident_records=records, daily_weather=weather_rows
    )
    assert actual == [(None, 1.0, 1.0, 12.5, 8.0)]


def test_late_events_are_identified_by_date_not_lag(answer):
    event_timestamps = [at("23:59:59.5", "2025-03-09")] * 2 + [
        at("00:00"),
        at("00:01"),
        None,
    ]
    events = [
        {"event_ts": event_ts, "kafka_ts": at("00:00")} for event_ts in event_timestamps
    ]
    actual = answer(audits.arrival_lag, dispatch_events=events)
    assert actual == [(dt.date(2025, 3, 10), 5, 1, 2, 1, 0.25, 0.5)]


def test_empty_string_conflicts_but_null_and_negative_zero_do_not(answer):
    attribute_values = [("A", 0.0), ("A", -0.0), ("a", None), ("", None), (None, None)]
    events = [
        {"incident_id": "", "town": town, "lat": lat} for town, lat in attribute_values
    ]
    events += [{"town": "one"}, {"town": "another"}]
    assert answer(audits.attribute_conflicts, dispatch_events=events) == [
        ("", "town", 3, 4)
    ]


def test_stage_percentiles_round_half_up(answer):
    records = [
        make_incident_record(r, r, severity=s)
        for r, s in [(10, "minor"), (10.1, "minor"), (1, "Minor")]
    ]
    actual = answer(warehouse.stage_breakdown, incident_records=records)
    assert {row.stage: row[2:] for row in actual} == {
        "minutes_to_dispatch": (2, 0.0, 0.0),
        "minutes_to_scene": (2, 10.1, 10.1),
        "minutes_on_scene": (2, 0.0, 0.0),
        "minutes_to_hospital": (2, 40.0, 40.0),
        "total_minutes": (2, 50.0, 50.0),
    }


def test_triage_errors_distinguish_undertriage_overtriage_and_missing_predictions(
    answer,
):
    # Synthetic model responses; the last incident has no response.
    predicted_severities = ["serious", "critical", "moderate", "minor", "no idea"]
    replies = [
        {"reply_id": i, "incident_id": str(i), "attempt": 0, "http_status": 200}
        | {"reply_text": f'{{"severity": "{severity}"}}'}
        for i, severity in enumerate(predicted_severities)
    ]
    records = [make_incident_record(i, severity="serious") for i in range(6)]
    actual = answer(
        classification.triage_errors, incident_records=records, model_replies=replies
    )
    assert actual == [("serious", 6, 1, 2, 1, 2, 33.3)]
