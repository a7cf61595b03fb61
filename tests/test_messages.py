"""Test payload decoding and validation. The malformed payloads are synthetic."""

import datetime as dt

import pytest

from sirenlake.operators import messages
from sirenlake.schemas import MESSAGE
from tests.support import at, collect_sorted_rows, table

REQUIRED_FIELDS_JSON = (
    '"event_type": "call_received", "event_ts": "2025-03-10T10:00:00"'
)


def make_messages_df(spark, *payloads: str):
    rows = [
        {"msg_offset": offset, "msg_value": payload.encode()}
        for offset, payload in enumerate(payloads)
    ]
    return table(spark, MESSAGE, rows)


def test_reports_first_violation_per_field(spark):
    cases = {
        '"town": "true", "call_text": "{help}", "station": "7", "lat": 25, "lon": 1e1': [],
        '"town": null, "severity": null': [],
        '"town": true, "station": 7': [
            ("station", "wrong_type"),
            ("town", "wrong_type"),
        ],
        '"call_text": ["a"]': [("call_text", "wrong_type")],
        '"hospital": {}': [("hospital", "wrong_type")],
        '"town": {"a": 1, "a": 2}': [("town", "wrong_type")],
        '"lat": [{"b": {"a": 1, "a": 2}, "c": 3}], "lon": 67': [("lat", "wrong_type")],
        '"lat": "24.9", "is_raining": 1': [
            ("is_raining", "wrong_type"),
            ("lat", "wrong_type"),
        ],
        '"severity": 2': [("severity", "wrong_type")],
        '"incident_type": ""': [("incident_type", "bad_value")],
        '"Town": null, "": {"lat": "x", "lat": 2}': [
            ("", "unknown_key"),
            ("Town", "unknown_key"),
        ],
        '"event_ts": 1741600800': [("event_ts", "wrong_type")],
        '"event_type": null': [("event_type", "missing")],
        '"town": "cut short': [("", "unparseable")],
    }
    messages_df = make_messages_df(
        spark, *[f"{{{REQUIRED_FIELDS_JSON}, {fields}}}" for fields in cases]
    )
    expected = [
        (offset, *violation)
        for offset, violations in enumerate(cases.values())
        for violation in violations
    ]
    assert sorted(messages.payload_violations(messages_df).collect()) == expected


def test_malformed_value_nulls_only_affected_field(spark):
    payload = f'{{"lat": "no fix", "severity": 3, "is_raining": "yes", "town": " A ", {REQUIRED_FIELDS_JSON}}}'
    decoded = (
        messages.decode_messages(make_messages_df(spark, payload)).first().asDict()
    )
    assert {name: value for name, value in decoded.items() if value is not None} == {
        "event_type": "call_received",
        "event_ts": at("10:00"),
        "town": " A ",
        "severity": "3",
        "raw_json": payload,
        "event_date": dt.date(2025, 3, 10),
    }


@pytest.mark.parametrize("operator", [messages.decode_messages, messages.schema_drift])
def test_event_date_uses_last_duplicate_timestamp_key_in_utc(spark, operator):
    messages_df = make_messages_df(
        spark, f'{{{REQUIRED_FIELDS_JSON}, "event_ts": "2025-04-01T02:00:00+05:00"}}'
    )
    assert set(collect_sorted_rows(operator(messages_df), "event_date")) == {
        (dt.date(2025, 3, 31),)
    }
