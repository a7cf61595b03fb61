import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, timestamp_seconds

from sirenlake.functions import clock, driving, geo, json_text, labels, rounding
from sirenlake.schemas import BOOLEAN, DOUBLE, LONG, STRING, TIMESTAMP, schema
from sirenlake.sources.literals import create_literal_df
from sirenlake.vocabulary import INCIDENT_TYPES, SEVERITIES
from tests.support import at


def evaluate(spark, expression, rows, **column_types):
    df = create_literal_df(spark, rows, schema(**column_types))
    return [value for (value,) in df.select(expression).collect()]


def assert_maps_text(spark, transform, cases: dict):
    results = evaluate(
        spark, transform(col("text")), [(text,) for text in cases], text=STRING
    )
    assert dict(zip(cases, results, strict=True)) == cases


def divide_half_up(numerator: int, denominator: int, precision: str) -> float:
    return float(
        (Decimal(numerator) / denominator).quantize(Decimal(precision), ROUND_HALF_UP)
    )


@pytest.mark.usefixtures("foreign_time_zone")
def test_calendar_fields_use_utc_regardless_of_session_time_zone(spark):
    extractors = [clock.utc_date, clock.utc_hour, clock.utc_month, clock.weekday_name]
    month_end_ts = at("23:59:59.999999+00:00", "2025-03-31")
    [actual] = evaluate(
        spark, struct(*[f("ts") for f in extractors]), [(month_end_ts,)], ts=TIMESTAMP
    )
    assert actual == (dt.date(2025, 3, 31), 23, at("00:00", "2025-03-01"), "Monday")


def test_minutes_between_truncates_timestamps_to_seconds(spark):
    pairs = [(at("10:00:00.9"), at("10:00:01.1")), (at("10:00:00.1"), at("10:00:00.9"))]
    minutes = evaluate(
        spark, clock.minutes_between("a", "b"), pairs, a=TIMESTAMP, b=TIMESTAMP
    )
    assert minutes == [0.02, 0.0]


def test_minutes_between_matches_decimal_rounding(spark):
    minutes = clock.minutes_between(timestamp_seconds(lit(0)), timestamp_seconds("id"))
    for seconds, actual in spark.range(-600, 7200).select("id", minutes).collect():
        assert actual == divide_half_up(seconds, 60, "0.01")


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**12)), max_size=100
    )
)
def test_rounded_ratio_matches_decimal_arithmetic(spark, ratios):
    ratios += [(2005, 100), (335, 100), (-2005, 100), (10**12 - 1, 2 * 10**13)]
    actual = evaluate(
        spark, rounding.rounded_ratio(col("a"), col("b")), ratios, a=LONG, b=LONG
    )
    assert actual == [divide_half_up(a, b, "0.1") for a, b in ratios]


def test_percent_is_null_for_zero_denominator(spark):
    percentage = rounding.percent(col("a"), col("b"))
    assert evaluate(spark, percentage, [(0, 0), (2, 3), (1, 16)], a=LONG, b=LONG) == [
        None,
        66.7,
        6.3,
    ]


def test_great_circle_distances(spark):
    coordinates = [
        (0, 0, 0, 1),
        (0, 179.5, 0, -179.5),
        (12.3, 45.6, -12.3, -134.4),
        (None, 0, 0, 1),
    ]
    distance = geo.haversine_km(*map(col, "abcd"))
    actual = evaluate(spark, distance, coordinates, **dict.fromkeys("abcd", DOUBLE))
    assert actual == pytest.approx([111.195, 111.195, 20015.087, None], abs=1e-3)


def test_speed_depends_on_hour_and_rain(spark):
    rows = [(at(f"{hour:02}:59:59"), None) for hour in range(24)] + [
        (at("09:00"), True)
    ]
    speeds = evaluate(
        spark, driving.speed_kmh("ts"), rows, ts=TIMESTAMP, is_raining=BOOLEAN
    )
    assert speeds == [34] * 6 + [24] * 2 + [16] * 4 + [24] * 5 + [16] * 5 + [
        24,
        34,
        10.4,
    ]


def test_driving_time_is_at_least_two_minutes(spark):
    minutes = driving.driving_minutes(col("km"), lit(16.0))
    actual = evaluate(spark, minutes, [(8 / 1.4,), (0.0,), (None,)], km=DOUBLE)
    assert actual == pytest.approx([30.0, 2.0, None])


def test_incident_types_are_normalized(spark):
    cases = {
        "Heart Attack": "cardiac",
        "Traffic-Accident": "road_accident",
        "\u00a0heatstroke\t\n": "heat_stroke",
        "road  accident": None,
        "": None,
        None: None,
    }
    assert_maps_text(
        spark, labels.canonical_type, cases | {name: name for name in INCIDENT_TYPES}
    )


def test_severities_are_normalized(spark):
    cases = {
        "Severe": "critical",
        " URGENT\r": "serious",
        "life-threatening": None,
        None: None,
    }
    assert_maps_text(
        spark, labels.canonical_severity, cases | {name: name for name in SEVERITIES}
    )


def test_strict_json_parser_accepts_only_a_single_valid_object(spark):
    # Synthetic inputs that are deliberately malformed or not a single JSON object.
    rejected = [
        '{"a": "x"} thanks',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"},{"a": "y"}]',
        '{"a": "x",}',
        '{"a": "x"',
        '{"a": "x", "n": NaN}',
        '{"a": "line\nbreak"}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        "null",
        "",
        None,
    ]
    accepted = {
        ' {"n": 1, "a": "x"}\n': ("x", 1.0),
        '{"n": "NaN", "a": 3, "other": {"a": "y"}}': ("3", None),
        '{"A": "x"}': (None, None),
    }
    assert_maps_text(
        spark,
        lambda text: json_text.parse_strict_json_object(
            text, "struct<a: string, n: double>", "a"
        ),
        dict.fromkeys(rejected) | accepted,
    )


@pytest.mark.usefixtures("foreign_time_zone")
def test_iso_timestamps_without_offset_default_to_utc(spark):
    valid_cases = {
        "2025-03-10T10:00:00.000001": at("10:00:00.000001"),
        "2025-03-10T10:00:00Z": at("10:00"),
        "2025-03-10T10:00:00.5+05:00": at("05:00:00.5"),
        "2025-03-10T10:00": at("10:00"),
        "2025-03-10T10:00-01:30": at("11:30"),
    }
    invalid_inputs = [
        "2025",
        "2025-03-10",
        "10:00",
        "2025-02-30T10:00:00",
        "10/03/2025 10:00",
        "now",
    ]
    assert_maps_text(
        spark, json_text.iso_timestamp, valid_cases | dict.fromkeys(invalid_inputs)
    )
