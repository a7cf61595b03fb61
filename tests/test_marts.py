import datetime as dt

import pytest

from sirenlake.operators import alerts, dashboard, marts
from sirenlake.operators.dashboard import Slice
from tests.support import at, build_fact_df, make_incident_record, collect_sorted_rows

RESPONSE_MINUTES_BY_TOWN = {
    "north": [10, 20, 30, 40, 50],
    None: [30, 30, 30, 30, 30],
    "east": [15, 16, 20, 21, 22],
    "west": [16, 16, 16, 16, 16],
    "tiny": [99, 99, 99, 99],
}


@pytest.fixture
def towns(spark):
    records = [
        make_incident_record(f"{town}{i}", minutes, town=town, severity="minor")
        for town, response_times in RESPONSE_MINUTES_BY_TOWN.items()
        for i, minutes in enumerate(response_times)
    ]
    return build_fact_df(spark, records)


def test_coverage_gaps_ranks_ties_equally_and_excludes_low_volume_towns(towns):
    assert marts.coverage_gaps(towns).collect() == [
        (None, 5, 30.0, 30.0, 100.0, 1),
        ("north", 5, 30.0, 46.0, 80.0, 1),
        ("east", 5, 20.0, 21.6, 80.0, 3),
        ("west", 5, 16.0, 16.0, 100.0, 4),
    ]


def test_alert_digest_lists_towns_strictly_above_threshold(towns):
    digest = alerts.alert_digest(
        alerts.response_alerts(marts.town_coverage(towns))
    ).first()
    assert digest.towns == 3
    assert digest.message.split("\n") == [
        "degraded response times detected",
        "- north: median 30.0 min, 80.0% over 15 min",
        "- None: median 30.0 min, 100.0% over 15 min",
        "- west: median 16.0 min, 100.0% over 15 min",
    ]


def test_alert_digest_is_empty_without_breaches(towns):
    lenient_thresholds = alerts.Thresholds(median_minutes=30, pct_over_target=100)
    alerts_df = alerts.response_alerts(marts.town_coverage(towns), lenient_thresholds)
    assert alerts.alert_digest(alerts_df).isEmpty()


def test_continuous_and_discrete_p90_differ(spark):
    fact_df = build_fact_df(
        spark,
        [make_incident_record(n, n, town="t", severity="minor") for n in range(1, 11)],
    )
    assert collect_sorted_rows(dashboard.town_profile(fact_df)) == [
        ("t", 10, 5.5, 9.1, 10.0, "ok", False)
    ]


def test_response_metrics_round_half_up(spark):
    fact_df = build_fact_df(
        spark, [make_incident_record(1, 3.3), make_incident_record(2, 3.4)]
    )
    actual = collect_sorted_rows(
        marts.response_by_town(fact_df), "median_response_min", "avg_response_min"
    )
    assert actual == [(3.4, 3.4)]


def test_golden_hour_includes_minute_60_and_months_without_critical_incidents(spark):
    critical_records = [
        make_incident_record(total, total=total, severity="critical")
        for total in (30, 60, 60.02)
    ]
    february_record = make_incident_record(
        "minor", call=at("10:00", "2025-02-10"), severity="minor"
    )
    assert marts.golden_hour(
        build_fact_df(spark, [*critical_records, february_record])
    ).collect() == [
        (at("00:00", "2025-02-01"), 0, None, None),
        (at("00:00", "2025-03-01"), 3, 66.7, 60.0),
    ]


def test_slowest_town_is_listed_first_per_month(towns):
    ordered_towns = [row.town for row in marts.response_by_town(towns).collect()]
    assert ordered_towns == ["tiny", None, "north", "east", "west"]
    assert collect_sorted_rows(marts.slowest_town_by_month(towns), "town") == [
        ("north",)
    ]


def test_baseline_alerts_use_30_day_lookback_and_require_increase_over_40_percent(
    spark,
):
    cases = {"slower": (30, 14.1), "at the ratio": (30, 14), "long ago": (31, 99)}
    records = [make_incident_record(town, 10, town=town) for town in cases] + [
        make_incident_record(
            f"{town}!",
            minutes,
            call=at("10:00") + dt.timedelta(days=day_offset),
            town=town,
        )
        for town, (day_offset, minutes) in cases.items()
    ]
    alerts_df = alerts.baseline_alerts(build_fact_df(spark, records))
    assert collect_sorted_rows(alerts_df, "town", "baseline_min", "baseline_days") == [
        ("slower", 10.0, 1)
    ]


def test_empty_slice_returns_zero_counts_and_null_statistics(towns):
    empty_slice = Slice(severities=())
    assert collect_sorted_rows(dashboard.kpi_summary(towns, empty_slice)) == [
        (0, 24, None, None, None, 0, 0)
    ]
    severity_mix_df = dashboard.severity_mix(towns, empty_slice)
    assert (
        collect_sorted_rows(severity_mix_df, "incidents", "share_pct")
        == [(0, None)] * 4
    )
    assert sorted(dashboard.hourly_profile(towns, empty_slice).collect()) == [
        (hour, 0, None) for hour in range(24)
    ]


def test_unknown_weather_counts_as_dry(towns):
    assert towns.filter(Slice(weather="dry").matches()).count() == 24
    assert towns.filter(Slice(weather="rain").matches()).isEmpty()
    with pytest.raises(ValueError, match="weather"):
        Slice(weather="snow")
