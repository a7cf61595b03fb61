"""Test physical plans for performance regressions that small datasets would not reveal."""

import datetime as dt
import re
from functools import cache

import pytest

from sirenlake.operators.incidents import clean_incidents
from sirenlake.plans import (
    audits,
    classification,
    dashboard,
    demand,
    fleet,
    incidents,
    ingestion,
    siting,
    summaries,
    warehouse,
)
from sirenlake.schemas import RAW_EVENT
from sirenlake.sources import lake
from tests.support import physical_plan, table, capture_physical_plans

EXPECTED_SHUFFLE_COUNTS = {
    warehouse.fact_incidents: 0,
    dashboard.slice_incidents: 0,
    ingestion.validate_events: 0,
    demand.attach_weather: 0,
    fleet.nearest_hospital: 0,
    fleet.travel_estimates: 0,
    incidents.stitch_incidents: 1,
    classification.parse_replies: 1,
    audits.lifecycle_conformance: 1,
    dashboard.town_profile: 2,
    incidents.reconcile_counts: 2,
}
JOIN_QUERIES = [
    audits.town_spelling_repairs,
    dashboard.kpi_summary,
    dashboard.kpi_filter_cube,
    demand.demand_vs_expected,
    demand.rain_impact,
    fleet.earliest_arrival,
    fleet.fleet_utilization,
    fleet.peak_station_load,
    incidents.mass_incidents,
    siting.out_of_area_dispatches,
    summaries.approx_call_hotspots,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@pytest.fixture(scope="module")
def plan_of(spark, recorded_dir):
    return cache(
        lambda query: capture_physical_plans(spark, lambda: query(spark, recorded_dir))
    )


def parse_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def raw(spark, tmp_path):
    raw_table = lake.get_raw_table(spark, f"{tmp_path}/raw")
    event = {"incident_id": "a", "event_date": dt.date(2025, 3, 1)}
    raw_table.append(table(spark, RAW_EVENT, [event]))
    return raw_table.read()


@parametrize_queries(EXPECTED_SHUFFLE_COUNTS)
def test_number_of_shuffles(plan_of, query):
    assert (
        parse_plan_operators(plan_of(query)).count("Exchange")
        == EXPECTED_SHUFFLE_COUNTS[query]
    )


@parametrize_queries([*EXPECTED_SHUFFLE_COUNTS, *JOIN_QUERIES])
def test_no_cartesian_products_nested_loop_joins_or_python_udfs(plan_of, query):
    operators = " ".join(parse_plan_operators(plan_of(query)))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", operators)


def test_exported_lines_are_scanned_once_without_shuffle(plan_of):
    plan = plan_of(ingestion.export_event_log)
    assert plan.count(") Scan text") == 1
    assert not re.search(r"\) Exchange\nInput.*line#", plan)


def test_quality_report_reuses_subquery_across_id_checks(spark, recorded_dir):
    report_df = warehouse.quality_report(spark, recorded_dir)
    report_df.collect()
    assert "ReusedSubquery" in physical_plan(report_df)


def test_coverage_gaps_prunes_scan_to_three_columns(spark, recorded_dir):
    plan = physical_plan(warehouse.coverage_gaps(spark, recorded_dir))
    read_schemas = re.findall("ReadSchema: (.*)", plan)
    assert set(read_schemas) == {
        "struct<town:string,ts_call:timestamp,ts_scene:timestamp>"
    }


def test_dashboard_filter_is_pushed_down(spark, recorded_dir):
    plan = physical_plan(dashboard.town_profile(spark, recorded_dir))
    assert "PushedFilters: [In(severity" in plan


@parametrize_queries(
    [
        classification.parse_replies,
        classification.top_confusions,
        ingestion.schema_drift,
    ]
)
def test_json_is_parsed_once(spark, recorded_dir, query):
    assert physical_plan(query(spark, recorded_dir)).count("from_json(") == 1


def test_clean_incidents_prunes_raw_json_column(raw):
    assert "raw_json" not in physical_plan(clean_incidents(raw))


def test_date_filter_prunes_partitions(raw):
    plan = physical_plan(raw.where(lake.build_date_filter([dt.date(2025, 3, 1), None])))
    assert re.search(r"PartitionFilters: \[.*event_date", plan)
