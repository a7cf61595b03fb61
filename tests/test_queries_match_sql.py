"""Check that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sirenlake.plans import (
    audits,
    audits_sql,
    classification,
    classification_sql,
    dashboard,
    dashboard_sql,
    demand,
    demand_sql,
    fleet,
    fleet_sql,
    incidents,
    incidents_sql,
    ingestion,
    ingestion_sql,
    live,
    live_sql,
    siting,
    siting_sql,
    summaries,
    summaries_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    ingestion.ingest_raw_events: ingestion_sql.RAW_EVENTS,
    ingestion.ingest_continuous: ingestion_sql.MESSAGES_PER_DATE_AND_TYPE,
    ingestion.ingest_restart: ingestion_sql.ROWS_AFTER_EACH_RUN,
    ingestion.archive_raw_table: ingestion_sql.ROWS_AFTER_EACH_ARCHIVING,
    ingestion.migrate_raw_schema: ingestion_sql.MESSAGES_PER_CREW_SIZE,
    ingestion.validate_events: ingestion_sql.PAYLOAD_VIOLATIONS,
    ingestion.schema_drift: ingestion_sql.KEYS_PER_DATE,
    incidents.stitch_incidents: incidents_sql.STITCHED_INCIDENTS,
    incidents.build_incident_table: incidents_sql.CLEAN_INCIDENTS,
    incidents.messages_to_coverage: incidents_sql.COVERAGE_OF_MESSAGES,
    incidents.reconcile_counts: incidents_sql.RECONCILED_COUNTS,
    incidents.rejected_incidents: incidents_sql.REJECTED_INCIDENTS,
    incidents.upsert_incident_table: incidents_sql.INCIDENT_CHANGES,
    incidents.backfill_incident_dates: incidents_sql.TOTALS_AFTER_BACKFILL,
    incidents.daily_sequence_ids: incidents_sql.NUMBERED_CALLS,
    incidents.mass_incidents: incidents_sql.EMERGENCIES,
    audits.check_unique: audits_sql.REOPENED_INCIDENTS,
    audits.check_not_null: audits_sql.NULL_COUNTS,
    audits.check_accepted_values: audits_sql.UNACCEPTED_VALUES,
    audits.call_validity: audits_sql.INVALID_CALLS,
    audits.lifecycle_conformance: audits_sql.LIFECYCLE_VIOLATIONS,
    audits.attribute_conflicts: audits_sql.ATTRIBUTE_CONFLICTS,
    audits.arrival_lag: audits_sql.ARRIVAL_LAG,
    audits.town_spelling_repairs: audits_sql.TOWN_SPELLING_REPAIRS,
    warehouse.build_warehouse: warehouse_sql.CONTROL_TOTALS,
    warehouse.fact_incidents: warehouse_sql.FACT_INCIDENTS,
    warehouse.response_by_town: warehouse_sql.RESPONSE_TIMES_BY_TOWN,
    warehouse.golden_hour: warehouse_sql.GOLDEN_HOUR,
    warehouse.station_hourly: warehouse_sql.STATION_HOURLY,
    warehouse.coverage_gaps: warehouse_sql.COVERAGE_GAPS,
    warehouse.slowest_town_by_month: warehouse_sql.SLOWEST_TOWN_BY_MONTH,
    warehouse.response_alerts: warehouse_sql.RESPONSE_ALERTS,
    warehouse.alert_digest: warehouse_sql.ALERT_DIGEST,
    warehouse.baseline_alerts: warehouse_sql.BASELINE_ALERTS,
    warehouse.quality_report: warehouse_sql.CHECK_RESULTS,
    warehouse.check_positive_response: warehouse_sql.POSITIVE_RESPONSE_CHECKS,
    warehouse.restate_marts: warehouse_sql.RESTATED_METRICS,
    warehouse.stage_breakdown: warehouse_sql.STAGE_BREAKDOWN,
    dashboard.dashboard_extract: dashboard_sql.EXTRACT,
    dashboard.slice_incidents: dashboard_sql.SLICED_INCIDENTS,
    dashboard.dashboard_panels: dashboard_sql.PANELS,
    dashboard.kpi_summary: dashboard_sql.KPI_SUMMARY,
    dashboard.kpi_filter_cube: dashboard_sql.KPI_FILTER_CUBE,
    dashboard.town_profile: dashboard_sql.TOWN_PROFILE,
    dashboard.hourly_profile: dashboard_sql.HOURLY_PROFILE,
    dashboard.type_counts: dashboard_sql.TYPE_COUNTS,
    dashboard.severity_mix: dashboard_sql.SEVERITY_MIX,
    dashboard.station_heatmap: dashboard_sql.STATION_HEATMAP,
    dashboard.town_response_map: dashboard_sql.TOWN_RESPONSE_MAP,
    classification.classify_calls: classification_sql.CALL_OUTCOMES,
    classification.classify_new_incidents: classification_sql.PREDICTIONS_AFTER_THREE_RUNS,
    classification.hosted_model_labels: classification_sql.REPLAYED_OUTCOMES,
    classification.parse_replies: classification_sql.PARSED_REPLIES,
    classification.normalize_labels: classification_sql.NORMALIZED_LABELS,
    classification.classification_accuracy: classification_sql.ACCURACY,
    classification.per_class_accuracy: classification_sql.ACCURACY_PER_TYPE,
    classification.top_confusions: classification_sql.TOP_CONFUSIONS,
    classification.golden_hour_by_predicted_severity: classification_sql.GOLDEN_HOUR_BY_LABEL,
    classification.triage_errors: classification_sql.TRIAGE_ERRORS,
    demand.attach_weather: demand_sql.RAIN_FLAGS,
    demand.calendar_regimes: demand_sql.TYPE_MIX_BY_REGIME,
    demand.demand_vs_expected: demand_sql.DEMAND_VS_EXPECTED,
    demand.rain_impact: demand_sql.RAIN_IMPACT,
    fleet.expand_fleet: fleet_sql.PLANNED_UNITS,
    fleet.double_bookings: fleet_sql.DOUBLE_BOOKINGS,
    fleet.on_scene_norms: fleet_sql.ON_SCENE_NORMS,
    fleet.fleet_utilization: fleet_sql.FLEET_UTILIZATION,
    fleet.unit_turnaround: fleet_sql.TURNAROUND_BY_HOSPITAL,
    fleet.peak_station_load: fleet_sql.PEAK_STATION_LOAD,
    fleet.travel_estimates: fleet_sql.TRAVEL_ESTIMATES,
    fleet.nearest_hospital: fleet_sql.NEAREST_HOSPITAL,
    fleet.earliest_arrival: fleet_sql.EARLIEST_ARRIVAL,
    fleet.hospital_bypass: fleet_sql.HOSPITAL_BYPASS,
    siting.out_of_area_dispatches: siting_sql.OUT_OF_AREA_DISPATCHES,
    siting.station_placement: siting_sql.RANKED_SITES,
    siting.station_expansion_plan: siting_sql.EXPANSION_PLAN,
    siting.station_relocation: siting_sql.RELOCATED_STATIONS,
    siting.dead_zone_regions: siting_sql.DEAD_ZONES,
    live.stream_distinct_events: live_sql.DISTINCT_EVENTS,
    live.stream_incident_table: live_sql.INCIDENT_BOARD,
    live.stream_call_windows: live_sql.CALL_WINDOWS,
    live.stream_response_breaches: live_sql.RESPONSE_BREACHES,
    live.stream_fleet_status: live_sql.FLEET_BOARD,
    live.stream_town_alerts: live_sql.TOWN_DAY_ALERTS,
    summaries.approx_call_hotspots: summaries_sql.CALL_HOTSPOTS,
}

# Read the "awkward" tables far from UTC to verify that no result depends on the session time zone.
SESSION_TIME_ZONES = {
    "recorded": "UTC",
    "odd": "UTC",
    "awkward": "Asia/Kathmandu",
    "empty": "UTC",
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def run_comparison(query, data_dir, time_zone):
        if not data_dir:
            pytest.skip("these tables are optional")
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", time_zone)
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        (test.callspec.params["query"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (query, tables): pool.submit(
            run_comparison,
            query,
            request.getfixturevalue(f"{tables}_dir"),
            SESSION_TIME_ZONES[tables],
        )
        for query, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSION_TIME_ZONES)
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
