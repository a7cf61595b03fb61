import datetime as dt
import json
import urllib.request
from pathlib import Path
from unittest import mock

import pytest

from sirenlake.errors import DataQualityError
from sirenlake.jobs import notices, refresh, warehouse
from sirenlake.operators.incidents import with_durations
from sirenlake.schemas import EVENT
from sirenlake.sources import lake
from tests.support import (
    at,
    get_data_file_mtimes,
    make_incident_record,
    collect_sorted_rows,
    make_stage_events,
    table,
)

LABELS = {"town": "slow", "severity": "minor", "incident_type": "fall"}
VALID_RECORDS = [make_incident_record(i, response=30, **LABELS) for i in range(5)]
INVALID_LABEL_RECORDS = [
    make_incident_record(incident_id, **LABELS | {"severity": "Minor", "town": None})
    for incident_id in ("x", "y")
]


def incidents(spark, records):
    return with_durations(table(spark, "incident_records", records))


@pytest.fixture
def job(spark, tmp_path):
    paths = f"{tmp_path}/lake", f"{tmp_path}/warehouse"
    return refresh.DailyRefresh(spark, *paths, mock.Mock(), retry_delay_seconds=0)


def seed_incident_table(job, records):
    lake.get_incident_table(job.spark, job.lake_path).overwrite(
        incidents(job.spark, records)
    )


def build(job, records, enforce):
    seed_incident_table(job, records)
    return warehouse.build_warehouse(
        job.spark, job.lake_path, job.warehouse_path, enforce
    )


def stored(job, model_name):
    return warehouse.read_model(job.spark, job.warehouse_path, model_name)


def extract_outcomes(results):
    return [(result.status, result.figure, result.notified) for result in results]


def test_quality_report_counts_failures_per_check(spark):
    null_id_records = [make_incident_record("", **LABELS) | {"incident_id": None}] * 2
    staging_df = incidents(
        spark,
        VALID_RECORDS + VALID_RECORDS[:1] * 2 + INVALID_LABEL_RECORDS + null_id_records,
    )
    assert collect_sorted_rows(
        warehouse.quality_report(staging_df).filter("not passed").drop("passed")
    ) == [
        ("fact_incidents", "incident_id", "not_null", 2),
        ("fact_incidents", "incident_id", "unique", 1),
        ("fact_incidents", "severity", "accepted_values", 1),
        ("fact_incidents", "town", "not_null", 2),
        ("staging_incidents", "incident_id", "not_null", 2),
        ("staging_incidents", "incident_id", "unique", 1),
    ]


def test_enforced_quality_report_raises_only_on_failed_checks(spark):
    assert (
        warehouse.quality_report(incidents(spark, VALID_RECORDS), enforce=True).count()
        == 11
    )
    with pytest.raises(DataQualityError, match="fact_incidents.town not_null: 2"):
        warehouse.quality_report(incidents(spark, INVALID_LABEL_RECORDS), enforce=True)


def test_positive_response_check_raises_only_for_fact_table_failures(spark):
    events_df = table(
        spark, EVENT, make_stage_events("a", at("10:00:00.1"), None, at("10:00:00.9"))
    )
    report_df = warehouse.check_positive_response(
        incidents(spark, VALID_RECORDS), events_df, enforce=True
    )
    assert collect_sorted_rows(report_df) == [
        ("fact_incidents", 5, 0, 0, 0, 30.0, True),
        ("stitched_incidents", 1, 0, 1, 0, 0.0, False),
    ]
    with pytest.raises(DataQualityError, match="1 responses of zero or less"):
        warehouse.check_positive_response(
            incidents(spark, [make_incident_record(1, 0)]), events_df, enforce=True
        )


def test_lake_health(spark, job, tmp_path):
    for path in (job.lake_path, str(tmp_path)):
        assert warehouse.check_lake(spark, path) == warehouse.LakeHealth(0, None)
        with pytest.raises(DataQualityError, match="missing or empty"):
            warehouse.check_lake(spark, path, enforce=True)
    seed_incident_table(job, VALID_RECORDS)
    health = warehouse.check_lake(spark, job.lake_path, enforce=True)
    assert health == warehouse.LakeHealth(5, dt.date(2025, 3, 10))


def test_unenforced_check_failures_are_recorded_without_blocking_build(spark, job):
    result = build(job, VALID_RECORDS + INVALID_LABEL_RECORDS, enforce=False)
    assert set(result.models) == {warehouse.STAGING, warehouse.FACT, *warehouse.MARTS}
    assert (
        spark.table("staging_incidents").count()
        == stored(job, warehouse.FACT).count()
        == 7
    )
    assert [row.passed for row in stored(job, "check_results").collect()].count(
        False
    ) == 2


def test_enforced_fact_check_failure_preserves_existing_marts(job):
    build(job, VALID_RECORDS, enforce=True)
    mart_mtimes = get_data_file_mtimes(f"{job.warehouse_path}/coverage_gaps")

    result = build(job, VALID_RECORDS + INVALID_LABEL_RECORDS, enforce=True)

    assert (
        set(result.models) == {warehouse.STAGING, warehouse.FACT}
        and len(result.checks) == 11
    )
    assert stored(job, warehouse.FACT).count() == 7
    assert (
        mart_mtimes
        and get_data_file_mtimes(f"{job.warehouse_path}/coverage_gaps") == mart_mtimes
    )


def test_enforced_staging_check_failure_skips_fact_table(job):
    result = build(job, VALID_RECORDS * 2, enforce=True)
    assert set(result.models) == {warehouse.STAGING}
    assert not Path(job.warehouse_path, warehouse.FACT).exists()


def test_missing_lake_fails_first_task_after_two_retries(spark, job):
    default_delay_job = refresh.DailyRefresh(
        spark, job.lake_path, job.warehouse_path, job.channel
    )
    with mock.patch.object(refresh.time, "sleep") as mock_sleep:
        results = default_delay_job.run("monday")

    assert (
        extract_outcomes(results)
        == [("failed", 0, True)] + [("skipped", None, False)] * 2
    )
    assert mock_sleep.call_args_list.count(mock.call(300)) == 2
    [notification] = stored(job, "notices").collect()
    assert "check_lake" in notification.message and "monday" in notification.message
    job.channel.assert_called_once_with(notification.message)


def test_alert_task_is_skipped_until_quality_checks_pass(job):
    seed_incident_table(job, VALID_RECORDS + INVALID_LABEL_RECORDS)
    failed_run_outcomes = [
        ("ok", 7, False),
        ("failed", 2, True),
        ("skipped", None, False),
    ]
    assert extract_outcomes(job.run("monday")) == failed_run_outcomes
    assert not Path(job.warehouse_path, "alerts").exists()

    seed_incident_table(job, VALID_RECORDS)
    assert extract_outcomes(job.run("tuesday")) == [
        ("ok", 5, False),
        ("ok", 0, False),
        ("ok", 1, True),
    ]
    [alert] = stored(job, "alerts").collect()
    assert alert.message.endswith("- slow: median 30.0 min, 100.0% over 15 min")
    job.channel.assert_called_with(alert.message)


def test_refresh_tolerates_transient_error_and_notification_failure(job, caplog):
    seed_incident_table(job, VALID_RECORDS)
    job.channel.side_effect = ConnectionError
    side_effects = [OSError("storage timed out"), warehouse.LakeHealth(5, None)]
    with mock.patch.object(warehouse, "check_lake", side_effect=side_effects):
        results = job.run("monday")
    assert [result.status for result in results] == ["ok"] * 3
    assert "could not deliver this notice" in caplog.text


def test_webhook_posts_notification_as_json():
    with mock.patch.object(urllib.request, "urlopen") as mock_urlopen:
        notices.Webhook("https://chat.example/hook")("Caf\u00e9 is slow")
    request = mock_urlopen.call_args.args[0]
    assert request.get_method() == "POST"
    assert json.loads(request.data) == {"text": "Caf\u00e9 is slow"}
