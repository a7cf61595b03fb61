import datetime as dt
import re
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from sirenlake.jobs import incident_table
from sirenlake.operators.incidents import clean_incidents
from sirenlake.operators.joins import measure
from sirenlake.schemas import RAW_EVENT
from sirenlake.sources import lake
from tests.support import (
    Stopped,
    at,
    get_data_file_mtimes,
    physical_plan,
    collect_sorted_rows,
    setting,
    make_stage_events,
    crash_during_overwrite,
    table,
    capture_physical_plans,
)


def march_date(day: int) -> dt.date:
    return dt.date(2025, 3, day)


def make_complete_incident_events(
    incident_id: str, day: int, time: str = "10:00"
) -> list[dict]:
    call_ts = at(time, str(march_date(day)))
    return make_stage_events(
        incident_id, *[call_ts + dt.timedelta(minutes=10 * n) for n in range(5)]
    )


EARLY_EVENTS = [
    *make_complete_incident_events("untouched", 1),
    *make_complete_incident_events("moves", 3, "00:05"),
    *make_complete_incident_events("fails", 4),
    *make_complete_incident_events("neighbour", 5),
    *make_complete_incident_events("completes", 5, "23:50")[:3],
    *make_complete_incident_events("resent", 7),
]
LATE_EVENTS = [
    *make_stage_events("moves", at("23:59", "2025-03-02")),
    *make_stage_events("fails", None, at("09:00", "2025-03-04")),
    *make_complete_incident_events("completes", 5, "23:50")[3:],
    *make_complete_incident_events("resent", 7),
]


class LakeHarness:
    """Test harness with a raw table and an incident table built before the late events arrived."""

    def __init__(self, spark, base_dir):
        self.raw = lake.get_raw_table(spark, f"{base_dir}/raw")
        self.incidents = lake.get_incident_table(spark, f"{base_dir}/incidents")
        self.paths = (self.raw.path, self.incidents.path)
        self.receive(EARLY_EVENTS)
        self.first_counts = incident_table.rebuild(spark, *self.paths)
        self.delivery = self.receive(LATE_EVENTS)

    def receive(self, events: list[dict]):
        rows = [{**event, "event_date": event["event_ts"].date()} for event in events]
        batch_df = table(self.raw.spark, RAW_EVENT, rows)
        self.raw.append(batch_df)
        return batch_df

    def days(self) -> dict[str, int]:
        return {
            row.incident_id: row.event_date.day
            for row in self.incidents.read().collect()
        }

    def assert_equals_full_rebuild(self):
        assert collect_sorted_rows(self.incidents.read()) == collect_sorted_rows(
            clean_incidents(self.raw.read())
        )

    def days_with_files_of(self, mtimes_before: dict) -> set[int]:
        unchanged_files = (
            mtimes_before.items() & get_data_file_mtimes(self.incidents.path).items()
        )
        return {int(name.split("/")[0][-2:]) for name, _ in unchanged_files}


@pytest.fixture
def stale(spark, tmp_path):
    return LakeHarness(spark, tmp_path)


@pytest.fixture(params=[10**6, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(
        incident_table, "measure", partial(measure, max_bytes=request.param)
    )


def test_rebuild_reports_counts_and_removes_stale_partitions(spark, stale):
    counts = stale.first_counts
    assert (counts.incidents_in, counts.written, counts.dropped) == (6, 5, 1)

    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        incident_table.rebuild(spark, *stale.paths)

    assert stale.days() == {
        "untouched": 1,
        "moves": 2,
        "neighbour": 5,
        "completes": 5,
        "resent": 7,
    }
    assert len(get_data_file_mtimes(stale.incidents.path)) == 4


@pytest.mark.usefixtures("either_join")
def test_merge_inserts_moves_and_deletes_without_rewriting_other_partitions(stale):
    mtimes_before = get_data_file_mtimes(stale.incidents.path)
    rewritten_dates = incident_table.merge(stale.delivery, *stale.paths)
    assert rewritten_dates == [
        march_date(2),
        march_date(3),
        march_date(4),
        march_date(5),
    ]
    stale.assert_equals_full_rebuild()
    assert stale.days_with_files_of(mtimes_before) == {1, 7}


def test_repeated_merge_of_same_batch_is_noop(stale):
    incident_table.merge(stale.delivery, *stale.paths)
    mtimes_before = get_data_file_mtimes(stale.incidents.path)
    assert incident_table.merge(stale.delivery, *stale.paths) == []
    assert get_data_file_mtimes(stale.incidents.path) == mtimes_before


def test_merge_skips_raw_table_and_reads_only_affected_partitions(spark, stale):
    placeholder_id = "INC-00000000-0000"
    stale.receive(
        [
            event
            for day in range(1, 9)
            for event in make_complete_incident_events(placeholder_id, day)
        ]
    )
    stale.receive(make_complete_incident_events("INC-20250311-0001", 11))
    incident_table.rebuild_from(stale.raw.read(), stale.incidents.path, for_merges=True)
    batch_df = stale.receive(
        [
            *make_complete_incident_events(placeholder_id, 20),
            *make_complete_incident_events("INC-20250320-0001", 20),
        ]
    )
    partition_globs = [
        "event_date=2025-03-0[2-9]",
        "event_date=2025-03-11",
        "id_week=2025-03-10",
    ]
    unaffected_files = [
        f
        for pattern in partition_globs
        for f in Path(stale.incidents.path).rglob(f"{pattern}/*.parquet")
    ]
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    for file in unaffected_files:
        file.write_bytes(b"deliberately corrupted, so that reading it fails")

    rewritten_dates = incident_table.merge(
        batch_df, "no raw table", stale.incidents.path
    )

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert rewritten_dates == [march_date(20)] and len(unaffected_files) == 5
    stale.assert_equals_full_rebuild()


def test_merge_finds_incident_backfilled_into_another_partition(spark, stale):
    incident_table.merge(stale.delivery, *stale.paths)
    earlier_calls = [
        make_stage_events("resent", at("10:00", str(march_date(day)))) for day in (6, 4)
    ]
    first_batch_df = stale.receive(earlier_calls[0])
    incident_table.backfill(spark, *stale.paths, march_date(6), march_date(6))
    incident_table.merge(
        first_batch_df.union(stale.receive(earlier_calls[1])), *stale.paths
    )
    stale.assert_equals_full_rebuild()


def test_incremental_merge_processes_only_new_events(spark, stale, tmp_path):
    incident_table.merge_new(spark, *stale.paths, f"{tmp_path}/checkpoint")
    stale.assert_equals_full_rebuild()

    stale.receive(make_complete_incident_events("new", 9))
    with mock.patch.object(
        incident_table, "merge", wraps=incident_table.merge
    ) as merge_spy:
        incident_table.merge_new(spark, *stale.paths, f"{tmp_path}/checkpoint")
    assert [call.args[0].count() for call in merge_spy.call_args_list] == [5]
    stale.assert_equals_full_rebuild()


def test_merge_can_be_retried_after_crash(stale):
    with crash_during_overwrite(), pytest.raises(Stopped):
        incident_table.merge(stale.delivery, *stale.paths)
    incident_table.merge(stale.delivery, *stale.paths)
    stale.assert_equals_full_rebuild()


@pytest.mark.usefixtures("either_join")
def test_backfill_overwrites_only_partitions_in_range(spark, stale):
    mtimes_before = get_data_file_mtimes(stale.incidents.path)
    for _ in range(2):
        incident_table.backfill(spark, *stale.paths, march_date(3), march_date(5))
        assert stale.days() == {
            "untouched": 1,
            "neighbour": 5,
            "completes": 5,
            "resent": 7,
        }
        assert stale.days_with_files_of(mtimes_before) == {1, 7}


def test_backfill_prunes_raw_partitions_and_filters_ids_before_aggregation(
    spark, stale
):
    def capture_backfill_df():
        with mock.patch.object(lake.DatedTable, "replace_dates") as mock_replace_dates:
            incident_table.backfill(spark, *stale.paths, march_date(5), march_date(5))
        return mock_replace_dates.call_args.args[0]

    stale.receive(
        [
            event
            for day in range(1, 9)
            for event in make_complete_incident_events("on every date", day)
        ]
    )
    partition_filters = re.findall(
        "PartitionFilters.*", capture_physical_plans(spark, capture_backfill_df)
    )
    scanned_days = [
        [day for day in range(1, 9) if str(march_date(day)) in predicate]
        for predicate in partition_filters
    ]
    assert scanned_days == [[5], [5, 6]]
    plan = physical_plan(capture_backfill_df())
    assert plan.index(") BroadcastHashJoin") < plan.index(") SortAggregate")


def test_backfill_allows_empty_result_and_rejects_reversed_range(spark, stale):
    incident_table.backfill(spark, *stale.paths, march_date(4), march_date(4))
    assert stale.days() == {"untouched": 1, "moves": 3, "neighbour": 5, "resent": 7}
    with pytest.raises(ValueError, match="before the first"):
        incident_table.backfill(spark, *stale.paths, march_date(4), march_date(3))


def test_quarantine_contains_only_rejections_from_latest_run(spark, stale, tmp_path):
    for _ in range(2):
        rejected_df = incident_table.quarantine(
            spark, stale.raw.path, f"{tmp_path}/quarantine"
        )
        assert collect_sorted_rows(rejected_df, "incident_id", "reason") == [
            ("fails", "dispatch_before_call")
        ]
