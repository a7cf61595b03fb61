"""Round-trip tests for published and exported events, using a JSON parser independent of Spark."""

import datetime as dt
import json
from pathlib import Path

from sirenlake.jobs import exports
from sirenlake.plans import ingestion
from sirenlake.plans.common_sql import (
    EVENT_FIELDS,
    EVENT_TYPES,
    EVENTS,
    SEVERITIES,
    TYPES,
)
from sirenlake.plans.inputs import load_events, load_fact
from sirenlake.schemas import EVENT
from sirenlake.sources.recorded import table_path
from sirenlake.sources.topics import DirectoryTopic
from tests.support import (
    at,
    connect_duckdb,
    sort_rows,
    setting,
    make_stage_events,
    table,
)

PUBLISHABLE_PREDICATE = f"""event_ts is not null and event_type in {EVENT_TYPES}
    and coalesce(incident_type in {TYPES}, true) and coalesce(severity in {SEVERITIES}, true)"""
EXPORTABLE_PREDICATE = "event_ts is not null and event_type is not null"


def query_events(data_dir: str, predicate: str) -> list[tuple]:
    result = connect_duckdb(data_dir).sql(
        f"select {EVENT_FIELDS} from {EVENTS} where {predicate}"
    )
    return sort_rows(result.fetchall())


def parse_event(line: str) -> dict:
    fields = json.loads(line)
    assert None not in fields.values() and "\n" not in line and "\r" not in line
    assert list(fields) == [name for name in EVENT.names if name in fields]
    return fields | {"event_ts": dt.datetime.fromisoformat(fields["event_ts"])}


def events_to_rows(events: list[dict]) -> list[tuple]:
    return sort_rows([event.get(name) for name in EVENT.names] for event in events)


def sort_key(event: dict) -> tuple:
    return event["event_ts"], event.get("incident_id", ""), event["event_type"]


def test_published_messages_match_valid_events(spark, any_dir):
    messages = ingestion.publish_events(spark, any_dir).collect()
    events = [parse_event(message.msg_value) for message in messages]

    assert events_to_rows(events) == query_events(any_dir, PUBLISHABLE_PREDICATE)
    for message, event in zip(messages, events, strict=True):
        assert message.msg_key == (
            event.get("incident_id") or event.get("ambulance_id") or None
        )
        assert message[2:] == (",".join(event), event["event_type"], event["event_ts"])


def test_invalid_events_are_quarantined_and_counted(spark, awkward_dir, tmp_path):
    events_df = load_events(spark, awkward_dir)
    counts = exports.publish_events(
        events_df, DirectoryTopic(f"{tmp_path}/topic"), f"{tmp_path}/invalid"
    )
    assert counts.published == len(query_events(awkward_dir, PUBLISHABLE_PREDICATE))
    assert counts.invalid == events_df.count() - counts.published > 0
    assert spark.read.parquet(f"{tmp_path}/invalid").count() == counts.invalid


def test_event_log_contains_exportable_events_in_order(spark, any_dir):
    rows = sorted(ingestion.export_event_log(spark, any_dir).collect())
    events = [parse_event(row.line) for row in rows]

    assert [row.line_no for row in rows] == list(range(1, len(rows) + 1))
    keys = [sort_key(event) for event in events]
    assert [row[1:4] for row in rows] == keys == sorted(keys)
    assert events_to_rows(events) == query_events(any_dir, EXPORTABLE_PREDICATE)


def test_line_numbers_follow_file_order_across_input_splits(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        events_path = table_path(awkward_dir, "dispatch_events")
        counts = exports.export_event_log(spark, events_path, f"{tmp_path}/log")
    files = sorted(Path(tmp_path, "log").glob("part-*"))
    file_lines = [
        line.decode() for file in files for line in file.read_bytes().splitlines()
    ]

    with setting(spark, "spark.sql.files.maxPartitionBytes", "10000"):
        log_rows = (
            exports.read_event_log(spark, f"{tmp_path}/log")
            .orderBy("line_no")
            .collect()
        )

    keys = [sort_key(parse_event(line)) for line in file_lines]
    assert len(files) > 1 and keys == sorted(keys)
    assert [row.line for row in log_rows] == file_lines
    assert (
        counts.events
        == len(file_lines)
        == len(query_events(awkward_dir, EXPORTABLE_PREDICATE))
    )
    assert counts.calls == sum(
        event_type == "call_received" for _, _, event_type in keys
    )


def test_export_spreads_skewed_sort_key_across_files(spark, tmp_path):
    skewed_df = table(spark, EVENT, make_stage_events("same", at("10:00")) * 2000)
    skewed_df.coalesce(1).write.parquet(f"{tmp_path}/events")
    exports.export_event_log(spark, f"{tmp_path}/events", f"{tmp_path}/log")
    line_counts = [
        len(file.read_bytes().splitlines())
        for file in Path(tmp_path, "log").glob("part-*")
    ]
    assert sum(line_counts) == 2000 and max(line_counts) < 500


def test_every_extract_line_has_all_schema_fields(spark, awkward_dir, tmp_path):
    rows_written = exports.write_dashboard_extract(
        load_fact(spark, awkward_dir), f"{tmp_path}/extract"
    )
    files = Path(tmp_path, "extract").glob("part-*")
    keys = [
        list(json.loads(line))
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    assert keys == [exports.EXTRACT_SCHEMA.names] * 300 and rows_written == 300
