import json
import shutil
from pathlib import Path

import pytest

from sirenlake.jobs import refresh
from sirenlake.schemas import MESSAGE
from sirenlake.sources.lake import get_raw_table
from sirenlake.sources.recorded import load, table_path
from sirenlake.sources.topics import DirectoryTopic
from sirenlake.streaming import ingest
from sirenlake.streaming.replay import split_into_batches, replay
from tests.support import at, get_data_file_mtimes, collect_sorted_rows, table


class IngestHarness:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.topic = DirectoryTopic(f"{base_dir}/topic")
        self.raw = get_raw_table(spark, f"{base_dir}/raw")
        self.checkpoint = f"{base_dir}/checkpoint"

    def send(self, *event_dates: str):
        payloads = [
            json.dumps({"event_ts": f"{day}T10:00:00"}).encode() for day in event_dates
        ]
        rows = [{"msg_value": payload, "kafka_ts": at("10:00")} for payload in payloads]
        self.topic.publish(table(self.spark, MESSAGE, rows))

    def drain(self):
        ingest.drain(self.topic.subscribe(self.spark), self.raw.path, self.checkpoint)

    def dates(self) -> list[str]:
        return [
            str(day) for (day,) in collect_sorted_rows(self.raw.read(), "event_date")
        ]


@pytest.fixture
def feed(spark, tmp_path):
    return IngestHarness(spark, tmp_path)


def test_restart_appends_only_new_messages_and_preserves_committed_files(feed):
    feed.send("2025-03-10", "2025-03-10", "unreadable")
    feed.drain()
    committed_mtimes = get_data_file_mtimes(feed.raw.path)

    feed.send("2025-01-01", "2025-03-10")
    feed.drain()
    feed.drain()

    assert feed.dates() == ["2025-01-01", *["2025-03-10"] * 3, "None"]
    assert committed_mtimes.items() < get_data_file_mtimes(feed.raw.path).items()


def test_readers_ignore_uncommitted_files(feed):
    feed.send("2025-03-10")
    feed.drain()
    [committed_file] = Path(feed.raw.path).rglob("*.parquet")
    shutil.copy(committed_file, committed_file.with_name("part-uncommitted.parquet"))
    assert feed.dates() == ["2025-03-10"]


def test_lost_checkpoint_commit_does_not_duplicate_batch(feed):
    feed.send("2025-03-10")
    feed.drain()
    for commit_file in Path(feed.checkpoint, "commits").iterdir():
        commit_file.unlink()
    feed.drain()
    assert feed.dates() == ["2025-03-10"]


def test_running_stream_ingests_new_messages_and_stops_cleanly(spark, feed):
    feed.send("2025-03-10")
    messages_df = feed.topic.subscribe(spark)
    query = ingest.start_ingest(messages_df, feed.raw.path, feed.checkpoint, "1 second")
    try:
        query.processAllAvailable()
        feed.send("2025-02-01")
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.exception() is None and not query.isActive
    assert feed.dates() == ["2025-02-01", "2025-03-10"]


def test_coverage_pipeline_is_idempotent(spark, awkward_dir, tmp_path):
    def run_pipeline():
        messages_df = replay(
            spark, table_path(awkward_dir, "dispatch_messages"), MESSAGE
        )
        return collect_sorted_rows(
            refresh.run_coverage_pipeline(messages_df, str(tmp_path))
        )

    assert run_pipeline() == run_pipeline() != []
    source_df = load(spark, awkward_dir, "dispatch_messages")
    assert get_raw_table(spark, f"{tmp_path}/raw").read().count() == source_df.count()


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_in_requested_number_of_batches(spark, tmp_path, files):
    source_df = spark.range(0, 100, 1, files)
    source_df.write.parquet(f"{tmp_path}/table")
    batches = []
    writer = replay(spark, f"{tmp_path}/table", source_df.schema, batches=3).writeStream
    writer = writer.foreachBatch(lambda batch_df, _: batches.append(batch_df.collect()))
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))


def test_split_batches_are_ordered_and_cover_all_rows(spark, awkward_dir):
    source_df = load(spark, awkward_dir, "dispatch_messages")
    batches = [
        collect_sorted_rows(batch_df, "kafka_ts")
        for batch_df in split_into_batches(source_df, "kafka_ts", 4)
    ]
    assert all(batches)
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        source_df, "kafka_ts"
    )
