from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from sirenlake.jobs import migration
from sirenlake.schemas import LONG, MESSAGE, schema
from sirenlake.sources import storage
from sirenlake.sources.topics import DirectoryTopic
from sirenlake.streaming import ingest
from tests.support import Stopped, get_data_file_mtimes, collect_sorted_rows, table

ADDED_COLUMNS_SCHEMA = schema(crew_size=LONG)


def crash_between_file_renames():
    original_rename = storage.rename
    attempted_paths = []

    def rename_or_crash(spark, path, new_path):
        attempted_paths.extend([path] * path.endswith(".parquet"))
        if len(attempted_paths) > 1:
            raise Stopped
        original_rename(spark, path, new_path)

    return mock.patch.object(storage, "rename", rename_or_crash)


def test_interrupted_migration_does_not_lose_or_duplicate_messages(spark, tmp_path):
    topic = DirectoryTopic(f"{tmp_path}/topic")
    old_path, new_path, checkpoint_path = (
        f"{tmp_path}/{name}" for name in ("old", "new", "checkpoint")
    )

    def publish_messages(*crew_sizes: int):
        payloads = [
            f'{{"event_ts": "2025-03-0{n}T10:00:00", "crew_size": {n}}}'
            for n in crew_sizes
        ]
        topic.publish(
            table(
                spark,
                MESSAGE,
                [{"msg_value": payload.encode()} for payload in payloads],
            )
        )

    def resume_ingest():
        stream_df = topic.subscribe(spark)
        migration.resume_ingest(
            stream_df, new_path, checkpoint_path, ADDED_COLUMNS_SCHEMA, None
        ).awaitTermination()

    for crew_sizes in [(1, 2, 2), (3,)]:
        publish_messages(*crew_sizes)
        ingest.drain(topic.subscribe(spark), old_path, checkpoint_path)
    # Simulate the old stream stopping between its last batch's sink commit and checkpoint commit.
    for name in ("1", ".1.crc"):
        Path(checkpoint_path, "commits", name).unlink()
    mtimes_before = get_data_file_mtimes(old_path)

    with crash_between_file_renames(), pytest.raises(Stopped):
        migration.migrate(spark, old_path, new_path, ADDED_COLUMNS_SCHEMA)
    migration.migrate(spark, old_path, new_path, ADDED_COLUMNS_SCHEMA)
    publish_messages(2, 4)
    with crash_between_file_renames(), pytest.raises(StreamingQueryException):
        resume_ingest()
    resume_ingest()
    migration.migrate(spark, old_path, new_path, ADDED_COLUMNS_SCHEMA)

    assert collect_sorted_rows(spark.read.parquet(new_path), "crew_size") == [
        (n,) for n in (1, 2, 2, 2, 3, 4)
    ]
    assert (
        len(spark.read.parquet(new_path).columns) == 17
        and get_data_file_mtimes(old_path) == mtimes_before
    )
