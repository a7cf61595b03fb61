from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from sirenlake.schemas import BINARY, LONG, MESSAGE, STRING, TIMESTAMP, schema
from sirenlake.sources import files, storage, topics
from sirenlake.sources.literals import create_literal_df
from sirenlake.sources.versioned import VersionedTable, upsert_by_key, sum_by_key
from tests.support import at, collect_sorted_rows

KEY_VALUE_SCHEMA = schema(key=STRING, value=LONG)


@pytest.mark.parametrize(
    ("write", "read"),
    [(files.write_csv, files.read_csv), (files.write_json, files.read_json)],
)
def test_csv_and_json_round_trip_edge_case_strings(spark, tmp_path, write, read):
    texts = [
        None,
        "",
        " ",
        " pad\t",
        '"',
        '""',
        'a "b", c',
        "end\\",
        '\\"',
        "#1",
        "null",
        "\\N",
    ]
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "\n",
        "\u00e9\U0001f691\u2028",
        "long " * 10_000,
    ]
    texts += ["a\x00b", "\x00", "\ufeffmarked", "\x1a"]
    df = create_literal_df(
        spark,
        [(text, i, text) for i, text in enumerate(texts)],
        schema(a=STRING, n=LONG, z=STRING),
    )
    write(df.union(df), f"{tmp_path}/out")
    write(df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        read(spark, f"{tmp_path}/out", df.schema)
    ) == collect_sorted_rows(df)


def test_write_refuses_to_overwrite_non_table_files(spark, tmp_path):
    unrelated_file = tmp_path / "letter.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            files.write_json(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep me"


def make_mock_session(master: str, conf: dict):
    """Return a mock SparkSession whose context has no checkpoint directory set."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf, chosen=checkpoint_dirs)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert storage.get_shared_dir(session) == "hdfs:///shared"
    assert session.chosen == ["hdfs:///shared"]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(make_mock_session(master, {}))


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = storage.create_work_dir(spark, "test")
    second_dir = storage.create_work_dir(spark, "test")
    assert first_dir != second_dir
    assert first_dir.startswith(storage.get_shared_dir(spark)) and storage.exists(
        spark, first_dir
    )


def test_scratch_deletes_only_work_dirs_created_in_its_scope(spark):
    persistent_dir = storage.create_work_dir(spark, "test")
    with storage.scratch():
        scratch_dir = storage.create_work_dir(spark, "test")
        assert storage.exists(spark, scratch_dir)
    assert storage.exists(spark, persistent_dir) and not storage.exists(
        spark, scratch_dir
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 20])
def test_counts_sequential_paths(spark, tmp_path, count):
    for index in range(count):
        Path(tmp_path, str(index)).touch()
    assert (
        storage.count_sequential_paths(spark, lambda index: f"{tmp_path}/{index}")
        == count
    )


@pytest.mark.parametrize("fan_in", [2, 16, None])
def test_versioned_table_upserts_and_deletes(spark, tmp_path, fan_in):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, upsert_by_key("key"), "value", fan_in
    )
    assert table.versions() == 0 and table.read().isEmpty()

    updates = [
        [("a", 1), ("b", 2), (None, 3)],
        [("a", 4)],
        [("b", None)],
        [],
        [(None, 0)],
    ]
    for version, rows in enumerate(updates):
        table.update(create_literal_df(spark, rows, KEY_VALUE_SCHEMA), version)

    assert collect_sorted_rows(table.read()) == [("a", 4), (None, 0)]
    assert collect_sorted_rows(table.read_version(1)) == [("a", 4)]


def test_versioned_table_is_idempotent_and_ignores_uncommitted_versions(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, sum_by_key("key"), fan_in=2
    )
    increment_df = create_literal_df(spark, [("a", 1)], KEY_VALUE_SCHEMA)
    for version in (0, 0, 1, 1, 2):
        table.update(increment_df, version)
    assert collect_sorted_rows(table.read()) == [("a", 3)]

    for uncommitted_partition in ("span=1/version=2", "span=2/version=0"):
        Path(tmp_path, "rows", uncommitted_partition, "_SUCCESS").unlink()
        assert collect_sorted_rows(table.read()) == [("a", 2)]
        assert table.versions() == 2


def test_compaction_limits_write_amplification_and_partitions_read(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, upsert_by_key("key"), fan_in=3
    )
    for version in range(26):
        keys = range(1000) if version == 0 else [version]
        updates_df = create_literal_df(
            spark, [(str(key), version) for key in keys], KEY_VALUE_SCHEMA
        )
        table.update(updates_df.coalesce(1), version)

    # The initial 1,000 rows were rewritten only when compacting spans of 3 and 9 versions.
    assert spark.read.parquet(f"{tmp_path}/rows").count() < 3100
    for superseded_partition in ("span=1/version=0", "span=3/version=9"):
        Path(tmp_path, "rows", superseded_partition, "_SUCCESS").unlink()
    assert table.versions() == 26
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 6
    assert table.read().agg(F.count("*"), F.sum("value")).first() == (
        1000,
        sum(range(26)),
    )


def test_resolve_topic_parses_uris():
    kafka_topic = topics.resolve_topic("kafka://one:9092,two:9092/dispatch")
    assert kafka_topic == topics.KafkaTopic("one:9092,two:9092", "dispatch")
    assert kafka_topic.subscription()["startingOffsets"] == "earliest"
    assert topics.resolve_topic("hdfs:///inbox") == topics.DirectoryTopic(
        "hdfs:///inbox"
    )
    with pytest.raises(ValueError, match="host:port/topic"):
        topics.resolve_topic("kafka://one:9092")


def test_kafka_records_round_trip_through_messages(spark):
    kafka_schema = schema(
        key=BINARY, value=BINARY, topic=STRING, offset=LONG, timestamp=TIMESTAMP
    )
    records_df = create_literal_df(
        spark, [(b"k", b"{}", "dispatch", 7, at("10:00"))], kafka_schema
    )
    messages_df = topics.from_kafka_records(records_df)
    assert messages_df.schema == MESSAGE
    assert collect_sorted_rows(messages_df) == [(7, b"k", b"{}", at("10:00"))]
    assert topics.to_kafka_records(messages_df).first().asDict() == {
        "key": b"k",
        "value": b"{}",
    }


def test_directory_topic_adds_timestamp_on_publish(spark, tmp_path):
    topic = topics.DirectoryTopic(f"{tmp_path}/topic")
    topic.publish(
        create_literal_df(
            spark, [(None, b"{}")], schema(msg_key=BINARY, msg_value=BINARY)
        )
    )
    assert topic.read(spark).filter(isnotnull("kafka_ts")).count() == 1
