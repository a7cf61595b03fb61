import datetime as dt

import pytest
from pyspark.sql.functions import col, lit, md5

from sirenlake.jobs import compaction
from sirenlake.schemas import DATE, STRING, schema
from sirenlake.sources.lake import DatedTable
from sirenlake.sources.literals import create_literal_df
from tests.support import (
    Stopped,
    get_data_file_mtimes,
    collect_sorted_rows,
    setting,
    crash_during_overwrite,
)

ROW_SCHEMA = schema(text=STRING, event_date=DATE)
BUSY = dt.date(2025, 3, 1)
QUIET = dt.date(2025, 3, 2)


@pytest.fixture
def fragmented(spark, tmp_path):
    table = DatedTable(spark, f"{tmp_path}/raw", ROW_SCHEMA)
    table.append(create_literal_df(spark, [("once", QUIET)], ROW_SCHEMA))
    for _ in range(3):
        table.append(
            create_literal_df(
                spark, [("again", BUSY), (None, BUSY), ("undated", None)], ROW_SCHEMA
            )
        )
    return table


def test_compaction_merges_small_files_and_preserves_rows(fragmented):
    expected_rows = collect_sorted_rows(fragmented.read())
    mtimes_before = get_data_file_mtimes(fragmented.path)
    assert compaction.get_partition_file_stats(fragmented)[None].files == 3

    partition_stats = compaction.compact(fragmented)

    assert {day: stats.files for day, stats in partition_stats.items()} == {
        BUSY: 1,
        QUIET: 1,
        None: 1,
    }
    assert collect_sorted_rows(fragmented.read()) == expected_rows
    unchanged_files = (
        mtimes_before.items() & get_data_file_mtimes(fragmented.path).items()
    )
    assert [name.split("/")[0] for name, _ in unchanged_files] == [
        f"event_date={QUIET}"
    ]


def test_compaction_ignores_session_max_records_per_file(spark, fragmented):
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "1"):
        assert compaction.compact(fragmented)[BUSY].files == 1


def test_compaction_is_idempotent(fragmented):
    compaction.compact(fragmented)
    mtimes_before = get_data_file_mtimes(fragmented.path)
    compaction.compact(fragmented)
    assert get_data_file_mtimes(fragmented.path) == mtimes_before


@pytest.mark.parametrize("appended_meanwhile", [[], [("later", BUSY)]])
def test_crash_during_compaction_loses_no_rows(spark, fragmented, appended_meanwhile):
    late_df = create_literal_df(spark, appended_meanwhile, ROW_SCHEMA)
    expected_rows = collect_sorted_rows(fragmented.read().union(late_df))
    with crash_during_overwrite(), pytest.raises(Stopped):
        compaction.compact(fragmented)
    if appended_meanwhile:
        fragmented.append(late_df)
    assert collect_sorted_rows(fragmented.read()) == expected_rows

    partition_stats = compaction.compact(fragmented)

    assert collect_sorted_rows(fragmented.read()) == expected_rows
    assert all(stats.files == 1 for stats in partition_stats.values())


def test_large_partition_is_split_into_multiple_files(spark, tmp_path):
    table = DatedTable(spark, f"{tmp_path}/raw", ROW_SCHEMA)
    df = spark.range(0, 60_000, 1, 60).select(md5(col("id").cast("string")), lit(BUSY))
    df.toDF(*ROW_SCHEMA.names).write.partitionBy("event_date").parquet(table.path)

    partition_stats = compaction.compact(table, target_bytes=300_000)

    assert 2 <= partition_stats[BUSY].files <= 8
    assert table.read().distinct().count() == table.read().count() == 60_000


def test_streaming_sink_can_be_archived_but_not_compacted_in_place(
    spark, fragmented, tmp_path
):
    sink_table = DatedTable(spark, f"{tmp_path}/streamed", ROW_SCHEMA)
    archive_table = DatedTable(spark, f"{tmp_path}/archive", ROW_SCHEMA)

    def stream_new_files():
        source_df = spark.readStream.schema(ROW_SCHEMA).parquet(fragmented.path)
        writer = source_df.writeStream.partitionBy("event_date").trigger(
            availableNow=True
        )
        writer.start(
            sink_table.path, checkpointLocation=f"{tmp_path}/checkpoint"
        ).awaitTermination()

    stream_new_files()
    with pytest.raises(ValueError, match="belongs to a stream"):
        compaction.compact(sink_table)
    assert set(compaction.archive(sink_table, archive_table)) == {BUSY, QUIET, None}
    assert compaction.archive(sink_table, archive_table) == []

    fragmented.append(create_literal_df(spark, [("late", QUIET)], ROW_SCHEMA))
    stream_new_files()
    assert compaction.archive(sink_table, archive_table) == [QUIET]
    assert collect_sorted_rows(archive_table.read()) == collect_sorted_rows(
        fragmented.read()
    )
    assert len(get_data_file_mtimes(archive_table.path)) == 3


def test_crash_during_archiving_loses_no_archived_rows(spark, fragmented, tmp_path):
    archive_table = DatedTable(spark, f"{tmp_path}/archive", ROW_SCHEMA)
    compaction.archive(fragmented, archive_table)
    fragmented.append(create_literal_df(spark, [("late", BUSY)], ROW_SCHEMA))
    with crash_during_overwrite(), pytest.raises(Stopped):
        compaction.archive(fragmented, archive_table)
    assert collect_sorted_rows(archive_table.read()) == collect_sorted_rows(
        fragmented.read()
    )

    compaction.archive(fragmented, archive_table)

    assert collect_sorted_rows(
        spark.read.parquet(archive_table.path)
    ) == collect_sorted_rows(fragmented.read())
