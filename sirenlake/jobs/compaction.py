"""Small-file compaction for date-partitioned tables with frequent appends."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from sirenlake.sources.lake import (
    PARTITION_COLUMN,
    DatedTable,
    PartitionDate,
    build_date_filter,
)

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class PartitionFileStats:
    """Total, small and target file counts for a date partition."""

    files: int
    small_files: int
    files_needed: int

    @property
    def is_fragmented(self) -> bool:
        return self.small_files > 1 and self.files > self.files_needed


def get_partition_file_stats(
    table: DatedTable, target_bytes: int = TARGET_FILE_BYTES
) -> dict[PartitionDate, PartitionFileStats]:
    """Return file stats per partition. Files under a quarter of the target size count as small."""
    is_small = col("bytes") < target_bytes / 4
    stats_df = (
        table.files()
        .groupBy(PARTITION_COLUMN)
        .agg(count("*"), count_if(is_small), F.sum("bytes"))
    )
    return {
        day: PartitionFileStats(
            file_count, small_file_count, math.ceil(total_bytes / target_bytes)
        )
        for day, file_count, small_file_count, total_bytes in stats_df.collect()
    }


def compact(
    table: DatedTable, target_bytes: int = TARGET_FILE_BYTES
) -> dict[PartitionDate, PartitionFileStats]:
    """Compact fragmented partitions and return the resulting file stats.

    Merged rows compress better, so the new files may still be small. Compaction repeats until no
    partition is fragmented, which makes it idempotent.
    """
    if table.is_stream_output():
        raise ValueError(
            f"{table.path} belongs to a stream, whose commit log names its files; "
            "use archive() to keep a compact copy"
        )
    table.recover()
    while True:
        partition_stats = get_partition_file_stats(table, target_bytes)
        target_file_counts = {
            day: stats.files_needed
            for day, stats in partition_stats.items()
            if stats.is_fragmented
        }
        if not target_file_counts:
            return partition_stats
        log.info(
            "%s: compacting %d of %d dates",
            table.path,
            len(target_file_counts),
            len(partition_stats),
        )
        table.rewrite_dates(
            table.read().filter(build_date_filter(target_file_counts)),
            target_file_counts.keys(),
            target_file_counts,
        )


def archive(
    source: DatedTable, target: DatedTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[PartitionDate]:
    """Sync a compacted copy of an append-only table without stopping its stream.

    As the source is append-only, a partition has changed if and only if its committed row count
    has. Changed partitions are copied through the target's journal, so an interruption loses no
    existing rows. Returns the dates of the copied partitions.
    """
    target.recover()
    source_df = source.read()
    changed_counts_df = (
        source_df.groupBy(PARTITION_COLUMN)
        .count()
        .subtract(target.read_if_any().groupBy(PARTITION_COLUMN).count())
    )
    dates = [day for day, _ in changed_counts_df.collect()]
    if dates:
        partition_stats = get_partition_file_stats(source, target_bytes)
        target_file_counts = {day: partition_stats[day].files_needed for day in dates}
        target.rewrite_dates(
            source_df.filter(build_date_filter(dates)), dates, target_file_counts
        )
        if max(target_file_counts.values()) > 1:
            compact(target, target_bytes)
    return dates
