"""Rebuild, merge and backfill jobs that keep the incident table in sync with the raw events."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    regexp_extract,
    struct,
    trunc,
    when,
)

from sirenlake.functions.clock import midnight, utc_date
from sirenlake.operators import incidents
from sirenlake.operators.joins import JoinSide, measure
from sirenlake.schemas import DATE, INCIDENT, INCIDENT_MINIMA, RAW_EVENT, schema
from sirenlake.sources import lake, storage
from sirenlake.vocabulary import CALL, STAGE_TIMESTAMP_COLUMNS

log = logging.getLogger(__name__)

DAY = dt.timedelta(days=1)


@dataclass(frozen=True)
class RebuildCounts:
    incidents_in: int
    written: int

    @property
    def dropped(self) -> int:
        return self.incidents_in - self.written


class StoredMinima:
    """Persisted ``incidents.aggregate_minima`` state that lets merges skip reading raw events.

    The state covers all incidents, including rejected ones. It is stored under the incident table's
    directory, so a rebuild deletes it. It is append-only, as stale or duplicate rows do not change
    a minimum. Rows are partitioned by the week of the date embedded in the incident ID, which
    allows partition pruning on ID lookups. IDs without a date share one partition.
    """

    def __init__(self, spark: SparkSession, incident_path: str):
        table_schema = schema(INCIDENT_MINIMA, id_week=DATE)
        self._table = lake.DatedTable(
            spark, f"{incident_path}/_minima/rows", table_schema, "id_week"
        )
        self._marker = f"{incident_path}/_minima/complete"

    def is_complete(self) -> bool:
        return storage.exists(self._table.spark, self._marker)

    def start_with(self, minima_df: DataFrame) -> None:
        self.add(minima_df)
        storage.write_text(self._table.spark, self._marker, "")

    def add(self, minima_df: DataFrame) -> None:
        self._table.append(minima_df.withColumn("id_week", self._week()))

    def of(self, ids: JoinSide) -> DataFrame:
        """Return all stored rows for the given incident IDs."""
        week_filter = lake.build_date_filter(
            lake.collect_distinct_dates(ids.rows, self._week()), "id_week"
        )
        return (
            self._table.read()
            .filter(week_filter)
            .drop("id_week")
            .join(ids.rows, "incident_id")
        )

    @staticmethod
    def _week() -> Column:
        date_parts = [
            regexp_extract("incident_id", r"(20\d\d)(\d\d)(\d\d)", n) for n in (1, 2, 3)
        ]
        return trunc(concat_ws("-", *date_parts).try_cast("date"), "week")


def rebuild(spark: SparkSession, raw_path: str, incident_path: str) -> RebuildCounts:
    """Overwrite the incident table with the clean incidents from the full raw table."""
    return rebuild_from(lake.get_raw_table(spark, raw_path).read(), incident_path)


@storage.scratch()
def rebuild_from(
    events_df: DataFrame, incident_path: str, for_merges: bool = False
) -> RebuildCounts:
    """Overwrite the incident table with the clean incidents from the events, in a single pass.

    ``for_merges`` also persists the minima, which the first ``merge`` would otherwise compute.
    Incidents are counted in the write stage, where task retries are not double-counted.
    Rejected incidents reach that stage as all-null rows.
    """
    minima_df = (
        storage.stored(incidents.aggregate_minima(events_df))
        if for_merges
        else incidents.aggregate_minima(events_df)
    )
    incidents_df = incidents.with_durations(incidents.finalize_minima(minima_df))
    masked_df = incidents_df.withColumn("is_clean", incidents.is_clean()).select(
        *[when(col("is_clean"), col(name)).alias(name) for name in INCIDENT.names]
    )
    metrics = Observation()
    is_clean = isnotnull("incident_id")
    observed_df = lake.rebalance_by_date(masked_df).observe(
        metrics, count("*").alias("incidents_in"), count_if(is_clean).alias("written")
    )
    lake.get_incident_table(events_df.sparkSession, incident_path).overwrite(
        observed_df.filter(is_clean)
    )
    if for_merges:
        StoredMinima(events_df.sparkSession, incident_path).start_with(minima_df)
    counts = RebuildCounts(**metrics.get)
    log.info(
        "%s: %d incidents in, %d written, %d dropped",
        incident_path,
        counts.incidents_in,
        counts.written,
        counts.dropped,
    )
    return counts


def quarantine(spark: SparkSession, raw_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table with the incidents that ``rebuild`` drops, and return it."""
    events_df = lake.get_raw_table(spark, raw_path).read()
    return lake.save(incidents.rejected_incidents(events_df), quarantine_path)


@storage.scratch()
def merge(delivery: DataFrame, raw_path: str, incident_path: str) -> list[dt.date]:
    """Insert, update and delete the incidents affected by a batch of events.

    The batch is merged with those incidents' stored minima. The raw table must already contain the
    batch, and is read only to initialize the minima. Only changed partitions are rewritten, so
    merging the same batch again is a no-op. Returns the dates of the rewritten partitions.
    """
    spark = delivery.sparkSession
    table = lake.get_incident_table(spark, incident_path)
    store = StoredMinima(spark, incident_path)
    table.recover()
    current_df = table.read_if_any()
    if not store.is_complete():
        all_minima_df = incidents.aggregate_minima(
            lake.get_raw_table(spark, raw_path).read()
        )
        current_calls_df = current_df.select("incident_id", "ts_call")
        store.start_with(
            all_minima_df.unionByName(current_calls_df, allowMissingColumns=True)
        )

    batch_minima_df = storage.stored(incidents.aggregate_minima(delivery))
    affected_ids = measure(batch_minima_df.select("incident_id"))
    stored_minima_df = storage.stored(store.of(affected_ids))
    merged_minima_df = storage.stored(
        incidents.merge_minima(stored_minima_df.unionByName(batch_minima_df))
    )
    store.add(merged_minima_df.subtract(stored_minima_df))

    # An incident can only be in the partition of its current or a former earliest known call.
    calls_df = delivery.filter(col("event_type") == CALL).select("event_ts")
    candidate_dates = lake.collect_distinct_dates(
        stored_minima_df.select("ts_call").union(calls_df), utc_date("ts_call")
    )
    superseded_df = current_df.filter(lake.build_date_filter(candidate_dates)).join(
        affected_ids.rows, "incident_id"
    )
    recomputed_df = incidents.with_durations(
        incidents.finalize_minima(merged_minima_df).filter(incidents.is_clean())
    )
    changes_df = incidents.incident_changes(superseded_df, recomputed_df).filter(
        "change != 'unchanged'"
    )
    changed_date = explode(array_compact(array("old.event_date", "new.event_date")))
    dates = sorted(lake.collect_distinct_dates(changes_df, changed_date))
    if dates:
        updated_df = current_df.join(
            affected_ids.rows, "incident_id", "left_anti"
        ).unionByName(recomputed_df)
        table.rewrite_dates(updated_df.filter(lake.build_date_filter(dates)), dates)
    log.info("%s: rewrote %d dates", incident_path, len(dates))
    return dates


def merge_new(
    spark: SparkSession, raw_path: str, incident_path: str, checkpoint: str
) -> None:
    """Incrementally ``merge`` the raw events appended since the last run with this checkpoint."""

    def merge_batch(delivery: DataFrame, batch_id: int) -> None:
        merge(delivery, raw_path, incident_path)

    writer = lake.read_parquet_stream(
        spark, raw_path, RAW_EVENT
    ).writeStream.foreachBatch(merge_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()


def backfill(
    spark: SparkSession,
    raw_path: str,
    incident_path: str,
    first: dt.date,
    last: dt.date,
) -> None:
    """Rebuild only the call-date partitions from ``first`` to ``last``, inclusive.

    Calls are read only for those dates. Related events may be in any partition, as they can cross
    midnight or have a wrong or missing timestamp, so the ID, type and time columns are scanned
    across all dates. Full events are then read only from the partitions that contain events for a
    clean incident in the range.
    """
    if last < first:
        raise ValueError(f"the last date {last} is before the first, {first}")
    dates = [first + DAY * offset for offset in range((last - first).days + 1)]
    events_df = lake.get_raw_table(spark, raw_path).read()
    event_ts = col("event_ts")
    in_range = (event_ts >= midnight(first)) & (event_ts < midnight(last + DAY))
    calls_df = events_df.filter(
        lake.build_date_filter([*dates, None]) & in_range & (col("event_type") == CALL)
    )
    candidate_ids = measure(calls_df.select("incident_id").distinct())

    projected_df = events_df.select(
        "incident_id", "event_type", "event_ts", "event_date"
    )
    partition_dates = collect_set(struct("event_date")).alias("folders")
    target_incidents = measure(
        candidate_ids.joined_to(projected_df, ["incident_id"])
        .groupBy("incident_id")
        .agg(partition_dates, *map(incidents.stage_time, STAGE_TIMESTAMP_COLUMNS))
        .filter(utc_date("ts_call").between(first, last) & incidents.is_clean())
        .select("incident_id", "folders")
    )
    pruned_df = events_df.filter(
        lake.build_date_filter(
            lake.collect_distinct_dates(target_incidents.rows, inline("folders"))
        )
    )
    incidents_df = incidents.clean_incidents(
        target_incidents.joined_to(pruned_df.drop("raw_json"), ["incident_id"])
    )
    lake.get_incident_table(spark, incident_path).replace_dates(incidents_df, dates)
