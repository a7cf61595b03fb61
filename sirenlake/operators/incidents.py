"""Build incidents from events: event stitching, durations and data quality checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_format,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from sirenlake.functions.clock import minutes_between, utc_date, seconds_between
from sirenlake.operators.ordering import number_rows
from sirenlake.schemas import INCIDENT_ATTRIBUTES, DURATIONS, INCIDENT, STAGE_TIMESTAMPS
from sirenlake.vocabulary import CALL, STAGE_TIMESTAMP_COLUMNS

MAX_TIME_SENTINEL = 2**63 - 1

# Rejection reason -> (start timestamp column, end timestamp column, minimum gap in whole seconds).
# Scene is not compared with dispatch, because crews often log their dispatch late.
MIN_STAGE_GAPS = {
    "dispatch_before_call": ("ts_call", "ts_dispatch", 0),
    "scene_not_after_call": ("ts_call", "ts_scene", 1),
    "depart_before_scene": ("ts_scene", "ts_depart", 0),
    "hospital_before_depart": ("ts_depart", "ts_hospital", 0),
}


def stage_time(stage: str) -> Column:
    """Aggregate to a stage's earliest timestamp. Duplicate or resent events do not affect it."""
    return F.min(when(col("event_type") == stage, col("event_ts"))).alias(
        STAGE_TIMESTAMP_COLUMNS[stage]
    )


def stage_times(events: DataFrame) -> DataFrame:
    """Return one row per incident with its five stage timestamps, null for missing stages."""
    return _group_by_incident(events).agg(*map(stage_time, STAGE_TIMESTAMP_COLUMNS))


def stitch(events: DataFrame, feed: Sequence[str] = ()) -> DataFrame:
    """Aggregate events into one row per incident with its stage timestamps and attributes.

    Each attribute takes its earliest non-null value, with ties broken by the smallest value.
    ``feed`` lists extra grouping columns for sources that assign incident ids independently.
    """
    return finalize_minima(aggregate_minima(events, feed))


def aggregate_minima(events: DataFrame, feed: Sequence[str] = ()) -> DataFrame:
    """Compute the partial aggregates for ``stitch``: each incident's stage timestamps, and each
    attribute's earliest ``value`` with its ``sent`` time.

    All aggregates are minima, so row order and duplicates have no effect. Each task reduces a hot
    incident id to one row before the shuffle, and results can be merged with ``merge_minima``.
    """
    event_micros = coalesce(unix_micros("event_ts"), lit(MAX_TIME_SENTINEL)).alias(
        "sent"
    )

    def earliest_non_null(name: str) -> Column:
        timestamped_value = struct(event_micros, col(name).alias("value"))
        return F.min(when(isnotnull(name), timestamped_value)).alias(name)

    return _group_by_incident(events, feed).agg(
        *map(earliest_non_null, INCIDENT_ATTRIBUTES.names),
        *map(stage_time, STAGE_TIMESTAMP_COLUMNS),
    )


def merge_minima(partials: DataFrame) -> DataFrame:
    """Merge ``aggregate_minima`` results from event batches, which may overlap."""
    min_aggs = [
        F.min(name).alias(name)
        for name in (*INCIDENT_ATTRIBUTES.names, *STAGE_TIMESTAMPS.names)
    ]
    return _group_by_incident(partials).agg(*min_aggs)


def finalize_minima(df: DataFrame) -> DataFrame:
    """Convert ``aggregate_minima`` results to stitched incidents by unwrapping attribute values."""
    return df.withColumns(
        {name: col(f"{name}.value") for name in INCIDENT_ATTRIBUTES.names}
    )


def with_durations(incidents: DataFrame) -> DataFrame:
    """Add durations and ``event_date`` (the call date), then select the 22 incident columns."""
    durations = {name: minutes_between(*ts_cols) for name, ts_cols in DURATIONS.items()}
    enriched = incidents.withColumns({**durations, "event_date": utc_date("ts_call")})
    return enriched.select(INCIDENT.names)


def rejection_reason() -> Column:
    """Return the first quality check that a row's stage timestamps fail, or null if all pass."""
    null_checks = [
        when(isnull(name), f"no_{name.removeprefix('ts_')}")
        for name in STAGE_TIMESTAMPS.names
    ]
    order_checks = [
        when(seconds_between(start_col, end_col) < min_gap, reason)
        for reason, (start_col, end_col, min_gap) in MIN_STAGE_GAPS.items()
    ]
    return coalesce(*null_checks, *order_checks)


def is_clean() -> Column:
    return rejection_reason().isNull()


def clean_incidents(events: DataFrame) -> DataFrame:
    """Build the incident table from events, keeping only complete and consistent incidents."""
    return with_durations(stitch(events).filter(is_clean()))


def rejected_incidents(events: DataFrame) -> DataFrame:
    """Return the incidents that ``clean_incidents`` filters out, with their rejection reasons."""
    checked = stage_times(events).select(
        "incident_id", rejection_reason().alias("reason"), *STAGE_TIMESTAMPS.names
    )
    return checked.filter(isnotnull("reason"))


def reconcile_counts(events: DataFrame) -> DataFrame:
    """Compute one row of reconciliation counts for all events and incidents in a single scan."""
    per_incident = events.groupBy("incident_id").agg(
        count("*").alias("events"),
        count_if(col("event_type") == CALL).alias("calls"),
        *map(stage_time, STAGE_TIMESTAMP_COLUMNS),
    )
    has_incident_id = isnotnull("incident_id")
    clean_count = count_if(has_incident_id & is_clean())
    return per_incident.agg(
        zeroifnull(F.sum("events")).alias("events"),
        zeroifnull(F.sum("calls")).alias("calls"),
        zeroifnull(F.sum(when(~has_incident_id, col("events")))).alias(
            "without_incident"
        ),
        count("incident_id").alias("incidents_in"),
        clean_count.alias("clean"),
        (count("incident_id") - clean_count).alias("dropped"),
    )


def incident_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two incident tables, returning each id's ``change`` type and ``old`` and ``new`` row."""

    def pack_as_struct(incidents: DataFrame, name: str) -> DataFrame:
        return incidents.select("incident_id", struct(*INCIDENT.names).alias(name))

    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    joined = pack_as_struct(old, "old").join(
        pack_as_struct(new, "new"), "incident_id", "full"
    )
    return joined.select("incident_id", change_type.alias("change"), "old", "new")


def assign_incident_ids(calls: DataFrame) -> DataFrame:
    """Assign sequential incident ids to calls, ordered by timestamp within each day."""
    dated_calls = calls.select(
        "call_id", "call_ts", utc_date("call_ts").alias("call_date")
    )
    numbered = number_rows(
        dated_calls, "seq_no", ["call_ts", "call_id"], within=["call_date"]
    )
    incident_id = format_string(
        "INC-%s-%04d", date_format("call_date", "yyyyMMdd"), "seq_no"
    )
    return numbered.select(
        "call_id", "call_date", "seq_no", incident_id.alias("incident_id")
    )


def _group_by_incident(events: DataFrame, feed: Sequence[str] = ()) -> GroupedData:
    return events.filter(isnotnull("incident_id")).groupBy(*feed, "incident_id")
