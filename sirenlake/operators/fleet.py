"""Fleet metrics: ambulance utilization, on-scene time, hospital turnaround and station load."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    sequence,
    struct,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from sirenlake.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    explode_hours,
    micros_between,
    midnight,
    utc_month,
)
from sirenlake.operators.ordering import Timeline, after, before
from sirenlake.operators.quantiles import MEDIAN, P90, exact_quantiles
from sirenlake.sources.storage import checkpoint_df
from sirenlake.vocabulary import AT_HOSPITAL, AVAILABLE, DISPATCHED

# Expected (min, max) minutes on scene for each severity.
ON_SCENE_NORMS = {
    "critical": (6, 12),
    "serious": (8, 16),
    "moderate": (10, 20),
    "minor": (8, 15),
}


def expand_fleet(stations: DataFrame) -> DataFrame:
    """Return one row per planned ambulance, with its station's coordinates."""
    staffed = stations.filter(col("ambulance_count") > 0)
    unit_numbers = sequence(lit(1).cast("long"), "ambulance_count")
    return staffed.withColumn("unit_no", explode(unit_numbers)).select(
        "station",
        "unit_no",
        format_string("AMB-%s-%d", "short_code", "unit_no").alias("ambulance_id"),
        "lat",
        "lon",
    )


def on_scene_norms(
    fact: DataFrame, norms: Mapping[str, tuple[int, int]] = ON_SCENE_NORMS
) -> DataFrame:
    """Compare each incident's on-scene time with the expected range for its severity, if any."""
    bounds = lit([list(norm) for norm in norms.values()]).cast("array<array<bigint>>")
    norm = try_element_at(map_from_arrays(lit(list(norms)), bounds), "severity")
    return fact.select(
        "incident_id",
        "severity",
        "minutes_on_scene",
        norm[0].alias("norm_low"),
        norm[1].alias("norm_high"),
        col("minutes_on_scene").between(norm[0], norm[1]).alias("within_norm"),
    )


def double_bookings(events: DataFrame) -> DataFrame:
    """Find dispatches that directly follow another dispatch of the same unit.

    On equal timestamps, availability events sort before dispatches.
    """
    status_events = (
        _unit_events(events, DISPATCHED, AVAILABLE)
        .select(
            "ambulance_id",
            "event_ts",
            _is_event_type(DISPATCHED).alias("dispatched"),
            "incident_id",
        )
        .distinct()
    )
    timeline = Timeline("ambulance_id", "event_ts", ties=["dispatched", "incident_id"])
    sort_key = struct(timeline.time, *timeline.ties)
    return (
        timeline.scan(status_events, previous=before(F.max, sort_key))
        .filter(col("dispatched") & col("previous.dispatched"))
        .select(
            "ambulance_id",
            col("event_ts").alias("dispatch_ts"),
            "incident_id",
            col("previous.event_ts").alias("previous_ts"),
            col("previous.incident_id").alias("previous_incident_id"),
        )
    )


def busy_spans(events: DataFrame) -> DataFrame:
    """Return each unit's non-overlapping busy intervals; ``busy_until`` is null if open-ended.

    An interval ends only at a strictly later event, so a dispatch takes precedence over an
    availability event with the same timestamp.
    """
    statuses = (
        events.filter(_is_event_type(DISPATCHED) | _is_event_type(AVAILABLE))
        .dropna(subset=["ambulance_id", "event_ts"])
        .groupBy("ambulance_id", "event_ts")
        .agg(F.max(_is_event_type(DISPATCHED)).alias("busy"))
    )
    intervals = Timeline("ambulance_id", "event_ts").scan(
        statuses, busy_until=after(F.min, col("event_ts"))
    )
    return intervals.filter("busy").select(
        "ambulance_id", col("event_ts").alias("busy_from"), "busy_until"
    )


def fleet_utilization(
    events: DataFrame, units: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Compute utilization per station and hour of day over ``[start_date, end_date)``."""
    start, end = col("start"), col("end")
    fleet_events = events.join(units, "ambulance_id", "left_semi")
    intervals = (
        busy_spans(fleet_events.filter(col("event_ts") < midnight(end_date)))
        .select(
            "ambulance_id",
            unix_micros(greatest("busy_from", midnight(start_date))).alias("start"),
            unix_micros(coalesce("busy_until", midnight(end_date))).alias("end"),
        )
        .filter(end > start)
    )
    # Explode each interval to at most one row per hour of day, regardless of its length.
    first_hour = _whole_periods(start, MICROS_PER_HOUR)
    last_hour = least(_whole_periods(end - 1, MICROS_PER_HOUR), first_hour + 23)
    unit_hours = (
        intervals.withColumn("hour", explode(sequence(first_hour, last_hour)))
        .withColumn("hour_of_day", pmod("hour", 24))
        .groupBy("ambulance_id", "hour_of_day")
        .agg(
            F.sum(_micros_in_hour_of_day(end) - _micros_in_hour_of_day(start)).alias(
                "micros"
            )
        )
    )
    station_hours = (
        unit_hours.join(units.select("ambulance_id", "station"), "ambulance_id")
        .groupBy("station", "hour_of_day")
        .agg(F.sum(col("micros") / MICROS_PER_MINUTE).alias("busy_minutes"))
    )
    hour_spine = (
        units.groupBy("station")
        .agg(count("*").alias("units"))
        .withColumn("hour_of_day", explode_hours())
    )
    capacity = col("units") * ((end_date - start_date).days * 60)
    return (
        hour_spine.join(station_hours, ["station", "hour_of_day"], "left")
        .fillna(0.0, ["busy_minutes"])
        .withColumn("busy_pct", col("busy_minutes") * 100 / capacity)
    )


def turnarounds(events: DataFrame) -> DataFrame:
    """Return each hospital arrival with the time until its unit was next available.

    ``micros`` is null if the unit never became available or was redispatched strictly in between.
    """
    tiebreaker = array_position(
        lit([DISPATCHED, AT_HOSPITAL, AVAILABLE]), col("event_type")
    )
    status_events = (
        _unit_events(events, DISPATCHED, AT_HOSPITAL, AVAILABLE)
        .select(
            "ambulance_id",
            "event_ts",
            "event_type",
            when(_is_event_type(AT_HOSPITAL), col("hospital")).alias("hospital"),
        )
        .distinct()
        .withColumn("step", tiebreaker)
    )
    with_next_events = Timeline("ambulance_id", "event_ts", ties=["step"]).scan(
        status_events,
        free_at=after(F.min, when(_is_event_type(AVAILABLE), col("event_ts"))),
        sent_at=after(F.min, when(_is_event_type(DISPATCHED), col("event_ts"))),
    )
    not_redispatched = isnull("sent_at") | (col("sent_at") >= col("free_at"))
    return with_next_events.filter(_is_event_type(AT_HOSPITAL)).select(
        "ambulance_id",
        "event_ts",
        "hospital",
        when(not_redispatched, micros_between("event_ts", "free_at")).alias("micros"),
    )


def turnaround_by_hospital(events: DataFrame) -> DataFrame:
    """Compute arrival counts and the median and p90 turnaround time for each hospital."""
    arrivals = checkpoint_df(turnarounds(events).select("hospital", "micros"))
    quantile_specs = {"median_turnaround_min": MEDIAN, "p90_turnaround_min": P90}
    quantiles = exact_quantiles(arrivals, "hospital", "micros", quantile_specs).toDF(
        "timed", *quantile_specs
    )
    counts = arrivals.groupBy("hospital").agg(
        count("*").alias("arrivals"), count("micros").alias("matched")
    )
    return counts.join(quantiles, equal_null("hospital", "timed"), "left").select(
        *counts.columns,
        *[(col(name) / MICROS_PER_MINUTE).alias(name) for name in quantile_specs]
    )


def peak_station_load(incidents: DataFrame, units: DataFrame) -> DataFrame:
    """Compute peak concurrent incidents per station and month, with the station's unit count.

    Concurrency is a running sum of starts (+1) and ends (-1), which avoids a self-join.
    """
    is_valid = isnotnull("station") & (col("ts_hospital") > col("ts_dispatch"))
    endpoints = incidents.filter(is_valid).select(
        "station", posexplode(array("ts_dispatch", "ts_hospital")).alias("is_end", "ts")
    )
    load_deltas = endpoints.groupBy("station", "ts").agg(
        count_if(col("is_end") == 0).alias("starts"),
        F.sum(1 - 2 * col("is_end")).alias("change"),
    )
    load = zeroifnull("earlier") + col("change")
    peaks = (
        Timeline("station", "ts")
        .scan(load_deltas, earlier=before(F.sum, col("change")))
        .filter(col("starts") > 0)
        .groupBy("station", utc_month("ts").alias("dispatch_month"))
        .agg(
            F.sum("starts").alias("dispatches"),
            F.max(load).alias("peak_load"),
            F.min(struct(-load, "ts"))["ts"].alias("peak_ts"),
        )
    )
    unit_counts = units.groupBy("station").agg(count("*").alias("units"))
    return peaks.join(unit_counts, "station", "left").fillna(0, ["units"])


def _is_event_type(event_type: str) -> Column:
    return col("event_type") == event_type


def _unit_events(events: DataFrame, *event_types: str) -> DataFrame:
    is_valid = (col("ambulance_id") != "") & isnotnull("event_ts")
    return events.filter(is_valid & col("event_type").isin(*event_types))


def _whole_periods(micros: Column, period: int) -> Column:
    return call_function("div", micros, lit(period))


def _micros_in_hour_of_day(until: Column) -> Column:
    """Return cumulative microseconds in the row's ``hour_of_day`` from the epoch to ``until``."""
    offset = until % MICROS_PER_DAY - col("hour_of_day") * MICROS_PER_HOUR
    partial_day_micros = least(greatest(offset, lit(0)), lit(MICROS_PER_HOUR))
    return _whole_periods(until, MICROS_PER_DAY) * MICROS_PER_HOUR + partial_day_micros
