"""Travel estimates and routing between stations, incident scenes and hospitals."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    struct,
    when,
)

from sirenlake.functions import driving
from sirenlake.functions.clock import MICROS_PER_MINUTE, micros_between, seconds_between
from sirenlake.functions.geo import SERVICE_AREA, Area, km_from
from sirenlake.functions.rounding import percent
from sirenlake.operators.joins import salted_join
from sirenlake.operators.ordering import Timeline, after, before
from sirenlake.operators.proximity import find_candidate_locations, nearest_site
from sirenlake.sources.storage import checkpoint_df

CALL_HANDLING = dt.timedelta(seconds=150)


def travel_estimates(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the estimated and actual travel time from station to scene for each incident.

    The join has no hint: Spark broadcasts the stations if their stored size allows it.
    """
    origins = stations.select("station", struct("lat", "lon").alias("origin"))
    trips = incidents.join(origins, "station", "left").withColumns(
        {"km": km_from(F.col("origin")), "speed_kmh": driving.speed_kmh("ts_dispatch")}
    )
    return trips.select(
        "incident_id",
        "km",
        (F.col("km") * driving.ROAD_FACTOR).alias("road_km"),
        "speed_kmh",
        driving.driving_minutes(F.col("km"), F.col("speed_kmh")).alias(
            "estimated_minutes"
        ),
        (seconds_between("ts_dispatch", "ts_scene") / 60).alias("actual_minutes"),
    )


def nearest_hospital(incidents: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Find each incident's nearest hospital and whether it was used. ``list_no`` breaks ties."""
    matched = nearest_site(
        incidents.select("incident_id", "hospital", "lat", "lon"),
        hospitals.select("list_no", "hospital", "lat", "lon"),
    )
    return matched.select(
        "incident_id",
        F.col("site.hospital").alias("nearest_hospital"),
        "km",
        (F.col("hospital") == F.col("site.hospital")).alias("taken_to_nearest"),
    )


def hospital_bypass(
    incidents: DataFrame, hospitals: DataFrame, area: Area = SERVICE_AREA
) -> DataFrame:
    """Compute how often each hospital was the nearest but was bypassed for a more distant one.

    A high bypass rate suggests a hospital is at capacity or lacks services needed locally.
    Coordinates outside ``area`` are excluded as invalid. Patients whose hospital is null or
    unlisted are counted as ``destination_unknown`` and excluded from the rate.
    """
    destinations = hospitals.select(
        "hospital", struct("lat", "lon").alias("destination")
    )
    trips = incidents.filter(area.contains()).join(destinations, "hospital", "left")
    detours = nearest_site(
        trips, hospitals.select("list_no", "hospital", "lat", "lon")
    ).select(
        "site.hospital", (km_from(F.col("destination")) - F.col("km")).alias("extra_km")
    )
    is_bypassed = F.col("extra_km") > 0
    stats = detours.groupBy("hospital").agg(
        count("*").alias("nearest_to"),
        count_if(isnull("extra_km")).alias("destination_unknown"),
        count_if(is_bypassed).alias("bypassed"),
        percent(count_if(is_bypassed), count("extra_km")).alias("bypassed_pct"),
        avg(when(is_bypassed, F.col("extra_km"))).alias("avg_extra_km"),
    )
    all_hospitals = hospitals.select("hospital").join(stats, "hospital", "left")
    return all_hospitals.fillna(0, ["nearest_to", "destination_unknown", "bypassed"])


def earliest_arrival(
    calls: DataFrame, units: DataFrame, handling_time: dt.timedelta = CALL_HANDLING
) -> DataFrame:
    """Find the unit with the earliest ETA for each call independently. ``list_no`` breaks ties.

    Call volume and fleet size both grow, so a cross join is avoided. Units at the same location form
    a depot. A coarse-to-fine search narrows each call to the few depots that could hold its best
    unit, and each depot contributes at most four candidates.
    """
    valid_calls = calls.dropna(subset=["lat", "lon"]).select(
        "call_id",
        "call_ts",
        "lat",
        "lon",
        "is_raining",
        (F.col("call_ts") + handling_time).alias("ts"),
    )
    candidates = _find_candidate_units(
        checkpoint_df(_find_candidate_depots(valid_calls, units)), units
    )
    dispatch_ts = greatest("ts", "unit.free_at")
    assignment = struct(
        _eta_minutes(dispatch_ts, F.col("km")).alias("eta_minutes"),
        "unit.list_no",
        "unit.ambulance_id",
        "unit.station",
        dispatch_ts.alias("dispatch_ts"),
    )
    best_units = candidates.groupBy("call_id").agg(F.min(assignment).alias("best"))
    return calls.join(best_units, "call_id", "left").select(
        "call_id",
        "best.ambulance_id",
        "best.station",
        "best.dispatch_ts",
        "best.eta_minutes",
    )


def _eta_minutes(
    dispatch_ts: Column, km: Column, dry_kmh: float | None = None
) -> Column:
    speed = (
        dry_kmh * driving.weather_factor()
        if dry_kmh
        else driving.speed_kmh(dispatch_ts)
    )
    wait_minutes = micros_between("call_ts", dispatch_ts) / MICROS_PER_MINUTE
    return wait_minutes + driving.driving_minutes(km, speed)


def _find_candidate_depots(calls: DataFrame, units: DataFrame) -> DataFrame:
    """Pair each call with the depots that could hold its best unit.

    A unit departs as soon as it is available, and a later departure can arrive first in lighter
    traffic. Each search cube is therefore summarized by its earliest and latest ``free_at`` per
    traffic condition. Many units can tie at the minimum travel time for a nearby call, so the cost
    includes ``list_no`` as a tie-breaker.
    """
    unit_speed = driving.dry_speed_kmh("free_at")
    free_times = [
        when(unit_speed == speed, F.col("free_at")) for speed in driving.DRY_SPEEDS
    ]
    periods = [
        struct(F.min(col).alias("first"), F.max(col).alias("last"))
        for col in free_times
    ]
    summary_agg = struct(
        F.min("free_at").alias("first_free"),
        F.min(struct("list_no", "free_at")).alias("first_listed"),
        F.max("list_no").alias("last_list_no"),
        array(*periods).alias("periods"),
    )
    ts, summary = F.col("ts"), F.col("summary")
    period_by_speed = {
        speed: summary["periods"][i] for i, speed in enumerate(driving.DRY_SPEEDS)
    }

    def cost(eta: Column, list_no: Column) -> Column:
        return struct(eta.alias("eta"), list_no.alias("list_no"))

    def min_eta(km: Column, get_dispatch_ts: Callable[[Column], Column]) -> Column:
        delayed_etas = [
            when(period["last"] > ts, _eta_minutes(get_dispatch_ts(period), km, speed))
            for speed, period in period_by_speed.items()
        ]
        return least(
            when(summary["first_free"] <= ts, _eta_minutes(ts, km)), *delayed_etas
        )

    def lower_bound(km: Column) -> Column:
        eta = min_eta(km, lambda period: greatest(ts, period["first"]))
        return cost(eta, summary["first_listed"]["list_no"])

    def upper_bound(km: Column) -> Column:
        eta = min_eta(
            km, lambda p: when(p["first"] > ts, p["first"]).otherwise(p["last"])
        )
        first_unit = summary["first_listed"]
        first_unit_eta = _eta_minutes(greatest(ts, first_unit["free_at"]), km)
        return least(
            cost(eta, summary["last_list_no"]),
            cost(first_unit_eta, first_unit["list_no"]),
        )

    depots = find_candidate_locations(
        calls, ["call_id"], units, summary_agg, lower_bound, upper_bound
    )
    return depots.withColumns(
        {"depot": F.col("place"), "km": km_from(F.col("place"))}
    ).select("depot", "ts", "call_id", "call_ts", "is_raining", "km")


def _find_candidate_units(requests: DataFrame, units: DataFrame) -> DataFrame:
    """Return one row per call, depot and candidate ``unit`` at that depot.

    Available units would all depart immediately, so only the one with the lowest ``list_no`` is
    kept. Among busy units, only the next available in each of the three traffic conditions can
    arrive first.
    """
    join_keys = ["depot", "ts"]
    availability = units.select(
        struct("lat", "lon").alias("depot"),
        F.col("free_at").alias("ts"),
        struct("list_no", "ambulance_id", "station", "free_at").alias("unit"),
    )
    depot_events = (
        availability.unionByName(requests.select(join_keys), allowMissingColumns=True)
        .groupBy(join_keys)
        .agg(F.min("unit").alias("unit"))
    )
    unit_speed = driving.dry_speed_kmh("unit.free_at")
    next_available = {
        f"next_{i}": after(F.min, when(unit_speed == speed, struct("ts", "unit")))
        for i, speed in enumerate(driving.DRY_SPEEDS)
    }
    candidate_units = array(
        least("idle", "unit"), *[f"{name}.unit" for name in next_available]
    )
    candidates = (
        Timeline(*join_keys)
        .scan(depot_events, idle=before(F.min, F.col("unit")), **next_available)
        .select(*join_keys, array_compact(candidate_units).alias("units"))
    )
    return salted_join(requests, candidates, join_keys).withColumn(
        "unit", explode("units")
    )
