"""Fleet queries for routing, utilization and dispatch selection."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sirenlake.operators import fleet, routing
from sirenlake.plans.inputs import load_events, load_incidents
from sirenlake.sources.recorded import load


def expand_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the station plan into one row per ambulance."""
    return fleet.expand_fleet(load(spark, data_dir, "stations"))


def double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dispatches of units not reported available since their previous dispatch."""
    return fleet.double_bookings(load_events(spark, data_dir))


def on_scene_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each incident's on-scene time with the expected range for its severity."""
    return fleet.on_scene_norms(load_incidents(spark, data_dir))


def fleet_utilization(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2025, 2, 1),
    end_date: dt.date = dt.date(2025, 6, 1),
) -> DataFrame:
    """Compute the percentage of time units are busy, by station and hour of day."""
    units = load(spark, data_dir, "fleet_units")
    return fleet.fleet_utilization(
        load_events(spark, data_dir), units, start_date, end_date
    )


def unit_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from hospital arrival to unit availability, by hospital."""
    return fleet.turnaround_by_hospital(load_events(spark, data_dir))


def peak_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent incidents per station and month."""
    incidents = load(spark, data_dir, "incident_records")
    return fleet.peak_station_load(incidents, load(spark, data_dir, "fleet_units"))


def travel_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and actual travel times from station to scene."""
    incidents = load(spark, data_dir, "incident_records")
    return routing.travel_estimates(incidents, load(spark, data_dir, "stations"))


def nearest_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each incident's nearest hospital and flag whether the patient was taken there."""
    incidents = load(spark, data_dir, "incident_records")
    return routing.nearest_hospital(incidents, load(spark, data_dir, "hospitals"))


def hospital_bypass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's bypass rate and the average extra distance per bypass."""
    incidents = load(spark, data_dir, "incident_records")
    return routing.hospital_bypass(incidents, load(spark, data_dir, "hospitals"))


def earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the unit with the earliest ETA for each waiting call."""
    calls = load(spark, data_dir, "waiting_calls")
    return routing.earliest_arrival(calls, load(spark, data_dir, "fleet_units"))
