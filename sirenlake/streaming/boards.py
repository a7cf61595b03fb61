"""Live tables for the dispatch room. All of them handle late and duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    median,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from sirenlake.functions.clock import minutes_between, utc_date, seconds_between
from sirenlake.functions.rounding import hundredths, percent, rounded_ratio
from sirenlake.operators.alerts import THRESHOLDS
from sirenlake.operators.incidents import is_clean, stage_time, stage_times
from sirenlake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    EVENT,
    LONG,
    STRING,
    STAGE_TIMESTAMPS,
    TIMESTAMP,
    schema,
)
from sirenlake.session import run_concurrently
from sirenlake.sources.versioned import VersionedTable, upsert_by_key, sum_by_key
from sirenlake.streaming.live_table import LiveTable
from sirenlake.streaming.repeats import deduplicate_stream
from sirenlake.vocabulary import (
    AVAILABLE,
    CALL,
    CRITICAL,
    ON_SCENE,
    RESPONSE_TARGET_MINUTES,
    STAGES,
)


class DistinctEvents(LiveTable):
    """Deduplicated events. Duplicates are dropped no matter how late they arrive."""

    INPUTS = EVENT.names

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, EVENT)

    def changes(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.select(EVENT.names))


class IncidentBoard(LiveTable):
    """Current stage timestamps and status (open, clean or rejected) for each incident."""

    INPUTS = ("event_type", "event_ts", "incident_id")
    SCHEMA = schema(schema(incident_id=STRING), STAGE_TIMESTAMPS, status=STRING)

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, self.SCHEMA, upsert_by_key("incident_id")
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        is_incomplete = greatest(*map(isnull, STAGE_TIMESTAMPS.names))
        status = (
            when(is_incomplete, "open").when(is_clean(), "clean").otherwise("rejected")
        )
        return stage_times(stream).withColumn("status", status)


class CallWindows(LiveTable):
    """Call counts per town over a one-hour sliding window.

    Each call is counted once, and counts as critical if any of its duplicates is critical.
    """

    INPUTS = ("event_type", "event_ts", "incident_id", "town", "severity")
    SCHEMA = schema(
        town=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        calls=LONG,
        critical_calls=LONG,
    )
    LENGTH = "60 minutes"
    SLIDE = "15 minutes"

    @property
    def table(self) -> VersionedTable:
        merge = sum_by_key("town", "window_start", "window_end")
        return VersionedTable(self.spark, self.path, self.SCHEMA, merge)

    def changes(self, stream: DataFrame) -> DataFrame:
        key_columns = ["incident_id", "event_ts", "town"]
        calls = stream.filter(col("event_type") == CALL).dropna(subset=key_columns)
        metrics = when(col("severity") == CRITICAL, lit(["calls", "critical_calls"]))
        metric = explode(metrics.otherwise(lit(["calls"]))).alias("tally")
        return deduplicate_stream(calls.select(*key_columns, metric))

    def store(self, changes: DataFrame, batch_id: int) -> None:
        increments = changes.groupBy(
            "town", window("event_ts", self.LENGTH, self.SLIDE)
        ).agg(
            count_if(col("tally") == "calls").alias("calls"),
            count_if(col("tally") == "critical_calls").alias("critical_calls"),
        )
        window_bounds = {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
        }
        self.table.update(increments.withColumns(window_bounds), batch_id)


class FleetBoard(LiveTable):
    """Latest status per ambulance by event time, so late events never overwrite newer ones."""

    INPUTS = ("event_type", "event_ts", "incident_id", "ambulance_id", "station")
    SCHEMA = schema(
        ambulance_id=STRING,
        last_event=STRING,
        last_ts=TIMESTAMP,
        incident_id=STRING,
        station=STRING,
        available=BOOLEAN,
    )
    # Timestamp ties are broken in favor of the event that comes later in the dispatch cycle.
    CYCLE = (AVAILABLE, *STAGES[1:])

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, self.SCHEMA, upsert_by_key("ambulance_id")
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        step = array_position(lit(list(self.CYCLE)), col("event_type"))
        event_struct = struct(
            col("event_ts").alias("last_ts"),
            step.alias("step"),
            "incident_id",
            "station",
            col("event_type").alias("last_event"),
        )
        return (
            stream.filter(
                (step > 0) & isnotnull("event_ts") & (col("ambulance_id") != "")
            )
            .groupBy("ambulance_id")
            .agg(F.max(event_struct).alias("latest"))
            .select("ambulance_id", "latest.*")
            .withColumn("available", col("last_event") == AVAILABLE)
        )


class TownAlerts(LiveTable):
    """Daily response metrics and threshold alerts per town, from a stream of closed incidents.

    The state for each town and date holds a count per distinct response time, so the median is
    exact. Incidents are deduplicated by ID, keeping the first version seen. A file stream treats
    the files of a rebuilt or merged incident table as new input, so this ensures that only new
    incidents are added.
    """

    INPUTS = ("incident_id", "town", "ts_call", "ts_scene")
    SCHEMA = schema(
        town=STRING,
        call_date=DATE,
        incidents=LONG,
        median_response_min=DOUBLE,
        pct_over_15min=DOUBLE,
        alert=BOOLEAN,
    )

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.path, self.SCHEMA, upsert_by_key("town", "call_date")
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        response_minutes = minutes_between("ts_call", "ts_scene")
        late_count = count_if(response_minutes > RESPONSE_TARGET_MINUTES)
        doubled_median = median(hundredths(response_minutes)) * 2
        return (
            stream.select(*self.INPUTS)
            .dropDuplicates(["incident_id"])
            .groupBy("town", utc_date("ts_call").alias("call_date"))
            .agg(
                count("*").alias("incidents"),
                rounded_ratio(doubled_median, lit(200)).alias("median_response_min"),
                percent(late_count, count("*")).alias("pct_over_15min"),
            )
            .withColumn("alert", THRESHOLDS.breached())
        )


class ResponseBreaches(LiveTable):
    """Calls that breached the response target, with either a late arrival or no arrival yet.

    A call can become overdue without receiving a new event, when the stream's clock (its maximum
    event time) advances. Each batch therefore also re-evaluates a watch list of the calls that were
    still pending and within the target after the previous batch. The watch list also persists the
    clock between batches.
    """

    INPUTS = ("event_type", "event_ts", "incident_id")
    SCHEMA = schema(
        incident_id=STRING,
        breach=STRING,
        ts_call=TIMESTAMP,
        ts_scene=TIMESTAMP,
        response_seconds=LONG,
    )
    WATCHED = schema(
        incident_id=STRING, ts_call=TIMESTAMP, ts_scene=TIMESTAMP, clock=TIMESTAMP
    )
    TARGET_SECONDS = RESPONSE_TARGET_MINUTES * 60

    @property
    def table(self) -> VersionedTable:
        merge = upsert_by_key("incident_id")
        return VersionedTable(
            self.spark, self.path, self.SCHEMA, merge, deleted_if_null="breach"
        )

    @property
    def watch_list(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/watch_list", self.WATCHED, fan_in=None
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        # Keep events with a null incident_id as one group, because they also advance the clock.
        return stream.groupBy("incident_id").agg(
            stage_time(CALL), stage_time(ON_SCENE), F.max("event_ts").alias("clock")
        )

    def store(self, changes: DataFrame, batch_id: int) -> None:
        incidents = (
            changes.unionByName(self.watch_list.read_version(batch_id - 1))
            .groupBy("incident_id")
            .agg(F.min("ts_call"), F.min("ts_scene"), F.max("clock"))
            .toDF(*self.WATCHED.names)
            .persist()
        )
        try:
            self._judge(incidents, batch_id)
        finally:
            incidents.unpersist()

    def _judge(self, incidents: DataFrame, batch_id: int) -> None:
        max_event_micros = incidents.agg(F.max(unix_micros("clock"))).first()[0]
        max_event_ts = timestamp_micros(lit(max_event_micros).cast("long"))
        wait_seconds = seconds_between("ts_call", coalesce("ts_scene", max_event_ts))
        breach_type = when(isnull("ts_scene"), "no_arrival").otherwise("late")
        calls = incidents.dropna(subset=["incident_id", "ts_call"]).withColumns(
            {
                "breach": when(wait_seconds > self.TARGET_SECONDS, breach_type),
                "response_seconds": seconds_between("ts_call", "ts_scene"),
            }
        )
        clock_df = incidents.sparkSession.range(0, 1, 1, 1).select(
            max_event_ts.alias("clock")
        )
        pending_calls = calls.filter(isnull("ts_scene") & isnull("breach"))
        watch_list_df = pending_calls.unionByName(clock_df, allowMissingColumns=True)
        run_concurrently(
            incidents.sparkSession,
            lambda: self.table.update(calls, batch_id),
            lambda: self.watch_list.update(watch_list_df, batch_id),
        )
