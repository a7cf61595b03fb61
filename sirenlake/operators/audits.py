"""Audit the raw event log for producer errors and late-arriving data.

The quality gate tolerates most of these issues. Each audit is a plain aggregation, so a skewed key,
such as a placeholder id that covers much of the log, is reduced map-side before the shuffle.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from sirenlake.functions.clock import MICROS_PER_SECOND, micros_between, utc_date
from sirenlake.functions.geo import SERVICE_AREA, Area
from sirenlake.operators.checks import AcceptedValues
from sirenlake.operators.joins import measure
from sirenlake.operators.quantiles import MEDIAN, exact_quantiles
from sirenlake.schemas import INCIDENT_ATTRIBUTES, STRING
from sirenlake.vocabulary import CALL, INCIDENT_TYPES, SEVERITIES, STAGES


def reopened_incidents(events: DataFrame) -> DataFrame:
    """Find incident ids with multiple calls.

    One distinct timestamp indicates a resend; more than one indicates an id collision.
    """
    calls = events.filter((col("event_type") == CALL) & isnotnull("incident_id"))
    call_counts = calls.groupBy("incident_id").agg(
        F.count("*").alias("occurrences"),
        count_distinct("event_ts").alias("distinct_times"),
    )
    return call_counts.filter(col("occurrences") > 1)


def null_counts(
    events: DataFrame, group_column: str, columns: Sequence[str]
) -> DataFrame:
    """Count the null values per group and column."""
    counts = events.groupBy(group_column).agg(
        F.count("*").alias("events"),
        *[count_if(isnull(name)).alias(name) for name in columns],
    )
    unpivoted = counts.unpivot(
        [group_column, "events"], list(columns), "column_name", "null_rows"
    )
    return unpivoted.select(group_column, "column_name", "events", "null_rows")


def unaccepted_values(
    events: DataFrame, accepted: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count the events for each non-null value outside its column's accepted values."""
    invalid_values = [
        AcceptedValues(column, values).stray() for column, values in accepted.items()
    ]
    exploded = events.select(
        posexplode(array(*invalid_values)).alias("column_no", "bad_value")
    ).dropna()
    column_name = get(lit(list(accepted)), "column_no").alias("column_name")
    return exploded.groupBy(column_name, "bad_value").agg(F.count("*").alias("events"))


def invalid_calls(events: DataFrame, area: Area = SERVICE_AREA) -> DataFrame:
    """Return the calls that fail the requirements for dispatch, with a flag per validation rule."""
    rules = {
        "bad_type": col("incident_type").isin(*INCIDENT_TYPES),
        "bad_severity": col("severity").isin(*SEVERITIES),
        "no_text": col("call_text") != "",
        "no_town": col("town") != "",
        "bad_position": area.contains(),
    }
    calls = events.filter(col("event_type") == CALL).select(
        "incident_id",
        "event_ts",
        *[(~is_valid.eqNullSafe(True)).alias(flag) for flag, is_valid in rules.items()],
    )
    return calls.filter(greatest(*rules))


def lifecycle_violations(events: DataFrame) -> DataFrame:
    """Return the incidents whose events are not exactly the five stages, once each and in time order."""
    is_stage = [col("event_type") == stage for stage in STAGES]
    counts = [count_if(condition) for condition in is_stage]
    timestamps = [when(condition, col("event_ts")) for condition in is_stage]
    out_of_order = [
        F.min(later) < F.max(earlier) for earlier, later in combinations(timestamps, 2)
    ]
    violations = {
        "missing_stages": sum((count == 0).cast("long") for count in counts),
        "repeated_stages": sum((count > 1).cast("long") for count in counts),
        "other_events": F.count("*") - sum(counts),
        "untimed_events": count_if(isnull("event_ts")),
    }
    incidents = (
        events.filter(col("incident_id") != "")
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("events"),
            *[count.alias(name) for name, count in violations.items()],
            greatest(lit(False), *out_of_order).alias("out_of_order"),
        )
    )
    return incidents.filter(col("out_of_order") | (greatest(*violations) > 0))


def attribute_conflicts(events: DataFrame) -> DataFrame:
    """Find the attributes that have conflicting values across an incident's events.

    A first pass aggregates each incident to the min and max hash of each attribute. Distinct values
    are counted only for the few incidents where those differ.
    """

    def to_attribute_struct(index: int, name: str) -> Column:
        is_text = INCIDENT_ATTRIBUTES[name].dataType == STRING
        return struct(
            lit(index).alias("attribute_no"),
            lit(col(name) if is_text else None).cast("string").alias("text"),
            lit(None if is_text else col(name)).cast("double").alias("number"),
        )

    attribute_structs = array(
        *[to_attribute_struct(*item) for item in enumerate(INCIDENT_ATTRIBUTES.names)]
    )
    attribute = get(lit(INCIDENT_ATTRIBUTES.names), "attribute_no")
    event_attributes = events.filter(isnotnull("incident_id")).select(
        "incident_id", *INCIDENT_ATTRIBUTES.names
    )
    hashes = [
        when(isnotnull(name), xxhash64(name)) for name in INCIDENT_ATTRIBUTES.names
    ]
    has_conflict = greatest(*[F.min(value) != F.max(value) for value in hashes]).alias(
        "disagrees"
    )
    conflicting_ids = (
        event_attributes.groupBy("incident_id")
        .agg(has_conflict)
        .filter("disagrees")
        .drop("disagrees")
    )
    return (
        measure(conflicting_ids)
        .joined_to(event_attributes, ["incident_id"])
        .select("incident_id", inline(attribute_structs))
        .filter(isnotnull("text") | isnotnull("number"))
        .groupBy("incident_id", "attribute_no", "text", "number")
        .count()
        .groupBy("incident_id", "attribute_no")
        .agg(F.count("*").alias("distinct_values"), F.sum("count").alias("events"))
        .filter(col("distinct_values") > 1)
        .select(
            "incident_id", attribute.alias("attribute"), "distinct_values", "events"
        )
    )


def arrival_lag(events: DataFrame) -> DataFrame:
    """Summarize the lag per arrival date, including how many earlier dates received late events."""
    arrivals = events.select(
        utc_date("kafka_ts").alias("arrival_date"),
        utc_date("event_ts").alias("event_date"),
        micros_between("event_ts", "kafka_ts").alias("lag"),
    )
    is_late = col("event_date") < col("arrival_date")
    event_count = col("size")
    counts = (
        arrivals.groupBy("arrival_date", "event_date")
        .agg(F.count("*").alias("size"), F.max("lag").alias("lag"))
        .groupBy("arrival_date")
        .agg(
            F.sum(event_count).alias("events"),
            F.sum(when(isnull("event_date"), event_count).otherwise(0)).alias(
                "undated"
            ),
            F.sum(when(is_late, event_count).otherwise(0)).alias("late_events"),
            count_if(is_late).alias("dates_reopened"),
            F.max("lag").alias("longest"),
        )
    )
    medians = exact_quantiles(arrivals, "arrival_date", "lag", {"median": MEDIAN})
    lag_seconds = {
        "median_lag_s": col("median") / MICROS_PER_SECOND,
        "max_lag_s": col("longest") / MICROS_PER_SECOND,
    }
    daily_stats = counts.join(medians, "arrival_date", "left")
    return daily_stats.withColumns(lag_seconds).drop("median", "longest")
