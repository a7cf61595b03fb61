"""Decode broker messages into events, encode events as messages, and validate payloads.

All operators except ``schema_drift`` are stateless and support both streaming and batch input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_entries,
    map_keys,
    nullif,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from sirenlake.functions.clock import utc_date
from sirenlake.functions.evaluation import with_pushdown_barrier
from sirenlake.functions.json_text import (
    iso_timestamp,
    to_json_line,
    parse_strict_json_object,
)
from sirenlake.schemas import (
    BOOLEAN,
    DOUBLE,
    EVENT,
    RAW_EVENT,
    REQUIRED_EVENT_FIELDS,
    STRING,
    TIMESTAMP,
    schema,
)
from sirenlake.vocabulary import ACCEPTED_VALUES

# Field types in the wire format, where the event timestamp is a string.
PAYLOAD_TYPES = {field.name: field.dataType for field in EVENT} | {"event_ts": STRING}

# Non-string JSON type -> (Spark type that parses only that type, regex for its first character).
JSON_TYPES = {
    "number": ("double", r"^[-\d]"),
    "boolean": ("boolean", "^[tf]"),
    "list": ("array<string>", r"^\["),
    "object": ("map<string, string>", r"^\{"),
}


def with_event_fields(
    df: DataFrame, payload_col: str, fields: Sequence[str] = tuple(EVENT.names)
) -> DataFrame:
    """Add event fields parsed from a JSON string column. Unparseable values become null."""
    json_schema = schema(
        **{name: PAYLOAD_TYPES[name] for name in (*REQUIRED_EVENT_FIELDS, *fields)}
    )
    event = parse_strict_json_object(
        col(payload_col), json_schema.simpleString(), "event_type"
    )
    return (
        df.withColumn("_event", event)
        .select(*df.columns, "_event.*")
        .withColumn("event_ts", iso_timestamp(col("event_ts")))
        .select(*df.columns, *fields)
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into a raw row, keeping the payload so bad records can be reprocessed."""
    payloads = messages.select(_payload_text().alias("raw_json"), "kafka_ts")
    events = with_event_fields(payloads, "raw_json")
    return events.withColumn("event_date", utc_date("event_ts")).select(RAW_EVENT.names)


def with_added_fields(raw_events: DataFrame, added_schema: StructType) -> DataFrame:
    """Add fields that are not in the event schema by reparsing the raw payloads.

    A field is null unless the payload is a complete JSON object containing it with the right type.
    """
    json_schema = schema(added_schema, event_type=STRING).simpleString()
    payload = parse_strict_json_object(col("raw_json"), json_schema, "event_type")
    added_cols = [col("_payload")[name].alias(name) for name in added_schema.names]
    return raw_events.withColumn("_payload", payload).select(
        *raw_events.columns, *added_cols
    )


def is_publishable() -> Column:
    """Return whether an event has all required fields and only accepted values. Never null."""
    is_valid = lit(True)
    for name in REQUIRED_EVENT_FIELDS:
        is_valid &= isnotnull(name)
    for name, accepted in ACCEPTED_VALUES.items():
        is_valid &= isnull(name) | col(name).isin(*accepted)
    return is_valid


def encode_events(events: DataFrame) -> DataFrame:
    """Encode events as messages, keyed by incident or else ambulance to co-locate related events."""
    key = coalesce(*[nullif(name, lit("")) for name in ("incident_id", "ambulance_id")])
    return events.select(
        key.cast("binary").alias("msg_key"),
        to_json_line(*EVENT.names).cast("binary").alias("msg_value"),
    )


def payload_violations(messages: DataFrame) -> DataFrame:
    """Return one row per message and field that violates the strict event schema.

    Decoding tolerates all of these violations, so this check is what exposes a faulty producer.
    """
    parsed_by_type = {
        json_type: _parse_payload_as(dtype)
        for json_type, (dtype, _) in JSON_TYPES.items()
    }
    payloads = _filter_suspect_payloads(messages).withColumns(
        {"payload": _parse_payload_as("string"), **parsed_by_type}
    )
    payload = col("payload")
    unknown_keys = array_except(json_object_keys("text"), lit(EVENT.names))
    violations = concat(
        transform(unknown_keys, lambda key: _violation_struct(key, lit("unknown_key"))),
        array(
            *[
                _violation_struct(lit(name), _field_violation(name))
                for name in EVENT.names
            ]
        ),
    )
    unparseable = array(_violation_struct(lit(""), lit("unparseable")))
    exploded = inline(when(payload.isNull(), unparseable).otherwise(violations))
    return payloads.select("msg_offset", exploded).filter(isnotnull("problem"))


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count payloads containing each key per event date, flagging unknown and absent fields."""
    payload = parse_strict_json_object(
        _payload_text(), "map<string, string>", "event_type"
    )
    # Use the last value of a duplicate key, consistent with decoding.
    ts_entries = F.filter(
        map_entries("payload"), lambda entry: entry["key"] == "event_ts"
    )
    event_date = utc_date(iso_timestamp(col("time")))
    # Producers emit few distinct key lists, so aggregating first leaves few rows to explode.
    key_lists = (
        messages.select(with_pushdown_barrier(payload).alias("payload"))
        .filter(isnotnull("payload"))
        .withColumn("time", try_element_at(ts_entries, lit(-1))["value"])
        .groupBy(event_date.alias("event_date"), map_keys("payload").alias("keys"))
        .count()
    )
    keys = key_lists.withColumn(
        "json_key", explode(array_union("keys", lit(EVENT.names)))
    )
    message_count = when(
        array_contains("keys", col("json_key")), col("count")
    ).otherwise(0)
    status = (
        when(~col("json_key").isin(EVENT.names), "unknown")
        .when(F.sum(message_count) > 0, "known")
        .otherwise("absent")
    )
    return keys.groupBy("event_date", "json_key").agg(
        status.alias("status"), F.sum(message_count).alias("messages")
    )


def _payload_text() -> Column:
    return col("msg_value").cast("string")


def _filter_suspect_payloads(messages: DataFrame) -> DataFrame:
    """Drop payloads that pass a cheap precheck, since full type checking parses each five times.

    A payload passes if it decodes to a publishable event with a non-null value for every key, and
    none of its string fields starts like a JSON number, boolean, array or object.
    """
    payloads = messages.select("msg_offset", _payload_text().alias("text"))
    non_null_count = sum(isnotnull(name).cast("int") for name in EVENT.names)
    first_chars = [
        substring(field.name, 1, 1) for field in EVENT if field.dataType == STRING
    ]
    passes_precheck = (
        is_publishable()
        & (non_null_count == size(json_object_keys("text")))
        & ~concat_ws("", *first_chars).rlike(r"[-\dtf\[{]")
    )
    checked = with_event_fields(payloads, "text").withColumn(
        "valid", with_pushdown_barrier(passes_precheck)
    )
    return checked.filter(~col("valid").eqNullSafe(True)).select(payloads.columns)


def _violation_struct(field: Column, problem: Column) -> Column:
    return struct(field.alias("field"), problem.alias("problem"))


def _parse_payload_as(dtype: str) -> Column:
    """Parse every event field in the payload as ``dtype``, giving null on a type mismatch."""
    fields_ddl = "".join(f"{name}: {dtype}, " for name in EVENT.names)
    return parse_strict_json_object(
        col("text"), f"struct<{fields_ddl}_seal: string>", "_seal"
    )


def _field_violation(name: str) -> Column:
    """Return the violation type for an event field's JSON value, or null if it is valid."""
    expected_type = EVENT[name].dataType
    value = col("payload")[name]
    matches_type = {
        json_type: value.rlike(prefix_pattern) & col(json_type)[name].isNotNull()
        for json_type, (_, prefix_pattern) in JSON_TYPES.items()
    }
    if expected_type in (DOUBLE, BOOLEAN):
        has_valid_type = matches_type[
            "number" if expected_type == DOUBLE else "boolean"
        ]
    else:
        has_valid_type = ~greatest(*matches_type.values())
    if expected_type == TIMESTAMP:
        has_valid_type &= iso_timestamp(value).isNotNull()

    problem = when(value.isNull(), "missing" if name in REQUIRED_EVENT_FIELDS else None)
    problem = problem.when(~has_valid_type, "wrong_type")
    if name in ACCEPTED_VALUES:
        problem = problem.when(~value.isin(*ACCEPTED_VALUES[name]), "bad_value")
    return problem
