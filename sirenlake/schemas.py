"""Schemas of the tables shared between jobs."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sirenlake.vocabulary import STAGE_TIMESTAMP_COLUMNS

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Maps each incident duration column to its (start, end) timestamp columns.
DURATIONS = {
    "minutes_to_dispatch": ("ts_call", "ts_dispatch"),
    "minutes_to_scene": ("ts_call", "ts_scene"),
    "minutes_on_scene": ("ts_scene", "ts_depart"),
    "minutes_to_hospital": ("ts_depart", "ts_hospital"),
    "total_minutes": ("ts_call", "ts_hospital"),
}

INCIDENT_ATTRIBUTES = schema(
    town=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    incident_type=STRING,
    severity=STRING,
    call_text=STRING,
    is_raining=BOOLEAN,
    ambulance_id=STRING,
    station=STRING,
    hospital=STRING,
)
STAGE_TIMESTAMPS = schema(**dict.fromkeys(STAGE_TIMESTAMP_COLUMNS.values(), TIMESTAMP))

MESSAGE = schema(msg_offset=LONG, msg_key=BINARY, msg_value=BINARY, kafka_ts=TIMESTAMP)

EVENT = schema(
    schema(event_type=STRING, event_ts=TIMESTAMP, incident_id=STRING),
    INCIDENT_ATTRIBUTES,
)
REQUIRED_EVENT_FIELDS = ("event_type", "event_ts")
RAW_EVENT = schema(EVENT, raw_json=STRING, kafka_ts=TIMESTAMP, event_date=DATE)

INCIDENT_RECORD = schema(
    schema(incident_id=STRING), INCIDENT_ATTRIBUTES, STAGE_TIMESTAMPS
)
INCIDENT = schema(INCIDENT_RECORD, **dict.fromkeys(DURATIONS, DOUBLE), event_date=DATE)
INCIDENT_MINIMA = schema(
    schema(incident_id=STRING),
    schema(
        **{
            field.name: schema(sent=LONG, value=field.dataType)
            for field in INCIDENT_ATTRIBUTES
        }
    ),
    STAGE_TIMESTAMPS,
)

LABELLED_CALL = schema(
    incident_id=STRING,
    call_text=STRING,
    incident_type=STRING,
    severity=STRING,
    town=STRING,
)
PREDICTION = schema(LABELLED_CALL, pred_type=STRING, pred_severity=STRING)
MODEL_RESPONSE = schema(
    attempt=INT, http_status=INT, retry_after=DOUBLE, reply_text=STRING
)
