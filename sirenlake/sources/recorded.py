"""The recorded dispatch tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from sirenlake import schemas
from sirenlake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    schema,
)

SCHEMAS = {
    "dispatch_messages": schemas.MESSAGE,
    "dispatch_events": schema(schemas.EVENT, kafka_ts=TIMESTAMP),
    "incident_records": schemas.INCIDENT_RECORD,
    "model_replies": schema(
        schema(reply_id=LONG, incident_id=STRING), schemas.MODEL_RESPONSE
    ),
    "model_exchanges": schema(
        exchange_id=LONG,
        attempt=INT,
        text_sha256=STRING,
        http_status=INT,
        retry_after=DOUBLE,
        response_body=STRING,
    ),
    "waiting_calls": schema(
        call_id=LONG,
        call_ts=TIMESTAMP,
        town=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        call_text=STRING,
        is_raining=BOOLEAN,
    ),
    "fleet_units": schema(
        ambulance_id=STRING,
        station=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
        free_at=TIMESTAMP,
        list_no=LONG,
    ),
    "towns": schema(town=STRING, lat=DOUBLE, lon=DOUBLE, incident_weight=DOUBLE),
    "stations": schema(
        station=STRING, short_code=STRING, lat=DOUBLE, lon=DOUBLE, ambulance_count=INT
    ),
    "hospitals": schema(hospital=STRING, lat=DOUBLE, lon=DOUBLE, list_no=LONG),
    "candidate_sites": schema(site_id=LONG, site_name=STRING, lat=DOUBLE, lon=DOUBLE),
    "daily_weather": schema(weather_date=DATE, is_raining=BOOLEAN),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a recorded table. The explicit schema avoids a job to infer it from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
