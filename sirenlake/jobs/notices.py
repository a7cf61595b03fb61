"""Notifications for response-time breaches and job failures."""

import json
import logging
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from sirenlake.operators import alerts
from sirenlake.schemas import LONG, STRING, TIMESTAMP, schema
from sirenlake.sources.literals import create_literal_df

log = logging.getLogger(__name__)

NOTIFICATION_SCHEMA = schema(run=STRING, task=STRING, message=STRING)
ALERT_SCHEMA = schema(towns=LONG, message=STRING)

Channel = Callable[[str], None]


@dataclass(frozen=True)
class Webhook:
    """A chat webhook that accepts a POST with a ``{"text": ...}`` payload."""

    url: str
    timeout_seconds: float = 15

    def __call__(self, message: str) -> None:
        body = json.dumps({"text": message}).encode()
        request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        urllib.request.urlopen(request, timeout=self.timeout_seconds).close()


@dataclass(frozen=True)
class Notifier:
    """Sends notifications to a table and an optional channel. Failures are logged, not raised."""

    spark: SparkSession
    table_path: str
    channel: Channel | None = None

    def notify(self, run_name: str, task_name: str, message: str) -> None:
        log.info("notice of task %s in run %s: %s", task_name, run_name, message)
        handlers = [lambda text: self._record(run_name, task_name, text), self.channel]
        for handler in filter(None, handlers):
            try:
                handler(message)
            except Exception:
                log.exception("could not deliver this notice: %s", message)

    def _record(self, *values: str) -> None:
        _append(
            create_literal_df(self.spark, [values], NOTIFICATION_SCHEMA),
            self.table_path,
        )


def raise_response_alert(
    coverage_df: DataFrame, alerts_path: str
) -> tuple[int, str | None]:
    """Append a coverage digest to the alerts table if any town breaches the thresholds.

    Returns the number of towns in breach and the alert message.
    """
    digest = alerts.alert_digest(alerts.response_alerts(coverage_df)).collect()
    _append(
        create_literal_df(coverage_df.sparkSession, digest, ALERT_SCHEMA), alerts_path
    )
    return tuple(digest[0]) if digest else (0, None)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(schema(ALERT_SCHEMA, raised_at=TIMESTAMP)).parquet(
        alerts_path
    )


def _append(df: DataFrame, path: str) -> None:
    df.withColumn("raised_at", current_timestamp()).write.parquet(path, mode="append")
