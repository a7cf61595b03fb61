"""Message topics backed by Kafka or emulated with a directory of Parquet files.

Both produce ``schemas.MESSAGE`` rows and accept rows with binary ``msg_key`` and ``msg_value``.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from sirenlake.schemas import MESSAGE
from sirenlake.sources.lake import read_parquet_stream

KAFKA_SCHEME = "kafka://"


class Topic(Protocol):
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    def publish(self, messages: DataFrame) -> None:
        """Append messages to the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath."""

    bootstrap_servers: str
    name: str
    messages_per_batch: int = 1_000_000_000

    def subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Messages are keyed, so a hot key skews one Kafka partition; split it across tasks.
            "maxRecordsPerPartition": "1000000",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
        }

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.subscription())
        )

    def publish(self, messages: DataFrame) -> None:
        sink_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
        }
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", **sink_options
        )


@dataclass(frozen=True)
class DirectoryTopic:
    """A Parquet-backed topic. A missing ``kafka_ts`` column defaults to the publish time."""

    path: str

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return read_parquet_stream(spark, self.path, MESSAGE)

    def publish(self, messages: DataFrame) -> None:
        if "kafka_ts" not in messages.columns:
            messages = messages.withColumn("kafka_ts", current_timestamp())
        messages.write.parquet(self.path, mode="append")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(self.path)


def resolve_topic(uri: str) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port/name``, otherwise a ``DirectoryTopic``."""
    if not uri.startswith(KAFKA_SCHEME):
        return DirectoryTopic(uri)
    servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {uri}")
    return KafkaTopic(servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select("offset", "key", "value", "timestamp").toDF(*MESSAGE.names)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select("msg_key", "msg_value").toDF("key", "value")
