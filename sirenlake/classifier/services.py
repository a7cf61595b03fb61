"""Interchangeable classification services for the labelling jobs."""

import math
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema

from sirenlake.classifier import client
from sirenlake.classifier.prompt import DEFAULT_MODEL, build_chat_request, user_content
from sirenlake.classifier.replies import ANSWERED, attach_outcomes, resolve_outcomes
from sirenlake.learning.call_text import CallTextModel
from sirenlake.operators.joins import measure
from sirenlake.operators.ordering import split_evenly
from sirenlake.schemas import MODEL_RESPONSE, STRING, schema
from sirenlake.sources import storage
from sirenlake.sources.literals import create_literal_df

cloudpickle.register_pickle_by_value(client)

EXCHANGE_SCHEMA = schema(schema(text_sha256=STRING), MODEL_RESPONSE)
RESPONSE_LOG_SCHEMA = schema(EXCHANGE_SCHEMA, model=STRING, run=STRING)


class Service(Protocol):
    def classify(self, calls: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
        """Add the ``resolve_outcomes`` columns to rows with ``incident_id`` and ``call_text``."""


@dataclass(frozen=True)
class RecordedService:
    """Classifies calls offline from a log of recorded responses."""

    responses: DataFrame

    def classify(self, calls: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
        matched = self.responses.join(
            calls.select("incident_id"), "incident_id", "left_semi"
        )
        return attach_outcomes(calls, matched)


@dataclass(frozen=True)
class TrainedService:
    """Classifies calls in Spark with models trained on past incidents.

    The outcome is always ``answered``.
    """

    type_model: CallTextModel
    severity_model: CallTextModel

    def classify(self, calls: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
        with_pred_type = self.type_model.label(calls, "pred_type").drop("confidence")
        labelled = self.severity_model.label(with_pred_type, "pred_severity").drop(
            "confidence"
        )
        return labelled.withColumns(
            {
                "outcome": lit(ANSWERED),
                "attempts": lit(1).cast("long"),
                "wait_seconds": lit(0.0),
            }
        )


class ChatService(ABC):
    """Sends each distinct text to a chat model, unless a successful response is already logged.

    Texts are sent in chunks of ``texts_per_chunk``, each across ``connections`` tasks. A chunk's
    responses are appended to the log at ``log_path`` before the next is sent, so resuming an
    interrupted run resends at most one chunk. If ``log_path`` is unset, a temporary log is used.
    """

    connections: int
    texts_per_chunk: int
    log_path: str | None

    @abstractmethod
    def send(self, texts: DataFrame, model: str) -> DataFrame:
        """Send texts (``text_sha256``, quoted ``content``) and return ``EXCHANGE_SCHEMA`` rows."""

    def classify(self, calls: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
        spark = calls.sparkSession
        run_id = uuid.uuid4().hex
        path = self.log_path or storage.create_work_dir(spark, "responses")
        hashed = calls.withColumn(
            "text_sha256", sha2(coalesce("call_text", lit("")), 256)
        )
        texts = hashed.select(
            "text_sha256", user_content("call_text").alias("content")
        ).distinct()

        # Reuse a previous run's successful response where available; otherwise use the current run.
        successes = _read_log(spark, path, model).where(col("http_status") == client.OK)
        prior_runs = successes.groupBy("text_sha256").agg(F.min("run").alias("run"))
        texts = storage.stored(
            texts.join(prior_runs, "text_sha256", "left").fillna({"run": run_id})
        )
        pending = texts.where(col("run") == run_id)
        num_chunks = math.ceil(pending.count() / self.texts_per_chunk)
        for chunk in split_evenly(pending, num_chunks):
            responses = self.send(chunk.drop("run"), model)
            log_entries = responses.withColumns(
                {"model": lit(model), "run": lit(run_id)}
            )
            log_entries.write.parquet(path, mode="append")

        responses = _read_log(spark, path, model).join(
            texts, ["text_sha256", "run"], "left_semi"
        )
        outcomes = resolve_outcomes(
            responses.withColumn("reply_id", col("attempt")), "text_sha256"
        )
        return measure(outcomes).joined_to(hashed, ["text_sha256"]).drop("text_sha256")

    def _exchange(
        self,
        texts: DataFrame,
        model: str,
        get_client: Callable[[dict], client.RateLimitedClient],
    ) -> DataFrame:
        record_type = pa.struct(to_arrow_schema(EXCHANGE_SCHEMA))

        def send_batches(batches):
            for batch in batches:
                records = [
                    (row["text_sha256"], attempt, *response)
                    for row in batch.to_pylist()
                    for attempt, response in enumerate(
                        get_client(row).exchange(row["body"])
                    )
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))

        partitioned = texts.repartition(self.connections, "text_sha256")
        requests = partitioned.withColumn(
            "body", build_chat_request(col("content"), model)
        )
        return requests.drop("content").mapInArrow(send_batches, EXCHANGE_SCHEMA)


@dataclass(frozen=True)
class HostedService(ChatService):
    """Calls a hosted model, splitting ``requests_per_minute`` evenly across connections."""

    transport: client.Transport
    requests_per_minute: float
    connections: int = 8
    sleep: Callable[[float], None] = time.sleep
    log_path: str | None = None
    minutes_per_chunk: float = 5

    @property
    def texts_per_chunk(self) -> int:
        return math.ceil(self.requests_per_minute * self.minutes_per_chunk)

    def send(self, texts: DataFrame, model: str) -> DataFrame:
        interval = 60 * self.connections / self.requests_per_minute
        chat_client = client.RateLimitedClient(self.transport, interval, self.sleep)
        return self._exchange(texts, model, lambda request: chat_client)


@dataclass(frozen=True)
class ReplayedService(ChatService):
    """Runs the real client offline by replaying full recorded HTTP responses.

    ``exchanges`` are joined on the call text's ``text_sha256`` and deduplicated per attempt by
    keeping the lowest ``exchange_id``. There is no rate limit or sleeping, and all cores are used.
    """

    exchanges: DataFrame
    log_path: str | None = None
    texts_per_task: int = 1_000_000

    @property
    def connections(self) -> int:
        return self.exchanges.sparkSession.sparkContext.defaultParallelism

    @property
    def texts_per_chunk(self) -> int:
        return self.connections * self.texts_per_task

    def send(self, texts: DataFrame, model: str) -> DataFrame:
        response = struct(
            "exchange_id", "attempt", "http_status", "retry_after", "response_body"
        )
        recordings = (
            self.exchanges.where(col("attempt").between(0, client.MAX_ATTEMPTS - 1))
            .groupBy("text_sha256", "attempt")
            .agg(F.min(response).alias("response"))
            .groupBy("text_sha256")
            .agg(collect_list("response").alias("recording"))
        )

        def get_client(request: dict) -> client.RateLimitedClient:
            return client.RateLimitedClient(
                client.ReplayTransport(request["recording"]), 0, lambda _: None
            )

        return self._exchange(
            texts.join(recordings, "text_sha256", "left"), model, get_client
        )


def _read_log(spark: SparkSession, path: str, model: str) -> DataFrame:
    if not storage.exists(spark, path):
        return create_literal_df(spark, [], RESPONSE_LOG_SCHEMA)
    return (
        spark.read.schema(RESPONSE_LOG_SCHEMA)
        .parquet(path)
        .where(col("model") == model)
    )
