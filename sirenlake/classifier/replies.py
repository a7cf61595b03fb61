"""Resolve logged model responses into one outcome and pair of predicted labels per request."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    get,
    least,
    lit,
    regexp_replace,
    struct,
    when,
)

from sirenlake.classifier.client import (
    FIRST_SERVER_ERROR,
    MAX_RATE_LIMIT_WAIT_SECONDS,
    MAX_ATTEMPTS,
    OK,
    RATE_LIMITED,
)
from sirenlake.functions.json_text import parse_strict_json_object
from sirenlake.functions.labels import (
    canonical_severity,
    canonical_type,
    strip_whitespace,
)
from sirenlake.operators.joins import BROADCAST_BYTES, measure

ANSWERED = "answered"
ERROR = "error"
NO_REPLY = "no_reply"
EXHAUSTED = "exhausted"

PREDICTION_COLUMNS = ("pred_type", "pred_severity")
ANSWER_SCHEMA = "struct<incident_type: string, severity: string>"
# Matches the Markdown code fences that models put around JSON.
CODE_FENCE_PATTERN = r"\A(?:```json)?(?:```)?|```\z"


def with_predictions(
    responses: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Replace ``reply_text`` with ``pred_type`` and ``pred_severity``, which are null if invalid.

    Replies usually have low cardinality, so distinct values are parsed once and joined back. If
    they exceed the broadcast threshold, every row is parsed directly instead.
    """
    replies = measure(responses.select("reply_text").distinct(), broadcast_bytes)
    if replies.is_broadcast:
        labelled = responses.join(
            broadcast(_parse_replies(replies.rows)), "reply_text", "left"
        )
    else:
        labelled = _parse_replies(responses)
    return labelled.drop("reply_text")


def resolve_outcomes(responses: DataFrame, key: str) -> DataFrame:
    """Apply the retry policy to each key's responses to determine its final outcome.

    Returns ``pred_type``, ``pred_severity``, ``outcome``, ``attempts`` and ``wait_seconds``.
    Attempts are deduplicated by keeping the lowest ``reply_id``. Using one ``min`` per attempt
    bounds the aggregation state to five responses per key, regardless of how many were logged.
    """
    status = col("http_status")
    backoff = F.pow(2.0, "attempt")
    retry_after = least(
        coalesce("retry_after", backoff), lit(MAX_RATE_LIMIT_WAIT_SECONDS)
    )
    delay = when(status == RATE_LIMITED, retry_after).when(
        status >= FIRST_SERVER_ERROR, backoff
    )
    response = struct(
        "reply_id", "http_status", delay.alias("wait"), *PREDICTION_COLUMNS
    )
    attempt_cols = [f"attempt_{i}" for i in range(MAX_ATTEMPTS)]
    attempt_aggs = [
        F.min(when(col("attempt") == i, response)).alias(c)
        for i, c in enumerate(attempt_cols)
    ]

    # Retries stop at the first null delay, which means a non-retryable or missing response.
    delays = [col(f"{c}.wait") for c in attempt_cols]
    terminal_attempts = [when(seconds.isNull(), i) for i, seconds in enumerate(delays)]
    retries = col("retries")
    last_response = col("last")
    succeeded = last_response["http_status"] == OK
    outcome = (
        when(retries == MAX_ATTEMPTS, EXHAUSTED)
        .when(last_response.isNull(), NO_REPLY)
        .when(succeeded, ANSWERED)
        .otherwise(ERROR)
    )
    total_delay = sum(
        when(retries > i, seconds).otherwise(0) for i, seconds in enumerate(delays)
    )
    return (
        with_predictions(responses)
        .groupBy(key)
        .agg(*attempt_aggs)
        .withColumn("retries", coalesce(*terminal_attempts, lit(MAX_ATTEMPTS)))
        .withColumn("last", get(array(*attempt_cols), retries))
        .select(
            key,
            *[
                when(succeeded, last_response[label]).alias(label)
                for label in PREDICTION_COLUMNS
            ],
            outcome.alias("outcome"),
            (retries + last_response.isNotNull().cast("long")).alias("attempts"),
            total_delay.alias("wait_seconds"),
        )
    )


def attach_outcomes(calls: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join calls to their resolved outcomes on ``incident_id``, defaulting to ``no_reply``."""
    joined = calls.join(
        resolve_outcomes(responses, "incident_id"), "incident_id", "left"
    )
    return joined.fillna({"outcome": NO_REPLY, "attempts": 0, "wait_seconds": 0.0})


def _parse_replies(df: DataFrame) -> DataFrame:
    json_text = strip_whitespace(
        regexp_replace(strip_whitespace("reply_text"), CODE_FENCE_PATTERN, "")
    )
    return (
        df.withColumn("_text", json_text)
        .withColumn(
            "_answer", parse_strict_json_object(col("_text"), ANSWER_SCHEMA, "severity")
        )
        .select(
            *df.columns,
            canonical_type("_answer.incident_type").alias("pred_type"),
            canonical_severity("_answer.severity").alias("pred_severity"),
        )
    )
