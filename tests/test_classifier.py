"""Tests for classifier requests, the HTTP client and labelling jobs. Calls, replies and keys are fake."""

import io
import json
import urllib.error
import urllib.request
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PythonException

from sirenlake.classifier.client import ChatEndpoint, RateLimitedClient, Response
from sirenlake.classifier.replies import with_predictions
from sirenlake.classifier.services import HostedService, RecordedService
from sirenlake.errors import ClassificationError
from sirenlake.jobs import labelling
from sirenlake.plans import classification, classification_sql
from sirenlake.schemas import LABELLED_CALL, PREDICTION
from sirenlake.sources import files
from sirenlake.sources.recorded import load
from sirenlake.vocabulary import INCIDENT_TYPES, SEVERITIES
from tests.support import Stopped, connect_duckdb, collect_sorted_rows, table

MODEL_REPLY = '{"incident_type": "heart attack", "severity": "severe"}'


class SpyService:
    """Wraps ``RecordedService`` and records the incident IDs passed to each ``classify`` call."""

    def __init__(self, spark, data_dir):
        self.recorded = RecordedService(load(spark, data_dir, "model_replies"))
        self.asked = []

    def classify(self, calls_df, model):
        self.asked.append({row.incident_id for row in calls_df.collect()})
        return self.recorded.classify(calls_df, model)


def test_requests_include_full_call_text_and_all_labels(spark, any_dir):
    call_texts = dict(
        collect_sorted_rows(
            load(spark, any_dir, "incident_records"), "incident_id", "call_text"
        )
    )
    requests = classification.build_requests(spark, any_dir, "some-model").collect()

    assert len(requests) == len(call_texts)
    for incident_id, content, request in requests:
        body = json.loads(request)
        system, user = body.pop("messages")
        assert content == f'Call: "{call_texts[incident_id] or ""}"'
        assert (
            user == {"role": "user", "content": content} and system["role"] == "system"
        )
        assert all(label in system["content"] for label in INCIDENT_TYPES + SEVERITIES)
        assert body == {
            "model": "some-model",
            "temperature": 0,
            "max_tokens": 60,
            "response_format": {"type": "json_object"},
        }


@pytest.mark.parametrize("broadcast_bytes", [10**6, 0], ids=["looked up", "row by row"])
def test_reply_parsing_is_strict_but_allows_code_fences(spark, broadcast_bytes):
    cases = {
        MODEL_REPLY: ("cardiac", "critical"),
        f"\n```json\n{MODEL_REPLY}\n```\t": ("cardiac", "critical"),
        f"```json```{MODEL_REPLY}": ("cardiac", "critical"),
        f"```JSON\n{MODEL_REPLY}\n```": (None, None),
        f"{MODEL_REPLY}``````": (None, None),
        f"{MODEL_REPLY} Anything else?": (None, None),
        '{"incident_type": ["fall"], "severity": " Low"}': (None, "minor"),
        None: (None, None),
    }
    rows = [{"reply_id": i, "reply_text": text} for i, text in enumerate(cases)]
    parsed_df = with_predictions(table(spark, "model_replies", rows), broadcast_bytes)
    labels_df = parsed_df.orderBy("reply_id").select("pred_type", "pred_severity")
    assert labels_df.collect() == list(cases.values())


@pytest.mark.parametrize(
    ("script", "used", "waits"),
    [
        ([Response(200), Response(200)], 1, []),
        (
            [Response(429, 2.5), Response(429, 120), Response(429), Response(200)],
            4,
            [2.5, 30, 4],
        ),
        ([Response(503, 60)] * 6, 5, [1, 2, 4, 8, 16]),
        ([Response(500), Response(401), Response(200)], 2, [1]),
    ],
)
def test_client_follows_retry_policy(script, used, waits):
    delays = []
    client = RateLimitedClient(
        mock.Mock(side_effect=script), interval=0, sleep=delays.append
    )
    assert list(client.exchange("{}")) == script[:used]
    assert delays == waits


def test_client_respects_rate_limit_interval():
    delays = []
    responses = [Response(429, 0.0), Response(200)]
    list(
        RateLimitedClient(
            mock.Mock(side_effect=responses), interval=60, sleep=delays.append
        ).exchange("{}")
    )
    assert delays == pytest.approx([60, 60], abs=5)


def make_http_error(status: int, retry_after: str) -> urllib.error.HTTPError:
    return urllib.error.HTTPError("", status, "", {"Retry-After": retry_after}, None)


@pytest.mark.parametrize(
    ("outcome", "response"),
    [
        (
            {"choices": [{"message": {"content": MODEL_REPLY}}]},
            Response(200, None, MODEL_REPLY),
        ),
        ({"choices": []}, Response(200)),
        (make_http_error(429, "7"), Response(429, 7.0)),
        (make_http_error(503, "tomorrow"), Response(503)),
        (TimeoutError(), Response(599)),
    ],
)
def test_endpoint_maps_http_outcomes_to_responses(monkeypatch, outcome, response):
    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "Bearer made-up-key"
        if isinstance(outcome, Exception):
            raise outcome
        http_response = io.BytesIO(json.dumps(outcome).encode())
        http_response.status = 200
        return http_response

    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert ChatEndpoint("https://model.example/chat", "MODEL_KEY")("{}") == response


def test_hosted_service_deduplicates_requests_by_call_text(spark, tmp_path):
    request_log = tmp_path / "sent"
    responses = {
        'Call: "chest pain"': Response(200, None, MODEL_REPLY),
        'Call: "busy"': Response(429, 45.0),
        'Call: ""': Response(400),
    }

    def transport(body):
        content = json.loads(body)["messages"][1]["content"]
        with request_log.open("a") as log:
            log.write(f"{content}\n")
        return responses[content]

    call_texts = ["chest pain"] * 3 + ["busy", "", None]
    rows = [
        {"incident_id": str(i), "call_text": text} for i, text in enumerate(call_texts)
    ]
    service = HostedService(
        transport, requests_per_minute=1, connections=2, sleep=lambda _: None
    )
    labelled_df = service.classify(table(spark, LABELLED_CALL, rows))

    for _ in range(2):
        assert collect_sorted_rows(
            labelled_df, "outcome", "pred_type", "attempts", "wait_seconds"
        ) == [
            *[("answered", "cardiac", 1, 0.0)] * 3,
            *[("error", None, 1, 0.0)] * 2,
            ("exhausted", None, 5, 150.0),
        ]
    assert len(request_log.read_text().splitlines()) == 1 + 5 + 1


def test_interrupted_run_resends_at_most_one_chunk(spark, tmp_path):
    request_log = tmp_path / "sent"
    outage_flag = tmp_path / "outage"
    request_log.touch()
    outage_flag.touch()

    def transport(body):
        if outage_flag.exists() and len(request_log.read_text()) == 60:
            raise RuntimeError("stopped")
        with request_log.open("a") as log:
            log.write(".")
        return Response(200, None, MODEL_REPLY)

    service = HostedService(transport, 4, 1, lambda _: None, f"{tmp_path}/responses")
    rows = [{"incident_id": str(i), "call_text": f"call {i % 100}"} for i in range(200)]
    calls_df = table(spark, LABELLED_CALL, rows)
    with pytest.raises(PythonException, match="stopped"):
        service.classify(calls_df)
    outage_flag.unlink()

    assert (
        collect_sorted_rows(service.classify(calls_df), "outcome", "attempts")
        == [("answered", 1)] * 200
    )
    request_count = len(request_log.read_text())
    assert 100 <= request_count <= 100 + service.texts_per_chunk == 120
    service.classify(calls_df.limit(1), "another model")
    assert len(request_log.read_text()) == request_count + 1


def test_predictions_and_errors_are_written_even_when_errors_fail_the_job(
    spark, awkward_dir, tmp_path
):
    incidents_df = load(spark, awkward_dir, "incident_records")
    with pytest.raises(ClassificationError, match="refused"):
        service = SpyService(spark, awkward_dir)
        labelling.label_all(incidents_df, service, str(tmp_path), enforce=True)

    outcomes_df = spark.read.parquet(f"{tmp_path}/outcomes")
    predictions_df = files.read_csv(spark, f"{tmp_path}/predictions", PREDICTION)
    assert collect_sorted_rows(predictions_df) == collect_sorted_rows(
        outcomes_df, *PREDICTION.names
    )
    errors_df = spark.read.csv(f"{tmp_path}/errors", header=True)
    assert errors_df.count() == outcomes_df.filter("outcome = 'error'").count() > 0


def test_scored_sample_is_consistent_with_full_labelling(spark, any_dir):
    all_outcomes = (
        connect_duckdb(any_dir).sql(classification_sql.CALL_OUTCOMES).fetchall()
    )
    sample = sorted(classification.classify_sample_and_score(spark, any_dir).collect())

    assert [row.sample_no for row in sample] == list(
        range(1, min(100, len(all_outcomes)) + 1)
    )
    assert [row.incident_id for row in sample] == sorted(
        {row.incident_id for row in sample}
    )
    assert {row[1:8] for row in sample} <= {row[:7] for row in all_outcomes}
    for row in sample:
        assert row.parse_fails == sum(other.pred_type is None for other in sample)
        correct_rows = [
            other
            for other in sample
            if other.incident_type == (other.pred_type or "none")
        ]
        assert row.type_accuracy == len(correct_rows) / len(sample)


def test_evaluation_classifies_sample_once_and_writes_report(
    spark, awkward_dir, tmp_path
):
    service = SpyService(spark, awkward_dir)
    incidents_df = load(spark, awkward_dir, "incident_records")
    evaluation = labelling.evaluate_sample(
        incidents_df, service, str(tmp_path), limit=60, model="trial"
    )

    assert [len(ids) for ids in service.asked] == [60]
    report = Path(tmp_path, "report.md").read_text()
    assert "trial" in report and f"{evaluation.overall.type_accuracy:.1%}" in report
    assert (
        len(evaluation.confusions) == 5
        and "| place | truth | predicted | calls |" in report
    )


def test_label_pending_skips_already_answered_incidents(spark, awkward_dir, tmp_path):
    service = SpyService(spark, awkward_dir)
    incidents_df = load(spark, awkward_dir, "incident_records")
    assert [
        labelling.label_pending(incidents_df, service, str(tmp_path)) for _ in "ab"
    ] == [1, 2]

    predictions = labelling.predictions_table(spark, str(tmp_path)).read().collect()
    unanswered_ids = {
        row.incident_id for row in predictions if row.outcome != "answered"
    }
    assert service.asked == [{row.incident_id for row in predictions}, unanswered_ids]
    assert 0 < len(unanswered_ids) < len(predictions) == 300


def test_label_pending_resumes_from_committed_batches_after_crash(
    spark, awkward_dir, tmp_path
):
    class CrashOnLastBatchService(SpyService):
        def classify(self, calls_df, model):
            if len(self.asked) == 2:
                raise Stopped
            return super().classify(calls_df, model)

    incidents_df = load(spark, awkward_dir, "incident_records")
    crashing_service = CrashOnLastBatchService(spark, awkward_dir)
    resumed_service = SpyService(spark, awkward_dir)
    with pytest.raises(Stopped):
        labelling.label_pending(
            incidents_df, crashing_service, str(tmp_path), incidents_per_commit=100
        )

    assert labelling.label_pending(incidents_df, resumed_service, str(tmp_path)) == 1
    assert sum(map(len, crashing_service.asked + resumed_service.asked)) == 300
    predictions_df = labelling.predictions_table(spark, str(tmp_path)).read()
    assert (
        collect_sorted_rows(predictions_df, "last_run", "submissions") == [(1, 1)] * 300
    )
