"""Jobs that submit calls to a classification service and persist the predictions."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, zeroifnull

from sirenlake.classifier import scoring
from sirenlake.classifier.prompt import DEFAULT_MODEL
from sirenlake.classifier.replies import ANSWERED, ERROR
from sirenlake.classifier.services import Service
from sirenlake.errors import ClassificationError
from sirenlake.operators.ordering import split_evenly
from sirenlake.operators.sampling import seeded_sample
from sirenlake.schemas import LABELLED_CALL, LONG, PREDICTION, STRING, schema
from sirenlake.session import run_concurrently
from sirenlake.sources import files, lake, storage
from sirenlake.sources.versioned import VersionedTable, upsert_by_key

log = logging.getLogger(__name__)

STORED_PREDICTION_SCHEMA = schema(
    incident_id=STRING,
    outcome=STRING,
    pred_type=STRING,
    pred_severity=STRING,
    first_run=LONG,
    last_run=LONG,
    submissions=LONG,
)

# Scheduled runs commit results in batches of this size. A service may scan its log once per batch,
# so the number of batches is capped and larger runs use larger batches instead.
INCIDENTS_PER_COMMIT = 100_000
MAX_COMMITS = 16


@dataclass(frozen=True)
class Evaluation:
    """Persisted predictions for a sample, with their ``scoring`` metrics."""

    predictions: DataFrame
    overall: Row
    per_type: list[Row]
    confusions: list[Row]


def label_all(
    incidents_df: DataFrame,
    service: Service,
    output_dir: str,
    model: str = DEFAULT_MODEL,
    enforce: bool = False,
) -> DataFrame:
    """Label every incident and return the persisted outcomes.

    Writes ``outcomes`` (Parquet), ``predictions`` (CSV) and ``errors``, a CSV of the incidents the
    service rejected. With ``enforce``, any rejection fails the job after all outputs are written.
    """
    is_error = col("outcome") == ERROR
    metrics = Observation()
    labelled_df = service.classify(incidents_df.select(LABELLED_CALL.names), model)
    outcomes_df = lake.save(
        labelled_df.observe(metrics, count_if(is_error).alias("errors")),
        f"{output_dir}/outcomes",
    )
    errors_df = outcomes_df.filter(is_error).select("incident_id", "attempts")
    run_concurrently(
        incidents_df.sparkSession,
        lambda: files.write_csv(
            outcomes_df.select(PREDICTION.names), f"{output_dir}/predictions"
        ),
        lambda: files.write_csv(errors_df, f"{output_dir}/errors"),
    )
    if error_count := metrics.get["errors"]:
        message = f"the service refused {error_count} incidents, listed in {output_dir}/errors"
        if enforce:
            raise ClassificationError(message)
        log.warning(message)
    return outcomes_df


def evaluate_sample(
    incidents_df: DataFrame,
    service: Service,
    output_dir: str,
    limit: int = 100,
    seed: int = 42,
    model: str = DEFAULT_MODEL,
) -> Evaluation:
    """Evaluate a model on a sample before paying to classify the full table.

    Writes ``predictions`` (CSV) and ``report.md``. Metrics are computed from the persisted
    predictions, so the sample is sent to the service only once.
    """
    spark = incidents_df.sparkSession
    sample_df = seeded_sample(
        incidents_df.select(LABELLED_CALL.names), "incident_id", limit, seed
    )
    labelled_df = service.classify(storage.checkpoint_df(sample_df), model)
    files.write_csv(labelled_df.select(PREDICTION.names), f"{output_dir}/predictions")

    predictions_df = files.read_csv(spark, f"{output_dir}/predictions", PREDICTION)
    scores = run_concurrently(
        spark,
        scoring.accuracy(predictions_df).first,
        scoring.accuracy_per_type(predictions_df).collect,
        scoring.top_confusions(predictions_df).collect,
    )
    evaluation = Evaluation(predictions_df, *scores)
    storage.write_text(
        spark, f"{output_dir}/report.md", _render_report(evaluation, model, seed)
    )
    return evaluation


def predictions_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table that holds the latest outcome for each incident."""
    return VersionedTable(
        spark, path, STORED_PREDICTION_SCHEMA, upsert_by_key("incident_id")
    )


@storage.scratch()
def label_pending(
    incidents_df: DataFrame,
    service: Service,
    table_path: str,
    model: str = DEFAULT_MODEL,
    incidents_per_commit: int = INCIDENTS_PER_COMMIT,
) -> int:
    """Submit the incidents that have no stored answer yet, and return the run number.

    Pending status is derived solely from the stored table, and results are committed in batches.
    An interrupted run therefore resumes with its uncommitted incidents under the same run number.
    """
    spark = incidents_df.sparkSession
    table = predictions_table(spark, table_path)
    run_number = 1 + storage.count_sequential_paths(
        spark, lambda index: f"{table_path}/finished/{index + 1}"
    )
    pending_df = storage.stored(
        incidents_df.join(table.read(), "incident_id", "left")
        .filter(
            ~col("outcome").eqNullSafe(ANSWERED)
            & ~col("last_run").eqNullSafe(run_number)
        )
        .select(
            "incident_id",
            "call_text",
            coalesce("first_run", lit(run_number)).alias("first_run"),
            lit(run_number).cast("long").alias("last_run"),
            (zeroifnull("submissions") + 1).alias("submissions"),
        )
    )
    commit_count = min(
        math.ceil(pending_df.count() / incidents_per_commit), MAX_COMMITS
    )
    for batch_df in split_evenly(pending_df, commit_count):
        table.update(service.classify(batch_df, model), table.versions())
    storage.write_text(spark, f"{table_path}/finished/{run_number}", "")
    return run_number


def _render_report(evaluation: Evaluation, model: str, seed: int) -> str:
    sections = {
        "Overall": [evaluation.overall],
        "Accuracy per type": evaluation.per_type,
        "Commonest confusions": evaluation.confusions,
    }
    parts = [f"# {model} on a sample drawn with seed {seed}"]
    parts += [
        f"## {title}\n\n{_render_markdown_table(rows)}"
        for title, rows in sections.items()
    ]
    return "\n\n".join(parts) + "\n"


def _render_markdown_table(rows: list[Row]) -> str:
    if not rows:
        return "None."
    header = list(rows[0].asDict())
    body = [
        [f"{v:.1%}" if isinstance(v, float) else repr(v) for v in row] for row in rows
    ]
    return "\n".join(
        f"| {' | '.join(line)} |" for line in [header, ["---"] * len(header), *body]
    )
