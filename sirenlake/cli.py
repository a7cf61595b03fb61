"""Run the platform's jobs and queries. Paths may be on any file system that Spark can reach."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sirenlake import plans
from sirenlake.classifier.client import ChatEndpoint
from sirenlake.classifier.prompt import DEFAULT_MODEL
from sirenlake.classifier.services import (
    HostedService,
    RecordedService,
    Service,
    TrainedService,
)
from sirenlake.errors import ClassificationError, DataQualityError
from sirenlake.jobs import (
    compaction,
    exports,
    incident_table,
    labelling,
    migration,
    refresh,
    restatement,
    training,
    warehouse,
)
from sirenlake.jobs.notices import Webhook
from sirenlake.learning.call_text import CallTextModel
from sirenlake.operators import dashboard
from sirenlake.schemas import INCIDENT, RAW_EVENT
from sirenlake.session import create_cluster_session, create_local_session
from sirenlake.sources import files, lake
from sirenlake.sources.topics import resolve_topic
from sirenlake.streaming import boards, ingest
from sirenlake.vocabulary import SEVERITIES

log = logging.getLogger(__name__)

# Maps each live table name to its class and the schema of its source lake table.
BOARDS = {
    "distinct-events": (boards.DistinctEvents, RAW_EVENT),
    "incidents": (boards.IncidentBoard, RAW_EVENT),
    "call-windows": (boards.CallWindows, RAW_EVENT),
    "breaches": (boards.ResponseBreaches, RAW_EVENT),
    "fleet": (boards.FleetBoard, RAW_EVENT),
    "town-alerts": (boards.TownAlerts, INCIDENT),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 if an enforced data quality or classification check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sirenlake").setLevel(logging.INFO)
    spark = create_local_session(args.local) if args.local else create_cluster_session()
    try:
        args.run(spark, args)
    except (DataQualityError, ClassificationError) as error:
        log.error("%s", error)
        return 1
    return 0


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in ``sirenlake.plans``, keyed by name."""
    module_names = [module.name for module in pkgutil.iter_modules(plans.__path__)]
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}")
        for name in module_names
        if name != "inputs" and not name.endswith("_sql")
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a topic's messages to the raw table."""
    interval = None if args.once else args.interval
    messages = resolve_topic(args.topic).subscribe(spark)
    if args.added:
        added_fields = StructType.fromDDL(args.added)
        query = migration.resume_ingest(
            messages, args.raw, args.checkpoint, added_fields, interval
        )
    else:
        query = ingest.start_ingest(messages, args.raw, args.checkpoint, interval)
    query.awaitTermination()


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a stopped ingestion's raw table, reading added fields from its payloads."""
    migration.migrate(spark, args.old_raw, args.new_raw, StructType.fromDDL(args.added))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a table of events to a topic, setting invalid ones aside."""
    events = lake.get_raw_table(spark, args.events).read()
    exports.publish_events(events, resolve_topic(args.topic), args.invalid)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table of events as time-ordered JSON lines."""
    exports.export_event_log(spark, args.events, args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a date-partitioned table."""
    schema = spark.read.option("mergeSchema", True).parquet(args.table).schema
    table = lake.DatedTable(spark, args.table, schema)
    if args.into:
        compaction.archive(table, lake.DatedTable(spark, args.into, schema))
    else:
        compaction.compact(table)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the incident table from the whole raw table."""
    incident_table.rebuild(spark, args.raw, args.incidents)
    if args.quarantine:
        incident_table.quarantine(spark, args.raw, args.quarantine)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the events that arrived since the last merge into the incident table."""
    incident_table.merge_new(spark, args.raw, args.incidents, args.checkpoint)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a range of call dates in the incident table."""
    incident_table.backfill(spark, args.raw, args.incidents, args.first, args.last)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the fact table and the marts, and run their checks."""
    build = warehouse.build_warehouse(
        spark, args.incidents, args.warehouse, args.enforce
    )
    if args.enforce and build.failed_checks:
        raise DataQualityError(warehouse.describe_failures(build.failed_checks))


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the warehouse up to date, replacing only the months that changed."""
    restatement.restate(spark, args.incidents, args.warehouse)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job: check the lake, rebuild the warehouse, alert on slow towns."""
    webhook = (
        Webhook(os.environ[args.webhook_variable]) if args.webhook_variable else None
    )
    job = refresh.DailyRefresh(
        spark,
        args.incidents,
        args.warehouse,
        webhook,
        retry_delay_seconds=args.retry_delay,
    )
    for result in job.run(args.name):
        if result.status == refresh.FAILED:
            raise DataQualityError(f"task {result.task} of run {result.run} failed")


def _platform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a topic's new messages all the way to the coverage ranking."""
    refresh.run_coverage_pipeline(resolve_topic(args.topic).subscribe(spark), args.root)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's JSON rows from the fact table."""
    fact = warehouse.read_model(spark, args.warehouse, warehouse.FACT)
    exports.write_dashboard_extract(fact, args.output)


def _panels(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's panels, already aggregated, from the fact table."""
    fact = warehouse.read_model(spark, args.warehouse, warehouse.FACT)
    filters = dashboard.Slice(args.severities, args.types, args.weather)
    exports.write_dashboard_panels(fact, args.output, filters)


def _cube(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard's headline figures for every setting of its filters."""
    fact = warehouse.read_model(spark, args.warehouse, warehouse.FACT)
    files.write_json(dashboard.kpi_filter_cube(fact), args.output)


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table current from an append-only table of events or closed incidents."""
    board_cls, schema = BOARDS[args.board]
    stream = lake.read_parquet_stream(spark, args.source, schema)
    interval = None if args.once else args.interval
    board_cls(spark, args.output).start(stream, interval).awaitTermination()


def _label(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label the text of every incident."""
    incidents = lake.get_incident_table(spark, args.incidents).read()
    labelling.label_all(
        incidents, _build_service(spark, args), args.output, args.model, args.enforce
    )


def _label_pending(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label the incidents that a predictions table has no answer for."""
    incidents = lake.get_incident_table(spark, args.incidents).read()
    labelling.label_pending(
        incidents, _build_service(spark, args), args.output, args.model
    )


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label a sample of incidents and report the accuracy."""
    incidents = lake.get_incident_table(spark, args.incidents).read()
    service = _build_service(spark, args)
    labelling.evaluate_sample(
        incidents, service, args.output, args.limit, args.seed, args.model
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train classifiers of type and severity that can replace the hosted model."""
    incidents = lake.get_incident_table(spark, args.incidents).read()
    training.train_incident_type(incidents, args.held_out_from, f"{args.output}/type")
    training.train_severity(incidents, args.held_out_from, f"{args.output}/severity")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of recorded tables."""
    result = get_builtin_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_service(spark: SparkSession, args: argparse.Namespace) -> Service:
    if args.replies:
        return RecordedService(spark.read.parquet(args.replies))
    if args.trained:
        paths = [f"{args.trained}/{label}/model" for label in ("type", "severity")]
        return TrainedService(*[CallTextModel.load(spark, path) for path in paths])
    endpoint = ChatEndpoint(args.url, args.key_variable)
    log_path = f"{args.output}/responses"
    return HostedService(
        endpoint, args.requests_per_minute, args.connections, log_path=log_path
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sirenlake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    ingestion = add_command("ingest", _ingest, "topic", "raw", "checkpoint")
    ingestion.add_argument(
        "--added", metavar="FIELDS", help="as given to the migrate command"
    )
    _add_trigger_options(ingestion)
    add_command("migrate", _migrate, "old_raw", "new_raw").add_argument(
        "added", metavar="fields", help='names and types, such as "crew_size long"'
    )
    add_command("publish", _publish, "events", "topic", "invalid")
    add_command("export", _export, "events", "output")
    add_command("compact", _compact, "table").add_argument(
        "--into",
        metavar="PATH",
        help="keep a compact copy there; needed for a stream's table",
    )
    add_command("rebuild", _rebuild, "raw", "incidents").add_argument(
        "--quarantine", metavar="PATH", help="also write the rejected incidents"
    )
    add_command("merge", _merge, "raw", "incidents", "checkpoint")
    backfill = add_command("backfill", _backfill, "raw", "incidents")
    backfill.add_argument("first", type=dt.date.fromisoformat)
    backfill.add_argument("last", type=dt.date.fromisoformat)

    add_command("warehouse", _warehouse, "incidents", "warehouse").add_argument(
        "--enforce",
        action="store_true",
        help="keep the old marts and fail if a check fails",
    )
    add_command("restate", _restate, "incidents", "warehouse")
    daily = add_command("refresh", _refresh, "incidents", "warehouse")
    daily.add_argument(
        "--name", default=str(dt.date.today()), help="how notices name this run"
    )
    daily.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")
    daily.add_argument(
        "--webhook-variable", help="environment variable with a chat webhook URL"
    )
    add_command("platform", _platform, "topic", "root")
    add_command("extract", _extract, "warehouse", "output")
    panels = add_command("panels", _panels, "warehouse", "output")
    panels.add_argument(
        "--severities", nargs="*", choices=SEVERITIES, default=SEVERITIES
    )
    panels.add_argument(
        "--types", nargs="*", metavar="TYPE", help="by default any type"
    )
    panels.add_argument(
        "--weather", choices=dashboard.WEATHER_SETTINGS, default=dashboard.ANY
    )
    add_command("cube", _cube, "warehouse", "output")

    live = add_command("live", _live, "source", "output")
    live.add_argument("--board", choices=BOARDS, required=True)
    _add_trigger_options(live)

    label = _add_service_options(add_command("label", _label, "incidents", "output"))
    label.add_argument(
        "--enforce", action="store_true", help="fail if a request is refused"
    )
    _add_service_options(
        add_command("label-pending", _label_pending, "incidents", "output")
    )
    evaluate = _add_service_options(
        add_command("evaluate", _evaluate, "incidents", "output")
    )
    evaluate.add_argument("--limit", type=int, default=100)
    evaluate.add_argument("--seed", type=int, default=42)
    add_command("train", _train, "incidents", "output").add_argument(
        "held_out_from",
        type=dt.date.fromisoformat,
        help="calls from this date on are for scoring",
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=get_builtin_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    return parser


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--interval", default=ingest.COMMIT_INTERVAL, help="time between commits"
    )
    trigger.add_argument(
        "--once", action="store_true", help="stop when the backlog is drained"
    )


def _add_service_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    service = parser.add_mutually_exclusive_group(required=True)
    service.add_argument("--url", help="a chat-completions endpoint")
    service.add_argument(
        "--replies", metavar="PATH", help="a table of recorded responses"
    )
    service.add_argument(
        "--trained", metavar="PATH", help="the output of the train command"
    )
    parser.add_argument("--model", default=DEFAULT_MODEL)
    parser.add_argument(
        "--key-variable", help="executors' environment variable with the API key"
    )
    parser.add_argument("--requests-per-minute", type=float, default=30)
    parser.add_argument("--connections", type=int, default=HostedService.connections)
    return parser
