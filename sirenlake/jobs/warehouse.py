"""The warehouse: a staging view of the incident lake, the fact table, four marts, and checks."""

import datetime as dt
import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sirenlake.errors import DataQualityError
from sirenlake.functions.clock import minutes_between, utc_date
from sirenlake.operators import marts
from sirenlake.operators.checks import (
    REPORT_SCHEMA,
    AcceptedValues,
    NotNull,
    Unique,
    positive_response,
    run_checks,
)
from sirenlake.operators.incidents import stage_times
from sirenlake.schemas import DATE, INCIDENT, schema
from sirenlake.session import run_concurrently
from sirenlake.sources import lake
from sirenlake.sources.literals import create_literal_df
from sirenlake.vocabulary import INCIDENT_TYPES, SEVERITIES

log = logging.getLogger(__name__)

STAGING = "staging_incidents"
FACT = "fact_incidents"
MARTS = {
    "response_by_town": marts.response_by_town,
    "golden_hour": marts.golden_hour,
    "station_hourly": marts.station_hourly,
    "coverage_gaps": marts.coverage_gaps,
}
CHECK_RESULTS = "check_results"

# These models are partitioned by month, so that a single month can be restated on its own.
MONTHLY_MODELS = (FACT, "response_by_town", "golden_hour")
MONTH = "month"

CHECKS = {
    STAGING: [Unique("incident_id"), NotNull("incident_id")],
    FACT: [
        Unique("incident_id"),
        NotNull("incident_id"),
        NotNull("severity"),
        NotNull("incident_type"),
        NotNull("minutes_to_scene"),
        NotNull("town"),
        AcceptedValues("severity", SEVERITIES),
        AcceptedValues("incident_type", INCIDENT_TYPES),
    ],
    "response_by_town": [NotNull("median_response_min")],
}


@dataclass(frozen=True)
class LakeHealth:
    incidents: int
    latest_event_date: dt.date | None

    @property
    def healthy(self) -> bool:
        return self.incidents > 0


@dataclass(frozen=True)
class BuildResult:
    """The models produced by a build, as stored, and the results of all checks."""

    models: dict[str, DataFrame]
    checks: list[Row]

    @property
    def failed_checks(self) -> list[Row]:
        return _get_failed_checks(self.checks)


@dataclass(frozen=True)
class _ModelResult:
    name: str
    rows: DataFrame
    is_built: bool
    checks: list[Row]


def check_lake(
    spark: SparkSession, lake_path: str, enforce: bool = False
) -> LakeHealth:
    """Check lake health using file footers and partition names. A missing lake counts as empty."""
    table = lake.get_incident_table(spark, lake_path)
    health = LakeHealth(0, None)
    if table.exists():
        health = LakeHealth(*table.read().agg(count("*"), F.max("event_date")).first())
    if enforce and not health.healthy:
        raise DataQualityError(f"the incident lake at {lake_path} is missing or empty")
    return health


def quality_report(staging: DataFrame, enforce: bool = False) -> DataFrame:
    """Run every declared check on the models derived from ``staging``, without writing them."""
    fact = marts.fact_incidents(staging)
    checked_marts = {
        name: build(fact) for name, build in MARTS.items() if name in CHECKS
    }
    models = {STAGING: staging, FACT: fact, **checked_marts}
    reports = [
        run_checks(name, models[name], checks) for name, checks in CHECKS.items()
    ]
    report = reduce(DataFrame.unionByName, reports)
    if not enforce:
        return report
    results = report.collect()
    if failed := _get_failed_checks(results):
        raise DataQualityError(describe_failures(failed))
    return create_literal_df(staging.sparkSession, results, REPORT_SCHEMA)


def check_positive_response(
    fact: DataFrame, events: DataFrame, enforce: bool = False
) -> DataFrame:
    """Check that response times are positive in the fact table and upstream of the quality gate.

    With ``enforce``, only fact table failures raise; the gate is expected to drop upstream ones.
    """
    fact_report = positive_response(FACT, fact, col(marts.RESPONSE_COLUMN))
    if enforce and not (result := fact_report.first()).passed:
        raise DataQualityError(
            f"{FACT} has {result.failures} responses of zero or less"
        )
    response = minutes_between("ts_call", "ts_scene")
    return fact_report.union(
        positive_response("stitched_incidents", stage_times(events), response)
    )


def describe_failures(failed: Collection[Row]) -> str:
    return "; ".join(
        f"{check.model}.{check.column_name} {check.check_name}: {check.failures}"
        for check in failed
    )


def build_warehouse(
    spark: SparkSession,
    lake_path: str,
    warehouse_path: str,
    enforce: bool = False,
    mart_names: Collection[str] = tuple(MARTS),
) -> BuildResult:
    """Rebuild the models layer by layer and write their check results.

    With ``enforce``, a failed check prevents downstream layers from being overwritten, so readers
    still see the last good marts. Skipped models are still checked, to report every failure.
    """
    lake.get_incident_table(spark, lake_path).read().createOrReplaceTempView(STAGING)
    staging = _validate_model(STAGING, spark.table(STAGING), is_built=True)

    def build_model(
        name: str, transform: Callable[[DataFrame], DataFrame], parent: _ModelResult
    ) -> _ModelResult:
        df = transform(parent.rows)
        if not parent.is_built or (enforce and _get_failed_checks(parent.checks)):
            return _validate_model(name, df, is_built=False)
        return _validate_model(
            name, _write_model(df, warehouse_path, name), is_built=True
        )

    fact = build_model(FACT, marts.fact_incidents, staging)
    mart_builds = [partial(build_model, name, MARTS[name], fact) for name in mart_names]
    models = [staging, fact, *run_concurrently(spark, *mart_builds)]

    results = [check for model in models for check in model.checks]
    report = create_literal_df(spark, results, REPORT_SCHEMA).coalesce(1)
    lake.save(report, f"{warehouse_path}/{CHECK_RESULTS}")
    if failed := _get_failed_checks(results):
        log.warning("%d checks failed: %s", len(failed), describe_failures(failed))
    return BuildResult(
        {model.name: model.rows for model in models if model.is_built}, results
    )


def read_model(spark: SparkSession, warehouse_path: str, name: str) -> DataFrame:
    """Read the fact table, a mart or the check results by name."""
    if name in MONTHLY_MODELS:
        fact = marts.fact_incidents(create_literal_df(spark, [], INCIDENT))
        empty_df = fact if name == FACT else MARTS[name](fact)
        df = monthly_table(empty_df, warehouse_path, name).read().drop(MONTH)
    else:
        df = spark.read.parquet(f"{warehouse_path}/{name}")
    return marts.sort_mart(df, name) if name in MARTS else df


def monthly_table(df: DataFrame, warehouse_path: str, name: str) -> lake.DatedTable:
    """Return the named table with the schema of ``df``, partitioned by ``MONTH``."""
    table_schema = schema(df.drop(MONTH).schema, **{MONTH: DATE})
    return lake.DatedTable(
        df.sparkSession, f"{warehouse_path}/{name}", table_schema, MONTH
    )


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, utc_date("call_month"))


def _write_model(rows: DataFrame, warehouse_path: str, name: str) -> DataFrame:
    if name not in MONTHLY_MODELS:
        return lake.save(rows, f"{warehouse_path}/{name}")
    table = monthly_table(rows, warehouse_path, name)
    table.overwrite(with_month(rows))
    return table.read().drop(MONTH)


def _validate_model(name: str, rows: DataFrame, is_built: bool) -> _ModelResult:
    results = run_checks(name, rows, CHECKS[name]).collect() if name in CHECKS else []
    return _ModelResult(name, rows, is_built, results)


def _get_failed_checks(results: Collection[Row]) -> list[Row]:
    return [check for check in results if not check.passed]
