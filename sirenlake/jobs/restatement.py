"""Incremental warehouse refresh that reprocesses only the months affected by late corrections."""

import datetime as dt
import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import trunc, xxhash64

from sirenlake.functions.json_text import to_json_line
from sirenlake.jobs.warehouse import FACT, MONTH, monthly_table, with_month
from sirenlake.operators import marts
from sirenlake.schemas import DATE, STRING, schema
from sirenlake.session import run_concurrently
from sirenlake.sources import lake, storage
from sirenlake.sources.literals import create_literal_df
from sirenlake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

HEADLINE_MART = "response_by_town"

# All-time marts are derived from monthly aggregates to avoid rereading historical incidents.
ALL_TIME_MARTS = {
    "station_hourly": ("station_totals", marts.station_totals, marts.station_hourly_of),
    "coverage_gaps": ("town_histograms", marts.town_histograms, marts.coverage_gaps_of),
}

FINGERPRINT_SCHEMA = schema(month=DATE, fingerprint=STRING)


@dataclass(frozen=True)
class Restatement:
    """The months rewritten in the fact table, and the saved report (None if no input changed)."""

    months: list[dt.date]
    report: DataFrame | None


@storage.scratch()
def restate(spark: SparkSession, lake_path: str, warehouse_path: str) -> Restatement:
    """Incrementally update the fact table and marts to match a full build from the incident table.

    Only months whose incident files changed since the last refresh are read, and the fact table and
    monthly marts are overwritten only in the months where their rows differ. Source file
    fingerprints are committed last, so an interrupted refresh can simply be rerun.

    The ``response_by_town`` report is written to a numbered directory under ``restatements``. The
    previous metrics are snapshotted there first, so a rerun still compares against the values that
    were published before the refresh.
    """
    incident_table = lake.get_incident_table(spark, lake_path)
    month = trunc(lake.PARTITION_COLUMN, "month")
    fingerprints = _compute_monthly_fingerprints(
        incident_table.files().withColumn(MONTH, month)
    )
    fingerprint_table = VersionedTable(
        spark, f"{warehouse_path}/source_files", FINGERPRINT_SCHEMA, fan_in=None
    )
    refresh_count = fingerprint_table.versions()
    months = _find_changed_months(
        fingerprints, dict(fingerprint_table.read_version(refresh_count - 1).collect())
    )
    if refresh_count and not months:
        return Restatement([], None)
    month_filter = lake.build_date_filter(months, MONTH)
    fact_df = marts.fact_incidents(
        incident_table.read().withColumn(MONTH, month).filter(month_filter)
    )
    fact_df = storage.stored(fact_df)

    headline_df = storage.stored(marts.response_by_town(fact_df))
    published_df = monthly_table(
        headline_df, warehouse_path, HEADLINE_MART
    ).read_if_any()
    output_dir = f"{warehouse_path}/restatements/{refresh_count}"
    before_df = _write_once(published_df, f"{output_dir}/before")
    after_df = before_df.filter(~month_filter).drop(MONTH).unionByName(headline_df)
    sync = partial(
        _sync_monthly_partitions, warehouse_path=warehouse_path, months=months
    )

    def refresh_all_time_mart(mart: str) -> None:
        totals_name, build_totals, build_mart = ALL_TIME_MARTS[mart]
        totals_df = build_totals(with_month(fact_df), MONTH)
        table = monthly_table(totals_df, warehouse_path, totals_name)
        table.replace_dates(totals_df, months)
        lake.save(build_mart(table.read_if_any()), f"{warehouse_path}/{mart}")

    report_df, restated_months, *_ = run_concurrently(
        spark,
        partial(
            lake.save, marts.restatements(before_df, after_df), f"{output_dir}/report"
        ),
        partial(sync, FACT, fact_df),
        partial(sync, HEADLINE_MART, headline_df),
        partial(sync, "golden_hour", marts.golden_hour(fact_df)),
        *[partial(refresh_all_time_mart, mart) for mart in ALL_TIME_MARTS],
    )
    fingerprint_table.update(
        create_literal_df(spark, fingerprints.items(), FINGERPRINT_SCHEMA).coalesce(1),
        refresh_count,
    )
    log.info(
        "%s: read %d months, restated %d",
        warehouse_path,
        len(months),
        len(restated_months),
    )
    return Restatement(restated_months, report_df)


def _sync_monthly_partitions(
    name: str, rows: DataFrame, warehouse_path: str, months: Collection[dt.date]
) -> list[dt.date]:
    """Sync the given monthly partitions with ``rows`` and return the months that changed."""
    table = monthly_table(rows, warehouse_path, name)
    rows = with_month(rows)
    current_df = table.read_if_any().filter(lake.build_date_filter(months, MONTH))
    changed_months = _find_changed_months(
        _compute_monthly_fingerprints(rows), _compute_monthly_fingerprints(current_df)
    )
    if not table.exists():
        table.overwrite(rows)
    elif changed_months:
        table.replace_dates(
            rows.filter(lake.build_date_filter(changed_months, MONTH)), changed_months
        )
    return changed_months


def _compute_monthly_fingerprints(rows: DataFrame) -> dict[dt.date, str]:
    """Return an order-independent checksum of each month's rows."""
    checksum = F.sum(xxhash64(to_json_line(*rows.columns)).cast("decimal(38, 0)"))
    return dict(rows.groupBy(MONTH).agg(checksum.cast("string")).collect())


def _find_changed_months(left: dict, right: dict) -> list[dt.date]:
    return sorted({month for month, _ in left.items() ^ right.items()})


def _write_once(rows: DataFrame, output_dir: str) -> DataFrame:
    spark = rows.sparkSession
    if not storage.exists(spark, f"{output_dir}/complete"):
        lake.save(rows, f"{output_dir}/rows")
        storage.write_text(spark, f"{output_dir}/complete", "")
    return spark.read.schema(rows.schema).parquet(f"{output_dir}/rows")
