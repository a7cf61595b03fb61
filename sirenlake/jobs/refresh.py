"""Scheduler entry points: the daily refresh and the end-to-end pipeline."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sirenlake.jobs import incident_table, warehouse
from sirenlake.jobs.notices import Channel, Notifier, raise_response_alert
from sirenlake.streaming import ingest

log = logging.getLogger(__name__)

COVERAGE = "coverage_gaps"

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"


class TaskResult(NamedTuple):
    run: str
    task: str
    status: str
    figure: int | None
    notified: bool


class Outcome(NamedTuple):
    """The status of a task attempt, with an optional metric and notification message."""

    status: str
    figure: int | None = None
    notice: str | None = None


@dataclass(frozen=True)
class DailyRefresh:
    """Check the lake, rebuild and validate the warehouse, then alert on response-time breaches."""

    spark: SparkSession
    lake_path: str
    warehouse_path: str
    channel: Channel | None = None
    retries: int = 2
    retry_delay_seconds: float = 300

    def run(self, run_name: str) -> list[TaskResult]:
        """Run the tasks in order. If one fails after all retries, report it and skip the rest."""
        notifier = Notifier(self.spark, f"{self.warehouse_path}/notices", self.channel)
        results = []
        for task in (self.check_lake, self.build, self.alert):
            upstream_failed = any(result.status == FAILED for result in results)
            status, metric, message = (
                Outcome(SKIPPED) if upstream_failed else self._with_retries(task)
            )
            if status == FAILED:
                message = f"task {task.__name__} of run {run_name} failed: {message}"
            if message:
                notifier.notify(run_name, task.__name__, message)
            results.append(
                TaskResult(run_name, task.__name__, status, metric, bool(message))
            )
        return results

    def check_lake(self) -> Outcome:
        """Check that the lake has data; ``figure`` is the incident count."""
        health = warehouse.check_lake(self.spark, self.lake_path)
        if not health.healthy:
            return Outcome(FAILED, 0, f"{self.lake_path} is missing or empty")
        return Outcome(OK, health.incidents)

    def build(self) -> Outcome:
        """Build and validate the warehouse; ``figure`` is the number of failed checks."""
        failed_checks = warehouse.build_warehouse(
            self.spark, self.lake_path, self.warehouse_path, enforce=True
        ).failed_checks
        if failed_checks:
            return Outcome(
                FAILED, len(failed_checks), warehouse.describe_failures(failed_checks)
            )
        return Outcome(OK, 0)

    def alert(self) -> Outcome:
        """Alert on response times; ``figure`` is the number of towns that breach the thresholds."""
        coverage_df = warehouse.read_model(self.spark, self.warehouse_path, COVERAGE)
        return Outcome(
            OK, *raise_response_alert(coverage_df, f"{self.warehouse_path}/alerts")
        )

    def _with_retries(self, task: Callable[[], Outcome]) -> Outcome:
        for retries_left in reversed(range(self.retries + 1)):
            try:
                outcome = task()
            except Exception as error:
                log.exception("task %s raised an error", task.__name__)
                outcome = Outcome(FAILED, notice=repr(error))
            if outcome.status != FAILED or not retries_left:
                break
            time.sleep(self.retry_delay_seconds)
        return outcome


def run_coverage_pipeline(messages_df: DataFrame, root: str) -> DataFrame:
    """Process new messages through the raw, incident and fact tables; return the coverage ranking.

    All tables and the checkpoint are under ``root``. Each stage reads the previous stage's output.
    """
    spark = messages_df.sparkSession
    raw_path, incident_path, warehouse_path = (
        f"{root}/{name}" for name in ("raw", "incidents", "warehouse")
    )
    ingest.drain(messages_df, raw_path, f"{root}/raw_checkpoint")
    incident_table.rebuild(spark, raw_path, incident_path)
    warehouse.build_warehouse(
        spark, incident_path, warehouse_path, mart_names=[COVERAGE]
    )
    return warehouse.read_model(spark, warehouse_path, COVERAGE)
