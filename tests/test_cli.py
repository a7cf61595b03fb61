"""End-to-end tests of the platform through the CLI."""

from pathlib import Path

import pytest

from sirenlake.cli import main
from sirenlake.plans import incidents_sql
from sirenlake.sources import lake
from sirenlake.sources.recorded import table_path
from sirenlake.streaming.boards import FleetBoard
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Return a CLI runner that expands ``@name`` to a temp path and ``=name`` to a recorded table path."""
    resolvers = {
        "@": lambda name: f"{tmp_path}/{name}",
        "=": lambda name: table_path(awkward_dir, name),
    }

    def run_command(command: str) -> int:
        return main(
            [
                resolvers[arg[0]](arg[1:]) if arg[0] in resolvers else arg
                for arg in command.split()
            ]
        )

    return run_command


def test_event_pipeline_from_publish_to_live_table_and_archive(spark, run, tmp_path):
    assert run("publish =dispatch_events @topic @invalid") == 0
    assert run("ingest @topic @raw @checkpoint --once") == 0
    assert run("live @raw @board --board fleet --once") == 0
    assert run("compact @raw --into @archive") == 0
    assert run("compact @archive") == 0
    assert run("export @archive @log") == 0
    assert run("merge @raw @merged @merge_checkpoint") == 0
    assert run("platform @topic @all") == 0
    assert run("migrate @raw @wider crew_size:long") == 0
    assert run("ingest @topic @wider @checkpoint --added crew_size:long --once") == 0

    published_count = spark.read.parquet(f"{tmp_path}/topic").count()
    assert spark.read.text(f"{tmp_path}/log").count() == published_count > 0
    assert (
        spark.read.parquet(f"{tmp_path}/wider").filter("crew_size is null").count()
        == published_count
    )
    assert not FleetBoard(spark, f"{tmp_path}/board").read().isEmpty()
    assert not spark.read.parquet(f"{tmp_path}/all/warehouse/coverage_gaps").isEmpty()
    merged_df, rebuilt_df = (
        spark.read.parquet(f"{tmp_path}/{subdir}")
        for subdir in ("merged", "all/incidents")
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(rebuilt_df)


def test_incident_pipeline_from_rebuild_to_warehouse_and_classifier(
    spark, run, awkward_dir, tmp_path
):
    assert run("rebuild =dispatch_events @incidents --quarantine @rejected") == 0
    assert run("backfill =dispatch_events @incidents 2025-03-30 2025-03-31") == 0
    incidents_df = lake.get_incident_table(spark, f"{tmp_path}/incidents").read()
    assert_matches_sql(incidents_df, incidents_sql.CLEAN_INCIDENTS, awkward_dir)

    assert run("warehouse @incidents @warehouse") == 0
    assert run("warehouse @incidents @warehouse --enforce") == 1
    assert run("refresh @nowhere @warehouse --retry-delay 0") == 1
    assert run("extract @warehouse @extract") == 0
    assert spark.read.json(f"{tmp_path}/extract").count() == incidents_df.count()
    assert run("restate @incidents @warehouse") == 0
    assert (
        run("panels @warehouse @panels --severities minor serious --weather rain") == 0
    )
    panel_totals = (
        spark.read.json(f"{tmp_path}/panels")
        .groupBy("panel")
        .sum("incidents")
        .collect()
    )
    expected_count = incidents_df.filter(
        "severity in ('minor', 'serious') and is_raining"
    ).count()
    assert [total for _, total in panel_totals] == [
        expected_count
    ] * 6 and expected_count > 0
    assert run("cube @warehouse @cube") == 0
    assert spark.read.json(f"{tmp_path}/cube").count() == 405

    for job in ("label", "label-pending", "evaluate"):
        assert run(f"{job} @incidents @{job} --replies =model_replies") == 0
    assert Path(tmp_path, "evaluate", "report.md").exists()

    assert run("train @incidents @models 2025-05-01") == 0
    assert run("label @incidents @label --trained @models --enforce") == 0
    labels_df = spark.read.parquet(f"{tmp_path}/label/outcomes").select(
        "pred_type", "pred_severity"
    )
    assert labels_df.dropna().count() == incidents_df.count()


def test_query_command_prints_or_writes_result(
    spark, run, awkward_dir, tmp_path, capsys
):
    assert run(f"query severity_mix {awkward_dir}") == 0
    assert "critical" in capsys.readouterr().out
    assert run(f"query severity_mix {awkward_dir} --output @mix") == 0
    output_df = spark.read.parquet(f"{tmp_path}/mix")
    assert collect_sorted_rows(output_df, "list_position") == [(1,), (2,), (3,), (4,)]
