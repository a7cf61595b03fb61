import datetime as dt
from pathlib import Path

import pytest

from sirenlake.jobs import warehouse
from sirenlake.jobs.restatement import Restatement, restate
from sirenlake.operators.incidents import with_durations
from sirenlake.operators.marts import fact_incidents
from sirenlake.sources import lake
from tests.support import (
    Stopped,
    at,
    get_data_file_mtimes,
    make_incident_record,
    collect_sorted_rows,
    crash_during_overwrite,
    table,
)

FEBRUARY, MARCH, APRIL, MAY = (dt.date(2025, month, 1) for month in range(2, 6))


def on(call_date: dt.date, *response_minutes: float) -> list[dict]:
    call_ts = at("10:00", str(call_date))
    return [
        make_incident_record(f"{call_date} {i}", r, call=call_ts, town="t")
        for i, r in enumerate(response_minutes)
    ]


def test_restate_recovers_from_crash_and_rewrites_only_changed_months_in_all_tables(
    spark, tmp_path
):
    def make_incidents_df(records):
        return with_durations(table(spark, "incident_records", records))

    source_table = lake.get_incident_table(spark, f"{tmp_path}/lake")
    warehouse_path = f"{tmp_path}/warehouse"
    source_table.overwrite(
        make_incidents_df(on(FEBRUARY, 1, 2, 3) + on(MARCH, 10, 20) + on(APRIL, 5))
    )
    warehouse.build_warehouse(spark, source_table.path, warehouse_path)
    february_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(warehouse_path).items()
        if str(FEBRUARY) in name
    }
    assert restate(spark, source_table.path, warehouse_path).months == []

    source_table.replace_dates(
        make_incidents_df(on(MARCH, 10, 30) + on(MAY, 5)), [MARCH, APRIL, MAY]
    )
    fact_df = fact_incidents(source_table.read())
    expected = {
        name: collect_sorted_rows(build_mart(fact_df))
        for name, build_mart in warehouse.MARTS.items()
    }
    expected[warehouse.FACT] = collect_sorted_rows(fact_df)
    for file in Path(source_table.path).glob(f"*{FEBRUARY}/*.parquet"):
        # Corrupt the file so that any read of the unchanged month fails.
        file.write_bytes(bytes(file.stat().st_size))
    with crash_during_overwrite(), pytest.raises(Stopped):
        restate(spark, source_table.path, warehouse_path)
    result = restate(spark, source_table.path, warehouse_path)

    assert result.months == [MARCH, MAY], "the stopped run had emptied April already"
    for name, rows in expected.items():
        assert (
            collect_sorted_rows(warehouse.read_model(spark, warehouse_path, name))
            == rows
        )
    assert collect_sorted_rows(
        result.report, "change", "median_before_min", "median_response_min"
    ) == [
        ("added", None, 5.0),
        ("removed", 5.0, None),
        ("restated", 15.0, 20.0),
        ("unchanged", 2.0, 2.0),
    ]
    restated_mtimes = get_data_file_mtimes(warehouse_path)
    assert {name.split("/")[0] for name in february_mtimes} == set(
        warehouse.MONTHLY_MODELS
    )
    assert february_mtimes.items() <= restated_mtimes.items()
    assert restate(spark, source_table.path, warehouse_path) == Restatement([], None)
    assert get_data_file_mtimes(warehouse_path) == restated_mtimes
