import datetime as dt
import math
import random

from sirenlake.operators.emergencies import group_calls
from sirenlake.plans import incidents, incidents_sql
from tests.awkward_tables import write_tables
from tests.support import assert_matches_sql, at, collect_sorted_rows, table

DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def call(
    incident_id,
    metres_north: float | None,
    call_ts: dt.datetime,
    metres_east: float = 0,
) -> dict:
    lat = None if metres_north is None else 25 + metres_north * DEGREES_PER_METRE
    lon = 67 + metres_east * DEGREES_PER_METRE / math.cos(math.radians(25))
    return {"incident_id": str(incident_id), "lat": lat, "lon": lon, "ts_call": call_ts}


def test_grouping_uses_inclusive_thresholds_and_is_transitive_across_midnight(spark):
    next_day = "2025-03-11"
    calls = [
        call("b", 0, at("23:45")),
        call("a", 0, at("23:45")),
        call("chained", 199.99, at("23:55")),
        call("chained again", 399.98, at("00:05", next_day)),
        call("fifth", 399.98, at("00:15", next_day)),
        call("too late", 399.98, at("00:25:00.000001", next_day)),
        call("too far", -200.01, at("23:45")),
        call("unplaced", None, at("23:45")),
    ]
    result_df = group_calls(table(spark, "incident_records", calls))
    assert collect_sorted_rows(result_df, "emergency_id", "calls", "is_mass") == [
        *[("a", 5, True)] * 5,
        *[
            (incident_id, 1, False)
            for incident_id in ("too far", "too late", "unplaced")
        ],
    ]


def test_dense_and_near_threshold_clusters_match_brute_force(spark, tmp_path):
    rng = random.Random(6)

    def random_ts(max_minutes: float) -> dt.datetime:
        return at("10:00") + dt.timedelta(minutes=rng.uniform(0, max_minutes))

    random_points = [
        (rng.uniform(0, 2000), random_ts(100), rng.uniform(0, 2000)) for _ in range(350)
    ]
    # Two pairs of diagonal streets, 199.4 and 200.8 metres apart, whose bounding boxes are much closer.
    street_points = [
        (north + offset, random_ts(12), offset + east)
        for north, east in [(5000, 0), (5000, 282), (7000, 0), (7000, 284)]
        for offset in range(0, 200, 4)
    ]
    calls = [call(i, *point) for i, point in enumerate(random_points + street_points)]
    data_dir = write_tables(tmp_path, {"incident_records": calls})
    result_df = incidents.mass_incidents(spark, data_dir)
    assert_matches_sql(result_df, incidents_sql.EMERGENCIES, data_dir)
