import random

import pytest
from pyspark.sql.functions import col, lit

from sirenlake.operators.proximity import nearest_site, sites_within
from sirenlake.schemas import DOUBLE, LONG, schema
from sirenlake.sources.literals import create_literal_df
from tests.support import (
    assert_same_rows,
    distance_km,
    physical_plan,
    collect_sorted_rows,
    watched_lookups,
)

LOCATION_SCHEMA = schema(no=LONG, lat=DOUBLE, lon=DOUBLE)
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (89.99, 10.0),
    (-89.99, -170.0),
    (3.0, 179.999),
    (3.0, -179.999),
]
LAYOUTS = {
    "city": lambda rng: (rng.uniform(24.7, 25.2), rng.uniform(66.8, 67.4)),
    "world": lambda rng: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
}

parametrize_layouts = pytest.mark.parametrize("layout", LAYOUTS)
parametrize_join_strategies = pytest.mark.parametrize(
    "broadcast_sites", [500, 3], ids=["broadcast", "shuffled"]
)


def generate_points_and_sites(layout: str):
    """Generate point and site rows, including co-located sites and points located exactly on a site."""
    rng = random.Random(3)
    sites = [LAYOUTS[layout](rng) for _ in range(40)] + (
        EDGE_CASE_COORDINATES[1:4] if layout == "world" else []
    )
    points = (
        [LAYOUTS[layout](rng) for _ in range(1500)]
        + EDGE_CASE_COORDINATES
        + sites[:3] * 2
    )
    return [
        [(i, *position) for i, position in enumerate(positions)]
        for positions in (points, sites + sites[:5])
    ]


@parametrize_layouts
@parametrize_join_strategies
def test_nearest_site_matches_brute_force(spark, layout, broadcast_sites):
    points, sites = generate_points_and_sites(layout)
    null_coordinate_points = [(-1, None, 67.0), (-2, 25.0, None)]

    result_df = nearest_site(
        create_literal_df(spark, points + null_coordinate_points, LOCATION_SCHEMA),
        create_literal_df(spark, reversed(sites), LOCATION_SCHEMA),
        broadcast_sites,
    )

    expected = [
        (p[0], *min((distance_km(s[1:], p[1:]), s[0]) for s in sites)) for p in points
    ]
    expected += [(point_id, None, None) for point_id, _, _ in null_coordinate_points]
    assert_same_rows(result_df.select("no", "km", "site.no").collect(), expected)


@parametrize_layouts
@parametrize_join_strategies
def test_sites_within_matches_brute_force(spark, layout, broadcast_sites):
    points, sites = generate_points_and_sites(layout)
    radii_km = [0.0, 0.1, 1.0, 2.0, 7.9, 300.0, 9000.0, 30_000.0]

    result_df = sites_within(
        create_literal_df(spark, [*points, (7, None, None)], LOCATION_SCHEMA),
        create_literal_df(spark, sites, LOCATION_SCHEMA),
        lit(radii_km)[col("no") % len(radii_km)],
        broadcast_sites,
    )

    pairs = [(p[0], s[0], distance_km(s[1:], p[1:])) for p in points for s in sites]
    expected = [pair for pair in pairs if pair[2] <= radii_km[pair[0] % len(radii_km)]]
    assert_same_rows(result_df.select("no", "site.no", "km").collect(), expected)


def test_nearest_site_prunes_candidates_for_distant_points(spark):
    rng = random.Random(4)
    sites = [(i, *LAYOUTS["city"](rng)) for i in range(5000)]
    points = [(i, lon, lat) for i, lat, lon in sites[:19]] + [(19, 0.0, 0.0)]

    with watched_lookups() as lookups:
        result_df = nearest_site(
            *[
                create_literal_df(spark, rows, LOCATION_SCHEMA)
                for rows in (points, sites)
            ]
        )

    expected = [
        (p[0], min(sites, key=lambda s: distance_km(s[1:], p[1:]))[0]) for p in points
    ]
    assert_same_rows(result_df.select("no", "site.no").collect(), expected)
    assert sum(lookup_df.count() for lookup_df in lookups) < len(points) * 5000 / 20


@pytest.mark.parametrize(("sites", "nearest"), [([], None), ([(9, 1.0, 1.0)], 9)])
def test_nearest_site_handles_zero_or_one_site(spark, sites, nearest):
    points_df = create_literal_df(
        spark, [(1, 1.0, 1.0), (2, 50.0, 50.0)], LOCATION_SCHEMA
    )
    result_df = nearest_site(
        points_df, create_literal_df(spark, sites, LOCATION_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "no", "site.no") == [
        (1, nearest),
        (2, nearest),
    ]


def test_join_with_small_site_table_avoids_shuffle(spark):
    points_df, sites_df = (
        create_literal_df(spark, rows, LOCATION_SCHEMA)
        for rows in generate_points_and_sites("city")
    )
    for joined_df in (
        nearest_site(points_df, sites_df),
        sites_within(points_df, sites_df, lit(2.0)),
    ):
        assert "hashpartitioning" not in physical_plan(joined_df)
