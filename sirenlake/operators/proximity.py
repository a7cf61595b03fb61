"""Exact distance joins between points and sites, implemented as equi-joins on grid cells.

Both sides have ``lat`` and ``lon``. Results keep the point's columns and add ``site``, a struct of
the site's columns, and ``km``, the great-circle distance.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    ceil,
    col,
    collect_set,
    count_distinct,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    posexplode,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from sirenlake.functions.evaluation import with_pushdown_barrier
from sirenlake.functions.geo import (
    EARTH_RADIUS_KM,
    Area,
    bounding_box,
    cartesian_km,
    km_from,
    least_km,
    most_km,
    point_box,
)
from sirenlake.operators.joins import measure, salted_join
from sirenlake.sources.storage import checkpoint_df, stored

# Maximum number of sites to broadcast; larger site tables use a shuffle join.
BROADCAST_SITES = 500

SHORTLIST_GRID = 48
OUTSIDE_GRID = SHORTLIST_GRID**2

# Each grid level uses cubes 2**level km wide. The largest exceed the Earth's diameter.
LEVELS = range(-3, 15)
AXIS_SPAN = 2**18

# The coarse-to-fine search runs from a single 2**24 metre cube enclosing the Earth down to 1 metre
# cubes. Each step multiplies the number of occupied cubes by at most the fan-out.
SEARCH_LEVELS = range(24, -1, -1)
SEARCH_FAN_OUT = 24


def nearest_site(
    points: DataFrame, sites: DataFrame, broadcast_threshold: int = BROADCAST_SITES
) -> DataFrame:
    """Join each point to its nearest site at any distance; points without coordinates get nulls.

    Ties are broken by comparing the site columns from left to right.
    """
    collected_sites = sites.limit(broadcast_threshold + 1).toArrow()
    if collected_sites.num_rows > broadcast_threshold:
        matched = _nearest_by_search(points, sites)
    elif collected_sites.num_rows:
        matched = _nearest_by_shortlist(points, collected_sites)
    else:
        matched = points.withColumn("site", lit(None).cast(sites.schema))
    return matched.select(*points.columns, "site", km_from(col("site")).alias("km"))


def sites_within(
    points: DataFrame,
    sites: DataFrame,
    radius_km: Column,
    broadcast_threshold: int = BROADCAST_SITES,
) -> DataFrame:
    """Return one row per point and site within that point's ``radius_km``, inclusive.

    Each point joins on one cube, at the finest level whose cubes are at least as wide as its radius.
    Each site is indexed under its own cube and the 26 adjacent ones, so one lookup finds all matches.
    """
    level = ceil(log2(greatest("_reach", lit(2.0 ** LEVELS[0]))))
    keyed_points = (
        points.withColumns(dict(zip(("_x", "_y", "_z"), cartesian_km(), strict=True)))
        .withColumn("_reach", radius_km)
        .withColumn("_level", least(level, lit(LEVELS[-1])))
        .withColumn("_cube", _cube("_x", "_y", "_z"))
    )
    if sites.count() <= broadcast_threshold:
        candidates = keyed_points.join(
            broadcast(_index_sites_by_cube(sites, list(LEVELS))), "_cube"
        )
    else:
        keyed_points = stored(keyed_points)
        levels_in_use = keyed_points.agg(collect_set("_level")).first()[0] or [
            LEVELS[-1]
        ]
        candidates = salted_join(
            keyed_points, _index_sites_by_cube(sites, levels_in_use), ["_cube"]
        )

    # Chord length is a lower bound on arc length, so it prunes most candidates without trigonometry.
    chord_km = sqrt(
        sum(F.pow(col(f"_{axis}") - col(f"_site_{axis}"), 2) for axis in "xyz")
    )
    return (
        candidates.filter(chord_km <= col("_reach") + 1e-6)
        .withColumn("km", with_pushdown_barrier(km_from(col("site"))))
        .filter(col("km") <= col("_reach"))
        .select(*points.columns, "site", "km")
    )


def find_candidate_locations(
    points: DataFrame,
    point_keys: Sequence[str],
    sites: DataFrame,
    summary: Column,
    lower_bound: Callable[[Column], Column] = lambda km: km,
    upper_bound: Callable[[Column], Column] = lambda km: km,
) -> DataFrame:
    """Find the locations that could hold each point's lowest-cost site, using branch and bound.

    Points are identified by ``point_keys``. Sites are grouped into progressively smaller cubes, each
    with the aggregate ``summary`` of its sites. Both bounds take a distance and may also reference
    the point's columns and that ``summary``. ``lower_bound`` returns a cost that no site in the cube
    can beat, given the minimum distance. ``upper_bound`` returns a cost that at least one site
    meets, given the maximum distance. By default the cost is the distance.

    A cube is pruned when its lower bound exceeds the point's smallest upper bound, so even a point
    far from all sites is compared with only a few of them.

    Returns the point's columns, the ``place`` with its ``lat`` and ``lon``, and its ``summary``.
    """
    xyz_metres = array(
        *[floor((axis + EARTH_RADIUS_KM + 1) * 1000) for axis in cartesian_km()]
    )
    sites = checkpoint_df(
        sites.dropna(subset=["lat", "lon"]).withColumn("_metres", xyz_metres)
    )
    parent_key = _search_cube(SEARCH_LEVELS[0])
    frontier = points.withColumns({"_point": point_box(), "_metres": xyz_metres})
    frontier = frontier.withColumn("_outer", parent_key).repartition(*point_keys)
    min_km, max_km = (
        bound(col("_point"), col("_box")) for bound in (least_km, most_km)
    )
    cost_bounds = {
        "_best": lower_bound(col("_near")),
        "_worst": upper_bound(col("_far")),
    }
    for child_key in [*map(_search_cube, _search_levels(sites)), struct("lat", "lon")]:
        cubes = sites.groupBy(parent_key.alias("_outer"), child_key.alias("place"))
        cubes = measure(
            cubes.agg(bounding_box().alias("_box"), summary.alias("summary"))
        )
        candidates = (
            cubes.joined_to(
                frontier if cubes.is_broadcast else checkpoint_df(frontier), ["_outer"]
            )
            .withColumns({"_near": min_km, "_far": max_km})
            .withColumns(cost_bounds)
            .withColumn(
                "_to_beat", F.min("_worst").over(Window.partitionBy(*point_keys))
            )
            .filter(col("_best") <= col("_to_beat"))
        )
        frontier = candidates.select(
            *points.columns, "_point", col("place").alias("_outer")
        )
        parent_key = child_key
    return candidates.select(*points.columns, "place", "summary")


def _search_cube(level: int) -> Column:
    return xxhash64(*[shiftright(col("_metres")[axis], level) for axis in range(3)])


def _search_levels(sites: DataFrame) -> Iterator[int]:
    cube_keys = [*map(_search_cube, SEARCH_LEVELS), xxhash64("lat", "lon")]
    exploded = sites.select(posexplode(array(*cube_keys)).alias("step", "cube"))
    cube_counts = dict(exploded.groupBy("step").agg(count_distinct("cube")).collect())
    parent_count = 1
    for step, level in enumerate(SEARCH_LEVELS):
        if cube_counts.get(step + 1, 0) > SEARCH_FAN_OUT * parent_count:
            parent_count = cube_counts[step]
            yield level


def _cube(*axes: str) -> Column:
    """Pack the level and the three cube indices into a single numeric join key.

    The key is non-nullable. Otherwise Spark would add a null filter that evaluates it a second time.
    """
    indices = [floor(col(axis) / F.pow(2.0, "_level")) for axis in axes]
    packed = reduce(lambda acc, index: acc * AXIS_SPAN + index, indices, col("_level"))
    return zeroifnull(packed)


def _index_sites_by_cube(sites: DataFrame, levels: list[int]) -> DataFrame:
    axes = ("_site_x", "_site_y", "_site_z")
    axis_offsets = itertools.product((-1, 0, 1), repeat=3)
    key_offsets = [(x * AXIS_SPAN + y) * AXIS_SPAN + z for x, y, z in axis_offsets]
    return (
        sites.select(
            struct("*").alias("site"),
            *[
                axis.alias(name)
                for name, axis in zip(axes, cartesian_km(), strict=True)
            ],
        )
        .withColumn("_level", explode(lit(np.array(levels, dtype=np.int64))))
        .withColumn("_own_cube", _cube(*axes))
        .withColumn("_step", explode(lit(np.array(key_offsets, dtype=np.int64))))
        .select("site", *axes, (col("_own_cube") + col("_step")).alias("_cube"))
    )


def _nearest_by_search(points: DataFrame, sites: DataFrame) -> DataFrame:
    coord_cols = ["lat", "lon"]
    locations = points.select(coord_cols).dropna().distinct()
    candidates = find_candidate_locations(
        locations, coord_cols, sites, F.min(struct(*sites.columns))
    )
    nearest = F.min(struct(km_from(col("place")), "summary"))["summary"].alias("site")
    return measure(candidates.groupBy(coord_cols).agg(nearest)).joined_to(
        points, coord_cols, "left"
    )


def _nearest_by_shortlist(points: DataFrame, sites: pa.Table) -> DataFrame:
    """Find each point's nearest site among the few precomputed candidates for its grid cell.

    The grid is broadcast, so points are not shuffled. Points outside it are compared with all sites.
    """
    lat = sites["lat"].to_numpy()
    lon = sites["lon"].to_numpy()
    margin = max(np.ptp(lat), np.ptp(lon), 0.01) / 4
    area = Area(
        lat.min() - margin, lat.max() + margin, lon.min() - margin, lon.max() + margin
    )
    height = (area.north - area.south) / SHORTLIST_GRID
    width = (area.east - area.west) / SHORTLIST_GRID

    rows, columns = np.divmod(np.arange(OUTSIDE_GRID), SHORTLIST_GRID)
    centres = _unit_vectors(
        area.south + (rows + 0.5) * height, area.west + (columns + 0.5) * width
    )
    radius = math.radians(math.hypot(height, width) / 2)
    is_candidate = _candidate_mask(centres, radius, _unit_vectors(lat, lon))
    is_candidate = np.vstack([is_candidate, np.ones(len(lat), dtype=bool)])
    shortlists = pa.ListArray.from_arrays(
        np.concatenate([[0], is_candidate.sum(axis=1).cumsum()]),
        sites.to_struct_array().combine_chunks().take(is_candidate.nonzero()[1]),
    )
    grid = points.sparkSession.createDataFrame(
        pa.table({"_cell": np.arange(OUTSIDE_GRID + 1), "_shortlist": shortlists})
    )

    max_index = lit(SHORTLIST_GRID - 1)
    row = least(floor((col("lat") - area.south) / height), max_index)
    column = least(floor((col("lon") - area.west) / width), max_index)
    has_coords = isnotnull("lat") & isnotnull("lon")
    cell = when(area.contains(), row * SHORTLIST_GRID + column).when(
        has_coords, OUTSIDE_GRID
    )
    shortlist = col("_shortlist")
    by_distance = transform(
        shortlist, lambda site: struct(km_from(site), site.alias("site"))
    )
    site = when(size(shortlist) == 1, shortlist[0]).otherwise(
        array_min(by_distance)["site"]
    )
    return (
        points.withColumn("_cell", cell)
        .join(broadcast(grid), "_cell", "left")
        .withColumn("site", with_pushdown_barrier(site))
    )


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _candidate_mask(
    centres: np.ndarray, radius: float, sites: np.ndarray
) -> np.ndarray:
    """Return a cell-by-site mask of sites that could be nearest within ``radius`` of each centre.

    A site is excluded if the bisecting plane between it and the centre's nearest site does not
    intersect the cell.
    """
    similarity = centres @ sites.T
    similarity_gap = similarity.max(axis=1, keepdims=True) - similarity
    separation = np.linalg.norm(sites[:, None] - sites, axis=2)[
        similarity.argmax(axis=1)
    ]
    return similarity_gap <= radius * separation + 1e-14
