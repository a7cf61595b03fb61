"""Spatiotemporal clustering of calls into emergencies, without a pairwise self-join of calls.

Calls are bucketed into space-time grid cells small enough that all calls in a cell are linked.
Neighbouring cells are then checked for links, and each connected component is one emergency.
"""

import datetime as dt
import math
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from sirenlake.functions.geo import (
    EARTH_RADIUS_KM,
    SERVICE_AREA,
    Area,
    bounding_box,
    haversine_km,
    least_km,
)
from sirenlake.operators.components import connected_components
from sirenlake.operators.joins import measure
from sirenlake.sources.storage import stored

MASS_EMERGENCY_CALLS = 5

# Subdivisions per axis for unresolved cells in each pass. A final pass uses exact coordinates.
REFINEMENT_FACTORS = (4, 16, 64, 256, 1024)


@dataclass(frozen=True)
class LinkCriteria:
    """Two calls are linked if both are inside ``area`` and at most ``km`` and ``time`` apart."""

    km: float = 0.2
    time: dt.timedelta = dt.timedelta(minutes=10)
    area: Area = SERVICE_AREA

    @property
    def micros(self) -> int:
        return self.time // dt.timedelta(microseconds=1)

    @property
    def reach(self) -> dict[str, int]:
        """Maximum offset between two linked calls, in grid rows and columns."""
        max_width, min_width = self._widths_of_a_degree()
        return {"row": 2, "column": math.ceil(1.501 * max_width / min_width)}

    def cell(self, subdivisions: int = 1) -> Column:
        """Return a call's time ``slot`` and its ``row`` and ``column`` on a ``km / 1.5`` grid."""
        height = math.degrees(self.km / 1.5 / EARTH_RADIUS_KM)
        width = height / self._widths_of_a_degree()[0]
        slot = call_function(
            "div", col("at") - pmod("at", self.micros), lit(self.micros)
        )
        return struct(
            slot.alias("slot"),
            floor(col("lat") / height * subdivisions).alias("row"),
            floor(col("lon") / width * subdivisions).alias("column"),
        )

    def _widths_of_a_degree(self) -> list[float]:
        """Return the area's max and min length of one degree of longitude, in latitude degrees."""
        south, north = self.area.south, self.area.north
        latitudes = min(max(0.0, south), north), max(abs(south), abs(north))
        return [math.cos(math.radians(latitude)) for latitude in latitudes]


def group_calls(
    incidents: DataFrame,
    criteria: LinkCriteria = LinkCriteria(),
    mass_threshold: int = MASS_EMERGENCY_CALLS,
) -> DataFrame:
    """Assign each incident to an emergency, a cluster of transitively linked calls.

    The emergency id is the incident id of its earliest call, with ties broken by the lowest id.
    An incident with no links, or no coordinates inside the area, forms its own emergency.
    """
    calls = incidents.select("incident_id", "ts_call", "lat", "lon")
    calls = calls.withColumn("at", unix_micros("ts_call"))
    calls = calls.withColumn("cell", when(criteria.area.contains(), criteria.cell()))
    calls_in_area = calls.dropna(subset="cell")
    call_key = struct("ts_call", "incident_id")
    aggs = (
        count("*").alias("calls"),
        F.min(call_key).alias("opening"),
        F.max("ts_call").alias("end"),
    )
    cells = stored(
        calls_in_area.groupBy("cell").agg(_call_bounds().alias("outline"), *aggs)
    )

    components = connected_components(
        _find_cell_links(cells, calls_in_area, criteria)
    ).toDF("cell", "root")
    clustered_cells = stored(
        cells.drop("outline")
        .join(components, "cell", "left")
        .filter(isnotnull("root") | (col("calls") > 1))
        .withColumn("root", coalesce("root", "cell"))
    )
    emergencies = clustered_cells.groupBy("root").agg(
        F.sum("calls").alias("calls"),
        F.min("opening").alias("opening"),
        F.max("end").alias("end"),
    )
    emergency_by_cell = measure(emergencies).joined_to(
        clustered_cells.select("cell", "root"), ["root"]
    )
    joined = measure(emergency_by_cell).joined_to(calls_in_area, ["cell"], "left")
    first_call = coalesce("opening", call_key)
    call_count = coalesce("calls", lit(1))
    return joined.unionByName(
        calls.filter(isnull("cell")), allowMissingColumns=True
    ).select(
        "incident_id",
        first_call["incident_id"].alias("emergency_id"),
        call_count.alias("calls"),
        first_call["ts_call"].alias("first_call_ts"),
        coalesce("end", "ts_call").alias("last_call_ts"),
        (call_count >= mass_threshold).alias("is_mass"),
    )


def _call_bounds() -> Column:
    """Aggregate calls to their ``first`` and ``last`` call, bounding ``box`` and ``is_point``."""
    call = struct("at", "lat", "lon")
    is_point = (F.min("lat") == F.max("lat")) & (F.min("lon") == F.max("lon"))
    return struct(
        F.min(call).alias("first"),
        F.max(call).alias("last"),
        bounding_box().alias("box"),
        is_point.alias("is_point"),
    )


def _find_cell_links(
    cells: DataFrame, calls: DataFrame, criteria: LinkCriteria
) -> DataFrame:
    """Return the edges between linked cells as ``node`` and ``neighbour``, in both directions.

    Comparing one cell's last call with the other's first resolves most pairs, and bounding boxes
    prune most of the rest. Only unresolved pairs have both cells subdivided and checked again.
    """
    last = col("early.last")
    first = col("late.first")
    in_window = first["at"] - last["at"] <= criteria.micros
    is_candidate = in_window & (
        least_km(col("early.box"), col("late.box")) <= criteria.km
    )
    is_link = (
        haversine_km(last["lat"], last["lon"], first["lat"], first["lon"])
        <= criteria.km
    )
    is_unresolved = ~col("is_link") & ~(col("early.is_point") & col("late.is_point"))

    edge_cols, links = ["node", "neighbour"], []
    pairs = _find_neighbour_cells(cells, criteria)
    parent_cell = criteria.cell()
    finer_grids = map(criteria.cell, REFINEMENT_FACTORS)
    while True:
        candidates = (
            pairs.filter(is_candidate)
            .withColumn("is_link", is_link)
            .withColumn("is_open", is_unresolved)
        )
        candidates = stored(candidates.drop("early", "late"))
        links.append(candidates.filter("is_link").select(edge_cols))
        pairs = stored(
            candidates.filter("is_open").join(links[-1], edge_cols, "left_anti")
        )
        if pairs.isEmpty():
            edges = reduce(DataFrame.union, links)
            return edges.union(edges.select(edge_cols[::-1]))

        unresolved_cells = measure(
            pairs.select(explode(array(*edge_cols)).alias("cell")).distinct()
        )
        calls = stored(unresolved_cells.joined_to(calls, ["cell"]))
        subcell = next(finer_grids, struct("lat", "lon"))
        bounds = calls.groupBy(parent_cell.alias("whole"), subcell.alias("part")).agg(
            _call_bounds()
        )
        for side in ("early", "late"):
            coarse = pairs.withColumnRenamed(f"{side}_part", "whole")
            pairs = coarse.join(
                bounds.toDF("whole", f"{side}_part", side), "whole"
            ).drop("whole")
        parent_cell = subcell


def _find_neighbour_cells(cells: DataFrame, criteria: LinkCriteria) -> DataFrame:
    """Pair each cell with the nearby cells that sort after it (at most a few dozen).

    The join key is a block twice as wide as ``criteria.reach``, so each cell probes four blocks in
    each of two time slots.
    """

    def block_key(
        slot_offset: int = 0, row_offset: int = 0, column_offset: int = 0
    ) -> Column:
        offsets = {"row": row_offset, "column": column_offset}
        block_coords = [
            floor((col("cell")[axis] + offsets[axis] * radius) / (2 * radius))
            for axis, radius in criteria.reach.items()
        ]
        return xxhash64(col("cell.slot") + slot_offset, *block_coords)

    probe_keys = array(
        *[block_key(*offset) for offset in product((0, 1), (-1, 1), (-1, 1))]
    )
    early = cells.select(explode(probe_keys), "cell", "cell", "outline")
    late = cells.select(block_key(), "cell", "cell", "outline")
    return (
        early.toDF("block", "node", "early_part", "early")
        .join(late.toDF("block", "neighbour", "late_part", "late"), "block")
        .filter(col("node") < col("neighbour"))
        .drop("block")
    )
