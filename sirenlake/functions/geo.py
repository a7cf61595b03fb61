"""Geospatial column functions. Latitudes and longitudes are in degrees."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0

# Margin applied to distance bounds; far larger than any floating-point error.
TOLERANCE_KM = 1e-6


@dataclass(frozen=True)
class Area:
    """A latitude/longitude bounding box."""

    south: float
    north: float
    west: float
    east: float

    def contains(self) -> Column:
        """Check whether ``lat`` and ``lon`` are strictly inside; never true if either is null."""
        lat, lon = col("lat"), col("lon")
        return (
            (lat > self.south)
            & (lat < self.north)
            & (lon > self.west)
            & (lon < self.east)
        )


SERVICE_AREA = Area(south=24.7, north=25.2, west=66.8, east=67.4)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lon_term = F.pow(sin(radians(lon2 - lon1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    # Rounding can push antipodes outside asin's domain. F.least skips nulls, hence the null check.
    clamped = least(F.abs(haversine), lit(1.0))
    has_coordinates = (lat1 + lon1 + lat2 + lon2).isNotNull()
    return when(has_coordinates, asin(sqrt(clamped)) * (2 * EARTH_RADIUS_KM))


def km_from(origin: Column) -> Column:
    """Return the distance from a ``lat``/``lon`` struct to the row's ``lat`` and ``lon``."""
    return haversine_km(origin["lat"], origin["lon"], col("lat"), col("lon"))


def cartesian_km() -> list[Column]:
    """Return Earth-centred x, y and z, which avoid edge cases at the poles and the antimeridian."""
    lat, lon = radians("lat"), radians("lon")
    axis_distance = cos(lat) * EARTH_RADIUS_KM
    return [
        axis_distance * cos(lon),
        axis_distance * sin(lon),
        sin(lat) * EARTH_RADIUS_KM,
    ]


def bounding_box() -> Column:
    """Aggregate positions into a 3D bounding box with ``low`` and ``high`` corners."""
    low, high = (_xyz_struct(map(agg_fn, cartesian_km())) for agg_fn in (F.min, F.max))
    return struct(low.alias("low"), high.alias("high"))


def point_box() -> Column:
    """Return a zero-size ``bounding_box`` at the row's position."""
    point = _xyz_struct(cartesian_km())
    return struct(point.alias("low"), point.alias("high"))


def least_km(one: Column, other: Column) -> Column:
    """Return a lower bound on the great-circle distance between points in two bounding boxes."""
    gaps = [greatest(*_axis_gaps(one, other, axis), lit(0.0)) for axis in "xyz"]
    return _chord_to_arc_km(sqrt(sum(gap**2 for gap in gaps)) - TOLERANCE_KM)


def most_km(one: Column, other: Column) -> Column:
    """Return an upper bound on the great-circle distance between points in two bounding boxes."""
    spans = [least(*_axis_gaps(one, other, axis)) for axis in "xyz"]
    return _chord_to_arc_km(sqrt(sum(span**2 for span in spans)) + TOLERANCE_KM)


def grid_index(coordinate: str, cells_per_degree: int) -> Column:
    """Return the grid row or column index for a latitude or longitude."""
    return floor(col(coordinate) * cells_per_degree)


def _xyz_struct(values: Iterable[Column]) -> Column:
    return struct(
        *[value.alias(axis) for axis, value in zip("xyz", values, strict=True)]
    )


def _axis_gaps(one: Column, other: Column, axis: str) -> tuple[Column, Column]:
    return (
        one["low"][axis] - other["high"][axis],
        other["low"][axis] - one["high"][axis],
    )


def _chord_to_arc_km(chord_km: Column) -> Column:
    sine = least(greatest(chord_km / (2 * EARTH_RADIUS_KM), lit(0.0)), lit(1.0))
    return asin(sine) * (2 * EARTH_RADIUS_KM)
