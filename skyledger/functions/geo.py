"""Geospatial expressions. A position is a struct of ``latitude`` and ``longitude`` in degrees."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    hypot,
    nanvl,
    pi,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    struct,
)

from skyledger.functions.columns import ColumnOrName, as_column, all_not_null

EARTH_RADIUS_M = 6_371_000.0
AXES = ("latitude", "longitude")


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


MONITORED_AREA = BoundingBox(south=45.0, north=62.0, west=-80.0, east=-57.0)


def in_area(area: BoundingBox) -> Column:
    return col("latitude").between(area.south, area.north) & col("longitude").between(
        area.west, area.east
    )


def has_coordinates() -> Column:
    return all_not_null(*AXES)


def position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Build a position struct, by default from the ``latitude`` and ``longitude`` columns."""
    return struct(
        as_column(latitude).alias("latitude"), as_column(longitude).alias("longitude")
    )


def distance_m(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle (haversine) distance in metres between two positions, or null if either is missing."""
    start, end = as_column(start), as_column(end)
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    # For antipodal points, floating-point error can push the argument just outside the domain of asin.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(F.abs(haversine))), pi() / 2)


def cell_index(degrees: ColumnOrName, cells_per_degree: int | Column) -> Column:
    return floor(as_column(degrees) * cells_per_degree).try_cast("int")


def grid_cell(
    point: ColumnOrName, cells_per_degree: int | Column, prefix: str = "cell"
) -> list[Column]:
    """Return the row (``<prefix>_y``) and column (``<prefix>_x``) of the grid cell containing a position."""
    point = as_column(point)
    return [
        cell_index(point["latitude"], cells_per_degree).alias(f"{prefix}_y"),
        cell_index(point["longitude"], cells_per_degree).alias(f"{prefix}_x"),
    ]


def cell_id(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Pack a cell's row and column into a single ID that sorts in row-major order."""
    return shiftleft(as_column(y).cast("long"), 32) + (
        as_column(x).cast("long") + 2**31
    )


def unpack_cell_id(packed_id: ColumnOrName, prefix: str = "cell") -> list[Column]:
    """Return the row and column packed by :func:`cell_id`."""
    packed_id = as_column(packed_id)
    return [
        shiftright(packed_id, 32).cast("int").alias(f"{prefix}_y"),
        (packed_id.bitwiseAND(2**32 - 1) - 2**31).cast("int").alias(f"{prefix}_x"),
    ]


def to_ecef(point: ColumnOrName) -> list[Column]:
    """Convert a position to ECEF coordinates in metres, which are continuous at the poles and the antimeridian."""
    point = as_column(point)
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return [
        xy_radius * cos(longitude),
        xy_radius * sin(longitude),
        EARTH_RADIUS_M * sin(latitude),
    ]


def from_ecef(xyz: Sequence[Column]) -> Column:
    """Convert ECEF coordinates to a position by projecting them onto the Earth's surface."""
    x, y, z = xyz
    return position(F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x)))
