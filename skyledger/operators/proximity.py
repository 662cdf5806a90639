"""Proximity search using an equi-join on a spatial grid instead of a cross join."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, floor, shiftleft

_AXIS_BITS = 21


@dataclass(frozen=True)
class SearchGrid:
    """A 3D grid of cubic cells for searching within ``radius_m`` of points in earth-centred coordinates.

    Apply :meth:`home` to one side of a join and :meth:`reach` to the other, then join on the cell ID. Two positions
    within the radius match exactly once, including at the poles and across the antimeridian, because a chord is
    never longer than its arc. Larger cells replicate fewer rows but produce more candidate pairs.
    """

    radius_m: float
    radii_per_cube: int = 8

    @property
    def _margin(self) -> float:
        """The search radius, padded for rounding error."""
        return self.radius_m + 1

    def home(
        self, df: DataFrame, point: Sequence[Column], output_col: str
    ) -> DataFrame:
        """Add the ID of the grid cell that contains each point."""
        return df.withColumn(
            output_col,
            self._cube([self._index(coordinate_m) for coordinate_m in point]),
        )

    def reach(
        self, df: DataFrame, point: Sequence[Column], output_col: str
    ) -> DataFrame:
        """Replicate each row to every grid cell within the radius of its point: at most eight, usually one or two."""
        axes = dict(zip(("_x", "_y", "_z"), point, strict=True))
        index_bounds = [
            [
                self._index(col(axis) + offset)
                for offset in (-self._margin, self._margin)
            ]
            for axis in axes
        ]
        cell_ids = array_distinct(
            array(*[self._cube(corner) for corner in itertools.product(*index_bounds)])
        )
        return (
            df.withColumns(axes).withColumn(output_col, explode(cell_ids)).drop(*axes)
        )

    def _index(self, coordinate_m: Column) -> Column:
        return floor(coordinate_m / (self._margin * self.radii_per_cube))

    @staticmethod
    def _cube(indices: Sequence[Column]) -> Column:
        x, y, z = indices
        return shiftleft(x, 2 * _AXIS_BITS) + shiftleft(y, _AXIS_BITS) + z
