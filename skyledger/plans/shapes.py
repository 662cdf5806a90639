"""Resample each flight to a fixed number of waypoints so that whole flights can be compared and averaged.

A ``path`` is a flat array of earth-centred (ECEF) coordinates in whole metres: x, y and z of the first waypoint, then
of the second, and so on. Waypoints are evenly spaced by distance flown, so a path does not depend on speed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lag,
    lead,
    least,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from skyledger.functions.columns import ColumnOrName, as_column, null_to_zero
from skyledger.functions.flying import MAX_PLAUSIBLE_SPEED
from skyledger.functions.geo import distance_m, to_ecef, has_coordinates
from skyledger.functions.times import DAY, period_number, seconds_between
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.operators.timeline import preceding_window, cumulative_window
from skyledger.plans.tracks import LEG_KEY
from skyledger.scratch import materialize, releases_spent_tables

NUM_WAYPOINTS = 9

_LEG_DAY_KEY = [*LEG_KEY, "day"]


def get_waypoint(path: ColumnOrName, index: int) -> list[Column]:
    """Return the coordinates of the waypoint at ``index``. Negative indices count from the end."""
    return [as_column(path)[3 * (index % NUM_WAYPOINTS) + axis] for axis in range(3)]


def euclidean_distance(point_a: list[Column], point_b: list[Column]) -> Column:
    return sqrt(sum(F.pow(a - b, 2) for a, b in zip(point_a, point_b, strict=True)))


@releases_spent_tables
def flight_paths(points: DataFrame) -> DataFrame:
    """Compute the ``path`` and ``length_m`` of each leg of non-zero length, using its points with coordinates.

    A position fix that cannot be reached from either neighbour at a plausible speed is dropped as a sensor error.
    """
    fix = struct("snapshot_ts", "latitude", "longitude").alias("fix")
    fixes = points.filter(has_coordinates()).select(
        *LEG_KEY, period_number("snapshot_ts", DAY).alias("day"), fix
    )
    is_plausible = (
        least(_speed_between("previous", "fix"), _speed_between("fix", "next"))
        <= MAX_PLAUSIBLE_SPEED
    )
    valid_fixes = materialize(
        _with_neighbours(fixes).filter(is_plausible).select(fixes.columns)
    )
    # Use integer millimetres so the total length does not depend on summation order.
    step_mm = rint(1000 * distance_m("previous", "fix")).cast("long")
    steps = materialize(
        _with_neighbours(valid_fixes)
        .withColumn("step", step_mm)
        .filter(col("step") > 0)
        .drop("next")
    )

    # Each step emits the waypoints that fall within it; the first step also emits the starting waypoint.
    step_start_mm = col("flown") - col("step")
    leg_length_mm = col("length")
    first_index = when(step_start_mm == 0, 0).otherwise(
        floor(step_start_mm * (NUM_WAYPOINTS - 1) / leg_length_mm) + 1
    )
    last_index = floor(col("flown") * (NUM_WAYPOINTS - 1) / leg_length_mm)
    fraction = (
        col("station") * leg_length_mm / (NUM_WAYPOINTS - 1) - step_start_mm
    ) / col("step")
    coordinates = [
        rint(a + (b - a) * fraction)
        for a, b in zip(to_ecef("previous"), to_ecef("fix"))
    ]
    waypoints = sort_array(
        collect_list(struct("station", array(*coordinates).alias("place")))
    )
    return (
        _with_distance_flown(steps)
        .withColumn(
            "station",
            explode(when(first_index <= last_index, sequence(first_index, last_index))),
        )
        .groupBy(*LEG_KEY, (leg_length_mm / 1000).alias("length_m"))
        .agg(flatten(waypoints["place"]).alias("path"))
    )


def _speed_between(start_col: str, end_col: str) -> Column:
    return try_divide(
        distance_m(start_col, end_col),
        seconds_between(f"{start_col}.snapshot_ts", f"{end_col}.snapshot_ts"),
    )


def _build_leg_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return windows over a leg's fixes per day and its daily aggregates, so no partition holds a whole long leg."""
    return Window.partitionBy(*_LEG_DAY_KEY).orderBy(
        "fix.snapshot_ts"
    ), Window.partitionBy(*LEG_KEY).orderBy("day")


def _with_neighbours(fixes: DataFrame) -> DataFrame:
    """Add the leg's ``previous`` and ``next`` fix, using each day's first and last fix to cross day boundaries."""
    intraday_window, cross_day_window = _build_leg_windows()
    daily_endpoints = fixes.groupBy(*_LEG_DAY_KEY).agg(
        F.min("fix").alias("first"), F.max("fix").alias("last")
    )
    cross_day_neighbours = {
        "previous": lag("last").over(cross_day_window),
        "next": lead("first").over(cross_day_window),
    }
    boundary_fixes = (
        daily_endpoints.withColumns(cross_day_neighbours)
        .filter(coalesce(*cross_day_neighbours).isNotNull())
        .select(*_LEG_DAY_KEY, *cross_day_neighbours)
    )
    intraday_neighbours = {
        "previous": lag("fix").over(intraday_window),
        "next": lead("fix").over(intraday_window),
    }
    joined = lookup_join(
        fixes, materialize_with_size(boundary_fixes), _LEG_DAY_KEY, "left"
    )
    return joined.withColumns(
        {
            name: coalesce(neighbour, name)
            for name, neighbour in intraday_neighbours.items()
        }
    )


def _with_distance_flown(steps: DataFrame) -> DataFrame:
    """Add the cumulative distance ``flown`` and total leg ``length`` from intraday sums plus other days' totals."""
    intraday_window, cross_day_window = _build_leg_windows()
    daily_totals = steps.groupBy(*_LEG_DAY_KEY).agg(F.sum("step").alias("own"))
    earlier_days_mm = (
        F.sum("own").over(preceding_window(cross_day_window)).alias("on_earlier_days")
    )
    other_days_mm = (
        F.sum("own").over(Window.partitionBy(*LEG_KEY)) - col("own")
    ).alias("on_other_days")
    daily_offsets = daily_totals.select(
        *_LEG_DAY_KEY, earlier_days_mm, other_days_mm
    ).filter(col("on_other_days") > 0)
    return lookup_join(
        steps, materialize_with_size(daily_offsets), _LEG_DAY_KEY, "left"
    ).withColumns(
        {
            "flown": null_to_zero("on_earlier_days")
            + F.sum("step").over(cumulative_window(intraday_window)),
            "length": null_to_zero("on_other_days")
            + F.sum("step").over(Window.partitionBy(*_LEG_DAY_KEY)),
        }
    )
