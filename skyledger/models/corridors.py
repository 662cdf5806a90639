"""Shape-based clustering of complete flight paths into air corridors."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    ceil,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    format_string,
    greatest,
    lit,
    log2,
    rint,
    sqrt,
    struct,
    xxhash64,
)

from skyledger.functions.geo import AXES, cell_id, unpack_cell_id, grid_cell, from_ecef
from skyledger.operators.frames import union_by_name
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.operators.numbering import number_rows
from skyledger.operators.ranking import filter_by_min_size
from skyledger.plans.shapes import NUM_WAYPOINTS, flight_paths, get_waypoint
from skyledger.plans.tracks import LEG_KEY, get_leg_points
from skyledger.scratch import materialize, releases_spent_tables

# Flights at least this long use the coarsest grid; each halving of the length halves the cell size.
LONG_FLIGHT_M = 160_000.0
COARSEST_CELLS_PER_DEGREE = 4

# Waypoint indices at which clusters are split, in order: start, end, midpoint and quarter points.
_SPLIT_STATIONS = (
    0,
    NUM_WAYPOINTS - 1,
    NUM_WAYPOINTS // 2,
    NUM_WAYPOINTS // 4,
    3 * NUM_WAYPOINTS // 4,
)


@releases_spent_tables
def air_corridors(
    facts: DataFrame, aircraft: DataFrame, min_legs: int = 3
) -> DataFrame:
    """Return corridors with at least ``min_legs`` legs, ranked busiest first. Each direction is a separate corridor.

    ``centre_line`` is the mean path as WKT, and ``spread_m`` is the root mean square distance of the flights from it.
    All other legs, including stationary ones, are counted in one additional row with a null ``corridor_no``.
    """
    points = lookup_join(
        get_leg_points(facts, *AXES),
        aircraft.select("aircraft_key"),
        ["aircraft_key"],
        "left_semi",
    )
    flights = materialize(assign_corridors(flight_paths(points)))
    traffic_aggs = [
        count("*").alias("legs"),
        count_distinct("aircraft_key").alias("aircraft"),
        F.min("leg_start").alias("first_flown"),
        F.max("leg_start").alias("last_flown"),
    ]
    by_corridor = flights.groupBy("corridor")
    corridor_stats = by_corridor.agg(
        *traffic_aggs, rint(avg(rint("length_m"))).alias("length_m")
    )
    corridor_stats = materialize_with_size(
        filter_by_min_size(corridor_stats, min_legs, "legs")
    )
    centroids = by_corridor.agg(
        array(*[avg(col("path")[n]) for n in range(3 * NUM_WAYPOINTS)]).alias("centre"),
        avg(_sum_of_squares("path")).alias("mean_square"),
    )
    spread = rint(
        sqrt(F.abs(col("mean_square") - _sum_of_squares("centre")) / NUM_WAYPOINTS)
    )
    corridors = corridor_stats.join(centroids, "corridor")
    enriched = corridors.withColumns(
        {
            "spread_m": spread,
            "centre_line": _as_wkt("centre"),
            "quietness": -col("legs"),
        }
    )
    numbered = number_rows(
        enriched.drop(*centroids.columns), "corridor_no", ["quietness", "centre_line"]
    )
    clustered_legs = lookup_join(flights, corridor_stats, ["corridor"], "left_semi")
    unclustered_stats = (
        points.select(LEG_KEY)
        .distinct()
        .join(clustered_legs, LEG_KEY, "left_anti")
        .agg(*traffic_aggs)
    )
    return union_by_name(
        [
            numbered.rows.drop("quietness"),
            materialize(filter_by_min_size(unclustered_stats, 1, "legs")),
        ]
    )


def assign_corridors(paths: DataFrame) -> DataFrame:
    """Assign a ``corridor`` to each path by splitting clusters at successive waypoints.

    At each waypoint, a flight is snapped to the busiest grid cell in its neighbourhood, counting only flights in its
    current cluster. Flights that snap to the same cell at every split form a corridor, so each is within one cell of
    it at those waypoints. There are no pairwise path comparisons, so the cost is linear in the number of flights.
    """
    grid_level = greatest(ceil(log2(LONG_FLIGHT_M / col("length_m"))), lit(0))
    resolution = COARSEST_CELLS_PER_DEGREE * F.pow(2, grid_level)
    waypoint_cells = {
        f"gate_{n}": cell_id(*grid_cell(from_ecef(get_waypoint("path", n)), resolution))
        for n in _SPLIT_STATIONS
    }
    flights = materialize(paths.withColumns({**waypoint_cells, "corridor": grid_level}))
    for cell_col in waypoint_cells:
        snapped = lookup_join(
            flights,
            materialize_with_size(_find_busiest_nearby_cells(flights, cell_col)),
            ["corridor", cell_col],
        )
        flights = snapped.withColumn("corridor", xxhash64("corridor", "busiest")).drop(
            "busiest"
        )
    return flights.select(*paths.columns, "corridor")


def _find_busiest_nearby_cells(flights: DataFrame, cell_col: str) -> DataFrame:
    """For each corridor and occupied cell in ``cell_col``, find the ``busiest`` cell in its 3x3 neighbourhood."""
    y, x = unpack_cell_id("cell")
    neighbourhood = array(
        *[cell_id(y + dy, x + dx) for dy, dx in itertools.product((-1, 0, 1), repeat=2)]
    )
    return (
        flights.groupBy("corridor", col(cell_col).alias("cell"))
        .count()
        .withColumn(cell_col, explode(neighbourhood))
        .groupBy("corridor", cell_col)
        .agg(
            F.max(struct("count", "cell")).alias("best"),
            bool_or(col("cell") == col(cell_col)).alias("flown"),
        )
        .filter("flown")
        .select("corridor", cell_col, col("best.cell").alias("busiest"))
    )


def _sum_of_squares(path_col: str) -> Column:
    return aggregate(path_col, lit(0.0), lambda acc, x: acc + x * x)


def _as_wkt(path_col: str) -> Column:
    waypoints = [
        from_ecef(get_waypoint(path_col, index)) for index in range(NUM_WAYPOINTS)
    ]
    coords = [
        format_string("%.4f %.4f", waypoint["longitude"], waypoint["latitude"])
        for waypoint in waypoints
    ]
    return format_string("LINESTRING (%s)", concat_ws(", ", *coords))
