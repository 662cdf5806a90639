"""Anomaly scoring for flights whose path, speed or altitude is unusual for their route and aircraft type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    greatest,
    lit,
    log2,
    rint,
    sqrt,
    try_divide,
    when,
)

from skyledger.functions.columns import null_to_false, all_not_null
from skyledger.functions.flying import plausible_altitude, plausible_speed
from skyledger.functions.geo import grid_cell, from_ecef
from skyledger.functions.rounding import repeatable_mean
from skyledger.operators.joins import lookup_join
from skyledger.operators.peers import PEER_GROUP, PeerGroups
from skyledger.operators.ranking import compute_exact_percentiles
from skyledger.plans.shapes import (
    NUM_WAYPOINTS,
    flight_paths,
    get_waypoint,
    euclidean_distance,
)
from skyledger.plans.star import with_registration
from skyledger.plans.tracks import LEG_KEY, get_leg_points
from skyledger.plans.traffic import ROUTE_CELLS_PER_DEGREE
from skyledger.scratch import materialize, releases_spent_tables

ROUTE_COLUMNS = ["from_y", "from_x", "to_y", "to_x"]
AIRCRAFT_TYPE_COLUMNS = ["category", "manufacturer", "model"]

# Grouping keys for each peer group level, from most preferred to the final fallback.
PEER_GROUP_KEYS = {
    "route_and_type": [*ROUTE_COLUMNS, *AIRCRAFT_TYPE_COLUMNS],
    "type_and_length": [*AIRCRAFT_TYPE_COLUMNS, "length_class"],
    "route_and_category": [*ROUTE_COLUMNS, "category"],
    "category_and_length": ["category", "length_class"],
    "category": ["category"],
}

# Lower bound on each measure's spread, so that low-variance peer groups do not make small deviations look anomalous.
# Detour and cross-track offset ("sideways") are in thousandths of the distance flown.
MIN_SPREAD = {
    "detour": 20.0,
    "sideways": 20.0,
    "mean_speed": 5.0,
    "top_altitude": 300.0,
}

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@releases_spent_tables
def anomalous_flights(
    facts: DataFrame,
    aircraft: DataFrame,
    registry: DataFrame,
    threshold: float = 4.0,
    min_peers: int = 12,
) -> DataFrame:
    """Score each leg by its absolute robust z-score relative to the median of its peer group.

    ``score`` is the maximum of the path, speed and altitude scores, and ``reason`` identifies which one it is. The
    score is null for stationary legs and for legs with too few peers even at the category level.
    """
    flights = materialize(build_flight_features(facts, aircraft, registry))
    peer_groups = PeerGroups(list(PEER_GROUP_KEYS.values()), min_peers)
    memberships = peer_groups.memberships(flights.filter(all_not_null("length_class")))
    unpivoted = memberships.unpivot(PEER_GROUP, list(MIN_SPREAD), "measure", "value")
    quartiles = compute_exact_percentiles(
        unpivoted,
        [*PEER_GROUP, "measure"],
        "value",
        {"lower": 25, "median": 50, "upper": 75},
    )
    stat_exprs = {
        "median": col("median"),
        "spread": (col("upper") - col("lower")) / _IQR_PER_STDDEV,
    }
    peer_stats = (
        quartiles.filter(col("size") >= min_peers)
        .groupBy(*PEER_GROUP)
        .agg(
            F.max("size").alias("size"),
            *[
                F.max(when(col("measure") == measure, expr)).alias(f"{measure}_{name}")
                for measure in MIN_SPREAD
                for name, expr in stat_exprs.items()
            ],
        )
    )

    scores = {
        "path": greatest(_robust_z_score("detour"), _robust_z_score("sideways")),
        "speed": _robust_z_score("mean_speed"),
        "altitude": _robust_z_score("top_altitude"),
    }
    scored = peer_groups.attach(flights, peer_stats).withColumns(
        {f"{name}_score": score for name, score in scores.items()}
    )
    score = greatest(*[f"{name}_score" for name in scores])
    return scored.select(
        "icao24",
        "leg_start",
        "leg_end",
        *ROUTE_COLUMNS,
        *AIRCRAFT_TYPE_COLUMNS,
        "mean_speed",
        "top_altitude",
        get(lit(list(PEER_GROUP_KEYS)), "peer_level").alias("compared_with"),
        col("size").alias("peers"),
        *[f"{name}_score" for name in scores],
        score.alias("score"),
        coalesce(*[when(col(f"{name}_score") == score, name) for name in scores]).alias(
            "reason"
        ),
        null_to_false(score >= threshold).alias("is_anomalous"),
    )


def build_flight_features(
    facts: DataFrame, aircraft: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each leg's aircraft type, route and measures rounded to whole units, ignoring implausible readings."""
    points = get_leg_points(facts, "latitude", "longitude", "altitude", "ground_speed")
    leg_stats = points.groupBy(*LEG_KEY).agg(
        F.max("snapshot_ts").alias("leg_end"),
        rint(repeatable_mean(plausible_speed())).alias("mean_speed"),
        rint(F.max(plausible_altitude())).alias("top_altitude"),
    )
    start = get_waypoint("path", 0)
    end = get_waypoint("path", -1)
    length = col("length_m")
    path_features = materialize(flight_paths(points)).select(
        *LEG_KEY,
        *grid_cell(from_ecef(start), ROUTE_CELLS_PER_DEGREE, "from"),
        *grid_cell(from_ecef(end), ROUTE_CELLS_PER_DEGREE, "to"),
        floor(log2(length)).alias("length_class"),
        rint(1000 * (1 - euclidean_distance(start, end) / length)).alias("detour"),
        rint(
            1000
            * _cross_track_distance(
                start, end, get_waypoint("path", NUM_WAYPOINTS // 2)
            )
            / length
        ).alias("sideways"),
    )
    aircraft_types = with_registration(aircraft, registry).select(
        "aircraft_key", "icao24", *AIRCRAFT_TYPE_COLUMNS
    )
    return lookup_join(
        leg_stats.join(path_features, LEG_KEY, "left"), aircraft_types, ["aircraft_key"]
    )


def _cross_track_distance(
    start: list[Column], end: list[Column], point: list[Column]
) -> Column:
    """Return the signed distance from ``point`` to the plane of the great circle through ``start`` and ``end``."""
    normal = [
        start[a] * end[b] - start[b] * end[a] for a, b in ((1, 2), (2, 0), (0, 1))
    ]
    dot_product = sum(n * coord for n, coord in zip(normal, point, strict=True))
    return try_divide(dot_product, sqrt(sum(n * n for n in normal)))


def _robust_z_score(measure: str) -> Column:
    spread = greatest(f"{measure}_spread", lit(MIN_SPREAD[measure]))
    return when(
        all_not_null("length_class"),
        F.round(F.abs(col(measure) - col(f"{measure}_median")) / spread, 2),
    )
