"""Airfield detection from ground observations and analysis of the flight network between airfields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from skyledger.functions.columns import all_not_null, sum_columns
from skyledger.functions.flying import count_observations, is_grounded
from skyledger.functions.geo import (
    cell_id,
    unpack_cell_id,
    distance_m,
    to_ecef,
    has_coordinates,
    grid_cell,
    position,
)
from skyledger.functions.times import HOUR
from skyledger.operators.frames import union_by_name
from skyledger.operators.graph import connected_components, page_rank, shortest_paths
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.operators.proximity import SearchGrid
from skyledger.operators.ranking import filter_by_min_size, ranking_order
from skyledger.operators.timeline import TimeSlicer
from skyledger.plans.star import replace_key_with_address
from skyledger.plans.tracks import LEG_KEY, LOAD_ORDER, infer_leg_endpoints
from skyledger.plans.traffic import AIRFIELD_CELLS_PER_DEGREE
from skyledger.scratch import materialize, releases_spent_tables

# (row, column) offsets for four of a cell's eight neighbours. Adjacency is symmetric, so the rest are redundant.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


@releases_spent_tables
def ground_sites(
    facts: DataFrame, cells_per_degree: int = 64, min_observations: int = 3
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least ``min_observations`` ground observations into sites."""
    visits = materialize(
        facts.filter(is_grounded() & has_coordinates())
        .groupBy(
            cell_id(*grid_cell(position(), cells_per_degree)).alias("node"),
            "aircraft_key",
        )
        .agg(count_observations(), *sum_columns("latitude", "longitude"))
    )
    dense_cells = materialize(
        filter_by_min_size(
            visits.groupBy("node").agg(*sum_columns("observations")), min_observations
        ).select("node")
    )
    y, x = unpack_cell_id("node")
    neighbour_id = explode(
        array(*[cell_id(y + dy, x + dx) for dy, dx in _FORWARD_NEIGHBOURS])
    )
    candidate_edges = dense_cells.select(
        col("node").alias("source"), neighbour_id.alias("target")
    )
    components = connected_components(
        candidate_edges.join(dense_cells.toDF("target"), "target", "left_semi")
    )
    site_cells = dense_cells.join(components, "node", "left").select(
        "node", coalesce("component", "node").alias("site")
    )
    sites = (
        lookup_join(visits, materialize_with_size(site_cells), ["node"])
        .groupBy("site")
        .agg(
            *unpack_cell_id(F.min("node"), "site"),
            count_distinct("node").alias("cells"),
            *sum_columns("observations"),
            count_distinct("aircraft_key").alias("aircraft"),
            *[
                (F.sum(axis) / F.sum("observations")).alias(axis)
                for axis in ("latitude", "longitude")
            ],
        )
    )
    return sites.drop("site")


@releases_spent_tables
def flight_airfields(
    facts: DataFrame,
    aircraft: DataFrame,
    radius_m: float = 30_000.0,
    max_altitude: float = 3000.0,
) -> DataFrame:
    """Match each leg's endpoints to the nearest :func:`ground_sites` within ``radius_m`` and classify its ``kind``.

    An endpoint with no observed take-off or landing is still used if the aircraft was at or below ``max_altitude``.
    """
    legs = materialize(infer_leg_endpoints(facts, max_altitude))
    grid = SearchGrid(radius_m, radii_per_cube=3)
    sites = ground_sites(facts).select(
        cell_id("site_y", "site_x").alias("site"), position().alias("centre")
    )
    leg_cols = [*LEG_KEY, "leg_end"]
    endpoints = legs.unpivot(leg_cols, ["departure", "arrival"], "end", "place").filter(
        all_not_null("place")
    )
    site_index = materialize_with_size(grid.reach(sites, to_ecef("centre"), "cube"))
    candidates = lookup_join(
        grid.home(endpoints, to_ecef("place"), "cube"), site_index, ["cube"]
    )
    distances = candidates.select(
        *leg_cols, "end", distance_m("place", "centre").alias("metres"), "site"
    )

    def nearest_site(endpoint: str) -> Column:
        return F.min(when(col("end") == endpoint, struct("metres", "site")))["site"]

    grouped_by_leg = union_by_name(
        [distances.filter(col("metres") <= radius_m), legs.select(leg_cols)]
    ).groupBy(leg_cols)
    legs_with_sites = grouped_by_leg.agg(
        nearest_site("departure").alias("origin"),
        nearest_site("arrival").alias("destination"),
    )
    kind = (
        when(col("origin") == col("destination"), "local")
        .when(all_not_null("origin", "destination"), "transfer")
        .when(all_not_null("origin"), "outbound")
        .when(all_not_null("destination"), "inbound")
        .otherwise("unplaced")
    )
    cell_cols = [
        column
        for endpoint in ("origin", "destination")
        for column in unpack_cell_id(endpoint, endpoint)
    ]
    return replace_key_with_address(
        legs_with_sites.select(*leg_cols, *cell_cols, kind.alias("kind")), aircraft
    )


def build_airfield_links(facts: DataFrame, max_seconds: int = 6 * HOUR) -> DataFrame:
    """Build directed edges between grid cells, with the number of ``hops`` and the minimum duration in ``seconds``.

    A hop is two consecutive ground observations of an aircraft in different cells, at most ``max_seconds`` apart.
    """
    slicer = TimeSlicer("aircraft_key", LOAD_ORDER, reach=max_seconds)
    ground_points = slicer.lay_out(facts).filter(is_grounded() & has_coordinates())
    with_cell = ground_points.withColumn(
        "cell", cell_id(*grid_cell(position(), AIRFIELD_CELLS_PER_DEGREE))
    )
    return (
        slicer.with_previous(with_cell, ["cell"])
        .filter(col("cell") != col("previous.cell"))
        .groupBy(col("previous.cell").alias("source"), col("cell").alias("target"))
        .agg(count("*").alias("hops"), F.min("seconds").alias("seconds"))
    )


def hub_rank(facts: DataFrame) -> DataFrame:
    """Compute each airfield's departures, arrivals and PageRank, weighting edges by hop count."""
    edges = materialize(build_airfield_links(facts))
    endpoint_counts = union_by_name(
        edges.select(col(endpoint).alias("node"), col("hops").alias(name))
        for endpoint, name in (("source", "departures"), ("target", "arrivals"))
    )
    traffic = endpoint_counts.groupBy("node").agg(
        *sum_columns("departures", "arrivals")
    )
    scores = page_rank(edges.withColumnRenamed("hops", "weight"))
    return traffic.join(scores, "node").select(
        *unpack_cell_id("node"), "departures", "arrivals", "score"
    )


@releases_spent_tables
def hops_from_hub(facts: DataFrame) -> DataFrame:
    """Compute shortest paths from the airfield with the most departures, minimizing hops and time independently."""
    edges = materialize(build_airfield_links(facts))
    departures = edges.groupBy(col("source").alias("node")).agg(*sum_columns("hops"))
    hub = departures.orderBy(*ranking_order("hops", "node")).limit(1)
    distances = shortest_paths(
        edges.withColumn("hops", lit(1).cast("long")), hub, ["hops", "seconds"]
    )
    return distances.select(
        *unpack_cell_id("node"),
        col("hops").cast("int").alias("fewest_hops"),
        col("seconds").alias("least_seconds"),
    )
