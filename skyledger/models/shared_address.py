"""Separation of observations into one track per aircraft when several transponders share an address.

A *tracklet* is a consecutive run of an address's points, within one day and callsign, that one aircraft could have
flown. Each tracklet's end is joined to the starts near it in time and space, and mutual best matches are linked. The
resulting chains are *sightings*: periods in which one aircraft is continuously observed. Sightings are then linked the
same way across progressively longer gaps. Chains are merged at every step, so each time bucket holds only a few per
transponder.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    lag,
    last,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from skyledger.functions.callsigns import (
    callsign_prefix,
    is_airline_callsign,
    is_registration_callsign,
)
from skyledger.functions.columns import any_of, null_to_false, null_to_zero, sum_columns
from skyledger.functions.flying import MAX_PLAUSIBLE_SPEED
from skyledger.functions.geo import AXES, distance_m, to_ecef, has_coordinates
from skyledger.functions.times import DAY, period_number
from skyledger.operators.dedup import first_per_key
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.operators.proximity import SearchGrid
from skyledger.operators.timeline import (
    first_non_null,
    last_non_null_before,
    latest,
    with_row_number_by_time,
    cumulative_window,
)
from skyledger.plans.star import FACT_GRAIN, replace_key_with_address
from skyledger.plans.tracks import LOAD_ORDER, MAX_GAP_SECONDS
from skyledger.scratch import (
    materialize,
    materialize_with_metrics,
    releases_spent_tables,
)

# A position fix can lag its snapshot by a minute, so positions this far apart may still belong to one aircraft.
STALENESS_M = 60 * MAX_PLAUSIBLE_SPEED

# Minimum fixes to confirm a moving or stationary transponder. A stationary one needs more, as it may be a stuck sensor.
MOVING_FIXES, STANDING_FIXES = 3, 6

# In the link cost, this many metres of distance are equivalent to a one-second time gap.
_METRES_PER_SECOND = 25.0
_HORIZON_GROWTH = 64
_SIDES = ["source", "target"]


@releases_spent_tables
def split_shared_address(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return the points of each shared address with a 1-based ``track_no``. Only duplicate fixes are dropped.

    An address is shared if two of its sightings could not have come from one aircraft, and they either have enough
    fixes or differ in callsign. Within a track, each position is reachable from the previous one in the elapsed time,
    and the operator is the same across coverage gaps. Isolated fixes get no track, nor do fixes at exactly (0, 0),
    which faulty sensors report. A point without a position inherits the track of its tracklet.
    """
    points = materialize(_assign_tracklets(facts))
    tracklets = materialize(_aggregate_tracklets(points))
    labelled = materialize(_label_chains(tracklets, _link_by_proximity(tracklets)))
    sightings = materialize(
        _merge_chains(labelled).filter(col("start.second") < col("end.second"))
    )
    shared_addresses = materialize_with_size(
        _find_shared_addresses(labelled, sightings)
    )

    def filter_to_shared(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, shared_addresses, ["aircraft_key"], "left_semi")

    chain_to_track = _assign_track_numbers(filter_to_shared(sightings))
    tracklet_to_track = lookup_join(
        filter_to_shared(labelled), materialize_with_size(chain_to_track), ["chain"]
    ).select("node", "track_no")
    assigned = lookup_join(
        filter_to_shared(points),
        materialize_with_size(tracklet_to_track),
        ["node"],
        "left",
    )
    track_no = when(~_at_origin(), col("track_no")).alias("track_no")
    result = assigned.select(
        "aircraft_key", track_no, "snapshot_ts", *LOAD_ORDER, "callsign", *AXES
    )
    return replace_key_with_address(result, aircraft)


def _at_origin() -> Column:
    return null_to_false((col("latitude") == 0) & (col("longitude") == 0))


def _elapsed_seconds(earlier: str, later: str) -> Column:
    return col(f"{later}.second") - col(f"{earlier}.second")


def _max_distance_m(seconds: Column) -> Column:
    return when(seconds == 0, STALENESS_M).otherwise(MAX_PLAUSIBLE_SPEED * seconds)


def _is_reachable(earlier: str, later: str) -> Column:
    return distance_m(earlier, later) <= _max_distance_m(
        _elapsed_seconds(earlier, later)
    )


def _assign_tracklets(facts: DataFrame) -> DataFrame:
    """Deduplicate points and add a ``fix`` struct and a tracklet ID, ``node`` (the tracklet's first observation key)."""
    deduplicated = first_per_key(
        facts.select(*FACT_GRAIN, *LOAD_ORDER, "callsign", *AXES),
        [*FACT_GRAIN, *AXES],
        LOAD_ORDER,
    )
    fix = when(
        has_coordinates() & ~_at_origin(),
        struct(unix_seconds("snapshot_ts").alias("second"), *AXES),
    )
    day_window = Window.partitionBy("aircraft_key", "day").orderBy("snapshot_ts", *AXES)
    same_callsign = lag("day").over(day_window).isNotNull() & lag("callsign").over(
        day_window
    ).eqNullSafe(col("callsign"))
    is_discontinuity = null_to_false(
        (_elapsed_seconds("last_fix", "fix") > MAX_GAP_SECONDS)
        | ~_is_reachable("last_fix", "fix")
    )
    return (
        deduplicated.withColumns({"fix": fix, "day": period_number("snapshot_ts", DAY)})
        .withColumns(
            {
                "last_fix": last_non_null_before("fix", day_window),
                "same_callsign": same_callsign,
            }
        )
        .withColumn(
            "node",
            when(is_discontinuity | ~col("same_callsign"), col("observation_key")),
        )
        .withColumn(
            "node", last("node", ignorenulls=True).over(cumulative_window(day_window))
        )
        .select(*deduplicated.columns, "fix", "node")
    )


def _aggregate_tracklets(points: DataFrame) -> DataFrame:
    """Aggregate each tracklet to a chain row: ``start`` and ``end`` fixes and callsigns, ``operator`` and fix count."""
    operator = when(is_airline_callsign(), callsign_prefix()).when(
        is_registration_callsign(), col("callsign")
    )
    callsign_cols = [
        col("callsign").alias("first_callsign"),
        col("callsign").alias("last_callsign"),
    ]
    by_tracklet = points.filter(col("fix").isNotNull()).groupBy(
        "aircraft_key", "node", *callsign_cols, operator.alias("operator")
    )
    return by_tracklet.agg(
        F.min("fix").alias("start"),
        F.max("fix").alias("end"),
        count("*").alias("fixes"),
    )


def _link_by_proximity(tracklets: DataFrame) -> DataFrame:
    grid, (ends, starts) = SearchGrid(
        MAX_PLAUSIBLE_SPEED * MAX_GAP_SECONDS
    ), _ends_and_starts(tracklets, MAX_GAP_SECONDS)
    ends = grid.reach(ends, to_ecef("end"), "cube")
    starts = grid.home(starts, to_ecef("start"), "cube")
    callsign_changed = null_to_false(col("last_callsign") != col("first_callsign"))
    return _mutual_best_links(
        ends, starts, "cube", MAX_GAP_SECONDS, objected=callsign_changed
    )


def _link_by_operator(chains: DataFrame, horizon: int) -> DataFrame:
    ends, starts = _ends_and_starts(chains.fillna("", "operator"), horizon)
    return _mutual_best_links(ends, starts, "operator", horizon, objected=lit(False))


def _ends_and_starts(chains: DataFrame, horizon: int) -> tuple[DataFrame, DataFrame]:
    """Bucket ends and starts so each end shares a ``period`` with every start up to ``horizon`` seconds after it."""
    end_period, start_period = (
        floor(col(f"{side}.second") / horizon) for side in ("end", "start")
    )
    periods = explode(array(end_period, end_period + 1))
    common_cols = ["aircraft_key", "operator"]
    ends = chains.select(
        *common_cols,
        col("node").alias("source"),
        "end",
        "last_callsign",
        periods.alias("period"),
    )
    return ends, chains.select(
        *common_cols,
        col("node").alias("target"),
        "start",
        "first_callsign",
        start_period.alias("period"),
    )


@releases_spent_tables
def _mutual_best_links(
    ends: DataFrame, starts: DataFrame, join_key: str, horizon: int, objected: Column
) -> DataFrame:
    """Return the reachable end-to-start pairs that are mutual best matches.

    Candidates are ranked by the ``objected`` penalty flag (false first), then lowest cost, then lowest node ID.

    The number of pairs is quadratic in an address's transponders, so they are streamed and never sorted or shuffled.
    The first pass aggregates the minimum cost per end and per start; the second selects the few pairs with that cost.
    """
    gap_seconds = _elapsed_seconds("end", "start")

    def build_candidate_pairs(sources: DataFrame, targets: DataFrame) -> DataFrame:
        joined = sources.join(targets, ["aircraft_key", "period", join_key]).filter(
            gap_seconds.between(0, horizon)
        )
        forward_pairs = joined.filter((gap_seconds > 0) | (col("end") < col("start")))
        cost = when(
            col("metres") <= _max_distance_m(gap_seconds),
            gap_seconds + col("metres") / _METRES_PER_SECOND,
        )
        return forward_pairs.withColumn(
            "metres", distance_m("end", "start")
        ).withColumn("apart", cost)

    def can_match_min_cost(side: str) -> Column:
        return (objected == col(f"{side}_objected")) & (
            gap_seconds <= col(f"{side}_apart")
        )

    min_costs = materialize(
        _min_costs(build_candidate_pairs(ends, starts).withColumn("objected", objected))
    )
    ends = _with_min_cost(ends, min_costs, "source")
    starts = _with_min_cost(starts, min_costs, "target")
    # Spark would push a plain cost filter down into the join and recompute the distance for every reference to it.
    match_flags = posexplode(
        array(
            *[
                can_match_min_cost(side) & (col("apart") == col(f"{side}_apart"))
                for side in _SIDES
            ]
        )
    )
    flagged = (
        build_candidate_pairs(ends, starts)
        .filter(any_of(map(can_match_min_cost, _SIDES)))
        .select(*_SIDES, match_flags.alias("side", "suits"))
    )
    best_pairs = materialize(flagged.filter("suits"))
    best_per_source = (
        best_pairs.filter(_is_side("source"))
        .groupBy("source")
        .agg(F.min("target").alias("target"))
    )
    best_per_target = (
        best_pairs.filter(_is_side("target"))
        .groupBy("target")
        .agg(F.min("source").alias("source"))
    )
    return materialize(best_per_source.join(best_per_target, _SIDES, "left_semi"))


def _is_side(side: str) -> Column:
    return col("side") == _SIDES.index(side)


def _min_costs(pairs: DataFrame) -> DataFrame:
    """Return the ``objected`` flag and cost (``apart``) of the best reachable pair for each ``node`` and ``side``.

    Minimums are taken over numeric columns so Spark can use hash aggregation. A struct minimum would sort all input.
    """
    exploded = pairs.select(
        "objected", "apart", posexplode(array(*_SIDES)).alias("side", "node")
    )
    min_unpenalized_cost = F.min(when(~col("objected"), col("apart")))
    cost_aggs = [
        min_unpenalized_cost.isNull().alias("objected"),
        coalesce(min_unpenalized_cost, F.min("apart")).alias("apart"),
    ]
    return (
        exploded.groupBy("side", "node")
        .agg(*cost_aggs)
        .filter(col("apart").isNotNull())
    )


def _with_min_cost(rows: DataFrame, min_costs: DataFrame, side: str) -> DataFrame:
    side_costs = min_costs.filter(_is_side(side)).select("node", "objected", "apart")
    return rows.join(side_costs.toDF(side, f"{side}_objected", f"{side}_apart"), side)


def _label_chains(chains: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's connected component ID as ``chain``. Unlinked nodes use their own ID."""
    labelled = chains.join(connected_components(links), "node", "left")
    return labelled.withColumn("chain", coalesce("component", "node")).drop("component")


def _merge_chains(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("aircraft_key", col("chain").alias("node")).agg(
        first_non_null("first_callsign", "start.second"),
        *[latest(name, "end.second") for name in ("last_callsign", "operator")],
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *sum_columns("fixes"),
    )


def _find_shared_addresses(labelled: DataFrame, sightings: DataFrame) -> DataFrame:
    """Find addresses with a tracklet that is unreachable from the previous one, even allowing for stale fixes.

    The two tracklets must either differ in callsign or both belong to sightings with enough fixes.
    """
    min_fixes = when(distance_m("start", "end") > 0, MOVING_FIXES).otherwise(
        STANDING_FIXES
    )
    chain_reliability = sightings.select(
        col("node").alias("chain"), (col("fixes") >= min_fixes).alias("solid")
    )
    # Include a tracklet that ends late in the day in the next day's window partition too.
    days = sequence(
        *[floor((col("end.second") + offset) / DAY) for offset in (0, MAX_GAP_SECONDS)]
    )
    day_window = Window.partitionBy("aircraft_key", "day").orderBy("start")
    previous = lag(struct("end", "solid", "last_callsign")).over(day_window)
    paired = (
        labelled.join(chain_reliability, "chain")
        .withColumn("day", explode(days))
        .withColumn("before", previous)
    )
    is_reliable = (col("solid") & col("before.solid")) | (
        col("first_callsign") != col("before.last_callsign")
    )
    excess_distance = distance_m(
        "before.end", "start"
    ) - MAX_PLAUSIBLE_SPEED * _elapsed_seconds("before.end", "start")
    return (
        paired.filter(is_reliable & (excess_distance > STALENESS_M))
        .select("aircraft_key")
        .distinct()
    )


def _assign_track_numbers(sightings: DataFrame) -> DataFrame:
    """Map each sighting's ``chain`` to a ``track_no`` by linking an address's tracks until no more can be merged."""
    span = null_to_zero(F.max("start.second") - F.min("end.second"))
    tracks, metrics = materialize_with_metrics(sightings, span=span)
    sighting_to_track = tracks.select(col("node").alias("sighting"), "node")
    horizon = MAX_GAP_SECONDS * _HORIZON_GROWTH
    while True:
        links = _link_by_operator(tracks, horizon)
        if not links.isEmpty():
            labelled = materialize(_label_chains(tracks, links))
            sighting_to_track = sighting_to_track.join(labelled, "node").select(
                "sighting", col("chain").alias("node")
            )
            tracks = materialize(_merge_chains(labelled))
        elif horizon < metrics["span"]:
            horizon *= _HORIZON_GROWTH
        else:
            break
    timestamped = tracks.withColumn("first_seen", timestamp_seconds("start.second"))
    numbered = with_row_number_by_time(
        timestamped, "aircraft_key", "first_seen", "track_no", "start"
    )
    return sighting_to_track.join(numbered, "node").select(
        col("sighting").alias("chain"), "track_no"
    )
