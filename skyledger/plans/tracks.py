"""Build aircraft tracks and derive flight legs, ground stops and movements from them.

An aircraft's *track* is its observations in time order, deduplicated by timestamp to keep the first one loaded. A *leg*
is a maximal run of airborne points and a *stop* is a maximal run of grounded points. Both end at a null ``on_ground``
flag or a gap longer than ``MAX_GAP_SECONDS``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from skyledger.functions.columns import (
    null_to_false,
    all_not_null,
    null_to_zero,
    sum_columns,
)
from skyledger.functions.flying import MAX_PLAUSIBLE_SPEED, is_airborne, is_grounded
from skyledger.functions.geo import AXES, distance_m, has_coordinates, position
from skyledger.functions.times import add_seconds, seconds_between
from skyledger.operators.dedup import first_per_key
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.operators.simplify import simplify_paths
from skyledger.operators.timeline import (
    Sessionizer,
    TimeSlicer,
    first_non_null,
    last_non_null_before,
    latest,
    with_row_number_by_time,
    cumulative_window,
)
from skyledger.plans.star import FACT_GRAIN, replace_key_with_address
from skyledger.schemas import ARRIVAL_ORDER
from skyledger.scratch import materialize

MAX_GAP_SECONDS = 900
LEG_KEY = ["aircraft_key", "leg_start"]
LOAD_ORDER = ["observation_key"]

TRACK_SLICER = TimeSlicer("aircraft_key", LOAD_ORDER)
OVERLAPPING_TRACK_SLICER = TimeSlicer("aircraft_key", LOAD_ORDER, reach=MAX_GAP_SECONDS)
STATUS_SESSIONIZER = Sessionizer("aircraft_key", "on_ground", MAX_GAP_SECONDS)


def get_track_points(facts: DataFrame) -> DataFrame:
    """Deduplicate facts into track points, for operations that do not need time ordering."""
    return first_per_key(facts, FACT_GRAIN, LOAD_ORDER)


def deduplicate_states(states: DataFrame) -> DataFrame:
    """Keep the first state to arrive per ICAO address and timestamp, dropping states where either is null."""
    return first_per_key(
        states.filter(all_not_null("icao24", "snapshot_ts")),
        ["snapshot_ts", "icao24"],
        ARRIVAL_ORDER,
    )


def _with_endpoints(points: DataFrame) -> DataFrame:
    """Initialize each point's first and last position to its own, or to null if either coordinate is missing."""
    endpoint_cols = {
        f"{endpoint}_{axis}": when(has_coordinates(), col(axis))
        for endpoint in ("first", "last")
        for axis in AXES
    }
    return points.withColumns(endpoint_cols)


def _endpoint_aggregates() -> list[Column]:
    """Return the aggregate expressions for a run's first and last known position."""
    return [
        aggregate
        for axis in AXES
        for aggregate in (first_non_null(f"first_{axis}"), latest(f"last_{axis}"))
    ]


def _prefixed_position(prefix: str) -> Column:
    return position(f"{prefix}_latitude", f"{prefix}_longitude")


def _runs_to_legs(runs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    time_cols = [col("run_start").alias("leg_start"), col("run_end").alias("leg_end")]
    return runs.filter(is_airborne()).select(
        "aircraft_key", *time_cols, "points", *extra_cols
    )


def build_legs(facts: DataFrame) -> DataFrame:
    """Return one row per leg with its time range, ``points`` and known endpoints ``first_place`` and ``last_place``."""
    runs = STATUS_SESSIONIZER.find(
        _with_endpoints(TRACK_SLICER.lay_out(facts)), *_endpoint_aggregates()
    )
    return _runs_to_legs(
        runs,
        _prefixed_position("first").alias("first_place"),
        _prefixed_position("last").alias("last_place"),
    )


def compute_leg_metrics(facts: DataFrame) -> DataFrame:
    """Compute each leg's time range, ``points``, first ``callsign``, ``max_altitude`` and ``distance_m``."""
    fix_cols = {
        f"fix_{name}": when(has_coordinates(), col(name))
        for name in ("snapshot_ts", *AXES)
    }
    previous_fix_cols = {
        name: last_non_null_before(name, TRACK_SLICER.window) for name in fix_cols
    }
    points = STATUS_SESSIONIZER.cut(
        TRACK_SLICER.lay_out(facts).withColumns(fix_cols).withColumns(previous_fix_cols)
    )
    is_same_leg = is_airborne() & (col("fix_snapshot_ts") >= col("piece_start"))
    step_distance = when(is_same_leg, distance_m(_prefixed_position("fix"), position()))
    points = _with_endpoints(points).withColumns(
        {"distance_m": step_distance, "max_altitude": col("altitude")}
    )

    aggregates = [
        first_non_null("callsign"),
        F.max("max_altitude").alias("max_altitude"),
        *sum_columns("distance_m"),
    ]
    previous_endpoint_cols = {
        f"fix_{axis}": last_non_null_before(
            f"last_{axis}", STATUS_SESSIONIZER.along_run
        )
        for axis in AXES
    }
    partial_runs = (
        STATUS_SESSIONIZER.pieces(points, *aggregates, *_endpoint_aggregates())
        .filter(is_airborne())
        .withColumns(previous_endpoint_cols)
        .withColumn(
            "distance_m",
            col("distance_m")
            + null_to_zero(
                distance_m(_prefixed_position("fix"), _prefixed_position("first"))
            ),
        )
    )
    return _runs_to_legs(
        STATUS_SESSIONIZER.merge(partial_runs, *aggregates),
        "callsign",
        "max_altitude",
        "distance_m",
    )


def build_flight_legs(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return each aircraft's legs, numbered in time order."""
    legs = materialize(compute_leg_metrics(facts))
    numbered_legs = with_row_number_by_time(legs, "aircraft_key", "leg_start", "leg_no")
    return replace_key_with_address(
        numbered_legs.select("leg_no", *legs.columns), aircraft
    )


def get_leg_points(facts: DataFrame, *reading_cols: str) -> DataFrame:
    """Return airborne track points with ``leg_start`` and ``reading_cols``. The result is cheap to read repeatedly."""
    track = TRACK_SLICER.lay_out(
        facts.select(*FACT_GRAIN, *LOAD_ORDER, "on_ground", *reading_cols)
    ).drop(*LOAD_ORDER)
    points = materialize(STATUS_SESSIONIZER.cut(track))
    run_continuations = STATUS_SESSIONIZER.pieces(points).filter(
        is_airborne() & (col("run_start") < col("piece_start"))
    )
    run_starts = materialize_with_size(
        run_continuations.select("aircraft_key", "piece_start", "run_start")
    )
    labelled_points = lookup_join(
        points.filter(is_airborne()),
        run_starts,
        ["aircraft_key", "piece_start"],
        "left",
    )
    leg_start = coalesce("run_start", "piece_start").alias("leg_start")
    return labelled_points.select(
        "aircraft_key", leg_start, "snapshot_ts", *reading_cols
    )


def infer_leg_endpoints(facts: DataFrame, max_altitude: float) -> DataFrame:
    """Return one row per leg with its ``departure`` and ``arrival`` positions, null where they cannot be inferred.

    Use the adjacent grounded point, falling back to the leg's first or last fix unless it is above ``max_altitude``.
    """
    fix = when(has_coordinates(), struct(*AXES, "altitude"))
    points = TRACK_SLICER.lay_out(facts).withColumns(
        dict.fromkeys(["opening", "closing", "first_fix", "last_fix"], fix)
    )
    boundary_aggregates = [
        min_by("opening", "snapshot_ts").alias("opening"),
        max_by("closing", "snapshot_ts").alias("closing"),
    ]
    runs = STATUS_SESSIONIZER.find(
        points,
        *boundary_aggregates,
        first_non_null("first_fix"),
        latest("last_fix"),
        shared=["opening", "closing"],
    )

    def infer_endpoint(side: str, boundary_col: str, fallback_col: str) -> Column:
        ground_position = when(
            is_grounded(f"{side}_on_ground"), col(f"{side}_{boundary_col}")
        )
        return coalesce(
            ground_position,
            when(
                ~null_to_false(col(f"{fallback_col}.altitude") > max_altitude),
                col(fallback_col),
            ),
        )

    departure = infer_endpoint("before", "closing", "first_fix")
    arrival = infer_endpoint("after", "opening", "last_fix")
    return _runs_to_legs(runs, departure.alias("departure"), arrival.alias("arrival"))


def detect_flight_phases(
    facts: DataFrame, aircraft: DataFrame, vertical_rate_threshold: float = 1.0
) -> DataFrame:
    """Split each leg into contiguous climb, level and descent phases.

    A step between two known altitudes is level unless it rises or falls faster than ``vertical_rate_threshold`` (m/s).
    """
    slicer = TimeSlicer("aircraft_key")
    points = slicer.lay_out(
        get_leg_points(facts, "altitude").filter(all_not_null("altitude"))
    )
    is_same_leg = col("previous.leg_start") == col("leg_start")
    steps = slicer.steps_where(points, ["leg_start", "altitude"], is_same_leg)
    altitude_change = col("altitude") - col("previous.altitude")
    threshold_m = vertical_rate_threshold * col("seconds")
    phase = (
        when(altitude_change > threshold_m, "climb")
        .when(altitude_change < -threshold_m, "descent")
        .otherwise("level")
    )
    labelled_steps = steps.withColumns(
        {
            "state": struct("leg_start", phase.alias("phase")),
            "phase_start": col("previous.snapshot_ts"),
            "start_altitude": col("previous.altitude"),
            "end_altitude": col("altitude"),
        }
    )
    aggregates = [
        first_non_null("phase_start"),
        *sum_columns("seconds"),
        first_non_null("start_altitude"),
        latest("end_altitude"),
    ]
    runs = Sessionizer("aircraft_key", "state").find(
        slicer.lay_out(labelled_steps), *aggregates
    )
    time_cols = ["phase_start", col("run_end").alias("phase_end"), "seconds"]
    return replace_key_with_address(
        runs.select(
            "aircraft_key", "state.*", *time_cols, "start_altitude", "end_altitude"
        ),
        aircraft,
    )


def ground_stops(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return each ground stop with its duration, position and whether its landing and take-off were observed."""
    runs = STATUS_SESSIONIZER.find(
        _with_endpoints(TRACK_SLICER.lay_out(facts)), *_endpoint_aggregates()
    )
    stops = runs.filter(is_grounded()).select(
        "aircraft_key",
        col("run_start").alias("stop_start"),
        col("run_end").alias("stop_end"),
        seconds_between("run_start", "run_end").alias("seconds"),
        "points",
        *[col(f"first_{axis}").alias(axis) for axis in AXES],
        null_to_false(is_airborne("before_on_ground")).alias("landing_seen"),
        null_to_false(is_airborne("after_on_ground")).alias("takeoff_seen"),
    )
    return replace_key_with_address(stops, aircraft)


def detect_turnarounds(facts: DataFrame) -> DataFrame:
    """Return stops observed from landing to take-off, with the inbound ``callsign`` and ``seconds`` until airborne."""
    last_callsign = max_by("callsign", "snapshot_ts").alias("callsign")
    runs = STATUS_SESSIONIZER.find(
        TRACK_SLICER.lay_out(facts), last_callsign, shared=["callsign"]
    )
    return runs.filter(
        is_grounded() & is_airborne("before_on_ground") & is_airborne("after_on_ground")
    ).select(
        "aircraft_key",
        col("before_callsign").alias("callsign"),
        seconds_between("run_start", "after_time").alias("seconds"),
    )


def detect_movements(
    df: DataFrame, key_col: str, dedup_order: Sequence[str] = ()
) -> DataFrame:
    """Return the track points that complete a take-off or landing, with the ``movement`` and ``previous`` point."""
    slicer = TimeSlicer(key_col, dedup_order, reach=MAX_GAP_SECONDS)
    points = slicer.with_previous(slicer.lay_out(df), ["on_ground", *AXES])
    transitions = points.filter(col("on_ground") != col("previous.on_ground"))
    return transitions.withColumn(
        "movement", when(is_grounded(), "landing").otherwise("takeoff")
    )


def get_stop_lookback_seconds(threshold_seconds: int) -> int:
    """Return the lookback needed to detect the point at which a stop reaches ``threshold_seconds``.

    That point is less than one maximum gap past the threshold, and detecting the stop's start takes one more gap.
    """
    return threshold_seconds + 2 * MAX_GAP_SECONDS


def detect_long_stops(
    points: DataFrame, key_col: str, threshold_seconds: int
) -> DataFrame:
    """Return the first point of each stop that is at least ``threshold_seconds`` after its ``stop_start``."""
    slicer = TimeSlicer(key_col, reach=get_stop_lookback_seconds(threshold_seconds))
    was_grounded = lag("on_ground").over(slicer.window)
    continues_stop = null_to_false(
        was_grounded
        & (seconds_between("previous_ts", "snapshot_ts") <= MAX_GAP_SECONDS)
    )
    labelled_points = (
        slicer.lay_out(points)
        .withColumn("previous_ts", lag("snapshot_ts").over(slicer.window))
        .withColumn("stop_start", when(~continues_stop, col("snapshot_ts")))
        .withColumn(
            "stop_start", F.max("stop_start").over(cumulative_window(slicer.window))
        )
    )
    threshold_ts = add_seconds("stop_start", threshold_seconds)
    crosses_threshold = (col("previous_ts") < threshold_ts) & (
        threshold_ts <= col("snapshot_ts")
    )
    return (
        slicer.without_overlap(labelled_points)
        .filter(is_grounded() & crosses_threshold)
        .drop("previous_ts")
    )


def detect_jumps(facts: DataFrame, max_speed: float = MAX_PLAUSIBLE_SPEED) -> DataFrame:
    """Find consecutive known positions in each track whose implied speed exceeds ``max_speed``."""
    distance = distance_m("previous", position())
    speed = try_divide(distance, "seconds")
    return TRACK_SLICER.steps_where(
        TRACK_SLICER.lay_out(facts).filter(has_coordinates()), AXES, speed > max_speed
    ).select(
        "aircraft_key",
        col("previous.snapshot_ts").alias("from_ts"),
        col("snapshot_ts").alias("to_ts"),
        distance.alias("distance_m"),
        speed.alias("implied_speed"),
    )


def detect_jumps_by_address(
    facts: DataFrame, aircraft: DataFrame, max_speed: float = MAX_PLAUSIBLE_SPEED
) -> DataFrame:
    """Return :func:`detect_jumps` by ICAO address. Jumps indicate bad fixes or transponders sharing an address."""
    return replace_key_with_address(detect_jumps(facts, max_speed), aircraft)


def resample_tracks(
    facts: DataFrame, aircraft: DataFrame, interval_seconds: int = 300
) -> DataFrame:
    """Resample tracks at a fixed interval, interpolating linearly between points at most ``MAX_GAP_SECONDS`` apart.

    Each point emits the ticks after its predecessor, up to and including its own timestamp. Nothing is extrapolated.
    """
    reading_cols = [*AXES, "altitude"]
    points = OVERLAPPING_TRACK_SLICER.with_previous(
        OVERLAPPING_TRACK_SLICER.lay_out(facts).filter(has_coordinates()), reading_cols
    )
    start = unix_seconds("previous.snapshot_ts")
    end = unix_seconds("snapshot_ts")
    first_tick = ceil(coalesce(start + 1, end) / interval_seconds) * interval_seconds
    ticks = sequence(first_tick, end, lit(interval_seconds))
    is_interpolated = col("tick") < end
    fraction = (col("tick") - start) / col("seconds")

    def interpolate(name: str) -> Column:
        previous = col(f"previous.{name}")
        current = col(name)
        return (
            when(is_interpolated, previous + (current - previous) * fraction)
            .otherwise(current)
            .alias(name)
        )

    resampled = (
        points.filter(first_tick <= end)
        .withColumn("tick", explode(ticks))
        .withColumn("tick_ts", timestamp_seconds("tick"))
        .select(
            "aircraft_key",
            "tick_ts",
            *map(interpolate, reading_cols),
            is_interpolated.alias("interpolated"),
        )
    )
    return replace_key_with_address(resampled, aircraft)


def simplify_tracks(
    facts: DataFrame, aircraft: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Keep the points needed to reconstruct each leg to within ``tolerance`` degrees at any instant."""
    points = get_leg_points(facts, *AXES).filter(has_coordinates())
    epoch_points = points.select(
        "aircraft_key",
        unix_seconds("leg_start").alias("leg"),
        unix_seconds("snapshot_ts").alias("second"),
        *AXES,
    )
    simplified = simplify_paths(
        epoch_points, ["aircraft_key", "leg"], tolerance
    ).select(
        "aircraft_key",
        timestamp_seconds("second").alias("snapshot_ts"),
        timestamp_seconds("leg").alias("leg_start"),
        *AXES,
    )
    return replace_key_with_address(simplified, aircraft)
