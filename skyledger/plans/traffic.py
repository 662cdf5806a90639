"""Spatial and temporal traffic analysis: density, routes, airfield movements, close encounters and peak concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    rint,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from skyledger.functions.columns import any_of, all_not_null, sum_columns
from skyledger.functions.flying import (
    count_airborne,
    count_observations,
    is_airborne,
    is_grounded,
)
from skyledger.functions.geo import (
    AXES,
    distance_m,
    to_ecef,
    has_coordinates,
    grid_cell,
    position,
)
from skyledger.functions.times import DAY, seconds_between, snapshot_date
from skyledger.operators.frames import union_by_name
from skyledger.operators.joins import (
    salt_many_to_many_join,
    lookup_join,
    materialize_with_size,
)
from skyledger.operators.proximity import SearchGrid
from skyledger.operators.ranking import with_rank
from skyledger.operators.timeline import cumulative_window
from skyledger.plans.star import replace_key_with_address, join_aircraft_dimension
from skyledger.plans.tracks import (
    LOAD_ORDER,
    build_legs,
    detect_movements,
    get_track_points,
)
from skyledger.scratch import materialize, releases_spent_tables

CELL_KEY = ["cell_y", "cell_x"]
ROUTE_CELLS_PER_DEGREE = 2
AIRFIELD_CELLS_PER_DEGREE = 4

# Separation minima that define a close encounter. The horizontal one is five nautical miles.
HORIZONTAL_SEPARATION_M = 9260.0
VERTICAL_SEPARATION_M = 300.0

AIRSPACE_KEY = ["snapshot_ts", "cube", "layer"]
AIRCRAFT_PER_BUCKET = 128

# A snapshot with up to this many facts is small enough to sort in a single task.
MAX_SNAPSHOT_FACTS = 50_000


def compute_traffic_density(
    facts: DataFrame, resolutions: tuple[int, ...] = (1, 4, 16)
) -> DataFrame:
    """Compute a heat map at several resolutions (cells per degree), each of which must divide the finest.

    Facts are aggregated once at the finest resolution and rolled up to the coarser ones. A second scan finds the
    *visits*, the distinct pairs of finest cell and aircraft, so that this large set is shuffled as key columns only.
    """
    finest = max(resolutions)
    levels = sorted(set(resolutions))
    if any(finest % resolution for resolution in resolutions):
        raise ValueError(f"Every resolution must divide the finest: {resolutions}")
    located_facts = facts.filter(has_coordinates())
    fine_cell = grid_cell(position(), finest)
    max_altitude = F.max(when(is_airborne(), col("altitude"))).alias("max_altitude")
    totals = located_facts.groupBy(*fine_cell).agg(
        count_observations(), count_airborne(), max_altitude
    )
    visits = (
        located_facts.filter(all_not_null("aircraft_key"))
        .select(*fine_cell, "aircraft_key")
        .distinct()
    )
    # Sort the visits with the same parallelism as the scan. Sizing by bytes, Spark would use fewer, larger partitions.
    num_partitions = max(1, facts.rdd.getNumPartitions())
    cells_per_degree = col("cells_per_degree")
    is_first_visit = any_of(
        (cells_per_degree == level) & col(f"first_at_{level}") for level in levels
    )
    return (
        union_by_name([totals, _mark_first_visits(visits, levels, num_partitions)])
        .withColumn("cells_per_degree", explode(lit(levels)))
        .groupBy(
            cells_per_degree,
            *[
                _coarsen_cell_index(axis, finest / cells_per_degree).alias(axis)
                for axis in CELL_KEY
            ],
        )
        .agg(
            *sum_columns("observations", "airborne"),
            count_if(is_first_visit).alias("aircraft"),
            F.max("max_altitude").alias("max_altitude"),
        )
    )


def _coarsen_cell_index(axis: str, scale_factor: float | Column) -> Column:
    return floor(col(axis) / scale_factor).cast("int")


def _mark_first_visits(
    visits: DataFrame, levels: list[int], num_partitions: int
) -> DataFrame:
    """Add a ``first_at_<level>`` flag for each of the ascending ``levels``, true for one visit per aircraft and cell.

    When each level divides the next, all windows share one shuffle and one sort.
    """
    *coarse_levels, finest = levels
    cells_by_level = {
        level: [_coarsen_cell_index(axis, finest / level) for axis in CELL_KEY]
        for level in coarse_levels
    }
    flags = {f"first_at_{finest}": lit(True)}
    for level in coarse_levels:
        partition_cols = [
            index
            for other in coarse_levels
            if level % other == 0
            for index in cells_by_level[other]
        ]
        order_cols = [
            index
            for other in coarse_levels
            if other > level
            for index in cells_by_level[other]
        ]
        cell_window = Window.partitionBy("aircraft_key", *partition_cols).orderBy(
            *order_cols, *CELL_KEY
        )
        flags[f"first_at_{level}"] = row_number().over(cell_window) == 1
    if coarse_levels:
        visits = visits.repartition(
            num_partitions, "aircraft_key", *cells_by_level[coarse_levels[0]]
        )
    return visits.withColumns(flags)


def rank_routes(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Rank the directed routes between distinct grid cells by leg count."""
    legs = build_legs(facts).select(
        "aircraft_key",
        *grid_cell("first_place", ROUTE_CELLS_PER_DEGREE, "from"),
        *grid_cell("last_place", ROUTE_CELLS_PER_DEGREE, "to"),
        seconds_between("leg_start", "leg_end").alias("seconds"),
    )
    routes = (
        join_aircraft_dimension(legs, aircraft)
        .filter((col("from_y") != col("to_y")) | (col("from_x") != col("to_x")))
        .groupBy("from_y", "from_x", "to_y", "to_x")
        .agg(
            count("*").alias("legs"),
            count_distinct("aircraft_key").alias("aircraft"),
            avg("seconds").alias("mean_seconds"),
        )
    )
    return with_rank(materialize(routes), [], "legs", "route_rank")


def count_airfield_movements(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Count take-offs and landings per day and grid cell, using the position of each movement's grounded point."""
    ground_position = {
        axis: when(is_grounded(), col(axis)).otherwise(col(f"previous.{axis}"))
        for axis in AXES
    }
    events = (
        detect_movements(facts, "aircraft_key", LOAD_ORDER)
        .withColumns(ground_position)
        .filter(has_coordinates())
    )
    cell = grid_cell(position(), AIRFIELD_CELLS_PER_DEGREE)
    events_with_cell = events.select("aircraft_key", "movement", snapshot_date(), *cell)
    return (
        join_aircraft_dimension(events_with_cell, aircraft)
        .groupBy("snapshot_date", "cell_y", "cell_x")
        .agg(
            count_if(col("movement") == "takeoff").alias("takeoffs"),
            count_if(col("movement") == "landing").alias("landings"),
            count_distinct("aircraft_key").alias("aircraft"),
        )
    )


@releases_spent_tables
def close_encounters(
    facts: DataFrame,
    aircraft: DataFrame,
    horizontal_m: float = HORIZONTAL_SEPARATION_M,
    vertical_m: float = VERTICAL_SEPARATION_M,
) -> DataFrame:
    """Find airborne aircraft pairs within both separation minima in a snapshot. Only near neighbours are compared."""
    points = find_encounter_candidates(facts, aircraft, horizontal_m, vertical_m)
    pairs = nearby_pairs(materialize(points), horizontal_m, vertical_m).select(
        "snapshot_ts",
        least("low.icao24", "high.icao24").alias("icao24_a"),
        greatest("low.icao24", "high.icao24").alias("icao24_b"),
        distance_m("low", "high").alias("distance_m"),
        F.abs(col("high.altitude") - col("low.altitude")).alias("vertical_m"),
    )
    return pairs.filter(
        (col("vertical_m") < vertical_m) & (col("distance_m") <= horizontal_m)
    )


def find_encounter_candidates(
    facts: DataFrame, aircraft: DataFrame, horizontal_m: float, vertical_m: float
) -> DataFrame:
    """Return the airborne points that may have a neighbour within the separation minima.

    One shuffle by snapshot removes both duplicates and isolated aircraft before the self-join replicates each point.
    To avoid skew, oversized snapshots are distributed by aircraft instead and keep their isolated aircraft.
    """
    snapshot_key = ["snapshot_ts"]
    timestamped_facts = facts.filter(all_not_null("snapshot_ts"))
    oversized_snapshots = materialize_with_size(
        timestamped_facts.groupBy(*snapshot_key)
        .count()
        .filter(col("count") > MAX_SNAPSHOT_FACTS)
        .drop("count")
    )

    def prefilter_candidates(df: DataFrame) -> DataFrame:
        return _filter_points_with_neighbours(
            _get_airborne_points(df.repartition(*snapshot_key), aircraft),
            horizontal_m,
            vertical_m,
        )

    if oversized_snapshots.isEmpty():
        return prefilter_candidates(timestamped_facts)
    oversized_snapshot_points = _get_airborne_points(
        lookup_join(timestamped_facts, oversized_snapshots, snapshot_key, "left_semi"),
        aircraft,
    )
    return prefilter_candidates(
        lookup_join(timestamped_facts, oversized_snapshots, snapshot_key, "left_anti")
    ).unionByName(oversized_snapshot_points)


def _get_airborne_points(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    airborne_points = get_track_points(facts).filter(
        is_airborne() & has_coordinates() & all_not_null("altitude")
    )
    return replace_key_with_address(
        airborne_points.select(
            "aircraft_key", "snapshot_ts", "latitude", "longitude", "altitude"
        ),
        aircraft,
    )


def _filter_points_with_neighbours(
    points: DataFrame, horizontal_m: float, vertical_m: float
) -> DataFrame:
    """Keep points whose grid cube is in the search range of another point less than ``vertical_m`` above or below.

    Only adjacent rows in altitude order need comparing. Input already partitioned by snapshot is not shuffled.
    """
    grid = SearchGrid(horizontal_m)
    ecef_position = to_ecef(position())
    altitude = col("altitude")
    altitude_window = Window.partitionBy("snapshot_ts", "cube").orderBy(altitude)
    vertical_gap = least(
        altitude - lag(altitude).over(altitude_window),
        lead(altitude).over(altitude_window) - altitude,
    )
    candidates = (
        grid.reach(points, ecef_position, "cube")
        .withColumn("gap", vertical_gap)
        .filter(col("gap") < vertical_m)
    )
    return (
        grid.home(candidates, ecef_position, "home")
        .filter(col("cube") == col("home"))
        .select(points.columns)
    )


def nearby_pairs(
    points: DataFrame, horizontal_m: float, vertical_m: float
) -> DataFrame:
    """Return each candidate pair of ``low`` and ``high`` aircraft once, with its ``AIRSPACE_KEY`` and salt (``hand``).

    Pairs are joined on the lower aircraft's grid cube and altitude layer. Hot keys are salted to split them across tasks.
    """
    low, high = (
        points.select("snapshot_ts", struct("altitude", "icao24", *AXES).alias(side))
        for side in ("low", "high")
    )
    low_layer, high_layer = (
        rint(col(f"{side}.altitude") / (vertical_m + 1)) for side in ("low", "high")
    )
    grid = SearchGrid(horizontal_m)
    low = grid.home(low, to_ecef("low"), "cube").withColumn("layer", low_layer)
    high = grid.reach(high, to_ecef("high"), "cube")
    high = high.withColumn(
        "layer", explode(array_distinct(array(high_layer, high_layer - 1)))
    )
    low, high = salt_many_to_many_join(
        low, high, AIRSPACE_KEY, "low.icao24", AIRCRAFT_PER_BUCKET
    )
    return low.join(high, [*AIRSPACE_KEY, "hand"]).filter(col("low") < col("high"))


def compute_peak_concurrent_flights(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent legs per country and UTC day, and when it was first reached.

    Take-offs and landings are netted per second before the running sum, so each window partition has at most 86,401 rows.
    """
    start = unix_seconds("leg_start")
    end = unix_seconds("leg_end")
    day = col("day")
    start_event = struct(
        greatest(start, day * DAY).alias("second"), lit(1).alias("change")
    )
    end_event = struct(
        least(end + 1, (day + 1) * DAY).alias("second"), lit(-1).alias("change")
    )
    running_window = cumulative_window(
        Window.partitionBy("origin_country", "day").orderBy("second")
    )
    return (
        join_aircraft_dimension(
            build_legs(facts).select("aircraft_key", "leg_start", "leg_end"), aircraft
        )
        .withColumn("day", explode(sequence(floor(start / DAY), floor(end / DAY))))
        .select("origin_country", "day", inline(array(start_event, end_event)))
        .groupBy("origin_country", "day", "second")
        .agg(F.sum("change").alias("change"), count_if(col("change") > 0).alias("legs"))
        .withColumn("in_air", F.sum("change").over(running_window))
        .groupBy("origin_country", "day")
        .agg(
            date_from_unix_date(day.cast("int")).alias("snapshot_date"),
            *sum_columns("legs"),
            F.max("in_air").alias("peak"),
            timestamp_seconds(min_by("second", struct(-col("in_air"), "second"))).alias(
                "peak_ts"
            ),
        )
        .drop("day")
    )
