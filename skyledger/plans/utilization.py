"""Aircraft utilization metrics by period, type, hour and aircraft."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    sequence,
    struct,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

from skyledger.functions import times
from skyledger.functions.columns import (
    null_to_false,
    all_not_null,
    null_to_zero,
    sum_columns,
)
from skyledger.functions.flying import (
    band_order,
    count_airborne,
    count_grounded,
    count_observations,
    explode_altitude_bands,
    is_airborne,
    is_grounded,
    utilization_pct,
)
from skyledger.functions.rounding import percent
from skyledger.functions.times import (
    DAY,
    HOUR,
    DAYS_PER_WEEK,
    seconds_between,
    snapshot_date,
)
from skyledger.operators.frames import scalar_aggregate
from skyledger.operators.ranking import filter_by_min_size, with_rank
from skyledger.plans.dashboard import get_airborne_altitudes
from skyledger.plans.registry import (
    build_extract_periods,
    build_registry_entries,
    match_registry,
)
from skyledger.plans.star import aggregate_aircraft_activity, with_registration
from skyledger.plans.tracks import OVERLAPPING_TRACK_SLICER
from skyledger.scratch import materialize


def _fleet_aggregates() -> list[Column]:
    """Return fleet-level aggregate expressions. Expects one row per aircraft in each group."""
    return [count("*").alias("aircraft"), *sum_columns("observations", "airborne")]


def aggregate_by_period(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Compute utilization per country for each UTC day, week and month in a single scan."""
    day = col("snapshot_date")
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        aggregate_aircraft_activity(facts, snapshot_date())
        .select("*", inline(array(*periods)))
        .groupBy("aircraft_key", "grain", "period_start")
        .agg(*sum_columns("observations", "airborne"))
        .join(aircraft, "aircraft_key")
        .groupBy("grain", "period_start", "origin_country")
        .agg(*_fleet_aggregates())
        .select("*", utilization_pct())
    )


def aggregate_by_model(
    facts: DataFrame, aircraft: DataFrame, registry: DataFrame
) -> DataFrame:
    """Roll up registered aircraft utilization by category, manufacturer and model, with subtotals and a grand total."""
    rollup_cols = ["category", "manufacturer", "model"]
    num_rolled_up_cols = bit_count(grouping_id())
    group_level = get(lit([*reversed(rollup_cols), "total"]), num_rolled_up_cols)
    per_aircraft = aggregate_aircraft_activity(facts).join(
        match_registry(aircraft, registry), "aircraft_key"
    )
    totals = per_aircraft.rollup(*rollup_cols).agg(
        group_level.alias("group_level"), *_fleet_aggregates()
    )
    return totals.select(
        "group_level",
        *rollup_cols,
        "aircraft",
        "observations",
        "airborne",
        utilization_pct(),
    )


def aggregate_by_historical_registration(
    facts: DataFrame, aircraft: DataFrame, registry_lines: DataFrame
) -> DataFrame:
    """Compute utilization by category and manufacturer, using the registry extract in effect on each day."""
    daily_activity = materialize(aggregate_aircraft_activity(facts, snapshot_date()))
    last_day = least(
        date_sub("superseded_on", 1),
        scalar_aggregate(daily_activity, F.max("snapshot_date")),
    )
    # Explode each extract's validity period into one row per day so the as-of join becomes an equi-join.
    extract_calendar = (
        build_extract_periods(registry_lines)
        .withColumn("last_day", last_day)
        .filter(col("extract_date") <= col("last_day"))
        .select(
            "extract_date",
            explode(sequence("extract_date", "last_day")).alias("snapshot_date"),
        )
    )
    return (
        daily_activity.join(extract_calendar, "snapshot_date")
        .groupBy("aircraft_key", "extract_date")
        .agg(*sum_columns("observations", "airborne"))
        .join(aircraft, "aircraft_key")
        .join(build_registry_entries(registry_lines), ["icao24", "extract_date"])
        .groupBy("extract_date", "category", "manufacturer")
        .agg(*_fleet_aggregates())
        .select("*", utilization_pct())
    )


def compute_rolling_week(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Compute daily counts and rolling seven-calendar-day metrics for each day an aircraft was observed."""
    window_7d = (
        Window.partitionBy("aircraft_key")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    rolling_counts = aggregate_aircraft_activity(facts, snapshot_date()).withColumns(
        {
            "observations_7d": F.sum("observations").over(window_7d),
            "airborne_7d": F.sum("airborne").over(window_7d),
            "days_flown_7d": count_if(col("airborne") > 0).over(window_7d).cast("int"),
        }
    )
    with_icao24 = (
        aircraft.select("aircraft_key", "icao24")
        .join(rolling_counts, "aircraft_key")
        .drop("aircraft_key")
    )
    return with_icao24.withColumn(
        "utilization_7d_pct", percent("airborne_7d", "observations_7d")
    )


def rank_among_peers(
    facts: DataFrame,
    aircraft: DataFrame,
    registry: DataFrame,
    min_observations: int = 5,
) -> DataFrame:
    """Rank registered aircraft by utilization within each manufacturer and model."""
    peer_cols = ["manufacturer", "model"]
    registered = match_registry(aircraft, registry).filter(all_not_null(*peer_cols))
    eligible = filter_by_min_size(
        aggregate_aircraft_activity(facts), min_observations
    ).join(registered, "aircraft_key")
    per_aircraft = materialize(
        eligible.select(
            "icao24", *peer_cols, "observations", "airborne", utilization_pct()
        )
    )
    peer_stats = per_aircraft.groupBy(*peer_cols).agg(
        count("*").alias("peers"),
        percent(F.sum("airborne"), F.sum("observations")).alias("peer_utilization_pct"),
    )
    ranked = with_rank(per_aircraft, peer_cols, "utilization_pct", "peer_rank").join(
        peer_stats, peer_cols
    )
    return ranked.select(
        *per_aircraft.columns, "peers", "peer_rank", "peer_utilization_pct"
    )


def idle_aircraft(
    facts: DataFrame, aircraft: DataFrame, registry: DataFrame, idle_hours: int = 336
) -> DataFrame:
    """Return registered aircraft with no airborne observation within ``idle_hours`` of the latest snapshot."""
    activity_times = facts.groupBy("aircraft_key").agg(
        *times.first_and_last_seen(),
        F.max(when(is_airborne(), col("snapshot_ts"))).alias("last_airborne"),
    )
    idle = activity_times.withColumn(
        "now", scalar_aggregate(facts, F.max("snapshot_ts"))
    ).filter(
        ~null_to_false(seconds_between("last_airborne", "now") < idle_hours * HOUR)
    )
    idle_days = floor(
        seconds_between(coalesce("last_airborne", "first_seen"), "now") / DAY
    ).cast("int")
    return idle.join(match_registry(aircraft, registry), "aircraft_key").select(
        "icao24",
        "mark",
        "manufacturer",
        "model",
        "last_seen",
        "last_airborne",
        idle_days.alias("idle_days"),
    )


def local_hour_profile(
    facts: DataFrame, time_zone: str = times.LOCAL_ZONE
) -> DataFrame:
    """Compute traffic and utilization for each of the 168 hours of the week in ``time_zone``."""
    hourly_counts = (
        facts.groupBy("snapshot_ts")
        .agg(count_observations(), count_airborne())
        .groupBy(
            times.local_weekday("snapshot_ts", time_zone).alias("weekday"),
            times.local_hour("snapshot_ts", time_zone).alias("local_hour"),
        )
        .agg(count("*").alias("snapshots"), *sum_columns("observations", "airborne"))
    )
    hour_spine = facts.sparkSession.range(DAYS_PER_WEEK * 24, numPartitions=1).select(
        (floor(col("id") / 24) + 1).cast("int").alias("weekday"),
        (col("id") % 24).cast("int").alias("local_hour"),
    )
    return (
        hour_spine.join(hourly_counts, hour_spine.columns, "left")
        .fillna(0)
        .select("*", utilization_pct())
    )


def compute_cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of aircraft first observed in the same week."""
    active_weeks = facts.select(
        "aircraft_key", times.week_start("snapshot_ts").alias("week")
    ).distinct()
    weeks_since = (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("aircraft_key"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("aircraft"))
        .withColumn(
            "cohort_size", F.max("aircraft").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("returning_pct", percent("aircraft", "cohort_size"))
    )


def compute_daily_hours(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Compute airborne seconds, ground seconds and time-weighted utilization per aircraft and UTC day.

    Each interval between consecutive track points takes the status of the earlier point and is split at midnight.
    """
    intervals = OVERLAPPING_TRACK_SLICER.with_previous(
        OVERLAPPING_TRACK_SLICER.lay_out(facts), ["on_ground"]
    ).select(
        "aircraft_key",
        "previous.on_ground",
        unix_seconds("previous.snapshot_ts").alias("start"),
        unix_seconds("snapshot_ts").alias("end"),
    )
    epoch_days = sequence(floor(col("start") / DAY), floor((col("end") - 1) / DAY))
    overlap_seconds = least("end", (col("day") + 1) * DAY) - greatest(
        "start", col("day") * DAY
    )
    daily_durations = (
        intervals.filter(all_not_null("on_ground"))
        .withColumn("day", explode(epoch_days))
        .groupBy(
            "aircraft_key",
            date_from_unix_date(col("day").cast("int")).alias("snapshot_date"),
        )
        .agg(
            null_to_zero(F.sum(when(is_airborne(), overlap_seconds))).alias(
                "airborne_seconds"
            ),
            null_to_zero(F.sum(when(is_grounded(), overlap_seconds))).alias(
                "ground_seconds"
            ),
        )
    )
    airborne_pct = percent(
        "airborne_seconds", col("airborne_seconds") + col("ground_seconds")
    )
    return daily_durations.join(aircraft, "aircraft_key").select(
        "icao24",
        "snapshot_date",
        "airborne_seconds",
        "ground_seconds",
        airborne_pct.alias("utilization_pct"),
    )


def compute_daily_counts(observations: DataFrame, key_col: str) -> DataFrame:
    """Compute the ``observations``, ``airborne`` and ``grounded`` counts per ``key_col`` and UTC day."""
    return observations.groupBy(key_col, snapshot_date()).agg(
        count_observations(), count_airborne(), count_grounded()
    )


def altitude_bands_by_category(
    facts: DataFrame, aircraft: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute the airborne altitude distribution per registry category, including the null category and empty bands."""
    activity_by_band = aggregate_aircraft_activity(
        get_airborne_altitudes(facts), band_order("altitude").alias("found")
    ).filter(all_not_null("found"))
    categorized = activity_by_band.join(
        with_registration(aircraft, registry), "aircraft_key"
    )
    counts = categorized.groupBy("category", "found").agg(*_fleet_aggregates())
    in_band = col("found") == col("band_order")
    agg_exprs = [
        null_to_zero(F.sum(when(in_band, col(name)))).alias(name)
        for name in ("observations", "aircraft")
    ]
    return (
        counts.select("*", explode_altitude_bands())
        .groupBy("category", "band_order", "band")
        .agg(*agg_exprs)
    )
