"""Carrier analytics derived from callsigns: fleets, trends, transfers and turnarounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    unix_date,
)

from skyledger.functions.callsigns import (
    airline_name,
    callsign_prefix,
    is_flight_number,
    is_airline_callsign,
)
from skyledger.functions.columns import all_not_null, null_to_zero, sum_columns
from skyledger.functions.rounding import percent
from skyledger.functions.times import DAYS_PER_WEEK, first_and_last_seen, week_start
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import (
    salt_many_to_many_join,
    lookup_join,
    materialize_with_size,
)
from skyledger.operators.ranking import compute_exact_percentiles
from skyledger.operators.timeline import Sessionizer, with_row_number_by_time
from skyledger.plans.reports import aggregate_carrier_aircraft
from skyledger.plans.star import replace_key_with_address
from skyledger.plans.tracks import TRACK_SLICER, detect_turnarounds
from skyledger.scratch import materialize, releases_spent_tables

SENDERS_PER_TASK = 256


def compute_fleet_mix(
    facts: DataFrame, aircraft: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return each domestic carrier's aircraft types and each type's share of the carrier's traffic."""
    type_counts = (
        aggregate_carrier_aircraft(facts, aircraft)
        .join(registry, "icao24")
        .groupBy(
            "prefix", airline_name("prefix").alias("carrier"), "manufacturer", "model"
        )
        .agg(count("*").alias("aircraft"), *sum_columns("observations"))
    )
    with_total = type_counts.withColumn(
        "total", F.sum("observations").over(Window.partitionBy("prefix"))
    )
    return with_total.select(
        *type_counts.columns, percent("observations", "total").alias("share_pct")
    )


def compute_weekly_change(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Compute each domestic carrier's weekly traffic, active fleet size, traffic share and week-over-week change."""
    weekly_traffic = (
        aggregate_carrier_aircraft(
            facts, aircraft, week_start("snapshot_ts").alias("week_start")
        )
        .groupBy("prefix", "week_start")
        .agg(*sum_columns("observations"), count("*").alias("aircraft"))
    )
    previous_week_window = (
        Window.partitionBy("prefix")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    with_totals = weekly_traffic.withColumns(
        {
            "total": F.sum("observations").over(Window.partitionBy("week_start")),
            "previous_observations": null_to_zero(
                F.sum("observations").over(previous_week_window)
            ),
        }
    )
    change = col("observations") - col("previous_observations")
    return with_totals.select(
        *weekly_traffic.columns,
        percent("observations", "total").alias("share_pct"),
        "previous_observations",
        percent(change, "previous_observations", precision=18).alias("change_pct"),
    )


def build_operator_periods(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Sessionize each aircraft's observations into periods with the same carrier prefix, regardless of time gaps."""
    points = (
        TRACK_SLICER.lay_out(facts)
        .filter(is_airline_callsign())
        .withColumn("prefix", callsign_prefix())
    )
    sessions = Sessionizer("aircraft_key", "prefix").find(points)
    periods = sessions.select(
        "aircraft_key",
        "prefix",
        col("before_prefix").alias("previous_prefix"),
        col("run_start").alias("first_seen"),
        col("run_end").alias("last_seen"),
        "points",
    )
    numbered = with_row_number_by_time(
        materialize(periods), "aircraft_key", "first_seen", "spell_no"
    )
    return replace_key_with_address(
        numbered.select("spell_no", *periods.columns), aircraft
    )


def compute_turnaround_percentiles(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of each carrier's ground time between flights."""
    prefix = callsign_prefix().alias("prefix")
    with_prefix = (
        detect_turnarounds(facts)
        .filter(all_not_null("callsign"))
        .select("aircraft_key", prefix, "seconds")
    )
    turnarounds = materialize(
        lookup_join(
            with_prefix, aircraft.select("aircraft_key"), ["aircraft_key"], "left_semi"
        )
    )
    fleet_sizes = turnarounds.groupBy("prefix").agg(
        count_distinct("aircraft_key").alias("aircraft")
    )
    percentiles = compute_exact_percentiles(
        turnarounds, ["prefix"], "seconds", {"median_seconds": 50, "p90_seconds": 90}
    )
    return percentiles.join(fleet_sizes, "prefix").select(
        "prefix",
        col("size").alias("turnarounds"),
        "aircraft",
        "median_seconds",
        "p90_seconds",
    )


@releases_spent_tables
def shared_callsigns(
    facts: DataFrame, aircraft: DataFrame, senders_per_task: int = SENDERS_PER_TASK
) -> DataFrame:
    """Find aircraft pairs that sent the same callsign in the same snapshot, with their snapshot count and time range.

    A single aggregation finds the few callsign collisions, so only their senders are self-joined. Large collisions
    are salted into buckets of about ``senders_per_task`` senders to spread the join across tasks.
    """
    join_keys = ["snapshot_ts", "callsign"]
    transmissions = facts.filter(all_not_null("callsign")).select(
        *join_keys, "aircraft_key"
    )
    collision_flags = transmissions.groupBy(*join_keys).agg(
        (F.min("aircraft_key") < F.max("aircraft_key")).alias("contested")
    )
    collisions = materialize_with_size(
        collision_flags.filter("contested").select(*join_keys)
    )
    senders = materialize(
        replace_key_with_address(
            lookup_join(transmissions, collisions, join_keys, "left_semi").distinct(),
            aircraft,
        )
    )
    join_sides = [
        senders.select(*join_keys, col("icao24").alias(name))
        for name in ("icao24_a", "icao24_b")
    ]
    salted_left, salted_right = salt_many_to_many_join(
        *join_sides, join_keys, "icao24_a", senders_per_task
    )
    return (
        salted_left.join(salted_right, [*join_keys, "hand"])
        .filter(col("icao24_a") < col("icao24_b"))
        .groupBy("callsign", "icao24_a", "icao24_b")
        .agg(count("*").alias("snapshots"), *first_and_last_seen())
    )


@releases_spent_tables
def fleet_groups(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Group aircraft into connected components linked by shared flight numbers.

    Each aircraft is linked to one anchor aircraft per flight number instead of to every other aircraft that used it.
    This yields the same components with one edge per (aircraft, flight number) pair.
    """
    aircraft_callsigns = (
        facts.filter(is_flight_number()).select("aircraft_key", "callsign").distinct()
    )
    with_address = materialize(
        lookup_join(
            aircraft_callsigns,
            aircraft.select("aircraft_key", "icao24"),
            ["aircraft_key"],
        )
    )
    anchors = materialize_with_size(
        with_address.groupBy("callsign").agg(F.min("aircraft_key").alias("anchor"))
    )
    with_anchor = lookup_join(with_address, anchors, ["callsign"])
    components = connected_components(
        with_anchor.select("aircraft_key", "anchor").toDF("source", "target")
    )
    members = (
        with_anchor.groupBy(col("aircraft_key").alias("node"), "icao24")
        .agg(count_if(col("aircraft_key") == col("anchor")).alias("flight_numbers"))
        .join(components, "node", "left")
        .select("icao24", "flight_numbers", coalesce("component", "node").alias("pool"))
    )
    members = materialize(members)
    groups = members.groupBy("pool").agg(
        F.min("icao24").alias("group_icao24"),
        count("*").alias("group_size"),
        *sum_columns("flight_numbers"),
    )
    return lookup_join(
        members.select("icao24", "pool"), materialize_with_size(groups), ["pool"]
    ).drop("pool")
