"""Transform states into fact and dimension rows, and join the tables of the star schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, to_json, when

from skyledger.functions.callsigns import callsign_prefix
from skyledger.functions.columns import ColumnOrName, null_to_zero, sum_columns
from skyledger.functions.flying import count_airborne, count_observations, flight_status
from skyledger.functions.text import exceeds_max_length
from skyledger.functions.times import snapshot_date
from skyledger.operators.dedup import deduplicate_by_origin, first_per_key
from skyledger.operators.frames import scalar_aggregate, union_by_name
from skyledger.operators.joins import lookup_join
from skyledger.operators.numbering import NumberedRows, number_rows
from skyledger.schemas import (
    AIRCRAFT_SCHEMA,
    ARRIVAL_ORDER,
    READINGS_SCHEMA,
    STATE_SCHEMA,
    STATE_TEXT_LIMITS,
)

FACT_GRAIN = ["snapshot_ts", "aircraft_key"]


def missing_key_reason() -> Column:
    """Return the rejection reason for a state missing its ICAO address or timestamp, or null if it has both."""
    return when(isnull("icao24"), "no_address").when(isnull("snapshot_ts"), "no_time")


def rejection_reason() -> Column:
    """Return the reason a state fails warehouse validation, or null if it is valid."""
    return missing_key_reason().when(exceeds_max_length(STATE_TEXT_LIMITS), "too_long")


def flag_rejected_states(states: DataFrame, reason: Column) -> DataFrame:
    """Flag rejected states with a ``reason`` and their values as a JSON ``record``, preserving existing flags."""
    record_json = to_json(struct(*STATE_SCHEMA.names), {"timeZone": "UTC"})
    rejection_cols = {"reason": reason, "record": when(reason.isNotNull(), record_json)}
    if "reason" in states.columns:
        rejection_cols = {
            name: when(isnull("reason"), expr).otherwise(col(name))
            for name, expr in rejection_cols.items()
        }
    return states.withColumns(rejection_cols)


def get_first_seen_aircraft(states: DataFrame) -> DataFrame:
    """Return each ICAO address with the country from its first state in arrival order, even if that is null."""
    return first_per_key(states, ["icao24"], ARRIVAL_ORDER).select(
        "icao24", "origin_country"
    )


def find_new_aircraft(states: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Return the first-seen record of each ICAO address that is not yet in the aircraft dimension."""
    return get_first_seen_aircraft(states).join(aircraft, "icao24", "left_anti")


def assign_surrogate_keys(new_aircraft: DataFrame, aircraft: DataFrame) -> NumberedRows:
    """Build dimension rows with consecutive surrogate keys in ICAO address order, starting after the current maximum."""
    max_key = scalar_aggregate(aircraft, null_to_zero(F.max("aircraft_key")))
    ranked, count = number_rows(new_aircraft, "rank", ["icao24"])
    return NumberedRows(
        ranked.withColumn("aircraft_key", max_key + col("rank")).select(
            AIRCRAFT_SCHEMA.names
        ),
        count,
    )


def lookup_aircraft_keys(
    states: DataFrame, aircraft: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each state's ``aircraft_key`` by looking up its ICAO address."""
    return lookup_join(
        states, aircraft.select("icao24", "aircraft_key"), ["icao24"], how
    )


def select_fact_columns(keyed_states: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fact and lineage columns plus ``extra_cols``. ``altitude`` is the barometric altitude."""
    renamed = keyed_states.withColumnRenamed("baro_altitude", "altitude")
    return renamed.select(
        "aircraft_key",
        "snapshot_ts",
        *READINGS_SCHEMA.names,
        *ARRIVAL_ORDER,
        *extra_cols
    )


def filter_new_observations(keyed_states: DataFrame, facts: DataFrame) -> DataFrame:
    """Keep the states that have no existing fact for the same aircraft and timestamp."""
    return keyed_states.join(
        facts.select(FACT_GRAIN).distinct(), FACT_GRAIN, "left_anti"
    )


def join_aircraft_dimension(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add the ICAO address and country by joining on ``aircraft_key``, dropping unmatched rows."""
    return lookup_join(facts, aircraft, ["aircraft_key"])


def replace_key_with_address(
    df: DataFrame,
    aircraft: DataFrame,
    key_col: str = "aircraft_key",
    address_col: str = "icao24",
) -> DataFrame:
    """Replace an aircraft key with its ICAO address as the first column, dropping unmatched rows."""
    addresses = aircraft.select(
        col("aircraft_key").alias(key_col), col("icao24").alias(address_col)
    )
    return lookup_join(df, addresses, [key_col]).select(
        address_col, *[column for column in df.columns if column != key_col]
    )


def aggregate_aircraft_activity(
    facts: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Count ``observations`` and ``airborne`` by aircraft and ``group_cols``.

    Reports join the dimensions to this aggregate instead of the raw facts, so busy aircraft do not skew the join.
    """
    return facts.groupBy("aircraft_key", *group_cols).agg(
        count_observations(), count_airborne()
    )


def with_registration(aircraft: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join each aircraft to its registry entry, leaving nulls if it has none."""
    return aircraft.join(registry, "icao24", "left")


def enrich_facts(
    facts: DataFrame, aircraft: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one denormalized row per observation, with its aircraft, registry entry, carrier prefix and flight status."""
    return lookup_join(
        facts, with_registration(aircraft, registry), ["aircraft_key"]
    ).select(
        "observation_key",
        "snapshot_ts",
        snapshot_date(),
        "icao24",
        "origin_country",
        "mark",
        "manufacturer",
        "model",
        "category",
        "callsign",
        callsign_prefix().alias("prefix"),
        "latitude",
        "longitude",
        "altitude",
        "ground_speed",
        flight_status().alias("status"),
    )


def load_metrics(staged: DataFrame, aircraft: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute per-file row counts for a dry-run merge of the staged files in arrival order. Nothing is written."""
    source_rows = deduplicate_by_origin(
        staged, rejection_reason().isNotNull().alias("refused")
    )
    valid_states = staged.filter(rejection_reason().isNull())
    first_file = F.min("source_file").alias("source_file")
    unique_observations = valid_states.groupBy("snapshot_ts", "icao24").agg(first_file)
    inserted = filter_new_observations(
        lookup_aircraft_keys(unique_observations, aircraft, "left"), facts
    )
    new_aircraft = (
        valid_states.groupBy("icao24")
        .agg(first_file)
        .join(aircraft, "icao24", "left_anti")
    )
    metric_rows = union_by_name(
        [
            source_rows.select(
                "source_file",
                lit(1).alias("row_count"),
                col("refused").cast("int").alias("rejected"),
            ),
            inserted.select("source_file", lit(1).alias("inserted")),
            new_aircraft.select("source_file", lit(1).alias("new_aircraft")),
        ]
    )
    per_file = metric_rows.groupBy("source_file").agg(
        *sum_columns("row_count", "rejected", "inserted", "new_aircraft")
    )
    replayed = col("row_count") - col("rejected") - col("inserted")
    return per_file.select(
        "source_file",
        "row_count",
        "rejected",
        replayed.alias("replayed"),
        "inserted",
        "new_aircraft",
    )
