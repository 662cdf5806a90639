"""Resolving and cross-checking transponder addresses and registration marks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.functions.callsigns import is_registration_callsign
from skyledger.functions.columns import null_to_false, all_not_null, sum_columns
from skyledger.functions.flying import utilization_pct
from skyledger.functions.marks import address_to_mark, normalize_mark, mark_to_address
from skyledger.operators.frames import union_by_name
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.plans.star import aggregate_aircraft_activity


def encode_marks(df: DataFrame, output_col: str = "icao24") -> DataFrame:
    """Add the address of each row's ``mark`` as ``output_col``, or null if the mark is invalid."""
    return df.withColumn(output_col, mark_to_address("mark"))


def decode_addresses(aircraft: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each distinct loaded or staged address with its decoded mark and an ``in_warehouse`` flag."""
    sources = {True: aircraft, False: staged}
    all_addresses = union_by_name(
        df.select("icao24", lit(in_warehouse).alias("in_warehouse"))
        for in_warehouse, df in sources.items()
    )
    addresses = (
        all_addresses.filter(all_not_null("icao24"))
        .groupBy("icao24")
        .agg(F.max("in_warehouse").alias("in_warehouse"))
    )
    return addresses.select(
        "icao24", address_to_mark("icao24").alias("mark"), "in_warehouse"
    )


def audit_identifier_pairs(pairs: DataFrame) -> DataFrame:
    """Convert each (mark, address) pair in both directions and set ``ok`` if both identify the same aircraft."""
    converted = encode_marks(pairs, "encoded").withColumn(
        "decoded", address_to_mark("icao24")
    )
    return converted.withColumn(
        "ok", null_to_false(normalize_mark("mark") == col("decoded"))
    )


def audit_callsign_marks(facts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Check whether each registration mark used as a callsign matches the sender's address."""
    activity = aggregate_aircraft_activity(
        facts.filter(is_registration_callsign()), "callsign"
    ).join(aircraft, "aircraft_key")
    with_expected_address = activity.withColumn(
        "expected_icao24", mark_to_address("callsign")
    )
    known_addresses = aircraft.select(
        col("icao24").alias("expected_icao24"), lit(True).alias("owner_known")
    ).distinct()
    return with_expected_address.join(
        known_addresses, "expected_icao24", "left"
    ).select(
        "icao24",
        "callsign",
        "expected_icao24",
        (col("icao24") == col("expected_icao24")).alias("agrees"),
        null_to_false(col("owner_known")).alias("owner_known"),
        "observations",
    )


def compute_utilization_by_mark(
    raw_marks: DataFrame, facts: DataFrame, aircraft: DataFrame
) -> DataFrame:
    """Compute utilization for each distinct user-entered ``mark``. Invalid or unobserved marks get 0."""
    encoded_marks = encode_marks(
        raw_marks.select("mark").filter(all_not_null("mark")).distinct()
    )
    activity = (
        aggregate_aircraft_activity(facts)
        .join(aircraft, "aircraft_key")
        .groupBy("icao24")
        .agg(*sum_columns("observations", "airborne"))
    )
    metrics = lookup_join(
        encoded_marks, materialize_with_size(activity), ["icao24"], "left"
    ).fillna(0, ["observations", "airborne"])
    return metrics.select(
        "mark", "icao24", "observations", "airborne", utilization_pct()
    )
