"""Transformations from parsed snapshots to typed, normalized state rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from skyledger.functions.callsigns import callsign_or_unknown, normalize_callsign
from skyledger.functions.geo import MONITORED_AREA, BoundingBox, in_area
from skyledger.functions.marks import normalize_address
from skyledger.functions.parsing import parse_as
from skyledger.functions.times import from_epoch
from skyledger.schemas import STAGED_STATE_SCHEMA, UNUSED_VECTOR_FIELDS, VECTOR_SCHEMA
from skyledger.sources.snapshots import is_valid_snapshot, vector_count


def get_vector_field(name: str) -> Column:
    """Extract a typed field from the ``vector`` column, or null if the vector is too short or parsing fails."""
    return parse_as(
        get("vector", VECTOR_SCHEMA.names.index(name)), VECTOR_SCHEMA[name].dataType
    ).alias(name)


def unnest_states(snapshots: DataFrame) -> DataFrame:
    """Explode valid snapshots into one row per vector: its 17 raw fields, ``time``, ``source_file`` and ``line_no``."""
    return (
        _explode_vectors(snapshots).filter(col("line_no") > 0).drop("reason", "record")
    )


def drop_unused_fields(states: DataFrame) -> DataFrame:
    return states.drop(*UNUSED_VECTOR_FIELDS)


def clean_states(snapshots: DataFrame) -> DataFrame:
    """Return the 15 state columns and the lineage columns for every vector, without filtering or deduplicating."""
    return _normalize_states(unnest_states(snapshots)).select(STAGED_STATE_SCHEMA.names)


def clean_states_with_rejects(snapshots: DataFrame) -> DataFrame:
    """Like :func:`clean_states`, plus one row per rejected document with its ``reason`` and its body as ``record``."""
    states_and_rejects = _explode_vectors(snapshots).filter(
        (col("line_no") > 0) | col("reason").isNotNull()
    )
    return _normalize_states(states_and_rejects).select(
        *STAGED_STATE_SCHEMA.names, "reason", "record"
    )


def filter_by_area(states: DataFrame, area: BoundingBox = MONITORED_AREA) -> DataFrame:
    """Return the states with a known position inside ``area``."""
    return states.filter(in_area(area))


def preview_vectors(snapshots: DataFrame, limit: int = 5) -> DataFrame:
    """Return each snapshot's vector count and its first ``limit`` aircraft, with minimal cleaning."""
    first_vectors = snapshots.select(
        "file_name",
        vector_count().alias("vectors"),
        posexplode(F.slice("states", 1, limit)).alias("place", "vector"),
    )
    return first_vectors.select(
        "file_name",
        "vectors",
        (col("place") + 1).alias("ordinal"),
        get_vector_field("icao24"),
        callsign_or_unknown(get_vector_field("callsign")).alias("callsign"),
        get_vector_field("origin_country"),
        get_vector_field("baro_altitude"),
    )


def _explode_vectors(snapshots: DataFrame) -> DataFrame:
    """Explode snapshots into one row per vector.

    A document without vectors yields one row with ``line_no`` 0. Filtering it out first would parse each body twice.
    """
    vectors = snapshots.select(
        "time",
        "file_name",
        when(~is_valid_snapshot(), col("status")).alias("reason"),
        when(~is_valid_snapshot(), col("body")).alias("record"),
        when(is_valid_snapshot(), col("states")).alias("states"),
    ).select("*", posexplode_outer("states").alias("place", "vector"))
    return vectors.select(
        *[get_vector_field(name) for name in VECTOR_SCHEMA.names],
        "time",
        col("file_name").alias("source_file"),
        coalesce(col("place") + 1, lit(0)).cast("long").alias("line_no"),
        "reason",
        "record",
    )


def _normalize_states(states: DataFrame) -> DataFrame:
    return drop_unused_fields(states).withColumns(
        {
            "icao24": normalize_address("icao24"),
            "callsign": normalize_callsign("callsign"),
            "snapshot_ts": from_epoch("time"),
        }
    )
