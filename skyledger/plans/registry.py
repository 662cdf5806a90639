"""Civil registry processing: extract parsing, change tracking and matching to observed aircraft."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, max_by, struct, when

from skyledger.functions import marks
from skyledger.functions.columns import null_to_false, all_not_null, null_to_zero
from skyledger.functions.flying import HOME_COUNTRY, count_observations
from skyledger.functions.text import exceeds_max_length
from skyledger.operators.dedup import first_per_key
from skyledger.operators.frames import (
    with_pushdown_barrier,
    scalar_aggregate,
    row_counts,
    strip_columns,
)
from skyledger.operators.timeline import cumulative_window
from skyledger.plans.identifiers import encode_marks
from skyledger.schemas import AIRCRAFT_SCHEMA, REGISTRY_SCHEMA, REGISTRY_TEXT_LIMITS
from skyledger.sources.extracts import parse_extract_lines

ATTRIBUTES = ["mark", "manufacturer", "model", "category"]
TYPE_ATTRIBUTES = ["manufacturer", "model", "category"]


def get_latest_extract(lines: DataFrame) -> DataFrame:
    return lines.filter(
        col("extract_date") == scalar_aggregate(lines, F.max("extract_date"))
    )


def parse_trimmed_fields(lines: DataFrame) -> DataFrame:
    """Parse each extract line into fields and trim their padding."""
    return strip_columns(parse_extract_lines(lines), ATTRIBUTES)


def get_valid_entries(lines: DataFrame) -> DataFrame:
    """Return the entries whose mark maps to an address and whose values are within the registry's length limits."""
    encoded = with_pushdown_barrier(encode_marks(parse_trimmed_fields(lines)))
    valid_entries = encoded.filter(
        all_not_null("icao24") & ~exceeds_max_length(REGISTRY_TEXT_LIMITS)
    )
    return valid_entries.select("extract_date", "line_no", *REGISTRY_SCHEMA.names)


def build_registry_entries(lines: DataFrame) -> DataFrame:
    """Deduplicate entries by address and extract date, keeping the first valid line."""
    return first_per_key(
        get_valid_entries(lines), ["icao24", "extract_date"], ["line_no"]
    ).drop("line_no")


def match_registry(aircraft: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner join aircraft to their registry entries on address."""
    return aircraft.join(registry, "icao24").select(*AIRCRAFT_SCHEMA.names, *ATTRIBUTES)


def registry_coverage(
    aircraft: DataFrame, registry: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Count registry rows, matched aircraft from any country, and all aircraft from ``country``."""
    return row_counts(
        registry_rows=registry,
        matched=match_registry(aircraft, registry),
        domestic=aircraft.filter(col("origin_country") == country),
    )


def find_unmatched_aircraft(
    facts: DataFrame, aircraft: DataFrame, registry: DataFrame
) -> DataFrame:
    """Find Canadian aircraft missing from the registry, with their traffic and a reason inferred from the address."""
    unmatched = aircraft.filter(col("origin_country") == HOME_COUNTRY).join(
        registry, "icao24", "left_anti"
    )
    traffic = facts.groupBy("aircraft_key").agg(
        count_observations(), F.max("snapshot_ts").alias("last_seen")
    )
    reason = (
        when(
            marks.address_between(
                "icao24", marks.FIRST_MARK_ADDRESS, marks.LAST_MARK_ADDRESS
            ),
            "not_registered",
        )
        .when(
            marks.address_between(
                "icao24", marks.LAST_MARK_ADDRESS + 1, marks.LAST_NATIONAL_ADDRESS
            ),
            "no_mark",
        )
        .otherwise("outside_block")
    )
    return unmatched.join(traffic, "aircraft_key", "left").select(
        "icao24",
        reason.alias("reason"),
        null_to_zero("observations").alias("observations"),
        "last_seen",
    )


def diff_registry(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``, with before and after values."""
    sides = {"old": old, "new": new}
    before, after = (
        df.select("icao24", struct(*ATTRIBUTES).alias(side))
        for side, df in sides.items()
    )
    changed = before.join(after, "icao24", "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    value_cols = [
        col(side)[name].alias(f"{side}_{name}") for side in sides for name in ATTRIBUTES
    ]
    return changed.select("icao24", change_type.alias("change_type"), *value_cols)


def apply_changes(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from :func:`diff_registry` to the registry."""
    upserts = changes.filter(col("change_type") != "delete")
    entries = upserts.select(
        "icao24", *[col(f"new_{name}").alias(name) for name in ATTRIBUTES]
    )
    return registry.join(changes, "icao24", "left_anti").unionByName(entries)


def build_extract_periods(extracts: DataFrame) -> DataFrame:
    """Pair each distinct ``extract_date`` with the next as ``superseded_on``. There is at most one row per day."""
    next_extract_date = lead("extract_date").over(Window.orderBy("extract_date"))
    return (
        extracts.select("extract_date")
        .distinct()
        .withColumn("superseded_on", next_extract_date)
    )


def registry_history(entries: DataFrame, extracts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per address and run of consecutive extracts with the same aircraft type.

    ``extracts`` must contain every ``extract_date``, because an extract that omits the address also closes its period.
    ``valid_to`` is exclusive, and null for the current version.
    """
    address_window = Window.partitionBy("icao24").orderBy("extract_date")
    aircraft_type = struct(*TYPE_ATTRIBUTES)
    is_consecutive = lag("superseded_on").over(address_window) == col("extract_date")
    is_same_version = null_to_false(
        is_consecutive
        & lag(aircraft_type).over(address_window).eqNullSafe(aircraft_type)
    )
    periods = (
        entries.join(build_extract_periods(extracts), "extract_date")
        .withColumn("valid_from", when(~is_same_version, col("extract_date")))
        .withColumn(
            "valid_from", F.max("valid_from").over(cumulative_window(address_window))
        )
        .groupBy("icao24", "valid_from", *TYPE_ATTRIBUTES)
        .agg(max_by("superseded_on", "extract_date").alias("valid_to"))
    )
    is_current = isnull("valid_to").alias("is_current")
    return periods.select(
        "icao24", "valid_from", "valid_to", is_current, *TYPE_ATTRIBUTES
    )
