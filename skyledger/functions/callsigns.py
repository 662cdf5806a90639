"""Callsign normalization, classification and airline lookup."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, substring, try_element_at

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.functions.marks import MARK_PATTERN
from skyledger.functions.text import empty_to_null, strip

UNKNOWN_CALLSIGN = "(inconnu)"

# Airline names by callsign prefix.
AIRLINE_NAMES = {
    "ACA": "Air Canada",
    "WJA": "WestJet",
    "JZA": "Jazz",
    "TSC": "Air Transat",
    "POE": "Porter",
    "ROU": "Air Canada Rouge",
    "PVL": "Pivot",
}


def normalize_callsign(callsign: ColumnOrName) -> Column:
    """Strip the transponder's padding; a blank callsign becomes null."""
    return empty_to_null(strip(callsign))


def callsign_or_unknown(
    callsign: ColumnOrName, unknown: str = UNKNOWN_CALLSIGN
) -> Column:
    return coalesce(normalize_callsign(callsign), lit(unknown))


def callsign_prefix(callsign: ColumnOrName = "callsign") -> Column:
    """Return the first three characters, which identify the carrier for airline flights."""
    return substring(callsign, 1, 3)


def airline_name(prefix: ColumnOrName) -> Column:
    """Look up the airline name, falling back to the prefix if it is unknown."""
    name_by_prefix = create_map(
        *[lit(text) for entry in AIRLINE_NAMES.items() for text in entry]
    )
    return coalesce(
        try_element_at(name_by_prefix, as_column(prefix)), as_column(prefix)
    )


def is_airline_callsign(callsign: ColumnOrName = "callsign") -> Column:
    """Check whether the callsign starts with three uppercase letters and a digit."""
    return as_column(callsign).rlike("^[A-Z]{3}[0-9]")


def is_flight_number(callsign: ColumnOrName = "callsign") -> Column:
    """Check whether the callsign is three uppercase letters followed by digits only."""
    return as_column(callsign).rlike(r"^[A-Z]{3}[0-9]+\z")


def is_registration_callsign(callsign: ColumnOrName = "callsign") -> Column:
    """Check whether the callsign is a registration such as ``CFABC``, as used by private flights."""
    return as_column(callsign).rlike(rf"^C{MARK_PATTERN}\z")
