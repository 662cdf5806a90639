"""Conversions between Canadian registration marks and their transponder addresses.

Marks FAAA to GZZZ are assigned consecutive addresses in alphabetical order. A mark can therefore be treated as a
base-26 number, and mapping in either direction is a base conversion plus a constant offset.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    upper,
    when,
)

from skyledger.functions.columns import ColumnOrName, as_column
from skyledger.functions.text import strip

# The addresses of FAAA and GZZZ, and the end of the national block.
FIRST_MARK_ADDRESS = 0xC00001
LAST_MARK_ADDRESS = 0xC08950
LAST_NATIONAL_ADDRESS = 0xC3FFFF

MARK_PATTERN = "[FG][A-Z]{3}"

_BASE_26_DIGITS = (string.digits + string.ascii_uppercase)[:26]
_MARK_ADDRESS_OFFSET = FIRST_MARK_ADDRESS - int(
    "FAAA".translate(str.maketrans(string.ascii_uppercase, _BASE_26_DIGITS)), 26
)

# Captures exactly six significant digits, because conv() stops silently at an invalid digit and fails on overflow.
_RAW_ADDRESS_PATTERN = r"(?i)^\+?(?:0x)?(?!_|.*__)[0_]*((?:[0-9a-f]_?){5}[0-9a-f])\z"


def normalize_mark(mark: ColumnOrName) -> Column:
    """Normalize a mark (any case, optional ``C-`` prefix) to four uppercase letters, or null if it is invalid."""
    uppercased = upper(mark)
    unprefixed = strip(
        when(
            uppercased.startswith("C"), regexp_replace(uppercased, "^C|-", "")
        ).otherwise(uppercased)
    )
    return regexp_substr(unprefixed, lit(rf"^{MARK_PATTERN}\z"))


def mark_to_address(mark: ColumnOrName) -> Column:
    """Convert a mark in any format accepted by :func:`normalize_mark` to its address, or null if it is invalid."""
    number = conv(
        translate(normalize_mark(mark), string.ascii_uppercase, _BASE_26_DIGITS), 26, 10
    ).cast("int")
    return lower(F.hex(number + _MARK_ADDRESS_OFFSET))


def address_to_mark(address: ColumnOrName) -> Column:
    """Convert an address to its four-letter mark, or null if it has no mark or cannot be parsed.

    Accepts manually entered formats: any case, surrounding whitespace, ``+``, ``0x``, leading zeros and single
    underscores between digits.
    """
    digits = replace(regexp_extract(strip(address), _RAW_ADDRESS_PATTERN, 1), lit("_"))
    value = conv(digits, 16, 10).cast("int")
    letters = translate(
        conv((value - _MARK_ADDRESS_OFFSET).cast("string"), 10, 26),
        _BASE_26_DIGITS,
        string.ascii_uppercase,
    )
    return when(value.between(FIRST_MARK_ADDRESS, LAST_MARK_ADDRESS), letters)


def normalize_address(address: ColumnOrName) -> Column:
    """Lowercase an address. Whitespace is preserved so that a padded address is still detected as malformed."""
    return lower(address)


def is_valid_address(address: ColumnOrName) -> Column:
    """Check whether the address is exactly six lowercase hex digits."""
    return as_column(address).rlike(r"^[0-9a-f]{6}\z")


def address_between(
    address: ColumnOrName, lower_bound: int, upper_bound: int
) -> Column:
    """Check whether the address is valid and within the inclusive range."""
    return is_valid_address(address) & as_column(address).between(
        f"{lower_bound:06x}", f"{upper_bound:06x}"
    )
