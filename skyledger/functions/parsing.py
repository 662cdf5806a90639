"""Parse strings into typed values. Unparseable values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, substring, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

# Doubles represent every integer below this limit exactly.
_EXACT_INTEGER_LIMIT = 2.0**53

# A plain cast would also accept "2025" as a timestamp, and assume the session time zone when the offset is missing.
TIMESTAMP_WITH_OFFSET_PATTERN = (
    r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)$"
)


def parse_double(text: Column) -> Column:
    """Parse a finite double. Rejects strings ending in a letter, since Spark's cast accepts ``NaN`` and ``5d``."""
    value = when(substring(text, -1, 1) <= "9", text).try_cast("double")
    is_finite = value - value == 0
    return when(is_finite, value)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse an integer, also accepting forms such as ``12.0``."""
    value = parse_double(text)
    exact_value = when(F.abs(value) < _EXACT_INTEGER_LIMIT, value.try_cast(data_type))
    return when(
        value == rint(value),
        exact_value.otherwise(text.try_cast("decimal(19,0)").try_cast(data_type)),
    )


def parse_boolean(text: Column) -> Column:
    return when(text.isin("false", "False", "FALSE"), False).when(
        text.isin("true", "True", "TRUE"), True
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp with an explicit UTC offset."""
    return when(
        text.rlike(TIMESTAMP_WITH_OFFSET_PATTERN), text.try_cast(TimestampType())
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as the given data type."""
    match data_type:
        case StringType():
            return text
        case DoubleType():
            return parse_double(text)
        case IntegralType():
            return parse_integer(text, data_type)
        case BooleanType():
            return parse_boolean(text)
        case TimestampType():
            return parse_timestamp(text)
    raise TypeError(f"Cannot read text as {data_type.simpleString()}")
