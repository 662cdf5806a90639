"""Metrics rounded to one decimal place using exact arithmetic, so results are independent of summation order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, lit, rint, signum, when

from skyledger.functions.columns import ColumnOrName, as_column

_MILLION = 1_000_000
_BILLION = 1_000_000_000


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, precision: int
) -> Column:
    """Return the ratio rounded half away from zero, or null if the denominator is not positive."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    tenths = when(
        denominator > 0,
        call_function("div", numerator * 20 + rounding_offset, denominator * 2),
    )
    return (tenths * lit(Decimal("0.1"))).try_cast(f"decimal({precision},1)")


def percent(part: ColumnOrName, total: ColumnOrName, precision: int = 5) -> Column:
    return rounded_ratio(as_column(part) * 100, total, precision)


def mean_parts(value: ColumnOrName) -> list[Column]:
    """Split a value, rounded to six decimal places, into whole billions, units, millionths and a non-null count.

    These components sum exactly in any order, are faster to sum than decimals, and can hold any finite value.
    """
    value = as_column(value)
    remainder = when(F.abs(value) < _BILLION, value).otherwise(value % _BILLION)
    millionths = (remainder * _MILLION + signum(remainder) / 2).try_cast("long")
    units = call_function("div", millionths, lit(_MILLION))
    return [
        rint((value - remainder) / _BILLION),
        units,
        millionths % _MILLION,
        value.isNotNull().cast("long"),
    ]


def mean_of_sums(*sums: ColumnOrName) -> Column:
    """Compute the mean from summed :func:`mean_parts`; null if the count is 0 or it exceeds nine integer digits."""
    billions, units, millionths, count = map(as_column, sums)
    billions_in_range = when(F.abs(billions) <= 2 * count, billions).cast(
        "decimal(19,0)"
    )
    total = (billions_in_range * _BILLION + units) * _MILLION + millionths
    return rounded_ratio(total, count.cast("decimal(19,0)") * _MILLION, precision=10)


def rounded_mean(value: ColumnOrName) -> Column:
    """Return an aggregate for the mean of the non-null values, each first rounded to six decimal places."""
    return mean_of_sums(*map(F.sum, mean_parts(value)))


def repeatable_mean(value: ColumnOrName) -> Column:
    """Return a deterministic mean aggregate, computed in whole hundredths so that doubles sum exactly in any order."""
    return avg(rint(as_column(value) * 100)) / 100
