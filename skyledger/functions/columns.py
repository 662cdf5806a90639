"""Helpers shared by the expression modules."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*values: ColumnOrName) -> Column:
    """Check whether all values are non-null."""
    return all_of(as_column(value).isNotNull() for value in values)


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def null_to_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliased to its original name. A null sum, as on empty input, becomes 0."""
    return [null_to_zero(F.sum(name)).alias(name) for name in names]
