"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from skyledger.functions.columns import (
    ColumnOrName,
    as_column,
    null_to_false,
    null_to_zero,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: ColumnOrName) -> Column:
    return null_to_zero(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def has_word(text: ColumnOrName) -> Column:
    return null_to_false(as_column(text).rlike(WORD_PATTERN))


def hash128(*columns: ColumnOrName) -> Column:
    """Return a 128-bit hash. A 64-bit hash would collide on a corpus with billions of texts."""
    return named_struct(high=xxhash64(lit(1), *columns), low=xxhash64(lit(2), *columns))


def uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1), so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def named_struct(**fields: ColumnOrName) -> Column:
    return struct(*[as_column(value).alias(name) for name, value in fields.items()])


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once even if ``fn`` references it for every array element."""
    return transform(array(value), lambda x: fn(x))[0]


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
