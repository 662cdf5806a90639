"""Text cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, length, lit, nullif

from skyledger.functions.columns import ColumnOrName, any_of, null_to_false

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def exceeds_max_length(limits: Mapping[str, int]) -> Column:
    """Check whether any of the given columns exceeds its character limit."""
    return null_to_false(any_of(length(name) > limit for name, limit in limits.items()))
