"""Row deduplication operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.functions.columns import ColumnOrName
from skyledger.schemas import ARRIVAL_ORDER


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated as a regular key value.

    Spark plans this as a window group limit on both sides of the shuffle, so each task emits at most one row per key
    regardless of the number of duplicates. Listing the most selective key column first makes the sort cheaper.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def deduplicate_by_origin(staged: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per source file and line, with the given columns. Rows with the same origin are duplicates."""
    return staged.select(*ARRIVAL_ORDER, *columns).distinct()
