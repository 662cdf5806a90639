"""Shared training utilities: the holdout week and deterministic input for MLlib."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from skyledger.functions.columns import ColumnOrName, as_column, null_to_zero
from skyledger.functions.times import DAY, DAYS_PER_WEEK, period_number

SEED = 17

_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 50_000


def day_number() -> Column:
    return period_number("snapshot_ts", DAY)


def final_week_start(facts: DataFrame) -> int:
    """Return the first :func:`day_number` of the holdout week, the seven days ending with the latest snapshot."""
    return facts.agg(null_to_zero(F.max(day_number()))).first()[0] - DAYS_PER_WEEK + 1


def feature_vector(features: Sequence[ColumnOrName]) -> Column:
    return array_to_vector(
        array(*[as_column(feature).cast("double") for feature in features])
    )


def repartition_deterministically(
    df: DataFrame, row_count: int, *keys: str
) -> DataFrame:
    """Repartition and sort within partitions by ``keys``, deriving the partition count from ``row_count``.

    MLlib's random sampling depends on partitioning and row order, so these must not depend on the input file layout.
    """
    num_partitions = max(_MIN_PARTITIONS, math.ceil(row_count / _ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
