"""Global row numbers and running maxima without a single-partition sort.

The table is materialized in blocks, one per partition. Each block is processed independently and then adjusted by a
prefix aggregate of the preceding blocks. Only one value per block is collected, regardless of the row count.
"""

import itertools
import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
)

from skyledger.functions.columns import null_to_zero
from skyledger.operators.frames import create_local_dataframe
from skyledger.operators.timeline import preceding_window
from skyledger.schemas import INT, LONG, schema
from skyledger.scratch import materialize

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    size: int


def number_rows(
    df: DataFrame, output_col: str, order_by: Sequence[str] = ()
) -> NumberedRows:
    """Add consecutive row numbers starting at 1, sorted by ``order_by``. Without ``order_by`` the rows are not shuffled."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_materialized_rows(materialize_in_blocks(df), output_col)


def materialize_in_blocks(df: DataFrame) -> DataFrame:
    """Materialize the rows with their block ID and position in the block, as required by :func:`number_materialized_rows`."""
    position = monotonically_increasing_id().bitwiseAND(2**_ROW_OFFSET_BITS - 1) + 1
    return materialize(
        df.withColumns({"_block": spark_partition_id(), "_place": position})
    )


def number_materialized_rows(blocks: DataFrame, output_col: str) -> NumberedRows:
    """Add unique row numbers from 1 to ``size``. Rows removed after materialization leave gaps, except at the end of a block."""
    with_prefix, size = _with_block_prefix_aggregate(
        blocks, F.max("_place"), operator.add
    )
    row_number = (null_to_zero("_carry") + col("_place")).alias(output_col)
    return NumberedRows(
        with_prefix.select(row_number, *blocks.drop("_block", "_place").columns),
        size or 0,
    )


def with_preceding_max(
    df: DataFrame, order_by: str, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows. ``value`` must be a non-null integer and ``order_by`` unique."""
    blocks = materialize(
        df.repartitionByRange(order_by).withColumn("_block", spark_partition_id())
    )
    max_in_block = F.max(value).over(
        preceding_window(Window.partitionBy("_block").orderBy(order_by))
    )
    with_prefix, _ = _with_block_prefix_aggregate(blocks, F.max(value), max)
    return with_prefix.select(
        *df.columns, greatest("_carry", max_in_block).alias(output_col)
    )


def _with_block_prefix_aggregate(
    blocks: DataFrame, aggregate: Column, combine: Callable[[int, int], int]
) -> tuple[DataFrame, int | None]:
    """Return the rows with the aggregate of all preceding blocks in ``_carry``, along with the aggregate of all blocks."""
    block_values = dict(sorted(blocks.groupBy("_block").agg(aggregate).collect()))
    *prefixes, total = None, *itertools.accumulate(block_values.values(), combine)
    block_prefixes = create_local_dataframe(
        blocks.sparkSession,
        zip(block_values, prefixes),
        schema(_block=INT, _carry=LONG),
    )
    return blocks.join(broadcast(block_prefixes), "_block"), total
