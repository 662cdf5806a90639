"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.functions.text import strip


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow embeds them in the plan and avoids a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery, usable in any other DataFrame's expressions."""
    return df.agg(agg_expr).scalar()


def row_counts(**dfs: DataFrame) -> DataFrame:
    """Return a single row with each DataFrame's row count in a column named after its keyword argument."""
    spark = next(iter(dfs.values())).sparkSession
    counts = [scalar_aggregate(df, count("*")).alias(name) for name, df in dfs.items()]
    return spark.range(1, numPartitions=1).select(*counts)


def strip_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to string and trim leading and trailing whitespace. Nulls are preserved."""
    return df.withColumns({name: strip(col(name).cast("string")) for name in columns})


def repartition_if_narrow(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan across all cores before expensive parsing, unless it already has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which repeats expensive
    parsing for every column the filter references. It does not push filters through a generator.
    """
    return df.select(inline(array(struct("*"))))
