"""Top-k lists, ranks and exact quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number, when

from skyledger.functions.columns import null_to_zero


def ranking_order(metric_col: str, tie_break: str) -> list[Column]:
    """Return the sort order for all rankings: ``metric_col`` descending, then ``tie_break`` ascending with nulls last."""
    return [desc(metric_col), asc_nulls_last(tie_break)]


def filter_by_min_size(
    groups: DataFrame, minimum: int, metric_col: str = "observations"
) -> DataFrame:
    """Return the groups whose ``metric_col`` meets the ``minimum`` reporting threshold."""
    return groups.filter(col(metric_col) >= minimum)


def get_top_k(
    groups: DataFrame, k: int, tie_break: str, metric_col: str = "observations"
) -> DataFrame:
    """Return the top ``k`` groups in order, with a 1-based ``ordinal``. Each task emits only its local top k."""
    sort_order = ranking_order(metric_col, tie_break)
    return (
        groups.orderBy(*sort_order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*sort_order)).alias("ordinal"), "*")
    )


def preview_rows(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows, sorted by ``order_by`` so that the result is deterministic."""
    return df.orderBy(*order_by).select(*columns).limit(count)


def with_rank(
    df: DataFrame, group_cols: Sequence[str], metric_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a greater ``metric_col``, which must not be null.

    Only the distinct values of each group are sorted, so this suits low-cardinality metrics such as counts and
    rounded percentages, regardless of group size.
    """
    higher_values_window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(metric_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value_counts = df.groupBy(*group_cols, metric_col).count()
    ranks = value_counts.select(
        *group_cols,
        metric_col,
        (null_to_zero(F.sum("count").over(higher_values_window)) + 1).alias(output_col)
    )
    return df.join(ranks, [*group_cols, metric_col]).select(*df.columns, output_col)


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's ``size`` and one column per named percentile, using nearest rank ``ceil(size * percentile / 100)``.

    The values are counted first and only the histogram is sorted, so groups can be of any size as long as their
    values have low cardinality, such as whole seconds or metres.
    """
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("_times"))
    )
    running_window = Window.partitionBy(*group_cols).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = histogram.withColumns(
        {
            "_reached": F.sum("_times").over(running_window),
            "size": F.sum("_times").over(group_window),
        }
    )
    percentile_aggs = [
        F.min(
            when(col("_reached") * 100 >= col("size") * percentile, col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_counts.groupBy(*group_cols, "size").agg(*percentile_aggs)
