"""Replay of historical data through a streaming job in arrival order."""

import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from skyledger.operators.frames import repartition_if_narrow
from skyledger.schemas import ARRIVAL_ORDER, STAGED_STATE_SCHEMA
from skyledger.scratch import new_scratch_path
from skyledger.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3

_SPLIT_SAMPLE_SIZE = 1000


def stream_states(spark: SparkSession, feed_path: str) -> DataFrame:
    """Read a stream of staged states from the Parquet files in ``feed_path``."""
    return (
        spark.readStream.schema(STAGED_STATE_SCHEMA)
        .option("maxFileAge", "36500d")
        .parquet(feed_path)
    )


def deliver(
    df: DataFrame,
    order_by: Sequence[str],
    feed_path: str,
    num_batches: int = NUM_REPLAY_BATCHES,
    columns: Sequence[str] = ("*",),
) -> Iterator[int]:
    """Write ``df`` to ``feed_path`` in consecutive ranges of ``order_by``, yielding the batch index after each.

    Sampling only determines the range boundaries; all rows are written.
    """
    sample = sorted(
        df.select(*order_by).orderBy(xxhash64(*order_by)).take(_SPLIT_SAMPLE_SIZE)
    )
    boundaries = (
        sorted({sample[len(sample) * i // num_batches] for i in range(1, num_batches)})
        if sample
        else []
    )
    boundary_filters = [
        lit(True),
        *[_at_or_after(order_by, boundary) for boundary in boundaries],
        lit(False),
    ]
    for batch_index, (at_or_after_start, at_or_after_end) in enumerate(
        itertools.pairwise(boundary_filters)
    ):
        repartition_if_narrow(
            df.filter(at_or_after_start & ~at_or_after_end), *order_by
        ).select(*columns).write.parquet(feed_path, mode="append")
        yield batch_index


def _at_or_after(order_by: Sequence[str], boundary: Sequence) -> Column:
    """Build a lexicographic ``>=`` filter, expanded per column so that predicate pushdown can skip row groups."""
    first_col = col(order_by[0])
    if len(order_by) == 1:
        return first_col >= boundary[0]
    return (first_col > boundary[0]) | (
        (first_col == boundary[0]) & _at_or_after(order_by[1:], boundary[1:])
    )


def replay_states(
    job: StreamJob, staged_df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Run a new job over staged states and return its result. The job restarts from its checkpoint between batches."""
    feed_path = new_scratch_path(job.spark, "feed")
    for _ in deliver(staged_df, ARRIVAL_ORDER, feed_path, num_batches, job.columns):
        job.catch_up(stream_states(job.spark, feed_path))
    return job.result()
