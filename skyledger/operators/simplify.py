"""Douglas-Peucker path simplification using synchronized Euclidean distance (to the time-interpolated point on the chord)."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hypot,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from skyledger.functions.columns import null_to_zero
from skyledger.functions.geo import AXES
from skyledger.operators.frames import union_by_name
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_TASK = 250_000

# A segment's ID (the ``part`` column) is the second at which it was split off; the first segment uses this sentinel.
_INITIAL_SEGMENT_ID = -(2**62)


def simplify_paths(
    points: DataFrame,
    path_key: list[str],
    tolerance: float,
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Return the points needed to approximate each path to within ``tolerance`` degrees.

    ``points`` must have the integer ``path_key`` columns, a ``second`` that is unique within a path, ``latitude`` and
    ``longitude``. It is read more than once. Paths with more than ``points_per_task`` points are first split using
    Spark aggregations, at the same points the algorithm would keep, until each segment fits in a task.
    """
    segment_key = [*path_key, "part"]
    pending = points.withColumn("part", lit(_INITIAL_SEGMENT_ID))
    ready, total_points = [], None
    while True:
        segment_sizes = pending.groupBy(*segment_key).count()
        max_size, point_count = segment_sizes.agg(
            null_to_zero(F.max("count")), null_to_zero(F.sum("count"))
        ).first()
        total_points = point_count if total_points is None else total_points
        if max_size <= points_per_task:
            ready.append(pending)
            break
        oversized = materialize_with_size(
            segment_sizes.where(col("count") > points_per_task).drop("count")
        )
        ready.append(lookup_join(pending, oversized, segment_key, "left_anti"))
        pending = materialize(
            _split_segments_once(
                lookup_join(pending, oversized, segment_key, "left_semi"),
                segment_key,
                tolerance,
            )
        )

    def simplify_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values([*segment_key, "second"], ignore_index=True)
        is_start = (
            (batch[segment_key] != batch[segment_key].shift(fill_value=0))
            .any(axis=1)
            .to_numpy(copy=True)
        )
        is_start[0] = True
        keep_mask = _compute_keep_mask(
            batch["second"].to_numpy(),
            batch[list(AXES)].to_numpy(),
            is_start | np.roll(is_start, -1),
            tolerance,
        )
        # A split point ends one segment and starts the next; drop the duplicate from the later segment.
        return batch[keep_mask & (batch["second"] != batch["part"])]

    segments = union_by_name(ready)
    num_batches = max(
        points.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_points / points_per_task),
    )
    batch_no = pmod(xxhash64(*segment_key), lit(num_batches)).alias("batch_no")
    return (
        segments.groupBy(batch_no)
        .applyInPandas(simplify_batch, segments.schema)
        .select(*points.columns)
    )


def _split_segments_once(
    points: DataFrame, segment_key: list[str], tolerance: float
) -> DataFrame:
    """Split each segment at its point of maximum error, or reduce it to its endpoints if that error is within tolerance."""
    endpoints = points.groupBy(*segment_key).agg(
        *[min_by(name, "second").alias(f"first_{name}") for name in ("second", *AXES)],
        *[max_by(name, "second").alias(f"last_{name}") for name in ("second", *AXES)],
    )
    second = col("second")
    first_second = col("first_second")
    last_second = col("last_second")
    fraction = (second - first_second) / (last_second - first_second)
    axis_errors = [
        col(axis)
        - (
            col(f"first_{axis}")
            + fraction * (col(f"last_{axis}") - col(f"first_{axis}"))
        )
        for axis in AXES
    ]
    is_endpoint = (second == first_second) | (second == last_second)
    with_errors = lookup_join(
        points, materialize_with_size(endpoints), segment_key
    ).withColumn("miss", hypot(*axis_errors))
    split_candidates = with_errors.where(~is_endpoint & (col("miss") > tolerance))
    split_points = split_candidates.groupBy(*segment_key).agg(
        min_by(second, struct(-col("miss"), second)).alias("cut")
    )
    with_splits = lookup_join(
        with_errors, materialize_with_size(split_points), segment_key, "left"
    )
    before_split = with_splits.where(coalesce(second <= col("cut"), is_endpoint))
    after_split = with_splits.where(second >= col("cut")).withColumn("part", col("cut"))
    return before_split.unionByName(after_split).select(*points.columns)


def _compute_keep_mask(
    seconds: np.ndarray, coords: np.ndarray, is_endpoint: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated paths. All pending segments are split together, level by level."""
    keep_mask = is_endpoint.copy()
    anchors = np.flatnonzero(keep_mask)
    pending = np.flatnonzero(~keep_mask)
    next_anchor = np.searchsorted(anchors, pending)
    left = anchors[next_anchor - 1]
    right = anchors[next_anchor]
    while len(pending):
        fraction = (seconds[pending] - seconds[left]) / (seconds[right] - seconds[left])
        interpolated = coords[left] + fraction[:, None] * (coords[right] - coords[left])
        error = np.hypot(*(coords[pending] - interpolated).T)
        is_start = np.diff(left, prepend=-1) != 0
        starts = np.flatnonzero(is_start)
        segment_idx = np.cumsum(is_start) - 1
        max_error = np.maximum.reduceat(error, starts)[segment_idx]
        split_idx = np.minimum.reduceat(
            np.where(error == max_error, pending, len(keep_mask)), starts
        )[segment_idx]
        keep_mask[split_idx[max_error > tolerance]] = True
        still_pending = (max_error > tolerance) & (pending != split_idx)
        left = np.where(pending > split_idx, split_idx, left)
        right = np.where(pending < split_idx, split_idx, right)
        pending = pending[still_pending]
        left = left[still_pending]
        right = right[still_pending]
    return keep_mask
