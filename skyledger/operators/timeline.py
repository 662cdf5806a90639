"""Time series operators that avoid loading a key's entire history into one task.

A series has at most one point per key and second. It is shuffled once into time slices, so a window partition holds
at most as many points as the slice has seconds. Results stay exact across slice boundaries, either by replicating
the last few points into the next slice or through a second pass over only the first and last rows of each slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from skyledger.functions.columns import (
    ColumnOrName,
    null_to_false,
    all_not_null,
    null_to_zero,
)
from skyledger.functions.times import DAY, add_seconds, period_number, seconds_between
from skyledger.operators.dedup import first_per_key
from skyledger.operators.joins import lookup_join, materialize_with_size

TIME_COL = "snapshot_ts"
SLICE_COL = "_slice"


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_non_null_before(col_name: str, window: WindowSpec) -> Column:
    """Return the last non-null value among the preceding rows."""
    return last(col_name, ignorenulls=True).over(preceding_window(window))


def first_non_null(col_name: str, time_col: str = TIME_COL) -> Column:
    """Return an aggregate for the earliest non-null value by ``time_col``."""
    return min_by(col_name, when(all_not_null(col_name), col(time_col))).alias(col_name)


def latest(col_name: str, time_col: str = TIME_COL) -> Column:
    """Return an aggregate for the latest non-null value by ``time_col``."""
    return max_by(col_name, when(all_not_null(col_name), col(time_col))).alias(col_name)


def _lane(is_interior: Column) -> Column:
    """Return the slice ID for interior rows and null otherwise, so a key's boundary rows (at most two per slice) share a partition."""
    return when(is_interior, col(SLICE_COL))


@dataclass(frozen=True)
class TimeSlicer:
    """Partitions the series of each ``key`` into time slices. Call :meth:`lay_out` first; its output can be filtered freely.

    Rows with the same key and time are deduplicated, keeping the first in ``first_by`` order; without ``first_by`` the
    input must have no duplicates. If ``reach`` is set, slices overlap to give every point that many seconds of lookback.
    """

    key: str
    first_by: Sequence[str] = ()
    reach: int = 0

    @property
    def window(self) -> WindowSpec:
        """The window over one key and slice, ordered by time. It needs no additional shuffle or sort."""
        return Window.partitionBy(self.key, SLICE_COL).orderBy(TIME_COL)

    @property
    def _length(self) -> int:
        """The slice length in seconds: one day, or longer if the overlap would exceed 1/16 of a slice."""
        return max(DAY, 16 * self.reach)

    def lay_out(self, df: DataFrame) -> DataFrame:
        """Assign rows to time slices, replicating those in an overlap and deduplicating if ``first_by`` is set."""
        slice_id = period_number(TIME_COL, self._length)
        if self.reach:
            slice_id = explode(
                sequence(
                    slice_id,
                    period_number(add_seconds(TIME_COL, self.reach), self._length),
                )
            )
        if not self.first_by:
            return df.withColumn(SLICE_COL, slice_id)
        is_duplicate = null_to_false(
            lag(TIME_COL).over(self.window.orderBy(TIME_COL, *self.first_by))
            == col(TIME_COL)
        )
        sliced = self._thin_crowded_days(df).withColumn(SLICE_COL, slice_id)
        return (
            sliced.withColumn("_repeat", is_duplicate)
            .filter(~col("_repeat"))
            .drop("_repeat")
        )

    def without_overlap(self, points: DataFrame) -> DataFrame:
        """Drop the copies created by overlapping slices. Call this after computing all window functions."""
        return points.filter(
            col(SLICE_COL) == period_number(TIME_COL, self._length)
        ).drop(SLICE_COL)

    def with_previous(self, points: DataFrame, lag_cols: Sequence[str]) -> DataFrame:
        """Return each point once, with the time and ``lag_cols`` of the ``previous`` point and the elapsed ``seconds``.

        All of these are null if there is no earlier point within ``reach``.
        """
        lagged = self.without_overlap(
            points.withColumn("previous", _lag_struct(lag_cols, self.window))
        )
        within_lookback = (
            seconds_between(f"previous.{TIME_COL}", TIME_COL) <= self.reach
        )
        fields = [
            when(within_lookback, col("previous")[name]).alias(name)
            for name in (TIME_COL, *lag_cols)
        ]
        return _with_elapsed_seconds(lagged.withColumn("previous", struct(*fields)))

    def steps_where(
        self, points: DataFrame, lag_cols: Sequence[str], condition: Column
    ) -> DataFrame:
        """Filter points by a condition on their ``previous`` point and the elapsed ``seconds``, with unbounded lookback.

        Only matching points and slice boundary rows are shuffled a second time. Slices must not overlap.
        """
        is_interior = all_not_null(
            lag(TIME_COL).over(self.window), lead(TIME_COL).over(self.window)
        )
        lagged = points.withColumns(
            {
                "previous": _lag_struct(lag_cols, self.window),
                "_lane": _lane(is_interior),
            }
        )
        candidates = _with_elapsed_seconds(lagged).filter(isnull("_lane") | condition)
        cross_slice_lag = _lag_struct(
            lag_cols, Window.partitionBy(self.key, "_lane").orderBy(TIME_COL)
        )
        stitched = candidates.withColumn(
            "previous",
            when(isnull("seconds"), cross_slice_lag).otherwise(col("previous")),
        )
        return (
            _with_elapsed_seconds(stitched).filter(condition).drop(SLICE_COL, "_lane")
        )

    def _thin_crowded_days(self, df: DataFrame) -> DataFrame:
        """Deduplicate (key, day) groups with more rows than a day has seconds, before they can skew a window partition.

        The count reads only two columns and shuffles very little data. It avoids a second shuffle for all other rows.
        """
        day_key = [self.key, "_day"]
        with_day = df.withColumn("_day", period_number(TIME_COL, DAY))
        skewed_days = (
            with_day.groupBy(*day_key).count().filter(col("count") > DAY).drop("count")
        )
        if skewed_days.isEmpty():
            return df
        skewed_days = materialize_with_size(skewed_days)
        deduplicated = first_per_key(
            lookup_join(with_day, skewed_days, day_key, "left_semi"),
            [TIME_COL, self.key],
            self.first_by,
        )
        return (
            lookup_join(with_day, skewed_days, day_key, "left_anti")
            .unionByName(deduplicated)
            .select(df.columns)
        )


def _lag_struct(lag_cols: Sequence[str], window: WindowSpec) -> Column:
    return struct(
        *[lag(name).over(window).alias(name) for name in (TIME_COL, *lag_cols)]
    )


def _with_elapsed_seconds(points: DataFrame) -> DataFrame:
    return points.withColumn(
        "seconds", seconds_between(f"previous.{TIME_COL}", TIME_COL)
    )


def with_row_number_by_time(
    df: DataFrame, key: str, time_col: str, output_col: str, *tie_break: str
) -> DataFrame:
    """Add a 1-based row number per key in time order. ``df`` is read twice, so it should be materialized."""
    sliced = df.withColumn(SLICE_COL, period_number(time_col, DAY))
    preceding_count = F.sum("count").over(
        preceding_window(Window.partitionBy(key).orderBy(SLICE_COL))
    )
    offsets = (
        sliced.groupBy(key, SLICE_COL)
        .count()
        .select(key, SLICE_COL, null_to_zero(preceding_count).alias("_offset"))
    )
    slice_row_number = row_number().over(
        Window.partitionBy(key, SLICE_COL).orderBy(time_col, *tie_break)
    )
    return sliced.join(offsets, [key, SLICE_COL]).select(
        *df.columns, (col("_offset") + slice_row_number).alias(output_col)
    )


@dataclass(frozen=True)
class Sessionizer:
    """Groups consecutive points into maximal runs with the same ``state`` and gaps of at most ``max_gap`` seconds.

    The points must come from a :class:`TimeSlicer` without overlap. :meth:`find` runs three steps, which can also be
    called individually to add columns in between:

    1. :meth:`cut` assigns every point to a *piece*, the part of a run that lies in one slice.
    2. :meth:`pieces` aggregates each piece and links pieces that continue across slice boundaries.
    3. :meth:`merge` aggregates the pieces of each run.

    Each aggregation, such as a sum, a maximum or :func:`first_non_null`, must be aliased to the name of its input
    column so that it can be applied first to points and then to pieces.
    """

    key: str
    state: str
    max_gap: int | None = None

    @property
    def along_run(self) -> WindowSpec:
        """The window over the pieces of one run, ordered by time. It needs no additional shuffle after :meth:`pieces`."""
        return Window.partitionBy(self.key, "_lane", "run_start").orderBy(TIME_COL)

    def find(
        self, points: DataFrame, *aggregations: Column, shared: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per run, with its state, ``run_start``, ``run_end``, ``points`` and aggregations.

        ``before_<name>`` and ``after_<name>`` hold the ``time`` and state of the points adjacent to the run, and the
        ``shared`` aggregations of those points' pieces. They are null if the gap exceeds ``max_gap``.
        """
        return self.merge(
            self.pieces(self.cut(points), *aggregations, shared=shared), *aggregations
        )

    def cut(self, points: DataFrame) -> DataFrame:
        """Add ``piece_start`` to every point."""
        slice_window = TimeSlicer(self.key).window
        same_state = lag(self.state).over(slice_window).eqNullSafe(col(self.state))
        continues_piece = same_state & self._near(
            lag(TIME_COL).over(slice_window), col(TIME_COL)
        )
        with_starts = points.withColumn(
            "piece_start", when(~continues_piece, col(TIME_COL))
        )
        return with_starts.withColumn(
            "piece_start", F.max("piece_start").over(cumulative_window(slice_window))
        )

    def pieces(
        self,
        labelled_points: DataFrame,
        *aggregations: Column,
        shared: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per piece, timestamped at its start, with its aggregations, neighbour columns and ``run_start``."""
        pieces = labelled_points.groupBy(
            self.key, SLICE_COL, "piece_start", self.state
        ).agg(
            F.max(TIME_COL).alias("piece_end"),
            count("*").alias("points"),
            *aggregations,
        )
        # For each side: the offset function (lag or lead) and a map from output column to the neighbour's source column.
        neighbour_specs = {
            side: (
                offset_fn,
                {
                    f"{side}_time": time_col,
                    **{f"{side}_{name}": name for name in (self.state, *shared)},
                },
            )
            for side, offset_fn, time_col in (
                ("before", lag, "piece_end"),
                ("after", lead, "piece_start"),
            )
        }
        slice_window = Window.partitionBy(self.key, SLICE_COL).orderBy("piece_start")
        boundary_window = Window.partitionBy(self.key, "_lane").orderBy("piece_start")
        in_slice_cols = {}
        cross_slice_cols = {}
        within_gap_cols = {}
        for side, (offset_fn, source_cols) in neighbour_specs.items():
            is_boundary = isnull(f"{side}_time")
            gap_bounds = (
                ("before_time", "piece_start")
                if side == "before"
                else ("piece_end", "after_time")
            )
            for name, source_col in source_cols.items():
                in_slice_cols[name] = offset_fn(source_col).over(slice_window)
                cross_slice_cols[name] = when(
                    is_boundary, offset_fn(source_col).over(boundary_window)
                ).otherwise(col(name))
                within_gap_cols[name] = when(self._near(*gap_bounds), col(name))

        continues_run = all_not_null("before_time") & col(
            f"before_{self.state}"
        ).eqNullSafe(col(self.state))
        return (
            pieces.withColumns(in_slice_cols)
            .withColumn("_lane", _lane(all_not_null("before_time", "after_time")))
            .withColumns(cross_slice_cols)
            .withColumns(within_gap_cols)
            .withColumn(
                "run_start",
                F.max(when(~continues_run, col("piece_start"))).over(
                    cumulative_window(boundary_window)
                ),
            )
            .withColumn(TIME_COL, col("piece_start"))
        )

    def merge(self, pieces: DataFrame, *aggregations: Column) -> DataFrame:
        """Aggregate pieces into one row per run, as described in :meth:`find`."""
        runs = pieces.groupBy(self.key, "_lane", "run_start", self.state).agg(
            F.max("piece_end").alias("run_end"),
            F.sum("points").alias("points"),
            *[
                min_by(name, TIME_COL).alias(name)
                for name in pieces.columns
                if name.startswith("before_")
            ],
            *[
                max_by(name, TIME_COL).alias(name)
                for name in pieces.columns
                if name.startswith("after_")
            ],
            *aggregations,
        )
        return runs.drop("_lane")

    def _near(self, earlier: ColumnOrName, later: ColumnOrName) -> Column:
        gap = seconds_between(earlier, later)
        return (
            gap.isNotNull()
            if self.max_gap is None
            else null_to_false(gap <= self.max_gap)
        )
