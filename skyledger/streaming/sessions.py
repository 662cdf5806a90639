"""Streaming sessionization of states into periods in which an aircraft is continuously observed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, isnull, lit, sequence, when

from skyledger.functions.columns import null_to_false, all_not_null, sum_columns
from skyledger.functions.flying import is_airborne
from skyledger.functions.times import (
    DAY,
    add_seconds,
    period_number,
    seconds_between,
    utc_date,
)
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.operators.timeline import (
    Sessionizer,
    TimeSlicer,
    preceding_window,
    cumulative_window,
)
from skyledger.schemas import BOOLEAN, TIMESTAMP, LONG, TEXT, schema
from skyledger.scratch import materialize, materialize_with_metrics
from skyledger.sources.tables import Table, read_matching_snapshots
from skyledger.streaming.job import StreamJob

_SIGHTING_SCHEMA = schema(snapshot_ts=TIMESTAMP, icao24=TEXT)
_SESSION_SCHEMA = schema(
    icao24=TEXT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    snapshots=LONG,
    flew=BOOLEAN,
    last_batch=LONG,
)


class PresenceSessions(StreamJob):
    """Maintains per-aircraft sessions of sightings at most ``max_gap`` seconds apart in ``folder/result``.

    Each batch is sessionized on its own, counting only new sightings, and then merged with existing sessions
    within ``max_gap``, so a late row can bridge two sessions. Counts are additive, so each session records the
    ID of the last batch applied to avoid double counting on a retry.
    """

    columns = ("snapshot_ts", "icao24", "on_ground")

    def __init__(self, spark: SparkSession, folder: str, max_gap: int = 1800):
        super().__init__(spark, f"{folder}/checkpoint")
        self.max_gap = max_gap
        self.sightings = Table(
            spark, f"{folder}/sightings", _SIGHTING_SCHEMA, "snapshot_ts"
        ).prepare()
        self.sessions = Table(
            spark, f"{folder}/result", _SESSION_SCHEMA, "session_end"
        ).prepare()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null(*_SIGHTING_SCHEMA.names)).select(
            *_SIGHTING_SCHEMA.names, null_to_false(is_airborne()).alias("flew")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_df = read_matching_snapshots(batch_df, self.sightings.read).withColumn(
            "seen", lit(True)
        )
        sightings_df, metrics = materialize_with_metrics(
            batch_df.groupBy(*_SIGHTING_SCHEMA.names)
            .agg(bool_or("flew").alias("flew"))
            .join(seen_df, _SIGHTING_SCHEMA.names, "left"),
            first_day=F.min(utc_date(add_seconds("snapshot_ts", -self.max_gap))).cast(
                "string"
            ),
        )
        if metrics["first_day"] is None:
            return
        candidates_df = self.sessions.read(
            [day for day in self.sessions.stored_days() if day >= metrics["first_day"]]
        )
        if candidates_df.filter(col("last_batch") == batch_id).isEmpty():
            self._extend(
                self._near(candidates_df, sightings_df), sightings_df, batch_id
            )
        self.sightings.append(sightings_df.filter(isnull("seen")))

    def result(self) -> DataFrame:
        return self.sessions.read().drop("last_batch")

    def _near(self, sessions_df: DataFrame, sightings_df: DataFrame) -> DataFrame:
        """Return the sessions within ``max_gap`` of a day on which the batch has a sighting of the same aircraft."""
        aircraft_days_df = materialize_with_size(
            sightings_df.select(
                "icao24", period_number("snapshot_ts", DAY).alias("day")
            ).distinct()
        )
        padded_bounds = add_seconds("session_start", -self.max_gap), add_seconds(
            "session_end", self.max_gap
        )
        session_days_df = sessions_df.withColumn(
            "day",
            explode(sequence(*[period_number(bound, DAY) for bound in padded_bounds])),
        )
        return (
            lookup_join(
                session_days_df, aircraft_days_df, ["icao24", "day"], "left_semi"
            )
            .select(sessions_df.columns)
            .distinct()
        )

    def _extend(
        self, existing_df: DataFrame, sightings_df: DataFrame, batch_id: int
    ) -> None:
        aggregations = [*sum_columns("snapshots"), bool_or("flew").alias("flew")]
        points_df = sightings_df.withColumns(
            {"in_view": lit(True), "snapshots": isnull("seen").cast("long")}
        )
        runs_df = Sessionizer("icao24", "in_view", self.max_gap).find(
            TimeSlicer("icao24").lay_out(points_df), *aggregations
        )
        new_sessions_df = runs_df.select(
            "icao24",
            "run_start",
            "run_end",
            "snapshots",
            "flew",
            lit(batch_id).cast("long"),
        )
        affected_df = materialize(
            self._touching(existing_df.union(new_sessions_df), batch_id)
        )
        merged_df = affected_df.groupBy(
            "icao24", col("joint_start").alias("session_start")
        ).agg(
            F.max("session_end").alias("session_end"),
            *aggregations,
            F.max("last_batch").alias("last_batch"),
        )
        days = self.sessions.days_of(affected_df)
        unchanged_df = self.sessions.read(days).join(
            affected_df, ["icao24", "session_start"], "left_anti"
        )
        self.sessions.rewrite(unchanged_df.unionByName(merged_df), days)

    def _touching(self, sessions_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's sessions and the existing ones they merge with, adding the merged start as ``joint_start``.

        Sessions are more than ``max_gap`` apart, so even the busiest aircraft has only a few dozen per day.
        """
        aircraft_window = Window.partitionBy("icao24").orderBy(
            "session_start", "last_batch"
        )
        max_previous_end = F.max("session_end").over(preceding_window(aircraft_window))
        is_within_gap = null_to_false(
            seconds_between(max_previous_end, "session_start") <= self.max_gap
        )
        return (
            sessions_df.withColumn(
                "joint_start", when(~is_within_gap, col("session_start"))
            )
            .withColumn(
                "joint_start",
                F.max("joint_start").over(cumulative_window(aircraft_window)),
            )
            .withColumn(
                "newest",
                F.max("last_batch").over(Window.partitionBy("icao24", "joint_start")),
            )
            .filter(col("newest") == batch_id)
        )
