"""Streaming event detection on aircraft tracks. Late data may add, update or retract events."""

import math
from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, timestamp_seconds
from pyspark.sql.types import StructType

from skyledger.functions.columns import all_not_null
from skyledger.functions.geo import AXES
from skyledger.functions.times import HOUR, add_seconds, period_number
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.plans import tracks
from skyledger.schemas import ARRIVAL_ORDER, STAGED_STATE_SCHEMA
from skyledger.sources.tables import Table
from skyledger.streaming.job import StreamJob


class TrackEventDetector(StreamJob):
    """Maintains the result of :meth:`detect` over all tracks received so far in ``folder/result``.

    An event must depend only on the track points in a lookback window of ``reach`` seconds. Each batch then
    affects only a few hours for each of its aircraft, and the events in those hours are recomputed.
    """

    columns = ("snapshot_ts", "icao24", "callsign", "on_ground", *AXES, *ARRIVAL_ORDER)
    reach: int
    event_time: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/checkpoint")
        point_schema = StructType([STAGED_STATE_SCHEMA[name] for name in self.columns])
        self.points = Table(
            spark, f"{folder}/points", point_schema, "snapshot_ts"
        ).prepare()
        event_schema = self.detect(self.points.read([])).schema
        self.events = Table(
            spark, f"{folder}/result", event_schema, self.event_time
        ).prepare()

    @abstractmethod
    def detect(self, points_df: DataFrame) -> DataFrame:
        """Detect events in track points that are unique by ``icao24`` and timestamp."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null("icao24", "snapshot_ts"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Duplicate points from a retried batch are harmless, because deduplicate_states runs before detection.
        self.points.append(batch_df)

        last_affected_ts = add_seconds("snapshot_ts", self.reach)
        affected_hours = sequence(
            period_number("snapshot_ts", HOUR), period_number(last_affected_ts, HOUR)
        )
        affected_hours_df = materialize_with_size(
            batch_df.select("icao24", explode(affected_hours).alias("hour")).distinct()
        )
        lookback_hours = sequence(
            col("hour") - math.ceil(self.reach / HOUR), col("hour")
        )
        lookback_hours_df = affected_hours_df.withColumn(
            "hour", explode(lookback_hours)
        ).distinct()

        points_df = _filter_by_hours(
            self.points.read(_get_day_partitions(self.points, lookback_hours_df)),
            "snapshot_ts",
            lookback_hours_df,
            "left_semi",
        )
        recomputed_df = _filter_by_hours(
            self.detect(tracks.deduplicate_states(points_df)),
            self.event_time,
            affected_hours_df,
            "left_semi",
        )
        days = _get_day_partitions(self.events, affected_hours_df)
        unchanged_df = _filter_by_hours(
            self.events.read(days), self.event_time, affected_hours_df, "left_anti"
        )
        self.events.rewrite(unchanged_df.unionByName(recomputed_df), days)

    def result(self) -> DataFrame:
        return self.events.read()


def _get_day_partitions(table: Table, hours_df: DataFrame) -> list[str]:
    return table.days_of(
        hours_df.select(timestamp_seconds(col("hour") * HOUR).alias(table.day_of))
    )


def _filter_by_hours(
    df: DataFrame, time_col: str, hours_df: DataFrame, how: str
) -> DataFrame:
    return lookup_join(
        df.withColumn("hour", period_number(time_col, HOUR)),
        hours_df,
        ["icao24", "hour"],
        how,
    ).drop("hour")


class Movements(TrackEventDetector):
    """Detects take-offs and landings."""

    reach = tracks.MAX_GAP_SECONDS
    event_time = "event_ts"

    def detect(self, points_df: DataFrame) -> DataFrame:
        return tracks.detect_movements(points_df, "icao24").select(
            "icao24",
            col("snapshot_ts").alias("event_ts"),
            "movement",
            col("previous.snapshot_ts").alias("previous_ts"),
            "callsign",
            "latitude",
            "longitude",
        )


class GroundAlerts(TrackEventDetector):
    """Emits one alert per ground stop, in the batch where its duration reaches ``threshold_seconds``."""

    event_time = "alert_ts"

    def __init__(self, spark: SparkSession, folder: str, threshold_seconds: int = 1800):
        self.seconds = threshold_seconds
        self.reach = tracks.get_stop_lookback_seconds(threshold_seconds)
        super().__init__(spark, folder)

    def detect(self, points_df: DataFrame) -> DataFrame:
        long_stops_df = tracks.detect_long_stops(points_df, "icao24", self.seconds)
        return long_stops_df.select(
            "icao24", "stop_start", col("snapshot_ts").alias("alert_ts"), "callsign"
        )
