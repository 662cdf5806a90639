"""Streaming aggregations over aircraft states. Totals live in the state store, and each batch upserts changed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, window
from pyspark.sql.types import StructType

from skyledger.functions.columns import all_not_null
from skyledger.functions.flying import (
    count_airborne,
    count_grounded,
    count_observations,
    utilization_pct,
)
from skyledger.functions.geo import has_coordinates
from skyledger.functions.times import HOUR, period_start
from skyledger.operators.frames import create_local_dataframe
from skyledger.operators.joins import broadcast_if_small
from skyledger.schemas import ARRIVAL_ORDER, STAGED_STATE_SCHEMA
from skyledger.sources.tables import BucketedTable, Table
from skyledger.streaming.job import StreamJob


class RunningAggregate(StreamJob):
    """Maintains the result of :meth:`transform` over all states received so far in ``folder/result``."""

    output_mode = "update"
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/checkpoint")
        result_schema = self.transform(
            create_local_dataframe(spark, [], STAGED_STATE_SCHEMA)
        ).schema
        self.table = self.table_at(f"{folder}/result", result_schema).prepare()

    def table_at(self, path: str, result_schema: StructType) -> Table:
        """Return the result table, partitioned by the date of the first key column by default."""
        return Table(self.spark, path, result_schema, self.key[0])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, self.key)

    def result(self) -> DataFrame:
        return self.table.read()


class HourlyUtilization(RunningAggregate):
    """Utilization per UTC hour and origin country, as reported in each state."""

    columns = ("snapshot_ts", "origin_country", "on_ground")
    key = ("window_start", "origin_country")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(all_not_null("snapshot_ts"))
            .groupBy(
                period_start("snapshot_ts", HOUR).alias("window_start"),
                "origin_country",
            )
            .agg(count_observations(), count_airborne(), count_grounded())
            .select("*", utilization_pct())
        )


class CategoryTraffic(RunningAggregate):
    """Traffic per registry category over one-hour windows that slide every 15 minutes."""

    columns = ("snapshot_ts", "icao24", "on_ground", "baro_altitude")
    key = ("window_start", "category")

    def __init__(self, spark: SparkSession, folder: str, registry_df: DataFrame):
        self.categories = broadcast_if_small(registry_df.select("icao24", "category"))
        super().__init__(spark, folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.join(self.categories, "icao24", "left")
            .groupBy(
                window("snapshot_ts", "1 hour", "15 minutes").start.alias(
                    "window_start"
                ),
                "category",
            )
            .agg(
                count_observations(),
                count_airborne(),
                F.max("baro_altitude").alias("max_altitude"),
            )
        )


class LivePositions(RunningAggregate):
    """The latest state and last known position of each aircraft. A late row never overwrites a newer one."""

    columns = (
        "snapshot_ts",
        "icao24",
        "callsign",
        "on_ground",
        "latitude",
        "longitude",
        "baro_altitude",
        *ARRIVAL_ORDER,
    )
    key = ("icao24",)

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = 64):
        self.buckets = num_buckets
        super().__init__(spark, folder)

    def table_at(self, path: str, result_schema: StructType) -> Table:
        return BucketedTable(self.spark, path, result_schema, "icao24", self.buckets)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        state = struct("snapshot_ts", *ARRIVAL_ORDER, "callsign", "on_ground")
        position = struct(
            "snapshot_ts", *ARRIVAL_ORDER, "latitude", "longitude", "baro_altitude"
        )
        latest_df = (
            stream_df.filter(all_not_null("icao24", "snapshot_ts"))
            .groupBy("icao24")
            .agg(
                F.min("snapshot_ts").alias("first_seen"),
                F.max(state).alias("state"),
                F.max(when(has_coordinates(), position)).alias("fix"),
            )
        )
        return latest_df.select(
            "icao24",
            "first_seen",
            col("state.snapshot_ts").alias("last_seen"),
            "state.callsign",
            "state.on_ground",
            col("fix.snapshot_ts").alias("position_ts"),
            "fix.latitude",
            "fix.longitude",
            "fix.baro_altitude",
        )
