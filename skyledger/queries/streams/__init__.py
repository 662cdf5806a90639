"""Queries that replay historical data through a streaming job in several batches and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.loading import loaded_observations
from skyledger.scratch import new_scratch_path
from skyledger.sources.data_folder import DataFolder
from skyledger.sources.files import read_documents
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.aggregates import (
    CategoryTraffic,
    HourlyUtilization,
    LivePositions,
)
from skyledger.streaming.dedup import StateDeduplicator
from skyledger.streaming.events import GroundAlerts, Movements
from skyledger.streaming.ingest import ingest_landing
from skyledger.streaming.job import StreamJob
from skyledger.streaming.replay import deliver, replay_states
from skyledger.streaming.sessions import PresenceSessions


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landing snapshots into a warehouse overlay, restarting between batches, and return the new facts."""
    data = DataFolder(spark, folder)
    scratch_dir = new_scratch_path(spark, "ingest")
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse", base=data)
    landing_path = f"{scratch_dir}/landing.parquet"
    for _ in deliver(read_documents(spark, data.landing), ["file_name"], landing_path):
        ingest_landing(
            landing_path, warehouse, f"{scratch_dir}/checkpoint"
        ).awaitTermination()
    return loaded_observations(warehouse)


def stream_hourly_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly utilization per country, updating the results as late data arrives."""
    return _replay_staged_states(
        HourlyUtilization(spark, new_scratch_path(spark, "stream")), folder
    )


def stream_category_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic per registry category over a one-hour sliding window."""
    return _replay_staged_states(
        CategoryTraffic(
            spark,
            new_scratch_path(spark, "stream"),
            Warehouse(spark, folder).registry(),
        ),
        folder,
    )


def stream_live_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each aircraft's last known state and position."""
    return _replay_staged_states(
        LivePositions(spark, new_scratch_path(spark, "stream")), folder
    )


def stream_dedup_states(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the state stream by aircraft and snapshot."""
    return _replay_staged_states(
        StateDeduplicator(spark, new_scratch_path(spark, "stream")), folder
    )


def stream_presence_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each aircraft's states into periods of continuous observation."""
    return _replay_staged_states(
        PresenceSessions(spark, new_scratch_path(spark, "stream")), folder
    )


def stream_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Detect take-off and landing events."""
    return _replay_staged_states(
        Movements(spark, new_scratch_path(spark, "stream")), folder
    )


def stream_ground_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert for each ground stop that lasts at least 30 minutes."""
    return _replay_staged_states(
        GroundAlerts(spark, new_scratch_path(spark, "stream")), folder
    )


def _replay_staged_states(job: StreamJob, folder: str) -> DataFrame:
    return replay_states(job, DataFolder(job.spark, folder).staged_states())
