"""Queries on the landing folder of raw JSON snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from skyledger.functions import callsigns, marks
from skyledger.functions.columns import sum_columns
from skyledger.functions.times import from_epoch
from skyledger.jobs.landing import build_archive_index, archive_landing, clean_landing
from skyledger.plans import cleaning, quality
from skyledger.scratch import new_scratch_path
from skyledger.sources.data_folder import DataFolder
from skyledger.sources.files import read_documents
from skyledger.sources.snapshots import read_snapshots, vector_count


def archive_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Archive usable raw snapshots, partitioned by day, and list the archived documents with their sizes."""
    return build_archive_index(
        archive_landing(
            spark, DataFolder(spark, folder).landing, new_scratch_path(spark, "archive")
        )
    )


def snapshot_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the snapshots and count the documents and state vectors in each daily partition."""
    by_date = archive_snapshots(spark, folder).groupBy("snapshot_date")
    return by_date.agg(count("*").alias("documents"), *sum_columns("vectors"))


def clean_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Clean snapshots into typed states, export their 15 columns as CSV, and return them with their source file."""
    landing_path = DataFolder(spark, folder).landing
    return clean_landing(
        spark, landing_path, new_scratch_path(spark, "cleaned"), with_origin=False
    ).drop("line_no")


def landing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each landing file, including unexpected files, and count its malformed vectors and replays."""
    return quality.audit_landing_files(
        read_documents(spark, DataFolder(spark, folder).landing)
    )


def snapshot_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status, time and vector count of each snapshot file."""
    return _summarize_snapshots(_load_snapshots(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status, time and vector count of the latest snapshot by file name."""
    return _summarize_snapshots(_load_snapshots(spark, folder, latest_only=True))


def latest_snapshot_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the aircraft count and first five aircraft of the latest file, or no rows if it is unusable."""
    return cleaning.preview_vectors(_load_snapshots(spark, folder, latest_only=True))


def unnest_states(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each raw state vector into 17 named, typed columns without cleaning it."""
    return cleaning.unnest_states(_load_snapshots(spark, folder))


def drop_unused_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the state vector fields that are not used downstream."""
    return cleaning.drop_unused_fields(unnest_states(spark, folder))


def clean_states(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned state vectors with their lineage columns, without writing any output."""
    return cleaning.clean_states(_load_snapshots(spark, folder))


def normalize_callsign(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw callsign with its count and normalized value."""
    return _count_raw_values(spark, folder, "callsign").withColumn(
        "normalized", callsigns.normalize_callsign("callsign")
    )


def callsign_or_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw callsign with its count and the value displayed in previews."""
    return _count_raw_values(spark, folder, "callsign").withColumn(
        "shown", callsigns.callsign_or_unknown("callsign")
    )


def normalize_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw ICAO address with its count and normalized value."""
    return _count_raw_values(spark, folder, "icao24").withColumn(
        "normalized", marks.normalize_address("icao24")
    )


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each vector's snapshot, last position and last contact times from epoch seconds to timestamps."""
    column_mapping = {
        "time": "snapshot_ts",
        "time_position": "position_ts",
        "last_contact": "contact_ts",
    }
    timestamp_cols = [
        from_epoch(epoch_col).alias(name) for epoch_col, name in column_mapping.items()
    ]
    return unnest_states(spark, folder).select(
        "source_file", "line_no", *timestamp_cols
    )


def _load_snapshots(
    spark: SparkSession, folder: str, latest_only: bool = False
) -> DataFrame:
    return read_snapshots(spark, DataFolder(spark, folder).landing, latest_only)


def _summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(
        "file_name", "status", "time", vector_count().alias("vectors")
    )


def _count_raw_values(spark: SparkSession, folder: str, col_name: str) -> DataFrame:
    return (
        unnest_states(spark, folder).groupBy(col_name).agg(count("*").alias("vectors"))
    )
