"""Queries on cleaned states staged for loading, stored as CSV exports or in a staging table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import maintenance
from skyledger.operators import ranking
from skyledger.plans import quality
from skyledger.plans.cleaning import filter_by_area
from skyledger.schemas import ARRIVAL_ORDER, STATE_SCHEMA
from skyledger.scratch import new_scratch_path
from skyledger.sources.data_folder import DataFolder
from skyledger.sources.exports import (
    EXPORT_FILES,
    parse_export_lines,
    read_states_csv,
    write_states_csv,
)
from skyledger.sources.files import read_lines


def bbox_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the staged states to the monitored bounding box."""
    return filter_by_area(DataFolder(spark, folder).staged_states())


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the first ten staged states in arrival order."""
    preview_cols = [
        "icao24",
        "callsign",
        "origin_country",
        "baro_altitude",
        "on_ground",
    ]
    return ranking.preview_rows(
        DataFolder(spark, folder).staged_states(), preview_cols, ARRIVAL_ORDER, count=10
    )


def batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, aircraft and flight status counts for each staged file."""
    return quality.profile_batches(DataFolder(spark, folder).staged_states())


def batch_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most frequent countries in each staged file."""
    return quality.count_batch_countries(DataFolder(spark, folder).staged_states())


def state_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each state column."""
    return quality.profile_columns(DataFolder(spark, folder).staged_states())


def country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find existing aircraft whose country in the staged states differs from the aircraft dimension."""
    data = DataFolder(spark, folder)
    return quality.find_country_conflicts(data.staged_states(), data.aircraft())


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that arrived after newer snapshots, to help determine the allowed lateness."""
    return quality.find_late_arrivals(DataFolder(spark, folder).staged_states())


def signal_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the age of reported positions by day and receiver type."""
    return quality.compute_signal_freshness(DataFolder(spark, folder).staged_states())


def states_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Export the staged states as CSV and read them back."""
    output_path = new_scratch_path(spark, "export")
    write_states_csv(
        DataFolder(spark, folder).staged_states().select(STATE_SCHEMA.names),
        output_path,
    )
    return read_states_csv(spark, output_path)


def states_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the CSV exports into typed states, dropping malformed lines."""
    parsed_lines = parse_export_lines(
        read_lines(spark, DataFolder(spark, folder).exports, EXPORT_FILES)
    )
    return parsed_lines.filter("reason IS NULL").drop("reason", "record")


def exports_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the small CSV exports into one typed table partitioned by day, and return it."""
    return maintenance.exports_to_table(
        spark, DataFolder(spark, folder).exports, new_scratch_path(spark, "packed")
    )
