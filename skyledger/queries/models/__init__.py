"""Machine learning queries on the observations. Models that can be evaluated write metrics alongside their output."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.modelling import write_with_report
from skyledger.models import (
    altitude,
    anomalies,
    category,
    corridors,
    forecast,
    ground_status,
    idleness,
    segments,
    shared_address,
)
from skyledger.scratch import new_scratch_path, releases_spent_tables
from skyledger.sources.data_folder import DataFolder
from skyledger.sources.warehouse import Warehouse


@releases_spent_tables
def infer_ground_status(spark: SparkSession, folder: str) -> DataFrame:
    """Predict whether aircraft are on the ground, for the final week and wherever the flag is missing."""
    predictions = ground_status.infer_ground_status(Warehouse(spark, folder).facts())
    return write_with_report(
        predictions, ground_status.hit_rates, new_scratch_path(spark, "model")
    )


@releases_spent_tables
def infer_aircraft_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the category of held-out and unregistered aircraft from their flight patterns."""
    warehouse = Warehouse(spark, folder)
    predictions = category.infer_category(*warehouse.star(), warehouse.registry())
    return write_with_report(
        predictions, category.confusion_counts, new_scratch_path(spark, "model")
    )


@releases_spent_tables
def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment the aircraft into five usage profiles."""
    predictions = segments.segment_aircraft_by_usage(*Warehouse(spark, folder).star())
    return write_with_report(
        predictions, segments.segment_profiles, new_scratch_path(spark, "model")
    )


@releases_spent_tables
def forecast_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the final week's hourly airborne traffic and return it with the actual values."""
    predictions = forecast.forecast_traffic(Warehouse(spark, folder).facts())
    return write_with_report(
        predictions, forecast.forecast_errors, new_scratch_path(spark, "model")
    ).drop("baseline")


@releases_spent_tables
def fill_missing_altitude(spark: SparkSession, folder: str) -> DataFrame:
    """Predict barometric altitude for held-out states and wherever it is missing."""
    predictions = altitude.fill_missing_altitude(
        DataFolder(spark, folder).staged_states()
    )
    return write_with_report(
        predictions, altitude.held_out_errors, new_scratch_path(spark, "model")
    ).drop("geo_altitude")


@releases_spent_tables
def predict_idle_week(spark: SparkSession, folder: str) -> DataFrame:
    """Predict which aircraft stay idle in the final week from their earlier activity."""
    predictions = idleness.predict_idle_week(*Warehouse(spark, folder).star())
    return write_with_report(
        predictions, idleness.area_under_curve, new_scratch_path(spark, "model")
    )


def anomalous_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each flight's anomaly score from its path, speed and altitude, relative to its route and type."""
    warehouse = Warehouse(spark, folder)
    return anomalies.anomalous_flights(*warehouse.star(), warehouse.registry())


def air_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster similar flight paths into corridors and return each corridor's centre line and traffic."""
    return corridors.air_corridors(*Warehouse(spark, folder).star())


def split_shared_address(spark: SparkSession, folder: str) -> DataFrame:
    """Split the observations of shared ICAO addresses into one plausible track per aircraft."""
    return shared_address.split_shared_address(*Warehouse(spark, folder).star())
