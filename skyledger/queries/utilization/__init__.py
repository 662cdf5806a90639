"""Queries on utilization by period, type, hour and aircraft."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import utilization
from skyledger.sources.data_folder import DataFolder
from skyledger.sources.warehouse import Warehouse


def utilization_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute utilization per country by day, week and month."""
    return utilization.aggregate_by_period(*Warehouse(spark, folder).star())


def utilization_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up utilization by category, manufacturer and model, with subtotals and a grand total."""
    warehouse = Warehouse(spark, folder)
    return utilization.aggregate_by_model(*warehouse.star(), warehouse.registry())


def utilization_as_registered(spark: SparkSession, folder: str) -> DataFrame:
    """Compute utilization by the registered manufacturer and category as of each observation date."""
    data = DataFolder(spark, folder)
    return utilization.aggregate_by_historical_registration(
        *data.star(), data.registry_lines()
    )


def aircraft_daily_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each aircraft's daily airborne time, ground time and time-weighted utilization."""
    return utilization.compute_daily_hours(*Warehouse(spark, folder).star())


def rolling_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each aircraft's utilization over a trailing seven-day window."""
    return utilization.compute_rolling_week(*Warehouse(spark, folder).star())


def peer_utilization_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank registered aircraft by utilization within each type, to identify underused aircraft."""
    warehouse = Warehouse(spark, folder)
    return utilization.rank_among_peers(*warehouse.star(), warehouse.registry())


def idle_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Return registered aircraft with no airborne observation in the last two weeks of data."""
    warehouse = Warehouse(spark, folder)
    return utilization.idle_aircraft(*warehouse.star(), warehouse.registry())


def local_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute fleet traffic and utilization by local weekday and hour."""
    return utilization.local_hour_profile(Warehouse(spark, folder).facts())


def aircraft_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cohort retention by first observed week, to distinguish recurring from transient aircraft."""
    return utilization.compute_cohort_retention(Warehouse(spark, folder).facts())


def altitude_bands_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the airborne altitude distribution per registry category."""
    warehouse = Warehouse(spark, folder)
    return utilization.altitude_bands_by_category(
        *warehouse.star(), warehouse.registry()
    )
