"""Queries on carriers and callsigns."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import carriers
from skyledger.sources.warehouse import Warehouse


def carrier_fleet_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the aircraft types operated by each Canadian carrier."""
    warehouse = Warehouse(spark, folder)
    return carriers.compute_fleet_mix(*warehouse.star(), warehouse.registry())


def carrier_weekly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each Canadian carrier's weekly traffic, traffic share and week-over-week change."""
    return carriers.compute_weekly_change(*Warehouse(spark, folder).star())


def operator_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each aircraft's operating periods by carrier, to identify leases and transfers."""
    return carriers.build_operator_periods(*Warehouse(spark, folder).star())


def turnaround_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of the turnaround time between flights for each carrier."""
    return carriers.compute_turnaround_percentiles(*Warehouse(spark, folder).star())


def shared_callsigns(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of aircraft that broadcast the same callsign at the same time."""
    return carriers.shared_callsigns(*Warehouse(spark, folder).star())


def fleet_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group aircraft that are used interchangeably on the same flight numbers."""
    return carriers.fleet_groups(*Warehouse(spark, folder).star())
