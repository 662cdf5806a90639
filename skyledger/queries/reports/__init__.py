"""Queries for the standard reports, the dashboard and their underlying metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from skyledger.functions import callsigns, flying, times
from skyledger.functions.rounding import rounded_mean
from skyledger.jobs.reporting import write_dashboard, write_reports
from skyledger.operators import ranking
from skyledger.plans import dashboard, reports
from skyledger.plans.star import join_aircraft_dimension
from skyledger.scratch import new_scratch_path
from skyledger.sources.warehouse import Warehouse


def utilization_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of airborne observations by origin country."""
    return reports.utilization_by_country(*Warehouse(spark, folder).star())


def global_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count aircraft, observations and snapshots."""
    return reports.global_volume(*Warehouse(spark, folder).star())


def most_observed_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most observed aircraft with their on-ground counts and mean altitudes."""
    return reports.get_most_observed_aircraft(*Warehouse(spark, folder).star())


def snapshot_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic and mean ground speed per snapshot."""
    return reports.snapshot_evolution(Warehouse(spark, folder).facts())


def carrier_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifteen busiest Canadian callsign prefixes."""
    return reports.get_busiest_carriers(*Warehouse(spark, folder).star())


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five standard reports and return their manifest."""
    return write_reports(Warehouse(spark, folder), new_scratch_path(spark, "reports"))


def dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard's KPIs and chart series as JSON, and return their data points."""
    return write_dashboard(
        Warehouse(spark, folder), new_scratch_path(spark, "dashboard")
    )


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight countries by observation count."""
    return dashboard.get_top_countries(*Warehouse(spark, folder).star())


def top_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten busiest Canadian callsign prefixes with their airline names."""
    return dashboard.get_top_carriers(*Warehouse(spark, folder).star())


def overall_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of all observations that are airborne."""
    return dashboard.compute_overall_utilization(
        reports.compute_traffic_by_snapshot(Warehouse(spark, folder).facts())
    )


def altitude_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count airborne observations in each of the six altitude bands."""
    return dashboard.altitude_histogram(Warehouse(spark, folder).facts())


def series_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each dashboard series page as JSON with parallel arrays of labels and values."""
    pages = dashboard.paginate_series(
        dashboard.build_dashboard_points(*Warehouse(spark, folder).star())
    )
    return pages.select(
        "series", "first_ordinal", to_json(struct("labels", "values")).alias("json")
    )


def domestic_callsigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Canadian aircraft observations that have a callsign."""
    domestic = reports.filter_domestic_callsigns(
        join_aircraft_dimension(*Warehouse(spark, folder).star())
    )
    return domestic.select("observation_key", "icao24", "callsign")


def airline_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each Canadian callsign prefix with its traffic and airline name."""
    return dashboard.with_airline_names(
        reports.compute_traffic_by_carrier(*Warehouse(spark, folder).star())
    )


def min_group_size(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Canadian callsign prefixes with at least two observations."""
    return ranking.filter_by_min_size(
        reports.compute_traffic_by_carrier(*Warehouse(spark, folder).star()), minimum=2
    )


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five busiest countries with their fleet sizes and traffic."""
    return ranking.get_top_k(
        reports.compute_traffic_by_country(*Warehouse(spark, folder).star()),
        k=5,
        tie_break="origin_country",
    )


def ordered_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return all countries in descending order of observation count, with no minimum threshold."""
    countries = reports.compute_traffic_by_country(*Warehouse(spark, folder).star())
    return countries.orderBy(*ranking.ranking_order("observations", "origin_country"))


def airborne_altitudes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-null altitudes of airborne observations."""
    return dashboard.get_airborne_altitudes(Warehouse(spark, folder).facts()).select(
        "observation_key", "altitude"
    )


def altitude_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return the altitude band of each observation."""
    band = flying.altitude_band("altitude").alias("band")
    return Warehouse(spark, folder).facts().select("observation_key", "altitude", band)


def callsign_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the carrier prefix from each observation's callsign."""
    prefix = callsigns.callsign_prefix().alias("prefix")
    return (
        Warehouse(spark, folder).facts().select("observation_key", "callsign", prefix)
    )


def flight_status_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observation's airborne and grounded indicators. Both are 0 when ``on_ground`` is null."""
    conditions = {"airborne": flying.is_airborne(), "grounded": flying.is_grounded()}
    indicators = [
        flying.indicator(condition).alias(name)
        for name, condition in conditions.items()
    ]
    return Warehouse(spark, folder).facts().select("observation_key", *indicators)


def one_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each aircraft's utilization, mean altitude and mean speed, rounded as in the reports."""
    mean_exprs = [
        rounded_mean("altitude").alias("avg_altitude"),
        rounded_mean("ground_speed").alias("avg_speed"),
    ]
    per_aircraft = Warehouse(spark, folder).facts().groupBy("aircraft_key")
    metrics = per_aircraft.agg(
        flying.count_observations(), flying.count_airborne(), *mean_exprs
    )
    return metrics.select("*", flying.utilization_pct())


def time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Format each snapshot timestamp for chart labels, file names and reports."""
    patterns = {
        "label": times.SERIES_LABEL_FORMAT,
        "file_stamp": times.FILE_TIMESTAMP_FORMAT,
        "report_stamp": times.REPORT_TIMESTAMP_FORMAT,
    }
    snapshot_times = Warehouse(spark, folder).facts().select("snapshot_ts").distinct()
    return snapshot_times.withColumns(
        {
            name: times.format_utc_timestamp("snapshot_ts", pattern)
            for name, pattern in patterns.items()
        }
    )
