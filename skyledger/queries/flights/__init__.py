"""Queries on tracks, flights, airfields and the traffic between them."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import airfields, tracks, traffic
from skyledger.sources.warehouse import Warehouse


def flight_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each aircraft's flight legs with their times, distance and maximum altitude."""
    return tracks.build_flight_legs(*Warehouse(spark, folder).star())


def flight_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Split each flight's airborne time into climb, level and descent phases."""
    return tracks.detect_flight_phases(*Warehouse(spark, folder).star())


def flight_airfields(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each flight's origin and destination airfields, even if its take-off or landing was not observed."""
    return airfields.flight_airfields(*Warehouse(spark, folder).star())


def ground_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ground stop with its duration and location."""
    return tracks.ground_stops(*Warehouse(spark, folder).star())


def position_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect physically impossible jumps between consecutive positions."""
    return tracks.detect_jumps_by_address(*Warehouse(spark, folder).star())


def track_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample tracks at five-minute intervals so aircraft can be compared at the same timestamps."""
    return tracks.resample_tracks(*Warehouse(spark, folder).star())


def track_simplify(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each flight track to the points needed to preserve its shape."""
    return tracks.simplify_tracks(*Warehouse(spark, folder).star())


def frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank routes between grid cells by flight count."""
    return traffic.rank_routes(*Warehouse(spark, folder).star())


def airfield_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Count take-offs and landings per location and day."""
    return traffic.count_airfield_movements(*Warehouse(spark, folder).star())


def traffic_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a traffic heat map at three resolutions."""
    return traffic.compute_traffic_density(Warehouse(spark, folder).facts())


def close_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of airborne aircraft within five nautical miles horizontally and 300 metres vertically."""
    return traffic.close_encounters(*Warehouse(spark, folder).star())


def peak_flights_in_air(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the peak number of concurrent flights per country and day."""
    return traffic.compute_peak_concurrent_flights(*Warehouse(spark, folder).star())


def ground_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Detect airfields as connected components of grid cells with aircraft on the ground."""
    return airfields.ground_sites(Warehouse(spark, folder).facts())


def hub_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each airfield's PageRank in the flight network."""
    return airfields.hub_rank(Warehouse(spark, folder).facts())


def hops_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hop count and travel time from the busiest airfield to each airfield."""
    return airfields.hops_from_hub(Warehouse(spark, folder).facts())
