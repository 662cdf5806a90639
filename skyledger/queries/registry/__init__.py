"""Queries on the civil registry and the mapping between registration marks and transponder addresses."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.registry import (
    get_change_log_table,
    merge_registry,
    record_history,
    replace_registry,
)
from skyledger.operators.frames import repartition_if_narrow
from skyledger.plans import identifiers, registry
from skyledger.schemas import REGISTRY_SCHEMA
from skyledger.scratch import new_scratch_path
from skyledger.sources.data_folder import DataFolder
from skyledger.sources.extracts import parse_extract_lines
from skyledger.sources.warehouse import Warehouse


def build_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a copy of the registry with the latest extract, keyed by computed address, and return it."""
    data = DataFolder(spark, folder)
    warehouse = _create_warehouse_with_registry_copy(data)
    replace_registry(data.registry_lines(), warehouse)
    return warehouse.registry()


def table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh on a copy of the registry and report its coverage of the observed aircraft."""
    return registry.registry_coverage(
        DataFolder(spark, folder).aircraft(), build_registry(spark, folder)
    )


def registry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest extract into a copy of the registry and list the inserts, updates and deletes."""
    data = DataFolder(spark, folder)
    warehouse = _create_warehouse_with_registry_copy(data)
    merge_registry(data.registry_lines(), warehouse)
    return get_change_log_table(warehouse).read().drop("extract_date")


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the registry history with validity periods (SCD Type 2), built from all extracts."""
    return record_history(
        DataFolder(spark, folder).registry_lines(),
        Warehouse(spark, new_scratch_path(spark, "registry")),
    )


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count registry entries, matched aircraft and Canadian aircraft."""
    data = DataFolder(spark, folder)
    return registry.registry_coverage(data.aircraft(), data.registry())


def registry_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mark, manufacturer, model and category of each observed aircraft with a registry match."""
    data = DataFolder(spark, folder)
    return registry.match_registry(data.aircraft(), data.registry())


def unmatched_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Report Canadian aircraft with no registry match, including the reason and traffic volume."""
    data = DataFolder(spark, folder)
    return registry.find_unmatched_aircraft(
        data.facts(), data.aircraft(), data.registry()
    )


def registry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each extract line into the raw values of the four fields used downstream."""
    return parse_extract_lines(DataFolder(spark, folder).registry_lines())


def strip_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each extract line into the trimmed values of the four fields used downstream."""
    return registry.parse_trimmed_fields(DataFolder(spark, folder).registry_lines())


def registry_encodable(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid registry entries from the extracts, before deduplication by address."""
    entries = registry.get_valid_entries(DataFolder(spark, folder).registry_lines())
    return entries.select("extract_date", *REGISTRY_SCHEMA.names)


def encode_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each manually entered registration mark as an ICAO address."""
    return identifiers.encode_marks(
        DataFolder(spark, folder).identifier_pairs().select("pair_id", "mark")
    )


def decode_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each observed ICAO address into a registration mark without a registry lookup."""
    data = DataFolder(spark, folder)
    return identifiers.decode_addresses(data.aircraft(), data.staged_states())


def audit_identifier_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each supplied (address, mark) pair by converting in both directions."""
    return identifiers.audit_identifier_pairs(
        repartition_if_narrow(DataFolder(spark, folder).identifier_pairs(), "pair_id")
    )


def callsign_mark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate callsigns formatted as registration marks against the transmitting address."""
    data = DataFolder(spark, folder)
    return identifiers.audit_callsign_marks(data.facts(), data.aircraft())


def utilization_by_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Compute aircraft utilization for each manually entered registration mark."""
    data = DataFolder(spark, folder)
    return identifiers.compute_utilization_by_mark(
        data.identifier_pairs(), data.facts(), data.aircraft()
    )


def _create_warehouse_with_registry_copy(data: DataFolder) -> Warehouse:
    warehouse = Warehouse(data.spark, new_scratch_path(data.spark, "registry"))
    warehouse.registry_table.append(data.registry())
    return warehouse
