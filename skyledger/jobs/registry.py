"""Sync the registry dimension, its change log and its history with downloaded extracts."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from skyledger.operators.frames import scalar_aggregate
from skyledger.plans import registry
from skyledger.schemas import DATE, REGISTRY_SCHEMA, TEXT, schema
from skyledger.scratch import materialize, temporary_tables
from skyledger.sources.extracts import read_extract
from skyledger.sources.tables import Table, save
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_EXTRACT_SCHEMA = schema(extract_date=DATE)
_CHANGE_SCHEMA = schema(
    _EXTRACT_SCHEMA,
    icao24=TEXT,
    change_type=TEXT,
    **{
        f"{side}_{name}": TEXT
        for side in ("old", "new")
        for name in registry.ATTRIBUTES
    },
)


class RegistryCounts(NamedTuple):
    loaded: int
    skipped: int


@temporary_tables()
def load_registry_file(extract_path: str, warehouse: Warehouse) -> RegistryCounts:
    """Overwrite the registry dimension from an extract file, rejecting one with no valid entries as a failed download."""
    lines_df = read_extract(warehouse.spark, extract_path)
    if registry.get_valid_entries(lines_df).isEmpty():
        raise ValueError(
            f"{extract_path} holds no registry entry; the registry is left as it was"
        )
    return replace_registry(lines_df, warehouse)


@temporary_tables()
def replace_registry(lines_df: DataFrame, warehouse: Warehouse) -> RegistryCounts:
    """Overwrite the registry dimension with the latest extract. Existing rows remain until the input is fully read."""
    read_metrics = Observation()
    latest_df = registry.get_latest_extract(lines_df).observe(
        read_metrics, count("*").alias("lines")
    )
    loaded_count = warehouse.registry_table.prepare().rewrite(
        registry.build_registry_entries(latest_df)
    )
    counts = RegistryCounts(loaded_count, read_metrics.get["lines"] - loaded_count)
    log.info("Loaded %d registry entries and skipped %d lines", *counts)
    return counts


def get_change_log_table(warehouse: Warehouse) -> Table:
    return Table(
        warehouse.spark,
        f"{warehouse.folder}/registry_changes",
        _CHANGE_SCHEMA,
        "extract_date",
    )


@temporary_tables()
def merge_registry(lines_df: DataFrame, warehouse: Warehouse) -> int:
    """Diff the latest extract against the stored registry, log and apply the changes, and return their count.

    The change log is written first, so a retry after a failure between the two writes detects and logs the same changes.
    """
    current_df = warehouse.registry_table.prepare().read()
    changes_df = materialize(
        registry.diff_registry(
            current_df,
            registry.build_registry_entries(registry.get_latest_extract(lines_df)),
        )
    )
    change_log_df = changes_df.withColumn(
        "extract_date", scalar_aggregate(lines_df, F.max("extract_date"))
    )
    if (
        change_count := get_change_log_table(warehouse)
        .prepare()
        .replace_days(change_log_df)
    ):
        warehouse.registry_table.rewrite(registry.apply_changes(current_df, changes_df))
    log.info("Applied %d registry changes", change_count)
    return change_count


@temporary_tables()
def record_history(lines_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add extracts to the warehouse, then write and return the versioned registry history.

    Entries from every extract are retained, so extracts can be loaded in bulk, incrementally or out of order.
    """
    spark, folder = warehouse.spark, warehouse.folder
    entries_table = Table(
        spark,
        f"{folder}/registry_entries",
        schema(_EXTRACT_SCHEMA, REGISTRY_SCHEMA),
        "extract_date",
    ).prepare()
    extracts_table = Table(
        spark, f"{folder}/registry_extracts", _EXTRACT_SCHEMA
    ).prepare()
    entries_table.replace_days(registry.build_registry_entries(lines_df))
    extracts_table.append_missing(
        lines_df.select("extract_date").distinct(), ["extract_date"]
    )
    return save(
        registry.registry_history(entries_table.read(), extracts_table.read()),
        folder,
        "registry_history",
    )
