"""Queries that load, validate, transform and publish the star schema."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from skyledger.jobs import loading, maintenance, reconciling
from skyledger.jobs.reporting import write_enriched
from skyledger.jobs.retention import Retention
from skyledger.operators.frames import row_counts, union_by_name
from skyledger.plans import quality, star
from skyledger.scratch import materialize, new_scratch_path
from skyledger.sources.data_folder import DataFolder
from skyledger.sources.database import session_database
from skyledger.sources.tables import read_matching_snapshots
from skyledger.sources.warehouse import Warehouse


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV exports on top of the warehouse and return the appended facts."""
    data = DataFolder(spark, folder)
    warehouse = _create_scratch_warehouse(spark, base=data)
    loading.load_exports(data.exports, warehouse)
    return loading.loaded_observations(warehouse)


def merge_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged states on top of the warehouse, deduplicated by aircraft and snapshot, and return the new facts."""
    data = DataFolder(spark, folder)
    warehouse = _create_scratch_warehouse(spark, base=data)
    loading.merge_states(data.staged_states(), warehouse)
    return loading.loaded_observations(warehouse).drop(
        "observation_key", "aircraft_key"
    )


def landing_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the landing data, load it into an empty warehouse and report utilization by country."""
    return loading.rebuild(
        DataFolder(spark, folder).landing,
        _create_scratch_warehouse(spark),
        new_scratch_path(spark, "rebuild"),
    )


def new_aircraft_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Add new staged ICAO addresses to the aircraft dimension and return the full dimension."""
    data = DataFolder(spark, folder)
    warehouse = _create_scratch_warehouse(spark, base=data).create()
    loading.add_aircraft(_get_valid_states(data), warehouse)
    aircraft_by_is_new = {False: data.aircraft(), True: warehouse.aircraft_table.read()}
    return union_by_name(
        df.withColumn("is_new", lit(is_new))
        for is_new, df in aircraft_by_is_new.items()
    )


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rejected, replayed and inserted staged rows per source file."""
    data = DataFolder(spark, folder)
    staged_df = data.staged_states()
    return star.load_metrics(
        staged_df, data.aircraft(), read_matching_snapshots(staged_df, data.facts)
    )


def integrity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each key, referential integrity and grain constraint, and write out the violating rows."""
    data = DataFolder(spark, folder)
    return maintenance.check_integrity(
        data, data.staged_states(), new_scratch_path(spark, "integrity")
    )


def compact_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the facts, rewrite them partitioned by day and report what was removed."""
    return maintenance.compact_facts(
        DataFolder(spark, folder), new_scratch_path(spark, "compacted")
    )


def expire_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all but the last two weeks of a copy of the facts, and return a daily report of the full history."""
    warehouse = _create_scratch_warehouse(spark).create()
    warehouse.fact_table.append(DataFolder(spark, folder).fact_table.read())
    retention = Retention(warehouse, new_scratch_path(spark, "expired"))
    retention.expire()
    return retention.report()


def reconcile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the landing folder with the warehouse per snapshot, and write out missing or mismatched records."""
    data = DataFolder(spark, folder)
    return reconciling.reconcile_snapshots(
        data.landing, data, new_scratch_path(spark, "reconciled")
    )


def collection_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find data collection outages, so that missing polls are not mistaken for idle aircraft."""
    return quality.find_collection_gaps(DataFolder(spark, folder).facts())


def enriched_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the denormalized observations table for analysts, partitioned by day."""
    return write_enriched(
        DataFolder(spark, folder), new_scratch_path(spark, "enriched")
    )


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Register a new warehouse's three tables, load them from the folder, and re-register them, preserving their rows.

    Returns each column's catalog metadata, table row count and non-null count, as seen by SQL users.
    """
    warehouse = _create_scratch_warehouse(spark)
    database = f"fleet_{uuid.uuid4().hex}"
    warehouse.register(database)
    for name, table in DataFolder(spark, folder).tables.items():
        warehouse.tables[name].append(table.read())
    warehouse.register(database)
    return union_by_name(
        _describe_table_columns(spark, database, name) for name in warehouse.tables
    )


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the facts to a new table partitioned by day, and read them back."""
    warehouse = _create_scratch_warehouse(spark).create()
    warehouse.fact_table.append(DataFolder(spark, folder).fact_table.read())
    return warehouse.facts()


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table with its explicit schema."""
    return DataFolder(spark, folder).facts()


def scalar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse's row counts, one column per table."""
    return row_counts(
        **{
            name: table.read()
            for name, table in DataFolder(spark, folder).tables.items()
        }
    )


def first_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ICAO address in the valid staged states with the country of its first state."""
    return star.get_first_seen_aircraft(_get_valid_states(DataFolder(spark, folder)))


def new_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged aircraft that are not yet in the dimension."""
    data = DataFolder(spark, folder)
    return star.find_new_aircraft(_get_valid_states(data), data.aircraft())


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate keys that a load would assign to the new aircraft."""
    return star.assign_surrogate_keys(
        new_aircraft(spark, folder), DataFolder(spark, folder).aircraft()
    ).rows


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid staged states of known aircraft with their surrogate keys."""
    data = DataFolder(spark, folder)
    return star.lookup_aircraft_keys(_get_valid_states(data), data.aircraft())


def fact_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project the staged states of known aircraft onto the fact columns."""
    return star.select_fact_columns(key_lookup(spark, folder))


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the facts to the aircraft dimension to add ICAO address and country."""
    data = DataFolder(spark, folder)
    return star.join_aircraft_dimension(data.facts(), data.aircraft())


def _describe_table_columns(
    spark: SparkSession, database: str, table: str
) -> DataFrame:
    stats_exprs = [
        struct(
            *map(lit, (table, ordinal, column.name, column.dataType)),
            count("*"),
            count(column.name),
        )
        for ordinal, column in enumerate(
            spark.catalog.listColumns(f"{database}.{table}"), start=1
        )
    ]
    stats_df = (
        spark.table(f"{database}.{table}")
        .agg(array(*stats_exprs).alias("columns"))
        .select(inline("columns"))
    )
    return stats_df.toDF(
        "table_name", "ordinal", "column_name", "data_type", "row_count", "filled"
    )


def _create_scratch_warehouse(
    spark: SparkSession, base: Warehouse | None = None
) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), base)


def _get_valid_states(data: DataFolder) -> DataFrame:
    return data.staged_states().filter(star.rejection_reason().isNull())
