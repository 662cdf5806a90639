"""The star schema: aircraft, their observations and the civil registry, as Parquet tables in one folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import filesystem
from skyledger.functions.columns import null_to_zero
from skyledger.schemas import (
    AIRCRAFT_SCHEMA,
    FACT_SCHEMA,
    LINEAGE_SCHEMA,
    REGISTRY_SCHEMA,
    TEXT,
    schema,
)
from skyledger.sources.tables import Day, Table

QUARANTINE_SCHEMA = schema(LINEAGE_SCHEMA, reason=TEXT, record=TEXT)


def get_quarantine_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of rejected records, with their lineage and rejection reason. Line 0 means the whole file."""
    return Table(spark, f"{folder.rstrip('/')}/quarantine", QUARANTINE_SCHEMA)


class ProcessedFileLog:
    """Tracks the names of processed files so that later runs can skip them."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, schema(file_name=TEXT))

    def read(self) -> DataFrame | None:
        """Return the processed ``file_name`` values, or None if no run has completed yet."""
        return (
            self.table.read()
            if filesystem.exists(self.table.spark, self.table.path)
            else None
        )

    def add(self, df: DataFrame) -> None:
        """Mark each ``file_name`` in ``df`` as processed. Call this last, so a failed job reprocesses its files."""
        self.table.append(df.select("file_name").distinct())


class Warehouse:
    """The star schema tables stored in ``folder``.

    If ``base`` is given, reads also include its aircraft and facts. The base warehouse is read-only and must not
    change. This allows testing a load against real data without copying or modifying it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base: "Warehouse | None" = None
    ):
        self.spark = spark
        self.folder = folder = folder.rstrip("/")
        self.base = base
        self.aircraft_table = Table(
            spark, f"{folder}/dim_aircraft.parquet", AIRCRAFT_SCHEMA
        )
        self.fact_table = Table(
            spark,
            f"{folder}/fact_observation.parquet",
            schema(FACT_SCHEMA, LINEAGE_SCHEMA),
            "snapshot_ts",
        )
        self.registry_table = Table(
            spark, f"{folder}/dim_registry.parquet", REGISTRY_SCHEMA
        )
        self.loaded_files = ProcessedFileLog(spark, f"{folder}/loaded_files")
        self.quarantine = get_quarantine_table(spark, folder)

    @property
    def tables(self) -> dict[str, Table]:
        return {
            "dim_aircraft": self.aircraft_table,
            "fact_observation": self.fact_table,
            "dim_registry": self.registry_table,
        }

    def create(self) -> "Warehouse":
        """Create any missing tables."""
        for table in (*self.tables.values(), self.quarantine):
            table.prepare()
        return self

    def aircraft(self) -> DataFrame:
        aircraft_df = self.aircraft_table.read()
        return (
            self.base.aircraft().unionByName(aircraft_df) if self.base else aircraft_df
        )

    def facts(self, days: Collection[Day] | None = None) -> DataFrame:
        facts_df = self.fact_table.read(days).select(FACT_SCHEMA.names)
        return self.base.facts(days).unionByName(facts_df) if self.base else facts_df

    def star(self) -> tuple[DataFrame, DataFrame]:
        """Return the facts and aircraft. Fact files are listed first to avoid orphaned facts during a load."""
        return self.facts(), self.aircraft()

    def registry(self) -> DataFrame:
        return self.registry_table.read()

    def reserve_observation_keys(self, count: int) -> int:
        """Reserve ``count`` surrogate keys above the high-water mark and return the first.

        The high-water mark is persisted in a marker file, so only the first load scans for the maximum key. It is
        updated before the facts are written, so a failed load leaves a gap in the keys but never duplicates.
        """
        marker_path = f"{self.folder}/_last_observation_key"
        marker_text = filesystem.read_text_file(self.spark, marker_path) or ""
        last_key = (
            int(marker_text)
            if marker_text.endswith("\n")
            else self.facts().agg(null_to_zero(F.max("observation_key"))).first()[0]
        )
        filesystem.write_text_file(self.spark, marker_path, f"{last_key + count}\n")
        return last_key + 1

    def register(self, database: str) -> None:
        """Register this folder's tables in the Spark catalog for SQL access. Call again after each load."""
        self.create()
        # Give the database its own location, so that dropping it does not delete the table files.
        database_location = filesystem.qualify_path(
            self.spark, f"{self.folder}/catalog"
        )
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [database, database_location],
        )
        for name, table in self.tables.items():
            qualified_name = f"{database}.{name}"
            columns_ddl = table.stored_layout.toDDL()
            partition_clause = (
                f"PARTITIONED BY ({table.day_column})" if table.day_of else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) USING parquet {partition_clause} LOCATION :path",
                {
                    "name": qualified_name,
                    "path": filesystem.qualify_path(self.spark, table.path),
                },
            )
            if table.day_of:
                self.spark.catalog.recoverPartitions(qualified_name)
            self.spark.catalog.refreshTable(qualified_name)
