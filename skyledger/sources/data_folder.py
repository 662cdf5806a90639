"""A folder containing a warehouse and the input datasets to be loaded into it."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger.schemas import (
    IDENTIFIER_PAIR_SCHEMA,
    REGISTRY_LINE_SCHEMA,
    STAGED_STATE_SCHEMA,
)
from skyledger.sources.warehouse import Warehouse


class DataFolder(Warehouse):
    """The warehouse's three tables plus one Parquet table per input dataset."""

    @property
    def landing(self) -> str:
        """Path to the packed landing folder of raw snapshots."""
        return f"{self.folder}/raw_snapshots.parquet"

    @property
    def exports(self) -> str:
        """Path to the packed folder of CSV exports."""
        return f"{self.folder}/state_exports.parquet"

    def staged_states(self) -> DataFrame:
        return self._read("staged_states", STAGED_STATE_SCHEMA)

    def registry_lines(self) -> DataFrame:
        return self._read("registry_lines", REGISTRY_LINE_SCHEMA)

    def identifier_pairs(self) -> DataFrame:
        return self._read("identifier_pairs", IDENTIFIER_PAIR_SCHEMA)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/{table_name}.parquet")
            .select(schema.names)
        )
