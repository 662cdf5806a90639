"""The raw snapshot archive: JSON Lines of ``{"file_name": ..., "document": ...}``, partitioned by day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, struct, to_json

from skyledger import filesystem
from skyledger.sources.snapshots import STATES_TYPE
from skyledger.sources.tables import create_isolated_writer

_ARCHIVE_SCHEMA = f"file_name string, document struct<time: long, states: {STATES_TYPE}>, snapshot_date date"


@dataclass(frozen=True)
class Archive:
    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the archived documents as ``file_name``, ``snapshot_date``, ``time`` and ``states``."""
        return self.spark.read.json(self.path, _ARCHIVE_SCHEMA).select(
            "file_name", "snapshot_date", "document.*"
        )

    def append_missing(self, documents_df: DataFrame) -> None:
        """Append the valid JSON documents (``file_name``, ``body``, ``snapshot_date``) missing from their partitions.

        The body is embedded as raw text, because re-serializing it would turn ``100.0`` into ``100`` and drop
        unknown fields. In valid JSON a line break can only be whitespace, so replacing it changes no value.
        """
        filesystem.make_directory(self.spark, self.path)
        date_col = col("snapshot_date")
        dates = [date for (date,) in documents_df.select(date_col).distinct().collect()]
        missing_df = documents_df.join(
            self.read().filter(date_col.isin(dates) | date_col.isNull()),
            "file_name",
            "left_anti",
        )
        json_prefix = regexp_replace(
            to_json(struct("file_name")), r"\}\z", ',"document":'
        )
        line = concat(json_prefix, regexp_replace("body", "[\r\n]", " "), lit("}"))
        lines_df = missing_df.select("snapshot_date", line.alias("line")).hint(
            "rebalance", "snapshot_date"
        )
        create_isolated_writer(lines_df).mode("append").partitionBy(
            "snapshot_date"
        ).text(self.path)
