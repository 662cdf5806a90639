"""Streaming ingestion from the landing folder into the star schema."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from skyledger.jobs.loading import loaded_observations, merge_states
from skyledger.operators.numbering import number_rows
from skyledger.plans.cleaning import clean_states_with_rejects
from skyledger.scratch import materialize
from skyledger.sources.files import (
    find_empty_documents,
    is_parquet_path,
    stream_documents,
)
from skyledger.sources.snapshots import SNAPSHOT_FILES, parse_snapshots
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.job import StreamJob


class LandingIngest(StreamJob):
    """Cleans a stream of snapshot documents and merges it into a warehouse, deduplicated by aircraft and snapshot."""

    def __init__(
        self,
        landing: str,
        warehouse: Warehouse,
        checkpoint: str,
        max_files: int | None = None,
    ):
        super().__init__(warehouse.spark, checkpoint)
        self.landing = landing
        self.warehouse = warehouse.create()
        self.max_files = max_files

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_states_with_rejects(parse_snapshots(stream_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_parquet_path(self.landing):
            batch_df = batch_df.union(
                materialize(
                    self.transform(
                        find_empty_documents(self.spark, self.landing, SNAPSHOT_FILES)
                    )
                )
            )
        for chunk_df in self._in_name_order(batch_df) if self.max_files else [batch_df]:
            merge_states(chunk_df, self.warehouse)

    def result(self) -> DataFrame:
        return loaded_observations(self.warehouse)

    def _in_name_order(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        files_df, num_files = number_rows(
            batch_df.select("source_file").distinct(), "file_no", ["source_file"]
        )
        for start in range(1, num_files + 1, self.max_files):
            chunk_files_df = files_df.filter(
                col("file_no").between(start, start + self.max_files - 1)
            )
            first_file, last_file = chunk_files_df.agg(
                F.min("source_file"), F.max("source_file")
            ).first()
            yield batch_df.filter(col("source_file").between(first_file, last_file))


def ingest_landing(
    landing: str,
    warehouse: Warehouse,
    checkpoint: str,
    trigger_interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start ingesting snapshots from ``landing``. Late files are always accepted, and replays are idempotent.

    Files must appear atomically, for example through a rename. All pending files are processed in name order,
    regardless of modification time, and merged up to ``max_files`` at a time.
    """
    documents_df = stream_documents(warehouse.spark, landing, SNAPSHOT_FILES)
    return LandingIngest(landing, warehouse, checkpoint, max_files).start(
        documents_df, trigger_interval
    )
