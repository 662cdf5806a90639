"""Base class for streaming jobs.

Files can arrive months late and no row may be dropped, so no job sets a watermark. Small aggregates are kept in
Spark's state store. Row-level history is kept in date-partitioned tables, and each batch reads only the partitions
it needs. Spark may retry a batch after a failure, so applying a batch is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.scratch import materialize, temporary_tables


class StreamJob(ABC):
    """A streaming transformation whose micro-batches are written to tables through ``foreachBatch``."""

    output_mode = "append"

    # Columns to select from the input stream.
    columns: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it processes all available data and stops."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        transformed_df = self.transform(stream_df.select(*self.columns))
        writer = transformed_df.writeStream.outputMode(self.output_mode).trigger(
            **trigger
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Switch to the job's SparkSession, because a stateful query's session has adaptive query execution disabled.
        with temporary_tables():
            self.apply(materialize(batch_df, self.spark), batch_id)
