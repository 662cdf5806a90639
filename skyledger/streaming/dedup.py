"""Streaming deduplication of redelivered and replayed states."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.landing import quarantine_invalid_rows
from skyledger.plans.star import flag_rejected_states, missing_key_reason
from skyledger.plans.tracks import deduplicate_states
from skyledger.schemas import STAGED_STATE_SCHEMA
from skyledger.sources.tables import Table, read_matching_snapshots
from skyledger.sources.warehouse import get_quarantine_table
from skyledger.streaming.job import StreamJob


class StateDeduplicator(StreamJob):
    """Appends the first state received for each aircraft and snapshot to ``folder/result``.

    Each batch is anti-joined against the output table, so duplicates are dropped however late they arrive, without
    using the state store. States missing an ICAO address or timestamp go to ``folder/quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/checkpoint")
        self.table = Table(
            spark, f"{folder}/result", STAGED_STATE_SCHEMA, "snapshot_ts"
        ).prepare()
        self.quarantine = get_quarantine_table(spark, folder)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = quarantine_invalid_rows(
            flag_rejected_states(batch_df, missing_key_reason()), self.quarantine
        )
        existing_df = read_matching_snapshots(valid_df, self.table.read)
        self.table.append(
            deduplicate_states(valid_df).join(
                existing_df, ["snapshot_ts", "icao24"], "left_anti"
            )
        )

    def result(self) -> DataFrame:
        return self.table.read()
