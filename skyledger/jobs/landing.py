"""Landing directory jobs: archive raw snapshots unchanged, and clean them into CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from skyledger.functions.columns import all_not_null
from skyledger.functions.times import from_epoch, utc_date
from skyledger.plans.cleaning import clean_states_with_rejects
from skyledger.schemas import ARRIVAL_ORDER, STATE_SCHEMA
from skyledger.scratch import materialize, temporary_tables
from skyledger.sources.archive import Archive
from skyledger.sources.exports import write_states_csv
from skyledger.sources.files import read_documents
from skyledger.sources.snapshots import (
    SNAPSHOT_FILES,
    is_valid_snapshot,
    parse_snapshots,
    read_snapshots,
    vector_count,
)
from skyledger.sources.tables import Table
from skyledger.sources.warehouse import ProcessedFileLog, get_quarantine_table

log = logging.getLogger(__name__)


def quarantine_invalid_rows(df: DataFrame, quarantine: Table) -> DataFrame:
    """Quarantine rows with a rejection ``reason``, once per source file and line, and return the valid rows.

    ``df`` is scanned more than once, so pass a materialized DataFrame.
    """
    rejected = (
        df.filter(all_not_null("reason")).select(quarantine.layout.names).distinct()
    )
    if quarantined_count := quarantine.prepare().append_missing(
        rejected, ARRIVAL_ORDER
    ):
        log.info("Quarantined %d records in %s", quarantined_count, quarantine.path)
    return df.filter(isnull("reason")).drop("reason", "record")


@temporary_tables()
def archive_landing(
    spark: SparkSession, landing_path: str, output_path: str
) -> Archive:
    """Append new valid snapshots to ``output_path/snapshots`` unchanged, and quarantine the invalid ones."""
    processed_files = ProcessedFileLog(spark, f"{output_path}/handled_files")
    documents = parse_snapshots(
        read_documents(spark, landing_path, SNAPSHOT_FILES, skip=processed_files.read())
    ).select(
        "file_name",
        "body",
        utc_date(from_epoch("time")).alias("snapshot_date"),
        when(~is_valid_snapshot(), col("status")).alias("reason"),
    )
    quarantine_cols = {
        "source_file": col("file_name"),
        "line_no": lit(0).cast("long"),
        "record": col("body"),
    }
    documents = materialize(documents).withColumns(quarantine_cols)
    archive = Archive(spark, f"{output_path}/snapshots")
    archive.append_missing(
        quarantine_invalid_rows(documents, get_quarantine_table(spark, output_path))
    )
    processed_files.add(documents)
    return archive


def build_archive_index(archive: Archive) -> DataFrame:
    """Return one row per archived document, with its timestamp and aircraft count."""
    return archive.read().select(
        "file_name",
        from_epoch("time").alias("snapshot_ts"),
        "snapshot_date",
        vector_count().alias("vectors"),
    )


def clean_landing(
    spark: SparkSession,
    landing_path: str,
    output_path: str,
    with_origin: bool = True,
    latest_only: bool = False,
) -> DataFrame:
    """Clean raw snapshots into CSV files under ``output_path/states``, and return the states with lineage columns.

    The files contain the 15 state columns. If ``with_origin`` is set, they also include each state's source file and
    line number, which enable exactly-once loading. Invalid documents are written to ``output_path/quarantine``.
    """
    flagged_states = materialize(
        clean_states_with_rejects(read_snapshots(spark, landing_path, latest_only))
    )
    states = quarantine_invalid_rows(
        flagged_states, get_quarantine_table(spark, output_path)
    )
    write_states_csv(
        states if with_origin else states.select(STATE_SCHEMA.names), output_path
    )
    return states
