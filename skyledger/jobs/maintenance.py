"""Maintenance jobs: check warehouse integrity, deduplicate facts and consolidate small exports into one table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import filesystem
from skyledger.jobs.landing import quarantine_invalid_rows
from skyledger.plans.compaction import build_compaction_report, split_duplicates
from skyledger.plans.integrity import offending_rows, count_violations
from skyledger.schemas import ARRIVAL_ORDER, STAGED_STATE_SCHEMA
from skyledger.scratch import materialize, temporary_tables
from skyledger.sources.exports import EXPORT_FILES, parse_export_lines
from skyledger.sources.files import read_lines
from skyledger.sources.tables import Table, save
from skyledger.sources.warehouse import (
    ProcessedFileLog,
    Warehouse,
    get_quarantine_table,
)


@temporary_tables()
def check_integrity(
    warehouse: Warehouse, staged_states: DataFrame, output_path: str
) -> DataFrame:
    """Write integrity violations to ``output_path/offending_rows``, and return the violation count per rule."""
    violations = offending_rows(*warehouse.star(), warehouse.registry(), staged_states)
    return count_violations(save(violations, output_path, "offending_rows"))


@temporary_tables()
def compact_facts(warehouse: Warehouse, output_path: str) -> DataFrame:
    """Write a deduplicated fact table to the warehouse at ``output_path``, and return a daily compaction report.

    The source is never modified, so an interrupted run loses no data. Duplicates whose values differ from the
    retained fact are written to ``output_path/conflicting_facts``.
    """
    source = warehouse.fact_table
    target = Warehouse(warehouse.spark, output_path).fact_table
    if filesystem.qualify_path(source.spark, source.path) == filesystem.qualify_path(
        target.spark, target.path
    ):
        raise ValueError("Compact into another folder than the warehouse's own")
    facts = source.read()
    deduplicated, duplicates = split_duplicates(facts)
    save(
        duplicates.filter("conflict").drop("conflict"), output_path, "conflicting_facts"
    )
    target.prepare().replace_days(deduplicated)
    return save(
        build_compaction_report(facts, target.read(), duplicates),
        output_path,
        "compaction_report",
    )


@temporary_tables()
def exports_to_table(
    spark: SparkSession, exports_path: str, output_path: str
) -> DataFrame:
    """Parse new CSV export lines, append them to the date-partitioned ``output_path/staged_states``, and return it.

    Only lines with the wrong number of fields are rejected; they are written to ``output_path/quarantine``.
    """
    processed_files = ProcessedFileLog(spark, f"{output_path}/handled_files")
    lines = read_lines(spark, exports_path, EXPORT_FILES, skip=processed_files.read())
    states = materialize(parse_export_lines(lines))
    table = Table(
        spark, f"{output_path}/staged_states", STAGED_STATE_SCHEMA, "snapshot_ts"
    ).prepare()
    table.append_missing(
        quarantine_invalid_rows(states, get_quarantine_table(spark, output_path)),
        ARRIVAL_ORDER,
    )
    processed_files.add(lines)
    return table.read()
