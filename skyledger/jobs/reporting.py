"""Write the standard reports, the dashboard data and the denormalized table for analysts."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp, lit

from skyledger.functions.columns import sum_columns
from skyledger.functions.times import REPORT_TIMESTAMP_FORMAT, format_utc_timestamp
from skyledger.operators.frames import union_by_name
from skyledger.plans.dashboard import (
    build_dashboard_points,
    explode_series_pages,
    paginate_series,
)
from skyledger.plans.reports import build_standard_reports
from skyledger.plans.star import enrich_facts
from skyledger.scratch import temporary_tables
from skyledger.sources.tables import Day, Table, save
from skyledger.sources.warehouse import Warehouse


@temporary_tables()
def write_reports(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write each standard report to a folder named after it, preserving sort order, and return a manifest.

    Table files are listed once, so all reports see a consistent snapshot even during a concurrent load.
    """
    reports = build_standard_reports(*warehouse.star())
    metrics = [count("*").alias("row_count"), *sum_columns("observations")]
    return union_by_name(
        save(df, output_dir, name).agg(lit(name).alias("report"), *metrics)
        for name, df in reports.items()
    )


@temporary_tables()
def write_dashboard(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write the metrics and series as JSON Lines to ``output_dir/dashboard`` and return the written data points."""
    pages_df = paginate_series(build_dashboard_points(*warehouse.star()))
    timestamped_df = pages_df.select(
        format_utc_timestamp(current_timestamp(), REPORT_TIMESTAMP_FORMAT).alias(
            "generated_at"
        ),
        "*",
    )
    path = f"{output_dir}/dashboard"
    timestamped_df.write.json(path, mode="overwrite")
    return explode_series_pages(warehouse.spark.read.json(path, timestamped_df.schema))


@temporary_tables()
def write_enriched(
    warehouse: Warehouse, output_dir: str, days: Collection[Day] | None = None
) -> DataFrame:
    """Overwrite the enriched observation partitions for ``days`` (all by default) and return the full table."""
    enriched_df = enrich_facts(
        warehouse.facts(days), warehouse.aircraft(), warehouse.registry()
    )
    table = Table(
        warehouse.spark,
        f"{output_dir}/enriched_observations",
        enriched_df.schema,
        "snapshot_date",
    ).prepare()
    table.replace_days(enriched_df)
    return table.read()
