"""Limit the size of the fact table by archiving expired date partitions and retaining their daily totals."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from skyledger import filesystem
from skyledger.functions.columns import sum_columns
from skyledger.functions.flying import utilization_pct
from skyledger.functions.times import snapshot_date
from skyledger.operators.frames import union_by_name
from skyledger.plans.utilization import compute_daily_counts
from skyledger.schemas import DATE, LONG, schema
from skyledger.sources.tables import NULL_PARTITION, Table
from skyledger.sources.warehouse import Warehouse

RETENTION_DAYS = 14

_COUNT_COLUMNS = ("observations", "airborne", "grounded")
_TOTALS_SCHEMA = schema(
    aircraft_key=LONG, snapshot_date=DATE, **dict.fromkeys(_COUNT_COLUMNS, LONG)
)


class Retention:
    """Manage retention for a date-partitioned fact table, moving expired facts to ``archive_dir``."""

    def __init__(self, warehouse: Warehouse, archive_dir: str):
        spark = warehouse.spark
        if filesystem.qualify_path(spark, archive_dir) == filesystem.qualify_path(
            spark, warehouse.folder
        ):
            raise ValueError("Archive into another folder than the warehouse's own")
        self.warehouse = warehouse
        self.live = warehouse.fact_table.prepare()
        self.archived = Warehouse(spark, archive_dir).fact_table.prepare()
        self.totals = Table(
            spark, f"{warehouse.folder}/expired_totals", _TOTALS_SCHEMA, "snapshot_date"
        ).prepare()

    def expire(self, days_to_keep: int = RETENTION_DAYS) -> int:
        """Archive facts before the ``days_to_keep`` UTC days ending on the latest fact's date and return their count.

        Live facts are deleted last, and daily totals are always recomputed from the full archived partition. This
        makes an interrupted run safe to retry, and adds late-arriving facts to a day that has already expired.
        """
        if days_to_keep < 1:
            raise ValueError("Keep at least one day")
        if self.live.stored_days() is None:
            raise ValueError(
                f"{self.live.path} is not stored by day, so it can only be read"
            )
        days = self.live.days_of(self.live.read())
        day_ordinals = {
            day: datetime.date.fromisoformat(day).toordinal()
            for day in days
            if day != NULL_PARTITION
        }
        cutoff_ordinal = max(day_ordinals.values(), default=0) - days_to_keep + 1
        expired_days = [
            day for day, ordinal in day_ordinals.items() if ordinal < cutoff_ordinal
        ]
        if not expired_days:
            return 0
        # Record the key high-water mark before deleting facts, so later loads never reuse a key.
        self.warehouse.reserve_observation_keys(0)
        archived_count = self.archived.append_missing(
            self.live.read(expired_days), ["observation_key"], expired_days
        )
        self.totals.replace_days(
            compute_daily_counts(self.archived.read(expired_days), "aircraft_key")
        )
        self.live.rewrite(self.live.read(set(days).difference(expired_days)))
        return archived_count

    def report(self) -> DataFrame:
        """Return daily row counts for all three tables, with utilization computed from live facts and totals only."""
        live_df = compute_daily_counts(self.live.read(), "aircraft_key").withColumn(
            "live_rows", col("observations")
        )
        totals_df = self.totals.read().withColumn("summary_rows", lit(1))
        archived_df = (
            self.archived.read()
            .groupBy(snapshot_date())
            .agg(count("*").alias("archived_rows"))
        )
        grouped_by_day = union_by_name([live_df, totals_df, archived_df]).groupBy(
            "snapshot_date"
        )
        aircraft_count = count_distinct("aircraft_key").alias("aircraft")
        metrics_df = grouped_by_day.agg(
            *sum_columns("live_rows", "archived_rows", "summary_rows"),
            aircraft_count,
            *sum_columns(*_COUNT_COLUMNS),
        )
        return metrics_df.select("*", utilization_pct())
