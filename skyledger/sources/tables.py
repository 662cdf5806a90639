"""Parquet tables that jobs append to and update. Each table is expected to have one writer at a time."""

import datetime
import itertools
import json
import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyledger import filesystem
from skyledger.functions.columns import all_of, any_of, all_not_null
from skyledger.functions.times import DAY, utc_date
from skyledger.operators.frames import create_local_dataframe
from skyledger.operators.joins import lookup_join
from skyledger.schemas import DATE, INT, schema
from skyledger.scratch import materialize_with_metrics

# A partition value: an ISO date, or NULL_PARTITION for rows with a null timestamp.
Day = str
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_MAX_PUSHDOWN_RANGES = 16


def create_isolated_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that commits only its own files.

    By default, Hadoop's committer stages every job under the same attempt ID, so a retry would also commit the
    completed tasks of a killed job and duplicate their rows.
    """
    return df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table with a declared schema.

    If ``day_of`` names a timestamp or date column, the table is partitioned by its UTC date, and reads and
    updates touch only the relevant partitions. Write methods return the number of rows written.
    """

    spark: SparkSession
    path: str
    layout: StructType
    day_of: str | None = None

    @property
    def day_column(self) -> str:
        """The partition column name: ``day_of`` if it is a date column, otherwise ``snapshot_date``."""
        return (
            self.day_of
            if self.layout[self.day_of].dataType == DATE
            else "snapshot_date"
        )

    @property
    def stored_layout(self) -> StructType:
        has_derived_partition = self.day_of and self.day_column not in self.layout.names
        return (
            schema(self.layout, **{self.day_column: DATE})
            if has_derived_partition
            else self.layout
        )

    def prepare(self) -> "Table":
        """Create the table if it does not exist, and complete any interrupted :meth:`rewrite`."""
        filesystem.make_directory(self.spark, self.path)
        for name in filesystem.list_directory(self.spark, self._journals):
            journal_path = f"{self._journals}/{name}"
            if pending := filesystem.read_text_file(
                self.spark, f"{journal_path}/_pending"
            ):
                self._apply(journal_path, json.loads(pending))
        return self

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the whole table, or list and read only the partitions for ``days``."""
        partitions = self.stored_days() if self.day_of else None
        if not partitions:
            df = self.spark.read.schema(self.layout).parquet(self.path)
            return df if days is None else df.filter(self._is_among(days))
        paths = (
            [self.path]
            if days is None
            else [self._folder(day) for day in sorted(partitions.intersection(days))]
        )
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.stored_layout).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(self.layout.names)

    def stored_days(self) -> set[Day] | None:
        """Return the existing partition values, or None for an external table stored as unpartitioned files."""
        prefix = f"{self.day_column}="
        names = [
            name
            for name in filesystem.list_directory(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]
        return (
            {name.removeprefix(prefix) for name in names}
            if all(name.startswith(prefix) for name in names)
            else None
        )

    def days_of(self, df: DataFrame) -> list[Day]:
        """Return the distinct partition values of ``df``. At most one value per calendar day is collected."""
        return [
            NULL_PARTITION if day is None else str(day)
            for (day,) in df.select(self._day).distinct().collect()
        ]

    def append(self, df: DataFrame) -> int:
        return self._write(df, "append")

    def append_missing(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        days: Collection[Day] | None = None,
    ) -> int:
        """Idempotently append the rows whose key is not in the table yet. Keys must be non-null.

        The anti join reads only the partitions for ``days``, which are derived from ``df`` if omitted. For an
        unpartitioned table, it reads only the rows within the input's range of the first key column.
        """
        if self.day_of:
            days = self.days_of(df) if days is None else days
            existing_df = self.read(days) if days else None
        else:
            min_key, max_key = df.agg(
                F.min(key_columns[0]), F.max(key_columns[0])
            ).first()
            existing_df = (
                None
                if min_key is None
                else self.read().filter(col(key_columns[0]).between(min_key, max_key))
            )
        return (
            0
            if existing_df is None
            else self.append(
                df.join(
                    existing_df.select(*key_columns), list(key_columns), "left_anti"
                )
            )
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the whole table. The write is not atomic, so ``df`` must be recomputable if it fails."""
        return self._write(df, "overwrite", "static")

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(self._no_rows())

    def replace_days(self, df: DataFrame) -> int:
        """Like :meth:`replace`, but overwrite only the partitions present in ``df``."""
        return self._write(df, "overwrite", "dynamic")

    def rewrite(self, df: DataFrame, days: Collection[Day] | None = None) -> int:
        """Overwrite the given partitions, or the whole table, with ``df``, which may be derived from this table.

        The rows are first staged in a journal next to the table. If the job fails during the overwrite,
        :meth:`prepare` replays the journal, so no data is lost.
        """
        days = None if days is None else list(days)
        journal = filesystem.ManagedDirectory(self.spark, self._journals, "rewrite")
        df.select(self.layout.names).write.parquet(journal.path)
        filesystem.write_text_file(
            self.spark, f"{journal.path}/_pending", json.dumps(days)
        )
        rows_written = self._apply(journal.path, days)
        journal.remove()
        return rows_written

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> int:
        """Insert ``df``, replacing rows with the same partition and key. ``df`` is evaluated more than once."""
        days = self.days_of(df) if self.day_of else None
        existing_df = self.read(days).alias("stored")
        updates_df = df.alias("fresh")
        join_condition = all_of(
            col(f"stored.{name}").eqNullSafe(col(f"fresh.{name}"))
            for name in key_columns
        )
        return self.rewrite(
            existing_df.join(updates_df, join_condition, "left_anti").unionByName(
                df.select(self.layout.names)
            ),
            days,
        )

    @property
    def _journals(self) -> str:
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return f"{parent or '.'}/_journals/{name}"

    @property
    def _day(self) -> Column:
        return (
            col(self.day_of)
            if self.day_column == self.day_of
            else utc_date(self.day_of)
        )

    def _is_among(self, days: Collection[Day]) -> Column:
        """Build a filter for ``days``, with extra range predicates that can be pushed down to skip row groups."""
        dates = sorted(
            {datetime.date.fromisoformat(day) for day in days if day != NULL_PARTITION}
        )
        widest_gaps = sorted(
            range(1, len(dates)), key=lambda i: dates[i - 1] - dates[i]
        )[: _MAX_PUSHDOWN_RANGES - 1]
        boundaries = sorted(
            {
                0,
                len(dates),
                *[i for i in widest_gaps if (dates[i] - dates[i - 1]).days > 1],
            }
        )
        time_col = col(self.day_of)
        in_range = any_of(
            (time_col >= self._opening(dates[start]))
            & (time_col < self._opening(dates[end - 1], days_later=1))
            for start, end in itertools.pairwise(boundaries)
        )
        date_filter = in_range & self._day.isin(dates)
        return (
            date_filter | time_col.isNull() if NULL_PARTITION in days else date_filter
        )

    def _opening(self, date: datetime.date, days_later: int = 0) -> Column:
        """Return the start of the UTC day ``days_later`` days after ``date``, in the ``day_of`` column's type."""
        epoch_day = (date - datetime.date(1970, 1, 1)).days + days_later
        is_date = self.day_column == self.day_of
        return (
            date_from_unix_date(lit(epoch_day))
            if is_date
            else timestamp_seconds(lit(epoch_day * DAY))
        )

    def _folder(self, day: Day) -> str:
        return f"{self.path}/{self.day_column}={day}"

    def _no_rows(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], self.layout)

    def _apply(self, journal_path: str, days: list[Day] | None) -> int:
        df = self.spark.read.schema(self.layout).parquet(journal_path)
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        if days and (target_partitions := self.stored_days().intersection(days)):
            for day in target_partitions.difference(self.days_of(df)):
                self._no_rows().drop(self.day_column).write.parquet(
                    self._folder(day), mode="overwrite"
                )
        rows_written = self.replace(df) if days is None else self.replace_days(df)
        filesystem.write_text_file(self.spark, f"{journal_path}/_pending", "")
        return rows_written

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> int:
        df = df.select(self.layout.names)
        partition_column = None
        if self.day_of:
            if self.stored_days() is None:
                raise ValueError(
                    f"{self.path} is not stored by day, so it can only be read"
                )
            # Rebalance so that a small partition gets one file and a large one is split across tasks.
            df = df.withColumn(self.day_column, self._day).hint(
                "rebalance", self.day_column
            )
            partition_column = self.day_column
        observation = Observation()
        writer = create_isolated_writer(
            df.observe(observation, count("*").alias("rows"))
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path, mode, partition_column
        )
        return observation.get["rows"]


@dataclass(frozen=True)
class BucketedTable(Table):
    """A table hash-partitioned into ``buckets`` partitions on its key column, ``day_of``.

    Buckets replace date partitions, so an upsert reads and rewrites only the buckets with changed keys.
    """

    buckets: int = 64

    @property
    def day_column(self) -> str:
        return f"bucket_of_{self.buckets}"

    @property
    def stored_layout(self) -> StructType:
        return schema(self.layout, **{self.day_column: INT})

    @property
    def _day(self) -> Column:
        return pmod(xxhash64(self.day_of), lit(self.buckets)).cast("int")

    def _is_among(self, days: Collection[Day]) -> Column:
        return self._day.isin([int(bucket) for bucket in days])


def read_matching_snapshots(
    states_df: DataFrame, read_partitions: Callable[[Collection[Day]], DataFrame]
) -> DataFrame:
    """Read the duplicate candidates for ``states_df``: existing rows with a matching ``snapshot_ts``.

    Only the relevant partitions are scanned, and only matching snapshots reach any downstream shuffle.
    """
    timestamps_df = (
        states_df.select("snapshot_ts").filter(all_not_null("snapshot_ts")).distinct()
    )
    days = concat_ws(" ", collect_set(utc_date("snapshot_ts")).cast("array<string>"))
    lookup_df, metrics = materialize_with_metrics(timestamps_df, days=days)
    return lookup_join(
        read_partitions(metrics["days"].split()),
        lookup_df,
        ["snapshot_ts"],
        "left_semi",
    )


def save(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in ``folder`` with ``df`` and read it back."""
    table = Table(df.sparkSession, f"{folder}/{name}", df.schema)
    table.replace(df)
    return table.read()
