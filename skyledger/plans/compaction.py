"""Deduplication of observations that were loaded more than once."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from skyledger.functions.columns import any_of, all_not_null, sum_columns
from skyledger.functions.times import snapshot_date
from skyledger.operators.frames import union_by_name
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.plans.star import FACT_GRAIN
from skyledger.schemas import READINGS_SCHEMA
from skyledger.scratch import materialize


class CompactionResult(NamedTuple):
    kept: DataFrame
    removed: DataFrame


def split_duplicates(facts: DataFrame) -> CompactionResult:
    """Split facts into the first row per aircraft and timestamp, and its duplicates.

    Each duplicate gets the retained row's key as ``kept_key`` and a ``conflict`` flag for differing readings.
    Duplicates are detected from the keys alone, so readings are compared only for the few affected rows.
    """
    key_counts = facts.groupBy(*FACT_GRAIN).agg(
        F.min("observation_key").alias("kept_key"), count("*").alias("copies")
    )
    with_kept_key = lookup_join(
        facts,
        materialize_with_size(key_counts.filter(col("copies") > 1).drop("copies")),
        FACT_GRAIN,
        "left",
    )
    is_first = coalesce("kept_key", "observation_key") == col("observation_key")
    duplicated_facts = materialize(with_kept_key.filter(all_not_null("kept_key")))
    kept_readings = [col(name).alias(f"kept_{name}") for name in READINGS_SCHEMA.names]
    originals = duplicated_facts.filter(is_first).select("kept_key", *kept_readings)
    has_conflict = any_of(
        ~col(name).eqNullSafe(col(f"kept_{name}")) for name in READINGS_SCHEMA.names
    )
    with_originals = lookup_join(
        duplicated_facts.filter(~is_first), originals, ["kept_key"]
    )
    removed = materialize(
        with_originals.select(
            *facts.columns, "kept_key", has_conflict.alias("conflict")
        )
    )
    return CompactionResult(
        with_kept_key.filter(is_first).select(facts.columns), removed
    )


def build_compaction_report(
    before: DataFrame, after: DataFrame, removed: DataFrame
) -> DataFrame:
    """Count rows before and after compaction per UTC day, along with the exact duplicates and conflicts removed."""
    dfs_by_metric = {
        "rows_before": before,
        "rows_after": after,
        "exact_repeats": removed.filter(~col("conflict")),
        "conflicts": removed.filter("conflict"),
    }
    daily_counts = union_by_name(
        df.groupBy(snapshot_date()).agg(count("*").alias(name))
        for name, df in dfs_by_metric.items()
    )
    return daily_counts.groupBy("snapshot_date").agg(*sum_columns(*dfs_by_metric))
