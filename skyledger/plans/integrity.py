"""Checks for the key, referential integrity and grain constraints that Parquet cannot enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from skyledger.functions.columns import all_of, any_of, all_not_null, sum_columns
from skyledger.functions.marks import is_valid_address
from skyledger.functions.text import exceeds_max_length
from skyledger.operators.frames import create_local_dataframe, union_by_name
from skyledger.operators.joins import lookup_join
from skyledger.plans.star import FACT_GRAIN
from skyledger.schemas import STATE_TEXT_LIMITS, TEXT, schema
from skyledger.scratch import materialize

RULES = (
    "aircraft_key_unique",
    "aircraft_address_unique",
    "observation_key_unique",
    "registry_address_unique",
    "fact_grain",
    "fact_not_null",
    "fact_foreign_key",
    "aircraft_without_facts",
    "staged_address_null",
    "staged_time_null",
    "staged_too_long",
    "staged_address_format",
)


def offending_rows(
    facts: DataFrame, aircraft: DataFrame, registry: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return each violated ``rule`` with the failing row as a JSON ``record`` and its number of ``violations``."""
    aircraft_keys = aircraft.select("aircraft_key")
    orphan_facts = lookup_join(
        facts, aircraft_keys, ["aircraft_key"], "left_anti"
    ).select(facts.columns)
    unreferenced_aircraft = aircraft.join(
        facts.select("aircraft_key").distinct(), "aircraft_key", "left_anti"
    )
    staged_rules = {
        "staged_address_null": isnull("icao24"),
        "staged_time_null": isnull("snapshot_ts"),
        "staged_too_long": exceeds_max_length(STATE_TEXT_LIMITS),
        "staged_address_format": ~is_valid_address("icao24"),
    }
    unique_keys = {
        "aircraft_key_unique": (aircraft, ["aircraft_key"]),
        "aircraft_address_unique": (aircraft, ["icao24"]),
        "observation_key_unique": (facts, ["observation_key"]),
        "registry_address_unique": (registry, ["icao24"]),
        "fact_grain": (facts, FACT_GRAIN),
    }
    return union_by_name(
        [
            *_find_uniqueness_violations(unique_keys),
            _find_row_violations(facts, {"fact_not_null": ~all_not_null(*FACT_GRAIN)}),
            _find_row_violations(orphan_facts, {"fact_foreign_key": lit(True)}),
            _find_row_violations(
                unreferenced_aircraft, {"aircraft_without_facts": lit(True)}
            ),
            _find_row_violations(staged, staged_rules),
        ]
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violations per rule, reporting 0 for rules that pass."""
    rules = create_local_dataframe(
        violations.sparkSession, [(rule,) for rule in RULES], schema(rule=TEXT)
    )
    return (
        union_by_name([rules, violations.select("rule", "violations")])
        .groupBy("rule")
        .agg(*sum_columns("violations"))
    )


def _row_to_json(df: DataFrame) -> Column:
    return to_json(struct(*df.columns), {"timeZone": "UTC"}).alias("record")


def _find_row_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    violated_rule = explode(
        array(*[when(condition, rule) for rule, condition in rules.items()])
    )
    violations = (
        df.filter(any_of(rules.values()))
        .withColumn("rule", violated_rule)
        .filter(all_not_null("rule"))
    )
    return violations.select(
        "rule", _row_to_json(df), lit(1).cast("long").alias("violations")
    )


def _find_uniqueness_violations(
    unique_keys: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> list[DataFrame]:
    """Find candidate duplicates by shuffling only key hashes, then compare full rows for rules with candidates."""
    hash_counts = union_by_name(
        df.groupBy(xxhash64(*key_cols).alias("_hash"))
        .count()
        .withColumn("rule", lit(rule))
        for rule, (df, key_cols) in unique_keys.items()
    )
    duplicate_hashes = materialize(hash_counts.filter(col("count") > 1).drop("count"))
    violation_dfs = []
    for (rule,) in duplicate_hashes.select("rule").distinct().collect():
        df, key_cols = unique_keys[rule]
        candidate_hashes = duplicate_hashes.filter(col("rule") == rule).select("_hash")
        candidates = lookup_join(
            df.withColumn("_hash", xxhash64(*key_cols)),
            candidate_hashes,
            ["_hash"],
            "left_semi",
        )
        violation_dfs.append(
            _find_duplicate_rows(candidates.select(df.columns), key_cols).select(
                lit(rule).alias("rule"), "*"
            )
        )
    return violation_dfs


def _find_duplicate_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return all but the first row per key in sort order. Identical rows are reported once with a count."""
    distinct_rows = (
        df.groupBy(*df.columns).count().withColumn("row", struct(*df.columns))
    )
    first_rows = distinct_rows.groupBy(
        *[col(name).alias(f"of_{name}") for name in key_cols]
    ).agg(F.min("row").alias("first"))
    with_first_row = distinct_rows.join(
        first_rows, all_of(col(name).eqNullSafe(col(f"of_{name}")) for name in key_cols)
    )
    duplicate_count = col("count") - col("row").eqNullSafe(col("first")).cast("long")
    return with_first_row.filter(duplicate_count > 0).select(
        _row_to_json(df), duplicate_count.alias("violations")
    )
