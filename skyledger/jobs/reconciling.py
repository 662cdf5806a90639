"""Reconcile the landing folder with the warehouse to find skipped, duplicated, truncated or modified polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, min_by, struct, when

from skyledger.functions.columns import all_not_null, sum_columns
from skyledger.plans import star
from skyledger.plans.cleaning import clean_states_with_rejects
from skyledger.plans.tracks import deduplicate_states
from skyledger.schemas import ARRIVAL_ORDER, READINGS_SCHEMA
from skyledger.scratch import materialize, temporary_tables
from skyledger.sources.files import read_documents
from skyledger.sources.snapshots import SNAPSHOT_FILES, parse_snapshots
from skyledger.sources.tables import save
from skyledger.sources.warehouse import Warehouse

OUTCOMES = ("matching", "differing", "missing", "unexpected")


@temporary_tables()
def reconcile_snapshots(
    landing_dir: str, warehouse: Warehouse, output_dir: str
) -> DataFrame:
    """Compare landed states with loaded facts, then write and return one row per poll. Neither input is modified.

    Also writes ``missing_states`` (with their source files), ``differing_states`` (with the readings from both
    sides) and ``unreadable_documents`` to ``output_dir``.
    """
    states_df = materialize(
        clean_states_with_rejects(
            parse_snapshots(
                read_documents(warehouse.spark, landing_dir, SNAPSHOT_FILES)
            )
        )
    )
    save(
        states_df.filter(all_not_null("reason")).select("source_file", "reason"),
        output_dir,
        "unreadable_documents",
    )
    comparison_df = materialize(
        compare_states(
            states_df.filter(star.rejection_reason().isNull()), *warehouse.star()
        )
    )
    id_columns = ["snapshot_ts", "icao24", *ARRIVAL_ORDER]
    for outcome, detail_columns in {
        "missing": ["landed.*"],
        "differing": ["observation_key", "landed", "loaded"],
    }.items():
        save(
            comparison_df.filter(col("outcome") == outcome).select(
                *id_columns, *detail_columns
            ),
            output_dir,
            f"{outcome}_states",
        )
    return save(build_poll_report(comparison_df), output_dir, "reconciliation")


def compare_states(
    states_df: DataFrame, facts_df: DataFrame, aircraft_df: DataFrame
) -> DataFrame:
    """Compare the first ``landed`` and ``loaded`` readings for each ICAO address and poll.

    ``outcome`` holds the comparison result and ``doubled`` the number of duplicate facts.
    """
    readings = struct(*READINGS_SCHEMA.names)
    deduplicated_df = deduplicate_states(states_df).withColumnRenamed(
        "baro_altitude", "altitude"
    )
    landed_df = deduplicated_df.select(
        "snapshot_ts", "icao24", *ARRIVAL_ORDER, readings.alias("landed")
    )
    loaded_df = (
        star.replace_key_with_address(facts_df, aircraft_df)
        .groupBy("snapshot_ts", "icao24")
        .agg(
            F.min("observation_key").alias("observation_key"),
            min_by(readings, "observation_key").alias("loaded"),
            (count("*") - 1).alias("doubled"),
        )
    )
    outcome = (
        when(isnull("loaded"), "missing")
        .when(isnull("landed"), "unexpected")
        .when(col("landed").eqNullSafe(col("loaded")), "matching")
        .otherwise("differing")
    )
    return landed_df.join(loaded_df, ["snapshot_ts", "icao24"], "full").withColumn(
        "outcome", outcome
    )


def build_poll_report(comparison_df: DataFrame) -> DataFrame:
    """Count each poll's addresses by outcome and assign a ``status``: not_loaded, no_source, mismatch or ok."""
    outcome_counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    polls_df = comparison_df.groupBy("snapshot_ts").agg(
        count("*").alias("addresses"), *outcome_counts, *sum_columns("doubled")
    )
    status = (
        when(col("missing") == col("addresses"), "not_loaded")
        .when(col("unexpected") == col("addresses"), "no_source")
        .when((col("matching") < col("addresses")) | (col("doubled") > 0), "mismatch")
        .otherwise("ok")
    )
    return polls_df.select("snapshot_ts", status.alias("status"), *OUTCOMES, "doubled")
