"""Load states into the star schema.

Every load validates its input, appends new aircraft, then appends the facts. Each step is idempotent, so rerunning
an interrupted load completes it, and existing rows and keys never change.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.columns import all_not_null
from skyledger.functions.text import empty_to_null
from skyledger.jobs.landing import clean_landing, quarantine_invalid_rows
from skyledger.operators.dedup import first_per_key
from skyledger.operators.numbering import (
    number_rows,
    number_materialized_rows,
    materialize_in_blocks,
)
from skyledger.plans import star
from skyledger.plans.reports import utilization_by_country
from skyledger.schemas import ARRIVAL_ORDER, STAGED_STATE_SCHEMA, STATE_TEXT_LIMITS
from skyledger.scratch import temporary_tables
from skyledger.sources.exports import EXPORT_FILES, parse_export_lines, read_states_csv
from skyledger.sources.files import find_latest_file, read_lines
from skyledger.sources.tables import read_matching_snapshots, save
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    new_aircraft: int
    observations: int


@temporary_tables()
def load_exports(
    exports_path: str, warehouse: Warehouse, latest_only: bool = False
) -> LoadCounts:
    """Load one fact per valid line, including duplicates, from all unprocessed exports or only the latest one."""
    file_pattern = (
        find_latest_file(warehouse.spark, exports_path, EXPORT_FILES)
        if latest_only
        else EXPORT_FILES
    )
    lines = read_lines(
        warehouse.spark,
        exports_path,
        file_pattern,
        skip=warehouse.create().loaded_files.read(),
    )
    counts = _append_all_states(parse_export_lines(lines), warehouse)
    warehouse.loaded_files.add(lines)
    return counts


@temporary_tables()
def load_cleaned(cleaned_path: str, warehouse: Warehouse) -> LoadCounts:
    """Load the cleaning job's output like :func:`load_exports`. As in an export, empty strings are treated as null."""
    states = read_states_csv(warehouse.spark, cleaned_path, STAGED_STATE_SCHEMA)
    normalized = states.withColumns(
        {name: empty_to_null(name) for name in STATE_TEXT_LIMITS}
    )
    return _append_all_states(normalized, warehouse.create())


@temporary_tables()
def merge_states(states: DataFrame, warehouse: Warehouse) -> LoadCounts:
    """Insert the first valid state per aircraft and timestamp, unless a matching fact already exists.

    This makes replayed and late-arriving files safe to load. ``states`` is scanned several times, so pass a
    materialized DataFrame.
    """
    valid_states = quarantine_invalid_rows(
        star.flag_rejected_states(states, star.rejection_reason()),
        warehouse.create().quarantine,
    )
    new_aircraft_count = add_aircraft(valid_states, warehouse)
    candidates = first_per_key(
        star.select_fact_columns(
            star.lookup_aircraft_keys(valid_states, warehouse.aircraft())
        ),
        star.FACT_GRAIN,
        ARRIVAL_ORDER,
    )
    new_facts = star.filter_new_observations(
        candidates, read_matching_snapshots(valid_states, warehouse.facts)
    )
    return _report_load_counts(
        new_aircraft_count, _append_facts(*number_rows(new_facts, "place"), warehouse)
    )


@temporary_tables()
def add_aircraft(valid_states: DataFrame, warehouse: Warehouse) -> int:
    """Append new addresses to the aircraft dimension with the next available surrogate keys, and return the count."""
    aircraft = warehouse.aircraft()
    new_aircraft, count = star.assign_surrogate_keys(
        star.find_new_aircraft(valid_states, aircraft), aircraft
    )
    return warehouse.aircraft_table.append(new_aircraft) if count else 0


@temporary_tables()
def rebuild(landing_path: str, warehouse: Warehouse, output_path: str) -> DataFrame:
    """Clean raw snapshots, load the CSV files into the warehouse, and write and return utilization by country.

    A failed stage raises, so later stages do not run. Rerunning produces the same tables and report.
    """
    cleaned_path = f"{output_path}/cleaned"
    clean_landing(warehouse.spark, landing_path, cleaned_path)
    load_cleaned(cleaned_path, warehouse)
    report = utilization_by_country(*warehouse.star(), count_aircraft=True)
    return save(report, output_path, "utilization_by_country")


def loaded_observations(warehouse: Warehouse) -> DataFrame:
    """Return the facts loaded into this warehouse, excluding its base, with aircraft address and country."""
    facts = warehouse.fact_table.read().drop(*ARRIVAL_ORDER)
    key_cols = facts.columns[:2]
    value_cols = facts.columns[2:]
    return star.join_aircraft_dimension(facts, warehouse.aircraft()).select(
        *key_cols, "icao24", "origin_country", *value_cols
    )


def _append_all_states(states: DataFrame, warehouse: Warehouse) -> LoadCounts:
    """Append a fact for each valid state whose source line has not been loaded yet.

    Facts record their source line, which distinguishes a duplicate observation from a replayed load. The states are
    materialized once, with rejected rows sorted last in each block, so their row positions can serve as keys.
    """
    flagged_states = materialize_in_blocks(
        star.flag_rejected_states(states, star.rejection_reason()).sortWithinPartitions(
            all_not_null("reason")
        )
    )
    valid_states = quarantine_invalid_rows(flagged_states, warehouse.quarantine)
    new_aircraft_count = add_aircraft(valid_states, warehouse)
    numbered, key_count = number_materialized_rows(valid_states, "place")
    facts = star.select_fact_columns(
        star.lookup_aircraft_keys(numbered, warehouse.aircraft()), "place"
    )
    if warehouse.fact_table.stored_days():
        facts = facts.join(
            read_matching_snapshots(valid_states, warehouse.fact_table.read),
            ARRIVAL_ORDER,
            "left_anti",
        )
    return _report_load_counts(
        new_aircraft_count, _append_facts(facts, key_count, warehouse)
    )


def _append_facts(facts: DataFrame, key_count: int, warehouse: Warehouse) -> int:
    """Assign surrogate keys and append the facts. Each row must have a unique ``place`` from 1 to ``key_count``."""
    if not key_count:
        return 0
    key = warehouse.reserve_observation_keys(key_count) + col("place") - 1
    return warehouse.fact_table.append(facts.withColumn("observation_key", key))


def _report_load_counts(new_aircraft_count: int, observation_count: int) -> LoadCounts:
    log.info(
        "Inserted %d new aircraft and %d observations",
        new_aircraft_count,
        observation_count,
    )
    return LoadCounts(new_aircraft_count, observation_count)
