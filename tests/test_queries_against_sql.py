"""Compare each query that has a SQL equivalent with DuckDB's result, on both regular and edge-case tables."""

import pytest

from skyledger.queries.catalog import discover_queries
from skyledger.queries.sql import has_statement, load_statement
from tests.building import collect_records
from tests.comparing import run_sql, assert_matches_sql

QUERIES = discover_queries()
KEY_COLUMNS = ("observation_key", "aircraft_key")


@pytest.fixture(params=["small_tables", "awkward_tables"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(QUERIES[name](spark, folder), folder, load_statement(name))


@pytest.mark.parametrize("name", ["ordered_result", "utilization_by_country"])
def test_countries_are_sorted_by_observations_descending(spark, medium_tables, name):
    rows = [
        (row["observations"], row["origin_country"])
        for row in collect_records(QUERIES[name](spark, medium_tables))
    ]
    assert len(rows) > 8
    assert rows == sorted(rows, key=lambda row: (-row[0], row[1] is None, row[1]))


def test_snapshots_are_sorted_by_timestamp(spark, small_tables):
    timestamps = [
        row["snapshot_ts"]
        for row in collect_records(QUERIES["snapshot_evolution"](spark, small_tables))
    ]
    assert timestamps == sorted(timestamps)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("load_star", "facts_from_exports"),
        ("incremental_ingest", "facts_from_snapshots"),
    ],
)
def test_load_inserts_expected_facts_with_new_surrogate_keys(spark, folder, name, sql):
    loaded_df = QUERIES[name](spark, folder)
    assert_matches_sql(loaded_df.drop(*KEY_COLUMNS), folder, load_statement(sql))

    rows = collect_records(loaded_df)
    existing_keys = dict(
        run_sql(folder, "SELECT icao24, aircraft_key FROM dim_aircraft")
    )
    [(max_observation_key,)] = run_sql(
        folder, "SELECT max(observation_key) FROM fact_observation"
    )
    observation_keys = {row["observation_key"] for row in rows}
    assert len(observation_keys) == len(rows)
    assert min(observation_keys) > max_observation_key

    address_key_pairs = {(row["icao24"], row["aircraft_key"]) for row in rows}
    assert (
        len(address_key_pairs)
        == len(dict(address_key_pairs))
        == len({key for _, key in address_key_pairs})
    )
    assert all(
        (
            key == existing_keys[address]
            if address in existing_keys
            else key > max(existing_keys.values())
        )
        for address, key in address_key_pairs
    )
