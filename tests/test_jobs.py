"""Test the outputs and idempotency of the registry, reporting, maintenance and publishing jobs."""

import json
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from skyledger.jobs import maintenance, registry, reporting
from skyledger.plans.dashboard import explode_series_pages, paginate_series
from skyledger.queries import reports, states
from skyledger.queries.sql import load_statement
from skyledger.schemas import STAGED_STATE_SCHEMA, STATE_SCHEMA
from skyledger.sources.data_folder import DataFolder
from skyledger.sources.warehouse import Warehouse, get_quarantine_table
from tests.building import make_fact, state, values, write_tables
from tests.comparing import run_sql, assert_matches_sql
from tests.failing import crash_on, list_data_files


@pytest.fixture
def data(spark, awkward_tables) -> DataFolder:
    return DataFolder(spark, awkward_tables)


def test_registry_load_overwrites_existing_entries(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    extract = tmp_path / "extract.txt"
    extract.write_bytes(b'"GZZZ"\n')
    registry.load_registry_file(str(extract), warehouse)
    extract.write_bytes(
        '"c-faaa\xa0",,,"Aéro"\n"FAAA",,,"Second"\n"IABC"\nEnd of extract\n'.encode(
            "latin-1"
        )
    )
    for _ in range(2):
        assert registry.load_registry_file(str(extract), warehouse) == (1, 3)
        assert values(warehouse.registry()) == [
            ("c00001", "c-faaa", "Aéro", None, None)
        ]

    # Simulate a failed download.
    extract.write_text("<html>Try again later</html>")
    with pytest.raises(ValueError, match="no registry entry"):
        registry.load_registry_file(str(extract), warehouse)
    assert warehouse.registry().count() == 1


def test_registry_merge_matches_extract_and_logs_changes_once(spark, tmp_path, data):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.registry_table.append(data.registry())
    with crash_on("rewrite", "dim_registry.parquet"):
        registry.merge_registry(data.registry_lines(), warehouse)
    assert [
        registry.merge_registry(data.registry_lines(), warehouse) for _ in range(2)
    ] == [4, 0]
    assert_matches_sql(
        warehouse.registry(), data.folder, load_statement("build_registry")
    )
    assert registry.get_change_log_table(warehouse).read().count() == 4


def test_incremental_registry_history_matches_full_rebuild(spark, tmp_path, data):
    warehouse = Warehouse(spark, str(tmp_path))
    lines = data.registry_lines()
    for day in (
        date(2025, 10, 31),
        date(2025, 11, 4),
        date(2025, 11, 3),
        date(2025, 11, 2),
    ):
        history = registry.record_history(
            lines.filter(col("extract_date") == day), warehouse
        )
    assert_matches_sql(history, data.folder, load_statement("registry_history"))


def test_reports_are_sorted_and_overwritten_even_by_empty_results(
    spark, tmp_path, data
):
    output = str(tmp_path / "reports")
    manifest = values(reporting.write_reports(data, output))
    assert len(manifest) == 5
    for name, *metrics in manifest:
        assert [tuple(metrics)] == run_sql(
            data.folder,
            f"SELECT count(*), sum(observations) FROM ({load_statement(name)})",
        )
    files = sorted(list_data_files(f"{output}/snapshot_evolution"))
    timestamps = [pq.read_table(file)["snapshot_ts"].to_pylist() for file in files]
    assert sum(timestamps, []) == sorted(sum(timestamps, []))

    empty_run_manifest = values(
        reporting.write_reports(
            Warehouse(spark, str(tmp_path / "empty")).create(), output
        )
    )
    assert empty_run_manifest == [
        (name, int(name == "global_volume"), 0) for name, *_ in manifest
    ]


def test_dashboard_is_timestamped_json_with_parallel_arrays(tmp_path, data):
    for _ in range(2):
        points = reporting.write_dashboard(data, str(tmp_path))
    pages = [
        json.loads(line)
        for file in list_data_files(tmp_path)
        for line in Path(file).read_text().splitlines()
    ]
    series = sorted(page["series"] for page in pages)
    assert series == [
        "airborne",
        "altitudes",
        "carriers",
        "countries",
        "grounded",
        "kpi",
    ]
    for page in pages:
        assert list(page) == [
            "generated_at",
            "series",
            "first_ordinal",
            "labels",
            "values",
        ]
        assert re.fullmatch(r"\d\d/\d\d/\d{4} \d\d:\d\d", page["generated_at"])
        filtered_source = (
            f"({load_statement('dashboard_data')}) WHERE series = '{page['series']}'"
        )
        sql = f"SELECT label, value FROM {filtered_source} ORDER BY ordinal"
        assert list(zip(page["labels"], page["values"], strict=True)) == run_sql(
            data.folder, sql
        )
    assert values(
        explode_series_pages(paginate_series(points, points_per_page=7))
    ) == values(points)


def test_series_json_matches_altitude_histogram(spark, data):
    payloads = {
        series: json.loads(text)
        for series, _, text in values(reports.series_json(spark, data.folder))
    }
    bands = run_sql(data.folder, load_statement("altitude_histogram"))
    assert payloads["altitudes"] == {
        "labels": [band[1] for band in bands],
        "values": [band[2] for band in bands],
    }


def test_states_round_trip_through_csv(spark, data):
    assert values(states.states_csv_sink(spark, data.folder)) == values(
        data.staged_states(), *STATE_SCHEMA.names
    )


def test_enrichment_rerun_overwrites_only_selected_partitions(tmp_path, data):
    all_rows = values(reporting.write_enriched(data, str(tmp_path)))
    files = list_data_files(tmp_path)
    assert (
        values(reporting.write_enriched(data, str(tmp_path), ["2025-11-02"]))
        == all_rows
    )
    assert {Path(file).parent.name for file in files ^ list_data_files(tmp_path)} == {
        "snapshot_date=2025-11-02"
    }


def test_exports_to_table_is_idempotent(spark, tmp_path, data):
    first, second = (
        values(maintenance.exports_to_table(spark, data.exports, str(tmp_path)))
        for _ in range(2)
    )
    assert first == second
    quarantined = get_quarantine_table(spark, str(tmp_path)).read()
    assert values(quarantined, "line_no", "reason") == [
        (1, "field_count"),
        (4, "field_count"),
        (5, "field_count"),
    ]


def test_every_integrity_rule_counts_and_writes_violations(spark, tmp_path):
    duplicate_fact = {"observation_key": 1, **make_fact(1, 0)}
    folder = write_tables(
        tmp_path / "data",
        dim_aircraft=[(1, "a"), (1, "b"), (2, "b"), (3, "b")],
        dim_registry=[("a", "FAAA"), ("a", "FAAB")],
        fact_observation=[
            duplicate_fact,
            duplicate_fact,
            {**duplicate_fact, "observation_key": 2},
            (3, 9),
            (4, 9),
        ],
        staged_states=[
            state(None, None),
            state("much-too-long", 0),
            state("c00001\n", 0),
            state("c00001", 0),
        ],
    )
    invalid_data = DataFolder(spark, folder)
    counts = maintenance.check_integrity(
        invalid_data, invalid_data.staged_states(), str(tmp_path)
    )
    assert_matches_sql(counts, folder, load_statement("integrity_violations"))
    assert all(violations for _, violations in values(counts))
    violating_rows = spark.read.parquet(str(tmp_path / "offending_rows")).filter(
        "rule = 'registry_address_unique'"
    )
    assert values(violating_rows, "record") == [('{"icao24":"a","mark":"FAAB"}',)]


def test_compaction_writes_conflicts_separately_and_is_idempotent(
    spark, tmp_path, data
):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    with crash_on("replace_days", "fact_observation.parquet", after=True):
        maintenance.compact_facts(data, first_output)
    report = values(maintenance.compact_facts(data, first_output))
    assert (
        spark.read.parquet(f"{first_output}/conflicting_facts").count()
        == sum(row[4] for row in report)
        > 0
    )
    assert_matches_sql(
        Warehouse(spark, first_output).facts(),
        data.folder,
        load_statement("first_facts"),
    )
    rerun_report = values(
        maintenance.compact_facts(Warehouse(spark, first_output), second_output)
    )
    assert rerun_report == [
        (day, retained_count, retained_count, 0, 0)
        for day, _, retained_count, _, _ in report
    ]
    with pytest.raises(ValueError, match="another folder"):
        maintenance.compact_facts(Warehouse(spark, first_output), f"{first_output}/")
