"""Test file-based cleaning and loading, including reruns and crash recovery."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from skyledger.jobs import loading
from skyledger.jobs.landing import archive_landing, clean_landing
from skyledger.schemas import STAGED_STATE_SCHEMA, STATE_SCHEMA
from skyledger.sources import files
from skyledger.sources.exports import read_states_csv
from skyledger.sources.folders import read_listed
from skyledger.sources.warehouse import Warehouse, get_quarantine_table
from tests.building import (
    SECONDS_PER_DAY,
    timestamp_at,
    make_export_csv,
    make_export_line,
    make_dataframe,
    make_snapshot_json,
    state,
    values,
    make_state_vector,
    write_files,
)
from tests.failing import crash_on, list_data_files

EXPORTS = {
    "etats_1.csv": make_export_csv(
        make_export_line("b", 0, origin_country="First"),
        make_export_line("b", 0),
        "too,short",
    ),
    "etats_2.csv": make_export_csv(
        make_export_line("a", SECONDS_PER_DAY),
        make_export_line("", SECONDS_PER_DAY),
        make_export_line("b", SECONDS_PER_DAY, origin_country="Second"),
    ),
}
SNAPSHOTS = {
    "etats_1.json": make_snapshot_json(
        0,
        *[make_state_vector("C00001", origin_country="Canada", on_ground=False)] * 4,
        make_state_vector(""),
    ),
    "etats_2.json": make_snapshot_json(
        SECONDS_PER_DAY,
        make_state_vector("c00001", origin_country="Other", on_ground=True),
        make_state_vector("a", origin_country=""),
    ),
    "etats_3.json": '{"time": 1, "states": [["cut off',
}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_archive_preserves_values_and_types_and_ingests_each_file_once(spark, tmp_path):
    body = '{"time": 1761955200,\n "states": [["007", 100.0, 100, -0.0, true, null, [1], "a\\nb"]], "extra": {}}'
    landing = write_files(tmp_path / "landing", {"etats_0.json": body})
    output = str(tmp_path / "archive")
    archive_landing(spark, landing, output)
    write_files(tmp_path / "landing", SNAPSHOTS)
    for _ in range(2):
        archive_landing(spark, landing, output)

    lines = [
        line
        for file in list_data_files(f"{output}/snapshots")
        for line in Path(file).read_text().splitlines()
    ]
    documents = sorted(
        (entry["file_name"], repr(entry["document"]))
        for entry in map(json.loads, lines)
    )
    assert [name for name, _ in documents] == [
        "etats_0.json",
        "etats_1.json",
        "etats_2.json",
    ]
    assert documents[0][1] == repr(json.loads(body))
    assert len(list_data_files(f"{output}/snapshots/snapshot_date=2025-11-02")) == 1
    assert values(get_quarantine_table(spark, output).read()) == [
        ("etats_3.json", 0, "unreadable", SNAPSHOTS["etats_3.json"])
    ]


def test_cleaned_states_round_trip_through_csv(spark, tmp_path):
    output = str(tmp_path / "cleaned")
    states = clean_landing(
        spark, write_files(tmp_path / "landing", SNAPSHOTS), output, with_origin=False
    )
    assert values(read_states_csv(spark, output)) == values(states, *STATE_SCHEMA.names)
    assert states.count() == 7
    assert values(get_quarantine_table(spark, output).read(), "source_file") == [
        ("etats_3.json",)
    ]


def test_export_load_is_idempotent_with_stable_surrogate_keys(tmp_path, warehouse):
    exports = write_files(tmp_path / "exports", EXPORTS)
    assert loading.load_exports(exports, warehouse) == (2, 4)
    initial_facts = values(warehouse.facts())

    late_export = make_export_csv(
        make_export_line("0", 0),
        make_export_line("a", SECONDS_PER_DAY, origin_country="Late"),
    )
    write_files(tmp_path / "exports", {"etats_0.csv": late_export})
    assert loading.load_exports(exports, warehouse) == (1, 2)
    assert loading.load_exports(exports, warehouse) == (0, 0)
    assert values(warehouse.aircraft()) == [
        (1, "a", None),
        (2, "b", "First"),
        (3, "0", None),
    ]
    assert values(warehouse.facts())[:4] == initial_facts
    assert values(warehouse.facts(), "observation_key") == [
        (key,) for key in range(1, 7)
    ]
    quarantined = values(
        warehouse.quarantine.read(), "source_file", "line_no", "reason"
    )
    assert quarantined == [
        ("etats_1.csv", 3, "field_count"),
        ("etats_2.csv", 2, "no_address"),
    ]


def test_rejected_lines_leave_no_gaps_in_surrogate_keys(tmp_path, warehouse):
    lines = [
        line
        for second in range(3)
        for line in ("too,short", make_export_line("a", second))
    ]
    exports = write_files(
        tmp_path / "exports",
        {f"etats_{n}.csv": make_export_csv(*lines) for n in range(4)},
    )
    assert loading.load_exports(exports, warehouse) == (1, 12)
    assert values(warehouse.facts(), "observation_key") == [
        (key,) for key in range(1, 13)
    ]


def test_load_and_archive_reruns_read_only_new_files(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_jobs():
        archive_landing(spark, str(tmp_path / "inbox"), str(tmp_path / "archive"))
        loading.load_exports(str(tmp_path / "inbox"), warehouse)

    def read_listed_spy(file_listing, *args):
        opened_files.extend(values(file_listing, "file_name"))
        return read_listed(file_listing, *args)

    write_files(
        tmp_path / "inbox", EXPORTS | SNAPSHOTS | {"etats_4.csv": make_export_csv()}
    )
    run_jobs()
    write_files(
        tmp_path / "inbox",
        {
            "etats_0.csv": make_export_csv(make_export_line("c", 0)),
            "etats_9.json": make_snapshot_json(0),
        },
    )
    opened_files = []
    monkeypatch.setattr(files, "read_listed", read_listed_spy)
    run_jobs()
    assert opened_files == [("etats_9.json",), ("etats_0.csv",)]


def test_latest_only_skips_older_exports(tmp_path, warehouse):
    exports = write_files(tmp_path / "exports", EXPORTS)
    assert [
        loading.load_exports(exports, warehouse, latest_only=True) for _ in range(2)
    ] == [(2, 2), (0, 0)]


def test_restart_completes_partially_committed_load(tmp_path, warehouse):
    exports = write_files(tmp_path / "exports", EXPORTS)
    with crash_on("append", "fact_observation.parquet", after=True):
        loading.load_exports(exports, warehouse)
    Path(
        list_data_files(f"{warehouse.fact_table.path}/snapshot_date=2025-11-01").pop()
    ).unlink()

    assert loading.load_exports(exports, warehouse) == (0, 2)
    facts = values(warehouse.facts(), "aircraft_key", "snapshot_ts")
    assert facts == [
        (1, timestamp_at(SECONDS_PER_DAY)),
        (2, timestamp_at(0)),
        (2, timestamp_at(0)),
        (2, timestamp_at(SECONDS_PER_DAY)),
    ]
    assert warehouse.facts().select("observation_key").distinct().count() == 4
    assert warehouse.quarantine.read().count() == 2


def test_merge_recovers_from_crash_between_writes_and_updates_only_affected_partitions(
    spark, warehouse
):
    rows = [
        state("a", 0, "f", 2, callsign="SECOND"),
        state("a", 0, "f", 1),
        state("a", None, "f", 3),
    ]
    first_batch = make_dataframe(spark, STAGED_STATE_SCHEMA, rows)
    with crash_on("append", "fact_observation.parquet"):
        loading.merge_states(first_batch, warehouse)
    assert [loading.merge_states(first_batch, warehouse) for _ in range(2)] == [
        (0, 1),
        (0, 0),
    ]
    initial_files = list_data_files(warehouse.fact_table.path)

    rows = [
        state("a", 0, "g", 1, callsign="REPLAY"),
        state("a", -90 * SECONDS_PER_DAY, "g", 2, callsign="LATE"),
    ]
    late_batch = make_dataframe(spark, STAGED_STATE_SCHEMA, rows)
    assert loading.merge_states(late_batch, warehouse) == (0, 1)
    assert (
        list_data_files(f"{warehouse.fact_table.path}/snapshot_date=2025-11-01")
        == initial_files
    )
    assert values(warehouse.facts(), "snapshot_ts", "callsign") == [
        (timestamp_at(-90 * SECONDS_PER_DAY), "LATE"),
        (timestamp_at(0), None),
    ]
    assert values(warehouse.quarantine.read(), "line_no", "reason", "record") == [
        (3, "no_time", '{"icao24":"a"}')
    ]


def test_rebuild_stops_at_failed_stage_and_restarts_idempotently(tmp_path, warehouse):
    landing = write_files(tmp_path / "landing", SNAPSHOTS)
    output = tmp_path / "output"
    with crash_on("append", "fact_observation.parquet"):
        loading.rebuild(landing, warehouse, str(output))
    assert not (output / "utilization_by_country").exists()

    runs = [
        (
            values(loading.rebuild(landing, warehouse, str(output))),
            values(warehouse.facts()),
        )
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    assert runs[0][0] == [("Canada", 1, 5, 4, Decimal("80.0"))]
