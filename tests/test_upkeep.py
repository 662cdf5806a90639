"""Test fact retention and reconciliation of the warehouse against the landing directory."""

import pytest

from skyledger.jobs.reconciling import reconcile_snapshots
from skyledger.jobs.retention import Retention
from skyledger.sources.warehouse import Warehouse
from tests.building import (
    SECONDS_PER_DAY,
    timestamp_at,
    make_fact,
    make_dataframe,
    with_observation_keys,
    make_snapshot_json,
    values,
    make_state_vector,
    write_files,
    write_tables,
)
from tests.failing import crash_on, list_data_files


def test_retention_recovers_from_crashes_archives_late_facts_and_never_reuses_keys(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    fact_schema = warehouse.fact_table.layout
    facts = with_observation_keys(
        [
            make_fact(1, 2 * SECONDS_PER_DAY),
            make_fact(1, SECONDS_PER_DAY),
            make_fact(1, SECONDS_PER_DAY - 1),
            make_fact(2, -SECONDS_PER_DAY),
        ]
    )
    warehouse.fact_table.append(make_dataframe(spark, fact_schema, facts))

    def make_manager() -> Retention:
        return Retention(warehouse, str(tmp_path / "archive"))

    with crash_on("replace_days", "expired_totals"):
        make_manager().expire(2)
    with crash_on("replace", "warehouse/fact_observation.parquet"):
        make_manager().expire(2)
    assert make_manager().expire(2) == 0
    assert warehouse.reserve_observation_keys(1) == 5

    warehouse.fact_table.append(
        make_dataframe(spark, fact_schema, [make_fact(1, 0, observation_key=5)])
    )
    assert make_manager().expire(2) == 1
    files_before = list_data_files(tmp_path)
    assert make_manager().expire(2) == 0 and list_data_files(tmp_path) == files_before
    report = values(
        make_manager().report(),
        "snapshot_date",
        "live_rows",
        "archived_rows",
        "summary_rows",
        "observations",
    )
    assert [row[1:] for row in report] == [
        (0, 1, 1, 1),
        (0, 2, 1, 2),
        (1, 0, 0, 1),
        (1, 0, 0, 1),
    ]


def test_retention_rejects_configurations_that_would_lose_facts(spark, tmp_path):
    unpartitioned_warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path / "data",
            fact_observation=with_observation_keys(
                [make_fact(1, 0), make_fact(1, 99 * SECONDS_PER_DAY)]
            ),
        ),
    )
    with pytest.raises(ValueError, match="another folder"):
        Retention(unpartitioned_warehouse, f"{unpartitioned_warehouse.folder}/")
    for retention_days, message in ((0, "at least one day"), (14, "not stored by day")):
        with pytest.raises(ValueError, match=message):
            Retention(unpartitioned_warehouse, str(tmp_path / "archive")).expire(
                retention_days
            )


def test_reconciliation_reports_every_snapshot_discrepancy_type(spark, tmp_path):
    snapshot_files = {
        "etats_1.json": make_snapshot_json(
            0, make_state_vector("A"), make_state_vector("a", callsign="LATER")
        ),
        "etats_2.json": make_snapshot_json(
            1, make_state_vector("a", callsign="SENT"), make_state_vector("new")
        ),
        "etats_3.json": make_snapshot_json(2, make_state_vector("a")),
        "etats_4.json": make_snapshot_json(3, make_state_vector("a")),
        "etats_5.json": "",
    }
    facts = [
        make_fact(1, 0, None),
        make_fact(1, 1, None, callsign="STORED"),
        make_fact(2, 1),
    ]
    facts += [make_fact(1, 2, None), make_fact(1, 2), make_fact(1, 4)]
    warehouse_dir = write_tables(
        tmp_path / "data",
        fact_observation=with_observation_keys(facts),
        dim_aircraft=[(1, "a"), (2, "b")],
    )
    report_df = reconcile_snapshots(
        write_files(tmp_path / "landing", snapshot_files),
        Warehouse(spark, warehouse_dir),
        str(tmp_path),
    )

    def read_output(table_name: str, *columns: str) -> list[tuple]:
        return values(
            spark.read.parquet(f"{tmp_path}/{table_name}").selectExpr(*columns)
        )

    assert values(report_df) == [
        (timestamp_at(0), "ok", 1, 0, 0, 0, 0),
        (timestamp_at(1), "mismatch", 0, 1, 1, 1, 0),
        (timestamp_at(2), "mismatch", 1, 0, 0, 0, 1),
        (timestamp_at(3), "not_loaded", 0, 0, 1, 0, 0),
        (timestamp_at(4), "no_source", 0, 0, 0, 1, 0),
    ]
    assert read_output("missing_states", "source_file", "icao24") == [
        ("etats_2.json", "new"),
        ("etats_4.json", "a"),
    ]
    assert read_output(
        "differing_states", "landed.callsign AS sent", "loaded.callsign"
    ) == [("SENT", "STORED")]
    assert read_output("unreadable_documents", "source_file") == [("etats_5.json",)]
