import shutil
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger import scratch
from skyledger.schemas import (
    DOCUMENT_SCHEMA,
    TIMESTAMP,
    LONG,
    STATE_SCHEMA,
    TEXT,
    schema,
)
from skyledger.sources.database import get_configured_database, session_database
from skyledger.sources.exports import (
    EXPORT_FILES,
    parse_export_lines,
    read_states_csv,
    write_states_csv,
)
from skyledger.sources.extracts import parse_extract_lines, read_extract
from skyledger.sources.files import read_documents, read_lines
from skyledger.sources.snapshots import read_snapshots
from skyledger.sources.tables import NULL_PARTITION, Table
from skyledger.sources.warehouse import Warehouse
from tests import awkward
from tests.building import (
    SECONDS_PER_DAY,
    timestamp_at,
    make_fact,
    make_dataframe,
    with_observation_keys,
    make_snapshot_json,
    state,
    values,
    make_state_vector,
    write_files,
    write_tables,
)
from tests.explaining import get_plan_operators
from tests.failing import crash_on, list_data_files

READING_SCHEMA = schema(name=TEXT, time=TIMESTAMP, amount=LONG)


@pytest.fixture
def daily(spark, tmp_path) -> Table:
    table = Table(
        spark, str(tmp_path / "readings"), READING_SCHEMA, day_of="time"
    ).prepare()
    table.append(
        make_dataframe(
            spark,
            READING_SCHEMA,
            [
                ("a", timestamp_at(0), 1),
                (None, timestamp_at(5), 2),
                ("a", timestamp_at(SECONDS_PER_DAY), 3),
                ("a", None, 4),
            ],
        )
    )
    return table


def test_plain_files_read_the_same_as_packed_documents(spark, tmp_path):
    files = {
        name: body for name, body in awkward.raw_snapshots().items() if body is not None
    } | {"a b+%é.json": ""}
    assert values(read_documents(spark, write_files(tmp_path, files))) == values(
        make_dataframe(spark, DOCUMENT_SCHEMA, files.items())
    )


def test_plain_exports_parse_the_same_as_packed_exports(spark, tmp_path):
    files = {
        name.replace("_", "_ +é"): body
        for name, body in awkward.state_exports().items()
        if body
    }
    packed_dir = write_tables(tmp_path, state_exports=files.items())
    paths = [
        write_files(tmp_path / "loose", files),
        f"{packed_dir}/state_exports.parquet",
    ]
    plain_rows, packed_rows = (
        values(parse_export_lines(read_lines(spark, path, EXPORT_FILES)))
        for path in paths
    )
    assert plain_rows == packed_rows
    assert len(plain_rows) == 10


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {name: "".join(f"{n}\r\n" for n in range(1, 2001)) for name in ("a", "b")},
    )
    lines = values(read_lines(spark, input_dir, block_bytes=1500))
    assert lines == [
        (name, n, str(n).encode()) for name in ("a", "b") for n in range(1, 2001)
    ]


@pytest.mark.parametrize("block_bytes", [1, 7, 10**6])
def test_block_boundaries_do_not_split_lines_or_drop_empty_lines(
    spark, tmp_path, block_bytes
):
    files = {
        "a": "one\n\nlonger than a block\r\né\nlast",
        "b": "\n\n",
        "c": "",
        "_d": "x",
    }
    input_dir = write_files(tmp_path / "odd name%20#", files)
    expected = [
        ("a", n, line.encode())
        for n, line in enumerate(["one", "", "longer than a block", "é", "last"], 1)
    ]
    assert values(read_lines(spark, input_dir, block_bytes=block_bytes)) == [
        *expected,
        ("b", 1, b""),
        ("b", 2, b""),
    ]


def test_file_names_are_not_embedded_in_query_plan(spark, tmp_path):
    documents_df = read_documents(spark, write_files(tmp_path, {"a": "", "b": "x"}))
    assert "LocalTableScan" not in get_plan_operators(documents_df)


def test_latest_file_is_selected_by_name_even_if_empty(spark, tmp_path):
    files = {
        "etats_1.json": make_snapshot_json(
            SECONDS_PER_DAY, make_state_vector("c00001")
        ),
        "etats_[2].json": "",
        "trial_3.json": make_snapshot_json(0),
    }
    latest_df = read_snapshots(spark, write_files(tmp_path, files), latest_only=True)
    assert values(latest_df, "file_name", "status") == [
        ("etats_[2].json", "unreadable")
    ]


@pytest.mark.parametrize("place", ["missing", "loose", "raw_snapshots.parquet"])
def test_landing_dir_without_snapshots_raises_file_not_found(spark, tmp_path, place):
    unmatched_files = {"etats_1.json.tmp": make_snapshot_json(0)}
    write_files(tmp_path / "loose", unmatched_files)
    write_tables(tmp_path, raw_snapshots=unmatched_files.items())
    with pytest.raises(FileNotFoundError, match=r"No file named etats_\*\.json"):
        read_snapshots(spark, str(tmp_path / place))


def test_states_round_trip_through_csv(spark, tmp_path):
    # Synthetic strings that are easily corrupted in a CSV round trip.
    texts = [
        "",
        " ",
        " a ",
        "NULL",
        "007",
        "1e5",
        'a,"b',
        '"',
        "\\",
        '\\"',
        "#a",
        "a\nb",
        "a\r\nb",
        "a\r",
        "é😀",
        None,
    ]
    rows = [
        state(text, n, callsign=text, latitude=0.1 + n / 3, on_ground=n % 2 == 0)
        for n, text in enumerate(texts)
    ]
    states_df = make_dataframe(
        spark,
        STATE_SCHEMA,
        [
            *rows,
            state(None, None),
            state("a", 0, time_position=2**60 + 1, heading=1e-7),
        ],
    )
    write_states_csv(states_df.coalesce(1), str(tmp_path))
    assert values(read_states_csv(spark, str(tmp_path))) == values(states_df)

    lines = Path(list_data_files(tmp_path).pop()).read_text().splitlines()
    assert lines[0] == ",".join(STATE_SCHEMA.names)
    assert lines[-2] == "," * 14
    assert lines[-1].endswith(",2025-11-01 00:00:00+00:00")


def test_extract_files_are_latin_1_without_a_header(spark, tmp_path):
    text = '"FAAA",,,"Aéro, Ltée","007 ""Mk""",,,,,,"Glider",1,2,3\r\n\r\n"FAAB",,,"",é\r\n'
    (tmp_path / "extract.txt").write_bytes(text.encode("latin-1"))
    extract_date = date(2025, 1, 1)
    assert values(
        parse_extract_lines(
            read_extract(spark, str(tmp_path / "extract.txt"), extract_date)
        )
    ) == [
        (extract_date, 1, "FAAA", "Aéro, Ltée", '007 "Mk"', "Glider"),
        (extract_date, 2, None, None, None, None),
        (extract_date, 3, "FAAB", None, "é", None),
    ]


def test_read_by_date_prunes_partitions(daily):
    assert daily.stored_days() == {"2025-11-01", "2025-11-02", NULL_PARTITION}
    pruned_df = daily.read(["2025-11-02", NULL_PARTITION, "2030-01-01"])
    assert values(pruned_df, "amount") == [(3,), (4,)]
    assert len(pruned_df.inputFiles()) == 2


def test_append_missing_adds_each_key_once(spark, daily):
    df = make_dataframe(
        spark,
        READING_SCHEMA,
        [("a", None, 4), ("b", None, 5), ("b", timestamp_at(9 * SECONDS_PER_DAY), 6)],
    )
    assert [daily.append_missing(df, ["amount"]) for _ in range(2)] == [2, 0]


def test_append_ignores_task_output_left_by_killed_job(spark, daily):
    partition = "snapshot_date=2025-11-02"
    orphaned_dir = Path(
        daily.path, "_temporary", "0", "task_202511020000_0001_m_000000", partition
    )
    orphaned_dir.mkdir(parents=True)
    shutil.copy(
        list_data_files(f"{daily.path}/{partition}").pop(),
        orphaned_dir / "part-abandoned.parquet",
    )
    daily.append(make_dataframe(spark, READING_SCHEMA, [("b", timestamp_at(0), 5)]))
    assert values(daily.read(), "amount") == [(1,), (2,), (3,), (4,), (5,)]


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, daily):
    other_partition_files = list_data_files(f"{daily.path}/snapshot_date=2025-11-02")
    daily.upsert(
        make_dataframe(
            spark,
            READING_SCHEMA,
            [(None, timestamp_at(5), 20), ("b", timestamp_at(7), 21)],
        ),
        ["name"],
    )
    assert values(daily.read(), "amount") == [(1,), (3,), (4,), (20,), (21,)]
    assert (
        list_data_files(f"{daily.path}/snapshot_date=2025-11-02")
        == other_partition_files
    )


def test_rewrite_can_empty_a_partition(daily):
    partition_dates = ["2025-11-01", "2025-11-02"]
    daily.rewrite(daily.read(partition_dates).filter("amount = 2"), partition_dates)
    assert values(daily.read(), "amount") == [(2,), (4,)]


def test_interrupted_rewrite_is_recovered_exactly_once(spark, daily):
    with crash_on("replace_days", "readings"):
        daily.rewrite(
            daily.read(["2025-11-01"]).withColumn("amount", col("amount") * 10),
            ["2025-11-01"],
        )
    # Simulate the worst-case crash: the old partition is deleted but its replacement is not yet in place.
    shutil.rmtree(f"{daily.path}/snapshot_date=2025-11-01")
    daily.prepare().append(
        make_dataframe(spark, READING_SCHEMA, [("c", timestamp_at(1), 30)])
    )
    assert values(daily.prepare().read(), "amount") == [(3,), (4,), (10,), (20,), (30,)]


def test_unpartitioned_fact_table_supports_reads_by_date_but_rejects_writes(
    spark, tmp_path
):
    facts = with_observation_keys(
        [make_fact(1, -1), make_fact(1, 0), make_fact(1, SECONDS_PER_DAY)]
    )
    warehouse = Warehouse(spark, write_tables(tmp_path, fact_observation=facts))
    assert values(warehouse.facts(["2025-11-01"]), "observation_key") == [(2,)]
    with pytest.raises(ValueError, match="not stored by day"):
        warehouse.fact_table.append(warehouse.fact_table.read())


def test_missing_warehouse_raises_instead_of_returning_empty_result(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Warehouse(spark, str(tmp_path / "misspelled")).facts()


def test_registered_tables_are_queryable_with_sql(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.register("fleet")
    warehouse.fact_table.append(
        make_dataframe(
            spark,
            warehouse.fact_table.layout,
            with_observation_keys([make_fact(1, 0), make_fact(1, SECONDS_PER_DAY)]),
        )
    )
    warehouse.register("fleet")
    second_day_df = spark.sql(
        "SELECT observation_key FROM fleet.fact_observation WHERE snapshot_date = '2025-11-02'"
    )
    assert values(second_day_df) == [(2,)]
    assert spark.table("fleet.dim_registry").count() == 0


def test_database_uses_session_config_and_omits_password_from_repr(spark):
    session = spark.newSession()
    with pytest.raises(RuntimeError, match="spark.skyledger.jdbc.url"):
        get_configured_database(session)
    # The URL and credentials are dummy test values.
    session.conf.set("spark.skyledger.jdbc.url", "jdbc:postgresql://db.invalid/fleet")
    session.conf.set("spark.skyledger.jdbc.password", "made-up")
    session.conf.set("spark.skyledger.jdbc.connections", "300")
    with session_database(session) as database:
        assert database.connections == 300
        assert (database.url, database.properties) == (
            "jdbc:postgresql://db.invalid/fleet",
            {"password": "made-up"},
        )
        assert "made-up" not in repr(database)


def test_timestamps_round_trip_through_jdbc_regardless_of_jvm_timezone(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    # Toronto DST edge cases: the first two are both 01:30 local time, and the third's UTC clock time is skipped there.
    timestamps = [
        timestamp_at(SECONDS_PER_DAY + 19_800),
        timestamp_at(SECONDS_PER_DAY + 23_400),
        datetime(2025, 3, 9, 2, 30, 0, 123456, UTC),
        None,
    ]
    df = make_dataframe(spark, schema(id=LONG, time=TIMESTAMP), enumerate(timestamps))
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/Toronto"))
    try:
        with session_database(spark) as database:
            database.create_table("times", df.schema)
            database.append("times", df)
            assert values(database.read("times", df.schema)) == list(
                enumerate(timestamps)
            )
    finally:
        timezone_class.setDefault(original_timezone)


def test_only_temporary_tables_referenced_by_result_are_retained(spark):
    materialized_dfs = []

    @scratch.releases_spent_tables
    def run_analysis():
        materialized_dfs.append(scratch.materialize(spark.range(3)))
        materialized_dfs.extend(
            scratch.materialize(materialized_dfs[0]) for _ in range(2)
        )
        return materialized_dfs[1].select(
            col("id") + materialized_dfs[2].agg(F.sum("id")).scalar()
        )

    def check_tables_exist() -> list[bool]:
        return [
            Path(df.inputFiles()[0].removeprefix("file://")).exists()
            for df in materialized_dfs
        ]

    with scratch.temporary_tables():
        assert values(run_analysis()) == [(3,), (4,), (5,)]
        assert check_tables_exist() == [False, True, True]
    assert not any(check_tables_exist())


def test_temporary_tables_use_checkpoint_dir_and_cleanup_is_scoped(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables():
        [file_uri, *_] = scratch.materialize(spark.range(3)).inputFiles()
    path = Path(file_uri.removeprefix("file://"))
    assert path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not path.parent.exists()
    assert retained_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(cluster_session)
