"""Test the streaming jobs batch by batch. Each batch runs in a new job instance that resumes from the checkpoint."""

import os
from decimal import Decimal

import pytest

from skyledger.schemas import STAGED_STATE_SCHEMA
from skyledger.sources.warehouse import Warehouse, get_quarantine_table
from skyledger.streaming.aggregates import HourlyUtilization, LivePositions
from skyledger.streaming.dedup import StateDeduplicator
from skyledger.streaming.events import GroundAlerts, Movements
from skyledger.streaming.ingest import ingest_landing
from skyledger.streaming.replay import deliver, stream_states
from skyledger.streaming.sessions import PresenceSessions
from tests.building import (
    SECONDS_PER_DAY,
    timestamp_at,
    make_dataframe,
    make_snapshot_json,
    state,
    values,
    make_state_vector,
    write_files,
)
from tests.failing import crash_on, list_data_files


class StreamingJobHarness:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.feed = str(base_dir / "feed")
        self.home = str(base_dir / "job")
        self.files = 0

    def deliver(self, job_class, *states: dict):
        """Write any states as the next input file, run the job on all available input and return its result."""
        if states:
            self.files += 1
            rows = [
                {**row, "source_file": f"{self.files:03d}", "line_no": n}
                for n, row in enumerate(states, 1)
            ]
            make_dataframe(self.spark, STAGED_STATE_SCHEMA, rows).write.parquet(
                self.feed, mode="append"
            )
        job = job_class(self.spark, self.home)
        job.catch_up(stream_states(self.spark, self.feed))
        return job.result()


@pytest.fixture
def feed(spark, tmp_path) -> StreamingJobHarness:
    return StreamingJobHarness(spark, tmp_path)


def make_airborne_state(seconds: int, **fields) -> dict:
    return state("a", seconds, on_ground=False, **fields)


def make_ground_state(seconds: int, **fields) -> dict:
    return state("a", seconds, on_ground=True, **fields)


def test_replay_batches_are_consecutive_and_split_large_files(spark, tmp_path):
    states_df = make_dataframe(
        spark,
        STAGED_STATE_SCHEMA,
        [state("a", 0, "big" if n < 80 else f"small{n}", n) for n in range(90)],
    )
    feed_dir = str(tmp_path / "feed")
    rows_after_each_batch = [
        values(spark.read.parquet(feed_dir), "line_no")
        for _ in deliver(states_df, ["source_file", "line_no"], feed_dir)
    ]
    assert rows_after_each_batch == [[(n,) for n in range(end)] for end in (30, 60, 90)]


def test_very_late_row_updates_hourly_aggregate_exactly_once(feed):
    feed.deliver(
        HourlyUtilization,
        make_airborne_state(0),
        make_airborne_state(200 * SECONDS_PER_DAY),
    )
    with crash_on("upsert", "result", after=True):
        feed.deliver(HourlyUtilization, make_ground_state(3599))
    assert values(feed.deliver(HourlyUtilization)) == [
        (timestamp_at(0), None, 2, 1, 1, Decimal("50.0")),
        (timestamp_at(200 * SECONDS_PER_DAY), None, 1, 1, 0, Decimal("100.0")),
    ]


def test_late_row_does_not_overwrite_live_position(feed):
    feed.deliver(LivePositions, make_airborne_state(100, callsign="NEW"), state("b", 0))
    with crash_on("replace_days", "result"):
        feed.deliver(
            LivePositions,
            make_ground_state(50, callsign="OLD", latitude=1.0, longitude=2.0),
        )
    assert values(feed.deliver(LivePositions)) == [
        (
            "a",
            timestamp_at(50),
            timestamp_at(100),
            "NEW",
            False,
            timestamp_at(50),
            1.0,
            2.0,
            None,
        ),
        ("b", timestamp_at(0), timestamp_at(0), None, None, None, None, None, None),
    ]


def test_live_positions_rewrite_only_changed_buckets(feed):
    feed.deliver(LivePositions, *[state(str(n), 0) for n in range(40)])
    files_before = list_data_files(f"{feed.home}/result")
    assert feed.deliver(LivePositions, state("7", 60)).count() == 40
    assert (
        len(files_before) > 10
        and len(files_before - list_data_files(f"{feed.home}/result")) == 1
    )


def test_state_store_uses_configured_shuffle_partitions(spark, tmp_path):
    session = spark.newSession()
    num_partitions = spark.sparkContext.defaultParallelism + 3
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    StreamingJobHarness(session, tmp_path).deliver(
        HourlyUtilization, make_airborne_state(0)
    )
    assert (
        len(list((tmp_path / "job/checkpoint/state/0").glob("[0-9]*")))
        == num_partitions
    )


def test_late_row_reloads_only_sessions_for_affected_aircraft_and_day(
    feed, monkeypatch
):
    def record_sessions(job, sessions_df, batch_id):
        recorded_sessions.extend(values(sessions_df, "icao24", "session_start"))
        return original_method(job, sessions_df, batch_id)

    feed.deliver(
        PresenceSessions,
        *[
            state(address, day * SECONDS_PER_DAY - 60)
            for address in "ab"
            for day in range(4)
        ],
    )
    recorded_sessions = []
    original_method = PresenceSessions._touching
    monkeypatch.setattr(PresenceSessions, "_touching", record_sessions)
    assert feed.deliver(PresenceSessions, make_ground_state(60)).count() == 8
    assert recorded_sessions == [
        ("a", timestamp_at(-60)),
        ("a", timestamp_at(60)),
        ("a", timestamp_at(SECONDS_PER_DAY - 60)),
    ]


def test_drops_arbitrarily_late_duplicates_and_quarantines_invalid_rows_once(
    spark, feed
):
    with crash_on("append", "result", after=True):
        feed.deliver(
            StateDeduplicator,
            make_airborne_state(0),
            make_ground_state(0),
            make_airborne_state(200 * SECONDS_PER_DAY),
            state(None, 0),
        )
    feed.deliver(StateDeduplicator)
    result_df = feed.deliver(
        StateDeduplicator, make_ground_state(0), make_ground_state(1)
    )
    assert values(result_df, "snapshot_ts", "on_ground") == [
        (timestamp_at(0), False),
        (timestamp_at(1), True),
        (timestamp_at(200 * SECONDS_PER_DAY), False),
    ]
    assert values(get_quarantine_table(spark, feed.home).read(), "reason") == [
        ("no_address",)
    ]


def test_late_rows_insert_update_and_retract_movements_across_midnight(feed):
    def process_batch(*states):
        return values(
            feed.deliver(Movements, *states), "previous_ts", "event_ts", "movement"
        )

    assert process_batch(make_ground_state(-1000), make_airborne_state(300)) == []
    assert process_batch(make_ground_state(-600)) == [
        (timestamp_at(-600), timestamp_at(300), "takeoff")
    ]
    assert process_batch(make_airborne_state(-300)) == [
        (timestamp_at(-600), timestamp_at(-300), "takeoff")
    ]
    assert process_batch(state("a", -400)) == []


def test_ground_alert_fires_during_stop_and_is_updated_by_late_rows(feed):
    def process_batch(*states):
        return values(feed.deliver(GroundAlerts, *states), "stop_start", "alert_ts")

    assert (
        process_batch(
            make_ground_state(-900), make_ground_state(0), make_ground_state(899)
        )
        == []
    )
    assert process_batch(make_ground_state(1700), make_ground_state(2000)) == [
        (timestamp_at(-900), timestamp_at(1700))
    ]
    with crash_on("rewrite", "result"):
        process_batch(make_ground_state(-1800))
    assert process_batch() == [(timestamp_at(-1800), timestamp_at(0))]
    assert process_batch(make_airborne_state(-1)) == [
        (timestamp_at(0), timestamp_at(2000))
    ]
    assert process_batch(make_airborne_state(1000)) == []


def test_late_row_merges_sessions_and_batch_replay_is_idempotent(feed):
    assert values(
        feed.deliver(
            PresenceSessions,
            make_ground_state(-1801),
            make_ground_state(-1800),
            make_ground_state(1800),
        )
    ) == [
        ("a", timestamp_at(-1801), timestamp_at(-1800), 2, False),
        ("a", timestamp_at(1800), timestamp_at(1800), 1, False),
    ]
    with crash_on("append", "sightings"):
        feed.deliver(PresenceSessions, make_ground_state(0), make_ground_state(0))
    assert values(feed.deliver(PresenceSessions)) == [
        ("a", timestamp_at(-1801), timestamp_at(1800), 4, False)
    ]
    assert values(feed.deliver(PresenceSessions, make_airborne_state(-1800))) == [
        ("a", timestamp_at(-1801), timestamp_at(1800), 4, True)
    ]


@pytest.mark.parametrize("max_files", [None, 1, 2])
def test_ingest_orders_by_file_name_and_quarantines_empty_files_once(
    spark, tmp_path, max_files
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "landing"
    for number, name in enumerate(("First", "Second"), start=1):
        write_files(
            landing_dir,
            {
                f"etats_{number}.json": make_snapshot_json(
                    0, make_state_vector("a", origin_country=name, callsign=name)
                )
            },
        )
        os.utime(landing_dir / f"etats_{number}.json", (10**9 - number, 10**9 - number))
    for empty_file in ("etats_3.json", "etats_4.json"):
        write_files(landing_dir, {empty_file: ""})
        ingest_landing(
            str(landing_dir),
            warehouse,
            str(tmp_path / "checkpoint"),
            max_files=max_files,
        ).awaitTermination()

    assert (
        values(warehouse.aircraft(), "origin_country")
        == values(warehouse.facts(), "callsign")
        == [("First",)]
    )
    quarantined_rows = values(warehouse.quarantine.read(), "source_file", "reason")
    assert quarantined_rows == [
        ("etats_3.json", "unreadable"),
        ("etats_4.json", "unreadable"),
    ]


def test_ingest_resumes_on_plain_files_and_loads_files_with_old_mtime(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "landing"

    def ingest():
        ingest_landing(
            str(landing_dir), warehouse, str(tmp_path / "checkpoint")
        ).awaitTermination()

    first_snapshot = make_snapshot_json(
        0,
        make_state_vector("B", origin_country="First"),
        make_state_vector("b", callsign="REPEAT"),
        make_state_vector(None),
    )
    write_files(
        landing_dir,
        {
            "etats_1.json": first_snapshot,
            "etats_2.json": "{",
            "etats_3.json.tmp": make_snapshot_json(9, make_state_vector("x")),
        },
    )
    with crash_on("append", "fact_observation.parquet", after=True):
        ingest()
    ingest()

    late_snapshot = make_snapshot_json(
        -90 * SECONDS_PER_DAY,
        make_state_vector("a"),
        make_state_vector("b", origin_country="Second"),
    )
    write_files(
        landing_dir,
        {
            "etats_4.json": make_snapshot_json(
                0, make_state_vector("b", callsign="REPLAY")
            ),
            "etats_5.json": late_snapshot,
        },
    )
    os.utime(landing_dir / "etats_5.json", (10**9, 10**9))
    ingest()

    assert values(warehouse.aircraft()) == [(1, "b", "First"), (2, "a", None)]
    facts = values(warehouse.facts(), "aircraft_key", "snapshot_ts", "callsign")
    assert facts == [
        (1, timestamp_at(-90 * SECONDS_PER_DAY), None),
        (1, timestamp_at(0), None),
        (2, timestamp_at(-90 * SECONDS_PER_DAY), None),
    ]
    quarantined_rows = values(
        warehouse.quarantine.read(), "source_file", "line_no", "reason"
    )
    assert quarantined_rows == [
        ("etats_1.json", 3, "no_address"),
        ("etats_2.json", 0, "unreadable"),
    ]
