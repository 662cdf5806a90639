"""Test detection of corridors, anomalies and shared addresses on synthetic flights with known ground truth."""

import itertools
import math
import random
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from skyledger.functions.geo import AXES, from_ecef
from skyledger.models import shared_address
from skyledger.plans.shapes import flight_paths, get_waypoint
from skyledger.plans.tracks import detect_jumps, get_leg_points, compute_leg_metrics
from skyledger.queries import models
from skyledger.sources.warehouse import Warehouse
from tests.building import (
    SECONDS_PER_DAY,
    make_fact,
    with_observation_keys,
    collect_records,
    values,
    write_tables,
)
from tests.comparing import run_sql
from tests.explaining import get_plan_operators

WEST, EAST = (46.1, -76.1), (46.1, -70.1)


def make_flight(
    key: int, start=WEST, end=EAST, bow=0.0, speed=150.0, altitude=8000.0
) -> list[dict]:
    """Generate a slightly noisy one-hour flight that spans midnight and curves north by `bow` degrees."""
    rng = random.Random(key)
    points = []
    for step in range(13):
        progress = step / 12
        latitude = (
            start[0]
            + (end[0] - start[0]) * progress
            + bow * math.sin(math.pi * progress)
            + rng.gauss(0, 0.01)
        )
        longitude = (
            start[1] + (end[1] - start[1]) * progress + rng.gauss(0, 0.01) + 180
        ) % 360 - 180
        readings = {
            "ground_speed": rng.gauss(speed, 4),
            "altitude": rng.gauss(altitude, 50),
        }
        points.append(
            make_fact(
                key,
                300 * step - 1500,
                latitude=latitude,
                longitude=longitude,
                **readings
            )
        )
    return points


def write_flight_tables(tmp_path, flights: list[list[dict]], registry=()) -> str:
    facts = with_observation_keys(itertools.chain(*flights))
    aircraft = [(key, str(key)) for key in {row["aircraft_key"] for row in facts}]
    return write_tables(
        tmp_path, fact_observation=facts, dim_aircraft=aircraft, dim_registry=registry
    )


def test_paths_cover_all_points_of_long_and_short_flights(spark, tmp_path):
    def make_zigzag_flight(key: int, num_points: int) -> list[dict]:
        return [
            make_fact(
                key, 120 * n - 9000, latitude=46 + n % 2 / 10, longitude=-76 + n / 20
            )
            for n in range(num_points)
        ]

    short_flight = [
        make_fact(3, seconds, latitude=46.0, longitude=longitude)
        for seconds, longitude in ((-10, -76.0), (20, -75.94))
    ]
    flight_with_position_gap = [
        row | {"latitude": None} if 700 < n < 1600 else row
        for n, row in enumerate(make_zigzag_flight(2, 2500))
    ]
    flights = [make_zigzag_flight(1, 301), flight_with_position_gap, short_flight]
    facts_df = Warehouse(spark, write_flight_tables(tmp_path, flights)).facts()

    paths_df = flight_paths(get_leg_points(facts_df, *AXES)).withColumn(
        "end", from_ecef(get_waypoint("path", -1))
    )
    actual = collect_records(paths_df.orderBy("aircraft_key"))
    leg_distances = values(compute_leg_metrics(facts_df), "aircraft_key", "distance_m")
    assert [row["length_m"] for row in actual] == pytest.approx(
        [distance_m for _, distance_m in leg_distances], abs=1
    )
    assert [row["end"] for row in actual] == [
        pytest.approx({axis: leg[-1][axis] for axis in AXES}, abs=1e-4)
        for leg in flights
    ]


def test_corridors_differ_by_shape_and_direction(spark, tmp_path):
    keys = itertools.count()
    shape_by_flight_count = {
        9: {},
        7: {"bow": 1.5},
        5: {"start": EAST, "end": WEST},
        4: {"start": (10.1, 178.1), "end": (10.1, 183.1)},
        1: {"bow": -2.0},
    }
    flights = [
        make_flight(next(keys), **shape)
        for count, shape in shape_by_flight_count.items()
        for _ in range(count)
    ]
    flights[0][4] |= {"latitude": 0.0, "longitude": 0.0}
    flights[1][6] |= {"latitude": None}
    flights.append([make_fact(next(keys), 0)])

    unclustered, *corridors = collect_records(
        models.air_corridors(spark, write_flight_tables(tmp_path, flights)).orderBy(
            "corridor_no"
        )
    )
    assert (
        unclustered["corridor_no"],
        unclustered["legs"],
        unclustered["centre_line"],
    ) == (None, 2, None)
    traffic = [(row["corridor_no"], row["legs"], row["aircraft"]) for row in corridors]
    assert traffic == [(1, 9, 9), (2, 7, 7), (3, 5, 5), (4, 4, 4)]
    assert all(row["spread_m"] < 5000 for row in corridors)
    centre_lines = [
        [float(number) for number in re.findall(r"-?[\d.]+", row["centre_line"])]
        for row in corridors
    ]
    assert [line[8:10] for line in centre_lines] == [
        pytest.approx(midpoint, abs=0.05)
        for midpoint in ([-73.1, 46.1], [-73.1, 47.6], [-73.1, 46.1], [-179.4, 10.1])
    ]


def test_flags_injected_anomalies_with_reason(spark, tmp_path):
    flights = [make_flight(key) for key in range(30)] + [
        make_flight(key, speed=60.0, altitude=900.0) for key in range(30, 45)
    ]
    flights += [
        make_flight(100, bow=1.0),
        make_flight(101, speed=60.0),
        make_flight(102, altitude=900.0),
        [make_fact(103, 0)],
    ]
    flights[0][4] |= {
        "latitude": 0.0,
        "longitude": 0.0,
        "ground_speed": 1700.0,
        "altitude": 36000.0,
    }
    registry = [
        (str(key), None, "Maker", "Slow" if 30 <= key < 45 else "Fast", "Aeroplane")
        for key in range(104)
    ]

    scored_df = models.anomalous_flights(
        spark, write_flight_tables(tmp_path, flights, registry)
    )
    rows = values(scored_df, "is_anomalous", "icao24", "reason")
    assert [row[1:] for row in rows if row[0]] == [
        ("100", "path"),
        ("101", "speed"),
        ("102", "altitude"),
    ]
    assert len(rows) == len(flights)
    assert (False, "103", None) in rows


def test_interleaved_transponders_are_separated_across_days(spark, tmp_path):
    def make_circling_fact(key: int, seconds: int, base_latitude: float) -> dict:
        angle = seconds / 3000
        return make_fact(
            key,
            seconds,
            callsign="ACA1",
            latitude=base_latitude + math.sin(angle) / 2,
            longitude=-70 + math.cos(angle),
        )

    shared_track = [
        make_circling_fact(1, seconds, (45, 55, 65)[n % 3])
        for n, seconds in enumerate(range(0, 2 * SECONDS_PER_DAY, 150))
    ]
    single_aircraft_track = [
        make_circling_fact(2, seconds, 50) for seconds in range(0, SECONDS_PER_DAY, 300)
    ]
    for track in (shared_track, single_aircraft_track):
        track[100] |= {"latitude": 0.0, "longitude": 0.0}

    points_df = models.split_shared_address(
        spark, write_flight_tables(tmp_path, [shared_track, single_aircraft_track])
    )
    actual = values(points_df, "icao24", "track_no", "latitude")
    assert len(actual) == len(shared_track)
    track_latitudes = {
        (address, track_no, 5 * round(latitude / 5))
        for address, track_no, latitude in actual
    }
    assert track_latitudes == {("1", None, 0), ("1", 1, 45), ("1", 2, 55), ("1", 3, 65)}


def test_carriers_disambiguate_tracks_after_gaps_but_do_not_imply_shared_address(
    spark, tmp_path
):
    def make_tracklets(key: int, *specs: tuple[int, str, float]) -> list[dict]:
        return [
            make_fact(
                key,
                start + offset,
                callsign=callsign,
                latitude=latitude,
                longitude=-70.0,
            )
            for start, callsign, latitude in specs
            for offset in (0, 100)
        ]

    shared_track = make_tracklets(
        1,
        (0, "ACA1", 45),
        (200, "WJA1", 55),
        (SECONDS_PER_DAY, "ACA2", 55),
        (2 * SECONDS_PER_DAY, "JZA1", 55),
    )
    leased_aircraft_track = make_tracklets(
        2, (0, "ACA1", 45), (5000, "WJA1", 45), (10000, "ACA1", 45)
    )
    points_df = models.split_shared_address(
        spark, write_flight_tables(tmp_path, [shared_track, leased_aircraft_track])
    )
    tracks = set(values(points_df, "icao24", "callsign", "track_no"))
    assert tracks == {
        ("1", "ACA1", 1),
        ("1", "ACA2", 1),
        ("1", "WJA1", 2),
        ("1", "JZA1", 3),
    }


def test_separates_simultaneous_transponders_and_ignores_position_outliers(
    spark, tmp_path
):
    northern_flight = make_flight(1, start=(56.1, -76.1), end=(56.1, -70.1))
    null_island_flight = make_flight(2)
    outlier_flight = make_flight(3)
    for step in (5, 6):
        null_island_flight[step] |= {"latitude": 0.0, "longitude": 0.0}
        outlier_flight[step] |= {"latitude": 12.0, "longitude": 34.0}
    duplicate_timestamp_flight = [
        *make_flight(4),
        make_flight(4)[6] | {"latitude": 46.2},
    ]
    warehouse_dir = write_flight_tables(
        tmp_path,
        [
            make_flight(1),
            northern_flight,
            northern_flight,
            null_island_flight,
            outlier_flight,
            duplicate_timestamp_flight,
        ],
    )
    points_df = models.split_shared_address(spark, warehouse_dir).withColumn(
        "home", F.round("latitude")
    )
    assert (
        values(points_df, "icao24", "track_no", "home")
        == [("1", 1, 46)] * 13 + [("1", 2, 56)] * 13
    )


def test_links_best_matching_tracklets_without_sorting_all_pairs(spark):
    # One case per address: (1) a matching callsign takes priority over a closer start; (2) ties resolve to the lowest
    # node ID, even if that node prefers another predecessor; (3) a new callsign is accepted if the old one is out of range.
    fixes = {
        1: [(1, 0, 0.0, "A"), (2, 10, 0.0, "B"), (3, 200, 0.1, "A")],
        2: [
            (4, 0, 0.0, "A"),
            (5, 100, 0.25, "B"),
            (6, 100, -0.25, "B"),
            (7, 50, 0.28, "B"),
        ],
        3: [(8, 0, 0.0, "A"), (9, 10, 2.0, "A"), (10, 100, 0.1, "B")],
    }
    rows = [
        (key, *row) for key, aircraft_fixes in fixes.items() for row in aircraft_fixes
    ]
    points_df = spark.createDataFrame(
        rows,
        "aircraft_key long, node long, second long, longitude double, callsign string",
    )
    fix_col = struct("second", lit(45.0).alias("latitude"), "longitude")
    tracklets_df = shared_address.materialize(
        shared_address._aggregate_tracklets(points_df.withColumn("fix", fix_col))
    )
    with mock.patch.object(
        shared_address, "materialize", wraps=shared_address.materialize
    ) as materialize_spy:
        assert values(shared_address._link_by_proximity(tracklets_df)) == [
            (1, 3),
            (7, 5),
            (8, 10),
        ]
    operators = {
        op
        for call in materialize_spy.call_args_list
        for op in get_plan_operators(call.args[0])
    }
    assert "HashAggregate" in operators
    assert not operators & {"SortAggregate", "ObjectHashAggregate", "Window"}


def test_separated_tracks_have_no_position_jumps(spark, medium_tables):
    points_df = models.split_shared_address(spark, medium_tables)
    tracks_df = points_df.filter("track_no IS NOT NULL").withColumn(
        "aircraft_key", xxhash64("icao24", "track_no")
    )
    assert detect_jumps(tracks_df).count() == 0
    [(expected,)] = run_sql(
        medium_tables,
        """SELECT count(DISTINCT (snapshot_ts, latitude, longitude))
        FROM fact_observation JOIN dim_aircraft USING (aircraft_key) WHERE icao24 = 'c00001'""",
    )
    assert points_df.filter("icao24 = 'c00001'").count() == expected
    assert tracks_df.count() > 0.98 * points_df.count()
