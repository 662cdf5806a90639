"""Check flight queries with no SQL equivalent against reference implementations, and pair searches on dense input."""

import itertools
import math
import random

import pytest

from skyledger.plans import traffic
from skyledger.plans.carriers import shared_callsigns
from skyledger.plans.traffic import AIRSPACE_KEY, nearby_pairs
from skyledger.queries import flights
from skyledger.queries.sql import load_statement
from skyledger.schemas import AIRCRAFT_SCHEMA, FACT_SCHEMA, TEXT, schema
from skyledger.sources.warehouse import Warehouse
from tests import brute_force
from tests.building import (
    timestamp_at,
    make_fact,
    make_dataframe,
    with_observation_keys,
    values,
    write_tables,
)
from tests.comparing import run_sql, assert_matches_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def folder(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


def links(folder: str, agg_expr: str) -> dict[tuple, int]:
    rows = run_sql(
        folder,
        f"SELECT source, target, {agg_expr} FROM ({load_statement('airfield_hops')}) GROUP BY 1, 2",
    )
    return {(tuple(source), tuple(target)): weight for source, target, weight in rows}


def count_hops_at_cell(hops: dict[tuple, int], cell: tuple, endpoint_index: int) -> int:
    return sum(count for edge, count in hops.items() if edge[endpoint_index] == cell)


def test_hub_rank_matches_reference(spark, folder):
    hops = links(folder, "count(*)")
    actual = values(flights.hub_rank(spark, folder))
    assert {row[:2]: row[4] for row in actual} == pytest.approx(
        brute_force.reference_page_rank(hops), abs=1e-10
    )
    assert all(
        row[2:4]
        == (count_hops_at_cell(hops, row[:2], 0), count_hops_at_cell(hops, row[:2], 1))
        for row in actual
    )


def test_hops_from_hub_matches_reference(spark, folder):
    hops = links(folder, "count(*)")
    hub = min(
        (source for source, _ in hops),
        key=lambda cell: (-count_hops_at_cell(hops, cell, 0), cell),
    )
    min_hops = brute_force.reference_shortest_path_costs(dict.fromkeys(hops, 1), hub)
    min_seconds = brute_force.reference_shortest_path_costs(
        links(folder, "min(seconds)"), hub
    )
    expected = sorted((*cell, min_hops[cell], min_seconds[cell]) for cell in min_hops)
    assert values(flights.hops_from_hub(spark, folder)) == expected


def test_track_simplify_matches_reference(spark, folder):
    legs = run_sql(
        folder,
        f"""SELECT icao24, min(t), list([t, latitude, longitude] ORDER BY t) FILTER (latitude + longitude IS NOT NULL)
        FROM ({load_statement("track_runs")}) WHERE NOT on_ground GROUP BY icao24, run""",
    )
    expected = [
        (*leg, *point)
        for *leg, path in legs
        for point in brute_force.reference_simplify_path(path or [], 0.02)
    ]
    rows = values(
        flights.track_simplify(spark, folder),
        "icao24",
        "leg_start",
        "snapshot_ts",
        "latitude",
        "longitude",
    )
    actual = [
        (address, start.timestamp(), time.timestamp(), *position)
        for address, start, time, *position in rows
    ]
    assert actual == sorted(expected)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Dense aircraft clusters at both poles, the antimeridian and the origin, sharing snapshots and two callsigns."""
    rng = random.Random(4)
    positions = [
        (sign * (90 - rng.random() / 5), rng.uniform(-180, 180))
        for sign in (1, -1)
        for _ in range(60)
    ]
    positions += [
        (rng.gauss(0, 0.1), rng.gauss(centre, 0.1) % 360 - 180)
        for centre in (0, 180)
        for _ in range(60)
    ]
    facts = [
        make_fact(
            key,
            seconds,
            latitude=latitude,
            longitude=longitude,
            altitude=100.0 * (key % 7),
            callsign=f"X{key % 2}",
        )
        for (key, (latitude, longitude)), seconds in itertools.product(
            enumerate(positions), (0, 0, 60)
        )
    ]
    aircraft = [(key, f"{key * 7919 % 1000:06x}") for key in range(len(positions))]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        dim_aircraft=aircraft,
        fact_observation=with_observation_keys(facts),
    )


def test_close_encounters_match_sql_at_poles_antimeridian_and_origin(spark, crowded):
    assert_matches_sql(
        flights.close_encounters(spark, crowded),
        crowded,
        load_statement("close_encounters"),
    )


@pytest.mark.parametrize(
    ("levels", "most_in_all", "most_per_key"),
    [(40, 100_000, 5000), (1, 1_124_250, 150_000)],
)
def test_nearby_pairs_bounds_total_and_per_key_comparisons(
    spark, levels, most_in_all, most_per_key
):
    dense_facts = [
        make_fact(
            n,
            0,
            icao24=str(n),
            latitude=46 + n / 1e5,
            longitude=-73.0,
            altitude=300.0 * (n % levels),
        )
        for n in range(1500)
    ]
    pairs = nearby_pairs(
        make_dataframe(spark, schema(FACT_SCHEMA, icao24=TEXT), dense_facts),
        9260.0,
        300.0,
    )
    pair_counts = [
        count
        for (count,) in values(pairs.groupBy(*AIRSPACE_KEY, "hand").count(), "count")
    ]
    assert sum(pair_counts) <= most_in_all and max(pair_counts) <= most_per_key


def make_airborne_fact(key: int | None, seconds: int = 0, **overrides) -> dict:
    return (
        make_fact(key, seconds, latitude=46.0, longitude=-73.0, altitude=5000.0)
        | overrides
    )


def make_aircraft_rows(num_aircraft: int) -> list[tuple]:
    return [(key, str(key)) for key in range(1, num_aircraft + 1)]


def test_isolated_aircraft_are_filtered_before_pairing(spark, monkeypatch):
    captured_inputs = []
    monkeypatch.setattr(
        traffic,
        "nearby_pairs",
        lambda *args: captured_inputs.append(args[0]) or nearby_pairs(*args),
    )
    facts = [
        make_airborne_fact(1),
        make_airborne_fact(2, altitude=5299.0),
        make_airborne_fact(3, altitude=5599.0),
        make_airborne_fact(4, latitude=50.0),
        make_airborne_fact(5, 60),
    ]
    encounters = traffic.close_encounters(
        make_dataframe(spark, FACT_SCHEMA, with_observation_keys(facts)),
        make_dataframe(spark, AIRCRAFT_SCHEMA, make_aircraft_rows(5)),
    )
    assert values(encounters, "icao24_a", "icao24_b") == [("1", "2")]
    assert values(captured_inputs[0], "icao24") == [("1",), ("2",)]


def test_oversized_snapshot_is_partitioned_by_aircraft_without_losing_encounters(
    spark, tmp_path
):
    facts = [
        make_airborne_fact(key, seconds, altitude=100.0 * key**2)
        for key in (1, 2, 3)
        for seconds in (0, 60)
    ]
    facts += [make_airborne_fact(3, altitude=100.0)] * traffic.MAX_SNAPSHOT_FACTS
    star = Warehouse(
        spark,
        write_tables(
            tmp_path,
            dim_aircraft=make_aircraft_rows(3),
            fact_observation=with_observation_keys(facts),
        ),
    ).star()
    candidates = values(
        traffic.find_encounter_candidates(*star, 9260.0, 400.0), "snapshot_ts", "icao24"
    )
    assert candidates == [
        (timestamp_at(0), "1"),
        (timestamp_at(0), "2"),
        (timestamp_at(0), "3"),
        (timestamp_at(60), "1"),
        (timestamp_at(60), "2"),
    ]
    encounters = traffic.close_encounters(*star, vertical_m=400.0)
    assert values(encounters) == [
        (timestamp_at(0), "1", "2", 0.0, 300.0),
        (timestamp_at(60), "1", "2", 0.0, 300.0),
    ]


@pytest.mark.parametrize(
    ("horizontal_m", "vertical_m"), [(9260, 300), (2000, 1500), (30000, 20)]
)
def test_close_encounters_match_sql_across_grid_cells_in_sparse_traffic(
    spark, tmp_path, horizontal_m, vertical_m
):
    rng = random.Random(7)
    degrees = horizontal_m / 111_000
    facts = []
    for seconds in range(1000):
        ranges = {
            "latitude": (rng.uniform(-89, 89), degrees),
            "longitude": (rng.uniform(-179, 179), 2 * degrees),
            "altitude": (rng.uniform(0, 9000), 3 * vertical_m),
        }
        for key in (1, 2, 3):
            readings = {
                name: start + rng.random() * span
                for name, (start, span) in ranges.items()
            }
            facts.append(make_fact(key, seconds, **readings))
    folder = write_tables(
        tmp_path,
        dim_aircraft=make_aircraft_rows(3),
        fact_observation=with_observation_keys(facts),
    )
    predicate = f"distance_m <= {horizontal_m} AND vertical_m < {vertical_m}"
    sql = load_statement("close_encounters").replace(
        "distance_m <= 9260 AND vertical_m < 300", predicate
    )
    encounters = traffic.close_encounters(
        *Warehouse(spark, folder).star(), horizontal_m, vertical_m
    )
    assert_matches_sql(encounters, folder, sql)


def test_close_encounters_handle_invalid_and_duplicate_rows(spark, tmp_path):
    # The invalid readings and keys are synthetic.
    invalid_readings = [
        {name: None} for name in ("on_ground", "latitude", "longitude", "altitude")
    ]
    invalid_readings += [
        {name: value}
        for name in ("latitude", "altitude")
        for value in (math.nan, math.inf, -math.inf)
    ]
    invalid_readings += [{"on_ground": True}]
    conflicting_facts = [
        row
        for key, overrides in enumerate(invalid_readings, start=3)
        for row in (make_airborne_fact(key, **overrides), make_airborne_fact(key))
    ]
    invalid_key_facts = [
        make_airborne_fact(None),
        make_airborne_fact(99),
        make_airborne_fact(1, snapshot_ts=None),
        make_airborne_fact(2, snapshot_ts=None),
    ]
    facts = with_observation_keys(
        [
            make_airborne_fact(1),
            make_airborne_fact(2),
            *conflicting_facts,
            *invalid_key_facts,
            make_airborne_fact(1, 60),
            make_airborne_fact(99, 60),
            make_airborne_fact(20, 120),
        ]
    )
    folder = write_tables(
        tmp_path,
        dim_aircraft=[*make_aircraft_rows(20), (20, "twin")],
        fact_observation=facts * 2,
    )
    encounters = flights.close_encounters(spark, folder)
    assert values(encounters) == [
        (timestamp_at(0), "1", "2", 0.0, 0.0),
        (timestamp_at(120), "20", "twin", 0.0, 0.0),
    ]


def test_shared_callsigns_match_sql_when_large_groups_are_split(spark, crowded):
    pairs = shared_callsigns(*Warehouse(spark, crowded).star(), senders_per_task=16)
    assert_matches_sql(pairs, crowded, load_statement("shared_callsigns"))


@pytest.mark.parametrize(
    "resolutions", [(8,), (16, 1, 4), (2, 3, 12), (1, 2, 3, 4, 12)]
)
def test_density_counts_distinct_aircraft_per_cell_at_any_resolution(
    spark, tmp_path, resolutions
):
    rng = random.Random(9)
    facts = [
        make_airborne_fact(
            n % 40, n, latitude=rng.uniform(-1, 1), longitude=rng.uniform(-1, 1)
        )
        for n in range(2000)
    ]
    folder = write_tables(tmp_path, fact_observation=with_observation_keys(facts))
    sql = load_statement("traffic_density").replace(
        "[1, 4, 16]", str(list(resolutions))
    )
    assert_matches_sql(
        traffic.compute_traffic_density(Warehouse(spark, folder).facts(), resolutions),
        folder,
        sql,
    )


def test_density_handles_invalid_and_duplicate_rows(spark):
    # The invalid readings and keys are synthetic.
    null_key_facts = [
        make_airborne_fact(None),
        make_airborne_fact(None, latitude=0.0, on_ground=None),
    ]
    out_of_range_facts = [
        make_airborne_fact(1, latitude=math.inf, longitude=longitude)
        for longitude in (0.1, 0.9, 1.1)
    ]
    facts = with_observation_keys(
        [
            make_airborne_fact(1, altitude=None),
            make_airborne_fact(2, latitude=None),
            make_airborne_fact(3, longitude=None),
            *null_key_facts,
            *out_of_range_facts,
        ]
    )
    assert values(
        traffic.compute_traffic_density(
            make_dataframe(spark, FACT_SCHEMA, facts * 2), (1, 2)
        )
    ) == [
        (1, None, 0, 4, 4, 1, 5000.0),
        (1, None, 1, 2, 2, 1, 5000.0),
        (1, 0, -73, 2, 0, 0, None),
        (1, 46, -73, 4, 4, 1, 5000.0),
        (2, None, 0, 2, 2, 1, 5000.0),
        (2, None, 1, 2, 2, 1, 5000.0),
        (2, None, 2, 2, 2, 1, 5000.0),
        (2, 0, -146, 2, 0, 0, None),
        (2, 92, -146, 4, 4, 1, 5000.0),
    ]
