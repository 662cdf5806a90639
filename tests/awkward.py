"""A small synthetic dataset with deliberately malformed records that covers the queries' edge cases.

It includes gaps at and just above each threshold, multi-day runs, positions at a pole and on the antimeridian,
partially null coordinates, conflicting duplicates, orphaned facts and keys that exceed 32 bits.
"""

import itertools
import random
from datetime import date
from pathlib import Path

from tests.building import (
    SECONDS_PER_DAY,
    make_export_csv,
    make_export_line,
    make_fact,
    make_snapshot_json,
    state,
    make_state_vector,
    write_tables,
)

AIRCRAFT = [
    (1, "c00001", "Canada"),
    (2, "c06a69", "Canada"),
    (5, "c044a9", "Canada"),
    (7, "c08951", "Canada"),
    (8, "c00000", "Canada"),
    (9, "c00003", "Canada"),
    (11, "408120", "Canada "),
    (12, "C06A35", "Canada"),
    (2**33, "c00002", None),
    (2**33 + 4, "a00001", "Île, du Nord"),
    (2**40, "ffffff", "Nowhere"),
]
ORPHAN_KEY = 99

GAPS = [1, 60, 299, 300, 300, 300, 600, 600, 601, 899, 900, 900, 901, 1800, 1801]
PLACES = [
    (45.5, -73.5),
    (45.52, -73.48),
    (46, -73),
    (89.99, 10),
    (89.99, -170),
    (-10, 179.99),
    (-10, -179.99),
]
ALTITUDES = [None, -1.0, 0.0, 700.0, 1000.0, 1000.01, 1000.25, 20000.0, 20000.01]
CALLSIGNS = [
    None,
    "ACA1",
    "ACA2",
    "WJA7",
    "WJA7X",
    "aca1",
    "CGOHS",
    "CFAAA",
    "AC",
    "",
    "NULL",
    "ÉCO1",
    "JZA3\n",
]


def generate_poll_times(rng: random.Random) -> list[int]:
    """Generate irregular poll times, followed by three days of continuous polling and a few isolated polls."""
    irregular = list(
        itertools.accumulate(rng.choices(GAPS, k=220), initial=-2 * SECONDS_PER_DAY)
    )
    continuous = range(-900, 3 * SECONDS_PER_DAY + 901, 900)
    isolated = itertools.accumulate(
        [21600, 21601, 21600, 9 * SECONDS_PER_DAY, 300, 20 * SECONDS_PER_DAY],
        initial=4 * SECONDS_PER_DAY - 300,
    )
    return sorted({*irregular, *continuous, *isolated})


def generate_readings(
    rng: random.Random,
    poll_times: list[int],
    report_prob: float,
    transition_prob: float,
    on_ground: bool | None,
):
    position, callsign = rng.choice(PLACES), rng.choice(CALLSIGNS)
    for seconds in poll_times:
        if rng.random() < transition_prob:
            on_ground = rng.choice([True, True, False, False, None])
        if rng.random() < 0.15:
            position, callsign = rng.choice(PLACES), rng.choice(CALLSIGNS)
        if rng.random() < report_prob:
            # Latitude is null throughout the second day of continuous polling, so some runs must be measured across it.
            coord_mask = [
                rng.random() < 0.9
                and not SECONDS_PER_DAY <= seconds < 2 * SECONDS_PER_DAY,
                rng.random() < 0.9,
            ]
            latitude, longitude = (
                round(x - rng.random() / 200, 4) if is_present else None
                for x, is_present in zip(position, coord_mask)
            )
            common_fields = {
                "callsign": callsign,
                "latitude": latitude,
                "longitude": longitude,
                "on_ground": on_ground,
            }
            yield seconds, rng.choice(ALTITUDES), {
                **common_fields,
                "ground_speed": rng.choice([None, 0.0, 0.05, 120.25]),
            }


def facts(rng: random.Random, poll_times: list[int]) -> list[dict]:
    profiles = {
        key: (0.7, 0.3, False)
        for key in [*(row[0] for row in AIRCRAFT[:-1]), ORPHAN_KEY]
    }
    profiles |= {1: (1.0, 0.0, False), 2: (1.0, 0.0, True), 5: (1.0, 0.2, True)}
    rows = [
        make_fact(key, seconds, altitude=altitude, **common_fields)
        for key, profile in profiles.items()
        for seconds, altitude, common_fields in generate_readings(
            rng, poll_times, *profile
        )
    ]
    rows += rng.sample(rows, 60) + [
        {**row, "callsign": "ACA9", "altitude": None} for row in rng.sample(rows, 60)
    ]
    rng.shuffle(rows)
    return [
        {**row, "observation_key": 2**32 + 3 * index} for index, row in enumerate(rows)
    ]


def staged(rng: random.Random, poll_times: list[int]) -> list[dict]:
    poll_times = sorted(
        {*poll_times[::2], *(seconds + rng.choice([0, 0, 7]) for seconds in poll_times)}
    )
    arrival_order = {
        time: index if rng.random() < 0.8 else rng.randrange(len(poll_times))
        for index, time in enumerate(poll_times)
    }
    profiles = {
        "c00001": (1.0, 0.2, False),
        "c06a69": (1.0, 0.0, True),
        "b00001": (0.8, 0.3, True),
        "B00001": (0.1, 0.3, True),
        " c06a69": (0.05, 0.3, True),
        "much-too-long": (0.05, 0.3, True),
        None: (0.05, 0.3, True),
    }
    rows = []
    for icao24, profile in profiles.items():
        for seconds, altitude, common_fields in generate_readings(
            rng, poll_times, *profile
        ):
            country = rng.choice(["Canada", "Canada", "CANADA", "", None, "x" * 101])
            time = None if rng.random() < 0.01 else seconds
            source_file = f"etats_{arrival_order[seconds]:04d}.csv"
            rows.append(
                state(
                    icao24,
                    time,
                    source_file,
                    len(rows),
                    origin_country=country,
                    baro_altitude=altitude,
                    **common_fields,
                )
            )
    for row in rng.sample(rows, 40):
        row |= {
            "time_position": 1761955200
            + rng.randrange(-SECONDS_PER_DAY, SECONDS_PER_DAY),
            "position_source": rng.randrange(4),
        }
    replayed = [
        {**row, "source_file": "etats_9999.csv", "on_ground": None}
        for row in rng.sample(rows, 50)
    ]
    return rows + rng.sample(rows, 30) + replayed


def raw_snapshots() -> dict[str, str | None]:
    countries = ["", "Nowhere", None]
    duplicate_vectors = [
        make_state_vector(
            f"A0000{n % 3}", origin_country=countries[n % 3], on_ground=n % 2 == 0
        )
        for n in range(18)
    ]
    malformed_vector = [
        *make_state_vector("b00002", latitude="unknown", on_ground="no idea"),
        3,
    ]
    long_callsign_vector = make_state_vector(
        "b00001", callsign="x" * 21, origin_country='a,"b\nc'
    )
    return {
        "etats_01.json": make_snapshot_json(
            0,
            make_state_vector(
                "C06A69", callsign="\u00a0ACA1\t ", origin_country="Elsewhere"
            ),
            *duplicate_vectors,
        ),
        "etats_02.json": make_snapshot_json(
            0,
            make_state_vector(
                "408120", callsign="00000000", time_position=5, sensors=[1, 2]
            ),
            *duplicate_vectors,
        ),
        "etats_03.json": make_snapshot_json(
            -40 * SECONDS_PER_DAY, ["b00001"], [], malformed_vector
        ),
        "etats_04.json": make_snapshot_json(
            7, make_state_vector(""), make_state_vector(None), long_callsign_vector
        ),
        "etats_05.json": make_snapshot_json(9),
        "etats_06.json": '{"time": 5}',
        "etats_07.json": '{"time": 5, "states": null}',
        "etats_08.json": '{"time": 5, "states": "unavailable"}',
        "etats_08a.json": '{"time": 5, "states": ""}',
        "etats_09.json": '{"time": 5, "states": [["c00001"], null]}',
        "etats_10.json": '{"time": 5, "states": [["c00001"], 7]}',
        "etats_11.json": '{"states": [["c00001"]], "time": "5"}',
        "etats_12.json": '{"time": 5.5, "states": [["c00001"]]}',
        "etats_13.json": '{"states": {"a": 1}, "time": 5}',
        "etats_14.json": '{"time": 5, "states": [["c00001"]]',
        "etats_15.json": '{"time": 5, "states": [["c00001"]]} and more',
        "etats_16.json": '[{"time": 5, "states": [["c00001"]]}]',
        "etats_17.json": "{'time': 5}",
        "etats_18.json": "null",
        "etats_19.json": "",
        "etats_20.json": None,
        "etats_21.json": '{"time": [5], "states": [["c00001"]]}',
        "etats_22.json": '{\n "states": [["b00003"]],\r\n "note": {"time": 1},\n "time": 1761955260\n}\n',
        "etats_23.json": '{"time": null, "states": [["C00001", "  ", "Canada"], ["408120", " ACA1 "]]}',
        "ETATS_24.json": make_snapshot_json(60, make_state_vector("b00009")),
        "etats_25.json.tmp": make_snapshot_json(60, make_state_vector("b00009")),
    }


def state_exports() -> dict[str, str | None]:
    line = make_export_line(
        "b00001",
        0,
        callsign="NULL",
        origin_country='"Île, ""du"" Nord"',
        time_position="17.0",
    )
    return {
        "etats_01.csv": make_export_csv(
            line,
            "",
            line,
            line + ",extra",
            "b00002,short",
            make_export_line("", 5),
            ending="\r\n",
        ),
        "etats_02.csv": make_export_csv(
            make_export_line(
                "b00001",
                60,
                origin_country="Later",
                on_ground="True",
                latitude="unknown",
            ),
            make_export_line(
                "408120",
                60,
                callsign="00000000",
                on_ground="False",
                snapshot_ts="2025-11-01 02:00:00+02:00",
            ),
            make_export_line(" c00001", 60, callsign=" A ", snapshot_ts="unknown"),
            make_export_line("#00001", 60, callsign="x" * 21),
        ).rstrip(),
        "etats_03.csv": make_export_csv(),
        "etats_03a.csv": make_export_csv(" "),
        "etats_04.csv": None,
        "etats_05.csv.tmp": make_export_csv(line),
    }


def registry_lines() -> list[tuple]:
    def make_line(
        mark: str,
        manufacturer: str = "Aéro, Ltée",
        model: str = '007 ""Mk""',
        category: str = "Glider",
    ) -> str:
        return f'"{mark}",,,"{manufacturer}","{model}",,,,,,"{category}",,'

    extracts = {
        date(2025, 10, 31): [
            make_line("FAAA"),
            make_line("\u00a0c-gohs\t", " ", ""),
            make_line("GOHS"),
            make_line("GAAA"),
            '"FAAB"',
        ],
        date(2025, 11, 2): [
            make_line("C-FAAA"),
            make_line("GOHS", "x" * 61),
            make_line("GOHS", "Second"),
            make_line("G-AAA"),
            "",
        ],
        date(2025, 11, 3): ["End of extract: 0 records"],
        date(2025, 11, 4): [
            make_line("FAAA"),
            make_line("GAAA") + ',"more"',
            make_line("faab", category="Balloon"),
            make_line(""),
        ],
    }
    return [
        (extract_date, line_no, line.encode("latin-1"))
        for extract_date, lines in extracts.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    poll_times = generate_poll_times(rng)
    addresses = [
        None,
        "",
        "c06a69",
        " 0XC06A69\n",
        "+c0_6a69",
        "c0__6a69",
        "-c06a69",
        "000c06a69",
        "c08951",
        "c0" * 12,
    ]
    marks = [
        None,
        "",
        "GOHS",
        "c-gohs",
        "CG-OHS",
        " C-GOHS",
        "G-OHS",
        "\u00a0FAAA\n",
        "IABC",
    ]
    write_tables(
        data_dir,
        dim_aircraft=AIRCRAFT,
        fact_observation=facts(rng, poll_times),
        staged_states=staged(rng, poll_times),
        raw_snapshots=raw_snapshots().items(),
        state_exports=state_exports().items(),
        registry_lines=registry_lines(),
        identifier_pairs=[
            (n, *pair) for n, pair in enumerate(itertools.product(addresses, marks))
        ],
        dim_registry=[
            ("c00001", "FAAA", "Aéro, Ltée", '007 "Mk"', "Glider"),
            ("c06a69", "GOHS", "Aéro, Ltée", '007 "Mk"', "Glider"),
            ("c044a9", "gaaa", "Aéro, Ltée", '007 "Mk"', None),
            ("c00002", None, None, "", "Balloon"),
            ("c00777", None, None, None, None),
        ],
    )
