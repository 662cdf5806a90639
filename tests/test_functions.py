import itertools
import math
import string
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from skyledger.functions import callsigns, flying, geo, marks, rounding, text, times
from skyledger.functions.parsing import parse_as
from skyledger.schemas import DOUBLE, BOOLEAN, TIMESTAMP, INT, LONG, TEXT, schema
from tests.building import (
    SECONDS_PER_DAY,
    timestamp_at,
    make_dataframe,
    collect_records,
    values,
)


def evaluate_column_function(spark, function, data_type, inputs) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    df = make_dataframe(spark, schema(given=data_type), [(value,) for value in inputs])
    return {
        row["given"]: row["result"]
        for row in collect_records(df.withColumn("result", function(col("given"))))
    }


def assert_column_function_results(spark, function, data_type, expected: dict) -> None:
    assert evaluate_column_function(spark, function, data_type, expected) == expected


def test_all_marks_map_to_consecutive_addresses_and_round_trip(spark):
    all_marks = [
        "".join(letters)
        for letters in itertools.product("FG", *[string.ascii_uppercase] * 3)
    ]
    addresses = {
        mark: f"{0xC00001 + offset:06x}" for offset, mark in enumerate(all_marks)
    }
    assert_column_function_results(spark, marks.mark_to_address, TEXT, addresses)
    assert_column_function_results(
        spark,
        marks.address_to_mark,
        TEXT,
        {address: mark for mark, address in addresses.items()},
    )


def test_mark_to_address_normalizes_and_validates_input(spark):
    valid = [
        "c-gohs",
        "CGOHS",
        "CG-OHS",
        "C GOHS",
        " GOHS ",
        "GOHS\n",
        "\u00a0gohs",
        "C--GO-HS-",
        "gohſ",
    ]
    invalid = [
        " C-GOHS",
        "G-OHS",
        "C–GOHS",
        "IABC",
        "ABC",
        "GOH1",
        "GOHSS",
        "GO HS",
        "CCGOHS",
        "GÖHS",
        "",
        None,
    ]
    assert_column_function_results(
        spark,
        marks.mark_to_address,
        TEXT,
        dict.fromkeys(valid, "c06a69") | dict.fromkeys(invalid),
    )


def test_address_to_mark_normalizes_and_validates_input(spark):
    valid = [
        "C06A69",
        "0xc06a69",
        "+0XC06A69",
        " c06a69\n",
        "c0_6a_69",
        "0" * 40 + "c06a69",
        "0_c06a69",
        "\xa0c06a69",
    ]
    invalid = [
        "c00000",
        "c08951",
        "c06a69zz",
        "-c06a69",
        "c0__6a69",
        "_c06a69",
        "c06a69_",
        "0x_c06a69",
        "1c06a69",
    ]
    invalid += ["c06a69" * 4, "0x", "0", "c0 6a69", "0x+c06a69", "", None]
    assert_column_function_results(
        spark,
        marks.address_to_mark,
        TEXT,
        dict.fromkeys(valid, "GOHS") | dict.fromkeys(invalid),
    )


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    expected = {
        "\t\u00a0a b\u3000\r\n": "a b",
        " \u2003": "",
        "\u200ba": "\u200ba",
        "à": "à",
        None: None,
    }
    assert_column_function_results(spark, text.strip, TEXT, expected)


def test_callsigns(spark):
    assert_column_function_results(
        spark,
        callsigns.normalize_callsign,
        TEXT,
        {"aca1\u00a0 ": "aca1", "    ": None, None: None},
    )
    assert_column_function_results(
        spark,
        callsigns.callsign_or_unknown,
        TEXT,
        {"ACA1 ": "ACA1", " ": "(inconnu)", None: "(inconnu)"},
    )
    assert_column_function_results(
        spark, callsigns.callsign_prefix, TEXT, {"ÉCOLE2": "ÉCO", "7": "7", None: None}
    )
    assert_column_function_results(
        spark,
        callsigns.airline_name,
        TEXT,
        {"ACA": "Air Canada", "aca": "aca", None: None},
    )
    assert_column_function_results(
        spark,
        callsigns.is_flight_number,
        TEXT,
        {"ACA12": True, "ACA12\n": False, "ACA1X": False, "ACA": False},
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            DOUBLE,
            {
                "-1.5": -1.5,
                "1e3": 1000.0,
                " 2 ": 2.0,
                "NaN": None,
                "NaN ": None,
                "inf": None,
                "1e999": None,
            },
        ),
        (
            DOUBLE,
            {
                "5d": None,
                "unknown": None,
                "true": None,
                "1,5": None,
                "": None,
                None: None,
            },
        ),
        (
            LONG,
            {
                "12": 12,
                "12.0": 12,
                "1.2E1": 12,
                "12.5": None,
                "9007199254740993": 9007199254740993,
                "1e30": None,
            },
        ),
        (INT, {"3.0": 3, "3000000000": None, "unknown": None}),
        (BOOLEAN, {"True": True, "false": False, "yes": None, "0": None}),
        (
            TIMESTAMP,
            {
                "2025-11-01 02:00:05+02:00": timestamp_at(5),
                "2025-11-01T00:00:05Z": timestamp_at(5),
                "2025-11-01 00:00:05": None,
            },
        ),
        (TIMESTAMP, {"2025": None, "2025-13-01 00:00:00+00:00": None, "now": None}),
    ],
)
def test_unparseable_text_becomes_null(spark, kind, expected):
    assert_column_function_results(
        spark, lambda column: parse_as(column, kind), TEXT, expected
    )


def test_percentages_round_half_away_from_zero(spark):
    expected = {
        1: Decimal("6.3"),
        -1: Decimal("-6.3"),
        3: Decimal("18.8"),
        0: Decimal(0),
        16: Decimal(100),
    }
    assert_column_function_results(
        spark, lambda numerator: rounding.percent(numerator, lit(16)), LONG, expected
    )
    assert_column_function_results(
        spark,
        lambda denominator: rounding.percent(lit(0), denominator),
        LONG,
        {0: None, None: None},
    )


@pytest.mark.parametrize(
    ("numbers", "mean"),
    [
        ([0.1, 0.2, None], "0.2"),
        ([-0.1, -0.2], "-0.2"),
        ([1.15], "1.2"),
        ([0.0499996], "0.1"),
        ([0.0499994], "0.0"),
        ([1e11, 0.15, -1e11], "0.1"),
        ([None], None),
    ],
)
def test_means_are_exact_before_rounding(spark, numbers, mean):
    df = make_dataframe(spark, schema(x=DOUBLE), [(number,) for number in numbers])
    assert values(df.agg(rounding.rounded_mean("x"))) == [(mean and Decimal(mean),)]


@pytest.mark.parametrize(
    ("extremes", "mean"),
    [
        ([1e13], "100000100.0"),
        ([-3e13, 5], "-299999900.0"),
        ([1e300, -1e300], "100.0"),
        ([1e300], None),
    ],
)
def test_means_include_extreme_values(spark, extremes, mean):
    base_df = spark.range(100_000 - len(extremes)).selectExpr("100D AS x")
    df = base_df.union(
        make_dataframe(spark, schema(x=DOUBLE), [(number,) for number in extremes])
    )
    assert values(df.agg(rounding.rounded_mean("x"))) == [(mean and Decimal(mean),)]


def test_altitude_bands_include_only_upper_bound(spark):
    expected = {
        -1.0: None,
        0.0: None,
        1000.0: "0-1k",
        1000.01: "1-3k",
        20000.0: "12k+",
        20000.01: None,
        None: None,
    }
    assert_column_function_results(spark, flying.altitude_band, DOUBLE, expected)


def test_date_functions_use_utc_regardless_of_session_timezone(spark):
    assert_column_function_results(
        spark,
        times.utc_date,
        TIMESTAMP,
        {
            timestamp_at(-1): date(2025, 10, 31),
            timestamp_at(SECONDS_PER_DAY - 1): date(2025, 11, 1),
            None: None,
        },
    )
    assert_column_function_results(
        spark,
        times.week_start,
        TIMESTAMP,
        {
            timestamp_at(2 * SECONDS_PER_DAY - 1): date(2025, 10, 27),
            timestamp_at(2 * SECONDS_PER_DAY): date(2025, 11, 3),
        },
    )
    assert_column_function_results(
        spark,
        lambda time: times.format_utc_timestamp(time, times.SERIES_LABEL_FORMAT),
        TIMESTAMP,
        {timestamp_at(-1): "31/10 23:59", None: None},
    )
    assert_column_function_results(
        spark, times.from_epoch, LONG, {1761955200: timestamp_at(0), 2**62: None}
    )


def test_local_time_handles_dst_fall_back(spark):
    expected = {
        timestamp_at(SECONDS_PER_DAY + utc * 3600): local
        for utc, local in {5: 1, 6: 1, 7: 2}.items()
    }
    assert_column_function_results(spark, times.local_hour, TIMESTAMP, expected)
    assert_column_function_results(
        spark,
        times.local_weekday,
        TIMESTAMP,
        {
            timestamp_at(2 * SECONDS_PER_DAY): 7,
            timestamp_at(2 * SECONDS_PER_DAY + 5 * 3600): 1,
        },
    )


def test_distance_along_the_equator_up_to_the_antipode(spark):
    def distance_from_origin(longitude):
        return geo.distance_m(
            geo.position(lit(0.0), lit(0.0)), geo.position(lit(0.0), longitude)
        )

    metres_per_degree = math.pi * geo.EARTH_RADIUS_M / 180
    expected = {
        0.0: 0.0,
        1.0: metres_per_degree,
        359.0: metres_per_degree,
        180.0: 180 * metres_per_degree,
        None: None,
    }
    assert evaluate_column_function(
        spark, distance_from_origin, DOUBLE, expected
    ) == pytest.approx(expected)


def test_cell_ids_round_trip_and_preserve_sort_order(spark):
    cells = sorted(itertools.product([-5761, -1, 0, 3], [-(2**31), -1, 0, 2**31 - 1]))
    packed = make_dataframe(spark, schema(y=INT, x=INT), cells).select(
        geo.cell_id("y", "x").alias("id")
    )
    assert [
        row[1:] for row in values(packed.select("id", *geo.unpack_cell_id("id")))
    ] == cells
