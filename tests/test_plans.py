"""Test the physical plan properties that the queries need in order to scale."""

import re
from pathlib import Path

import pytest

from skyledger.plans import tracks, traffic
from skyledger.queries.catalog import discover_queries
from skyledger.sources.warehouse import Warehouse
from tests.building import values, write_tables
from tests.explaining import get_query_plan, get_shuffle_keys, get_plan_operators

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name",
    [
        "utilization_by_country",
        "global_volume",
        "registry_coverage",
        "clean_states",
        "states_csv_scan",
        "registry_encodable",
        "audit_identifier_pairs",
        "altitude_bands_by_category",
        "idle_aircraft",
        "ground_stops",
        "close_encounters",
        "peak_flights_in_air",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_tables, name):
    operators = get_plan_operators(QUERIES[name](spark, small_tables))
    assert operators
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operator)
    ]


def test_utilization_by_country_prunes_columns_and_aggregates_before_shuffle_and_join(
    spark, small_tables
):
    report_df = QUERIES["utilization_by_country"](spark, small_tables)
    assert (
        "ReadSchema: struct<aircraft_key:bigint,on_ground:boolean>"
        in get_query_plan(report_df)
    )
    operators = get_plan_operators(report_df)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("BroadcastHashJoin")
    )


def test_bbox_filter_is_pushed_down_to_scan(spark, small_tables):
    [pushed_filters] = re.findall(
        "PushedFilters: .*", get_query_plan(QUERIES["bbox_filter"](spark, small_tables))
    )
    assert "GreaterThanOrEqual(latitude,45.0)" in pushed_filters
    assert "LessThanOrEqual(longitude,-57.0)" in pushed_filters


def test_load_date_range_is_pushed_down_to_unpartitioned_fact_scan(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = get_query_plan(QUERIES["load_metrics"](session, small_tables))
    [pushed_filters] = re.findall(
        r"fact_observation.parquet\]\nPushedFilters: (.*)", plan
    )
    assert (
        "GreaterThanOrEqual(snapshot_ts," in pushed_filters
        and "LessThan(snapshot_ts," in pushed_filters
    )


@pytest.mark.parametrize("name", ["dashboard_data", "report_suite"])
def test_combined_reports_scan_fact_table_twice(spark, small_tables, monkeypatch, name):
    dataframe_class, plans = type(spark.range(0)), []
    get_writer = dataframe_class.write.fget
    monkeypatch.setattr(
        dataframe_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df)) or get_writer(df)),
    )
    QUERIES[name](spark, small_tables)
    assert "".join(plans).count("fact_observation.parquet") == 2


@pytest.mark.parametrize(
    "name",
    [
        "air_corridors",
        "anomalous_flights",
        "close_encounters",
        "fleet_groups",
        "predict_idle_week",
    ],
)
def test_unreferenced_temporary_tables_are_deleted(spark, small_tables, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("stage-*"))
    input_files = " ".join(QUERIES[name](spark, small_tables).inputFiles())
    assert [
        path.name
        for path in set(checkpoint_dir.glob("stage-*")) - existing_paths
        if path.name not in input_files
    ] == []


def test_facts_are_deduplicated_before_shuffle(spark, small_tables):
    operators = get_plan_operators(
        tracks.get_track_points(Warehouse(spark, small_tables).facts())
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_leg_metrics_shuffle_facts_once_and_never_by_aircraft_key_alone(
    spark, small_tables
):
    legs_df = tracks.compute_leg_metrics(Warehouse(spark, small_tables).facts())
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", get_query_plan(legs_df))
    ]
    assert shuffle_keys == [["aircraft_key", "_slice"], ["aircraft_key", "_lane"]]
    assert get_plan_operators(legs_df).count("Scan") == 1


def test_encounter_candidates_drop_duplicates_and_isolated_aircraft_in_one_shuffle(
    spark, small_tables
):
    candidates_df = traffic.find_encounter_candidates(
        *Warehouse(spark, small_tables).star(), 9260.0, 300.0
    )
    assert get_shuffle_keys(candidates_df) == [["snapshot_ts"]]


def test_traffic_density_shuffles_only_visit_keys_and_not_per_resolution(
    spark, small_tables
):
    density_df = QUERIES["traffic_density"](spark, small_tables)
    shuffle_inputs = [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\nInput (.*)", get_query_plan(density_df))
    ]
    assert [columns for columns in shuffle_inputs if "aircraft_key" in columns] == [
        {"cell_y", "cell_x", "aircraft_key"}
    ] * 2
    assert ["aircraft_key"] not in get_shuffle_keys(density_df)
    assert get_plan_operators(density_df).count("Sort") == 1


@pytest.mark.parametrize(
    ("name", "parser", "calls"),
    [("clean_states", "from_json", 2), ("registry_encodable", "from_csv", 1)],
)
def test_filters_do_not_duplicate_parser_calls(
    spark, small_tables, name, parser, calls
):
    assert (
        get_query_plan(QUERIES[name](spark, small_tables)).count(f"{parser}(") == calls
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("global_volume", 1),
        ("registry_coverage", 1),
        ("dashboard_data", 10),
        ("state_column_profile", 15),
        ("local_hour_profile", 168),
        ("integrity_violations", 12),
        ("utilization_by_model", 0),
        ("archive_snapshots", 0),
        ("load_star", 0),
        ("close_encounters", 0),
        ("traffic_density", 0),
        ("hub_rank", 0),
        ("hops_from_hub", 0),
        ("fleet_groups", 0),
        ("air_corridors", 0),
        ("split_shared_address", 0),
        ("stream_presence_sessions", 0),
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name, rows):
    assert len(values(QUERIES[name](spark, write_tables(tmp_path)))) == rows
