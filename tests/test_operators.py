"""Test the generic operators against brute-force references, using low thresholds to cover large-input code paths."""

import itertools
import math
import random
from unittest import mock

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    repeat,
    spark_partition_id,
    timestamp_seconds,
)

from skyledger.operators import graph
from skyledger.operators.dedup import first_per_key
from skyledger.operators.joins import fits_in, lookup_join, materialize_with_size
from skyledger.operators.numbering import number_rows, with_preceding_max
from skyledger.operators.peers import PEER_GROUP, PeerGroups
from skyledger.operators.ranking import compute_exact_percentiles, get_top_k, with_rank
from skyledger.operators.simplify import simplify_paths
from skyledger.operators.timeline import (
    Sessionizer,
    TimeSlicer,
    with_row_number_by_time,
)
from skyledger.schemas import DOUBLE, BOOLEAN, TIMESTAMP, LONG, TEXT, schema
from tests import brute_force
from tests.building import SECONDS_PER_DAY, timestamp_at, make_dataframe, values
from tests.explaining import get_plan_operators

EDGE_SCHEMA = schema(source=LONG, target=LONG)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing of small shuffle partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="module")
def series() -> dict[int, list[tuple[int, bool | None]]]:
    """Return (seconds, state) points per key, with gaps near the tested max_gap values and the length of a day."""
    rng = random.Random(3)
    gaps = [1, 7200, 20000, 20000, 20000, 20001, SECONDS_PER_DAY, 3 * SECONDS_PER_DAY]

    def generate_series(change_probability: float) -> list:
        states = [True]
        for _ in range(150):
            states.append(
                rng.choice([True, False, None])
                if rng.random() < change_probability
                else states[-1]
            )
        return list(
            zip(itertools.accumulate(rng.choices(gaps, k=150), initial=0), states)
        )

    return {
        1: generate_series(0.0),
        2: generate_series(0.1),
        3: generate_series(0.9),
        4: [(5, None)],
    }


def make_series_dataframe(spark, series):
    rows = [
        (key, timestamp_at(seconds), flag)
        for key, points in series.items()
        for seconds, flag in points
    ]
    return make_dataframe(
        spark, schema(key=LONG, snapshot_ts=TIMESTAMP, flag=BOOLEAN), rows
    )


@pytest.mark.parametrize("max_gap", [None, 1, 20000])
def test_finds_previous_row_across_time_slices(spark, series, max_gap):
    expected = [
        (key, timestamp_at(earlier[0]), timestamp_at(later[0]), earlier[1])
        for key, points in series.items()
        for earlier, later in itertools.pairwise(points)
        if later[0] - earlier[0] <= (max_gap or math.inf)
    ]
    slicer = TimeSlicer("key", reach=max_gap or 0)
    has_previous = col("seconds").isNotNull()
    points = slicer.lay_out(make_series_dataframe(spark, series))
    if max_gap:
        result_df = slicer.with_previous(points, ["flag"]).filter(has_previous)
    else:
        result_df = slicer.steps_where(points, ["flag"], has_previous)
    previous_ts = col("previous.snapshot_ts").alias("since")
    assert (
        values(result_df.select("key", previous_ts, "snapshot_ts", "previous.flag"))
        == expected
    )


@pytest.mark.parametrize("max_gap", [None, 20000])
def test_sessionizer_merges_runs_across_time_slices(spark, series, max_gap):
    gap_limit, expected = max_gap or math.inf, []
    for key, points in series.items():
        runs = [[points[0]]]
        for earlier, later in itertools.pairwise(points):
            if later[1] != earlier[1] or later[0] - earlier[0] > gap_limit:
                runs.append([])
            runs[-1].append(later)
        for previous_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None]):
            previous_end = (
                timestamp_at(previous_run[-1][0])
                if previous_run and run[0][0] - previous_run[-1][0] <= gap_limit
                else None
            )
            next_start = (
                timestamp_at(next_run[0][0])
                if next_run and next_run[0][0] - run[-1][0] <= gap_limit
                else None
            )
            expected.append(
                (
                    key,
                    timestamp_at(run[0][0]),
                    timestamp_at(run[-1][0]),
                    run[0][1],
                    len(run),
                    previous_end,
                    next_start,
                )
            )
    result_df = Sessionizer("key", "flag", max_gap).find(
        TimeSlicer("key").lay_out(make_series_dataframe(spark, series))
    )
    columns = [
        "key",
        "run_start",
        "run_end",
        "flag",
        "points",
        "before_time",
        "after_time",
    ]
    assert values(result_df, *columns) == expected


@pytest.mark.parametrize(
    ("copies", "thinned_early"), [(30, False), (2 * SECONDS_PER_DAY, True)]
)
def test_heavily_duplicated_day_is_deduplicated_before_shuffle(
    spark, copies, thinned_early
):
    columns = {
        "key": least("id", lit(2)),
        "snapshot_ts": timestamp_seconds(col("id") % 3),
    }
    points_df = TimeSlicer("key", first_by=["id"]).lay_out(
        spark.range(copies).withColumns(columns)
    )
    assert values(points_df, "key", "id") == [(0, 0), (1, 1), (2, 2), (2, 3), (2, 4)]
    assert ("WindowGroupLimit" in get_plan_operators(points_df)) == thinned_early


def test_row_number_by_time_continues_across_days(spark, series):
    numbered_df = with_row_number_by_time(
        make_series_dataframe(spark, series), "key", "snapshot_ts", "n"
    )
    expected = [
        (key, timestamp_at(seconds), n)
        for key, points in series.items()
        for n, (seconds, _) in enumerate(points, 1)
    ]
    assert values(numbered_df, "key", "snapshot_ts", "n") == expected


@pytest.mark.usefixtures("many_partitions")
def test_number_rows_orders_by_code_point_across_partitions(spark):
    names = [f"{n * 7919 % 1000:x}" for n in range(500)] + [
        "",
        " a",
        "Z",
        "é",
        "\uffee",
        "😀",
    ]
    df = make_dataframe(spark, schema(name=TEXT), [(name,) for name in names])
    numbered_df, row_count = number_rows(df, "n", ["name"])
    assert (values(numbered_df), row_count) == (
        list(enumerate(sorted(names), 1)),
        len(names),
    )
    assert values(number_rows(df, "n").rows, "n") == [
        (n + 1,) for n in range(len(names))
    ]


@pytest.mark.usefixtures("many_partitions")
def test_running_maximum_continues_across_partitions(spark):
    numbers = [n // 3 - n * 7919 % 50 + (500 if n == 100 else 0) for n in range(400)]
    df = make_dataframe(spark, schema(place=LONG, number=LONG), enumerate(numbers))
    expected = list(zip(range(400), [None, *itertools.accumulate(numbers, max)]))
    assert (
        values(with_preceding_max(df, "place", col("number"), "top"), "place", "top")
        == expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, how):
    df = make_dataframe(
        spark,
        schema(key=LONG, n=LONG),
        [([0, 0, 1, n % 50, None][n % 5], n) for n in range(3000)],
    )
    lookup_df = make_dataframe(
        spark,
        schema(key=LONG, name=TEXT),
        [(key, f"no. {key}") for key in range(0, 60, 2)],
    )
    assert values(
        lookup_join(df, lookup_df, ["key"], how, broadcast_bytes=0)
    ) == values(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_is_spread_across_partitions_even_if_null(spark, hot):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(30_000).withColumn("key", lit(hot).cast("long"))
    joined_df = lookup_join(
        skewed_df, session.range(10).toDF("key"), ["key"], "left", broadcast_bytes=0
    )
    assert max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < (
        10_000,
    )


def test_size_check_reuses_materialized_table_size(spark):
    materialized_df = materialize_with_size(
        spark.range(10).selectExpr("id AS key", "struct('four' AS text) AS nested")
    )
    with mock.patch.object(
        type(materialized_df), "agg", side_effect=AssertionError("sized again")
    ):
        assert fits_in(materialized_df, 440) and not fits_in(materialized_df, 439)


def test_size_check_includes_string_lengths(spark):
    df = spark.range(1000).select(repeat(col("id").cast("string"), 1000).alias("text"))
    assert fits_in(df, 4_000_000)
    assert not fits_in(df, 2_000_000)


def test_first_per_key_keeps_null_keys_and_null_values(spark):
    input_schema = schema(key=TEXT, n=LONG, value=TEXT)
    df = make_dataframe(
        spark,
        input_schema,
        [("a", 2, "x"), ("a", 1), ("a", 1), (None, 4), (None, 3, "y")],
    )
    assert values(first_per_key(df, ["key"], ["n"])) == [(None, 3, "y"), ("a", 1, None)]


def test_top_k_breaks_ties_by_key_with_null_last(spark):
    counts_df = make_dataframe(
        spark,
        schema(name=TEXT, observations=LONG),
        [(None, 5), ("b", 5), ("Z", 5), ("z", 6), ("a", 1)],
    )
    assert values(get_top_k(counts_df, 4, "name"), "ordinal", "name") == [
        (1, "z"),
        (2, "Z"),
        (3, "b"),
        (4, None),
    ]


def test_ties_share_a_rank(spark):
    df = make_dataframe(
        spark, schema(group=LONG, score=LONG), [(1, 9), (1, 9), (1, 3), (2, 3)]
    )
    assert values(with_rank(df, ["group"], "score", "rank")) == [
        (1, 3, 3),
        (1, 9, 1),
        (1, 9, 1),
        (2, 3, 1),
    ]


def test_exact_percentiles_use_nearest_rank(spark):
    groups = {
        size: sorted(n * 7 % 11 for n in range(size)) for size in (1, 2, 10, 11, 57)
    }
    rows = [
        (size, number)
        for size, numbers in groups.items()
        for number in [*numbers, None]
    ]
    result_df = compute_exact_percentiles(
        make_dataframe(spark, schema(group=LONG, x=LONG), rows),
        ["group"],
        "x",
        {"p50": 50, "p90": 90},
    )
    expected = [
        (n, n, xs[math.ceil(n / 2) - 1], xs[math.ceil(9 * n / 10) - 1])
        for n, xs in groups.items()
    ]
    assert values(result_df) == expected


def test_small_peer_group_falls_back_to_broader_group(spark):
    df = make_dataframe(
        spark, schema(a=LONG, b=LONG), [(1, None)] * 3 + [(None, 1), (1, 2)]
    )
    peer_groups = PeerGroups([["a", "b"], ["a"]], minimum_size=3)
    group_sizes_df = (
        peer_groups.memberships(df).groupBy(*PEER_GROUP).agg(F.count("*").alias("size"))
    )
    assert values(peer_groups.attach(df, group_sizes_df).distinct()) == [
        (None, 1, None, None),
        (1, None, 0, 3),
        (1, 2, 1, 4),
    ]


@pytest.mark.parametrize("block_links", [25, graph.EDGES_PER_BLOCK])
def test_connected_components_handles_long_chains_and_stars(spark, block_links):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2**40, -n) for n in range(1, 100)]
        + [(7, 7)]
    )
    edges += [tuple(rng.sample(range(1000, 1150), 2)) for _ in range(80)]
    actual = values(
        graph.connected_components(
            make_dataframe(spark, EDGE_SCHEMA, edges), block_links
        ),
        "component",
        "node",
    )
    components = {
        component_id: frozenset(node for _, node in rows)
        for component_id, rows in itertools.groupby(actual, lambda row: row[0])
    }
    assert set(components.values()) == brute_force.reference_connected_components(edges)
    assert all(component_id in members for component_id, members in components.items())


def random_weighted_edges(seed: int, nodes: int, count: int) -> dict[tuple, int]:
    rng = random.Random(seed)
    return {
        tuple(2**60 + n for n in rng.sample(range(nodes), 2)): rng.randrange(1, 50)
        for _ in range(count)
    }


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("lane_links", "damping"), [(2, 0.3), (graph.EDGES_PER_BLOCK, 0.85)]
)
def test_page_rank_matches_reference(spark, lane_links, damping):
    weights = random_weighted_edges(1, nodes=30, count=60) | {
        (1, 2): 1,
        (2, 1): 5,
        (3, 1): 1,
    }
    edges_df = make_dataframe(
        spark,
        schema(EDGE_SCHEMA, weight=LONG),
        [(*edge, weight) for edge, weight in weights.items()],
    )
    with mock.patch.object(
        GroupedData, "cogroup", side_effect=AssertionError("solved in Python")
    ):
        scores = dict(values(graph.page_rank(edges_df, damping, lane_links=lane_links)))
    assert scores == pytest.approx(
        brute_force.reference_page_rank(weights, damping), abs=1e-10
    )


@pytest.mark.parametrize("lane_links", [2, graph.EDGES_PER_BLOCK])
def test_shortest_paths_minimizes_each_cost_independently(spark, lane_links):
    prices = random_weighted_edges(2, nodes=40, count=85)
    source_node = next(iter(prices))[0]
    prices |= dict.fromkeys(
        itertools.pairwise([source_node, *range(graph.PASSES_PER_STATE + 3)]), 7
    )
    edges_df = make_dataframe(
        spark,
        schema(EDGE_SCHEMA, hops=LONG, price=LONG),
        [(*edge, 1, price) for edge, price in prices.items()],
    )
    result_df = graph.shortest_paths(
        edges_df,
        make_dataframe(spark, schema(node=LONG), [(source_node,)]),
        ["hops", "price"],
        lane_links,
    )
    assert dict(
        values(result_df, "node", "price")
    ) == brute_force.reference_shortest_path_costs(prices, source_node)
    assert dict(
        values(result_df, "node", "hops")
    ) == brute_force.reference_shortest_path_costs(
        dict.fromkeys(prices, 1), source_node
    )


@pytest.mark.parametrize("task_points", [60, 10_000])
def test_chunked_path_simplification_matches_reference(spark, task_points):
    rng = random.Random(8)
    paths = {
        1: [(n * 7, math.sin(n / 25) + rng.gauss(0, 0.01), n / 90) for n in range(200)],
        2: [(n, n / 64, 0.0) for n in range(100)],
        3: [(0, 0.0, 0.0), (1, 1.0, 0.0), (2, 1.0, 0.0), (3, 1.0, 0.0), (4, 0.0, 0.0)],
        4: [(9, 1.0, 1.0)],
    }
    point_schema = schema(path=LONG, second=LONG, latitude=DOUBLE, longitude=DOUBLE)
    points_df = make_dataframe(
        spark,
        point_schema,
        [(path_id, *point) for path_id, path in paths.items() for point in path],
    )
    expected = [
        (path_id, *point)
        for path_id, path in paths.items()
        for point in brute_force.reference_simplify_path(path, 0.02)
    ]
    assert values(simplify_paths(points_df, ["path"], 0.02, task_points)) == expected
