import itertools
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm import mixing, queries
from skyledger.llm.splitting_tree import (
    hypergeometric,
    multivariate_hypergeometric,
    split_quotas,
)
from skyledger.schemas import INT, LONG, schema
from tests.building import make_dataframe, collect_records, values
from tests.explaining import get_query_plan, get_plan_operators
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)

SKEWED_ROWS = [
    (
        n,
        generate_text(n, 1 + n % 23),
        "en",
        ["hot", "hot", "hot", "b", "é", "Z", None][n % 7],
    )
    for n in range(400)
]
SMALL_SHARD_OPTIONS = {"budget": 1.5, "block_words": 40, "shard_blocks": 30}


def expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, remaining = {
        name: (5, 2, 1)[n % 3] for n, name in enumerate(names)
    }, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped := [name for name in weights if allocations[name] > 2 * sizes[name]]
        ):
            return {
                name: float(allocations.get(name, 2 * sizes[name])) for name in names
            }
        remaining -= sum(2 * sizes[name] for name in capped)
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(usage_df, rows: list[tuple]) -> None:
    actual = collect_records(usage_df)
    by_source = defaultdict(list)
    expected_sizes = Counter((row[0], row[3], len(split_words(row[1]))) for row in rows)
    assert (
        Counter((row["doc_id"], row["source"], row["size"]) for row in actual)
        == expected_sizes
    )
    for row in actual:
        by_source[row["source"]].append(row)
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in expected_targets(sizes).items():
        source_rows = by_source[name]
        assert all(
            (row["source_size"], row["target"]) == (sizes[name], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_source_mix_meets_targets_without_python_udfs(spark, medium_tables):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    ]
    usage_df = queries.source_mix(spark, medium_tables)
    assert not [
        op
        for op in get_plan_operators(usage_df)
        if re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", op)
    ]
    assert_meets_targets(usage_df, rows)


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    corpus_df = make_edge_case_documents(spark)
    weights = mixing.round_robin_weights(5, 2, 1)
    assert_meets_targets(
        mixing.plan_mix(corpus_df, weights, 1.5).usage(), EDGE_CASE_ROWS
    )
    added_columns = ["shard", "position", "epoch"]
    non_empty_df = corpus_df.where("doc_id IS DISTINCT FROM 7 AND text <> ''").drop(
        *added_columns
    )
    assert values(
        mixing.mix(corpus_df, weights, budget=2.0).drop(*added_columns)
    ) == values(non_empty_df.union(non_empty_df))


def test_mix_shuffles_into_balanced_shards_regardless_of_partitioning(spark):
    corpus_df = make_documents(spark, SKEWED_ROWS)
    weights = mixing.weights_by_name({"hot": 3, "b": 1, None: 1, "é": 1, "Z": -1})
    coalesced_df, repartitioned_df = (
        mixing.mix(df, weights, **SMALL_SHARD_OPTIONS)
        for df in (corpus_df.coalesce(1), corpus_df.repartition(5))
    )
    assignments = values(coalesced_df, "shard", "position", "source", "doc_id", "epoch")
    assert assignments == values(
        repartitioned_df, "shard", "position", "source", "doc_id", "epoch"
    )
    assert len({row[3:] for row in assignments}) == len(assignments)
    shard_sizes = Counter(row[0] for row in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, n) for shard in range(6) for n in range(shard_sizes[shard])
    ]
    assert all(
        {row[2] for row in assignments if row[0] == shard} == {"hot", "b", "é", None}
        for shard in shard_sizes
    )


def test_empty_input_returns_no_rows(spark):
    assert values(mixing.plan_mix(make_documents(spark, []), lit(1)).usage()) == []


def test_thousands_of_sources_meet_their_targets(spark):
    rows = [(n, "word " * (n % 7), "en", f"source {n % 2500}") for n in range(6000)]
    plan = mixing.plan_mix(
        make_documents(spark, rows),
        mixing.round_robin_weights(5, 2, 1),
        1.5,
        shard_blocks=1024,
    )
    assert_meets_targets(plan.usage(), rows)


def test_corpus_without_words_has_zero_targets(spark):
    rows = [(1, "", "en", "a"), (2, None, "en", None)]
    assert_meets_targets(
        mixing.plan_mix(
            make_documents(spark, rows), mixing.round_robin_weights(5, 2, 1), 1.5
        ).usage(),
        rows,
    )


def test_raises_when_source_list_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RECIPE_BYTES", 100)
    with pytest.raises(ValueError, match="list of sources"):
        mixing.plan_mix(make_documents(spark, SKEWED_ROWS), lit(1))


def test_split_quotas_assigns_each_slot_once_and_balances_shards(spark):
    quotas = {0: 5000, 1: 0, 2: 1, 3: 777, 4: 1234}
    allocations = values(
        split_quotas(
            make_dataframe(spark, schema(source_no=INT, quota=LONG), quotas.items()),
            7012,
            300,
        )
    )
    slots = [
        (source, index, shard)
        for shard, source, start, count in allocations
        for index in range(start, start + count)
    ]
    assert sorted(slot[:2] for slot in slots) == [
        (source, n) for source, quota in quotas.items() for n in range(quota)
    ]
    assert Counter(slot[2] for slot in slots) == {
        shard: 23 + (shard < 112) for shard in range(300)
    }
    # As in a uniform shuffle, the largest source's count per shard has a variance of about 4.8.
    variance = (
        sum(
            (count - 5000 / 300) ** 2
            for _, source, _, count in allocations
            if source == 0
        )
        / 300
    )
    assert 3.5 < variance < 6.5


@pytest.mark.parametrize(
    ("population", "marked", "draws"),
    [(20, 7, 12), (9, 9, 4), (5000, 4990, 2500), (3000, 900, 1500)],
)
def test_samples_follow_hypergeometric_distribution(spark, population, marked, draws):
    params = [lit(number).cast("long") for number in (population, marked, draws)]
    counts = dict(
        values(
            spark.range(2000)
            .groupBy(hypergeometric(*params, (col("id") + 0.5) / 2000))
            .count()
        )
    )
    for k in range(min(marked, draws) + 1):
        probability = (
            math.comb(marked, k)
            * math.comb(population - marked, draws - k)
            / math.comb(population, draws)
        )
        assert abs(counts.get(k, 0) - 2000 * probability) <= 1


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, draws, trials = [3, 1, 2, 4, 1], 5, 20_000
    sample_col = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(draws), col("id")
    )
    observed = Counter(
        tuple(row[0]) for row in spark.range(trials).select(sample_col).collect()
    )
    outcomes = [
        outcome
        for outcome in itertools.product(*[range(count + 1) for count in counts])
        if sum(outcome) == draws
    ]
    assert set(observed) == set(outcomes)
    for outcome in outcomes:
        expected = (
            trials
            * math.prod(map(math.comb, counts, outcome))
            / math.comb(sum(counts), draws)
        )
        assert abs(observed[outcome] - expected) < 4 * math.sqrt(expected)


def test_split_quotas_scales_to_200k_sources(spark):
    quotas_df = spark.range(200_000).select(
        col("id").alias("source_no"), (1 + col("id") % 2).alias("quota")
    )
    allocations = split_quotas(quotas_df, 300_000, 4).toPandas()
    assert allocations.groupby("shard")["count"].sum().tolist() == [75_000] * 4
    assert allocations.groupby("source_no")["count"].sum().tolist() == [1, 2] * 100_000


def test_text_is_shuffled_only_for_plan_join_and_sharding(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_query_plan(
        mixing.mix(make_documents(session, SKEWED_ROWS), lit(1), **SMALL_SHARD_OPTIONS)
    )
    assert len(re.findall(r"\) Exchange\nInput .*(?:\brow|first)#", plan)) == 2
