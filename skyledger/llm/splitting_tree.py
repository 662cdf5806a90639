"""Allocate exact source quotas across equal-sized shards, simulating a uniform shuffle using only counts.

Each tree node is a range of shards with an allocation per source. The left child samples up to its capacity from
those allocations without replacement (a multivariate hypergeometric draw), and the right child gets the remainder.
Every source quota and shard capacity is therefore met exactly. Implemented entirely with column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.functions.columns import null_to_zero
from skyledger.llm.columns import bind, named_struct, uniform

# Beyond this many standard deviations from the mean, probabilities are negligible at double precision.
_DEVIATIONS = 10
_LEVELS_PER_STAGE = 8


def hypergeometric(
    population: Column, successes: Column, draws: Column, quantile: Column
) -> Column:
    """Return the number of successes in ``draws`` without replacement, as the inverse CDF at ``quantile`` in [0, 1)."""
    mean = draws * (successes / population)
    margin = _DEVIATIONS * (
        sqrt(mean * (1 - successes / population) * (1 - draws / population)) + 1
    )
    lower = greatest(lit(0), draws + successes - population, floor(mean - margin))
    upper = least(draws, successes, ceil(mean + margin))

    def scan_cdf(target: Column) -> Column:
        def step(acc: Column, k: Column) -> Column:
            pmf_ratio = (
                (successes - k)
                / (k + 1)
                * (draws - k)
                / (population - successes - draws + k + 1)
            )
            outcome = when(acc["below"] <= target, k).otherwise(acc["outcome"])
            return named_struct(
                mass=acc["mass"] * pmf_ratio,
                below=acc["below"] + acc["mass"],
                outcome=outcome,
            )

        return aggregate(
            sequence(lower, upper),
            named_struct(mass=lit(1.0), below=lit(0.0), outcome=lower),
            step,
        )

    return bind(
        scan_cdf(lit(0.0))["below"] * quantile,
        lambda target: scan_cdf(target)["outcome"],
    )


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample ``draws`` items without replacement and return the number drawn from each of the positive ``counts``.

    Builds a tree of pairwise sums, then traverses it top-down, splitting each parent's draws between its two children
    with one :func:`hypergeometric` sample. This takes about one sample per count, regardless of the array length.
    """

    def prepend_parent_level(levels: Column, _: Column) -> Column:
        sums = transform(
            levels[0], lambda count, i: count + null_to_zero(get(levels[0], i + 1))
        )
        return concat(array(F.filter(sums, lambda _, i: i % 2 == 0)), levels)

    def allocate_draws(parent_draws: Column, level: Column) -> Column:
        def split_pair(pair_draws: Column, i: Column) -> Column:
            left = level[2 * i]
            right = null_to_zero(get(level, 2 * i + 1))
            left_draws = hypergeometric(
                left + right, left, pair_draws, uniform(seed, size(level), i)
            )
            return bind(
                left_draws,
                lambda left_draws: array(left_draws, pair_draws - left_draws),
            )

        return F.slice(flatten(transform(parent_draws, split_pair)), 1, size(level))

    levels = aggregate(
        sequence(lit(1), length(F.bin(size(counts)))),
        array(counts),
        prepend_parent_level,
    )
    return aggregate(
        levels, F.slice(array(draws.cast("long")), 1, size(counts)), allocate_draws
    )


def split_quotas(
    quotas: DataFrame, total: int, num_shards: int, seed: int = 0
) -> DataFrame:
    """Split source quotas across shards, returning ``shard``, ``source_no``, ``first`` and ``count``.

    Each row assigns a shard ``count`` consecutive positions of a source, starting at ``first``. ``quotas`` has one
    row of ``source_no`` and ``quota`` per source, and the quotas must sum to ``total``. Each position in [0, quota)
    is assigned exactly once, and shard sizes differ by at most one.
    """
    allocation = named_struct(
        source_no="source_no",
        first=lit(0).cast("long"),
        count=col("quota").cast("long"),
    )
    nodes = quotas.filter(col("quota") > 0).agg(
        sort_array(collect_list(allocation)).alias("holdings")
    )
    nodes = nodes.withColumns(
        {"shard": lit(0).cast("long"), "shards": lit(num_shards).cast("long")}
    )
    children = inline(_split_node(*divmod(total, num_shards), seed))
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(children)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.select("shard", inline("holdings"))


def _split_node(base_shard_size: int, num_larger_shards: int, seed: int) -> Column:
    """Return the array of a node's children. A single-shard node is passed through as its own only child."""
    shard = col("shard")
    num_shards = col("shards")
    allocations = col("holdings")
    left_shards = shiftright(num_shards, 1)

    def compute_capacity(count: Column) -> Column:
        return count * base_shard_size + least(
            count, greatest(lit(0), num_larger_shards - shard)
        )

    def allocate_left(parent: Column, draws: Column) -> Column:
        return named_struct(
            source_no=parent["source_no"], first=parent["first"], count=draws
        )

    def allocate_right(parent: Column, draws: Column) -> Column:
        return named_struct(
            source_no=parent["source_no"],
            first=parent["first"] + draws,
            count=parent["count"] - draws,
        )

    def build_children(draws: Column) -> Column:
        splits = (
            zip_with(allocations, draws, allocate)
            for allocate in (allocate_left, allocate_right)
        )
        left, right = (
            F.filter(split, lambda allocation: allocation["count"] > 0)
            for split in splits
        )
        children = array(
            named_struct(shard=shard, shards=left_shards, holdings=left),
            named_struct(
                shard=shard + left_shards,
                shards=num_shards - left_shards,
                holdings=right,
            ),
        )
        return F.filter(children, lambda child: child["shards"] > 0)

    draws = multivariate_hypergeometric(
        allocations["count"],
        compute_capacity(left_shards),
        xxhash64(lit(seed), shard, num_shards),
    )
    return bind(draws, build_children)
