"""Weighted mixing of sources into shuffled shards, using only DataFrame functions.

Each source's documents are concatenated in pseudo-random order and split into blocks with a fixed word count; a whole
document is assigned to the block it starts in. Each source's target, in epochs, is converted to an exact block quota.
A splitting tree allocates the quotas to shards, each shard takes a disjoint range of a permutation of the source's
blocks, and documents are shuffled within the shard. Planning uses word counts rather than the texts themselves.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from skyledger.functions.columns import null_to_zero
from skyledger.llm.columns import hash128, quoted_col, word_count
from skyledger.llm.splitting_tree import split_quotas
from skyledger.operators.timeline import preceding_window
from skyledger.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
    releases_spent_tables,
)

# Size limit for the recipe (one row per source), which is broadcast and forms the root of the splitting tree.
RECIPE_BYTES = 32 << 20

# Each shard is built by its own task. Above this limit, shards are assigned to tasks round-robin.
MAX_TASKS = 100_000

# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's draw indices.
_STRIDE = 2**61 - 1


class MixPlan(NamedTuple):
    """``rows`` has one row per input row and ``places`` one per sampled copy. Their join key is ``serial``."""

    rows: DataFrame
    places: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (in words), ``source`` and ``copies`` per input row."""
        with_counts = self.rows.join(
            self.places.groupBy("serial").count(), "serial", "left"
        )
        with_counts = with_counts.withColumns(
            {
                "copies": null_to_zero("count"),
                "taken": null_to_zero("count") * col("size"),
            }
        )
        return with_counts.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Return an expression that looks up each source's weight by name, defaulting to 0."""
    cases = [
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def round_robin_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources, sorted in code point order with nulls last."""
    return array(*[lit(float(weight)) for weight in weights])[
        col("source_no") % len(weights)
    ]


def plan_mix(
    documents: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 8192,
    shard_blocks: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Compute how many times each document is sampled, and the ``shard`` and ``position`` of each copy.

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size`` (in words). ``budget`` times the
    total word count is allocated to the sources by weight. Each is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the others. Documents are never split, so a source may miss its target by up to half a document.

    A null source is treated as its own source. Null or negative weights count as 0. Texts that are null or have no
    words are never sampled. Duplicate rows and rows with a null id are handled like any other, and empty input gives
    an empty plan. The plan is deterministic for given rows and seed, regardless of partitioning.
    """
    document_sizes = materialize(
        documents.select(
            "doc_id",
            col("source").cast("string").alias("source"),
            word_count("text").alias("size"),
            _row_key(documents, seed).alias("row_key"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    quotas = _block_quotas(
        _compute_source_targets(
            _aggregate_sources(document_sizes), weight, budget, max_epochs
        ),
        block_words,
    )
    recipe, metrics = materialize_with_metrics(
        quotas, blocks=null_to_zero(F.sum("quota"))
    )
    rows = _with_offsets(document_sizes)
    drop_materialized(document_sizes)
    broadcast_recipe = broadcast(recipe.withColumnRenamed("source", "name"))
    rows = rows.join(broadcast_recipe, col("source").eqNullSafe(col("name")))

    num_shards = max(1, math.ceil(metrics["blocks"] / shard_blocks))
    sampled_blocks = _sample_blocks(
        split_quotas(recipe, metrics["blocks"], num_shards, seed), recipe, seed
    )
    rows_with_block = rows.filter(col("size") > 0).withColumn(
        "block", floor(col("offset") / block_words)
    )
    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    sampled_rows = rows_with_block.join(sampled_blocks, ["source_no", "block"]).filter(
        midpoint < col("target")
    )
    copy_keys = ["source_no", "offset", "epoch"]
    position = (
        row_number().over(
            Window.partitionBy("shard").orderBy(
                xxhash64(lit(seed), *copy_keys), *copy_keys
            )
        )
        - 1
    )
    return MixPlan(
        rows,
        sampled_rows.select(
            "serial", "row_key", "epoch", "shard", position.alias("position")
        ),
        num_shards,
    )


@releases_spent_tables
def mix(
    documents: DataFrame, weight: Column, seed: int = 0, **options: float
) -> DataFrame:
    """Return the mixed corpus in shard order: one row per sampled copy, with ``shard``, ``position`` and ``epoch``.

    See :func:`plan_mix` for options and edge cases. All other columns pass through unchanged.
    """
    documents = documents.drop("shard", "position", "epoch")
    _, placements, num_shards = plan_mix(documents, weight, seed=seed, **options)
    # Group the copies so that identical rows are shuffled only once per shard.
    copies_by_shard = placements.groupBy("shard", "row_key").agg(
        collect_list(struct("position", "epoch")).alias("copies")
    )
    # Match the stored key's type exactly, so the join needs no cast and reuses the shuffle from dropDuplicates.
    row_key = _row_key(documents, seed).cast(placements.schema["row_key"].dataType)
    keyed_documents = documents.select(
        row_key.alias("row_key"), struct("*").alias("row")
    )
    joined = copies_by_shard.join(
        keyed_documents.dropDuplicates(["row_key"]), "row_key"
    )
    by_shard = joined.repartitionById(
        min(num_shards, MAX_TASKS), (col("shard") % MAX_TASKS).cast("int")
    )
    return by_shard.select("row.*", "shard", inline("copies")).sortWithinPartitions(
        "shard", "position"
    )


def _row_key(documents: DataFrame, seed: int) -> Column:
    non_text_columns = [
        quoted_col(name) for name in documents.columns if name.lower() != "text"
    ]
    return hash128(
        lit(seed), to_json(struct(*non_text_columns), {"timeZone": "UTC"}), "text"
    )


def _aggregate_sources(document_sizes: DataFrame) -> DataFrame:
    source_sizes = document_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    sources, metrics = materialize_with_metrics(
        source_sizes,
        bytes=null_to_zero(F.sum(null_to_zero(octet_length("source")) + 64)),
    )
    if metrics["bytes"] > RECIPE_BYTES:
        raise ValueError(
            f"The list of sources takes over {RECIPE_BYTES} bytes; group them before mixing"
        )
    return sources.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )


def _compute_source_targets(
    sources: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling: compute a rate for each possible prefix of exhausted sources and use the highest."""
    weighted = sources.withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "supply": col("source_size") * float(max_epochs),
        }
    )
    exhaustion_order = Window.orderBy(
        try_divide("supply", "weight").asc_nulls_last(), "source_no"
    )
    full_window = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = budget * F.sum("source_size").over(full_window) - null_to_zero(
        F.sum("supply").over(preceding_window(exhaustion_order))
    )
    remaining_weight = F.sum("weight").over(full_window) - null_to_zero(
        F.sum("weight").over(preceding_window(exhaustion_order))
    )
    with_rates = weighted.withColumn(
        "rate", when(col("weight") > 0, try_divide(remaining_budget, remaining_weight))
    )
    target = least(
        "supply", col("weight") * null_to_zero(F.max("rate").over(full_window))
    )
    return with_rates.select(
        "source", "source_no", "source_size", target.alias("target")
    )


def _block_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    blocks_per_epoch = ceil(col("source_size") / block_words)
    full_epochs = null_to_zero(floor(try_divide("target", "source_size")))
    remaining_blocks = ceil(
        (col("target") - full_epochs * col("source_size")) / block_words
    )
    return targets.withColumns(
        {
            "blocks": blocks_per_epoch,
            "quota": full_epochs * blocks_per_epoch + remaining_blocks,
        }
    )


def _with_offsets(document_sizes: DataFrame) -> DataFrame:
    """Add ``offset``, the source's cumulative word count before each row, summed in parallel over range partitions."""
    sort_keys = ["row_key", "serial"]
    partitioned = materialize(
        document_sizes.repartitionByRange("source", *sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("stretch", struct("source", "range"))
    partition_totals = partitioned.groupBy("stretch").agg(F.sum("size").alias("words"))
    partition_offset = F.sum("words").over(
        preceding_window(Window.partitionBy("stretch.source").orderBy("stretch.range"))
    )
    joined = partitioned.join(
        partition_totals.select(
            "stretch", null_to_zero(partition_offset).alias("carry")
        ),
        "stretch",
    )
    local_offset = F.sum("size").over(
        preceding_window(Window.partitionBy("stretch").orderBy(*sort_keys))
    )
    return joined.select(
        *document_sizes.columns,
        (col("carry") + null_to_zero(local_offset)).alias("offset"),
    )


def _sample_blocks(shard_quotas: DataFrame, recipe: DataFrame, seed: int) -> DataFrame:
    """Return exactly one row per block in the mix, with ``shard``, ``source_no``, ``epoch`` and ``block``."""
    draw_index = explode(sequence("first", col("first") + col("count") - 1))
    draws = shard_quotas.join(broadcast(recipe), "source_no").withColumn(
        "turn", draw_index
    )
    strided_index = col("turn").cast("decimal(16,0)") * _STRIDE + xxhash64(
        lit(seed), "source_no"
    )
    permuted_index = pmod(strided_index, col("quota")).cast("long")
    epoch = floor(permuted_index / col("blocks")).cast("int")
    return draws.select(
        "shard",
        "source_no",
        epoch.alias("epoch"),
        (permuted_index % col("blocks")).alias("block"),
    )
