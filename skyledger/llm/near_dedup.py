"""Near-duplicate detection using MinHash LSH, with a star graph of candidate edges per bucket.

1. Identical texts are collapsed into one node, which is assigned to one bucket per signature band.
2. Bucket members are compared only with the bucket's centre, so a bucket of n costs n - 1 comparisons. The centre is
   the member with the largest buckets, which tends to be the original that the others were edited from.
3. Candidate edges are verified against the full shingle sets, and the verified edges form connected components.
4. A star does not compare its leaves with each other. For leaves still in different components, an exact prefix filter
   on their rarest shingles finds any possible edges. Bucket size is not capped and no pair in a bucket is unresolved.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    isnull,
    least,
    log2,
    monotonically_increasing_id,
    row_number,
    struct,
)

from skyledger.llm.batches import add_batch_columns, to_list_array
from skyledger.llm.columns import hash128
from skyledger.llm.minhash import MinHasher, hashed_shingles, shingle_set
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.scratch import materialize, releases_spent_tables

TEXT_BROADCAST_BYTES = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    With the default bands, the probability that a pair shares no bucket is about 2e-6 at exactly 75% similarity and
    about 5e-9 at 80%. A lower threshold needs fewer ``band_rows``.
    """

    percent: int = 75
    width: int = 5
    bands: int = 48
    band_rows: int = 5
    seed: int = 0


@releases_spent_tables
def near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` per row.

    ASCII letters are compared case-insensitively. A text shorter than a shingle counts as one shingle; one that is null
    or has no words matches nothing. A row is kept if its id equals its ``component_id``, so duplicate rows get the same
    result. A row with a null id is matched normally, but kept only if all ids in its group are null. Rows with the same
    id but different texts are separate documents. Other columns are ignored, and empty input gives empty output.
    """
    sketches = _compute_sketches(documents, config)
    grouped = lookup_join(
        sketches.drop("buckets"),
        _find_duplicate_groups(documents, sketches, config),
        ["text_key"],
        "left",
    )
    component_id = coalesce("component_id", "doc_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        _has_id(component_id).alias("kept"),
    )


@releases_spent_tables
def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the minimum id in each of the :func:`near_duplicate_groups`, with all its columns.

    Ties on id are broken by text hash, and rows with the same id and text are deduplicated.
    """
    sketches = _compute_sketches(documents, config)
    keyed_documents = documents.select(
        "doc_id", hash128("text").alias("text_key"), struct("*").alias("row")
    )
    grouped = lookup_join(
        keyed_documents,
        _find_duplicate_groups(documents, sketches, config),
        ["text_key"],
        "left",
        salt_by=["doc_id"],
    )
    representatives = grouped.filter(
        isnull("leads") | (col("leads") & _has_id(col("component_id")))
    )
    duplicate_keys = (
        sketches.groupBy("doc_id", "text_key").count().filter(col("count") > 1)
    )
    return (
        representatives
        if duplicate_keys.isEmpty()
        else representatives.dropDuplicates(["doc_id", "text_key"])
    ).select("row.*")


def _has_id(value: Column) -> Column:
    return col("doc_id").eqNullSafe(value)


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    hasher = MinHasher(config.bands, config.band_rows, config.seed)

    def sketch_batch(texts: pa.Array) -> list:
        hashes, sizes = hashed_shingles(texts, config.width)
        buckets = hasher.buckets(hasher.signatures(hashes, sizes))
        return [
            sizes,
            to_list_array(buckets.ravel(), np.full(len(texts), config.bands)),
        ]

    keyed_documents = documents.select(
        "doc_id", "text", hash128("text").alias("text_key")
    )
    return materialize(
        add_batch_columns(
            keyed_documents,
            "text",
            sketch_batch,
            "n_shingles long, buckets array<long>",
        ).drop("text")
    )


def _find_duplicate_groups(
    documents: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``component_id`` per ``text_key`` with an exact or near duplicate; ``leads`` marks the text with that id."""
    by_text = sketches.filter(col("n_shingles") > 0).groupBy(
        "text_key", col("n_shingles").alias("size")
    )
    nodes = by_text.agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("buckets").alias("buckets"),
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    members = _shared_buckets(nodes)
    candidate_nodes = materialize_with_size(
        nodes.select("text_key", "node").join(members, "node", "left_semi")
    )
    keyed_documents = documents.select(
        "doc_id", hash128("text").alias("text_key"), "text"
    )
    texts = lookup_join(
        keyed_documents, candidate_nodes, ["text_key"], salt_by=["doc_id"]
    ).select("node", "text")
    texts = materialize_with_size(texts.dropDuplicates(["node"]))

    leaves = _star_leaves(members)
    size_filter = 100 * least("size", "centre_size") >= config.percent * greatest(
        "size", "centre_size"
    )
    edges = _verify_candidate_pairs(
        leaves.filter(size_filter).select("node", "centre"), texts, config
    )
    components = connected_components(edges)
    unresolved_texts = texts.join(_unresolved_leaves(leaves, components), "node")
    extra_edges = _verify_candidate_pairs(
        _find_candidate_pairs(unresolved_texts, config), texts, config
    )
    if not extra_edges.isEmpty():
        components = connected_components(
            components.toDF("source", "target").union(extra_edges)
        )

    grouped = nodes.drop("buckets").join(components, "node", "left")
    grouped = grouped.filter(col("component").isNotNull() | (col("copies") > 1))
    grouped = grouped.withColumn("component", coalesce("component", "node"))
    representative = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    ).alias("least")
    with_representative = lookup_join(
        grouped,
        materialize_with_size(grouped.groupBy("component").agg(representative)),
        ["component"],
    )
    is_representative = col("text_key") == col("least.text_key")
    return materialize_with_size(
        with_representative.select(
            "text_key",
            col("least.doc_id").alias("component_id"),
            is_representative.alias("leads"),
        )
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and the node's ``centrality`` for buckets with more than one member."""
    members = nodes.select("node", "size", explode("buckets").alias("bucket"))
    bucket_sizes = materialize_with_size(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    centrality = (
        F.sum(floor(16 * log2("count")))
        .over(Window.partitionBy("node"))
        .alias("centrality")
    )
    return materialize(
        lookup_join(members, bucket_sizes, ["bucket"]).select(
            "bucket", "node", "size", centrality
        )
    )


def _star_leaves(members: DataFrame) -> DataFrame:
    """Return all members except each bucket's most central one, which is added as ``centre`` and ``centre_size``."""
    most_central = members.groupBy("bucket").agg(
        F.max(struct("centrality", "size", "node")).alias("best")
    )
    centres = most_central.select(
        "bucket",
        col("best.node").alias("centre"),
        col("best.size").alias("centre_size"),
    )
    return lookup_join(members, materialize_with_size(centres), ["bucket"]).filter(
        col("node") != col("centre")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``source``, ``target``) pairs that meet the Jaccard threshold, comparing actual shingles, not hashes."""

    def check_similarity(text_pairs: pa.Array) -> list:
        is_similar = []
        for pair in text_pairs.cast(pa.list_(pa.binary())):
            source_shingles, target_shingles = (
                shingle_set(text, config.width) for text in pair.as_py()
            )
            overlap = len(source_shingles & target_shingles)
            is_similar.append(
                100 * overlap
                >= config.percent
                * (len(source_shingles) + len(target_shingles) - overlap)
            )
        return [is_similar]

    endpoints = ["source", "target"]
    pairs = materialize(pairs.toDF(*endpoints).distinct())
    for endpoint in endpoints:
        pairs = lookup_join(
            pairs.withColumn("node", col(endpoint)),
            texts,
            ["node"],
            "inner",
            TEXT_BROADCAST_BYTES,
            endpoints,
        )
        pairs = pairs.withColumnRenamed("text", f"{endpoint}_text")
    pairs_with_texts = pairs.withColumn("texts", array("source_text", "target_text"))
    return materialize(
        add_batch_columns(pairs_with_texts, "texts", check_similarity, "alike boolean")
        .filter("alike")
        .select(*endpoints)
    )


def _unresolved_leaves(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node``, ``size`` and ``component`` for leaves that share a bucket with a leaf of another component."""
    leaves = leaves.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    leaves = materialize(leaves.select("bucket", "node", "size", "component"))
    unresolved_buckets = (
        leaves.groupBy("bucket")
        .agg(_spans_components())
        .filter("spans_components")
        .select("bucket")
    )
    return (
        lookup_join(
            leaves, materialize_with_size(unresolved_buckets), ["bucket"], "left_semi"
        )
        .drop("bucket")
        .distinct()
    )


def _spans_components() -> Column:
    return (F.min("component") != F.max("component")).alias("spans_components")


def _find_candidate_pairs(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Use prefix filtering to find candidate node pairs, including every cross-component match among these texts.

    With shingles ordered from rarest to most frequent, the overlap of two texts is bounded by how many each has left
    from their first shared shingle onwards. A shingle's ``reach`` is the size of the largest text that could still
    match if this were the first shared shingle. Boilerplate sorts last, so its reach is too small to generate pairs.
    """

    def hash_shingle_batch(batch: pa.Array) -> list:
        hashes, sizes = hashed_shingles(batch, config.width)
        return [to_list_array(hashes.view(np.int64), sizes)]

    shingle_sets = materialize(
        add_batch_columns(
            texts, "text", hash_shingle_batch, "shingles array<long>"
        ).drop("text")
    )
    postings = shingle_sets.select(
        "node", "size", "component", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("uses"), _spans_components())
        .filter("spans_components")
    )
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("uses"), desc("shingle")))
        .cast("long")
    )
    max_match_size = floor(
        suffix_length * (100 + config.percent) / config.percent
    ) - col("size")
    prefix_postings = lookup_join(
        postings,
        materialize_with_size(shared_shingles.select("shingle", "uses")),
        ["shingle"],
    ).withColumn("reach", max_match_size)
    prefix_postings = materialize(
        prefix_postings.filter(100 * col("reach") >= config.percent * col("size")).drop(
            "uses"
        )
    )

    # The smaller text of a pair needs reach >= size. Prune whole components first, by minimum size and maximum reach.
    smaller_postings = prefix_postings.filter(col("reach") >= col("size"))
    smaller_postings = smaller_postings.withColumnsRenamed(
        {name: f"other_{name}" for name in ("node", "size", "component", "reach")}
    )
    join_keys = ["shingle", "other_component"]
    component_bounds = smaller_postings.groupBy(join_keys).agg(
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    )
    size_filter = (col("other_size") <= least("size", "reach")) & (
        col("size") <= col("other_reach")
    )
    candidates = lookup_join(
        prefix_postings, materialize_with_size(component_bounds), ["shingle"]
    ).filter(col("component") != col("other_component"))
    candidates = materialize_with_size(
        candidates.filter(size_filter).drop("other_size", "other_reach")
    )
    pairs = lookup_join(smaller_postings, candidates, join_keys).filter(size_filter)
    return pairs.select(least("node", "other_node"), greatest("node", "other_node"))
