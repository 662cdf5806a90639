"""Maximum inner product search using randomly rotated one-bit codes (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector is centred, randomly rotated and quantized to its sign bits. Two scalars convert a query's inner product
with those signs into an unbiased estimate of the true product and an error bound. Only vectors whose upper bound is at
least the query's current k-th best score are then reranked with exact scores.

The queries and the index are each hash-partitioned into blocks, and every pair of blocks is one unit of work. Neither
side is broadcast or collected, so both can be arbitrarily large.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from skyledger.functions.columns import null_to_zero
from skyledger.llm.batches import add_batch_columns, share
from skyledger.llm.words import indices_within_groups
from skyledger.scratch import materialize, materialize_with_metrics, drop_materialized

# Batch sizes: queries and codes per matrix product, and pairs per exact scoring step.
_QUERY_STEP = 256
_CODE_STEP = 2048
_PAIR_STEP = 2048
_ROUNDING_TOLERANCE = 1e-5


class Quantizer(NamedTuple):
    """A one-bit vector quantizer. ``rotation`` has orthonormal rows and one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, embeddings: pa.Array) -> list:
        """Return the packed sign bits, the scale that makes the inner product estimate unbiased, and its standard error."""
        unit_vectors, norms = _normalize_rows(
            _to_padded_matrix(embeddings, len(self.centre)) - self.centre
        )
        rotated = unit_vectors @ self.rotation
        num_bits = self.rotation.shape[1]
        alignment = np.abs(rotated).sum(axis=1).clip(1) / math.sqrt(num_bits)
        standard_error = norms * np.sqrt(
            (1 / alignment**2 - 1).clip(0) / (num_bits - 1)
        )
        return [
            list(map(bytes, np.packbits(rotated > 0, axis=1))),
            norms / alignment / math.sqrt(num_bits),
            standard_error,
        ]


class VectorIndex(NamedTuple):
    """``entries`` is a materialized table of ``size`` rows: ``vec_id``, ``embedding``, ``code``, ``scale``, ``error``."""

    quantizer: Quantizer
    entries: DataFrame
    size: int


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by ``vec_id``, keeping the lexicographically smallest ``embedding``.

    A row is invalid if its id is null, or its vector is null, all zeros, empty or has a null or non-finite element.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def build_index(
    vectors: DataFrame, min_bits: int = 256, sample_rows: int = 2048, seed: int = 0
) -> VectorIndex:
    """Index the vectors returned by :func:`clean_vectors`. Shorter vectors are zero-padded; other columns are ignored.

    Codes have one bit per dimension, at least ``min_bits``, rounded up to a multiple of 64; more bits tighten the
    bounds. The centre is the median of up to ``sample_rows`` vectors and only affects how many are scored exactly.
    """
    valid_vectors, metrics = materialize_with_metrics(
        clean_vectors(vectors),
        rows=count("*"),
        width=null_to_zero(F.max(F.size("embedding"))),
    )
    dimensions = metrics["width"]
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id"))
        .limit(sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centre = (
        np.median(_to_padded_matrix(sample, dimensions), axis=0)
        if dimensions
        else np.zeros(0)
    )
    num_bits = 64 * math.ceil(max(dimensions, min_bits) / 64)
    quantizer = Quantizer(
        centre,
        np.linalg.qr(
            np.random.default_rng(seed).standard_normal((num_bits, dimensions))
        ).Q.T,
    )
    entries = materialize(
        add_batch_columns(
            valid_vectors,
            "embedding",
            quantizer.encode,
            "code binary, scale double, error double",
        )
    )
    drop_materialized(valid_vectors)
    return VectorIndex(quantizer, entries, metrics["rows"])


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 2.5,
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` for the top ``k`` vectors found per query.

    The score is the exact inner product in double precision, and ties go to the smaller id. A true neighbour is missed
    only if underestimated by more than ``confidence`` standard errors (under 1% of the time at 2.5). An empty index and
    queries dropped by :func:`clean_vectors` give no rows. If there are fewer than ``k`` candidates, all are returned.
    """
    queries, metrics = materialize_with_metrics(clean_vectors(queries), rows=count("*"))
    num_query_blocks, num_index_blocks = (
        max(1, math.ceil(num_rows / block_rows))
        for num_rows in (metrics["rows"], index.size)
    )
    load_quantizer = share(queries.sparkSession, index.quantizer)

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def search_blocks(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _BlockSearch(
            load_quantizer(), query_block, index_block, k, skip_own_id
        ).run(confidence)

    block_keys = ["query_block", "index_block"]
    replicated_queries = queries.withColumn(
        block_keys[0], assign_block(num_query_blocks)
    ).withColumn(block_keys[1], explode_blocks(num_index_blocks))
    replicated_entries = index.entries.withColumn(
        block_keys[0], explode_blocks(num_query_blocks)
    ).withColumn(block_keys[1], assign_block(num_index_blocks))
    block_pairs = replicated_queries.groupBy(*block_keys).cogroup(
        replicated_entries.groupBy(*block_keys)
    )
    candidates = block_pairs.applyInArrow(
        search_blocks, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class _BlockSearch:
    """Top-``k`` search of one index block for each query in a query block. Entries are sorted by id."""

    def __init__(
        self,
        quantizer: Quantizer,
        queries: pa.Table,
        entries: pa.Table,
        k: int,
        skip_own_id: bool,
    ):
        self.quantizer = quantizer
        self.entries = entries.sort_by("vec_id")
        self.k = k
        self.skip_own_id = skip_own_id
        self.query_ids, self.ids = (
            queries["vec_id"].to_numpy(),
            self.entries["vec_id"].to_numpy(),
        )
        self.queries = _to_padded_matrix(
            queries["embedding"].combine_chunks(), len(quantizer.centre)
        )
        self.vectors = _to_padded_matrix(
            self.entries["embedding"].combine_chunks(), len(quantizer.centre)
        )
        self.scores = np.full((len(queries), k), -np.inf)
        self.best = np.full((len(queries), k), len(entries))

    def run(self, confidence: float) -> pa.Table:
        centre, rotation = self.quantizer
        unit_queries, norms = _normalize_rows(self.queries)
        rotated = (unit_queries @ rotation).astype(np.float32)
        centre_scores = (
            unit_queries @ centre + _ROUNDING_TOLERANCE * np.abs(centre).sum()
        )
        for entry_start in range(0, len(self.ids), _CODE_STEP):
            batch = self.entries.slice(entry_start, _CODE_STEP)
            packed_codes = np.frombuffer(
                b"".join(batch["code"].to_pylist()), np.uint8
            ).reshape(len(batch), -1)
            signs = np.unpackbits(packed_codes, axis=1).T.astype(np.float32) * 2 - 1
            scale = batch["scale"].to_numpy()
            margin = confidence * batch["error"].to_numpy()
            for query_start in range(0, len(rotated), _QUERY_STEP):
                query_rows = slice(query_start, query_start + _QUERY_STEP)
                upper_bounds = (rotated[query_rows] @ signs) * scale + margin
                if entry_start == 0 and len(batch) > 2 * self.k:
                    # Rerank the entries with the highest bounds first to set each query's pruning threshold.
                    seed_mask = (
                        upper_bounds
                        >= np.partition(upper_bounds, -2 * self.k, axis=1)[
                            :, [-2 * self.k]
                        ]
                    )
                    self._rerank(query_rows, entry_start, seed_mask)
                    upper_bounds[seed_mask] = np.nan
                self._rerank(
                    query_rows,
                    entry_start,
                    upper_bounds
                    >= (
                        self.scores[query_rows, -1] / norms[query_rows]
                        - centre_scores[query_rows]
                    )[:, None],
                )
        query_indices, ranks = np.nonzero(self.best < len(self.ids))
        neighbour_ids = self.ids[self.best[query_indices, ranks]]
        return pa.table(
            {
                "query_id": self.query_ids[query_indices],
                "vec_id": neighbour_ids,
                "score": self.scores[query_indices, ranks],
            }
        )

    def _rerank(
        self, query_rows: slice, entry_start: int, candidate_mask: np.ndarray
    ) -> None:
        query_indices, entry_indices = np.nonzero(candidate_mask)
        entry_indices = entry_indices + entry_start
        if self.skip_own_id:
            ids_differ = (
                self.query_ids[query_rows][query_indices] != self.ids[entry_indices]
            )
            query_indices, entry_indices = (
                query_indices[ids_differ],
                entry_indices[ids_differ],
            )
        batches = [
            slice(start, start + _PAIR_STEP)
            for start in range(0, len(query_indices), _PAIR_STEP)
        ]
        exact_scores = [
            (
                self.queries[query_rows][query_indices[batch]]
                * self.vectors[entry_indices[batch]]
            ).sum(axis=1)
            for batch in batches
        ]
        scores = np.concatenate([self.scores[query_rows].ravel(), *exact_scores])
        entry_indices = np.concatenate([self.best[query_rows].ravel(), entry_indices])
        query_indices = np.concatenate(
            [np.repeat(np.arange(len(candidate_mask)), self.k), query_indices]
        )
        eligible = np.flatnonzero(scores >= self.scores[query_rows, -1][query_indices])
        sort_order = eligible[
            np.lexsort(
                (entry_indices[eligible], -scores[eligible], query_indices[eligible])
            )
        ]
        top_k = sort_order[
            indices_within_groups(np.bincount(query_indices[eligible])) < self.k
        ].reshape(-1, self.k)
        self.scores[query_rows], self.best[query_rows] = (
            scores[top_k],
            entry_indices[top_k],
        )


def _to_padded_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate lists into a float64 matrix. Elements beyond ``dimensions`` would only be multiplied by zero."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(embeddings), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors and L2 norms, avoiding overflow when squaring. A zero row gets a tiny positive norm."""
    max_abs = np.abs(matrix).max(axis=1, initial=np.finfo(float).tiny, keepdims=True)
    norms = max_abs * np.linalg.norm(matrix / max_abs, axis=1, keepdims=True).clip(1)
    return matrix / norms, norms[:, 0]
