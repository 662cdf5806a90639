"""Connected components, PageRank and shortest paths over edges with numeric ``source`` and ``target`` node IDs.

Each algorithm iterates until convergence, so paths of any length are supported. Lineage is truncated by materializing
the state in the shared scratch directory, and each materialized state is dropped once the next one has been written.
"""

import itertools
import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from skyledger.functions.columns import any_of, null_to_zero
from skyledger.operators.frames import union_by_name
from skyledger.operators.joins import lookup_join, materialize_with_size
from skyledger.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
    releases_spent_tables,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BLOCK = 500_000
PASSES_PER_STATE = 8


def _block_id(edge_count: int, edges_per_block: int, *key: Column | str) -> Column:
    return pmod(xxhash64(*key), lit(max(1, math.ceil(edge_count / edges_per_block))))


def _materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_with_metrics(df, rows=count("*"))
    return materialized, metrics["rows"]


@releases_spent_tables
def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another. A component's ID is one of its node IDs.

    Each iteration assigns random priorities, contracts each node into the top-priority node it is connected to within
    a block, and continues with the edges between the contracted nodes. This shrinks the graph by a constant factor on
    average. Blocks partition the edges rather than the nodes, so a high-degree node does not cause task skew.
    """
    not_self_loop = col("source") != col("target")
    edges, edge_count = _materialize_with_count(
        edges.select("source", "target").where(not_self_loop)
    )
    mappings = []
    while edge_count:
        seed = lit(len(mappings))
        prioritized = edges.select(
            "*",
            *[
                xxhash64(endpoint, seed).alias(f"{endpoint}_priority")
                for endpoint in ("source", "target")
            ],
        )
        block_components = prioritized.groupBy(
            _block_id(edge_count, edges_per_block, "source", "target", seed).alias(
                "block"
            )
        ).applyInPandas(_merge_within_block, "node long, component long, priority long")
        mapping = materialize(
            block_components.groupBy("node").agg(
                min_by("component", "priority").alias("component")
            )
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = (
                edges.join(mapping.toDF(endpoint, "component"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        canonical_edges = edges.select(
            least("source", "target"), greatest("source", "target")
        ).toDF("source", "target")
        edges, edge_count = _materialize_with_count(
            canonical_edges.where(not_self_loop).distinct()
        )

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = materialize(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _merge_within_block(edges: pd.DataFrame) -> pd.DataFrame:
    endpoint_codes, nodes = pd.factorize(
        np.concatenate([edges["source"], edges["target"]])
    )
    priorities = np.empty(len(nodes), dtype=np.int64)
    priorities[endpoint_codes] = np.concatenate(
        [edges["source_priority"], edges["target_priority"]]
    )
    priority_order = np.lexsort((nodes, priorities))
    nodes = nodes[priority_order]
    priorities = priorities[priority_order]
    left, right = np.split(np.argsort(priority_order)[endpoint_codes], 2)

    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame(
        {"node": nodes, "component": nodes[root], "priority": priorities[root]}
    )


class _Network:
    """Edges partitioned once for reuse across iterations. Each node gets a self-loop, flagged ``own``, to carry its state.

    To limit skew, a hub's outgoing edges are salted into buckets (the ``lane`` column) of about ``lane_links`` edges,
    and its state is replicated to each bucket.
    """

    def __init__(
        self, edges: DataFrame, lane_links: int, nodes: DataFrame | None = None
    ):
        salt_counts = edges.groupBy("source").agg(
            ceil(count("*") / lane_links).alias("lanes")
        )
        hubs = materialize_with_size(salt_counts.where(col("lanes") > 1))
        endpoints = edges.select(explode(array("source", "target")).alias("node"))
        nodes = (endpoints if nodes is None else endpoints.union(nodes)).distinct()
        self_loops = nodes.select(
            col("node").alias("source"),
            col("node").alias("target"),
            lit(True).alias("own"),
        )
        all_edges = lookup_join(
            union_by_name([edges.withColumn("own", lit(False)), self_loops]),
            hubs,
            ["source"],
            "left",
        ).fillna(1, "lanes")
        self._key = ["source"] if hubs.isEmpty() else ["source", "lane"]
        salted_edges = materialize(
            all_edges.withColumn("lane", pmod(xxhash64("target"), "lanes"))
        )
        self.links = salted_edges.repartition(*self._key).persist()

    def __enter__(self) -> "_Network":
        return self

    def __exit__(self, *_) -> None:
        self.links.unpersist()

    def nodes(self) -> DataFrame:
        return self.links.where("own").select(col("source").alias("node"), "lanes")

    def exchange(
        self, state: DataFrame, *aggregations: Column, senders: Column | None = None
    ) -> DataFrame:
        """Run one message-passing iteration, aggregating the state of each node and its in-neighbours into its next state."""
        source_state = state.withColumnRenamed("node", "source")
        if "lane" in self._key:
            source_state = source_state.withColumn(
                "lane", explode(sequence(lit(0), col("lanes") - 1))
            )
        messages = self.links.join(
            source_state.drop("lanes").hint("shuffle_hash"), self._key
        )
        if senders is not None:
            messages = messages.where(col("own") | senders)
        return messages.groupBy(col("target").alias("node")).agg(
            _own_node_value("lanes"), *aggregations
        )


def _own_node_value(name: str) -> Column:
    """Return an aggregate for :meth:`_Network.exchange` that preserves the node's own value."""
    return F.max(when(col("own"), col(name))).alias(name)


@releases_spent_tables
def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    lane_links: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node``. ``edges`` must be distinct, materialized and have a ``weight``.

    A node's raw score is 1 plus the damped contributions of its in-neighbours. The residual of this equation is
    propagated until it falls below ``tolerance`` times the total score. The scores are then normalized to sum to 1,
    which is equivalent to redistributing the scores of dangling nodes uniformly. Every few iterations, reduced rank
    extrapolation picks the combination of those iterations that minimizes the residual, for as long as this beats
    the convergence rate that plain iteration guarantees.
    """
    out_weights = materialize_with_size(
        edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    )
    share = (damping * col("weight") / col("leaving")).alias("share")
    residual_cols = [f"lack_{n}" for n in range(PASSES_PER_STATE)]
    inner_products = {
        f"{a}_{b}": F.sum(col(a) * col(b))
        for a, b in itertools.combinations_with_replacement(residual_cols, 2)
    }

    def sum_incoming(name: str) -> Column:
        return null_to_zero(F.sum(col("share") * col(name)))

    def apply_residuals(weights: Sequence[float]) -> Column:
        return sum(
            (
                float(weight) * col(col_name)
                for weight, col_name in zip(weights, residual_cols)
            ),
            col("score"),
        ).alias("score")

    with _Network(
        lookup_join(edges, out_weights, ["source"]).select("source", "target", share),
        lane_links,
    ) as network:
        checkpoint = state = network.nodes().withColumn("score", lit(1.0))
        plain_score, extrapolate, residual_norm = (
            apply_residuals([1] * len(residual_cols)),
            True,
            math.inf,
        )
        while True:
            state = network.exchange(
                state,
                _own_node_value("score"),
                (1 + sum_incoming("score") - _own_node_value("score")).alias(
                    residual_cols[0]
                ),
            )
            for n in range(1, len(residual_cols)):
                state = network.exchange(
                    state,
                    *map(_own_node_value, ["score", *residual_cols[:n]]),
                    sum_incoming(residual_cols[n - 1]).alias(residual_cols[n]),
                )
            totals = {
                "total": null_to_zero(F.sum(plain_score)),
                "lacking": null_to_zero(F.sum(F.abs(residual_cols[-1]))),
            }
            previous_checkpoint, (checkpoint, metrics) = (
                checkpoint,
                materialize_with_metrics(state, **totals, **inner_products),
            )
            drop_materialized(previous_checkpoint)
            if metrics["lacking"] <= tolerance * metrics["total"]:
                return checkpoint.select(
                    "node",
                    try_divide(plain_score, lit(metrics["total"])).alias("score"),
                )
            extrapolate, residual_norm = (
                extrapolate
                and metrics["lacking"] <= residual_norm * damping ** len(residual_cols),
                metrics["lacking"],
            )
            gram = np.array(
                [
                    [metrics[f"{min(a, b)}_{max(a, b)}"] for b in residual_cols]
                    for a in residual_cols
                ]
            )
            state = checkpoint.select(
                "node",
                "lanes",
                (
                    apply_residuals(_extrapolation_weights(gram))
                    if extrapolate
                    else plain_score
                ),
            )


def _extrapolation_weights(gram: np.ndarray) -> np.ndarray:
    """Return the weight of each iteration's residual in the score update, given the residuals' Gram matrix.

    Adding a residual to the scores replaces it with the next one, so the weights are a least-squares fit of the first
    residual by the successive differences. One more plain iteration on top of that fit needs no extra computation,
    and shifts the weights by one position.
    """
    differences = -np.diff(np.eye(len(gram)), axis=0)
    normal_matrix = differences @ gram @ differences.T
    scale = 1 / np.sqrt(np.diag(normal_matrix).clip(np.finfo(float).tiny))
    coefficients = (
        scale
        * np.linalg.lstsq(
            scale[:, None] * normal_matrix * scale,
            scale * (differences @ gram[:, 0]),
            rcond=1e-13,
        )[0]
    )
    return np.append(1.0, coefficients)


@releases_spent_tables
def shortest_paths(
    edges: DataFrame,
    origins: DataFrame,
    cost_cols: Sequence[str],
    lane_links: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return the minimum total costs for every ``node`` reachable from a ``node`` in ``origins``.

    Each cost column is minimized independently and must hold non-negative integers. Only nodes whose totals improved
    in the previous iteration propagate them. ``edges`` should be materialized.
    """
    origins = materialize(origins.select("node").distinct())
    min_totals = [
        F.min(col(f"total_{cost}") + null_to_zero(cost)).alias(f"total_{cost}")
        for cost in cost_cols
    ]
    improved = any_of(
        ~min_total.eqNullSafe(_own_node_value(f"total_{cost}"))
        for min_total, cost in zip(min_totals, cost_cols)
    ).alias("improved")
    with _Network(
        edges.select("source", "target", *cost_cols), lane_links, origins
    ) as network:
        initial_values = {
            "improved": lit(True),
            **{f"total_{cost}": lit(0).cast("long") for cost in cost_cols},
        }
        state, has_updates = (
            network.nodes().join(origins.withColumns(initial_values), "node", "left"),
            True,
        )
        while has_updates:
            previous_state = state
            for _ in range(PASSES_PER_STATE):
                state = network.exchange(
                    state, *min_totals, improved, senders=col("improved")
                )
            state, metrics = materialize_with_metrics(
                state, improved=count_if("improved")
            )
            drop_materialized(previous_state)
            has_updates = metrics["improved"] > 0
    return state.select(
        "node", *[col(f"total_{cost}").alias(cost) for cost in cost_cols]
    ).dropna()
