"""Brute-force reference implementations of the iterative algorithms."""

import math

import numpy as np


def reference_connected_components(edges: list[tuple]) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if component.intersection(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def reference_page_rank(weights: dict[tuple, float], damping: float = 0.85) -> dict:
    """Compute PageRank by solving its linear system directly."""
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0),
                teleport,
            ),
        )
    )


def reference_shortest_path_costs(edge_costs: dict[tuple, int], origin) -> dict:
    distances, previous_distances = {origin: 0}, None
    while distances != previous_distances:
        previous_distances = dict(distances)
        for (source, target), cost in edge_costs.items():
            if source in distances:
                distances[target] = min(
                    distances.get(target, math.inf), distances[source] + cost
                )
    return distances


def reference_simplify_path(path: list[tuple], tolerance: float) -> list[tuple]:
    """Simplify time-ordered (second, latitude, longitude) points with recursive Douglas-Peucker."""
    if len(path) <= 2:
        return path
    first, last = path[0], path[-1]

    def compute_deviation(point: tuple) -> float:
        fraction = (point[0] - first[0]) / (last[0] - first[0])
        return math.dist(
            point[1:], [a + fraction * (b - a) for a, b in zip(first[1:], last[1:])]
        )

    split_index = max(
        range(1, len(path) - 1), key=lambda index: compute_deviation(path[index])
    )
    if compute_deviation(path[split_index]) <= tolerance:
        return [first, last]
    return reference_simplify_path(path[: split_index + 1], tolerance)[
        :-1
    ] + reference_simplify_path(path[split_index:], tolerance)
