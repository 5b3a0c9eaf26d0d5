"""Learned space partitioning (Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor
Search", 2020): split a sample's k-NN graph into balanced partitions, then train a classifier to route new vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np

_GRAPH_DEGREE = 16
_GRAPH_ROWS_PER_BATCH = 256
# Maximum partition size, as a multiple of the mean partition size.
_MAX_IMBALANCE = 1.05
_CENTROID_STEPS, _CUT_STEPS = 8, 8
_TRAINING_STEPS = 300
_BATCH_ROWS = 512
_LEARNING_RATE = 0.5


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm and cast them to float32. Zero vectors stay zero."""
    tiny = np.finfo(np.float64).tiny
    scaled = vectors / np.maximum(
        np.abs(vectors).max(axis=1, keepdims=True, initial=0), tiny
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)
    ).astype(np.float32)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, usually including the point itself."""
    degree = min(_GRAPH_DEGREE, len(points))
    batches = (
        points[start : start + _GRAPH_ROWS_PER_BATCH]
        for start in range(0, len(points), _GRAPH_ROWS_PER_BATCH)
    )
    return np.vstack(
        [
            np.argpartition(batch @ points.T, -degree, axis=1)[:, -degree:].copy()
            for batch in batches
        ]
    )


def _assign_with_capacity(affinity: np.ndarray) -> np.ndarray:
    """Assign each point to its highest-affinity partition with spare capacity, prioritising points by affinity."""
    num_points, num_partitions = affinity.shape
    capacity = np.full(
        num_partitions, ceil(_MAX_IMBALANCE * num_points / num_partitions)
    )
    part_ids = np.full(num_points, -1)
    while len(unassigned := np.flatnonzero(part_ids < 0)):
        best_parts = np.where(capacity > 0, affinity[unassigned], -np.inf).argmax(
            axis=1
        )
        order = np.lexsort((-affinity[unassigned, best_parts], best_parts))
        unassigned = unassigned[order]
        best_parts = best_parts[order]
        within_capacity = (
            np.arange(len(best_parts)) - np.searchsorted(best_parts, best_parts)
            < capacity[best_parts]
        )
        part_ids[unassigned[within_capacity]] = best_parts[within_capacity]
        capacity -= np.bincount(best_parts[within_capacity], minlength=num_partitions)
    return part_ids


def _neighbour_shares(
    graph: np.ndarray, part_ids: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Return the fraction of each point's edges, incoming and outgoing, that connect it to each partition."""
    src = np.repeat(np.arange(len(graph)), graph.shape[1])
    dst = graph.ravel()
    flat_idx = np.concatenate(
        [src * num_partitions + part_ids[dst], dst * num_partitions + part_ids[src]]
    )
    edge_counts = (
        np.bincount(flat_idx, minlength=len(graph) * num_partitions)
        .reshape(-1, num_partitions)
        .astype(np.float32)
    )
    return edge_counts / edge_counts.sum(axis=1, keepdims=True)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each point's partition id, keeping partition sizes balanced and the edge cut small.

    Starts from capacity-constrained k-means, then moves points to the partition holding most of their neighbours,
    subject to capacity, while that reduces the edge cut.
    """
    part_ids = _assign_with_capacity(
        points @ points[rng.choice(len(points), num_partitions, replace=False)].T
    )
    for _ in range(_CENTROID_STEPS):
        part_ids = _assign_with_capacity(
            points
            @ l2_normalise(
                np.eye(num_partitions, dtype=np.float32)[part_ids].T @ points
            ).T
        )
    for _ in range(_CUT_STEPS):
        new_part_ids = _assign_with_capacity(
            _neighbour_shares(graph, part_ids, num_partitions)
        )
        if (new_part_ids[graph] != new_part_ids[:, None]).sum() >= (
            part_ids[graph] != part_ids[:, None]
        ).sum():
            break
        part_ids = new_part_ids
    return part_ids


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier that maps L2-normalised vectors to partitions. The last row of ``weights`` is the bias."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int) -> PartitionRouter:
        """Train with the Adam optimiser to predict the partition distribution of each sample vector's neighbours."""
        points = l2_normalise(sample)
        rng = np.random.default_rng(seed)
        weights = np.zeros((points.shape[1] + 1, num_partitions), np.float32)
        if num_partitions == 1:
            return cls(weights)
        graph = build_knn_graph(points)
        soft_labels = _neighbour_shares(
            graph, partition_graph(points, graph, num_partitions, rng), num_partitions
        )
        inputs = np.pad(points, ((0, 0), (0, 1)), constant_values=1)
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, _TRAINING_STEPS + 1):
            batch_idx = rng.integers(len(inputs), size=_BATCH_ROWS)
            logits = inputs[batch_idx] @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = inputs[batch_idx].T @ (
                exp_logits / exp_logits.sum(axis=1, keepdims=True)
                - soft_labels[batch_idx]
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * update
        return cls(weights)

    @property
    def dimensions(self) -> int:
        """The number of input dimensions the classifier uses."""
        return len(self.weights) - 1

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unnormalised log probability of each partition for each vector."""
        return (
            l2_normalise(vectors) @ self.weights[:-1].astype(np.float64)
            + self.weights[-1]
        )
