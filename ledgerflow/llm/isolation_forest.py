"""Isolation forest (Liu, Ting and Zhou): outliers take fewer random splits to isolate.

As in the random cut forest of Guha et al., the split feature is chosen with probability proportional
to its range. This avoids flagging a point for a small value in a mostly zero feature, but requires
all features to be on the same scale.
"""

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points`` points."""
    return 2 * sum(1 / k for k in range(2, num_points + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per array row, where node ``n`` has children ``2n`` and ``2n + 1``.

    A point goes right if its feature value exceeds the node's split threshold. Terminal nodes have
    an infinite threshold, so their points go left down to the last level, which stores path lengths.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    sample_size: int

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, sample_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent random subsample of the points."""
        rng = np.random.default_rng(seed)
        sample_size = min(sample_size, len(points))
        max_depth = math.ceil(math.log2(max(sample_size, 2)))
        features = np.zeros((trees, 2**max_depth), np.int64)
        splits = np.full(features.shape, np.inf)
        path_lengths = np.zeros(features.shape)
        for tree in range(trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, node_points = stack.pop()
                if depth == max_depth or (node_points == node_points[:1]).all():
                    leaf = (node << (max_depth - depth)) - 2**max_depth
                    path_lengths[tree, leaf] = depth + average_path_length(
                        len(node_points)
                    )
                    continue
                ranges = np.ptp(node_points, axis=0)
                features[tree, node] = rng.choice(len(ranges), p=ranges / ranges.sum())
                values = node_points[:, features[tree, node]]
                splits[tree, node] = rng.uniform(values.min(), values.max())
                goes_right = values > splits[tree, node]
                stack.append((2 * node, depth + 1, node_points[~goes_right]))
                stack.append((2 * node + 1, depth + 1, node_points[goes_right]))
        return cls(features, splits, path_lengths, sample_size)

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1; inliers score about 0.5 or less. All are 0.5 if ``sample_size < 2``."""
        if self.sample_size < 2:
            return np.full(len(points), 0.5)
        trees, num_leaves = self.splits.shape
        tree_idx = np.arange(trees)
        point_idx = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            goes_right = (
                points[point_idx, self.features[tree_idx, nodes]]
                > self.splits[tree_idx, nodes]
            )
            nodes = 2 * nodes + goes_right
        mean_path_length = self.path_lengths[tree_idx, nodes - num_leaves].mean(axis=1)
        return 2 ** (-mean_path_length / average_path_length(self.sample_size))
