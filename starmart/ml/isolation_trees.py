"""NumPy routines for building and scoring isolation trees inside Spark tasks.

Based on Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. Trees are complete and stored in level
order. A node that cannot be split has an infinite threshold and sends its points to the left child.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_MAX_TABLE_CELLS = 100_000


class Tree(NamedTuple):
    """The split feature and threshold of each internal node, and the path length of each leaf."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray


class ScoreGrid(NamedTuple):
    """Precomputed scores for the cells between all split thresholds. Upper edges are inclusive."""

    edges: list[np.ndarray]
    scores: np.ndarray

    def look_up(self, points: np.ndarray) -> np.ndarray:
        """Look up scores by binary search instead of traversing every tree."""
        return self.scores[tuple(map(np.searchsorted, self.edges, points.T))]

    def region_above(self, threshold: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the mask and edges of cells above ``threshold``, with redundant edges removed."""
        mask, edges = self.scores > threshold, []
        for axis, axis_edges in enumerate(self.edges):
            slices = np.moveaxis(mask, axis, 0).reshape(len(axis_edges), -1)
            is_boundary = np.append(np.diff(slices, axis=0).any(axis=1), True)
            mask = mask.compress(is_boundary, axis)
            edges.append(axis_edges[is_boundary])
        return mask, edges


def expected_path_length(sizes: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits to isolate a point, for each sample size."""
    n = np.maximum(sizes, 3)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(np.greater(sizes, 2), estimate, np.equal(sizes, 2))


def grow(
    points: np.ndarray, is_boolean: np.ndarray, random: np.random.Generator
) -> Tree:
    """Grow a random tree to the depth limit, normalising path lengths by the expected length.

    Boolean features are always split at 0.5, since all thresholds between 0 and 1 are equivalent.
    """
    node = np.zeros(len(points), dtype=int)
    depths = np.zeros(1)
    features, thresholds = [], []
    for level in range(math.ceil(math.log2(len(points)))):
        nodes = np.arange(2**level)
        low = np.full((len(nodes), points.shape[1]), points.max())
        high = np.full_like(low, points.min())
        np.minimum.at(low, node, points)
        np.maximum.at(high, node, points)

        feature = np.argmax(np.where(high > low, random.random(low.shape), -1), axis=1)
        low = low[nodes, feature]
        high = high[nodes, feature]
        fraction = np.where(is_boolean[feature], 0.5, random.random(len(nodes)))
        threshold = np.where(high > low, low + fraction * (high - low), np.inf)

        node = 2 * node + (
            points[np.arange(len(points)), feature[node]] > threshold[node]
        )
        depths = np.repeat(depths + (high > low), 2)
        features.append(feature)
        thresholds.append(threshold)
    leaf_adjustments = expected_path_length(np.bincount(node, minlength=len(depths)))
    path_lengths = (depths + leaf_adjustments) / expected_path_length(len(points))
    return Tree(np.concatenate(features), np.concatenate(thresholds), path_lengths)


def walk(trees: Sequence[Tree], points: np.ndarray) -> np.ndarray:
    """Score each point in (0, 1] from its mean path length. Higher is more anomalous."""
    row_indices = np.arange(len(points))
    total_length = np.zeros(len(points))
    for features, thresholds, path_lengths in trees:
        node = np.zeros(len(points), dtype=int)
        for _ in range(len(thresholds).bit_length()):
            node = (
                2 * node + 1 + (points[row_indices, features[node]] > thresholds[node])
            )
        total_length += path_lengths[node - len(thresholds)]
    return 2 ** (-total_length / len(trees))


def score_grid(trees: Sequence[Tree], width: int) -> ScoreGrid | None:
    """Precompute the ``walk`` score of each cell, or return None if there are too many cells.

    One numeric and one boolean feature, for example, stay within the limit.
    """
    features = np.concatenate([tree.features for tree in trees])
    thresholds = np.concatenate([tree.cuts for tree in trees])
    edges = [
        np.union1d(thresholds[features == feature], np.inf) for feature in range(width)
    ]
    if math.prod(map(len, edges)) > _MAX_TABLE_CELLS:
        return None
    corners = np.stack(np.meshgrid(*edges, indexing="ij"), axis=-1)
    return ScoreGrid(
        edges, walk(trees, corners.reshape(-1, width)).reshape(corners.shape[:-1])
    )
