"""Random forest training (Breiman 2001) within a single task, depthwise and vectorised across trees."""

from dataclasses import dataclass

import numpy as np

FOREST_SCHEMA = (
    "n_trees int, centre array<double>, scale array<double>, "
    "feature array<int>, threshold array<double>, left array<int>, value array<double>"
)


@dataclass(frozen=True)
class Forest:
    """Feature scaling parameters and flat node arrays for all trees. The first ``n_trees`` nodes are the roots.

    A node's children are at ``left`` and ``left + 1``; a leaf has ``left == -1`` and predicts its ``value``.
    """

    n_trees: int
    centre: np.ndarray
    scale: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def predict_each(self, features: np.ndarray) -> np.ndarray:
        """Return per-tree predictions with shape ``(n_trees, n_rows)``."""
        scaled = (features - self.centre) / self.scale
        rows = np.arange(len(features))
        node = np.repeat(np.arange(self.n_trees)[:, None], len(features), axis=1)
        while (is_split := self.left[node] >= 0).any():
            node = np.where(
                is_split,
                self.left[node]
                + (scaled[rows, self.feature[node]] > self.threshold[node]),
                node,
            )
        return self.value[node]

    def predict(self, features: np.ndarray) -> np.ndarray:
        tree_predictions = self.predict_each(features)
        return np.clip(
            sum(tree_predictions) / self.n_trees,
            tree_predictions.min(axis=0),
            tree_predictions.max(axis=0),
        )


def grow_forest(
    features: np.ndarray, target: np.ndarray, criterion: str, n_trees: int, seed: int
) -> Forest:
    """Train fully grown trees on bootstrap samples, searching every split of every standardised feature.

    For a given seed, the first ``k`` trees are identical to a forest trained with ``n_trees=k``.
    """
    node_value_fn, split_loss_fn = _CRITERIA[criterion]
    centre = features.mean(axis=0)
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1.0)
    target_order = np.argsort(target, kind="stable")
    x = ((features - centre) / scale)[target_order].T
    y = target[target_order]
    feature_order = np.argsort(x, kind="stable")
    sorted_x = np.sort(x).ravel()
    global_ranks = np.argsort(feature_order) + len(y) * np.arange(len(x))[:, None]

    bootstrap = np.sort(
        np.random.default_rng(seed).integers(len(y), size=(n_trees, len(y)))
    )
    level = _Level(bootstrap.ravel(), np.full(n_trees, len(y)))
    node_arrays = []
    n_nodes = 0
    while level_size := len(level.sizes):
        n_nodes += level_size
        feature = np.zeros(level_size, int)
        threshold = np.zeros(level_size)
        left = np.full(level_size, -1)
        node_arrays.append((feature, threshold, left, node_value_fn(y, level)))
        impure = (
            y[level.rows[level.starts]] < y[level.rows[level.starts + level.sizes - 1]]
        )
        if not impure.any():
            break
        level = _Level(level.rows[impure[level.node]], level.sizes[impure])

        # Sort each node's rows by every feature and select the best split between two distinct values.
        offset = level.node * x.size
        ranks = np.sort(global_ranks.take(level.rows, axis=1) + offset) - offset
        values = sorted_x.take(ranks)
        loss = split_loss_fn(y, level, feature_order.take(ranks))
        np.copyto(loss[:, :-1], np.inf, where=values[:, :-1] == values[:, 1:])
        loss[:, level.starts + level.sizes - 1] = np.inf
        min_loss = loss.min(axis=0)
        best_positions = np.flatnonzero(
            min_loss == np.minimum.reduceat(min_loss, level.starts)[level.node]
        )
        split = best_positions[np.searchsorted(best_positions, level.starts)]
        best_feature = loss[:, split].argmin(axis=0)
        valid = np.isfinite(min_loss[split])

        # Record the splits and partition the rows among the child nodes, which form the next level.
        lower = values[best_feature, split]
        upper = values[best_feature, split + 1]
        mid = np.where((lower + upper) / 2 < upper, (lower + upper) / 2, lower)
        left_child = 2 * (np.cumsum(valid) - 1)
        feature[impure], threshold[impure], left[impure] = (
            best_feature,
            mid,
            np.where(valid, n_nodes + left_child, -1),
        )
        child = left_child[level.node] + (
            x[best_feature[level.node], level.rows] > mid[level.node]
        )
        child, rows = np.divmod(
            np.sort((child * len(y) + level.rows)[valid[level.node]]), len(y)
        )
        level = _Level(rows, np.bincount(child))
    return Forest(n_trees, centre, scale, *map(np.concatenate, zip(*node_arrays)))


class _Level:
    """All nodes at one depth. ``rows`` stores each node's row indices contiguously, sorted by target."""

    def __init__(self, rows: np.ndarray, sizes: np.ndarray):
        self.rows = rows
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.node = np.repeat(np.arange(len(sizes)), sizes)


def _means(y: np.ndarray, level: _Level) -> np.ndarray:
    node_min = y[level.rows[level.starts]]
    return (
        node_min
        + np.add.reduceat(y[level.rows] - node_min[level.node], level.starts)
        / level.sizes
    )


def _medians(y: np.ndarray, level: _Level) -> np.ndarray:
    return y[
        level.rows[level.starts + [(level.sizes - 1) // 2, level.sizes // 2]]
    ].mean(axis=0)


def _squared_losses(y: np.ndarray, level: _Level, ordered: np.ndarray) -> np.ndarray:
    """Score the split after each ``ordered`` row, per feature. Scores rank a node's splits by squared error."""
    n_left = np.arange(1, len(level.rows) + 1) - level.starts[level.node]
    centred_sum = np.cumsum(y.take(ordered) - _means(y, level)[level.node], axis=1)
    return (
        centred_sum
        * centred_sum
        * (-1 / np.maximum(n_left * (level.sizes[level.node] - n_left), 1))
    )


def _absolute_losses(y: np.ndarray, level: _Level, ordered: np.ndarray) -> np.ndarray:
    """Score splits like ``_squared_losses``, but by absolute error around each child's median.

    Advancing the split moves one row from the right child to the left. Each child's loss changes by the row's
    distance to that child's median, computed with or without the row, whichever gives an odd count.
    """
    positions = np.arange(len(level.rows))
    bits = len(level.rows).bit_length()
    target_order = np.sort(
        (ordered << bits) + (((level.node * len(y)) << bits) + positions)
    ) & ((1 << bits) - 1)
    ranks = np.empty_like(target_order)
    np.put_along_axis(ranks, target_order, positions, axis=1)
    reverse_order = (2 * level.starts + level.sizes - 1)[level.node] - positions
    medians = y[level.rows].take(
        _odd_medians(np.vstack([ranks, ranks.take(reverse_order, axis=1)]), level)
    )
    targets = y.take(ordered)
    left = medians[: len(ranks)]
    right = medians[len(ranks) :].take(reverse_order, axis=1)
    return np.cumsum(np.abs(targets - left) - np.abs(targets - right), axis=1)


def _odd_medians(ranks: np.ndarray, level: _Level) -> np.ndarray:
    """Compute the running median of ``ranks`` per node, excluding the current position when the count is even.

    Ranks are removed from a sorted linked list, last position first. Each removal moves the median by at most one link.
    """
    offsets = np.arange(len(ranks))[:, None] * ranks.shape[1]
    ranks = (ranks + offsets).ravel()
    prev_rank = np.arange(-1, len(ranks))
    next_rank = np.arange(1, len(ranks) + 2)
    size_order = np.argsort(-level.sizes, kind="stable")
    starts = (level.starts[size_order] + offsets).T.ravel()
    sizes = level.sizes[size_order].repeat(len(offsets))
    current_medians = starts + (sizes - 1) // 2
    medians = ranks.copy()
    counts = np.arange(sizes[0], 1, -1)
    for count, n_active in zip(
        counts.tolist(), np.searchsorted(-sizes, -counts, side="right").tolist()
    ):
        position = starts[:n_active] + (count - 1)
        median = current_medians[:n_active]
        removed = ranks[position]
        if count % 2:
            medians[position] = median
            median += (prev_rank[median] - median) * (removed >= median)
        else:
            median += (next_rank[median] - median) * (removed <= median)
            medians[position] = median
        predecessor = prev_rank[removed]
        successor = next_rank[removed]
        next_rank[predecessor], prev_rank[successor] = successor, predecessor
    return medians.reshape(len(offsets), -1) - offsets


_CRITERIA = {"mse": (_means, _squared_losses), "mae": (_medians, _absolute_losses)}
