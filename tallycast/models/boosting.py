"""Gradient-boosted trees (Friedman 2001) on lag features, with one model per series.

Each tree uses a random subset of the lags. When the subset is a single lag (e.g. 30% of five), the tree is a step
function and is fitted from cumulative sums, vectorised over a batch of series. Multi-lag trees are grown depthwise.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column

from tallycast.models.base import model_udf

ENSEMBLE_TYPE = "struct<base: double, trees: array<struct<lags: array<int>, thresholds: array<double>, leaves: array<double>>>>"
_FIT_FIELDS = {
    "forecasts": "array<double>",
    "training_rows": "int",
    "label_sd": "double",
    "train_rmse": "double",
    "train_mae": "double",
    "ensemble": ENSEMBLE_TYPE,
}

# Days per training batch: large enough to amortise NumPy's call overhead, small enough to fit in the CPU cache.
_BLOCK_DAYS = 50_000
# Gains within this relative tolerance differ only by rounding. Ties go to the earlier lag, then the lower threshold.
_TIE_TOLERANCE = 1e-9


# (leaf index, lag index, sorted lag values in the leaf, row count per value, residual sum per value)
SplitCandidate = tuple[int, int, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tree:
    """A regression tree on lag features, indexed oldest first. Values equal to a threshold go to the right child.

    Stores a lag index and a threshold per internal node, in level order. A step function instead stores a single lag
    index, with its thresholds in ascending order.
    """

    lags: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def unsplit(cls) -> "Tree":
        return cls(np.empty(0, np.int32), np.empty(0), np.zeros(1))

    @classmethod
    def steps(cls, lag: int, thresholds: np.ndarray, leaves: np.ndarray) -> "Tree":
        return cls(np.array([lag], np.int32), thresholds, leaves)

    def leaf_of(self, lags: np.ndarray) -> np.ndarray:
        if len(self.lags) == 1:
            return np.searchsorted(
                self.thresholds, lags[..., self.lags[0]], side="right"
            )
        node = np.zeros((*lags.shape[:-1], 1), int)
        for _ in range(len(self.lags).bit_length()):
            node = (
                2 * node
                + 1
                + (
                    np.take_along_axis(lags, self.lags[node], -1)
                    >= self.thresholds[node]
                )
            )
        return node[..., 0] - len(self.lags)

    def predict(self, lags: np.ndarray) -> np.ndarray:
        return self.leaves[self.leaf_of(lags)]


@dataclass(frozen=True)
class Ensemble:
    """An additive model that predicts the mean label plus the sum of the tree predictions."""

    base: float
    trees: list[Tree]

    def predict(self, lags: np.ndarray) -> np.ndarray:
        return self.base + sum(tree.predict(lags) for tree in self.trees)

    def roll_forward(self, lags: np.ndarray, horizon: int) -> np.ndarray:
        """Recursively forecast ``horizon`` days for each row of ``lags``, using predictions as later inputs."""
        values = lags
        for step in range(horizon):
            values = np.column_stack([values, self.predict(values[:, step:])])
        return values[:, -horizon:]


@dataclass(frozen=True)
class BoostedTrees:
    """A forecaster that predicts each day from the previous ``n_steps`` days, using squared error loss.

    Each tree samples a ``column_share`` fraction of the lags, rounded down to a minimum of one. With ``refit``, the
    model is retrained after every forecast step. The fit result reports ``ensemble`` and ``train_rmse`` from the
    initial model and ``train_mae`` from the final one.
    """

    n_steps: int = 5
    n_trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.5
    min_leaf_rows: int = 200
    column_share: float = 0.3
    seed: int = 42
    refit: bool = True
    name: str = "boosted"
    metric = "train_mae"

    @property
    def min_history(self) -> int:
        return self.n_steps + 1

    def fit(self, history: Column, horizon: int) -> Column:
        @model_udf(
            ", ".join(f"{name} {data_type}" for name, data_type in _FIT_FIELDS.items())
        )
        def fit_boosted(histories: pd.Series) -> pd.DataFrame:
            results = {}
            for batch in self._blocks(histories):
                results.update(zip(batch.index, self._forecast(list(batch), horizon)))
            return pd.DataFrame(
                [
                    results.get(row, dict.fromkeys(_FIT_FIELDS))
                    for row in histories.index
                ]
            )

        return fit_boosted(history)

    def totals_without_refit(
        self, history: Column, holdout: Column, horizon: int
    ) -> Column:
        """Fit once on ``history`` and return rolling-origin forecast totals from its end and each ``holdout`` day."""

        @model_udf("array<double>")
        def forecast_totals(histories: pd.Series, holdouts: pd.Series) -> pd.Series:
            totals = {}
            for batch in self._blocks(histories):
                for row, (ensemble, _) in zip(batch.index, self._boost(list(batch))):
                    observed = np.concatenate(
                        [histories[row][-self.n_steps :], holdouts[row]]
                    )
                    lags = np.lib.stride_tricks.sliding_window_view(
                        observed, self.n_steps
                    )
                    totals[row] = ensemble.roll_forward(lags, horizon).sum(axis=1)
            return pd.Series([totals.get(row) for row in histories.index], dtype=object)

        return forecast_totals(history, holdout)

    @property
    def lags_per_tree(self) -> int:
        return min(
            self.n_steps, max(1, int(round(self.column_share * self.n_steps, 9)))
        )

    def drawn_lags(self) -> np.ndarray:
        """Sample, without replacement, the lag indices that each tree may split on."""
        rng = np.random.default_rng(self.seed)
        first_lag = rng.integers(self.n_steps, size=(self.n_trees, 1))
        offsets = (
            1
            + rng.random((self.n_trees, self.n_steps - 1)).argsort()[
                :, : self.lags_per_tree - 1
            ]
        )
        return np.sort(np.hstack([first_lag, (first_lag + offsets) % self.n_steps]))

    def deepen(self, tree: Tree, candidates: Iterable[SplitCandidate]) -> Tree:
        """Add a tree level using the best split for each leaf. A leaf with no valid split routes all rows left."""
        n_leaves = len(tree.leaves)
        lags = np.zeros(n_leaves, np.int32)
        thresholds = np.full(n_leaves, np.inf)
        best_gains = np.zeros(n_leaves)
        leaves = tree.leaves.repeat(2).reshape(n_leaves, 2)
        for leaf, lag, values, counts, sums in candidates:
            n_left, left_sum = counts.cumsum(), sums.cumsum()
            n_right = n_left[-1] - n_left
            right_sum = left_sum[-1] - left_sum
            splits = np.flatnonzero(
                (np.minimum(n_left, n_right)[:-1] >= self.min_leaf_rows)
                & (np.diff(values) > 0)
            )
            sizes = np.array([n_left[splits], n_right[splits]])
            means = np.array([left_sum[splits], right_sum[splits]]) / sizes
            gain = sizes[0] * (means[0] - means[1]) ** 2 * sizes[1]
            gain_cutoff = gain.max(initial=0) * (1 - _TIE_TOLERANCE)
            if gain_cutoff > best_gains[leaf]:
                best = (gain > gain_cutoff).argmax()
                lags[leaf], thresholds[leaf] = (
                    lag,
                    values[splits[best] : splits[best] + 2].mean(),
                )
                best_gains[leaf], leaves[leaf] = (
                    gain[best],
                    self.learning_rate * means[:, best],
                )
        return Tree(
            np.append(tree.lags, lags),
            np.append(tree.thresholds, thresholds),
            leaves.ravel(),
        )

    def grow(
        self,
        sums: np.ndarray,
        counts: np.ndarray,
        can_split: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Fit one step function per index range ``[low, high)``, where each range is sorted by lag value.

        ``sums`` and ``counts`` are exclusive prefix sums of the residuals and row counts. ``can_split`` marks
        positions that a split may immediately precede. Returns the prediction at every position except the last.
        """
        edges = [low, high]
        for _ in range(self.max_depth):
            first = counts.searchsorted(counts[low] + self.min_leaf_rows)
            last = counts.searchsorted(counts[high] - self.min_leaf_rows, "right") - 1
            if not (has_enough_rows := first <= last).any():
                break
            low, high, first, last = (
                bound[has_enough_rows, None] for bound in (low, high, first, last)
            )
            # One row of candidate splits per node; shorter rows are padded with their last candidate.
            splits = np.minimum(first + np.arange((last - first).max() + 1), last)
            n_rows = counts[high] - counts[low]
            n_left = counts.take(splits) - counts[low]
            centred_sum = (
                sums.take(splits)
                - sums[low]
                - n_left * ((sums[high] - sums[low]) / n_rows)
            )
            gain = (
                centred_sum
                * centred_sum
                * can_split.take(splits)
                / (n_left * (n_rows - n_left))
            )
            best = np.arange(len(gain)), gain.argmax(axis=1)
            has_gain = gain[best] > 0
            edges.append(split := splits[best][has_gain])
            low, high = np.concatenate([low[has_gain, 0], split]), np.concatenate(
                [split, high[has_gain, 0]]
            )
        edges = np.sort(np.concatenate([*edges, [len(sums) - 1]]))
        start, end = edges[:-1], edges[1:]
        means = (sums[end] - sums[start]) / np.maximum(counts[end] - counts[start], 1)
        return (self.learning_rate * means).repeat(end - start)

    def _blocks(self, histories: pd.Series) -> list[pd.Series]:
        """Batch histories of similar length, skipping those that are null or too short to fit."""
        lengths = histories.dropna().map(len)
        lengths = lengths[lengths >= self.min_history].sort_values()
        return [
            histories[batch.index]
            for _, batch in lengths.groupby(lengths.cumsum() // _BLOCK_DAYS)
        ]

    def _forecast(self, series: list[np.ndarray], horizon: int) -> list[dict]:
        initial_fits = latest_fits = self._boost(series)
        extended = series
        for step in range(horizon):
            if step and self.refit:
                latest_fits = self._boost(extended)
            extended = [
                np.append(values, ensemble.predict(values[-self.n_steps :]))
                for values, (ensemble, _) in zip(extended, latest_fits)
            ]
        return [
            {
                "forecasts": values[-horizon:],
                "training_rows": len(initial_errors),
                "label_sd": values[self.n_steps : -horizon].std(),
                "train_rmse": np.sqrt(np.mean(initial_errors**2)),
                "train_mae": np.abs(final_errors).mean(),
                "ensemble": asdict(ensemble),
            }
            for values, (ensemble, initial_errors), (_, final_errors) in zip(
                extended, initial_fits, latest_fits
            )
        ]

    def _boost(self, series: Sequence[np.ndarray]) -> list[tuple[Ensemble, np.ndarray]]:
        """Return each series' ensemble and training residuals. Both are independent of the rest of the batch."""
        return (
            self._boost_steps(series)
            if self.lags_per_tree == 1
            else list(map(self._boost_trees, series))
        )

    def _boost_trees(self, values: np.ndarray) -> tuple[Ensemble, np.ndarray]:
        lags = np.lib.stride_tricks.sliding_window_view(values[:-1], self.n_steps)
        labels = values[self.n_steps :]
        sort_indices, residuals, trees = (
            np.argsort(lags.T, kind="stable"),
            labels - labels.mean(),
            [],
        )

        def iter_split_candidates(
            tree: Tree, sampled_lags: np.ndarray
        ) -> Iterator[SplitCandidate]:
            leaf_ids = tree.leaf_of(lags)
            for leaf in np.flatnonzero(np.bincount(leaf_ids) >= 2 * self.min_leaf_rows):
                for lag in sampled_lags:
                    rows = sort_indices[lag][leaf_ids[sort_indices[lag]] == leaf]
                    yield leaf, lag, lags[rows, lag], np.ones(len(rows)), residuals[
                        rows
                    ]

        for sampled_lags in self.drawn_lags():
            tree = Tree.unsplit()
            for _ in range(self.max_depth):
                tree = self.deepen(tree, iter_split_candidates(tree, sampled_lags))
            residuals -= tree.predict(lags)
            trees.append(tree)
        return Ensemble(labels.mean(), trees), residuals

    def _boost_steps(
        self, series: Sequence[np.ndarray]
    ) -> list[tuple[Ensemble, np.ndarray]]:
        ends = np.array([len(values) - self.n_steps for values in series])
        width = ends.max() + 1
        bases = [values[self.n_steps :].mean() for values in series]
        lags = np.full((self.n_steps, len(series), width), np.inf)
        residuals = np.zeros((len(series), width))
        for row, (values, end) in enumerate(zip(series, ends)):
            lags[:, row, :end] = [
                values[lag : lag + end] for lag in range(self.n_steps)
            ]
            residuals[row, :end] = values[self.n_steps :] - bases[row]

        # Shorter series are padded with infinity, which sorts last and stays outside the training range.
        sort_indices = np.argsort(lags, kind="stable")
        lags = np.take_along_axis(lags, sort_indices, axis=-1)
        can_split = lags > np.roll(lags, 1, axis=-1)
        starts = width * np.arange(len(series))
        counts = np.arange(float(residuals.size))
        sort_indices += starts[:, None]
        effects = np.zeros_like(lags)
        sums = np.zeros_like(residuals)
        for (lag,) in self.drawn_lags().tolist():
            sorted_residuals = residuals.take(sort_indices[lag])
            sorted_residuals[:, :-1].cumsum(axis=1, out=sums[:, 1:])
            update = self.grow(
                sums.ravel(), counts, can_split[lag].ravel(), starts, starts + ends
            )
            effects[lag].ravel()[:-1] += update
            sorted_residuals.ravel()[:-1] -= update
            residuals.ravel()[sort_indices[lag]] = sorted_residuals

        return [
            (
                Ensemble(
                    bases[row],
                    _merge_trees_by_lag(lags[:, row, :end], effects[:, row, :end]),
                ),
                residuals[row, :end],
            )
            for row, end in enumerate(ends)
        ]


def _merge_trees_by_lag(sorted_lags: np.ndarray, effects: np.ndarray) -> list[Tree]:
    """Return one step function per lag, equal to the sum of all trees that split on that lag."""
    trees = []
    for lag, (values, effect) in enumerate(zip(sorted_lags, effects)):
        splits = np.flatnonzero(effect[1:] != effect[:-1])
        trees.append(
            Tree.steps(
                lag,
                (values[splits] + values[splits + 1]) / 2,
                np.append(effect[splits], effect[-1]),
            )
        )
    return trees
