"""A single gradient-boosted model pooled across all series, trained on histograms that Spark builds over all rows.

With squared error loss, single-lag trees need only two statistics from the training data: the label sums
per lag bin and the bin co-occurrence counts for each pair of lags. One pass is therefore enough for all trees.
Multi-lag trees need one pass per level of each tree, over the distinct bin combinations. In both cases
the histogram size is bounded by the number of bins, regardless of the row count.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallycast.models.base import model_udf
from tallycast.models.boosting import (
    ENSEMBLE_TYPE,
    BoostedTrees,
    SplitCandidate,
    Ensemble,
    Tree,
)
from tallycast.placement import materialize, scratch_scope

# Log-scale bins, each 9% wider than the last. This handles heavy tails, avoids a quantile pass, and covers
# positive and negative daily totals of up to a trillion with 640 bins.
_BINS_PER_DOUBLING = 8
_BLOCK_DAYS = 250_000
_TREES_PER_CHECKPOINT = 5

_CELL = ["lag", "bin", "other_lag", "other_bin"]
_CELL_SCHEMA = "lag int, bin int, other_lag int, other_bin int, n_rows bigint, labels double, squares double"
_MODEL_SCHEMA = f"n_steps int, ensemble {ENSEMBLE_TYPE}, training_rows bigint, label_sd double, train_rmse double"


@dataclass(frozen=True)
class PooledModel:
    """A trained pooled model. ``fit`` does no training; it forecasts recursively from each series' latest values."""

    n_steps: int
    ensemble: Ensemble
    training_rows: int
    label_sd: float
    train_rmse: float
    name = "pooled"
    metric = "train_rmse"

    @property
    def min_history(self) -> int:
        return self.n_steps

    def fit(self, history: Column, horizon: int) -> Column:
        @model_udf("forecasts array<double>, label_sd double, train_rmse double")
        def forecast_pooled(latest_lags: pd.Series) -> pd.DataFrame:
            valid_lags = latest_lags.dropna()
            lags, inverse = np.unique(
                np.reshape(list(valid_lags), (-1, self.n_steps)),
                axis=0,
                return_inverse=True,
            )
            forecasts_by_row = dict(
                zip(
                    valid_lags.index, self.ensemble.roll_forward(lags, horizon)[inverse]
                )
            )
            forecasts = [forecasts_by_row.get(row) for row in latest_lags.index]
            return pd.DataFrame(
                {
                    "forecasts": forecasts,
                    "label_sd": self.label_sd,
                    "train_rmse": self.train_rmse,
                }
            )

        return forecast_pooled(
            F.when(
                F.size(history) >= self.n_steps,
                F.slice(history, -self.n_steps, self.n_steps),
            )
        )

    def learning_curve(self, histories: DataFrame) -> DataFrame:
        """Compute MAE and RMSE over all lag windows after each boosting round."""

        def sum_errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for values, windows in _lag_windows(batches, self.n_steps):
                lags = values[windows[:-1]].T
                errors = values[windows[-1]] - self.ensemble.base
                sums = []
                for round_no, tree in enumerate(self.ensemble.trees, start=1):
                    errors -= tree.predict(lags)
                    sums.append(
                        (
                            round_no,
                            len(errors),
                            np.abs(errors).sum(),
                            np.square(errors).sum(),
                        )
                    )
                yield pd.DataFrame(
                    sums, columns=["round_no", "n_rows", "absolute", "squared"]
                )

        return (
            histories.select("history")
            .mapInPandas(
                sum_errors,
                "round_no int, n_rows bigint, absolute double, squared double",
            )
            .groupBy("round_no")
            .agg(
                F.sum("n_rows").alias("training_rows"),
                F.lit(self.label_sd).alias("label_sd"),
                (F.sum("absolute") / F.sum("n_rows")).alias("train_mae"),
                F.sqrt(F.sum("squared") / F.sum("n_rows")).alias("train_rmse"),
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame."""
        return spark.createDataFrame(
            pa.Table.from_pylist([asdict(self)]), _MODEL_SCHEMA
        )

    @classmethod
    def from_row(cls, row: Row) -> Self:
        trees = [
            Tree(np.array(lags, np.int32), *map(np.array, rest))
            for lags, *rest in row.ensemble.trees
        ]
        return cls(
            row.n_steps,
            Ensemble(row.ensemble.base, trees),
            row.training_rows,
            row.label_sd,
            row.train_rmse,
        )


def train_pooled_booster(
    histories: DataFrame, booster: BoostedTrees = BoostedTrees()
) -> PooledModel:
    """Train on the lag windows of every ``history``. Returns a model with no trees if there are no training rows."""
    with scratch_scope(histories.sparkSession):
        model = (
            _train_step_functions if booster.lags_per_tree == 1 else _train_depthwise
        )(histories, booster)
    return model or PooledModel(booster.n_steps, Ensemble(0.0, []), 0, 0.0, 0.0)


def _train_depthwise(histories: DataFrame, booster: BoostedTrees) -> PooledModel | None:
    binned_df = materialize(_aggregate_binned_rows(histories, booster.n_steps))
    n_rows, label_sum, sum_squares = binned_df.agg(
        F.sum("n_rows"), F.sum("labels"), F.sum("squares")
    ).first()
    if not n_rows:
        return None
    base, trees = label_sum / n_rows, []
    binned_df = binned_df.withColumn("predicted", F.lit(base))
    for sampled_lags in booster.drawn_lags().tolist():
        tree = Tree.unsplit()
        for _ in range(booster.max_depth):
            tree = booster.deepen(
                tree, _iter_split_candidates(binned_df, tree, sampled_lags)
            )
        binned_df = binned_df.withColumn(
            "predicted", F.col("predicted") + F.lit(tree.leaves)[_leaf_index(tree)]
        )
        trees.append(
            replace(tree, thresholds=_bin_lower_bound(np.ceil(tree.thresholds)))
        )
        if len(trees) % _TREES_PER_CHECKPOINT == 0:
            binned_df = materialize(binned_df)
    loss = binned_df.agg(
        F.expr("sum(squares - predicted * (2 * labels - n_rows * predicted))")
    ).first()[0]
    label_sd, rmse = np.sqrt(
        np.maximum([sum_squares - base * label_sum, loss], 0) / n_rows
    ).tolist()
    return PooledModel(booster.n_steps, Ensemble(base, trees), n_rows, label_sd, rmse)


def _aggregate_binned_rows(histories: DataFrame, n_steps: int) -> DataFrame:
    """Aggregate the row count, label sum and sum of squared labels for each combination of lag ``bins``."""

    def bin_lags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for values, windows in _lag_windows(batches, n_steps):
            bins, bin_indices = _assign_bins(values)
            yield pd.DataFrame(
                {
                    "bins": list(bins[bin_indices][windows[:-1]].T),
                    "label": values[windows[-1]],
                }
            )

    label = F.col("label")
    groups = (
        histories.select("history")
        .mapInPandas(bin_lags, "bins array<int>, label double")
        .groupBy("bins")
    )
    return groups.agg(
        F.count("*").alias("n_rows"),
        F.sum(label).alias("labels"),
        F.sum(label * label).alias("squares"),
    )


def _leaf_index(tree: Tree, node: int = 0) -> Column:
    """Build an expression for each row's leaf index. The tree's thresholds must be bin numbers."""
    if node >= len(tree.lags):
        return F.lit(node - len(tree.lags))
    goes_right = F.col("bins")[int(tree.lags[node])] >= float(tree.thresholds[node])
    return F.when(goes_right, _leaf_index(tree, 2 * node + 2)).otherwise(
        _leaf_index(tree, 2 * node + 1)
    )


def _iter_split_candidates(
    binned_df: DataFrame, tree: Tree, sampled_lags: list[int]
) -> Iterator[SplitCandidate]:
    histogram_df = (
        binned_df.withColumns(
            {"leaf": _leaf_index(tree), "lag": F.explode(F.lit(sampled_lags))}
        )
        .groupBy("leaf", "lag", F.expr("bins[lag] AS bin"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(labels - n_rows * predicted) AS residuals"),
        )
    )
    for (leaf, lag), group in (
        histogram_df.toArrow().to_pandas().sort_values("bin").groupby(["leaf", "lag"])
    ):
        yield leaf, lag, *(
            group[name].to_numpy(float) for name in ("bin", "n_rows", "residuals")
        )


def _train_step_functions(
    histories: DataFrame, booster: BoostedTrees
) -> PooledModel | None:
    histogram = _histogram(histories, booster.n_steps).toArrow().to_pandas()
    if histogram.empty:
        return None

    # joint_counts[a, i, b, j] is the number of rows with lag a in bin i and lag b in bin j.
    bins = np.unique(histogram["bin"])
    lag = histogram["lag"].to_numpy()
    other_lag = histogram["other_lag"].to_numpy()
    bin_index = np.searchsorted(bins, histogram["bin"])
    other_bin_index = np.searchsorted(bins, histogram["other_bin"])
    joint_counts = np.zeros((booster.n_steps, len(bins)) * 2)
    joint_counts[lag, bin_index, other_lag, other_bin_index] = histogram["n_rows"]
    joint_counts[other_lag, other_bin_index, lag, bin_index] = histogram["n_rows"]
    counts = joint_counts[:, :, 0].sum(axis=-1)
    residuals = np.zeros((booster.n_steps, len(bins)))
    np.add.at(residuals, (lag, bin_index), histogram["labels"])

    n_rows = counts[0].sum()
    base = residuals[0].sum() / n_rows
    residuals -= base * counts
    loss = total_sum_squares = histogram["squares"].sum() - base**2 * n_rows
    trees = []
    for (split_lag,) in booster.drawn_lags().tolist():
        cum_sums = np.append(0, residuals[split_lag].cumsum())
        cum_counts = np.append(0, counts[split_lag].cumsum())
        update = booster.grow(
            cum_sums,
            cum_counts,
            np.ones(len(cum_counts), bool),
            np.array([0]),
            np.array([len(bins)]),
        )
        loss -= update @ (2 * residuals[split_lag] - update * counts[split_lag])
        residuals -= joint_counts[:, :, split_lag] @ update
        splits = np.flatnonzero(update[1:] != update[:-1])
        trees.append(
            Tree.steps(
                split_lag,
                _bin_lower_bound(bins[splits + 1]),
                np.append(update[splits], update[-1]),
            )
        )
    label_sd, rmse = np.sqrt(np.maximum([total_sum_squares, loss], 0) / n_rows).tolist()
    return PooledModel(
        booster.n_steps, Ensemble(float(base), trees), int(n_rows), label_sd, rmse
    )


def _histogram(histories: DataFrame, n_steps: int) -> DataFrame:
    """Count training rows per pair of lag bins.

    Diagonal cells (``lag == other_lag``) also hold the label sum and, for lag 0, the sum of squared labels.
    """

    def build_partial_histograms(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for values, windows in _lag_windows(batches, n_steps):
            bins, bin_indices = _assign_bins(values)
            bin_indices = bin_indices[windows[:-1]]
            labels, partials = values[windows[-1]], []
            for lag, other_lag in combinations_with_replacement(range(n_steps), 2):
                cell_ids = bin_indices[lag] * len(bins) + bin_indices[other_lag]
                counts = np.bincount(cell_ids)
                nonzero = np.flatnonzero(counts)
                partial = dict(
                    zip(
                        _CELL,
                        (
                            lag,
                            bins[nonzero // len(bins)],
                            other_lag,
                            bins[nonzero % len(bins)],
                        ),
                    )
                )
                partial["n_rows"] = counts[nonzero]
                partial["labels"] = (
                    np.bincount(cell_ids, labels)[nonzero] if lag == other_lag else 0.0
                )
                partial["squares"] = (
                    np.bincount(cell_ids, labels * labels)[nonzero]
                    if lag == other_lag == 0
                    else 0.0
                )
                partials.append(pd.DataFrame(partial))
            yield pd.concat(partials)

    return (
        histories.select("history")
        .mapInPandas(build_partial_histograms, _CELL_SCHEMA)
        .groupBy(*_CELL)
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "labels", "squares")))
    )


def _assign_bins(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous range of bins covering ``values``, and each value's index into that range."""
    max_bin = int(np.log2(1 + np.abs(values).max()) * _BINS_PER_DOUBLING) + 1
    bins = np.arange(-max_bin, max_bin + 1)
    return bins, np.searchsorted(_bin_lower_bound(bins), values, side="right") - 1


def _bin_lower_bound(bins: np.ndarray) -> np.ndarray:
    """Return the inclusive lower bound of each bin. Bin 0 is centred on zero."""
    return np.sign(bins - 0.5) * (np.exp2(np.abs(bins - 0.5) / _BINS_PER_DOUBLING) - 1)


def _lag_windows(
    batches: Iterator[pd.DataFrame], n_steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of concatenated histories with an index matrix: one row per lag, then one for the labels.

    The training rows exist only as these indices within the task, and are never shuffled.
    """
    for batch in batches:
        histories = batch["history"][batch["history"].map(len) > n_steps]
        for _, chunk in histories.groupby(histories.map(len).cumsum() // _BLOCK_DAYS):
            is_label = np.concatenate(
                [np.arange(len(values)) >= n_steps for values in chunk]
            )
            yield np.concatenate(list(chunk)), np.flatnonzero(is_label) + np.arange(
                -n_steps, 1
            )[:, None]
