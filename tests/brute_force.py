"""Brute-force reference implementations of the learning algorithms, used to verify the optimized ones."""

import numpy as np


def lag_rows(values, n_steps=5):
    windows = np.array(
        [values[start : start + n_steps + 1] for start in range(len(values) - n_steps)],
        dtype=float,
    )
    return windows[:, :-1], windows[:, -1]


def squared_loss(values):
    return np.square(values - values.mean()).sum()


def absolute_loss(values):
    return np.abs(values - np.median(values)).sum()


def split_losses(x, y, loss_fn, min_leaf_rows=1):
    """Return the loss of every candidate split on one feature, keyed by threshold."""
    unique_values = np.unique(x)
    return {
        threshold: loss_fn(y[x < threshold]) + loss_fn(y[x >= threshold])
        for threshold in (unique_values[1:] + unique_values[:-1]) / 2
        if min_leaf_rows <= np.sum(x < threshold) <= len(x) - min_leaf_rows
    }


def _fit_tree(x, y, depth, min_leaf_rows):
    losses = {
        (feature, threshold): loss
        for feature in range(x.shape[1] if depth else 0)
        for threshold, loss in split_losses(
            x[:, feature], y, squared_loss, min_leaf_rows
        ).items()
    }
    if not losses:
        return lambda rows: np.full(len(rows), y.mean())
    feature, threshold = min(losses, key=lambda split: round(losses[split], 7))
    masks = x[:, feature] < threshold, x[:, feature] >= threshold
    left, right = (
        _fit_tree(x[mask], y[mask], depth - 1, min_leaf_rows) for mask in masks
    )
    return lambda rows: np.where(rows[:, feature] < threshold, left(rows), right(rows))


def fit_boosted_trees(lags, labels, booster):
    """Return a prediction function for rows of lag features, and the training residuals after each tree."""
    trees, residuals = [], [labels - labels.mean()]
    for lag_indices in booster.drawn_lags():
        tree = _fit_tree(
            lags[:, lag_indices],
            residuals[-1],
            booster.max_depth,
            booster.min_leaf_rows,
        )
        trees.append((lag_indices, tree))
        residuals.append(
            residuals[-1] - booster.learning_rate * tree(lags[:, lag_indices])
        )

    def predict(rows):
        return labels.mean() + booster.learning_rate * sum(
            tree(np.array(rows)[:, lag_indices]) for lag_indices, tree in trees
        )

    return predict, residuals[1:]


def roll_forward(predict, values, horizon, n_steps=5):
    values = list(values)
    for _ in range(horizon):
        values.append(predict([values[-n_steps:]])[0])
    return values[-horizon:]


def arma_errors(values, level, ar, ma):
    """Return one-step-ahead errors, assuming pre-sample deviations and errors are 0."""
    errors, previous_deviation = [], 0.0
    for value in values:
        predicted_deviation = ar * previous_deviation + sum(
            coef * error for coef, error in zip(ma, reversed(errors))
        )
        previous_deviation = value - level
        errors.append(previous_deviation - predicted_deviation)
    return np.array(errors)


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))
