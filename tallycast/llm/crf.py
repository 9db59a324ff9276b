"""A binary linear-chain conditional random field (Lafferty et al. 2001), vectorised over many sequences."""

from dataclasses import dataclass

import numpy as np

from tallycast.llm.linear import minimize
from tallycast.llm.ragged import Ragged

_MAX_EMISSION_SCORE = 100.0


def _normalize(weights: np.ndarray) -> np.ndarray:
    """Normalise each item's weights to sum to 1. Throughout, the last axis indexes items."""
    return weights / weights.sum(axis=tuple(range(weights.ndim - 1)))


def _forward_filter(
    emissions: np.ndarray, transition_weights: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute each item's label distribution given its sequence up to and including that item.

    This is a prefix product of 2 x 2 matrices. The scan doubles its stride on each step, so the number of array
    operations is logarithmic in the length of the longest sequence.
    """
    products = np.where(positions == 0, 1.0, transition_weights[:, :, None]) * emissions
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        left = products.take(indices - stride, axis=2)
        right = products.take(indices, axis=2)
        products[:, :, indices] = _normalize(
            left[:, :1] * right[0] + left[:, 1:] * right[1]
        )
        stride *= 2
    return _normalize(products[0])


def forward_backward(
    emission_scores: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each item's marginal probability of label 1, the expected transition counts and the log-partition sum.

    A label sequence's score is the sum of ``emission_scores`` for items labelled 1 and ``transitions`` between labels.
    """
    scores = np.clip(emission_scores.values, -_MAX_EMISSION_SCORE, _MAX_EMISSION_SCORE)
    emissions = 1 / (1 + np.exp([scores, -scores]))
    transition_weights = np.exp(transitions)
    positions = emission_scores.positions()
    reverse_positions = (
        np.repeat(emission_scores.sizes(), emission_scores.sizes()) - 1 - positions
    )
    forward = _forward_filter(emissions, transition_weights, positions)
    backward = _forward_filter(
        emissions[:, ::-1], transition_weights.T, reverse_positions[::-1]
    )[:, ::-1]
    next_indices = np.flatnonzero(positions)
    messages = (
        forward.take(next_indices - 1, axis=1)[:, None] * transition_weights[:, :, None]
    )
    pair_marginals = _normalize(messages * backward.take(next_indices, axis=1))
    scale_factors = (messages * emissions.take(next_indices, axis=1)).sum(axis=(0, 1))
    log_partition = (
        np.log(scale_factors).sum() + np.logaddexp(0, emission_scores.values).sum()
    )
    return (
        _normalize(forward * backward / emissions)[1],
        pair_marginals.sum(axis=2),
        log_partition,
    )


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: feature weights, an intercept and a 2 x 2 matrix of transition scores."""

    weights: np.ndarray
    intercept: float
    transitions: np.ndarray

    def marginals(self, features: Ragged) -> np.ndarray:
        """Return the marginal probability of label 1 for each item, given sequences of feature vectors."""
        emission_scores = (features.values * self.weights).sum(axis=1) + self.intercept
        return forward_backward(
            Ragged(emission_scores, features.offsets), self.transitions
        )[0]


def fit_crf(
    features: Ragged, labels: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-penalised conditional likelihood of the 0/1 labels."""
    n_features = features.values.shape[1]
    if not len(labels):
        return LinearChainCRF(np.zeros(n_features), 0.0, np.zeros((2, 2)))
    # Adjacent items are highly correlated. Whitening the features saves most optimiser iterations.
    mean = features.values.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        np.cov(features.values, rowvar=False, ddof=0)
    )
    whitening = eigenvectors / np.sqrt(variances + 0.002)
    whitened = (features.values - mean) @ whitening
    next_indices = np.flatnonzero(features.positions())
    observed = np.bincount(
        2 * labels[next_indices - 1] + labels[next_indices], minlength=4
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emission_scores = whitened @ params[:n_features] + params[n_features]
        transitions = params[-4:]
        sequences = Ragged(emission_scores, features.offsets)
        marginals, expected, log_partition = forward_backward(
            sequences, transitions.reshape(2, 2)
        )
        loss = (
            log_partition
            - emission_scores @ labels
            - transitions @ observed
            + penalty * (params @ params) / 2
        )
        errors = marginals - labels
        gradient = (
            np.concatenate(
                [errors @ whitened, [errors.sum()], expected.ravel() - observed]
            )
            + penalty * params
        )
        return loss / len(labels), gradient / len(labels)

    params = minimize(objective, n_features + 5)
    weights = whitening @ params[:n_features]
    return LinearChainCRF(
        weights, params[n_features] - mean @ weights, params[-4:].reshape(2, 2)
    )
