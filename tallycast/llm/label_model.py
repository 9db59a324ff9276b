"""Generative model of noisy labeling functions (LFs) for weak supervision (Ratner et al. 2016).

The true label is latent. Given the label, each LF's vote may depend on one other LF, so that correlated LFs are not
double-counted. Expectation-maximisation learns both this dependency tree (Chow and Liu 1968) and the LFs' conditional
probabilities from the frequency of each vote pattern. Known labels help, but are not required.
"""

from dataclasses import dataclass

import numpy as np

from tallycast.llm.linear import sigmoid

_NO_PARENT = -1


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters and metrics of the labeling functions."""

    prior: float
    parents: np.ndarray  # Index of each LF's parent in the dependency tree, or -1.
    chances: (
        np.ndarray
    )  # Conditional vote probabilities, indexed by LF, parent's vote, own vote and label.
    precisions: np.ndarray  # Fraction of each LF's positive votes that are correct.
    recalls: np.ndarray  # Fraction of the positives that each LF detects.
    correlations: np.ndarray  # Pairwise LF correlations, conditional on the label.

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary votes."""
        votes = votes.astype(int)
        parent_votes = np.where(self.parents == _NO_PARENT, 0, votes[:, self.parents])
        log_likelihoods = np.log(self.chances)[
            np.arange(len(self.parents)), parent_votes, votes
        ].sum(axis=1)
        return sigmoid(
            log_likelihoods[:, 1]
            - log_likelihoods[:, 0]
            + np.log(self.prior / (1 - self.prior))
        )


def _build_dependency_tree(joint: np.ndarray) -> np.ndarray:
    """Build the spanning forest that maximizes mutual information, less a penalty for each edge's two parameters."""
    totals = joint.sum(axis=(2, 3), keepdims=True)
    expected = (
        joint.sum(axis=3, keepdims=True) * joint.sum(axis=2, keepdims=True) / totals
    )
    gains = (joint * np.log(joint / expected)).sum(axis=(2, 3, 4)) - np.log(
        totals[0, 0].sum() + 1
    )
    parents = np.full(len(joint), _NO_PARENT)
    best_gains = np.zeros(len(joint))
    unvisited = np.ones(len(joint), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gains[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents


def _estimate_parameters(votes: np.ndarray, label_counts: np.ndarray) -> LabelModel:
    """Estimate the model parameters from the expected row counts per vote pattern and label (the M-step)."""
    lf_ids = np.arange(votes.shape[1])
    one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * len(lf_ids))
    pair_counts = (
        np.stack(
            [(one_hot.T * weights) @ one_hot for weights in label_counts.T], axis=2
        )
        + 1e-9
    )
    joint = pair_counts.reshape(len(lf_ids), 2, len(lf_ids), 2, 2).transpose(
        0, 2, 1, 3, 4
    )
    parents = _build_dependency_tree(joint)

    marginals = joint[lf_ids, lf_ids].sum(axis=1)
    counts = np.where(
        (parents == _NO_PARENT)[:, None, None, None],
        marginals[:, None],
        joint[parents, lf_ids],
    )
    # Smooth towards the distribution pooled over both labels, so that rare cases add no spurious evidence.
    pooled = counts.sum(axis=3, keepdims=True) + 0.5
    counts = counts + pooled / pooled.sum(axis=2, keepdims=True)

    label_totals = label_counts.sum(axis=0) + 1e-6
    positive_votes = marginals[:, 1]
    covariance = (
        joint[:, :, 1, 1] - positive_votes[:, None] * positive_votes / label_totals
    ).sum(axis=2)
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-3))
    return LabelModel(
        prior=(label_totals[1] + 1) / (label_totals.sum() + 3),
        parents=parents,
        chances=counts / counts.sum(axis=2, keepdims=True),
        precisions=positive_votes[:, 1] / positive_votes.sum(axis=1),
        recalls=positive_votes[:, 1] / label_totals[1],
        correlations=covariance / np.outer(std, std),
    )


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    trust: float = 0.0,
    num_iterations: int = 200,
) -> LabelModel:
    """Fit the model to patterns of ``votes`` with frequencies ``counts``. ``labels`` is NaN for unlabeled patterns.

    EM is initialized by treating rows with at least two positive votes as positive. With no labels and only a few
    independent LFs, a single true positive vote is indistinguishable from a false positive, and the fit would treat
    one LF as ground truth. ``trust`` counters this by weighting the initial estimate as a prior. The weight decays
    with each known positive.
    """
    votes = votes.astype(float)
    is_unlabeled = np.isnan(labels)
    probs = initial_probs = np.where(is_unlabeled, votes.sum(axis=1) >= 2, labels)
    trust /= 1 + counts[labels == 1].sum()
    for _ in range(num_iterations):
        model = _estimate_parameters(
            votes, counts[:, None] * np.stack([1 - probs, probs], axis=1)
        )
        probs = np.where(
            is_unlabeled,
            trust * initial_probs + (1 - trust) * model.posterior(votes),
            labels,
        )
    return model
