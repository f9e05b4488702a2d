"""A generative model of labelling function (LF) votes on toxic and clean texts that needs no ground truth.

Given the latent label, each LF depends on at most one other, and these dependencies form a tree
(tree-augmented naive Bayes), so correlated LFs aren't double-counted. Expectation maximisation (EM)
alternates between estimating the labels and fitting the tree and its conditional probabilities. The
sufficient statistics are pairwise vote co-occurrence counts, which are additive across partitions.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tierhouse.llm.logistic import sigmoid

UNLABELLED = -1
# Weight of the LFs' prior precisions in each estimated label. This anchors the latent
# classes to toxic and clean.
PRIOR_WEIGHT = 0.02
# Pseudocount added to every cell to keep probabilities away from 0 and 1.
SMOOTHING = 0.05


class LabelModel(NamedTuple):
    """Fitted parameters. ``rates[label, lf, parent_vote]`` is the probability of a vote. A root is its own parent.

    ``accuracies`` holds each LF's precision (the fraction of its votes on toxic texts), and ``correlations``
    holds the pairwise within-class correlations between LFs.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of toxicity for each row of a ``[text, lf]`` vote matrix."""
        rates = self.rates[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(np.intp)
        ]
        clean_loglik, toxic_loglik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return sigmoid(
            toxic_loglik
            - clean_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )


def compute_expected_counts(
    model: LabelModel | None,
    prior_precisions: np.ndarray,
    votes: np.ndarray,
    labels: np.ndarray,
    pattern_counts: np.ndarray,
) -> np.ndarray:
    """Return the expected number of texts on which LFs i and j both vote, indexed ``[label, i, j]`` (E-step).

    An extra LF that always votes is appended to provide the marginals. ``pattern_counts`` is the number of
    texts per vote pattern. Known labels are used as given. Missing labels are estimated by the model, or
    from ``prior_precisions`` alone if ``model`` is None.
    """
    estimated_probs = 1 - np.prod(1 - votes * prior_precisions, axis=1)
    if model is not None:
        estimated_probs = PRIOR_WEIGHT * estimated_probs + (
            1 - PRIOR_WEIGHT
        ) * model.posterior(votes)
    toxic_probs = np.where(labels == UNLABELLED, estimated_probs, labels)
    padded_votes = np.column_stack([votes, np.ones(len(votes))])
    return np.stack(
        [
            (padded_votes.T * (pattern_counts * probs)) @ padded_votes
            for probs in (1 - toxic_probs, toxic_probs)
        ]
    )


def fit_label_model(
    e_step: Callable[[LabelModel | None], np.ndarray], max_iterations: int = 30
) -> LabelModel:
    """Fit the model with EM. ``e_step`` must sum ``compute_expected_counts`` over the whole corpus."""
    counts = e_step(None)
    for _ in range(max_iterations):
        previous_counts = counts
        counts = e_step(_maximise_likelihood(counts))
        if np.allclose(counts, previous_counts, rtol=1e-3, atol=1e-2):
            break
    return _maximise_likelihood(counts)


def _maximise_likelihood(counts: np.ndarray) -> LabelModel:
    joint = counts[:, :-1, :-1]
    marginals = counts[:, -1, :-1]
    class_totals = counts[:, -1:, -1:]
    count_i = marginals[:, :, None]
    count_j = marginals[:, None, :]
    lf_indices = np.arange(marginals.shape[1])
    # Contingency tables, indexed [vote of i, vote of j, label, i, j]
    cells = (
        np.array(
            [
                [class_totals - count_i - count_j + joint, count_j - joint],
                [count_i - joint, joint],
            ]
        ).clip(0)
        + SMOOTHING
    )
    independent_counts = (
        cells.sum(axis=1, keepdims=True)
        * cells.sum(axis=0, keepdims=True)
        / cells.sum(axis=(0, 1))
    )
    mutual_information = (cells * np.log(cells / independent_counts)).sum(
        axis=(0, 1, 2)
    )
    # Each dependency adds two parameters, so its likelihood gain must exceed their BIC penalty.
    parents = _maximum_spanning_forest(
        mutual_information - np.log(class_totals.sum() + 2)
    )

    marginal_rates = (marginals + SMOOTHING) / (class_totals[:, 0] + 2 * SMOOTHING)
    parent_cells = cells[:, :, :, lf_indices, parents] - SMOOTHING
    rates = np.moveaxis(
        (parent_cells[1] + marginal_rates) / (parent_cells.sum(axis=0) + 1), 0, -1
    )
    rates[:, parents == lf_indices] = marginal_rates[:, parents == lf_indices, None]
    # An LF that always abstains carries no information about the label.
    rates[:, marginals.sum(axis=0) == 0] = 0.5

    covariance = (joint - count_i * count_j / np.maximum(class_totals, SMOOTHING)).sum(
        axis=0
    )
    std_devs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return LabelModel(
        toxic_share=float(
            (class_totals[1, 0, 0] + SMOOTHING) / (class_totals.sum() + 1)
        ),
        parents=parents,
        rates=rates.clip(1e-12, 1 - 1e-12),
        accuracies=(marginals[1] + SMOOTHING) / (marginals.sum(axis=0) + 2 * SMOOTHING),
        correlations=covariance / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest, using Prim's algorithm."""
    parents = np.arange(len(weights))
    best_weights = np.zeros(len(weights))
    unvisited = np.ones(len(weights), bool)
    while unvisited.any():
        node = np.where(unvisited, best_weights, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
