"""Logistic regression on a small dense matrix."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalties: np.ndarray,
    max_iter: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit coefficients and an intercept to targets in [0, 1] using Newton's method with per-feature L2 penalties."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(l2_penalties, 1e-3)
    params = np.zeros(design_matrix.shape[1])
    for _ in range(max_iter):
        probabilities = sigmoid(design_matrix @ params)
        gradient = (
            design_matrix.T @ (sample_weights * (probabilities - targets))
            + ridge * params
        )
        hessian = (
            design_matrix.T * (sample_weights * probabilities * (1 - probabilities))
        ) @ design_matrix + np.diag(ridge)
        newton_step = np.linalg.solve(hessian, gradient)
        # Damp the update because a full Newton step overshoots far from the optimum.
        params -= newton_step / max(1.0, np.abs(newton_step).max() / 2)
        if np.abs(newton_step).max() < 1e-6:
            break
    return params[:-1], float(params[-1])
