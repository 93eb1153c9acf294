"""L2-regularized logistic regression on sparse rows in a single task, using truncated Newton.

Spark ML's solver standardises features internally, so it takes hundreds of jobs to reach an
optimum that depends on feature scaling.
"""

from collections.abc import Callable

import numpy as np

from starcast.llm.common.arrays import parent_indices

_MAX_NEWTON_STEPS = 50
_MAX_GRADIENT_STEPS = 50
_TOLERANCE = 1e-2
# The intercept is the weight of a constant feature, scaled up so that it is barely regularized.
_INTERCEPT_SCALING = 10.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_logistic(
    row_lengths: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
    reg_param: float,
) -> np.ndarray:
    """Fit sparse rows to 0/1 labels; return ``num_features`` weights followed by the intercept."""
    row_indices = np.r_[parent_indices(row_lengths), np.arange(len(row_lengths))]
    feature_indices = np.r_[feature_indices, np.full(len(row_lengths), num_features)]
    values = np.r_[values, np.full(len(row_lengths), _INTERCEPT_SCALING)]

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, weights[feature_indices] * values)

    def sum_by_feature(row_factors: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_indices, (sample_weights * row_factors)[row_indices] * values
        )

    def compute_loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * compute_margins(weights))
        return sample_weights @ log_losses + reg_param / 2 * (weights @ weights)

    weights = np.zeros(num_features + 1)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = sigmoid(compute_margins(weights))
        gradient = sum_by_feature(probabilities - labels) + reg_param * weights
        if np.linalg.norm(gradient) < _TOLERANCE:
            break
        variances = probabilities * (1 - probabilities)
        step = _solve_conjugate_gradient(
            lambda v: sum_by_feature(variances * compute_margins(v)) + reg_param * v,
            gradient,
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return np.r_[weights[:-1], weights[-1] * _INTERCEPT_SCALING]


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, to a relative residual of 0.1."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    for _ in range(_MAX_GRADIENT_STEPS):
        product = matvec(direction)
        residual_norm_sq = residual @ residual
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 0.01 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
