"""Cumulative-link ordinal regression (McCullagh, 1980) on a small sparse design matrix."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

MAX_STEPS = 20_000

_MIN_THRESHOLD_GAP = 1e-3
_CONVERGENCE_TOLERANCE = 1e-7
_ACTIVE_SET_BATCH_SIZE = 256


class DesignMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_cumulative_link(
    design: DesignMatrix,
    grades: np.ndarray,
    is_evidence: np.ndarray,
    penalty: float,
    max_steps: int = MAX_STEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and increasing thresholds.

    The model is ``P(grade > k) = sigmoid(x @ weights - thresholds[k])``. ``grades`` are zero-based
    and must have at least two distinct values. Weights marked ``is_evidence`` are non-negative and
    have an L1 ``penalty``, which drives most of them to zero; the others have an L2 penalty of the
    same strength. The problem is convex and is solved over an active set of columns, which grows
    until no other column can lower the cost. Raises ``RuntimeError`` if gradient descent does not
    converge within ``max_steps``.
    """
    num_features = len(is_evidence)
    num_thresholds = int(grades.max())
    # The parameters are the weights, the first threshold, and the gaps between thresholds.
    cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    lower_bounds = np.r_[
        np.where(is_evidence, 0, -np.inf),
        -np.inf,
        np.full(num_thresholds - 1, _MIN_THRESHOLD_GAP),
    ]
    initial_point = np.r_[
        np.zeros(num_features), np.diff(np.log(cdf / (1 - cdf)), prepend=0)
    ]
    scales = np.r_[
        np.bincount(design.columns, design.values**2, num_features) + 1,
        [len(grades)] * num_thresholds,
    ]
    objective = partial(_cost_and_gradient, grades, is_evidence, penalty)

    point = np.maximum(initial_point, lower_bounds)
    is_active = ~is_evidence
    while True:
        active_entries = np.flatnonzero(is_active[design.columns])
        active_design = DesignMatrix(*(values[active_entries] for values in design))
        point = _run_gradient_descent(
            partial(objective, active_design), point, lower_bounds, scales, max_steps
        )
        scaled_gradient = (objective(design, point)[1] / np.sqrt(scales))[:num_features]
        candidates = np.flatnonzero(~is_active & (scaled_gradient < 0))
        if not len(candidates):
            return point[:num_features], np.cumsum(point[num_features:])
        is_active[
            candidates[np.argsort(scaled_gradient[candidates])[:_ACTIVE_SET_BATCH_SIZE]]
        ] = True


def _cost_and_gradient(
    grades: np.ndarray,
    is_evidence: np.ndarray,
    penalty: float,
    design: DesignMatrix,
    point: np.ndarray,
) -> tuple[float, np.ndarray]:
    num_features = len(is_evidence)
    weights = point[:num_features]
    thresholds = np.r_[-np.inf, np.cumsum(point[num_features:]), np.inf]
    scores = np.bincount(
        design.rows, weights[design.columns] * design.values, len(grades)
    )
    upper = thresholds[grades + 1] - scores
    lower = thresholds[grades] - scores
    upper_loss = np.logaddexp(0, -upper)
    lower_loss = np.logaddexp(0, lower)
    gap_factor = -np.expm1(-np.diff(thresholds))
    gap_term = (1 / gap_factor - 1)[grades]
    grad_upper = np.expm1(-upper_loss) - gap_term
    grad_lower = gap_term - np.expm1(-lower_loss)
    grad_entries = -(grad_upper + grad_lower)[design.rows] * design.values
    grad_thresholds = (
        np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
    )
    grad_weights = penalty * np.where(is_evidence, 1, weights)
    grad_weights += np.bincount(design.columns, grad_entries, num_features)
    cost = (upper_loss + lower_loss - np.log(gap_factor)[grades]).sum()
    cost += penalty * np.where(is_evidence, weights, weights**2 / 2).sum()
    return cost, np.r_[grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]]


def _run_gradient_descent(
    objective: Callable,
    point: np.ndarray,
    lower_bounds: np.ndarray,
    scales: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Run accelerated projected gradient descent, resetting momentum whenever the cost rises."""
    previous = point
    cost = np.inf
    step_size = 1.0
    momentum_steps = 0
    for _ in range(max_steps):
        lookahead = np.maximum(
            point + momentum_steps / (momentum_steps + 3) * (point - previous),
            lower_bounds,
        )
        lookahead_cost, gradient = objective(lookahead)
        while True:
            new_point = np.maximum(
                lookahead - step_size * gradient / scales, lower_bounds
            )
            delta = new_point - lookahead
            new_cost = objective(new_point)[0]
            if (
                new_cost
                <= lookahead_cost
                + gradient @ delta
                + scales @ delta**2 / (2 * step_size)
                + 1e-9
            ):
                break
            step_size /= 2
        if 0 <= cost - new_cost <= _CONVERGENCE_TOLERANCE * new_cost:
            return new_point
        momentum_steps = momentum_steps + 1 if new_cost < cost else 0
        previous = point
        point = new_point
        cost = new_cost
        step_size = step_size * 1.1
    raise RuntimeError(f"The ordinal regression did not settle in {max_steps:,} steps")
