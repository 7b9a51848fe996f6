"""Minimise a convex function of any number of variables with vector-free L-BFGS (Chen, Wang and Zhou, 2014).

The method never forms the Hessian or collects a full vector: each step is a linear combination of a few previous steps
and gradient differences, with weights derived from their dot products. The vectors can therefore be DataFrame columns.
"""

from collections.abc import Sequence
from typing import Protocol, Self

import numpy as np
from pyspark.sql import Column

from metricloom.operators.logistic import NotConverged

Vector = np.ndarray | Column

HISTORY_SIZE = 8
MAX_EVALUATIONS = 2_000


class OptimizerState(Protocol):
    """The loss and gradient at ``point``, with the history vectors stored in ``kept``."""

    loss: float
    point: Vector
    gradient: Vector
    kept: Sequence[Vector]

    def dots(self, left: Sequence[Vector], right: Sequence[Vector]) -> np.ndarray:
        """Return the matrix of pairwise dot products between ``left`` and ``right``."""

    def scaled(self, vector: Vector) -> Vector:
        """Precondition a vector by dividing it by a Hessian approximation, such as the diagonal."""

    def moved(self, point: Vector, kept: Sequence[Vector]) -> Self:
        """Evaluate the objective at ``point``, carrying the ``kept`` vectors over to the new state."""


def _linear_combination(vectors: Sequence[Vector], weights: np.ndarray) -> Vector:
    return sum(vector * weight for vector, weight in zip(vectors, weights.tolist()))


def _step(
    state: OptimizerState, steps: Sequence[Vector], grad_diffs: Sequence[Vector]
) -> tuple[Vector, float, float]:
    """Run the two-loop recursion on dot products and return the search direction, its slope and the gradient norm."""
    gradients = [state.gradient, *grad_diffs]
    num_steps = len(steps)
    dots = state.dots([*steps, state.gradient], gradients)
    grad_weights = np.append(-1.0, np.zeros(num_steps))
    for i in reversed(range(num_steps)):
        grad_weights[i + 1] = -dots[i] @ grad_weights / dots[i, i + 1]
    initial_direction = state.scaled(_linear_combination(gradients, grad_weights))
    products = np.vstack([dots[:num_steps], state.dots([initial_direction], gradients)])
    step_weights = np.append(np.zeros(num_steps), 1.0)
    for i in range(num_steps):
        step_weights[i] = (
            -grad_weights[i + 1] - step_weights @ products[:, i + 1] / dots[i, i + 1]
        )
    return (
        _linear_combination([*steps, initial_direction], step_weights),
        step_weights @ products[:, 0],
        np.sqrt(dots[num_steps, 0]),
    )


def minimise(state: OptimizerState, tolerance: float) -> OptimizerState:
    """Run L-BFGS from a state with no history vectors until the gradient norm is at most ``tolerance``."""
    steps, grad_diffs, step_size = [], [], 1.0
    direction, slope, grad_norm = _step(state, steps, grad_diffs)
    for _ in range(MAX_EVALUATIONS):
        if grad_norm <= tolerance:
            return state
        trial = state.moved(
            state.point + direction * step_size,
            [*steps, direction * step_size, *grad_diffs, state.gradient],
        )
        trial_step = trial.kept[len(steps)]
        prev_gradient = trial.kept[-1]
        new_slope = trial.dots([trial_step], [trial.gradient]).item() / step_size
        # Near the optimum the change in loss is below rounding error, so the line search relies mainly on the new slope.
        if new_slope > -0.8 * slope or trial.loss > state.loss * (1 + 1e-12):
            step_size *= min(max(slope / (slope - new_slope), 0.1), 0.6)
            continue
        if new_slope > slope:
            grad_diffs = [
                *trial.kept[len(steps) + 1 : -1],
                trial.gradient - prev_gradient,
            ][-HISTORY_SIZE:]
            steps = trial.kept[: len(steps) + 1][-HISTORY_SIZE:]
        else:
            steps, grad_diffs = [], []
        state, step_size = trial, 1.0
        direction, slope, grad_norm = _step(state, steps, grad_diffs)
    raise NotConverged(
        f"The gradient still has length {grad_norm:.3g} after {MAX_EVALUATIONS:,} passes."
    )
