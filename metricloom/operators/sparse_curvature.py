"""A preconditioner for sparse models that captures term coupling in the highest-weight covariate patterns.

With nested factors, increasing a parent coefficient and decreasing its children changes only the penalty. The Hessian
diagonal overestimates the curvature in that direction by the row count, so diagonal preconditioning converges slowly.
"""

import numpy as np

_MOST_ITERATIONS, _ACCURACY = 3_000, 1e-4


class SparseCurvature:
    """A Hessian approximation with a given ``diagonal`` and off-diagonal entries derived from weighted sparse rows."""

    def __init__(
        self,
        diagonal: np.ndarray,
        places: np.ndarray,
        values: np.ndarray,
        weights: np.ndarray,
    ):
        self._size = len(diagonal)
        self._places = places
        self._values = values * np.sqrt(weights)[:, None]
        self._rest = diagonal - self._spread(self._values**2)
        # Terms in the same slot never co-occur in a row, so the highest-cardinality slot can be eliminated exactly.
        pivot_slot = np.argmax([len(np.unique(slot)) for slot in places.T])
        other_slots = np.arange(places.shape[1]) != pivot_slot
        pairs, pair_idx = np.unique(
            places[:, [pivot_slot]] * self._size + places[:, other_slots],
            return_inverse=True,
        )
        self._children, self._parents = np.divmod(pairs, self._size)
        off_diagonal = np.bincount(
            pair_idx.ravel(),
            (self._values[:, [pivot_slot]] * self._values[:, other_slots]).ravel(),
        )
        self._shares = off_diagonal / diagonal[self._children]
        self._pivots = diagonal - np.bincount(
            self._parents, off_diagonal * self._shares, self._size
        )

    def _spread(self, entries: np.ndarray) -> np.ndarray:
        return np.bincount(self._places.ravel(), entries.ravel(), self._size)

    def _times(self, vector: np.ndarray) -> np.ndarray:
        row_products = (vector[self._places] * self._values).sum(axis=1, keepdims=True)
        return self._rest * vector + self._spread(row_products * self._values)

    def _roughly_solve(self, vector: np.ndarray) -> np.ndarray:
        scaled = (
            vector
            - np.bincount(
                self._parents, self._shares * vector[self._children], self._size
            )
        ) / self._pivots
        return scaled - np.bincount(
            self._children, self._shares * scaled[self._parents], self._size
        )

    def solve(self, vector: np.ndarray) -> np.ndarray:
        """Approximately solve ``H @ x = vector`` using the preconditioned conjugate gradient method."""
        solution = np.zeros(self._size)
        residual = vector
        direction = self._roughly_solve(vector)
        sq_norm = initial_sq_norm = residual @ direction
        for _ in range(_MOST_ITERATIONS):
            if sq_norm <= _ACCURACY**2 * initial_sq_norm:
                break
            hessian_product = self._times(direction)
            step_size = sq_norm / (direction @ hessian_product)
            solution = solution + step_size * direction
            residual = residual - step_size * hessian_product
            preconditioned_residual = self._roughly_solve(residual)
            prev_sq_norm = sq_norm
            sq_norm = residual @ preconditioned_residual
            direction = preconditioned_residual + sq_norm / prev_sq_norm * direction
        return solution
