"""Vectorized range minimum queries using a sparse table (Bender and Farach-Colton, 2000)."""

import numpy as np

from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


class SparseTable:
    """Row k holds the minimum of the 2^k values starting at each index, truncated at the end of the array."""

    def __init__(self, values: np.ndarray):
        self._rows = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._rows)):
            half_width = 2 ** (level - 1)
            prev_row = self._rows[level - 1]
            self._rows[level] = prev_row
            np.minimum(
                prev_row[:-half_width],
                prev_row[half_width:],
                out=self._rows[level, :-half_width],
            )

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum value in each inclusive range ``[first, last]``."""
        level = np.frexp(last - first + 1)[1] - 1
        return np.minimum(
            self._rows[level, first], self._rows[level, last + 1 - 2**level]
        )

    def reach_right(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the largest index such that every value in ``(start, index]`` is at least ``threshold``."""
        index, end = start.copy(), self._rows.shape[1] - 1
        for level, row in reversed(list(enumerate(self._rows))):
            index += 2**level * (
                (index + 2**level <= end)
                & (row.take(index + 1, mode="clip") >= threshold)
            )
        return index

    def reach_left(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the smallest index such that every value in ``(index, start]`` is at least ``threshold``."""
        index = start.copy()
        for level, row in reversed(list(enumerate(self._rows))):
            index -= 2**level * (
                (index >= 2**level)
                & (row.take(index + 1 - 2**level, mode="clip") >= threshold)
            )
        return index
