"""Numerical integration of the studentized range distribution for pairwise comparisons."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from metricloom.functions.numeric import ColumnLike
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Ranges are tabulated in steps of 1/256 up to 20 standard deviations, integrating the sample maximum over [-8, 8].
_PER_UNIT, _WIDEST_RANGE, _REACH = 256, 20, 8


class StudentizedRange:
    """Distribution of the range of ``num_groups`` normal values divided by an estimated standard deviation.

    The CDF for a known standard deviation is precomputed as a lookup table. All integrands are smooth and vanish at
    the integration limits, so quadrature on a uniform grid converges quickly.
    """

    def __init__(self, num_groups: int):
        x = (
            np.arange(-(_REACH + _WIDEST_RANGE) * _PER_UNIT, _REACH * _PER_UNIT + 1)
            / _PER_UNIT
        )
        density = np.exp(-(x**2) / 2) / math.sqrt(2 * math.pi)
        # The trapezoidal rule with the first Euler-Maclaurin correction is accurate to 13 digits on this grid.
        normal_cdf = (
            np.cumsum(density) - density / 2 + x * density / (12 * _PER_UNIT)
        ) / _PER_UNIT
        max_idx = np.arange(_WIDEST_RANGE * _PER_UNIT, len(x), _PER_UNIT // 8)
        interval_probs = (
            normal_cdf[max_idx]
            - normal_cdf[max_idx - np.arange(_WIDEST_RANGE * _PER_UNIT + 1)[:, None]]
        )
        self._range_cdf = (
            num_groups * interval_probs ** (num_groups - 1) @ density[max_idx] / 8
        )

    def _cdf(self, ranges: np.ndarray) -> np.ndarray:
        """Evaluate the range CDF by cubic interpolation of the four nearest lookup table entries."""
        positions = np.minimum(ranges, _WIDEST_RANGE) * _PER_UNIT
        start_idx = np.clip(positions.astype(int) - 1, 0, len(self._range_cdf) - 4)
        t, (a, b, c, d) = positions - start_idx, (
            self._range_cdf[start_idx + offset] for offset in range(4)
        )
        return a + t * (
            b
            - a
            + (t - 1) / 2 * (c - 2 * b + a + (t - 2) / 3 * (d - 3 * c + 3 * b - a))
        )

    def upper_tail(self, q: np.ndarray | float, df: float) -> np.ndarray:
        """Return the upper-tail probability of each ``q`` with ``df`` degrees of freedom."""
        log_scale_std = 1 / math.sqrt(2 * df)
        log_scale = np.linspace(
            -25 / df - 7 * log_scale_std,
            min(2.3, 8 * log_scale_std),
            320 if df < 10 else 96,
        )
        weights = np.exp(df * (log_scale - np.expm1(2 * log_scale) / 2))
        return np.clip(
            1
            - self._cdf(np.multiply.outer(q, np.exp(log_scale)))
            @ weights
            / weights.sum(),
            0,
            1,
        )

    def critical_value(self, alpha: float, df: float) -> float:
        """Find the ``q`` with upper-tail probability ``alpha`` by bisection."""
        low, high = 0.0, 4.0
        while self.upper_tail(high, df) > alpha:
            low, high = high, 2 * high
        while high - low > 1e-10 * high:
            mid = (low + high) / 2
            low, high = (mid, high) if self.upper_tail(mid, df) > alpha else (low, mid)
        return (low + high) / 2


def studentized_range(
    q: ColumnLike, num_groups: ColumnLike, df: ColumnLike, alpha: float
) -> Column:
    """Return a struct of the upper ``tail`` probability at ``q`` and the ``critical`` value for ``alpha``.

    Both fields are null when ``q`` is null.
    """

    @pandas_udf("tail double, critical double")
    def evaluate(
        q_values: pd.Series, group_counts: pd.Series, degrees_of_freedom: pd.Series
    ) -> pd.DataFrame:
        result = pd.DataFrame(np.nan, q_values.index, ["tail", "critical"])
        for group_count, q_subset in q_values.dropna().groupby(group_counts):
            distribution = StudentizedRange(int(group_count))
            for dof, rows in q_subset.groupby(degrees_of_freedom):
                result.loc[rows.index, "tail"] = distribution.upper_tail(
                    rows.to_numpy(), dof
                )
                result.loc[rows.index, "critical"] = distribution.critical_value(
                    alpha, dof
                )
        return result

    return evaluate(q, num_groups, df)
