"""Statistics computed by merging partial aggregates, so the input values never have to fit in a single task."""

import math
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, NamedTuple

import numpy as np

from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_VALUES = 2**16


@dataclass(frozen=True)
class Mergeable:
    """An aggregator: ``partial`` reduces a batch, ``merge`` combines two partial results, ``finish`` finalizes one.

    A partial result can be any picklable object. Without ``merge``, all values must fit in one array.
    """

    partial: Callable[[np.ndarray], Any]
    merge: Callable[[Any, Any], Any] | None = operator.add
    finish: Callable[[Any], float | None] = float


def from_all_values(function: Callable[[np.ndarray], float]) -> Mergeable:
    """Wrap a function of the full array, such as ``numpy.median``. Rejected if the values do not fit in one task."""
    return Mergeable(function, None)


def from_means(
    finish: Callable[..., float], *transforms: Callable[[np.ndarray], np.ndarray]
) -> Mergeable:
    """Build a statistic from means of transformed values, e.g. ``from_means(math.sqrt, numpy.square)`` for the RMS."""
    return Mergeable(
        lambda values: np.array(
            [len(values), *(transform(values).sum() for transform in transforms)], float
        ),
        finish=lambda sums: finish(*(sums[1:] / sums[0])),
    )


class Moments(NamedTuple):
    """Count, mean and sums of deviations raised to the powers 0 to 4. Numerically stable even for large means."""

    count: int
    mean: float
    sums: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        mean = values[0] + (values - values[0]).mean()
        deviations = values - mean
        squares = deviations * deviations
        sums = [
            terms.sum()
            for terms in (deviations, squares, squares * deviations, squares * squares)
        ]
        return cls(len(values), mean, np.array([len(values), *sums]))

    def _around(self, center: float) -> np.ndarray:
        """Return the power sums of the deviations from ``center``, using the binomial theorem."""
        shift = self.mean - center
        powers = range(len(self.sums))
        return np.array(
            [
                sum(
                    math.comb(n, k) * self.sums[k] * shift ** (n - k)
                    for k in range(n + 1)
                )
                for n in powers
            ]
        )

    def joined(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        mean = self.mean + (other.mean - self.mean) * other.count / count
        return Moments(count, mean, self._around(mean) + other._around(mean))

    def variance(self, ddof: int = 0) -> float:
        return self.sums[2] / (self.count - ddof) if self.count > ddof else math.nan

    def std(self, ddof: int = 0) -> float:
        return math.sqrt(self.variance(ddof))

    def skewness(self) -> float:
        return self.sums[3] / self.count / self.std() ** 3 if self.sums[2] else math.nan

    def excess_kurtosis(self) -> float:
        return (
            self.sums[4] / self.count / self.variance() ** 2 - 3
            if self.sums[2]
            else math.nan
        )


def from_moments(finish: Callable[[Moments], float]) -> Mergeable:
    """Build a statistic from the first four ``Moments``, e.g. ``from_moments(Moments.skewness)``."""
    return Mergeable(Moments.of, Moments.joined, finish)


def _merge_value_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    values, inverse_indices = np.unique(
        np.append(left[0], right[0]), return_inverse=True
    )
    return values, np.bincount(inverse_indices, np.append(left[1], right[1])).astype(
        np.int64
    )


def from_value_counts(
    function: Callable[[np.ndarray, np.ndarray], float], most_values: int = MAX_VALUES
) -> Mergeable:
    """Build a statistic from sorted distinct values and their counts, such as the mode or median absolute deviation.

    Suits low-cardinality data of any size (counts, prices, ratings). Fails above ``most_values`` distinct values.
    """

    def check_cardinality(
        value_counts: tuple[np.ndarray, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(value_counts[0]) > most_values:
            raise ValueError(
                f"There are over {most_values} distinct values. Round them, or use moments or ranks."
            )
        return value_counts

    return Mergeable(
        lambda values: check_cardinality(np.unique(values, return_counts=True)),
        lambda left, right: check_cardinality(_merge_value_counts(left, right)),
        lambda value_counts: function(*value_counts),
    )


class _Banded(NamedTuple):
    """Value counts within two bands. ``lumps`` holds the counts below, between and above them, and the sum between."""

    values: np.ndarray
    counts: np.ndarray
    lumps: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, edges: Sequence[float]) -> "_Banded":
        lower_min, lower_max, upper_min, upper_max = edges
        outside = (
            values < lower_min,
            (values > lower_max) & (values < upper_min),
            values > upper_max,
        )
        outside_totals = np.array([(np.count_nonzero(mask), 0.0) for mask in outside])
        outside_totals[1, 1] = values[outside[1]].sum()
        return cls(
            *np.unique(
                values[~(outside[0] | outside[1] | outside[2])], return_counts=True
            ),
            outside_totals,
        )

    def joined(self, other: "_Banded") -> "_Banded":
        return _Banded(*_merge_value_counts(self, other), self.lumps + other.lumps)

    def mean_over(self, start: float, stop: float) -> float | None:
        (below_count, _), (gap_count, gap_sum), _ = self.lumps
        gap_mean = gap_sum / max(gap_count, 1)
        idx = self.values.searchsorted(gap_mean)
        values = np.insert(self.values, idx, gap_mean)
        counts = np.insert(self.counts.astype(float), idx, gap_count)
        bounds = below_count + np.append(0, counts.cumsum())
        if (
            start < bounds[0]
            or stop > bounds[-1]
            or any(bounds[idx] < end < bounds[idx + 1] for end in (start, stop))
        ):
            return None
        weights = np.diff(bounds.clip(start, stop))
        values = values[weights > 0]
        weights = weights[weights > 0]
        return values[0] + weights @ (values - values[0]) / weights.sum()


@dataclass(frozen=True)
class RankMean:
    """The mean over a rank interval of the sorted values, where value i (zero-based) spans ranks i to i + 1.

    ``ranks`` maps the number of values to the interval's endpoints.
    """

    ranks: Callable[[int], tuple[float, float]]

    def band_shares(self, size: int, z_score: float) -> list[float]:
        """Return four quantile levels: a band of just over ``z_score`` standard errors around each endpoint's rank."""
        endpoints = [rank / size for rank in self.ranks(size)]
        margin = z_score * (
            math.sqrt(max(p * (1 - p) for p in endpoints) / size) + 1 / size
        )
        return [p + sign * margin for p in endpoints for sign in (-1, 1)]

    def within(self, edges: Sequence[float], size: int) -> Mergeable:
        """Track distinct values only in two bands. The result is exact, or None if an endpoint is outside its band."""
        return Mergeable(
            lambda x: _Banded.of(x, edges),
            _Banded.joined,
            lambda x: x.mean_over(*self.ranks(size)),
        )


def quantile(probability: float) -> RankMean:
    """Build an exact, linearly interpolated quantile statistic."""
    if not 0 <= probability <= 1:
        raise ValueError("A probability must lie from 0 to 1.")
    return RankMean(
        lambda size: ((size - 1) * probability, (size - 1) * probability + 1)
    )


def trimmed_mean(proportion: float) -> RankMean:
    """Build a mean that drops a ``proportion`` of the values (count rounded down) from each tail."""
    if not 0 <= proportion < 0.5:
        raise ValueError("The share to trim must be at least 0 and below a half.")
    fraction = Fraction(proportion).limit_denominator(1_000_000)
    return RankMean(
        lambda size: (math.floor(fraction * size), size - math.floor(fraction * size))
    )


@dataclass(frozen=True)
class DerivedStatistic:
    """A ``function`` of other statistics over the same values. All ``parts`` are computed in the same pass."""

    function: Callable[..., float]
    parts: Sequence["Mergeable | RankMean | Derived"]

    def leaves(self) -> list[Mergeable | RankMean]:
        """Recursively collect the base statistics this one depends on."""
        return [
            leaf
            for part in self.parts
            for leaf in (
                part.leaves() if isinstance(part, DerivedStatistic) else [part]
            )
        ]

    def value(self, leaf_values: Iterator[float]) -> float:
        """Evaluate the statistic from the values of its ``leaves``."""
        values = [
            (
                part.value(leaf_values)
                if isinstance(part, DerivedStatistic)
                else next(leaf_values)
            )
            for part in self.parts
        ]
        return self.function(*values)


def quantile_range(low: float = 0.25, high: float = 0.75) -> DerivedStatistic:
    """Build a statistic for the difference between two exact quantiles, by default the interquartile range."""
    return DerivedStatistic(operator.sub, [quantile(high), quantile(low)])


def winsorized_mean(proportion: float) -> DerivedStatistic:
    """Build a mean that clips a ``proportion`` of the values (rounded down) in each tail to the nearest inner value."""
    trimmed = trimmed_mean(proportion)
    lower_bound = RankMean(
        lambda size: (trimmed.ranks(size)[0], trimmed.ranks(size)[0] + 1)
    )
    upper_bound = RankMean(
        lambda size: (trimmed.ranks(size)[1] - 1, trimmed.ranks(size)[1])
    )

    def compute_mean(size: float, inner_mean: float, low: float, high: float) -> float:
        return inner_mean + trimmed.ranks(int(size))[0] / size * (
            low + high - 2 * inner_mean
        )

    return DerivedStatistic(
        compute_mean, [Mergeable(len), trimmed, lower_bound, upper_bound]
    )
