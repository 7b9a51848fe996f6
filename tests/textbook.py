"""Slow, straightforward reference implementations for validating the distributed statistics."""

import math
from fractions import Fraction
from statistics import NormalDist

import numpy as np


def normal_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _integrate_upper_tail(log_density, start: float) -> float:
    """Integrate a density from ``start`` to infinity, on a logarithmic grid."""
    log_grid, step = np.linspace(-40, 60, 20_001, retstep=True)
    return float(np.exp(log_density(start + np.exp(log_grid)) + log_grid).sum() * step)


def f_p_value(f: float, d1: float, d2: float) -> float:
    log_norm = (
        math.lgamma((d1 + d2) / 2)
        - math.lgamma(d1 / 2)
        - math.lgamma(d2 / 2)
        + d1 / 2 * math.log(d1 / d2)
    )
    return _integrate_upper_tail(
        lambda x: log_norm
        + (d1 / 2 - 1) * np.log(x)
        - (d1 + d2) / 2 * np.log1p(d1 * x / d2),
        f,
    )


def t_p_value(t: float, df: float) -> float:
    return f_p_value(t * t, 1, df)


def chi2_p_value(statistic: float, df: float) -> float:
    log_norm = -df / 2 * math.log(2) - math.lgamma(df / 2)
    return _integrate_upper_tail(
        lambda x: log_norm + (df / 2 - 1) * np.log(x) - x / 2, statistic
    )


def welch(control, test) -> tuple[float, float, float]:
    """Return Welch's t-statistic, its degrees of freedom and the two-sided p-value."""
    a, b = (
        np.var(arm, ddof=1) / len(arm)
        for arm in (np.asarray(control), np.asarray(test))
    )
    t = (np.mean(test) - np.mean(control)) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (len(control) - 1) + b * b / (len(test) - 1))
    return t, df, t_p_value(t, df)


def mann_whitney(control, test) -> tuple[float, float, float]:
    """Return the test arm's U from all pairs, plus the z-score and p-value with tie and continuity corrections."""
    differences = np.subtract.outer(np.asarray(test), np.asarray(control))
    u = (differences > 0).sum() + (differences == 0).sum() / 2
    n = len(control) + len(test)
    tie_counts = np.unique(np.concatenate((control, test)), return_counts=True)[1]
    variance = (
        differences.size
        / 12
        * (n + 1 - (tie_counts**3 - tie_counts).sum() / (n * (n - 1)))
    )
    deviation = u - differences.size / 2
    z = math.copysign(max(abs(deviation) - 0.5, 0), deviation) / math.sqrt(variance)
    return u, z, normal_p_value(z)


def anova(groups) -> dict:
    pooled = np.concatenate(groups)
    ss_within = sum(((group - group.mean()) ** 2).sum() for group in groups)
    ss_between = ((pooled - pooled.mean()) ** 2).sum() - ss_within
    df_between = len(groups) - 1
    df_within = len(pooled) - len(groups)
    f = ss_between / df_between / (ss_within / df_within)
    return {
        "df_between": df_between,
        "df_within": df_within,
        "f": f,
        "p_value": f_p_value(f, df_between, df_within),
    }


def expected_counts(table) -> np.ndarray:
    table = np.asarray(table, float)
    return np.outer(table.sum(axis=1), table.sum(axis=0)) / table.sum()


def chi2(table, yates: bool = False) -> float:
    expected = expected_counts(table)
    return float(
        (
            np.maximum(np.abs(np.asarray(table) - expected) - 0.5 * yates, 0) ** 2
            / expected
        ).sum()
    )


def fisher_p(a: int, b: int, c: int, d: int) -> float:
    """Compute the two-sided p-value of Fisher's exact test using integer arithmetic."""
    min_a = max(0, a - d)
    counts = [math.comb(a + b, min_a) * math.comb(c + d, a + c - min_a)]
    for x in range(min_a, a + min(b, c)):
        counts.append(
            counts[-1] * (a + b - x) * (a + c - x) // ((x + 1) * (d - a + x + 1))
        )
    threshold = counts[a - min_a] * 10_000_001
    return float(
        Fraction(
            sum(count for count in counts if count * 10_000_000 <= threshold),
            sum(counts),
        )
    )


def shapiro_w(values) -> float:
    """Compute the Shapiro-Wilk W as the squared correlation of the sorted values with Royston's weights."""
    n = len(values)
    scores = np.array(
        [NormalDist().inv_cdf((rank - 0.375) / (n + 0.25)) for rank in range(1, n + 1)]
    )
    corrections = [
        np.polyval([-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0], n**-0.5),
        np.polyval([-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], n**-0.5),
    ][: 2 if n > 5 else 1]
    n_tail = len(corrections)
    outer = scores[::-1][:n_tail] / np.linalg.norm(scores) + corrections
    inner = (
        scores[n_tail:-n_tail]
        / np.linalg.norm(scores[n_tail:-n_tail])
        * math.sqrt(1 - 2 * outer @ outer)
    )
    return (
        np.corrcoef(np.concatenate((-outer, inner, outer[::-1])), np.sort(values))[0, 1]
        ** 2
    )


def fit_least_squares(design, y) -> tuple[float, int]:
    """Fit ordinary least squares and return the residual sum of squares and the design matrix rank."""
    design = np.asarray(design, float)
    y = np.asarray(y, float)
    coefficients, _, rank, _ = np.linalg.lstsq(design, y, rcond=1e-11)
    return float(((y - design @ coefficients) ** 2).sum()), int(rank)


def logistic(design, y, l2: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit logistic regression on unaggregated rows and return the coefficients, standard errors and loss.

    The first column of ``design`` is the intercept.
    """
    design = np.asarray(design, float)
    y = np.asarray(y, float)
    coefficients = np.zeros(design.shape[1])
    penalty = np.diag([0] + [l2] * (design.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (p * (1 - p)) @ design + penalty
        coefficients = coefficients + np.linalg.solve(
            hessian, design.T @ (y - p) - penalty @ coefficients
        )
    loss = (
        -(y @ np.log(p) + (1 - y) @ np.log(1 - p))
        + coefficients @ penalty @ coefficients / 2
    )
    return coefficients, np.sqrt(np.linalg.inv(hessian).diagonal()), loss


def pairwise_distances(a, b) -> np.ndarray:
    return np.sqrt(
        sum(
            np.subtract.outer(x, y) ** 2
            for x, y in zip(np.asarray(a).T, np.asarray(b).T)
        )
    )


def silhouette_scores(points, labels) -> np.ndarray:
    membership = np.asarray(labels)[:, None] == np.unique(labels)
    dist_sums = pairwise_distances(points, points) @ membership
    sizes = membership.sum(axis=0)
    own_cluster_size = membership @ sizes
    intra_dist = dist_sums[membership] / np.maximum(own_cluster_size - 1, 1)
    inter_dist = np.where(membership, np.inf, dist_sums / sizes).min(axis=1)
    return np.where(
        own_cluster_size > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def average_linkage(points, distance_threshold: float) -> np.ndarray:
    """Return a cluster label per point by repeatedly merging the two closest clusters within the threshold."""
    dist_sums = pairwise_distances(points, points)
    sizes = np.ones(len(points))
    labels = np.arange(len(points))
    np.fill_diagonal(dist_sums, np.inf)
    while (
        mean_dists := dist_sums / np.outer(sizes, sizes)
    ).min() <= distance_threshold:
        target, source = np.unravel_index(mean_dists.argmin(), mean_dists.shape)
        dist_sums[target] = dist_sums[:, target] = dist_sums[target] + dist_sums[source]
        dist_sums[source] = dist_sums[:, source] = np.inf
        sizes[target] += sizes[source]
        labels[labels == source] = target
    return labels


def kmeans_sse(points: np.ndarray, k: int, rng: np.random.Generator) -> float:
    """Run k-means to convergence from one k-means++ initialisation and return the sum of squared errors."""
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < k:
        weights = pairwise_distances(points, centroids).min(axis=1) ** 2
        centroids = np.vstack(
            (centroids, rng.choice(points, p=weights / weights.sum()))
        )
    previous_labels = None
    while not np.array_equal(
        previous_labels, labels := pairwise_distances(points, centroids).argmin(axis=1)
    ):
        previous_labels = labels
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return float((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())


def pca_scores(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute all principal component scores and the cumulative explained variance ratios using SVD."""
    centred = points - points.mean(axis=0)
    _, singular_values, components = np.linalg.svd(centred, full_matrices=False)
    signs = np.sign([component[np.abs(component).argmax()] for component in components])
    return (
        centred @ components.T * signs,
        (singular_values**2).cumsum() / (singular_values**2).sum(),
    )


def average_linkage_nn_chain(
    points: np.ndarray, distance_threshold: float
) -> np.ndarray:
    """Compute ``average_linkage`` labels with the nearest-neighbour chain algorithm.

    Uses the full distance matrix and scales to thousands of points.
    """
    dists = np.sqrt(sum(np.square(feature[:, None] - feature) for feature in points.T))
    np.fill_diagonal(dists, np.inf)
    sizes = np.ones(len(points))
    labels = np.arange(len(points))
    chain = [0]
    for _ in points[1:]:
        while len(chain) < 2 or dists[chain[-1]].min() < dists[chain[-1], chain[-2]]:
            chain.append(dists[chain[-1]].argmin())
        *chain, target, source = chain
        if dists[target, source] <= distance_threshold:
            labels[labels == labels[source]] = labels[target]
        dists[target] = dists[:, target] = np.average(
            dists[[target, source]], axis=0, weights=sizes[[target, source]]
        )
        dists[:, source], sizes[target], chain = (
            np.inf,
            sizes[target] + sizes[source],
            chain or [target],
        )
    return labels
