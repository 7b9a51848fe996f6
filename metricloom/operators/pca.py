"""Principal component analysis (PCA) of unscaled vectors.

Low-dimensional vectors are reduced to their scatter matrix in one pass. For high-dimensional vectors that matrix is
never materialized: each pass multiplies it by a block of directions, as X'(XV), and estimates the components within the
subspace spanned by these blocks. Their residuals form the next block, so the subspace is a block Krylov space.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from metricloom.functions.numeric import ColumnLike, as_column
from metricloom.functions.vectors import project
from metricloom.operators.linear_algebra import scatter_matrix, sum_matrices

MAX_SCATTER_DIMENSIONS = 512

# Variance ratios and loadings that differ by less than this are treated as equal, to allow for rounding error.
_ROUNDING_TOLERANCE = 1e-12

# A component has converged once its residual norm is below this fraction of the largest variance.
_CONVERGENCE_TOLERANCE = 1e-10
_LEAST_BLOCK = 64
_MOST_BLOCK = 512
_SPARE_COMPONENTS = 16
_MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Components:
    """Unit-length ``directions`` (one per row) by descending variance, each with its largest loading positive."""

    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def within(
        cls,
        basis: np.ndarray,
        covariance: np.ndarray,
        mean: np.ndarray,
        total_variance: float,
    ) -> "Components":
        """Compute the components in the span of the orthonormal rows of ``basis``, given the covariance in that basis."""
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        directions = eigenvectors.T[::-1] @ basis
        max_abs_indices = (
            np.abs(directions)
            >= np.abs(directions).max(axis=1, keepdims=True) - _ROUNDING_TOLERANCE
        ).argmax(axis=1)
        signs = np.sign(directions[np.arange(len(directions)), max_abs_indices])
        return cls(
            mean,
            directions * signs[:, None],
            np.maximum(eigenvalues[::-1], 0),
            total_variance,
        )

    def share(self, count: int) -> float:
        """Return the cumulative explained variance ratio of the first ``count`` components."""
        return (
            min(float(self.variances[:count].sum() / self.total_variance), 1.0)
            if count
            else 0.0
        )

    def needed_for(self, share: float) -> int:
        """Return the minimum number of components that explain ``share`` of the variance.

        The result is capped at the number of available components, and is 0 if the total variance is zero.
        """
        if not self.total_variance:
            return 0
        return (
            int(
                (self.variances[:-1].cumsum() / self.total_variance).searchsorted(
                    share - _ROUNDING_TOLERANCE
                )
            )
            + 1
        )

    def scores(self, vector: ColumnLike, count: int) -> Column:
        """Centre a vector and project it onto the first ``count`` components."""
        return project(vector, self.mean, self.directions[:count])


def _orthonormalize_against(basis: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Orthonormalize ``directions`` against ``basis``, dropping linearly dependent ones.

    The second pass removes the rounding error left by the first.
    """
    for _ in range(2):
        directions = directions / np.linalg.norm(directions, axis=1, keepdims=True)
        directions -= directions @ basis.T @ basis
        eigenvalues, eigenvectors = np.linalg.eigh(directions @ directions.T)
        directions = (
            eigenvectors[:, eigenvalues > _ROUNDING_TOLERANCE]
            / np.sqrt(eigenvalues[eigenvalues > _ROUNDING_TOLERANCE])
        ).T @ directions
    return directions


def _fit_by_subspace_iteration(
    vectors: DataFrame,
    num_features: int,
    get_component_count: Callable[[Components], int],
) -> Components:
    shift = (
        np.array(first_row[0], float)
        if (first_row := vectors.first())
        else np.zeros(num_features)
    )
    totals = sum_matrices(
        vectors,
        lambda rows: np.append(len(rows), (rows - shift).sum(axis=0)),
        (num_features + 1,),
    )
    mean = shift + totals[1:] / max(totals[0], 1)
    dof = max(totals[0] - 1, 1)
    total_variance = (
        sum_matrices(vectors, lambda rows: np.square(rows - mean).sum(), (1,)).item()
        / dof
    )

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        return (
            sum_matrices(
                vectors,
                lambda rows: block @ (rows - mean).T @ (rows - mean),
                block.shape,
            )
            / dof
        )

    rng = np.random.default_rng(0)
    basis = np.zeros((0, num_features))
    cov_products = np.zeros((0, num_features))
    search_directions = rng.standard_normal((_LEAST_BLOCK, num_features))
    for _ in range(_MAX_ITERATIONS):
        block = _orthonormalize_against(basis, search_directions)
        basis = np.vstack([basis, block])
        cov_products = np.vstack([cov_products, multiply_by_covariance(block)])
        components = Components.within(
            basis, cov_products @ basis.T, mean, total_variance
        )
        count = get_component_count(components)
        # Keep only the leading directions, so the subspace scales with the component count, not the feature count.
        leading = components.directions[: 3 * count + 4 * _LEAST_BLOCK]
        basis, cov_products = leading, leading @ basis.T @ cov_products
        residuals = cov_products - components.variances[: len(basis), None] * basis
        unconverged = np.flatnonzero(
            np.linalg.norm(residuals, axis=1)
            > _CONVERGENCE_TOLERANCE * components.variances[0]
        )
        has_spare_components = count + _SPARE_COMPONENTS <= len(basis)
        if (
            len(components.directions) == num_features
            or has_spare_components
            and not (unconverged < count).any()
        ):
            return components
        block_size = min(max(count + _SPARE_COMPONENTS, _LEAST_BLOCK), _MOST_BLOCK)
        search_directions = np.vstack(
            [
                residuals[unconverged[:block_size]],
                rng.standard_normal(
                    (0 if has_spare_components else block_size, num_features)
                ),
            ]
        )
    raise ArithmeticError(
        f"The principal components did not settle in {_MAX_ITERATIONS} passes."
    )


def principal_components(
    df: DataFrame,
    vector: ColumnLike,
    num_features: int,
    *,
    count: int | None = None,
    share: float = 1.0,
) -> Components:
    """Fit PCA on vectors with no missing values.

    Returns at least the first ``count`` components if given, otherwise enough to explain ``share`` of the variance.
    """
    if num_features > MAX_SCATTER_DIMENSIONS:
        vectors = df.select(as_column(vector).alias("vector"))
        return _fit_by_subspace_iteration(
            vectors,
            num_features,
            lambda components: count or components.needed_for(share),
        )
    scatter = scatter_matrix(df, vector, num_features)
    covariance = scatter.products / max(scatter.n - 1, 1)
    return Components.within(
        np.eye(num_features), covariance, scatter.mean, covariance.trace()
    )
