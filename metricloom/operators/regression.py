"""Ordinary least squares with an intercept. Models that share the same terms are fitted in one pass over the data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from metricloom.functions.tails import f_tail, t_tail
from metricloom.operators.encoding import Terms, numeric_terms
from metricloom.operators.linear_algebra import Scatter, scatter_matrix
from metricloom.operators.reshape import stack
from metricloom.sources.tables import literal_table

INTERCEPT = "intercept"

# Relative tolerances below which unexplained variance is treated as rounding error: _ALIASED for a term
# that is collinear with earlier terms, and EXACT_FIT for a label that the model fits exactly.
_ALIASED, EXACT_FIT = 1e-11, 1e-13


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. ``estimates`` maps each non-aliased term to its coefficient and standard error.

    An absorbed factor has too many dummy variables for that mapping, so they are stored in ``factor_terms``.
    """

    terms: Sequence[str]
    estimates: Mapping[str, tuple[float, float | None]]
    n: int
    total_ss: float
    residual_ss: float
    parameters: int
    factor_terms: DataFrame | None = None


def independent_columns(
    products: np.ndarray, sums_of_squares: np.ndarray | None = None
) -> list[int]:
    """Return the indices of columns that are linearly independent of earlier ones, given their cross-products.

    If other effects were already partialled out of ``products``, pass the columns' original ``sums_of_squares``.
    """
    cholesky = np.zeros_like(products)
    independent_indices = []
    sums_of_squares = (
        products.diagonal() if sums_of_squares is None else sums_of_squares
    )
    for i in range(len(products)):
        residual = products[:, i] - cholesky[:, :i] @ cholesky[i, :i]
        if residual[i] > _ALIASED * sums_of_squares[i]:
            cholesky[:, i] = residual / math.sqrt(residual[i])
            independent_indices.append(i)
    return independent_indices


def scaled_inverse(products: np.ndarray) -> np.ndarray:
    """Invert a full-rank cross-product matrix, scaling it to a unit diagonal for numerical stability."""
    scale = np.sqrt(np.outer(products.diagonal(), products.diagonal()))
    return np.linalg.inv(products / scale) / scale


def _solve(scatter: Scatter, places: Mapping[str, int]) -> LinearFit:
    """Regress the last variable in ``scatter`` on the terms in ``places``, which maps names to column indices."""
    names = list(places)
    candidates = list(places.values())
    total_ss = float(scatter.products[-1, -1])
    if scatter.n == 0:
        return LinearFit([INTERCEPT, *names], {}, 0, 0.0, 0.0, 0)
    features = [
        names[i]
        for i in independent_columns(scatter.products[np.ix_(candidates, candidates)])[
            : scatter.n - 1
        ]
    ]
    feature_indices = [places[name] for name in features]
    products = scatter.products[np.ix_(feature_indices, feature_indices)]
    label_products = scatter.products[feature_indices, -1]
    inverse = scaled_inverse(products)
    slopes = inverse @ label_products
    means = scatter.mean[feature_indices]

    dof = scatter.n - len(feature_indices) - 1
    residual_ss = total_ss - 2 * slopes @ label_products + slopes @ products @ slopes
    residual_ss = (
        float(residual_ss) if dof and residual_ss > EXACT_FIT * total_ss else 0.0
    )
    coefficients = [scatter.mean[-1] - means @ slopes, *slopes]
    unscaled_variances = [1 / scatter.n + means @ inverse @ means, *inverse.diagonal()]
    estimates = {
        name: (
            float(coefficient),
            math.sqrt(residual_ss / dof * unscaled_variance) if residual_ss else None,
        )
        for name, coefficient, unscaled_variance in zip(
            [INTERCEPT, *features], coefficients, unscaled_variances
        )
    }
    return LinearFit(
        [INTERCEPT, *names], estimates, scatter.n, total_ss, residual_ss, len(estimates)
    )


def solve_models(
    scatter: Scatter, terms: Terms, models: Mapping[str, Sequence[str]]
) -> dict[str, LinearFit]:
    """Like ``fit_linear_models``, but use a precomputed scatter matrix of the terms followed by the label."""
    term_indices = {name: i for i, name in enumerate(terms.names)}
    return {
        model: _solve(scatter, {name: term_indices[name] for name in names})
        for model, names in models.items()
    }


def fit_linear_models(
    df: DataFrame, label: str, terms: Terms, models: Mapping[str, Sequence[str]]
) -> dict[str, LinearFit]:
    """Fit each model, given as a list of names from ``terms``, on rows with no missing values.

    A term that is a linear combination of the model's earlier terms is aliased and excluded from that fit.
    """
    design = terms + numeric_terms({label: label})
    return solve_models(
        scatter_matrix(df, design.values, len(design.names)), terms, models
    )


def coefficient_table(spark: SparkSession, fits: Mapping[str, LinearFit]) -> DataFrame:
    """Return one row per model and term, with its coefficient, standard error, t-statistic and two-sided p-value."""
    rows = (
        (
            model,
            term,
            term not in fit.estimates,
            *fit.estimates.get(term, (None, None)),
            fit.n - fit.parameters,
        )
        for model, fit in fits.items()
        for term in fit.terms
    )
    schema = "model string, term string, aliased boolean, coefficient double, std_error double, df bigint"
    absorbed_dfs = [
        fit.factor_terms.withColumns(
            {"model": lit(model), "df": lit(fit.n - fit.parameters)}
        )
        for model, fit in fits.items()
        if fit.factor_terms is not None
    ]
    terms_df = stack([literal_table(spark, rows, schema), *absorbed_dfs])
    t_stats_df = terms_df.withColumn("t", try_divide("coefficient", "std_error"))
    return t_stats_df.withColumn("p_value", t_tail("t", "df")).drop("df")


def comparison_table(spark: SparkSession, fits: Mapping[str, LinearFit]) -> DataFrame:
    """Return one row per model: independent parameter count, R-squared, adjusted R-squared and overall F-test."""
    rows = (
        (model, fit.n, fit.parameters, fit.total_ss, fit.residual_ss)
        for model, fit in fits.items()
    )
    n, parameters, total_ss, residual_ss = map(
        col, ("n", "parameters", "total_ss", "residual_ss")
    )
    error_variance = try_divide(residual_ss, n - parameters)
    return (
        literal_table(
            spark,
            rows,
            "model string, n bigint, parameters int, total_ss double, residual_ss double",
        )
        .withColumns(
            {
                "r2": 1 - try_divide(residual_ss, total_ss),
                "adj_r2": 1 - try_divide(error_variance * (n - 1), total_ss),
                "f": try_divide(
                    try_divide(total_ss - residual_ss, parameters - 1), error_variance
                ),
            }
        )
        .withColumn("p_value", f_tail("f", parameters - 1, n - parameters))
        .drop("total_ss", "residual_ss")
    )
