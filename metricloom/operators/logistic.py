"""Logistic regression by Newton's method on covariate patterns."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit, try_divide

from metricloom.functions.tails import normal_tail
from metricloom.functions.vectors import as_matrix
from metricloom.operators.encoding import Terms, numeric_terms
from metricloom.operators.linear_algebra import check_width, sum_over_batches
from metricloom.operators.profiling import filter_complete_rows
from metricloom.operators.regression import INTERCEPT, independent_columns
from metricloom.session import materialize, pickle_module_by_value
from metricloom.sources.tables import literal_table

pickle_module_by_value(__name__)

# A design matrix with up to this many elements is collected once; Spark aggregates larger ones on every iteration.
MOST_FETCHED_NUMBERS = 250_000

_MOST_ITERATIONS = 100
_STEP_TOLERANCE = 1e-8

# The fit is diverging once the curvature in any direction falls below this fraction of its initial value.
_ZERO_TOLERANCE = 1e-13

ESTIMATES_SCHEMA = "model string, term string, n bigint, coefficient double, std_error double, loss double, size int"

Derivatives = tuple[float, np.ndarray, np.ndarray]


class NotConverged(ArithmeticError):
    """Raised when a model with a unique optimum fails to converge."""


@dataclass(frozen=True)
class LogisticFit:
    """Each term's coefficient and standard error, and the ``loss`` (negative log-likelihood plus any penalty).

    If the model has no unique finite optimum, ``estimates`` is empty and ``loss`` is None.
    """

    terms: Sequence[str]
    n: int
    estimates: Mapping[str, tuple[float, float]]
    loss: float | None


def covariate_patterns(
    df: DataFrame, flag: str, covariates: Sequence[str]
) -> DataFrame:
    """Count ``hits`` (flag 1) and ``misses`` (flag 0) per covariate combination: a fit's sufficient statistics."""
    valid_df = filter_complete_rows(df, covariates).filter(col(flag).isin(0, 1))
    counts = count_if(col(flag) == 1).alias("hits"), count_if(col(flag) == 0).alias(
        "misses"
    )
    return materialize(valid_df.groupBy(*covariates).agg(*counts))


def pattern_derivatives(
    log_odds: np.ndarray, hits: np.ndarray, misses: np.ndarray
) -> Derivatives:
    """Return the negative log-likelihood and its first two derivatives with respect to each pattern's log-odds."""
    hit_loss = np.logaddexp(0, -log_odds)
    miss_loss = np.logaddexp(0, log_odds)
    p = np.exp(-hit_loss)
    q = np.exp(-miss_loss)
    return (
        hits @ hit_loss + misses @ miss_loss,
        misses * p - hits * q,
        (hits + misses) * p * q,
    )


def _batch_derivatives(
    batch: pa.RecordBatch, places: Sequence[int], coefficients: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood, gradient and Hessian for a batch of patterns as one flat vector."""
    design = as_matrix(batch["design"])[:, places]
    counts = batch["hits"].to_numpy(), batch["misses"].to_numpy()
    loss, gradients, curvatures = pattern_derivatives(design @ coefficients, *counts)
    return np.concatenate(
        ([loss], gradients @ design, (design.T * curvatures @ design).ravel())
    )


def newton_fit(
    terms: Sequence[str],
    n: int,
    loss_fn: Callable[[np.ndarray], Derivatives],
    l2: float,
) -> LogisticFit:
    """Minimize ``loss_fn`` over ``n`` rows plus an L2 penalty on all terms except the first (the intercept)."""
    penalty = np.diag([0.0] + [l2] * (len(terms) - 1))

    def evaluate(beta: np.ndarray) -> Derivatives:
        loss, gradient, hessian = loss_fn(beta)
        return (
            loss + beta @ penalty @ beta / 2,
            gradient + penalty @ beta,
            hessian + penalty,
        )

    coefficients = np.zeros(len(terms))
    loss, gradient, hessian = evaluate(coefficients)
    if n == 0 or (not l2 and len(independent_columns(hessian)) < len(terms)):
        return LogisticFit(terms, n, {}, None)
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(hessian))
    for _ in range(_MOST_ITERATIONS):
        whitened_hessian = whitening_matrix @ hessian @ whitening_matrix.T
        if np.linalg.eigvalsh(whitened_hessian)[0] < _ZERO_TOLERANCE:
            break
        covariance = whitening_matrix.T @ np.linalg.solve(
            whitened_hessian, whitening_matrix
        )
        step = covariance @ gradient
        if (np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(coefficients))).all():
            estimates = zip(
                (coefficients - step).tolist(), np.sqrt(covariance.diagonal()).tolist()
            )
            return LogisticFit(terms, n, dict(zip(terms, estimates)), float(loss))
        while (trial := evaluate(coefficients - step))[0] > loss * (1 + 1e-10):
            step /= 2
        coefficients, (loss, gradient, hessian) = coefficients - step, trial
    return LogisticFit(terms, n, {}, None)


def fit_logistic_models(
    patterns: DataFrame,
    terms: Terms,
    models: Mapping[str, Sequence[str]],
    l2: float = 0.0,
) -> dict[str, LogisticFit]:
    """Fit each model (a list of names from ``terms``) with an intercept on the output of ``covariate_patterns``.

    The penalty is ``l2`` times half the sum of squared coefficients, excluding the intercept.
    """
    all_terms = numeric_terms({INTERCEPT: lit(1)}) + terms
    check_width(len(all_terms.names))
    design = patterns.select(all_terms.values.alias("design"), "hits", "misses")
    n = design.agg(expr("sum(hits + misses)")).first()[0] or 0
    max_rows = MOST_FETCHED_NUMBERS // len(all_terms.names)
    collected = design.limit(max_rows + 1).toArrow()

    def compute_derivatives(
        places: Sequence[int], coefficients: np.ndarray
    ) -> Derivatives:
        num_terms = len(places)
        kernel = partial(_batch_derivatives, places=places, coefficients=coefficients)
        length = 1 + num_terms + num_terms * num_terms
        if collected.num_rows > max_rows:
            total = sum_over_batches(design, kernel, length)
        else:
            total = sum(
                (kernel(batch) for batch in collected.to_batches() if batch.num_rows),
                np.zeros(length),
            )
        return (
            total[0],
            total[1 : num_terms + 1],
            total[num_terms + 1 :].reshape(num_terms, num_terms),
        )

    def fit_model(names: Sequence[str]) -> LogisticFit:
        return newton_fit(
            names,
            n,
            partial(
                compute_derivatives, [all_terms.names.index(name) for name in names]
            ),
            l2,
        )

    return {model: fit_model([INTERCEPT, *names]) for model, names in models.items()}


def logistic_table(spark: SparkSession, fits: Mapping[str, LogisticFit]) -> DataFrame:
    """Return one row per model and term with the coefficient, standard error, Wald test, model loss and AIC."""
    rows = (
        (
            model,
            term,
            fit.n,
            *fit.estimates.get(term, (None, None)),
            fit.loss,
            len(fit.terms),
        )
        for model, fit in fits.items()
        for term in fit.terms
    )
    return with_wald_tests(literal_table(spark, rows, ESTIMATES_SCHEMA))


def with_wald_tests(estimates: DataFrame) -> DataFrame:
    """Add per-term ``z`` and ``p_value`` and per-model ``aic`` to an ``ESTIMATES_SCHEMA`` table, and drop ``size``."""
    return (
        estimates.withColumn("z", try_divide("coefficient", "std_error"))
        .withColumns(
            {"p_value": normal_tail("z"), "aic": 2 * (col("size") + col("loss"))}
        )
        .drop("size")
    )
