"""Ridge logistic regression with dense terms and one factor of arbitrary cardinality.

Given the dense coefficients, each level's optimal effect is a one-dimensional problem, solved by the task that holds
that level. Newton's method then optimizes only the dense terms, using the loss with the level effects profiled out.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, concat, lit, struct

from metricloom.functions.vectors import as_matrix
from metricloom.operators.encoding import Terms, numeric_terms
from metricloom.operators.linear_algebra import check_width, sum_over_batches
from metricloom.operators.logistic import (
    Derivatives,
    NotConverged,
    newton_fit,
    pattern_derivatives,
)
from metricloom.operators.regression import INTERCEPT
from metricloom.session import materialize, pickle_module_by_value
from metricloom.sources.tables import literal_table

pickle_module_by_value(__name__)

_MOST_STEPS, _SETTLED_STEP = 500, 1e-11


def _profile_level_effects(
    levels: pa.Array, coefficients: np.ndarray, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal level effects, and the profile loss with its dense-term gradient and Hessian as one vector."""
    patterns = levels.field("patterns").flatten()
    level_indices = pc.list_parent_indices(levels.field("patterns")).to_numpy()
    design = as_matrix(patterns.field("design"))
    is_free = levels.field("is_free").to_numpy(zero_copy_only=False)
    hits = patterns.field("hits").to_numpy()
    misses = patterns.field("misses").to_numpy()
    effects = np.zeros(len(levels))
    for _ in range(_MOST_STEPS):
        loss, gradients, curvatures = pattern_derivatives(
            design @ coefficients + effects[level_indices], hits, misses
        )
        inverse_curvatures = is_free / (np.bincount(level_indices, curvatures) + l2)
        newton_steps = (
            np.bincount(level_indices, gradients) + l2 * effects
        ) * inverse_curvatures
        if np.abs(newton_steps).max() <= _SETTLED_STEP:
            break
        # Damp large steps to avoid overshooting: the curvature can change by up to a factor of e per unit step.
        effects -= np.sign(newton_steps) * np.log1p(np.abs(newton_steps))
    else:
        raise ArithmeticError("The effect of a level did not converge.")
    cross_hessian = np.array(
        [np.bincount(level_indices, curvatures * term) for term in design.T]
    )
    hessian = (
        design.T * curvatures @ design
        - cross_hessian * inverse_curvatures @ cross_hessian.T
    )
    return effects, np.concatenate(
        ([loss + l2 * effects @ effects / 2], gradients @ design, hessian.ravel())
    )


def ridge_logistic(
    patterns: DataFrame, terms: Terms, factor: str, l2: float
) -> DataFrame:
    """Fit to ``covariate_patterns`` and return each ``term``, its ``coefficient``, row count ``n`` and ``objective``.

    The model has an intercept, the ``terms``, and a dummy ``<factor>_<level>`` for every level but the first. The
    penalty is ``l2`` times half the sum of squared coefficients, excluding the intercept. The result is empty unless
    both outcomes occur.
    """
    if l2 <= 0:
        raise ValueError("The penalty must be positive.")
    spark = patterns.sparkSession
    dense_terms = numeric_terms({INTERCEPT: lit(1)}) + terms
    schema = "term string, coefficient double, n bigint, objective double"
    level = col(factor).cast("string")
    check_width(width := len(dense_terms.names))
    baseline_level, hits, misses = patterns.agg(
        F.min(level), F.sum("hits"), F.sum("misses")
    ).first()
    if not (hits and misses):
        return literal_table(spark, [], schema)
    level_patterns = collect_list(
        struct(dense_terms.values.alias("design"), "hits", "misses")
    ).alias("patterns")
    grouped = (
        patterns.groupBy(level.alias("level"))
        .agg(level_patterns)
        .withColumn("is_free", col("level") != baseline_level)
    )
    levels = materialize(
        grouped.select("level", struct("patterns", "is_free").alias("data"))
    )

    def compute_derivatives(coefficients: np.ndarray) -> Derivatives:
        def compute_batch_derivatives(batch: pa.RecordBatch) -> np.ndarray:
            return _profile_level_effects(batch["data"], coefficients, l2)[1]

        total = sum_over_batches(
            levels, compute_batch_derivatives, 1 + width + width**2
        )
        return total[0], total[1 : width + 1], total[width + 1 :].reshape(width, width)

    fit = newton_fit(dense_terms.names, hits + misses, compute_derivatives, l2)
    if fit.loss is None:
        raise NotConverged("The ridge model did not converge.")
    solve_effects = partial(
        _profile_level_effects,
        coefficients=np.array([fit.estimates[name][0] for name in dense_terms.names]),
        l2=l2,
    )

    @arrow_udf("double")
    def level_effect_udf(data: pa.Array) -> pa.Array:
        return pa.array(solve_effects(data)[0])

    dummies = levels.filter("data.is_free").select(
        concat(lit(f"{factor}_"), "level"),
        level_effect_udf("data"),
        lit(fit.n),
        lit(fit.loss),
    )
    dense_rows = (
        (name, fit.estimates[name][0], fit.n, fit.loss) for name in dense_terms.names
    )
    return literal_table(spark, dense_rows, schema).union(dummies.orderBy(1))
