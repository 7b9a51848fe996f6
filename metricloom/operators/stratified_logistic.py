"""Nested logistic models of an outcome by stratum and arm, for any number of strata.

Each stratum is a 2x2 contingency table. The stratum-only and interaction models are saturated, so their estimates
are the empirical log-odds. In the additive model each stratum's intercept solves a quadratic equation, which leaves
the treatment effect as the only unknown. No matrix over the strata is ever built.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    cosh,
    count,
    every,
    exp,
    inline,
    lit,
    log,
    log1p,
    some,
    sqrt,
    struct,
    try_divide,
    when,
)

from metricloom.operators.logistic import (
    ESTIMATES_SCHEMA,
    NotConverged,
    newton_fit,
    with_wald_tests,
)
from metricloom.operators.regression import INTERCEPT
from metricloom.session import materialize
from metricloom.sources.tables import literal_table


class _Cell(NamedTuple):
    """Outcome counts for one or both arms of a stratum. Log-odds and variance are null unless both outcomes occur."""

    hits: Column
    misses: Column

    @classmethod
    def of(cls, *arms: str) -> "_Cell":
        return cls(
            *(
                sum(col(f"{outcome}_{arm}") for arm in arms).cast("double")
                for outcome in ("hits", "misses")
            )
        )

    @property
    def size(self) -> Column:
        return self.hits + self.misses

    @property
    def log_odds(self) -> Column:
        return log(try_divide(self.hits, self.misses))

    @property
    def variance(self) -> Column:
        return try_divide(self.size, self.hits * self.misses)

    def loss(self, log_odds: Column) -> Column:
        return self.hits * log1p(exp(-log_odds)) + self.misses * log1p(exp(log_odds))

    def slope(self, log_odds: Column) -> Column:
        return self.misses / (1 + exp(-log_odds)) - self.hits / (1 + exp(log_odds))

    def curvature(self, log_odds: Column) -> Column:
        return self.size / (2 + 2 * cosh(log_odds))


def _profile_likelihood(strata_df: DataFrame, effect: float | None) -> DataFrame:
    """Add each stratum's optimal ``intercept`` for a given treatment effect, and its likelihood contributions."""
    control = _Cell.of("control")
    test = _Cell.of("test")
    pooled = _Cell.of("control", "test")
    offset = lit(effect).cast("double")
    # Expected hits equal observed hits when the control odds x solve quadratic * x^2 + linear * x = hits.
    quadratic = exp(offset) * pooled.misses
    linear = control.size - pooled.hits + exp(offset) * (test.size - pooled.hits)
    root_term = F.abs(linear) + sqrt(linear * linear + 4 * quadratic * pooled.hits)
    odds = when(linear >= 0, try_divide(2 * pooled.hits, root_term)).otherwise(
        try_divide(root_term, 2 * quadratic)
    )
    control_logit = col("intercept")
    test_logit = col("intercept") + offset
    weight = control.curvature(control_logit) + test.curvature(test_logit)
    return strata_df.withColumn("intercept", log(odds)).withColumns(
        {
            "loss": control.loss(control_logit) + test.loss(test_logit),
            "slope": test.slope(test_logit),
            "curvature": control.curvature(control_logit)
            * test.curvature(test_logit)
            / weight,
            "weight": weight,
            "test_share": test.curvature(test_logit) / weight,
        }
    )


def _fit_common_effect(strata_df: DataFrame, n: int) -> tuple[float, float, float]:
    """Fit the additive model and return the treatment effect, its standard error and the loss."""

    def evaluate_objective(effect: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, hessian = (
            _profile_likelihood(strata_df, effect.item())
            .groupBy()
            .sum("loss", "slope", "curvature")
            .first()
        )
        return loss, np.array([gradient]), np.array([[hessian]])

    fit = newton_fit(["arm"], n, evaluate_objective, l2=0.0)
    if fit.loss is None:
        raise NotConverged("The additive model did not converge.")
    return *fit.estimates["arm"], fit.loss


def stratified_logistic_models(
    contingency_df: DataFrame, stratum: str, prefix: str, arm_term: str
) -> DataFrame:
    """Fit 'stratum', 'additive' and 'interaction' models to ``two_by_two`` tables, in ``logistic_table`` format.

    Each has an intercept and a dummy ``<prefix>_<level>`` for every non-null level of ``stratum`` except the first.
    The additive model adds ``arm_term``, and the interaction model also adds each ``<dummy>:<arm_term>``. A model
    without a unique finite optimum is still returned, with null statistics.
    """
    control = _Cell.of("control")
    test = _Cell.of("test")
    pooled = _Cell.of("control", "test")
    strata_df = materialize(
        contingency_df.withColumn("level", col(stratum).cast("string")).dropna(
            subset="level"
        )
    )

    def sum_saturated_loss(*cells: _Cell) -> Column:
        loss = sum(cell.loss(cell.log_odds) for cell in cells)
        return when(every(loss.isNotNull()), F.sum(loss))

    # The common effect is finite only if at least one stratum bounds it from above and at least one from below.
    is_bounded_expr = some(control.hits * test.misses > 0) & some(
        test.hits * control.misses > 0
    )
    count_exprs = count("*"), coalesce(F.sum(pooled.size).cast("long"), lit(0))
    summary_df = strata_df.agg(
        F.min("level"),
        *count_exprs,
        sum_saturated_loss(pooled),
        sum_saturated_loss(control, test),
        is_bounded_expr,
    )
    base_level, num_levels, n, stratum_loss, interaction_loss, is_bounded = (
        summary_df.first()
    )
    effect, effect_se, additive_loss = (
        _fit_common_effect(strata_df, n)
        if is_bounded and stratum_loss
        else (None, None, None)
    )
    fits = {
        "stratum": (stratum_loss, max(num_levels, 1)),
        "additive": (additive_loss, max(num_levels, 1) + 1),
        "interaction": (interaction_loss, 2 * max(num_levels, 1)),
    }

    # (model, reference-level term) -> (stratum estimate, stratum variance, standard error due to the common effect)
    stat_exprs = {
        ("stratum", INTERCEPT): (pooled.log_odds, pooled.variance, lit(0.0)),
        ("additive", INTERCEPT): (
            col("intercept"),
            1 / col("weight"),
            col("test_share") * effect_se,
        ),
        ("interaction", INTERCEPT): (control.log_odds, control.variance, lit(0.0)),
        ("interaction", arm_term): (
            test.log_odds - control.log_odds,
            control.variance + test.variance,
            lit(0.0),
        ),
    }
    fitted_df = _profile_likelihood(strata_df, effect)
    baselines = (
        fitted_df.filter(col("level") == base_level)
        .select([array(*exprs) for exprs in stat_exprs.values()])
        .first()
    )
    rows = [("additive", arm_term, n, effect, effect_se, *fits["additive"])]
    dummies = []
    for i, ((model, term), (estimate, variance, shared_se)) in enumerate(
        stat_exprs.items()
    ):
        loss, num_params = fits[model]
        coefficient = std_error = lit(None)
        if loss is None:
            rows.append((model, term, n, None, None, loss, num_params))
        else:
            base_estimate, base_variance, base_shared_se = baselines[i]
            rows.append(
                (
                    model,
                    term,
                    n,
                    base_estimate,
                    (base_variance + base_shared_se**2) ** 0.5,
                    loss,
                    num_params,
                )
            )
            coefficient = estimate - base_estimate
            std_error = sqrt(
                variance + base_variance + (shared_se - base_shared_se) ** 2
            )
        name = concat(
            lit(f"{prefix}_"), "level", lit("" if term == INTERCEPT else f":{term}")
        )
        dummy = struct(
            lit(model), name, lit(n), coefficient, std_error, lit(loss), lit(num_params)
        )
        dummies.append(dummy.cast(f"struct<{ESTIMATES_SCHEMA}>"))
    contrasts_df = fitted_df.filter(col("level") != base_level).select(
        inline(array(*dummies))
    )
    return with_wald_tests(
        literal_table(contingency_df.sparkSession, rows, ESTIMATES_SCHEMA).union(
            contrasts_df
        )
    )
