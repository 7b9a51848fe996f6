"""Normality checks: the Shapiro-Wilk test on a sample, and a Q-Q table over all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exp,
    expr,
    log,
    log1p,
    regr_slope,
    row_number,
    sort_array,
    when,
)

from metricloom.functions.aggregates import (
    mean,
    pearson,
    sum_of_squares,
    has_multiple_values,
)
from metricloom.functions.numeric import is_finite, polynomial
from metricloom.functions.tails import normal_tail, with_normal_quantile
from metricloom.operators.arms import ALPHA
from metricloom.operators.joins import join_group_summary_adaptive
from metricloom.operators.ordering import running_totals
from metricloom.operators.reshape import expand_range
from metricloom.operators.sampling import sample_rows

SHAPIRO_SIZES = range(3, 5_001)

# Polynomial coefficients from algorithm AS R94 (Royston, 1995), constant term first. The first two correct the
# outermost weights; the others normalise W for samples of 4 to 11 values (in n) and of 12 or more (in log n).
_OUTER_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def _score_sums(sample: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the terms of W per sample, split into the outermost pair of ranks, the next pair, and the rest."""
    sample_window = Window.partitionBy(*by)
    ranked = sample.withColumns(
        {
            "n": count("*").over(sample_window).cast("int"),
            "place": row_number().over(sample_window.orderBy("x")),
        }
    )
    scored = with_normal_quantile(
        ranked.filter("n >= 3"), "score", expr("(place - 0.375D) / (n + 0.25D)")
    )
    rank_bucket = "CASE WHEN place IN (1, n) THEN 'outer' WHEN place IN (2, n - 1) AND n > 5 THEN 'next' ELSE 'inner' END"
    return (
        scored.withColumn("ring", expr(rank_bucket))
        .withColumns(
            {
                f"{name}_score": expr(f"IF(ring = '{name}', score, 0)")
                for name in ("outer", "next", "inner")
            }
        )
        .groupBy(*by, "n")
        .agg(
            sort_array(collect_list("x")).alias("sample_values"),
            sum_of_squares("x").alias("ss"),
            expr("max(outer_score) / sqrt(sum(score * score))").alias("outer_share"),
            expr("max(next_score) / sqrt(sum(score * score))").alias("next_share"),
            expr("sum(signum(outer_score) * x)").alias("outer_range"),
            expr("sum(signum(next_score) * x)").alias("next_range"),
            expr(
                "try_divide(covar_pop(inner_score, x) * n, sqrt(sum(inner_score * inner_score)))"
            ).alias("rest"),
        )
    )


def _with_w_statistic(sums: DataFrame) -> DataFrame:
    """Add the statistic ``w``. Its weights are based on normal scores, with corrections for the outermost ranks."""
    outer_weight = col("outer_share") + polynomial(_OUTER_WEIGHT_COEFFS, "1 / sqrt(n)")
    second_weight = col("next_share") + polynomial(_SECOND_WEIGHT_COEFFS, "1 / sqrt(n)")
    weights = {
        "a1": when(col("n") > 3, outer_weight).otherwise(math.sqrt(0.5)),
        "a2": when(col("n") > 5, second_weight).otherwise(0.0),
    }
    weighted_sum = "a1 * outer_range + a2 * next_range + coalesce(sqrt(1 - 2 * a1 * a1 - 2 * a2 * a2) * rest, 0)"
    return sums.withColumns(weights).withColumn(
        "w", expr(f"IF(ss > 0, least(pow({weighted_sum}, 2) / ss, 1), NULL)")
    )


def _shapiro_p_value() -> Column:
    n, w = col("n"), col("w")
    log_one_minus_w = log1p(-w)
    small_n_centred = -log(
        polynomial(_SMALL_N_GAMMA_COEFFS, "n") - log_one_minus_w
    ) - polynomial(_SMALL_N_MEAN_COEFFS, "n")
    large_n_centred = log_one_minus_w - polynomial(_LARGE_N_MEAN_COEFFS, "ln(n)")
    z = when(
        n < 12, small_n_centred / exp(polynomial(_SMALL_N_LOG_STD_COEFFS, "n"))
    ).otherwise(large_n_centred / exp(polynomial(_LARGE_N_LOG_STD_COEFFS, "ln(n)")))
    exact_p_value_n3 = expr("greatest(6 / pi() * asin(sqrt(w)) - 2, 0)")
    return (
        when(w == 1, 1.0)
        .when((n == 3) & (w < 1), exact_p_value_n3)
        .otherwise(normal_tail(z, "greater"))
    )


def shapiro_wilk(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    *,
    sample_size: int = 1_000,
    seed: int = 0,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the Shapiro-Wilk test on a random sample of each group with at least three finite values.

    The result is null if the sample is constant.
    """
    if sample_size not in SHAPIRO_SIZES:
        raise ValueError(
            f"The test holds for samples of {SHAPIRO_SIZES[0]} to {SHAPIRO_SIZES[-1]} values."
        )
    values = df.filter(is_finite(value)).select(
        *by, col(value).cast("double").alias("x")
    )
    return (
        _with_w_statistic(
            _score_sums(sample_rows(values, sample_size, by, seed=seed), by)
        )
        .select(*by, "n", "sample_values", "w", _shapiro_p_value().alias("p_value"))
        .withColumn("is_normal", col("p_value") > alpha)
    )


def qq_table(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each finite value with its rank (``place``), ``normal_quantile``, and its group's fitted line and ``r``.

    Quantiles use Filliben's (1975) plotting positions. The upper half mirrors the lower, so they are exactly
    symmetric and the intercept equals the mean.
    """
    counts = running_totals(
        df.filter(is_finite(value)).groupBy(*by, value).count(), [value], ["count"], by
    )
    ranked = expand_range(
        counts, expr("count_before + 1"), expr("count_before + count"), "place"
    )
    plotting_position = expr(
        """IF(place IN (1, count_total), -expm1(ln(0.5) / count_total),
              (least(place, count_total + 1 - place) - 0.3175D) / (count_total + 0.365D))"""
    )
    points = with_normal_quantile(ranked, "_lower", plotting_position).select(
        *by,
        "place",
        value,
        expr("signum(2 * place - count_total - 1) * abs(_lower)").alias(
            "normal_quantile"
        ),
    )
    fitted_line = points.groupBy(*by).agg(
        when(has_multiple_values(value), regr_slope(value, "normal_quantile")).alias(
            "slope"
        ),
        when(has_multiple_values(value), mean(value)).alias("intercept"),
        pearson("normal_quantile", value).alias("r"),
    )
    return join_group_summary_adaptive(points, fitted_line, by)
