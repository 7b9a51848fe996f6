"""Tail probabilities of test statistics and the normal quantile function, as lazy JVM expressions.

Tail probabilities use the special functions of Apache Commons Math, which ships with Spark. They are intended
for small, aggregated test results. The quantile function is cheap enough to apply to every input row.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    log,
    nanvl,
    signum,
    sqrt,
    try_divide,
    try_reflect,
    when,
)

from metricloom.functions.numeric import ColumnLike, as_column, polynomial

ALTERNATIVES = ("two-sided", "greater", "less")

# Above this many degrees of freedom, the asymptotic distribution is more accurate than the beta function.
_ASYMPTOTIC_DF = 1e9

# Numerator and denominator coefficients of algorithm AS 241 (Wichura, 1988), constant term first.
_CENTRAL_COEFFICIENTS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    result = try_reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"),
        lit(method_name),
        *(arg.cast("double") for arg in args),
    )
    return nanvl(result.try_cast("double"), lit(None).cast("double"))


def _adjust_for_alternative(
    two_sided_p: Column, statistic: Column, alternative: str
) -> Column:
    """Convert a symmetric distribution's two-sided p-value to the p-value for the given alternative hypothesis."""
    if alternative not in ALTERNATIVES:
        raise ValueError(
            f"alternative must be one of {ALTERNATIVES}, not {alternative!r}"
        )
    if alternative == "two-sided":
        return two_sided_p
    in_tested_tail = statistic > 0 if alternative == "greater" else statistic < 0
    return when(in_tested_tail, two_sided_p / 2).otherwise(1 - two_sided_p / 2)


def normal_tail(z: ColumnLike, alternative: str = "two-sided") -> Column:
    """Return the p-value of a standard normal statistic."""
    z = as_column(z)
    return _adjust_for_alternative(
        _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2)), z, alternative
    )


def chi2_tail(statistic: ColumnLike, df: ColumnLike) -> Column:
    """Return the upper-tail probability of the chi-square distribution, or null for zero degrees of freedom."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", as_column(df) / 2, as_column(statistic) / 2
    )


def f_tail(f: ColumnLike, df_effect: ColumnLike, df_error: ColumnLike) -> Column:
    """Return the upper-tail probability of the F distribution, computed from whichever tail is more precise."""
    f = as_column(f)
    df_effect = as_column(df_effect)
    df_error = as_column(df_error)
    scaled_f = f * df_effect
    a = df_effect / 2
    b = df_error / 2
    total = scaled_f + df_error
    return (
        when(df_error > _ASYMPTOTIC_DF, chi2_tail(scaled_f, df_effect))
        .when(
            f < 1,
            1
            - _call_special_function(
                "Beta", "regularizedBeta", try_divide(scaled_f, total), a, b
            ),
        )
        .otherwise(
            _call_special_function(
                "Beta", "regularizedBeta", try_divide(df_error, total), b, a
            )
        )
    )


def t_tail(t: ColumnLike, df: ColumnLike, alternative: str = "two-sided") -> Column:
    """Return the p-value of a Student's t statistic."""
    t = as_column(t)
    return _adjust_for_alternative(f_tail(t * t, lit(1.0), df), t, alternative)


def t_critical_value(spark: SparkSession, confidence: float, df: float) -> float:
    """Return the two-sided critical value of Student's t distribution at the given confidence level."""
    t_dist = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
        float(min(df, _ASYMPTOTIC_DF)), 1e-13
    )
    return t_dist.inverseCumulativeProbability((1 + confidence) / 2)


def with_normal_quantile(
    df: DataFrame, output_col: str, probability: Column
) -> DataFrame:
    """Add the standard normal quantile of ``probability`` at full double precision, or null outside (0, 1).

    Intermediate values use temporary columns so that Spark does not recompute them in every polynomial term.
    """

    def rational(coefficients: tuple, x: str) -> Column:
        return polynomial(coefficients[0], x) / polynomial(coefficients[1], x)

    quantile = (
        when(
            expr("abs(_offset) <= 0.425"),
            col("_offset")
            * rational(_CENTRAL_COEFFICIENTS, "0.180625D - _offset * _offset"),
        )
        .when(
            expr("_depth <= 5"),
            signum("_offset") * rational(_NEAR_TAIL_COEFFICIENTS, "_depth - 1.6D"),
        )
        .otherwise(signum("_offset") * rational(_FAR_TAIL_COEFFICIENTS, "_depth - 5"))
    )
    temp_cols = {
        "_offset": probability - 0.5,
        "_depth": sqrt(-log(least(probability, 1 - probability))),
    }
    return df.withColumns(temp_cols).withColumn(output_col, quantile).drop(*temp_cols)
