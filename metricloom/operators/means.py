"""Compare the means of two experiment arms. Tests are column expressions over moments from a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, sqrt, try_divide, when

from metricloom.functions.aggregates import mean, sample_variance
from metricloom.functions.numeric import is_finite, or_zero, relative_change
from metricloom.functions.tails import normal_tail, t_tail
from metricloom.operators.arms import ALPHA, SIDES, Arms, with_significance
from metricloom.operators.reshape import level_pairs
from metricloom.session import materialize


def arm_moments(
    df: DataFrame, arms: Arms, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_``, ``mean_`` and ``var_`` of the finite values for ``control`` and ``test``, one row per group."""
    agg_exprs = []
    for side in SIDES:
        arm_value = arms.only(side, col(value).cast("double"))
        agg_exprs += [
            count(arm_value).alias(f"n_{side}"),
            mean(arm_value).alias(f"mean_{side}"),
        ]
        agg_exprs += [sample_variance(arm_value).alias(f"var_{side}")]
    return arms.rows(df).filter(is_finite(value)).groupBy(*by).agg(*agg_exprs)


def pairwise_moments(
    df: DataFrame, arm: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``arm_moments`` for each pair of arms in a group, where ``arm_1`` (control) < ``arm_2`` (test)."""
    agg_exprs = {"n": count("*"), "mean": mean(value), "var": sample_variance(value)}
    valid_df = df.filter(col(arm).isNotNull() & is_finite(value))
    per_arm = valid_df.groupBy(*by, arm).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    sides = dict(zip(SIDES, (col("first"), col("second"))))
    return level_pairs(materialize(per_arm), arm, by).select(
        *by,
        sides["control"][arm].alias("arm_1"),
        sides["test"][arm].alias("arm_2"),
        *(
            summary[name].alias(f"{name}_{side}")
            for side, summary in sides.items()
            for name in agg_exprs
        ),
    )


def with_arm_summary(moments: DataFrame) -> DataFrame:
    """Add each arm's standard deviation, the absolute difference in sample size and the percentage lift."""
    return moments.withColumns(
        {f"std_{side}": sqrt(f"var_{side}") for side in SIDES}
        | {
            "size_gap": F.abs(col("n_test") - col("n_control")),
            "lift_pct": 100 * relative_change("mean_test", "mean_control"),
        }
    )


def with_t_statistic(moments: DataFrame, *, equal_variance: bool = False) -> DataFrame:
    """Add ``mean_diff``, ``std_error``, ``t`` and ``df`` for Welch's t-test, or Student's if ``equal_variance``."""
    n_control = col("n_control")
    n_test = col("n_test")
    if equal_variance:
        dof = n_control + n_test - 2
        pooled_var = try_divide(
            (n_control - 1) * or_zero("var_control")
            + (n_test - 1) * or_zero("var_test"),
            dof,
        )
        variance = try_divide(pooled_var, n_control) + try_divide(pooled_var, n_test)
    else:
        control_mean_var = try_divide("var_control", n_control)
        test_mean_var = try_divide("var_test", n_test)
        variance = control_mean_var + test_mean_var
        weight = try_divide(control_mean_var, variance)
        dof = 1 / (
            weight * weight / (n_control - 1)
            + (1 - weight) * (1 - weight) / (n_test - 1)
        )
    return (
        moments.withColumns(
            {
                "mean_diff": col("mean_test") - col("mean_control"),
                "std_error": sqrt(variance),
            }
        )
        .withColumn("t", try_divide("mean_diff", "std_error"))
        .withColumn("df", when(col("t").isNotNull(), dof))
    )


def with_z_statistic(moments: DataFrame) -> DataFrame:
    """Add the pooled two-proportion statistic ``z``, computed from the sample sizes and means of a 0/1 column."""
    n_control = col("n_control")
    n_test = col("n_test")
    successes = rint(n_control * col("mean_control")) + rint(n_test * col("mean_test"))
    p_pooled = try_divide(successes, n_control + n_test)
    variance = try_divide(p_pooled * (1 - p_pooled), n_control) + try_divide(
        p_pooled * (1 - p_pooled), n_test
    )
    return moments.withColumn(
        "z", try_divide(col("mean_test") - col("mean_control"), sqrt(variance))
    )


def t_test(
    df: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    *,
    equal_variance: bool = False,
    alternative: str = "two-sided",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Welch's t-test per group, or Student's if ``equal_variance`` is set. Undefined statistics are null."""
    stats_df = with_t_statistic(
        arm_moments(df, arms, value, by), equal_variance=equal_variance
    )
    return with_significance(stats_df, t_tail("t", "df", alternative), alpha)


def proportion_z_test(
    df: DataFrame,
    arms: Arms,
    flag: str,
    by: Sequence[str] = (),
    *,
    alternative: str = "two-sided",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a pooled two-proportion z-test on a 0/1 column per group, without continuity correction."""
    return with_significance(
        with_z_statistic(arm_moments(df, arms, flag, by)),
        normal_tail("z", alternative),
        alpha,
    )
