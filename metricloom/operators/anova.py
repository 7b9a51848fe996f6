"""Multi-group comparisons computed from group moments: one-way ANOVA, Levene's test and Tukey's HSD."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide, when

from metricloom.functions.aggregates import mean, sum_of_squares, has_multiple_values
from metricloom.functions.numeric import is_finite
from metricloom.functions.studentized_range import studentized_range
from metricloom.functions.tails import f_tail
from metricloom.operators.arms import ALPHA, with_significance
from metricloom.operators.joins import join_group_summary, join_group_summary_adaptive
from metricloom.operators.ordering import quantiles
from metricloom.operators.reshape import level_pairs
from metricloom.session import materialize


def _select_valid_observations(
    df: DataFrame, factors: Sequence[str], value: str, by: Sequence[str]
) -> DataFrame:
    valid_df = df.dropna(subset=list(factors)).filter(is_finite(value))
    return valid_df.select(*by, *factors, col(value).cast("double").alias(value))


def group_moments(
    df: DataFrame, factors: Sequence[str], value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, ``mean`` and the sum of squares ``ss`` of finite values per combination of non-null factors."""
    aggregates = (
        count("*").alias("n"),
        mean(value).alias("mean"),
        sum_of_squares(value).alias("ss"),
    )
    return (
        _select_valid_observations(df, factors, value, by)
        .groupBy(*by, *factors)
        .agg(*aggregates)
    )


def one_way_anova(
    df: DataFrame, group: str, value: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Run the F-test for equal means, reporting degrees of freedom and sums of squares between and within groups."""
    moments = materialize(group_moments(df, [group], value, by))
    grand_mean = moments.groupBy(*by).agg(
        (F.sum(col("n") * col("mean")) / F.sum("n")).alias("grand_mean")
    )
    ss_between = F.sum(col("n") * (col("mean") - col("grand_mean")) ** 2)
    anova_table = (
        join_group_summary(moments, grand_mean, by)
        .groupBy(*by)
        .agg(
            (count("*") - 1).alias("df_between"),
            (F.sum("n") - count("*")).alias("df_within"),
            when(has_multiple_values("mean"), ss_between)
            .otherwise(0.0)
            .alias("ss_between"),
            F.sum("ss").alias("ss_within"),
        )
        .filter("df_between >= 0")
        .withColumn(
            "f",
            try_divide(
                try_divide("ss_between", "df_between"),
                try_divide("ss_within", "df_within"),
            ),
        )
    )
    return with_significance(anova_table, f_tail("f", "df_between", "df_within"), alpha)


def with_median_distance(
    df: DataFrame, group: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Filter to valid rows and add ``distance``, the absolute deviation from the group's exact median."""
    valid_df = _select_valid_observations(df, [group], value, by)
    group_keys = [*by, group]
    medians = quantiles(valid_df, value, {"_median": 0.5}, group_keys).drop("n")
    distance = F.abs(col(value) - col("_median"))
    return (
        join_group_summary_adaptive(valid_df, medians, group_keys)
        .withColumn("distance", distance)
        .drop("_median")
    )


def levene(
    df: DataFrame, group: str, value: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Run the median-centred Levene test for equal variances. The output schema matches ``one_way_anova``."""
    return one_way_anova(
        with_median_distance(df, group, value, by), group, "distance", by, alpha
    )


def tukey_hsd(
    df: DataFrame, group: str, value: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Compare group means pairwise, with adjusted p-values and simultaneous confidence intervals (Tukey-Kramer)."""
    moments = materialize(group_moments(df, [group], value, by))
    pooled = moments.groupBy(*by).agg(
        count("*").alias("k"),
        (F.sum("n") - count("*")).alias("df"),
        F.sum("ss").alias("ss_within"),
    )
    mean_diff = col("mean_diff")
    std_error = col("std_error")
    margin_of_error = std_error * col("range.critical")
    return (
        join_group_summary(level_pairs(moments, group, by), pooled, by)
        .withColumn("mean_diff", col("second.mean") - col("first.mean"))
        .withColumn(
            "std_error",
            expr("sqrt(try_divide(ss_within, df) / 2 * (1 / first.n + 1 / second.n))"),
        )
        .withColumn(
            "range",
            studentized_range(
                try_divide(F.abs(mean_diff), std_error), "k", "df", alpha
            ),
        )
        .select(
            *by,
            col("first")[group].alias("group_1"),
            col("second")[group].alias("group_2"),
            "mean_diff",
            col("range.tail").alias("p_adj"),
            (mean_diff - margin_of_error).alias("ci_low"),
            (mean_diff + margin_of_error).alias("ci_high"),
            (col("range.tail") <= alpha).alias("reject"),
        )
    )
