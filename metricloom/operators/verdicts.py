"""Combine all analyses of a click-through experiment into one table, with a row per ``method`` and ``test``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, try_divide, when

from metricloom.operators.arms import ALPHA, SIDES, Arms
from metricloom.operators.bootstrap import bootstrap_ratio, summarize_replicates
from metricloom.operators.click_through import (
    ARM,
    arm_totals,
    bucket_totals,
    unpivot_scores,
)
from metricloom.operators.joins import join_group_summary
from metricloom.operators.means import t_test
from metricloom.operators.normality import shapiro_wilk
from metricloom.operators.ranks import mann_whitney, pair_count
from metricloom.operators.reshape import stack

_RESULT_COLUMNS = (
    "n_control",
    "n_test",
    "effect",
    "statistic",
    "p_value",
    "significant",
)


def _run_welch_test(scores_df: DataFrame, arms: Arms, alpha: float) -> DataFrame:
    return (
        t_test(scores_df, arms, "score", ["method"], alpha=alpha)
        .withColumnsRenamed({"mean_diff": "effect", "t": "statistic"})
        .selectExpr("method", "'welch' AS test", *_RESULT_COLUMNS)
    )


def _run_mann_whitney_test(scores_df: DataFrame, arms: Arms, alpha: float) -> DataFrame:
    rank_biserial = try_divide(col("u_test") - col("u_control"), pair_count())
    return (
        mann_whitney(scores_df, arms, "score", ["method"], alpha=alpha)
        .withColumns({"effect": rank_biserial, "statistic": col("z")})
        .selectExpr("method", "'mann_whitney' AS test", *_RESULT_COLUMNS)
    )


def _run_bootstrap_test(
    units_df: DataFrame, arms: Arms, replicates: int, alpha: float, seed: int
) -> DataFrame:
    ratios_df = bootstrap_ratio(
        units_df, arms, "likes", "views", replicates=replicates, seed=seed
    )
    return (
        join_group_summary(
            units_df.agg(*arm_totals(arms)),
            summarize_replicates(ratios_df, confidence=1 - alpha, alpha=alpha),
        )
        .withColumns(
            {
                "effect": expr("ctr_test - ctr_control"),
                "statistic": try_divide("boot_mean", "boot_sd"),
            }
        )
        .selectExpr(
            "'pooled' AS method",
            "'poisson_bootstrap' AS test",
            *_RESULT_COLUMNS,
            "ci_low",
            "ci_high",
        )
    )


def _run_normality_test(
    units_df: DataFrame, arms: Arms, alpha: float, seed: int
) -> DataFrame:
    return shapiro_wilk(units_df, "ctr", [ARM], seed=seed, alpha=alpha).select(
        lit("raw").alias("method"),
        when(arms.holds("control"), "shapiro_control")
        .otherwise("shapiro_test")
        .alias("test"),
        *(arms.only(side, "n").alias(f"n_{side}") for side in SIDES),
        col("w").alias("statistic"),
        "p_value",
        (~col("is_normal")).alias("significant"),
    )


def build_test_results(
    units_df: DataFrame,
    arms: Arms,
    *,
    replicates: int = 2_000,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Run Welch and Mann-Whitney tests on each score, a bootstrap of the pooled CTR, and a normality test per arm.

    ``effect`` is test minus control; for Mann-Whitney it is the rank-biserial correlation,
    P(test > control) - P(control > test). ``verdict`` is a human-readable label for each result.
    """
    buckets_df = bucket_totals(units_df).selectExpr(
        "'bucketed' AS method", ARM, "bucket_ctr AS score"
    )
    scores_df = stack([unpivot_scores(units_df), buckets_df])
    result_dfs = [
        _run_welch_test(scores_df, arms, alpha),
        _run_mann_whitney_test(scores_df, arms, alpha),
        _run_bootstrap_test(units_df, arms, replicates, alpha, seed),
        _run_normality_test(units_df, arms, alpha, seed),
    ]
    verdict = (
        when(isnull("significant"), "undefined")
        .when(
            col("test").startswith("shapiro"),
            when(col("significant"), "not normal").otherwise("normal"),
        )
        .when(~col("significant"), "no difference found")
        .when(col("effect") > 0, "test is higher")
        .otherwise("test is lower")
    )
    return stack(result_dfs).withColumn("verdict", verdict)
