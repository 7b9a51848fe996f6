"""Two-sample and multi-group hypothesis tests on the combined experiment results table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, try_divide, when

from metricloom.functions.numeric import is_finite
from metricloom.functions.tails import ALTERNATIVES, chi2_tail, normal_tail, t_tail
from metricloom.functions.text import combined_label
from metricloom.operators import anova, means, ranks
from metricloom.operators.arms import ALPHA, SIDES, Arms, with_significance
from metricloom.operators.contingency import two_by_two, two_by_two_chi2
from metricloom.operators.factorial import two_way_anova
from metricloom.operators.joins import join_group_summary
from metricloom.operators.reshape import explode_variants, fill_missing_keys
from metricloom.plans.inputs import CONTROL_AND_TEST, read_observations
from metricloom.sources.tables import Data, read_table

log = logging.getLogger(__name__)

_VALUE_COLUMN = "metric_value"
_EXPERIMENT_KEY = ["experiment"]


def delivery_ab_report(
    spark: SparkSession,
    data: Data,
    *,
    experiment: str = "delivery",
    control: str = "control",
    test: str = "test",
    alpha: float = ALPHA,
) -> DataFrame:
    """Report each arm's size, mean and standard deviation, along with the lift and Student's t-test.

    Logs a warning with the row counts if any rows are excluded for a missing arm or value.
    """
    observations = read_table(spark, data, "ab_results").filter(
        col("experiment") == experiment
    )
    missing_counts = observations.agg(
        count_if(isnull("arm")), count("*") - count_if(is_finite(_VALUE_COLUMN))
    ).first()
    log_level = logging.WARNING if any(missing_counts) else logging.INFO
    log.log(
        log_level,
        "In experiment %r, %d rows lack an arm and %d lack a value.",
        experiment,
        *missing_counts,
    )
    test_results = means.t_test(
        observations,
        Arms("arm", control, test),
        _VALUE_COLUMN,
        equal_variance=True,
        alpha=alpha,
    )
    arm_stat_cols = (f"{stat}_{side}" for stat in ("mean", "std") for side in SIDES)
    return means.with_arm_summary(test_results).select(
        "n_control",
        "n_test",
        "size_gap",
        *arm_stat_cols,
        "lift_pct",
        "t",
        "df",
        "p_value",
        "significant",
    )


def target_welch_test(
    spark: SparkSession, data: Data, *, experiment: str = "target", alpha: float = ALPHA
) -> DataFrame:
    """Run the two-sided and both one-sided Welch's t-tests for arms of unequal size and variance."""
    moments = means.arm_moments(
        read_observations(spark, data, experiment), CONTROL_AND_TEST, _VALUE_COLUMN
    )
    test_results = means.with_t_statistic(moments).withColumns(
        {name: t_tail("t", "df", name) for name in ALTERNATIVES}
    )
    tail_probs = explode_variants(
        test_results, "alternative", {name: {"tail": name} for name in ALTERNATIVES}
    )
    return with_significance(tail_probs, col("tail"), alpha).select(
        "alternative",
        "n_control",
        "n_test",
        "mean_diff",
        "std_error",
        "t",
        "df",
        "p_value",
        "significant",
    )


def receipt_mann_whitney(
    spark: SparkSession,
    data: Data,
    *,
    experiment: str = "receipt",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the Mann-Whitney U test for skewed values, both 'plain' and 'corrected' for ties and continuity."""
    rank_stats = ranks.rank_statistics(
        read_observations(spark, data, experiment), CONTROL_AND_TEST, _VALUE_COLUMN
    )
    variants = {
        "plain": {"z": ranks.rank_z(tie_correction=False, continuity=False)},
        "corrected": {"z": ranks.rank_z()},
    }
    rank_sums = (
        ranks.rank_sum(side, largest_first=True).alias(f"rank_sum_{side}")
        for side in SIDES
    )
    return with_significance(
        explode_variants(rank_stats, "variant", variants), normal_tail("z"), alpha
    ).select(
        "variant",
        "n_control",
        "n_test",
        *rank_sums,
        "u_control",
        "u_test",
        "z",
        "p_value",
        "significant",
    )


def email_chi2_test(
    spark: SparkSession,
    data: Data,
    *,
    experiment: str = "email",
    count_column: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a chi-square test on email click rates, without ('plain') and with ('yates') Yates' correction.

    If ``count_column`` is set, rows are pre-aggregated and weighted by the recipient count in that column.
    """
    ab_results = read_table(
        spark,
        data,
        "ab_results",
        also={count_column: "bigint"} if count_column else None,
    )
    contingency_table = two_by_two(
        ab_results.filter(col("experiment") == experiment),
        CONTROL_AND_TEST,
        _VALUE_COLUMN,
        weight=count_column,
    )
    variants = {
        name: {"chi2": two_by_two_chi2(lit(name == "yates"))}
        for name in ("plain", "yates")
    }
    rates = (
        try_divide(f"hits_{side}", f"n_{side}").alias(f"rate_{side}") for side in SIDES
    )
    return with_significance(
        explode_variants(contingency_table, "variant", variants),
        chi2_tail("chi2", lit(1)),
        alpha,
    ).select("variant", "n_control", "n_test", *rates, "chi2", "p_value", "significant")


def experiment_scorecard(spark: SparkSession, data: Data) -> DataFrame:
    """Report lift, Welch's t-test and the Mann-Whitney U test for every pair of arms in each experiment.

    The p-values are not adjusted for multiple comparisons.
    """
    observations = read_observations(spark, data)
    join_keys = ["experiment", "arm_1", "arm_2"]
    t_stats = means.with_t_statistic(
        means.pairwise_moments(observations, "arm", _VALUE_COLUMN, _EXPERIMENT_KEY)
    )
    rank_stats = ranks.pairwise_rank_statistics(
        observations, "arm", _VALUE_COLUMN, _EXPERIMENT_KEY
    ).withColumn("z", ranks.rank_z())
    rename_map = {
        f"{stat}_{side}": f"{stat}_{index}"
        for stat in ("n", "mean")
        for index, side in enumerate(SIDES, 1)
    }
    return (
        join_group_summary(
            means.with_arm_summary(t_stats),
            rank_stats.selectExpr(*join_keys, "u_test AS u", "z"),
            join_keys,
        )
        .withColumns({"welch_p": t_tail("t", "df"), "mw_p": normal_tail("z")})
        .select(*join_keys, *rename_map, "lift_pct", "t", "welch_p", "u", "mw_p")
        .withColumnsRenamed(rename_map)
    )


def _read_multigroup_experiments(spark: SparkSession, data: Data) -> DataFrame:
    """Read the multi-group experiments and add ``group``: the arm for 'photo', the arm and segment for 'button'."""
    group_label = when(
        col("experiment") == "button", combined_label("arm", "segment")
    ).otherwise(col("arm"))
    return read_observations(spark, data, "photo", "button").withColumn(
        "group", group_label
    )


def anova_with_variance_check(
    spark: SparkSession, data: Data, *, alpha: float = ALPHA
) -> DataFrame:
    """Run one-way ANOVA and Levene's test for equal variances on each multi-group experiment."""
    observations = anova.with_median_distance(
        _read_multigroup_experiments(spark, data),
        "group",
        _VALUE_COLUMN,
        _EXPERIMENT_KEY,
    )
    test_inputs = explode_variants(
        observations,
        "test",
        {"anova": {"value": _VALUE_COLUMN}, "levene": {"value": "distance"}},
    )
    return anova.one_way_anova(
        test_inputs, "group", "value", ["experiment", "test"], alpha
    )


def tukey_pairs(spark: SparkSession, data: Data, *, alpha: float = ALPHA) -> DataFrame:
    """Compare all pairs of groups with Tukey's HSD, controlling the family-wise error rate per experiment."""
    return anova.tukey_hsd(
        _read_multigroup_experiments(spark, data),
        "group",
        _VALUE_COLUMN,
        _EXPERIMENT_KEY,
        alpha,
    )


def button_two_way_anova(
    spark: SparkSession, data: Data, *, experiment: str = "button"
) -> DataFrame:
    """Run a two-way ANOVA on arm, user segment and their interaction for an unbalanced experiment."""
    anova_table = two_way_anova(
        read_observations(spark, data, experiment),
        "arm",
        "segment",
        _VALUE_COLUMN,
        _EXPERIMENT_KEY,
    )
    terms = ("arm", "segment", "arm:segment", "residual")
    return fill_missing_keys(anova_table.drop("experiment"), "term", terms).fillna(
        0, ["sum_sq", "df"]
    )
