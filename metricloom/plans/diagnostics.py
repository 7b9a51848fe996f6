"""Experiment diagnostics: summary statistics, sampling, normality checks and sensitivity to outliers."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from metricloom.operators.anova import levene
from metricloom.operators.arms import ALPHA, SIDES, Arms
from metricloom.operators.bootstrap import (
    SUMMARY_COLUMNS,
    bootstrap_difference,
    bootstrap_means,
    summarize_replicates,
)
from metricloom.operators.distributions import with_mean_interval
from metricloom.operators.joins import join_group_summary
from metricloom.operators.mergeable import from_means, quantile, trimmed_mean
from metricloom.operators.normality import qq_table, shapiro_wilk
from metricloom.operators.ordering import approximate_quantiles
from metricloom.operators.paired_draws import Statistic, bootstrap_statistics
from metricloom.operators.profiling import describe_numeric
from metricloom.operators.reshape import (
    explode_scopes,
    explode_variants,
    fill_missing_keys,
)
from metricloom.operators.sampling import MODES, sample_rows
from metricloom.plans.inputs import CONTROL_AND_TEST, read_observations
from metricloom.session import resolve_output_folder
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data

TREATMENT_ARMS = Arms("arm", "Control", "Treatment")

_VALUE_COLUMN = "metric_value"
_ARM_KEY = ["experiment", "arm"]


def button_cell_summary(
    spark: SparkSession, data: Data, *, experiment: str = "button", level: float = 0.95
) -> DataFrame:
    """Compute summary statistics and a confidence interval for the mean, per arm and segment."""
    observations = read_observations(spark, data, experiment).filter(
        "segment IS NOT NULL"
    )
    return with_mean_interval(
        describe_numeric(observations, _VALUE_COLUMN, ["arm", "segment"]), level
    )


def button_cell_bootstrap(
    spark: SparkSession,
    data: Data,
    *,
    experiment: str = "button",
    replicates: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a confidence interval for the mean of each arm and segment.

    The intervals do not assume normality and are intended for interaction plots.
    """
    observations = read_observations(spark, data, experiment).filter(
        "segment IS NOT NULL"
    )
    group_cols = ["segment"]
    _, means = bootstrap_means(
        observations,
        CONTROL_AND_TEST,
        _VALUE_COLUMN,
        group_cols,
        replicates=replicates,
        seed=seed,
        own_size=True,
    )
    arm_means = explode_variants(
        means, "arm", {side: {"mean": f"mean_{side}"} for side in SIDES}
    ).filter("mean IS NOT NULL")
    summary = summarize_replicates(
        arm_means, ["arm", "segment"], value="mean", confidence=confidence
    )
    return summary.drop("p_value", "significant")


def experiment_variance_check(
    spark: SparkSession, data: Data, *, alpha: float = ALPHA
) -> DataFrame:
    """Run Levene's test across each experiment's arms. If it is significant, variances should not be pooled."""
    test_results = levene(
        read_observations(spark, data), "arm", _VALUE_COLUMN, ["experiment"], alpha
    )
    return test_results.drop("ss_between", "ss_within")


def approx_arm_quantiles(
    spark: SparkSession,
    data: Data,
    *,
    percents: Sequence[int] = (1, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Approximate the median and tail quantiles of each arm, for when exact quantiles are too expensive."""
    return approximate_quantiles(
        read_observations(spark, data), _VALUE_COLUMN, percents, _ARM_KEY
    )


def sample_per_arm(
    spark: SparkSession, data: Data, *, size: int = 1_000, seed: int = 17
) -> DataFrame:
    """Draw reproducible, exact-size samples from each experiment arm, 'without' and 'with' replacement."""
    observations = read_observations(spark, data).select(
        *_ARM_KEY, "unit_id", _VALUE_COLUMN
    )
    return sample_rows(observations, size, _ARM_KEY, modes=MODES, seed=seed)


def normality_shapiro(
    spark: SparkSession, data: Data, *, sample_size: int = 1_000, seed: int = 17
) -> DataFrame:
    """Run the Shapiro-Wilk test on a random sample of each experiment arm."""
    return shapiro_wilk(
        read_observations(spark, data),
        _VALUE_COLUMN,
        _ARM_KEY,
        sample_size=sample_size,
        seed=seed,
    )


def normality_qq_table(
    spark: SparkSession,
    data: Data,
    *,
    experiments: Sequence[str] = ("target", "receipt"),
) -> DataFrame:
    """Compute each arm's normal Q-Q plot points and fitted line, to assess normality without sampling."""
    return qq_table(
        read_observations(spark, data, *experiments), _VALUE_COLUMN, _ARM_KEY
    )


def outlier_bootstrap_mean(
    spark: SparkSession,
    data: Data,
    *,
    limit: float = 15.0,
    replicates: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Bootstrap the difference in means with outliers ('all') and without them ('trimmed').

    Outliers are treatment rows with a value at or above ``limit``. They are written to ``removed_outliers``.
    """
    observations = TREATMENT_ARMS.rows(read_observations(spark, data, "outliers"))
    group_cols = ["scope"]
    is_outlier = TREATMENT_ARMS.holds("test") & (col(_VALUE_COLUMN) >= limit)
    overwrite_table(
        observations.filter(is_outlier),
        resolve_output_folder(spark, output, "outliers"),
        "removed_outliers",
    )
    scope_filters = {"all": lit(True), "trimmed": ~is_outlier}
    scoped_df = explode_scopes(observations, "scope", scope_filters)
    observed, differences = bootstrap_difference(
        scoped_df,
        TREATMENT_ARMS,
        _VALUE_COLUMN,
        group_cols,
        replicates=replicates,
        seed=seed,
    )
    summary = summarize_replicates(differences, group_cols, confidence=confidence)
    return (
        fill_missing_keys(
            join_group_summary(observed, summary, group_cols), "scope", scope_filters
        )
        .fillna(0, ["n_control", "n_test"])
        .selectExpr(
            *group_cols,
            "n_control",
            "n_test AS n_treatment",
            "mean_test - mean_control AS diff",
            *SUMMARY_COLUMNS,
        )
    )


def outlier_bootstrap_median(
    spark: SparkSession,
    data: Data,
    *,
    statistic: str = "median",
    replicates: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compare two arms robustly using their medians and a bootstrap of the median (or mean) paired difference."""
    observations = TREATMENT_ARMS.rows(read_observations(spark, data, "outliers"))
    bootstrap_result = bootstrap_difference(
        observations,
        TREATMENT_ARMS,
        _VALUE_COLUMN,
        statistic=statistic,
        replicates=replicates,
        seed=seed,
    )
    medians = bootstrap_result.observed.selectExpr(
        "median_control", "median_test AS median_treatment"
    )
    return join_group_summary(
        medians,
        summarize_replicates(bootstrap_result.replicates, confidence=confidence),
    )


def bootstrap_custom_statistic(
    spark: SparkSession,
    data: Data,
    *,
    statistics: Mapping[str, Statistic | str] | None = None,
    replicates: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Compare two arms by bootstrapping custom statistics of the differences between paired draws.

    ``statistics`` maps each name to a mergeable NumPy function (see ``mergeable``) or to an aggregate over the
    ``diff`` column, given as a Column or SQL string. The defaults are the 0.9 quantile, the trimmed mean (10% per
    tail) and the mean sign. Writes the per-replicate values to ``custom_statistic_replicates``.
    """
    if statistics is None:
        statistics = {
            "q90": quantile(0.9),
            "trimmed_mean": trimmed_mean(0.1),
            "mean_sign": from_means(float, np.sign),
        }
    resolved_stats = {
        name: expr(stat) if isinstance(stat, str) else stat
        for name, stat in statistics.items()
    }
    observations = read_observations(spark, data, "outliers")
    observed, replicate_values = bootstrap_statistics(
        observations,
        TREATMENT_ARMS,
        _VALUE_COLUMN,
        resolved_stats,
        replicates=replicates,
        seed=seed,
    )
    saved_replicates = overwrite_table(
        replicate_values,
        resolve_output_folder(spark, output, "outliers"),
        "custom_statistic_replicates",
    )
    summary = summarize_replicates(
        saved_replicates, ["statistic"], value="value", confidence=confidence
    )
    return join_group_summary(
        fill_missing_keys(summary, "statistic", resolved_stats), observed
    ).selectExpr(
        "statistic",
        "n_control",
        "n_test AS n_treatment",
        "boot_mean",
        "boot_sd",
        "ci_low",
        "ci_high",
        "p_value",
    )
