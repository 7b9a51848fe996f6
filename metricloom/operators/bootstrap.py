"""Bootstrap the difference between two arms: in means, in the median of paired draws, or in a ratio of sums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile, sqrt, try_divide

from metricloom.functions.aggregates import mean, population_variance
from metricloom.functions.tails import normal_tail
from metricloom.operators.arms import ALPHA, SIDES, Arms, with_significance
from metricloom.operators.paired_median import paired_median_replicates
from metricloom.operators.resampling import (
    POISSON_WEIGHTS,
    BOOTSTRAP_LARGER_SIZE,
    BOOTSTRAP_OWN_SIZE,
    ResamplingResult,
    cumulative_counts,
    cumulative_value_counts,
    observed_statistics,
    replicate_sums,
)

STATISTICS = ("mean", "median")
SUMMARY_COLUMNS = (
    "boot_mean",
    "boot_sd",
    "ci_low",
    "ci_high",
    "p_value",
    "significant",
)


def bootstrap_means(
    df: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    *,
    replicates: int = 1_000,
    seed: int = 0,
    own_size: bool = False,
) -> ResamplingResult:
    """Resample with replacement and compute ``mean_control``, ``mean_test`` and their ``diff`` per ``replicate``.

    By default both arms are resampled to the larger arm's size, which understates the smaller arm's variance;
    ``own_size`` resamples each arm to its original size.
    """
    value_counts = cumulative_value_counts(df, arms, value, by)
    scheme = BOOTSTRAP_OWN_SIZE if own_size else BOOTSTRAP_LARGER_SIZE
    means = (
        replicate_sums(
            value_counts, {"sum": col("_value")}, scheme, replicates, seed, by
        )
        .select(
            *by,
            "replicate",
            *(
                try_divide(f"sum_{side}", f"n_{side}").alias(f"mean_{side}")
                for side in SIDES
            ),
        )
        .withColumn("diff", col("mean_test") - col("mean_control"))
    )
    return ResamplingResult(observed_statistics(value_counts, by), means)


def bootstrap_difference(
    df: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    *,
    statistic: str = "mean",
    replicates: int = 1_000,
    seed: int = 0,
) -> ResamplingResult:
    """Resample both arms to the larger size and compute the mean or median ``diff`` of paired draws per ``replicate``."""
    if statistic not in STATISTICS:
        raise ValueError(f"statistic must be one of {STATISTICS}, not {statistic!r}")
    if statistic == "mean":
        return bootstrap_means(df, arms, value, by, replicates=replicates, seed=seed)
    value_counts = cumulative_value_counts(df, arms, value, by)
    return ResamplingResult(
        observed_statistics(value_counts, by),
        paired_median_replicates(value_counts, "_value", replicates, seed, by),
    )


def bootstrap_ratio(
    units: DataFrame,
    arms: Arms,
    numerator: str,
    denominator: str,
    by: Sequence[str] = (),
    *,
    replicates: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Compute each arm's ``ratio_`` of sums and their ``diff`` per ``replicate``, using Poisson(1) unit weights."""
    value_counts = cumulative_counts(units, arms, [denominator, numerator], by)
    terms = {"above": col(numerator), "below": col(denominator)}
    ratios = (
        try_divide(f"above_{side}", f"below_{side}").alias(f"ratio_{side}")
        for side in SIDES
    )
    return (
        replicate_sums(value_counts, terms, POISSON_WEIGHTS, replicates, seed, by)
        .select(*by, "replicate", *ratios)
        .withColumn("diff", col("ratio_test") - col("ratio_control"))
    )


def summarize_replicates(
    replicates: DataFrame,
    by: Sequence[str] = (),
    *,
    value: str = "diff",
    confidence: float = 0.95,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute the replicates' mean, population standard deviation and percentile interval, and z-test the mean."""
    if not 0 < confidence < 1:
        raise ValueError("The confidence level must lie between 0 and 1.")
    summary = replicates.groupBy(*by).agg(
        mean(value).alias("boot_mean"),
        sqrt(population_variance(value)).alias("boot_sd"),
        percentile(value, (1 - confidence) / 2).alias("ci_low"),
        percentile(value, (1 + confidence) / 2).alias("ci_high"),
    )
    return with_significance(
        summary, normal_tail(try_divide("boot_mean", "boot_sd")), alpha
    )
