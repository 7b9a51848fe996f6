"""A/A tests for validating a split: with identical treatment, tests on subsamples should reject only by chance."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    when,
)

from metricloom.functions.numeric import or_zero
from metricloom.functions.tails import normal_tail, t_tail
from metricloom.operators.arms import ALPHA, SIDES, Arms
from metricloom.operators.joins import join_group_summary, join_group_summary_adaptive
from metricloom.operators.means import with_t_statistic, with_z_statistic
from metricloom.operators.resampling import (
    ResamplingResult,
    cumulative_value_counts,
    observed_statistics,
    replicate_sums,
    subsample_scheme,
)
from metricloom.session import materialize

SUPPORTED_TESTS = ("welch", "student", "t", "proportions")

# A centred sum of squares below this fraction of the raw sum of squares is rounding error: the subsample is constant.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class AATestConfig:
    """Settings to run ``test`` ('welch', 'student' or its alias 't', or 'proportions') on ``replicates`` subsample pairs.

    Each subsample is drawn without replacement. Its size is the smaller of ``sample_size`` and ``percent`` of its arm.
    ``alternative`` is 'two-sided', 'greater' or 'less', comparing the test arm to control.
    """

    test: str = "welch"
    replicates: int = 1_000
    sample_size: int = 1_000
    percent: int = 90
    seed: int = 0
    alternative: str = "two-sided"

    def __post_init__(self):
        if self.test not in SUPPORTED_TESTS:
            raise ValueError(
                f"test must be one of {SUPPORTED_TESTS}, not {self.test!r}"
            )
        if self.sample_size < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A subsample needs a size of at least 1 and a percent from 1 to 100."
            )

    def draws(self, arm_size: Column) -> Column:
        """Return the subsample size for an arm."""
        return least(lit(self.sample_size), floor(arm_size * self.percent / 100))


def _moments_from_sums(side: str) -> dict[str, Column]:
    n, total, raw_ss = (col(f"{name}_{side}") for name in ("n", "sum", "squares"))
    centred_ss = raw_ss - total * try_divide(total, n)
    variance = when(
        n > 1,
        when(centred_ss > _ROUNDING_TOLERANCE * raw_ss, centred_ss / (n - 1)).otherwise(
            0.0
        ),
    )
    return {f"mean_{side}": try_divide(total, n), f"var_{side}": variance}


def subsample_moments(
    value_counts: DataFrame, config: AATestConfig, by: Sequence[str] = ()
) -> DataFrame:
    """Subsample ``cumulative_value_counts`` output and return each arm's ``n_``, ``mean_`` and ``var_`` per ``replicate``."""
    terms = {"sum": col("_value"), "squares": col("_value") ** 2}
    sums = replicate_sums(
        value_counts,
        terms,
        subsample_scheme(config.draws),
        config.replicates,
        config.seed,
        by,
    )
    return sums.withColumns(_moments_from_sums("control") | _moments_from_sums("test"))


def with_test_results(
    moments: DataFrame, test: str, alternatives: Mapping[str, str]
) -> DataFrame:
    """Add the test ``statistic`` and p-values. ``alternatives`` maps each p-value column to its alternative hypothesis."""
    if test not in SUPPORTED_TESTS:
        raise ValueError(f"test must be one of {SUPPORTED_TESTS}, not {test!r}")
    if test == "proportions":
        p_values = {
            name: normal_tail("z", alternative)
            for name, alternative in alternatives.items()
        }
        return with_z_statistic(moments).withColumns({"statistic": col("z")} | p_values)
    p_values = {
        name: t_tail("t", "df", alternative)
        for name, alternative in alternatives.items()
    }
    return with_t_statistic(moments, equal_variance=test != "welch").withColumns(
        {"statistic": col("t")} | p_values
    )


def run_subsample_tests(
    df: DataFrame, arms: Arms, value: str, config: AATestConfig, by: Sequence[str] = ()
) -> ResamplingResult:
    """Compute each arm's ``mean_`` and the ``p_value`` per group and ``replicate``. Undefined results are null."""
    value_counts = cumulative_value_counts(df, arms, value, by)
    observed = observed_statistics(value_counts, by)
    mean_cols = [f"mean_{side}" for side in SIDES]
    alternatives = {"p_value": config.alternative}
    if config.test == "proportions":
        results = with_test_results(
            subsample_moments(value_counts, config, by), config.test, alternatives
        )
    else:
        # Centre values on a median to avoid precision loss in the sums of squares.
        medians = materialize(
            observed.select(
                *by, coalesce("median_control", "median_test").alias("_centre")
            )
        )
        centred = join_group_summary_adaptive(value_counts, medians, by).withColumn(
            "_value", col("_value") - col("_centre")
        )
        results = join_group_summary(
            with_test_results(
                subsample_moments(centred, config, by), config.test, alternatives
            ),
            medians,
            by,
        )
        results = results.withColumns(
            {name: col(name) + col("_centre") for name in mean_cols}
        )
    return ResamplingResult(
        observed, results.select(*by, "replicate", *mean_cols, "p_value")
    )


def false_positive_rate(
    p_values: DataFrame, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Compute ``fpr``, the fraction of replicates that reject the null. The split ``passed`` if it is at most ``alpha``."""
    rate = or_zero(try_divide(count_if(col("p_value") <= alpha), count("*")))
    return (
        p_values.groupBy(*by)
        .agg(rate.alias("fpr"))
        .withColumn("passed", col("fpr") <= alpha)
    )
