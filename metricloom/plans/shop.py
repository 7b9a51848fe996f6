"""A/A test validation and purchase models for the shop app."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from metricloom.functions.numeric import sigmoid
from metricloom.functions.tails import ALTERNATIVES
from metricloom.operators import contingency
from metricloom.operators.aa import (
    AATestConfig,
    false_positive_rate,
    subsample_moments,
    run_subsample_tests,
    with_test_results,
)
from metricloom.operators.arms import ALPHA, Arms
from metricloom.operators.encoding import dummies, find_levels, numeric_terms
from metricloom.operators.factor_logistic import ridge_logistic
from metricloom.operators.joins import (
    join_group_summary,
    join_group_summary_adaptive,
    has_at_most,
)
from metricloom.operators.logistic import covariate_patterns
from metricloom.operators.means import proportion_z_test
from metricloom.operators.resampling import cumulative_value_counts
from metricloom.operators.reshape import (
    explode_scopes,
    stack,
    explode_variants,
    fill_missing_keys,
)
from metricloom.operators.sparse_design import (
    COEFFICIENTS_SCHEMA,
    factor,
    intercept,
    number,
    validate_coefficients,
    add_term_effects,
)
from metricloom.operators.sparse_logistic import sparse_ridge_logistic
from metricloom.operators.stratified_logistic import stratified_logistic_models
from metricloom.plans.inputs import VARIANTS, read_shop_users
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data, literal_table, read_table

SUSPECT_VERSION = "v2.8.0"

# Default purchase model coefficients (log-odds), keyed by the term names that ``purchase_logit_model`` reports.
PURCHASE_COEFFICIENTS = {
    "intercept": -2.4,
    "os_iOS": 0.45,
    "os_web": 0.2,
    "variant": 0.38,
    "os_iOS:variant": -0.05,
}

# Up to this many OS levels, Newton's method on dense dummy variables needs fewer passes than the sparse solver.
_MAX_DENSE_OS_LEVELS = 100

_PURCHASE_TERM_PATTERN = r"\A(intercept\z|variant\z|os_|version_)"
_OS_COLUMN = "operating_system"
_VARIANT_COLUMN_NAMES = {
    "n_control": "n_0",
    "n_test": "n_1",
    "mean_control": "rate_0",
    "mean_test": "rate_1",
}


def _is_trusted_version(suspect_version: str) -> Column:
    return ~col("version").eqNullSafe(suspect_version)


def _summarize_aa_results(
    observed: DataFrame, p_values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each group's sample sizes and rates with its false-positive rate across replicates."""
    rates = observed.select(*group_cols, *_VARIANT_COLUMN_NAMES).withColumnsRenamed(
        _VARIANT_COLUMN_NAMES
    )
    return join_group_summary(
        rates, false_positive_rate(p_values, group_cols), group_cols
    )


def aa_conversion_check(
    spark: SparkSession,
    data: Data,
    *,
    suspect_version: str = SUSPECT_VERSION,
    replicates: int = 1_000,
    sample_size: int = 1_000,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Estimate the false-positive rate of Welch's t-test on subsamples, with and without the suspect version.

    Writes each replicate's p-value to ``aa_conversion_p_values``.
    """
    conditions = {"all": lit(True), "cleaned": _is_trusted_version(suspect_version)}
    group_cols = ["scope"]
    scoped_users = explode_scopes(read_shop_users(spark, data), "scope", conditions)
    config = AATestConfig("welch", replicates, sample_size, seed=seed)
    observed, p_values = run_subsample_tests(
        scoped_users, VARIANTS, "purchase", config, group_cols
    )
    saved_p_values = overwrite_table(
        p_values, resolve_output_folder(spark, output, "aa"), "aa_conversion_p_values"
    )
    summary = fill_missing_keys(
        _summarize_aa_results(observed, saved_p_values, group_cols), "scope", conditions
    )
    return summary.fillna({"n_0": 0, "n_1": 0, "fpr": 0.0, "passed": True})


def aa_segment_report(
    spark: SparkSession,
    data: Data,
    *,
    metric: str = "purchase",
    variant: str = "experiment_variant",
    segments: Sequence[str] = ("version", _OS_COLUMN),
    suspect_version: str = SUSPECT_VERSION,
    test: str = "proportions",
    alternative: str = "two-sided",
    replicates: int = 500,
    sample_size: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the false-positive rate per segment to diagnose a failing A/A test.

    Segments must contain both variants. Splits other than by version exclude the suspect version. ``test`` is
    'proportions' (for a 0/1 metric), 't' or 'welch'. An ``alternative`` of 'greater' or 'less' refers to variant 1.
    """
    arms = Arms(variant, 0, 1)
    group_cols = ["split_by", "segment"]
    column_types = {metric: "double", variant: "int"} | dict.fromkeys(
        segments, "string"
    )
    users = read_table(spark, data, "aa_conversion", also=column_types)
    if metric == "purchase" or test == "proportions":
        users = users.filter(col(metric).isin(0, 1))
    splits = {
        name: {
            "segment": when(
                lit(name == "version") | _is_trusted_version(suspect_version),
                col(name).cast("string"),
            )
        }
        for name in segments
    }
    segmented_users = explode_variants(users, "split_by", splits).filter(
        "segment IS NOT NULL"
    )
    config = AATestConfig(
        test, replicates, sample_size, seed=seed, alternative=alternative
    )
    observed, p_values = run_subsample_tests(
        segmented_users, arms, metric, config, group_cols
    )
    return _summarize_aa_results(observed, p_values, group_cols).filter(
        "n_0 > 0 AND n_1 > 0"
    )


def aa_replicate_table(
    spark: SparkSession,
    data: Data,
    *,
    tests: Sequence[str] = ("proportions", "student", "welch"),
    equal_variance: bool = True,
    alternatives: Sequence[str] = ALTERNATIVES,
    replicates: int = 500,
    sample_size: int = 1_000,
    alpha: float = ALPHA,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Return variant means and p-values per version, A/A replicate and test, to show the direction of any bias.

    The statistic is variant 0 minus variant 1, and all tests use the same subsamples. The 't' test is Student's if
    ``equal_variance`` is set, otherwise Welch's. Writes the result to ``aa_replicates``, and the rejection rates
    (p-value <= ``alpha``) per version, test and each of the ``alternatives`` to ``aa_rejection_shares``.
    """
    group_cols = ["version"]
    output = resolve_output_folder(spark, output, "aa")
    users = read_shop_users(spark, data).filter("version IS NOT NULL")
    counts = cumulative_value_counts(
        users, Arms(VARIANTS.column, control=1, test=0), "purchase", group_cols
    )
    config = AATestConfig(replicates=replicates, sample_size=sample_size, seed=seed)
    moments = materialize(
        subsample_moments(
            counts.filter("control_total > 0 AND test_total > 0"), config, group_cols
        )
    )
    sample_cols = {
        "n_test": "draw_0",
        "n_control": "draw_1",
        "mean_test": "mean_0",
        "mean_control": "mean_1",
    }
    p_value_cols = {
        "p_less": "less",
        "p_greater": "greater",
        "p_two_sided": "two-sided",
    }

    def run_test(test: str) -> DataFrame:
        results = with_test_results(
            moments,
            "welch" if test == "t" and not equal_variance else test,
            p_value_cols,
        )
        stat_cols = (
            expr(f"IF(least(n_control, n_test) > 1, {x}, NULL) AS {x}")
            for x in ("statistic", *p_value_cols)
        )
        return results.select(
            *group_cols, "replicate", lit(test).alias("test"), *sample_cols, *stat_cols
        ).withColumnsRenamed(sample_cols)

    saved_replicates = overwrite_table(
        stack(map(run_test, tests)), output, "aa_replicates"
    )
    col_by_alternative = {
        alternative: name for name, alternative in p_value_cols.items()
    }
    p_values = explode_variants(
        saved_replicates,
        "alternative",
        {side: {"p_value": col_by_alternative[side]} for side in alternatives},
    )
    overwrite_table(
        false_positive_rate(p_values, [*group_cols, "test", "alternative"], alpha),
        output,
        "aa_rejection_shares",
    )
    return saved_replicates


def conversion_z_test(
    spark: SparkSession, data: Data, *, alpha: float = ALPHA
) -> DataFrame:
    """Run a two-proportion z-test on purchase rate (variant 0 minus variant 1) for each app version."""
    users = read_shop_users(spark, data).filter("version IS NOT NULL")
    return (
        proportion_z_test(users, VARIANTS, "purchase", ["version"], alpha=alpha)
        .filter("n_control > 0 AND n_test > 0")
        .select(
            "version",
            *_VARIANT_COLUMN_NAMES,
            (0 - col("z")).alias("z"),
            "p_value",
            "significant",
        )
        .withColumnsRenamed(_VARIANT_COLUMN_NAMES)
    )


def _build_purchase_tables(
    spark: SparkSession, data: Data, group_cols: list[str]
) -> DataFrame:
    return contingency.two_by_two(
        read_shop_users(spark, data).dropna(subset=group_cols),
        VARIANTS,
        "purchase",
        group_cols,
    )


def conversion_fisher_exact(spark: SparkSession, data: Data) -> DataFrame:
    """Return the odds ratio and Fisher's exact p-value of purchase by variant per app version, at any sample size."""
    count_cols = {
        "hits_control": "bought_0",
        "misses_control": "other_0",
        "hits_test": "bought_1",
        "misses_test": "other_1",
    }
    results = contingency.fisher_exact(_build_purchase_tables(spark, data, ["version"]))
    return results.select(
        "version", *count_cols, "odds_ratio", "p_value"
    ).withColumnsRenamed(count_cols)


def conversion_association_test(
    spark: SparkSession, data: Data, *, alpha: float = ALPHA
) -> DataFrame:
    """Test variant-purchase association per version and OS, choosing chi-square, Yates or Fisher by cell counts."""
    results = contingency.association_test(
        _build_purchase_tables(spark, data, ["version", _OS_COLUMN]), alpha
    )
    n = (col("n_control") + col("n_test")).alias("n")
    return results.select(
        "version",
        _OS_COLUMN,
        n,
        "min_cell",
        "test",
        "statistic",
        "p_value",
        "significant",
    )


def purchase_crosstab(spark: SparkSession, data: Data) -> DataFrame:
    """Cross-tabulate app version and purchase per OS, including empty cells, totals (null keys) and shares."""
    users = read_table(spark, data, "aa_conversion").filter(col(_OS_COLUMN).isNotNull())
    table = contingency.crosstab(users, "version", "purchase", [_OS_COLUMN])
    return table.withColumnRenamed("total_share", "system_share")


def purchase_odds_table(spark: SparkSession, data: Data) -> DataFrame:
    """Return purchase odds, log-odds and odds ratios for every combination of OS and variant."""
    odds = contingency.odds_table(
        read_shop_users(spark, data), "purchase", [_OS_COLUMN, VARIANTS.column]
    )
    return odds.withColumnsRenamed({"hits": "bought", "misses": "not_bought"})


def purchase_logit_model(spark: SparkSession, data: Data) -> DataFrame:
    """Return coefficients and AIC for three nested logistic purchase models: OS, OS + variant and OS * variant."""
    models = stratified_logistic_models(
        _build_purchase_tables(spark, data, [_OS_COLUMN]), _OS_COLUMN, "os", "variant"
    )
    return models.replace("stratum", "system", "model").drop("loss")


def purchase_logit_l2(
    spark: SparkSession, data: Data, *, penalty: float = 1.0
) -> DataFrame:
    """Fit a logistic purchase model with a ridge penalty, which keeps coefficients finite for rare app versions."""
    patterns = covariate_patterns(
        read_shop_users(spark, data),
        "purchase",
        [_OS_COLUMN, "version", VARIANTS.column],
    )
    if has_at_most(patterns.select(_OS_COLUMN).distinct(), _MAX_DENSE_OS_LEVELS):
        terms = numeric_terms({"variant": VARIANTS.column}) + dummies(
            _OS_COLUMN, find_levels(patterns, [_OS_COLUMN]), "os"
        )
        return ridge_logistic(patterns, terms, "version", penalty)
    reference_os, reference_version = patterns.agg(
        F.min(_OS_COLUMN), F.min("version")
    ).first()
    design = {
        "intercept": intercept(),
        "variant": number("variant", VARIANTS.column),
        "system": factor("os", _OS_COLUMN, reference_os),
        "build": factor("version", "version", reference_version),
    }
    return sparse_ridge_logistic(patterns, design, penalty)


def purchase_scoring(
    spark: SparkSession, data: Data, *, coefficients: str | DataFrame | None = None
) -> DataFrame:
    """Predict each user's purchase probability and add the total expected purchases for their OS.

    ``coefficients`` is a (term, coefficient) table or its Parquet path, such as a single model from the logistic jobs.
    It can be arbitrarily large because it is joined to the users and never collected to the driver.
    """
    if coefficients is None:
        coefficients = literal_table(
            spark, PURCHASE_COEFFICIENTS.items(), COEFFICIENTS_SCHEMA
        )
    model = validate_coefficients(
        spark.read.parquet(coefficients)
        if isinstance(coefficients, str)
        else coefficients
    )
    if invalid_row := model.filter(~col("term").rlike(_PURCHASE_TERM_PATTERN)).first():
        raise ValueError(f"{invalid_row.term!r} is not a term of the purchase models.")
    factors = {
        "system": factor("os", _OS_COLUMN),
        "build": factor("version", "version"),
    }
    design = {
        "intercept": intercept(),
        "variant": number("variant", VARIANTS.column),
    } | factors
    design |= {
        f"{name}_by_variant": feature.times(design["variant"])
        for name, feature in factors.items()
    }
    has_valid_features = col(_OS_COLUMN).isNotNull() & col(VARIANTS.column).isin(0, 1)
    scored = (
        add_term_effects(
            read_table(spark, data, "aa_conversion"), design, model, "log_odds"
        )
        .select(
            "row_id",
            _OS_COLUMN,
            when(has_valid_features, col("log_odds")).alias("log_odds"),
        )
        .withColumn("probability", sigmoid("log_odds"))
    )
    expected_purchases = scored.groupBy(_OS_COLUMN).agg(
        F.sum("probability").alias("expected_purchases")
    )
    return join_group_summary_adaptive(scored, expected_purchases, [_OS_COLUMN])
