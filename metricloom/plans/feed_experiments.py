"""Feed recommender experiments: randomisation checks and A/B tests on click-through rate (CTR)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from metricloom.functions.clock import DateLike
from metricloom.operators import click_through
from metricloom.operators.aa import (
    AATestConfig,
    false_positive_rate,
    run_subsample_tests,
)
from metricloom.operators.activity import action_counts, event_date
from metricloom.operators.arms import ALPHA, Arms
from metricloom.operators.bootstrap import bootstrap_ratio
from metricloom.operators.click_through import (
    ARM,
    BUCKETS,
    SCORES,
    SMOOTHING,
    welch_and_mann_whitney,
    with_scores,
)
from metricloom.operators.contingency import goodness_of_fit
from metricloom.operators.distributions import density, histogram
from metricloom.operators.encoding import numeric_terms
from metricloom.operators.joins import join_group_summary
from metricloom.operators.logistic import (
    covariate_patterns,
    fit_logistic_models,
    logistic_table,
)
from metricloom.operators.means import t_test
from metricloom.operators.ranks import probability_of_superiority
from metricloom.operators.reshape import explode_dimensions, fill_missing_keys
from metricloom.operators.verdicts import build_test_results
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data, read_log

# Date ranges of the A/A week (same feed in all arms) and the A/B week (new recommenders).
AA_FIRST, AA_LAST = "2022-05-17", "2022-05-23"
AB_FIRST, AB_LAST = "2022-05-24", "2022-05-30"


def _read_experiment_actions(
    spark: SparkSession, data: Data, first: DateLike, last: DateLike, *arms: int
) -> DataFrame:
    return click_through.filter_experiment_actions(
        read_log(spark, data, "feed_actions", first, last), arms
    )


def _compute_unit_metrics(
    spark: SparkSession, data: Data, first: DateLike, last: DateLike, *arms: int
) -> DataFrame:
    return click_through.unit_metrics(
        _read_experiment_actions(spark, data, first, last, *arms)
    )


def feed_arm_balance(
    spark: SparkSession,
    data: Data,
    *,
    arms: Sequence[int] = (0, 1, 2, 3),
    ratios: Sequence[float] | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Test each day's active users for sample ratio mismatch against the planned ``ratios`` (equal by default)."""
    expected_ratios = dict(zip(arms, ratios or [1] * len(arms), strict=True))
    active_users = (
        read_log(spark, data, "feed_actions")
        .select(event_date(), ARM, "user_id")
        .distinct()
    )
    user_count_cols = (
        col("observed")[index].alias(f"users_{arm}")
        for index, arm in enumerate(expected_ratios)
    )
    test_results = goodness_of_fit(
        active_users, ARM, expected_ratios, ["event_date"], alpha=alpha
    )
    return test_results.select(
        "event_date", *user_count_cols, "chi2", "p_value", "significant"
    )


def feed_aa_check(
    spark: SparkSession,
    data: Data,
    *,
    arm_a: int = 2,
    arm_b: int = 3,
    first: DateLike = AA_FIRST,
    last: DateLike = AA_LAST,
    replicates: int = 10_000,
    sample_size: int = 500,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Validate randomisation using the false positive rate of Welch's t-test on subsamples of two untreated arms.

    Writes ``feed_aa_p_values`` and ``feed_aa_histogram``. The p-values should be uniformly distributed.
    """
    arms = Arms(ARM, arm_a, arm_b)
    config = AATestConfig("welch", replicates, sample_size, seed=seed)
    user_metrics = materialize(
        _compute_unit_metrics(spark, data, first, last, arm_a, arm_b)
    )
    output = resolve_output_folder(spark, output, "aa")
    p_values = overwrite_table(
        run_subsample_tests(user_metrics, arms, "ctr", config).replicates,
        output,
        "feed_aa_p_values",
    )
    overwrite_table(
        histogram(p_values, "p_value", 50, bounds=(0, 1)), output, "feed_aa_histogram"
    )
    full_sample_results = t_test(user_metrics, arms, "ctr").select(
        col("n_control").alias("units_a"),
        col("n_test").alias("units_b"),
        config.draws(col("n_control")).alias("draw_a"),
        config.draws(col("n_test")).alias("draw_b"),
        col("p_value").alias("full_p"),
    )
    return join_group_summary(full_sample_results, false_positive_rate(p_values))


def feed_prob_superiority(
    spark: SparkSession,
    data: Data,
    *,
    first: DateLike = AA_FIRST,
    last: DateLike = AA_LAST,
) -> DataFrame:
    """Compute the exact probability that a random user in one arm has a higher CTR than a random user in another."""
    return probability_of_superiority(
        materialize(_compute_unit_metrics(spark, data, first, last)), ARM, "ctr"
    )


def feed_ctr_density(
    spark: SparkSession,
    data: Data,
    *,
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
) -> DataFrame:
    """Estimate the density of per-user CTR in each arm, which can reveal a bimodal response."""
    return density(
        _compute_unit_metrics(spark, data, first, last), "ctr", 0.0, 1.0, by=[ARM]
    )


def feed_unit_metrics(
    spark: SparkSession,
    data: Data,
    *,
    control: int = 1,
    test: int = 2,
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Compute raw, smoothed and linearised CTR for each user in an experiment."""
    user_scores = with_scores(
        _compute_unit_metrics(spark, data, first, last, control, test),
        Arms(ARM, control, test),
        smoothing=smoothing,
    )
    return user_scores.select(ARM, "user_id", "likes", "views", *SCORES.values())


def feed_ab_compare_methods(
    spark: SparkSession,
    data: Data,
    *,
    control: int = 1,
    test: int = 2,
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
    smoothing: float = SMOOTHING,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compare Welch's t-test and the Mann-Whitney U test on raw, smoothed and linearised CTR."""
    arms = Arms(ARM, control, test)
    user_scores = with_scores(
        _compute_unit_metrics(spark, data, first, last, control, test),
        arms,
        smoothing=smoothing,
    )
    test_results = welch_and_mann_whitney(
        click_through.unpivot_scores(user_scores), arms, "score", ["method"], alpha
    )
    return fill_missing_keys(
        test_results.drop("n_control", "n_test"), "method", SCORES
    ).fillna(0, ["u"])


def feed_ab_bucket_test(
    spark: SparkSession,
    data: Data,
    *,
    control: int = 1,
    test: int = 2,
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Hash users into buckets and test the bucket-level CTR, which is approximately normal."""
    totals = materialize(
        click_through.bucket_totals(
            _compute_unit_metrics(spark, data, first, last, control, test), buckets
        )
    )
    test_results = welch_and_mann_whitney(
        totals, Arms(ARM, control, test), "bucket_ctr"
    ).select("t", "welch_p", "mw_p")
    expected_keys = (
        (arm, bucket) for arm in (control, test) for bucket in range(buckets)
    )
    return join_group_summary(
        fill_missing_keys(totals, [ARM, "bucket"], expected_keys).fillna(
            0, ["users", "likes", "views"]
        ),
        test_results,
    )


def feed_ab_poisson_bootstrap(
    spark: SparkSession,
    data: Data,
    *,
    control: int = 1,
    test: int = 2,
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
    replicates: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Return user-level Poisson bootstrap replicates of both arms' pooled CTR and their difference."""
    user_metrics = _compute_unit_metrics(spark, data, first, last, control, test)
    ratios = bootstrap_ratio(
        user_metrics,
        Arms(ARM, control, test),
        "likes",
        "views",
        replicates=replicates,
        seed=seed,
    )
    all_replicates = fill_missing_keys(ratios, "replicate", range(1, replicates + 1))
    return all_replicates.withColumnsRenamed(
        {"ratio_control": "ctr_control", "ratio_test": "ctr_test"}
    )


def feed_ab_linearized_likes(
    spark: SparkSession,
    data: Data,
    *,
    pairs: Sequence[Sequence[int]] = ((0, 3), (1, 2)),
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
) -> DataFrame:
    """Compare the sensitivity of Welch's t-test on linearised likes and on CTR for each (control, test) pair."""
    group_cols = ["control_arm", "test_arm"]
    arms = Arms("is_test", False, True)
    arm_pairs = array(
        *(
            struct(*(lit(arm).alias(name) for name, arm in zip(group_cols, pair)))
            for pair in pairs
        )
    )
    user_metrics = (
        _compute_unit_metrics(
            spark, data, first, last, *(arm for pair in pairs for arm in pair)
        )
        .select("*", inline(arm_pairs))
        .filter(col(ARM).isin(*map(col, group_cols)))
        .withColumn("is_test", col(ARM) == col("test_arm"))
    )
    user_scores = with_scores(user_metrics, arms, group_cols)
    ctr_results = t_test(
        user_scores, arms, "ctr", [*group_cols, "ctr_control"]
    ).selectExpr(
        *group_cols,
        "n_control",
        "n_test",
        "ctr_control AS control_ctr",
        "t AS t_ctr",
        "p_value AS p_ctr",
    )
    linearized_results = t_test(
        user_scores, arms, "linearized_likes", group_cols
    ).selectExpr(*group_cols, "t AS t_linear", "p_value AS p_linear")
    comparison = join_group_summary(
        ctr_results, linearized_results, group_cols
    ).withColumn("more_sensitive", F.abs("t_linear") > F.abs("t_ctr"))
    return fill_missing_keys(comparison, group_cols, pairs).fillna(
        0, ["n_control", "n_test"]
    )


def feed_ab_by_segment(
    spark: SparkSession,
    data: Data,
    *,
    control: int = 1,
    test: int = 2,
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
    dimensions: Sequence[str] = ("gender", "age", "os", "source"),
) -> DataFrame:
    """Run Welch's t-test on linearised likes within each segment, without adjusting for multiple comparisons."""
    actions = _read_experiment_actions(spark, data, first, last, control, test)
    group_cols = ["dimension", "dimension_value"]
    segment_counts = explode_dimensions(
        actions.groupBy(ARM, "user_id", *dimensions).agg(*action_counts()), dimensions
    )
    user_metrics = click_through.unit_metrics_from_counts(
        segment_counts.filter("dimension_value IS NOT NULL"), group_cols
    )
    return click_through.linearized_test(
        user_metrics, Arms(ARM, control, test), group_cols
    ).filter("n_control > 0 AND n_test > 0")


def feed_ab_full_report(
    spark: SparkSession,
    data: Data,
    *,
    control: int = 1,
    test: int = 2,
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
    replicates: int = 2_000,
    alpha: float = ALPHA,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Run the normality checks, all hypothesis tests on each score and the bootstrap with a single log scan.

    Writes the per-user metrics to ``feed_ab_units`` and the test results to ``feed_ab_verdicts``.
    """
    output = resolve_output_folder(spark, output, "feed_ab")
    user_scores = feed_unit_metrics(
        spark, data, control=control, test=test, first=first, last=last
    )
    saved_scores = overwrite_table(user_scores, output, "feed_ab_units")
    test_results = build_test_results(
        saved_scores,
        Arms(ARM, control, test),
        replicates=replicates,
        alpha=alpha,
        seed=seed,
    )
    return overwrite_table(test_results, output, "feed_ab_verdicts")


def feed_like_model(
    spark: SparkSession,
    data: Data,
    *,
    first: DateLike = AA_FIRST,
    last: DateLike = AA_LAST,
) -> DataFrame:
    """Fit logistic regressions for whether a viewer likes at least one post in the date range.

    The three models use gender only, gender and age, and gender and age with an interaction term.
    """
    actions = read_log(spark, data, "feed_actions", first, last).filter(
        col("action").isin("view", "like")
    )
    users = actions.groupBy("user_id").agg(
        F.min("gender").alias("gender"), F.min("age").alias("age"), *action_counts()
    )
    viewers = users.filter("views > 0").withColumn(
        "liked", (col("likes") > 0).cast("int")
    )
    terms = numeric_terms(
        {"gender": "gender", "age": "age", "gender:age": expr("double(gender) * age")}
    )
    models = {
        "gender": ["gender"],
        "additive": ["gender", "age"],
        "interaction": terms.names,
    }
    fits = fit_logistic_models(
        covariate_patterns(viewers, "liked", ["gender", "age"]), terms, models
    )
    return logistic_table(spark, fits).drop("loss")
