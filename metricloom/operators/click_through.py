"""Experiment analysis for click-through rate (likes per view), a ratio metric with the user as the randomisation unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, try_divide

from metricloom.functions.numeric import hash_bucket
from metricloom.operators.activity import action_counts
from metricloom.operators.arms import ALPHA, SIDES, Arms
from metricloom.operators.joins import join_group_summary, join_group_summary_adaptive
from metricloom.operators.means import t_test
from metricloom.operators.ranks import mann_whitney
from metricloom.operators.reshape import explode_variants
from metricloom.session import materialize

ARM = "exp_group"
SMOOTHING = 5.0
BUCKETS = 50

# Maps each analysis method to its per-unit score column.
SCORES = {"raw": "ctr", "smoothed": "smoothed_ctr", "linearized": "linearized_likes"}


def filter_experiment_actions(
    feed: DataFrame, arm_ids: Sequence[int] = ()
) -> DataFrame:
    """Filter to views and likes in the given arms, or in any arm if none are given."""
    arm_filter = col(ARM).isin(*arm_ids) if arm_ids else col(ARM).isNotNull()
    return feed.filter(arm_filter & col("action").isin("view", "like"))


def _viewers_with_ctr(counts: DataFrame) -> DataFrame:
    return counts.filter("views > 0").withColumn("ctr", try_divide("likes", "views"))


def unit_metrics(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``views``, ``likes`` and ``ctr`` per (arm, user) with a view. A user in two arms is a unit in each."""
    return _viewers_with_ctr(actions.groupBy(*by, ARM, "user_id").agg(*action_counts()))


def unit_metrics_from_counts(
    partial_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``unit_metrics`` from partially aggregated ``views`` and ``likes``."""
    sums = F.sum("views").alias("views"), F.sum("likes").alias("likes")
    return _viewers_with_ctr(partial_counts.groupBy(*by, ARM, "user_id").agg(*sums))


def with_scores(
    units: DataFrame, arms: Arms, by: Sequence[str] = (), smoothing: float = SMOOTHING
) -> DataFrame:
    """Add each arm's pooled ``ctr_`` and two scores that are less noisy than the per-unit ``ctr``.

    ``smoothed_ctr`` adds ``smoothing`` pseudo-views at the CTR of the unit's arm. ``linearized_likes`` is observed likes
    minus those expected at the control CTR. Both divide only once, at the end, so equal fractions stay exactly equal.
    """
    units = materialize(arms.rows(units))
    sums = {
        f"{name}_{side}": F.sum(arms.only(side, name))
        for side in SIDES
        for name in ("likes", "views")
    }
    totals = units.groupBy(*by).agg(
        *(total.cast("double").alias(name) for name, total in sums.items())
    )

    def get_arm_total(name: str) -> Column:
        return coalesce(*(arms.only(side, f"{name}_{side}") for side in SIDES))

    likes = col("likes")
    views = col("views")
    arm_likes = get_arm_total("likes")
    arm_views = get_arm_total("views")
    smoothed = (likes * arm_views + smoothing * arm_likes) / (
        (views + smoothing) * arm_views
    )
    linearized = expr("(likes * views_control - views * likes_control) / views_control")
    return join_group_summary_adaptive(units, totals, by).select(
        *units.columns,
        *(
            try_divide(f"likes_{side}", f"views_{side}").alias(f"ctr_{side}")
            for side in SIDES
        ),
        smoothed.alias("smoothed_ctr"),
        linearized.alias("linearized_likes"),
    )


def unpivot_scores(scored_units: DataFrame) -> DataFrame:
    """Unpivot to one row per unit and analysis ``method``, with the unit's arm and ``score``."""
    variants = {method: {"score": column} for method, column in SCORES.items()}
    return explode_variants(scored_units, "method", variants).select(
        "method", ARM, "score"
    )


def arm_totals(arms: Arms) -> list[Column]:
    """Return aggregate expressions for each arm's ``n_`` (unit count) and ``ctr_`` (total likes over total views)."""
    sizes = [count_if(arms.holds(side)).alias(f"n_{side}") for side in SIDES]
    rates = (
        try_divide(F.sum(arms.only(side, "likes")), F.sum(arms.only(side, "views")))
        for side in SIDES
    )
    return sizes + [rate.alias(f"ctr_{side}") for rate, side in zip(rates, SIDES)]


def linearized_test(units: DataFrame, arms: Arms, by: Sequence[str]) -> DataFrame:
    """Run Welch's t-test on linearised likes per group, returning arm sizes, pooled ``ctr_``, ``t`` and ``p_value``."""
    # Without a control arm the score and test are undefined; fill nulls so the test arm's units are still counted.
    scored_units = with_scores(units, arms, by).fillna(0, ["linearized_likes"])
    results = t_test(
        scored_units, arms, "linearized_likes", [*by, "ctr_control", "ctr_test"]
    )
    return results.select(
        *by, "n_control", "n_test", "ctr_control", "ctr_test", "t", "p_value"
    )


def bucket_totals(
    units: DataFrame, num_buckets: int = BUCKETS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate users, likes, views and CTR per arm and non-empty ``bucket`` of hashed user ids."""
    return (
        units.groupBy(*by, ARM, hash_bucket("user_id", num_buckets).alias("bucket"))
        .agg(
            count("*").alias("users"),
            F.sum("likes").alias("likes"),
            F.sum("views").alias("views"),
        )
        .withColumn("bucket_ctr", try_divide("likes", "views"))
    )


def welch_and_mann_whitney(
    df: DataFrame, arms: Arms, value: str, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test and the Mann-Whitney U test on one column and join the results."""
    welch_results = t_test(df, arms, value, by, alpha=alpha).select(
        *by,
        "n_control",
        "n_test",
        "mean_diff",
        "t",
        col("p_value").alias("welch_p"),
        col("significant").alias("welch_significant"),
    )
    mann_whitney_results = mann_whitney(df, arms, value, by, alpha=alpha).select(
        *by,
        col("u_test").alias("u"),
        col("p_value").alias("mw_p"),
        col("significant").alias("mw_significant"),
    )
    return join_group_summary(welch_results, mann_whitney_results, by)
