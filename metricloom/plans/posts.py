"""Engagement metrics and like propensity models for feed posts."""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from metricloom.functions.numeric import logit, sigmoid
from metricloom.functions.tails import normal_tail
from metricloom.operators.activity import action_counts
from metricloom.operators.joins import estimate_shuffle_partitions
from metricloom.operators.sparse_design import (
    Design,
    factor,
    intercept,
    validate_coefficients,
    add_term_effects,
)
from metricloom.operators.sparse_logistic import sparse_ridge_logistic
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data, read_log


def _read_viewed_pairs(spark: SparkSession, data: Data) -> DataFrame:
    """Return each user-post pair with at least one view, and whether the user ever ``liked`` the post."""
    actions = read_log(spark, data, "feed_actions").filter(
        "post_id IS NOT NULL AND action IN ('view', 'like')"
    )
    # Repartition first: keys are nearly unique, so map-side aggregation would just buffer most of a file in memory.
    repartitioned = actions.repartition(
        estimate_shuffle_partitions(actions), "user_id", "post_id"
    )
    counts = repartitioned.groupBy("user_id", "post_id").agg(*action_counts())
    return counts.filter("views > 0").selectExpr(
        "user_id", "post_id", "likes > 0 AS liked"
    )


def post_like_log_odds(
    spark: SparkSession, data: Data, *, confidence: float = 0.95
) -> DataFrame:
    """Estimate each post's like probability and log-odds, with a Wald test against even odds and a confidence interval.

    A user counts once per post, and a like counts only if that user also viewed it. The interval is computed on the
    log-odds scale and converted to probabilities. If the probability is 0 or 1, the derived statistics are null.
    """
    log_odds = col("log_odds")
    std_error = col("std_error")
    margin = round(NormalDist().inv_cdf((1 + confidence) / 2), 6) * std_error
    return (
        _read_viewed_pairs(spark, data)
        .groupBy("post_id")
        .agg(count("*").alias("viewers"), count_if("liked").alias("likers"))
        .withColumn("probability", col("likers") / col("viewers"))
        .withColumn("log_odds", logit("probability"))
        .withColumn(
            "std_error",
            expr("sqrt(try_divide(1, likers) + try_divide(1, viewers - likers))"),
        )
        .withColumn("p_value", normal_tail(log_odds / std_error))
        .withColumns(
            {
                "prob_low": sigmoid(log_odds - margin),
                "prob_high": sigmoid(log_odds + margin),
            }
        )
    )


def _build_like_design(
    reference_user: int | None = None, reference_post: int | None = None
) -> Design:
    return {
        "intercept": intercept(),
        "user_effect": factor("user", "user_id", reference_user),
        "post_effect": factor("post", "post_id", reference_post),
    }


def score_like_pairs(pairs: DataFrame, model: str | DataFrame) -> DataFrame:
    """Score (user_id, post_id) pairs with a fitted model, adding the effects and the ``probability`` of a like.

    ``model`` is the table written by ``like_propensity_scoring``, or its path. Unseen users and posts have effect 0.
    """
    coefficients = validate_coefficients(
        pairs.sparkSession.read.parquet(model) if isinstance(model, str) else model
    )
    scored = add_term_effects(pairs, _build_like_design(), coefficients, "probability")
    return scored.withColumn("probability", sigmoid("probability")).filter(
        lit(not coefficients.isEmpty())
    )


def like_propensity_scoring(
    spark: SparkSession,
    data: Data,
    *,
    penalty: float = 1.0,
    model: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Fit a logistic model with user and post effects and predict the like probability of every viewed pair.

    The log-odds are an intercept plus one ridge-penalised effect per user and one per post; the lowest IDs are the
    reference levels. Writes the coefficients to ``like_model``. Pass that table's path as ``model`` to skip fitting.
    Returns no rows unless the training data contains pairs both with and without a like.
    """
    pairs = materialize(_read_viewed_pairs(spark, data))
    if model:
        return score_like_pairs(pairs, model)
    design = _build_like_design(*pairs.agg(F.min("user_id"), F.min("post_id")).first())
    outcomes = pairs.selectExpr(
        "*", "bigint(liked) AS hits", "bigint(NOT liked) AS misses"
    )
    coefficients = sparse_ridge_logistic(outcomes, design, penalty).select(
        "term", "coefficient"
    )
    return score_like_pairs(
        pairs,
        overwrite_table(
            coefficients, resolve_output_folder(spark, output, "posts"), "like_model"
        ),
    )
