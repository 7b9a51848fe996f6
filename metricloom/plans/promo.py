"""A/B test of two promotional offers with zero-inflated, heavy-tailed revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metricloom.operators.arms import Arms
from metricloom.operators.bootstrap import (
    SUMMARY_COLUMNS,
    bootstrap_difference,
    summarize_replicates,
)
from metricloom.operators.distributions import histogram
from metricloom.operators.encoding import recode
from metricloom.operators.joins import join_group_summary
from metricloom.operators.monetization import (
    WHALE_REVENUE,
    summarize_monetization,
    revenue_metrics,
    spend_segment,
    spend_segments,
    with_quantile_side,
)
from metricloom.operators.reshape import explode_variants, fill_missing_keys
from metricloom.plans.inputs import read_observations
from metricloom.session import resolve_output_folder
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data

OFFER_ARMS = Arms("arm", "a", "b")


def _read_player_revenue(spark: SparkSession, data: Data) -> DataFrame:
    return OFFER_ARMS.rows(read_observations(spark, data, "promo")).withColumnRenamed(
        "metric_value", "revenue"
    )


def _relabel_arms(players: DataFrame) -> DataFrame:
    return players.withColumn(
        "arm",
        recode("arm", [(OFFER_ARMS.control, "control"), (OFFER_ARMS.test, "test")]),
    )


def promo_ab_report(
    spark: SparkSession,
    data: Data,
    *,
    replicates: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Compare the offers by bootstrapping payer conversion, revenue per user (ARPU) and revenue per payer (ARPPU).

    Writes the replicate means and differences to ``promo_replicates``.
    """
    metrics = {
        name: {"value": value} for name, value in revenue_metrics("revenue").items()
    }
    group_cols = ["metric"]
    values = explode_variants(_read_player_revenue(spark, data), "metric", metrics)
    observed, differences = bootstrap_difference(
        values, OFFER_ARMS, "value", group_cols, replicates=replicates, seed=seed
    )
    saved_replicates = overwrite_table(
        differences, resolve_output_folder(spark, output, "promo"), "promo_replicates"
    )
    summary = summarize_replicates(saved_replicates, group_cols, confidence=confidence)
    report = fill_missing_keys(
        join_group_summary(observed, summary, group_cols), "metric", metrics
    )
    return report.selectExpr(
        *group_cols,
        "mean_control",
        "mean_test",
        "mean_test - mean_control AS diff",
        *SUMMARY_COLUMNS,
    )


def promo_monetization(spark: SparkSession, data: Data) -> DataFrame:
    """Return users, payers, revenue, payer conversion, ARPU and ARPPU for each arm."""
    return summarize_monetization(
        _relabel_arms(_read_player_revenue(spark, data)), "revenue", ["arm"]
    )


def promo_spend_segments(
    spark: SparkSession, data: Data, *, whale: float = WHALE_REVENUE
) -> DataFrame:
    """Break down each arm's revenue by spend segment: non-payers, payers and whales."""
    return spend_segments(
        _relabel_arms(_read_player_revenue(spark, data)), "revenue", ["arm"], whale
    )


def promo_id_quantile_split(
    spark: SparkSession,
    data: Data,
    *,
    probability: float = 0.95,
    whale: float = WHALE_REVENUE,
) -> DataFrame:
    """Split the test arm at a user ID quantile to compare the newest users' spending with the rest."""
    test_users = _read_player_revenue(spark, data).filter(OFFER_ARMS.holds("test"))
    segments = spend_segments(
        with_quantile_side(test_users, "unit_id", probability),
        "revenue",
        ["side"],
        whale,
    )
    return segments.select(
        "side",
        "spend_segment",
        "users",
        col("user_share").alias("share"),
        "revenue_mean",
    )


def promo_revenue_histogram(
    spark: SparkSession, data: Data, *, bins: int = 10, whale: float = WHALE_REVENUE
) -> DataFrame:
    """Compute separate revenue histograms for payers and whales, using the same bins for both arms."""
    payers = (
        _read_player_revenue(spark, data)
        .filter("revenue > 0")
        .withColumn("spend_segment", spend_segment("revenue", whale))
    )
    counts = histogram(
        payers, "revenue", bins, ["arm"], range_by=["spend_segment"], closed="right"
    )
    return counts.withColumnRenamed("count", "users")
