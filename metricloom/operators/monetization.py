"""Monetization metrics: user spend, advertising costs and coupon redemption."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    try_divide,
    when,
)

from metricloom.functions.aggregates import mean
from metricloom.functions.numeric import ColumnLike, as_column, finite, rounded_percent
from metricloom.operators.joins import join_group_summary, join_group_summary_adaptive
from metricloom.operators.ordering import quantiles, quantiles_from_counts
from metricloom.operators.profiling import with_shares
from metricloom.operators.reshape import level_pairs
from metricloom.session import materialize

WHALE_REVENUE = 37_000.0


def spend_segment(
    revenue: ColumnLike, whale_threshold: float = WHALE_REVENUE
) -> Column:
    """Classify revenue as 'whale' at or above the threshold, 'paying' above 0, and 'not paying' otherwise."""
    revenue = as_column(revenue)
    return (
        when(revenue >= whale_threshold, "whale")
        .when(revenue > 0, "paying")
        .otherwise("not paying")
    )


def spend_segments(
    users: DataFrame,
    revenue: str,
    by: Sequence[str] = (),
    whale_threshold: float = WHALE_REVENUE,
) -> DataFrame:
    """Aggregate users and revenue per spend segment, including each one's share of the group total."""
    segments = users.groupBy(
        *by, spend_segment(revenue, whale_threshold).alias("spend_segment")
    ).agg(
        count("*").alias("users"),
        F.sum(revenue).alias("revenue_sum"),
        mean(revenue).alias("revenue_mean"),
    )
    return with_shares(
        segments, {"user_share": "users", "revenue_share": "revenue_sum"}, by
    )


def revenue_metrics(revenue: ColumnLike) -> dict[str, Column]:
    """Return per-user expressions whose means are the percentage of paying users, ARPU and ARPPU."""
    revenue = as_column(revenue)
    return {
        "paying_pct": (revenue > 0).cast("double") * 100,
        "arpu": revenue,
        "arppu": when(revenue > 0, revenue),
    }


def summarize_monetization(
    users: DataFrame, revenue: str, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate users, payers, revenue and the three ``revenue_metrics`` per group."""
    return users.groupBy(*by).agg(
        count(revenue).alias("users"),
        count_if(col(revenue) > 0).alias("payers"),
        F.sum(revenue).alias("revenue"),
        *(mean(expr).alias(name) for name, expr in revenue_metrics(revenue).items()),
    )


def with_quantile_side(
    df: DataFrame, column: str, probability: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``side``: 'upper' at or above the exact quantile (truncated to an integer), and 'lower' otherwise."""
    truncated_cutoff = (col("_cut") - col("_cut") % 1).cast(df.schema[column].dataType)
    cutoffs = quantiles(df, column, {"_cut": probability}, by).select(
        *by, truncated_cutoff.alias("_cut")
    )
    side = when(col(column) >= col("_cut"), "upper").otherwise("lower")
    return (
        join_group_summary_adaptive(df, cutoffs, by)
        .withColumn("side", side)
        .drop("_cut")
    )


def ad_ratios() -> dict[str, Column]:
    """Return expressions for an ad's click-through rate, cost per click and conversion percentage."""
    return {
        "ctr": try_divide("ad_clicks", "impressions"),
        "cpc": try_divide(finite("spent"), "ad_clicks"),
        "conversion_pct": rounded_percent("approved_conversion", "ad_clicks"),
    }


def count_uses_by_delay(coupons: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the redemption ``count`` per group and number of ``days`` from issue to redemption."""
    delays = coupons.withColumn("days", datediff("use_dt", "receive_dt"))
    return delays.filter(col("days").isNotNull()).groupBy(*by, "days").count()


def summarize_redemption(
    coupons: DataFrame, delay_counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return coupons issued and used, percent redeemed and median delay (from ``count_uses_by_delay``) per group."""
    totals = coupons.groupBy(*by).agg(
        count_distinct("card_id").alias("issued"), count("use_dt").alias("used")
    )
    return join_group_summary(
        totals, quantiles_from_counts(delay_counts, "days", {"median": 0.5}, by), by
    ).select(
        *totals.columns,
        rounded_percent("used", "issued").alias("rate_pct"),
        bround("median").cast("long").alias("median_days"),
    )


def pairwise_percentages(
    summary: DataFrame, level: str, base: str, measures: dict[str, str]
) -> DataFrame:
    """For each ordered pair of levels, express the first level's ``measures`` as percentages of the ``base``'s."""
    first, second = col("first"), col("second")
    return level_pairs(materialize(summary), level, both_orders=True).select(
        first[level].alias(level),
        second[level].alias(base),
        *(
            try_divide(100.0 * first[measure], second[measure]).alias(name)
            for name, measure in measures.items()
        ),
    )
