"""Statistics for distribution plots: histograms, kernel densities, box plots and confidence intervals."""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from metricloom.functions.aggregates import sample_variance
from metricloom.functions.numeric import ColumnLike, as_column, is_finite, or_zero
from metricloom.operators.joins import join_group_summary_adaptive
from metricloom.operators.ordering import QUARTILES, quantiles
from metricloom.session import materialize

# Floating-point tolerance: a value within this fraction of a bin width from an edge is treated as on the edge.
_EDGE_PRECISION = 1e-12


def bin_number(
    value: ColumnLike,
    low: ColumnLike,
    high: ColumnLike,
    bins: int,
    closed: str = "left",
) -> Column:
    """Return a value's 1-based bin index among equal-width bins from ``low`` to ``high``.

    Bins are closed on the 'left' or 'right', and both range endpoints are included. A zero-width range maps to bin 1.
    """
    if closed not in ("left", "right"):
        raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")
    value = as_column(value)
    low = as_column(low)
    high = as_column(high)
    position = try_divide((value - low) * bins, high - low)
    bin_idx = (
        floor(position + _EDGE_PRECISION) + 1
        if closed == "left"
        else ceil(position - _EDGE_PRECISION)
    )
    return when(
        value.isNotNull(), least(greatest(bin_idx, lit(1)), lit(bins)).cast("int")
    )


def with_bin(
    df: DataFrame,
    value: str,
    bins: int,
    *,
    range_by: Sequence[str] = (),
    closed: str = "left",
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Add each row's ``bin`` and the bounds of the binned range, ``range_low`` and ``range_high``.

    The range is ``bounds`` if given, otherwise the minimum and maximum of each ``range_by`` group.
    """
    if bounds:
        df_with_range = df.withColumns(
            {"range_low": lit(float(bounds[0])), "range_high": lit(float(bounds[1]))}
        )
    else:
        group_ranges = df.groupBy(*range_by).agg(
            F.min(value).alias("range_low"), F.max(value).alias("range_high")
        )
        df_with_range = join_group_summary_adaptive(df, group_ranges, range_by)
    return df_with_range.withColumn(
        "bin", bin_number(value, "range_low", "range_high", bins, closed)
    )


def histogram(
    df: DataFrame,
    value: str,
    bins: int,
    by: Sequence[str] = (),
    *,
    range_by: Sequence[str] = (),
    closed: str = "left",
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Return the edges and ``count`` of every ``bin`` per group. Groups with the same ``range_by`` key share edges."""
    keys = [*range_by, *by]
    values = df.filter(col(value).between(*bounds) if bounds else is_finite(value))
    values = values.select(*keys, col(value).cast("double").alias("_value"))
    binned = with_bin(
        values, "_value", bins, range_by=range_by, closed=closed, bounds=bounds
    )
    low = col("range_low")
    high = col("range_high")
    bin_idx = col("bin")
    return (
        binned.groupBy(*keys, low, high, bin_idx)
        .count()
        .groupBy(*keys, low, high)
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .select(
            *keys,
            "bin",
            (low + (high - low) * (bin_idx - 1) / bins).alias("bin_low"),
            when(bin_idx == bins, high)
            .otherwise(low + (high - low) * bin_idx / bins)
            .alias("bin_high"),
            or_zero(try_element_at("counts", bin_idx)).alias("count"),
        )
    )


def density(
    df: DataFrame,
    value: str,
    low: float,
    high: float,
    steps: int = 100,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a Gaussian kernel density estimate with Scott's bandwidth, on a grid from ``low`` to ``high``.

    Duplicate values share one weighted kernel. Groups with fewer than two distinct values are dropped.
    """
    values = materialize(
        df.filter(is_finite(value)).select(*by, col(value).alias("_value"))
    )
    bandwidth = sqrt(sample_variance("_value")) * F.pow(count("*"), -0.2)
    group_stats = values.groupBy(*by).agg(
        count("*").alias("n"), bandwidth.alias("bandwidth")
    )
    x = low + (high - low) * col("grid_point") / steps
    z = (x - col("_value")) / col("bandwidth")
    kde = F.sum(
        col("count") / col("n") * exp(-z * z / 2) / col("bandwidth")
    ) / math.sqrt(2 * math.pi)
    return (
        join_group_summary_adaptive(
            values.groupBy(*by, "_value").count(), group_stats, by
        )
        .filter(col("bandwidth") > 0)
        .withColumn("grid_point", explode(sequence(lit(0), lit(steps))))
        .groupBy(*by, "grid_point")
        .agg(F.max("bandwidth").alias("bandwidth"), kde.alias("density"))
        .select(*by, "grid_point", x.alias("x"), "bandwidth", "density")
    )


def box_stats(
    df: DataFrame, value: str, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return quartiles, whiskers within ``iqr_multiplier`` interquartile ranges of the box, and outlier counts."""
    values = df.filter(is_finite(value)).select(
        *by, col(value).cast("double").alias("_value")
    )
    value_col = col("_value")
    q25 = col("q25")
    q75 = col("q75")
    is_low_outlier = value_col < q25 - iqr_multiplier * (q75 - q25)
    is_high_outlier = value_col > q75 + iqr_multiplier * (q75 - q25)
    return (
        join_group_summary_adaptive(
            values, quantiles(values, "_value", QUARTILES, by), by
        )
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            *(F.max(quartile).alias(quartile) for quartile in QUARTILES),
            F.min(when(~is_low_outlier, value_col)).alias("whisker_low"),
            F.max(when(~is_high_outlier, value_col)).alias("whisker_high"),
            count_if(is_low_outlier).alias("outliers_low"),
            count_if(is_high_outlier).alias("outliers_high"),
        )
    )


def with_mean_interval(summary: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Add the normal confidence interval (``ci_low``, ``ci_high``) to rows with ``n``, ``mean`` and ``std``."""
    z_critical = round(NormalDist().inv_cdf((1 + confidence) / 2), 6)
    margin_of_error = z_critical * col("std") / sqrt("n")
    return summary.withColumns(
        {
            "ci_low": col("mean") - margin_of_error,
            "ci_high": col("mean") + margin_of_error,
        }
    )
