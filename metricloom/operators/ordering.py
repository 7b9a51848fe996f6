"""Exact ranks and quantiles for groups of any size.

A window or an exact ``percentile`` processes each group in a single task. This module range-partitions each
group by its sort order instead, and combines only the per-partition totals.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from metricloom.functions.numeric import or_zero
from metricloom.operators.joins import (
    join_group_summary,
    broadcast_if_small,
    has_at_most,
)
from metricloom.session import materialize, pieces

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# Up to this many rows, Spark's built-in exact percentile is safe.
SMALL_TABLE_ROWS = 250_000

# The sketch's rank error is at most n / SKETCH_ACCURACY. In groups of NARROWING_ROWS or more, a band three
# times as wide therefore contains both values needed to interpolate the exact quantile.
SKETCH_ACCURACY = 2_000
NARROWING_ROWS = 50 * SKETCH_ACCURACY
_QUANTILE_MARGIN = 3 / SKETCH_ACCURACY


def _slice_offsets(
    partitioned: DataFrame, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return one row per group and partition, with the total weight of preceding partitions and of the group."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned.groupBy(*by, "_slice").agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    return partition_totals.select(
        *by,
        "_slice",
        lit(True).alias("_opening"),
        *(
            or_zero(F.sum(weight).over(preceding_window)).alias(weight)
            for weight in weights
        ),
        *(
            F.sum(weight).over(group_window).alias(f"{weight}_total")
            for weight in weights
        ),
    )


def running_totals(
    df: DataFrame, order: Sequence[str], weights: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total`` for each weight.

    ``order`` must be unique within each group, as it is after aggregating to value counts.
    """
    materialized = materialize(df)
    partition_window = Window.partitionBy(*by, "_slice")
    if pieces(materialized) == 1:
        rows = materialized.withColumns(
            {"_slice": spark_partition_id(), "_opening": lit(None).cast("boolean")}
        )
        totals = {
            f"{weight}_total": F.sum(weight).over(partition_window)
            for weight in weights
        }
    else:
        partitioned = materialize(
            materialized.repartitionByRange(*by, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
        # Prepend an offset row to each group's partition to avoid a join.
        with_offsets = partitioned.unionByName(
            _slice_offsets(partitioned, weights, by), allowMissingColumns=True
        )
        rows = with_offsets.repartitionById(pieces(partitioned), "_slice")
        totals = {
            f"{weight}_total": F.max(f"{weight}_total").over(partition_window)
            for weight in weights
        }
    preceding_window = partition_window.orderBy(
        col("_opening").isNull(), *order
    ).rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = {
        f"{weight}_before": or_zero(F.sum(weight).over(preceding_window))
        for weight in weights
    }
    return (
        rows.withColumns(prefix_sums | totals)
        .filter(col("_opening").isNull())
        .drop("_slice", "_opening")
    )


def _is_integer(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, IntegralType)


def ranked_quantile(value: Column, probability: float, weight: str = "count") -> Column:
    """Return an aggregate expression for an interpolated quantile over the ``running_totals`` of a weight."""
    numerator, denominator = (
        Fraction(probability).limit_denominator(1_000_000).as_integer_ratio()
    )
    # Scale positions by the denominator so that they are compared as integers.
    position = expr(f"({weight}_total - 1) * {numerator}")
    start = expr(f"IF({weight} > 0, {weight}_before * {denominator}, NULL)")
    lower = F.max(when(start <= position, value))
    upper = F.max(when(start < position + denominator, value))
    return lower + (upper - lower) * F.max(position % denominator) / denominator


def quantiles_from_counts(
    counts: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles from one row per value and its ``count``.

    Integer values are interpolated as decimals, so that even ids beyond 2^53 stay exact.
    """
    typed_value = col(value).cast(
        "decimal(20,0)" if _is_integer(counts, value) else "double"
    )
    quantile_exprs = (
        ranked_quantile(typed_value, probability).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        running_totals(counts, [value], ["count"], by).groupBy(*by).agg(*quantile_exprs)
    )


def _compress_value_counts(
    df: DataFrame, value: str, bands: DataFrame, num_bands: int, by: Sequence[str]
) -> DataFrame:
    """Count values, collapsing each range outside the bands into one row to reduce the shuffle size."""
    double_value = col(value).cast("double")
    bounds = [
        (col("_edges")[2 * band], col("_edges")[2 * band + 1])
        for band in range(num_bands)
    ]
    in_any_band = reduce(
        or_,
        (double_value.between(low, high) for low, high in bounds),
        col("_edges").isNull(),
    )
    range_index = reduce(add, ((double_value > high).cast("int") for _, high in bounds))
    return (
        join_group_summary(df, broadcast_if_small(bands) if by else bands, by)
        .groupBy(
            *by,
            range_index.alias("_stretch"),
            when(in_any_band, col(value)).alias("_kept"),
        )
        .agg(F.min(value).alias(value), count("*").alias("count"))
        .drop("_stretch", "_kept")
    )


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's non-null count ``n`` and its exact, linearly interpolated quantiles.

    The first pass estimates a narrow band around every quantile and computes the aggregates in ``also``.
    The second pass counts values; in large groups only those inside the bands are ranked individually.
    """
    non_null = df.filter(col(value).isNotNull())
    aggregates = [count("*").alias("n"), *also]
    if not _is_integer(df, value) and has_at_most(non_null, SMALL_TABLE_ROWS):
        exact = percentile(value, list(probabilities.values()))
        return non_null.groupBy(*by).agg(
            *(exact[i].alias(name) for i, name in enumerate(probabilities)), *aggregates
        )
    bounds = [
        min(1.0, max(0.0, p + shift))
        for p in probabilities.values()
        for shift in (-_QUANTILE_MARGIN, _QUANTILE_MARGIN)
    ]
    sketch = percentile_approx(col(value).cast("double"), bounds, SKETCH_ACCURACY)
    group_stats = materialize(
        non_null.groupBy(*by).agg(sketch.alias("_edges"), *aggregates)
    )
    bands = group_stats.filter(col("n") >= NARROWING_ROWS).select(*by, "_edges")
    counts = _compress_value_counts(
        non_null.select(*by, value), value, bands, len(probabilities), by
    )
    return join_group_summary(
        quantiles_from_counts(counts, value, probabilities, by),
        group_stats.drop("_edges"),
        by,
    )


def approximate_quantiles(
    df: DataFrame,
    value: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 4_000,
) -> DataFrame:
    """Estimate a quantile per group and ``pct`` in a single pass, without sorting.

    Each estimate is one of the group's ``n`` values, with a rank error of at most n / accuracy.
    """
    sketch = percentile_approx(value, [percent / 100 for percent in percents], accuracy)
    group_stats = df.groupBy(*by).agg(count(value).alias("n"), sketch.alias("estimate"))
    return (
        group_stats.withColumn("pct", array(*map(lit, percents)))
        .select(*by, "n", inline(arrays_zip("pct", "estimate")))
        .select(*by, "pct", "n", "estimate")
    )


def top_k(df: DataFrame, measure: str, tie_breaks: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, ranked in ``place``. Ties are broken by ascending keys, nulls last."""
    sort_keys = [-col(measure)]
    for name in tie_breaks:
        sort_keys += [col(name).isNull(), col(name)]
    entry = struct(struct(*sort_keys).alias("order"), struct(*df.columns).alias("row"))
    top_rows = df.filter(col(measure).isNotNull()).orderBy(*sort_keys).limit(k)
    return (
        top_rows.agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries.row").alias("index", "row"))
        .select((col("index") + 1).alias("place"), "row.*")
    )
