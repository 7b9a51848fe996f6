"""Data profiling: completeness checks, value counts and summary statistics."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    isnull,
    sqrt,
    struct,
    try_divide,
    when,
)

from metricloom.functions.aggregates import mean, sample_variance
from metricloom.functions.numeric import is_finite, or_zero
from metricloom.operators.joins import join_group_summary
from metricloom.operators.ordering import QUARTILES, quantiles
from metricloom.operators.reshape import stack, fill_missing_keys
from metricloom.session import materialize
from metricloom.sources.tables import literal_table

_FLOAT_TYPES = ("float", "double")


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate matching rows with no null, NaN or infinity in ``columns`` (default: all columns)."""
    dtypes = dict(df.dtypes)
    checks = (
        is_finite(name) if dtypes[name] in _FLOAT_TYPES else col(name).isNotNull()
        for name in columns or dtypes
    )
    return reduce(and_, checks)


def filter_complete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any of ``columns`` (default: all columns)."""
    return df.filter(is_complete(df, columns))


def _column_value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each ``value`` per column. The columns must share a data type."""
    return (
        df.unpivot(list(by), list(columns), "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .count()
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count, missing (null or NaN) count and exact non-missing distinct count.

    Columns of the same type are aggregated together, so each is read once and values keep their compact native type.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)

    def count_values(dtype: str) -> DataFrame:
        is_missing = (
            isnull("value") | isnan("value")
            if dtype in _FLOAT_TYPES
            else isnull("value")
        )
        return _column_value_counts(df, columns_by_type[dtype]).select(
            "column_name", "count", is_missing.alias("is_missing")
        )

    stats = (
        stack(map(count_values, columns_by_type))
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("is_missing"), col("count"))).alias("missing"),
            count_if(~col("is_missing")).alias("distinct_values"),
        )
    )
    column_types = literal_table(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return column_types.join(stats, "column_name", "left").fillna(0)


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each non-null value and its ``share`` of the group."""
    counts = df.filter(col(column).isNotNull()).groupBy(*by, column).count()
    return with_shares(counts, {"share": "count"}, by)


def with_shares(
    df: DataFrame, shares: dict[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a column for each (name, measure) in ``shares``, holding the measure divided by its group total."""
    df = materialize(df)
    totals = df.groupBy(*by).agg(
        *(F.sum(measure).alias(name) for name, measure in shares.items())
    )
    return join_group_summary(df, totals, by).withColumns(
        {name: try_divide(measure, name) for name, measure in shares.items()}
    )


def describe_numeric(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of the finite values."""
    values = df.filter(is_finite(value)).select(
        *by, col(value).cast("double").alias("_value")
    )
    agg_exprs = [
        mean("_value").alias("mean"),
        sqrt(sample_variance("_value")).alias("std"),
        F.min("_value").alias("minimum"),
        F.max("_value").alias("maximum"),
    ]
    stats = quantiles(values, "_value", QUARTILES, by, also=agg_exprs)
    return stats.select(*by, "n", "mean", "std", "minimum", *QUARTILES, "maximum")


def describe_categorical(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each string column's non-null count, distinct count and mode (the smallest value on ties)."""
    mode = F.min(struct((-col("count")).alias("rarity"), "value"))
    stats = (
        _column_value_counts(df, columns, by)
        .filter(col("value").isNotNull())
        .groupBy(*by, "column_name")
        .agg(
            F.sum("count").alias("n"),
            count("*").alias("distinct_values"),
            mode.alias("top"),
        )
    )
    if not by:
        stats = fill_missing_keys(stats, "column_name", columns)
    return stats.select(
        *by,
        "column_name",
        or_zero("n").alias("n"),
        or_zero("distinct_values").alias("distinct_values"),
        col("top.value").alias("top_value"),
        (-col("top.rarity")).alias("top_count"),
        (-col("top.rarity") / col("n")).alias("top_share"),
    )
