"""Reshape DataFrames: union, explode, pivot, range expansion and pairwise combinations of levels."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from metricloom.functions.numeric import ColumnLike, as_column
from metricloom.operators.joins import (
    join_group_summary,
    collect_at_most,
    has_at_most,
    null_safe_join,
)
from metricloom.session import get_shuffle_parallelism
from metricloom.sources.tables import literal_table

RANGE_CHUNK_ROWS = 50_000
LEVELS_PER_LIST = 2_000
MAX_MATRIX_COLUMNS = 10_000


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_variants(
    df: DataFrame, name: str, variants: Mapping[str, Mapping[str, ColumnLike]]
) -> DataFrame:
    """Explode each row into one row per variant, adding the variant's columns and its label in the column ``name``.

    This replaces a loop over methods or scopes with a grouping key, so the input is read only once.
    """
    structs = [
        struct(
            lit(label).alias(name),
            *(as_column(value).alias(column) for column, value in columns.items()),
        )
        for label, columns in variants.items()
    ]
    replaced_columns = {name}.union(*variants.values())
    return df.select(
        *(column for column in df.columns if column not in replaced_columns),
        inline(array(*structs)),
    )


def explode_scopes(
    df: DataFrame, name: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into one row per scope whose condition it matches, labelled in the column ``name``."""
    variants = {
        label: {"_inside": condition} for label, condition in conditions.items()
    }
    return explode_variants(df, name, variants).filter("_inside").drop("_inside")


def explode_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot the dimension columns into one row per dimension, with its name and its value cast to string."""
    variants = {
        name: {"dimension_value": col(name).cast("string")} for name in dimensions
    }
    return explode_variants(df, "dimension", variants).drop(*dimensions)


def fill_missing_keys(
    df: DataFrame, on: str | Sequence[str], keys: Iterable
) -> DataFrame:
    """Left join ``keys`` to ``df``, which must have at most one row per key, so that missing keys get null values.

    Keys are tuples if ``on`` names several columns. ``df`` is broadcast because the key list bounds its size.
    """
    if isinstance(on, str):
        return fill_missing_keys(df, [on], ([key] for key in keys))
    keys_df = literal_table(df.sparkSession, keys, df.select(*on).schema)
    return keys_df.coalesce(1).join(broadcast(df), list(on), "left")


def expand_range(
    df: DataFrame, first: ColumnLike, last: ColumnLike, name: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Ranges are split into chunks and repartitioned before exploding, so a range of billions of values is
    distributed across many tasks.
    """
    first = as_column(first).cast("long")
    last = as_column(last).cast("long")
    chunks = df.filter(first <= last).withColumn(
        "_chunk", explode(sequence(first, last, lit(RANGE_CHUNK_ROWS)))
    )
    chunk_values = sequence(
        "_chunk", least(col("_chunk") + (RANGE_CHUNK_ROWS - 1), last)
    )
    repartitioned = chunks.repartition(
        get_shuffle_parallelism(df.sparkSession), "_chunk", last
    )
    return repartitioned.withColumn(name, explode(chunk_values)).drop("_chunk")


def expand_levels(
    df: DataFrame, levels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Cross join ``df`` with ``levels`` within each group, so that results can include empty combinations.

    ``levels`` should be cheap to read twice. If small, it is broadcast as one array per group. Otherwise it is
    hash bucketed into arrays of bounded size and joined with a shuffle.
    """
    levels_agg = collect_list(
        struct(*(name for name in levels.columns if name not in by))
    ).alias("_levels")
    if has_at_most(levels, LEVELS_PER_LIST):
        level_arrays = levels.groupBy(*by).agg(levels_agg)
        return join_group_summary(
            df, broadcast(level_arrays) if by else level_arrays, by
        ).select(*df.columns, inline("_levels"))
    num_buckets = (
        levels.groupBy(*by).count().agg(F.max("count")).first()[0] // LEVELS_PER_LIST
        + 1
    )
    level_arrays = levels.groupBy(
        *by, pmod(xxhash64(*levels.columns), lit(num_buckets)).alias("_list")
    ).agg(levels_agg)
    replicated = df.withColumn("_list", explode(sequence(lit(0), lit(num_buckets - 1))))
    return null_safe_join(replicated, level_arrays, [*by, "_list"]).select(
        *df.columns, inline("_levels")
    )


def level_pairs(
    levels: DataFrame, level: str, by: Sequence[str] = (), *, both_orders: bool = False
) -> DataFrame:
    """Self-join the summaries of a factor's levels (e.g. arms or coupon types) for pairwise comparison.

    ``levels`` must be materialized and have one row per level, never raw rows. The result has the structs ``first``
    and ``second``, with the smaller level first unless ``both_orders`` is set.
    """
    summary = struct(*(column for column in levels.columns if column not in by))
    first = col("first")[level]
    second = col("second")[level]
    left_df, right_df = (
        levels.select(*by, summary.alias(name)) for name in ("first", "second")
    )
    # Repartition before joining: the levels fit in a single task, but their pairs may not.
    repartitioned = left_df.repartition(
        get_shuffle_parallelism(levels.sparkSession), *by, first
    )
    return expand_levels(repartitioned, right_df, by).filter(
        first != second if both_orders else first < second
    )


def _unique_column_names(
    labels: Iterable[str], existing_names: Iterable[str]
) -> list[str]:
    """Convert labels to unique column names, appending underscores on collisions (case-insensitive, as in Spark)."""
    used_names = {"", *(name.lower() for name in existing_names)}
    column_names = []
    for candidate in labels:
        while candidate.lower() in used_names:
            candidate += "_"
        used_names.add(candidate.lower())
        column_names.append(candidate)
    return column_names


def pivot_to_matrix(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    value: str,
    *,
    levels: Sequence | None = None,
    prefix: str = "",
) -> DataFrame:
    """Pivot to wide format with one column per level of ``column``; missing combinations are null."""
    if levels is None:
        level_rows = collect_at_most(
            df.select(column).dropna().distinct(), MAX_MATRIX_COLUMNS, "matrix columns"
        )
        levels = sorted(row[0] for row in level_rows)
    column_names = _unique_column_names((f"{prefix}{level}" for level in levels), rows)
    if not column_names:
        return df.select(*rows).distinct()
    agg_exprs = [F.max(when(col(column) == level, col(value))) for level in levels]
    return df.groupBy(*rows).agg(
        *(expr.alias(name) for expr, name in zip(agg_exprs, column_names))
    )
