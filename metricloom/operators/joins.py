"""Skew-tolerant joins, and the size checks that guard every broadcast and collect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, octet_length, struct, to_json

from metricloom.session import even_parts, materialize, get_shuffle_parallelism

BROADCAST_BYTES = 16 * 2**20

# Approximate row count at which a key is joined separately. Sampling affects only the plan, not the result.
HOT_KEY_ROWS = 200_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 1_000

# A log row takes about ten times as much space in a hash table or sort as it does on disk.
STORED_BYTES_PER_TASK = 8 * 2**20
_MAX_PARTITIONS = 8_192


class TooManyRows(ValueError):
    """Raised when a table of model metadata (levels, terms, days) exceeds its row limit."""


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``TooManyRows`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRows(f"There are more than {limit:,} {description}.")
    return rows


def has_at_most(df: DataFrame, rows: int) -> bool:
    """Return whether the row count is at most ``rows``, without fully scanning a large table."""
    return not df.select().offset(rows).take(1)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's measured size is small enough to broadcast."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def estimate_shuffle_partitions(source: DataFrame) -> int:
    """Estimate the partition count that keeps tasks uniformly small in a high-cardinality aggregation of ``source``.

    By default Spark coalesces partitions by compressed size, so per-task state reaches gigabytes as the input grows.
    """
    spark = source.sparkSession
    size_bytes = int(source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    # Spark reports a huge default when the size is unknown; the threshold allows for column pruning scaling it down.
    if size_bytes >= 2**56:
        return get_shuffle_parallelism(spark)
    num_partitions = even_parts(
        spark, size_bytes, STORED_BYTES_PER_TASK / 16, STORED_BYTES_PER_TASK
    )
    return min(num_partitions, max(get_shuffle_parallelism(spark), _MAX_PARTITIONS))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it ``is_broadcastable``; otherwise joins shuffle as usual."""
    return broadcast(df) if is_broadcastable(df) else df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that treats null keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``summary``, which has one row per group, to every row of that group.

    Unlike a window function, this never requires a whole group in one task. Without ``by``, the single
    summary row is added through a scalar subquery.
    """
    if by:
        return null_safe_join(df, summary, by, "left")
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return df.withColumn("_summary", summary_struct).select(*df.columns, "_summary.*")


def join_group_summary_adaptive(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply ``join_group_summary``, broadcasting the summary if it is small to avoid shuffling a large ``df``."""
    return join_group_summary(
        df, broadcast_if_small(materialize(summary)) if by else summary, by
    )


def skew_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join a possibly skewed fact table to a dimension with a unique ``key``.

    Facts with the hottest keys avoid a shuffle by joining to their broadcast dimension rows,
    at most one per hot key. All other facts use a regular join.
    """
    sampled_keys = (
        facts.select(key)
        .sample(min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS), seed=0)
        .dropna()
    )
    hot_key_counts = (
        sampled_keys.groupBy(key)
        .count()
        .filter(col("count") >= _SAMPLED_ROWS_PER_HOT_KEY)
    )
    hot_keys = [
        row[key] for row in hot_key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]
    if not hot_keys:
        return facts.join(dimension, key, how)
    is_hot = col(key).isin(hot_keys) | col(key).isNull()
    hot_joined = facts.filter(is_hot).join(
        broadcast(dimension.filter(is_hot)), key, how
    )
    return facts.filter(~is_hot).join(dimension, key, how).unionByName(hot_joined)
