"""Exact-size random sampling per group, deterministic for a given seed and dataset regardless of row order.

Rows in each group are ordered by a content hash, and a draw is a position in that ordering. The first pass
counts rows per hash bucket to locate the draws, and the second pass processes only the sampled buckets.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from metricloom.functions.numeric import or_zero
from metricloom.operators.joins import broadcast_if_small, null_safe_join
from metricloom.operators.reshape import stack
from metricloom.session import materialize

MODES = ("without", "with")
BUCKETS_PER_DRAW = 16


def _assign_draws_to_buckets(
    bucket_counts: DataFrame,
    size: int,
    modes: Sequence[str],
    seed: int,
    by: Sequence[str],
) -> DataFrame:
    """Use each group's bucket counts to assign every ``draw`` a ``_bucket`` and a ``_position`` within it."""

    def sample_positions(counts):
        counts = counts.sort_by("_bucket")
        bucket_sizes = counts["count"].to_numpy()
        offsets = bucket_sizes.cumsum() - bucket_sizes
        total = bucket_sizes.sum()
        samples = []
        for mode in modes:
            rng = np.random.default_rng(
                [counts["_stream"][0].as_py() % 2**64, MODES.index(mode)]
            )
            positions = rng.choice(
                total,
                size if mode == "with" else min(size, total),
                replace=mode == "with",
            )
            bucket_idx = offsets.searchsorted(positions, side="right") - 1
            sample = {name: counts[name].take(bucket_idx) for name in (*by, "_bucket")}
            draw_ids = np.arange(1, len(bucket_idx) + 1, dtype=np.int32)
            sample |= {
                "mode": pa.repeat(mode, len(bucket_idx)),
                "draw": draw_ids,
                "_position": positions - offsets[bucket_idx],
            }
            samples.append(pa.table(sample))
        return pa.concat_tables(samples)

    draw_schema = StructType.fromDDL(
        "_bucket bigint, mode string, draw int, _position bigint"
    )
    seeded = bucket_counts.withColumn("_stream", xxhash64(lit(seed), *by))
    return seeded.groupBy(*by).applyInArrow(
        sample_positions, StructType([*bucket_counts.select(*by).schema, *draw_schema])
    )


def _match_draws_to_rows(
    draws: DataFrame, row_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match each draw to the ``_row`` whose ``count`` duplicates span its position, using a union and forward fill."""
    bucket_window = Window.partitionBy(*keys)
    is_draw = col("draw").isNotNull()
    row_offset = or_zero(
        F.sum("count").over(
            bucket_window.orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    fill_window = bucket_window.orderBy("_position", is_draw).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        stack([row_counts, draws])
        .withColumn("_position", coalesce("_position", row_offset))
        .withColumn("_row", last("_row", ignorenulls=True).over(fill_window))
        .filter(is_draw)
    )


def sample_rows(
    df: DataFrame,
    size: int,
    by: Sequence[str] = (),
    *,
    modes: Sequence[str] = ("without",),
    seed: int = 0,
) -> DataFrame:
    """Sample ``size`` rows from each group, 'without' or 'with' replacement (``mode``), numbered by ``draw``.

    Each row, duplicates included, is equally likely. Without replacement, a smaller group is returned in full.
    """
    if size < 1 or not modes or not set(modes) <= set(MODES):
        raise ValueError(
            f"A sample needs a size of at least 1 and modes among {MODES}."
        )
    value_cols = [name for name in df.columns if name not in by]
    keys = [*by, "_bucket"]
    bucketed = df.withColumn(
        "_bucket", pmod(xxhash64(lit(seed), *value_cols), lit(size * BUCKETS_PER_DRAW))
    )
    draws = materialize(
        _assign_draws_to_buckets(bucketed.groupBy(*keys).count(), size, modes, seed, by)
    )
    row_counts = (
        null_safe_join(
            bucketed, broadcast_if_small(draws.select(*keys)), keys, "left_semi"
        )
        .groupBy(*keys, *value_cols)
        .count()
        .select(*keys, struct(*value_cols).alias("_row"), "count")
    )
    return _match_draws_to_rows(draws, row_counts, keys).select(
        "mode", *by, "draw", "_row.*"
    )
