"""Bootstrap the median of differences between paired draws from two arms, without generating the draws.

A replicate's differences are i.i.d. draws from the distribution of a random test value minus a random control
value. Their median is that distribution's quantile at the middle order statistic of an equally large uniform
sample, which follows a beta distribution. Each replicate therefore costs one beta draw and one quantile lookup.
Quantiles are found by evaluating the CDF of the differences at a few probe values at a time. This uses binary
searches between sorted blocks of values, and only block pairs near the search range need to be joined.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from metricloom.operators.arms import SIDES
from metricloom.operators.joins import collect_at_most
from metricloom.operators.reshape import stack
from metricloom.session import (
    materialize,
    pickle_module_by_value,
    get_shuffle_parallelism,
)
from metricloom.sources.tables import literal_table

pickle_module_by_value(__name__)

# Distinct values per block. Raised to 4 * sqrt(distinct count) if that is larger, to limit the number of blocks.
LEAST_BLOCK_CELLS = 8_192
MOST_BLOCKS = 500_000

# Groups are searched in batches, each holding about this many replicates, probes and block summaries.
FIGURES_PER_TURN = 200_000

# A quantile has converged once its rank is known to within this fraction of the replicates' standard deviation.
_RESOLUTION = 0.04
_MAX_PROBES_PER_GAP = 256


class PairwiseDifferences:
    """All pairwise differences between two ascending, weighted arrays, without materializing them."""

    def __init__(
        self,
        test: np.ndarray,
        test_shares: np.ndarray,
        control: np.ndarray,
        control_shares: np.ndarray,
    ):
        self.test = test
        self.test_shares = test_shares
        self.control = control
        self.test_before = np.append(0.0, test_shares.cumsum())
        self.control_from = np.append(control_shares[::-1].cumsum()[::-1], 0.0)
        self.padded = np.concatenate(([-np.inf], control, [np.inf]))

    def up_to(self, limit: float) -> tuple[float, float, float]:
        """Return the share of differences <= ``limit``, the largest of them, and the smallest difference above it."""
        shifted = self.test - limit
        # Outside this range, a shifted test value has all control values on one side.
        start, end = shifted.searchsorted(self.control[[0, -1]], "right")
        overlap = slice(max(start - 1, 0), end + 1)
        test = self.test[overlap]
        split_indices = self.control.searchsorted(shifted[overlap])
        share = (
            self.test_before[overlap.start] * self.control_from[0]
            + self.test_shares[overlap] @ self.control_from[split_indices]
        )
        return (
            share,
            (test - self.padded[split_indices + 1]).max(),
            (test - self.padded[split_indices]).min(),
        )

    def bracket(self, share: float) -> tuple[float, float]:
        """Find tight lower and upper bounds on the quantile at ``share`` by bisection."""
        low = self.test[0] - self.control[-1]
        high = self.test[-1] - self.control[0]
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (
                (low, middle) if self.up_to(middle)[0] >= share else (middle, high)
            )
        return low, high


class _QuantileSearch:
    """Iteratively refines the target quantiles for one group's replicates. Holds only block-level summaries."""

    def __init__(self, block_stats: Sequence[Row], stream: int, replicates: int):
        num_draws = max(block_stats[0].control_total, block_stats[0].test_total)
        rng = np.random.default_rng(stream % 2**64)
        median_rank = (num_draws + 1) // 2
        lower = rng.beta(median_rank, num_draws + 1 - median_rank, replicates)
        upper = (
            lower
            if num_draws % 2
            else lower + (1 - lower) * rng.beta(1, num_draws - median_rank, replicates)
        )
        self.wanted = np.concatenate((lower, upper))
        self.tolerance = _RESOLUTION / (2 * math.sqrt(num_draws))
        self._plan(sorted(block_stats, key=lambda row: row.block))

    def _plan(self, block_stats: Sequence[Row]) -> None:
        """Bracket the target quantiles, and list the block pairs with differences inside the bracket."""
        (t_id, t_low, t_high, t_share), (c_id, c_low, c_high, c_share) = (
            np.array(
                [
                    (row.block, row.low, row.high, row[side])
                    for row in block_stats
                    if row[side] > 0
                ]
            ).T
            for side in ("test", "control")
        )
        min_diffs = PairwiseDifferences(t_low, t_share, c_high, c_share)
        max_diffs = PairwiseDifferences(t_high, t_share, c_low, c_share)
        low = min_diffs.bracket(self.wanted.min())[0]
        high = max_diffs.bracket(self.wanted.max())[1]
        # Include one extra block on each side to allow for rounding errors at the boundaries.
        starts = np.maximum(c_high.searchsorted(t_low - high) - 1, 0)
        ends = np.minimum(c_low.searchsorted(t_high - low, side="right") + 1, len(c_id))
        self.block_pairs = [
            (int(t), int(c))
            for t, start, end in zip(t_id, starts, ends)
            for c in c_id[start:end]
        ]
        self.share_below = t_share @ min_diffs.control_from[ends]
        self.low, self.high = np.full_like(self.wanted, low), np.full_like(
            self.wanted, high
        )
        self.share_low, self.share_high = np.zeros_like(self.wanted), np.ones_like(
            self.wanted
        )
        self.stalled = False

    def probes(self) -> np.ndarray:
        """Return probe values that subdivide the intervals whose quantiles have not converged yet."""
        share = self.share_high - self.share_low
        is_unconverged = (share > self.tolerance) & (
            self.high - self.low > 1e-9 * np.abs(self.high)
        )
        if self.stalled or not is_unconverged.any():
            return np.empty(0)
        intervals = np.unique(
            np.column_stack((self.low, self.high, share))[is_unconverged], axis=0
        )
        counts = np.minimum(
            np.ceil(2 * intervals[:, 2] / self.tolerance), _MAX_PROBES_PER_GAP
        ).astype(int)
        return np.unique(
            np.concatenate(
                [
                    np.linspace(low, high, n + 1)
                    for (low, high, _), n in zip(intervals, counts)
                ]
            )
        )

    def narrow(self, probe_results: Sequence[Row]) -> None:
        """Tighten the bounds using each probe's cumulative share and the nearest differences on either side."""
        share, nearest_below, nearest_above = np.array(
            [(row.share, row.at_most, row.beyond) for row in sorted(probe_results)]
        ).T
        share = np.maximum.accumulate(share + self.share_below)
        probe_indices = share.searchsorted(self.wanted)
        low = np.maximum(self.low, np.append(-np.inf, nearest_above)[probe_indices])
        high = np.minimum(self.high, np.append(nearest_below, np.inf)[probe_indices])
        self.stalled = np.array_equal(low, self.low) and np.array_equal(high, self.high)
        self.low, self.high = low, high
        self.share_low = np.maximum(
            self.share_low, np.append(0.0, share)[probe_indices]
        )
        self.share_high = np.minimum(
            self.share_high, np.append(share, 1.0)[probe_indices]
        )

    def medians(self) -> list[float]:
        """Return each replicate's median, the mean of its two middle differences."""
        is_nearer_low = self.wanted - self.share_low < self.share_high - self.wanted
        return (
            np.where(is_nearer_low, self.low, self.high)
            .reshape(2, -1)
            .mean(axis=0)
            .tolist()
        )


def _build_sorted_blocks(
    value_counts: DataFrame, value: str, seed: int, by: Sequence[str]
) -> DataFrame:
    """Pack value counts into sorted blocks, normalising each arm's counts by the arm's total."""
    block_size = greatest(lit(LEAST_BLOCK_CELLS), ceil(4 * sqrt("cell_total")))
    return (
        value_counts.filter("control_total > 0 AND test_total > 0")
        .withColumns({side: col(side) / col(f"{side}_total") for side in SIDES})
        .groupBy(
            *by,
            "control_total",
            "test_total",
            floor(col("cell_before") / block_size).alias("block"),
        )
        .agg(
            sort_array(collect_list(struct(col(value).alias("value"), *SIDES))).alias(
                "cells"
            ),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            *(F.sum(side).alias(side) for side in SIDES),
        )
        .withColumn("stream", xxhash64(lit(seed), *by, *map(isnull, by)))
    )


def _join_block_pairs(
    blocks: DataFrame, searches: dict[int, _QuantileSearch]
) -> DataFrame:
    """Return one row per block pair required by a search, with the values and shares of both blocks."""
    pair_keys = (
        (stream, *pair)
        for stream, search in searches.items()
        for pair in search.block_pairs
    )
    block_pairs = literal_table(
        blocks.sparkSession,
        pair_keys,
        "stream bigint, test_block bigint, control_block bigint",
    )
    for side in SIDES:
        side_blocks = blocks.select(
            "stream", col("block").alias(f"{side}_block"), col("cells").alias(side)
        )
        block_pairs = block_pairs.join(side_blocks, ["stream", f"{side}_block"])
    num_partitions = min(
        get_shuffle_parallelism(blocks.sparkSession),
        sum(len(search.block_pairs) for search in searches.values()),
    )
    return materialize(
        block_pairs.repartition(
            max(num_partitions, 1), "stream", "test_block", "control_block"
        )
    )


def _count_differences_at_probes(
    block_pairs: DataFrame, probes: dict[int, np.ndarray]
) -> dict[int, list[Row]]:
    """Compute the share of differences at or below each probe across all block pairs."""

    def evaluate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, stream in enumerate(batch["stream"].to_pylist()):
                arm_arrays = []
                for side in ("test", "control"):
                    values, shares = (
                        batch[side][row_index].values.field(name).to_numpy()
                        for name in ("value", side)
                    )
                    arm_arrays += [values[shares > 0], shares[shares > 0]]
                differences = PairwiseDifferences(*arm_arrays)
                limits = probes[stream]
                share, nearest_below, nearest_above = np.array(
                    [differences.up_to(limit) for limit in limits]
                ).T
                columns = [
                    np.full(len(limits), stream),
                    limits,
                    share,
                    nearest_below,
                    nearest_above,
                ]
                yield pa.record_batch(
                    columns, ["stream", "probe", "share", "at_most", "beyond"]
                )

    probe_results = (
        block_pairs.filter(col("stream").isin(*probes))
        .mapInArrow(
            evaluate_probes,
            "stream bigint, probe double, share double, at_most double, beyond double",
        )
        .groupBy("stream", "probe")
        .agg(
            F.sum("share").alias("share"),
            F.max("at_most").alias("at_most"),
            F.min("beyond").alias("beyond"),
        )
    )
    return _group_by_stream(probe_results.collect())


def _group_by_stream(rows: Sequence[Row]) -> dict[int, list[Row]]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row.stream].append(row)
    return grouped


def _compute_medians(blocks: DataFrame, replicates: int) -> DataFrame:
    """Compute the ``medians`` of all replicates for each ``stream`` in ``blocks``."""
    block_stats = blocks.select(
        "stream", "block", "low", "high", *SIDES, "control_total", "test_total"
    )
    stats_by_stream = _group_by_stream(
        collect_at_most(block_stats, MOST_BLOCKS, "blocks of values")
    )
    searches = {
        stream: _QuantileSearch(rows, stream, replicates)
        for stream, rows in stats_by_stream.items()
    }
    block_pairs = _join_block_pairs(blocks, searches)
    while probes := {
        stream: values
        for stream, search in searches.items()
        if len(values := search.probes())
    }:
        for stream, probe_results in _count_differences_at_probes(
            block_pairs, probes
        ).items():
            searches[stream].narrow(probe_results)
    median_rows = ((stream, search.medians()) for stream, search in searches.items())
    return literal_table(
        blocks.sparkSession, median_rows, "stream bigint, medians array<double>"
    )


def _compute_medians_by_group(
    blocks: DataFrame, replicates: int, by: Sequence[str]
) -> DataFrame:
    """Run ``_compute_medians`` on any number of groups in batches, materializing each batch before the next starts."""
    num_groups, num_blocks = blocks.agg(count_distinct("stream"), count("*")).first()
    num_batches = (
        num_groups * (replicates + _MAX_PROBES_PER_GAP) + num_blocks
    ) // FIGURES_PER_TURN + 1
    batches = (
        blocks.filter(pmod("stream", lit(num_batches)) == batch_id)
        for batch_id in range(num_batches)
    )
    medians = stack(
        materialize(_compute_medians(batch, replicates)) for batch in batches
    )
    return medians.join(blocks.select("stream", *by).distinct(), "stream")


def paired_median_replicates(
    value_counts: DataFrame,
    value: str,
    replicates: int,
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the median ``diff`` of paired (test, control) draws per group and ``replicate``.

    Each replicate has as many pairs as the larger arm has rows. ``value_counts`` is the output of
    ``cumulative_counts``. Groups that lack an arm have no replicates.
    """
    blocks = materialize(_build_sorted_blocks(value_counts, value, seed, by))
    medians = (
        _compute_medians_by_group(blocks, replicates, by)
        if by
        else _compute_medians(blocks, replicates)
    )
    return medians.select(
        *by, posexplode("medians").alias("replicate", "diff")
    ).withColumn("replicate", col("replicate") + 1)
