"""Resample two arms thousands of times without duplicating rows per replicate.

Observations are aggregated into cells, one per distinct value, which are sorted and partitioned into blocks. Each block
is one task: it determines how many of a replicate's draws fall within its range, allocates them to its cells and
returns one row of sums per replicate. Cost scales with the number of distinct values. Sampling is deterministic
given the seed and those values, so results do not depend on row order or task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from metricloom.functions.numeric import is_finite, or_zero
from metricloom.operators.arms import SIDES, Arms
from metricloom.operators.ordering import ranked_quantile, running_totals
from metricloom.session import pickle_module_by_value, get_shuffle_parallelism

pickle_module_by_value(__name__)

# NumPy's hypergeometric population limit. Beyond it, distinct indices are sampled and counted, which is also exact.
_HYPERGEOMETRIC_MEMBERS = 10**9

# Sampling one cell's draw count costs about as much as sampling this many individual observations.
_DRAWS_PER_SPLIT = 12
_MOST_UNROLLED_MEMBERS = 1_000_000

# Groups with fewer blocks than this also split their replicates across tasks, if cells * replicates is large enough.
_TASKS_PER_GROUP = 8
_LEAST_WORK_PER_TASK = 400_000


class ResamplingResult(NamedTuple):
    """The ``observed_statistics`` and replicates of each group."""

    observed: DataFrame
    replicates: DataFrame


@dataclass(frozen=True)
class ResamplingScheme:
    """Configuration for drawing replicates.

    ``size`` computes an arm's sample size from its own size and the other arm's. If it is None, every observation
    gets an independent Poisson(1) weight.
    """

    size: Callable[[Column, Column], Column] | None
    replace: bool = True
    cells_per_block: int = 2_048


POISSON_WEIGHTS = ResamplingScheme(None)
BOOTSTRAP_OWN_SIZE = ResamplingScheme(lambda arm_size, other_size: arm_size)
BOOTSTRAP_LARGER_SIZE = ResamplingScheme(greatest)


def subsample_scheme(size: Callable[[Column], Column]) -> ResamplingScheme:
    """Build a scheme that subsamples each arm without replacement. Few cells are sampled, so blocks can be large."""
    return ResamplingScheme(
        lambda arm_size, other_size: size(arm_size),
        replace=False,
        cells_per_block=65_536,
    )


def cumulative_counts(
    df: DataFrame, arms: Arms, values: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the cells from ``Arms.count_values`` with running totals of each arm's count and of the cell count."""
    cells = arms.count_values(df, values, by).withColumn("cell", lit(1))
    return running_totals(cells, values, [*SIDES, "cell"], by)


def cumulative_value_counts(
    df: DataFrame, arms: Arms, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cumulative_counts`` for the finite values of one column, named ``_value`` in the output."""
    values = df.filter(is_finite(value)).withColumn("_value", col(value).cast("double"))
    return cumulative_counts(values, arms, ["_value"], by)


def observed_statistics(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each arm's exact ``n_``, ``mean_`` and ``median_`` from ``cumulative_value_counts``, avoiding a rescan."""
    agg_exprs = []
    for side in SIDES:
        agg_exprs += [
            or_zero(F.sum(side)).alias(f"n_{side}"),
            expr(f"try_divide(sum({side} * _value), sum({side}))").alias(
                f"mean_{side}"
            ),
            ranked_quantile(col("_value"), 0.5, side).alias(f"median_{side}"),
        ]
    return cells.groupBy(*by).agg(*agg_exprs)


def _split_draws(
    rng: np.random.Generator, draws: np.ndarray, part: int, rest: int, replace: bool
) -> np.ndarray:
    """Sample how many of each replicate's draws from ``part + rest`` observations fall in the first ``part``."""
    if replace:
        return rng.binomial(draws, part / (part + rest))
    if part + rest < _HYPERGEOMETRIC_MEMBERS:
        return rng.hypergeometric(part, rest, draws)
    return np.array(
        [
            (rng.choice(part + rest, count, replace=False, shuffle=False) < part).sum()
            for count in draws
        ]
    )


def draws_before(
    position: int, total: int, draws: np.ndarray, replace: bool, seed: Sequence[int]
) -> np.ndarray:
    """Return how many of each replicate's draws from ``total`` observations fall before ``position``.

    The index range is bisected repeatedly, and each split is seeded by its bounds. Tasks that evaluate the same
    split get the same result, so their draw counts add up exactly without any coordination.
    """
    low, high = 0, total
    preceding_draws = np.zeros_like(draws)
    while low < position < high:
        middle = (low + high) // 2
        left_draws = _split_draws(
            np.random.default_rng([*seed, low, high]),
            draws,
            middle - low,
            high - middle,
            replace,
        )
        if position < middle:
            high, draws = middle, left_draws
        else:
            low = middle
            draws = draws - left_draws
            preceding_draws = preceding_draws + left_draws
    return preceding_draws + draws if position >= high else preceding_draws


def _sum_by_cell(
    rng: np.random.Generator,
    members: np.ndarray,
    terms: np.ndarray,
    draws: np.ndarray,
    replace: bool,
) -> np.ndarray:
    """Sum the terms per replicate by sampling how many of the remaining draws fall in each cell."""
    sums = np.zeros((len(draws), terms.shape[1]))
    remaining = int(members.sum())
    for count, term in zip(members.tolist(), terms):
        remaining -= count
        cell_draws = _split_draws(rng, draws, count, remaining, replace)
        sums += np.outer(cell_draws, term)
        draws = draws - cell_draws
    return sums


def _sum_by_draw(
    rng: np.random.Generator,
    members: np.ndarray,
    terms: np.ndarray,
    draws: np.ndarray,
    replace: bool,
) -> np.ndarray:
    """Sum the terms by sampling individual observations. Faster than ``_sum_by_cell`` with few draws per cell."""
    sums = np.zeros((len(draws), terms.shape[1]))
    cell_ends = members.cumsum()
    expanded_terms = (
        terms.repeat(members, axis=0)
        if cell_ends[-1] <= _MOST_UNROLLED_MEMBERS
        else None
    )
    for replicate in np.flatnonzero(draws):
        indices = rng.choice(
            cell_ends[-1], draws[replicate], replace=replace, shuffle=False
        )
        sample = (
            terms.take(cell_ends.searchsorted(indices, "right"), 0)
            if expanded_terms is None
            else expanded_terms.take(indices, 0)
        )
        sums[replicate] = np.ones(len(sample)) @ sample
    return sums


def _block_sums(
    block: dict[str, np.ndarray],
    side: str,
    term_names: Sequence[str],
    replicates: int,
    replace: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-replicate draw counts and term sums for one arm in one block."""
    non_empty = block[side] > 0
    cell_counts = block[side][non_empty]
    terms = np.column_stack([block[name][non_empty] for name in term_names])
    if not non_empty.any():
        return np.zeros(replicates, np.int64), np.zeros((replicates, len(term_names)))
    start = int(block[f"{side}_before"][0])
    total = int(block[f"{side}_total"][0])
    seed = [int(block["_stream"][0]) % 2**64, SIDES.index(side)]
    rng = np.random.default_rng([*seed, start, start])
    if f"{side}_draws" in block:
        sample_sizes = np.full(replicates, block[f"{side}_draws"][0], np.int64)
        before_start, before_end = (
            draws_before(pos, total, sample_sizes, replace, seed)
            for pos in (start, start + int(cell_counts.sum()))
        )
        draws = before_end - before_start
    else:
        draws = rng.poisson(cell_counts.sum(), replicates)
    sum_fn = (
        _sum_by_draw
        if draws.mean() < _DRAWS_PER_SPLIT * len(cell_counts)
        else _sum_by_cell
    )
    return draws, sum_fn(rng, cell_counts, terms, draws, replace)


def replicate_sums(
    cells: DataFrame,
    terms: Mapping[str, Column],
    scheme: ResamplingScheme,
    replicates: int,
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each arm's sample size ``n_<side>`` and sums ``<term>_<side>`` per group and ``replicate`` (1-based).

    ``cells`` is the output of ``cumulative_counts``; ``terms`` are expressions over its value columns.
    """
    if replicates < 1:
        raise ValueError("At least one replicate is needed.")
    term_names, replace = list(terms), scheme.replace
    sample_sizes = [
        scheme.size(col(f"{side}_total"), col(f"{other}_total")).alias(f"{side}_draws")
        for side, other in (SIDES, SIDES[::-1])
        if scheme.size
    ]
    workload_limit = ceil(col("cell_total") * replicates / _LEAST_WORK_PER_TASK)
    parallelism_limit = ceil(
        _TASKS_PER_GROUP / ceil(col("cell_total") / scheme.cells_per_block)
    )
    tasks_per_block = least(workload_limit, parallelism_limit, lit(replicates))
    blocks = cells.withColumn(
        "_share", explode(sequence(lit(1), tasks_per_block))
    ).select(
        *by,
        "_share",
        tasks_per_block.alias("_shares"),
        floor(col("cell_before") / scheme.cells_per_block).alias("_block"),
        xxhash64(lit(seed), *by, "_share").alias("_stream"),
        "cell_before",
        *(f"{side}{suffix}" for side in SIDES for suffix in ("", "_before", "_total")),
        *sample_sizes,
        *(term.cast("double").alias(name) for name, term in terms.items()),
    )
    sum_fields = [
        StructField(f"{name}_{side}", LongType() if name == "n" else DoubleType())
        for side in SIDES
        for name in ("n", *term_names)
    ]

    def resample(table):
        sorted_table = table.sort_by("cell_before")
        block = {
            name: sorted_table[name].to_numpy()
            for name in sorted_table.column_names
            if name not in by
        }
        replicate_ids = np.arange(
            block["_share"][0], replicates + 1, block["_shares"][0], dtype=np.int32
        )
        result = {
            name: pa.repeat(sorted_table[name][0], len(replicate_ids)) for name in by
        } | {"replicate": replicate_ids}
        for side in SIDES:
            result[f"n_{side}"], sums = _block_sums(
                block, side, term_names, len(replicate_ids), replace
            )
            result |= {
                f"{name}_{side}": column for name, column in zip(term_names, sums.T)
            }
        return pa.table(result)

    schema = StructType(
        [*cells.select(*by).schema, *StructType.fromDDL("replicate int"), *sum_fields]
    )
    return (
        blocks.repartition(
            get_shuffle_parallelism(cells.sparkSession), *by, "_block", "_share"
        )
        .groupBy(*by, "_block", "_share")
        .applyInArrow(resample, schema)
        .groupBy(*by, "replicate")
        .agg(*(F.sum(field.name).alias(field.name) for field in sum_fields))
    )
