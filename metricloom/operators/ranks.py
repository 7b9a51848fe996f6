"""Rank-based comparison of arms: the Mann-Whitney U test and the exact probability of superiority.

Observations are never cross joined. They are aggregated into value counts, and a running total over the counts
gives the number of smaller values in the other arm.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
)

from metricloom.functions.numeric import is_finite, or_zero
from metricloom.functions.tails import normal_tail
from metricloom.operators.arms import ALPHA, SIDES, Arms, with_significance
from metricloom.operators.joins import join_group_summary
from metricloom.operators.ordering import running_totals
from metricloom.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

_MAX_CHUNK_CELLS = 2**20


def rank_statistics(
    df: DataFrame, arms: Arms, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute, per group, the tied pair count and each arm's ``n_``, ``wins_`` and ``u_`` (wins plus half the ties)."""
    counts = arms.count_values(df.filter(is_finite(value)), [value], by)
    control = col("control").cast("double")
    test = col("test").cast("double")
    tie_size = control + test
    n = col("control_total") + col("test_total")
    sum_terms = {
        "n_control": col("control"),
        "n_test": col("test"),
        "wins_control": control * col("test_before"),
        "wins_test": test * col("control_before"),
        "ties": control * test,
        # n^3 minus the sum of cubed tie sizes, factored to avoid catastrophic cancellation.
        "untied_cubes": tie_size * (n - tie_size) * (n + tie_size),
    }
    return (
        running_totals(counts, [value], SIDES, by)
        .groupBy(*by)
        .agg(*(or_zero(F.sum(term)).alias(name) for name, term in sum_terms.items()))
        .withColumns(
            {f"u_{side}": col(f"wins_{side}") + col("ties") / 2 for side in SIDES}
        )
    )


def _slice_products(table: pa.Table) -> pa.Table:
    """Compute partial rank statistics for all arm pairs in one range partition of a group, using matrix products.

    Rows with a null value are offsets: they hold each arm's cumulative count over the preceding partitions.
    """
    table = table.sort_by("_value", null_placement="at_start")
    arms = pc.unique(table["_arm"]).sort()
    arm_idx = pc.index_in(table["_arm"], arms).to_numpy()
    counts = table["_n"].to_numpy()
    num_offsets = table["_value"].null_count
    values = table["_value"].drop_null()
    value_idx = pc.index_in(values, pc.unique(values)).to_numpy()
    offsets = np.bincount(arm_idx[:num_offsets], counts[:num_offsets], len(arms))
    wins, ties, cubes = np.zeros((3, len(arms), len(arms)))
    chunk_size = _MAX_CHUNK_CELLS // len(arms) + 1
    for start in range(0, value_idx[-1] + 1, chunk_size):
        chunk = slice(*np.searchsorted(value_idx, [start, start + chunk_size]))
        freq = np.zeros((value_idx[chunk][-1] + 1 - start, len(arms)))
        freq[value_idx[chunk] - start, arm_idx[num_offsets:][chunk]] = counts[
            num_offsets:
        ][chunk]
        cum_freq = offsets + freq.cumsum(axis=0)
        freq_below = cum_freq - freq
        offsets = cum_freq[-1]
        wins += freq.T @ freq_below
        ties += freq.T @ freq
        cubes += (
            (freq * freq_below).T @ cum_freq
            + (freq * cum_freq).T @ freq_below
            + freq.T @ (freq_below * cum_freq)
        )
    first, second = np.triu_indices(len(arms))
    stats = {
        "wins_control": wins,
        "wins_test": wins.T,
        "ties": ties,
        "cubes": cubes + cubes.T,
    }
    arm_sizes = np.bincount(
        arm_idx[num_offsets:], counts[num_offsets:], len(arms)
    ).astype(np.int64)
    pairs = {
        "arm_1": arms.take(first),
        "arm_2": arms.take(second),
        "n": arm_sizes[first],
    }
    return pa.table(
        pairs | {name: matrix[first, second] for name, matrix in stats.items()}
    )


def _slice_offsets(partitioned: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return, for each range partition of a group, each arm's cumulative count over the preceding partitions."""
    totals = partitioned.groupBy(*by, "_slice", "_arm").agg(F.sum("_n").alias("_n"))
    arm_window = Window.partitionBy(*by, "_arm").orderBy("_slice")
    valid_until = coalesce(
        lead("_slice").over(arm_window), F.max("_slice").over(Window.partitionBy(*by))
    )
    cumulative = totals.withColumns(
        {"_n": F.sum("_n").over(arm_window), "_until": valid_until}
    ).filter("_slice < _until")
    return cumulative.select(
        *by,
        "_arm",
        "_n",
        explode(sequence(col("_slice") + 1, "_until")).alias("_slice"),
    )


def pairwise_rank_statistics(
    df: DataFrame, arm: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rank_statistics`` per group for each pair ``arm_1`` < ``arm_2``, as control and test respectively.

    Values are counted per arm, range partitioned and sorted once; observations are not duplicated for each pair.
    """
    valid_df = df.filter(col(arm).isNotNull() & is_finite(value))
    keys = col(value).alias("_value"), col(arm).alias("_arm")
    counts = materialize(valid_df.groupBy(*by, *keys).agg(count("*").alias("_n")))
    partitioned = materialize(
        counts.repartitionByRange(*by, "_value").withColumn(
            "_slice", spark_partition_id()
        )
    )
    sum_columns = ("wins_control", "wins_test", "ties", "cubes")
    template_df = partitioned.selectExpr(
        *by,
        "_arm AS arm_1",
        "_arm AS arm_2",
        "_n AS n",
        *(f"0D AS {name}" for name in sum_columns),
    )

    def compute_partial_stats(table: pa.Table) -> pa.Table:
        if table["_value"].null_count == len(table):
            return pa.table({})
        pairs = _slice_products(table)
        group_keys = [pa.repeat(table[name][0], len(pairs)) for name in by]
        return pa.table([*group_keys, *pairs.columns], [*by, *pairs.column_names])

    stats = materialize(
        partitioned.unionByName(
            _slice_offsets(partitioned, by), allowMissingColumns=True
        )
        .groupBy(*by, "_slice")
        .applyInArrow(compute_partial_stats, template_df.schema.toNullable())
        .groupBy(*by, "arm_1", "arm_2")
        .agg(*(F.sum(name).alias(name) for name in ("n", *sum_columns)))
    )
    pairs = stats.filter("arm_1 != arm_2").drop("n")
    for side, name in zip(SIDES, ("arm_1", "arm_2")):
        arm_stats = stats.filter("arm_1 = arm_2").selectExpr(
            *by, name, f"n AS n_{side}", f"cubes AS cubes_{side}"
        )
        pairs = join_group_summary(pairs, arm_stats, [*by, name])
    # n^3 minus the sum of cubed tie sizes equals 3 * sum(freq * freq_below * cum_freq) over the pooled arms. This expands
    # into the pair's cross terms plus each arm's own terms, which an arm paired with itself counts six times.
    untied_cubes = expr("3 * cubes + (cubes_control + cubes_test) / 2").alias(
        "untied_cubes"
    )
    u = ((col(f"wins_{side}") + col("ties") / 2).alias(f"u_{side}") for side in SIDES)
    return pairs.select(
        *by,
        "arm_1",
        "arm_2",
        "n_control",
        "n_test",
        "wins_control",
        "wins_test",
        "ties",
        untied_cubes,
        *u,
    )


def pair_count() -> Column:
    """Return the number of (control, test) pairs, as a double because it can overflow a 64-bit integer."""
    return col("n_control").cast("double") * col("n_test")


def rank_sum(side: str, *, largest_first: bool = False) -> Column:
    """Compute an arm's rank sum in the pooled sample from ``rank_statistics`` output, averaging tied ranks."""
    n = col(f"n_{side}").cast("double")
    u = col(f"u_{side}")
    return n * (n + 1) / 2 + (pair_count() - u if largest_first else u)


def rank_z(
    *,
    tie_correction: bool = True,
    continuity: bool = True,
    alternative: str = "two-sided",
) -> Column:
    """Return the z-score of ``u_test`` from ``rank_statistics`` output, or null if the variance is zero."""
    n = (col("n_control") + col("n_test")).cast("double")
    centered_u = (col("wins_test") - col("wins_control")) / 2
    if continuity and alternative == "two-sided":
        centered_u = signum(centered_u) * greatest(F.abs(centered_u) - 0.5, lit(0.0))
    elif continuity:
        centered_u = centered_u - 0.5 if alternative == "greater" else centered_u + 0.5
    variance_factor = (
        try_divide("untied_cubes", n * (n - 1)) if tie_correction else n + 1
    )
    return try_divide(centered_u, sqrt(pair_count() * variance_factor / 12))


def mann_whitney(
    df: DataFrame,
    arms: Arms,
    value: str,
    by: Sequence[str] = (),
    *,
    tie_correction: bool = True,
    continuity: bool = True,
    alternative: str = "two-sided",
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the asymptotic Mann-Whitney U test per group, returning ``rank_statistics``, ``z`` and significance."""
    z = rank_z(
        tie_correction=tie_correction, continuity=continuity, alternative=alternative
    )
    stats = rank_statistics(df, arms, value, by).withColumn("z", z).drop("untied_cubes")
    return with_significance(stats, normal_tail("z", alternative), alpha)


def probability_of_superiority(
    df: DataFrame, arm: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute, per ordered arm pair, the exact probability that an ``arm_a`` value exceeds or ties an ``arm_b`` value."""

    def build_pair_struct(a: str, b: str, side: str, other_side: str) -> Column:
        return struct(
            col(a).alias("arm_a"),
            col(b).alias("arm_b"),
            col(f"n_{side}").alias("n_a"),
            col(f"n_{other_side}").alias("n_b"),
            (col(f"wins_{side}") / pair_count()).alias("p_greater"),
            (col("ties") / pair_count()).alias("p_equal"),
        )

    ordered_pairs = array(
        build_pair_struct("arm_1", "arm_2", "control", "test"),
        build_pair_struct("arm_2", "arm_1", "test", "control"),
    )
    return pairwise_rank_statistics(df, arm, value, by).select(
        *by, inline(ordered_pairs)
    )
