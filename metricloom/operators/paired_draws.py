"""Bootstrap any statistic of the differences between paired draws from two arms.

Means and medians have fast paths (see ``bootstrap``). Other statistics need the actual draws, which stay local to the
task that generates them. Each arm's distinct values are split into blocks, and a tile pairs a control and a test block.
Seeded binomial splits allocate each replicate's pairs to tiles. Each tile samples its pairs and reduces them to partial
aggregates (see ``mergeable``), and only those are shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricloom.functions.numeric import finite
from metricloom.operators.arms import SIDES, Arms
from metricloom.operators.mergeable import DerivedStatistic, Mergeable, RankMean
from metricloom.operators.resampling import (
    ResamplingResult,
    draws_before,
    cumulative_value_counts,
    observed_statistics,
)
from metricloom.operators.reshape import stack, explode_variants, expand_levels
from metricloom.session import (
    materialize,
    pickle_module_by_value,
    get_shuffle_parallelism,
)
from metricloom.sources.tables import literal_table

pickle_module_by_value(__name__)

# A Column is an aggregate over ``diff``. A callable takes the draws (replicate, diff) and the number of draws per
# replicate, and returns a DataFrame (replicate, value).
Statistic = (
    Mergeable
    | RankMean
    | DerivedStatistic
    | Column
    | Callable[[DataFrame, int], DataFrame]
)

BLOCK_VALUES = 2**20
MAX_DRAWS_PER_BATCH = 2**22

# Initial margin of a RankMean's bands, in standard errors. Fewer than one replicate in a million exceeds it.
_MARGIN_SIGMAS = 7.5
_VALUES_SCHEMA = "statistic string, replicate int, value double"
_PARTIALS_SCHEMA = "replicate int, control_start long, test_start long, partials binary"


class _Block:
    """A range of an arm's distinct values, covering ``members`` of its ``total`` rows from offset ``start``."""

    def __init__(self, row: pa.Table):
        self.start, self.members, self.total = (
            row[name][0].as_py() for name in ("start", "members", "total")
        )
        values, counts = (
            row[name][0].values.to_numpy() for name in ("values", "counts")
        )
        fits_in_batch = self.members <= MAX_DRAWS_PER_BATCH
        self._values, self._ends = (
            (values.repeat(counts), None)
            if fits_in_batch
            else (values, counts.cumsum())
        )

    def share_of(self, draws: np.ndarray, seed: Sequence[int]) -> np.ndarray:
        """Return how many of each replicate's draws from the whole arm are allocated to this block."""
        bounds = self.start, self.start + self.members
        before_start, before_end = (
            draws_before(bound, self.total, draws, True, seed) for bound in bounds
        )
        return before_end - before_start

    def draw(self, rng: np.random.Generator, count: int) -> np.ndarray:
        indices = rng.integers(self.members, size=count)
        return self._values.take(
            indices if self._ends is None else self._ends.searchsorted(indices, "right")
        )


class _Tile:
    """One copy of a (control, test) block pair. Replicates are assigned round-robin across the tile's ``copies``."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("side")
        self.control = _Block(rows[:1])
        self.test = _Block(rows[1:])
        self.copy = rows["copy"][0].as_py()
        self.copies = rows["copies"][0].as_py()

    def _differences(self, count: int, seed: Sequence[int]) -> Iterator[np.ndarray]:
        rng = np.random.default_rng(seed)
        for remaining in range(count, 0, -MAX_DRAWS_PER_BATCH):
            yield self.test.draw(
                rng, min(remaining, MAX_DRAWS_PER_BATCH)
            ) - self.control.draw(rng, min(remaining, MAX_DRAWS_PER_BATCH))

    def replicates(
        self, replicates: int, seed: int
    ) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Yield each replicate that has pairs in this tile, with their differences in batches of bounded size."""
        seed = seed % 2**64
        control_start = self.control.start
        test_start = self.test.start
        total_pairs = np.full(replicates, max(self.control.total, self.test.total))
        counts = self.test.share_of(
            self.control.share_of(total_pairs, [0, seed]), [1, seed, control_start]
        ).tolist()
        for i in range(self.copy, replicates, self.copies):
            if counts[i]:
                yield i + 1, self._differences(
                    counts[i], [2, seed, control_start, test_start, i]
                )


def _build_blocks(value_counts: DataFrame, block_values: int) -> DataFrame:
    def pack_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("start").combine_chunks()
        arrays = {
            name: pa.ListArray.from_arrays([0, len(rows)], rows[name].chunk(0))
            for name in ("values", "counts")
        }
        metadata = {name: rows[name][:1] for name in ("side", "start", "total")}
        return pa.table(
            metadata | {"members": [rows["counts"].to_numpy().sum()]} | arrays
        )

    arm_columns = {
        side: {"counts": side, "start": f"{side}_before", "total": f"{side}_total"}
        for side in SIDES
    }
    block_id = expr(f"cell_before DIV {block_values}").alias("block")
    rows = explode_variants(value_counts, "side", arm_columns).select(
        "side", block_id, "start", "total", "counts", expr("_value AS values")
    )
    schema = "side string, start long, total long, members long, values array<double>, counts array<long>"
    return materialize(
        rows.where("counts > 0")
        .groupBy("side", "block")
        .applyInArrow(pack_block, schema)
    )


def _tiles(blocks: DataFrame) -> DataFrame:
    """Return each tile's start offset in both arms and its expected ``share`` of all pairs."""
    control, test = (
        blocks.where(col("side") == side).selectExpr(
            f"start AS {side}_start", f"members / total AS {side}"
        )
        for side in SIDES
    )
    pairs = expand_levels(control, materialize(test))
    return materialize(
        pairs.selectExpr("control_start", "test_start", "control * test AS share")
    )


def _to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )


@dataclass(frozen=True)
class DrawGrid:
    """The paired draws of all replicates, regenerated from the seed on demand."""

    blocks: DataFrame
    tiles: DataFrame
    size: int
    replicates: int
    seed: int

    def _per_tile(
        self, func: Callable[[_Tile], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each tile, allocating tasks in proportion to its pairs to avoid skew from frequent values."""

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from func(_Tile(pa.Table.from_batches(batches)))

        num_partitions = get_shuffle_parallelism(self.tiles.sparkSession)
        tile_keys = ("control_start", "test_start", "copy")
        tile_copies = self.tiles.withColumn(
            "copies", least(ceil(col("share") * num_partitions), lit(self.replicates))
        )
        tile_copies = tile_copies.withColumn(
            "copy", expr("explode(sequence(0, copies - 1))")
        )
        block_start = expr("IF(side = 'control', control_start, test_start)")
        tile_sides = tile_copies.withColumn(
            "side", explode(lit(list(SIDES)))
        ).withColumn("start", block_start)
        partition_id = (
            pmod(F.hash(*tile_keys[:2]), lit(num_partitions)) + col("copy")
        ).cast("int")
        partitioned = (
            tile_sides.join(self.blocks, ["side", "start"])
            .withColumn("task", partition_id)
            .repartitionById(num_partitions, "task")
        )
        return partitioned.groupBy("task", *tile_keys).applyInArrow(
            process_tile, schema
        )

    def rows(self) -> DataFrame:
        """Return the draws as (replicate, diff) rows. Partial aggregation runs in the tasks that generate them."""
        replicates, seed = self.replicates, self.seed

        def generate_rows(tile: _Tile) -> Iterator[pa.RecordBatch]:
            for replicate, batches in tile.replicates(replicates, seed):
                for diffs in batches:
                    yield pa.record_batch(
                        {
                            "replicate": np.full(len(diffs), replicate, np.int32),
                            "diff": diffs,
                        }
                    )

        return self._per_tile(generate_rows, "replicate int, diff double")

    def reduced(self, statistics: Mapping[str, Mergeable]) -> DataFrame:
        """Compute the ``value`` of every ``statistic`` for every ``replicate`` in a single pass over the draws."""
        replicates = self.replicates
        seed = self.seed
        is_single_tile = self.tiles.count() == 1
        if not (
            is_single_tile
            and self.size <= MAX_DRAWS_PER_BATCH
            or all(x.merge for x in statistics.values())
        ):
            raise ValueError(
                "The arms are too large for one task. Say how a statistic's partial results are merged."
            )
        values_schema, partials_schema = (
            to_arrow_schema(StructType.fromDDL(schema))
            for schema in (_VALUES_SCHEMA, _PARTIALS_SCHEMA)
        )

        def merge_partials(left: Sequence, right: Sequence) -> list:
            return [
                statistic.merge(*pair)
                for statistic, *pair in zip(statistics.values(), left, right)
            ]

        def compute_partials(tile: _Tile) -> Iterator[tuple[int, list]]:
            for replicate, batches in tile.replicates(replicates, seed):
                yield replicate, reduce(
                    merge_partials,
                    (
                        [x.partial(diffs) for x in statistics.values()]
                        for diffs in batches
                    ),
                )

        def finalize(replicate: int, partials: Sequence) -> list[tuple]:
            return [
                (name, replicate, statistics[name].finish(partial))
                for name, partial in zip(statistics, partials)
            ]

        def finalize_tile(tile: _Tile) -> Iterator[pa.RecordBatch]:
            yield _to_record_batch(
                (row for result in compute_partials(tile) for row in finalize(*result)),
                values_schema,
            )

        def serialize_partials(tile: _Tile) -> Iterator[pa.RecordBatch]:
            for replicate, partials in compute_partials(tile):
                yield _to_record_batch(
                    [
                        (
                            replicate,
                            tile.control.start,
                            tile.test.start,
                            cloudpickle.dumps(partials),
                        )
                    ],
                    partials_schema,
                )

        def merge_serialized(rows: pa.Table) -> list:
            ordered = rows.sort_by(
                [("control_start", "ascending"), ("test_start", "ascending")]
            )
            return reduce(
                merge_partials,
                (cloudpickle.loads(payload.as_py()) for payload in ordered["partials"]),
            )

        def merge_control_block(key: tuple, rows: pa.Table) -> pa.Table:
            return pa.table(
                _to_record_batch(
                    [
                        (
                            *(x.as_py() for x in key),
                            0,
                            cloudpickle.dumps(merge_serialized(rows)),
                        )
                    ],
                    partials_schema,
                )
            )

        def finalize_replicate(key: tuple, rows: pa.Table) -> pa.Table:
            return pa.table(
                _to_record_batch(
                    finalize(key[0].as_py(), merge_serialized(rows)), values_schema
                )
            )

        if is_single_tile:
            return self._per_tile(finalize_tile, _VALUES_SCHEMA)
        by_control_block = self._per_tile(serialize_partials, _PARTIALS_SCHEMA).groupBy(
            "replicate", "control_start"
        )
        return (
            by_control_block.applyInArrow(merge_control_block, _PARTIALS_SCHEMA)
            .groupBy("replicate")
            .applyInArrow(finalize_replicate, _VALUES_SCHEMA)
        )

    def _banded(
        self, statistics: Mapping[str, RankMean], reach: float
    ) -> dict[str, Mergeable]:
        """Convert each ``RankMean`` to a ``Mergeable`` by estimating value bands around its ranks.

        All replicates share one distribution, so approximate quantiles of a single pilot replicate are enough.
        """
        band_probs = {
            name: statistic.band_shares(self.size, reach)
            for name, statistic in statistics.items()
        }
        interior_probs = sorted(
            {p for probs in band_probs.values() for p in probs if 0 < p < 1}
        )
        pilot = replace(self, replicates=1).rows()
        relative_error = 0.05 / math.sqrt(self.size)
        quantiles = (
            dict(
                zip(
                    interior_probs,
                    pilot.approxQuantile("diff", interior_probs, relative_error),
                )
            )
            if interior_probs
            else {}
        )
        return {
            name: statistics[name].within(
                [quantiles.get(p, math.copysign(math.inf, p - 0.5)) for p in probs],
                self.size,
            )
            for name, probs in band_probs.items()
        }

    def evaluated(
        self,
        statistics: Mapping[str, Mergeable | RankMean],
        reach: float = _MARGIN_SIGMAS,
    ) -> DataFrame:
        """Run ``reduced`` with ``RankMean`` support, retrying with wider bands if a replicate's ranks fall outside them."""
        rank_means = {
            name: statistic
            for name, statistic in statistics.items()
            if isinstance(statistic, RankMean)
        }
        values = materialize(
            self.reduced({**statistics, **self._banded(rank_means, reach)})
        )
        all_within_bands = values.where(
            col("statistic").isin(*rank_means) & isnull("value")
        ).isEmpty()
        return values if all_within_bands else self.evaluated(statistics, 4 * reach)


def build_draw_grid(
    value_counts: DataFrame,
    replicates: int,
    seed: int,
    block_values: int = BLOCK_VALUES,
) -> DrawGrid | None:
    """Build a ``DrawGrid`` from the output of ``cumulative_value_counts``, or return None if an arm is empty."""
    arm_sizes = value_counts.select(*(f"{side}_total" for side in SIDES)).first()
    if not (arm_sizes and all(arm_sizes)):
        return None
    blocks = _build_blocks(value_counts, block_values)
    return DrawGrid(blocks, _tiles(blocks), max(arm_sizes), replicates, seed)


def _evaluate_with_derived(
    grid: DrawGrid, statistics: Mapping[str, Mergeable | RankMean | DerivedStatistic]
) -> DataFrame:
    """Evaluate all leaf statistics with ``grid.evaluated``, then compute each replicate's derived values from them."""
    if not any(
        isinstance(statistic, DerivedStatistic) for statistic in statistics.values()
    ):
        return grid.evaluated(statistics)
    trees = {
        name: x if isinstance(x, DerivedStatistic) else DerivedStatistic(float, [x])
        for name, x in statistics.items()
    }
    leaves = (leaf for tree in trees.values() for leaf in tree.leaves())
    schema = to_arrow_schema(StructType.fromDDL(_VALUES_SCHEMA))

    def compute_derived(key: tuple, rows: pa.Table) -> pa.Table:
        values = iter(rows.sort_by("leaf")["value"].to_numpy())
        return pa.table(
            _to_record_batch(
                [
                    (name, key[0].as_py(), tree.value(values))
                    for name, tree in trees.items()
                ],
                schema,
            )
        )

    leaf_values = grid.evaluated({str(i): leaf for i, leaf in enumerate(leaves)})
    return (
        leaf_values.withColumn("leaf", col("statistic").cast("int"))
        .groupBy("replicate")
        .applyInArrow(compute_derived, _VALUES_SCHEMA)
    )


def _evaluate_statistics(
    grid: DrawGrid, statistics: Mapping[str, Statistic]
) -> Iterator[DataFrame]:
    mergeables = {
        name: stat
        for name, stat in statistics.items()
        if isinstance(stat, Mergeable | RankMean | DerivedStatistic)
    }
    aggregates = {
        name: stat for name, stat in statistics.items() if isinstance(stat, Column)
    }
    if mergeables:
        yield _evaluate_with_derived(grid, mergeables)
    if aggregates:
        aggregate_map = create_map(
            *(
                x
                for name, stat in aggregates.items()
                for x in (lit(name), stat.cast("double"))
            )
        )
        by_replicate = (
            grid.rows().groupBy("replicate").agg(aggregate_map.alias("values"))
        )
        yield by_replicate.select(
            "replicate", explode("values").alias("statistic", "value")
        )
    for name in statistics.keys() - mergeables.keys() - aggregates.keys():
        values = statistics[name](grid.rows(), grid.size)
        yield values.select(
            lit(name).alias("statistic"), "replicate", col("value").cast("double")
        )


def bootstrap_statistics(
    df: DataFrame,
    arms: Arms,
    value: str,
    statistics: Mapping[str, Statistic],
    *,
    replicates: int = 1_000,
    seed: int = 0,
    block_values: int = BLOCK_VALUES,
) -> ResamplingResult:
    """Compute the ``value`` of every ``statistic`` for every ``replicate``, using the same draws for all statistics.

    Both arms are sampled with replacement to the size of the larger arm; there are no replicates if an arm is empty.
    The result depends only on the seed, the values and ``block_values``. The cost is O(rows * replicates). Each block
    is shuffled once per block of the other arm, so raise ``block_values`` as far as memory allows for arms with many
    millions of distinct values.
    """
    if replicates < 1 or not statistics:
        raise ValueError("At least one replicate and one statistic are needed.")
    value_counts = materialize(cumulative_value_counts(df, arms, value))
    grid = build_draw_grid(value_counts, replicates, seed, block_values)
    values = stack(
        [
            literal_table(df.sparkSession, [], _VALUES_SCHEMA),
            *(_evaluate_statistics(grid, statistics) if grid else ()),
        ]
    )
    return ResamplingResult(
        observed_statistics(value_counts), values.withColumn("value", finite("value"))
    )
