"""Build a trie of conversation prefixes to measure how much text prefix caching or tree batching would save.

Each conversation is encoded as a path of fixed-width steps, one per turn. After sorting, paths that share a prefix form
a contiguous range in which the longest common prefix (LCP) of adjacent paths is at least the prefix depth. Range bounds
are found by binary search over a sparse table of LCPs, so each node is computed independently, without a stack.

The sorted paths are partitioned into blocks of bounded size, each overlapping the previous block by one path. All node
metrics are sums over adjacent pairs, so nodes that span blocks, such as the root, just sum their partial aggregates.

Long conversations are also split into segments. Each segment is a separate path whose first step is a hash of all
preceding segments. Metrics from later segments are aggregated first and propagated to the earlier ones.
"""

import hashlib
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    desc,
    explode,
    expr,
    format_string,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from metricloom.functions.numeric import or_zero
from metricloom.llm.batches import concat_ranges
from metricloom.llm.conversations import ChatColumns
from metricloom.llm.frames import checkpoint
from metricloom.llm.sparse_table import SparseTable
from metricloom.operators.joins import broadcast_if_small
from metricloom.operators.ordering import running_totals
from metricloom.session import pickle_module_by_value, get_shuffle_parallelism

pickle_module_by_value(__name__)

BLOCK_TURNS = 2**17
SEGMENT_TURNS = 2**12
NODE_METRICS = ("n_convs", "n_children", "n_leaves", "saved_tokens")

_STEP_DTYPE = np.dtype([("digest", "V12"), ("size", ">u4")])

# For nodes that may span blocks, ``link`` holds the prefix digest, the join key for merging their partial aggregates.
_PARTS_SCHEMA = (
    "block long, link binary, parent_link binary, conv_id long, depth long, parent_conv_id long, "
    + "".join(f"{name} long, " for name in NODE_METRICS)
    + "ending array<long>"
)


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the minimum id of the conversations with that prefix.

    ``nodes`` also has ``parent_conv_id``, the conversation count ``n_convs``, ``n_children``, the subtree's
    ``n_leaves`` and ``saved_tokens``: the code points saved by deduplicating the turns of the node and its descendants.
    ``endings`` lists the conversations that end at each node, as ascending ``conv_ids`` arrays of bounded size.
    """

    nodes: DataFrame
    endings: DataFrame


def _step() -> Column:
    """Encode a turn as a hexadecimal ``_STEP_DTYPE`` record."""
    digest = sha2(concat(length("role"), lit(":"), "role", "text"), 256)
    return concat(
        digest.substr(1, 2 * _STEP_DTYPE["digest"].itemsize),
        lpad(F.hex(length("text")), 8, "0"),
    )


def _prefix_step() -> Column:
    """Hash a conversation's preceding segments into a step of size 0. Digests include the offset, so XOR is safe."""
    window = (
        Window.partitionBy("id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    digest = sha2(concat_ws(":", "start", "steps"), 256)
    halves = (
        bit_xor(conv(digest.substr(pos, 12), 16, 10).cast("long")).over(window)
        for pos in (1, 13)
    )
    return format_string("%012x%012x00000000", *map(or_zero, halves))


def _build_paths(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Build a ``path`` of ``n`` steps for each segment, beginning at turn offset ``start``.

    A conversation's last segment is never full and may be empty.
    """
    is_turn = isnotnull("role")
    steps = turns.select(
        "id",
        "turn",
        when(is_turn, _step()).alias("step"),
        is_turn.cast("int").alias("turns"),
    )
    numbered = steps.withColumn("tie_break", monotonically_increasing_id())
    segment, next_segment = (
        expr(f"({pos}) DIV {segment_turns}")
        for pos in ("turns_before", "turns_before + turns")
    )
    entry = when(
        (col("segment") == segment) & isnotnull("step"), struct("turns_before", "step")
    )
    return (
        running_totals(numbered, ["turn", "step", "tie_break"], ["turns"], ["id"])
        .withColumn("segment", explode(array_distinct(array(segment, next_segment))))
        .groupBy("id", (col("segment") * segment_turns).alias("start"))
        .agg(
            array_join(sort_array(collect_list(entry))["step"], "").alias("steps"),
            count(entry).alias("n"),
        )
        .select(
            "id",
            "start",
            unhex(concat(_prefix_step(), "steps")).alias("path"),
            (col("n") + 1).alias("n"),
        )
    )


def _assign_blocks(paths: DataFrame, block_turns: int) -> DataFrame:
    """Assign each path a sort position (``place``) and a ``block``.

    The last path of each block is replicated into the next block and flagged as ``borrowed``.
    """
    steps_per_task = ceil(col("n_total") / get_shuffle_parallelism(paths.sparkSession))
    df = running_totals(paths, ["path", "id"], ["n"]).withColumn(
        "room", least(steps_per_task, lit(block_turns))
    )
    block = expr("n_before DIV room")
    next_block = expr("IF(n_before + n < n_total, n_before + n, n_before) DIV room")
    exploded = df.withColumn("block", explode(array_distinct(array(block, next_block))))
    return exploded.select(
        *paths.columns,
        "block",
        expr("n_before AS place"),
        (col("block") > block).alias("borrowed"),
    )


def _range_sums(terms: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sum ``terms`` over each range ``(first, last]``, which has one term per pair of adjacent paths."""
    totals = np.cumsum(terms, dtype=np.int64)
    return totals[last] - totals[first]


class _Block:
    """A block of sorted paths. ``lcps`` holds each path's LCP length with its predecessor, or -1 for the first path."""

    def __init__(self, table: pa.Table):
        self.table = table = table.sort_by("place")
        self.ids = table["id"].to_numpy()
        self.borrows = table["borrowed"][0].as_py()
        self.steps = np.frombuffer(b"".join(table["path"].to_pylist()), _STEP_DTYPE)
        self.lengths = (
            pc.binary_length(table["path"]).to_numpy().astype(np.int64)
            // _STEP_DTYPE.itemsize
        )
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.sizes_before = np.append(0, np.cumsum(self.steps["size"], dtype=np.int64))
        self.lcps = np.append(-1, self._common_prefixes())
        self.lcp_minima, self.id_minima = SparseTable(self.lcps), SparseTable(self.ids)
        # Each path's contribution to the metrics of a subtree that also contains its predecessor.
        self.terms = {
            "n_leaves": (
                (self.lcps > 0) & (self.lcps < np.roll(self.lengths, 1))
            ).astype(np.int64),
            "saved_tokens": self._prefix_sizes(np.arange(len(table)), self.lcps),
        }

    def _common_prefixes(self) -> np.ndarray:
        lcps = np.minimum(self.lengths[:-1], self.lengths[1:])
        pairs = np.repeat(np.arange(len(lcps)), lcps)
        depths = concat_ranges(np.zeros_like(lcps), lcps)
        is_mismatch = (
            self.steps[self.starts[pairs] + depths]
            != self.steps[self.starts[pairs + 1] + depths]
        )
        np.minimum.at(lcps, pairs[is_mismatch], depths[is_mismatch])
        return lcps

    def _members(
        self, rows: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first and last paths that share each row's prefix at the given depth."""
        return self.lcp_minima.reach_left(rows, depths), self.lcp_minima.reach_right(
            rows, depths
        )

    def _prefix_sizes(self, rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return (
            self.sizes_before[self.starts[rows] + np.maximum(depths, 0)]
            - self.sizes_before[self.starts[rows]]
        )

    def _links(
        self, first: np.ndarray, last: np.ndarray, depths: np.ndarray
    ) -> pa.Array:
        """Return a digest for each prefix of the block's first or last path, and null for all other prefixes."""

        def hash_prefixes(row: int) -> list[bytes]:
            steps = self.steps[self.starts[row] :][: self.lengths[row]]
            return list(
                accumulate(
                    steps,
                    lambda acc, step: hashlib.sha256(acc + step.tobytes()).digest(),
                    initial=b"",
                )
            )

        on_first = first == 0
        on_last = last == len(self.ids) - 1
        idx = np.where(on_first, depths, self.lengths[0] + 1 + depths)
        return pa.array(hash_prefixes(0) + hash_prefixes(-1)).take(
            pa.array(idx, mask=~(on_first | on_last) | (depths < 1))
        )

    def _branches(
        self, first: np.ndarray, last: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Count the paths in ``(first, last]`` that diverge from their predecessor at the given depth and continue."""
        forks = np.flatnonzero(self.lcps < self.lengths)
        by_depth = np.sort(self.lcps[forks] * len(self.ids) + forks)
        offsets = depths * len(self.ids)
        return by_depth.searchsorted(offsets + last, "right") - by_depth.searchsorted(
            offsets + first, "right"
        )

    def parts(self, segment_turns: int) -> pa.Table:
        """Compute per-node partial aggregates. Each path emits the prefixes it does not share with its predecessor."""
        lcps = np.maximum(self.lcps, 0)
        rows = np.arange(len(lcps)).repeat(self.lengths - lcps)
        depths = concat_ranges(lcps + 1, self.lengths - lcps)
        (first, last), parent_bounds = self._members(rows, depths), self._members(
            rows, depths - 1
        )
        # Avoid double counting: if a node's first path is the overlap row, the previous block already counted it.
        owns_first = (first >= self.borrows).astype(np.int64)

        def sum_subtree(metric: str) -> np.ndarray:
            later_totals = self.table[f"later_{metric}"].to_numpy()
            return (
                _range_sums(self.terms[metric] + later_totals, first, last)
                + owns_first * later_totals[first]
            )

        # A full segment's last node is also the next segment's prefix step, which adds only its children and endings.
        turns = self.table["start"].to_numpy()[rows] + depths - 1
        owns_node = (depths > 1) | (turns == 0)
        is_end = (self.lengths[first] == depths) & (depths <= segment_turns)
        # Paths that end at a node are identical and sort first in its range.
        dense_ranks = np.cumsum(self.lengths > self.lcps)
        first_owned = first + 1 - owns_first
        n_ends = (
            dense_ranks.searchsorted(dense_ranks[first], "right") - first_owned
        ) * is_end
        ancestor_savings = (last - first) * self._prefix_sizes(rows, depths - 1)
        columns = {
            "block": self.table["block"].take(rows),
            "link": self._links(first, last, depths),
            "parent_link": self._links(*parent_bounds, depths - 1),
            "conv_id": self.id_minima.minimum(first, last),
            "depth": turns,
            "parent_conv_id": pa.array(
                self.id_minima.minimum(*parent_bounds), mask=depths == 1
            ),
            "n_convs": owns_node * (owns_first + last - first),
            "n_children": owns_first * (self.lengths[first] > depths)
            + self._branches(first, last, depths),
            "n_leaves": owns_node * (owns_first + sum_subtree("n_leaves")),
            "saved_tokens": owns_node
            * (sum_subtree("saved_tokens") - ancestor_savings),
            "ending": pa.ListArray.from_arrays(
                np.append(0, np.cumsum(n_ends)),
                self.ids[concat_ranges(first_owned, n_ends)],
            ),
        }
        return pa.table(columns)


def _with_later_segment_totals(paths: DataFrame, block_turns: int) -> DataFrame:
    """Add ``later_*`` columns with the leaf count and saved tokens of each conversation's subsequent segments."""

    def compute_terms(table: pa.Table) -> pa.Table:
        block = _Block(table)
        return pa.table({"id": block.ids, "start": block.table["start"]} | block.terms)[
            int(block.borrows) :
        ]

    metrics = ("n_leaves", "saved_tokens")
    later_segments = paths.filter("start > 0")
    if later_segments.isEmpty():
        return paths.withColumns({f"later_{name}": lit(0) for name in metrics})
    schema = ", ".join(f"{name} long" for name in ("id", "start", *metrics))
    terms = (
        _assign_blocks(later_segments, block_turns)
        .groupBy("block")
        .applyInArrow(compute_terms, schema)
    )
    window = (
        Window.partitionBy("id")
        .orderBy(desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = (
        or_zero(F.sum(name).over(window)).alias(f"later_{name}") for name in metrics
    )
    return paths.join(terms, ["id", "start"], "left").select(*paths.columns, *sums)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    columns: ChatColumns = ChatColumns(),
    block_turns: int = BLOCK_TURNS,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, compared by role and text. The root has depth 0.

    Turns are ordered by turn number, nulls first, with ties broken by content hash. Rows are not deduplicated. A null
    role or text is treated as empty, turns with a null key are dropped, and other columns are ignored. Keys in
    ``conversations`` are included even if they have no turns. With no conversations there are no nodes, not even a root.

    Texts of any length are hashed map-side. A row holds at most ``segment_turns`` turns regardless of conversation
    length, and a task about ``block_turns`` regardless of prefix skew. Neither setting affects the result.
    """
    paths = checkpoint(_build_paths(columns.read(turns, conversations), segment_turns))
    blocks = _assign_blocks(
        _with_later_segment_totals(paths, block_turns), block_turns
    ).groupBy("block")
    partials = checkpoint(
        blocks.applyInArrow(
            lambda table: _Block(table).parts(segment_turns), _PARTS_SCHEMA
        )
    )
    boundary_nodes = partials.filter("link IS NOT NULL")
    min_ids = boundary_nodes.groupBy("link").agg(F.min("conv_id").alias("least"))
    # Replicate the lookup rows per block to limit skew: no join key matches more rows than a block contains.
    id_lookup = broadcast_if_small(
        checkpoint(
            boundary_nodes.join(min_ids, "link").select("block", "link", "least")
        )
    )

    def resolve_ids(df: DataFrame, link_col: str, id_col: str) -> DataFrame:
        joined = df.join(
            id_lookup.withColumnRenamed("link", link_col), ["block", link_col], "left"
        )
        return joined.withColumn(id_col, coalesce("least", id_col)).drop("least")

    resolved = resolve_ids(
        resolve_ids(partials, "link", "conv_id"), "parent_link", "parent_conv_id"
    )
    is_complete = isnull("link") & (col("depth") % segment_turns > 0)
    agg_exprs = F.max("parent_conv_id").alias("parent_conv_id"), *(
        F.sum(name).alias(name) for name in NODE_METRICS
    )
    merged = resolved.filter(~is_complete).groupBy("conv_id", "depth").agg(*agg_exprs)
    endings = resolved.filter("size(ending) > 0").selectExpr(
        "conv_id", "depth", "ending AS conv_ids"
    )
    return PrefixTrie(
        merged.union(resolved.filter(is_complete).select(*merged.columns)), endings
    )
