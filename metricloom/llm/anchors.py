"""Hamming distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2012).

Anchors are the codewords of a covering code, so every word has a home anchor within the covering radius. Replicating
a word to all anchors within the radius plus the distance threshold co-locates it with each match at that match's home
anchor.

A single code over all 64 bits would replicate each fingerprint about 100,000 times. Instead, the bits are split into
blocks, each with its own code: fingerprints that differ in four bits differ by at most one bit in one of three blocks.
This reduces the replication factor to about 44, across 524,288 anchors, with no false negatives.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from metricloom.llm.batches import concat_ranges, split_by_budget
from metricloom.session import pickle_module_by_value, get_shuffle_parallelism

pickle_module_by_value(__name__)

BITS = 64
COVERING_RADIUS = 1
TILE_ROWS = 2_000_000

_MIN_BLOCKS = 3
_MAX_BLOCK_BITS = 22
_TILE_BITS = 35
_COMPARISONS_PER_BATCH = 2**20
_LARGE_CELL_THRESHOLD = 128


@dataclass(frozen=True)
class CoveringCode:
    """The longest Hamming code that fits in ``width`` bits, with the remaining bits free. Its covering radius is 1."""

    width: int

    @property
    def parity_masks(self) -> list[int]:
        num_checks = (self.width + 1).bit_length() - 1
        return [
            sum(1 << pos - 1 for pos in range(1, 2**num_checks) if pos >> check & 1)
            for check in range(num_checks)
        ]

    def flips_to_anchors(self, radius: int) -> list[list[int]]:
        """Return, per syndrome, the XOR masks of at most ``radius`` bits that yield a codeword, fewest bits first."""
        masks = self.parity_masks
        flips = [[] for _ in range(2 ** len(masks))]
        for num_bits in range(radius + 1):
            for positions in combinations(range(self.width), num_bits):
                flip = sum(1 << pos for pos in positions)
                flips[
                    sum(
                        (flip & mask).bit_count() % 2 << check
                        for check, mask in enumerate(masks)
                    )
                ].append(flip)
        return flips

    def flips_of(self, word: Column, radius: int) -> Column:
        """Look up the XOR masks in ``flips_to_anchors`` for the syndrome of ``word``."""
        lookup_sql = ", ".join(
            f"array({', '.join(map(str, flips))})"
            for flips in self.flips_to_anchors(radius)
        )
        parities = (
            bit_count(word.bitwiseAND(mask)) % 2 * 2**check
            for check, mask in enumerate(self.parity_masks)
        )
        return get(expr(f"array({lookup_sql})"), sum(parities))


def assign_anchors(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and ``anchor`` in range. ``home`` flags each block's nearest anchor."""
    num_blocks = max(_MIN_BLOCKS, max_distance // 2 + 1)
    radius = COVERING_RADIUS + max_distance // num_blocks
    blocks = []
    for block_idx, (low, high) in enumerate(
        pairwise(BITS * i // num_blocks for i in range(num_blocks + 1))
    ):
        word = shiftrightunsigned("fingerprint", low).bitwiseAND(2 ** (high - low) - 1)
        flips = CoveringCode(high - low).flips_of(word, radius)
        blocks.append(
            struct(
                word.bitwiseOR(block_idx << _MAX_BLOCK_BITS).alias("word"),
                flips.alias("flips"),
            )
        )
    return (
        fingerprints_df.select("fingerprint", inline(array(*blocks)))
        .select("fingerprint", "word", posexplode("flips").alias("place", "flip"))
        .selectExpr("fingerprint", "word ^ flip AS anchor", "place = 0 AS home")
    )


def _assign_cells(anchors_df: DataFrame, tile_rows: int) -> DataFrame:
    """Assign one ``cell`` per anchor. Skewed anchors are split into hash buckets, with one cell per bucket pair."""
    sizes_df = anchors_df.groupBy("anchor").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    # The number of codewords is fixed, so the broadcast size is bounded regardless of corpus size.
    joined_df = anchors_df.join(
        broadcast(sizes_df.filter("parts > 1")), "anchor", "left"
    ).fillna(1, "parts")
    bucket = pmod(xxhash64("fingerprint"), col("parts"))
    other_bucket = col("other")
    tile = least(bucket, other_bucket) * col("parts") + greatest(bucket, other_bucket)
    replicated_df = joined_df.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    return replicated_df.select(
        (shiftleft("anchor", _TILE_BITS) + tile).alias("cell"), "fingerprint", "home"
    )


class _CellMembers(NamedTuple):
    """Fingerprints sorted by cell. Rows flagged as ``home`` are compared with all other rows in the same cell."""

    cells: np.ndarray
    prints: np.ndarray
    home: np.ndarray

    def layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, row count and home row count of each cell."""
        starts = np.flatnonzero(np.r_[True, self.cells[1:] != self.cells[:-1]])
        return (
            starts,
            np.diff(starts, append=len(self.cells)),
            np.add.reduceat(self.home, starts, dtype=np.int64),
        )

    def comparisons(self) -> int:
        _, sizes, home_counts = self.layout()
        return int(sizes @ home_counts)


def _split_cell_by_bands(
    fingerprints: np.ndarray, is_home: np.ndarray, max_distance: int
) -> list[_CellMembers]:
    """Regroup a cell by each of ``max_distance + 1`` disjoint bit bands. Close pairs match on at least one band."""
    bits = np.uint64(1) << np.arange(BITS, dtype=np.uint64)
    bit_imbalance = [
        abs(2 * np.count_nonzero(fingerprints & bit) - len(fingerprints))
        for bit in bits
    ]
    bits_by_selectivity = bits[np.argsort(bit_imbalance, kind="stable")]
    bands = []
    for band_idx in range(max_distance + 1):
        keys = fingerprints & np.bitwise_or.reduce(
            bits_by_selectivity[band_idx :: max_distance + 1]
        )
        order = np.argsort(keys)
        bands.append(_CellMembers(keys[order], fingerprints[order], is_home[order]))
    return bands


def _find_close_pairs(members: _CellMembers, max_distance: int) -> Iterator[np.ndarray]:
    """Yield each cell's fingerprint pairs within ``max_distance``, in batches of shape (2, n)."""
    starts, sizes, home_counts = members.layout()
    use_brute_force = np.ones(len(starts), bool)
    for cell in np.flatnonzero(home_counts > _LARGE_CELL_THRESHOLD):
        rows = slice(starts[cell], starts[cell] + sizes[cell])
        bands = _split_cell_by_bands(
            members.prints[rows], members.home[rows], max_distance
        )
        if (
            2 * sum(band.comparisons() for band in bands)
            < sizes[cell] * home_counts[cell]
        ):
            use_brute_force[cell] = False
            for band in bands:
                yield from _find_close_pairs(band, max_distance)
    home_rows = np.flatnonzero(members.home & np.repeat(use_brute_force, sizes))
    candidate_starts = np.repeat(starts, sizes)[home_rows]
    candidate_counts = np.repeat(sizes, sizes)[home_rows]
    for chunk in split_by_budget(candidate_counts, _COMPARISONS_PER_BATCH):
        left = np.repeat(members.prints[home_rows[chunk]], candidate_counts[chunk])
        right = members.prints[
            concat_ranges(candidate_starts[chunk], candidate_counts[chunk])
        ]
        is_close = (np.bitwise_count(left ^ right) <= max_distance) & (left != right)
        yield np.stack([left[is_close], right[is_close]])


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    """Union the sets of all ``pairs`` in place. On entry and exit, ``roots`` maps each node to its set's minimum."""
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _spanning_links(members: _CellMembers, max_distance: int) -> pa.RecordBatch:
    """Return at most one edge per fingerprint, preserving the connected components of the close pairs."""
    nodes = np.sort(members.prints)
    nodes = nodes[np.r_[True, nodes[1:] != nodes[:-1]]]
    roots = np.arange(len(nodes))
    pending_pairs = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for pairs in _find_close_pairs(members, max_distance):
        pending_pairs.append(np.searchsorted(nodes, pairs))
        num_pending += pairs.shape[1]
        if num_pending > len(nodes):
            _union_pairs(roots, np.hstack(pending_pairs))
            pending_pairs, num_pending = pending_pairs[:1], 0
    _union_pairs(roots, np.hstack(pending_pairs))
    non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
    signed_nodes = nodes.view(np.int64)
    return pa.record_batch(
        {"left": signed_nodes[non_root_idx], "right": signed_nodes[roots[non_root_idx]]}
    )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by cell so that no cell spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start or buffered and buffered[0]["cell"][0].as_py() != cells[0]:
            yield pa.Table.from_batches([*buffered, batch[:last_cell_start]])
            buffered = []
        buffered.append(batch[last_cell_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _link_cells(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_cell(batches):
        cells, fingerprints, is_home = (column.to_numpy() for column in table.columns)
        yield _spanning_links(
            _CellMembers(cells, fingerprints.view(np.uint64), is_home), max_distance
        )


def hamming_links(
    fingerprints_df: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``left``, ``right``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must be materialized and have distinct values in its ``fingerprint`` column. Anchors with more
    than ``tile_rows`` rows are split across multiple tasks, each holding at most roughly twice that many rows.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be at least 0 and below {BITS // 2}.")
    cells_df = _assign_cells(assign_anchors(fingerprints_df, max_distance), tile_rows)
    return (
        cells_df.repartition(
            get_shuffle_parallelism(fingerprints_df.sparkSession), "cell"
        )
        .sortWithinPartitions("cell")
        .mapInArrow(partial(_link_cells, max_distance), "left long, right long")
    )
