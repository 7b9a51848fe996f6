"""An Elias-Fano trie (Pibiri and Venturini, 2019) for one shard of an n-gram model, built or read by a single task.

Level k holds the distinct k-grams in sorted order. Its ``pointers`` are the offsets of each node's children in the
next level. Its ``words`` are the ids of each k-gram's last word, offset by the last value before its sibling group, so
the whole level is a monotonic sequence. A child is found by a successor query on its context's base plus its word id.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metricloom.llm.elias_fano import EliasFano, PackedArray
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The id for out-of-vocabulary words. Also pads n-grams that extend past the end of their text.
NO_WORD = 0

MIN_DISCOUNT = 0.05


def _bounded_argsort(keys: np.ndarray, bound: int) -> np.ndarray:
    """Argsort keys in ``[0, bound)``. Packing each index into its key and sorting is faster than ``argsort``."""
    index_bits = (len(keys) - 1).bit_length()
    overflow_bits = (bound - 1).bit_length() + index_bits - 63
    if overflow_bits > 16:
        return keys.argsort()
    if overflow_bits > 0:
        # Sort by the low 16 bits first (a radix sort in NumPy), then drop them to make room for the index.
        order = keys.astype(np.uint16).argsort(kind="stable")
        return order.take(
            _bounded_argsort(keys.take(order) >> 16, (bound - 1 >> 16) + 1)
        )
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= 2**index_bits - 1
    return packed


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.append(True, keys[1:] != keys[:-1])


class Distinct(NamedTuple):
    """The index of one occurrence of each distinct n-gram, in sorted order, and the dense ``rank`` of every n-gram."""

    examples: np.ndarray
    rank: np.ndarray

    @classmethod
    def of(cls, ngrams: Sequence[np.ndarray]) -> "Distinct":
        """Deduplicate ``ngrams``, given as one id array per position. Each sort key packs as many positions as fit."""
        keys = np.zeros(len(ngrams[0]), np.int64)
        bound = 1
        for words in ngrams:
            min_id = int(words.min())
            span = int(words.max()) - min_id + 1
            if bound * span >= 2**63:
                keys, bound = cls.of([keys]).rank.astype(np.int64), len(keys)
            keys *= span
            keys += words - min_id
            bound *= span
        order = _bounded_argsort(keys, bound)
        is_new = _run_starts(keys.take(order))
        rank = np.empty(len(keys), np.int32)
        rank[order] = np.cumsum(is_new, dtype=np.int32) - 1
        return cls(order[is_new], rank)


def count_distinct(
    ngrams: Sequence[np.ndarray], counts: np.ndarray | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct n-grams with their frequencies, or with their summed ``counts`` if given.

    If an n-gram and its count fit into one key, the packed keys are sorted directly and then unpacked.
    """
    fields = [*ngrams] if counts is None else [*ngrams, counts]
    widths = [int(values.max()).bit_length() for values in fields]
    if sum(widths) > 63:
        unique_indices, rank = Distinct.of(ngrams)
        return [words.take(unique_indices) for words in ngrams], np.bincount(
            rank, counts
        ).astype(np.int64)
    keys = fields[0].astype(np.int64)
    for values, width in zip(fields[1:], widths[1:]):
        keys <<= width
        keys |= values
    keys.sort()
    count_bits = sum(widths[len(ngrams) :])
    starts = np.flatnonzero(_run_starts(keys >> count_bits))
    if counts is None:
        totals = np.diff(starts, append=len(keys))
    else:
        totals = np.add.reduceat(keys & (2**count_bits - 1), starts)
    keys = keys.take(starts)
    return [
        keys >> sum(widths[i + 1 :]) & (2 ** widths[i] - 1) for i in range(len(ngrams))
    ], totals


@dataclass(frozen=True)
class Quantiser:
    """Quantises probabilities to ``bits``-bit codes: 0 for zero, then log-spaced steps from ``floor`` to one."""

    bits: int
    floor: float

    @property
    def one(self) -> int:
        return 2**self.bits - 1

    def encode(self, probabilities: np.ndarray) -> np.ndarray:
        return self.one - np.rint(
            np.log(probabilities) / math.log(self.floor) * (self.one - 1)
        ).astype(np.int64)

    def codebook(self) -> np.ndarray:
        """Return the lookup table from code to probability."""
        return np.append(0, np.geomspace(self.floor, 1, self.one))


def build_levels(ngrams: Sequence[np.ndarray], counts: np.ndarray) -> pa.Table:
    """Encode sorted, distinct n-grams as one row per level, with ``words``, ``pointers`` and cumulative ``counts``."""
    levels = []
    is_new = np.arange(len(counts)) == 0
    parents = np.zeros(1, np.int64)
    for words in ngrams:
        is_new[1:] |= words[1:] != words[:-1]
        starts = np.flatnonzero(is_new)
        is_word = words[starts] != NO_WORD
        nodes, totals = starts[is_word], np.add.reduceat(counts, starts)[is_word]
        pointers = np.append(nodes.searchsorted(parents), len(nodes))
        # The delta is the full word id for a first child, and otherwise the difference from the previous sibling.
        deltas, first_children = (
            np.diff(words[nodes], prepend=0),
            pointers[pointers < len(nodes)],
        )
        deltas[first_children] = words[nodes[first_children]]
        if levels:
            levels[-1]["pointers"] = EliasFano.encode(pointers)
        encoded = (
            EliasFano.encode(np.append(0, np.cumsum(terms, dtype=np.int64)))
            for terms in (deltas, totals)
        )
        levels.append(dict(zip(("words", "counts"), encoded), pointers=None))
        parents = nodes
    return pa.Table.from_pylist(levels)


def _buffer_views(table: pa.Table, column: str, view_type: type) -> list:
    return [
        view_type(scalar.as_buffer()) for scalar in table[column] if scalar.is_valid
    ]


class Trie:
    """A zero-copy view of the table returned by ``build_levels``. Levels are zero-indexed."""

    def __init__(self, levels: pa.Table):
        self._words, self._pointers, self._counts = (
            _buffer_views(levels, column, EliasFano)
            for column in ("words", "pointers", "counts")
        )

    def counts(self, level: int) -> np.ndarray:
        """Return this shard's count for each n-gram at the given level."""
        return np.diff(self._counts[level].decoded())

    def followers(self, level: int) -> np.ndarray:
        """Return the number of distinct words that follow each n-gram at the given level in this shard."""
        if level == len(self._pointers):
            return np.zeros(len(self._words[level]) - 1, np.int64)
        return np.diff(self._pointers[level].decoded())

    def walk(
        self, ngrams: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each level, yield the indices of the n-grams whose prefix matches a node, and the matching nodes."""
        rows = np.arange(len(ngrams[0]))
        start = np.zeros(1, np.int64)
        stop = len(self._words[0]) - 1
        for level, words in enumerate(self._words):
            word_ids = ngrams[level][rows]
            # The sequence has a leading 0, so the entry at the first child's index is the context's base.
            index, is_equal = words.successors(words[start] + word_ids)
            matches = np.flatnonzero(is_equal & (index <= stop) & (word_ids != NO_WORD))
            rows, nodes = rows[matches], index[matches] - 1
            yield rows, nodes
            if level < len(self._pointers):
                start = self._pointers[level][nodes]
                stop = self._pointers[level][nodes + 1]

    def smoothed(
        self,
        totals: Mapping[tuple[int, int], tuple[int, int]],
        discounts: Sequence[float],
        quantiser: Quantiser,
    ) -> pa.Table:
        """Apply absolute discounting (Ney, Essen and Kneser, 1994), returning one row per context length.

        ``shares`` holds each n-gram's discounted probability, and ``backoffs`` each context's backoff weight.
        ``totals`` maps (level, node) to the global (count, follower count) for nodes shared with other shards.
        """
        levels = range(len(self._words))
        counts = list(map(self.counts, levels))
        followers = list(map(self.followers, levels))
        for (level, node), node_totals in totals.items():
            counts[level][node], followers[level][node] = node_totals
        rows = []
        for level, discount in enumerate(discounts):
            weights = {
                "backoffs": np.where(
                    followers[level], discount * followers[level] / counts[level], 1
                ),
                "shares": (counts[level + 1] - discount)
                / counts[level].repeat(self.followers(level)),
            }
            rows.append(
                {
                    name: PackedArray.encode(quantiser.encode(x), quantiser.bits)
                    for name, x in weights.items()
                }
            )
        return pa.Table.from_pylist(rows)

    def weights(
        self, ngrams: Sequence[np.ndarray], smoothed: pa.Table, quantiser: Quantiser
    ) -> list[np.ndarray]:
        """Return each n-gram's codes: per context length, the backoff weight and then the discounted probability.

        An unseen context has a backoff weight of 1, and an unseen n-gram has a discounted probability of 0.
        """
        backoffs, probabilities = (
            _buffer_views(smoothed, column, PackedArray)
            for column in ("backoffs", "shares")
        )
        codes = []
        for level, (rows, nodes) in enumerate(self.walk(ngrams)):
            if level > 0:
                codes.append(np.zeros(len(ngrams[0]), np.uint16))
                codes[-1][rows] = probabilities[level - 1][nodes]
            if level < len(backoffs):
                codes.append(np.full(len(ngrams[0]), quantiser.one, np.uint16))
                codes[-1][rows] = backoffs[level][nodes]
        return codes


def estimate_discount(seen_once: int, seen_twice: int) -> float:
    """Return the leave-one-out discount estimate from a level's counts of counts, clamped away from 0 and 1."""
    return min(
        max(seen_once / max(seen_once + 2 * seen_twice, 1), MIN_DISCOUNT),
        1 - MIN_DISCOUNT,
    )
