"""Elias-Fano encoding of monotone sequences, with zero-copy reads and vectorized queries.

For n values below u, the low log2(u / n) bits of each are stored verbatim. The high bits go into a bit vector in which
each value sets the bit at its high part plus its index. This takes about log2(u / n) + 2 bits per value.
"""

import numpy as np

from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_HEADER = np.dtype([("count", "<i8"), ("width", "<i8")])
_WORD_BYTES = 8

# Decode the entire sequence when it has at most this many values per query.
_DECODED_PER_READ = 8


class PackedArray:
    """A zero-copy view of bit-packed, fixed-width integers of up to 56 bits."""

    def __init__(self, buffer):
        self._count, self.width = np.frombuffer(buffer, _HEADER, 1).item()
        n_offsets = self._count * self.width // 8 + 1
        # Overlapping words start at every byte offset, so reading any value takes one load and a shift.
        self._words = np.ndarray(n_offsets, "<i8", buffer, _HEADER.itemsize, strides=1)
        self._octets = np.frombuffer(buffer, np.uint8, n_offsets, _HEADER.itemsize)
        self.nbytes = _HEADER.itemsize + self._padded(self._count * self.width)

    @staticmethod
    def _padded(n_bits: int) -> int:
        return (n_bits // 64 + 2) * _WORD_BYTES

    @classmethod
    def encode(cls, values: np.ndarray, width: int) -> bytes:
        """Pack the lowest ``width`` bits of each value."""
        octets = (
            np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, _WORD_BYTES)
        )
        if width % 8:
            packed = np.packbits(
                np.unpackbits(octets, axis=1, count=width, bitorder="little"),
                bitorder="little",
            )
        else:
            packed = np.ascontiguousarray(octets[:, : width // 8])
        header = np.array((len(values), width), _HEADER)
        return header.tobytes() + packed.tobytes().ljust(
            cls._padded(len(values) * width), b"\0"
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        if self.width == 8:
            return self._octets.take(index).astype(np.int64)
        offsets = index * self.width
        return self._words[offsets >> 3] >> (offsets & 7) & (2**self.width - 1)


def _set_bit_positions(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    )


class EliasFano:
    """A zero-copy view of a non-decreasing sequence of non-negative integers.

    Once a query batch is large relative to the sequence, all values are decoded and cached for subsequent lookups.
    """

    def __init__(self, buffer):
        self._lows = PackedArray(buffer)
        self._highs = np.frombuffer(buffer, "<u8", offset=self._lows.nbytes)
        ones_before = np.append(
            0, np.cumsum(np.bitwise_count(self._highs), dtype=np.int64)
        )
        self._before_word = {
            1: ones_before,
            0: 64 * np.arange(len(ones_before)) - ones_before,
        }
        self._values = None

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        max_value = int(values[-1]) if len(values) else 0
        width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
        high_bits = np.zeros(
            (((max_value >> width) + len(values) + 1) // 64 + 1) * 64, bool
        )
        # The bit vector starts and ends with a zero, so the values sharing a high part are delimited by two zeros.
        high_bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        return (
            PackedArray.encode(values, width)
            + np.packbits(high_bits, bitorder="little").tobytes()
        )

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the one or zero bits with these ranks, reading only the words that span them."""
        if not len(ranks):
            return ranks
        word_ranks = self._before_word[bit]
        start, stop = word_ranks.searchsorted([ranks.min(), ranks.max()], "right")
        words = self._highs[start - 1 : stop] if bit else ~self._highs[start - 1 : stop]
        return _set_bit_positions(words)[ranks - word_ranks[start - 1]] + 64 * (
            start - 1
        )

    def __len__(self) -> int:
        return len(self._lows)

    def _is_worth_decoding(self, queries: np.ndarray) -> bool:
        return len(self) > 0 and (
            self._values is not None or len(queries) * _DECODED_PER_READ >= len(self)
        )

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        if self._is_worth_decoding(index):
            return self.decoded().take(index)
        return (self._select(1, index) - index - 1) << self._lows.width | self._lows[
            index
        ]

    def decoded(self) -> np.ndarray:
        """Return all values as a shared, read-only array."""
        if self._values is None:
            index = np.arange(len(self))
            values = _set_bit_positions(self._highs)
            values -= index + 1
            if self._lows.width:
                values <<= self._lows.width
                values |= self._lows[index]
            values.flags.writeable = False
            self._values = values
        return self._values

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (the length if none) and an exact-match mask."""
        if self._is_worth_decoding(targets):
            index = self.decoded().searchsorted(targets)
            return index, self.decoded().take(index, mode="clip") == targets
        width = self._lows.width
        max_zero_rank = self._before_word[0][-1] - 1
        zero_ranks = (
            np.minimum((targets >> width) + offset, max_zero_rank) for offset in (0, 1)
        )
        index, stop = (self._select(0, rank) - rank for rank in zero_ranks)
        target_lows = targets & (2**width - 1)
        # Binary search on the low bits of the values that share the target's high part.
        pending = np.flatnonzero(index < stop)
        low, high = index[pending], stop[pending]
        while len(pending):
            middle = (low + high) >> 1
            is_less = self._lows[middle] < target_lows[pending]
            low = np.where(is_less, middle + 1, low)
            high = np.where(is_less, high, middle)
            index[pending] = low
            unresolved = np.flatnonzero(low < high)
            pending = pending[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return index, (index < stop) & (self._lows[index] == target_lows)
