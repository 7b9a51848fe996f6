"""Hashed bag-of-n-grams features (word and character) for a batch of texts.

Character n-grams do not cross word boundaries, so they are hashed once per distinct word rather than per occurrence.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The odd multipliers of the SplitMix64 generator.
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)

CHARACTERS_AT_ONCE = 2**20


class Words(NamedTuple):
    """Dictionary-encoded words in order, each with a ``vocabulary`` index (``codes``) and a text index (``owners``)."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise the texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.not_equal(words, "")
        encoded = words.filter(non_empty).dictionary_encode()
        text_indices = (
            pc.list_parent_indices(word_lists).filter(non_empty).cast(pa.int32())
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(texts),
        )

    def respelt(self, replacements: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry replaced by the corresponding entry in ``replacements``."""
        encoded = replacements.dictionary_encode()
        return self._replace(
            vocabulary=encoded.dictionary, codes=encoded.indices.to_numpy()[self.codes]
        )

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Sum ``per_word``, which has one value per vocabulary entry, over the words of each text."""
        return np.bincount(self.owners, per_word[self.codes], self.texts)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value."""
    values = values * _MULTIPLIERS[0]
    return (values ^ values >> np.uint64(32)) * _MULTIPLIERS[1]


class _VocabularyChunk(NamedTuple):
    """The ``words`` in a vocabulary chunk, their partial hashes, and the character n-grams that start in the chunk."""

    words: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    buckets: np.ndarray


class NgramBag:
    """A sparse matrix of texts by hash buckets, where each row holds the relative frequencies of a text's n-grams.

    Features are the words, the character n-grams of the given ``sizes`` in each '<word>', and word bigrams if
    ``word_pairs`` is set. A text with no words has an all-zero row. Character n-grams are hashed in chunks of
    ``CHARACTERS_AT_ONCE`` and only the first chunk is cached, so even a very long word needs little extra memory.
    """

    def __init__(
        self,
        words: Words,
        sizes: Sequence[int],
        bucket_bits: int,
        word_pairs: bool = False,
    ):
        self.words = words
        self.width = 2**bucket_bits
        self._run_sizes = sizes
        self._shift = np.uint64(64 - bucket_bits)
        self._marked = "".join([f"<{word}>" for word in words.vocabulary.to_pylist()])
        lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64) + 2
        self._bounds = np.append(0, np.cumsum(lengths))
        self._first_stretch = None
        word_hashes = np.zeros(len(lengths), np.uint64)
        for chunk in self._stretches():
            word_hashes[chunk.words] += chunk.hashes
        self._word_buckets = self._buckets(word_hashes)

        pair_starts = (
            np.flatnonzero(words.owners[1:] == words.owners[:-1])
            if word_pairs
            else np.zeros(0, int)
        )
        self._pair_owners = words.owners[pair_starts]
        pair_hashes = (
            hash_uint64(word_hashes)[words.codes[pair_starts]]
            + word_hashes[words.codes[pair_starts + 1]]
        )
        self._pair_buckets = self._buckets(pair_hashes)
        pair_counts = np.bincount(self._pair_owners, minlength=words.texts)
        self.sizes = np.maximum(
            words.sums(1 + sum(np.maximum(lengths - size + 1, 0) for size in sizes))
            + pair_counts,
            1,
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hash_uint64(hashes) >> self._shift).astype(np.int32)

    def _stretch(self, start: int) -> _VocabularyChunk:
        sizes = self._run_sizes
        text = self._marked[start : start + CHARACTERS_AT_ONCE + max(sizes) - 1]
        characters = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        ) + np.uint64(1)
        text_lengths = np.diff(self._bounds.clip(start, start + len(text)))
        word_ids = np.arange(len(text_lengths), dtype=np.int32).repeat(text_lengths)
        chunk = slice(CHARACTERS_AT_ONCE)
        # One row per character, holding the bucket of each n-gram that starts there, or -1 if there is none.
        ngrams = np.full((len(text), len(sizes)), -1, np.int32)
        rolling_hash = characters
        for size in range(2, max(sizes) + 1):
            rolling_hash = rolling_hash[:-1] * _MULTIPLIERS[0] + characters[size - 1 :]
            if size in sizes:
                within_word = word_ids[: len(rolling_hash)] == word_ids[size - 1 :]
                ngrams[: len(rolling_hash), sizes.index(size)] = np.where(
                    within_word, self._buckets(rolling_hash), -1
                )
        characters = characters[chunk]
        word_ids = word_ids[chunk]
        ngrams = ngrams[chunk]
        char_offsets = np.arange(start, start + len(word_ids)) - self._bounds[word_ids]
        word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        words = word_ids[word_starts]
        spans = np.diff(word_starts, append=len(word_ids))
        hashes = np.add.reduceat(
            hash_uint64(characters | char_offsets.astype(np.uint64) << np.uint64(32)),
            word_starts,
        )
        remaining = self._bounds[words + 1] - start - word_starts
        return _VocabularyChunk(
            words,
            hashes,
            sum((remaining - n + 1).clip(0, spans) for n in sizes),
            ngrams[ngrams >= 0],
        )

    def _stretches(self) -> Iterator[_VocabularyChunk]:
        if self._marked:
            self._first_stretch = self._first_stretch or self._stretch(0)
            yield self._first_stretch
        yield from map(
            self._stretch,
            range(CHARACTERS_AT_ONCE, len(self._marked), CHARACTERS_AT_ONCE),
        )

    def means(self, per_bucket: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector, giving the mean of ``per_bucket`` over each text's n-grams."""
        per_word = per_bucket[self._word_buckets].astype(float)
        for words, _, counts, buckets in self._stretches():
            starts = (np.cumsum(counts) - counts)[counts > 0]
            per_word[words[counts > 0]] += np.add.reduceat(
                per_bucket.take(buckets), starts
            )
        pair_sums = np.bincount(
            self._pair_owners, per_bucket[self._pair_buckets], self.words.texts
        )
        return (self.words.sums(per_word) + pair_sums) / self.sizes

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector: split each text's value evenly over its n-grams and sum by bucket."""
        per_ngram = per_text / self.sizes
        per_word = np.bincount(
            self.words.codes, per_ngram[self.words.owners], len(self.words.vocabulary)
        )
        totals = np.bincount(self._word_buckets, per_word, self.width).astype(
            float, copy=False
        )
        for words, _, counts, buckets in self._stretches():
            totals += np.bincount(buckets, per_word[words].repeat(counts), self.width)
        return totals + np.bincount(
            self._pair_buckets, per_ngram[self._pair_owners], self.width
        )
