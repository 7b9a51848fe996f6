"""Word, character and repetition statistics for text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from metricloom.llm.batches import apply_text_udf, utf8_bytes
from metricloom.llm.ngrams import Words, hash_uint64
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STATISTICS = (
    "n_words",
    "mean_word_length",
    "words_per_line",
    "short_word_share",
    "stutter_share",
    "repeat_word_share",
    "duplicate_line_share",
    "symbol_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "exclamation_share",
)


def _count_characters(texts: list[bytes], characters: str) -> np.ndarray:
    target_bytes = characters.encode()
    return np.array(
        [len(text) - len(text.translate(None, target_bytes)) for text in texts],
        np.int64,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _has_adjacent_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted columns of ``keys`` that equal an adjacent column."""
    equals_next = (keys[:, 1:] == keys[:, :-1]).all(axis=0)
    return (np.r_[equals_next, False] | np.r_[False, equals_next])[: keys.shape[1]]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    last_offset = WINDOW_WORDS - 1
    starts = np.flatnonzero(words.owners[last_offset:] == words.owners[:-last_offset])
    ngrams = np.stack(
        [
            words.owners[starts],
            *(words.codes[starts + offset] for offset in range(WINDOW_WORDS)),
        ]
    )
    hashes = np.zeros(len(starts), np.uint64)
    for component in ngrams:
        hashes = hash_uint64(hashes + component.astype(np.uint64))
    # Sorting on a single hash is cheap and leaves only a few candidate n-grams to compare exactly.
    order = np.argsort(hashes)
    candidates = order[_has_adjacent_duplicate(hashes[None, order])]
    candidates = candidates[np.lexsort(ngrams[:, candidates])]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[candidates[_has_adjacent_duplicate(ngrams[:, candidates])], None]
        + np.arange(WINDOW_WORDS)
    ] = True
    return np.bincount(words.owners[is_repeated], minlength=words.texts)


def count_texts(texts: list[bytes], words: Words) -> dict[str, np.ndarray]:
    """Compute the ``COUNTS`` for each text.

    These count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and words
    covered by repeated trigrams (including the first occurrence).
    """
    return {
        "n_words": np.bincount(words.owners, minlength=words.texts),
        "word_chars": words.sums(pc.utf8_length(words.vocabulary).to_numpy()).astype(
            np.int64
        ),
        "n_symbols": _count_characters(texts, SYMBOLS),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _compute_statistics(batch: pa.Array) -> pa.StructArray:
    texts, words = utf8_bytes(batch), Words.of(batch)
    counts = count_texts(texts, words)
    per_word, per_character = (
        1 / np.maximum(counts[name], 1) for name in ("n_words", "word_chars")
    )
    per_line = 1 / (_count_characters(texts, "\n") + 1)
    repeats_previous_word = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    stats = {
        "n_words": counts["n_words"].astype(float),
        "mean_word_length": counts["word_chars"] * per_word,
        "words_per_line": counts["n_words"] * per_line,
        "short_word_share": words.sums(pc.utf8_length(words.vocabulary).to_numpy() <= 3)
        * per_word,
        "stutter_share": np.bincount(
            words.owners[1:], repeats_previous_word, words.texts
        )
        * per_word,
        "repeat_word_share": counts["n_repeat_words"] * per_word,
        "duplicate_line_share": counts["n_dup_lines"] * per_line,
        "symbol_share": counts["n_symbols"] * per_character,
        "capital_share": _count_characters(texts, string.ascii_uppercase)
        * per_character,
        "digit_share": _count_characters(texts, string.digits) * per_character,
        "stop_share": _count_characters(texts, ".,;:") * per_character,
        "exclamation_share": _count_characters(texts, "!?") * per_character,
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def text_statistics(text: str = "text") -> Column:
    """Return a struct of the ``STATISTICS`` for each full text. All fields are 0 for null or empty text."""
    return apply_text_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )
