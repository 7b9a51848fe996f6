"""Convert texts to token IDs with a ``tokenizers`` tokenizer, encoding each distinct word in a batch only once."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from metricloom.llm.batches import concat_ranges, text_slices
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SHARED_VOCABULARY_BYTES = 32 * 2**20
_ENCODE_BATCH_BYTES = 2**16
_LINE_BYTES = 2**10
_PUNCTUATION = b".,;:!?"
# The representation of a space in a byte-level vocabulary.
_SPACE = "Ġ"


def _byte_class(*members: range | bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chain(*members))] = True
    return table


_IS_LETTER_BYTE = _byte_class(
    range(ord("A"), ord("Z") + 1), range(ord("a"), ord("z") + 1)
)
_IS_DELIMITER_BYTE = _byte_class(_PUNCTUATION)
# Leading bytes of characters that cannot be Unicode whitespace, excluding '<', which may start a special token.
_IS_NON_SPACE_BYTE = _byte_class(
    range(0x21, ord("<")), range(ord("="), 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5)
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition. Defaults to the byte-level BPE in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR.")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def supports_word_level_encoding(tokenizer_json: str) -> bool:
    """Return whether a tokenizer uses the standard byte-level regex, so no token crosses a ``_words`` boundary."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    may_cross_boundary = (
        any(token[flag] for flag in ("lstrip", "rstrip", "single_word"))
        or not token["content"].startswith("<")
        or set(token["content"].encode()) & {*b" \n", *_PUNCTUATION}
        for token in config.get("added_tokens") or ()
    )
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_standard_byte_level
        and _SPACE in config["model"]["vocab"]
        and not config.get("normalizer")
        and not any(may_cross_boundary)
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where the byte-level regex always splits. Return the segments and the segment count per text.

    Boundaries fall before a space or newline followed by a non-whitespace character, after that newline, and between a
    letter and a ``_PUNCTUATION`` character.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    current_bytes, next_bytes = data[:-1], data[1:]
    next_is_non_space = _IS_NON_SPACE_BYTE[next_bytes] & ~is_boundary[1:-1]
    is_line_end = (current_bytes == ord("\n")) & next_is_non_space
    is_boundary[: len(current_bytes)] |= (
        is_line_end | (current_bytes == ord(" ")) & next_is_non_space
    )
    is_boundary[1 : len(current_bytes) + 1] |= (
        is_line_end | _IS_LETTER_BYTE[current_bytes] & _IS_DELIMITER_BYTE[next_bytes]
    )
    boundaries = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return words, np.diff(np.searchsorted(boundaries, offsets))


class Encoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        vocabulary = self._tokenizer.get_vocab()
        self._begins_with_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._begins_with_space[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPACE)
            ]
        ] = True

    def _encode_each(self, texts: pa.Array) -> Iterator[list[int]]:
        for batch in text_slices(texts, _ENCODE_BATCH_BYTES):
            for encoding in self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            ):
                yield encoding.ids

    def _encode_distinct(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all words, plus each word's offset and length in that array.

        Most words start with a space and a letter and contain no other space. These are concatenated into lines before
        encoding, which halves the runtime, then split again at the tokens that begin with a space.
        """
        is_simple = pc.match_substring_regex(words, r"^ \pL[^ ]*$").to_numpy(
            zero_copy_only=False
        )
        lines = [
            "".join(batch.to_pylist())
            for batch in text_slices(words.filter(is_simple), _LINE_BYTES)
        ]
        simple_ids = np.fromiter(
            chain.from_iterable(self._encode_each(pa.array(lines, pa.string()))),
            np.uint32,
        )
        other_ids = [
            np.array(ids, np.uint32)
            for ids in self._encode_each(words.filter(~is_simple))
        ]
        offsets = np.r_[
            np.flatnonzero(self._begins_with_space[simple_ids]),
            np.cumsum([len(simple_ids), *map(len, other_ids)]),
        ]
        inverse_order = np.argsort(np.argsort(~is_simple, kind="stable"))
        return (
            np.concatenate([simple_ids, *other_ids]),
            offsets[inverse_order],
            np.diff(offsets)[inverse_order],
        )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, counts = zip(*map(_words, text_slices(texts)))
        dictionary_array = pa.concat_arrays(words).dictionary_encode()
        del words
        ids, starts, lengths = self._encode_distinct(dictionary_array.dictionary)
        for codes in np.split(
            dictionary_array.indices.to_numpy(), np.cumsum(np.concatenate(counts))[:-1]
        ):
            yield ids[concat_ranges(starts[codes], lengths[codes])]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return an iterator over the token IDs of each text. Texts must be non-null."""
        if self._by_word:
            return chain.from_iterable(
                map(self._encode_by_word, text_slices(texts, _SHARED_VOCABULARY_BYTES))
            )
        return (np.array(ids, np.uint32) for ids in self._encode_each(texts))
