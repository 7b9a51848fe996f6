"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The index maps the rarest words of each key
phrase to their positions in the templates. The second pass looks up those words in each document. Where all rare words
of a phrase align at the same offset, the template's key phrases are verified and its full text is scored.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from metricloom.llm.batches import apply_text_udf, text_slices, utf8_bytes
from metricloom.llm.frames import text_or_empty
from metricloom.llm.license_templates import TEMPLATES, Template
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_SCORE = 0.7
RARE_WORDS_PER_PHRASE = 2
# Maximum number of words inserted or deleted between two words that a document shares with a template.
MAX_DRIFT = 4

_MATCH_SCHEMA = (
    "template int, label string, first_word long, last_word long, score double"
)
_ANY_DOCUMENT = b""
_TO_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def _words(text: bytes) -> list[bytes]:
    """Split text into runs of digits, letters and non-ASCII characters, lower-casing A-Z."""
    return text.translate(_TO_WORD_BYTES).split()


class _ParsedTemplate(NamedTuple):
    """A template's words and the index ranges of its key phrases."""

    label: str
    words: list[bytes]
    phrases: list[range]


def _parse_template(template: Template) -> _ParsedTemplate:
    words, phrases = [], []
    for i, part in enumerate(re.split(r"[{}]", template.wording)):
        start = len(words)
        words += _words(part.encode())
        if i % 2:
            phrases.append(range(start, len(words)))
    if not phrases or not all(phrases):
        raise ValueError(
            f"A template needs key phrases with words in them: {template.wording!r}"
        )
    return _ParsedTemplate(template.label, words, phrases)


class RareWordIndex:
    """A positional inverted index of the words with the highest inverse document frequency (IDF) in each key phrase."""

    def __init__(
        self,
        templates: Sequence[_ParsedTemplate],
        idf: Mapping[bytes, float],
        min_score: float,
    ):
        self._wordings = templates
        self._idf = idf
        self._min_score = min_score
        self._postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            for phrase in template.phrases:
                for pos in sorted(phrase, key=lambda pos: -idf[template.words[pos]])[
                    :RARE_WORDS_PER_PHRASE
                ]:
                    self._postings[template.words[pos]].append(
                        (template_id, phrase, pos)
                    )
        self._rare_words = frozenset(self._postings)

    def _phrases_in(self, words: list[bytes]) -> set[tuple[int, range, int]]:
        """Return (template id, phrase, offset) wherever a phrase's postings align and all its words match."""
        if self._rare_words.isdisjoint(words):
            return set()
        hit_counts = Counter(
            (template_id, phrase, doc_pos - template_pos)
            for doc_pos, word in enumerate(words)
            if word in self._rare_words
            for template_id, phrase, template_pos in self._postings[word]
        )
        return {
            (template_id, phrase, offset)
            for (template_id, phrase, offset), count in hit_counts.items()
            if count == min(RARE_WORDS_PER_PHRASE, len(phrase))
            and offset + phrase.start >= 0
            and words[offset + phrase.start : offset + phrase.stop]
            == self._wordings[template_id].words[phrase.start : phrase.stop]
        }

    def _score(
        self, template: _ParsedTemplate, offsets: Sequence[int], words: list[bytes]
    ) -> float:
        """Return the IDF-weighted fraction of a template's words found in, around and between its key phrases."""
        bounds = [
            0,
            *(
                pos
                for phrase in template.phrases
                for pos in (phrase.start, phrase.stop)
            ),
            len(template.words),
        ]
        shifts = [offsets[0] - MAX_DRIFT, *offsets, offsets[-1] + MAX_DRIFT]
        missing = Counter()
        for start, stop, before, after in zip(
            bounds[::2], bounds[1::2], shifts, shifts[1:]
        ):
            missing += Counter(template.words[start:stop]) - Counter(
                words[max(start + before, 0) : stop + after]
            )
        return 1 - sum(map(self._idf.get, missing.elements())) / sum(
            map(self._idf.get, template.words)
        )

    def matches(self, words: list[bytes]) -> list[tuple]:
        """Return (template id, label, first word, last word, score) for each notice, in document order."""
        hits, results = self._phrases_in(words), []
        drifts = sorted(range(-MAX_DRIFT, MAX_DRIFT + 1), key=abs)
        for template_id, phrase, offset in hits:
            template, offsets = self._wordings[template_id], [offset]
            if phrase != template.phrases[0]:
                continue
            for previous, current in zip(template.phrases, template.phrases[1:]):
                candidates = (
                    offsets[-1] + drift
                    for drift in drifts
                    if current.start + drift >= previous.stop
                )
                if (
                    next_offset := next(
                        (x for x in candidates if (template_id, current, x) in hits),
                        None,
                    )
                ) is None:
                    break
                offsets.append(next_offset)
            else:
                if (score := self._score(template, offsets, words)) >= self._min_score:
                    last_word = offsets[-1] + template.phrases[-1][-1]
                    results.append(
                        (
                            template_id,
                            template.label,
                            offset + phrase.start,
                            last_word,
                            score,
                        )
                    )
        return sorted(results, key=lambda match: (match[2], match[0]))

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return the word count and licence matches for each text."""
        return [
            (len(words), self.matches(words))
            for words in map(_words, utf8_bytes(texts))
        ]


def _count_documents(
    vocabulary: frozenset[bytes], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = Counter({_ANY_DOCUMENT: 0})
    for batch in batches:
        counts[_ANY_DOCUMENT] += len(batch)
        for texts in text_slices(batch["text"]):
            for text in utf8_bytes(texts):
                counts.update(vocabulary.intersection(_words(text)))
    yield pa.record_batch({"word": list(counts), "documents": list(counts.values())})


def _inverse_document_frequencies(
    docs: DataFrame, text: str, vocabulary: frozenset[bytes]
) -> dict[bytes, float]:
    """Compute each vocabulary word's IDF over all documents. Each task emits at most one row per word."""
    count_fn = partial(_count_documents, vocabulary)
    counts_df = docs.select(text_or_empty(text).alias("text")).mapInArrow(
        count_fn, "word binary, documents long"
    )
    totals = Counter(
        {
            bytes(word): total
            for word, total in counts_df.groupBy("word").sum("documents").collect()
        }
    )
    return {
        word: 1 + math.log((1 + totals[_ANY_DOCUMENT]) / (1 + totals[word]))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Scan each full text for licence notices, adding or replacing the ``n_words`` and ``licenses`` columns.

    Each match has a ``template`` index, a ``label``, the zero-based ``first_word`` and ``last_word`` positions of its
    key phrases, and a ``score`` from ``min_score`` to 1: the IDF-weighted fraction of the template's words found.
    Matches may overlap and are sorted by first word, then by template. A null or empty text has no words and no
    matches. All rows are preserved, including duplicates, and empty input gives empty output.
    """
    parsed_templates = [_parse_template(template) for template in templates]
    vocabulary = frozenset(
        word for template in parsed_templates for word in template.words
    )
    index = RareWordIndex(
        parsed_templates,
        _inverse_document_frequencies(docs, text, vocabulary),
        min_score,
    )
    result = apply_text_udf(
        index.scan, f"n_words long, licenses array<struct<{_MATCH_SCHEMA}>>", text
    )
    return docs.withColumns(
        {"n_words": result["n_words"], "licenses": result["licenses"]}
    )
