"""Detect and redact credentials in text using only Spark built-in functions.

Known formats are matched with regular expressions. Unknown formats are detected by computing Shannon entropy over a
sliding window of each long token. All operations are row-local, so scanning requires no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from metricloom.llm.frames import text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex rule that flags leftmost non-overlapping matches whose ``group`` has length >= ``shortest``."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class Alphabet:
    """An ASCII character class with its sliding ``window`` size and entropy threshold in ``bits`` per character."""

    characters: str
    window: int
    bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Hexadecimal, Base32 and Base64. Each threshold is about two standard deviations below a random window's mean entropy.
ALPHABETS = (
    Alphabet("0-9a-fA-F", window=20, bits=3.0),
    Alphabet("A-Z2-7", window=24, bits=3.6),
    Alphabet("A-Za-z0-9+/_-", window=24, bits=4.0),
)

# Known false positives: high-entropy tokens that are not secrets.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+[/_-]?)++$",  # words, camelCase names and slugs
    r"^[A-Z_]++$",  # uppercase words and constants
    r"^(?:[/_-]*+(?:[A-Z]?[a-z]++[0-9]{0,2}|[0-9]{1,4})(?![A-Za-z0-9]))++[/_-]*+$",  # paths and versioned names
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|abcdefgh|0123456789",  # placeholders and sequential characters
)

ENTROPY = "entropy"
MASK = "[SECRET]"

_TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
_ASCII_CODES = 128
_WINDOWS_PER_CHUNK = 64
_UTF32_BOM = bytes.fromhex("0000feff")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it at each use inside an array function."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or maximum of an array. Stride doubling takes log n passes, versus n for appending."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))
        return aggregate(
            transform(levels, lambda level: F.pow(2, level).cast("int")),
            array,
            scan_step,
        )

    return _let(values, scan)


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the ``start`` and ``end`` code point offsets of the ``pattern`` matches that satisfy ``predicate``."""

    def compute_spans(matches: Column, is_selected: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            lambda a, b: a + b,
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: struct(
                (end - length(match)).alias("start"), end.alias("end")
            ),
        )
        selected_spans = F.filter(spans, lambda _, i: is_selected[i])
        return when(array_contains(is_selected, True), selected_spans).otherwise(
            F.array()
        )

    def filter_matches(matches: Column) -> Column:
        return _let(
            transform(matches, lambda match: predicate(match)),
            lambda is_selected: compute_spans(matches, is_selected),
        )

    return _let(regexp_extract_all(text, lit(pattern), 0), filter_matches)


def peak_entropy(
    token: Column, window: int, stop_threshold: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window`` of an ASCII token.

    A window's entropy is log2(window) - sum(c * log2(c)) / window over its character counts c. Each step updates two
    counts, and therefore two terms of the sum. The search stops at the first window that reaches ``stop_threshold``.
    Returns null if the token is shorter than the window.
    """
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    term_deltas = lit([after - before for before, after in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(state: Column, code: Column, delta: int) -> Column:
        counts = state["counts"]
        count = state["counts"][code]
        new_counts = concat(
            F.slice(counts, 1, code),
            F.array(count + delta),
            F.slice(counts, code + 2, _ASCII_CODES),
        )
        return make_state(
            new_counts,
            state["total"] + delta * term_deltas[count + min(delta, 0)],
            state["least"],
        )

    def update_min_total(state: Column, i: Column) -> Column:
        return make_state(
            state["counts"],
            state["total"],
            when(i >= window - 1, least(state["least"], state["total"])),
        )

    def max_entropy(state: Column) -> Column:
        return math.log2(window) - state["least"] / window

    def scan_windows(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            after_eviction = when(
                i >= window, update_count(acc, codes[i - window], -1)
            ).otherwise(acc)
            next_state = _let(
                _let(after_eviction, lambda state: update_count(state, codes[i], 1)),
                lambda state: update_min_total(state, i),
            )
            return when(max_entropy(acc) >= stop_threshold, acc).otherwise(next_state)

        initial_state = make_state(
            array_repeat(lit(0), _ASCII_CODES), lit(0.0), lit(None).cast("double")
        )
        return aggregate(
            transform(codes, lambda _, i: i), initial_state, step, max_entropy
        )

    return _let(
        transform(split(token, ""), lambda character: F.ascii(character)), scan_windows
    )


def _has_high_entropy_window(run: Column, alphabet: Alphabet) -> Column:
    """Check a character run for a high-entropy window, using overlapping chunks to skip low-entropy regions cheaply.

    Chunks are deduplicated first. A chunk with k distinct characters is skipped if log2(k) is below the threshold.
    """
    window = alphabet.window
    threshold = alphabet.bits
    stride = _WINDOWS_PER_CHUNK
    chunks = regexp_extract_all(
        run, lit(f"(?=(.{{{window},{window + stride - 1}}})).{{1,{stride}}}"), 1
    )

    def is_high_entropy(chunk: Column) -> Column:
        has_enough_distinct = size(array_distinct(split(chunk, ""))) >= 2**threshold
        return when(
            has_enough_distinct, peak_entropy(chunk, window, threshold) >= threshold
        ).otherwise(False)

    return exists(array_distinct(chunks), is_high_entropy)


def _is_high_entropy_token(
    token: Column, alphabets: Sequence[Alphabet], allow_list: Sequence[str]
) -> Column:
    def has_high_entropy_run(alphabet: Alphabet) -> Column:
        runs = regexp_extract_all(
            token, lit(f"[{alphabet.characters}]{{{alphabet.window},}}"), 0
        )
        return exists(runs, lambda run: _has_high_entropy_window(run, alphabet))

    is_high_entropy = lit(False)
    for alphabet in alphabets:
        is_high_entropy |= has_high_entropy_run(alphabet)
    is_allowed = (
        token.rlike("|".join(f"(?:{entry})" for entry in allow_list))
        if allow_list
        else lit(False)
    )
    return when(is_allowed, False).otherwise(is_high_entropy)


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    alphabets: Sequence[Alphabet] = ALPHABETS,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return secrets in a non-null text as an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Spans are sorted by start, then by kind in ``patterns`` order with 'entropy' last. Spans of different kinds may
    overlap. An entropy span covers a whole token in which a window reaches the threshold of one of the ``alphabets``.
    ``allow_list`` holds Java regexes that suppress such tokens; it never suppresses a match of ``patterns``.
    """

    def make_length_filter(rule: SecretPattern) -> Callable[[Column], Column]:
        if not rule.group:
            return lambda match: length(match) >= rule.shortest
        return (
            lambda match: length(regexp_extract(match, rule.pattern, rule.group))
            >= rule.shortest
        )

    def add_rank(spans: Column, rank: int) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span["start"].alias("start"),
                lit(rank).alias("rank"),
                span["end"].alias("end"),
            ),
        )

    spans_by_kind = [
        _find_match_spans(text, rule.pattern, make_length_filter(rule))
        for rule in patterns
    ]
    if alphabets:
        token_regex = f"[{_TOKEN_CHARACTERS}]{{{min(alphabet.window for alphabet in alphabets)},}}"
        whole_token_regex = f"(?<![{_TOKEN_CHARACTERS}]){token_regex}"
        spans_by_kind.append(
            _find_match_spans(
                text,
                whole_token_regex,
                lambda token: _is_high_entropy_token(token, alphabets, allow_list),
            )
        )
    kinds = lit([*(rule.kind for rule in patterns), ENTROPY])
    return transform(
        sort_array(
            concat(*(add_rank(spans, rank) for rank, spans in enumerate(spans_by_kind)))
        ),
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )


def mask_spans(text: Column, spans: Column, mask: str = MASK) -> Column:
    """Replace the sorted ``spans`` in ``text`` with ``mask``, merging overlapping or adjacent spans."""

    def build_masked_text(
        starts: Column, max_ends: Column, utf32_text: Column
    ) -> Column:
        def build_segment(end: Column, i: Column) -> Column:
            next_start = get(starts, i + 1)
            unmasked_bytes = substring(
                utf32_text,
                4 * end + 1,
                coalesce(4 * (next_start - end), length(utf32_text)),
            )
            segment = concat(
                lit(mask), decode(concat(lit(_UTF32_BOM), unmasked_bytes), "UTF-32")
            )
            return when(next_start <= end, "").otherwise(segment)

        return concat(
            left(text, starts[0]), array_join(transform(max_ends, build_segment), "")
        )

    def apply_mask(sorted_spans: Column) -> Column:
        # UTF-32 allows constant-time offset lookups; on a string, Spark scans from the start for every substring.
        inputs = struct(
            sorted_spans["start"].alias("starts"),
            _prefix_scan(sorted_spans["end"], greatest).alias("reached"),
            encode(text, "UTF-32").alias("wide"),
        )
        masked_text = _let(
            inputs,
            lambda bound: build_masked_text(
                bound["starts"], bound["reached"], bound["wide"]
            ),
        )
        return when(size(sorted_spans) == 0, text).otherwise(masked_text)

    return _let(spans, apply_mask)


def scan_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    alphabets: Sequence[Alphabet] = ALPHABETS,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace a ``secrets`` column containing the ``secret_spans`` of each full text.

    All rows, including duplicates, and all other columns are preserved. Null and empty texts have no spans, and empty
    input produces empty output.
    """
    return docs.withColumn(
        "secrets", secret_spans(text_or_empty(text), patterns, alphabets, allow_list)
    )


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    mask: str = MASK,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    alphabets: Sequence[Alphabet] = ALPHABETS,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace all ``secret_spans`` with ``mask``, preserving rows, other columns and null or secret-free texts."""
    return docs.withColumn(
        text,
        mask_spans(
            col(text),
            secret_spans(text_or_empty(text), patterns, alphabets, allow_list),
            mask,
        ),
    )
