"""Test the n-gram model against a dict-based reference, and its compact data structures against plain arrays."""

import math
import zlib
from collections import Counter
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.llm import ngram_trie, shards, vocabulary
from metricloom.llm.elias_fano import EliasFano, PackedArray
from metricloom.llm.jobs import language_model_scores
from metricloom.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from metricloom.llm.ngram_trie import Distinct, Trie, build_levels
from metricloom.llm.shards import ShardFiles, pack, unpack
from metricloom.llm.vocabulary import lane, build_token_blocks
from tests.llm.corpus import (
    WORD_PATTERN,
    ascii_lower,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_parquet_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, records

START, END = ("start",), ("end",)


class ReferenceModel:
    """Dict-based interpolated absolute discounting. Weights are quantized to ``bits`` bits unless ``bits`` is None."""

    def __init__(self, texts, order=3, bits=8):
        self.order, self.bits = order, bits
        self.counts = Counter(
            ngram
            for text in texts
            for ngrams in self._endings(text)
            for ngram in ngrams
        )
        self.totals, self.followers = Counter(), Counter(
            ngram[:-1] for ngram in self.counts
        )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
        count_freqs = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        ratios = {
            n: count_freqs[n, 1] / max(count_freqs[n, 1] + 2 * count_freqs[n, 2], 1)
            for n in range(2, order + 1)
        }
        self.discounts = {n: min(max(ratio, 0.05), 0.95) for n, ratio in ratios.items()}

    def _endings(self, text):
        """Return the n-grams ending at each token, shortest first."""
        tokens = (START, *WORD_PATTERN.findall(ascii_lower(text)), END)
        return [
            [tokens[end - n : end] for n in range(1, min(end, self.order) + 1)]
            for end in range(2, len(tokens) + 1)
        ]

    def _rounded(self, weight):
        if not (weight and self.bits):
            return weight
        step = math.log(0.05 / self.totals[()]) / (2**self.bits - 2)
        return math.exp(round(math.log(weight) / step) * step)

    def probability(self, ngrams):
        probability = (self.counts[ngrams[0]] + 1) / (
            self.totals[()] + self.followers[()] + 1
        )
        for ngram in ngrams[1:]:
            if total := self.totals[ngram[:-1]]:
                discount = self.discounts[len(ngram)]
                discounted = self._rounded(
                    max(self.counts[ngram] - discount, 0) / total
                )
                probability = (
                    discounted
                    + self._rounded(discount * self.followers[ngram[:-1]] / total)
                    * probability
                )
        return probability

    def row(self, doc_id, text) -> dict:
        token_ngrams = self._endings(text)
        return {
            "doc_id": doc_id,
            "n_tokens": len(token_ngrams),
            "n_known": sum(ngrams[0] in self.counts for ngrams in token_ngrams),
            "unigram_score": sum(
                math.log10(self.probability(ngrams[:1])) for ngrams in token_ngrams
            ),
            "score": sum(
                math.log10(self.probability(ngrams)) for ngrams in token_ngrams
            ),
        }


def generate_repetitive_texts(seed: int, texts: int) -> list[str]:
    """Generate synthetic texts with a vocabulary small enough that n-grams of every order repeat."""
    rng = np.random.default_rng(seed)
    return [
        " ".join(f"w{word_id}" for word_id in rng.zipf(1.8, rng.integers(0, 60)))
        for _ in range(texts)
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**60), max_size=200),
    st.lists(st.integers(0, 2**61), max_size=9),
)
def test_elias_fano_round_trip_and_successors(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    sequence = EliasFano(EliasFano.encode(values))
    assert sequence.decoded().tolist() == values.tolist()
    targets = np.concatenate(
        [
            values,
            values + 1,
            np.maximum(values - 1, 0),
            np.array(extra_targets, np.int64),
        ]
    )
    index, is_equal = sequence.successors(targets)
    assert index.tolist() == values.searchsorted(targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


@pytest.mark.parametrize("largest_gap", [2, 700, 2**40])
def test_elias_fano_reads_small_batches_in_place_and_decodes_once_for_large_batches(
    largest_gap, monkeypatch
):
    values = np.cumsum(np.random.default_rng(0).integers(0, largest_gap, 20_000))
    sequence = EliasFano(EliasFano.encode(values))
    read_sizes = []
    original_getitem = PackedArray.__getitem__

    def spy_getitem(packed, index):
        read_sizes.append(len(index))
        return original_getitem(packed, index)

    monkeypatch.setattr(PackedArray, "__getitem__", spy_getitem)
    for step, max_reads in [(200, 2_000), (1, len(values)), (1, 0)]:
        read_sizes.clear()
        positions = np.arange(0, len(values), step)
        targets = np.concatenate(
            [values[positions], values[positions] + 1, [0, values[-1], 2**60]]
        )
        index, is_equal = sequence.successors(targets)
        assert sequence[positions].tolist() == values[positions].tolist()
        assert index.tolist() == values.searchsorted(targets).tolist()
        assert is_equal.tolist() == np.isin(targets, values).tolist()
        assert sum(read_sizes) <= max_reads


def test_elias_fano_uses_log_mean_gap_plus_two_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2_048, 100_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 10 + 2.1


@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=20),
        max_size=4,
    )
)
def test_packets_round_trip(lists):
    assert [
        values.tolist()
        for values in unpack(pack(np.array(values, np.int64) for values in lists))
    ] == lists


@settings(deadline=None)
@given(
    *[
        st.lists(
            st.tuples(*[st.sampled_from([1, 2, 3, 900, 2**40])] * 3),
            min_size=1,
            max_size=40,
        )
    ]
    * 2
)
def test_trie_matches_only_stored_prefixes(stored, queries):
    ngrams = np.array(stored).T
    unique_indices, rank = Distinct.of(ngrams)
    trie = Trie(build_levels(ngrams[:, unique_indices], np.bincount(rank)))
    for level, (rows, nodes) in enumerate(trie.walk(np.array(queries).T)):
        counts = Counter(ngram[: level + 1] for ngram in stored)
        expected = {
            i: counts[ngram[: level + 1]]
            for i, ngram in enumerate(queries)
            if ngram[: level + 1] in counts
        }
        assert dict(zip(rows, trie.counts(level)[nodes])) == expected


@pytest.mark.parametrize("id_bits", [2, 17, 18, 21, 22, 23, 40])
def test_ranks_and_counts_ngrams_for_any_id_width(id_bits):
    rng = np.random.default_rng(id_bits)
    ngrams = rng.choice(
        [0, 1, 2**id_bits - 1, *rng.integers(0, 2**id_bits, 7)], (3, 4_096)
    )
    rows = list(zip(*ngrams.tolist()))
    expected = dict(sorted(Counter(rows).items()))
    distinct, counts = ngram_trie.count_distinct(ngrams)
    assert list(zip(zip(*distinct), counts)) == list(expected.items())
    merged, totals = ngram_trie.count_distinct(
        np.hstack([ngrams, distinct]), np.append([1] * len(rows), counts)
    )
    assert np.array_equal(merged, distinct) and totals.tolist() == (2 * counts).tolist()
    unique_indices, rank = Distinct.of(ngrams)
    assert [rows[i] for i in unique_indices] == list(expected) and [
        rows[i] for i in unique_indices[rank]
    ] == rows


def test_partitions_words_into_shards_without_rehashing_every_word(monkeypatch):
    words = sorted([b"", *(f"é{i}".encode() for i in range(5_000))], key=zlib.crc32)
    crc32 = zlib.crc32
    monkeypatch.setattr(zlib, "crc32", Mock(wraps=crc32))
    partitioned = []
    for shard, payload in vocabulary._partition_words(
        np.frombuffer(b" ".join(words), np.uint8), np.arange(len(words)), 7
    ):
        word_bytes, counts = unpack(payload)
        partitioned += [
            (shard, *entry)
            for entry in zip(word_bytes.tobytes().split(b" "), counts, strict=True)
        ]
    assert partitioned == [
        (crc32(word) * 7 >> 32, word, count) for count, word in enumerate(words)
    ]
    assert zlib.crc32.call_count < 200


def test_shard_is_opened_once_for_all_its_packets():
    requests = [(shard, bytes([i]) * 2**20) for i, shard in enumerate([3, 3, 3, 5, 5])]
    open_shard = Mock(
        side_effect=lambda shard: lambda payloads: [
            bytes([shard, payload[0]]) for payload in payloads
        ]
    )
    responses = pa.Table.from_batches(
        shards.serve(open_shard, shards.build_packets("block", requests).to_batches(2))
    )
    assert responses["payload"].to_pylist() == [
        bytes([shard, payload[0]]) for shard, payload in requests
    ]
    assert open_shard.call_count == 2


def test_shards_are_memory_mapped(tmp_path):
    files = ShardFiles(f"file:{tmp_path}/with space")
    table = pa.table({"words": [bytes(2**20)]})
    files.write(3, table)
    files.write(3, table)
    allocated_before = pa.total_allocated_bytes()
    mapped_table = files.open(3)
    assert pa.total_allocated_bytes() == allocated_before and mapped_table == table


@pytest.mark.parametrize(
    ("order", "bits", "shard_tokens"), [(2, 8, 10**6), (3, 8, 150), (5, 13, 700)]
)
def test_scores_match_reference_for_any_shard_size(spark, order, bits, shard_tokens):
    train_texts = generate_repetitive_texts(order, 150)
    test_texts = generate_repetitive_texts(9, 40) + ["never seen w1 w1", "w1 " * 50]
    blocks = build_token_blocks(documents(spark, train_texts), block_bytes=2_000)
    model = train_language_model(
        blocks, order=order, bits=bits, shard_tokens=shard_tokens, shard_words=40
    )
    reference = ReferenceModel(train_texts, order, bits)
    scores_df = score_texts(
        build_token_blocks(
            documents(spark, train_texts + test_texts), block_bytes=3_000
        ),
        model,
    )
    assert_same_rows(
        scores_df,
        [reference.row(*entry) for entry in enumerate(train_texts + test_texts)],
    )


def test_unseen_ngram_at_shard_boundary_uses_context_backoff(spark):
    train_texts = ["a b c", "a c", "b d a", "d", "c a b d"]
    test_texts = [" ".join(words) for words in product([*"abcd", "unknown"], repeat=3)]
    model = train_language_model(
        build_token_blocks(documents(spark, train_texts)), shard_tokens=1
    )
    reference = ReferenceModel(train_texts)
    scores_df = score_texts(
        build_token_blocks(documents(spark, test_texts)), model, waves=1
    )
    assert_same_rows(
        scores_df, [reference.row(*entry) for entry in enumerate(test_texts)]
    )


@pytest.mark.parametrize(("order", "block_bytes"), [(3, 700), (6, 60)])
def test_long_texts_are_counted_and_scored_across_block_boundaries(
    spark, order, block_bytes
):
    long_text = " ".join(generate_repetitive_texts(1, 40))[: 4 * block_bytes]
    gap = " \n" * block_bytes
    texts = [
        long_text,
        long_text,
        f"{gap}w1{gap}w2 W1{gap}",
        gap,
        "é" * block_bytes + " w1 w2",
        "w1 w2",
        None,
    ]
    rows = [
        (doc_id, text, "web")
        for doc_id, text in zip([1, 1, None, None, 2, 3, 4], texts)
    ]
    blocks = build_token_blocks(documents(spark, rows), block_bytes=block_bytes)
    reference = ReferenceModel(texts, order)
    scores_df = score_texts(
        blocks, train_language_model(blocks, order=order, shard_tokens=300)
    )
    assert_same_rows(
        scores_df, [reference.row(doc_id, text) for doc_id, text, _ in rows]
    )


def test_long_text_is_distributed_across_tasks_in_bounded_blocks(spark):
    blocks = build_token_blocks(
        documents(spark, ["two words " * 10_000]), block_bytes=5_000
    )
    rows = records(blocks.select("n_tokens", lane().alias("lane")))
    assert (
        sum(row["n_tokens"] for row in rows) == 20_001
        and max(row["n_tokens"] for row in rows) < 1_010
    )
    assert len({row["lane"] for row in rows}) == 20


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel(generate_repetitive_texts(0, 50), bits=None)
    words = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + ["unknown"]
    for context in [
        (START,),
        (START, "w1"),
        ("w1", "w2"),
        ("unknown", "w1"),
        ("w1", "unknown"),
    ]:
        ngrams = (
            [(*context, word)[-n:] for n in range(1, len(context) + 2)]
            for word in words
        )
        assert sum(map(reference.probability, ngrams)) == pytest.approx(1)


def test_frequent_word_does_not_skew_shard_sizes(spark):
    texts = [
        " ".join(f"the n{doc_id}x{position} m{position}" for position in range(100))
        for doc_id in range(100)
    ]
    model = train_language_model(
        build_token_blocks(documents(spark, texts)), shard_tokens=2_000
    )
    sizes = [
        Trie(model.levels.open(shard)).counts(0).sum()
        for shard in range(len(model.firsts))
    ]
    assert sum(sizes) == model.vocabulary.n_tokens == 30_100 and max(sizes) < 3_500


def test_saved_model_scores_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_documents()
    blocks = build_token_blocks(
        add_conflicting_columns(
            documents(spark, rows), "key", "block", "score", "tokens"
        )
    )
    train_language_model(blocks, str(tmp_path), shard_tokens=20_000)
    reference = ReferenceModel([text for _, text, _ in rows])
    scores_df = score_texts(blocks, load_language_model(spark, str(tmp_path)))
    assert_same_rows(
        scores_df, [reference.row(doc_id, text) for doc_id, text, _ in rows]
    )


def test_empty_tables(spark):
    texts = ["two words", None]
    empty_blocks = build_token_blocks(documents(spark, []))
    blocks = build_token_blocks(documents(spark, texts))
    model = train_language_model(empty_blocks)
    assert score_texts(empty_blocks, model).isEmpty()
    assert_same_rows(
        score_texts(blocks, model),
        [ReferenceModel([]).row(*entry) for entry in enumerate(texts)],
    )


def test_ngram_model_outperforms_unigram_on_held_out_text(spark):
    sentences = [generate_prose(seed, 12) for seed in range(40)]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(sentences, 5)) for _ in range(120)]
    model = train_language_model(build_token_blocks(documents(spark, texts[:100])))
    for row in records(
        score_texts(build_token_blocks(documents(spark, texts[100:])), model)
    ):
        assert row["score"] > row["unigram_score"] / 3


def test_job_matches_reference_on_sample_documents(spark, tiny_data):
    rows = read_parquet_rows(tiny_data, "documents")
    held_out = {
        row["doc_id"]: zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows
    }
    reference = ReferenceModel(
        [row["text"] for row in rows if not held_out[row["doc_id"]]]
    )
    report = records(
        language_model_scores(spark, tiny_data).withColumnRenamed(
            "base_score", "unigram_score"
        )
    )
    assert {row["doc_id"]: row.pop("held_out") for row in report} == held_out
    assert {row.pop("train_tokens") for row in report} == {reference.totals[()]}
    assert_same_rows(
        report, [reference.row(row["doc_id"], row["text"]) for row in rows]
    )
