"""Test that sequence packing round-trips token IDs exactly and that first-fit decreasing matches a linear search."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metricloom.llm import jobs
from metricloom.llm.packing import (
    assemble_sequences,
    reduce_padding,
    first_fit_decreasing,
    pack_documents,
)
from metricloom.llm.tokenizing import (
    Encoder,
    supports_word_level_encoding,
    read_tokenizer,
)
from tests.llm import corpus

SIZES_STRATEGY = st.lists(st.integers(1, 20), max_size=60)
FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u3000\x85\x1c.,!?'aZ7é中😀\x00",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    assert supports_word_level_encoding(read_tokenizer())
    return Encoder(read_tokenizer(), by_word=True)


def sequence_lengths(pieces) -> list[int]:
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
@example(texts=[""])
@example(texts=["end\n\n", "start"])
@example(texts=["\n\n<|endoftext|>"])
def test_word_level_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids.tolist() for ids in encoded] == [plain_ids(text) for text in texts]


def test_tokenizer_with_normalizer_requires_full_text_encoding():
    tokenizer_json = read_tokenizer().replace(
        '"normalizer":null', '"normalizer":{"type":"Lowercase"}'
    )
    tokenizer_json = tokenizer_json.replace(
        '"normalizer": null', '"normalizer":{"type":"Lowercase"}'
    )
    assert not supports_word_level_encoding(tokenizer_json)
    upper_ids, lower_ids = Encoder(tokenizer_json, by_word=False).encode(
        pa.array(["TWO WORDS", "two words"])
    )
    assert upper_ids.tolist() == lower_ids.tolist()


@settings(database=None)
@given(SIZES_STRATEGY)
def test_tournament_tree_selects_same_bins_as_linear_search(sizes):
    expected = []
    for size in sorted(sizes, reverse=True):
        if (
            target_bin := next(
                (bin_items for bin_items in expected if sum(bin_items) + size <= 20),
                None,
            )
        ) is None:
            expected.append(target_bin := [])
        target_bin.append(size)
    assert [
        [part.length for part in parts] for parts in first_fit_decreasing(sizes, 20)
    ] == expected


@settings(database=None)
@given(SIZES_STRATEGY)
def test_zero_max_padding_preserves_all_tokens_and_minimizes_bin_count(sizes):
    bins = reduce_padding(first_fit_decreasing(sizes, 20), 20, max_padding=0)
    token_positions = [
        (item, start + i)
        for parts in bins
        for item, start, length in parts
        for i in range(length)
    ]
    assert sorted(token_positions) == [
        (item, i) for item, size in enumerate(sizes) for i in range(size)
    ]
    assert len(bins) == -(-sum(sizes) // 20) and all(
        sum(part.length for part in parts) <= 20 for parts in bins
    )


def test_job_packs_every_token_once_with_low_padding(spark, sample_data, plain_ids):
    ids_by_doc = {
        doc["doc_id"]: [*plain_ids(doc["text"]), 0]
        for doc in corpus.read_parquet_rows(sample_data, "documents")
    }
    pieces = sorted(jobs.packed_pieces(spark, sample_data).collect())
    packed_lengths = Counter()
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and sum(lengths) >= 0.99 * 1024 * len(lengths)


def test_edge_case_rows_round_trip_across_multiple_groups(spark, plain_ids):
    rows = corpus.make_edge_case_documents()
    df = corpus.add_conflicting_columns(
        corpus.documents(spark, rows), "id", "ids", "group", "start"
    )
    packed_df = pack_documents(df, sequence_length=64, end_id=7, group_bytes=50_000)
    pieces = packed_df.collect()
    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in pieces:
        actual[piece.doc_id].update(
            enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
        )
    for doc_id, text, _ in rows:
        expected[doc_id].update(enumerate([*plain_ids(text), 7]))
    assert actual == expected and max(sequence_lengths(pieces)) == 64
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 10}) > 5


def test_duplicate_rows_are_distributed_across_groups(spark):
    pieces = pack_documents(
        corpus.documents(spark, [(1, "word " * 20, "a")] * 900), group_bytes=10_000
    ).collect()
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 200


@pytest.mark.parametrize("words, padded_to", [(3, 4), (4, 8)])
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, plain_ids, words, padded_to
):
    pieces_df = pack_documents(
        corpus.documents(spark, [" a" * words]), sequence_length=8
    )
    (sequence,) = assemble_sequences(pieces_df, 8, pad_id=9).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == [*plain_ids(" a" * words), 0, 9, 9, 9][:padded_to]
    )


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_ids_of_any_width_are_returned_as_uint32(spark, plain_ids, end_id):
    texts = ["", "a", "rather unusual vocabulary"]
    pieces = pack_documents(corpus.documents(spark, texts), end_id=end_id).collect()
    actual = {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    }
    assert actual == {
        doc_id: [*plain_ids(text), end_id] for doc_id, text in enumerate(texts)
    }


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(corpus.documents(spark, [])).collect() == []
