"""Tokenize texts into blocks and map words to ids with a sharded vocabulary of any size.

Each block is dictionary-encoded. Only its distinct words are shuffled to the vocabulary shards, so a word that makes
up a third of the corpus is sent once per block. Frequent words get small ids, which compress well.

A text larger than a block is split into segments, each stored as its own block. A segment overlaps both neighbours by
a few words. These margins complete the n-grams that span segment boundaries, but are neither counted nor scored.
"""

import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    monotonically_increasing_id,
    spark_partition_id,
    substring_index,
)
from pyspark.sql.types import ArrayType, StructType

from metricloom.llm.batches import text_slices, utf8_bytes, sanitize_text
from metricloom.llm.frames import checkpoint, with_shuffle_cleanup
from metricloom.llm.ngram_trie import NO_WORD
from metricloom.llm.ngrams import Words
from metricloom.llm.shards import (
    PACKET_DDL,
    ShardHandler,
    ShardFiles,
    query_shards,
    unpack_replies,
    pack,
    pack_chunks,
    build_packets,
    unpack,
)
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_BYTES = 6 * 2**20
SHARD_WORDS = 500_000
MARGIN_WORDS = 31

# The end-of-text token is the empty string, which cannot collide with a real word.
_END_TOKEN = ""
_SLICES_PER_BLOCK = 16
_WORD = re.compile(rb"\S+")
_TO_WORD_END = re.compile(rb"\s*\S*")


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def _words_to_bytes(words: pa.Array) -> np.ndarray:
    text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type)
    )
    return np.frombuffer(text[0].as_buffer(), np.uint8)


def _argsort_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return a stable descending argsort of the counts. Most words occur once and need no sorting."""
    repeated = np.flatnonzero(counts > 1)
    order = np.argsort(-counts[repeated].astype(np.int64), kind="stable")
    return np.concatenate(
        [repeated[order], np.flatnonzero(counts == 1), np.flatnonzero(counts == 0)]
    )


def _block(
    keys: pa.Array,
    texts: pa.Array,
    owned_range: slice = slice(None),
    part_of: str | None = None,
) -> pa.RecordBatch:
    """Encode texts as one block, with tokens as frequency ranks and words sorted by hash to be contiguous per shard."""
    words = Words.of(pc.ascii_lower(texts))
    dictionary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    lengths = np.bincount(words.owners, minlength=len(texts))
    tokens = np.insert(words.codes, np.cumsum(lengths), len(dictionary) - 1)
    order = _hash_words(utf8_bytes(dictionary)).argsort()
    counts = np.bincount(tokens[owned_range], minlength=len(order))[order]
    codes = np.empty(len(order), np.int32)
    codes[order[_argsort_by_frequency(counts)]] = np.arange(len(order))
    row = {
        "n_words": [len(dictionary)],
        "n_tokens": [len(tokens[owned_range])],
        "words": [pack([_words_to_bytes(dictionary.take(order)), counts])],
        "tokens": [
            pack(
                [
                    codes.take(tokens),
                    lengths + 1,
                    counts,
                    np.array(owned_range.indices(len(tokens))),
                ]
            )
        ],
        "part_of": pa.array([part_of], pa.string()),
        "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
    }
    return pa.record_batch(row)


def _split_long_text(
    key: pa.Array, text: memoryview, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a long text into blocks at word boundaries. Keys may not be unique, so a generated id links the blocks."""
    text_id = uuid.uuid4().hex
    start = 0
    left_margin = []
    while start < len(text):
        stop = _TO_WORD_END.match(text, min(start + block_bytes, len(text))).end()
        right_margin = [
            word[0] for word in islice(_WORD.finditer(text, stop), MARGIN_WORDS)
        ]
        segment = b" ".join([*left_margin, text[start:stop]])
        # Only the last segment owns the end token.
        owned_range = slice(
            len(left_margin), -len(right_margin) - 1 if right_margin else None
        )
        yield _block(
            key,
            pa.array([b" ".join([segment, *right_margin])], pa.string()),
            owned_range,
            text_id,
        )
        start = stop if right_margin else len(text)
        left_margin = segment.rsplit(None, MARGIN_WORDS)[-MARGIN_WORDS:]


def _cut(
    block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, texts = [], []
    for batch in batches:
        is_long = pc.binary_length(batch["text"]).to_numpy() > block_bytes
        for row in np.flatnonzero(is_long).tolist():
            yield from _split_long_text(
                batch["key"].take([row]),
                memoryview(batch["text"][row].as_buffer()),
                block_bytes,
            )
        short_docs = batch.filter(~is_long) if is_long.any() else batch
        start = 0
        for text_slice in text_slices(
            short_docs["text"], block_bytes // _SLICES_PER_BLOCK + 1
        ):
            keys.append(short_docs["key"][start : start + len(text_slice)])
            texts.append(text_slice)
            start += len(text_slice)
            if sum(buffered.nbytes for buffered in texts) >= block_bytes:
                yield _block(pa.concat_arrays(keys), pa.concat_arrays(texts))
                keys, texts = [], []
    if texts:
        yield _block(pa.concat_arrays(keys), pa.concat_arrays(texts))


def build_token_blocks(
    docs: DataFrame,
    *,
    key_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize documents into checkpointed rows of about ``block_bytes`` of text each. Results can be unioned.

    Each text is split on ASCII whitespace, has A-Z lower-cased, and is followed by one end token.
    A text larger than a block spans several rows that share a ``part_of`` id.
    """
    texts_df = docs.select(
        col(key_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    schema = StructType.fromDDL(
        "n_words long, n_tokens long, words binary, tokens binary, part_of string"
    )
    blocks = texts_df.mapInArrow(
        partial(_cut, block_bytes),
        schema.add("keys", ArrayType(texts_df.schema["key"].dataType)),
    )
    partition_key = spark_partition_id() + monotonically_increasing_id() % 2**33
    return checkpoint(
        blocks.withColumn("block", concat_ws("/", partition_key, F.uuid()))
    )


def lane() -> Column:
    """Return the block id's integer prefix, a partition key that distributes blocks as evenly as the input was read."""
    return substring_index("block", "/", 1).cast("int")


@dataclass(frozen=True)
class Tokens:
    """A decoded block: its token ``codes``, its text ``lengths``, and the vocabulary ``ids`` and ``counts`` per code.

    Tokens outside ``own`` are the margins that overlap neighbouring segments.
    """

    own: slice
    codes: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, replies: pa.Table) -> "Tokens":
        """Decode a ``build_token_blocks`` row using its reply packets from ``look_up_words``."""
        codes, lengths, block_counts, owned_range = unpack(block["tokens"][0].as_py())
        order = _argsort_by_frequency(block_counts)
        ids_and_counts = (
            values[order].astype(np.int64) for values in unpack_replies(replies)
        )
        return cls(
            slice(*owned_range.tolist()),
            codes,
            lengths.astype(np.int64),
            *ids_and_counts,
        )

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum the per-token values for each text, excluding the margins."""
        return np.add.reduceat(
            token_values[self.own], np.cumsum(self.lengths) - self.lengths
        )


def _partition_words(
    word_bytes: np.ndarray, counts: np.ndarray, num_shards: int
) -> Iterator[tuple[int, bytes]]:
    """Yield a payload for each shard that owns any of a block's words, finding shard boundaries by binary search."""
    text = word_bytes.tobytes()
    offsets = memoryview(
        np.concatenate(
            [[0], np.flatnonzero(word_bytes == ord(" ")) + 1, [len(text) + 1]]
        )
    )

    def get_shard(word_index: int) -> int:
        return (
            zlib.crc32(text[offsets[word_index] : offsets[word_index + 1] - 1])
            * num_shards
            >> 32
        )

    start = 0
    while start < len(counts):
        stop = bisect_right(range(len(counts)), get_shard(start), start, key=get_shard)
        yield get_shard(start), pack(
            [word_bytes[offsets[start] : offsets[stop] - 1], counts[start:stop]]
        )
        start = stop


def _build_word_packets(blocks: DataFrame, num_shards: int) -> DataFrame:
    def partition_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, words in zip(batch["block"], batch["words"]):
                yield from build_packets(
                    block_id.as_py(),
                    _partition_words(*unpack(words.as_py()), num_shards),
                ).to_batches()

    return blocks.select("block", "words").mapInArrow(partition_batches, PACKET_DDL)


def _read_words(payloads: list[bytes]) -> tuple[pa.ListArray, np.ndarray]:
    """Deserialize payloads into one word list per packet and a flat array of word counts."""
    word_bytes, counts = zip(*map(unpack, payloads))
    return pc.split_pattern(
        pa.array([text.tobytes() for text in word_bytes]), " "
    ), np.concatenate(counts)


@dataclass(frozen=True)
class Vocabulary:
    """Sharded token counts for a corpus with ``size`` distinct tokens and ``n_tokens`` total occurrences."""

    files: ShardFiles
    shards: int
    size: int
    n_tokens: int

    def open_shard(self, shard: int) -> ShardHandler:
        """Return a handler that looks up word ids and counts per packet. Ids interleave the shards' frequency ranks."""
        shard_table = self.files.open(shard)

        def handle_lookups(payloads: list[bytes]) -> list[bytes]:
            words, _ = _read_words(payloads)
            ranks = pc.index_in(words.flatten(), shard_table["word"]).cast(pa.int64())
            ids = pc.add(pc.multiply(ranks, self.shards), shard + 1).fill_null(NO_WORD)
            counts = shard_table["count"].take(ranks).fill_null(0)
            return pack_chunks(
                [ids.to_numpy(), counts.to_numpy()], words.value_lengths().to_pylist()
            )

        return handle_lookups


def look_up_words(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return checkpointed reply packets with the word ids and counts for each block from ``build_token_blocks``."""
    return checkpoint(
        with_shuffle_cleanup(
            query_shards(
                _build_word_packets(blocks, vocabulary.shards), vocabulary.open_shard
            )
        )
    )


def build_vocabulary(
    blocks: DataFrame, output_dir: str, words_per_shard: int = SHARD_WORDS
) -> Vocabulary:
    """Count all tokens from ``build_token_blocks``, in enough shards that each receives about ``words_per_shard``."""
    files = ShardFiles(output_dir)
    num_shards = (blocks.agg(F.sum("n_words")).first()[0] or 0) // words_per_shard + 1

    def build_shard(key: tuple, _: pa.Table, packets: pa.Table) -> pa.Table:
        dictionary = pa.array([], pa.binary())
        totals = np.zeros(0, np.int64)
        if len(packets):
            words, counts = _read_words(packets["payload"].to_pylist())
            encoded = words.flatten().dictionary_encode()
            dictionary = encoded.dictionary
            totals = np.bincount(encoded.indices, counts).astype(np.int64)
        shard_table = pa.table({"word": dictionary, "count": totals})
        files.write(
            key[0].as_py(),
            shard_table.sort_by([("count", "descending"), ("word", "ascending")]),
            "zstd",
        )
        return pa.table({"size": [len(shard_table)], "n_tokens": [totals.sum()]})

    shard_ids = blocks.sparkSession.range(num_shards).selectExpr("int(id) AS shard")
    cogroup_inputs = shard_ids, _build_word_packets(blocks, num_shards)
    left, right = (
        df.repartitionById(num_shards, "shard").groupBy("shard")
        for df in cogroup_inputs
    )
    shard_stats = left.cogroup(right).applyInArrow(
        build_shard, "size long, n_tokens long"
    )
    return Vocabulary(
        files,
        num_shards,
        *with_shuffle_cleanup(shard_stats.groupBy().sum()).collect()[0],
    )
