"""Pack tokenized documents into training sequences using first-fit decreasing bin packing.

Each document is split into full-length chunks and one remainder. The chunks are hash-partitioned into groups of
bounded size, and each group is packed independently, using a tournament tree to find the first sequence that fits.
"""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from metricloom.llm.batches import sanitize_text
from metricloom.llm.frames import checkpoint, text_or_empty
from metricloom.llm.tokenizing import (
    Encoder,
    supports_word_level_encoding,
    read_tokenizer,
)
from metricloom.operators.joins import broadcast_if_small
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

SEQUENCE_LENGTH = 1024
GROUP_BYTES = 4 * 2**20
ID_TYPE = np.dtype("<u4")

_PIECES_PER_BATCH = 2_000
_SEQUENCE_BITS = 32
_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, twin long, ids binary"


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node stores the maximum of its subtree."""

    def __init__(self, bins: int, capacity: int):
        self._leaves = 1 << max(bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Assign an item to the first bin with enough capacity and return its index. Runs in logarithmic time."""
        free, node = self._room, 1
        if size > free[node]:
            raise ValueError(f"No bin has room for {size}.")
        while node < self._leaves:
            node = 2 * node + (free[2 * node] < size)
        bin_idx = node - self._leaves
        free[node] -= size
        while (node := node // 2) and free[node] != (
            max_free := max(free[2 * node], free[2 * node + 1])
        ):
            free[node] = max_free
        return bin_idx


class Part(NamedTuple):
    """A slice of an item: ``length`` units starting at offset ``skip``."""

    item: int
    skip: int
    length: int


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[Part]]:
    """Assign each item to the first bin that fits, in descending size order. Ties preserve input order."""
    tree = TournamentTree(len(sizes), capacity)
    bins = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_idx = tree.place(sizes[item])
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(Part(item, 0, sizes[item]))
    return bins


def reduce_padding(
    bins: list[list[Part]], capacity: int, max_padding: float
) -> list[list[Part]]:
    """Split the emptiest bins across the largest gaps while the padding ratio exceeds ``max_padding``.

    Splitting is sometimes the only way to reduce padding, e.g. when every item is just over half the bin capacity.
    """
    bins = [list(parts) for parts in bins]
    free = [capacity - sum(part.length for part in parts) for parts in bins]
    total_size = len(bins) * capacity - sum(free)
    max_bins = max(
        math.ceil(total_size / capacity),
        math.floor(total_size / capacity / (1 - max_padding)),
    )
    emptiest_first = sorted(range(len(bins)), key=lambda bin_idx: -free[bin_idx])
    n_excess = max(len(bins) - max_bins, 0)
    unassigned = [
        part for bin_idx in emptiest_first[:n_excess] for part in bins[bin_idx]
    ]
    for bin_idx in emptiest_first[n_excess:]:
        while unassigned and free[bin_idx]:
            part = unassigned.pop()
            fill_length = min(part.length, free[bin_idx])
            bins[bin_idx].append(part._replace(length=fill_length))
            free[bin_idx] -= fill_length
            if fill_length < part.length:
                unassigned.append(
                    Part(part.item, part.skip + fill_length, part.length - fill_length)
                )
    return [bins[bin_idx] for bin_idx in sorted(emptiest_first[n_excess:])]


def _cut_documents(
    definition: str,
    by_word: bool,
    capacity: int,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into chunks of at most ``capacity`` tokens. ``twin`` numbers duplicate rows within a task.

    Token ids are serialized with the narrowest dtype that fits the document's maximum: two bytes for most vocabularies.
    """
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = Encoder(definition, by_word)
    occurrences = Counter()
    column_names = ["id", "twin", "start", "doc_tokens", "width", "ids"]
    for batch in batches:
        chunks = []
        for row, (tag, ids) in enumerate(
            zip(batch["tag"].to_pylist(), encoder.encode(batch["text"]), strict=True)
        ):
            dtype = np.min_scalar_type(
                max(int(ids.max(initial=0)), end_id)
            ).newbyteorder("<")
            data = ids.astype(dtype).tobytes() + end_id.to_bytes(
                dtype.itemsize, "little"
            )
            width = dtype.itemsize
            row_hash = xxhash.xxh3_64_intdigest(data, width) ^ tag
            occurrences[row_hash] += 1
            for start in range(0, len(ids) + 1, capacity):
                chunk = data[start * width : (start + capacity) * width]
                chunks.append(
                    (row, occurrences[row_hash], start, len(ids) + 1, width, chunk)
                )
            if len(chunks) >= _PIECES_PER_BATCH or row == len(batch) - 1:
                row_indices, *other_columns = map(pa.array, zip(*chunks))
                yield pa.record_batch(
                    [batch["id"].take(row_indices), *other_columns], column_names
                )
                chunks = []


def _pack_group(capacity: int, max_padding: float, group: pa.Table) -> pa.Table:
    group = group.sort_by("draw")
    ids = [
        np.frombuffer(chunk["ids"], f"<u{chunk['width']}")
        for chunk in group.select(["ids", "width"]).to_pylist()
    ]
    bins = reduce_padding(
        first_fit_decreasing(list(map(len, ids)), capacity), capacity, max_padding
    )
    records = []
    for bin_idx, parts in enumerate(bins):
        offset = 0
        for part in parts:
            records.append((*part, bin_idx, offset))
            offset += part.length
    items, skips, lengths, bin_indices, offsets = np.array(records, np.int64).T
    return pa.table(
        {
            "id": group["id"].take(items),
            "start": group["start"].to_numpy()[items] + skips,
            "length": lengths,
            "doc_tokens": group["doc_tokens"].take(items),
            "sequence_id": (group["group"][0].as_py() << _SEQUENCE_BITS) + bin_indices,
            "offset": offsets,
            "twin": group["twin"].take(items),
            "ids": [
                ids[item][skip : skip + length].astype(ID_TYPE).tobytes()
                for item, skip, length, _, _ in records
            ],
        }
    )


def _with_duplicate_offsets(df: DataFrame) -> DataFrame:
    """Extend ``id`` with the duplicate count in ``earlier`` partitions. Usually 0, as duplicates tend to co-locate."""
    hashed = df.withColumns(
        {"content": xxhash64("id", "text"), "part": spark_partition_id()}
    )
    prior_count = F.sum("count").over(
        Window.partitionBy("content").orderBy("part")
    ) - col("count")
    offsets = (
        hashed.groupBy("content", "part")
        .count()
        .select("content", "part", prior_count.alias("earlier"))
    )
    joined = hashed.join(
        broadcast_if_small(checkpoint(offsets.filter("earlier > 0"))),
        ["content", "part"],
        "left",
    )
    composite_id = struct("id", coalesce("earlier", lit(0)).alias("earlier"))
    return joined.select(
        composite_id.alias("id"), xxhash64(composite_id).alias("tag"), "text"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    max_padding: float = 0.01,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    number_copies: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``sequence_length``.

    Returns one row per chunk: ``key``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id`` (unique, not consecutive), ``offset`` within that sequence (chunks are contiguous), and ``ids`` as
    little-endian 32-bit integers. Every token belongs to exactly one chunk. Null or empty text yields only ``end_id``.
    Duplicate rows and null keys are packed normally, other columns are ignored, and empty input produces no chunks.
    ``number_copies`` adds ``copy``, a 1-based row number among rows with the same key and text. This scans ``docs``
    twice, so the input must be materialized.

    Each group holds chunks for about ``group_bytes`` of text, regardless of document length. Remainders are split
    further only in groups whose padding ratio exceeds ``max_padding`` after first-fit decreasing.
    """
    if sequence_length < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "sequence_length must be positive, and max_padding at least 0 and below 1."
        )
    definition = read_tokenizer(tokenizer_file)
    df = docs.select(
        col(key).alias("id"),
        xxhash64(key).alias("tag"),
        sanitize_text(text).alias("text"),
    )
    if number_copies:
        df = _with_duplicate_offsets(df)
    key_field = f"id {df.schema['id'].dataType.simpleString()}"
    n_groups = (
        docs.agg(F.sum(octet_length(text_or_empty(text)) + 1)).first()[0] or 0
    ) // group_bytes + 1
    chunk_docs = partial(
        _cut_documents,
        definition,
        supports_word_level_encoding(definition),
        sequence_length,
        end_id,
    )

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(sequence_length, max_padding, group)

    chunks = (
        df.mapInArrow(
            chunk_docs,
            f"{key_field}, twin long, start long, doc_tokens long, width long, ids binary",
        )
        .withColumn(
            "draw", xxhash64(lit(seed), "id", "twin", "start", "doc_tokens", "ids")
        )
        .withColumn("group", pmod("draw", lit(n_groups)))
        .groupBy("group")
        .applyInArrow(pack, f"{key_field}, {_PIECE_SCHEMA}")
    )
    if number_copies:
        chunks = chunks.withColumns(
            {"id": col("id.id"), "copy": col("id.earlier") + col("twin")}
        )
    return chunks.drop("twin").withColumnRenamed("id", key)


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per ``sequence_id``.

    Each row has the unpadded token count ``tokens``, the chunk ``offsets`` and the concatenated ``ids``.
    The ids are padded to ``sequence_length`` unless the token count is a power of two.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_chunks.alias("pieces")
    )
    ids = aggregate("pieces", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"]))
    padded_ids = rpad(
        ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    output_ids = when(bit_count("tokens") == 1, ids).otherwise(padded_ids)
    return sequences.select(
        "sequence_id",
        "tokens",
        col("pieces.offset").alias("offsets"),
        output_ids.alias("ids"),
    )
