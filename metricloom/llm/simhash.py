"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from metricloom.llm.anchors import BITS, TILE_ROWS, hamming_links
from metricloom.llm.batches import apply_text_udf, utf8_bytes
from metricloom.llm.components import connected_components
from metricloom.llm.frames import checkpoint
from metricloom.operators.joins import broadcast_if_small, null_safe_join, skew_join
from metricloom.session import pickle_module_by_value, get_shuffle_parallelism

pickle_module_by_value(__name__)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# The largest batch whose per-bit counts fit in a 16-bit counter.
_SHINGLES_PER_BATCH = 2**16 - 1


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _fingerprints(shingle_words: int, texts: pa.Array) -> list[int]:
    return [_fingerprint(text, shingle_words) for text in utf8_bytes(texts)]


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text column as a signed long.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in over half of the XXH64
    hashes of all shingles of ``shingle_words`` words. A shorter text is one shingle; null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return apply_text_udf(partial(_fingerprints, shingle_words), "long", text)


def _with_representatives(components: DataFrame) -> DataFrame:
    """Map each fingerprint to its component's representative (``leader``), salting components to avoid hot keys."""
    salted = components.withColumn(
        "part",
        pmod(
            xxhash64("fingerprint"),
            lit(get_shuffle_parallelism(components.sparkSession)),
        ),
    )
    min_member = F.min(struct(col("id").isNull(), "id", "fingerprint"))
    partial_minima = salted.groupBy("component", "part").agg(min_member.alias("leader"))
    representatives = partial_minima.withColumn(
        "leader", F.min("leader").over(Window.partitionBy("component"))
    )
    return salted.join(representatives, ["component", "part"]).select(
        "fingerprint", "leader"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, including duplicates: ``key``, ``fingerprint``, ``component_id`` (the group's minimum
    key) and ``leads`` (true for the representative, the document with that key). Null and blank texts have fingerprint
    0 and are linked normally. A null key represents a group only if it has no other key, and ties on key go to the
    smaller fingerprint. Other columns are ignored, and empty input produces empty output.

    Texts are read once, without truncation, and never shuffled. Fingerprints are deduplicated before comparison.
    """
    fingerprints = checkpoint(
        docs.select(
            col(key).alias("id"), fingerprint(text, shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    linked_nodes = connected_components(
        hamming_links(distinct_fingerprints, max_distance, tile_rows)
    )
    components = checkpoint(
        distinct_fingerprints.join(
            linked_nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select(
            "fingerprint", "id", coalesce("component", "fingerprint").alias("component")
        )
    )
    return skew_join(
        fingerprints, _with_representatives(components), "fingerprint"
    ).select(
        col("id").alias(key),
        "fingerprint",
        col("leader.id").alias("component_id"),
        expr("id <=> leader.id AND fingerprint = leader.fingerprint").alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one representative row, with all its columns, from each of the ``near_duplicate_groups``.

    Null and duplicate keys are supported. If rows tie on both key and fingerprint, only one is kept.
    """
    rows = docs.select(
        col(key).alias("id"), col(text).alias("text"), struct("*").alias("row")
    )
    groups = checkpoint(
        near_duplicate_groups(rows, shingle_words, max_distance, key="id")
    )
    id_stats = groups.groupBy("id").agg(
        count("*").alias("rows"), bool_or("leads").alias("leads")
    )
    ids_to_deduplicate = checkpoint(id_stats.filter("rows > 1 OR NOT leads"))
    deduplicated = null_safe_join(
        rows, broadcast_if_small(ids_to_deduplicate.select("id")), ["id"], "left_anti"
    ).select("row")
    ambiguous_ids = ids_to_deduplicate.filter("leads").select("id")
    if not ambiguous_ids.isEmpty():
        # A duplicate key does not identify the representative row, so also join on the fingerprint.
        join_keys = ["id", "fingerprint"]
        candidates = null_safe_join(
            rows, broadcast_if_small(ambiguous_ids), ["id"], "left_semi"
        )
        candidates = candidates.withColumn(
            "fingerprint", fingerprint("text", shingle_words)
        )
        unique_candidates = candidates.groupBy(*join_keys).agg(
            min_by("row", to_json("row")).alias("row")
        )
        representatives = groups.filter("leads").select(*join_keys).distinct()
        deduplicated = deduplicated.union(
            null_safe_join(
                unique_candidates, representatives, join_keys, "left_semi"
            ).select("row")
        )
    return deduplicated.select("row.*")
