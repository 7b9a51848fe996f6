"""Streaming hashes of lists that are too large for a single row."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_ROWS_PER_BATCH = 10_000


def joined_sha256(
    chunks: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    text: Column,
    separator: str,
) -> DataFrame:
    """Return ``sha256``, the lowercase hex digest of each group's texts concatenated in the given order.

    SHA-256 is sequential, so a group's chunks stream through a single task without being collected in memory.
    """
    schema = StructType(
        [*chunks.select(*group_cols).schema, *StructType.fromDDL("sha256 string")]
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for group_key, group_chunks in groupby(
            rows, lambda row: {name: row[name] for name in group_cols}
        ):
            hasher, prefix = hashlib.sha256(), ""
            for chunk in group_chunks:
                hasher.update((prefix + chunk["_text"]).encode())
                prefix = separator
            yield group_key | {"sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = hash_groups(batches)
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    df = chunks.select(*group_cols, order_by.alias("_order"), text.alias("_text"))
    return (
        df.repartition(*group_cols)
        .sortWithinPartitions(*group_cols, "_order")
        .mapInArrow(hash_partition, schema)
    )
