"""Process Arrow batches of text in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from metricloom.llm.frames import text_or_empty
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

SLICE_BYTES = 2 * 2**20


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the first item, is at most ``budget``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // budget)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < stop
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split the array into contiguous chunks of about ``target_bytes`` bytes, keeping each text intact."""
    return (
        texts[chunk]
        for chunk in split_by_budget(pc.binary_length(texts).to_numpy(), target_bytes)
    )


def utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes. On bytes, ``lower`` and ``split`` only handle ASCII letters and whitespace."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so that Python can decode the column."""
    return make_valid_utf8(text_or_empty(column))


def apply_text_udf(
    func: Callable[[pa.Array], Sequence], return_type: str, column: str
) -> Column:
    """Apply ``func`` to chunks of complete texts from ``column`` as an Arrow UDF returning ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array(func(chunk), arrow_type) for chunk in text_slices(texts)]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return arrow_udf(process_batch, spark_type)(sanitize_text(column))
