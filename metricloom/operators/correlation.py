"""Pearson correlations of many columns, using pairwise-complete observations.

With M the mask of non-missing values and Z the zero-filled values, the pairwise counts, sums, sums of squares and
cross-products are the matrix products M'M, Z'M, (Z * Z)'M and Z'Z. Each task reduces its partition to one set of
moments per pair, without duplicating any rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    max_by,
    signum,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from metricloom.functions.numeric import finite, or_zero
from metricloom.session import pickle_module_by_value
from metricloom.sources.tables import literal_table

pickle_module_by_value(__name__)

_MAX_CHUNK_ELEMENTS = 2**21

# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class _Moments(NamedTuple):
    """Pairwise moments of a set of columns.

    Entry [i, j] holds column i's mean, its centred sum of squares and its centred cross-product with column j, over
    the ``n`` rows where both are finite.
    """

    n: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "_Moments":
        is_valid = np.isfinite(values)
        # Shift each column by its first finite value, so large offsets cost no precision and constants stay exact.
        origins = np.where(
            is_valid.any(axis=0),
            values[is_valid.argmax(axis=0), np.arange(values.shape[1])],
            0,
        )
        mask = is_valid.astype(float)
        shifted = np.where(is_valid, values - origins, 0)
        n = mask.T @ mask
        sums = shifted.T @ mask
        raw_squares = np.square(shifted).T @ mask
        shifted_means = sums / np.maximum(n, 1)
        moments = cls(
            n,
            origins[:, None] + shifted_means,
            raw_squares - sums * shifted_means,
            shifted.T @ shifted - sums * shifted_means.T,
        )
        is_unstable = moments.squares < _CANCELLATION_THRESHOLD * raw_squares
        unstable_pairs = np.argwhere(np.triu(is_unstable | is_unstable.T))
        for chunk in np.array_split(
            unstable_pairs, len(unstable_pairs) * len(values) // _MAX_CHUNK_ELEMENTS + 1
        ):
            moments._measure_directly(values, is_valid, *chunk.T)
        return moments

    def _measure_directly(
        self, values: np.ndarray, is_valid: np.ndarray, i: np.ndarray, j: np.ndarray
    ) -> None:
        both_valid = is_valid[:, i] & is_valid[:, j]
        centred = []
        for col_idx, other_idx in ((i, j), (j, i)):
            origins = values[both_valid.argmax(axis=0), col_idx]
            shifted = np.where(both_valid, values[:, col_idx] - origins, 0)
            shifted_means = shifted.sum(axis=0) / self.n[i, j]
            centred.append((shifted - shifted_means) * both_valid)
            self.means[col_idx, other_idx], self.squares[col_idx, other_idx] = (
                origins + shifted_means,
                np.square(centred[-1]).sum(axis=0),
            )
        self.products[i, j] = self.products[j, i] = (centred[0] * centred[1]).sum(
            axis=0
        )

    def joined(self, other: "_Moments") -> "_Moments":
        n = self.n + other.n
        deltas = other.means - self.means
        other_weight = other.n / np.maximum(n, 1)
        means = np.where(self.n > 0, self.means + deltas * other_weight, other.means)
        weighted_deltas = self.n * other_weight * deltas
        squares = self.squares + other.squares
        products = self.products + other.products
        return _Moments(
            n,
            means,
            squares + weighted_deltas * deltas,
            products + weighted_deltas * deltas.T,
        )

    def by_pair(self) -> dict[str, np.ndarray]:
        i, j = np.nonzero(np.triu(self.n))
        column_stats = {
            "mean_i": self.means,
            "mean_j": self.means.T,
            "ii": self.squares,
            "jj": self.squares.T,
        }
        return {"i": i, "j": j} | {
            name: x[i, j]
            for name, x in (
                {"n": self.n} | column_stats | {"ij": self.products}
            ).items()
        }


def _partition_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the pairwise moments of each key in a partition.

    Batches must hold ``key`` followed by the value columns, and rows with the same key must be contiguous.
    """

    def iter_chunks() -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            key_codes = (
                batch["key"].field("name").dictionary_encode().indices.to_numpy()
            )
            chunk_size = _MAX_CHUNK_ELEMENTS // batch.num_columns + 1
            starts = {
                *np.flatnonzero(np.diff(key_codes)) + 1,
                *range(0, len(batch), chunk_size),
            }
            for start, stop in pairwise([*sorted(starts), len(batch)]):
                yield batch["key"][start]["name"].as_py(), batch[start:stop]

    def compute_moments(chunk: pa.RecordBatch) -> tuple[pa.Scalar, _Moments]:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in chunk.columns[1:]]
        )
        return chunk["key"][0], _Moments.of(values)

    for _, key_chunks in groupby(iter_chunks(), lambda item: item[0]):
        key, moments = reduce(
            lambda acc, x: (acc[0], acc[1].joined(x[1])),
            (compute_moments(chunk) for _, chunk in key_chunks),
        )
        pairs = moments.by_pair()
        yield pa.record_batch({"key": pa.repeat(key, len(pairs["n"]))} | pairs)


def correlations(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Pearson correlation matrix in long format, in a single pass.

    Each pair uses the ``n`` rows where both values are finite, and ``r`` is null if either column is constant over
    those rows. Pairs with no such rows are included only when ``by`` is empty.
    """
    key_name = to_json(struct(*by)) if by else lit("")
    key = struct(
        key_name.alias("name"),
        *(col(column).alias(f"by_{idx}") for idx, column in enumerate(by)),
    ).alias("key")
    keyed_df = df.select(
        key,
        *(
            col(column).cast("double").alias(f"x{idx}")
            for idx, column in enumerate(columns)
        ),
    )
    moments_ddl = ", ".join(
        f"{field} double" for field in ("n", "mean_i", "mean_j", "ii", "jj", "ij")
    )
    schema = StructType(
        [
            *keyed_df.select("key").schema.toNullable(),
            *StructType.fromDDL(f"i long, j long, {moments_ddl}"),
        ]
    )
    partial_moments = (
        keyed_df.sortWithinPartitions("key.name") if by else keyed_df
    ).mapInArrow(_partition_moments, schema)

    pair_window = Window.partitionBy("key", "i", "j")
    mean_deltas = {
        f"d_{a}": col(f"mean_{a}") - max_by(f"mean_{a}", "n").over(pair_window)
        for a in "ij"
    }
    centred_sums = (
        expr(
            f"sum({a}{b} + n * d_{a} * d_{b}) - sum(n * d_{a}) * sum(n * d_{b}) / sum(n) AS {a}{b}"
        )
        for a, b in ("ii", "jj", "ij")
    )
    upper_triangle = (
        partial_moments.withColumns(mean_deltas)
        .groupBy("key", "i", "j")
        .agg(F.sum("n").cast("long").alias("n"), *centred_sums)
    )
    if not by:
        column_indices = literal_table(
            df.sparkSession, zip(range(len(columns))), "j long"
        )
        upper_triangle = column_indices.withColumn(
            "i", expr("explode(sequence(0, j))")
        ).join(upper_triangle, ["i", "j"], "left")
    corr = finite(
        expr("IF(ii > 0 AND jj > 0, IF(i = j, 1, ij / sqrt(ii) / sqrt(jj)), NULL)")
    )
    full_matrix = upper_triangle.withColumn(
        "ends", explode(array_distinct(array(array("i", "j"), array("j", "i"))))
    )
    return full_matrix.select(
        *(col(f"key.by_{idx}").alias(column) for idx, column in enumerate(by)),
        *(
            lit(list(columns))[col("ends")[idx]].alias(f"column_{suffix}")
            for idx, suffix in enumerate("ab")
        ),
        or_zero("n").alias("n"),
        when(F.abs(corr) > 1, signum(corr)).otherwise(corr).alias("r"),
    )
