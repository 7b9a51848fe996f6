"""An inverted multi-index over vectors (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised independently, and the pair of nearest centroids identifies its cell. Two
small codebooks therefore define a large number of cells, which a query probes in order of summed subvector distance.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    size,
)

from metricloom.llm.frames import bounded_sample, checkpoint
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

TRAINING_VECTORS = 30_000
VECTORS_PER_CELL = 16
MAX_CENTROIDS = 1_024

_LLOYD_ITERATIONS = 12
_ROWS_PER_BATCH = 4_096


def filter_valid_vectors(
    vectors: DataFrame, key: str, vector: str, dimension: int | None = None
) -> DataFrame:
    """Select ``id`` and ``vector`` for rows with a non-null key and a finite, non-zero vector (of the given length)."""
    df = vectors.select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    df = df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return df if dimension is None else df.filter(size("vector") == dimension)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = combined.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(combined), len(values) // max(len(combined), 1))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of ``left`` and ``right`` with a single matrix product."""
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids using Lloyd's algorithm with k-means++ initialisation."""
    initial_centroids = [points[0]]
    min_sq_dists = np.square(points - points[0]).sum(axis=1)
    while len(initial_centroids) < num_centroids and min_sq_dists.sum() > 0:
        initial_centroids.append(
            points[rng.choice(len(points), p=min_sq_dists / min_sq_dists.sum())]
        )
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(points - initial_centroids[-1]).sum(axis=1)
        )
    centroids = np.array(initial_centroids)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        for axis, values in enumerate(points.T):
            centroids[sizes > 0, axis] = (
                np.bincount(labels, values, len(centroids))[sizes > 0]
                / sizes[sizes > 0]
            )
    return centroids


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second subvectors. Centroids i and j map to cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> "Codebooks":
        rng = np.random.default_rng(seed)
        halves = np.hsplit(sample, [sample.shape[1] // 2])
        return cls(
            *(
                _kmeans(np.ascontiguousarray(half), num_centroids, rng)
                for half in halves
            )
        )

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id of each point."""
        first, second = np.hsplit(points, [self.first.shape[1]])
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each query subvector to the centroids in its codebook."""
        first, second = np.split(query, [self.first.shape[1]])
        return np.square(self.first - first).sum(axis=1), np.square(
            self.second - second
        ).sum(axis=1)

    def cell_distances(self, query: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the squared distance from the query to each given cell's centroids, summed over both subvectors."""
        first_dists, second_dists = self.half_distances(query)
        return (
            first_dists[cells // len(second_dists)]
            + second_dists[cells % len(second_dists)]
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. A heap tracks the frontier of the grid formed by the two sorted codebooks."""
        first_dists, second_dists = self.half_distances(query)
        row_offsets = (np.argsort(first_dists) * len(second_dists)).tolist()
        columns = np.argsort(second_dists).tolist()
        row_dists = np.sort(first_dists).tolist()
        column_dists = np.sort(second_dists).tolist()
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield row_offsets[row] + columns[column]
            if column + 1 < len(column_dists):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(row_dists):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """The checkpointed ``entries`` (id, vector, cell), their codebooks, and the entry count per cell."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray


def build_multi_index(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    training_vectors: int = TRAINING_VECTORS,
    max_centroids: int = MAX_CENTROIDS,
    seed: int = 0,
) -> MultiIndex:
    """Index all valid rows, fitting the codebooks on a random sample of at most ``training_vectors`` rows.

    Rows are dropped if their key is null, or if their vector is null, is zero, has a null or non-finite component,
    or does not have the most common length. Duplicate rows become separate entries, other columns are ignored, and
    input with no valid rows gives an empty index. Each codebook grows with the row count, up to ``max_centroids``.
    Every task holds one value per cell in memory, and there are up to ``max_centroids`` squared cells.
    """
    dimension_counts = (
        filter_valid_vectors(vectors, key, vector)
        .groupBy(size("vector").alias("dimension"))
        .count()
    )
    dimension, count = dimension_counts.orderBy(desc("count"), "dimension").first() or (
        1,
        0,
    )
    valid_df = filter_valid_vectors(vectors, key, vector, dimension)
    sample = as_matrix(
        bounded_sample(valid_df, training_vectors, ["id", "vector"], seed).toArrow()[
            "vector"
        ]
    )
    num_centroids = min(math.isqrt(count // VECTORS_PER_CELL) + 1, max_centroids)
    codebooks = Codebooks.fit(
        sample if len(sample) else np.zeros((1, dimension)), num_centroids, seed
    )

    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(as_matrix(batch)), pa.int32())

    entries = checkpoint(
        valid_df.withColumn("cell", arrow_udf(assign_cells, "int")("vector"))
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes)
