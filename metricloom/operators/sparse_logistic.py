"""Ridge logistic regression on a sparse design, for any number of factors of any cardinality.

Rows are encoded numerically and packed into tiles once. Each pass over the tiles computes the loss, gradient and
Hessian diagonal, which is all that ``quasi_newton`` needs. Coefficients are held in arrays while they are small enough
to serialize with each task. For larger models, ``sparse_blocks`` keeps them in a table without collecting them to
the driver.

An encoded row is an array of its success count, failure count, term indices and term values.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    explode,
    expr,
    lit,
    nvl2,
    sqrt,
    when,
)

from metricloom.functions.numeric import or_zero
from metricloom.functions.vectors import as_matrix
from metricloom.operators.linear_algebra import sum_matrices
from metricloom.operators.logistic import pattern_derivatives
from metricloom.operators.ordering import running_totals
from metricloom.operators.quasi_newton import minimise
from metricloom.operators.regression import INTERCEPT
from metricloom.operators.sparse_blocks import fit_in_blocks
from metricloom.operators.sparse_curvature import SparseCurvature
from metricloom.operators.sparse_design import (
    COEFFICIENTS_SCHEMA,
    Design,
    Slot,
    join_term_values,
    build_features,
)
from metricloom.session import materialize, pickle_module_by_value
from metricloom.sources.tables import literal_table

pickle_module_by_value(__name__)

TOLERANCE = 1e-3
MAX_ARRAY_TERMS = 500_000

# Maximum number of patterns in the preconditioner, and minimum rows per pattern. Neither affects the result.
_HEAVY_PATTERNS, _HEAVY_ROWS = 200_000, 16

_TILE_ROWS = 1_000


def _row_derivatives(rows: np.ndarray, point: np.ndarray) -> tuple:
    """Return the term indices and values, the loss, and its first and second derivatives in each row's log-odds."""
    indices, values = np.hsplit(rows[:, 2:], 2)
    indices = indices.astype(np.int64)
    return (
        indices,
        values,
        *pattern_derivatives(
            (point[indices] * values).sum(axis=1), rows[:, 0], rows[:, 1]
        ),
    )


def _term_derivatives(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return the loss (split evenly across terms), gradient and Hessian diagonal, with one column per term."""
    indices, values, loss, slopes, curvatures = _row_derivatives(rows, point)
    derivatives = slopes[:, None] * values, curvatures[:, None] * values**2
    per_term = (
        np.bincount(indices.ravel(), derivative.ravel(), len(point))
        for derivative in derivatives
    )
    return np.array([np.full(len(point), loss / len(point)), *per_term])


def _pack_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into fixed-size arrays, padded with zero-weight rows. Spark reads these far faster than single rows."""
    for batch in filter(len, batches):
        rows = np.pad(as_matrix(batch["row"]), ((0, -len(batch) % _TILE_ROWS), (0, 0)))
        yield pa.record_batch({"tile": list(rows.reshape(len(rows) // _TILE_ROWS, -1))})


class _InArrays:
    """The objective function, backed by NumPy arrays with one element per term."""

    def __init__(
        self,
        tiles_df: DataFrame,
        frequent_patterns: np.ndarray,
        penalties: np.ndarray,
        point: np.ndarray,
        kept: Sequence[np.ndarray],
    ):
        self._tiles = tiles_df
        self._heavy = frequent_patterns
        self._penalties = penalties
        self.point = point
        self.kept = kept
        width = frequent_patterns.shape[1]
        sums = sum_matrices(
            tiles_df,
            lambda batch: _term_derivatives(batch.reshape(-1, width), point),
            (3, len(point)),
        )
        self.loss = sums[0].sum() + penalties @ point**2 / 2
        self.gradient = sums[1] + penalties * point
        self._curvature = sums[2] + penalties

    def dots(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        return np.array([[a @ b for b in right] for a in left])

    def scaled(self, vector: np.ndarray) -> np.ndarray:
        if not len(self._heavy):
            return vector / self._curvature
        indices, values, _, _, curvatures = _row_derivatives(self._heavy, self.point)
        return SparseCurvature(self._curvature, indices, values, curvatures).solve(
            vector
        )

    def moved(self, point: np.ndarray, kept: Sequence[np.ndarray]) -> "_InArrays":
        return _InArrays(self._tiles, self._heavy, self._penalties, point, kept)


def _index_terms(df: DataFrame, design: Design, terms_df: DataFrame) -> DataFrame:
    """Encode each ``row`` as a numeric array using the term indices in ``place``. Empty slots get index 0, value 0."""
    values = (nvl2(name, slot.value, lit(0.0)) for name, slot in design.items())
    encoded_row = array("hits", "misses", *map(or_zero, design), *values).alias("row")
    return materialize(
        join_term_values(df, design, terms_df, "place").select(encoded_row)
    )


def _fit_in_arrays(
    df: DataFrame, design: Design, l2: float, gradient_tolerance: float
) -> tuple[DataFrame, float]:
    occurrences_df = df.select(
        explode(build_features(design)["term"]).alias("term"), lit(1).alias("terms")
    )
    penalty = when(col("term") == INTERCEPT, 0.0).otherwise(float(l2)).alias("penalty")
    indexed_df = running_totals(occurrences_df.dropna().distinct(), ["term"], ["terms"])
    terms_df = materialize(
        indexed_df.select("term", col("terms_before").alias("place"), penalty)
    )
    encoded_df = _index_terms(df, design, terms_df)
    width = 2 + 2 * len(design)
    vocabulary = terms_df.toArrow().sort_by("place")
    frequency = expr("row[0] + row[1]")
    top_patterns = (
        encoded_df.filter(frequency >= _HEAVY_ROWS)
        .orderBy(frequency.desc())
        .limit(_HEAVY_PATTERNS)
        .toArrow()
    )
    frequent_patterns = (
        pc.list_flatten(top_patterns["row"]).to_numpy().reshape(-1, width)
    )
    tiles_df = materialize(encoded_df.mapInArrow(_pack_tiles, "tile array<double>"))
    optimum = minimise(
        _InArrays(
            tiles_df,
            frequent_patterns,
            vocabulary["penalty"].to_numpy(),
            np.zeros(len(vocabulary)),
            (),
        ),
        gradient_tolerance,
    )
    return (
        encoded_df.sparkSession.createDataFrame(
            pa.table({"term": vocabulary["term"], "coefficient": optimum.point})
        ),
        optimum.loss,
    )


def sparse_ridge_logistic(
    patterns_df: DataFrame,
    design: Design,
    l2: float,
    *,
    tolerance: float = TOLERANCE,
    most_array_terms: int = MAX_ARRAY_TERMS,
) -> DataFrame:
    """Fit to ``hits`` and ``misses``; return each ``term``'s ``coefficient``, the sample size ``n`` and ``objective``.

    The penalty is ``l2`` times half the sum of squared coefficients, excluding the intercept. It makes the objective
    convex enough for the gradient to bound the error, and the fit iterates until that bound is below ``tolerance``.
    The result is empty unless both outcomes occur.
    """
    if l2 <= 0:
        raise ValueError("The penalty must be positive.")
    columns = {f"term_{i}": lit(slot.term) for i, slot in enumerate(design.values())}
    columns |= {f"value_{i}": slot.value for i, slot in enumerate(design.values())}
    train_df = materialize(
        patterns_df.select(
            "hits", "misses", *(column.alias(name) for name, column in columns.items())
        )
    )
    slots = {
        f"slot_{i}": Slot(col(f"term_{i}"), col(f"value_{i}"))
        for i in range(len(design))
    }
    max_norm_expr = F.max(sqrt(sum(slot.value**2 for slot in slots.values())))
    count_exprs = count("*"), *(
        approx_count_distinct(slot.term) for slot in slots.values()
    )
    hits, misses, max_norm, row_count, *cardinalities = train_df.agg(
        F.sum("hits"), F.sum("misses"), max_norm_expr, *count_exprs
    ).first()
    if not (hits and misses):
        return literal_table(
            train_df.sparkSession,
            [],
            f"{COEFFICIENTS_SCHEMA}, n bigint, objective double",
        )
    # The intercept's error can be as large as the combined error of the other terms in the row with the largest norm.
    gradient_tolerance = tolerance * min(l2, 1) / (2 * max(max_norm, 1))
    if sum(cardinalities) <= most_array_terms:
        coefficients_df, loss = _fit_in_arrays(train_df, slots, l2, gradient_tolerance)
    else:
        coefficients_df, loss = fit_in_blocks(
            train_df, slots, row_count, cardinalities, l2, gradient_tolerance
        )
    return coefficients_df.withColumns(
        {"n": lit(hits + misses).cast("long"), "objective": lit(float(loss))}
    )
