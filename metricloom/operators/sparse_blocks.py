"""Distributed ridge logistic regression for models with too many terms to hold on the driver.

Rows are packed into tiles, which stay in their partitions for the whole fit, and terms are hash-partitioned into
blocks. In each pass, every block sends each tile the coefficients it needs and sums the returned derivatives. The driver
collects only the loss and a few dot products, and each pass is written to files to truncate the lineage.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    nvl2,
    posexplode,
    spark_partition_id,
)

from metricloom.operators.logistic import pattern_derivatives
from metricloom.operators.quasi_newton import minimise
from metricloom.operators.regression import INTERCEPT
from metricloom.operators.sparse_design import COEFFICIENTS_SCHEMA, Design
from metricloom.session import (
    even_parts,
    materialize,
    resolve_output_folder,
    settings_for_a_while,
    pickle_module_by_value,
)

pickle_module_by_value(__name__)

# (min, max) sizes per task. Tiles are large so that many rows reuse each shuffled coefficient.
TILE_ROWS = (2**16, 2**21)
BLOCK_TERMS = (2**14, 2**17)

# With AQE enabled, a checkpoint does not retain the plan's output partitioning.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# ``routes`` holds a block's tile IDs followed by each tile's term indices. ``numbers`` is a matrix with one column per
# term. Its rows are the penalty, the curvature and the stored vectors: coefficients, gradient and solver history.
_BLOCKS_SCHEMA = "block int, routes binary, numbers binary"
_MESSAGES_SCHEMA = "tile int, block int, content binary"


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def _deserialize_arrays(cell: pa.Scalar) -> Iterator[np.ndarray]:
    stream = io.BytesIO(payload := cell.as_py())
    while stream.tell() < len(payload):
        yield np.load(stream)


def _compress_constant_array(values: np.ndarray) -> np.ndarray:
    """Reduce a constant array to a single element and return any other array unchanged."""
    return values[:1] if (values == values[0]).all() else values


def _build_messages(
    tiles: np.ndarray | int, blocks: np.ndarray | int, payloads: Iterable[bytes | None]
) -> pa.Table:
    id_columns = (ids.astype(np.int32) for ids in np.broadcast_arrays(tiles, blocks))
    return pa.table(
        [*id_columns, pa.array(payloads, pa.binary())], ["tile", "block", "content"]
    )


def _build_tile(
    batches: Iterable[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's rows under block -1 and list the ``terms`` they require from every other block."""
    if not (batches := list(filter(len, batches))):
        return
    tile, hits, misses, *entries = pa.Table.from_batches(batches).columns
    terms = pa.concat_arrays(
        [chunk for slot in entries[::2] for chunk in slot.chunks]
    ).dictionary_encode()
    block_ids = (
        pd.util.hash_array(
            terms.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )
        % blocks
    )
    order = np.argsort(block_ids, kind="stable")
    counts = np.bincount(block_ids.astype(np.int32), minlength=blocks)
    # Empty slots map to a sentinel index just past the last term.
    indices = np.append(np.argsort(order), len(order)).astype(np.int32)[
        terms.indices.fill_null(len(order)).to_numpy()
    ]
    columns = (
        _compress_constant_array(np.asarray(x))
        for x in (hits, misses, *indices.reshape(-1, len(hits)), *entries[1::2])
    )
    payloads = [
        _serialize_arrays(counts, np.array(len(hits)), *columns),
        *[None] * blocks,
    ]
    required_terms = pa.ListArray.from_arrays(
        np.cumsum([0, 0, *counts], dtype=np.int32), terms.dictionary.take(order)
    )
    yield from _build_messages(
        tile[0].as_py(), np.arange(-1, blocks), payloads
    ).append_column("terms", required_terms).to_batches()


def _block(term_requests: pa.Table, l2: float) -> pa.Table:
    """Build a block from the ``terms`` requested by each tile, with all coefficients set to 0."""
    term_requests = term_requests.sort_by("tile")
    term_lists = term_requests["terms"].combine_chunks()
    terms = term_lists.flatten().dictionary_encode()
    term_indices = np.split(
        terms.indices.to_numpy(), np.cumsum(term_lists.value_lengths().to_numpy())[:-1]
    )
    penalty = np.where(
        terms.dictionary.to_numpy(zero_copy_only=False) == INTERCEPT, 0.0, l2
    )
    state = np.array([penalty, np.ones_like(penalty), np.zeros_like(penalty)])
    columns = {
        "routes": [_serialize_arrays(term_requests["tile"].to_numpy(), *term_indices)],
        "numbers": [_serialize_arrays(state)],
    }
    names = pa.ListArray.from_arrays([0, len(penalty)], terms.dictionary)
    return pa.table({"block": term_requests["block"][:1], **columns, "terms": names})


def _compute_block_vectors(numbers: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Linearly combine a block's stored vectors. The second half of ``weights`` applies to vectors / curvature."""
    unscaled_weights, scaled_weights = np.split(weights, 2, axis=-1)
    return unscaled_weights @ numbers[2:] + scaled_weights @ numbers[2:] / numbers[1]


def _send_coefficients(
    batches: Iterable[pa.RecordBatch], point: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block, routes, state in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        (tiles, *term_indices), coefficients = _deserialize_arrays(
            routes
        ), _compute_block_vectors(*_deserialize_arrays(state), point)
        yield from _build_messages(
            tiles,
            block.as_py(),
            [_serialize_arrays(coefficients[idx]) for idx in term_indices],
        ).to_batches()


def _compute_tile_derivatives(tile: pa.Table, sent: pa.Table) -> pa.Table:
    """Return one message per block with an equal share of the tile's loss and its terms' gradient and curvature."""
    counts, num_rows, *columns = _deserialize_arrays(tile["content"][0])
    hits, misses, *entries = (
        np.broadcast_to(column, int(num_rows)) for column in columns
    )
    slots = list(zip(entries, entries[len(entries) // 2 :]))
    coefficients = np.concatenate(
        [
            *(
                next(_deserialize_arrays(cell))
                for cell in sent.sort_by("block")["content"]
            ),
            [0.0],
        ]
    )
    loss, slopes, curvatures = pattern_derivatives(
        sum(coefficients[idx] * values for idx, values in slots), hits, misses
    )
    gradient = sum(
        np.bincount(idx, slopes * values, len(coefficients)) for idx, values in slots
    )
    curvature = sum(
        np.bincount(idx, curvatures * values * values, len(coefficients))
        for idx, values in slots
    )
    block_derivatives = zip(
        *(np.split(vector, np.cumsum(counts))[:-1] for vector in (gradient, curvature))
    )
    payloads = [
        _serialize_arrays(loss / len(counts), *derivatives)
        for derivatives in block_derivatives
    ]
    return _build_messages(tile["tile"][0].as_py(), np.arange(len(counts)), payloads)


def _update_block(
    block: pa.Table, derivatives: pa.Table, point: np.ndarray, kept: np.ndarray
) -> pa.Table:
    """Update a block to a new point. ``figures`` holds its contributions to the loss and the vector dot products."""
    (prev_state,), (_, *term_indices) = _deserialize_arrays(
        block["numbers"][0]
    ), _deserialize_arrays(block["routes"][0])
    penalty = prev_state[0]
    coefficients = _compute_block_vectors(prev_state, point)
    loss = penalty @ coefficients**2 / 2
    gradient = penalty * coefficients
    curvature = penalty.copy()
    for idx, payload in zip(
        term_indices, derivatives.sort_by("tile")["content"], strict=True
    ):
        tile_loss, tile_gradient, tile_curvature = _deserialize_arrays(payload)
        loss += tile_loss
        gradient[idx] += tile_gradient
        curvature[idx] += tile_curvature
    state = np.vstack(
        [
            penalty,
            curvature,
            coefficients,
            gradient,
            _compute_block_vectors(prev_state, kept),
        ]
    )
    basis = np.vstack([state[2:], state[2:] / curvature])
    columns = {
        "numbers": [_serialize_arrays(state)],
        "figures": [np.append(loss, basis @ basis.T)],
    }
    return pa.table({"block": block["block"], "routes": block["routes"], **columns})


class _InBlocks:
    """The objective at ``point``. Vectors are weights on the blocks' stored vectors; see ``_compute_block_vectors``.

    ``num_partitions`` is (tiles, blocks). Passes alternate between the two ``checkpoint_dirs`` to bound disk usage.
    """

    def __init__(
        self,
        tiles: DataFrame,
        num_partitions: tuple[int, int],
        checkpoint_dirs: Sequence[str],
        blocks: DataFrame,
        point: np.ndarray,
        kept: Sequence[np.ndarray],
    ):
        def apply_update(block: pa.Table, derivatives: pa.Table) -> pa.Table:
            return _update_block(
                block, derivatives, point, np.reshape(kept, (len(kept), len(point)))
            )

        self._tiles = tiles
        self._parts = num_partitions
        self._folders = checkpoint_dirs
        spark, blocks = tiles.sparkSession, blocks.select("block", "routes", "numbers")
        coefficients = blocks.mapInArrow(
            partial(_send_coefficients, point=point), _MESSAGES_SCHEMA
        ).repartitionById(num_partitions[0], "tile")
        derivatives = (
            tiles.groupBy("tile")
            .cogroup(coefficients.groupBy("tile"))
            .applyInArrow(_compute_tile_derivatives, _MESSAGES_SCHEMA)
        )
        left, right = (
            df.repartitionById(num_partitions[1], "block").groupBy("block")
            for df in (blocks, derivatives)
        )
        updated_blocks = left.cogroup(right).applyInArrow(
            apply_update, f"{_BLOCKS_SCHEMA}, figures array<double>"
        )
        with settings_for_a_while(spark, _SHUFFLE_CLEANUP_CONF):
            updated_blocks.write.parquet(
                checkpoint_dirs[0], mode="overwrite", compression="none"
            )
        self.blocks = spark.read.schema(updated_blocks.schema).parquet(
            checkpoint_dirs[0]
        )
        sums = self.blocks.select(posexplode("figures")).groupBy("pos").sum("col")
        self.loss, *dot_products = (total for _, total in sorted(sums.collect()))
        num_vectors = 2 + len(kept)
        self._products = np.reshape(dot_products, (2 * num_vectors, 2 * num_vectors))
        self.point, self.gradient, *self.kept = np.eye(num_vectors, 2 * num_vectors)

    def dots(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        return np.array(left) @ self._products @ np.array(right).T

    def scaled(self, vector: np.ndarray) -> np.ndarray:
        # The input is always unscaled, so the second half of its weights is zero and the halves can be swapped.
        return np.roll(vector, len(vector) // 2)

    def moved(self, point: np.ndarray, kept: Sequence[np.ndarray]) -> "_InBlocks":
        return _InBlocks(
            self._tiles, self._parts, self._folders[::-1], self.blocks, point, kept
        )


def _extract_coefficients(names: pa.Table, block: pa.Table) -> pa.Table:
    return pa.table(
        {
            "term": names["terms"][0].values,
            "coefficient": next(_deserialize_arrays(block["numbers"][0]))[2],
        }
    )


def fit_in_blocks(
    rows: DataFrame,
    design: Design,
    count: int,
    levels: Sequence[int],
    l2: float,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Fit ``count`` materialized rows and return the coefficients (``COEFFICIENTS_SCHEMA``) and the objective value.

    ``levels`` gives the approximate cardinality of each slot.
    """
    spark = rows.sparkSession
    slots = list(design.values())
    num_partitions = even_parts(spark, count, *TILE_ROWS), even_parts(
        spark, sum(levels), *BLOCK_TERMS
    )
    # Range-partition by the highest-cardinality factor so that each of its coefficients goes to about one tile.
    indexed = rows.withColumn("_row", monotonically_increasing_id())
    partitioned = indexed.repartitionByRange(
        num_partitions[0], slots[np.argmax(levels)].term, "_row"
    )
    entries = (
        x for slot in slots for x in (slot.term, nvl2(slot.term, slot.value, lit(1.0)))
    )
    entry_cols = (entry.alias(f"entry_{i}") for i, entry in enumerate(entries))
    flattened = partitioned.select(
        spark_partition_id().alias("tile"), "hits", "misses", *entry_cols
    )
    packed = materialize(
        flattened.mapInArrow(
            partial(_build_tile, blocks=num_partitions[1]),
            f"{_MESSAGES_SCHEMA}, terms array<string>",
        )
    )
    with settings_for_a_while(spark, _DISABLE_AQE_CONF):
        tiles = materialize(
            packed.where("block < 0")
            .select("tile", "content")
            .repartitionById(num_partitions[0], "tile")
        )
    term_requests = (
        packed.where("block >= 0")
        .drop("content")
        .repartitionById(num_partitions[1], "block")
        .groupBy("block")
    )
    initial_blocks = materialize(
        term_requests.applyInArrow(
            lambda table: _block(table, l2), f"{_BLOCKS_SCHEMA}, terms array<string>"
        )
    )
    checkpoint_dirs = [
        resolve_output_folder(spark, None, "sparse_fit") for _ in range(2)
    ]
    solution = minimise(
        _InBlocks(
            tiles, num_partitions, checkpoint_dirs, initial_blocks, np.zeros(2), ()
        ),
        tolerance,
    )
    cogroup_inputs = initial_blocks.select("block", "terms"), solution.blocks.select(
        "block", "numbers"
    )
    names, blocks = (
        df.repartitionById(num_partitions[1], "block").groupBy("block")
        for df in cogroup_inputs
    )
    return (
        names.cogroup(blocks).applyInArrow(_extract_coefficients, COEFFICIENTS_SCHEMA),
        solution.loss,
    )
