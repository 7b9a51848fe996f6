"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Entries are ordered by cell and split into shards of bounded size, so a large cell spans several shards. Each query is
routed to the shards containing its cells, carrying a search radius instead of a list of cells. A task reranks one
shard in small batches of nearby queries, and scans only the cells within their search radii.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from metricloom.llm.batches import concat_ranges
from metricloom.llm.frames import bounded_sample, checkpoint
from metricloom.llm.multi_index import (
    Codebooks,
    MultiIndex,
    as_matrix,
    squared_distances,
    filter_valid_vectors,
)
from metricloom.operators.joins import broadcast_if_small
from metricloom.session import pickle_module_by_value, get_shuffle_parallelism

pickle_module_by_value(__name__)

TARGET_RECALL = 0.97
CALIBRATION_QUERIES = 200
# Limits on the rows and vector components on each side of a cogroup. When every query needs every shard, the number
# of shuffled rows is inversely proportional to these limits.
SHARD_ROWS = QUERIES_PER_BLOCK = 2**17
_NUMBERS_PER_SIDE = 2**23

_MIN_SHARD_ROWS = 256
_QUERIES_PER_BATCH = 32
# The rounding error of a squared distance computed by matrix product is far below this fraction of the squared norms.
_ROUNDING_TOLERANCE = 1e-11
_CANDIDATE_SCHEMA = "query_id long, query_hash long, id long, cell int, score double"


def _distinct_queries(
    index: MultiIndex, queries: DataFrame, key: str, vector: str
) -> DataFrame:
    distinct_df = filter_valid_vectors(
        queries, key, vector, index.codebooks.dimension
    ).distinct()
    return distinct_df.select(
        col("id").alias("query_id"), xxhash64("vector").alias("query_hash"), "vector"
    )


def _rerank(
    queries: pa.Table,
    entries: pa.Table,
    points: np.ndarray,
    approx_dists: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` entries by exact distance, among those with finite ``approx_dists`` (squared)."""
    ids = entries["id"].to_numpy()
    query_ids = queries["query_id"].to_numpy()
    query_vecs = as_matrix(queries["vector"])
    approx_dists[query_ids[:, None] == ids] = np.inf
    kth = min(k, len(ids)) - 1
    tolerance = _ROUNDING_TOLERANCE * (
        np.square(query_vecs).sum(axis=1) + np.square(points).sum(axis=1).max()
    )
    thresholds = np.minimum(
        np.partition(approx_dists, kth, axis=1)[:, kth] + tolerance, np.finfo(float).max
    )
    matches, scores = [], []
    for query, query_dists, threshold in zip(query_vecs, approx_dists, thresholds):
        candidates = np.flatnonzero(query_dists <= threshold)
        exact_dists = np.sqrt(np.square(points[candidates] - query).sum(axis=1))
        top_k = np.lexsort((ids[candidates], exact_dists))[:k]
        matches.append(candidates[top_k])
        scores.append(exact_dists[top_k])
    keys = queries.select(["query_id", "query_hash"]).take(
        np.repeat(np.arange(len(query_vecs)), [*map(len, matches)])
    )
    neighbours = entries.select(["id", "cell"]).take(np.concatenate(matches))
    names = [*keys.column_names, *neighbours.column_names, "score"]
    return pa.table([*keys.columns, *neighbours.columns, np.concatenate(scores)], names)


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy("score", "id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _brute_force_search(
    queries: pa.Table, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_vecs = as_matrix(queries["vector"])
    for batch in filter(len, batches):
        points = as_matrix(batch["vector"])
        yield from _rerank(
            queries, pa.table(batch), points, squared_distances(query_vecs, points), k
        ).to_batches()


def _cells_for_recall(
    index: MultiIndex, sample: pa.Table, k: int, recall: float
) -> int:
    """Return the number of non-empty cells the sampled queries must probe to reach the target ``recall``."""
    if not len(sample):
        return 1
    ground_truth = _top_k(
        index.entries.mapInArrow(
            partial(_brute_force_search, sample, k), _CANDIDATE_SCHEMA
        ),
        k,
    )
    rows = (
        ground_truth.groupBy("query_id", "query_hash")
        .agg(collect_list("cell"))
        .collect()
    )
    cells_by_query = {
        (query_id, query_hash): cells for query_id, query_hash, cells in rows
    }
    depths = []
    for query in sample.to_pylist():
        cell_dists = np.add.outer(
            *index.codebooks.half_distances(np.array(query["vector"]))
        ).ravel()
        true_cells = cells_by_query.get((query["query_id"], query["query_hash"]), [])
        depths.extend(
            np.searchsorted(
                np.sort(cell_dists[index.cell_sizes > 0]),
                cell_dists[true_cells],
                side="right",
            )
        )
    return int(sorted(depths)[math.ceil(recall * len(depths)) - 1]) if depths else 1


def _route_queries(
    codebooks: Codebooks,
    sizes: np.ndarray,
    visits: int,
    k: int,
    shard_rows: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, with the nearest non-empty cell (``home``) and search radius (``reach``)."""
    starts = np.cumsum(sizes) - sizes
    cell_sizes = sizes.tolist()
    first_shard = starts // shard_rows
    shard_counts = (starts + sizes - 1) // shard_rows - first_shard + 1

    def select_probe_cells(query: np.ndarray) -> list[int]:
        cells, num_entries = [], 0
        for cell in filter(cell_sizes.__getitem__, codebooks.traverse(query)):
            cells.append(cell)
            num_entries += cell_sizes[cell]
            if len(cells) >= visits and num_entries > k:
                break
        return cells

    for batch in batches:
        for row, query in enumerate(as_matrix(batch["vector"])):
            if cells := select_probe_cells(query):
                shards = np.unique(
                    concat_ranges(first_shard[cells], shard_counts[cells])
                )
                radius = codebooks.cell_distances(query, np.array(cells[-1]))
                copies = batch.take(np.full(len(shards), row))
                routing_cols = [
                    shards,
                    np.full(len(shards), cells[0]),
                    np.full(len(shards), radius),
                ]
                yield pa.record_batch(
                    [*copies.columns, *routing_cols],
                    [*copies.column_names, "shard", "home", "reach"],
                )


def _search_shard(
    codebooks: Codebooks, queries: pa.Table, entries: pa.Table, k: int
) -> Iterator[pa.Table]:
    """Score each query against the entries of the cells within its search radius, then rerank."""
    queries = queries.sort_by("home")
    entries = entries.sort_by("cell")
    cells, starts, sizes = np.unique(
        entries["cell"].to_numpy(), return_index=True, return_counts=True
    )
    points = as_matrix(entries["vector"])
    entries = entries.select(["id", "cell"])
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries[start : start + _QUERIES_PER_BATCH]
        query_vecs, radii = as_matrix(batch["vector"]), batch["reach"].to_numpy()
        mask = np.array(
            [
                codebooks.cell_distances(query, cells) <= radius
                for query, radius in zip(query_vecs, radii)
            ]
        )
        probed = mask.any(axis=0)
        if len(rows := concat_ranges(starts[probed], sizes[probed])):
            vecs = points[rows]
            dists = np.where(
                mask[:, probed].repeat(sizes[probed], axis=1),
                squared_distances(query_vecs, vecs),
                np.inf,
            )
            yield _rerank(batch, entries.take(rows), vecs, dists, k)


def _assign_shards(index: MultiIndex, shard_rows: int) -> DataFrame:
    sizes = index.cell_sizes
    layout = pa.table(
        {
            "cell": np.arange(len(sizes), dtype=np.int32),
            "start": np.cumsum(sizes) - sizes,
            "size": sizes,
        }
    )
    offset = col("start") + pmod(xxhash64("id", "vector"), col("size"))
    # The broadcast size is bounded because there are at most max_centroids squared cells.
    cells = broadcast(index.entries.sparkSession.createDataFrame(layout))
    return index.entries.join(cells, "cell").select(
        "id", "vector", "cell", floor(offset / shard_rows).alias("shard")
    )


def nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = TARGET_RECALL,
    calibration_queries: int = CALIBRATION_QUERIES,
    shard_rows: int = SHARD_ROWS,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per query: query_id, rank (1-based), ``key``, score (exact distance).

    The number of cells to probe is calibrated automatically: up to ``calibration_queries`` random queries are searched
    by brute force to find the probe depth that reaches the target ``recall``.

    Entries with the same key as the query are excluded, and ties are broken by the smaller key. If there are fewer
    than ``k`` other entries, all are returned. Queries that are invalid for the index produce no rows, queries are
    deduplicated, and other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1.")
    num_tasks = get_shuffle_parallelism(queries.sparkSession)
    max_rows = _NUMBERS_PER_SIDE // index.codebooks.dimension + 1
    queries_per_block = min(queries_per_block, max_rows)
    # Use smaller shards for a small index so that every task gets work.
    shard_rows = min(
        shard_rows,
        max_rows,
        max(math.ceil(index.cell_sizes.sum() / num_tasks), _MIN_SHARD_ROWS),
    )
    query_df = checkpoint(_distinct_queries(index, queries, key, vector))
    sample = bounded_sample(
        query_df, calibration_queries, ["query_id", "query_hash"]
    ).toArrow()
    num_probes = _cells_for_recall(index, sample, k, recall)
    route = partial(
        _route_queries, index.codebooks, index.cell_sizes, num_probes, k, shard_rows
    )
    partitioned = query_df.repartition(
        min(num_tasks, query_df.count() // _QUERIES_PER_BATCH + 1)
    )
    routed = checkpoint(
        partitioned.mapInArrow(
            route, f"{query_df.schema.toDDL()}, shard long, home long, reach double"
        )
    )

    block_counts = routed.groupBy("shard").agg(
        ceil(count("*") / queries_per_block).alias("blocks")
    )
    blocks = broadcast_if_small(checkpoint(block_counts))
    probes = routed.join(blocks, "shard").withColumn(
        "block", pmod(xxhash64("query_id", "query_hash"), "blocks")
    )
    block_ids = explode(sequence(lit(0), col("blocks") - 1))
    entries = (
        _assign_shards(index, shard_rows)
        .join(blocks, "shard")
        .withColumn("block", block_ids)
    )
    search_shard = partial(_search_shard, index.codebooks, k=k)

    def search_group(group_queries: pa.Table, group_entries: pa.Table) -> pa.Table:
        results = (
            list(search_shard(group_queries, group_entries))
            if len(group_queries) and len(group_entries)
            else []
        )
        return pa.concat_tables(results) if results else pa.table({})

    left, right = (
        df.repartition(num_tasks, "shard", "block").groupBy("shard", "block")
        for df in (probes, entries)
    )
    candidates = left.cogroup(right).applyInArrow(search_group, _CANDIDATE_SCHEMA)
    return _top_k(candidates, k).select(
        "query_id", "rank", col("id").alias(key), "score"
    )
