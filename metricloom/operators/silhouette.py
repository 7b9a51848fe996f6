"""Per-row Euclidean silhouette scores within a given tolerance, for any number of rows and clusters.

Points are spatially partitioned into boxes. Centroid-based bounds on the mean distances prune most clusters as
nearest-cluster candidates for a box. The box is then compared with the remaining clusters' micro-clusters, tile by
tile. Micro-cluster variance bounds the error, and only points exceeding the tolerance are rescored at finer resolution.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from metricloom.functions.numeric import ColumnLike, as_column, or_zero
from metricloom.functions.vectors import as_matrix, distance_tiles
from metricloom.operators.boxes import with_boxes
from metricloom.operators.joins import join_group_summary, skew_join
from metricloom.operators.micro_clusters import (
    PAGE_ROWS,
    centroids,
    micro_cluster_pages,
)
from metricloom.operators.reshape import expand_levels
from metricloom.operators.supports import Bounds, moments, pooled
from metricloom.session import (
    materialize,
    pickle_module_by_value,
    get_shuffle_parallelism,
)

pickle_module_by_value(__name__)

TOLERANCE = 0.02

_INITIAL_RESOLUTION = 0.45
_LEAST_BOX_POINTS = 4_096
_MOST_BOX_POINTS = 65_536
_PAGES_PER_TILE, _BOXES_PER_COPY = 16, 256

# Sizes of the pooled summaries tried, in order, to prune a cluster before computing its full distance bounds.
_PRUNING_ROWS = (1, 32)

# Partial mean distances, to be summed per point and ``rival``. A null rival denotes the point's own cluster.
_PARTIAL_BOUNDS_SCHEMA = "id long, rival long, likely double, low double, high double"


def _total_distance_bound(
    points: np.ndarray, support: np.ndarray, upper: bool
) -> np.ndarray:
    """Return a lower or upper bound on each point's total distance to the points summarised by ``support``."""
    totals = np.empty(len(points))
    for rows, sq_dists in distance_tiles(points, support[:, 2:]):
        if upper:
            sq_dists += support[:, 1]
        totals[rows] = (
            np.sqrt(np.abs(sq_dists, out=sq_dists), out=sq_dists) @ support[:, 0]
        )
    return totals


def _mean_distance_bounds(
    points: np.ndarray, support: np.ndarray, size: float
) -> np.ndarray:
    """Return the mean distance ``Bounds`` as an array with three rows and one column per point."""
    low, high = (
        _total_distance_bound(points, support, upper) / size for upper in (False, True)
    )
    return np.array(Bounds.between(low, high, points.shape[1]))


def _find_candidate_clusters(box: pa.Table, page: pa.Table) -> pa.Table:
    """Return the clusters in a centroid page that any point in the box belongs to or may be nearest to."""
    points = as_matrix(box["centre"].combine_chunks())
    labels = box["group"].to_numpy()
    entries = page["entries"][0].values
    cluster_ids = entries.field("group").to_numpy()
    summaries = as_matrix(entries.field("row"))
    is_candidate = np.isin(cluster_ids, labels)
    for rows, sq_dists in distance_tiles(points, summaries[:, 2:]):
        sq_dists[labels[rows, None] == cluster_ids] = math.inf
        is_candidate |= (
            sq_dists <= (sq_dists + summaries[:, 1]).min(axis=1, keepdims=True)
        ).any(axis=0)
    return pa.table(
        {
            "box": pa.repeat(box["box"][0], is_candidate.sum()),
            "group": cluster_ids[is_candidate],
        }
    )


def _tile_partial_bounds(
    points: np.ndarray, labels: np.ndarray, pages: pa.Table
) -> Iterator[tuple]:
    """Yield partial (point indices, rival, bounds) results. Single-page rivals are reduced to one minimum."""
    supports = [
        cell.values.to_numpy().reshape(-1, points.shape[1] + 2)
        for cell in pages["support"]
    ]
    metadata = pages.select(["group", "size", "pages"]).to_pylist()
    box_centroid = points.mean(axis=0)
    nearest = np.full((3, len(points)), math.inf)
    single_page_id = None
    for i in np.argsort(
        [np.square(moments(support)[0] - box_centroid).sum() for support in supports]
    ):
        support, (cluster_id, size, page_count) = supports[i], metadata[i].values()
        members = np.flatnonzero(labels == cluster_id)
        others = np.flatnonzero(labels != cluster_id)
        if size > 1:
            yield members, None, _mean_distance_bounds(
                points[members], support, size - 1
            )
        if page_count > 1:
            yield others, cluster_id, _mean_distance_bounds(
                points[others], support, size
            )
            continue
        for num_rows in _PRUNING_ROWS:
            others = others[
                _total_distance_bound(points[others], pooled(support, num_rows), False)
                / size
                < nearest[2, others]
            ]
        nearest[:, others] = np.minimum(
            nearest[:, others], _mean_distance_bounds(points[others], support, size)
        )
        single_page_id = cluster_id
    if single_page_id is not None:
        yield np.arange(len(points)), single_page_id, nearest


def _compute_tile_bounds(box: pa.Table, pages: pa.Table) -> pa.Table:
    ids = box["id"].to_numpy()
    points = as_matrix(box["centre"].combine_chunks())
    partials = []
    for rows, rival, bounds in _tile_partial_bounds(
        points, box["group"].to_numpy(), pages
    ):
        rivals = pa.repeat(pa.scalar(rival, pa.int64()), len(rows))
        partials.append(
            pa.table([ids[rows], rivals, *bounds], ["id", "rival", *Bounds._fields])
        )
    return pa.concat_tables(partials).combine_chunks()


def _per_tile(
    boxed_points: DataFrame, tiled_pages: DataFrame, tile_fn: Callable, schema: str
) -> DataFrame:
    """Cogroup the pages of each ``box`` and ``tile`` with that box's points and apply ``tile_fn``."""
    keys = ["box", "tile"]
    num_partitions = get_shuffle_parallelism(boxed_points.sparkSession)
    points = boxed_points["box", "id", "group", "centre"].join(
        tiled_pages.select(*keys).distinct(), "box"
    )
    left, right = (
        df.toDF(*df.columns).repartition(num_partitions, *keys).groupBy(*keys)
        for df in (points, tiled_pages)
    )
    return left.cogroup(right).applyInArrow(tile_fn, schema)


def _candidate_clusters_by_box(
    boxed_points: DataFrame, clusters: DataFrame, tile_rows: int
) -> DataFrame:
    tile = pmod("group", lit(clusters.count() // tile_rows + 1)).alias("tile")
    pages = clusters.groupBy(tile).agg(
        collect_list(struct("group", "row")).alias("entries")
    )
    tiled_pages = expand_levels(
        pages, materialize(boxed_points.select("box").distinct())
    )
    return materialize(
        _per_tile(
            boxed_points,
            tiled_pages,
            _find_candidate_clusters,
            "box string, group long",
        )
    )


def _silhouette(own_bound: str, other_bound: str) -> Column:
    a = col(f"own_{own_bound}")
    b = col(f"other_{other_bound}")
    return or_zero(try_divide(b - a, greatest(a, b)))


def _assign_pages_to_tiles(
    candidates: DataFrame, pages: DataFrame, tile_size: int
) -> DataFrame:
    """Assign each box's candidate pages to tiles of about ``tile_size`` values, salting hot pages to avoid skew."""
    salt_counts = candidates.groupBy("group").agg(
        ceil(count("*") / _BOXES_PER_COPY).alias("copies")
    )
    cluster_stats = materialize(
        pages.groupBy("group")
        .agg(F.sum(F.size("support")).alias("numbers"))
        .join(salt_counts, "group")
    )
    num_tiles = ceil(
        F.sum("numbers").over(Window.partitionBy("box")) / tile_size
    ).alias("tiles")
    salted = candidates.join(cluster_stats, "group").select(
        "box", "group", num_tiles, pmod(F.hash("box"), "copies").alias("copy")
    )
    replicated = pages.join(cluster_stats, "group").withColumn(
        "copy", expr("explode(sequence(0, copies - 1))")
    )
    return salted.join(replicated, ["group", "copy"]).withColumn(
        "tile", pmod(xxhash64("group", "page"), "tiles")
    )


def _bounded_silhouettes(boxed_points: DataFrame, tiled_pages: DataFrame) -> DataFrame:
    """Return each point's estimated ``silhouette`` and an upper bound on its ``error``."""
    partials = _per_tile(
        boxed_points, tiled_pages, _compute_tile_bounds, _PARTIAL_BOUNDS_SCHEMA
    ).repartition("id")
    means = partials.groupBy("id", "rival").agg(
        *(F.sum(name).alias(name) for name in Bounds._fields)
    )
    filters = {"own": isnull("rival"), "other": isnotnull("rival")}
    min_bounds = (
        F.min(when(filters[side], col(x))).alias(f"{side}_{x}")
        for side in filters
        for x in Bounds._fields
    )
    estimate = _silhouette("likely", "likely")
    lower = _silhouette("high", "low")
    upper = _silhouette("low", "high")
    error = greatest(estimate - lower, upper - estimate).alias("error")
    return materialize(
        means.groupBy("id")
        .agg(*min_bounds)
        .select("id", estimate.alias("silhouette"), error)
    )


def _compute_silhouette_scores(
    points: DataFrame,
    clusters: DataFrame,
    dimensions: int,
    tolerance: float,
    page_rows: int,
) -> DataFrame:
    points_per_task = points.count() // get_shuffle_parallelism(points.sparkSession)
    pending = with_boxes(
        points,
        dimensions,
        min(max(points_per_task, _LEAST_BOX_POINTS), _MOST_BOX_POINTS),
    )
    tile_rows = _PAGES_PER_TILE * page_rows
    resolution = _INITIAL_RESOLUTION
    results = None
    candidates = _candidate_clusters_by_box(pending, clusters, tile_rows)
    while True:
        pages = micro_cluster_pages(points, clusters, dimensions, resolution, page_rows)
        scored = _bounded_silhouettes(
            pending,
            _assign_pages_to_tiles(candidates, pages, tile_rows * (dimensions + 2)),
        )
        converged = scored.filter(col("error") <= tolerance)
        results = converged if results is None else results.union(converged)
        if (max_error := scored.agg(F.max("error")).first()[0]) <= tolerance:
            return results.drop("error")
        pending = materialize(pending.join(converged, "id", "left_anti"))
        candidates = materialize(candidates.join(pending, "box", "left_semi"))
        # The error scales quadratically with the cell size.
        resolution *= 0.7 * math.sqrt(tolerance / max_error)


def with_silhouette(
    df: DataFrame,
    features: Sequence[ColumnLike],
    label: str,
    tolerance: float = TOLERANCE,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Add ``silhouette`` and the overall ``mean_silhouette`` to complete rows with a non-null label.

    Both are guaranteed to be within ``tolerance`` of the exact values; pass 0 for exact scores. Singleton clusters
    score 0. With only one cluster, all scores are null. Runtime is linear in the row count for well-separated,
    low-dimensional clusters; if all clusters overlap, every row is compared with a summary of every cluster.
    """
    if tolerance < 0:
        raise ValueError("The tolerance cannot be negative.")
    # Adding zero converts -0.0 to 0.0 so that identical points get the same join key.
    vector = array(*(as_column(feature).cast("double") + 0.0 for feature in features))
    cluster_id = xxhash64(label)
    rows = df.filter(col(label).isNotNull()).withColumn(
        "_point", concat_ws(" ", cluster_id, vector.cast("string"))
    )
    point_counts = rows.groupBy(
        "_point", cluster_id.alias("group"), vector.alias("centre")
    ).agg(count("*").alias("weight"))
    points = materialize(point_counts.withColumn("id", monotonically_increasing_id()))
    clusters = centroids(points, len(features))
    if clusters.count() < 2:
        scored = rows.withColumn("silhouette", lit(None).cast("double"))
        return scored.withColumn("mean_silhouette", col("silhouette")).drop("_point")
    scores = _compute_silhouette_scores(
        points.drop("_point"), clusters, len(features), tolerance, page_rows
    )
    point_scores = materialize(
        points.join(scores, "id").select("_point", "weight", "silhouette")
    )
    scored = skew_join(rows, point_scores.drop("weight"), "_point").drop("_point")
    return join_group_summary(
        scored,
        point_scores.selectExpr(
            "sum(weight * silhouette) / sum(weight) AS mean_silhouette"
        ),
    )
