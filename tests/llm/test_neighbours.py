"""Test the inverted multi-index against a brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from metricloom.llm import jobs, neighbours
from metricloom.llm.frames import checkpoint, read_corpus_table
from metricloom.llm.multi_index import Codebooks, build_multi_index
from metricloom.llm.neighbours import nearest_neighbours
from metricloom.sources.tables import literal_table
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict, query_id: int, k: int = 10) -> list[tuple]:
    candidates = (
        (math.dist(vec, vectors[query_id]), vec_id)
        for vec_id, vec in vectors.items()
        if vec_id != query_id
    )
    return sorted(candidates)[:k]


def compute_recall(results, vectors, query_ids) -> float:
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for _, vec_id in brute_force_neighbours(vectors, query_id)
    }
    return len(expected & {(row.query_id, row.vec_id) for row in results}) / len(
        expected
    )


def test_traverse_visits_all_cells_in_order_of_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    assert (
        list(codebooks.traverse(query))
        == np.argsort(np.add.outer(*codebooks.half_distances(query)), None).tolist()
    )


def test_job_ranks_by_exact_distance_with_90_percent_recall(spark, large_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in corpus.read_parquet_rows(large_data, "embeddings")
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    results = sorted(jobs.embedding_neighbours(spark, large_data).collect())
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 11)
    ]
    assert results == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    exact_distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(exact_distances, rel=1e-14)
    assert compute_recall(results, vectors, query_ids) >= 0.9


def test_queries_outside_calibration_sample_reach_90_percent_recall(spark, large_data):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in corpus.read_parquet_rows(large_data, "embeddings")
    }
    df = read_corpus_table(spark, large_data, "embeddings")
    result_df = nearest_neighbours(
        build_multi_index(df), df.filter("vec_id % 8 = 0"), calibration_queries=20
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 8 == 0]
    # Assume perfect recall on the calibration queries to get a lower bound on recall for the remaining queries.
    assert (
        compute_recall(result_df.collect(), vectors, query_ids) * len(query_ids) - 20
    ) / (len(query_ids) - 20) >= 0.9


def test_routed_row_count_scales_linearly_on_clustered_vectors(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        neighbours,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    for n_clusters in (8, 32):
        rng = np.random.default_rng(n_clusters)
        points = rng.normal(0, 30, (n_clusters, 8)).repeat(500, axis=0) + rng.normal(
            size=(n_clusters * 500, 8)
        )
        df = literal_table(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
        nearest_neighbours(
            build_multi_index(df), df.filter("vec_id % 50 = 0"), shard_rows=256
        )
    small_count, large_count = (
        df.count() for df in checkpoints if "reach" in df.columns
    )
    assert large_count < 1.25 * 4 * small_count


def test_recall_holds_outside_calibration_sample_with_skewed_cell_and_small_blocks(
    spark,
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 9))[rng.integers(30, size=1_500)] * 2 + rng.normal(
        size=(1_500, 9)
    )
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = literal_table(spark, vectors.items(), VECTOR_SCHEMA)
    index = build_multi_index(df, training_vectors=400)
    assert index.cell_sizes.sum() == 1_500
    results = nearest_neighbours(
        index,
        df.filter("vec_id % 5 = 0"),
        calibration_queries=60,
        shard_rows=128,
        queries_per_block=50,
    ).collect()
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in range(0, 1_500, 5) if vec_id % 3]
        )
        >= 0.9
    )
    assert [row.vec_id for row in sorted(results) if row.query_id == 15] == [
        0,
        3,
        6,
        9,
        12,
        18,
        21,
        24,
        27,
        30,
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, [4.0, 4.0]),
        (3, [4.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.1])]
    df = corpus.add_conflicting_columns(
        literal_table(spark, rows, VECTOR_SCHEMA), "id", "cell", "score", "rank"
    )
    results = sorted(nearest_neighbours(build_multi_index(df), df).collect())
    assert {row.query_id for row in results} == {0, 1, 2, 3}
    assert [row[2:] for row in results if row.query_id == 0] == [
        (1, 2**0.5),
        (2, 2**0.5),
        (3, 5.0),
        (3, 5.0),
    ]
    assert [row.vec_id for row in results if row.query_id == 3] == [0, 1, 2]


@pytest.mark.parametrize("rows", [[], [(0, [2.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    df = literal_table(spark, rows, VECTOR_SCHEMA)
    assert nearest_neighbours(build_multi_index(df), df).collect() == []
