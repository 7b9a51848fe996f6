"""Tests for silhouette scores and linkage when cluster count or size exceeds a single task's capacity."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from metricloom.operators.silhouette import with_silhouette
from tests import textbook
from tests.support import to_sorted_pandas


def make_points_df(spark, points: np.ndarray, **columns):
    feature_cols = [f"x{axis}" for axis in range(points.shape[1])]
    pdf = pd.DataFrame(points, columns=feature_cols).assign(
        id=range(len(points)), **columns
    )
    return spark.createDataFrame(pa.table(pdf)), feature_cols


def is_same_clustering(labels_a, labels_b) -> bool:
    return len(set(zip(labels_a, labels_b))) == len(set(labels_a)) == len(set(labels_b))


def test_silhouette_is_within_tolerance_for_2000_clusters(spark):
    rng = np.random.default_rng(1)
    labels = np.arange(2_000).repeat(300)
    points = rng.uniform(0, 50, (2_000, 3))[labels] + rng.normal(size=(len(labels), 3))
    actual = to_sorted_pandas(
        with_silhouette(*make_points_df(spark, points, label=labels), "label"), "id"
    )
    assert len(actual) == len(points)
    for i in rng.choice(len(points), 60):
        distance_sums = np.bincount(labels, np.linalg.norm(points - points[i], axis=1))
        intra_dist = distance_sums[labels[i]] / 299
        nearest_dist = np.delete(distance_sums, labels[i]).min() / 300
        assert actual["silhouette"][i] == pytest.approx(
            (nearest_dist - intra_dist) / max(intra_dist, nearest_dist), abs=1e-6
        )


def test_silhouette_is_exact_across_pages_and_tiles_at_zero_tolerance(
    spark, spread_out
):
    rng = np.random.default_rng(2)
    points = np.r_[rng.normal(size=(1_800, 2)), np.zeros((900, 2))]
    labels = np.where(
        rng.random(len(points)) < 0.5, 0, rng.integers(1, 400, len(points))
    )
    actual = to_sorted_pandas(
        with_silhouette(
            *make_points_df(spark, points, label=labels),
            "label",
            tolerance=0,
            page_rows=8,
        ),
        "id",
    )
    with np.errstate(invalid="ignore"):
        np.testing.assert_allclose(
            actual["silhouette"],
            np.nan_to_num(textbook.silhouette_scores(points, labels)),
            atol=1e-6,
        )
