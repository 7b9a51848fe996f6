"""Check regression, PCA and clustering against reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from metricloom.operators import logistic, silhouette
from metricloom.operators.encoding import numeric_terms
from metricloom.operators.pca import principal_components
from metricloom.operators.regression import coefficient_table, fit_linear_models
from metricloom.plans import cars, embeddings, shop
from metricloom.sources.tables import literal_table
from tests import textbook
from tests.support import (
    assert_figures,
    to_sorted_pandas,
    collect_by_key,
    records,
    query_pandas,
)

SIZE = list(cars.SIZE_FEATURES)


def read_finite_rows(data_dir: str, columns=None) -> pd.DataFrame:
    cars_pdf = query_pandas(data_dir, "FROM cars ORDER BY car_id").replace(
        [np.inf, -np.inf], np.nan
    )
    return cars_pdf.dropna(subset=columns, ignore_index=True)


def test_price_models_match_ols_on_full_design_matrix(spark, sample_data):
    cars_pdf = read_finite_rows(sample_data).assign(intercept=1.0)
    cars_pdf["make"] = (
        cars_pdf["car_name"]
        .str.split(" ")
        .str[0]
        .str.lower()
        .replace(dict(cars.MAKE_FIXES))
    )
    without_make = ["intercept", *cars.MEASURES, *cars.CATEGORIES]
    models = {
        "horsepower": ["intercept", "horsepower"],
        "no_make": without_make,
        "full": [*without_make, "make"],
    }
    terms = collect_by_key(
        cars.car_price_regression(spark, sample_data), "model", "term"
    )
    comparison = collect_by_key(
        cars.car_price_model_comparison(spark, sample_data), "model"
    )
    assert any(term["aliased"] for term in terms.values())
    for model, columns in models.items():
        design = pd.get_dummies(cars_pdf[columns], drop_first=True).astype(float)
        independent_cols = []
        for name in design:
            if np.linalg.matrix_rank(design[[*independent_cols, name]]) > len(
                independent_cols
            ):
                independent_cols.append(name)
            else:
                assert_figures(
                    terms.pop((model, name)),
                    aliased=True,
                    coefficient=None,
                    p_value=None,
                )
        rss = textbook.fit_least_squares(design[independent_cols], cars_pdf["price"])[0]
        dof = len(cars_pdf) - len(independent_cols)
        for name, weights in zip(
            independent_cols, np.linalg.pinv(design[independent_cols])
        ):
            coefficient = weights @ cars_pdf["price"]
            std_error = np.sqrt(weights @ weights * rss / dof)
            p_value = textbook.t_p_value(coefficient / std_error, dof)
            assert_figures(
                terms.pop((model, name)),
                1e-7,
                coefficient=coefficient,
                std_error=std_error,
                p_value=p_value,
            )
        r2 = 1 - rss / (cars_pdf["price"].var(ddof=0) * len(cars_pdf))
        adj_r2 = 1 - (1 - r2) * (len(cars_pdf) - 1) / dof
        f = r2 / (len(independent_cols) - 1) / ((1 - r2) / dof)
        assert_figures(
            comparison[model],
            n=len(cars_pdf),
            parameters=len(independent_cols),
            r2=r2,
            adj_r2=adj_r2,
            f=f,
        )
    assert not terms


def test_collinear_terms_are_aliased_and_perfect_fit_has_null_std_error(spark):
    input_df = spark.range(0, 50, numPartitions=6).selectExpr(
        "1e9 + id AS x", "0.1D AS flat", "3D * id + 1 AS y"
    )
    terms = numeric_terms({"flat": "flat", "x": "x", "twice": 2 * col("x")})
    rows = collect_by_key(
        coefficient_table(
            spark, fit_linear_models(input_df, "y", terms, {"all": terms.names})
        ),
        "term",
    )
    assert [name for name, row in rows.items() if row["aliased"]] == ["flat", "twice"]
    assert_figures(rows["x"], coefficient=3, std_error=None, t=None, p_value=None)


@pytest.fixture(scope="module")
def shop_users(sample_data):
    valid_filter = "experiment_variant IN (0, 1) AND purchase IN (0, 1) AND operating_system IS NOT NULL"
    columns = "1 AS intercept, experiment_variant AS variant, operating_system AS os, version, purchase"
    return query_pandas(
        sample_data, f"SELECT {columns} FROM aa_conversion WHERE {valid_filter}"
    )


def test_purchase_models_match_fit_on_unaggregated_rows(spark, sample_data, shop_users):
    system = pd.get_dummies(shop_users[["intercept", "os"]], drop_first=True)
    additive = system.assign(variant=shop_users["variant"])
    interaction_terms = {
        f"{name}:variant": system[name] * shop_users["variant"]
        for name in system.columns[1:]
    }
    interaction = additive.assign(**interaction_terms)
    rows = collect_by_key(
        shop.purchase_logit_model(spark, sample_data), "model", "term"
    )
    for model, design in {
        "system": system,
        "additive": additive,
        "interaction": interaction,
    }.items():
        coefficients, std_errors, loss = textbook.logistic(
            design, shop_users["purchase"]
        )
        for term, coefficient, std_error in zip(design, coefficients, std_errors):
            p_value = textbook.normal_p_value(coefficient / std_error)
            expected = {
                "coefficient": coefficient,
                "std_error": std_error,
                "p_value": p_value,
            }
            assert_figures(
                rows.pop((model, term)),
                1e-6,
                n=len(design),
                aic=2 * (design.shape[1] + loss),
                **expected,
            )
    assert not rows


def test_ridge_model_minimises_penalised_loss(spark, sample_data, shop_users):
    users = shop_users.dropna()
    design = pd.get_dummies(users.drop(columns="purchase"), drop_first=True)
    coefficients, _, loss = textbook.logistic(design, users["purchase"], l2=1)
    rows = collect_by_key(shop.purchase_logit_l2(spark, sample_data), "term")
    assert list(rows) == list(design)
    for term, coefficient in zip(design, coefficients):
        assert_figures(
            rows[term], 1e-7, coefficient=coefficient, n=len(users), objective=loss
        )


def test_predicted_purchase_totals_match_observed_totals(
    spark, sample_data, shop_users
):
    model_df = shop.purchase_logit_model(spark, sample_data).where(
        "model = 'interaction'"
    )
    valid_df = spark.read.parquet(f"{sample_data}/aa_conversion.parquet").where(
        "purchase IN (0, 1)"
    )
    scored = to_sorted_pandas(
        shop.purchase_scoring(
            spark, {"aa_conversion": valid_df}, coefficients=model_df
        ),
        "row_id",
    )
    predicted_totals = scored.groupby("operating_system")["expected_purchases"].max()
    np.testing.assert_allclose(
        predicted_totals, shop_users.groupby("os")["purchase"].sum().astype(float)
    )


@pytest.mark.parametrize("most_fetched", [0, 1_000])
def test_logistic_fit_matches_known_example_on_driver_and_executors(
    spark, monkeypatch, most_fetched
):
    monkeypatch.setattr(logistic, "MOST_FETCHED_NUMBERS", most_fetched)
    patterns_df = literal_table(
        spark, [(0, 233, 81), (1, 109, 468)], "male int, hits bigint, misses bigint"
    )
    fits = logistic.fit_logistic_models(
        patterns_df, numeric_terms({"male": "male"}), {"by sex": ["male"]}
    )
    row = collect_by_key(logistic.logistic_table(spark, fits), "term")["male"]
    assert_figures(
        row, 1e-3, n=891, coefficient=-2.5137, std_error=0.1672, aic=921.8039
    )


@pytest.mark.parametrize(
    ("cells", "l2"),
    [
        ([(0, 10**7, 10**8), (1, 0, 1)], 0),
        ([(1, 5, 5)], 0),
        ([(0, 4, 0), (1, 3, 0)], 1),
        ([], 0),
    ],
    ids=["separated", "collinear", "one outcome", "no rows"],
)
def test_logistic_fit_has_no_estimates_without_unique_finite_optimum(spark, cells, l2):
    patterns_df = literal_table(spark, cells, "x int, hits bigint, misses bigint")
    (fit,) = logistic.fit_logistic_models(
        patterns_df, numeric_terms({"x": "x"}), {"model": ["x"]}, l2
    ).values()
    assert (fit.estimates, fit.loss, fit.n) == (
        {},
        None,
        sum(successes + failures for _, successes, failures in cells),
    )


def test_car_pca_scores_match_svd(spark, awkward_data):
    complete_cases = read_finite_rows(awkward_data, cars.MEASURES)
    scores = to_sorted_pandas(cars.car_pca_scores(spark, awkward_data), "car_id")
    assert len(scores) > len(complete_cases) and scores.dropna(
        how="all", subset=["pc1", "pc2"]
    ).shape[0] == len(complete_cases)
    expected = textbook.pca_scores(complete_cases[list(cars.MEASURES)].to_numpy())[0][
        :, :2
    ]
    np.testing.assert_allclose(scores.dropna()[["pc1", "pc2"]], expected, atol=1e-8)


def test_pca_keeps_fewest_components_reaching_variance_threshold(spark, tiny_data):
    vectors = np.stack(
        query_pandas(tiny_data, "FROM embeddings ORDER BY vec_id")["embedding"]
    ).astype(float)
    scores, cumulative_variance = textbook.pca_scores(vectors)
    n_components = int((cumulative_variance < 0.9).sum()) + 1
    actual = to_sorted_pandas(
        embeddings.embedding_pca_variance_share(spark, tiny_data), "vec_id"
    )
    assert set(actual["components"]) == {n_components} and actual["explained"][
        0
    ] == pytest.approx(cumulative_variance[n_components - 1])
    np.testing.assert_allclose(
        np.stack(actual["scores"]), scores[:, :n_components], atol=1e-9
    )


def test_pca_needs_zero_components_for_identical_vectors(spark):
    vectors_df = spark.range(0, 30, numPartitions=4).selectExpr(
        "array(0.1D, 1e9 / 3) AS v"
    )
    assert principal_components(vectors_df, "v", 2).needed_for(0.9) == 0


@pytest.mark.parametrize("init", ["k-means++", "random"])
def test_car_kmeans_converges_with_sse_comparable_to_reference(
    spark, sample_data, init
):
    points = read_finite_rows(sample_data, SIZE)[SIZE].to_numpy()
    rng = np.random.default_rng(11)
    actual = to_sorted_pandas(cars.car_kmeans(spark, sample_data, init=init), "car_id")
    centroids = np.stack(actual.groupby("cluster")["centre"].first())
    assert centroids.tolist() == sorted(centroids.tolist())
    assert (
        actual["cluster"].tolist()
        == textbook.pairwise_distances(points, centroids).argmin(axis=1).tolist()
    )
    np.testing.assert_allclose(
        centroids,
        [points[actual["cluster"] == i].mean(axis=0) for i in range(3)],
        atol=0.01,
    )
    np.testing.assert_allclose(
        actual["squared_distance"],
        textbook.pairwise_distances(points, centroids).min(axis=1) ** 2,
    )
    assert actual["squared_distance"].sum() <= 1.001 * min(
        textbook.kmeans_sse(points, 3, rng) for _ in range(10)
    )


def test_elbow_sse_decreases_and_is_comparable_to_median_reference_run(
    spark, sample_data
):
    points = read_finite_rows(sample_data, SIZE)[SIZE].to_numpy()
    rng = np.random.default_rng(12)
    elbow = to_sorted_pandas(cars.car_kmeans_elbow(spark, sample_data), "k")
    assert (
        elbow["k"].tolist() == [*range(1, 11)] and elbow["sse"].is_monotonic_decreasing
    )
    np.testing.assert_allclose(elbow["centres"][0][0], points.mean(axis=0), rtol=1e-12)
    for k, centroids, sse in elbow.itertuples(index=False):
        assert sse == pytest.approx(
            (
                textbook.pairwise_distances(points, np.stack(centroids)).min(axis=1)
                ** 2
            ).sum()
        )
        assert sse <= 1.01 * np.median(
            [textbook.kmeans_sse(points, k, rng) for _ in range(9)]
        )


def test_embedding_kmeans_sse_is_comparable_to_reference(spark, tiny_data):
    vectors = np.stack(
        query_pandas(tiny_data, "FROM embeddings ORDER BY vec_id")["embedding"]
    ).astype(float)
    rng = np.random.default_rng(13)
    actual = to_sorted_pandas(embeddings.embedding_kmeans(spark, tiny_data), "vec_id")
    assert len(actual) == len(vectors) and actual["cluster"].nunique() == 10
    assert actual["squared_distance"].sum() <= 1.01 * textbook.kmeans_sse(
        vectors, 10, rng
    )
    centroids = pd.DataFrame(vectors).groupby(actual["cluster"]).mean()
    assert (
        textbook.pairwise_distances(vectors, centroids.to_numpy())
        .argmin(axis=1)
        .tolist()
        == actual["cluster"].tolist()
    )


def test_silhouette_is_refined_to_requested_tolerance(spark):
    points = np.random.default_rng(15).standard_t(2, size=(1_500, 3))
    labels = (points[:, 0] > 0).astype(int)
    rows = zip(range(1_500), labels, *points.T)
    input_df = literal_table(
        spark, rows, "id int, label int, x double, y double, z double"
    )
    actual = to_sorted_pandas(
        silhouette.with_silhouette(input_df, list("xyz"), "label", tolerance=1e-6), "id"
    )
    np.testing.assert_allclose(
        actual["silhouette"], textbook.silhouette_scores(points, labels), atol=1e-6
    )


def test_micro_cluster_silhouette_approximates_exact_scores(spark, sample_data):
    cars_pdf = read_finite_rows(sample_data, [*SIZE, "carbody"])
    actual = to_sorted_pandas(cars.car_silhouette(spark, sample_data), "car_id")
    np.testing.assert_allclose(
        actual["silhouette"],
        textbook.silhouette_scores(cars_pdf[SIZE], cars_pdf["carbody"]),
        atol=0.005,
    )
    np.testing.assert_allclose(actual["mean_silhouette"], actual["silhouette"].mean())


def test_kmeans_silhouette_matches_reference(spark, tiny_data):
    labels_df = cars.car_kmeans(spark, tiny_data)
    actual = to_sorted_pandas(
        cars.car_silhouette(spark, tiny_data, label="cluster", labels=labels_df),
        "car_id",
    )
    expected = pd.Series(
        textbook.silhouette_scores(
            read_finite_rows(tiny_data, SIZE)[SIZE], actual["cluster"]
        )
    )
    np.testing.assert_allclose(actual["silhouette"], expected, atol=1e-6)
    per_cluster = to_sorted_pandas(
        cars.car_kmeans_silhouette(spark, tiny_data), "cluster"
    )
    np.testing.assert_allclose(
        per_cluster["mean_silhouette"],
        expected.groupby(actual["cluster"]).mean(),
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("points", "labels", "expected"),
    [
        ([0, 0, 9], "aab", [1, 1, 0]),
        ([3, 3, 3, 3], "aabb", [0, 0, 0, 0]),
        ([1, 2], "aa", [None, None]),
    ],
    ids=["alone", "all equal", "one cluster"],
)
def test_silhouette_handles_degenerate_clusters(spark, points, labels, expected):
    input_df = literal_table(spark, zip(points, labels), "x int, label string")
    scored_df = silhouette.with_silhouette(input_df, ["x"], "label").orderBy("x")
    assert [row["silhouette"] for row in records(scored_df)] == expected


def rand_index(labels_a, labels_b) -> float:
    """Return the fraction of point pairs on which two clusterings agree (same or different cluster)."""
    return np.mean(
        np.equal.outer(*[np.asarray(labels_a)] * 2)
        == np.equal.outer(*[np.asarray(labels_b)] * 2)
    )


def test_hierarchical_clustering_is_exact_for_small_input(spark, tiny_data):
    clusters_df = cars.car_hierarchical_clusters(spark, tiny_data, distance=4.0)
    actual = to_sorted_pandas(clusters_df, "car_id")
    assert clusters_df.schema["cluster"].metadata == {"exact": True}
    assert (
        rand_index(
            actual["cluster"],
            textbook.average_linkage(read_finite_rows(tiny_data, SIZE)[SIZE], 4.0),
        )
        == 1
    )
    assert actual["cluster"].unique().tolist() == [
        *range(1, actual["cluster"].max() + 1)
    ]
    assert (
        actual["cluster_size"].tolist()
        == actual.groupby("cluster")["cluster"].transform("size").tolist()
    )


def generate_overlapping_sizes(n_samples: int, seed: int) -> np.ndarray:
    """Sample car sizes from a single multivariate normal distribution.

    Hierarchical clustering is unstable on this data: small changes to early merges alter later ones.
    """
    mixing_matrix = [[6, 10.7, 1.68], [0, 6.03, 0], [0, 0, 1.26]]
    return [98.8, 174, 65.9] + np.random.default_rng(seed).normal(
        size=(n_samples, 3)
    ) @ mixing_matrix
