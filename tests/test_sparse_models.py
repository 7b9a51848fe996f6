"""Tests for models and vectors with too many dimensions for a dense square matrix to be practical."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metricloom.operators import joins, sparse_blocks
from metricloom.operators.correlation import correlations
from metricloom.operators.pca import principal_components
from metricloom.operators.sparse_design import (
    COEFFICIENTS_SCHEMA,
    factor,
    intercept,
    number,
    add_term_effects,
)
from metricloom.operators.sparse_logistic import sparse_ridge_logistic
from metricloom.plans import embeddings, posts, shop
from metricloom.sources.tables import literal_table
from tests.support import (
    assert_figures,
    assert_same_rows,
    to_sorted_pandas,
    collect_by_key,
    only,
    get_query_plan,
    source,
    query_pandas,
)


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def collect_coefficients(model_df) -> pd.Series:
    return to_sorted_pandas(model_df, "term").set_index("term")["coefficient"]


def fit_reference_ridge(design: pd.DataFrame, labels) -> pd.Series:
    """Fit ridge logistic regression on a dense design matrix whose first column is the intercept."""
    matrix = design.to_numpy(float)
    coefs = np.zeros(design.shape[1])
    penalty = np.arange(design.shape[1]) > 0
    for _ in range(12):
        probs = 1 / (1 + np.exp(-matrix @ coefs))
        hessian = matrix.T * (probs * (1 - probs)) @ matrix + np.diag(penalty)
        coefs -= np.linalg.solve(hessian, matrix.T @ (probs - labels) + penalty * coefs)
    return pd.Series(coefs, design.columns).sort_index()


def test_like_propensity_matches_dense_fit_and_scores_from_saved_model(
    spark, awkward_data, tmp_path
):
    viewed_pairs_sql = """
        SELECT user_id AS user, post_id AS post, bool_or(action = 'like') AS liked FROM feed_actions
        WHERE post_id IS NOT NULL GROUP BY ALL HAVING bool_or(action = 'view') ORDER BY ALL
    """
    pairs = query_pandas(awkward_data, viewed_pairs_sql)
    design = pd.get_dummies(
        pairs[["user", "post"]].assign(intercept=1),
        columns=["user", "post"],
        drop_first=True,
    )
    expected = fit_reference_ridge(design, pairs["liked"].to_numpy(float))
    scored_df = posts.like_propensity_scoring(spark, awkward_data, output=str(tmp_path))
    actual = to_sorted_pandas(scored_df, "user_id", "post_id")
    model_path = str(tmp_path / "like_model")
    assert (
        actual["liked"].tolist() == pairs["liked"].tolist()
        and actual["user_effect"][0] == 0
    )
    coefs = collect_coefficients(spark.read.parquet(model_path))
    assert coefs.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(coefs, expected, atol=1e-3)
    np.testing.assert_allclose(
        actual["probability"],
        1 / (1 + np.exp(-(design.astype(float) @ coefs))),
        rtol=1e-12,
    )
    assert_same_rows(
        posts.like_propensity_scoring(spark, awkward_data, model=model_path), scored_df
    )
    unseen = only(
        posts.score_like_pairs(
            literal_table(spark, [(-77, None)], "user_id long, post_id long"),
            model_path,
        )
    )
    assert_figures(unseen, intercept=coefs["intercept"], user_effect=0, post_effect=0)


def test_like_propensity_is_empty_for_single_class_labels(spark):
    views = [{"user_id": user, "post_id": 1, "action": "view"} for user in range(3)]
    assert posts.like_propensity_scoring(
        spark, source(spark, "feed_actions", views)
    ).isEmpty()


def test_fits_and_scores_two_high_cardinality_factors(spark):
    rng = np.random.default_rng(0)
    systems = np.arange(60_000) % 5_000
    versions = np.where(
        rng.random(60_000) < 0.5, systems, rng.integers(5_000, size=60_000)
    )
    users = pd.DataFrame(
        {"row_id": range(60_000), "experiment_variant": rng.integers(2, size=60_000)}
    )
    users = users.assign(
        operating_system=systems.astype(str), version=versions.astype(str)
    )
    users["purchase"] = (
        rng.logistic(size=60_000) < rng.normal(-1, 1, 5_000)[versions]
    ).astype(int)
    data = {"aa_conversion": to_spark_df(spark, users)}
    model_df = shop.purchase_logit_l2(spark, data)
    coefs = collect_coefficients(model_df)
    terms = ["os_" + users["operating_system"], "version_" + users["version"]]
    log_odds = coefs["intercept"] + coefs["variant"] * users["experiment_variant"]
    log_odds += sum(term.map(coefs).fillna(0) for term in terms)
    errors = 1 / (1 + np.exp(-log_odds)) - users["purchase"]
    gradient = (
        pd.concat(errors.groupby(term).sum() for term in terms).reindex(coefs.index)
        + coefs
    )
    gradient[["intercept", "variant"]] = (
        errors.sum(),
        errors @ users["experiment_variant"] + coefs["variant"],
    )
    # With an L2 penalty of 1, the gradient norm bounds each coefficient's distance from the optimum.
    assert len(coefs) == 2 + 2 * 4_999 and np.linalg.norm(gradient) < 1e-3
    scored_df = shop.purchase_scoring(spark, data, coefficients=model_df)
    np.testing.assert_allclose(
        to_sorted_pandas(scored_df, "row_id")["log_odds"], log_odds, atol=1e-12
    )


def test_fit_converges_for_nested_factor_with_millions_of_rows_per_level(spark):
    builds = np.arange(600)
    pdf = pd.DataFrame(
        {
            "system": builds // 3,
            "build": builds,
            "n": (1e8 / (builds + 1) ** 1.5).astype(int),
        }
    )
    pdf["hits"] = (pdf["n"] * np.random.default_rng(4).uniform(0, 0.5, 600)).astype(int)
    design = {
        "one": intercept(),
        "a": factor("system", "system"),
        "b": factor("build", "build"),
    }
    coefs = collect_coefficients(
        sparse_ridge_logistic(
            to_spark_df(spark, pdf.eval("misses = n - hits")), design, 1
        )
    )
    dense = pd.get_dummies(
        pdf[["system", "build"]].assign(intercept=1), columns=["system", "build"]
    ).astype(float)
    errors = pdf["n"] / (1 + np.exp(-(dense @ coefs))) - pdf["hits"]
    assert np.linalg.norm(errors @ dense + coefs * (coefs.index != "intercept")) < 1e-3


def test_distributed_coefficients_match_dense_fit(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"level": rng.integers(30, size=60), "x": rng.normal(size=60)})
    pdf["hits"], reference_level = rng.integers(2, size=60), int(pdf["level"].min())
    design = {
        "dummy": factor("level", "level", reference_level),
        "one": intercept(),
        "slope": number("x", "x"),
    }
    model_df = sparse_ridge_logistic(
        to_spark_df(spark, pdf.assign(misses=1 - pdf["hits"])),
        design,
        1,
        most_array_terms=0,
    )
    dense = pd.get_dummies(
        pdf.assign(intercept=1)[["intercept", "x", "level"]],
        columns=["level"],
        drop_first=True,
    )
    expected = fit_reference_ridge(dense, pdf["hits"].to_numpy())
    np.testing.assert_allclose(collect_coefficients(model_df), expected, atol=1e-3)
    log_odds = dense.astype(float) @ expected
    loss = (np.logaddexp(0, log_odds) - pdf["hits"] * log_odds).sum() + (
        expected.drop("intercept") ** 2
    ).sum() / 2
    assert model_df.first()["objective"] == pytest.approx(loss)


def test_multi_block_fit_truncates_lineage_and_never_reshuffles_rows(
    spark, monkeypatch
):
    size_estimates = []
    input_dirs = set()
    original_moved = sparse_blocks._InBlocks.moved

    def spy_moved(state, point, kept):
        size_estimates.append(
            state.blocks._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        input_dirs.update(file.rpartition("/")[0] for file in state.blocks.inputFiles())
        shuffled = (
            state._tiles.selectExpr("1 - tile AS tile")
            .repartitionById(2, "tile")
            .groupBy("tile")
        )
        cogroup_df = (
            state._tiles.groupBy("tile")
            .cogroup(shuffled)
            .applyInArrow(lambda left, right: right, "tile int")
        )
        assert (
            state._parts == (2, 3)
            and get_query_plan(cogroup_df).count(") Exchange") == 1
        )
        return original_moved(state, point, kept)

    partition_counts = iter((2, 3))
    monkeypatch.setattr(sparse_blocks, "even_parts", lambda *_: next(partition_counts))
    monkeypatch.setattr(sparse_blocks._InBlocks, "moved", spy_moved)
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(
        {
            name: rng.integers(high, size=80)
            for name, high in (("user", 70), ("post", 50), ("hits", 2))
        }
    )
    design = {"one": intercept()} | {
        f"of_{col}": factor(col, col, int(pdf[col].min())) for col in ("user", "post")
    }
    model_df = sparse_ridge_logistic(
        to_spark_df(spark, pdf.eval("misses = 1 - hits")), design, 1, most_array_terms=0
    )
    dense = pd.get_dummies(
        pdf[["user", "post"]].assign(intercept=1),
        columns=["user", "post"],
        drop_first=True,
    )
    np.testing.assert_allclose(
        collect_coefficients(model_df),
        fit_reference_ridge(dense, pdf["hits"].to_numpy()),
        atol=1e-3,
    )
    assert (
        len(size_estimates) > 5 and max(size_estimates) < 2**20 and len(input_dirs) == 2
    )


def test_model_too_large_to_broadcast_is_scored_with_skew_join(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    df = spark.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS level"
    )
    model_df = literal_table(
        spark,
        [("intercept", 0.5), *((f"x_{i}", i + 1.0) for i in range(600))],
        COEFFICIENTS_SCHEMA,
    )
    scored = to_sorted_pandas(
        add_term_effects(
            df, {"one": intercept(), "x": factor("x", "level")}, model_df, "total"
        ),
        "id",
    )
    assert scored["total"].tolist() == [
        0.5 + (1, (i + 1) * (i < 600), 0)[i % 3] for i in range(900)
    ]


def write_embeddings(output_dir, vectors: np.ndarray) -> str:
    list_array = pa.FixedSizeListArray.from_arrays(
        vectors.ravel(), vectors.shape[1]
    ).cast(pa.list_(pa.float32()))
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list_array})
    pq.write_table(table, output_dir / "embeddings.parquet", row_group_size=200)
    return str(output_dir)


def test_high_dimensional_pca_scores_and_explained_variance_match_svd(spark, tmp_path):
    rng = np.random.default_rng(2)
    signal = (
        rng.normal(size=(1_000, 200))
        / np.arange(1, 201) ** 0.6
        @ rng.normal(size=(200, 3_072))
    )
    vectors = (50 + signal + 0.3 * rng.normal(size=signal.shape)).astype(np.float32)
    result_df = embeddings.embedding_pca_variance_share(
        spark, write_embeddings(tmp_path, vectors), width=3_072
    )
    centred = vectors - vectors.mean(axis=0, dtype=float)
    _, singular_values, singular_vectors = np.linalg.svd(centred, full_matrices=False)
    cumulative_variance_ratio = np.cumsum(singular_values**2) / np.sum(
        singular_values**2
    )
    components = singular_vectors[: np.sum(cumulative_variance_ratio < 0.9) + 1]
    components *= np.sign(
        components[range(len(components)), np.abs(components).argmax(axis=1)]
    )[:, None]
    actual = to_sorted_pandas(result_df, "vec_id")
    assert_figures(
        actual.iloc[0],
        components=len(components),
        explained=cumulative_variance_ratio[len(components) - 1],
    )
    np.testing.assert_allclose(
        np.stack(actual["scores"]), centred @ components.T, atol=1e-5
    )


@pytest.mark.parametrize("rank", [0, 3, 150])
def test_high_dimensional_pca_handles_low_rank_and_equal_eigenvalues(
    spark, tmp_path, rank
):
    vectors = (
        np.r_[np.eye(rank, 600), -np.eye(rank, 600), np.zeros((1, 600))].astype(
            np.float32
        )
        + 8
    )
    df = spark.read.parquet(f"{write_embeddings(tmp_path, vectors)}/embeddings.parquet")
    pca = principal_components(df, "embedding", 600, share=0.9)
    assert pca.needed_for(0.9) == np.ceil(
        0.9 * rank
    ) and pca.total_variance == pytest.approx(float(rank > 0))


def test_wide_table_correlations_with_nulls_match_pandas(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(3_000, 200)) + rng.normal(size=(3_000, 1))
    pdf = pd.DataFrame(
        np.where(rng.random(values.shape) < 0.3, np.nan, values)
    ).add_prefix("c")
    # Make c1 constant and add a large offset to c2, but only in rows where c0 is non-null.
    pdf.loc[pdf["c0"].notna(), "c1"] = 0.1
    pdf.loc[pdf["c0"].notna(), "c2"] += 1e7
    pdf = pdf.assign(c3=np.nan, c4=0.7)
    result_df = correlations(to_spark_df(spark, pdf).repartition(3), list(pdf))
    actual = to_sorted_pandas(result_df, "column_a").pivot(
        index="column_a", columns="column_b"
    )
    np.testing.assert_allclose(
        actual["r"].loc[pdf.columns, pdf.columns], pdf.corr(), atol=1e-8
    )
    not_null = pdf.notna().astype(int)
    np.testing.assert_array_equal(
        actual["n"].loc[pdf.columns, pdf.columns], not_null.T @ not_null
    )
    assert "stack(" not in get_query_plan(result_df)


def test_correlations_by_group(spark):
    rows = [
        ("a", 1, 2),
        ("a", 2, 4),
        ("a", 3, None),
        (None, 1, 5),
        (None, 2, 3),
        (None, 3, 4),
        ("b", None, None),
    ]
    result_df = correlations(
        literal_table(spark, rows, "g string, x int, y int"), ["x", "y"], ["g"]
    )
    actual = collect_by_key(result_df, "g", "column_a", "column_b")
    assert len(actual) == 8
    assert_figures(actual["a", "y", "x"], n=2, r=1.0)
    assert_figures(actual[None, "x", "y"], n=3, r=-0.5)
