"""Test the click-through rate (CTR) analyses against reference calculations on per-user metrics."""

import numpy as np
import pandas as pd
import pytest

from metricloom.plans import feed_experiments
from tests import textbook
from tests.support import (
    assert_figures,
    read_feed_units,
    to_sorted_pandas,
    collect_by_key,
    records,
    query_pandas,
)

WEEK = ("2022-05-24", "2022-05-30")


def pooled(arm: pd.DataFrame) -> float:
    return arm["likes"].sum() / arm["views"].sum()


def scores(method: str, control: pd.DataFrame, test: pd.DataFrame) -> list[pd.Series]:
    formulas = {
        "raw": lambda arm: arm["ctr"],
        "smoothed": lambda arm: (arm["likes"] + 5 * pooled(arm)) / (arm["views"] + 5),
        "linearized": lambda arm: arm["likes"] - pooled(control) * arm["views"],
    }
    return [formulas[method](arm) for arm in (control, test)]


@pytest.fixture(scope="module")
def units(sample_data):
    return read_feed_units(sample_data, *WEEK)


def test_method_comparison_matches_reference(spark, sample_data, units):
    rows = collect_by_key(
        feed_experiments.feed_ab_compare_methods(spark, sample_data), "method"
    )
    assert len(rows) == 3
    for method, row in rows.items():
        control, test = scores(method, units[1], units[2])
        (t, _, welch_p), (u, _, mw_p) = textbook.welch(
            control, test
        ), textbook.mann_whitney(control, test)
        assert_figures(
            row,
            mean_diff=test.mean() - control.mean(),
            t=t,
            welch_p=welch_p,
            u=u,
            mw_p=mw_p,
        )


def test_empty_arm_yields_null_results_for_every_method(spark, tiny_data):
    rows = records(
        feed_experiments.feed_ab_compare_methods(spark, tiny_data, control=77)
    )
    assert len(rows) == 3
    for row in rows:
        assert_figures(
            row,
            mean_diff=None,
            t=None,
            welch_significant=None,
            u=0,
            mw_p=None,
            mw_significant=None,
        )


def test_linearized_likes_in_both_experiments(spark, sample_data, units):
    rows = collect_by_key(
        feed_experiments.feed_ab_linearized_likes(spark, sample_data),
        "control_arm",
        "test_arm",
    )
    assert set(rows) == {(0, 3), (1, 2)}
    for (control, test), row in rows.items():
        t_ctr, _, p_ctr = textbook.welch(*scores("raw", units[control], units[test]))
        t_linear, _, p_linear = textbook.welch(
            *scores("linearized", units[control], units[test])
        )
        assert_figures(
            row,
            n_test=len(units[test]),
            control_ctr=pooled(units[control]),
            t_ctr=t_ctr,
            p_ctr=p_ctr,
        )
        assert_figures(
            row,
            t_linear=t_linear,
            p_linear=p_linear,
            more_sensitive=abs(t_linear) > abs(t_ctr),
        )


def test_units_and_control_ctr_are_computed_per_segment(spark, sample_data):
    rows = collect_by_key(
        feed_experiments.feed_ab_by_segment(spark, sample_data),
        "dimension",
        "dimension_value",
    )
    assert {dimension for dimension, _ in rows} == {"gender", "age", "os", "source"}
    for (dimension, value), row in rows.items():
        arms = read_feed_units(sample_data, *WEEK, f"{dimension}::VARCHAR = '{value}'")
        control, test = scores("linearized", arms[1], arms[2])
        t = textbook.welch(control, test)[0] if control.var() + test.var() > 0 else None
        assert_figures(
            row,
            n_control=len(control),
            ctr_control=pooled(arms[1]),
            ctr_test=pooled(arms[2]),
            t=t,
        )


def test_buckets_sum_to_arm_totals_and_statistics_use_bucket_ctr(
    spark, sample_data, units
):
    buckets = to_sorted_pandas(
        feed_experiments.feed_ab_bucket_test(spark, sample_data), "exp_group", "bucket"
    )
    assert buckets["bucket"].tolist() == [*range(50)] * 2
    for arm, rows in buckets.groupby("exp_group"):
        assert rows["users"].sum() == len(units[arm])
        assert (
            rows[["likes", "views"]].sum().tolist()
            == units[arm][["likes", "views"]].sum().tolist()
        )
    control, test = (
        rows.dropna() for _, rows in buckets.groupby("exp_group")["bucket_ctr"]
    )
    t, _, welch_p = textbook.welch(control, test)
    mw_p = textbook.mann_whitney(control, test)[2]
    np.testing.assert_allclose(
        buckets[["t", "welch_p", "mw_p"]], [[t, welch_p, mw_p]] * 100
    )


def test_poisson_bootstrap_std_error_matches_delta_method(spark, sample_data, units):
    replicates = to_sorted_pandas(
        feed_experiments.feed_ab_poisson_bootstrap(spark, sample_data), "replicate"
    )
    assert replicates["replicate"].tolist() == [*range(1, 2_001)]
    for column, arm in (("ctr_control", units[1]), ("ctr_test", units[2])):
        std_error = (
            np.linalg.norm(arm["likes"] - pooled(arm) * arm["views"])
            / arm["views"].sum()
        )
        assert replicates[column].mean() == pytest.approx(
            pooled(arm), abs=0.2 * std_error
        )
        assert replicates[column].std() == pytest.approx(std_error, rel=0.1)
    assert abs(replicates["ctr_control"].corr(replicates["ctr_test"])) < 0.1


def test_aa_false_positive_rate_matches_reference_subsampling(
    spark, sample_data, tmp_path
):
    arms = read_feed_units(sample_data, "2022-05-17", "2022-05-23")
    rng = np.random.default_rng(7)
    a, b = (
        rng.permuted(np.tile(arms[arm]["ctr"], (40_000, 1)), axis=1)[:, :20]
        for arm in (2, 3)
    )
    var_a = a.var(axis=1, ddof=1)
    var_b = b.var(axis=1, ddof=1)
    # With about 37 degrees of freedom, the two-sided 5% critical value of t is 2.026.
    expected_fpr = np.mean(
        np.abs(a.mean(axis=1) - b.mean(axis=1)) / np.sqrt((var_a + var_b) / 20) > 2.026
    )
    (row,) = records(
        feed_experiments.feed_aa_check(
            spark, sample_data, sample_size=20, output=str(tmp_path)
        )
    )
    assert_figures(
        row,
        units_a=len(arms[2]),
        draw_b=20,
        full_p=textbook.welch(arms[2]["ctr"], arms[3]["ctr"])[2],
    )
    assert row["fpr"] == pytest.approx(expected_fpr, abs=0.008) and row["passed"] == (
        row["fpr"] <= 0.05
    )
    p_values, histogram = (
        pd.read_parquet(tmp_path / name)
        for name in ("feed_aa_p_values", "feed_aa_histogram")
    )
    assert len(p_values) == histogram["count"].sum() == 10_000 and len(histogram) == 50


def test_full_report_includes_every_analysis(spark, sample_data, units, tmp_path):
    rows = collect_by_key(
        feed_experiments.feed_ab_full_report(spark, sample_data, output=str(tmp_path)),
        "method",
        "test",
    )
    assert len(rows) == len(pd.read_parquet(tmp_path / "feed_ab_verdicts")) == 11
    for method in ("raw", "smoothed", "linearized"):
        arms = scores(method, units[1], units[2])
        assert_figures(rows[method, "welch"], p_value=textbook.welch(*arms)[2])
        assert_figures(
            rows[method, "mann_whitney"], p_value=textbook.mann_whitney(*arms)[2]
        )
    assert_figures(
        rows["raw", "shapiro_test"],
        statistic=textbook.shapiro_w(units[2]["ctr"]),
        verdict="not normal",
    )
    bootstrap = rows["pooled", "poisson_bootstrap"]
    assert_figures(bootstrap, effect=pooled(units[2]) - pooled(units[1]))
    assert bootstrap["ci_low"] < bootstrap["effect"] < bootstrap["ci_high"]


def test_like_model_treats_age_as_numeric(spark, sample_data):
    viewers_query = """
        SELECT 1 AS intercept, min(gender) AS g, min(age) AS a, g * a AS product, bool_or(action = 'like') AS liked
        FROM feed_actions
        WHERE event_time::DATE BETWEEN '2022-05-17' AND '2022-05-23' AND action IN ('view', 'like')
        GROUP BY user_id HAVING bool_or(action = 'view')
    """
    rows = query_pandas(sample_data, viewers_query).dropna()
    coefficients, std_errors, _ = textbook.logistic(
        rows.drop(columns="liked"), rows["liked"]
    )
    terms = collect_by_key(
        feed_experiments.feed_like_model(spark, sample_data).where(
            "model = 'interaction'"
        ),
        "term",
    )
    for term, coefficient, std_error in zip(
        ("intercept", "gender", "age", "gender:age"), coefficients, std_errors
    ):
        assert_figures(
            terms[term], 1e-6, n=len(rows), coefficient=coefficient, std_error=std_error
        )
