"""Tests for bootstrapping custom statistics and for the A/A replicate table."""

import math
import re
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from metricloom.operators import mergeable, paired_draws, resampling
from metricloom.operators.aa import AATestConfig, run_subsample_tests
from metricloom.plans import diagnostics, shop
from metricloom.plans.inputs import CONTROL_AND_TEST
from tests import textbook
from tests.support import (
    assert_figures,
    assert_same_rows,
    to_sorted_pandas,
    collect_by_key,
    get_query_plan,
    records,
    make_experiment_data,
    source,
    make_two_arm_df,
)


def test_default_statistics_match_reference_bootstrap_distribution(spark, tmp_path):
    rng = np.random.default_rng(0)
    arms = {
        "Control": rng.lognormal(size=400).round(1),
        "Treatment": rng.lognormal(0.2, size=455).round(1),
    }
    summary_df = diagnostics.bootstrap_custom_statistic(
        spark, make_experiment_data(spark, "outliers", arms), output=str(tmp_path)
    )
    diffs = np.sort(
        rng.choice(arms["Treatment"], (8_000, 455))
        - rng.choice(arms["Control"], (8_000, 455))
    )
    reference = {
        "q90": np.quantile(diffs, 0.9, axis=1),
        "trimmed_mean": diffs[:, 45:-45].mean(axis=1),
        "mean_sign": np.sign(diffs).mean(axis=1),
    }
    for name, row in collect_by_key(summary_df, "statistic").items():
        values = reference.pop(name)
        p_value = textbook.normal_p_value(row["boot_mean"] / row["boot_sd"])
        assert_figures(row, n_control=400, n_treatment=455, p_value=p_value)
        assert [row["boot_mean"], row["boot_sd"]] == pytest.approx(
            [values.mean(), values.std()], abs=values.std() / 8
        )
        low, high = np.quantile(values, [[0.01, 0.05], [0.95, 0.99]])
        assert (
            low[0] <= row["ci_low"] <= low[1] and high[0] <= row["ci_high"] <= high[1]
        )
    assert (
        not reference
        and len(pd.read_parquet(tmp_path / "custom_statistic_replicates")) == 3_000
    )


def make_draw_grid(
    spark, control, test, replicates: int, block_values: int
) -> paired_draws.DrawGrid:
    value_counts = resampling.cumulative_value_counts(
        make_two_arm_df(spark, {"only": (control, test)}), CONTROL_AND_TEST, "x"
    )
    return paired_draws.build_draw_grid(value_counts, replicates, 5, block_values)


def collect_draws(grid: paired_draws.DrawGrid) -> np.ndarray:
    return (
        to_sorted_pandas(grid.rows(), "replicate", "diff")["diff"]
        .to_numpy()
        .reshape(grid.replicates, grid.size)
    )


@pytest.mark.parametrize("block_values", [150, 10**6])
def test_replicate_statistics_are_exact_despite_inaccurate_initial_bounds(
    spark, block_values
):
    control, test = (
        np.random.default_rng(1).normal([[0], [3]], size=(2, 2_001)).round(2)
    )
    grid = make_draw_grid(spark, control[:700], test, 9, block_values)
    diffs = collect_draws(grid)
    cases = {
        "quantile": (mergeable.quantile(0.8003), np.quantile(diffs, 0.8003, axis=1)),
        "least": (mergeable.quantile(0), diffs[:, 0]),
        "trimmed": (mergeable.trimmed_mean(0.3), diffs[:, 600:-600].mean(axis=1)),
        "spread": (
            mergeable.from_means(
                lambda mean, mean_sq: math.sqrt(mean_sq - mean * mean),
                np.positive,
                np.square,
            ),
            diffs.std(axis=1),
        ),
        "greatest": (mergeable.Mergeable(np.max, max), diffs[:, -1]),
        "distinct": (
            mergeable.Mergeable(set, set.union, len),
            [len(set(sample)) for sample in diffs],
        ),
    }
    actual = to_sorted_pandas(
        grid.evaluated({name: case[0] for name, case in cases.items()}, reach=0.5),
        "replicate",
    )
    for name, (_, expected) in cases.items():
        np.testing.assert_allclose(
            actual.loc[actual["statistic"] == name, "value"], expected
        )


@pytest.mark.parametrize("block_values", [25, 10**6])
def test_dispersion_and_shape_statistics_are_exact_per_replicate(spark, block_values):
    control, test = np.random.default_rng(2).lognormal(2, 1, size=(2, 905)).round()
    diffs = collect_draws(make_draw_grid(spark, control, test, 6, block_values))
    z_scores = (diffs - diffs.mean(axis=1, keepdims=True)) / diffs.std(
        axis=1, keepdims=True
    )
    iqr = np.subtract(*np.quantile(diffs, [0.75, 0.25], axis=1))
    std = mergeable.from_moments(mergeable.Moments.std)
    mode = mergeable.from_value_counts(lambda values, counts: values[counts.argmax()])
    cases = {
        "iqr": (mergeable.quantile_range(), iqr),
        "winsorized": (
            mergeable.winsorized_mean(0.1),
            diffs.clip(diffs[:, [90]], diffs[:, [-91]]).mean(axis=1),
        ),
        "nested": (
            mergeable.DerivedStatistic(np.divide, [mergeable.quantile_range(), std]),
            iqr / diffs.std(axis=1),
        ),
        "undefined": (
            mergeable.DerivedStatistic(lambda x: x / 0, [std]),
            np.full(6, np.nan),
        ),
        "skewness": (
            mergeable.from_moments(mergeable.Moments.skewness),
            (z_scores**3).mean(axis=1),
        ),
        "kurtosis": (
            mergeable.from_moments(mergeable.Moments.excess_kurtosis),
            (z_scores**4).mean(axis=1) - 3,
        ),
        "mode": (mode, [pd.Series(sample).mode()[0] for sample in diffs]),
    }
    input_df = make_two_arm_df(spark, {"only": (control, test)})
    statistics = {name: case[0] for name, case in cases.items()}
    _, replicates_df = paired_draws.bootstrap_statistics(
        input_df,
        CONTROL_AND_TEST,
        "x",
        statistics,
        replicates=6,
        seed=5,
        block_values=block_values,
    )
    actual = to_sorted_pandas(replicates_df, "replicate")
    for name, (_, expected) in cases.items():
        np.testing.assert_allclose(
            actual.loc[actual["statistic"] == name, "value"], expected, err_msg=name
        )


def test_merged_moments_are_numerically_stable_with_large_mean():
    noise = np.random.default_rng(3).integers(0, 64, 1_000) / 64
    merged = reduce(
        mergeable.Moments.joined,
        map(mergeable.Moments.of, np.split(1e9 + noise, [1, 10, 400])),
    )
    assert merged.variance(ddof=1) == pytest.approx(noise.var(ddof=1), rel=1e-10)
    constant = mergeable.Moments.of(np.full(7, 0.1)).joined(
        mergeable.Moments.of(np.full(3, 0.1))
    )
    assert constant.std() == 0 and math.isnan(constant.skewness())


def test_value_counts_merge_raises_when_distinct_limit_is_exceeded():
    statistic = mergeable.from_value_counts(
        lambda values, counts: len(values), most_values=3
    )
    low = statistic.partial(np.array([1.0, 2, 2]))
    high = statistic.partial(np.array([3.0, 4]))
    assert statistic.finish(statistic.merge(low, low)) == 2
    with pytest.raises(ValueError, match="distinct"):
        statistic.merge(low, high)


def test_tiled_sampling_matches_distribution_of_independent_draws(spark):
    control = [0] * 5 + [1, 2, 2]
    test = [10, 20, 20, 20, 30] * 4
    diffs = collect_draws(make_draw_grid(spark, control, test, 3_000, block_values=1))
    for difference, prob in (
        pd.Series(np.subtract.outer(test, control).ravel())
        .value_counts(normalize=True)
        .items()
    ):
        counts = (diffs == difference).sum(axis=1)
        assert [counts.mean(), counts.var()] == pytest.approx(
            [20 * prob, 20 * prob * (1 - prob)], rel=0.12
        )


def test_from_all_values_requires_replicate_to_fit_in_one_task(spark):
    median = {"median": mergeable.from_all_values(np.median)}
    grid = make_draw_grid(spark, range(30), range(5, 50), 7, block_values=100)
    np.testing.assert_allclose(
        to_sorted_pandas(grid.reduced(median), "replicate")["value"],
        np.median(collect_draws(grid), axis=1),
    )
    with pytest.raises(ValueError, match="too large"):
        make_draw_grid(spark, range(30), range(5, 50), 7, block_values=20).reduced(
            median
        )


def test_bootstrap_does_not_shuffle_draws_for_large_arms(spark):
    input_df = spark.range(1_000_000).selectExpr(
        "IF(id % 2 = 0, 'control', 'test') AS arm", "randn(1) + id % 2 AS x"
    )
    grid = paired_draws.build_draw_grid(
        resampling.cumulative_value_counts(input_df, CONTROL_AND_TEST, "x"),
        100,
        0,
        block_values=2**19,
    )
    mean_sign = mergeable.from_means(float, np.sign)
    for result_df in (
        grid.reduced({"signs": mean_sign}),
        grid.rows().groupBy("replicate").avg("diff"),
    ):
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", get_query_plan(result_df))
        assert exchange_inputs and not any(
            "diff" in columns for columns in exchange_inputs
        )
    replicates_pdf = to_sorted_pandas(
        grid.evaluated({"q90": mergeable.quantile(0.9), "signs": mean_sign}),
        "replicate",
    )
    actual = replicates_pdf.groupby("statistic")["value"]
    diff_distribution = NormalDist(1, math.sqrt(2))
    expected_sign = 1 - 2 * diff_distribution.cdf(0)
    q90 = diff_distribution.inv_cdf(0.9)
    assert actual.mean().tolist() == pytest.approx([q90, expected_sign], abs=0.01)
    std_errors = np.array(
        [0.3 / diff_distribution.pdf(q90), math.sqrt(1 - expected_sign**2)]
    ) / math.sqrt(500_000)
    assert actual.std().tolist() == pytest.approx(std_errors, rel=0.2)


def test_seeded_custom_statistics_are_independent_of_row_order(spark):
    def compute_max_diff(draws, size):
        return draws.groupBy("replicate").max("diff").toDF("replicate", "value")

    def run_bootstrap(arms: dict) -> list[dict]:
        custom_stats = {"draws": "count(diff)", "widest": compute_max_diff}
        data = make_experiment_data(spark, "outliers", arms)
        return records(
            diagnostics.bootstrap_custom_statistic(
                spark, data, statistics=custom_stats, replicates=40, seed=3
            )
        )

    baseline = run_bootstrap({"Control": [1, 2, 2], "Treatment": [5, 6, 7, 9]})
    assert_same_rows(
        baseline, run_bootstrap({"Treatment": [9, 7, 6, 5], "Control": [2, 2, 1]})
    )
    assert_figures(baseline[0], statistic="draws", boot_mean=4, boot_sd=0, p_value=None)
    assert_figures(
        run_bootstrap({"Control": [1]})[1],
        statistic="widest",
        n_control=1,
        n_treatment=0,
        boot_mean=None,
    )


def test_aa_replicate_test_results_match_reference(spark, tmp_path):
    outcome_counts = {
        ("v", 0): (60, 140),
        ("v", 1): (10, 40),
        ("tiny", 0): (1, 1),
        ("tiny", 1): (5, 5),
        ("alone", 0): (5, 5),
    }
    users = [
        {"version": version, "experiment_variant": variant, "purchase": purchase}
        for (version, variant), (n_buyers, n_non_buyers) in outcome_counts.items()
        for purchase in [1] * n_buyers + [0] * n_non_buyers
    ]
    replicates_df = shop.aa_replicate_table(
        spark,
        source(spark, "aa_conversion", users),
        sample_size=80,
        output=str(tmp_path),
    )
    replicates_pdf = to_sorted_pandas(replicates_df, "version", "replicate", "test")
    assert replicates_pdf["version"].value_counts().to_dict() == {
        "tiny": 1_500,
        "v": 1_500,
    }
    assert replicates_pdf.query("version == 'tiny'").iloc[:, -4:].isna().all(axis=None)
    valid_pdf = replicates_pdf.query("version == 'v'")
    assert valid_pdf["mean_0"].mean() == pytest.approx(0.3, abs=0.01)
    assert valid_pdf["mean_0"].std() == pytest.approx(
        math.sqrt(0.21 / 80 * 120 / 199), rel=0.15
    )
    for row in valid_pdf.head(6).to_dict("records"):
        sample_0, sample_1 = (
            1.0 * (np.arange(n) < round(n * row[f"mean_{arm}"]))
            for arm, n in enumerate((80, 45))
        )
        mean_diff = sample_0.mean() - sample_1.mean()
        inverse_size_sum = 1 / 80 + 1 / 45
        z = mean_diff / math.sqrt(np.r_[sample_0, sample_1].var() * inverse_size_sum)
        t = mean_diff / math.sqrt(
            (80 * sample_0.var() + 45 * sample_1.var()) / 123 * inverse_size_sum
        )
        expected_by_test = {
            "proportions": (z, textbook.normal_p_value(z)),
            "student": (t, textbook.t_p_value(t, 123)),
        }
        statistic, p = (
            expected_by_test.get(row["test"]) or textbook.welch(sample_1, sample_0)[::2]
        )
        p_greater = p / 2 if mean_diff > 0 else 1 - p / 2
        assert_figures(
            row,
            draw_0=80,
            draw_1=45,
            statistic=statistic,
            p_two_sided=p,
            p_greater=p_greater,
            p_less=1 - p_greater,
        )
    rejection_rates = pd.read_parquet(tmp_path / "aa_rejection_shares").set_index(
        ["version", "test", "alternative"]
    )["fpr"]
    assert len(rejection_rates) == 18
    assert (
        rejection_rates["v", "welch", "greater"]
        == (valid_pdf.query("test == 'welch'")["p_greater"] <= 0.05).mean()
    )


def test_aa_test_supports_one_sided_alternative_and_reports_both_means(spark):
    input_df = make_two_arm_df(spark, {"case": ([101, 102, 104], [103, 106, 109])})
    config = AATestConfig(replicates=1, percent=100, alternative="greater")
    (row,) = records(
        run_subsample_tests(input_df, CONTROL_AND_TEST, "x", config).replicates
    )
    p_two_sided = textbook.welch(np.array([1.0, 2, 4]), np.array([3.0, 6, 9]))[2]
    assert_figures(row, mean_control=307 / 3, mean_test=106, p_value=p_two_sided / 2)


@pytest.mark.parametrize("limit", [10, 10**9])
def test_sampling_without_replacement_is_hypergeometric_above_and_below_numpy_limit(
    monkeypatch, limit
):
    monkeypatch.setattr(resampling, "_HYPERGEOMETRIC_MEMBERS", limit)
    draw_counts = resampling.draws_before(
        30, 100, np.full(4_000, 90), replace=False, seed=[0]
    )
    assert draw_counts.max() <= 30 and draw_counts.var() == pytest.approx(
        90 * 0.21 * 10 / 99, rel=0.1
    )
