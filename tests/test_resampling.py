"""Samples, bootstraps and subsampled A/A tests match direct resampling in distribution, regardless of row order."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, rand

from metricloom.operators import paired_median, resampling, sampling
from metricloom.operators.aa import AATestConfig, run_subsample_tests
from metricloom.operators.bootstrap import bootstrap_difference
from metricloom.operators.means import t_test
from metricloom.plans import diagnostics, promo, shop
from metricloom.plans.inputs import CONTROL_AND_TEST
from tests.support import (
    read_arm_values,
    assert_figures,
    assert_same_rows,
    to_sorted_pandas,
    collect_by_key,
    only,
    records,
    make_experiment_data,
    query_pandas,
    make_two_arm_df,
)


def reference_bootstrap(
    control, test, statistic, replicates: int = 4_000
) -> np.ndarray:
    rng = np.random.default_rng(8)
    shape = (replicates, max(len(control), len(test)))
    return statistic(rng.choice(test, shape) - rng.choice(control, shape), axis=1)


def largest_gap(a, b) -> float:
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between two empirical CDFs."""
    a = np.sort(np.round(a, 9))
    b = np.sort(np.round(b, 9))
    points = np.concatenate((a, b))
    return np.abs(
        a.searchsorted(points, "right") / len(a)
        - b.searchsorted(points, "right") / len(b)
    ).max()


def assert_bootstrap_summary(row: dict, reference: np.ndarray) -> None:
    assert row["boot_mean"] == pytest.approx(
        reference.mean(), abs=0.15 * reference.std()
    )
    assert row["boot_sd"] == pytest.approx(reference.std(), rel=0.15)
    assert (
        np.quantile(reference, 0.005) - 1e-9
        <= row["ci_low"]
        <= np.quantile(reference, 0.06) + 1e-9
    )
    assert (
        np.quantile(reference, 0.94) - 1e-9
        <= row["ci_high"]
        <= np.quantile(reference, 0.995) + 1e-9
    )
    assert row["p_value"] == pytest.approx(
        math.erfc(abs(row["boot_mean"]) / row["boot_sd"] / math.sqrt(2))
    )


@settings(deadline=None, database=None)
@given(
    sizes=st.lists(st.integers(1, 40) | st.integers(1, 10**12), min_size=1, max_size=6),
    replace=st.booleans(),
)
def test_draws_are_allocated_across_blocks_without_coordination(sizes, replace):
    bounds = np.cumsum([0, *sizes]).tolist()
    sample_sizes = np.full(20, min(sum(sizes), 30))
    draws = np.diff(
        [
            resampling.draws_before(pos, bounds[-1], sample_sizes, replace, [1])
            for pos in bounds
        ],
        axis=0,
    )
    assert (draws >= 0).all() and (draws.sum(axis=0) == sample_sizes).all()
    assert replace or (draws.max(axis=1) <= sizes).all()


@pytest.mark.parametrize("replace", [True, False])
def test_multi_block_replicate_sums_match_theoretical_variance(
    spark, spread_out, replace
):
    control = np.sqrt(np.arange(200))
    test = np.repeat([0.0, 3.0, 9.5], [150, 40, 10])
    counts_df = resampling.cumulative_counts(
        make_two_arm_df(spark, {"": (control, test)}), CONTROL_AND_TEST, ["x"]
    )
    scheme = resampling.ResamplingScheme(
        lambda n_arm, n_other: lit(120), replace, cells_per_block=16
    )
    sums = to_sorted_pandas(
        resampling.replicate_sums(counts_df, {"sum": col("x")}, scheme, 3_000, seed=1),
        "replicate",
    )
    for arm, values in (("control", control), ("test", test)):
        expected_std = math.sqrt(120 * values.var() * (1 if replace else 80 / 199))
        assert set(sums[f"n_{arm}"]) == {120}
        assert sums[f"sum_{arm}"].mean() == pytest.approx(
            120 * values.mean(), abs=0.08 * expected_std
        )
        assert sums[f"sum_{arm}"].std() == pytest.approx(expected_std, rel=0.06)


small_samples = st.lists(st.integers(-9, 9), min_size=1, max_size=12)


@settings(deadline=None, database=None, max_examples=500)
@given(
    test=small_samples,
    control=small_samples,
    limit=st.integers(-40, 40).map(lambda n: n / 2),
)
def test_pairwise_difference_counts_match_brute_force(test, control, limit):
    value_counts = (
        *np.unique(test, return_counts=True),
        *np.unique(control, return_counts=True),
    )
    diffs = np.subtract.outer(test, control).astype(float)
    at_or_below = diffs[diffs <= limit]
    above = diffs[diffs > limit]
    expected = (
        len(at_or_below),
        at_or_below.max(initial=-np.inf),
        above.min(initial=np.inf),
    )
    assert paired_median.PairwiseDifferences(*value_counts).up_to(limit) == expected


def test_paired_median_distribution_matches_reference_bootstrap(spark, monkeypatch):
    monkeypatch.setattr(paired_median, "LEAST_BLOCK_CELLS", 1)
    rng = np.random.default_rng(9)
    cases = {
        "continuous": (
            rng.normal(size=1_500),
            np.append(rng.exponential(size=900), 1e12),
        ),
        "ties": (rng.poisson(3, 41), rng.poisson(3.5, 30)),
        "two each": ([0.0, 1.0], [10.0, 400.0]),
        "constant": ([1.0], [3.5] * 4),
    }
    df = make_two_arm_df(spark, cases | {"one arm": ([1.0, 2.0], [])})
    _, replicates_df = bootstrap_difference(
        df, CONTROL_AND_TEST, "x", ["case"], statistic="median", replicates=4_000
    )
    medians = to_sorted_pandas(replicates_df, "replicate").groupby("case")["diff"]
    assert set(medians.groups) == set(cases)
    for name, arms in cases.items():
        assert (
            largest_gap(medians.get_group(name), reference_bootstrap(*arms, np.median))
            < 0.04
        ), name


def test_batching_groups_does_not_change_medians(spark, monkeypatch):
    df = make_two_arm_df(
        spark,
        {
            f"case {i}": (np.arange(9 + i) / 4, np.arange(12) % (i + 2))
            for i in range(8)
        },
    )

    def bootstrap_medians():
        return bootstrap_difference(
            df, CONTROL_AND_TEST, "x", ["case"], statistic="median", replicates=44
        )[1]

    unbatched = records(bootstrap_medians())
    monkeypatch.setattr(paired_median, "FIGURES_PER_TURN", 1_000)
    monkeypatch.setattr(paired_median, "MOST_BLOCKS", 7)
    assert len(unbatched) == 8 * 44
    assert_same_rows(bootstrap_medians(), unbatched, 1e-12)


@pytest.mark.parametrize("statistic", ["mean", "median"])
def test_seed_determines_replicates_regardless_of_row_order(spark, statistic):
    df = make_two_arm_df(spark, {"": (np.arange(60) % 17 / 4, np.arange(45) / 8)})

    def run_bootstrap(input_df, seed: int):
        options = {"statistic": statistic, "replicates": 50, "seed": seed}
        return bootstrap_difference(
            input_df, CONTROL_AND_TEST, "x", **options
        ).replicates

    baseline = records(run_bootstrap(df, 1))
    assert_same_rows(
        run_bootstrap(df.orderBy(rand(0)).repartition(5), 1), baseline, 1e-12
    )
    assert sorted(row["diff"] for row in records(run_bootstrap(df, 2))) != sorted(
        row["diff"] for row in baseline
    )


def test_promo_report_matches_reference_with_few_payers(spark, tiny_data, tmp_path):
    arms = read_arm_values(tiny_data, "promo")
    rows = collect_by_key(
        promo.promo_ab_report(spark, tiny_data, output=str(tmp_path)), "metric"
    )
    metrics = {
        "paying_pct": lambda x: 100 * (x > 0),
        "arpu": lambda x: x,
        "arppu": lambda x: x[x > 0],
    }
    for metric, transform in metrics.items():
        control = transform(arms["a"])
        test = transform(arms["b"])
        assert_figures(
            rows[metric], mean_control=control.mean(), diff=test.mean() - control.mean()
        )
        assert_bootstrap_summary(
            rows[metric], reference_bootstrap(control, test, np.mean)
        )
    assert len(pd.read_parquet(tmp_path / "promo_replicates")) == 3_000


def test_outliers_are_trimmed_from_treatment_only(spark, sample_data, tmp_path):
    control, treatment = read_arm_values(sample_data, "outliers").values()
    rows = collect_by_key(
        diagnostics.outlier_bootstrap_mean(spark, sample_data, output=str(tmp_path)),
        "scope",
    )
    for scope, values in (("all", treatment), ("trimmed", treatment[treatment < 15])):
        assert_figures(
            rows[scope],
            n_control=len(control),
            n_treatment=len(values),
            diff=values.mean() - control.mean(),
        )
        assert_bootstrap_summary(
            rows[scope], reference_bootstrap(control, values, np.mean)
        )
    assert sorted(
        pd.read_parquet(tmp_path / "removed_outliers")["metric_value"]
    ) == sorted(treatment[treatment >= 15])


def test_median_report_matches_reference_bootstrap(spark, sample_data):
    control, treatment = read_arm_values(sample_data, "outliers").values()
    row = only(diagnostics.outlier_bootstrap_median(spark, sample_data))
    assert_figures(
        row, median_control=np.median(control), median_treatment=np.median(treatment)
    )
    assert_bootstrap_summary(row, reference_bootstrap(control, treatment, np.median))


def test_bootstrap_p_value_is_null_for_zero_variance_or_empty_arm(spark):
    data = make_experiment_data(
        spark, "outliers", {"Control": [0.1] * 7, "Treatment": [20.3] * 3}
    )
    rows = collect_by_key(diagnostics.outlier_bootstrap_mean(spark, data), "scope")
    assert_figures(
        rows["all"], boot_mean=20.2, boot_sd=0, p_value=None, significant=None
    )
    assert_figures(
        rows["trimmed"],
        n_treatment=0,
        diff=None,
        boot_mean=None,
        ci_low=None,
        p_value=None,
    )


def test_cell_bootstrap_uses_per_cell_sample_size(spark, sample_data):
    cells = read_arm_values(sample_data, "button", "arm || segment")
    rows = records(diagnostics.button_cell_bootstrap(spark, sample_data))
    assert len(rows) == len(cells)
    for row in rows:
        values = cells[row["arm"] + row["segment"]]
        assert row["ci_low"] < values.mean() < row["ci_high"]
        assert row["boot_sd"] == pytest.approx(
            values.std() / math.sqrt(len(values)), rel=0.1
        )


@pytest.mark.parametrize("test", ["welch", "t"])
def test_full_subsample_matches_t_test_with_large_offset(spark, test):
    df = make_two_arm_df(
        spark,
        {
            "far": (1e10 + np.arange(30) / 4, 1e10 + np.arange(20)),
            "flat": ([0.1] * 5, [0.7] * 9),
        },
    )
    expected = collect_by_key(
        t_test(df, CONTROL_AND_TEST, "x", ["case"], equal_variance=test == "t"), "case"
    )
    config = AATestConfig(test, replicates=2, percent=100)
    replicates = records(
        run_subsample_tests(df, CONTROL_AND_TEST, "x", config, ["case"]).replicates
    )
    assert len(replicates) == 4 and expected["flat"]["p_value"] is None
    for row in replicates:
        assert_figures(row, 1e-6, p_value=expected[row["case"]]["p_value"])


def assert_fpr_matches_reference(
    row: dict, users: pd.DataFrame, replicates: int
) -> None:
    rng = np.random.default_rng(10)
    rates = []
    sizes = []
    for variant, purchases in users.groupby("experiment_variant")["purchase"]:
        assert_figures(
            row, **{f"n_{variant}": len(purchases), f"rate_{variant}": purchases.mean()}
        )
        sizes.append(min(1_000, len(purchases) * 9 // 10))
        rates.append(
            rng.hypergeometric(
                purchases.sum(), (1 - purchases).sum(), sizes[-1], 50_000
            )
            / max(sizes[-1], 1)
        )
    ref_fpr = 0.0
    if min(sizes):
        pooled = np.average(rates, axis=0, weights=sizes)
        std_error = np.sqrt(pooled * (1 - pooled) * (1 / sizes[0] + 1 / sizes[1]))
        ref_fpr = np.mean(np.abs(rates[0] - rates[1]) > 1.96 * std_error)
    assert row["fpr"] == pytest.approx(
        ref_fpr, abs=4 * math.sqrt(ref_fpr * (1 - ref_fpr) / replicates) + 0.003
    )


@pytest.fixture(scope="module")
def shop_users(sample_data):
    return query_pandas(
        sample_data,
        "FROM aa_conversion WHERE experiment_variant IN (0, 1) AND purchase IN (0, 1)",
    )


def test_aa_conversion_check_with_and_without_suspect_version(
    spark, sample_data, shop_users, tmp_path
):
    rows = collect_by_key(
        shop.aa_conversion_check(spark, sample_data, output=str(tmp_path)), "scope"
    )
    assert_fpr_matches_reference(rows["all"], shop_users, 1_000)
    assert_fpr_matches_reference(
        rows["cleaned"], shop_users[shop_users["version"] != "v2.8.0"], 1_000
    )
    assert len(pd.read_parquet(tmp_path / "aa_conversion_p_values")) == 2_000


def test_aa_segment_report_covers_every_segment_with_both_variants(
    spark, sample_data, shop_users
):
    rows = collect_by_key(
        shop.aa_segment_report(spark, sample_data), "split_by", "segment"
    )
    for split, users in (
        ("version", shop_users),
        ("operating_system", shop_users[shop_users["version"] != "v2.8.0"]),
    ):
        for segment, segment_users in users.groupby(split):
            if segment_users["experiment_variant"].nunique() == 2:
                assert_fpr_matches_reference(
                    rows.pop((split, segment)), segment_users, 500
                )
    assert not rows


def test_aa_segment_report_accepts_custom_columns_from_csv(spark, tmp_path):
    header = ";experiment_variant;version;operating_system;purchase;side;basket;city\n"
    lines = (f"{i};;;;;{i % 2};{i % 5 + 100 * (i % 2)},5;Oslo\n" for i in range(40))
    (tmp_path / "export.csv").write_text(header + "".join(lines))
    options = {
        "metric": "basket",
        "variant": "side",
        "segments": ["city"],
        "test": "t",
        "replicates": 20,
    }
    row = only(shop.aa_segment_report(spark, str(tmp_path / "export.csv"), **options))
    assert_figures(
        row, segment="Oslo", n_0=20, rate_0=2.5, rate_1=102.5, fpr=1, passed=False
    )


def test_sampling_is_uniform_with_duplicates_and_bucket_collisions(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BUCKETS_PER_DRAW", 1)
    population_df = spark.range(400 * 10).selectExpr(
        "id DIV 10 AS group", "nullif(least(id % 10, 6), 0) AS x"
    )
    draws = to_sorted_pandas(
        sampling.sample_rows(population_df, 3, ["group"], modes=sampling.MODES), "draw"
    ).fillna(0)
    for mode, sample in draws.groupby("mode"):
        np.testing.assert_allclose(
            sample["x"].value_counts(normalize=True).sort_index(),
            [0.1] * 6 + [0.4],
            atol=0.04,
        )
        assert sample[sample["x"] < 6].duplicated(["group", "x"]).any() == (
            mode == "with"
        )


def test_sample_is_independent_of_row_order(spark):
    df = spark.range(500).selectExpr("id % 90 AS x")
    shuffled_df = df.orderBy(rand(1)).repartition(3)
    assert_same_rows(
        sampling.sample_rows(df, 40, seed=3),
        sampling.sample_rows(shuffled_df, 40, seed=3),
    )


def test_per_arm_samples_have_exact_sizes_and_match_arm_distributions(
    spark, sample_data
):
    arms = query_pandas(
        sample_data, "FROM ab_results WHERE isfinite(metric_value)"
    ).groupby(["experiment", "arm"])
    samples = to_sorted_pandas(
        diagnostics.sample_per_arm(spark, sample_data), "draw"
    ).groupby(["mode", "experiment", "arm"])
    assert samples.ngroups == 2 * arms.ngroups
    for (mode, *arm_key), sample in samples:
        population = arms.get_group(tuple(arm_key))
        drawn, available = (
            Counter(zip(pdf["unit_id"], pdf["metric_value"]))
            for pdf in (sample, population)
        )
        assert sample["draw"].tolist() == [
            *range(1, 1 + (1_000 if mode == "with" else min(1_000, len(population))))
        ]
        assert set(drawn) <= set(available) if mode == "with" else drawn <= available
        assert (
            max(
                largest_gap(sample[column], population[column])
                for column in ("unit_id", "metric_value")
            )
            < 0.07
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, large_data):
    estimates = to_sorted_pandas(
        diagnostics.approx_arm_quantiles(spark, large_data), "pct"
    )
    assert len(estimates) == 17 * 6
    for experiment, rows in estimates.groupby("experiment"):
        arms = read_arm_values(large_data, experiment)
        for row in rows.itertuples():
            n_below = (arms[row.arm] < row.estimate).sum()
            n_at_or_below = (arms[row.arm] <= row.estimate).sum()
            assert row.n == len(arms[row.arm]) and n_below < n_at_or_below
            assert (
                n_below - row.n / 2_000
                <= row.pct * row.n / 100
                <= n_at_or_below + row.n / 2_000 + 1
            )
