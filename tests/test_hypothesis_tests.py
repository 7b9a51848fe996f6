"""Check hypothesis tests for means, ranks, variances and normality against reference implementations."""

import itertools
import math
from statistics import NormalDist

import numpy as np
import pandas as pd

from metricloom.functions.studentized_range import StudentizedRange
from metricloom.operators.factorial import two_way_anova
from metricloom.operators.means import t_test
from metricloom.operators.normality import shapiro_wilk
from metricloom.operators.ranks import mann_whitney
from metricloom.plans import diagnostics, experiments
from metricloom.plans.inputs import CONTROL_AND_TEST
from metricloom.sources.tables import literal_table
from tests import textbook
from tests.support import (
    NAN,
    read_arm_values,
    assert_figures,
    to_sorted_pandas,
    collect_by_key,
    only,
    records,
    make_experiment_data,
    make_two_arm_df,
)

BUTTON_GROUP = "arm || ' / ' || segment"


def test_delivery_report_uses_student_t_test_and_logs_dropped_rows(spark, caplog):
    data = make_experiment_data(
        spark,
        "delivery",
        {"control": [1, 2, 3, NAN], "test": [6], None: [9], "Test": [0]},
    )
    row = only(experiments.delivery_ab_report(spark, data))
    t = 4 / math.sqrt(1 / 3 + 1)
    assert_figures(
        row, n_control=3, size_gap=2, std_control=1, std_test=None, lift_pct=200
    )
    assert_figures(row, t=t, df=2, p_value=textbook.t_p_value(t, 2), significant=False)
    assert "1 rows lack an arm and 1 lack a value" in caplog.text


def test_welch_t_test_matches_reference_for_each_alternative(spark, sample_data):
    arms = read_arm_values(sample_data, "target")
    t, dof, p = textbook.welch(arms["control"], arms["test"])
    p_greater = p / 2 if t > 0 else 1 - p / 2
    rows = collect_by_key(
        experiments.target_welch_test(spark, sample_data), "alternative"
    )
    for alternative, expected in {
        "two-sided": p,
        "greater": p_greater,
        "less": 1 - p_greater,
    }.items():
        assert_figures(
            rows[alternative],
            1e-8,
            n_test=len(arms["test"]),
            t=t,
            df=dof,
            p_value=expected,
        )


def test_t_test_is_shift_invariant_and_null_when_undefined(spark):
    control = np.arange(300) / 8
    test = np.arange(200) / 4
    cases = {"far": (control + 1e11, test + 1e11), "flat": ([0.1] * 9, [0.3] * 7)}
    cases |= {"single": ([1, 2], [3]), "empty": ([1], [])}
    rows = collect_by_key(
        t_test(
            make_two_arm_df(spark, cases).repartition(5),
            CONTROL_AND_TEST,
            "x",
            ["case"],
        ),
        "case",
    )
    assert_figures(rows.pop("far"), 1e-5, t=textbook.welch(control, test)[0])
    for row in rows.values():
        assert_figures(row, t=None, df=None, p_value=None, significant=None)


def test_mann_whitney_matches_brute_force_pair_counts(spark, sample_data, spread_out):
    arms = read_arm_values(sample_data, "receipt")
    u, z, p = textbook.mann_whitney(arms["control"], arms["test"])
    ranks = pd.Series([*arms["test"], *arms["control"]]).rank(ascending=False)
    n_pairs = len(arms["test"]) * len(arms["control"])
    rows = collect_by_key(
        experiments.receipt_mann_whitney(spark, sample_data), "variant"
    )
    assert_figures(rows["corrected"], u_test=u, u_control=n_pairs - u, z=z, p_value=p)
    assert_figures(
        rows["plain"], z=(u - n_pairs / 2) / math.sqrt(n_pairs * (len(ranks) + 1) / 12)
    )
    assert_figures(rows["plain"], rank_sum_test=ranks[: len(arms["test"])].sum())
    assert_figures(rows["plain"], rank_sum_control=ranks[len(arms["test"]) :].sum())


def test_one_sided_mann_whitney_handles_valid_and_degenerate_samples(spark):
    cases = {
        "higher": ([1, 2, 3], [4, 5, 6]),
        "tied": ([0.0, -0.0], [0.0]),
        "empty": ([], [1, 2]),
    }
    rows = collect_by_key(
        mann_whitney(
            make_two_arm_df(spark, cases),
            CONTROL_AND_TEST,
            "x",
            ["case"],
            alternative="greater",
        ),
        "case",
    )
    assert_figures(
        rows["higher"],
        u_test=9,
        p_value=textbook.normal_p_value(4 / math.sqrt(5.25)) / 2,
    )
    assert_figures(rows["tied"], u_test=1, z=None, p_value=None)
    assert_figures(rows["empty"], u_test=0, z=None, p_value=None)


def test_scorecard_compares_each_arm_pair_separately(spark, tiny_data):
    rows = records(experiments.experiment_scorecard(spark, tiny_data))
    assert len(rows) == 10
    for row in rows:
        arms = read_arm_values(tiny_data, row["experiment"])
        arm_1 = arms[row["arm_1"]]
        arm_2 = arms[row["arm_2"]]
        (t, _, welch_p), (u, _, mw_p) = textbook.welch(
            arm_1, arm_2
        ), textbook.mann_whitney(arm_1, arm_2)
        assert row["arm_1"] < row["arm_2"]
        lift = 100 * (arm_2.mean() / arm_1.mean() - 1)
        assert_figures(row, 1e-7, n_1=len(arm_1), mean_2=arm_2.mean(), lift_pct=lift)
        assert_figures(row, 1e-7, t=t, welch_p=welch_p, u=u, mw_p=mw_p)


def abs_deviations_from_median(groups) -> list[np.ndarray]:
    return [np.abs(values - np.median(values)) for values in groups]


def test_anova_and_levene_match_reference(spark, awkward_data):
    rows = collect_by_key(
        experiments.anova_with_variance_check(spark, awkward_data), "experiment", "test"
    )
    for experiment, group_expr in (("photo", "arm"), ("button", BUTTON_GROUP)):
        groups = list(read_arm_values(awkward_data, experiment, group_expr).values())
        assert_figures(rows[experiment, "anova"], **textbook.anova(groups))
        assert_figures(
            rows[experiment, "levene"],
            **textbook.anova(abs_deviations_from_median(groups)),
        )
    for experiment, row in collect_by_key(
        diagnostics.experiment_variance_check(spark, awkward_data), "experiment"
    ).items():
        assert_figures(
            row,
            1e-6,
            **textbook.anova(
                abs_deviations_from_median(
                    read_arm_values(awkward_data, experiment).values()
                )
            ),
        )


def test_tukey_pairs_use_pooled_variance_of_all_groups(spark, tiny_data):
    rows = collect_by_key(
        experiments.tukey_pairs(spark, tiny_data).where("experiment = 'button'"),
        "group_1",
        "group_2",
    )
    groups = read_arm_values(tiny_data, "button", BUTTON_GROUP)
    dof = sum(len(values) - 1 for values in groups.values())
    pooled_variance = (
        sum(values.var() * len(values) for values in groups.values()) / dof
    )
    assert sorted(rows) == list(itertools.combinations(groups, 2))
    for (group_1, group_2), row in rows.items():
        mean_diff = groups[group_2].mean() - groups[group_1].mean()
        std_error = math.sqrt(
            pooled_variance / 2 * (1 / len(groups[group_1]) + 1 / len(groups[group_2]))
        )
        assert_figures(
            row,
            mean_diff=mean_diff,
            p_adj=StudentizedRange(4).upper_tail(abs(mean_diff) / std_error, dof),
        )
        assert_figures(
            row,
            ci_high=mean_diff
            + std_error * StudentizedRange(4).critical_value(0.05, dof),
        )


def test_tukey_pairs_report_only_mean_difference_for_zero_variance(spark):
    row = only(
        experiments.tukey_pairs(
            spark, make_experiment_data(spark, "photo", {"A": [1, 1], "B": [3, 3]})
        )
    )
    assert_figures(row, mean_diff=2, p_adj=None, ci_low=None, ci_high=None, reject=None)


def test_two_way_anova_matches_nested_regressions_for_irregular_designs(spark):
    designs = {
        "unbalanced": ["ax", "ay", "bx", "by", "cx", "cy"],
        "empty cell": ["ax", "ay", "az", "bx", "by"],
        "disconnected": ["ax", "ay", "bx", "by", "cz"],
        "one arm": ["ax", "ay"],
    }
    rng = np.random.default_rng(5)
    rows = [
        (name, *cell, x)
        for name, cells in designs.items()
        for cell in cells
        for x in rng.normal(size=rng.integers(2, 9))
    ]
    input_df = literal_table(spark, rows, "design string, a string, b string, x double")
    actual = collect_by_key(
        two_way_anova(input_df, "a", "b", "x", ["design"]), "design", "term"
    )
    for design, pdf in pd.DataFrame(rows, columns=input_df.columns).groupby("design"):
        pdf = pdf.assign(cell=pdf["a"] + pdf["b"])
        a_fit, b_fit, additive_fit, cell_fit = (
            textbook.fit_least_squares(pd.get_dummies(pdf[factors]), pdf["x"])
            for factors in (["a"], ["b"], ["a", "b"], ["cell"])
        )
        residual_dof = len(pdf) - cell_fit[1]
        assert_figures(
            actual[design, "residual"],
            sum_sq=cell_fit[0],
            df=residual_dof,
            f=None,
            p_value=None,
        )
        for term, (reduced, full) in {
            "a": (b_fit, additive_fit),
            "b": (a_fit, additive_fit),
            "a:b": (additive_fit, cell_fit),
        }.items():
            sum_sq = reduced[0] - full[0]
            dof = full[1] - reduced[1]
            p_value = (
                textbook.f_p_value(
                    sum_sq / dof / (cell_fit[0] / residual_dof), dof, residual_dof
                )
                if dof
                else None
            )
            assert_figures(actual[design, term], sum_sq=sum_sq, df=dof, p_value=p_value)


def test_button_anova_always_returns_four_terms(spark, tiny_data):
    rows = collect_by_key(experiments.button_two_way_anova(spark, tiny_data), "term")
    n_obs = sum(map(len, read_arm_values(tiny_data, "button", BUTTON_GROUP).values()))
    expected = {"arm": 1, "segment": 1, "arm:segment": 1, "residual": n_obs - 4}
    assert {term: row["df"] for term, row in rows.items()} == expected
    assert set(
        collect_by_key(
            experiments.button_two_way_anova(spark, tiny_data, experiment="unknown"),
            "term",
        )
    ) == set(expected)


def test_shapiro_wilk_on_published_and_degenerate_samples(spark):
    samples = {
        "weights of eleven men": [
            148,
            154,
            158,
            160,
            161,
            162,
            166,
            170,
            182,
            195,
            236,
        ],
        "three": [1, 2, 4],
        "five": [1, 2, 4, 8, 30],
        "constant": [0.1] * 5,
        "too few": [1, 2],
    }
    values = [(name, float(x)) for name, sample in samples.items() for x in sample]
    input_df = literal_table(spark, values, "name string, x double")
    rows = collect_by_key(shapiro_wilk(input_df, "x", ["name"]), "name")
    assert_figures(
        rows["weights of eleven men"], 1e-3, w=0.7888, p_value=0.006704, is_normal=False
    )
    assert_figures(rows["three"], 1e-4, w=27 / 28, p_value=0.6369)
    assert_figures(rows["five"], w=textbook.shapiro_w(samples["five"]))
    assert_figures(rows["constant"], n=5, w=None, p_value=None, is_normal=None)
    assert "too few" not in rows


def test_shapiro_wilk_p_values_are_uniform_on_normal_data(spark):
    values = np.random.default_rng(6).normal(size=24_000)
    input_df = literal_table(
        spark, ((i // 40, x) for i, x in enumerate(values)), "sample int, x double"
    )
    p_values = to_sorted_pandas(shapiro_wilk(input_df, "x", ["sample"]), "p_value")[
        "p_value"
    ]
    assert np.abs(p_values - np.linspace(0, 1, 600)).max() < 0.06


def test_normality_check_samples_each_arm_separately(spark, sample_data):
    rows = records(diagnostics.normality_shapiro(spark, sample_data))
    assert len(rows) == 17
    for row in rows:
        values = read_arm_values(sample_data, row["experiment"])[row["arm"]]
        assert set(row["sample_values"]) <= set(values)
        assert_figures(
            row, n=min(len(values), 1_000), w=textbook.shapiro_w(row["sample_values"])
        )


def test_qq_table_computes_quantiles_and_fits_reference_line(spark, spread_out):
    values = [5.0, 1.0, 2.0, 2.0, 2.0, 9.0, 3.0]
    data = make_experiment_data(
        spark, "target", {"varied": [*values, NAN], "constant": [4, 4], "single": [7]}
    )
    arms = dict(
        list(
            to_sorted_pandas(
                diagnostics.normality_qq_table(spark, data), "place"
            ).groupby("arm")
        )
    )
    plotting_positions = [
        1 - 0.5 ** (1 / 7),
        *((rank - 0.3175) / 7.365 for rank in range(2, 7)),
        0.5 ** (1 / 7),
    ]
    quantiles = [NormalDist().inv_cdf(position) for position in plotting_positions]
    varied = arms["varied"]
    assert (
        varied["metric_value"].tolist() == sorted(values)
        and varied["normal_quantile"].iloc[3] == 0
    )
    np.testing.assert_allclose(varied["normal_quantile"], quantiles, atol=1e-12)
    expected_fit = [
        *np.polyfit(quantiles, sorted(values), 1),
        np.corrcoef(quantiles, sorted(values))[0, 1],
    ]
    np.testing.assert_allclose(varied[["slope", "intercept", "r"]], [expected_fit] * 7)
    assert arms["single"]["normal_quantile"].tolist() == [0]
    assert (
        pd.concat([arms["constant"], arms["single"]])[["slope", "intercept", "r"]]
        .isna()
        .all(axis=None)
    )
