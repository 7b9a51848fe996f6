"""Test contingency table statistics against worked examples and reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from metricloom.operators import contingency
from metricloom.plans import (
    cars,
    experiments,
    feed_experiments,
    listings,
    retention,
    shop,
)
from metricloom.plans.inputs import CONTROL_AND_TEST
from metricloom.sources.tables import literal_table
from tests import textbook
from tests.support import (
    read_arm_values,
    assert_figures,
    to_sorted_pandas,
    collect_by_key,
    only,
    records,
    query_pandas,
)


def make_contingency_df(spark, tables: dict):
    """Build a DataFrame of cell counts from tables with one row per arm and successes in the first column."""
    cells = [
        (name, arm, 1 - column, count)
        for name, table in tables.items()
        for arm, counts in zip(("control", "test", "third"), table)
        for column, count in enumerate(counts)
    ]
    return literal_table(
        spark, cells, "name string, arm string, flag int, weight bigint"
    )


def reference_purchase_tables(data_dir: str, group_by: list[str]) -> dict:
    users = query_pandas(
        data_dir,
        "FROM aa_conversion WHERE experiment_variant IN (0, 1) AND purchase IN (0, 1)",
    )
    cell_index = (2 * users["experiment_variant"] + 1 - users["purchase"]).astype(int)
    return {
        key: np.bincount(cell_index[rows.index], minlength=4).reshape(2, 2)
        for key, rows in users.groupby(group_by)
    }


def test_goodness_of_fit_to_given_ratios(spark):
    counts_df = literal_table(
        spark, [("a", 18), ("b", 55), ("c", 27), ("other", 9)], "level string, n bigint"
    )
    row = only(
        contingency.goodness_of_fit(
            counts_df, "level", {"a": 1, "b": 2, "c": 1}, weight="n"
        )
    )
    assert_figures(
        row,
        1e-5,
        observed=[18, 55, 27],
        chi2=2.62,
        df=2,
        p_value=0.269820,
        significant=False,
    )


def test_yates_correction_applies_only_to_2x2_tables_and_is_clamped_at_zero(spark):
    tables = {
        "small": [[10, 6], [5, 15]],
        "close": [[15, 9], [11, 6]],
        "three rows": [[20, 15], [11, 12], [7, 9]],
    }
    cells_df = make_contingency_df(spark, tables)
    rows = collect_by_key(
        contingency.chi2_independence(
            cells_df, "arm", "flag", ["name"], weight="weight"
        ),
        "name",
    )
    assert_figures(
        rows["small"],
        1e-5,
        chi2=3.715714,
        p_value=0.0539026,
        largest={"arm": "control", "flag": 1},
    )
    assert_figures(rows["close"], chi2=0, p_value=1)
    assert_figures(rows["three rows"], 1e-5, chi2=0.954407, df=2, p_value=0.620516)


def test_fisher_exact_is_accurate_for_small_and_large_counts(spark):
    tables = {
        "tea": [[1, 3], [3, 1]],
        "uneven": [[5, 1], [4, 7]],
        "around twenty": [[19, 22], [30, 12]],
        "far tail": [[700, 300], [300, 700]],
        "beyond doubles": [[9_000, 10], [10, 9_000]],
        "rare hits": [[3, 10**9], [11, 2 * 10**9]],
        "no hits": [[0, 5], [0, 2]],
    }
    huge_table = [[10**8, 9 * 10**8], [10**8 + 30_000, 9 * 10**8 - 30_000]]
    cells_df = make_contingency_df(spark, tables | {"huge": huge_table})
    counts_df = contingency.two_by_two(
        cells_df, CONTROL_AND_TEST, "flag", ["name"], "weight"
    )
    rows = collect_by_key(contingency.fisher_exact(counts_df), "name")
    for name, (control, test) in tables.items():
        assert rows[name]["p_value"] == pytest.approx(
            textbook.fisher_p(*control, *test), rel=1e-9, abs=0
        )
    assert_figures(
        rows["huge"],
        1e-6,
        p_value=textbook.chi2_p_value(textbook.chi2(huge_table, yates=True), 1),
    )
    assert (rows["tea"]["odds_ratio"], rows["no hits"]["odds_ratio"]) == (9, None)


def test_z_test_and_fisher_exact_match_reference_per_version(spark, awkward_data):
    z_tests = collect_by_key(shop.conversion_z_test(spark, awkward_data), "version")
    exact_tests = collect_by_key(
        shop.conversion_fisher_exact(spark, awkward_data), "version"
    )
    for (version,), table in reference_purchase_tables(
        awkward_data, ["version"]
    ).items():
        p_value = textbook.fisher_p(*table.ravel().tolist())
        assert_figures(
            exact_tests.pop(version),
            bought_0=table[0, 0],
            other_1=table[1, 1],
            p_value=p_value,
        )
        if table.sum(axis=1).all():
            rates = table[:, 0] / table.sum(axis=1)
            z = (
                math.copysign(math.sqrt(textbook.chi2(table)), rates[0] - rates[1])
                if table.sum(axis=0).all()
                else None
            )
            z_p_value = None if z is None else textbook.normal_p_value(z)
            assert_figures(
                z_tests.pop(version), rate_1=rates[1], z=z, p_value=z_p_value
            )
    assert not z_tests and not exact_tests


def test_association_test_is_selected_by_min_cell_count(spark, sample_data):
    rows = collect_by_key(
        shop.conversion_association_test(spark, sample_data),
        "version",
        "operating_system",
    )
    assert {row["test"] for row in rows.values()} == {"chi2", "yates", "fisher"}
    for key, table in reference_purchase_tables(
        sample_data, ["version", "operating_system"]
    ).items():
        if not textbook.expected_counts(table).all():
            continue
        min_count = min(table.min(), textbook.expected_counts(table).min())
        statistic = (
            textbook.chi2(table, yates=min_count <= 10) if min_count >= 5 else None
        )
        p_value = (
            textbook.fisher_p(*table.ravel().tolist())
            if min_count < 5
            else textbook.chi2_p_value(statistic, 1)
        )
        assert_figures(
            rows.pop(key),
            1e-7,
            n=table.sum(),
            min_cell=min_count,
            statistic=statistic,
            p_value=p_value,
        )
    assert not rows


def test_email_chi2_matches_for_raw_and_preaggregated_input(spark, tiny_data):
    arms = read_arm_values(tiny_data, "email")
    table = [
        [int((arms[arm] == flag).sum()) for flag in (1, 0)]
        for arm in ("control", "test")
    ]
    cells_df = make_contingency_df(spark, {"": table})
    aggregated_df = cells_df.selectExpr(
        "1 AS unit_id",
        "'email' AS experiment",
        "'' AS segment",
        "flag AS metric_value",
        "*",
    )
    result_df = experiments.email_chi2_test(
        spark, {"ab_results": aggregated_df}, count_column="weight"
    )
    assert records(result_df) == records(experiments.email_chi2_test(spark, tiny_data))
    for variant, row in collect_by_key(result_df, "variant").items():
        chi2 = textbook.chi2(table, yates=variant == "yates")
        assert_figures(
            row,
            rate_test=arms["test"].mean(),
            chi2=chi2,
            p_value=textbook.chi2_p_value(chi2, 1),
        )


def test_residuals_include_empty_cells_and_flag_the_largest(spark, sample_data):
    rows = query_pandas(sample_data, "FROM listings")
    observed = pd.crosstab(rows["neighbourhood_cleansed"], rows["experiences_offered"])
    expected = textbook.expected_counts(observed)
    residuals = ((observed - expected) / np.sqrt(expected)).stack()
    dof = math.prod(size - 1 for size in observed.shape)
    bands = pd.cut(
        residuals,
        [-np.inf, -4, -2, 0, 2, 4, np.inf],
        False,
        ["<-4", "-4:-2", "-2:0", "0:2", "2:4", ">4"],
    )
    cells = collect_by_key(
        listings.experience_residuals(spark, sample_data),
        "neighbourhood_cleansed",
        "experiences_offered",
    )
    table_stats = {
        "chi2": textbook.chi2(observed),
        "df": dof,
        "p_value": textbook.chi2_p_value(textbook.chi2(observed), dof),
    }
    assert len(cells) == observed.size
    for key, cell in cells.items():
        assert_figures(
            cell,
            residual=residuals[key],
            band=bands[key],
            is_largest=key == residuals.idxmax(),
            **table_stats,
        )


def test_car_category_association_is_computed_per_fuel_type(spark, sample_data):
    actual = collect_by_key(
        cars.car_category_association(spark, sample_data), "fueltype"
    )
    for fuel_type, rows in query_pandas(sample_data, "FROM cars").groupby("fueltype"):
        assert_figures(
            actual[fuel_type],
            chi2=textbook.chi2(pd.crosstab(rows["carbody"], rows["drivewheel"])),
        )


def test_arm_balance_compares_daily_users_to_expected_ratios(spark, tiny_data):
    active_users = query_pandas(
        tiny_data,
        "SELECT DISTINCT event_time::DATE AS day, exp_group, user_id FROM feed_actions",
    )
    active_users = active_users[active_users["exp_group"].isin([0, 2, 3])]
    rows_by_day = collect_by_key(
        feed_experiments.feed_arm_balance(
            spark, tiny_data, arms=(0, 2, 3), ratios=(2, 1, 1)
        ),
        "event_date",
    )
    for day, observed in pd.crosstab(
        active_users["day"].dt.date, active_users["exp_group"]
    ).iterrows():
        expected = observed.sum() * np.array([0.5, 0.25, 0.25])
        chi2 = ((observed - expected) ** 2 / expected).sum()
        assert_figures(
            rows_by_day.pop(day),
            users_3=observed[3],
            chi2=chi2,
            p_value=math.exp(-chi2 / 2),
        )
    assert not rows_by_day


def test_weekday_registrations_are_compared_to_uniform_distribution(spark, tiny_data):
    timestamps = pd.to_datetime(
        query_pandas(tiny_data, "FROM registrations")["reg_ts"], unit="s"
    )
    player_counts = np.bincount(timestamps.dt.weekday)
    actual = to_sorted_pandas(
        retention.registrations_by_weekday(spark, tiny_data), "weekday"
    )
    assert actual["players"].tolist() == player_counts.tolist()
    np.testing.assert_allclose(
        actual["chi2"], 7 * player_counts.var() / player_counts.mean()
    )
