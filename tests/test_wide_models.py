"""Check models with a high-cardinality factor, and their predictions, against fits on the full design matrix."""

import numpy as np
import pandas as pd
import pytest

from metricloom.operators import logistic
from metricloom.operators.encoding import numeric_terms
from metricloom.operators.factor_regression import FactorModel
from metricloom.operators.regression import coefficient_table
from metricloom.plans import cars, shop
from metricloom.sources.tables import literal_table
from tests import textbook
from tests.support import (
    NAN,
    assert_figures,
    to_sorted_pandas,
    collect_by_key,
    source,
    query_pandas,
)

SHOP_SCHEMA = "id int, shop string, x double, floor double, lift double, y double"


def make_shop_rows() -> list[tuple]:
    """Build rows in which ``floor`` and ``lift`` are constant per shop, so two shop levels are aliased."""
    rng = np.random.default_rng(0)
    shops = {
        "a": (0, 0),
        "b": (1, 0),
        "c": (0, 1),
        "d": (2, 1),
        "e": (4, 2),
        "f": (0, 0),
    }
    return [
        (i, name, rng.normal(), *map(float, shops[name]), rng.normal())
        for i, name in enumerate([*shops] * 5)
    ]


@pytest.fixture(scope="module")
def shop_model(spark):
    terms = numeric_terms({name: name for name in ("x", "floor", "lift")})
    return FactorModel.of(
        literal_table(spark, make_shop_rows(), SHOP_SCHEMA), "y", terms, "shop"
    )


def test_last_collinear_levels_are_aliased(spark, shop_model):
    rows = pd.DataFrame(
        make_shop_rows(), columns="id shop x floor lift y".split()
    ).assign(intercept=1.0)
    terms = collect_by_key(coefficient_table(spark, {"all": shop_model.fit()}), "term")
    assert sorted(name for name, row in terms.items() if row["aliased"]) == [
        "shop_c",
        "shop_e",
    ]
    design = pd.get_dummies(rows)[
        [name for name, row in terms.items() if not row["aliased"]]
    ].astype(float)
    variance = textbook.fit_least_squares(design, rows["y"])[0] / (
        len(rows) - design.shape[1]
    )
    for name, weights in zip(design, np.linalg.pinv(design)):
        assert_figures(
            terms[name],
            coefficient=weights @ rows["y"],
            std_error=np.sqrt(weights @ weights * variance),
        )


def test_predictions_are_null_for_non_estimable_rows(spark, shop_model):
    cases = [
        ("d", 0.5, 2.0),
        ("d", 0.5, 3.0),
        ("new", 0.5, 2.0),
        (None, 0.5, 2.0),
        ("d", NAN, 2.0),
        ("d", None, 2.0),
    ]
    input_df = literal_table(
        spark, [(i, *case, 1.0, None) for i, case in enumerate(cases)], SHOP_SCHEMA
    )
    result = to_sorted_pandas(shop_model.with_estimates(input_df), "id")[
        ["low", "estimate", "high"]
    ]
    assert result.iloc[0].is_monotonic_increasing and result.iloc[1:].isna().all(
        axis=None
    )


def test_price_estimates_and_intervals_match_full_design_fit(spark, sample_data):
    rows = query_pandas(sample_data, "FROM cars ORDER BY car_id").replace(
        [np.inf, -np.inf], np.nan
    )
    in_fit = rows.notna().all(axis=1)
    rows["make"] = (
        rows["car_name"]
        .str.split(" ")
        .str[0]
        .str.lower()
        .replace(dict(cars.MAKE_FIXES))
    )
    predictors = rows[[*cars.MEASURES, *cars.CATEGORIES, "make"]]
    design = pd.get_dummies(predictors).astype(float).fillna(0).to_numpy()
    pinv = np.linalg.pinv(design[in_fit], 1e-12)
    in_row_space = np.isclose(design @ (pinv @ design[in_fit]), design, atol=1e-6).all(
        axis=1
    )
    estimable = predictors.notna().all(axis=1) & in_row_space
    dof = in_fit.sum() - np.linalg.matrix_rank(design[in_fit])
    estimates = design @ (pinv @ rows["price"][in_fit])
    std_errors = np.sqrt(
        ((estimates - rows["price"])[in_fit] ** 2).sum()
        / dof
        * (1 + ((design @ pinv) ** 2).sum(axis=1))
    )

    result = to_sorted_pandas(cars.car_price_estimates(spark, sample_data), "car_id")
    assert result["in_fit"].equals(in_fit) and result["estimate"].notna().equals(
        estimable
    )
    assert (estimable & rows["price"].isna()).any()
    np.testing.assert_allclose(
        result["estimate"][estimable], estimates[estimable], rtol=1e-8
    )
    t_values = pd.concat(
        [
            (result["price_high"] - estimates) / std_errors,
            (estimates - result["price_low"]) / std_errors,
        ]
    ).dropna()
    assert [
        textbook.t_p_value(t, dof) for t in (t_values.min(), t_values.max())
    ] == pytest.approx([0.05, 0.05], rel=1e-5)


def test_regression_fits_coefficients_for_five_thousand_makes(spark):
    defaults = dict.fromkeys(cars.CATEGORIES, "same") | dict.fromkeys(
        cars.MEASURES, 1.0
    )
    rows = [
        defaults
        | {
            "car_id": i,
            "car_name": f"m{i // 2:04} x",
            "horsepower": i % 7,
            "price": 3 * (i % 7) + i // 2,
        }
        for i in range(10_000)
    ]
    terms = collect_by_key(
        cars.car_price_regression(spark, source(spark, "cars", rows)).where(
            "model = 'full'"
        ),
        "term",
    )
    assert_figures(terms["horsepower"], coefficient=3, std_error=None)
    assert [
        terms[f"make_m{i:04}"]["coefficient"] for i in range(1, 5_000)
    ] == pytest.approx(range(1, 5_000))


def make_multi_version_data(spark, num_versions: int) -> tuple[pd.DataFrame, dict]:
    rng = np.random.default_rng(1)
    users = pd.DataFrame(
        {
            "row_id": range(3 * num_versions),
            "version": [f"{i // 3:04}" for i in range(3 * num_versions)],
        }
    )
    users["operating_system"] = rng.choice(["Android", "iOS"], len(users))
    users[["experiment_variant", "purchase"]] = (
        rng.random((len(users), 2)) < [0.5, 0.2]
    ).astype(int)
    return users, source(spark, "aa_conversion", users.to_dict("records"))


def test_ridge_fit_reaches_zero_gradient_with_five_thousand_versions(spark):
    users, data = make_multi_version_data(spark, 5_000)
    coefs = to_sorted_pandas(shop.purchase_logit_l2(spark, data), "term").set_index(
        "term"
    )["coefficient"]
    version_terms = "version_" + users["version"]
    is_ios = users["operating_system"] == "iOS"
    variant = users["experiment_variant"]
    log_odds = (
        coefs["intercept"] + coefs["os_iOS"] * is_ios + coefs["variant"] * variant
    )
    residuals = users["purchase"] - 1 / (
        1 + np.exp(-log_odds - version_terms.map(coefs).fillna(0))
    )
    assert len(coefs) == 5_002
    gradient = [
        residuals.sum(),
        residuals @ is_ios - coefs["os_iOS"],
        residuals @ variant - coefs["variant"],
    ]
    np.testing.assert_allclose(
        [*gradient, *(residuals.groupby(version_terms).sum() - coefs).dropna()],
        0,
        atol=1e-6,
    )


def test_ridge_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(logistic, "_MOST_ITERATIONS", 1)
    with pytest.raises(logistic.NotConverged):
        shop.purchase_logit_l2(spark, make_multi_version_data(spark, 20)[1])


def build_conversion_data(spark, cells: dict[str, tuple]) -> tuple[pd.DataFrame, dict]:
    """Build user rows from per-OS counts of buyers and non-buyers in variant 0, followed by those in variant 1."""
    cell_keys = [(0, 1), (0, 0), (1, 1), (1, 0)]
    rows = [
        (name, *key)
        for name, counts in cells.items()
        for key, count in zip(cell_keys, counts)
        for _ in range(count)
    ]
    users = pd.DataFrame(
        rows, columns=["operating_system", "experiment_variant", "purchase"]
    )
    return users, source(
        spark, "aa_conversion", users.assign(row_id=users.index).to_dict("records")
    )


def test_purchase_models_reach_zero_gradient_with_five_thousand_os_levels(spark):
    counts = np.random.default_rng(2).integers(1, 3, (5_000, 4))
    users, data = build_conversion_data(
        spark, {f"{i:04}": os_counts for i, os_counts in enumerate(counts)}
    )
    result = (
        shop.purchase_logit_model(spark, data)
        .toPandas()
        .set_index(["model", "term"])["coefficient"]
    )
    assert result.groupby("model").count().to_dict() == {
        "system": 5_000,
        "additive": 5_001,
        "interaction": 10_000,
    }
    os_terms = "os_" + users["operating_system"]
    variant = users["experiment_variant"]
    margins = {
        "system": [os_terms],
        "additive": [os_terms, variant],
        "interaction": [[os_terms, variant]],
    }
    for model, groupings in margins.items():
        coefs = result[model]
        effects = coefs.get("variant", 0) + (os_terms + ":variant").map(coefs).fillna(0)
        log_odds = (
            coefs["intercept"] + os_terms.map(coefs).fillna(0) + effects * variant
        )
        residuals = users["purchase"] - 1 / (1 + np.exp(-log_odds))
        for grouping in groupings:
            np.testing.assert_allclose(residuals.groupby(grouping).sum(), 0, atol=1e-6)


@pytest.mark.parametrize(
    ("cells", "finite"),
    [
        ({"a": (3, 5, 4, 2)}, {"system", "additive", "interaction"}),
        (
            {"a": (1, 900, 800, 1), "b": (2, 7, 500, 1)},
            {"system", "additive", "interaction"},
        ),
        (
            {"a": (3, 5, 0, 2), "b": (1, 4, 6, 2), "c": (0, 0, 2, 3)},
            {"system", "additive"},
        ),
        ({"a": (0, 5, 4, 2), "b": (1, 4, 6, 0)}, {"system"}),
        ({"a": (3, 5, 0, 0), "b": (0, 0, 6, 2)}, {"system"}),
        ({"a": (3, 5, 4, 2), "b": (0, 4, 0, 2)}, set()),
    ],
    ids=[
        "one system",
        "a huge effect",
        "empty cells",
        "separated",
        "collinear",
        "nobody buys",
    ],
)
def test_purchase_models_report_estimates_only_with_finite_optimum(
    spark, cells, finite
):
    users, data = build_conversion_data(spark, cells)
    dummies = pd.get_dummies(
        users["operating_system"], prefix="os", drop_first=True, dtype=float
    )
    system = dummies.assign(intercept=1.0)
    variant = users["experiment_variant"]
    additive = system.assign(variant=variant)
    interaction = additive.join(dummies.mul(variant, axis=0).add_suffix(":variant"))
    rows = collect_by_key(shop.purchase_logit_model(spark, data), "model", "term")
    for model, design in {
        "system": system,
        "additive": additive,
        "interaction": interaction,
    }.items():
        coefs = [None] * design.shape[1]
        std_errors = [None] * design.shape[1]
        aic = None
        if model in finite:
            coefs, std_errors, loss = textbook.logistic(design, users["purchase"])
            aic = 2 * (design.shape[1] + loss)
        for term, coef, std_error in zip(design, coefs, std_errors):
            expected = {"coefficient": coef, "std_error": std_error, "aic": aic}
            assert_figures(rows.pop((model, term)), 1e-6, n=len(users), **expected)
    assert not rows


def test_purchase_models_return_base_terms_with_null_estimates_on_empty_input(spark):
    rows = shop.purchase_logit_model(
        spark, build_conversion_data(spark, {})[1]
    ).collect()
    assert sorted(row.term for row in rows) == ["intercept"] * 3 + ["variant"] * 2
    assert {row[2:] for row in rows} == {(0, None, None, None, None, None)}
