"""Forecast daily series as a piecewise-linear trend plus weekly seasonality plus holiday effects.

The model follows Taylor and Letham, "Forecasting at Scale" (2018), fitted by MAP estimation. Spark aggregates the
events to one row per series and day, then fits the series in parallel; each one's size is bounded by its date range.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from metricloom.operators.series import with_holdout, with_holidays
from metricloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Number of candidate trend changepoints (knots), and the leading fraction of the history they are spread over.
KNOTS, KNOT_RANGE = 25, 0.8

# Prior scales for a series scaled to a maximum of 1: Laplace for changepoints, normal for weekday and holiday effects.
BEND_SCALE, EFFECT_SCALE = 0.05, 10.0

COMPONENTS = ("trend", "weekly", "holiday_effect", "yhat", "yhat_lower", "yhat_upper")

_FIT_ITERATIONS = 60


def _posterior_mode(
    design: np.ndarray, y: np.ndarray, changepoints: slice
) -> np.ndarray:
    """Estimate coefficients by iteratively reweighted ridge regression; the Laplace prior keeps changepoints sparse.

    The intercept and slope are unpenalized, so the fit is never worse than the best straight line.
    """
    gram, moments = design.T @ design, design.T @ y
    prior_variance = np.full(design.shape[1], EFFECT_SCALE**2)
    prior_variance[: changepoints.start], prior_variance[changepoints] = (
        np.inf,
        2 * BEND_SCALE**2,
    )
    noise_variance = 1e-4
    for _ in range(_FIT_ITERATIONS):
        coefficients = np.linalg.solve(
            gram + np.diag(noise_variance / prior_variance + 1e-12), moments
        )
        noise_variance = max(np.mean((y - design @ coefficients) ** 2), 1e-6)
        prior_variance[changepoints] = BEND_SCALE * (
            np.abs(coefficients[changepoints]) + 1e-9
        )
    return coefficients


def _build_design_matrices(
    pdf: pd.DataFrame, time: np.ndarray, is_train: np.ndarray
) -> dict[str, np.ndarray]:
    """Build each component's design matrix for all rows. Knots and holidays come from the training rows only."""
    knot_indices = (
        np.linspace(0, int(KNOT_RANGE * (is_train.sum() - 1)), KNOTS + 1)
        .round()
        .astype(int)
    )
    knots = time[is_train][np.unique(knot_indices)[1:]]
    angles = 2 * np.pi * np.outer(pdf["_day"] % 7, (1, 2, 3)) / 7
    holiday_names = sorted(set().union(*pdf["holiday_names"][is_train]))
    holiday_flags = [
        [name in holidays for name in holiday_names]
        for holidays in map(set, pdf["holiday_names"])
    ]
    return {
        "trend": np.column_stack(
            (np.ones_like(time), time, np.maximum(time[:, None] - knots, 0))
        ),
        "weekly": np.hstack((np.sin(angles), np.cos(angles))),
        "holiday_effect": np.array(holiday_flags, float),
    }


def _fit_series(pdf: pd.DataFrame, coverage: float) -> pd.DataFrame:
    """Fit on the rows with a non-null ``_known``, then add components and a prediction interval to every row."""
    pdf = pdf.sort_values("_day", ignore_index=True)
    days = pdf["_day"].to_numpy()
    is_train = pdf["_known"].notna().to_numpy()
    y = pdf["_known"].to_numpy(float)[is_train]
    time = (days - days[is_train][0]) / max(np.ptp(days[is_train]), 1)
    matrices = _build_design_matrices(pdf, time, is_train)
    scale = np.abs(y).max() or 1.0
    changepoints = slice(2, matrices["trend"].shape[1])
    coefficients = scale * _posterior_mode(
        np.hstack(list(matrices.values()))[is_train], y / scale, changepoints
    )
    offsets = np.cumsum([matrix.shape[1] for matrix in matrices.values()])
    effects = {
        name: matrix @ beta
        for (name, matrix), beta in zip(
            matrices.items(), np.split(coefficients, offsets)
        )
    }
    yhat = sum(effects.values())

    abs_residuals = np.abs(y - yhat[is_train])
    rmse = np.sqrt(np.mean(abs_residuals**2))
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    noise_margin = max(z * rmse, np.quantile(abs_residuals, coverage))
    # Assume future trend changes have the same frequency and magnitude as historical ones.
    trend_variance = (
        2
        * np.abs(coefficients[changepoints]).sum() ** 2
        / max(len(coefficients[changepoints]), 1)
    )
    margin = np.sqrt(
        noise_margin**2 + z**2 * trend_variance * np.maximum(time - 1, 0) ** 3 / 3
    )
    return pdf.assign(
        **effects,
        yhat=yhat,
        yhat_lower=yhat - margin,
        yhat_upper=yhat + margin,
        train_rmse=rmse,
    )


def _fit(
    df: DataFrame, calendar: DataFrame, by: Sequence[str], coverage: float
) -> DataFrame:
    df = with_holidays(df, calendar).withColumn("_day", unix_date("ds"))
    forecast_schema = StructType.fromDDL(
        ", ".join(f"{name} double" for name in (*COMPONENTS, "train_rmse"))
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_series(pdf, coverage)

    fitted = df.groupBy(*by).applyInPandas(
        fit_group, StructType([*df.schema, *forecast_schema])
    )
    return fitted.drop("_day", "_known", "holiday_names")


def _filter_by_min_history(
    series: DataFrame, least_history: int, by: Sequence[str]
) -> DataFrame:
    observed = series.where("y IS NOT NULL").withColumn(
        "history_days", count("*").over(Window.partitionBy(*by))
    )
    return observed.where(col("history_days") >= least_history)


def forecast(
    series: DataFrame,
    calendar: DataFrame,
    horizon: int = 90,
    by: Sequence[str] = (),
    *,
    least_history: int = 1,
    coverage: float = 0.8,
) -> DataFrame:
    """Fit each (ds, y) series and return its history plus ``horizon`` future days (with null ``y``).

    Every row includes the ``COMPONENTS`` columns and its series' ``history_days`` and ``train_rmse``.
    """
    if horizon < 0:
        raise ValueError("The horizon cannot be negative.")
    is_last = col("ds") == F.max("ds").over(Window.partitionBy(*by))
    extended = (
        _filter_by_min_history(series, least_history, by)
        .withColumn("_reach", when(is_last, horizon).otherwise(0))
        .withColumn("_ahead", explode(sequence(lit(0), "_reach")))
        .withColumns(
            {"ds": date_add("ds", "_ahead"), "y": when(col("_ahead") == 0, col("y"))}
        )
        .select(*by, "ds", "y", "history_days", col("y").alias("_known"))
    )
    return _fit(extended, calendar, by, coverage)


def backtest(
    series: DataFrame,
    calendar: DataFrame,
    holdout: int = 30,
    by: Sequence[str] = (),
    *,
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast the last ``holdout`` points of each series from the earlier ones and compute error metrics.

    Series shorter than twice the holdout are excluded. ``error`` is actual minus forecast.
    """
    flagged = with_holdout(
        _filter_by_min_history(series, 2 * holdout, by), holdout, by=by
    )
    fitted = _fit(
        flagged.withColumn("_known", when(~col("is_holdout"), col("y"))),
        calendar,
        by,
        coverage,
    )
    error = col("y") - col("yhat")
    window = Window.partitionBy(*by)
    return (
        fitted.where("is_holdout")
        .withColumns({"error": error, "pct_error": try_divide(100 * error, "y")})
        .withColumns(
            {
                "mae": avg(F.abs("error")).over(window),
                "mape": avg(F.abs("pct_error")).over(window),
            }
        )
    )
