"""Tests for IQR alert bands and forecasts."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from metricloom.operators import series
from metricloom.operators.anomalies import IqrBandRule, with_iqr_band
from metricloom.operators.forecast import backtest, forecast
from metricloom.plans import audience, monitoring
from metricloom.sources.tables import literal_table
from tests.support import (
    assert_figures,
    to_sorted_pandas,
    collect_by_key,
    source,
    query_pandas,
)

QUARTER_HOUR = timedelta(minutes=15)
START = date(2021, 1, 1)
FAIR_DAYS = (40, 120, 215, 320)


@pytest.mark.parametrize(("window", "look_ahead"), [(4, True), (5, False)])
def test_iqr_band_matches_pandas_rolling_across_chunks(
    spark, monkeypatch, window, look_ahead
):
    monkeypatch.setattr(series, "STRETCH_POINTS", 6)
    values = pd.Series(np.random.default_rng(2).poisson(30, 40))
    rows = [
        ("views", datetime(2022, 1, 1) + i * QUARTER_HOUR, value)
        for i, value in values.items()
    ]
    input_df = literal_table(
        spark, rows, "metric string, bucket_start timestamp, value bigint"
    )
    result = to_sorted_pandas(
        with_iqr_band(input_df, IqrBandRule(3, window, look_ahead)), "bucket_start"
    )
    q1, q3 = (values.rolling(window, closed="left").quantile(q) for q in (0.25, 0.75))
    for name, bound in (("low", q1 - 3 * (q3 - q1)), ("up", q3 + 3 * (q3 - q1))):
        lead = (window - 1) // 2 * look_ahead
        np.testing.assert_allclose(
            result[name],
            [bound.loc[i - window // 2 : i + lead].mean() for i in bound.index],
        )


def test_repeated_alert_checks_record_outage_once(spark, tmp_path):
    baseline_times = [
        datetime(2022, 6, 20, 11, 30) - lag * QUARTER_HOUR for lag in range(12)
    ]
    times = [*baseline_times, datetime(2022, 6, 20, 12)]
    data = source(
        spark,
        "feed_actions",
        [{"user_id": 1, "action": "view", "event_time": time} for time in times * 2],
    )
    for now in ("2022-06-20 12:00", "2022-06-20 12:14:59"):
        checks = collect_by_key(
            monitoring.feed_alert_check(spark, data, now=now, output=str(tmp_path)),
            "metric",
        )
    assert_figures(
        checks["views"],
        bucket_start=datetime(2022, 6, 20, 11, 45),
        value=0,
        low=2,
        up=2,
        is_alert=True,
    )
    assert (
        checks["views"]["message"]
        == "Alert: views is 0, 100.00% off the previous bucket"
    )
    assert_figures(
        checks["likes"], low=0, up=0, is_alert=False, deviation=None, message=None
    )
    assert sorted(pd.read_parquet(tmp_path / "feed_alerts")["metric"]) == [
        "users_feed",
        "views",
    ]


def planted(day: int) -> float:
    """Return a day's synthetic value: a trend with one changepoint, weekly seasonality and a holiday effect."""
    return (
        1_000
        + 2 * day
        + 3 * max(day - 150, 0)
        + 90 * (day % 7 - 3)
        + 400 * (day in FAIR_DAYS)
    )


def make_daily_df(spark, series_by_name: dict[str, list[float]]):
    rows = [
        (name, START + timedelta(day), float(y))
        for name, ys in series_by_name.items()
        for day, y in enumerate(ys)
    ]
    return literal_table(spark, rows, "name string, ds date, y double")


@pytest.fixture
def calendar(spark):
    return literal_table(
        spark,
        [(START + timedelta(day), "Fair") for day in FAIR_DAYS],
        "ds date, holiday string",
    )


def test_forecast_recovers_synthetic_signal_and_handles_degenerate_series(
    spark, calendar
):
    noisy_values = [
        planted(day) + noise
        for day, noise in enumerate(np.random.default_rng(3).normal(0, 10, 300))
    ]
    input_df = make_daily_df(
        spark, {"planted": noisy_values, "one day": [5], "zeros": [0] * 20}
    )
    forecasts = to_sorted_pandas(
        forecast(input_df, calendar, 30, ["name"]).where("y IS NULL"), "ds"
    ).groupby("name")
    signal_forecast = forecasts.get_group("planted")
    np.testing.assert_allclose(
        signal_forecast["yhat"], [planted(day) for day in range(300, 330)], rtol=0.02
    )
    assert np.flatnonzero(signal_forecast["holiday_effect"]).tolist() == [20]
    assert (
        signal_forecast["yhat_upper"] - signal_forecast["yhat_lower"]
    ).is_monotonic_increasing
    np.testing.assert_allclose(forecasts.get_group("one day")["yhat"], 5, rtol=1e-2)
    np.testing.assert_allclose(forecasts.get_group("zeros")["yhat_upper"], 0, atol=1e-6)


def test_backtest_does_not_leak_holdout_data(spark, calendar):
    history = [planted(day) for day in range(100)]
    input_df = make_daily_df(
        spark,
        {"true": history, "spoilt": history[:70] + [1] * 30, "short": history[:59]},
    )
    backtests = dict(
        list(
            to_sorted_pandas(backtest(input_df, calendar, by=["name"]), "ds").groupby(
                "name"
            )
        )
    )
    assert set(backtests) == {"true", "spoilt"}
    assert backtests["true"]["yhat"].tolist() == backtests["spoilt"]["yhat"].tolist()


def test_audience_forecast_is_additive_fits_history_and_is_exported(
    spark, sample_data, tmp_path
):
    result = to_sorted_pandas(
        audience.audience_forecast(spark, sample_data, output=str(tmp_path)), "ds"
    )
    history = result.dropna()
    days = history["ds"].map(date.toordinal)
    residuals = history["y"] - history["yhat"]
    assert len(result) - len(history) == 90
    np.testing.assert_allclose(
        result["trend"] + result["weekly"] + result["holiday_effect"], result["yhat"]
    )
    assert result["weekly"].tail(7).sum() == pytest.approx(0, abs=1e-9)
    assert (
        history["y"].between(history["yhat_lower"], history["yhat_upper"]).mean()
        >= 0.79
    )
    assert (residuals**2).sum() <= np.polyfit(days, history["y"], 1, full=True)[1][0]
    (csv_path,) = (tmp_path / "audience_forecast").glob("*.csv")
    assert pd.read_csv(csv_path)["ds"].tolist() == result["ds"].astype(str).tolist()


def test_forecast_beats_recent_mean_baseline_on_holdout(spark, large_data):
    counts_sql = "SELECT installation_date::DATE AS ds, count(DISTINCT device_id) AS y FROM installs"
    y = query_pandas(
        large_data,
        f"{counts_sql} WHERE source = 'Source_27' AND install_cost = 0 GROUP BY ds ORDER BY ds",
    )["y"]
    result = to_sorted_pandas(
        audience.audience_forecast_backtest(spark, large_data), "ds"
    )
    assert result["y"].tolist() == y[-30:].tolist()
    assert result["mae"][0] == pytest.approx(
        (result["y"] - result["yhat"]).abs().mean()
    )
    assert result["mape"][0] == pytest.approx(
        (100 * result["error"] / result["y"]).abs().mean()
    )
    assert result["mae"][0] < 0.9 * (y[-30:] - y[-58:-30].mean()).abs().mean()
    rows_by_source = collect_by_key(
        audience.audience_backtest_all_sources(spark, large_data), "source"
    )
    assert_figures(
        rows_by_source["Source_27"], mae=result["mae"][0], history_days=len(y)
    )


def test_sources_are_forecast_independently(spark, sample_data):
    all_sources = to_sorted_pandas(
        audience.audience_forecast_all_sources(spark, sample_data), "ds"
    )
    single_source = to_sorted_pandas(
        audience.audience_forecast(spark, sample_data).where("y IS NULL"), "ds"
    )
    assert (
        set(all_sources.groupby("source").size()) == {90}
        and all_sources["history_days"].min() >= 60
    )
    np.testing.assert_allclose(
        all_sources["yhat"][all_sources["source"] == "Source_27"], single_source["yhat"]
    )
    np.testing.assert_allclose(np.diff(single_source["trend"], 2), 0, atol=1e-9)
