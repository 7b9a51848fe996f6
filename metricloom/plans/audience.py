"""Installs per source: daily anomaly detection and organic install forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, to_date

from metricloom.operators.anomalies import with_sigma_band
from metricloom.operators.forecast import COMPONENTS, backtest, forecast
from metricloom.operators.series import (
    day_spine,
    with_holdout,
    with_holidays,
    fill_gaps_with_zero,
)
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.delimited import write_delimited
from metricloom.sources.tables import Data, read_table

MAIN_SOURCE = "Source_27"

_SOURCE_KEY = ["source"]


def _read_installs(spark: SparkSession, data: Data) -> DataFrame:
    installs_df = read_table(spark, data, "installs").filter("source IS NOT NULL")
    return installs_df.withColumn("ds", to_date("installation_date"))


def _count_organic_installs(
    spark: SparkSession, data: Data, source: str | None = None
) -> DataFrame:
    """Count distinct devices with a zero-cost install as ``y``, per source and day. Days with none are omitted."""
    organic_df = _read_installs(spark, data).filter(
        "install_cost = 0 AND device_id IS NOT NULL"
    )
    if source is not None:
        organic_df = organic_df.filter(col("source") == source)
    return organic_df.groupBy("source", "ds").agg(
        count_distinct("device_id").alias("y")
    )


def _read_holidays(
    spark: SparkSession, data: Data, override: str | DataFrame | None = None
) -> DataFrame:
    return read_table(
        spark, data if override is None else {"holidays": override}, "holidays"
    )


def installs_sigma_anomalies(
    spark: SparkSession, data: Data, *, window: int = 3, z: float = 2.576
) -> DataFrame:
    """Flag days when a source's install count is outside a band (99% by default) around the rolling mean."""
    counts_df = materialize(
        _read_installs(spark, data)
        .groupBy("source", "ds")
        .agg(count("*").alias("installs"))
    )
    return with_sigma_band(
        fill_gaps_with_zero(day_spine(counts_df, "ds", _SOURCE_KEY), counts_df),
        "ds",
        "installs",
        _SOURCE_KEY,
        window,
        z,
    )


def audience_series(spark: SparkSession, data: Data, *, holdout: int = 30) -> DataFrame:
    """Return daily organic installs per source, with holidays joined and the latest points marked as holdout."""
    return with_holdout(
        with_holidays(
            _count_organic_installs(spark, data), _read_holidays(spark, data)
        ),
        holdout,
        by=_SOURCE_KEY,
    )


def audience_forecast(
    spark: SparkSession,
    data: Data,
    *,
    source: str = MAIN_SOURCE,
    horizon: int = 90,
    calendar: str | DataFrame | None = None,
    output: str | None = None,
) -> DataFrame:
    """Forecast one source's organic installs and export the result, sorted by date, as the CSV ``audience_forecast``.

    ``calendar`` overrides the holiday table in ``data``.
    """
    forecast_df = forecast(
        _count_organic_installs(spark, data, source),
        _read_holidays(spark, data, calendar),
        horizon,
        _SOURCE_KEY,
    )
    result_df = materialize(forecast_df.select("ds", "y", *COMPONENTS))
    single_partition_df = result_df.coalesce(1).sortWithinPartitions("ds")
    write_delimited(
        single_partition_df,
        resolve_output_folder(spark, output, "forecast"),
        "audience_forecast",
    )
    return result_df


def audience_forecast_backtest(
    spark: SparkSession, data: Data, *, source: str = MAIN_SOURCE, holdout: int = 30
) -> DataFrame:
    """Backtest one source's forecast by holding out its latest points and measuring the errors on them."""
    errors_df = backtest(
        _count_organic_installs(spark, data, source),
        _read_holidays(spark, data),
        holdout,
        _SOURCE_KEY,
    )
    return errors_df.select(
        "ds",
        "y",
        "yhat",
        "yhat_lower",
        "yhat_upper",
        "error",
        "pct_error",
        "mae",
        "mape",
    )


def audience_forecast_all_sources(
    spark: SparkSession, data: Data, *, horizon: int = 90, least_history: int = 60
) -> DataFrame:
    """Forecast organic installs for every source with enough history, fitting one model per source."""
    series_df = _count_organic_installs(spark, data)
    holidays_df = _read_holidays(spark, data)
    forecast_df = forecast(
        series_df, holidays_df, horizon, _SOURCE_KEY, least_history=least_history
    )
    return forecast_df.filter("y IS NULL").select(
        "source", "ds", "history_days", *COMPONENTS, "train_rmse"
    )


def audience_backtest_all_sources(
    spark: SparkSession, data: Data, *, holdout: int = 30
) -> DataFrame:
    """Backtest each source's forecast and return its holdout errors and prediction interval coverage."""
    errors_df = backtest(
        _count_organic_installs(spark, data),
        _read_holidays(spark, data),
        holdout,
        _SOURCE_KEY,
    )
    is_covered = col("y").between(col("yhat_lower"), col("yhat_upper"))
    metrics = (F.max(name).alias(name) for name in ("history_days", "mae", "mape"))
    return errors_df.groupBy("source").agg(
        *metrics, avg(is_covered.cast("int")).alias("coverage")
    )
