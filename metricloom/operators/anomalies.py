"""Anomaly detection for regular time series: a rolling IQR band and a sigma band around the rolling mean."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    format_string,
    lag,
    lit,
    percentile,
    stddev_pop,
    try_divide,
    when,
)

from metricloom.functions.clock import QUARTER_HOUR_SECONDS, time_bucket_index
from metricloom.functions.text import format_percent, format_value
from metricloom.operators.series import apply_chunked_windows


@dataclass(frozen=True)
class IqrBandRule:
    """A band extending ``width`` interquartile ranges beyond the quartiles of the previous ``window`` buckets.

    The bounds are smoothed over a centred frame of ``window`` buckets. The later half of that frame is unavailable
    in live monitoring; ``look_ahead`` includes it for retrospective analysis.
    """

    width: float = 4.0
    window: int = 5
    look_ahead: bool = False
    bucket_seconds: int = QUARTER_HOUR_SECONDS

    def __post_init__(self):
        if self.window < 1 or self.width < 0:
            raise ValueError(
                "A corridor needs a window of at least 1 and a width of at least 0."
            )

    @property
    def memory(self) -> int:
        """The number of lookback buckets needed to evaluate the rule."""
        return self.window + self.window // 2


def is_outside(value: str, low: str, high: str, margin: float = 0.0) -> Column:
    """Return whether a value is more than ``margin`` outside its bounds. Null comparisons count as false."""
    return coalesce(
        (col(value) < col(low) - margin) | (col(value) > col(high) + margin), lit(False)
    )


def with_iqr_band(
    series: DataFrame, rule: IqrBandRule, by: Sequence[str] = ("metric",)
) -> DataFrame:
    """Add the bounds ``low`` and ``up`` and the relative ``deviation`` from the previous bucket.

    ``series`` must have a ``value`` for every ``bucket_start``, without gaps.
    """
    lookahead_buckets = (rule.window - 1) // 2 if rule.look_ahead else 0

    def add_band_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback_window = window.rowsBetween(-rule.window, -1)
        smoothing_window = window.rowsBetween(-(rule.window // 2), lookahead_buckets)
        has_full_window = count("value").over(lookback_window) == rule.window
        q1 = col("_quartiles")[0]
        q3 = col("_quartiles")[1]
        return (
            df.withColumn(
                "_quartiles",
                when(
                    has_full_window,
                    percentile("value", [0.25, 0.75]).over(lookback_window),
                ),
            )
            .withColumns(
                {
                    "low": avg(q1 - rule.width * (q3 - q1)).over(smoothing_window),
                    "up": avg(q3 + rule.width * (q3 - q1)).over(smoothing_window),
                    "deviation": F.abs(
                        1 - try_divide("value", lag("value").over(window))
                    ),
                }
            )
            .drop("_quartiles")
        )

    return apply_chunked_windows(
        series,
        time_bucket_index("bucket_start", rule.bucket_seconds),
        by,
        rule.memory,
        lookahead_buckets,
        add_band_columns,
    )


def alert_message() -> Column:
    """Format the alert message for an out-of-bounds value."""
    return format_string(
        "Alert: %s is %s, %s off the previous bucket",
        "metric",
        format_value("value"),
        format_percent("deviation"),
    )


def with_sigma_band(
    series: DataFrame,
    date_col: str,
    value: str,
    by: Sequence[str] = (),
    window: int = 3,
    z: float = 2.576,
) -> DataFrame:
    """Flag days whose value is more than ``z`` residual standard deviations from the trailing mean.

    ``series`` must have one row per day, without gaps, so each window partition is bounded by the number of days.
    """
    group_window = Window.partitionBy(*by)
    trailing_window = group_window.orderBy(date_col).rowsBetween(1 - window, 0)
    rolling_mean = when(
        count(value).over(trailing_window) == window, avg(value).over(trailing_window)
    )
    half_width = z * stddev_pop(col(value) - col("rolling_mean")).over(group_window)
    return (
        series.withColumn("rolling_mean", rolling_mean)
        .withColumns(
            {
                "lower_bound": bround(col("rolling_mean") - half_width, 2),
                "upper_bound": bround(col("rolling_mean") + half_width, 2),
            }
        )
        .withColumn("is_anomaly", is_outside(value, "lower_bound", "upper_bound"))
    )
