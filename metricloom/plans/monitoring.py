"""Monitor app metrics in 15-minute buckets: live alerting and historical analysis."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_format,
    explode,
    lit,
    to_date,
    try_divide,
    when,
)

from metricloom.functions.clock import (
    DAY_SECONDS,
    QUARTER_HOUR_SECONDS,
    time_bucket_index,
    bucket_start,
    epoch_to_date,
    epoch_seconds,
    timestamp_literal,
)
from metricloom.functions.numeric import or_zero, relative_change
from metricloom.operators.anomalies import (
    IqrBandRule,
    alert_message,
    is_outside,
    with_iqr_band,
)
from metricloom.operators.kpis import app_counts, feed_counts
from metricloom.operators.series import (
    bucket_range,
    bucket_spine,
    unpivot_metrics,
    with_lagged_values,
    fill_gaps_with_zero,
)
from metricloom.plans.inputs import NOW, read_app_events
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.sinks import PartitionedTable
from metricloom.sources.tables import Data, read_log

FEED_METRICS = ("users_feed", "views", "likes")
APP_COUNTS = (*FEED_METRICS, "users_msg", "msgs")

# Tolerance for floating-point error in ratio bounds; a breach must exceed this margin.
_RATIO_MARGIN = 1e-9


def _count_by_bucket(feed: DataFrame) -> DataFrame:
    return feed_counts(
        feed.withColumn("bucket_start", bucket_start("event_time")), ["bucket_start"]
    )


def build_feed_series(spine: DataFrame, counts: DataFrame) -> DataFrame:
    """Return feed metrics in long format for every bucket in the spine. Gaps such as outages are zero-filled."""
    return unpivot_metrics(
        fill_gaps_with_zero(spine, counts.select("bucket_start", *FEED_METRICS)),
        ["bucket_start"],
        FEED_METRICS,
    )


def _build_feed_history(
    spark: SparkSession, data: Data, *, include_last: bool
) -> DataFrame:
    counts = materialize(_count_by_bucket(read_log(spark, data, "feed_actions")))
    return build_feed_series(bucket_spine(counts, include_last=include_last), counts)


def feed_alert_check(
    spark: SparkSession,
    data: Data,
    *,
    now: datetime | str = NOW,
    width: float = 4.0,
    window: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Check feed users, views and likes in the last complete 15-minute bucket and write breaches to ``feed_alerts``.

    Reads only the buckets the rule needs, going back no further than yesterday. The write is idempotent,
    so reruns do not duplicate alerts.
    """
    rule = IqrBandRule(width, window)
    end = epoch_seconds(now) // QUARTER_HOUR_SECONDS * QUARTER_HOUR_SECONDS
    target_bucket = end - QUARTER_HOUR_SECONDS
    yesterday_start = (end // DAY_SECONDS - 1) * DAY_SECONDS
    start = max(yesterday_start, target_bucket - rule.memory * QUARTER_HOUR_SECONDS)
    feed = read_log(
        spark, data, "feed_actions", epoch_to_date(start), epoch_to_date(target_bucket)
    ).filter(
        (col("event_time") >= timestamp_literal(start))
        & (col("event_time") < timestamp_literal(end))
    )
    is_alert = is_outside("value", "low", "up")
    results = materialize(
        with_iqr_band(
            build_feed_series(bucket_range(spark, start, end), _count_by_bucket(feed)),
            rule,
        )
        .filter(col("bucket_start") == timestamp_literal(target_bucket))
        .select(
            "bucket_start",
            "metric",
            "value",
            "low",
            "up",
            is_alert.alias("is_alert"),
            "deviation",
        )
        .withColumn("message", when(col("is_alert"), alert_message()))
    )
    breaches = (
        results.filter("is_alert")
        .drop("is_alert")
        .withColumn("event_date", to_date(timestamp_literal(target_bucket)))
    )
    alerts = PartitionedTable(
        spark,
        f"{resolve_output_folder(spark, output, 'alerts')}/feed_alerts",
        breaches.schema.toDDL(),
    )
    alerts.add_missing(breaches, ["bucket_start", "metric"])
    return results


def feed_iqr_corridor(
    spark: SparkSession, data: Data, *, width: float = 4.0, window: int = 5
) -> DataFrame:
    """Compute the IQR band for every 15-minute feed bucket, with look-ahead smoothing, for incident analysis."""
    return (
        with_iqr_band(
            _build_feed_history(spark, data, include_last=True),
            IqrBandRule(width, window, look_ahead=True),
        )
        .select("metric", "bucket_start", "value", "low", "up")
        .withColumn("is_outside", is_outside("value", "low", "up"))
    )


def same_slot_deviation(spark: SparkSession, data: Data) -> DataFrame:
    """Compare feed metrics in each complete 15-minute bucket with the same bucket one day earlier."""
    series = _build_feed_history(spark, data, include_last=False)
    lags = {"day_ago": DAY_SECONDS // QUARTER_HOUR_SECONDS}
    return with_lagged_values(
        series, time_bucket_index("bucket_start"), lags, ["metric"]
    ).select(
        "metric",
        "bucket_start",
        date_format("bucket_start", "HH:mm").alias("slot"),
        "value",
        "day_ago",
        relative_change("value", "day_ago").alias("change"),
    )


def alert_backtest_by_os(
    spark: SparkSession,
    data: Data,
    *,
    platforms: Sequence[str] = ("iOS", "Android"),
    width: float = 4.0,
    window: int = 5,
) -> DataFrame:
    """Return every alert the rule would have raised for six feed and messenger metrics per platform."""
    keys = ["os", "bucket_start"]
    # Rows from other platforms are kept only to determine the spine's time range.
    events = read_app_events(spark, data).withColumns(
        {
            "os": when(col("os").isin(*platforms), col("os")),
            "bucket_start": bucket_start("event_time"),
        }
    )
    counts = materialize(app_counts(events, keys).select(*keys, *APP_COUNTS))
    spine = bucket_spine(counts, include_last=False).withColumn(
        "os", explode(lit(list(platforms)))
    )
    metrics = fill_gaps_with_zero(spine, counts).withColumn(
        "ctr", or_zero(try_divide("likes", "views"))
    )
    return (
        with_iqr_band(
            unpivot_metrics(metrics, keys, [*APP_COUNTS, "ctr"]),
            IqrBandRule(width, window),
            ["os", "metric"],
        )
        .filter(is_outside("value", "low", "up", _RATIO_MARGIN))
        .select("os", "metric", "bucket_start", "value", "low", "up", "deviation")
    )
