"""Incrementally update 15-minute feed metrics and their alerts from the stream of feed actions."""

from bisect import bisect_left
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_seconds

from metricloom.functions.clock import (
    DAY_SECONDS,
    QUARTER_HOUR_SECONDS,
    time_bucket_index,
    days_between,
    is_one_of_days,
)
from metricloom.operators.anomalies import (
    IqrBandRule,
    alert_message,
    is_outside,
    with_iqr_band,
)
from metricloom.operators.reshape import stack
from metricloom.plans.monitoring import build_feed_series
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.tables import literal_table
from metricloom.streaming.bucket_counts import (
    BUCKET_SCHEMA,
    BucketCounts,
    run_bucket_count_stream,
)
from metricloom.streaming.runner import (
    FILES_PER_BATCH,
    LATENESS,
    StreamSource,
    read_stream,
)
from metricloom.streaming.state import WeeklyTable, store_once_per_batch, week_start

_ALERT_SCHEMA = "metric string, bucket_start timestamp, value bigint, low double, up double, deviation double, message string"
_BUCKETS_PER_WEEK = 7 * DAY_SECONDS // QUARTER_HOUR_SECONDS


def _get_affected_weeks(buckets: BucketCounts) -> set[date]:
    """Return the weeks updated by a batch, extended to the nearest stored week on each side.

    Adjacent weeks are affected because a new bucket closes the previous one and any gap between them.
    """
    stored_weeks = buckets.weeks()
    affected_weeks = set()
    for week in buckets.touched:
        index = bisect_left(stored_weeks, week)
        adjacent_weeks = stored_weeks[max(index - 1, 0) : index + 2]
        affected_weeks.update(days_between(adjacent_weeks[0], adjacent_weeks[-1])[::7])
    return affected_weeks


def stream_feed_metrics(
    spark: SparkSession,
    data: StreamSource,
    *,
    output: str | None = None,
    every: str | None = None,
    lateness: str = LATENESS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``feed_metrics``: exact users, views and likes per closed 15-minute bucket, including late rows.

    Buckets within ``lateness`` of the latest are kept in the state store. Older ones are updated using stored bitmaps.
    """
    output = resolve_output_folder(spark, output, "feed_metrics")
    metrics = WeeklyTable(spark, f"{output}/feed_metrics", BUCKET_SCHEMA)

    def publish(buckets: BucketCounts) -> None:
        metrics.replace(
            buckets.read(_get_affected_weeks(buckets)).filter(
                time_bucket_index("bucket_start") < buckets.span()[1]
            )
        )

    feed = read_stream(spark, data, "feed_actions", files_per_batch)
    run_bucket_count_stream(
        feed, f"{output}/feed_metrics_state", lateness, every, publish
    )
    return metrics.read().drop("week")


def _shift_weeks(weeks: Iterable[date], offsets: range) -> set[date]:
    return {week + timedelta(weeks=offset) for week in weeks for offset in offsets}


def _evaluate_alerts(
    buckets: BucketCounts, rule: IqrBandRule
) -> tuple[set[date], DataFrame]:
    """Return the weeks whose alerts a batch may have changed, and the recomputed alerts for those weeks."""
    lookback_weeks = rule.memory // _BUCKETS_PER_WEEK + 1
    first_bucket, open_bucket = buckets.span()
    evaluated_weeks = _shift_weeks(
        _get_affected_weeks(buckets), range(lookback_weeks + 1)
    )
    input_weeks = _shift_weeks(evaluated_weeks, range(-lookback_weeks, 1))
    counts = buckets.read(input_weeks)
    start_index = time_bucket_index("week")
    time_spine = (
        literal_table(counts.sparkSession, zip(input_weeks), "week date")
        .select(
            explode(sequence(start_index, start_index + (_BUCKETS_PER_WEEK - 1))).alias(
                "number"
            )
        )
        .filter(col("number").between(first_bucket, open_bucket - 1))
        .select(
            timestamp_seconds(col("number") * QUARTER_HOUR_SECONDS).alias(
                "bucket_start"
            )
        )
    )
    return evaluated_weeks, (
        with_iqr_band(build_feed_series(time_spine, counts), rule)
        .withColumns({"message": alert_message(), "week": week_start("bucket_start")})
        .filter(
            is_outside("value", "low", "up") & is_one_of_days("week", evaluated_weeks)
        )
        .select(
            "metric",
            "bucket_start",
            "value",
            "low",
            "up",
            "deviation",
            "message",
            "week",
        )
    )


def _diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the alerts changed by a batch, labeled 'raised', 'revised' or 'withdrawn'."""
    join_keys = ["metric", "bucket_start"]
    changes = {
        "raised": after.join(before, join_keys, "left_anti"),
        "revised": after.subtract(before).join(before, join_keys, "left_semi"),
        "withdrawn": before.join(after, join_keys, "left_anti"),
    }
    return stack(
        alerts.withColumn("change", lit(change_type))
        for change_type, alerts in changes.items()
    )


def stream_feed_alerts(
    spark: SparkSession,
    data: StreamSource,
    *,
    width: float = 4.0,
    window: int = 5,
    log_changes: bool = False,
    output: str | None = None,
    every: str | None = None,
    lateness: str = LATENESS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``feed_alerts``: closed 15-minute buckets whose metrics fall outside the IQR band, including outages.

    Each batch re-evaluates the weeks around its rows, so late rows can revise or withdraw alerts. This includes rows
    older than ``lateness``, which only bounds the state store.
    ``log_changes`` also writes each batch's alert changes to ``feed_alert_changes`` for a downstream notifier.
    """
    output = resolve_output_folder(spark, output, "feed_alerts")
    state_path = f"{output}/feed_alerts_state"
    alerts = WeeklyTable(spark, f"{output}/feed_alerts", _ALERT_SCHEMA)
    rule = IqrBandRule(width, window)

    def publish(buckets: BucketCounts) -> None:
        weeks, breaches = _evaluate_alerts(buckets, rule)
        if log_changes:
            breaches = materialize(breaches)
            changes = _diff_alerts(alerts.read_days(weeks), breaches).drop("week")
            store_once_per_batch(
                spark,
                output,
                f"feed_alert_changes/batch={buckets.batch}",
                buckets.batch,
                changes,
            )
        alerts.replace_days(weeks, breaches)

    feed = read_stream(spark, data, "feed_actions", files_per_batch)
    run_bucket_count_stream(feed, state_path, lateness, every, publish)
    return alerts.read().drop("week")
