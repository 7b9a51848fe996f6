"""Exact counts of distinct users, views and likes per 15-minute bucket, with bounded streaming state.

The state store tracks the users of recent buckets, which tells a batch which of its users are new to a bucket.
Every user is also appended to a persisted per-bucket bitmap. Once the watermark has evicted a bucket, late rows are
deduplicated against that bitmap instead. Only late rows require this lookup.

A bitmap is stored as one row per non-zero 64-bit word. Dense IDs share rows, sparse IDs take at most one row each, and
all operations are ordinary fixed-width aggregations.
"""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count_if,
    expr,
    isnull,
    shiftright,
    timestamp_seconds,
    when,
)

from metricloom.functions.clock import (
    QUARTER_HOUR_SECONDS,
    time_bucket_index,
    bucket_start,
    is_one_of_days,
)
from metricloom.operators.joins import collect_at_most
from metricloom.operators.reshape import stack
from metricloom.session import materialize, run_concurrently
from metricloom.sources.sinks import MAX_DAYS
from metricloom.streaming.change_log import ChangeLog
from metricloom.streaming.runner import run_stream
from metricloom.streaming.state import KeyedTotals, week_start

BUCKET_SCHEMA = "bucket_start timestamp, users_feed bigint, views bigint, likes bigint"

_COUNT_COLUMNS = ("users_feed", "views", "likes")
_USER_BUCKET_TOTALS = KeyedTotals(
    keys=("bucket_start", "user_id"), sums=("views", "likes")
)
_BITMAP_WORD_KEY = ["bucket", "word"]


class BucketCounts(NamedTuple):
    """Bucket counts (``BUCKET_SCHEMA``) as of a batch: the ``log`` of earlier batches plus the deltas it ``added``."""

    log: ChangeLog
    added: DataFrame
    touched: list[date]
    batch: int

    def weeks(self) -> list[date]:
        """Return the sorted weeks that contain at least one bucket."""
        return sorted({*self.log.weeks(), *self.touched})

    def _changes(self, weeks: Collection[date]) -> DataFrame:
        prior_changes = self.log.changes(weeks).filter(col("batch") < self.batch)
        # The number of buckets per week is bounded, so coalesce to one partition to avoid shuffles.
        return stack(
            [prior_changes, self.added.filter(is_one_of_days("week", weeks))]
        ).coalesce(1)

    def read(self, weeks: Collection[date]) -> DataFrame:
        """Return the merged bucket counts for ``weeks``."""
        return self.log.merged(self._changes(weeks).distinct())

    def span(self) -> tuple[int, int]:
        """Return the indexes of the first bucket and the latest (still open) bucket."""
        weeks = self.weeks()
        bucket_index = time_bucket_index("bucket_start")
        return tuple(
            self._changes([weeks[0], weeks[-1]])
            .agg(F.min(bucket_index), F.max(bucket_index))
            .first()
        )


def _words(user_buckets: DataFrame) -> DataFrame:
    """Aggregate per bucket and bitmap word: a bitmask of possibly new ``users``, confirmed new users and actions."""
    bucket = time_bucket_index("bucket_start").alias("bucket")
    word = shiftright("user_id", 6).alias("word")
    return user_buckets.groupBy(
        week_start("bucket_start").alias("week"), bucket, word
    ).agg(
        expr(
            "bit_or(IF(is_new IS FALSE, 0, shiftleft(1L, int(user_id & 63)))) AS users"
        ),
        count_if("is_new").alias("users_feed"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        bool_or(isnull("is_new")).alias("is_evicted"),
    )


def _count_new_users(words: DataFrame, stored_words: DataFrame) -> DataFrame:
    """Clear the user bits already set in ``stored_words`` and count the remaining bits as new users."""
    joined = words.join(
        stored_words.select(*_BITMAP_WORD_KEY, col("users").alias("known")),
        _BITMAP_WORD_KEY,
        "left",
    )
    new_user_bits = expr("users & ~coalesce(known, 0)")
    return joined.withColumns(
        {"users": new_user_bits, "users_feed": bit_count(new_user_bits).cast("long")}
    )


def run_bucket_count_stream(
    feed: DataFrame,
    state_path: str,
    lateness: str,
    every: str | None,
    publish: Callable[[BucketCounts], None],
) -> None:
    """Maintain the counts of all buckets, including the open one, and call ``publish`` for each non-empty batch."""
    spark = feed.sparkSession
    bitmap_log = ChangeLog(
        spark,
        state_path,
        "user_bitmaps",
        "bucket bigint, word bigint, users bigint",
        {"users": "bit_or"},
    )
    count_log = ChangeLog(
        spark,
        state_path,
        "bucket_counts",
        BUCKET_SCHEMA,
        dict.fromkeys(_COUNT_COLUMNS, "sum"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        words = materialize(_words(_USER_BUCKET_TOTALS.settle(batch_df)))
        evicted_bucket = when(col("is_evicted"), col("bucket"))
        evicted_ranges = words.groupBy("week").agg(
            F.min(evicted_bucket), F.max(evicted_bucket)
        )
        week_ranges = sorted(
            collect_at_most(evicted_ranges, MAX_DAYS, "weeks in one batch")
        )
        if not (weeks := [week for week, _, _ in week_ranges]):
            return
        bitmap_log.prepare(weeks, batch_id)
        count_log.prepare(weeks, batch_id)
        if late_ranges := [row for row in week_ranges if row[1] is not None]:
            late_weeks, min_buckets, max_buckets = zip(*late_ranges)
            in_range = col("bucket").between(min_buckets[0], max_buckets[-1])
            stored_words = bitmap_log.recall(
                late_weeks,
                in_range,
                words.filter("is_evicted").select(*_BITMAP_WORD_KEY),
                batch_id,
            )
            words = materialize(_count_new_users(words, stored_words))
        start_time = timestamp_seconds(col("bucket") * QUARTER_HOUR_SECONDS).alias(
            "bucket_start"
        )
        deltas = count_log.merged(words.select("week", start_time, *_COUNT_COLUMNS))
        run_concurrently(
            spark,
            lambda: bitmap_log.append(words.filter("users != 0"), batch_id),
            lambda: count_log.append(deltas, batch_id),
            lambda: publish(BucketCounts(count_log, deltas, weeks, batch_id)),
        )

    actions = feed.select(
        bucket_start("event_time").alias("bucket_start"), "user_id", "action"
    )
    increments = actions.withWatermark("bucket_start", lateness).selectExpr(
        "bucket_start",
        "user_id",
        "int(action <=> 'view') AS views",
        "int(action <=> 'like') AS likes",
    )
    run_stream(_USER_BUCKET_TOTALS.follow(increments), process_batch, state_path, every)
