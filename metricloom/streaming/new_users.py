"""Incrementally maintain each user's first date per source and the daily new user counts, without rescanning logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    min_by,
    sequence,
)

from metricloom.operators.activity import event_date
from metricloom.operators.kpis import SOURCES, new_users_by_source, merge_count_tables
from metricloom.operators.reshape import stack
from metricloom.session import materialize, resolve_output_folder
from metricloom.streaming.change_log import ChangeLog
from metricloom.streaming.runner import (
    FILES_PER_BATCH,
    StreamSource,
    read_app_stream,
    run_stream,
)
from metricloom.streaming.state import WeeklyTable, collect_distinct_dates, week_start

_USER_SOURCE_KEY = ("user_id", "source")
_COUNT_COLUMNS = ("new_users", *SOURCES)
_DAILY_SCHEMA = "event_date date, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)
_DAY_KEY = ("week", "event_date")


def _get_first_dates_log(spark: SparkSession, output: str) -> ChangeLog:
    """Return the first-date change log: ``sign`` 1 inserts a date, and -1 retracts it when an earlier one arrives."""
    schema = "event_date date, user_id bigint, source string, sign bigint"
    return ChangeLog(
        spark, output, "first_dates", schema, {"sign": "sum"}, is_live="sign != 0"
    )


def read_first_dates(spark: SparkSession, output: str) -> DataFrame:
    """Read the first ``event_date`` per user and source that ``stream_new_users`` wrote to ``output``."""
    return (
        _get_first_dates_log(spark, output)
        .read()
        .select(*_USER_SOURCE_KEY, "event_date")
    )


def _track_first_dates(events: DataFrame) -> DataFrame:
    """Return a stream of the (user, source) pairs whose first ``event_date`` a batch sets or moves earlier.

    ``not_after`` is a date from the pair's first batch, so it is an upper bound on every first date stored for it.
    """
    # In a streaming query this is the batch timestamp, which stays the same when the batch is replayed.
    batch_timestamp = current_timestamp()
    grouped = events.select(
        *_USER_SOURCE_KEY, event_date(), batch_timestamp.alias("arrived")
    ).groupBy(*_USER_SOURCE_KEY)
    first_dates = grouped.agg(
        F.min("event_date").alias("event_date"),
        min_by("arrived", "event_date").alias("set_at"),
        min_by("event_date", "arrived").alias("not_after"),
    )
    return first_dates.filter(col("set_at") == batch_timestamp).drop("set_at")


def _build_first_date_changes(
    existing_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Return the existing first dates with ``sign`` -1, and the first dates after the updates with ``sign`` 1."""
    first_dates = (
        stack([existing_df, updates_df])
        .groupBy(*_USER_SOURCE_KEY)
        .agg(F.min("event_date").alias("event_date"))
    )
    changes_df = stack(
        [
            existing_df.withColumn("sign", lit(-1)),
            first_dates.withColumn("sign", lit(1)),
        ]
    )
    return changes_df.withColumn("week", week_start("event_date"))


def stream_new_users(
    spark: SparkSession,
    data: StreamSource,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``first_dates`` per user and source, and the daily ``new_users``. Late data can move a date earlier.

    A batch appends only the dates that it inserts or retracts; ``read_first_dates`` reads the table. The table is
    partitioned by the week of the first date, so returning users do not require reading any stored rows.
    """
    output = resolve_output_folder(spark, output, "new_users")
    state_path = f"{output}/new_users_state"
    first_dates_log = _get_first_dates_log(spark, output)
    daily_table = WeeklyTable(spark, f"{output}/new_users", _DAILY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        week_range = sequence(
            week_start("event_date"), week_start("not_after"), expr("INTERVAL 7 DAYS")
        )
        if not (
            weeks := collect_distinct_dates(
                updates_df.select(explode(week_range).alias("week")), "week"
            )
        ):
            return
        first_dates_log.prepare(weeks, batch_id)
        in_date_range = col("event_date").between(
            *updates_df.agg(F.min("event_date"), F.max("not_after")).first()
        )
        # Look up all of a user's sources, because two pairs with the same first date count as one new user.
        existing_df = first_dates_log.recall(
            weeks, in_date_range, updates_df.select("user_id"), batch_id
        )
        changes_df = materialize(_build_first_date_changes(existing_df, updates_df))
        first_dates_log.append(first_dates_log.merged(changes_df), batch_id)
        counts_df = new_users_by_source(changes_df, ["sign", "week"])
        deltas_df = counts_df.select(
            *_DAY_KEY,
            *((col("sign") * col(name)).alias(name) for name in _COUNT_COLUMNS),
        )
        daily_table.revise(
            weeks,
            lambda current_df: merge_count_tables(
                [current_df, deltas_df], _DAY_KEY
            ).filter("new_users > 0"),
            state_path,
            batch_id,
        )

    run_stream(
        _track_first_dates(read_app_stream(spark, data, files_per_batch)),
        process_batch,
        state_path,
        every,
    )
    return daily_table.read().drop("week")
