"""Incrementally update the daily cube as feed and messenger files arrive."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    date_trunc,
    lit,
    struct,
    to_date,
)

from metricloom.functions.clock import is_one_of_days
from metricloom.operators.activity import (
    ATTRIBUTES,
    CUBE_SCHEMA,
    MEASURES,
    action_counts,
    dimension_cube,
    event_date,
)
from metricloom.operators.kpis import merge_count_tables
from metricloom.operators.reshape import stack
from metricloom.plans.daily_cube import cube_table
from metricloom.session import (
    materialize,
    resolve_output_folder,
    run_concurrently,
    settings_for_a_while,
)
from metricloom.streaming.change_log import ChangeLog
from metricloom.streaming.runner import (
    FILES_PER_BATCH,
    LATENESS,
    StreamSource,
    get_last_backlog_day,
    read_app_stream,
    run_stream,
)
from metricloom.streaming.state import (
    KeyedTotals,
    WeeklyTable,
    collect_distinct_dates,
    deduplicate_stream,
    week_start,
)

# Rows with a non-null peer are contacts (sender-receiver pairs). They bypass the running totals and are only persisted.
_USER_DAY_TOTALS = KeyedTotals(
    keys=("day", "user_id", "peer"), sums=MEASURES, seen="profile"
)
_USER_DAY_KEY = ["week", "event_date", "user_id"]
_CELL_KEY = ("week", "event_date", "dimension", "dimension_value")
_PEER_COUNT_COLUMNS = ("users_sent", "users_received")
_STACK_SENDER_RECEIVER = (
    "stack(2, user_id, 1, 0, peer, 0, 1) AS (user_id, users_sent, users_received)"
)

# Spark disables AQE for stateful streams. It can be re-enabled for downstream steps once the batch has been planned.
_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


def _track_user_days(events: DataFrame, lateness: str) -> DataFrame:
    """Track each event's contribution to the daily totals of its user and receiver. Peers count once per day."""
    watermarked = events.withColumn(
        "day", date_trunc("day", "event_time")
    ).withWatermark("day", lateness)
    event_counts = watermarked.withColumn("profile", struct(*ATTRIBUTES)).selectExpr(
        "day",
        "stack(2, user_id, profile, int(action = 'view'), int(action = 'like'), int(is_message), 0,"
        " receiver_id, NULL, 0, 0, 0, 1) AS (user_id, profile, views, likes, messages_sent, messages_received)",
        "bigint(NULL) AS peer",
    )
    messages = watermarked.withColumnRenamed("receiver_id", "peer").filter(
        "peer IS NOT NULL"
    )
    peer_counts = deduplicate_stream(
        messages, _USER_DAY_TOTALS.keys, spread_by="event_time"
    ).selectExpr("day", _STACK_SENDER_RECEIVER)
    increments = (
        stack([event_counts, peer_counts])
        .filter("user_id IS NOT NULL")
        .fillna(0, MEASURES)
    )
    return stack(
        [_USER_DAY_TOTALS.follow(increments), messages.select(*_USER_DAY_TOTALS.keys)]
    )


def _track_user_days_after(
    events: DataFrame, lateness: str, last_day: date
) -> DataFrame:
    """Apply ``_track_user_days`` after ``last_day``, nested in the struct ``live``, and pass other events through."""
    is_live = to_date("event_time") > last_day
    live_df = _track_user_days(events.filter(is_live), lateness).select(
        struct("*").alias("live")
    )
    columns = (
        event_date(),
        "user_id",
        col("receiver_id").alias("peer"),
        *ATTRIBUTES,
        "action",
        "is_message",
    )
    return stack([live_df, events.filter(~is_live).select(*columns)])


def _split_live_and_backfill(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from ``_track_user_days_after`` into live rows and backfill counts per user, day and peer."""
    aggs = (
        *action_counts(),
        count_if("is_message").alias("messages_sent"),
        count("*").alias("copies"),
    )
    counts_df = materialize(
        batch_df.groupBy("live", "event_date", "user_id", "peer", *ATTRIBUTES).agg(
            *aggs
        )
    )
    live_df = _USER_DAY_TOTALS.repeated(
        counts_df.filter("live IS NOT NULL").select("live.*", "copies"), "copies"
    )
    return live_df, counts_df.filter("live IS NULL").drop("live", "copies").withColumn(
        "week", week_start("event_date")
    )


def _select_user_days(totals: DataFrame, prefix: str) -> DataFrame:
    attributes = (
        array_min(col(f"{prefix}profile")[name]).alias(name) for name in ATTRIBUTES
    )
    return totals.select(
        *_USER_DAY_KEY,
        *attributes,
        *(col(prefix + name).alias(name) for name in MEASURES),
    )


class _UserDayHistory:
    """Change logs of all user-days and contacts, used to look up days that are not in the state store."""

    def __init__(self, spark: SparkSession, state_path: str):
        value_schema = "gender int, age int, os string, " + ", ".join(
            f"{name} bigint" for name in MEASURES
        )
        merges = dict.fromkeys(ATTRIBUTES, "min") | dict.fromkeys(MEASURES, "sum")
        self._days = ChangeLog(
            spark,
            state_path,
            "user_days",
            f"event_date date, user_id bigint, {value_schema}",
            merges,
        )
        self._contacts = ChangeLog(
            spark,
            state_path,
            "contacts",
            "event_date date, user_id bigint, peer bigint",
            {},
        )

    def take_in(
        self, totals: DataFrame, backfill_df: DataFrame | None, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Append a batch to the change logs and return the affected user-days before and after it.

        ``backfill_df`` holds counts for events that bypassed the state store. They are handled like evicted days.
        """
        users = totals.filter("peer IS NULL")
        contacts = totals.filter("peer IS NOT NULL").select(*_USER_DAY_KEY, "peer")
        deltas = _select_user_days(users, "")
        before = _select_user_days(users.filter("NOT is_new"), "earlier_")
        late_keys = users.filter("is_new IS NULL").select(*_USER_DAY_KEY)
        is_new_day = lit(False)
        if backfill_df is not None:
            messages = backfill_df.filter("peer IS NOT NULL")
            received = messages.selectExpr(
                "week", "event_date", "peer user_id", "messages_sent messages_received"
            )
            increments = stack([backfill_df.drop("peer"), received]).withColumns(
                dict.fromkeys(_PEER_COUNT_COLUMNS, lit(0))
            )
            deltas = stack([deltas, increments.fillna(0, MEASURES)])
            late_keys = stack([late_keys, backfill_df.select(*_USER_DAY_KEY)])
            contacts = materialize(
                stack([contacts, messages.select(*_USER_DAY_KEY, "peer")]).distinct()
            )
        late_days = collect_distinct_dates(late_keys, "event_date")
        late_weeks = sorted({day - timedelta(days=day.weekday()) for day in late_days})
        affected_weeks = {*collect_distinct_dates(users, "week"), *late_weeks}
        self._days.prepare(affected_weeks, batch_id)
        self._contacts.prepare(affected_weeks, batch_id)
        if late_days:
            is_late = is_one_of_days("event_date", late_days)
            stored_days = collect_distinct_dates(
                self._days.changes(late_weeks).filter(
                    is_late & (col("batch") < batch_id)
                ),
                "event_date",
            )
            # Days with no stored history need no lookup or merge.
            is_stored, is_new_day = (
                is_one_of_days("event_date", days)
                for days in (stored_days, {*late_days} - {*stored_days})
            )
            stored_contacts = self._contacts.recall(
                late_weeks, is_stored, contacts.filter(is_stored), batch_id
            )
            new_contacts = contacts.filter(is_stored).join(
                stored_contacts, contacts.columns, "left_anti"
            )
            peer_counts = stack([new_contacts, contacts.filter(is_new_day)]).selectExpr(
                "week", "event_date", _STACK_SENDER_RECEIVER
            )
            deltas = materialize(self._days.merged(stack([deltas, peer_counts])))
            stored_totals = self._days.recall(
                late_weeks,
                is_stored,
                deltas.filter(is_stored).select(*_USER_DAY_KEY),
                batch_id,
            )
            before = materialize(stack([before, stored_totals]))
        append_tasks = partial(self._days.append, deltas, batch_id), partial(
            self._contacts.append, contacts, batch_id
        )
        run_concurrently(totals.sparkSession, *append_tasks)
        # Each user-day has at most two rows here, so partial aggregation before the shuffle would only add a sort.
        updated_totals = self._days.merged(
            stack([before, deltas.filter(~is_new_day)]).repartition(*_USER_DAY_KEY)
        )
        return before, stack([updated_totals, deltas.filter(is_new_day)])


def _compute_cube_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute per-cell deltas by retracting the previous user-day rows and adding the updated ones."""
    signed_df = stack(
        [before.withColumn("users", lit(-1)), after.withColumn("users", lit(1))]
    )
    user_days = signed_df.withColumns(
        {name: col("users") * col(name) for name in MEASURES}
    )
    return dimension_cube(user_days, measures=[*MEASURES, "users"]).withColumn(
        "week", week_start("event_date")
    )


def stream_daily_cube(
    spark: SparkSession,
    data: StreamSource,
    *,
    output: str | None = None,
    every: str | None = None,
    lateness: str = LATENESS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``daily_cube``. Each batch applies the deltas for its users and overwrites only the affected days.

    Days within ``lateness`` of the latest day are kept in the state store. Older rows are merged with the persisted
    user-days, as are all days up to the end of a large backlog, which is aggregated without filling the state store.
    """
    output = resolve_output_folder(spark, output, "daily_cube")
    cube = cube_table(spark, output)
    state_path = f"{output}/daily_cube_state"
    history = _UserDayHistory(spark, state_path)
    cells = WeeklyTable(spark, f"{state_path}/cells", f"{CUBE_SCHEMA}, users bigint")
    events = read_app_stream(spark, data, files_per_batch)
    last_backlog_day = get_last_backlog_day(spark, data, state_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        date_columns = {"event_date": to_date("day"), "week": week_start("day")}
        with settings_for_a_while(batch_df.sparkSession, _AQE_SETTINGS):
            batch_df, backfill_df = (
                _split_live_and_backfill(batch_df)
                if last_backlog_day
                else (batch_df, None)
            )
            totals = materialize(
                _USER_DAY_TOTALS.settle(batch_df).withColumns(date_columns)
            )
            deltas = materialize(
                _compute_cube_deltas(*history.take_in(totals, backfill_df, batch_id))
            )
        if weeks := collect_distinct_dates(deltas, "week"):
            updated_cells = cells.revise(
                weeks,
                lambda existing: merge_count_tables(
                    [existing, deltas], _CELL_KEY
                ).filter("users > 0"),
                state_path,
                batch_id,
            )
            cube.replace(updated_cells.join(deltas, "event_date", "left_semi"))

    stream_df = (
        _track_user_days_after(events, lateness, last_backlog_day)
        if last_backlog_day
        else _track_user_days(events, lateness)
    )
    run_stream(stream_df, process_batch, state_path, every)
    return cube.read()
