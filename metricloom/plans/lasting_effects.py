"""Measure whether a feed experiment's effect persists after the treatment ends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    floor,
    greatest,
    lead,
    least,
    lit,
    to_date,
    try_divide,
    when,
)

from metricloom.functions.clock import DateLike, as_date
from metricloom.operators.click_through import ARM
from metricloom.operators.joins import join_group_summary
from metricloom.operators.kpis import merge_count_tables
from metricloom.operators.sessions import (
    SESSION_GAP_SECONDS,
    aggregate_event_spans,
    sessions,
)
from metricloom.plans.feed_experiments import AB_FIRST, AB_LAST
from metricloom.session import materialize
from metricloom.sources.tables import Data, read_log

_UNIT_KEY = (ARM, "user_id")


def feed_before_during_after(
    spark: SparkSession,
    data: Data,
    *,
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
    gap_seconds: float = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Compute weekly active users, retention and sessions per arm before, during and after a treatment.

    Weeks are numbered from ``first``, and any week that overlaps the treatment period is labelled 'during'.
    ``mean_dau`` averages over the days of the week that the log covers. ``retention`` is the share of the week's users
    who return the next week, and is null until that next week is complete. A session ends after more than
    ``gap_seconds`` of inactivity and is attributed to the week in which it starts.
    """
    start_date = lit(as_date(first))
    end_offset_days = (as_date(last) - as_date(first)).days
    if end_offset_days < 0:
        raise ValueError("The change cannot end before it begins.")

    def to_week_index(time_col: str) -> Column:
        return (
            floor(datediff(to_date(time_col), start_date) / 7).cast("int").alias("week")
        )

    activity = materialize(
        aggregate_event_spans(
            read_log(spark, data, "feed_actions"), _UNIT_KEY, gap_seconds
        )
    )
    user_activity = activity.filter(col(ARM).isNotNull()).repartition(*_UNIT_KEY)
    week = col("week")
    day_offset = datediff("event_date", start_date)
    is_retained = (
        lead("week").over(Window.partitionBy(*_UNIT_KEY).orderBy("week")) == week + 1
    )
    user_weeks = user_activity.groupBy(*_UNIT_KEY, to_week_index("event_date")).agg(
        count_distinct("event_date").alias("days")
    )
    user_counts = user_weeks.select(
        ARM, "week", "days", lit(1).alias("wau"), is_retained.cast("int").alias("back")
    )
    session_counts = sessions(user_activity, _UNIT_KEY, gap_seconds).select(
        ARM, to_week_index("start"), lit(1).alias("sessions"), "seconds"
    )
    log_bounds = activity.agg(
        F.min(day_offset).alias("first_day"), F.max(day_offset).alias("last_day")
    )
    covered_days = least(7 * week + 6, "last_day") - greatest(7 * week, "first_day") + 1
    return join_group_summary(
        merge_count_tables([user_counts, session_counts], [ARM, "week"]), log_bounds
    ).select(
        ARM,
        "week",
        when(week < 0, "before")
        .when(week <= end_offset_days // 7, "during")
        .otherwise("after")
        .alias("phase"),
        "wau",
        (col("days") / covered_days).alias("mean_dau"),
        when(7 * week + 13 < col("last_day"), col("back") / col("wau")).alias(
            "retention"
        ),
        "sessions",
        try_divide("seconds", "sessions").alias("mean_session_seconds"),
    )
