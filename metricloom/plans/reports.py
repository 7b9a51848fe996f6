"""Daily reports and dashboard tables for the feed and the whole app."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from metricloom.functions.clock import DateLike, as_date
from metricloom.operators import kpis
from metricloom.operators.activity import event_date
from metricloom.operators.series import (
    day_range,
    day_spine,
    period_changes,
    unpivot_metrics,
    fill_gaps_with_zero,
)
from metricloom.plans.inputs import RUN_DATE, read_app_events
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.sinks import PartitionedTable
from metricloom.sources.tables import Data, read_log

REPORT_DAYS = 8

FEED_TITLES = {
    "dau": "Active users",
    "views": "Views",
    "likes": "Likes",
    "events": "Views and likes",
    "posts": "Posts seen",
    "ctr": "Click-through (%)",
    "lpu": "Likes per user",
}
APP_TITLES = {
    "events_app": "Events",
    "users": "Active users",
    "users_ios": "Active users on iOS",
    "users_android": "Active users on Android",
    "new_users": "New users",
    "new_users_ads": "New users from ads",
    "new_users_organic": "New organic users",
    "users_feed": "Feed users",
    "posts": "Posts seen",
    "views": "Views",
    "likes": "Likes",
    "ctr": "Click-through (%)",
    "lpu": "Likes per user",
    "users_msg": "Messenger users",
    "msgs": "Messages",
    "mpu": "Messages per user",
}

_DAY_KEY = ["event_date"]


def _get_report_date_range(run_date: DateLike) -> tuple[date, date]:
    """Return the chart start date and the report date."""
    return as_date(run_date) - timedelta(days=REPORT_DAYS), as_date(
        run_date
    ) - timedelta(days=1)


def _write_report(
    daily_kpis: DataFrame,
    report_date: date,
    heading: str,
    titles: Mapping[str, str],
    folder: str,
) -> DataFrame:
    """Write the chart data, report rows and message, overwriting each table's ``report_date`` partition."""
    daily_kpis = materialize(daily_kpis.select("event_date", *titles))
    report_rows = materialize(
        kpis.build_report_rows(daily_kpis, lit(report_date), titles)
    )
    tables = {
        "daily_figures": daily_kpis.withColumn("report_date", lit(report_date)),
        "rows": report_rows,
        "message": kpis.build_report_message(report_rows, heading, list(titles)),
    }
    for name, table in tables.items():
        target = PartitionedTable(
            daily_kpis.sparkSession,
            f"{folder}/{name}",
            table.schema.toDDL(),
            "report_date",
        )
        target.replace(table, compact=False)
    return report_rows


def feed_report(
    spark: SparkSession,
    data: Data,
    *,
    run_date: DateLike = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Report yesterday's feed KPIs with day-over-day and week-over-week changes.

    Writes ``rows``, the full ``message`` and the last eight days of ``daily_figures`` under ``feed_report``.
    """
    start_date, report_date = _get_report_date_range(run_date)
    events = read_log(spark, data, "feed_actions", start_date, report_date).select(
        "*", event_date()
    )
    tables = [
        day_range(spark, start_date, report_date),
        kpis.feed_counts(events, _DAY_KEY),
        kpis.post_counts(events, _DAY_KEY),
    ]
    derived_metrics = kpis.feed_ratios() | {
        "dau": col("users_feed"),
        "events": col("views") + col("likes"),
    }
    daily_kpis = kpis.merge_count_tables(tables, _DAY_KEY).withColumns(derived_metrics)
    return _write_report(
        daily_kpis,
        report_date,
        "Feed report",
        FEED_TITLES,
        f"{resolve_output_folder(spark, output, 'reports')}/feed_report",
    )


def app_report(
    spark: SparkSession,
    data: Data,
    *,
    run_date: DateLike = RUN_DATE,
    lookback_days: int = 90,
    output: str | None = None,
) -> DataFrame:
    """Report yesterday's audience, new user, feed and messenger KPIs with day-over-day and week-over-week changes.

    A user is new on the first day they appear with a given source within the lookback window. Writes the same
    three tables as the feed report, under ``app_report``.
    """
    start_date, report_date = _get_report_date_range(run_date)
    recent_events = read_app_events(spark, data, start_date, report_date).select(
        "*", event_date()
    )
    lookback_events = read_app_events(
        spark, data, as_date(run_date) - timedelta(days=lookback_days), report_date
    )
    tables = [
        day_range(spark, start_date, report_date),
        kpis.app_counts(recent_events, _DAY_KEY),
        kpis.post_counts(recent_events.filter(~col("is_message")), _DAY_KEY),
        kpis.new_users_by_source(
            kpis.first_dates(lookback_events).filter(col("event_date") >= start_date)
        ),
    ]
    daily_kpis = kpis.merge_count_tables(tables, _DAY_KEY).withColumns(
        kpis.app_ratios()
    )
    return _write_report(
        daily_kpis,
        report_date,
        "App report",
        APP_TITLES,
        f"{resolve_output_folder(spark, output, 'reports')}/app_report",
    )


def app_kpi_history(spark: SparkSession, data: Data) -> DataFrame:
    """Return the full history of feed, messenger and audience KPIs in wide format, one row per day."""
    events = read_app_events(spark, data).select("*", event_date())
    new_users = (
        kpis.first_dates(events, ["user_id"])
        .groupBy("event_date")
        .agg(count("*").alias("new_users"))
    )
    posts = kpis.post_counts(events.filter(~col("is_message")), _DAY_KEY)
    counts = materialize(
        kpis.merge_count_tables(
            [kpis.app_counts(events, _DAY_KEY), posts, new_users], _DAY_KEY
        )
    )
    daily_kpis = fill_gaps_with_zero(
        day_spine(counts, "event_date"), counts
    ).withColumns(kpis.app_ratios())
    feed_cols = ("users_feed", "posts", "views", "likes", "ctr", "lpu")
    messenger_cols = ("users_msg", "msgs", "mpu")
    return daily_kpis.select(
        "event_date",
        *feed_cols,
        *messenger_cols,
        "events_app",
        "users",
        *kpis.PLATFORMS,
        "new_users",
    )


def approx_active_users(spark: SparkSession, data: Data) -> DataFrame:
    """Return low-cost approximations of DAU, WAU and MAU across the feed and messenger, for dashboards."""
    return kpis.approximate_audience(read_app_events(spark, data))


def app_kpi_changes(
    spark: SparkSession, data: Data, *, offsets: Sequence[int] = (1, 7)
) -> DataFrame:
    """Compute historical KPI changes (day-over-day and week-over-week by default) to show typical variation."""
    history = app_kpi_history(spark, data)
    return period_changes(
        unpivot_metrics(history, _DAY_KEY, history.columns[1:]),
        "event_date",
        offsets,
        ["metric"],
    )
