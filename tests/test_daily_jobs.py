"""Test retries, late-arriving data and options for the daily cube, report and retention jobs."""

from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from metricloom.operators.retention import Cohorts, rolling_cells
from metricloom.plans import daily_cube, reports, retention
from metricloom.sources.sinks import PartitionedTable
from tests.support import assert_figures, collect_by_key, records, source, query_pandas

DAY_SECONDS = 86_400


def logs(spark, feed_rows, message_rows=()):
    return source(spark, "feed_actions", feed_rows) | source(
        spark, "message_actions", message_rows
    )


def view(user_id: int, day: int, month: int = 6, **overrides) -> dict:
    return {
        "user_id": user_id,
        "action": "view",
        "event_time": datetime(2022, month, day, 12),
        **overrides,
    }


def views_per_day(cube_df) -> dict[int, int]:
    return {
        day.day: row["views"]
        for day, row in collect_by_key(
            cube_df.where("dimension = 'os'"), "event_date"
        ).items()
    }


def test_retry_overwrites_only_its_own_partition(spark, tmp_path):
    data = logs(spark, [view(1, 18), view(1, 19), view(2, 19), view(1, 20)])
    output = str(tmp_path)
    for run_date in ("2022-06-19", "2022-06-20", "2022-06-20"):
        cube_df = daily_cube.daily_cube_load(
            spark, data, run_date=run_date, output=output, catalog_name="app_cube"
        )
    assert (
        views_per_day(cube_df)
        == views_per_day(spark.table("app_cube"))
        == {18: 1, 19: 2}
    )


def test_backfill_resumes_after_failure_and_reprocesses_days_with_late_data(
    spark, tmp_path, monkeypatch
):
    def list_partition_files(day: int) -> set:
        return set((tmp_path / "daily_cube" / f"event_date=2022-06-0{day}").iterdir())

    def fail_after_one_step(table, df, **options):
        monkeypatch.setattr(
            PartitionedTable, "replace", lambda *_, **__: pytest.fail("stopped")
        )
        original_replace(table, df, **options)

    feed_rows = [view(1, 1), view(1, 2), view(1, 3)]
    original_replace = PartitionedTable.replace
    monkeypatch.setattr(PartitionedTable, "replace", fail_after_one_step)
    with pytest.raises(pytest.fail.Exception, match="stopped"):
        daily_cube.daily_cube_backfill(
            spark, logs(spark, feed_rows), output=str(tmp_path), days_per_step=2
        )
    monkeypatch.undo()
    committed_files = list_partition_files(2)
    cube_df = daily_cube.daily_cube_backfill(
        spark, logs(spark, [*feed_rows, view(2, 1)]), output=str(tmp_path)
    )
    assert views_per_day(cube_df) == {1: 2, 2: 1, 3: 1}
    assert list_partition_files(2) == committed_files


def test_backfill_propagates_source_deletes(spark, tmp_path):
    for feed_rows in (
        [view(1, 1), view(1, 2)],
        [view(1, 1), view(2, 1), view(1, 2)],
        [view(1, 1)],
    ):
        cube_df = daily_cube.daily_cube_backfill(
            spark, logs(spark, feed_rows), output=str(tmp_path)
        )
    assert views_per_day(cube_df) == {1: 1}


def test_both_products_only_excludes_single_product_users(spark):
    data = logs(spark, [view(1, 1), view(2, 1)], [view(2, 1, receiver_id=3)])
    assert list(
        collect_by_key(
            daily_cube.user_activity_daily(spark, data, both_products_only=True),
            "user_id",
        )
    ) == [2]


def test_feed_report_handles_empty_days_and_is_overwritten_on_retry(spark, tmp_path):
    feed_rows = [
        view(1, 12),
        view(1, 19, post_id=5),
        view(1, 19, post_id=5),
        view(2, 19, action="like"),
        view(3, 20),
    ]
    for rows in (feed_rows[:2], feed_rows):
        report = collect_by_key(
            reports.feed_report(spark, logs(spark, rows), output=str(tmp_path)),
            "metric",
        )
    expected = {
        "dau": 2,
        "views": 2,
        "likes": 1,
        "events": 3,
        "posts": 1,
        "ctr": 50,
        "lpu": 0.5,
    }
    assert {metric: row["value"] for metric, row in report.items()} == expected
    assert_figures(
        report["events"], report_date=date(2022, 6, 19), change_1d=None, change_7d=2.0
    )
    assert report["views"]["line"] == "Views: 2 (n/a on the day, +100.00% on the week)"
    outputs = {
        name: pd.read_parquet(tmp_path / "feed_report" / name)
        for name in ("rows", "message", "daily_figures")
    }
    assert [len(table) for table in outputs.values()] == [7, 1, 8]
    lines = [report[metric]["line"] for metric in reports.FEED_TITLES]
    assert outputs["message"]["message"][0].splitlines() == [
        "Feed report for 2022-06-19",
        *lines,
    ]


def test_user_counts_as_new_once_per_source_within_lookback_window(spark):
    outside_lookback = [view(1, 21, 3, source="ads"), view(1, 19, source="ads")]
    within_lookback = [view(2, 22, 3, source="ads"), view(2, 19, source="ads")]
    new_sources = [view(3, 1, source="ads"), view(3, 19, source="organic"), view(3, 19)]
    data = logs(
        spark,
        [*outside_lookback, *within_lookback, *new_sources, view(4, 19)],
        [view(4, 18)],
    )
    report = collect_by_key(reports.app_report(spark, data), "metric")
    assert [
        report[name]["value"]
        for name in ("new_users", "new_users_ads", "new_users_organic")
    ] == [2, 1, 1]


def test_approx_active_users_are_within_five_percent(spark, sample_data):
    events_query = "FROM feed_actions UNION ALL BY NAME FROM message_actions"
    active_users = query_pandas(
        sample_data,
        f"SELECT DISTINCT event_time::DATE AS day, user_id FROM ({events_query})",
    )
    days = active_users["day"].dt.date
    estimates = collect_by_key(
        reports.approx_active_users(spark, sample_data), "event_date"
    )
    assert len(estimates) == (days.max() - days.min()).days + 1
    for day, row in estimates.items():
        for metric, window_days in (("dau", 1), ("wau", 7), ("mau", 30)):
            exact_count = active_users["user_id"][
                days.between(day - timedelta(days=window_days - 1), day)
            ].nunique()
            assert row[metric] == pytest.approx(exact_count, rel=0.05, abs=2)


def test_retention_reads_delimited_files_and_applies_options(spark, tmp_path):
    (tmp_path / "registrations.csv").write_text(
        f"reg_ts;uid\n{4 * DAY_SECONDS - 1};1\n{4 * DAY_SECONDS};2\n"
    )
    (tmp_path / "logins.csv").write_text(
        f"auth_ts;uid\n{400 * DAY_SECONDS};1\n{11 * DAY_SECONDS - 1};2\n;2\n"
    )
    options = {
        "cohort_type": "weekly",
        "start_date": "1970-01-01",
        "horizon": 1,
        "rolling": True,
        "share": False,
    }
    retention_df = retention.retention_daily(
        spark, str(tmp_path), exclude_zero_period=False, output=str(tmp_path), **options
    )
    sunday_cohort = date(1969, 12, 29)
    monday_cohort = date(1970, 1, 5)
    assert sorted(map(tuple, retention_df.collect())) == [
        (sunday_cohort, 0, 1),
        (sunday_cohort, 1, 1),
        (monday_cohort, 0, 1),
    ]
    assert len(pd.read_parquet(tmp_path / "retention")) == 3


def test_retention_matrix_pivots_rates_by_period(spark):
    registrations = [
        {"uid": 1, "reg_ts": 0},
        {"uid": 2, "reg_ts": 0},
        {"uid": 3, "reg_ts": DAY_SECONDS},
    ]
    logins = [
        {"uid": uid, "auth_ts": ts}
        for uid, ts in (
            (1, 0),
            (2, DAY_SECONDS - 1),
            (2, DAY_SECONDS),
            (3, DAY_SECONDS),
        )
    ]
    data = source(spark, "registrations", registrations) | source(
        spark, "logins", logins
    )
    matrix_df = retention.retention_daily(spark, data, horizon=2, matrix=True)
    assert records(matrix_df) == [{"cohort": date(1970, 1, 1), "p1": 0.5, "p2": None}]


def test_rolling_retention_can_drop_players_last_seen_beyond_the_horizon(spark):
    registrations_df = spark.sql(
        "VALUES (1L, 0L, 'paid'), (2L, 0L, 'paid') AS t(uid, reg_ts, channel)"
    )
    logins_df = spark.sql(
        f"VALUES (1L, {9 * DAY_SECONDS}L), (2L, 5L) AS t(uid, auth_ts)"
    )
    cohorts = Cohorts.choose(registrations_df, horizon=2)
    retention_df = rolling_cells(
        registrations_df, logins_df, cohorts, ["channel"], drop_beyond=True
    )
    assert records(retention_df) == [
        {"channel": "paid", "cohort": date(1970, 1, 1), "period": 0, "users": 1}
    ]


def test_rejects_unknown_cohort_type(spark, tiny_data):
    with pytest.raises(ValueError, match="cohort_type"):
        retention.retention_daily(spark, tiny_data, cohort_type="yearly")
