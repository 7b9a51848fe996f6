"""Tests for sessionization and weekly metrics before, during and after a change, using hand-computed results."""

from datetime import datetime

import pytest

from metricloom.operators.sessions import aggregate_event_spans, sessions
from metricloom.plans.lasting_effects import feed_before_during_after
from tests.support import assert_figures, collect_by_key, only, source


def test_weekly_metrics_before_during_and_after_change(spark):
    event_times = {
        # The first gap equals the session timeout and spans the start of the change. The second is a microsecond longer.
        (1, 1): [
            "01-09 23:55",
            "01-09 23:55",
            "01-10 00:05",
            "01-10 00:15:00.000001",
            "01-17 12:00",
        ],
        (1, 2): ["01-11 08:00", "01-12 08:00", "01-12 08:01", "01-24 08:00"],
        (2, 1): ["01-16 23:59", "01-17 00:01"],
        (None, 3): ["01-08 00:00", "01-25 00:00"],
    }
    rows = [
        {
            "exp_group": arm,
            "user_id": user,
            "action": "hide",
            "event_time": datetime.fromisoformat(f"2022-{ts}"),
        }
        for (arm, user), timestamps in event_times.items()
        for ts in timestamps
    ]
    options = {"first": "2022-01-10", "last": "2022-01-17", "gap_seconds": 600}
    weeks = collect_by_key(
        feed_before_during_after(spark, source(spark, "feed_actions", rows), **options),
        "exp_group",
        "week",
    )
    assert len(weeks) == 6
    assert_figures(
        weeks[1, -1],
        phase="before",
        wau=1,
        mean_dau=0.5,
        retention=1,
        sessions=1,
        mean_session_seconds=600,
    )
    assert_figures(
        weeks[1, 0],
        wau=2,
        mean_dau=3 / 7,
        retention=0.5,
        sessions=3,
        mean_session_seconds=20,
    )
    assert_figures(
        weeks[1, 2], phase="after", mean_dau=0.5, retention=None, mean_session_seconds=0
    )
    assert_figures(
        weeks[2, 1],
        phase="during",
        wau=1,
        retention=None,
        sessions=0,
        mean_session_seconds=None,
    )


def test_rejects_end_date_before_start_date(spark, tiny_data):
    with pytest.raises(ValueError, match="before it begins"):
        feed_before_during_after(
            spark, tiny_data, first="2022-02-02", last="2022-02-01"
        )


def test_bot_events_are_preaggregated_before_sessionization(spark):
    events_df = spark.range(360_001).selectExpr(
        "7 AS user_id", "timestamp_millis(100 * id) AS event_time"
    )
    spans_df = aggregate_event_spans(events_df, ["user_id"])
    assert spans_df.count() == 20
    assert_figures(only(sessions(spans_df, ["user_id"])), seconds=36_000)
