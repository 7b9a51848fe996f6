"""Streaming results match a batch run regardless of arrival order, batching, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from queue import Queue

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQueryListener

from metricloom import plans
from metricloom.sources.schemas import LOG_TABLES
from metricloom.streaming import (
    change_log,
    daily_cube,
    experiment_monitor,
    monitoring,
    new_users,
    runner,
)
from tests import textbook
from tests.support import (
    assert_figures,
    assert_same_rows,
    read_feed_units,
    to_sorted_pandas,
    collect_by_key,
    only,
    records,
    query_records,
)

FEED = ["feed_actions"]
CLOSED_BUCKETS_SQL = """
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS bucket_start, count(DISTINCT user_id) AS users_feed,
        count(*) FILTER (action = 'view') AS views, count(*) FILTER (action = 'like') AS likes
    FROM feed_actions GROUP BY 1 QUALIFY bucket_start < max(bucket_start) OVER ()
"""


def write_input_file(input_dir, table_name: str, rows: pa.Table) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it so the stream never reads a partial file.
    pq.write_table(rows, table_dir / ".incoming")
    (table_dir / ".incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def run_with_crash_and_replay(spark, job, data_dir: str, table_names, tmp_path):
    """Stream the logs in two random halves, then simulate a crash before the second commit and replay that batch."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in table_names}
    for half in (0, 1):
        for name, table in tables.items():
            write_input_file(
                input_dir,
                name,
                table.filter(
                    np.random.default_rng(4).integers(2, size=len(table)) == half
                ),
            )
        job(spark, str(input_dir), output=str(output_dir))
    (commits_dir,) = output_dir.glob("*_state/progress/commits")
    for marker in ("1", ".1.crc"):
        (commits_dir / marker).unlink(missing_ok=marker != "1")
    return job(spark, str(input_dir), output=str(output_dir))


def test_feed_metrics_are_exact_for_every_closed_bucket(spark, awkward_data, tmp_path):
    metrics_df = run_with_crash_and_replay(
        spark, monitoring.stream_feed_metrics, awkward_data, FEED, tmp_path
    )
    assert_same_rows(metrics_df, query_records(awkward_data, CLOSED_BUCKETS_SQL))


def test_streamed_cube_matches_backfill(spark, awkward_data, tmp_path):
    cube_df = run_with_crash_and_replay(
        spark, daily_cube.stream_daily_cube, awkward_data, LOG_TABLES, tmp_path
    )
    assert_same_rows(
        cube_df, query_records(awkward_data, plans.statement("daily_cube_backfill"))
    )


def test_first_dates_and_new_users_match_batch_results(spark, awkward_data, tmp_path):
    first_dates_sql = """
        SELECT user_id, source, min(event_time)::DATE AS event_date
        FROM (FROM feed_actions UNION ALL BY NAME FROM message_actions) GROUP BY ALL
    """
    new_users_sql = f"""
        SELECT event_date, count(DISTINCT user_id) AS new_users, count(*) FILTER (source = 'ads') AS new_users_ads,
            count(*) FILTER (source = 'organic') AS new_users_organic
        FROM ({first_dates_sql}) GROUP BY ALL
    """
    result_df = run_with_crash_and_replay(
        spark, new_users.stream_new_users, awkward_data, LOG_TABLES, tmp_path
    )
    assert_same_rows(result_df, query_records(awkward_data, new_users_sql))
    assert_same_rows(
        new_users.read_first_dates(spark, str(tmp_path / "output")),
        query_records(awkward_data, first_dates_sql),
    )


def test_late_row_moves_first_date_to_earlier_week(
    spark, tiny_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "LOOSE_FILES", 0)
    schema = pq.read_schema(f"{tiny_data}/feed_actions.parquet")
    (tmp_path / "message_actions.parquet").mkdir()
    for user_id, day in ((1, 29), (2, 8), (3, 8), (1, 2)):
        row = {
            "user_id": user_id,
            "action": "view",
            "event_time": datetime(2022, 1, day),
        }
        write_input_file(tmp_path, "feed_actions", pa.Table.from_pylist([row], schema))
    result_df = new_users.stream_new_users(
        spark, str(tmp_path), output=str(tmp_path / "output"), files_per_batch=1
    )
    assert {row["event_date"].day: row["new_users"] for row in records(result_df)} == {
        2: 1,
        8: 2,
    }
    assert new_users.read_first_dates(spark, str(tmp_path / "output")).count() == 3


class BatchProgressListener(StreamingQueryListener):
    """Collects the progress report of every micro-batch."""

    def __init__(self):
        self.reports = Queue()

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        self.reports.put(event.progress)

    def onQueryTerminated(self, event):
        pass


@contextmanager
def reports_of_batches(spark):
    listener = BatchProgressListener()
    spark.streams.addListener(listener)
    try:
        yield iter(lambda: listener.reports.get(timeout=60), None)
    finally:
        spark.streams.removeListener(listener)


def make_activity_logs(schemas: dict, day_offsets, user_ids) -> dict[str, pa.Table]:
    """Build logs in which each user views a post and messages the next user at noon on each offset from 2022-01-01."""
    rows = [
        {
            "user_id": user_id,
            "receiver_id": user_id + 1,
            "action": "view",
            "age": 20 + user_id % 3 + len(user_ids),
        }
        | {"event_time": datetime(2022, 1, 1, 12) + timedelta(days=offset)}
        for offset in day_offsets
        for user_id in user_ids
    ]
    return {
        name: pa.Table.from_pylist(rows, schema) for name, schema in schemas.items()
    }


@pytest.fixture(scope="module")
def schemas(tiny_data) -> dict:
    return {name: pq.read_schema(f"{tiny_data}/{name}.parquet") for name in LOG_TABLES}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (monitoring.stream_feed_metrics, CLOSED_BUCKETS_SQL),
        (daily_cube.stream_daily_cube, plans.statement("daily_cube_backfill")),
    ],
    ids=["metrics", "cube"],
)
def test_state_is_bounded_and_month_late_rows_are_counted(
    spark, schemas, tmp_path, monkeypatch, job, statement
):
    def write_logs(day_offsets, user_ids) -> None:
        for name, rows in make_activity_logs(schemas, day_offsets, user_ids).items():
            write_input_file(tmp_path, name, rows)

    options = {
        "output": str(tmp_path / "output"),
        "lateness": "2 days",
        "files_per_batch": 1,
    }
    monkeypatch.setattr(change_log, "LOOSE_FILES", 1)
    daily_user_ids = [*range(-3, 70), 2**62]
    for week in range(5):
        write_logs(range(7 * week, 7 * week + 7), daily_user_ids)
    with reports_of_batches(spark) as reports:
        job(spark, str(tmp_path), **options)
        state_sizes = [
            sum(store.numRowsTotal for store in next(reports).stateOperators)
            for _ in range(5)
        ]
    assert state_sizes[0] > 0 and len(set(state_sizes[1:])) == 1
    # Send late rows from existing and new users for days that are evicted, still in state, or at the watermark.
    for user_ids in ([-1, 63, 64, 500, 2**62], [500, 501]):
        write_logs([0, 1, *range(29, 35)], user_ids)
        result_df = job(spark, str(tmp_path), **options)
    assert_same_rows(result_df, query_records(str(tmp_path), statement))


def test_large_backlog_bypasses_state_and_late_rows_are_counted(
    spark, schemas, tmp_path, monkeypatch
):
    def ingest_and_count_state_rows(day_offsets, user_ids) -> int:
        for name, rows in make_activity_logs(schemas, day_offsets, user_ids).items():
            write_input_file(input_dir, name, rows)
        with reports_of_batches(spark) as reports:
            cube_df = daily_cube.stream_daily_cube(
                spark, str(input_dir), output=str(tmp_path)
            )
            report = next(reports)
        assert_same_rows(
            cube_df,
            query_records(str(input_dir), plans.statement("daily_cube_backfill")),
        )
        return sum(store.numRowsTotal for store in report.stateOperators)

    input_dir = tmp_path / "in box"
    monkeypatch.setattr(runner, "LARGE_BACKLOG_ROWS", 200)
    assert ingest_and_count_state_rows(range(4), range(40)) == 0
    assert ingest_and_count_state_rows([0, 3, 4, 4], [1, 2, 40, 500]) > 0
    # Simulate a crash before that batch commits, so it is replayed after a second backlog has advanced past its days.
    for marker in ("1", ".1.crc"):
        (tmp_path / "daily_cube_state" / "progress" / "commits" / marker).unlink(
            missing_ok=marker != "1"
        )
    ingest_and_count_state_rows([3, 4, 5, 5], range(30))


def test_new_users_batch_appends_only_its_own_changes(spark, schemas, tmp_path):
    def ingest_and_list_files(day_offset: int, user_ids) -> set:
        for name, rows in make_activity_logs(schemas, [day_offset], user_ids).items():
            write_input_file(tmp_path, name, rows)
        new_users.stream_new_users(
            spark, str(tmp_path), output=str(tmp_path / "output")
        )
        return set((tmp_path / "output" / "first_dates").glob("*/*.parquet"))

    files_before = ingest_and_list_files(4, range(1_000))
    files_after = ingest_and_list_files(3, [7, 2_000])
    appended_rows = [
        row
        for file in files_after - files_before
        for row in pq.read_table(file).to_pylist()
    ]
    changes = sorted(
        (row["user_id"], row["event_date"].day, row["sign"]) for row in appended_rows
    )
    assert files_before < files_after and changes == [
        (7, 4, 1),
        (7, 5, -1),
        (2_000, 4, 1),
    ]


def test_change_log_handles_replays_and_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "LOOSE_FILES", 2)
    log = change_log.ChangeLog(
        spark, str(tmp_path), "log", "key int, n bigint", {"n": "sum"}
    )
    week = date(2022, 1, 3)
    partition_dir = tmp_path / "log" / "week=2022-01-03"
    changes_df = spark.createDataFrame(
        [(1, 1, week), (None, 10, week)], "key int, n bigint, week date"
    )
    for batch_id in (0, 1, 1, 2):
        log.prepare([week], batch_id)
        log.append(changes_df, batch_id)
    assert len(list(partition_dir.glob("*.parquet"))) == 2
    # Delete the partition's files to simulate a crash while compaction was replacing them.
    for file in partition_dir.glob("*.parquet"):
        file.unlink()
    for batch_id in (2, 3):
        log.prepare([week], batch_id)
        log.append(changes_df, batch_id)
    assert {
        key: row["n"] for key, row in collect_by_key(log.read(), "key").items()
    } == {1: 4, None: 40}


@pytest.mark.parametrize(
    "job",
    [
        monitoring.stream_feed_metrics,
        monitoring.stream_feed_alerts,
        daily_cube.stream_daily_cube,
        new_users.stream_new_users,
        experiment_monitor.stream_ab_monitor,
    ],
)
def test_late_row_touches_only_its_state_keys_and_nearby_partitions(
    spark, tiny_data, tmp_path, job
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for name in LOG_TABLES:
        write_input_file(input_dir, name, pq.read_table(f"{tiny_data}/{name}.parquet"))
    job(spark, str(input_dir), output=str(output_dir))
    # Corrupt the April partitions to detect any access: a read would fail and a rewrite would replace the bad bytes.
    april_files = list(output_dir.glob("**/*=2022-04-*/*.parquet"))
    for file in april_files:
        file.write_bytes(b"corrupt")
    row = {
        "user_id": -1,
        "action": "view",
        "event_time": datetime(2022, 5, 26),
        "exp_group": 1,
    }
    write_input_file(
        input_dir,
        "feed_actions",
        pa.Table.from_pylist(
            [row], pq.read_schema(f"{tiny_data}/feed_actions.parquet")
        ),
    )
    with reports_of_batches(spark) as reports:
        job(spark, str(input_dir), output=str(output_dir))
        report = next(report for report in reports if report.batchId == 1)
    log_files = [
        file
        for name in ("user_bitmaps", "user_days")
        for file in output_dir.glob(f"*/{name}/*-05-*/*.parquet")
    ]
    assert sum(
        row["batch"] == 1
        for file in log_files
        for row in pq.read_table(file).to_pylist()
    ) == bool(log_files)
    # The cube updates two state keys: one for the user and day, and one for that day's attributes.
    assert sum(store.numRowsUpdated for store in report.stateOperators) == 1 + (
        job is daily_cube.stream_daily_cube
    )
    assert all(store.numRowsTotal > 1 for store in report.stateOperators)
    assert all(file.read_bytes() == b"corrupt" for file in april_files)
    assert april_files or job is experiment_monitor.stream_ab_monitor


def test_ab_monitor_reports_cumulative_results_per_day(spark, sample_data, tmp_path):
    result_df = run_with_crash_and_replay(
        spark, experiment_monitor.stream_ab_monitor, sample_data, FEED, tmp_path
    )
    rows_by_day = collect_by_key(result_df, "through_date")
    assert sorted(rows_by_day) == [date(2022, 5, day) for day in range(24, 31)]
    for day, row in rows_by_day.items():
        units = read_feed_units(sample_data, "2022-05-24", day)
        control, test = units[1], units[2]
        ctr = control["likes"].sum() / control["views"].sum()
        t, _, p = textbook.welch(
            *(arm["likes"] - ctr * arm["views"] for arm in (control, test))
        )
        assert_figures(
            row,
            n_control=len(control),
            n_test=len(test),
            ctr_control=ctr,
            t=t,
            p_value=p,
        )


def test_late_rows_withdraw_and_revise_alerts(spark, tiny_data, tmp_path):
    def ingest_and_get_alerts(buckets) -> dict:
        event_times = [
            datetime(2022, 1, 1) + bucket * timedelta(minutes=15) for bucket in buckets
        ]
        rows = [
            {"user_id": 1, "action": "view", "event_time": event_time}
            for event_time in event_times
        ]
        schema = pq.read_schema(f"{tiny_data}/feed_actions.parquet")
        write_input_file(tmp_path, "feed_actions", pa.Table.from_pylist(rows, schema))
        alerts_df = monitoring.stream_feed_alerts(
            spark, str(tmp_path), log_changes=True, output=str(tmp_path / "output")
        )
        return collect_by_key(alerts_df, "metric")

    alerts = ingest_and_get_alerts([*range(8), 9, 9, 9])
    assert set(alerts) == {"users_feed", "views"}
    assert_figures(
        alerts["views"],
        bucket_start=datetime(2022, 1, 1, 2),
        value=0,
        low=1,
        up=1,
        deviation=1,
    )
    assert ingest_and_get_alerts([8]) == {}
    assert_figures(
        ingest_and_get_alerts([10])["views"],
        bucket_start=datetime(2022, 1, 1, 2, 15),
        value=3,
        deviation=2,
    )
    assert_figures(ingest_and_get_alerts([9])["views"], value=4, deviation=3)
    changes_df = spark.read.parquet(
        str(tmp_path / "output" / "feed_alert_changes")
    ).where("metric = 'views'")
    assert to_sorted_pandas(changes_df, "batch")["change"].tolist() == [
        "raised",
        "withdrawn",
        "raised",
        "revised",
    ]


def test_alerts_are_independent_of_week_arrival_order(spark, tiny_data, tmp_path):
    schema = pq.read_schema(f"{tiny_data}/feed_actions.parquet")
    for sunday_evening in ((1, 30, 21), (3, 13, 21), (1, 2, 21), (1, 30, 22)):
        event_times = (
            datetime(2022, *sunday_evening) + bucket * timedelta(minutes=15)
            for bucket in range(12)
        )
        rows = [
            {"user_id": 1, "action": "view", "event_time": event_time}
            for event_time in event_times
        ]
        write_input_file(tmp_path, "feed_actions", pa.Table.from_pylist(rows, schema))
    incremental_alerts, single_batch_alerts = (
        records(
            monitoring.stream_feed_alerts(
                spark, str(tmp_path), output=f"{tmp_path}/by_{n}", files_per_batch=n
            )
        )
        for n in (1, 4)
    )
    assert_same_rows(incremental_alerts, single_batch_alerts)
    assert {datetime(2022, 1, 3), datetime(2022, 3, 13, 21)} <= {
        row["bucket_start"] for row in single_batch_alerts
    }


def test_running_job_ingests_files_as_they_arrive(spark, tiny_data, tmp_path):
    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 300
        while not (
            tmp_path
            / "output"
            / "feed_metrics_state"
            / "progress"
            / "commits"
            / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    schema = pq.read_schema(f"{tiny_data}/feed_actions.parquet")
    (tmp_path / "feed_actions.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        options = {"output": str(tmp_path / "output"), "every": "1 second"}
        job_future = pool.submit(
            monitoring.stream_feed_metrics, spark, str(tmp_path), **options
        )
        try:
            for hour in (0, 1):
                row = {
                    "user_id": 1,
                    "action": "like",
                    "event_time": datetime(2022, 1, 1, hour),
                }
                write_input_file(
                    tmp_path, "feed_actions", pa.Table.from_pylist([row], schema)
                )
                wait_for_batch(hour)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert only(job_future.result()) == {
        "bucket_start": datetime(2022, 1, 1),
        "users_feed": 1,
        "views": 0,
        "likes": 1,
    }
