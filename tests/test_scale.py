"""Scalability tests: column pruning, predicate pushdown, partition pruning and hot-key skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from metricloom import plans
from metricloom.operators import activity, joins, reshape
from metricloom.operators.activity import union_app_events, user_days
from metricloom.operators.anova import tukey_hsd
from metricloom.operators.arms import Arms
from metricloom.operators.normality import qq_table
from metricloom.operators.ordering import running_totals
from metricloom.operators.ranks import pairwise_rank_statistics, rank_statistics
from metricloom.plans import (
    daily_cube,
    data_quality,
    diagnostics,
    experiments,
    feed_experiments,
    posts,
)
from metricloom.sources.tables import read_table
from tests.support import (
    assert_figures,
    assert_same_rows,
    collect_by_key,
    only,
    get_query_plan,
    records,
    query_records,
)


def largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize(
    ("job", "columns", "pushed"),
    [
        (
            feed_experiments.feed_arm_balance,
            {"user_id", "event_time", "exp_group"},
            "In(exp_group, [0,1,2,3])",
        ),
        (
            experiments.target_welch_test,
            {"experiment", "arm", "metric_value"},
            "EqualTo(experiment,target)",
        ),
    ],
)
def test_job_scans_once_with_column_pruning_and_predicate_pushdown(
    spark, tiny_data, job, columns, pushed
):
    plan = get_query_plan(job(spark, tiny_data))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert pushed in plan


def test_load_days_prunes_partitions_between_requested_dates(
    spark, tiny_data, tmp_path
):
    data_quality.logs_by_day_load(
        spark, tiny_data, first="2022-06-15", output=str(tmp_path)
    )
    for file in tmp_path.glob("logs_by_day/*/event_date=2022-06-1[678]/*.parquet"):
        # Deliberately corrupt these partitions so that the load fails if it reads them.
        file.write_text("not a Parquet file")
    days = [date(2022, 6, 15), date(2022, 6, 19)]
    cube = daily_cube.cube_table(spark, str(tmp_path))
    daily_cube.load_days(str(tmp_path / "logs_by_day"), days, cube)
    backfill_rows = query_records(tiny_data, plans.statement("daily_cube_backfill"))
    assert_same_rows(
        cube.read(), [row for row in backfill_rows if row["event_date"] in days]
    )


def test_tukey_hsd_distributes_arm_pairs_across_partitions(spark):
    pairs_df = tukey_hsd(
        spark.range(1_000).selectExpr("id % 100 AS arm", "double(id % 7) AS x"),
        "arm",
        "x",
    )
    assert largest_task_share(pairs_df) < 0.4


def test_pairwise_rank_statistics_match_per_pair_results(spark, spread_out):
    # Arm 0 has the lowest values and arm 3 the highest, so most range partitions are missing some arms.
    df = spark.range(600).selectExpr(
        "id % 4 AS arm", "double(id % 97 + array(0, 99, 110, 300)[int(id % 4)]) AS x"
    )
    actual = collect_by_key(pairwise_rank_statistics(df, "arm", "x"), "arm_1", "arm_2")
    assert len(actual) == 6
    for pair in ((0, 1), (1, 2), (0, 3)):
        assert_figures(
            actual[pair], **only(rank_statistics(df, Arms("arm", *pair), "x"))
        )


def test_running_totals_distributes_skewed_group_across_partitions(spark, spread_out):
    df = spark.range(20_000).selectExpr(
        "string(id * 0) AS group", "id AS x", "1 AS weight"
    )
    assert largest_task_share(running_totals(df, ["x"], ["weight"], ["group"])) < 0.2


def test_qq_table_explodes_duplicate_values_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(reshape, "RANGE_CHUNK_ROWS", 100)
    assert (
        largest_task_share(
            qq_table(spark.range(9_000).selectExpr("least(id, 3) * 1D AS x"), "x")
        )
        < 0.3
    )


def test_user_days_counts_all_senders_for_hot_receiver(spark, tiny_data):
    messages_df = spark.range(1, 30_001).selectExpr(
        "id % 10000 + 1 AS user_id",
        "0L AS receiver_id",
        "TIMESTAMP '2022-01-01' AS event_time",
    )
    user_days_df = user_days(
        union_app_events(read_table(spark, tiny_data, "feed_actions"), messages_df)
    )
    assert not re.search("collect_|Window|Join", get_query_plan(user_days_df))
    assert_figures(
        only(user_days_df.where("user_id = 0")),
        messages_received=30_000,
        users_received=10_000,
        os=None,
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target bytes per task so that the smallest sample logs span dozens of partitions."""
    monkeypatch.setattr(joins, "STORED_BYTES_PER_TASK", 2**11)


def test_backfill_scales_user_day_partitions_with_input_size(
    spark, tiny_data, small_tasks, tmp_path, monkeypatch
):
    task_shares = []
    original_dimension_cube = daily_cube.dimension_cube

    def spy_dimension_cube(user_days_df):
        task_shares.append(largest_task_share(user_days_df))
        return original_dimension_cube(user_days_df)

    monkeypatch.setattr(daily_cube, "dimension_cube", spy_dimension_cube)
    cube_df = daily_cube.daily_cube_backfill(spark, tiny_data, output=str(tmp_path))
    assert max(task_shares) < 0.1
    assert_same_rows(
        cube_df, query_records(tiny_data, plans.statement("daily_cube_backfill"))
    )


def test_backfill_repartitions_by_input_size_before_aggregating(
    spark, tiny_data, small_tasks, tmp_path, monkeypatch
):
    query_plans = []
    original_dimension_cube = daily_cube.dimension_cube

    def spy_dimension_cube(user_days_df):
        query_plans.append(get_query_plan(user_days_df))
        return original_dimension_cube(user_days_df)

    monkeypatch.setattr(daily_cube, "dimension_cube", spy_dimension_cube)
    daily_cube.daily_cube_backfill(spark, tiny_data, output=str(tmp_path))
    (plan,) = query_plans
    assert re.findall(r"(?s)\) Scan parquet.*?\) (Exchange|\w+Aggregate)", plan) == [
        "Exchange",
        "Exchange",
    ]
    shuffles = re.findall(r"hashpartitioning\(.*, (\d+)\), (\w+)", plan)
    assert shuffles and all(
        int(partitions) > 20 and origin == "REPARTITION_BY_NUM"
        for partitions, origin in shuffles
    )


def test_hot_user_is_aggregated_across_partitions(spark, tiny_data):
    # User 0 sends two messages to each of 5,000 users within one day, and the first 2,000 of them reply.
    messages_df = spark.range(12_000).selectExpr(
        "if(id < 10000, 0, id % 5000 + 1) AS user_id",
        "if(id < 10000, id % 5000 + 1, 0) AS receiver_id",
        "timestamp_seconds(id * 7) AS event_time",
    )
    events_df = union_app_events(
        read_table(spark, tiny_data, "feed_actions").limit(0), messages_df
    )
    for aggregate in (activity.own_tallies, activity.peer_tallies):
        assert largest_task_share(aggregate(events_df, 32).where("user_id = 0")) < 0.25
    hot_user = only(user_days(events_df).where("user_id = 0"))
    assert_figures(
        hot_user,
        messages_sent=10_000,
        users_sent=5_000,
        messages_received=2_000,
        users_received=2_000,
    )


def test_viewed_pairs_are_repartitioned_by_input_size_before_aggregating(
    spark, tiny_data, small_tasks
):
    pairs_df = posts._read_viewed_pairs(spark, tiny_data)
    plan_nodes = re.findall(
        r"\(\d+\) (Exchange|HashAggregate)", get_query_plan(pairs_df)
    )
    assert largest_task_share(pairs_df) < 0.1 and plan_nodes[0] == "Exchange"


@pytest.mark.parametrize(
    "job", [experiments.experiment_scorecard, diagnostics.outlier_bootstrap_mean]
)
def test_recomputed_result_is_unchanged_after_shuffle_output_loss(
    spark, spread_out, tiny_data, job
):
    result_df = job(spark, tiny_data)
    expected = records(result_df)
    # Simulate executor loss with the same call Spark makes when it detects one.
    spark._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        spark.conf.get("spark.executor.id")
    )
    assert_same_rows(result_df, expected)
