"""Daily cube load: user activity in both products, aggregated by gender, age and operating system."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from metricloom.functions.clock import DateLike, as_date, within_days
from metricloom.operators.activity import (
    CUBE_SCHEMA,
    union_app_events,
    dimension_cube,
    event_date,
    user_days,
)
from metricloom.operators.joins import collect_at_most
from metricloom.plans.inputs import RUN_DATE, read_app_events
from metricloom.session import resolve_output_folder
from metricloom.sources.schemas import LOG_TABLES
from metricloom.sources.sinks import MAX_DAYS, PartitionedTable, read_table_or_empty
from metricloom.sources.tables import Data, literal_table, read_log_days

# Audit table with one row per completed load of a day: the source row count at load time and the load number.
_LEDGER = "daily_cube_ledger"
_LEDGER_SCHEMA = "event_date date, log_rows bigint, load int"


def user_activity_daily(
    spark: SparkSession, data: Data, *, both_products_only: bool = False
) -> DataFrame:
    """Aggregate feed and messenger activity per user and day, as the base table for the cube and user analyses."""
    return user_days(
        read_app_events(spark, data), both_products_only=both_products_only
    )


def cube_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the date-partitioned cube table in a job's output folder."""
    return PartitionedTable(spark, f"{output}/daily_cube", CUBE_SCHEMA)


def load_days(data: Data, days: Sequence[date], cube: PartitionedTable) -> None:
    """Overwrite the cube partitions for ``days``. If the logs are partitioned by day, only those days are read."""
    events_df = union_app_events(
        *(read_log_days(cube.spark, data, name, days) for name in LOG_TABLES)
    )
    cube.replace_days(days, dimension_cube(user_days(events_df)))


def daily_cube_load(
    spark: SparkSession,
    data: Data,
    *,
    run_date: DateLike = RUN_DATE,
    output: str | None = None,
    catalog_name: str | None = None,
) -> DataFrame:
    """Load the day before ``run_date`` into the table ``daily_cube``, and return that table.

    Only that day's partition is overwritten, so retries are idempotent. Pass ``catalog_name`` to publish the table.
    """
    cube = cube_table(spark, resolve_output_folder(spark, output, "daily_cube"))
    load_days(data, [as_date(run_date) - timedelta(days=1)], cube)
    if catalog_name:
        cube.publish(catalog_name)
    return cube.read()


def daily_cube_backfill(
    spark: SparkSession,
    data: Data,
    *,
    first: DateLike | None = None,
    last: DateLike | None = None,
    output: str | None = None,
    days_per_step: int = 120,
    max_steps: int | None = None,
    reload: bool = False,
) -> DataFrame:
    """Backfill the table ``daily_cube`` for a date range (all dates by default), and return it.

    An audit table records each day's source row count at load time. Only days that are missing from it, or whose
    count has changed, are loaded, so an interrupted run resumes after its last completed batch. ``max_steps`` limits
    the batches per run, leaving the rest for the next run. ``reload`` forces a reload of every day in the range.
    """
    output = resolve_output_folder(spark, output, "daily_cube")
    cube = cube_table(spark, output)
    audit_df = read_table_or_empty(spark, output, _LEDGER, _LEDGER_SCHEMA).filter(
        within_days("event_date", first, last)
    )
    latest_loads_df = audit_df.groupBy("event_date").agg(
        expr("max_by(log_rows, load) AS loaded"), F.max("load").alias("loads")
    )
    source_counts_df = (
        read_app_events(spark, data, first, last)
        .groupBy(event_date())
        .agg(count("*").alias("log_rows"))
    )
    status_df = source_counts_df.join(latest_loads_df, "event_date", "full").fillna(0)
    stale_df = status_df.filter(lit(reload) | expr("log_rows != loaded")).selectExpr(
        "event_date", "log_rows", "loads + 1"
    )
    pending_loads = sorted(collect_at_most(stale_df, MAX_DAYS, "days to load"))
    for start in range(0, len(pending_loads), days_per_step)[:max_steps]:
        batch = pending_loads[start : start + days_per_step]
        load_days(data, [row.event_date for row in batch], cube)
        literal_table(spark, batch, _LEDGER_SCHEMA).coalesce(1).write.parquet(
            f"{output}/{_LEDGER}", mode="append"
        )
    return cube.read()
