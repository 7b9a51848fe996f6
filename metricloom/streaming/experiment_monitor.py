"""Monitor a running feed A/B test from the stream of feed actions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from metricloom.functions.clock import DateLike, days_between, within_days
from metricloom.functions.tails import t_tail
from metricloom.operators.arms import SIDES, Arms
from metricloom.operators.click_through import ARM, filter_experiment_actions
from metricloom.operators.kpis import merge_count_tables
from metricloom.operators.means import with_t_statistic
from metricloom.operators.reshape import explode_variants, fill_missing_keys
from metricloom.plans.feed_experiments import AB_FIRST, AB_LAST
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.sinks import overwrite_table, read_table_or_empty
from metricloom.streaming.runner import (
    FILES_PER_BATCH,
    StreamSource,
    read_stream,
    run_stream,
)
from metricloom.streaming.state import (
    KeyedTotals,
    WeeklyTable,
    collect_distinct_dates,
    week_start,
)

_ACTIONS = {"views": "view", "likes": "like"}

# Summed per arm, these terms give the test's sufficient statistics. The sums are exact, so updates accumulate no error.
_UNIT_TERMS = {
    "n": "1",
    "likes": "likes",
    "views": "views",
    "likes_squared": "likes * likes",
    "products": "likes * views",
    "views_squared": "views * views",
}
_SUM_COLUMNS = [f"{term}_{side}" for side in SIDES for term in _UNIT_TERMS]
_RESULT_SCHEMA = "through_date date, n_control bigint, n_test bigint, ctr_control double, ctr_test double, t double, p_value double"

# A sum of squared deviations within this relative tolerance is rounding error, so the variance is treated as zero.
_ROUNDOFF_TOLERANCE = 1e-13


def _compute_sum_deltas(
    user_totals: DataFrame, arms: Arms, days: Sequence[date]
) -> DataFrame:
    """Compute the deltas to each day's sums from the users' cumulative counts before and after a batch."""
    columns_by_day = {
        str(day): {name: f"{name}_{day_index}" for name in _ACTIONS}
        for day_index, day in enumerate(days)
    }
    units = explode_variants(user_totals, "through_date", columns_by_day).filter(
        "views > 0"
    )
    aggs = (
        F.sum(arms.only(side, expr(f"CAST(sign AS decimal(38)) * {term_expr}"))).alias(
            f"{term}_{side}"
        )
        for side in SIDES
        for term, term_expr in _UNIT_TERMS.items()
    )
    return units.groupBy(
        col("through_date").cast("date"), week_start("through_date").alias("week")
    ).agg(*aggs)


def _run_cumulative_tests(sums: DataFrame, days: Sequence[date]) -> DataFrame:
    """Run Welch's t-test on linearized likes (likes - control CTR * views) from each day's cumulative sums."""
    stats_df = fill_missing_keys(sums, "through_date", days).withColumns(
        {name: col(name).cast("double") for name in _SUM_COLUMNS}
    )
    stats_df = stats_df.fillna(0).withColumns(
        {f"ctr_{side}": try_divide(f"likes_{side}", f"views_{side}") for side in SIDES}
    )
    control_ctr, moments = col("ctr_control"), {}
    for side in SIDES:
        n, likes, views, likes_squared, products, views_squared = (
            col(f"{term}_{side}") for term in _UNIT_TERMS
        )
        mean = try_divide(likes - control_ctr * views, n)
        sum_squares = likes_squared + control_ctr * control_ctr * views_squared
        sum_sq_dev = sum_squares - 2 * control_ctr * products - n * mean * mean
        variance = when(
            n > 1,
            when(sum_sq_dev <= _ROUNDOFF_TOLERANCE * sum_squares, 0.0).otherwise(
                sum_sq_dev / (n - 1)
            ),
        )
        moments |= {
            f"n_{side}": n.cast("long"),
            f"mean_{side}": mean,
            f"var_{side}": variance,
        }
    results = with_t_statistic(stats_df.withColumns(moments)).withColumn(
        "p_value", t_tail("t", "df")
    )
    return results.select(
        "through_date", "n_control", "n_test", "ctr_control", "ctr_test", "t", "p_value"
    )


def stream_ab_monitor(
    spark: SparkSession,
    data: StreamSource,
    *,
    control: int = 1,
    test: int = 2,
    first: DateLike = AB_FIRST,
    last: DateLike = AB_LAST,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``ab_monitor``: CTR and the linearized-likes t-test, cumulative through each day of the experiment.

    The p-values are not adjusted for repeated daily testing (peeking).
    """
    output = resolve_output_folder(spark, output, "ab_monitor")
    days = days_between(first, last)
    state_path = f"{output}/ab_monitor_state"
    count_columns = {
        f"{name}_{day_index}": (
            (col("action") == action) & within_days("event_time", None, day)
        ).cast("int")
        for name, action in _ACTIONS.items()
        for day_index, day in enumerate(days)
    }
    user_totals = KeyedTotals(keys=(ARM, "user_id"), sums=list(count_columns))
    sums_table = WeeklyTable(
        spark,
        f"{state_path}/sums",
        ", ".join(
            ["through_date date", *(f"{name} decimal(38)" for name in _SUM_COLUMNS)]
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas = materialize(
            _compute_sum_deltas(
                user_totals.before_and_after(batch_df), Arms(ARM, control, test), days
            )
        )
        if weeks := collect_distinct_dates(deltas, "week"):
            sums_table.revise(
                weeks,
                lambda existing: merge_count_tables(
                    [existing, deltas], ["week", "through_date"]
                ),
                state_path,
                batch_id,
            )
        if weeks or batch_id == 0:
            overwrite_table(
                _run_cumulative_tests(sums_table.read(), days), output, "ab_monitor"
            )

    feed = read_stream(spark, data, "feed_actions", files_per_batch).filter(
        within_days("event_time", first, last)
    )
    increments = (
        filter_experiment_actions(feed, (control, test))
        .withColumns(count_columns)
        .select(*user_totals.keys, *user_totals.sums)
    )
    run_stream(user_totals.follow(increments), process_batch, state_path, every)
    return read_table_or_empty(spark, output, "ab_monitor", _RESULT_SCHEMA)
