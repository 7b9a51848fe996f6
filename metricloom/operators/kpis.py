"""Daily KPIs for the feed, the messenger and the whole app."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    create_map,
    date_add,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    sort_array,
    struct,
    to_date,
    try_divide,
    when,
)

from metricloom.functions.numeric import or_zero
from metricloom.functions.text import format_percent, format_value
from metricloom.operators.activity import action_counts, event_date
from metricloom.operators.reshape import stack
from metricloom.operators.series import (
    day_spine,
    period_changes,
    unpivot_metrics,
    fill_gaps_with_zero,
)
from metricloom.session import materialize

PLATFORMS = {"users_ios": "iOS", "users_android": "Android"}
SOURCES = {"new_users_ads": "ads", "new_users_organic": "organic"}
AUDIENCE_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}

# HyperLogLog sketches with 2^15 registers take 16 kB per day and have a standard error of 0.6%.
_SKETCH_BITS = 15


def _count_users(
    df: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column],
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Count the distinct users with a row matching each condition, and sum the ``totals`` aggregates.

    One flag per user and condition allows a single pass, whereas each ``count_distinct`` would duplicate the rows.
    """
    flags = (bool_or(condition).alias(name) for name, condition in conditions.items())
    per_user = df.groupBy(*keys, "user_id").agg(*flags, *totals)
    metric_cols = per_user.columns[len(keys) + 1 :]
    return per_user.groupBy(*keys).agg(
        *(or_zero(F.sum(col(name).cast("long"))).alias(name) for name in metric_cols)
    )


def feed_counts(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``users_feed``, ``views`` and ``likes`` per key, such as a day or a time bucket."""
    return _count_users(feed, keys, {"users_feed": lit(True)}, action_counts())


def app_counts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count users (total, by product, by platform), views, likes and messages per key from ``union_app_events``."""
    is_message = col("is_message")
    conditions = {
        "users": lit(True),
        "users_feed": ~is_message,
        "users_msg": is_message,
    }
    conditions |= {name: col("os") == platform for name, platform in PLATFORMS.items()}
    return _count_users(
        events, keys, conditions, [*action_counts(), count_if(is_message).alias("msgs")]
    )


def post_counts(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the distinct ``posts`` with activity per key."""
    return feed.groupBy(*keys).agg(count_distinct("post_id").alias("posts"))


def first_dates(
    events: DataFrame, keys: Sequence[str] = ("user_id", "source")
) -> DataFrame:
    """Return the ``event_date`` on which each key was first seen."""
    return events.groupBy(*keys).agg(to_date(F.min("event_time")).alias("event_date"))


def new_users_by_source(first_seen: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total, paid and organic new users per day, based on when each (user, source) pair was first seen."""
    conditions = {"new_users": lit(True)} | {
        name: col("source") == source for name, source in SOURCES.items()
    }
    return _count_users(first_seen, [*by, "event_date"], conditions)


def merge_count_tables(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge count tables on ``keys``. A key missing from a table is kept, with 0 for that table's counts."""
    stacked = stack(tables)
    count_cols = [name for name in stacked.columns if name not in keys]
    return stacked.groupBy(*keys).agg(
        *(or_zero(F.sum(name)).alias(name) for name in count_cols)
    )


def feed_ratios() -> dict[str, Column]:
    """Return expressions for click-through rate (in percent) and likes per user."""
    return {
        "ctr": try_divide(100 * col("likes"), "views"),
        "lpu": try_divide("likes", "users_feed"),
    }


def app_ratios() -> dict[str, Column]:
    """Return expressions for the feed ratios, messages per sender and total app events."""
    return feed_ratios() | {
        "mpu": try_divide("msgs", "users_msg"),
        "events_app": col("views") + col("likes") + col("msgs"),
    }


def build_report_rows(
    daily: DataFrame, report_date: Column, titles: Mapping[str, str]
) -> DataFrame:
    """Build one row per metric in ``titles`` with its ``report_date`` value, 1- and 7-day changes and report line."""
    series = unpivot_metrics(daily, ["event_date"], list(titles)).withColumn(
        "value", col("value").cast("double")
    )
    title = create_map(*(lit(text) for pair in titles.items() for text in pair))[
        col("metric")
    ]
    line = format_string(
        "%s: %s (%s on the day, %s on the week)",
        title,
        format_value("value"),
        format_percent("change_1d", signed=True),
        format_percent("change_7d", signed=True),
    )
    return (
        period_changes(series, "event_date", by=["metric"])
        .filter(col("event_date") == report_date)
        .select(
            col("event_date").alias("report_date"),
            "metric",
            "value",
            "change_1d",
            "change_7d",
        )
        .withColumn("line", line)
    )


def build_report_message(
    report_rows: DataFrame, heading: str, metrics: Sequence[str]
) -> DataFrame:
    """Build the ``message`` for each report date: a heading followed by the lines in ``metrics`` order."""
    position = array_position(array(*map(lit, metrics)), col("metric"))
    lines = sort_array(collect_list(struct(position, "line")))["line"]
    first_line = concat(lit(f"{heading} for "), col("report_date").cast("string"))
    return report_rows.groupBy("report_date").agg(
        concat_ws("\n", first_line, lines).alias("message")
    )


def approximate_audience(
    events: DataFrame, windows: Mapping[str, int] = AUDIENCE_WINDOWS
) -> DataFrame:
    """Estimate distinct users over trailing N-day windows for every day in the events' date range.

    Events are scanned once to build a HyperLogLog sketch per day; each window is a union of those sketches.
    """
    sketch = hll_sketch_agg("user_id", _SKETCH_BITS)
    sketches = materialize(events.groupBy(event_date()).agg(sketch.alias("sketch")))
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        ).alias(name)
        for name, days in windows.items()
    )
    audience = (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(windows.values()) - 1)))
        )
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(*estimates)
    )
    return fill_gaps_with_zero(day_spine(sketches, "event_date"), audience)
