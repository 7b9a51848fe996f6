"""Aggregate feed and messenger logs into daily user activity, then roll that up into the daily cube."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    grouping,
    hour,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)

from metricloom.functions.numeric import or_zero
from metricloom.operators.joins import estimate_shuffle_partitions
from metricloom.operators.reshape import stack

ATTRIBUTES = ("gender", "age", "os")
MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

CUBE_SCHEMA = "event_date date, dimension string, dimension_value string, " + ", ".join(
    f"{measure} bigint" for measure in MEASURES
)

_PARTITION_KEYS = ("event_date", "user_id", "part")


def event_date() -> Column:
    """Return the date of ``event_time``."""
    return to_date("event_time").alias("event_date")


def action_counts() -> list[Column]:
    """Return aggregate expressions that count ``views`` and ``likes`` in feed rows."""
    return [
        count_if(col("action") == "view").alias("views"),
        count_if(col("action") == "like").alias("likes"),
    ]


def union_app_events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union the feed and message logs, batch or streaming, flagging the source with ``is_message``."""
    return stack(
        [
            feed.withColumn("is_message", lit(False)),
            messages.withColumn("is_message", lit(True)),
        ]
    )


def _repartition_with_salt(df: DataFrame, salt: Column, tasks: int) -> DataFrame:
    """Repartition into ``tasks`` partitions by date, user and ``salt`` to reduce skew from very active users.

    Grouping by ``_PARTITION_KEYS`` then needs no further shuffle, so a task holds only its own partition's groups.
    """
    return df.withColumn("part", salt).repartition(tasks, *_PARTITION_KEYS)


def own_tallies(events: DataFrame, tasks: int) -> DataFrame:
    """Aggregate ``union_app_events`` into action counts and minimum attribute values per user and day, salted by hour.

    ``os`` stays a grouping key because ``min`` on a string column would make Spark sort the raw rows.
    """
    salted = _repartition_with_salt(
        events.withColumn("event_date", event_date()), hour("event_time"), tasks
    )
    return salted.groupBy(*_PARTITION_KEYS, "os").agg(
        F.min("gender").alias("gender"),
        F.min("age").alias("age"),
        *action_counts(),
        count_if("is_message").alias("messages_sent"),
    )


def peer_tallies(events: DataFrame, tasks: int) -> DataFrame:
    """Count distinct peers and received messages per user and day in ``union_app_events``.

    Rows are salted by peer, so each peer contributes to only one partial count.
    """
    bidirectional_edges = events.filter("receiver_id IS NOT NULL").select(
        event_date(),
        expr(
            "stack(2, user_id, receiver_id, true, receiver_id, user_id, false) AS (user_id, peer, is_sender)"
        ),
    )
    salted = _repartition_with_salt(
        bidirectional_edges, pmod(xxhash64("peer"), lit(tasks)), tasks
    )
    contacts = salted.groupBy(*_PARTITION_KEYS, "peer").agg(
        expr("bool_or(is_sender) AS has_sent"),
        expr("count_if(NOT is_sender) AS received"),
    )
    return contacts.groupBy(*_PARTITION_KEYS).agg(
        count_if("has_sent").alias("users_sent"),
        count_if(col("received") > 0).alias("users_received"),
        F.sum("received").alias("messages_received"),
    )


def combine_user_days(
    activity_counts: DataFrame, peer_counts: DataFrame, tasks: int
) -> DataFrame:
    """Sort and merge the partial ``own_tallies`` and ``peer_tallies`` into ``user_days``, using ``tasks`` partitions."""
    attribute_aggs = (F.min(name).alias(name) for name in ATTRIBUTES)
    return (
        stack(
            partial_counts.drop("part")
            for partial_counts in (activity_counts, peer_counts)
        )
        .repartition(tasks, "user_id", "event_date")
        .groupBy("user_id", "event_date")
        .agg(*attribute_aggs, *(or_zero(F.sum(name)).alias(name) for name in MEASURES))
        .select("event_date", "user_id", *ATTRIBUTES, *MEASURES)
    )


def user_days(events: DataFrame, *, both_products_only: bool = False) -> DataFrame:
    """Return one row per day and active user or message recipient, with the six measures and the user's attributes.

    ``both_products_only`` keeps only users with both feed activity (views or likes) and messages that day.
    """
    tasks = estimate_shuffle_partitions(events)
    days = combine_user_days(
        own_tallies(events, tasks), peer_tallies(events, tasks), tasks
    )
    return (
        days.filter("views + likes > 0 AND messages_sent + messages_received > 0")
        if both_products_only
        else days
    )


def dimension_cube(
    days: DataFrame,
    dimensions: Sequence[str] = ATTRIBUTES,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Sum the measures per date and value of each dimension, in long format and with a single shuffle."""
    dimension = coalesce(*(when(grouping(name) == 0, name) for name in dimensions))
    value = coalesce(*(col(name).cast("string") for name in dimensions))
    return (
        days.groupingSets(
            [["event_date", name] for name in dimensions], "event_date", *dimensions
        )
        .agg(
            dimension.alias("dimension"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .select("event_date", "dimension", value.alias("dimension_value"), *measures)
    )
