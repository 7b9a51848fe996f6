"""Sessionize an event log without sorting each user's raw events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, lit, pmod, unix_micros

from metricloom.operators.activity import event_date

SESSION_GAP_SECONDS = 1_800

_MICROS_PER_SECOND = 1_000_000


def aggregate_event_spans(
    events: DataFrame, keys: Sequence[str], gap_seconds: float = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the ``first`` and ``last`` event time per key, ``event_date`` and gap-length time bucket.

    Events in one bucket always share a session, so hot keys such as bots reduce to one row per bucket.
    """
    if gap_seconds < 0:
        raise ValueError("The gap that ends a session cannot be negative.")
    micros = unix_micros("event_time")
    bucket_start = micros - pmod(micros, lit(int(gap_seconds * _MICROS_PER_SECOND) + 1))
    span_bounds = F.min("event_time").alias("first"), F.max("event_time").alias("last")
    return (
        events.groupBy(*keys, event_date(), bucket_start.alias("_stretch"))
        .agg(*span_bounds)
        .drop("_stretch")
    )


def sessions(
    event_spans: DataFrame,
    keys: Sequence[str],
    gap_seconds: float = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Merge ``aggregate_event_spans`` rows into sessions (``start``, ``seconds``), split at gaps over ``gap_seconds``."""
    window = Window.partitionBy(*keys).orderBy("first")
    idle_micros = unix_micros("first") - unix_micros(lag("last").over(window))
    flagged = event_spans.withColumn(
        "_is_break", idle_micros > int(gap_seconds * _MICROS_PER_SECOND)
    )
    duration = (
        unix_micros(F.max("last")) - unix_micros(F.min("first"))
    ) / _MICROS_PER_SECOND
    by_session = flagged.withColumn(
        "_session", count_if("_is_break").over(window)
    ).groupBy(*keys, "_session")
    return by_session.agg(
        F.min("first").alias("start"), duration.alias("seconds")
    ).drop("_session")
