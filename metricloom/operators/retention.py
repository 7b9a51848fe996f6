"""Cohort retention from registrations (uid, reg_ts) and logins (uid, auth_ts), both in epoch seconds.

A cohort is the calendar day, week or month of registration. Periods measure elapsed time since
registration, so a login the next morning can still fall in period 0, and a monthly period is always 31 days.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    explode,
    first,
    floor,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    try_subtract,
    unix_date,
    unix_micros,
    when,
)

from metricloom.functions.clock import (
    DAY_SECONDS,
    DateLike,
    epoch_to_date_column,
    epoch_seconds,
)
from metricloom.functions.numeric import ColumnLike, as_column
from metricloom.operators.joins import join_group_summary, skew_join
from metricloom.session import materialize


@dataclass(frozen=True)
class Cadence:
    """Retention granularity: period length, cohort calendar unit and default horizon in periods."""

    days: int
    calendar_unit: str | None
    usual_horizon: int
    ticks_per_day: int = DAY_SECONDS

    @property
    def length(self) -> int:
        """Period length in the unit of the timestamp columns."""
        return self.days * self.ticks_per_day

    def cohort(self, registration_ts: ColumnLike = "reg_ts") -> Column:
        """Return the cohort start date for a registration timestamp."""
        day = epoch_to_date_column(registration_ts, self.ticks_per_day)
        return trunc(day, self.calendar_unit) if self.calendar_unit else day

    def period(self, visit_ts: ColumnLike) -> Column:
        """Return the number of whole periods from ``reg_ts`` to a visit, negative if the visit is earlier."""
        return floor(try_subtract(as_column(visit_ts), "reg_ts") / self.length)


CADENCES = {
    "daily": Cadence(1, None, 30),
    "weekly": Cadence(7, "week", 15),
    "monthly": Cadence(31, "month", 12),
}


def get_cadence(cohort_type: str) -> Cadence:
    """Return the cadence for 'daily', 'weekly' or 'monthly' cohorts."""
    if cohort_type not in CADENCES:
        raise ValueError(
            f"cohort_type must be one of {tuple(CADENCES)}, not {cohort_type!r}"
        )
    return CADENCES[cohort_type]


@dataclass(frozen=True)
class Cohorts:
    """Cohort selection: players registered at or after ``start``, tracked through period ``horizon``."""

    cadence: Cadence
    start: int
    horizon: int

    @classmethod
    def choose(
        cls,
        registrations: DataFrame,
        cohort_type: str = "daily",
        start_date: DateLike | None = None,
        horizon: int | None = None,
    ) -> "Cohorts":
        """Select cohorts from ``start_date``, defaulting to the cohort one horizon before the latest registration."""
        cadence = get_cadence(cohort_type)
        horizon = horizon or cadence.usual_horizon
        if start_date is None:
            first_cohort = cadence.cohort(F.max("reg_ts") - horizon * cadence.length)
            start_day = registrations.agg(unix_date(first_cohort)).first()[0]
            return cls(cadence, (start_day or 0) * DAY_SECONDS, horizon)
        return cls(cadence, epoch_seconds(start_date), horizon)

    def players(self, registrations: DataFrame) -> DataFrame:
        """Filter to registrations at or after ``start`` and add their ``cohort``."""
        return registrations.filter(col("reg_ts") >= self.start).withColumn(
            "cohort", self.cadence.cohort()
        )

    def logins(self, logins: DataFrame) -> DataFrame:
        """Filter to logins at or after ``start``."""
        return logins.filter(col("auth_ts") >= self.start).select("uid", "auth_ts")


def tag_visits(
    registrations: DataFrame, logins: DataFrame, cohorts: Cohorts
) -> DataFrame:
    """Return one row per login within the horizon, with its ``uid``, ``cohort`` and ``period``."""
    period = cohorts.cadence.period("auth_ts")
    return (
        skew_join(cohorts.logins(logins), cohorts.players(registrations), "uid")
        .filter(period.between(0, cohorts.horizon))
        .select("uid", "cohort", period.cast("int").alias("period"))
    )


def _visit_spans(visits: DataFrame, cadence: Cadence, keys: Sequence[str]) -> DataFrame:
    """Return the ``earliest`` and ``latest`` visit per key and period-length time bucket.

    A bucket contains at most one period boundary for any player, so these two visits identify every active
    period. Pre-aggregating reduces hot keys such as bots to one row per bucket before any join or window.
    """
    time_bucket = floor(col("auth_ts") / cadence.length).alias("_stretch")
    spans = visits.groupBy(*keys, time_bucket).agg(
        F.min("auth_ts").alias("earliest"), F.max("auth_ts").alias("latest")
    )
    return spans.drop("_stretch")


def _count_visitors(
    spans: DataFrame, cadence: Cadence, horizon: int, by: Sequence[str]
) -> DataFrame:
    return (
        spans.withColumn(
            "period",
            explode(array(cadence.period("earliest"), cadence.period("latest"))),
        )
        .filter(col("period").between(0, horizon))
        .groupBy(*by, "cohort", col("period").cast("int").alias("period"))
        .agg(count_distinct("uid").alias("users"))
    )


def classic_cells(
    registrations: DataFrame,
    logins: DataFrame,
    cohorts: Cohorts,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count active ``users`` per cohort and period. ``by`` lists extra grouping columns from the registrations."""
    spans = _visit_spans(cohorts.logins(logins), cohorts.cadence, ["uid"])
    return _count_visitors(
        spans.join(cohorts.players(registrations), "uid"),
        cohorts.cadence,
        cohorts.horizon,
        by,
    )


def rolling_cells(
    registrations: DataFrame,
    logins: DataFrame,
    cohorts: Cohorts,
    by: Sequence[str] = (),
    *,
    drop_beyond: bool = False,
) -> DataFrame:
    """Count the ``users`` in each cohort who were last seen in or after each period (rolling retention).

    Players last seen after the horizon count in every period, or are excluded if ``drop_beyond`` is set.
    """
    last_visits = (
        cohorts.logins(logins).groupBy("uid").agg(F.max("auth_ts").alias("latest"))
    )
    last_period = cohorts.cadence.period("latest")
    return (
        last_visits.join(cohorts.players(registrations), "uid")
        .filter(
            last_period.between(0, cohorts.horizon) if drop_beyond else last_period >= 0
        )
        .groupBy(
            *by,
            "cohort",
            least(last_period, lit(cohorts.horizon)).cast("int").alias("last"),
        )
        .count()
        .withColumn("period", explode(sequence(lit(0), "last")))
        .groupBy(*by, "cohort", "period")
        .agg(F.sum("count").alias("users"))
    )


def pooled_retention_curve(
    registrations: DataFrame, logins: DataFrame, cohorts: Cohorts
) -> DataFrame:
    """Return the ``eligible`` players, the active ``users`` among them and the retention ``share`` per period.

    A player is eligible only for periods that had ended by the latest login in the data, so recent cohorts
    do not bias later periods downward.
    """
    cadence = cohorts.cadence
    visits = cohorts.logins(logins)
    last_complete_period = least(cadence.period("_end") - 1, lit(cohorts.horizon)).cast(
        "int"
    )
    players = (
        join_group_summary(
            cohorts.players(registrations), visits.agg(F.max("auth_ts").alias("_end"))
        )
        .filter(cadence.period("_end") > 0)
        .withColumn("_last", last_complete_period)
    )
    eligible = (
        players.groupBy("_last")
        .count()
        .select(explode(sequence(lit(0), "_last")).alias("period"), "count")
        .groupBy("period")
        .agg(F.sum("count").alias("eligible"))
    )
    spans = _visit_spans(visits, cadence, ["uid"]).join(players, "uid")
    cells = _count_visitors(spans, cadence, cohorts.horizon, ["_last"])
    retained = (
        cells.filter("period <= _last")
        .groupBy("period")
        .agg(F.sum("users").alias("users"))
    )
    return (
        eligible.join(retained, "period", "left")
        .fillna(0)
        .withColumn("share", try_divide("users", "eligible"))
    )


def first_seen_cells(
    events: DataFrame, cadence: Cadence, horizon: int, attribute: str
) -> DataFrame:
    """Compute classic retention from events (user_id, event_time), treating a user's first event as registration.

    Results are segmented by that event's ``attribute``. Timestamp ties resolve to the smallest non-null value.
    """
    cadence = replace(cadence, ticks_per_day=DAY_SECONDS * 1_000_000)
    visits = events.select(
        col("user_id").alias("uid"),
        unix_micros("event_time").alias("auth_ts"),
        attribute,
    )
    user_window = (
        Window.partitionBy("uid")
        .orderBy("earliest", asc_nulls_last(attribute))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spans = _visit_spans(visits, cadence, ["uid", attribute]).withColumns(
        {
            "reg_ts": first("earliest").over(user_window),
            attribute: first(attribute).over(user_window),
        }
    )
    return _count_visitors(
        spans.withColumn("cohort", cadence.cohort()), cadence, horizon, [attribute]
    )


def with_retention_share(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share``: each cell's user count divided by its cohort's user count in period 0."""
    cohort_size = F.max(when(col("period") == 0, col("users"))).over(
        Window.partitionBy(*by, "cohort")
    )
    return cells.withColumn("share", try_divide("users", cohort_size))


def drop_period_zero_and_latest_cohort(
    cells: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Drop period 0, where retention is always 100%, and the latest cohort, which has had no time to return."""
    cells = materialize(cells)
    latest_cohorts = cells.groupBy(*by).agg(F.max("cohort").alias("_newest"))
    return (
        join_group_summary(cells, latest_cohorts, by)
        .filter("period > 0 AND cohort < _newest")
        .drop("_newest")
    )


def visits_per_player(visits: DataFrame, first_period: int) -> DataFrame:
    """Count ``players`` by cohort and number of ``visits`` from ``first_period`` onward."""
    return (
        visits.filter(col("period") >= first_period)
        .groupBy("uid", "cohort")
        .agg(count("*").alias("visits"))
        .groupBy("cohort", "visits")
        .agg(count("*").alias("players"))
    )
