"""Cohort retention analysis for game players and app users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, try_divide, weekday, year

from metricloom.functions.clock import DateLike, epoch_to_date_column
from metricloom.operators import retention
from metricloom.operators.contingency import goodness_of_fit
from metricloom.operators.profiling import value_counts
from metricloom.operators.reshape import pivot_to_matrix
from metricloom.operators.retention import Cohorts
from metricloom.plans.inputs import read_app_events
from metricloom.session import resolve_output_folder
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data, read_table


def _read_cohort_inputs(
    spark: SparkSession,
    data: Data,
    cohort_type: str,
    start_date: DateLike | None,
    horizon: int | None,
) -> tuple[DataFrame, DataFrame, Cohorts]:
    registrations = read_table(spark, data, "registrations")
    logins = read_table(spark, data, "logins")
    return (
        registrations,
        logins,
        Cohorts.choose(registrations, cohort_type, start_date, horizon),
    )


def retention_daily(
    spark: SparkSession,
    data: Data,
    *,
    cohort_type: str = "daily",
    start_date: DateLike | None = None,
    horizon: int | None = None,
    rolling: bool = False,
    share: bool = True,
    exclude_zero_period: bool = True,
    matrix: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Compute retention for recent player cohorts (daily for 30 days by default) and write it to ``retention``.

    ``rolling`` counts a player in every period up to their last visit. ``exclude_zero_period`` drops
    period 0 and the latest cohort. ``matrix`` pivots to one row per cohort and one column per period.
    """
    registrations, logins, cohorts = _read_cohort_inputs(
        spark, data, cohort_type, start_date, horizon
    )
    count_retained = retention.rolling_cells if rolling else retention.classic_cells
    retention_df = count_retained(registrations, logins, cohorts)
    if share:
        retention_df = retention.with_retention_share(retention_df)
    if exclude_zero_period:
        retention_df = retention.drop_period_zero_and_latest_cohort(retention_df)
    if matrix:
        periods = range(int(exclude_zero_period), cohorts.horizon + 1)
        retention_df = pivot_to_matrix(
            retention_df,
            ["cohort"],
            "period",
            "share" if share else "users",
            levels=periods,
            prefix="p",
        )
    return overwrite_table(
        retention_df, resolve_output_folder(spark, output, "retention"), "retention"
    )


def retention_weekly_matrix(
    spark: SparkSession,
    data: Data,
    *,
    start_date: DateLike | None = None,
    horizon: int = 15,
    share: bool = False,
) -> DataFrame:
    """Return a retention matrix of player counts (or shares), with one row per cohort and one column per week."""
    registrations, logins, cohorts = _read_cohort_inputs(
        spark, data, "weekly", start_date, horizon
    )
    retention_df = retention.classic_cells(registrations, logins, cohorts)
    retention_df, value_col = (
        (retention.with_retention_share(retention_df), "share")
        if share
        else (retention_df, "users")
    )
    return pivot_to_matrix(
        retention_df,
        ["cohort"],
        "period",
        value_col,
        levels=range(cohorts.horizon + 1),
        prefix="p",
    )


def retention_monthly(
    spark: SparkSession,
    data: Data,
    *,
    start_date: DateLike = "2018-01-01",
    horizon: int = 48,
) -> DataFrame:
    """Compute long-term retention for monthly player cohorts."""
    retention_df = retention.classic_cells(
        *_read_cohort_inputs(spark, data, "monthly", start_date, horizon)
    )
    return retention.drop_period_zero_and_latest_cohort(
        retention.with_retention_share(retention_df)
    )


def retention_rolling(
    spark: SparkSession,
    data: Data,
    *,
    start_date: DateLike = "2020-06-22",
    horizon: int = 30,
) -> DataFrame:
    """Compute rolling retention: the share of each daily cohort active on day k or later."""
    retention_df = retention.rolling_cells(
        *_read_cohort_inputs(spark, data, "daily", start_date, horizon)
    )
    return retention.drop_period_zero_and_latest_cohort(
        retention.with_retention_share(retention_df)
    )


def retention_curve(
    spark: SparkSession,
    data: Data,
    *,
    start_date: DateLike | None = None,
    horizon: int = 1_500,
) -> DataFrame:
    """Compute day-k retention pooled across daily cohorts, among players whose day k is fully observed.

    Includes all players by default. If ``start_date`` is set, earlier registrations are excluded.
    """
    registrations, logins, cohorts = _read_cohort_inputs(
        spark, data, "daily", start_date or date.min, horizon
    )
    return retention.pooled_retention_curve(registrations, logins, cohorts)


def cohort_activity(
    spark: SparkSession,
    data: Data,
    *,
    cohort_type: str = "monthly",
    start_date: DateLike | None = None,
    horizon: int | None = None,
) -> DataFrame:
    """Return visits by recent players, tagged with cohort and elapsed period for downstream analysis."""
    return retention.tag_visits(
        *_read_cohort_inputs(spark, data, cohort_type, start_date, horizon)
    )


def long_lived_player_visits(
    spark: SparkSession,
    data: Data,
    *,
    cohort_type: str = "monthly",
    start_date: DateLike = "2018-01-01",
    first_period: int = 2,
    horizon: int = 48,
) -> DataFrame:
    """Measure player visit frequency from ``first_period`` onward to help detect bots."""
    visits = retention.tag_visits(
        *_read_cohort_inputs(spark, data, cohort_type, start_date, horizon)
    )
    return retention.visits_per_player(visits, first_period)


def registrations_by_year(spark: SparkSession, data: Data) -> DataFrame:
    """Return the count and share of player registrations per year."""
    years = read_table(spark, data, "registrations").select(
        year(epoch_to_date_column("reg_ts")).alias("reg_year")
    )
    return value_counts(years, "reg_year").withColumnRenamed("count", "players")


def registrations_by_weekday(spark: SparkSession, data: Data) -> DataFrame:
    """Count registrations per weekday (Monday is 0) and test goodness of fit against a uniform distribution."""
    weekdays = read_table(spark, data, "registrations").select(
        weekday(epoch_to_date_column("reg_ts")).alias("weekday")
    )
    return (
        goodness_of_fit(weekdays, "weekday", dict.fromkeys(range(7), 1))
        .select(
            posexplode("observed").alias("weekday", "players"), "n", "chi2", "p_value"
        )
        .select(
            "weekday",
            "players",
            try_divide("players", "n").alias("share"),
            "chi2",
            "p_value",
        )
    )


def app_retention_by_source(
    spark: SparkSession, data: Data, *, cohort_type: str = "weekly", horizon: int = 15
) -> DataFrame:
    """Compute retention for paid and organic app users, measured from their first feed or messenger event."""
    events = read_app_events(spark, data)
    cadence = retention.get_cadence(cohort_type)
    return retention.with_retention_share(
        retention.first_seen_cells(events, cadence, horizon, "source"), ["source"]
    )
