"""Regular time series: calendar spines, zero filling and windows over long series."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    timestamp_seconds,
    unix_date,
)

from metricloom.functions.clock import (
    QUARTER_HOUR_SECONDS,
    DateLike,
    as_date,
    time_bucket_index,
)
from metricloom.functions.numeric import or_zero, relative_change
from metricloom.operators.joins import null_safe_join
from metricloom.session import get_shuffle_parallelism

# Chunk size: the number of consecutive points of one series processed by a task.
STRETCH_POINTS = 4_096


def _steps(bounds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Generate every integer ``_step`` from ``_first`` through ``_last``, exploding the range in chunks."""
    chunk_start = explode(sequence("_first", "_last", lit(STRETCH_POINTS)))
    step = explode(
        sequence("_from", least(col("_from") + (STRETCH_POINTS - 1), "_last"))
    )
    chunks = bounds.filter("_first <= _last").withColumn("_from", chunk_start)
    return chunks.repartition(
        get_shuffle_parallelism(bounds.sparkSession), *by, "_from"
    ).select(*by, step.alias("_step"))


def day_spine(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Generate every date from each group's earliest through its latest."""
    bounds = df.groupBy(*by).agg(
        unix_date(F.min(date_col)).alias("_first"),
        unix_date(F.max(date_col)).alias("_last"),
    )
    return _steps(bounds, by).select(*by, date_from_unix_date("_step").alias(date_col))


def bucket_spine(
    df: DataFrame, *, include_last: bool, seconds: int = QUARTER_HOUR_SECONDS
) -> DataFrame:
    """Generate every ``bucket_start`` in the range of ``df``. The last bucket is optional as it may be incomplete."""
    bucket_idx = time_bucket_index("bucket_start", seconds)
    bounds = df.agg(
        F.min(bucket_idx).alias("_first"),
        (F.max(bucket_idx) - int(not include_last)).alias("_last"),
    )
    return _steps(bounds, ()).select(
        timestamp_seconds(col("_step") * seconds).alias("bucket_start")
    )


def day_range(
    spark: SparkSession, first: DateLike, last: DateLike, name: str = "event_date"
) -> DataFrame:
    """Generate every date from ``first`` through ``last``."""
    days = spark.range(0, (as_date(last) - as_date(first)).days + 1, numPartitions=1)
    return days.select(date_add(lit(as_date(first)), col("id").cast("int")).alias(name))


def bucket_range(
    spark: SparkSession, start: int, end: int, seconds: int = QUARTER_HOUR_SECONDS
) -> DataFrame:
    """Generate every ``bucket_start`` from ``start`` (inclusive) to ``end`` (exclusive), both in epoch seconds."""
    num_partitions = max(0, end - start) // (seconds * STRETCH_POINTS) + 1
    return spark.range(start, end, seconds, num_partitions).select(
        timestamp_seconds("id").alias("bucket_start")
    )


def fill_gaps_with_zero(spine: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join the counts onto the spine and fill missing values with 0."""
    measures = [name for name in counts.columns if name not in spine.columns]
    return null_safe_join(spine, counts, spine.columns, "left").withColumns(
        {name: or_zero(name) for name in measures}
    )


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot the metric columns into (``metric``, ``value``) rows."""
    return df.unpivot(list(keys), list(metrics), "metric", "value")


def apply_chunked_windows(
    series: DataFrame,
    step: Column,
    by: Sequence[str],
    lookback: int,
    lookahead: int,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply windows bounded by ``lookback`` and ``lookahead`` steps, processing each series in parallel chunks.

    Rows near a boundary are replicated to neighbouring chunks, so the result matches an unchunked window.
    ``window_fn`` receives the rows and a window specification ordered by the integer ``step``.
    """

    def get_chunk_index(offset: int) -> Column:
        return floor((col("_step") + offset) / STRETCH_POINTS)

    chunked = series.withColumn("_step", step).withColumn(
        "_stretch",
        explode(sequence(get_chunk_index(-lookahead), get_chunk_index(lookback))),
    )
    windowed = window_fn(
        chunked.repartition(*by, "_stretch"),
        Window.partitionBy(*by, "_stretch").orderBy("_step"),
    )
    return windowed.filter(col("_stretch") == get_chunk_index(0)).drop(
        "_step", "_stretch"
    )


def with_lagged_values(
    series: DataFrame, step: Column, lags: dict[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Add a lagged ``value`` column for each step offset in ``lags``. Unlike ``lag``, this is correct across gaps."""

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                name: F.max("value").over(window.rangeBetween(-k, -k))
                for name, k in lags.items()
            }
        )

    return apply_chunked_windows(
        series, step, by, max(lags.values()), 0, add_lag_columns
    )


def period_changes(
    series: DataFrame,
    date_col: str,
    offsets: Sequence[int] = (1, 7),
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``change_<k>d``, the relative change in a daily ``value`` from ``k`` calendar days earlier."""
    lags = {f"change_{offset}d": offset for offset in offsets}
    lagged = with_lagged_values(series, unix_date(date_col), lags, by)
    return lagged.withColumns({name: relative_change("value", name) for name in lags})


def with_holidays(
    series: DataFrame, calendar: DataFrame, date_col: str = "ds"
) -> DataFrame:
    """Add ``holiday_names``, the sorted holidays of each date, from a (ds, holiday) calendar."""
    holidays = calendar.groupBy(col("ds").alias(date_col)).agg(
        sort_array(collect_set("holiday")).alias("holiday_names")
    )
    return (
        series.join(holidays, date_col, "left")
        .withColumn(
            "holiday_names", coalesce("holiday_names", array().cast("array<string>"))
        )
        .select(*series.columns, "holiday_names")
    )


def with_holdout(
    series: DataFrame, holdout_size: int, date_col: str = "ds", by: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_holdout``, true for the latest ``holdout_size`` rows of each daily series."""
    latest_first = Window.partitionBy(*by).orderBy(desc(date_col))
    return series.withColumn(
        "is_holdout", row_number().over(latest_first) <= holdout_size
    )
