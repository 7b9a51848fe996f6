"""Read source tables from Parquet, CSV, the catalog or existing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricloom.functions.clock import DateLike, is_one_of_days, within_days
from metricloom.session import use_utc
from metricloom.sources.delimited import read_delimited
from metricloom.sources.folders import exists
from metricloom.sources.schemas import SCHEMAS

CATALOG_PREFIX = "table:"

Data = str | Mapping[str, str | DataFrame]


def _resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    if folder.endswith(".csv"):
        return folder
    parquet_path, csv_path = (
        f"{folder.rstrip('/')}/{name}.{extension}" for extension in ("parquet", "csv")
    )
    return (
        csv_path
        if not exists(spark, parquet_path) and exists(spark, csv_path)
        else parquet_path
    )


def _get_column_types(
    name: str, also: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Map column names to types for the declared schema, followed by any extra columns in ``also``."""
    column_types = dict(column.split(" ", 1) for column in SCHEMAS[name].split(", "))
    return column_types | {
        column: dtype
        for column, dtype in (also or {}).items()
        if column not in column_types
    }


def _open(
    spark: SparkSession, data: Data, name: str, column_types: Mapping[str, str]
) -> DataFrame:
    use_utc(spark)
    source = (
        data[name]
        if isinstance(data, Mapping)
        else _resolve_table_path(spark, str(data), name)
    )
    if isinstance(source, DataFrame):
        return source
    if source.startswith(CATALOG_PREFIX):
        return spark.table(source.removeprefix(CATALOG_PREFIX))
    schema = ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())
    if source.endswith(".csv"):
        return read_delimited(spark, source, schema)
    return spark.read.schema(schema).parquet(source)


def _cast_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in column_types.items()
        )
    )


def read_table(
    spark: SparkSession, data: Data, name: str, also: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a source table with its declared schema and set the session time zone to UTC.

    ``data`` is a folder containing ``<name>.parquet`` or ``<name>.csv``, or a mapping from table names
    to a Parquet path, a path to semicolon-delimited files ending in '.csv', 'table:<catalog name>' or a
    DataFrame (e.g. one read over JDBC). Single-table jobs also accept the '.csv' path directly.
    ``also`` maps any extra columns to read to their types.
    """
    column_types = _get_column_types(name, also)
    return _cast_to_schema(_open(spark, data, name, column_types), column_types)


def read_log(
    spark: SparkSession,
    data: Data,
    name: str,
    first_day: DateLike | None = None,
    last_day: DateLike | None = None,
) -> DataFrame:
    """Read an event log from ``first_day`` to ``last_day``, inclusive.

    If the log is partitioned by ``event_date`` (the date of ``event_time``), partitions outside the range are pruned.
    This matters because Spark cannot push filters on timestamps without a time zone down to Parquet.
    """
    column_types = _get_column_types(name)
    events = _open(spark, data, name, column_types).where(
        within_days("event_time", first_day, last_day)
    )
    if "event_date" in events.columns:
        events = events.where(within_days("event_date", first_day, last_day))
    return _cast_to_schema(events, column_types)


def read_log_days(
    spark: SparkSession, data: Data, name: str, days: Sequence[date]
) -> DataFrame:
    """Like ``read_log``, but for a list of days. In a partitioned log, the days in between are also pruned."""
    events = _open(spark, data, name, _get_column_types(name))
    for column in {"event_time", "event_date"}.intersection(events.columns):
        events = events.where(is_one_of_days(column, days))
    return read_log(spark, {name: events}, name, min(days), max(days))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so Spark knows its size and needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
