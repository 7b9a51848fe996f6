"""Ingest source tables and profile their data quality before analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, md5

from metricloom.functions.clock import DateLike
from metricloom.operators.activity import event_date
from metricloom.operators.profiling import profile
from metricloom.operators.reshape import stack
from metricloom.session import resolve_output_folder
from metricloom.sources.delimited import has_quoted_line_breaks, read_delimited
from metricloom.sources.schemas import LOG_TABLES, SCHEMAS
from metricloom.sources.sinks import PartitionedTable
from metricloom.sources.tables import Data, read_log, read_table


def table_profile(
    spark: SparkSession,
    data: Data,
    *,
    tables: Sequence[str] = ("feed_actions", "listings", "ads"),
) -> DataFrame:
    """Profile each column of the raw tables: data type, row count, missing count and exact distinct count."""
    return stack(
        profile(read_table(spark, data, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables
    )


def logs_by_day_load(
    spark: SparkSession,
    data: Data,
    *,
    first: DateLike | None = None,
    last: DateLike | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write both event logs partitioned by day, and return the stored row counts per log and day.

    Date-filtered jobs that use the ``logs_by_day`` folder as their ``data`` read only the partitions they need.
    """
    output = resolve_output_folder(spark, output, "logs")
    log_dfs = []
    for name in LOG_TABLES:
        table = PartitionedTable(
            spark,
            f"{output}/logs_by_day/{name}.parquet",
            f"{SCHEMAS[name]}, event_date date",
        )
        events_df = read_log(spark, data, name, first, last).select("*", event_date())
        table.replace(events_df.hint("rebalance", "event_date"), compact=False)
        log_dfs.append(table.read().select(lit(name).alias("log"), "event_date"))
    return stack(log_dfs).groupBy("log", "event_date").agg(count("*").alias("log_rows"))


def ab_results_csv_ingest(
    spark: SparkSession,
    data: str,
    *,
    output: str | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Load the ';'-separated experiment results at ``data`` into the typed table ``ab_results``, and return it.

    The table is partitioned by source file. Reloading a file overwrites its partition, so loads are idempotent;
    duplicate rows within the files are preserved. A header mismatch fails the whole load. Large files are split across
    tasks unless they contain quoted line breaks. ``multiline`` specifies whether they do; if None, a scan detects it.
    """
    schema = SCHEMAS["ab_results"]
    output_folder = resolve_output_folder(spark, output, "ingest")
    multiline = has_quoted_line_breaks(spark, data) if multiline is None else multiline
    results_df = read_delimited(
        spark, data, schema, exact_header=True, multiline=multiline
    )
    table = PartitionedTable(
        spark,
        f"{output_folder}/ab_results",
        f"{schema}, source_file string",
        "source_file",
    )
    table.replace(
        results_df.withColumn("source_file", md5(col("_metadata.file_path"))),
        compact=False,
    )
    return table.read().drop("source_file")
