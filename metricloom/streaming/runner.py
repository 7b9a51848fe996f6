"""Read the logs as file streams and pass their micro-batches to a job."""

import re
from collections.abc import Callable, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, to_date, when

from metricloom.operators.activity import union_app_events
from metricloom.session import settings_for_a_while, use_utc
from metricloom.sources.schemas import LOG_TABLES, SCHEMAS
from metricloom.sources.sinks import read_table_or_empty
from metricloom.sources.tables import literal_table

StreamSource = str | Mapping[str, str]

# Maximum number of files per log in one batch when processing a backlog.
FILES_PER_BATCH = 10_000

# Watermark delay for keys in the state store. This trades memory for speed and does not affect results.
LATENESS = "3 days"

# A backlog with more rows than this is too large to go through the state store. This does not affect results either.
LARGE_BACKLOG_ROWS = 250_000

# Evict keys only when the next rows arrive, and keep an idle log from holding back the watermark.
_STREAM_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.multipleWatermarkPolicy": "max",
}


def _resolve_source_folder(data: StreamSource, name: str) -> str:
    return (
        data[name]
        if isinstance(data, Mapping)
        else f"{data.rstrip('/')}/{name}.parquet"
    )


def read_stream(
    spark: SparkSession,
    data: StreamSource,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a source table as a file stream with its declared schema."""
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(_resolve_source_folder(data, name), recursiveFileLookup=True)


def read_app_stream(
    spark: SparkSession, data: StreamSource, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Union the feed and messenger logs into one stream so that they share a checkpoint."""
    return union_app_events(
        *(read_stream(spark, data, name, files_per_batch) for name in LOG_TABLES)
    )


def get_last_backlog_day(
    spark: SparkSession, data: StreamSource, state: str
) -> date | None:
    """Return the latest date in any large backlog found at job startup, including the current run.

    Only files added since the last startup are read. The result is persisted with their paths, so it never decreases.
    """
    use_utc(spark)
    schema = "file string, last_day date"
    logs = (
        spark.read.schema(SCHEMAS[name]).parquet(
            _resolve_source_folder(data, name), recursiveFileLookup=True
        )
        for name in LOG_TABLES
    )
    last_day_by_file = dict(
        read_table_or_empty(spark, state, "backlogs", schema).collect()
    )
    if (
        new_files := {file for log in logs for file in log.inputFiles()}
        - last_day_by_file.keys()
    ):
        # Spark lists files as URLs but treats input paths as glob patterns, so decode and escape them.
        paths = (re.sub(r"[][*?{}\\]", r"\\\g<0>", unquote(file)) for file in new_files)
        last_day = when(count("*") > LARGE_BACKLOG_ROWS, to_date(F.max("event_time")))
        new_entries = dict.fromkeys(
            new_files,
            spark.read.schema(SCHEMAS[LOG_TABLES[0]])
            .parquet(*paths)
            .agg(last_day)
            .first()[0],
        )
        literal_table(spark, new_entries.items(), schema).coalesce(1).write.parquet(
            f"{state}/backlogs", mode="append"
        )
        last_day_by_file |= new_entries
    return max(filter(None, last_day_by_file.values()), default=None)


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state: str,
    every: str | None,
) -> None:
    """Call ``process_batch`` with each batch and its ID until no data is left, or indefinitely if ``every`` is set.

    After a restart, Spark replays an unfinished batch with the same rows and ID. ``process_batch`` must consume each
    batch once and in full, because reading it is what updates the keyed state.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with settings_for_a_while(stream.sparkSession, _STREAM_SETTINGS):
        query = triggered_writer.start(checkpointLocation=f"{state}/progress")
    query.awaitTermination()
