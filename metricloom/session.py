"""Spark session configuration and shared storage for intermediate results."""

import math
import re
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STATE_STORES = "org.apache.spark.sql.execution.streaming.state"
_SETTINGS_LOCK = threading.RLock()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state may not fit in memory, and each micro-batch should checkpoint only its changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORES}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, fixed overhead dominates small queries: memory page allocation, code generation and file listing.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def _is_single_machine(master: str | None) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", master or ""))


def build_session(
    name: str = "metricloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the settings the jobs are tuned for."""
    config = (
        DEFAULT_SETTINGS
        | (SINGLE_MACHINE_SETTINGS if _is_single_machine(master) else {})
        | dict(settings or {})
    )
    builder = SparkSession.builder.appName(name).config(map=config)
    return (builder.master(master) if master else builder).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC so that dates and time buckets match the source tables."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def settings_for_a_while(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, e.g. to start a query that copies them at startup."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count, used to parallelize compute-heavy work on small data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def even_parts(
    spark: SparkSession, total_size: float, min_size: float, max_size: float
) -> int:
    """Return a partition count: one per core, adjusted so each holds roughly ``min_size`` to ``max_size``."""
    return max(
        min(math.ceil(total_size / min_size), spark.sparkContext.defaultParallelism),
        math.ceil(total_size / max_size),
        1,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps, such as writes to different tables, concurrently and wait for all to finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            future.result()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not _is_single_machine(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="metricloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if provided, otherwise a unique path for the job under the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/metricloom/{job_name}-{uuid.uuid4().hex}"
    )


def pieces(df: DataFrame) -> int:
    """Return the partition count (at least 1) of a materialized DataFrame, which Spark derives from data size."""
    return max(df.rdd.getNumPartitions(), 1)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    # coalesce(1) tells the planner there is a single partition, so aggregations and joins can skip the shuffle.
    return checkpointed.coalesce(1) if pieces(checkpointed) == 1 else checkpointed


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value so that its NumPy helpers are serialized with the tasks.

    Executors then need only NumPy, pandas and PyArrow, not an installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
