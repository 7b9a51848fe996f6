"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftrightunsigned, xxhash64

from metricloom.session import settings_for_a_while, get_shared_folder

_DRAW_BITS = 52
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder: documents, labels, pages, embeddings or conversations."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the folder ``spark.checkpoint.dir``, where it outlives any executor."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return ``df`` for one action, after which Spark frees its shuffle files without awaiting garbage collection."""
    with settings_for_a_while(df.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        return df.select("*")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniform value strictly between 0 and 1 that is stable across task retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - _DRAW_BITS)
    return (bits + 0.5) / 2**_DRAW_BITS


def bounded_sample(
    df: DataFrame, max_rows: int, key_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` rows. The sample and its order do not depend on how ``df`` is partitioned."""
    random_key = deterministic_uniform(seed, *key_cols)
    # Pre-filter so that each task does not send a full set of top rows to the final merge.
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(random_key < fraction).orderBy(random_key).limit(max_rows)
