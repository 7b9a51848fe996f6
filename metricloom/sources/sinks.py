"""Parquet sinks for result tables. All writes are idempotent."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from metricloom.session import materialize, get_shuffle_parallelism
from metricloom.sources.folders import (
    exists,
    make_folder,
    glob_paths,
    validate_overwrite_path,
)
from metricloom.sources.tables import literal_table

# Sanity limit: more days than this (270 years) in a single load indicates corrupt timestamps.
MAX_DAYS = 100_000


def overwrite_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``folder`` with ``df`` and read it back."""
    path = validate_overwrite_path(df.sparkSession, folder, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table_or_empty(
    spark: SparkSession, folder: str, name: str, schema: str | StructType
) -> DataFrame:
    """Read the Parquet table ``name`` in ``folder``, or return an empty DataFrame if it does not exist."""
    path = f"{folder}/{name}"
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else literal_table(spark, [], schema)
    )


class PartitionedTable:
    """A Parquet table loaded incrementally by partition (usually by day). It is created if it does not exist."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition: str = "event_date"
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self.columns = StructType.fromDDL(schema).names
        make_folder(spark, path)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return (
            self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        )

    def replace(self, df: DataFrame, *, compact: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``compact`` writes one file per partition. Disable it if a partition may be too large for a single task.
        """
        if compact:
            df = df.repartition(get_shuffle_parallelism(self.spark), self.partition)
        writer = df.select(*self.columns).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=self.partition)

    def days(self) -> list[date]:
        """Return the sorted dates of all partitions, including empty ones."""
        folders = glob_paths(self.spark, f"{self.path}/{self.partition}=*")
        return sorted(
            date.fromisoformat(folder.rpartition("=")[2]) for folder in folders
        )

    def _folders(self, days: Iterable[date]) -> list[str]:
        return [
            folder
            for day in days
            if exists(self.spark, folder := f"{self.path}/{self.partition}={day}")
        ]

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing any other partition."""
        if not (folders := self._folders(set(days))):
            return literal_table(self.spark, [], self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .select(*self.columns)
        )

    def replace_days(
        self, days: Iterable[date], df: DataFrame, *, compact: bool = True
    ) -> None:
        """Like ``replace``, but also truncate the partitions in ``days`` that have no rows in ``df``."""
        if self._folders(days := list(days)):
            df = materialize(df)
            self.empty_unfilled(days, df)
        self.replace(df, compact=compact)

    def empty_unfilled(self, days: Iterable[date], materialized_df: DataFrame) -> None:
        """Truncate the existing partitions in ``days`` that have no replacement rows in ``materialized_df``."""
        if existing_days := {day for day in days if self._folders([day])}:
            incoming_days = {
                row[0]
                for row in materialized_df.select(self.partition).distinct().collect()
            }
            for day in existing_days - incoming_days:
                empty_df = literal_table(self.spark, [], self.schema).drop(
                    self.partition
                )
                overwrite_table(empty_df, self.path, f"{self.partition}={day}")

    def add_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append the rows whose key does not already exist in their partition."""
        new_rows = df.join(self.read(), [self.partition, *key_columns], "left_anti")
        new_rows.select(*self.columns).write.parquet(
            self.path, mode="append", partitionBy=self.partition
        )

    def publish(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as ``name``."""
        if not self.spark.catalog.tableExists(name):
            location = self.path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({self.schema}) USING parquet "
                f"PARTITIONED BY ({self.partition}) LOCATION '{location}'",
                args={"name": name},
            )
        self.spark.catalog.recoverPartitions(name)
