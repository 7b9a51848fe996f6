"""Merge-on-read tables: each batch appends its changes, and the files are compacted periodically."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from metricloom.operators.joins import broadcast_if_small, null_safe_join
from metricloom.sources.folders import get_file_sizes
from metricloom.streaming.state import (
    WeeklyTable,
    store_once_per_batch,
    is_batch_stored,
)

# Compact a week once it has more appended files than this and their read cost reaches a quarter of its compacted size.
# This bounds write amplification. Opening a file is assumed to cost as much as reading _FILE_BYTES.
LOOSE_FILES = 32
_LOOSE_SHARE, _FILE_BYTES = 0.25, 2**20

# Compacted files use the higher-compression codec. Spark puts the codec in the file name, which distinguishes the two.
_APPENDED, _COMPACTED = "snappy", "zstd"


class ChangeLog:
    """A change log stored as the Parquet table ``name`` in ``folder``, partitioned by ``week``.

    ``merges`` maps each value column to the SQL aggregate that merges its changes; the other columns of ``schema`` form
    the key. A key is treated as deleted once its merged row fails the ``is_live`` predicate. Every row carries its
    batch ID and a batch writes one row per key, so rows appended again by a replay can be deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        merges: Mapping[str, str],
        is_live: str = "true",
    ):
        self._files = WeeklyTable(spark, f"{folder}/{name}", f"{schema}, batch bigint")
        self._draft = spark, folder, f"{name}_compacting"
        self._merges, self._is_live = merges, is_live
        self._keys = [
            column for column in self._files.columns if column not in (*merges, "batch")
        ]

    def weeks(self) -> list[date]:
        """Return the weeks that have a partition in the log."""
        return self._files.days()

    def merged(self, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` into one row per key, dropping rows that fail ``is_live``."""
        aggs = [
            expr(f"{agg_func}({column})").alias(column)
            for column, agg_func in self._merges.items()
        ]
        rows = (
            changes.groupBy(*self._keys).agg(*aggs)
            if aggs
            else changes.select(*self._keys).distinct()
        )
        return rows.filter(self._is_live)

    def changes(self, weeks: Iterable[date] | None = None) -> DataFrame:
        """Read the unmerged change rows for ``weeks`` (all weeks by default)."""
        return self._files.read() if weeks is None else self._files.read_days(weeks)

    def read(self, weeks: Iterable[date] | None = None) -> DataFrame:
        """Read the deduplicated, merged rows for ``weeks`` (all weeks by default)."""
        return self.merged(self.changes(weeks).distinct())

    def recall(
        self,
        weeks: Sequence[date],
        predicate: Column,
        keys_df: DataFrame,
        batch_id: int,
    ) -> DataFrame:
        """Look up the merged rows from before ``batch_id`` that match ``keys_df`` on its subset of the key columns.

        Only the partitions for ``weeks`` are scanned, and ``predicate`` is pushed down to skip data within their files.
        """
        prior_changes = self.changes(weeks).filter(
            predicate & (col("batch") < batch_id)
        )
        return self.merged(
            null_safe_join(
                prior_changes, broadcast_if_small(keys_df), keys_df.columns, "left_semi"
            ).distinct()
        )

    def _is_untidy(self, week: date) -> bool:
        folder = f"{self._files.path}/week={week}"
        appended_sizes, compacted_sizes = (
            get_file_sizes(self._files.spark, f"{folder}/*.{codec}.parquet")
            for codec in (_APPENDED, _COMPACTED)
        )
        return len(appended_sizes) > LOOSE_FILES and sum(
            appended_sizes
        ) + _FILE_BYTES * len(appended_sizes) >= _LOOSE_SHARE * sum(compacted_sizes)

    def _write(self, rows: DataFrame, mode: str, codec: str) -> None:
        sorted_df = (
            rows.select(*self._files.columns)
            .hint("rebalance", "week")
            .sortWithinPartitions("week", *self._keys)
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self._files.path, mode=mode, partitionBy="week", compression=codec
        )

    def prepare(self, weeks: Iterable[date], batch_id: int) -> None:
        """Compact ``weeks`` as needed. Call this first in a batch, as it also completes an interrupted compaction."""
        weeks_to_compact = [
            week
            for week in set(weeks).intersection(self.weeks())
            if self._is_untidy(week)
        ]
        if weeks_to_compact or is_batch_stored(*self._draft, batch_id):
            compacted_df = self.merged(
                self.changes(weeks_to_compact)
                .filter(col("batch") < batch_id)
                .distinct()
            )
            staged_df = store_once_per_batch(
                *self._draft,
                batch_id,
                compacted_df.withColumn("batch", lit(batch_id - 1).cast("long")),
            )
            self._write(staged_df, "overwrite", _COMPACTED)

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes, which must have one row per key and be identical across retries."""
        self._write(
            changes.withColumn("batch", lit(batch_id).cast("long")), "append", _APPENDED
        )
