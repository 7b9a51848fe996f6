"""Keyed state in Spark's state store, and tables that apply each batch exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    isnull,
    lit,
    pmod,
    to_date,
    trunc,
    when,
)

from metricloom.operators.joins import collect_at_most
from metricloom.operators.reshape import stack
from metricloom.sources.folders import exists, make_folder
from metricloom.sources.sinks import (
    MAX_DAYS,
    PartitionedTable,
    overwrite_table,
    read_table_or_empty,
)

_NUM_SALTS = 256


def deduplicate_stream(
    stream: DataFrame, columns: Sequence[str], spread_by: str
) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the first batch that contains it.

    Spark shuffles all duplicates to the task that holds their state, so a salted pass first reduces them in parallel.
    """
    salted_df = stream.select(
        *columns, pmod(F.hash(spread_by), lit(_NUM_SALTS)).alias("_salt")
    )
    return salted_df.dropDuplicates().drop("_salt").dropDuplicates()


@dataclass(frozen=True)
class KeyedTotals:
    """Running totals per key in Spark's state store, along with their values before each batch.

    The ``sums`` columns are summed, and the distinct values of the low-cardinality ``seen`` column are collected. If
    one of the ``keys`` has a watermark, Spark evicts older keys. Their late rows still reach the batch, without totals.
    """

    keys: Sequence[str]
    sums: Sequence[str]
    seen: str | None = None

    @property
    def _state_keys(self) -> list[str]:
        return [*self.keys, "_value"] if self.seen else [*self.keys]

    def follow(self, stream: DataFrame) -> DataFrame:
        """Return an update-mode stream of each batch's input rows unioned with the updated totals for their keys."""
        stream = stream.withColumn("_entries", lit(1))
        totals = [
            F.sum(name).alias(f"_total_{name}") for name in ("_entries", *self.sums)
        ]
        if self.seen:
            # Also count each value under its own key, to detect the batch in which it first appears.
            stream = stream.withColumn(
                "_value", explode(array_distinct(array(lit(None), self.seen)))
            )
            totals.append(collect_set(self.seen).alias("_all_seen"))
        return stack([stream.groupBy(*self._state_keys).agg(*totals), stream])

    def repeated(self, batch_df: DataFrame, count_column: str) -> DataFrame:
        """Weight the distinct rows of a batch from ``follow`` by their occurrence counts in ``count_column``."""
        return batch_df.withColumns(
            {name: col(name) * col(count_column) for name in ("_entries", *self.sums)}
        )

    def settle(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch from ``follow`` to one row per key, with batch totals and prior totals (``earlier_*``).

        ``is_new`` is true if the key had no prior rows. For an evicted key, it and all prior totals are null.
        """
        agg_exprs = {"is_new": F.sum("_total__entries") == F.sum("_entries")}
        for name in self.sums:
            agg_exprs |= {
                name: F.sum(name),
                f"earlier_{name}": F.sum(f"_total_{name}") - F.sum(name),
            }
        seen_exprs = (
            [first("_all_seen", ignorenulls=True).alias("_all_seen")]
            if self.seen
            else []
        )
        aggregated_df = batch_df.groupBy(*self._state_keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items()), *seen_exprs
        )
        if not self.seen:
            return aggregated_df

        def get_key_level_value(name: str) -> Column:
            return first(when(isnull("_value"), col(name)), ignorenulls=True)

        previously_seen = array_except(
            get_key_level_value("_all_seen"),
            collect_list(when(col("is_new"), col("_value"))),
        )
        return aggregated_df.groupBy(*self.keys).agg(
            *(get_key_level_value(name).alias(name) for name in agg_exprs),
            collect_list("_value").alias(self.seen),
            previously_seen.alias(f"earlier_{self.seen}"),
        )

    def before_and_after(self, batch_df: DataFrame) -> DataFrame:
        """Return two rows per key for a batch from ``follow``: the sums before (``sign`` -1) and after (+1) it."""
        signed_df = self.settle(batch_df).withColumn("sign", explode(lit([-1, 1])))
        sums = (
            F.expr(f"earlier_{name} + IF(sign > 0, {name}, 0)").alias(name)
            for name in self.sums
        )
        return signed_df.select(*self.keys, "sign", *sums)


def week_start(column: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return trunc(to_date(column), "week")


def collect_distinct_dates(batch_df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates in a column of a batch, in ascending order."""
    return sorted(
        row[0]
        for row in collect_at_most(
            batch_df.select(column).distinct(), MAX_DAYS, "dates in one batch"
        )
    )


def is_batch_stored(
    spark: SparkSession, state_path: str, name: str, batch_id: int
) -> bool:
    """Return whether ``store_once_per_batch`` has already completed for this batch."""
    return exists(spark, f"{state_path}/{name}/_batch_{batch_id}")


def store_once_per_batch(
    spark: SparkSession, state_path: str, name: str, batch_id: int, df: DataFrame
) -> DataFrame:
    """Stage rows derived from data that the batch is about to overwrite. A replay returns the first attempt's rows."""
    if not is_batch_stored(spark, state_path, name, batch_id):
        overwrite_table(df, state_path, name)
        make_folder(spark, f"{state_path}/{name}/_batch_{batch_id}")
    return read_table_or_empty(spark, state_path, name, df.schema)


class WeeklyTable(PartitionedTable):
    """A table partitioned by ``week``, so that a batch rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, week date", "week")

    def revise(
        self,
        weeks: Sequence[date],
        transform: Callable[[DataFrame], DataFrame],
        state_path: str,
        batch_id: int,
    ) -> DataFrame:
        """Apply ``transform`` to the given weeks once per batch, overwrite their partitions and return the new rows."""
        staging_name = f"pending_{self.path.rpartition('/')[2]}"
        updated_df = store_once_per_batch(
            self.spark,
            state_path,
            staging_name,
            batch_id,
            transform(self.read_days(weeks)),
        )
        self.empty_unfilled(weeks, updated_df)
        # Rebalancing writes a small partition as one file and splits a very large one.
        self.replace(updated_df.hint("rebalance", "week"), compact=False)
        return updated_df
