"""Source table readers and default dates shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from metricloom.functions.clock import DateLike
from metricloom.functions.numeric import is_finite
from metricloom.operators.activity import union_app_events
from metricloom.operators.arms import Arms
from metricloom.sources.schemas import LOG_TABLES
from metricloom.sources.tables import Data, read_log, read_table

# The defaults are the last day and minute of the sample logs; a scheduler passes its own run date and time.
RUN_DATE = "2022-06-20"
NOW = "2022-06-20 12:07"

CONTROL_AND_TEST = Arms("arm", "control", "test")
VARIANTS = Arms("experiment_variant", 0, 1)


def read_app_events(
    spark: SparkSession,
    data: Data,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Read and union the feed and messenger logs for the dates ``first`` to ``last``, inclusive."""
    return union_app_events(
        *(read_log(spark, data, table_name, first, last) for table_name in LOG_TABLES)
    )


def read_observations(spark: SparkSession, data: Data, *experiments: str) -> DataFrame:
    """Read experiment results with a non-null arm and a finite value, optionally filtered to ``experiments``."""
    observations = read_table(spark, data, "ab_results").filter(
        col("arm").isNotNull() & is_finite("metric_value")
    )
    return (
        observations.filter(col("experiment").isin(*experiments))
        if experiments
        else observations
    )


def read_shop_users(spark: SparkSession, data: Data) -> DataFrame:
    """Read the shop experiment's users, keeping rows where variant and purchase are each 0 or 1."""
    return VARIANTS.rows(read_table(spark, data, "aa_conversion")).filter(
        col("purchase").isin(0, 1)
    )
