"""Experiment arm definitions and helpers shared by all hypothesis tests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from metricloom.functions.numeric import ColumnLike, as_column

ALPHA = 0.05
SIDES = ("control", "test")


@dataclass(frozen=True)
class Arms:
    """The arm assignment column and its control and test values. Effects are measured as test minus control."""

    column: str
    control: str | int | bool
    test: str | int | bool

    def __post_init__(self):
        if self.control == self.test:
            raise ValueError(
                f"Control and test must be different arms, but both are {self.test!r}."
            )

    def holds(self, side: str) -> Column:
        """Return whether a row belongs to the given arm, 'control' or 'test'."""
        return col(self.column) == lit(getattr(self, side))

    def only(self, side: str, value: ColumnLike) -> Column:
        """Return ``value`` for rows in the given arm and null otherwise."""
        return when(self.holds(side), as_column(value))

    def rows(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the control or test arm."""
        return df.filter(col(self.column).isin(self.control, self.test))

    def count_values(
        self, df: DataFrame, value_cols: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Count occurrences in ``control`` and ``test`` per group and distinct value."""
        counts = (count_if(self.holds(side)).alias(side) for side in SIDES)
        return (
            self.rows(df)
            .dropna(subset=list(value_cols))
            .groupBy(*by, *value_cols)
            .agg(*counts)
        )


def with_significance(
    df: DataFrame, p_value: Column, alpha: float = ALPHA
) -> DataFrame:
    """Add ``p_value`` and a ``significant`` flag at level ``alpha``."""
    return df.withColumn("p_value", p_value).withColumn(
        "significant", col("p_value") <= alpha
    )
