"""Sparse design matrices, and scoring against a coefficient table of any size.

A design consists of a few named slots. Each row has at most one term per slot, such as the dummy variable for its
factor level. The cost per row is therefore independent of cardinality, and the levels never need to be enumerated.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from metricloom.functions.numeric import ColumnLike, as_column, is_finite, or_zero
from metricloom.operators.joins import is_broadcastable, skew_join
from metricloom.operators.regression import INTERCEPT
from metricloom.session import materialize

COEFFICIENTS_SCHEMA = "term string, coefficient double"


@dataclass(frozen=True)
class Slot:
    """A sparse feature: the row's ``term`` name (null if absent) and the ``value`` that its coefficient multiplies.

    A term shared by all rows is given as a plain string.
    """

    term: Column | str
    value: Column

    def times(self, other: "Slot") -> "Slot":
        """Return the interaction term '<term>:<other term>'."""
        return Slot(
            concat(lit(self.term), lit(":"), lit(other.term)), self.value * other.value
        )


# Slot names are used as output column names, so they must not collide with the slots' input columns.
Design = Mapping[str, Slot]


def number(name: str, value: ColumnLike) -> Slot:
    """Build a single-term slot for a numeric column."""
    return Slot(name, as_column(value).cast("double"))


def intercept() -> Slot:
    """Build the slot for the intercept term."""
    return number(INTERCEPT, lit(1))


def factor(prefix: str, level: ColumnLike, base: object = None) -> Slot:
    """Dummy-encode a categorical column as '<prefix>_<level>', omitting the reference level ``base``."""
    level = as_column(level)
    return Slot(
        when(~level.eqNullSafe(base), concat(lit(f"{prefix}_"), level.cast("string"))),
        lit(1.0),
    )


def build_features(design: Design) -> Column:
    """Build an array of (term, value) structs with one entry per slot."""
    return array(
        *(
            struct(lit(x.term).alias("term"), x.value.alias("value"))
            for x in design.values()
        )
    )


def join_term_values(
    df: DataFrame, design: Design, terms_df: DataFrame, column: str
) -> DataFrame:
    """Add a column per slot by looking up its term's ``column`` in the materialized ``terms_df``; null if unmatched."""
    df = df.drop(*design)
    lookup_df = terms_df.select("term", column)
    can_broadcast = is_broadcastable(lookup_df)
    for name, slot in design.items():
        slot_lookup_df = lookup_df.toDF("_term", name)
        if isinstance(slot.term, str):
            df = df.withColumn(
                name,
                slot_lookup_df.filter(col("_term") == slot.term).select(name).scalar(),
            )
        elif can_broadcast:
            df = (
                df.withColumn("_term", slot.term)
                .join(broadcast(slot_lookup_df), "_term", "left")
                .drop("_term")
            )
        else:
            df = skew_join(
                materialize(df.withColumn("_term", slot.term)),
                slot_lookup_df,
                "_term",
                "left",
            ).drop("_term")
    return df


def add_term_effects(
    df: DataFrame, design: Design, coefficients: DataFrame, total_col: str
) -> DataFrame:
    """Add a coefficient * value column per slot, and their sum as ``total_col``. Unknown terms contribute 0."""
    effects = {name: or_zero(col(name)) * slot.value for name, slot in design.items()}
    return (
        join_term_values(df, design, coefficients, "coefficient")
        .withColumns(effects)
        .withColumn(total_col, sum(map(col, design)))
    )


def validate_coefficients(coefficients: DataFrame) -> DataFrame:
    """Check that each term has exactly one finite value, and return a materialized ``COEFFICIENTS_SCHEMA`` table."""
    materialized_df = materialize(
        coefficients.select("term", col("coefficient").cast("double"))
    )
    is_valid = (
        isnotnull("term")
        & (count("*") == 1)
        & (count_if(is_finite("coefficient")) == 1)
    )
    if (
        not materialized_df.groupBy("term")
        .agg(is_valid.alias("is_sound"))
        .filter("NOT is_sound")
        .isEmpty()
    ):
        raise ValueError(
            "The coefficient table must hold one model, with one value per term."
        )
    return materialized_df
