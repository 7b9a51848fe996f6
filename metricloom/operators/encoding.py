"""Label cleaning and categorical encoding for model features."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    create_map,
    greatest,
    lit,
    lower,
    try_element_at,
)

from metricloom.functions.numeric import ColumnLike, as_column, or_zero
from metricloom.functions.text import first_token
from metricloom.operators.joins import collect_at_most

MAX_LEVELS = 10_000

Levels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Terms:
    """Model term names and the array column holding their values. ``+`` concatenates terms."""

    names: tuple[str, ...]
    values: Column

    def __add__(self, other: "Terms") -> "Terms":
        return Terms(self.names + other.names, concat(self.values, other.values))


def recode(value: ColumnLike, replacements: Iterable[Sequence]) -> Column:
    """Replace exact matches using (old, new) pairs, leaving other values unchanged."""
    entries = [lit(item) for pair in dict(replacements).items() for item in pair]
    value = as_column(value)
    return (
        coalesce(try_element_at(create_map(*entries), value), value)
        if entries
        else value
    )


def clean_label(text: ColumnLike, corrections: Iterable[Sequence[str]]) -> Column:
    """Return the lowercased first token of free text, with known misspellings corrected."""
    return recode(lower(first_token(text)), corrections)


def find_levels(df: DataFrame, columns: Sequence[str]) -> Levels:
    """Collect each column's distinct non-null values as strings in a single pass, sorted by code point."""
    string_df = df.select(*(col(name).cast("string") for name in columns))
    distinct_levels = (
        string_df.unpivot([], list(columns), "name", "level").dropna().distinct()
    )
    level_rows = collect_at_most(
        distinct_levels, MAX_LEVELS, f"levels in {', '.join(columns)}"
    )
    return {
        name: sorted(row.level for row in level_rows if row.name == name)
        for name in columns
    }


def ordinal_code(column: str, levels: Sequence[str]) -> Column:
    """Return a value's 0-based index in ``levels``, or -1 if it is null or unknown."""
    position = array_position(
        lit(list(levels)).cast("array<string>"), col(column).cast("string")
    )
    return or_zero(position).cast("int") - 1


def numeric_terms(columns: Mapping[str, ColumnLike]) -> Terms:
    """Build one term per named numeric column, cast to double."""
    return Terms(
        tuple(columns),
        array(*(as_column(value).cast("double") for value in columns.values())),
    )


def dummies(column: str, levels: Levels, prefix: str | None = None) -> Terms:
    """One-hot encode a column as terms named ``<prefix>_<level>``, dropping the first level as the baseline.

    Regardless of cardinality, each row is a slice of one constant array of zeros with a 1 in the middle.
    """
    names = tuple(f"{prefix or column}_{level}" for level in levels[column][1:])
    zeros = array_repeat(lit(0.0), len(names))
    start = len(names) + 2 - greatest(ordinal_code(column, levels[column]), lit(0))
    return Terms(
        names, F.slice(concat(zeros, array(lit(1.0)), zeros), start, len(names))
    )


def all_dummies(columns: Sequence[str], levels: Levels) -> Terms:
    """Concatenate the ``dummies`` of several columns, in order."""
    return reduce(add, (dummies(column, levels) for column in columns))
