"""Aggregates that are numerically stable for large values with low variance and for constant values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    greatest,
    least,
    lit,
    rint,
    stddev_pop,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from metricloom.functions.numeric import ColumnLike, as_column


def mean(value: ColumnLike) -> Column:
    """Compute the mean, summing integer and fractional parts separately to preserve precision at large offsets."""
    integer_part = rint(value)
    return try_divide(
        F.sum(integer_part) + F.sum(as_column(value) - integer_part), count(value)
    )


def has_multiple_values(value: ColumnLike) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_variance(value: ColumnLike) -> Column:
    """Compute the sample variance, returning null for a single value and exactly 0 for constant values."""
    return when(has_multiple_values(value), var_samp(value)).when(count(value) > 1, 0.0)


def population_variance(value: ColumnLike) -> Column:
    """Compute the population variance, returning exactly 0 for constant values."""
    return when(has_multiple_values(value), var_pop(value)).when(count(value) > 0, 0.0)


def sum_of_squares(value: ColumnLike) -> Column:
    """Compute the sum of squared deviations from the mean."""
    return population_variance(value) * count(value)


def pearson(x: ColumnLike, y: ColumnLike) -> Column:
    """Compute the Pearson correlation over non-null pairs, returning null if either column is constant across them."""
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        greatest(lit(-1.0), least(lit(1.0), r)),
    )
