"""Arithmetic helpers that return null for undefined results instead of raising or returning NaN or infinity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    pmod,
    rint,
    signum,
    try_divide,
    when,
    xxhash64,
)

ColumnLike = Column | str

# Up to this limit, count * 10,000 stays below 2^52, so doubles can distinguish exact rounding ties from near ties.
_MAX_EXACT_IN_DOUBLES = 400_000_000_000


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnLike) -> Column:
    """Check whether the value is finite. Uses a range predicate to allow predicate pushdown."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def or_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def relative_change(value: ColumnLike, baseline: ColumnLike) -> Column:
    """Compute ``(value - baseline) / baseline``."""
    return try_divide(as_column(value) - as_column(baseline), baseline)


def rounded_percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Compute ``100 * numerator / denominator`` for integers, with exact half-even rounding to two decimal places."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scaled = numerator.cast("decimal(20,0)") * 10_000
    divisor = denominator.cast("decimal(20,0)")
    remainder = scaled % divisor
    truncated = ((scaled - remainder) / divisor).cast("decimal(26,0)")
    excess = F.abs(remainder) * 2 - F.abs(divisor)
    rounds_away = (excess > 0) | ((excess == 0) & (truncated % 2 != 0))
    rounded = truncated + when(
        rounds_away, signum(numerator) * signum(denominator)
    ).otherwise(0).cast("int")
    basis_points = when(
        numerator.between(-_MAX_EXACT_IN_DOUBLES, _MAX_EXACT_IN_DOUBLES),
        rint(numerator * 10_000.0 / denominator),
    ).otherwise(rounded.cast("double"))
    return when(denominator != 0, basis_points / 100)


def polynomial(coefficients: Sequence[float], x: str) -> Column:
    """Evaluate a polynomial (constant term first) at ``x``, a column name or short SQL expression."""
    horner_expr = f"{coefficients[-1]!r}D"
    for coefficient in reversed(coefficients[:-1]):
        horner_expr = f"({horner_expr}) * ({x}) + {coefficient!r}D"
    return expr(horner_expr)


def logit(probability: ColumnLike) -> Column:
    """Convert a probability to log-odds, returning null at 0 and 1."""
    return log(try_divide(probability, 1 - as_column(probability)))


def sigmoid(log_odds: ColumnLike) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-as_column(log_odds)))


def hash_bucket(key: ColumnLike, num_buckets: int) -> Column:
    """Hash the key to a deterministic bucket from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
