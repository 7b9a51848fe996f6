"""Parse numbers, dates and lists from string columns, and format values for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    format_string,
    lit,
    replace,
    rint,
    split,
    substring_index,
    when,
)

from metricloom.functions.numeric import ColumnLike, as_column, finite

# Full-match patterns. Spark's casts alone would also accept surrounding whitespace, 'NaN', '1d' or '2019-2'.
_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_COMMA_NUMBER = r"\A\s*[-+]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?\s*\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

NOT_AVAILABLE = "n/a"


def parse_number(text: ColumnLike) -> Column:
    """Parse a plain decimal such as '-93.5', returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def parse_money(text: ColumnLike) -> Column:
    """Parse a currency amount such as '$1,250.00', returning null for invalid input."""
    return parse_number(replace(replace(text, lit("$")), lit(",")))


def parse_decimal_comma(text: ColumnLike) -> Column:
    """Parse a finite number with a decimal comma ('10,5') or point, returning null for invalid input."""
    text = as_column(text)
    return when(
        text.rlike(_COMMA_NUMBER),
        finite(replace(text, lit(","), lit(".")).try_cast("double")),
    )


def parse_date(text: ColumnLike) -> Column:
    """Parse a yyyy-MM-dd date, returning null for malformed or nonexistent dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_list(text: ColumnLike) -> Column:
    """Parse a stringified list such as "['email', 'phone']" into an array. '[]' yields a single empty string."""
    return split(replace(btrim(text, lit("[]")), lit("'")), ", ")


def first_token(text: ColumnLike) -> Column:
    """Return the text before the first space, or the entire string if it has no space."""
    return substring_index(text, " ", 1)


def combined_label(first: ColumnLike, second: ColumnLike) -> Column:
    """Concatenate two factor values into one label, returning null if either is null."""
    return concat(first, lit(" / "), second)


def format_value(value: ColumnLike) -> Column:
    """Format integer values without decimals and other values with two decimal places."""
    value = as_column(value).cast("double")
    int_text = format_string("%.0f", value)
    decimal_text = format_string("%.2f", value)
    return (
        when(value == rint(value), int_text)
        .when(value.isNotNull(), decimal_text)
        .otherwise(NOT_AVAILABLE)
    )


def format_percent(fraction: ColumnLike, signed: bool = False) -> Column:
    """Format a fraction as a percentage with two decimal places."""
    fraction = as_column(fraction)
    text = format_string("%+.2f%%" if signed else "%.2f%%", fraction * 100.0)
    return when(fraction.isNotNull(), text).otherwise(NOT_AVAILABLE)
