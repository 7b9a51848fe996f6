"""Read and write delimited text files with a header row, supporting ';' separators and decimal commas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, regexp_count, translate
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from metricloom.functions.text import parse_decimal_comma
from metricloom.sources.folders import validate_overwrite_path

# RFC 4180 quoting, with whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's default name for an unnamed first column.
_UNNAMED_INDEX = "_c0"


class HeaderMismatch(ValueError):
    """Raised when a file's header does not match the expected schema."""


def _cast_field(field: StructField) -> Column:
    raw_value = nullif(col(field.name), lit(""))
    value = (
        parse_decimal_comma(raw_value)
        if field.dataType == DoubleType()
        else raw_value.try_cast(field.dataType)
    )
    return value.alias(field.name)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unbalanced quote, indicating a multiline field."""
    return (
        not spark.read.text(path)
        .filter(regexp_count("value", lit('"')) % 2 == 1)
        .isEmpty()
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    separator: str = ";",
    exact_header: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read delimited files and cast to ``schema``. Empty and malformed fields become null; no rows are dropped.

    The header must contain exactly the schema's columns. Unless ``exact_header`` is set, they may appear in
    any order, and an unnamed first column (an exported row index) maps to the first schema column.
    All files must have the same header; a mismatch fails the read.
    ``multiline`` allows line breaks in quoted fields, but makes files unsplittable (one task per file).
    """
    expected_schema = StructType.fromDDL(schema)
    reader = spark.read.options(**CSV_DIALECT, sep=separator, multiLine=multiline)
    header = reader.csv(path).columns
    has_index = not exact_header and header[:1] == [_UNNAMED_INDEX]
    names = [expected_schema.names[0], *header[1:]] if has_index else header
    header_matches = (
        names == expected_schema.names
        if exact_header
        else sorted(names) == sorted(expected_schema.names)
    )
    if not header_matches:
        raise HeaderMismatch(
            f"{path} has the columns {header}, but {expected_schema.names} are declared"
        )
    # The check above covers only one file; enforceSchema=False validates the other headers during the scan.
    string_schema = StructType(
        [
            StructField(name, StringType())
            for name in (["", *names[1:]] if has_index else names)
        ]
    )
    return (
        reader.csv(path, string_schema, enforceSchema=False)
        .toDF(*names)
        .select(*map(_cast_field, expected_schema))
    )


def write_delimited(
    df: DataFrame,
    folder: str,
    name: str,
    *,
    separator: str = ",",
    decimal_comma: bool = False,
) -> None:
    """Write ``df`` with a header to ``folder/name``, preserving row order and overwriting any previous export."""
    path = validate_overwrite_path(df.sparkSession, folder, name)
    if decimal_comma:
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        df = df.withColumns(
            {
                name: translate(col(name).cast("string"), ".", ",")
                for name in double_cols
            }
        )
    df.write.options(**CSV_DIALECT, sep=separator).csv(path, mode="overwrite")
