"""Test helpers for building small DataFrames and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from metricloom.sources.schemas import SCHEMAS
from metricloom.sources.tables import literal_table

NAN, INF = float("nan"), float("inf")


def source(spark, name: str, rows) -> dict[str, DataFrame]:
    """Build a job's ``data`` argument with one source table from row dictionaries. Missing columns are null."""
    columns = [column.split()[0] for column in SCHEMAS[name].split(", ")]
    return {
        name: literal_table(
            spark,
            [[row.get(column) for column in columns] for row in rows],
            SCHEMAS[name],
        )
    }


def make_experiment_data(spark, experiment: str, arms: dict) -> dict[str, DataFrame]:
    """Build a job's ``data`` argument for one experiment from each arm's metric values."""
    base_row = {"unit_id": 1, "experiment": experiment}
    rows = [
        base_row | {"arm": arm, "metric_value": float(x)}
        for arm, values in arms.items()
        for x in values
    ]
    return source(spark, "ab_results", rows)


def make_two_arm_df(spark, cases: dict) -> DataFrame:
    """Build a (case, arm, x) DataFrame from each case's control and test values."""
    rows = [
        (case, arm, float(x))
        for case, arms in cases.items()
        for arm, values in zip(("control", "test"), arms)
        for x in values
    ]
    return literal_table(spark, rows, "case string, arm string, x double")


def records(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps as naive UTC datetimes."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in df.toArrow().to_pylist()
    ]


def only(df: DataFrame) -> dict:
    (row,) = records(df)
    return row


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dictionary indexed by the key columns, asserting that each key is unique."""
    rows = records(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def query_records(data_dir: str, query: str) -> list[dict]:
    result = connect_duckdb(data_dir).execute(query)
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row)) for row in result.fetchall()]


def query_pandas(data_dir: str, query: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).execute(query).df()


def read_feed_units(
    data_dir: str, start_date, end_date, condition: str = "true"
) -> dict[int, pd.DataFrame]:
    """Return per-user likes, views and CTR by arm, for users with a view in the inclusive date range."""
    query = f"""
        SELECT exp_group, count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views,
            likes / views AS ctr
        FROM feed_actions
        WHERE event_time::DATE BETWEEN '{start_date}' AND '{end_date}' AND {condition}
        GROUP BY exp_group, user_id HAVING views > 0
    """
    return dict(list(query_pandas(data_dir, query).groupby("exp_group")))


def read_arm_values(
    data_dir: str, experiment: str, group_by: str = "arm"
) -> dict[str, np.ndarray]:
    """Return an experiment's finite metric values, grouped by ``group_by`` (the arm by default)."""
    from_clause = (
        f"FROM ab_results WHERE experiment = '{experiment}' AND isfinite(metric_value)"
    )
    groups = query_pandas(
        data_dir, f"SELECT {group_by} AS name, metric_value {from_clause}"
    ).groupby("name")["metric_value"]
    return {name: values.to_numpy() for name, values in groups}


def is_close(actual, expected, tolerance: float = 1e-9) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_figures(row: dict, tolerance: float = 1e-9, **expected) -> None:
    mismatches = {
        name: (row[name], value)
        for name, value in expected.items()
        if not is_close(row[name], value, tolerance)
    }
    assert not mismatches, f"(actual, expected): {mismatches}"


def _sort_rows(rows: list[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value)
            for value in row.values()
            if not isinstance(value, (float, list))
        ]
        return exact_values, [
            value for value in row.values() if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two DataFrames or lists of rows match within ``tolerance``, ignoring row order."""
    actual, expected = (
        records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert list(actual_row) == list(expected_row)
        assert all(
            is_close(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"
