"""Two-way ANOVA. Spark aggregates rows into design cells, and the model is fitted to those aggregates."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, try_divide, when
from pyspark.sql.types import StructType

from metricloom.functions.tails import f_tail
from metricloom.operators.anova import group_moments
from metricloom.operators.joins import TooManyRows
from metricloom.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

# Maximum number of level combinations per design, including empty cells.
MAX_CELLS = 4_000_000


def _level_means(
    level_codes: np.ndarray, n: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return, for each cell, the weighted mean of all cells with the same level."""
    return (np.bincount(level_codes, n * values) / np.bincount(level_codes, n))[
        level_codes
    ]


def _additive_fit(
    small_factor: np.ndarray, large_factor: np.ndarray, n: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, int]:
    """Fit an additive two-factor model to the cell means and return the fitted means and parameter count.

    The higher-cardinality factor is absorbed, so the linear system has only one equation per level of the other.
    """

    def build_reduced_system(weights: np.ndarray) -> np.ndarray:
        table = np.zeros((small_factor.max() + 1, large_factor.max() + 1))
        table[small_factor, large_factor] = weights
        return np.diag(table.sum(axis=1)) - table / table.sum(axis=0) @ table.T

    rank = int(np.linalg.matrix_rank(build_reduced_system(np.ones_like(n)), tol=1e-9))
    eigenvalues, eigenvectors = np.linalg.eigh(build_reduced_system(n))
    eigenvalues, eigenvectors = (
        eigenvalues[len(eigenvalues) - rank :],
        eigenvectors[:, len(eigenvalues) - rank :],
    )
    adjusted_totals = np.bincount(
        small_factor, n * (means - _level_means(large_factor, n, means))
    )
    effects = (eigenvectors @ (eigenvectors.T @ adjusted_totals / eigenvalues))[
        small_factor
    ]
    return (
        effects + _level_means(large_factor, n, means - effects),
        rank + int(large_factor.max()) + 1,
    )


def _type_ii_anova_table(
    cells: pd.DataFrame, factor_a: str, factor_b: str
) -> pd.DataFrame:
    """Compute each term's type II sum of squares as the weighted squared distance between fits with and without it."""
    codes_a = pd.factorize(cells[factor_a])[0]
    codes_b = pd.factorize(cells[factor_b])[0]
    n = cells["n"].to_numpy(float)
    means = (cells["mean"] - cells["mean"].median()).to_numpy()
    fitted, num_params = _additive_fit(
        *sorted((codes_a, codes_b), key=np.max), n, means
    )
    terms = [
        (
            factor_a,
            n @ (fitted - _level_means(codes_b, n, means)) ** 2,
            num_params - codes_b.max() - 1,
        ),
        (
            factor_b,
            n @ (fitted - _level_means(codes_a, n, means)) ** 2,
            num_params - codes_a.max() - 1,
        ),
        (f"{factor_a}:{factor_b}", n @ (means - fitted) ** 2, len(cells) - num_params),
        ("residual", cells["ss"].sum(), cells["n"].sum() - len(cells)),
    ]
    table = pd.DataFrame(
        [(term, ss if dof else 0.0, dof) for term, ss, dof in terms],
        columns=["term", "sum_sq", "df"],
    )
    return table.assign(ss_error=terms[-1][1], df_error=terms[-1][2])


def two_way_anova(
    df: DataFrame, factor_a: str, factor_b: str, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the type II ANOVA table for two factors, their interaction and the residual.

    Unbalanced designs and empty cells are supported.
    """
    cells = materialize(group_moments(df, [factor_a, factor_b], value, by))
    design_sizes = cells.groupBy(*by).agg(
        (count_distinct(factor_a).cast("double") * count_distinct(factor_b)).alias(
            "cells"
        )
    )
    if not design_sizes.where(col("cells") > MAX_CELLS).isEmpty():
        raise TooManyRows(
            f"There are more than {MAX_CELLS:,} combinations of {factor_a} and {factor_b}."
        )
    anova_schema = StructType.fromDDL(
        "term string, sum_sq double, df bigint, ss_error double, df_error bigint"
    )

    def compute_group_anova(key, group_cells):
        return _type_ii_anova_table(group_cells, factor_a, factor_b).assign(
            **dict(zip(by, key))
        )

    f_statistic = try_divide(
        try_divide("sum_sq", "df"), try_divide("ss_error", "df_error")
    )
    return (
        cells.groupBy(*by)
        .applyInPandas(
            compute_group_anova, StructType([*cells.select(*by).schema, *anova_schema])
        )
        .withColumn("f", when(col("term") != "residual", f_statistic))
        .select(
            *by,
            "term",
            "sum_sq",
            "df",
            "f",
            f_tail("f", "df", "df_error").alias("p_value"),
        )
    )
