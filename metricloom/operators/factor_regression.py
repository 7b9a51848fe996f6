"""Least squares regression with dense terms and one factor of arbitrary cardinality.

The factor is absorbed as a fixed effect: slopes are fitted to rows demeaned within each level, so the linear system
contains only the dense terms. Per-level data stays in DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    desc,
    element_at,
    exists,
    expr,
    lit,
    sqrt,
    when,
)

from metricloom.functions.tails import t_critical_value
from metricloom.functions.vectors import as_matrix, is_complete_vector, project
from metricloom.operators.encoding import Terms, numeric_terms
from metricloom.operators.joins import join_group_summary_adaptive
from metricloom.operators.linear_algebra import (
    Scatter,
    scatter_matrix,
    sum_over_batches,
)
from metricloom.operators.regression import (
    EXACT_FIT,
    INTERCEPT,
    LinearFit,
    independent_columns,
    scaled_inverse,
)
from metricloom.session import materialize

# Tolerance, in standard deviations, for a vector to satisfy a linear dependency that holds for all training rows.
_COLLINEARITY_TOLERANCE = 1e-7


@dataclass(frozen=True)
class _WithinFit:
    """Within-level fit. Each row of ``relations`` is a linear combination of terms that is constant in each level."""

    values: np.ndarray
    inverse: np.ndarray
    relations: np.ndarray
    residual_ss: float
    df: int

    @property
    def variance(self) -> float | None:
        return self.residual_ss / self.df if self.df > 0 else None

    def along(self, vector: Column, origin: Column) -> Column:
        """Evaluate the contrast ``vector - origin``.

        Return a struct of the predicted change (``rise``), its ``leverage`` and its estimability (``determined``).
        """
        coefficients = self.values
        inverse = self.inverse
        dependencies = self.relations

        @arrow_udf("rise double, leverage double, determined boolean")
        def contrast_udf(vectors: pa.Array, origins: pa.Array) -> pa.Array:
            deltas = (
                as_matrix(vectors)[:, : len(coefficients)]
                - as_matrix(origins)[:, : len(coefficients)]
            )
            is_estimable = (
                np.abs(deltas @ dependencies.T) <= _COLLINEARITY_TOLERANCE
            ).all(axis=1)
            arrays = [
                deltas @ coefficients,
                (deltas @ inverse * deltas).sum(axis=1),
                is_estimable,
            ]
            return pa.StructArray.from_arrays(
                arrays, ["rise", "leverage", "determined"]
            )

        return contrast_udf(vector, origin)


def _fit_within(
    total_scatter: Scatter, levels: DataFrame, term_indices: Sequence[int]
) -> _WithinFit:
    """Regress the scatter matrix's last variable on those at ``term_indices``, after demeaning within levels."""
    width = len(total_scatter.mean)
    grand_mean = total_scatter.mean

    def compute_between_scatter(batch: pa.RecordBatch) -> np.ndarray:
        deltas = as_matrix(batch["centroid"]) - grand_mean
        return np.append(deltas.T * batch["n"].to_numpy() @ deltas, batch.num_rows)

    sums = sum_over_batches(
        levels.select("n", "centroid"), compute_between_scatter, width**2 + 1
    )
    within_scatter = total_scatter.products - sums[:-1].reshape(width, width)
    total_ss = total_scatter.products.diagonal()
    nonconstant = [idx for idx in term_indices if total_ss[idx] > 0]
    independent = [
        nonconstant[idx]
        for idx in independent_columns(
            within_scatter[np.ix_(nonconstant, nonconstant)], total_ss[nonconstant]
        )
    ]
    inverse = np.zeros((width - 1, width - 1))
    inverse[np.ix_(independent, independent)] = scaled_inverse(
        within_scatter[np.ix_(independent, independent)]
    )
    slopes = inverse @ within_scatter[:-1, -1]

    collinear = [idx for idx in term_indices if idx not in independent]
    scales = np.where(
        total_ss > 0,
        np.sqrt(total_ss / max(total_scatter.n, 1)),
        1 + np.abs(grand_mean),
    )
    dependencies = (np.eye(width - 1) - within_scatter[:-1, :-1] @ inverse)[
        collinear
    ] / scales[collinear, None]
    residual_weights = np.append(-slopes, 1)
    dof = total_scatter.n - round(sums[-1]) - len(independent)
    residual_ss = float(residual_weights @ within_scatter @ residual_weights)
    return _WithinFit(
        slopes,
        inverse,
        dependencies,
        residual_ss if dof and residual_ss > EXACT_FIT * total_ss[-1] else 0.0,
        dof,
    )


def _aliased_levels(
    levels: DataFrame, baseline: np.ndarray, dependencies: np.ndarray
) -> list[tuple]:
    """Find the levels whose dummies are collinear with the terms and earlier dummies, one per linear dependency.

    Each dependency equals a weighted sum of dummies, so the last level in that sum is aliased. The search then
    continues with the dependencies that do not involve that level.
    """
    aliased = []
    term_means = F.slice("centroid", 1, len(baseline) - 1)
    while len(dependencies):
        projected = levels.withColumn(
            "parts", project(term_means, baseline[:-1], dependencies)
        )
        candidates = projected.filter(
            exists(
                "parts", lambda component: F.abs(component) > _COLLINEARITY_TOLERANCE
            )
        )
        if (last_row := candidates.orderBy(desc("level")).first()) is None:
            break
        aliased.append((last_row.level, last_row.n, last_row.centroid))
        dependencies = np.linalg.svd([last_row.parts])[2][1:] @ dependencies
    return aliased


@dataclass(frozen=True)
class FactorModel:
    """Sufficient statistics (scatter matrix, level means) for a model with an intercept, ``terms`` and a ``factor``."""

    terms: Terms
    factor: str
    scatter: Scatter
    levels: DataFrame

    @classmethod
    def of(cls, df: DataFrame, label: str, terms: Terms, factor: str) -> "FactorModel":
        """Compute the sufficient statistics in two passes. Rows must have no missing values."""
        design = (terms + numeric_terms({label: label})).values
        design_df = df.select(
            col(factor).cast("string").alias("level"), design.alias("design")
        )
        width = len(terms.names) + 1
        centroid = expr(
            f"array({', '.join(f'avg(design[{idx}])' for idx in range(width))})"
        )
        levels = materialize(
            design_df.groupBy("level").agg(
                count("*").alias("n"), centroid.alias("centroid")
            )
        )
        return cls(terms, factor, scatter_matrix(design_df, "design", width), levels)

    def fit(self) -> LinearFit:
        """Fit the terms, then a dummy for every level but the first. Any collinear with earlier ones are aliased."""
        names = [INTERCEPT, *self.terms.names]
        total_scatter = self.scatter
        level = col("level")
        if (baseline_row := self.levels.orderBy("level").first()) is None:
            return LinearFit(names, {}, 0, 0.0, 0.0, 0)
        term_indices = independent_columns(total_scatter.products[:-1, :-1])[
            : total_scatter.n - 1
        ]
        within_fit = _fit_within(total_scatter, self.levels, term_indices)
        pooled_levels, counts, centroids = zip(
            baseline_row,
            *_aliased_levels(
                self.levels, np.array(baseline_row.centroid), within_fit.relations
            ),
        )
        in_baseline = level.isin(*pooled_levels)
        baseline_n = sum(counts)
        baseline = np.average(centroids, axis=0, weights=counts)
        if len(counts) > 1:
            pooled_baseline = self.levels.filter(level == baseline_row.level).select(
                level, lit(baseline_n), lit(baseline.tolist())
            )
            within_fit = _fit_within(
                total_scatter,
                self.levels.filter(~in_baseline).union(pooled_baseline),
                term_indices,
            )

        variance = within_fit.variance or None
        baseline_terms = baseline[:-1]
        coefficients = [
            baseline[-1] - baseline_terms @ within_fit.values,
            *within_fit.values,
        ]
        leverages = [
            1 / baseline_n + baseline_terms @ within_fit.inverse @ baseline_terms,
            *within_fit.inverse.diagonal(),
        ]
        estimates = {
            names[idx]: (
                float(coefficients[idx]),
                variance and float(np.sqrt(variance * leverages[idx])),
            )
            for idx in (0, *(term_idx + 1 for term_idx in term_indices))
        }
        contrast = within_fit.along(col("centroid"), lit(baseline.tolist()))
        effect = element_at("centroid", -1) - float(baseline[-1]) - contrast["rise"]
        std_error = sqrt(
            lit(variance) * (1 / col("n") + 1 / baseline_n + contrast["leverage"])
        )
        dummies = self.levels.filter(level != baseline_row.level).select(
            concat(lit(f"{self.factor}_"), level).alias("term"),
            in_baseline.alias("aliased"),
            when(~in_baseline, effect).alias("coefficient"),
            when(~in_baseline, std_error).alias("std_error"),
        )
        total_ss = float(total_scatter.products[-1, -1])
        return LinearFit(
            names,
            estimates,
            total_scatter.n,
            total_ss,
            within_fit.residual_ss,
            total_scatter.n - within_fit.df,
            dummies,
        )

    def with_estimates(
        self, df: DataFrame, confidence: float = 0.95, is_known: Column | None = None
    ) -> DataFrame:
        """Add each row's predicted ``estimate`` and its prediction interval (``low``, ``high``).

        All three are null if a term is missing, if ``is_known`` is given and not true, or if the prediction is not
        estimable, as for an unseen level or combination of terms.
        """
        if not 0 < confidence < 1:
            raise ValueError("The confidence level must lie between 0 and 1.")
        width = len(self.terms.names)
        within_fit = _fit_within(self.scatter, self.levels, range(width))
        design_df = df.withColumns(
            {"_level": col(self.factor).cast("string"), "_terms": self.terms.values}
        )
        design_df = join_group_summary_adaptive(
            design_df, self.levels.toDF("_level", "_n", "_centroid"), ["_level"]
        )
        is_valid = (
            col("_n").isNotNull()
            & is_complete_vector("_terms", width)
            & (True if is_known is None else is_known)
        )
        zeros = array_repeat(lit(0.0), width)
        contrast = within_fit.along(
            *(
                when(is_valid, F.slice(x, 1, width)).otherwise(zeros)
                for x in ("_terms", "_centroid")
            )
        )
        estimate = when(
            is_valid & contrast["determined"],
            element_at("_centroid", -1) + contrast["rise"],
        )
        t_critical = (
            t_critical_value(df.sparkSession, confidence, within_fit.df)
            if within_fit.df > 0
            else None
        )
        margin_of_error = lit(t_critical) * sqrt(
            lit(within_fit.variance) * (1 + 1 / col("_n") + contrast["leverage"])
        )
        output_columns = {
            "estimate": estimate,
            "low": estimate - margin_of_error,
            "high": estimate + margin_of_error,
        }
        return design_df.withColumns(output_columns).drop(
            "_level", "_terms", "_n", "_centroid"
        )
