"""Contingency tables and their tests. Operators take raw rows, or aggregated counts with a ``weight`` column."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_distinct,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    rint,
    sqrt,
    struct,
    try_divide,
    when,
)

from metricloom.functions.numeric import ColumnLike, as_column, or_zero
from metricloom.functions.tails import chi2_tail
from metricloom.operators.arms import ALPHA, SIDES, Arms, with_significance
from metricloom.operators.joins import join_group_summary
from metricloom.operators.reshape import expand_range, expand_levels
from metricloom.session import materialize

# Upper bounds and labels of the bands used to display Pearson residuals.
RESIDUAL_BANDS = (
    (-4, "<-4"),
    (-2, "-4:-2"),
    (0, "-2:0"),
    (2, "0:2"),
    (4, "2:4"),
    (math.inf, ">4"),
)

# Thresholds on the smallest cell: Fisher's exact test below the first, Yates's correction up to the second.
FISHER_BELOW, YATES_UP_TO = 5, 10

# A table whose probability is within this factor of the observed table's counts as equally likely.
_FISHER_TOLERANCE_FACTOR = 1.0000001

_CELL_COLUMNS = ("hits_control", "misses_control", "hits_test", "misses_test")
_EXPECTED_COLUMNS = tuple(f"_expected_{cell}" for cell in _CELL_COLUMNS)

# Poisson log PMF at k. Above 20, use Stirling's series around the rate to preserve precision for large counts.
_LOG_POISSON = """IF({k} <= 20, {k} * ln({rate}) - {rate} - ln(factorial({k})),
    {k} - {rate} - {k} * log1p(({k} - {rate}) / {rate}) - ln(2 * pi() * {k}) / 2
    - pow({k}, -1) / 12 + pow({k}, -3) / 360 - pow({k}, -5) / 1260)"""


def _weighted_count(weight: str | None, condition: Column | None = None) -> Column:
    row_weight = col(weight) if weight else lit(1)
    return or_zero(
        F.sum(row_weight if condition is None else when(condition, row_weight))
    )


def _with_expected(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str],
    weight: str | None,
    *,
    empty_cells: bool,
) -> DataFrame:
    """Return each group's cells with counts, marginal totals, residuals and table width. Empty cells are optional."""
    raw_counts = (
        df.dropna(subset=[row, column])
        .groupBy(*by, row, column)
        .agg(_weighted_count(weight).alias("observed"))
    )
    counts = materialize(raw_counts.filter("observed > 0"))
    row_totals = counts.groupBy(*by, row).agg(F.sum("observed").alias("row_total"))
    column_totals = counts.groupBy(*by, column).agg(
        F.sum("observed").alias("column_total")
    )
    table_stats = column_totals.groupBy(*by).agg(
        F.count("*").alias("width"), F.sum("column_total").alias("n")
    )
    if empty_cells:
        grid = expand_levels(
            row_totals, join_group_summary(column_totals, table_stats, by), by
        )
        cells = join_group_summary(grid, counts, [*by, row, column]).withColumn(
            "observed", or_zero("observed")
        )
    else:
        cells = join_group_summary(
            join_group_summary(counts, row_totals, [*by, row]),
            join_group_summary(column_totals, table_stats, by),
            [*by, column],
        )
    expected = col("row_total").cast("double") * col("column_total") / col("n")
    return cells.withColumns(
        {
            "expected": expected,
            "residual": (col("observed") - expected) / sqrt(expected),
        }
    )


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count ``n`` and shares of every cell, including empty cells. Marginal totals have a null level.

    Every group is expanded to the levels of the whole table, so groups can be compared cell by cell.
    """
    counts = (
        df.dropna(subset=[row, column])
        .groupBy(*by, row, column)
        .agg(_weighted_count(weight).alias("n"))
    )
    grouping_sets = [[*by, row, column], [*by, row], [*by, column], [*by]]
    cells = materialize(
        counts.groupingSets(grouping_sets, *by, row, column).agg(F.sum("n").alias("n"))
    )
    row_totals = cells.filter(col(column).isNull()).select(
        *by, row, col("n").alias("_row_total")
    )
    group_totals = row_totals.filter(col(row).isNull()).select(
        *by, col("_row_total").alias("_total")
    )
    row_grid = join_group_summary(
        expand_levels(cells.select(row).distinct(), group_totals),
        row_totals,
        [*by, row],
    )
    n = or_zero("n")
    return join_group_summary(
        expand_levels(row_grid, cells.select(column).distinct()),
        cells,
        [*by, row, column],
    ).select(
        *by,
        row,
        column,
        n.alias("n"),
        try_divide(n, "_row_total").alias("row_share"),
        try_divide(n, "_total").alias("total_share"),
    )


def pearson_residuals(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each cell's ``observed`` count, ``expected`` count under independence, Pearson residual and band."""
    band = coalesce(
        *(
            when(col("residual") < upper_bound, label)
            for upper_bound, label in RESIDUAL_BANDS
        )
    )
    return _with_expected(df, row, column, by, weight, empty_cells=True).withColumn(
        "band", band
    )


def chi2_term(observed: ColumnLike, expected: ColumnLike, yates: Column) -> Column:
    """Return a cell's chi-square contribution. Yates's correction reduces the absolute difference by up to 0.5."""
    abs_diff = F.abs(as_column(observed) - as_column(expected))
    return try_divide(
        when(yates, greatest(abs_diff - 0.5, lit(0.0))).otherwise(abs_diff) ** 2,
        expected,
    )


def chi2_independence_from_cells(
    cells: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    *,
    yates: bool = False,
    alpha: float = ALPHA,
) -> DataFrame:
    """Aggregate ``pearson_residuals`` into ``chi2``, ``df``, significance and the cell with the ``largest`` residual.

    Empty cells may be omitted. Each contributes its expected count, and these sum to ``n`` minus the expected counts
    of the other cells.
    """
    num_rows = count_distinct(row)
    num_columns = F.max("width")
    dof = (num_rows - 1) * (num_columns - 1)
    has_all_cells = F.count("*") == num_rows * num_columns
    empty_cells_chi2 = when(has_all_cells, 0.0).otherwise(
        F.max("n") - F.sum("expected")
    )
    uncorrected_chi2 = (
        F.sum(chi2_term("observed", "expected", lit(False))) + empty_cells_chi2
    )
    # In a 2x2 table, |observed - expected| is the same for all four cells.
    abs_diff = F.max(F.abs(col("observed") - col("expected")))
    corrected_chi2 = when(
        abs_diff > 0.5, uncorrected_chi2 * (1 - 0.5 / abs_diff) ** 2
    ).otherwise(0.0)
    stats = cells.groupBy(*by).agg(
        when(lit(yates) & (dof == 1), corrected_chi2)
        .otherwise(uncorrected_chi2)
        .alias("chi2"),
        dof.alias("df"),
        (F.min(least("observed", "expected")) * has_all_cells.cast("int")).alias(
            "min_cell"
        ),
        F.min(struct((-col("residual")).alias("order"), row, column))
        .dropFields("order")
        .alias("largest"),
    )
    return with_significance(stats, chi2_tail("chi2", "df"), alpha)


def chi2_independence(
    df: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    *,
    weight: str | None = None,
    yates: bool = True,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run the chi-square test of independence on tables of any shape. ``yates`` only affects 2x2 tables."""
    cells = _with_expected(df, row, column, by, weight, empty_cells=False)
    return chi2_independence_from_cells(
        cells, row, column, by, yates=yates, alpha=alpha
    )


def goodness_of_fit(
    df: DataFrame,
    column: str,
    ratios: Mapping,
    by: Sequence[str] = (),
    *,
    weight: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a chi-square goodness-of-fit test on the levels in ``ratios``. ``observed`` lists counts in that order."""
    if len(ratios) < 2 or min(ratios.values()) <= 0:
        raise ValueError(
            "A goodness-of-fit test needs positive ratios for at least two levels."
        )
    counts = array(*(_weighted_count(weight, col(column) == level) for level in ratios))
    group_counts = (
        df.filter(col(column).isin(*ratios))
        .groupBy(*by)
        .agg(counts.alias("observed"), _weighted_count(weight).alias("n"))
    )
    terms = (
        chi2_term(
            col("observed")[idx], col("n") * (ratio / sum(ratios.values())), lit(False)
        )
        for idx, ratio in enumerate(ratios.values())
    )
    stats = group_counts.withColumns({"chi2": sum(terms), "df": lit(len(ratios) - 1)})
    return with_significance(stats, chi2_tail("chi2", "df"), alpha)


def two_by_two(
    df: DataFrame,
    arms: Arms,
    flag: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count ``hits_`` (flag 1), ``misses_`` (flag 0) and their total ``n_`` for ``control`` and ``test`` per group."""
    cell_counts = (
        _weighted_count(weight, arms.holds(side) & col(flag).isin(outcomes)).alias(
            f"{name}_{side}"
        )
        for side in SIDES
        for name, outcomes in (("hits", [1]), ("misses", [0]), ("n", [0, 1]))
    )
    return arms.rows(df).filter(col(flag).isin(0, 1)).groupBy(*by).agg(*cell_counts)


def _expected_cells() -> list[Column]:
    """Return the expected cell counts of a ``two_by_two`` row, in ``_CELL_COLUMNS`` order."""
    return [
        expr(
            f"try_divide(double(n_{side}) * ({outcome}_control + {outcome}_test), n_control + n_test)"
        )
        for side in SIDES
        for outcome in ("hits", "misses")
    ]


def two_by_two_chi2(yates: Column) -> Column:
    """Return the chi-square statistic of a ``two_by_two`` row, or null if any marginal total is 0."""
    return sum(
        chi2_term(cell, expected, yates)
        for cell, expected in zip(_CELL_COLUMNS, _expected_cells())
    )


def _log_likelihood(shift: str) -> Column:
    """Return the log-likelihood, up to a constant, of the observed table shifted by ``shift`` along the diagonal."""
    counts = (f"({cell} {sign} {shift})" for cell, sign in zip(_CELL_COLUMNS, "+--+"))
    return expr(
        " + ".join(
            _LOG_POISSON.format(k=count, rate=rate)
            for count, rate in zip(counts, _EXPECTED_COLUMNS)
        )
    )


def _fisher_p_values(tables: DataFrame) -> DataFrame:
    """Compute the exact p-value ``fisher_p`` for each distinct table whose four marginal totals are positive.

    Tables with the same margins differ by a shift along the diagonal, and their probability is proportional to the
    product of four Poisson terms. Bernstein's inequality bounds the shifts whose probability does not underflow.
    """
    observed_tables = (
        tables.withColumns(dict(zip(_EXPECTED_COLUMNS, _expected_cells())))
        .select(*_CELL_COLUMNS, *_EXPECTED_COLUMNS)
        .filter(least(*_EXPECTED_COLUMNS) > 0)
        .distinct()
        .withColumn("_observed", _log_likelihood("0"))
    )
    expected_shift = rint(col(_EXPECTED_COLUMNS[0]) - col(_CELL_COLUMNS[0]))
    half_width = ceil(501 + sqrt(1_500 * least(*_EXPECTED_COLUMNS)))
    min_shift = greatest(
        -least("hits_control", "misses_test"), expected_shift - half_width
    )
    max_shift = least("misses_control", "hits_test", expected_shift + half_width)
    # The offset guards the most likely tables against underflow and cancels in the ratio.
    likelihood = exp(col("_log") + 100)
    tail_likelihood = when(
        col("_log") <= col("_observed") + math.log(_FISHER_TOLERANCE_FACTOR), likelihood
    ).otherwise(0.0)
    return (
        expand_range(observed_tables, min_shift, max_shift, "_shift")
        .withColumn("_log", _log_likelihood("_shift"))
        .groupBy(*_CELL_COLUMNS)
        .agg(
            least(F.sum(tail_likelihood) / F.sum(likelihood), lit(1.0)).alias(
                "fisher_p"
            )
        )
    )


def fisher_exact(tables: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add the odds ratio (test over control) and the two-sided Fisher's exact test result to ``two_by_two`` rows."""
    tables = materialize(tables)
    odds_ratio = try_divide(
        col("hits_test").cast("double") * col("misses_control"),
        col("misses_test").cast("double") * col("hits_control"),
    )
    stats = join_group_summary(
        tables, _fisher_p_values(tables), _CELL_COLUMNS
    ).withColumn("odds_ratio", odds_ratio)
    return with_significance(stats, coalesce("fisher_p", lit(1.0)), alpha).drop(
        "fisher_p"
    )


def association_test(tables: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Test each ``two_by_two`` row, choosing the ``test`` by ``min_cell``. Rows with a zero margin are dropped."""
    test, min_cell = col("test"), col("min_cell")
    selected_test = (
        when(min_cell > YATES_UP_TO, "chi2")
        .when(min_cell < FISHER_BELOW, "fisher")
        .otherwise("yates")
    )
    valid_tables = materialize(
        tables.filter(least(*_expected_cells()) > 0)
        .withColumn("min_cell", least(*_CELL_COLUMNS, *_expected_cells()))
        .withColumn("test", selected_test)
    )
    stats = join_group_summary(
        valid_tables,
        _fisher_p_values(valid_tables.filter(test == "fisher")),
        _CELL_COLUMNS,
    ).withColumn("statistic", when(test != "fisher", two_by_two_chi2(test == "yates")))
    return with_significance(
        stats, coalesce("fisher_p", chi2_tail("statistic", lit(1))), alpha
    ).drop("fisher_p")


def odds_table(
    df: DataFrame,
    flag: str,
    factors: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return hits, misses, odds and log-odds per factor combination, with the odds ratio relative to the first."""
    cells = materialize(
        df.dropna(subset=list(factors))
        .filter(col(flag).isin(0, 1))
        .groupBy(*by, *factors)
        .agg(
            _weighted_count(weight, col(flag) == 1).alias("hits"),
            _weighted_count(weight, col(flag) == 0).alias("misses"),
        )
        .withColumn("odds", try_divide("hits", "misses"))
    )
    baseline = cells.groupBy(*by).agg(
        F.min(struct(struct(*factors).alias("levels"), "odds")).alias("_base")
    )
    return join_group_summary(cells, baseline, by).select(
        *cells.columns,
        log("odds").alias("log_odds"),
        (struct(*factors) == col("_base.levels")).alias("is_base"),
        try_divide("odds", "_base.odds").alias("odds_ratio"),
    )
