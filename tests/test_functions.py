"""Tests for column expressions. All malformed strings are synthetic test data."""

import math
from datetime import date, datetime
from fractions import Fraction
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, lit

from metricloom.functions import aggregates, clock, numeric, tails, text
from metricloom.functions.studentized_range import StudentizedRange
from metricloom.sources.tables import literal_table
from tests import textbook
from tests.support import INF, NAN, assert_figures, only, records


def apply_column_function(spark, function, data_type: str, values) -> list:
    input_df = literal_table(spark, zip(values), f"x {data_type}")
    return [row["y"] for row in records(input_df.select(function("x").alias("y")))]


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            text.parse_money,
            {
                "$1,200.00": 1200.0,
                "-$5": -5.0,
                "$ 95.00": None,
                "NaN": None,
                "": None,
                "7\n": None,
            },
        ),
        (
            text.parse_number,
            {"93.0": 93.0, "92,5": None, " 93": None, "1e2": None, "5.": None},
        ),
        (
            text.parse_decimal_comma,
            {"10,5": 10.5, "1,0E-5": 1e-5, "-2.5": -2.5, "1e999": None, "1d": None},
        ),
        (
            text.parse_date,
            {
                "2020-02-29": date(2020, 2, 29),
                "2019-02-29": None,
                "2019-2-3": None,
                "0000-01-01": None,
            },
        ),
        (
            text.parse_list,
            {"['a', 'b c']": ["a", "b c"], "[]": [""], "None": ["None"], None: None},
        ),
        (text.first_token, {"a b c": "a", " a": "", "a\tb": "a\tb"}),
    ],
)
def test_text_is_parsed_strictly(spark, parse, cases):
    assert apply_column_function(spark, parse, "string", cases) == list(cases.values())


def test_formats_values_and_percentages(spark):
    assert apply_column_function(
        spark, text.format_value, "double", [1234.0, 0.126, None]
    ) == ["1234", "0.13", "n/a"]
    percents = apply_column_function(
        spark,
        lambda x: text.format_percent(x, signed=True),
        "double",
        [0.12345678, -1.0, None],
    )
    assert percents == ["+12.35%", "-100.00%", "n/a"]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert apply_column_function(
        spark, numeric.finite, "double", [1e308, NAN, INF, -INF, None]
    ) == [1e308, None, None, None, None]


def test_rounded_percent_rounds_exact_quotient_half_to_even(spark):
    pairs = [
        (1, 32),
        (3, 32),
        (-1, 32),
        (1, 3),
        (201, 20_000),
        (2**62, 2**62 - 1),
        (10**17, 32 * 10**17),
    ]
    pairs += [
        (10**17 + 1, 32 * 10**17),
        (-3 * 10**17, 32 * 10**17),
        (3 * 10**17 - 1, -32 * 10**17),
        (5, 0),
        (2**62, 0),
    ]
    result_df = literal_table(spark, pairs, "part bigint, whole bigint").select(
        numeric.rounded_percent("part", "whole")
    )
    expected = [
        float(round(Fraction(100 * part, whole), 2)) if whole else None
        for part, whole in pairs
    ]
    assert [row[0] for row in result_df.collect()] == expected


def test_sigmoid_inverts_logit(spark):
    round_trip = apply_column_function(
        spark,
        lambda x: numeric.sigmoid(numeric.logit(x)),
        "double",
        [24 / 41, 0.0, 1.0],
    )
    assert round_trip == [pytest.approx(24 / 41), None, None]


def test_bucket_start_is_inclusive_and_handles_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2022, 1, 1, 0, 15),
        datetime(2022, 1, 1, 0, 14, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    expected = [
        datetime(2022, 1, 1, 0, 15),
        datetime(2022, 1, 1),
        datetime(1969, 12, 31, 23, 45),
    ]
    assert (
        apply_column_function(spark, clock.bucket_start, "timestamp", timestamps)
        == expected
    )


def test_constant_column_has_zero_variance_across_partitions(spark):
    input_df = spark.range(0, 1_001, numPartitions=7).selectExpr(
        "0.1D + 0 * id AS x", "double(id) AS y"
    )
    stats_df = input_df.agg(
        aggregates.sample_variance("x").alias("variance"),
        aggregates.pearson("x", "y").alias("r"),
    )
    assert only(stats_df) == {"variance": 0.0, "r": None}


def test_tail_probabilities_match_numerical_integration(spark):
    cases = [
        (1e-3, 1.0, 9_000.0),
        (0.7, 3.0, 2.0),
        (4.2, 2.0, 17.5),
        (30.0, 5.0, 400.0),
    ]
    result_df = literal_table(
        spark, cases, "x double, d1 double, d2 double"
    ).withColumns(
        {
            "normal": tails.normal_tail("x"),
            "t": tails.t_tail("x", "d2"),
            "less": tails.t_tail("x", "d2", "less"),
            "f": tails.f_tail("x", "d1", "d2"),
            "chi2": tails.chi2_tail("x", "d1"),
            "t_of_huge_sample": tails.t_tail("x", lit(1e13)),
            "undefined": tails.chi2_tail("x", lit(0)),
        }
    )
    for row, (x, d1, d2) in zip(records(result_df), cases):
        normal_p = textbook.normal_p_value(x)
        t_p = textbook.t_p_value(x, d2)
        assert_figures(
            row,
            normal=normal_p,
            t=t_p,
            less=1 - t_p / 2,
            t_of_huge_sample=normal_p,
            undefined=None,
        )
        assert_figures(
            row, f=textbook.f_p_value(x, d1, d2), chi2=textbook.chi2_p_value(x, d1)
        )


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    probabilities = [1e-200, 1e-12, 0.01, 0.075, 0.3, 0.5, 0.975]
    result_df = tails.with_normal_quantile(
        literal_table(spark, zip([*probabilities, 0.0]), "p double"), "z", col("p")
    )
    expected = [
        pytest.approx(NormalDist().inv_cdf(p), rel=1e-14) for p in probabilities
    ]
    assert [row.z for row in result_df.collect()] == [*expected, None]


@pytest.mark.parametrize(
    ("groups", "df", "tabulated"),
    [(2, 1, 17.97), (3, 10, 3.877), (10, 5, 6.995), (4, 1e9, 3.633)],
)
def test_studentized_range_matches_published_tables(groups, df, tabulated):
    assert StudentizedRange(groups).critical_value(0.05, df) == pytest.approx(
        tabulated, rel=2e-4
    )


@pytest.mark.parametrize("df", [1, 3, 12, 5_000])
def test_studentized_range_matches_t_distribution_for_two_groups(df):
    assert StudentizedRange(2).upper_tail(3.0, df) == pytest.approx(
        textbook.t_p_value(3 / math.sqrt(2), df), abs=1e-7
    )
