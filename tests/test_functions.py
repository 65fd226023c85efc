"""Test column expressions on edge cases that break naive implementations."""

from datetime import date
from math import inf, nan

import numpy as np
import pytest

from halfstar.functions.catalogue import release_year, single_genres
from halfstar.functions.dates import utc_date, utc_year
from halfstar.functions.linalg import solve_ridge
from halfstar.functions.metrics import error_metrics
from halfstar.functions.numeric import is_finite
from halfstar.sources.tables import literal_table


def assert_expression_results(spark, expression, data_type, cases):
    result_df = literal_table(
        spark, [[value] for value in cases], f"x {data_type}"
    ).select(expression("x"))
    assert [row[0] for row in result_df.collect()] == list(cases.values())


def test_release_year_is_parsed_by_position(spark):
    cases = {
        "A (1995)": 1995,
        "🎬 (2001)": 2001,
        "A (1995) ": None,
        "Range (2003-2006)": 2006,
        "Open (2010–)": None,
        "1984": 198,
        "7)": 7,
        "A ( -5 )": -5,
        "A (19.5)": None,
        "A (\t195)": None,
        "No year": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, release_year, "STRING", cases)


def test_single_genres_are_trimmed_distinct_and_case_sensitive(spark):
    cases = {
        "Comedy|Drama": ["Comedy", "Drama"],
        " Film Noir | Film Noir||film noir|X": ["Film Noir", "film noir", "X"],
        "\tTabbed\n": ["\tTabbed\n"],
        " | ": [],
        None: [],
    }
    assert_expression_results(spark, single_genres, "STRING", cases)


def test_utc_year_handles_boundary_and_out_of_range_timestamps(spark):
    cases = {
        946_684_799: 1999,
        946_684_800: 2000,
        0: 1970,
        -1: 1969,
        -62_135_596_800: 1,
        253_402_300_800: 10_000,
        1_600_000_000_000: 52_671,
        2**63 - 1: None,
        -(2**63): None,
        None: None,
    }
    assert_expression_results(spark, utc_year, "BIGINT", cases)


def test_utc_date_handles_boundary_and_out_of_range_timestamps(spark):
    cases = {
        -1: date(1969, 12, 31),
        86_399: date(1970, 1, 1),
        2**63 - 1: None,
        None: None,
    }
    assert_expression_results(spark, utc_date, "BIGINT", cases)


def test_is_finite_is_never_null(spark):
    cases = {0.0: True, -1e308: True, inf: False, -inf: False, nan: False, None: False}
    assert_expression_results(spark, is_finite, "DOUBLE", cases)


def test_rmse_is_null_if_any_prediction_is_null(spark):
    scored_df = literal_table(
        spark, [(1.0, 4.0), (1.0, None)], "rating DOUBLE, prediction DOUBLE"
    )
    assert tuple(scored_df.agg(*error_metrics()).first()) == (2, 1, None)
    assert tuple(scored_df.dropna().agg(*error_metrics()).first()) == (1, 0, 3.0)


def test_solve_ridge_matches_dense_solver(spark):
    gram = np.array([[4.0, 1, 2], [1, 5, 3], [2, 3, 6]])
    row = (gram[np.triu_indices(3)].tolist(), [1.0, 2.0, 3.0])
    system_df = literal_table(spark, [row], "gram ARRAY<DOUBLE>, moment ARRAY<DOUBLE>")
    solution = system_df.select(solve_ridge("gram", "moment", [1.0, 2.0, 0.0])).first()[
        0
    ]
    assert solution == pytest.approx(
        np.linalg.solve(gram + np.diag([1, 2, 0]), [1, 2, 3])
    )
