"""Test that factor model iterations shuffle little data and match a reference ALS solver."""

import re
from collections import defaultdict

import numpy as np
import pytest

from halfstar.models.factors import FactorSettings, fit_factors
from halfstar.plans.registry import QUERIES
from tests.support import LARGE_TABLE_CONF, settings, table, write_tables

# Five popular movies and many rare ones. User 0 has a third of the ratings, including repeated
# ratings of the same movie.
RATINGS = [
    (i % 37 if i % 3 else 0, i % 5 if i % 4 else 5 + i // 8, i * i % 9 / 2 + 1, i)
    for i in range(600)
]


def reference_solve_factors(side, fixed_factors, mu, config):
    """Solve the bias and factors per user (side 0) or movie (side 1), with the other side fixed."""
    rows_by_id = defaultdict(list)
    for rating in RATINGS:
        bias, *factors = fixed_factors[rating[1 - side]]
        rows_by_id[rating[side]].append([rating[2] - mu - bias, 1, *factors])
    solutions = {}
    for id_, rows in rows_by_id.items():
        y, x = np.array(rows)[:, 0], np.array(rows)[:, 1:]
        ridge_penalty = config.factor_penalty + config.penalty_per_rating * len(rows)
        penalties = np.diag([config.bias_penalty, *[ridge_penalty] * config.rank])
        solutions[id_] = np.linalg.solve(x.T @ x + penalties, x.T @ y)
    return solutions


@pytest.mark.parametrize(("rank", "values"), [(4, {}), (2, LARGE_TABLE_CONF), (8, {})])
def test_single_iteration_matches_reference_als(spark, rank, values):
    config = FactorSettings(rank=rank, rounds=1)
    ratings_df = table(spark, "ratings", RATINGS)
    with settings(spark, values):
        model = fit_factors(ratings_df, config)
    mu = np.mean([rating[2] for rating in RATINGS])
    initial_factors = {}
    for movie, factors in ratings_df.select(
        "movie_id", config.starting_factors("movie_id")
    ).collect():
        residuals = [rating[2] - mu for rating in RATINGS if rating[1] == movie]
        initial_factors[movie] = [
            sum(residuals) / (len(residuals) + config.bias_penalty),
            *factors,
        ]
    user_factors = reference_solve_factors(0, initial_factors, mu, config)
    sides = [
        (model.users, user_factors),
        (model.movies, reference_solve_factors(1, user_factors, mu, config)),
    ]
    for side, (actual, expected) in enumerate(sides):
        rows = sorted(actual.collect())
        assert [row[0] for row in rows] == sorted(expected)
        for id_, n, bias, factors in rows:
            assert n == sum(rating[side] == id_ for rating in RATINGS)
            assert [bias, *factors] == pytest.approx(expected[id_], abs=1e-10)


@pytest.mark.parametrize(
    "name",
    [
        "factor_model_predictions",
    ],
)
def test_only_high_degree_movies_are_pre_aggregated_per_block(
    spark, tmp_path, written_tables, name
):
    QUERIES[name](spark, write_tables(tmp_path, ratings=RATINGS))
    columns = ["movie_id", "n", "bias", "factors"]
    iteration_plans = [
        plan for plan, rows in written_tables if rows.column_names == columns
    ]
    assert len(iteration_plans) == FactorSettings().rounds
    for plan in iteration_plans:
        assert re.search(r"Exchange hashpartitioning\(movie_id.*\n.*Union", plan)
        assert "ArrowEvalPython" not in plan and "hashpartitioning(user_id" not in plan
