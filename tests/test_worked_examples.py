"""Test queries against hand-computed results on minimal input tables."""

from math import log2, sqrt

import pytest

from halfstar.plans.registry import QUERIES
from tests.support import assert_same_rows, write_tables

IN_1970, IN_2001, IN_2033 = 0, 10**9, 2 * 10**9

# The global mean is 3. The two rows differ on every grouping key, so with a regularization penalty of 3
# each effect explains a quarter of the residual: the errors go from 2 to 1.5, 1.125, 0.84375 and 0.6328125.
OPPOSITE_RATINGS = [(1, 1, 5.0, IN_1970), (2, 2, 1.0, IN_2001)]
MOVIES = [
    (1, "One (1991)", "Drama"),
    (2, "Two (1992)", "Horror"),
    (3, "Three (1991)", "Drama"),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def test_time_drift(run):
    # The probe row is two days after the first rating and matches it on every key except user-day.
    result = run(
        "model_time_drift",
        ratings=OPPOSITE_RATINGS,
        probe_ratings=[(0, 1, 1, 4.0, 172_800)],
    )
    errors = [(1.5, 0.5), (1.125, 0.125), (0.84375, 0.15625), (0.6328125, 0.15625)]
    assert_same_rows(
        result, [(step, 2, *pair) for step, pair in enumerate(errors, start=1)]
    )


def test_ablation(run):
    # The probe row matches the first rating on movie and release year, and the second on user and rating year.
    probe = [(0, 2, 1, 3.0, IN_2001)]
    result = run(
        "effect_ablation", ratings=OPPOSITE_RATINGS, movies=MOVIES, probe_ratings=probe
    )
    effect_1 = 0.5
    effect_2 = 0.375
    effect_3 = 0.28125
    effect_4 = 0.2109375
    expected = [
        ("none", 0.6328125, effect_1 - effect_2 + effect_3 - effect_4),
        ("movie_id", 0.84375, effect_1 - effect_2 + effect_3),
        ("user_id", 0.84375, effect_1 + effect_2 - effect_3),
        ("year_release", 0.84375, effect_2 + effect_3 - effect_1),
        ("year_eval", 0.84375, effect_1 - effect_2 + effect_3),
    ]
    assert_same_rows(result, expected)


def test_backfitting(run):
    # Both effects converge to the fixed point of b = (2 - b) / 4.
    effects = [("movie", 1, 1, 0.5, 0.4), ("user", 1, 1, 0.375, 0.4)]
    negated_effects = [
        (kind, 2, 1, -initial, -final) for kind, _, _, initial, final in effects
    ]
    assert_same_rows(
        run("backfit_effects", ratings=OPPOSITE_RATINGS), effects + negated_effects
    )


def test_backtest(run):
    # In 2001 the prediction falls back to the global mean of 5. In 2033 it is 3 + 0.5 - 0.375.
    result = run(
        "yearly_backtest",
        ratings=[*OPPOSITE_RATINGS, (2, 1, 4.0, IN_2033), (1, 1, 0.5, None)],
    )
    assert_same_rows(result, [(2001, 1, 1, 1, 4.0, 4.0), (2033, 2, 1, 0, 0.875, 1.0)])


def test_reliability(run):
    # Users 1 and 2 have equal weights, so the score stays at 3 and each deviates by 2 stars.
    # User 3's mean rating matches the score.
    ratings = [(1, 1, 5.0, 0), (2, 1, 1.0, 0), (3, 1, 2.0, 0), (3, 1, 4.0, 0)]
    expected_users = [("user", 1, 1, 0.2), ("user", 2, 1, 0.2), ("user", 3, 1, 1.0)]
    assert_same_rows(
        run("rater_reliability", ratings=ratings),
        [("movie", 1, 3, 3.0), *expected_users],
    )


def test_blend(run):
    # For a cold-start user, the genre model predicts 3.5, 2.5 and 3.5, and the movie model 3.5, 2.5 and 3.
    probe = [(1, 9, 1, 4.5, 0), (2, 9, 2, 1.5, 0), (3, 9, 3, 3.5, 0)]
    row = run(
        "blend_model_chains",
        ratings=OPPOSITE_RATINGS,
        movies=MOVIES,
        probe_ratings=probe,
    ).first()
    assert tuple(row) == pytest.approx(
        (3, -6, 1, 2, sqrt(2 / 3), sqrt(0.75), 0), abs=1e-6
    )


def test_long_tail(run):
    ratings = [
        (1, 1, None, 0),
        (1, 1, 3.0, 0),
        (1, 1, 3.0, 0),
        (1, 2, 3.0, 0),
        (1, 3, 3.0, 0),
    ]
    expected_movies = [
        ("movie", 1, 1, 3, 3, 0.6),
        ("movie", 4, 1, 1, 1, 0.8),
        ("movie", 7, 1, 1, 1, 1.0),
    ]
    assert_same_rows(
        run("long_tail_shares", ratings=ratings),
        [*expected_movies, ("user", 1, 1, 5, 5, 1.0)],
    )


def test_split_balance(run):
    probe = [
        (1, 1, 1, 5.0, IN_1970),
        (2, 1, 3, 2.0, IN_2001),
        *[(3, 1, 9, 2.0, IN_2001)] * 2,
    ]
    expected = [
        ("rating", 3, 1, 0.75, 0.75),
        ("genres", 3, 1, 0.5, 0.5),
        ("year_release", 3, 1, 0.5, 0.5),
        ("year_eval", 2, 0, 0.25, 0.25),
    ]
    result = run(
        "split_balance", ratings=OPPOSITE_RATINGS, movies=MOVIES, probe_ratings=probe
    )
    assert_same_rows(result, expected)
