"""Test additive models against exact, hand-computed results on a small dataset."""

import pytest

from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import GENRE_CHAIN, MOVIE_CHAIN, fit, fit_path
from halfstar.models.leaderboard import compare_models
from halfstar.models.tuning import select_best_penalty, cross_validate, tuning_curve
from halfstar.operators.features import enrich
from halfstar.sources.tables import literal_table
from tests.support import assert_same_rows, table

END_OF_1999 = 946_684_799
START_OF_2000 = 946_684_800
MOVIES = [
    (1, "Alpha (1995)", "Comedy|Drama"),
    (2, '"Beta" Returns, The (1995)', "Action"),
    (3, "Gamma: Part 2 (Gamma deux) (1998)", "Action"),
    (4, "Unrated (1998)", "Action"),
]
TRAIN = [
    (1, 1, 5.0, END_OF_1999),
    (1, 2, 3.0, END_OF_1999),
    (2, 1, 4.0, START_OF_2000),
    (2, 3, 2.0, START_OF_2000),
    (3, 2, 4.5, START_OF_2000),
    (3, 3, 2.5, END_OF_1999),
]
VALIDATION = [
    (1, 3, 3.0, START_OF_2000),
    (2, 2, 3.5, END_OF_1999),
    (3, 1, 4.5, START_OF_2000),
]
EXPECTED_EFFECTS = {
    0: {
        "movie_id": {1: 1, 2: 1 / 4, 3: -5 / 4},
        "user_id": {1: -1 / 8, 2: -3 / 8, 3: 1 / 2},
        "year_release": {1995: 1 / 32, 1998: -1 / 16},
        "year_eval": {1999: -1 / 12, 2000: 1 / 12},
    },
    1: {
        "movie_id": {1: 2 / 3, 2: 1 / 6, 3: -5 / 6},
        "user_id": {1: 1 / 18, 2: -5 / 18, 3: 2 / 9},
        "year_release": {1995: 7 / 45, 1998: -7 / 27},
        "year_eval": {1999: -13 / 135, 2000: 19 / 270},
    },
}


def build_enriched_ratings(spark, rows):
    return enrich(table(spark, "ratings", rows), table(spark, "movies", MOVIES))


@pytest.fixture(scope="module")
def path(spark):
    return fit_path(
        build_enriched_ratings(spark, TRAIN), MOVIE_CHAIN, list(EXPECTED_EFFECTS)
    )


@pytest.mark.parametrize("penalty", EXPECTED_EFFECTS)
def test_effects_are_regularized_means_of_residuals(path, penalty):
    model = path.at(penalty)
    assert (model.mu, model.n) == (3.5, 6)
    for key, expected in EXPECTED_EFFECTS[penalty].items():
        assert dict(model.table(key).drop("n").collect()) == pytest.approx(expected)


def test_leaderboard_reports_expected_rmse_and_penalty(spark):
    comparison = compare_models(
        build_enriched_ratings(spark, TRAIN), build_enriched_ratings(spark, VALIDATION)
    )
    leaderboard = comparison.leaderboard.collect()
    genre_rmses = [0.288675, 0.790569, 0.748262, 0.988212]
    movie_rmses = [0.456435, 0.586302, 0.624479, 0.616082]
    assert [round(row.rmse, 6) for row in leaderboard] == [
        0.645497,
        *genre_rmses,
        *movie_rmses,
        0.176254,
    ]
    assert [row.reg_param for row in leaderboard] == [0] * 9 + [2.25]


def test_predictions_are_not_clipped(spark, path):
    scored_df = path.at(0).transform(build_enriched_ratings(spark, VALIDATION[2:]))
    assert scored_df.first().prediction == pytest.approx(5.114583)


def test_unseen_year_yields_null_rmse_and_no_best_penalty(spark, path):
    probe_df = build_enriched_ratings(
        spark, [*VALIDATION, (1, 1, 3.0, 0), (9, 1, 3.0, END_OF_1999)]
    )
    curve_df = tuning_curve(path, probe_df)
    assert_same_rows(curve_df, [(0.0, 4, 1, None), (1.0, 4, 1, None)])
    assert select_best_penalty(curve_df).isEmpty()
    leaderboard = compare_models(
        build_enriched_ratings(spark, TRAIN), probe_df
    ).leaderboard.collect()
    assert [row.step for row in leaderboard if row.rmse is None] == [4, 8, 9]
    assert leaderboard[9].reg_param is None


def test_unseen_movie_requires_fallback_or_genre_chain(spark, path):
    unseen_df = build_enriched_ratings(spark, [(1, 4, 3.0, END_OF_1999)])
    assert path.at(0).transform(unseen_df).first().prediction is None
    assert (
        path.at(0).truncated(2).transform(unseen_df, fallback=True).first().prediction
        == 3.375
    )
    assert (
        fit(build_enriched_ratings(spark, TRAIN), GENRE_CHAIN[:1])
        .transform(unseen_df)
        .first()
        .prediction
        == 3.0
    )


def test_best_penalty_skips_nulls_and_breaks_ties_by_smallest_penalty(spark):
    points = [(0.0, None), (1.0, 0.5 + 1e-12), (2.0, 0.5), (3.0, 0.6)]
    curve_df = literal_table(spark, points, "reg_param DOUBLE, rmse DOUBLE")
    assert select_best_penalty(curve_df).first().reg_param == 1.0


def test_cross_validation_requires_two_non_empty_folds(spark):
    ratings_df = table(spark, "ratings", [(1, 1, 4.0, 0), (2**63 - 1, 5, 2.0, 0)])
    assert_same_rows(cross_validate(ratings_df, [0]), [(0.0, 2, 2, None, None)])


def test_fit_rejects_negative_penalty(spark):
    with pytest.raises(ValueError, match="at least 0"):
        fit(build_enriched_ratings(spark, TRAIN), ["movie_id"], -1)


@pytest.mark.parametrize("rating", [None, float("nan")])
def test_fit_rejects_null_or_nan_rating(spark, rating):
    with pytest.raises(Exception, match="no finite rating"):
        fit(build_enriched_ratings(spark, [*TRAIN, (1, 1, rating, 0)]), ["movie_id"])


def test_load_restores_latest_saved_model(spark, path, tmp_path):
    path.at(0).save(str(tmp_path))
    path.at(1).save(str(tmp_path))
    loaded = AdditiveModel.load(spark, str(tmp_path))
    assert (loaded.penalty, [effect.name for effect in loaded.effects]) == (
        1,
        list(MOVIE_CHAIN),
    )
    assert_same_rows(loaded.coefficients(), path.at(1).coefficients())
    assert all(str(tmp_path) in file for file in loaded.coefficients().inputFiles())
