"""Test ML models against exact solutions where they exist, and by holdout accuracy otherwise."""

import numpy as np
import pytest

from halfstar.models.content import predict_from_content
from halfstar.models.factors import FactorSettings, fit_factors
from halfstar.models.liking import fit_like_probability
from halfstar.operators.features import enrich
from halfstar.plans import learning
from halfstar.plans.inputs import read_catalogue, read_train
from halfstar.plans.inputs_sql import BASELINE_CTES, build_query
from tests.support import assert_same_rows, connect_duckdb, table, write_tables


def reference_ridge_predictions(data_dir):
    features_query = build_query(
        """SELECT movie_id, movie_id IN (SELECT movie_id FROM movies),
                  list_append(ARRAY(SELECT genre FROM movie_genres g WHERE g.movie_id = m.movie_id),
                              '|' || coalesce(floor(year_release / 10)::VARCHAR, '')),
                  ARRAY(SELECT rating FROM train t WHERE t.movie_id = m.movie_id)
           FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM train) m
           LEFT JOIN catalogue USING (movie_id)"""
    )
    movies = connect_duckdb(data_dir).sql(features_query).fetchall()
    if not movies:
        return []
    feature_names = sorted({name for _, _, features, _ in movies for name in features})
    movie_matrix = np.array(
        [
            [1.0, *(name in features for name in feature_names)]
            for _, _, features, _ in movies
        ]
    )
    design = movie_matrix.repeat([len(ratings) for *_, ratings in movies], axis=0)
    targets = np.concatenate([ratings for *_, ratings in movies])
    weights = np.linalg.solve(
        design.T @ design + np.diag([0] + [3] * len(feature_names)), design.T @ targets
    )
    return [
        (movie, len(ratings), prediction)
        for (movie, in_catalogue, _, ratings), prediction in zip(
            movies, movie_matrix @ weights, strict=True
        )
        if in_catalogue
    ]


def test_content_model_matches_ridge_regression(spark, any_dir):
    assert_same_rows(
        learning.content_rating_model(spark, any_dir),
        reference_ridge_predictions(any_dir),
    )


def test_content_model_iterative_solver_matches_ridge_regression(spark, awkward_dir):
    train_df = read_train(spark, awkward_dir)
    movies_df = read_catalogue(spark, awkward_dir)
    predictions_df = predict_from_content(train_df, movies_df, 3.0, direct_features=0)
    assert_same_rows(predictions_df, reference_ridge_predictions(awkward_dir))


@pytest.mark.parametrize("rating, steps", [(3.0, 0), (1e200, 10)])
def test_iterative_solver_raises_on_non_convergence_or_overflow(
    spark, tmp_path, monkeypatch, rating, steps
):
    monkeypatch.setattr("halfstar.models.content._STEPS_PER_FEATURE", steps)
    data_dir = write_tables(
        tmp_path, ratings=[(1, 1, rating, 0)], movies=[(1, "A", "Drama")]
    )
    train_df = read_train(spark, data_dir)
    movies_df = read_catalogue(spark, data_dir)
    with pytest.raises(ArithmeticError, match="stalled"):
        predict_from_content(train_df, movies_df, 3.0, direct_features=0)


def test_content_model_predicts_null_without_ratings(spark, tmp_path):
    data_dir = write_tables(tmp_path, movies=[(1, "A (1995)", "Drama")])
    assert_same_rows(learning.content_rating_model(spark, data_dir), [(1, 0, None)])


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_factor_model_beats_baseline_and_falls_back_for_unseen_ids(
    spark, any_dir, medium_dir
):
    query = "SELECT probe_id, prediction AS expected, n_1 + n_2 IS NULL AS unseen FROM base_probe_2"
    baseline_pdf = connect_duckdb(any_dir).sql(build_query(BASELINE_CTES, query)).df()
    result_pdf = learning.factor_model_predictions(spark, any_dir).toArrow().to_pandas()
    assert sorted(result_pdf.probe_id) == sorted(baseline_pdf.probe_id)
    joined_pdf = result_pdf.merge(baseline_pdf)
    assert (
        np.allclose(joined_pdf.baseline, joined_pdf.expected)
        and np.isfinite(joined_pdf.prediction).all()
    )
    assert (joined_pdf.prediction == joined_pdf.baseline)[joined_pdf.unseen].all()
    if any_dir == medium_dir:
        max_rmse = 0.97 * root_mean_square(joined_pdf.baseline - joined_pdf.rating)
        assert root_mean_square(joined_pdf.prediction - joined_pdf.rating) < max_rmse


def test_predictions_stay_in_range_with_extreme_ratings(spark):
    outliers = [
        (1, 1, 1e30, 0),
        (2, 1, 1.7e308, 0),
        (2, 2, 1.7e308, 0),
        (1, 2, -1e18, 0),
    ]
    ratings_df = table(spark, "ratings", outliers)
    assert all(
        0 < row.prediction < 6
        for row in fit_factors(ratings_df).predict(ratings_df).collect()
    )
    enriched_df = enrich(ratings_df, table(spark, "movies", []))
    assert all(
        0 <= row.probability <= 1
        for row in fit_like_probability(enriched_df).predict(enriched_df).collect()
    )


def test_factor_model_does_not_clip_without_rating_range(spark):
    ratings_df = table(spark, "ratings", [(1, 1, 80.0, 0), (2, 1, 80.0, 0)])
    model = fit_factors(ratings_df, FactorSettings(rounds=1, rating_range=None))
    assert model.predict(ratings_df).first().prediction == pytest.approx(80)


def test_like_probability_uses_genre_and_year_features_for_unrated_movies(
    spark, tmp_path
):
    ts_1970, ts_2001 = 0, 10**9
    movies = [
        (m, f"M ({1990 + m % 2})", ["Drama", "Horror"][m // 2 % 2]) for m in range(44)
    ]
    ratings = [
        (user, m, 5 - m % 2 / 2 - m // 2 % 2 - user % 3 / 2 - (ts > 0) / 2, ts)
        for user in range(9)
        for m in range(4, 44)
        for ts in (ts_1970, ts_2001)
    ]
    probe = [(m, 1, m, 3.0, ts_1970) for m in range(3)] + [(3, 1, 0, 3.0, ts_2001)]
    data_dir = write_tables(
        tmp_path, movies=movies, ratings=ratings, probe_ratings=probe
    )
    rows = sorted(learning.liked_probability(spark, data_dir).collect())
    p_base, p_newer_release, p_horror, p_rated_later = (row.probability for row in rows)
    assert p_base > p_newer_release > p_horror and p_base > p_rated_later > p_horror


def test_like_probability_is_in_unit_interval_and_beats_base_rate(
    spark, any_dir, medium_dir
):
    connection = connect_duckdb(any_dir)
    result_df = learning.liked_probability(spark, any_dir)
    expected = connection.sql(
        build_query("SELECT probe_id, rating >= 4 FROM probe")
    ).fetchall()
    assert_same_rows(result_df.drop("probability"), expected)
    result_pdf = result_df.toArrow().to_pandas()
    assert result_pdf.probability.between(0, 1).all()
    if any_dir == medium_dir:
        [(base_rate,)] = connection.sql(
            build_query("SELECT avg((rating >= 4)::INT) FROM train")
        ).fetchall()
        max_brier_score = 0.8 * np.mean(np.square(result_pdf.liked - base_rate))
        assert (
            np.mean(np.square(result_pdf.liked - result_pdf.probability))
            < max_brier_score
        )


@pytest.mark.parametrize("rating, probability", [(1.0, 0.0), (5.0, 1.0)])
def test_like_probability_handles_single_class_training_data(
    spark, tmp_path, rating, probability
):
    probe = [(7, 1, 2, 3.0, 0)]
    data_dir = write_tables(tmp_path, ratings=[(1, 1, rating, 0)], probe_ratings=probe)
    assert_same_rows(
        learning.liked_probability(spark, data_dir), [(7, False, probability)]
    )


def test_clusters_report_exact_centroid_distances_and_low_inertia(
    spark, any_dir, medium_dir
):
    genre_shares_query = build_query(
        """sizes AS (
            SELECT user_id, count(*) AS n_movies FROM links GROUP BY ALL HAVING n_movies >= 10)""",
        """SELECT user_id, n_movies, coalesce(genre, '') AS genre, count(genre) / n_movies AS share
           FROM links JOIN sizes USING (user_id) LEFT JOIN movie_genres USING (movie_id)
           GROUP BY user_id, n_movies, movie_genres.genre""",
    )
    index_cols = ["user_id", "n_movies"]
    vectors = (
        connect_duckdb(any_dir)
        .sql(genre_shares_query)
        .df()
        .pivot(index=index_cols, columns="genre")
        .fillna(0)
    )
    result_pdf = learning.user_taste_clusters(spark, any_dir).toArrow().to_pandas()
    result_pdf = result_pdf.set_index(index_cols).sort_index()
    assert list(result_pdf.index) == list(vectors.index)
    if result_pdf.empty:
        return
    centroids = vectors.groupby(result_pdf.cluster_id).mean()
    distances = centroids.apply(
        lambda centroid: ((vectors - centroid) ** 2).sum(axis=1), axis=1
    ).T
    expected_distances = [
        distances.at[user, cluster] for user, cluster in result_pdf.cluster_id.items()
    ]
    assert np.allclose(result_pdf.distance, expected_distances, rtol=0, atol=1e-9)
    assert (result_pdf.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    if any_dir == medium_dir:
        assert list(centroids.index) == list(range(6))
        assert (
            result_pdf.distance.sum()
            < 0.6 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
        )


def test_clustering_separates_users_differing_only_in_rare_genres(spark, tmp_path):
    common_movie = (-1, "All", "|".join(f"Common {i}" for i in range(256)))
    movies = [
        common_movie,
        *[(movie, "Niche", f"Rare {movie // 10}") for movie in range(60)],
    ]
    user_movies = {
        user: [-1, *range(user // 10 * 10, user // 10 * 10 + 10)] for user in range(60)
    }
    ratings = [
        (user, movie, 3.0, 0) for user in user_movies for movie in user_movies[user]
    ]
    data_dir = write_tables(tmp_path, movies=movies, ratings=ratings)
    rows = learning.user_taste_clusters(spark, data_dir).collect()
    assert len({row.cluster_id for row in rows}) == 6
    assert sum(row.distance for row in rows) == pytest.approx(0, abs=1e-9)
