"""Models that go beyond a single pass of additive effects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from halfstar.functions.stars import is_liked
from halfstar.models import alternating, taste
from halfstar.models.blend import fit_linear_blend
from halfstar.models.content import predict_from_content
from halfstar.models.factors import fit_factors
from halfstar.models.fitting import GENRE_USER_KEYS, DEFAULT_PENALTY, fit, fit_baseline
from halfstar.models.liking import fit_like_probability
from halfstar.operators.features import links
from halfstar.plans.inputs import (
    read_catalogue,
    read_enriched_probe,
    read_enriched_train,
    read_probe,
    read_train,
)
from halfstar.session import run_concurrently

ACTIVE_USER_MOVIES = 10
TASTE_CLUSTERS = 6


def model_user_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probe ratings as the baseline plus each user's affinity for individual genres."""
    train = read_train(spark, data_dir)
    probe = read_probe(spark, data_dir)
    movies = read_catalogue(spark, data_dir)
    return taste.predict_with_genre_affinity(
        probe, "probe_id", fit_baseline(train), train, movies
    )


def backfit_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfit movie and user effects for ten iterations to reduce dependence on fitting order."""
    return alternating.backfit(read_train(spark, data_dir), DEFAULT_PENALTY)


def rater_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie scores and user weights, down-weighting users far from the consensus."""
    return alternating.compute_reliability_scores(read_train(spark, data_dir))


def factor_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probe ratings from latent factors, using the baseline for unseen users or movies."""
    train = read_train(spark, data_dir)
    baseline, model = run_concurrently(
        spark, lambda: fit_baseline(train), lambda: fit_factors(train)
    )
    scored = baseline.predict(read_probe(spark, data_dir), "baseline")
    prediction = coalesce("learned", "baseline").alias("prediction")
    return (
        model.predict(scored, "learned")
        .dropna(subset="baseline")
        .select("probe_id", "rating", "baseline", prediction)
    )


def content_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every catalogue movie from its individual genres and release decade."""
    train = read_train(spark, data_dir)
    movies = read_catalogue(spark, data_dir)
    return predict_from_content(train, movies, DEFAULT_PENALTY)


def liked_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each probe row is rated four stars or higher."""
    model = fit_like_probability(read_enriched_train(spark, data_dir))
    predictions = model.predict(read_enriched_probe(spark, data_dir)).dropna(
        subset="probability"
    )
    return predictions.select("probe_id", is_liked().alias("liked"), "probability")


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active users into six clusters by the genres of the movies they rate."""
    rated_movies = links(read_train(spark, data_dir))
    movies = read_catalogue(spark, data_dir)
    genre_shares = taste.compute_genre_shares(rated_movies, movies, ACTIVE_USER_MOVIES)
    return taste.cluster_users(genre_shares, TASTE_CLUSTERS)


def blend_model_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares blend of the genre-based and movie-based models on the probe rows."""
    genre_model, movie_model = run_concurrently(
        spark,
        lambda: fit(
            read_enriched_train(spark, data_dir), GENRE_USER_KEYS, DEFAULT_PENALTY
        ),
        lambda: fit_baseline(read_train(spark, data_dir)),
    )
    scored = genre_model.predict(read_enriched_probe(spark, data_dir), "genre")
    return fit_linear_blend(movie_model.predict(scored, "movie"), "genre", "movie")
