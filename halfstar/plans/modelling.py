"""Fitting, scoring, tuning, comparing and publishing the additive models.

Errors are measured on the validation set: the probe rows whose user and movie both appear in the
training data.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from halfstar.functions import metrics
from halfstar.functions.numeric import double
from halfstar.jobs import promotion, publishing
from halfstar.jobs.refresh import RefreshableModel
from halfstar.jobs.study import run_study, study_lines
from halfstar.models import tuning
from halfstar.models.additive import AdditiveModel, is_covered, is_seen
from halfstar.models.evaluation import compute_split_errors
from halfstar.models.fitting import (
    GENRE_CHAIN,
    MOVIE_CHAIN,
    MOVIE_USER_KEYS,
    DEFAULT_PENALTY,
    fit,
    fit_path,
)
from halfstar.models.leaderboard import compare_models
from halfstar.operators import split
from halfstar.operators.features import enrich, union_by_kind
from halfstar.plans.inputs import (
    read_catalogue,
    read_enriched_probe,
    read_enriched_train,
    read_probe,
    read_train,
)
from halfstar.session import run_concurrently
from halfstar.sources.sinks import write_tables
from halfstar.sources.tables import ID_COLUMNS, literal_table, read_table, table_path
from halfstar.workspace import intermediate_tables, resolve_output_folder


def run_full_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end study on zip archives and write a leaderboard of ten models."""
    return run_study(
        spark,
        table_path(data_dir, "rating_archives"),
        resolve_output_folder(spark, output),
    )


def run_text_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the end-to-end study on plain-text rating and movie lines and write a leaderboard."""
    input_paths = [
        table_path(data_dir, name) for name in ("rating_lines", "movie_lines")
    ]
    return study_lines(spark, *input_paths, resolve_output_folder(spark, output))


@intermediate_tables()
def rmse_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the leaderboard of all ten additive models."""
    train = read_enriched_train(spark, data_dir)
    probe = read_enriched_probe(spark, data_dir)
    return publishing.write_leaderboard(
        compare_models(train, probe), resolve_output_folder(spark, output)
    )


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of the training ratings."""
    return read_train(spark, data_dir).agg(
        count("*").alias("n"), avg("rating").alias("mu")
    )


def _select_validation_rows(probe: DataFrame, train: DataFrame) -> DataFrame:
    return split.side(split.flag_known_ids(probe, train), split.VALIDATION)


def model_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline that always predicts the training mean."""
    (n_train, mu), validation = run_concurrently(
        spark,
        global_mean(spark, data_dir).first,
        lambda: _select_validation_rows(
            read_probe(spark, data_dir), read_train(spark, data_dir)
        ),
    )
    return validation.agg(
        lit(n_train).cast("bigint").alias("n_train"),
        double(mu).alias("mu"),
        count("*").alias("n"),
        metrics.rmse(double(mu)).alias("rmse"),
    )


def _compute_validation_error(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    train = read_train(spark, data_dir)
    probe_columns = ["rating", *ID_COLUMNS, *keys]
    model, validation = run_concurrently(
        spark,
        lambda: fit(read_enriched_train(spark, data_dir, ["rating", *keys]), keys),
        lambda: _select_validation_rows(
            read_enriched_probe(spark, data_dir, probe_columns), train
        ),
    )
    return model.transform(validation).agg(*metrics.error_metrics())


def model_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model with a genre effect."""
    return _compute_validation_error(spark, data_dir, GENRE_CHAIN[:1])


def model_genre_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model with genre and user effects."""
    return _compute_validation_error(spark, data_dir, GENRE_CHAIN[:2])


def model_genre_user_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model with genre, user and release-year effects."""
    return _compute_validation_error(spark, data_dir, GENRE_CHAIN[:3])


def model_genre_user_release_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model with genre, user, release-year and rating-year effects."""
    return _compute_validation_error(spark, data_dir, GENRE_CHAIN)


def model_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model with a movie effect."""
    return _compute_validation_error(spark, data_dir, MOVIE_CHAIN[:1])


def model_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and holdout RMSE for movie and user effects on a new split of the ratings."""
    split_df = split.split_with_coverage(read_train(spark, data_dir))
    model = fit(split.side(split_df, split.TRAIN), MOVIE_USER_KEYS)
    return compute_split_errors(model.transform(split_df)).select(
        "n_train", "n_validation", double(model.mu).alias("mu"), "train_rmse", "rmse"
    )


def model_movie_user_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model with movie, user and release-year effects."""
    return _compute_validation_error(spark, data_dir, MOVIE_CHAIN[:3])


def model_movie_user_release_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model with movie, user, release-year and rating-year effects."""
    return _compute_validation_error(spark, data_dir, MOVIE_CHAIN)


def model_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the movie chain with all four effects regularized by the default penalty."""
    model = _fit_movie_chain(spark, data_dir, DEFAULT_PENALTY)
    scored = model.transform(_read_movie_chain_probe(spark, data_dir, "rating")).filter(
        is_covered()
    )
    return scored.agg(*metrics.error_metrics())


def _fit_movie_chain(
    spark: SparkSession, data_dir: str, penalty: float = 0.0
) -> AdditiveModel:
    return fit(
        read_enriched_train(spark, data_dir, ["rating", *MOVIE_CHAIN]),
        MOVIE_CHAIN,
        penalty,
    )


def _read_movie_chain_probe(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return read_enriched_probe(spark, data_dir, [*columns, *MOVIE_CHAIN])


def residual_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie, user, release-year and rating-year effects as unregularized residual means."""
    return _fit_movie_chain(spark, data_dir).coefficients()


def genre_chain_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit genre, user, release-year and rating-year effects as unregularized residual means."""
    return fit(read_enriched_train(spark, data_dir), GENRE_CHAIN).coefficients()


def shrunk_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized movie effects as a lookup table keyed by ``movie_id``."""
    return fit(read_train(spark, data_dir), ["movie_id"], DEFAULT_PENALTY).table(
        "movie_id"
    )


def shrunk_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the movie chain's four effects, shrinking those of low-count keys toward zero."""
    return _fit_movie_chain(spark, data_dir, DEFAULT_PENALTY).coefficients()


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four effects for each probe row; keys unseen in training yield null."""
    with_effects = _fit_movie_chain(spark, data_dir).attach(
        _read_movie_chain_probe(spark, data_dir, "probe_id")
    )
    return with_effects.select("probe_id", *[f"b_{key}" for key in MOVIE_CHAIN])


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe rating with the predictions of the movie chain's four nested models."""
    model = _fit_movie_chain(spark, data_dir)
    aliases = ["after_movie", "after_user", "after_release", "prediction"]
    predictions = [
        model.truncated(n).prediction().alias(name)
        for n, name in enumerate(aliases, start=1)
    ]
    probe = _read_movie_chain_probe(spark, data_dir, "probe_id", "rating")
    return model.attach(probe).select("probe_id", "rating", *predictions)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie chain's training and validation RMSE."""
    train = read_enriched_train(spark, data_dir)
    combined_df = split.union_splits(train, read_enriched_probe(spark, data_dir))
    return compute_split_errors(
        fit(train, MOVIE_CHAIN).transform(combined_df).filter(is_covered())
    )


def score_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the genre chain to score probe rows whose movie is unseen in training."""
    model, movie_model = run_concurrently(
        spark,
        lambda: fit(read_enriched_train(spark, data_dir), GENRE_CHAIN),
        lambda: fit(read_train(spark, data_dir), ["movie_id"]),
    )
    cold_start_df = movie_model.attach(read_enriched_probe(spark, data_dir)).filter(
        ~is_seen("movie_id")
    )
    genre_prediction = model.truncated(1).prediction().alias("genre_prediction")
    return model.transform(cold_start_df).select(
        "probe_id", "movie_id", "rating", genre_prediction, "prediction"
    )


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized movie chain's validation RMSE for each of 41 penalties."""
    regularization_path = fit_path(
        read_enriched_train(spark, data_dir), MOVIE_CHAIN, tuning.PENALTY_GRID
    )
    return tuning.tuning_curve(
        regularization_path, read_enriched_probe(spark, data_dir)
    )


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the penalty that minimizes validation RMSE, along with that RMSE."""
    return tuning.select_best_penalty(lambda_sweep(spark, data_dir))


def cross_validated_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate 41 penalties by five-fold cross-validation on the training data only."""
    return tuning.cross_validate(read_train(spark, data_dir))


def separate_lambda_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search separate movie and user penalties from 0 to 10 and flag the best pair."""
    train = read_train(spark, data_dir)
    probe = read_probe(spark, data_dir)
    return tuning.grid_search_penalties(train, probe, range(11))


def publish_best_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the tuned model, reload it and score the validation set."""
    train = read_enriched_train(spark, data_dir)
    probe = read_enriched_probe(spark, data_dir)
    return publishing.publish_best(train, probe, resolve_output_folder(spark, output))


@intermediate_tables()
def write_submission(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every requested user-movie pair and write the predictions as text files."""
    requests = read_table(spark, data_dir, "score_requests")
    return publishing.publish_predictions(
        _fit_movie_chain(spark, data_dir, DEFAULT_PENALTY),
        enrich(requests, read_catalogue(spark, data_dir)),
        resolve_output_folder(spark, output),
    )


@intermediate_tables()
def write_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the regularized model's effects, predictions and error tables; return row counts."""
    model = _fit_movie_chain(spark, data_dir, DEFAULT_PENALTY)
    probe = _read_movie_chain_probe(spark, data_dir, "probe_id", "rating")
    scored = model.transform(probe).filter(is_covered())
    results = {
        "effects": model.coefficients(),
        "predictions": scored.select("probe_id", "rating", "prediction"),
    }
    output = resolve_output_folder(spark, output)
    tables = write_tables(results, output)
    error_df = tables["predictions"].agg(*metrics.error_metrics())
    tables |= write_tables({"error": error_df}, output)
    row_counts = [
        df.agg(lit(name).alias("table_name"), count("*").alias("n"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)


def refresh_model_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize a persisted movie and user model from the history and apply the rating feed."""
    model_store = RefreshableModel(spark, resolve_output_folder(spark, output))
    model_store.initialize(read_table(spark, data_dir, "ratings"))
    model_store.add(read_table(spark, data_dir, "rating_feed"))
    model = model_store.read()
    mean_rows = [("mu", 0, model.n, model.mu)] if model.n else []
    return union_by_kind(model.table("movie_id"), model.table("user_id")).unionByName(
        literal_table(
            spark, mean_rows, "kind STRING, id BIGINT, n BIGINT, effect DOUBLE"
        )
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain on merged data and promote if it beats the serving model on the latest ratings."""
    table_names = ("ratings", "movies", "rating_feed", "movie_updates")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    return promotion.retrain(*tables, resolve_output_folder(spark, output)).drop(
        "version"
    )


@intermediate_tables()
def publish_prediction_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model and its margins, then score every request with a 90% prediction interval."""
    output = resolve_output_folder(spark, output)
    train = read_enriched_train(spark, data_dir)
    probe = read_enriched_probe(spark, data_dir)
    publishing.publish_intervals(train, probe, output)
    requests = read_table(spark, data_dir, "score_requests")
    return publishing.deliver_intervals(
        enrich(requests, read_catalogue(spark, data_dir)), output
    )
