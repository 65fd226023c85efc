"""Diagnostics for the additive model: error analysis, confidence intervals and ablations."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.dates import utc_date
from halfstar.models import bootstrap, evaluation, experiments
from halfstar.models.additive import is_covered
from halfstar.models.fitting import (
    MOVIE_CHAIN,
    MOVIE_USER_KEYS,
    DEFAULT_PENALTY,
    fit_baseline,
    fit_path,
)
from halfstar.operators.features import with_rating_year
from halfstar.plans.inputs import (
    read_enriched_probe,
    read_enriched_train,
    read_probe,
    read_train,
)


def _score_with_baseline(
    spark: SparkSession, data_dir: str, probe: DataFrame
) -> DataFrame:
    """Score probe rows with the regularized movie and user model; unseen keys have zero effect."""
    return fit_baseline(read_train(spark, data_dir)).transform(probe, fallback=True)


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error by the number of training ratings for the movie and the user."""
    return evaluation.compute_error_by_support(
        _score_with_baseline(spark, data_dir, read_probe(spark, data_dir))
    )


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and bias per genre combination, release year and rating year."""
    scored = _score_with_baseline(spark, data_dir, read_enriched_probe(spark, data_dir))
    return evaluation.compute_error_by_segment(
        scored, ["genres", "year_release", "year_eval"]
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings per half star, with RMSE before and after clipping."""
    return evaluation.compute_calibration(
        _score_with_baseline(spark, data_dir, read_probe(spark, data_dir))
    )


def bootstrap_rmse_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the validation RMSE."""
    scored = _score_with_baseline(spark, data_dir, read_probe(spark, data_dir))
    return bootstrap.compute_rmse_interval(scored.filter(is_covered()), "probe_id")


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a per-user paired t-test of whether regularization significantly reduces the error."""
    path = fit_path(read_train(spark, data_dir), MOVIE_USER_KEYS, [0, DEFAULT_PENALTY])
    unregularized, regularized = map(path.prediction, path.penalties)
    validation = path.attach(read_probe(spark, data_dir)).filter(is_covered())
    return evaluation.run_paired_t_test(
        validation, incumbent=unregularized, challenger=regularized
    )


def effect_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the regularized ``MOVIE_CHAIN`` without each of its four keys and report the error."""
    train = read_enriched_train(spark, data_dir)
    probe = read_enriched_probe(spark, data_dir)
    return experiments.run_ablation(train, probe, MOVIE_CHAIN, DEFAULT_PENALTY)


def model_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether adding movie-year effects, then user-day effects, reduces the error."""
    train, probe = (
        with_rating_year(read_fn(spark, data_dir)).withColumn("day", utc_date("ts"))
        for read_fn in (read_train, read_probe)
    )
    keys = [*MOVIE_USER_KEYS, ("movie_id", "year_eval"), ("user_id", "day")]
    return experiments.compute_stepwise_errors(train, probe, keys, DEFAULT_PENALTY)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each year's ratings against a model trained on all earlier years."""
    dated_df = with_rating_year(read_train(spark, data_dir)).dropna(subset="year_eval")
    return experiments.run_backtest(dated_df, DEFAULT_PENALTY)


def shrinkage_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies before and after regularization to expose ranks driven by small samples."""
    return experiments.compute_rank_shift(read_train(spark, data_dir), DEFAULT_PENALTY)
