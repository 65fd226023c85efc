"""Jobs that publish models and their predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.models.additive import AdditiveModel, is_covered
from halfstar.models.fitting import MOVIE_CHAIN, DEFAULT_PENALTY, fit, fit_path
from halfstar.models.intervals import IntervalModel
from halfstar.models.leaderboard import ModelComparison
from halfstar.models.tuning import PENALTY_GRID, select_best_penalty, tuning_curve
from halfstar.sources.sinks import (
    reconcile_row_counts,
    write_delimited,
    write_table,
    write_tables,
)
from halfstar.sources.tables import literal_table
from halfstar.workspace import intermediate_tables

_PREDICTIONS_SCHEMA = (
    "probe_id BIGINT, rating DOUBLE, reg_param DOUBLE, prediction DOUBLE"
)


def write_leaderboard(comparison: ModelComparison, output: str) -> DataFrame:
    """Write the ``leaderboard`` and ``tuning_curve`` tables and return the leaderboard."""
    tables = {"leaderboard": comparison.leaderboard, "tuning_curve": comparison.curve}
    return write_tables(tables, output)["leaderboard"]


@intermediate_tables()
def publish_best(train: DataFrame, probe: DataFrame, output: str) -> DataFrame:
    """Tune the ``MOVIE_CHAIN`` penalty, publish the best ``model`` and write its ``predictions``.

    The published model is reloaded for scoring, which verifies that it is usable. If no penalty is
    selected, no model is published and any previous model stays active.
    """
    spark = train.sparkSession
    reg_path = fit_path(train, MOVIE_CHAIN, PENALTY_GRID)
    curve = write_table(tuning_curve(reg_path, probe), f"{output}/tuning_curve")
    best = select_best_penalty(curve).first()
    if best is None:
        return write_table(
            literal_table(spark, [], _PREDICTIONS_SCHEMA), f"{output}/predictions"
        )

    reg_path.at(best.reg_param).save(f"{output}/model")
    model = AdditiveModel.load(spark, f"{output}/model")
    predictions = (
        model.transform(probe)
        .filter(is_covered())
        .select(
            "probe_id", "rating", lit(model.penalty).alias("reg_param"), "prediction"
        )
    )
    return write_table(predictions, f"{output}/predictions")


def publish_predictions(
    model: AdditiveModel, requests: DataFrame, output: str
) -> DataFrame:
    """Score every enriched request and write ``submission`` as delimited files with headers."""
    predictions = model.attach(requests).select(
        "request_id",
        model.n_unseen().alias("n_unseen"),
        model.prediction().alias("prediction"),
        model.prediction(fallback=True).alias("fallback_prediction"),
    )
    written = write_delimited(predictions, f"{output}/submission")
    count_mismatches = (
        requests.select("request_id", lit(1).alias("open"))
        .unionByName(written.select("request_id", lit(-1).alias("open")))
        .groupBy("request_id")
        .agg(F.sum("open").alias("open"))
        .filter(col("open") != 0)
    )
    reconcile_row_counts(
        "Requests not answered exactly once", 0, count_mismatches.count()
    )
    return written


@intermediate_tables()
def publish_intervals(
    train: DataFrame, probe: DataFrame, output: str, penalty: float = DEFAULT_PENALTY
) -> None:
    """Publish a ``MOVIE_CHAIN`` model with prediction intervals calibrated on the probe set."""
    IntervalModel.calibrate(fit(train, MOVIE_CHAIN, penalty), probe).save(
        f"{output}/model"
    )


def deliver_intervals(requests: DataFrame, output: str) -> DataFrame:
    """Score every enriched request using only the published ``model``, and write ``intervals``.

    The result is empty if the model had no training rows.
    """
    interval_model = IntervalModel.load(requests.sparkSession, f"{output}/model")
    requests = requests.filter(lit(interval_model.model.n > 0))
    intervals = interval_model.transform(requests).drop(
        *requests.drop("request_id").columns
    )
    written = write_table(intervals, f"{output}/intervals")
    reconcile_row_counts("Answered requests", requests.count(), written.count())
    return written
