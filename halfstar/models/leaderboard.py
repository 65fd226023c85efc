"""Compare ten additive models, from the global mean to the tuned model, on held-out ratings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.functions.metrics import rmse
from halfstar.models.additive import AdditiveModel, is_covered
from halfstar.models.fitting import GENRE_CHAIN, MOVIE_CHAIN, fit, fit_path
from halfstar.models.tuning import PENALTY_GRID, select_best_penalty, tuning_curve
from halfstar.session import run_concurrently
from halfstar.sources.tables import literal_table
from halfstar.workspace import materialize

# Leaderboard labels, in step order.
MODEL_NAMES = (
    "Base Line average Model",
    "Movie Genre Model",
    "Movie Genre & User effect Model",
    "Movie Genre, User & Release Year effect Model",
    "Movie Genre, User, Release Year & Evaluation Year effect Model",
    "Movie effect Model",
    "Movie & User effect Model",
    "Movie, User & Release Year effect Model",
    "Movie, User, Release Year & Evaluation Year effect Model",
    "Regularized Movie, User, Release Year & Evaluation Year effect Model",
)


@dataclass(frozen=True)
class ModelComparison:
    """The leaderboard, the tuning curve for its last step, and the full models keyed by name."""

    leaderboard: DataFrame
    curve: DataFrame
    models: dict[str, AdditiveModel]


def _compute_nested_model_errors(
    genre: AdditiveModel, movie: AdditiveModel, probe: DataFrame
) -> list:
    """Return the RMSE of the global mean and each prefix of both chains on covered probe rows."""
    movie_predictions = {
        f"after_{n}": movie.truncated(n).prediction()
        for n in range(1, len(MOVIE_CHAIN) + 1)
    }
    covered_df = movie.attach(probe).filter(is_covered()).withColumns(movie_predictions)
    scored_df = genre.attach(covered_df.select(*probe.columns, *movie_predictions))
    genre_predictions = [
        genre.truncated(n).prediction() for n in range(len(GENRE_CHAIN) + 1)
    ]
    return list(
        scored_df.agg(*map(rmse, [*genre_predictions, *movie_predictions])).first()
    )


def compare_models(train: DataFrame, probe: DataFrame) -> ModelComparison:
    """Fit and score all ten models on enriched rows.

    Only two fits are needed: models in a chain share their earlier effects, and the unregularized
    movie chain is the tuned one at penalty 0. The penalty is tuned on the evaluation rows, so the
    last RMSE is slightly optimistic; :func:`~halfstar.models.tuning.cross_validate` avoids this.
    """
    spark = train.sparkSession
    genre_model, movie_path = run_concurrently(
        spark,
        lambda: fit(train, GENRE_CHAIN),
        lambda: fit_path(train, MOVIE_CHAIN, PENALTY_GRID),
    )
    models = {"genre_chain": genre_model, "movie_chain": movie_path.at(0)}
    errors, curve = run_concurrently(
        spark,
        lambda: _compute_nested_model_errors(*models.values(), probe),
        lambda: materialize(tuning_curve(movie_path, probe)),
    )
    best = select_best_penalty(curve).first()
    if best:
        models["regularized"] = movie_path.at(best.reg_param)
    results = [*((0.0, error) for error in errors), best or (None, None)]
    leaderboard = literal_table(
        spark,
        [(step, method, *results[step]) for step, method in enumerate(MODEL_NAMES)],
        "step INT, method STRING, reg_param DOUBLE, rmse DOUBLE",
    )
    return ModelComparison(leaderboard, curve, models)
