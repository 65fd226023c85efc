"""Content-based rating prediction: ridge regression on individual genres and release decade.

Movies with the same features are aggregated into one observation (a profile), weighted by rating
count, so the regression runs on a table far smaller than the catalogue.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from halfstar.functions.catalogue import release_year, single_genres
from halfstar.operators.features import count_and_total
from halfstar.operators.joins import lookup
from halfstar.sources.tables import literal_table
from halfstar.workspace import IterationCheckpointer, materialize

# Up to this many features, the normal equations are small enough to solve on the driver.
MAX_DIRECT_SOLVE_FEATURES = 500

_INTERCEPT = "intercept"
_TOLERANCE = 1e-11
# Exact arithmetic needs at most one iteration per feature; the margin allows for rounding error.
_STEPS_PER_FEATURE = 10


def _feature_names() -> Column:
    """Return a movie's sorted feature names. An unknown decade is a separate feature."""
    decade = floor(release_year("title") / 10).cast("string")
    genres = transform(
        single_genres("genres"), lambda genre: concat(lit("genre "), genre)
    )
    other_features = array(lit(_INTERCEPT), concat_ws(" ", lit("decade"), decade))
    return sort_array(concat(genres, other_features))


def _explode_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("feature", explode("features"))


def _predict(profiles: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each profile's ``prediction``: the sum of the ``weight`` of its features."""
    return (
        lookup(_explode_features(profiles), weights, ["feature"])
        .groupBy(*profiles.columns)
        .agg(F.sum("weight").alias("prediction"))
    )


def _solve_directly(profiles: DataFrame, terms: list) -> DataFrame:
    feature_index = {term.feature: i for i, term in enumerate(terms)}
    gram = np.diag([term.penalty for term in terms])
    feature_pairs = _explode_features(profiles).withColumn("other", explode("features"))
    for feature, other, n in (
        feature_pairs.groupBy("feature", "other").sum("n").collect()
    ):
        gram[feature_index[feature], feature_index[other]] += n
    weights = np.linalg.solve(gram, [term.moment for term in terms]).tolist()
    rows = list(zip(feature_index, weights, strict=True))
    return literal_table(profiles.sparkSession, rows, "feature STRING, weight DOUBLE")


def _solve_conjugate_gradient(profiles: DataFrame, terms: DataFrame) -> DataFrame:
    """Solve by conjugate gradient with a diagonal preconditioner, keeping all vectors distributed.

    Raises ``ArithmeticError`` if the solver stalls or overflows, rather than returning unconverged
    weights.
    """
    residual = col("residual")
    direction = col("direction")
    preconditioned = residual / (col("n") + col("penalty"))
    matvec = col("product") + col("penalty") * direction
    terms = terms.withColumns({"weight": lit(0.0), "residual": col("moment")})
    terms = terms.withColumn("direction", preconditioned)

    checkpointer = IterationCheckpointer()
    sq_norm, n_features = terms.agg(
        F.sum(residual * preconditioned), count("*")
    ).first()
    threshold = sq_norm * _TOLERANCE**2
    steps_left = _STEPS_PER_FEATURE * n_features
    while not (np.isfinite(sq_norm) and sq_norm <= threshold):
        if not (np.isfinite(sq_norm) and steps_left):
            raise ArithmeticError(
                f"The regression stalled at a squared residual of {sq_norm:g}"
            )
        steps_left -= 1
        products = (
            _explode_features(
                _predict(profiles, terms.select("feature", direction.alias("weight")))
            )
            .groupBy("feature")
            .agg(F.sum(col("n") * col("prediction")).alias("product"))
        )
        terms = checkpointer.advance(terms.drop("product").join(products, "feature"))
        step = sq_norm / terms.agg(F.sum(direction * matvec)).first()[0]
        terms = terms.withColumns(
            {
                "weight": col("weight") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        prev_sq_norm = sq_norm
        sq_norm = terms.agg(F.sum(residual * preconditioned)).first()[0]
        terms = terms.withColumn(
            "direction", preconditioned + sq_norm / prev_sq_norm * direction
        )
    return terms.select("feature", "weight")


def predict_from_content(
    train: DataFrame,
    movies: DataFrame,
    penalty: float,
    direct_features: int = MAX_DIRECT_SOLVE_FEATURES,
) -> DataFrame:
    """Return the rating count ``n`` and ``prediction`` for every catalogue movie, rated or not.

    The intercept is not penalized, and features that appear in no rated movie have zero weight.
    """
    totals = train.groupBy("movie_id").agg(*count_and_total())
    movie_features = materialize(
        movies.withColumn("listed", lit(True))
        .join(totals, "movie_id", "full")
        .select("movie_id", "listed", _feature_names().alias("features"), "n", "total")
    )
    profiles = materialize(
        movie_features.groupBy("features").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
    )
    rated_profiles = profiles.dropna(subset="n")
    terms = (
        _explode_features(rated_profiles)
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("moment"))
        .withColumn(
            "penalty", when(col("feature") == _INTERCEPT, 0.0).otherwise(penalty)
        )
    )
    collected_terms = terms.take(direct_features + 1)
    if len(collected_terms) <= direct_features:
        weights = _solve_directly(rated_profiles, collected_terms)
    else:
        weights = _solve_conjugate_gradient(rated_profiles, materialize(terms))
    predictions = materialize(_predict(profiles.select("features"), weights))
    return lookup(movie_features.filter("listed"), predictions, ["features"]).select(
        "movie_id", zeroifnull("n").alias("n"), "prediction"
    )
