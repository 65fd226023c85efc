"""Predict the probability that a user likes a movie by logistic regression on additive effects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, zeroifnull

from halfstar.functions.numeric import double
from halfstar.functions.stars import FULL_RATING_RANGE, RatingRange, is_liked
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import DEFAULT_PENALTY, fit
from halfstar.operators.features import clip_ratings
from halfstar.workspace import materialize

# Catalogue attributes are fitted before movie_id so that they still differentiate unrated movies.
LIKING_CHAIN = ("genres", "year_release", "year_eval", "movie_id", "user_id")

# Keeps the weights finite when the classes are perfectly separable.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class LikeProbabilityModel:
    """A logistic model with one weight per effect of ``baseline``. Unseen keys contribute 0."""

    baseline: AdditiveModel
    intercept: float | None
    weights: Sequence[float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` to enriched rows. It is null only if the training set was empty."""
        effects = [zeroifnull(f"b_{effect.name}") for effect in self.baseline.effects]
        terms = (
            weight * effect
            for weight, effect in zip(self.weights, effects, strict=True)
        )
        probability = 1 / (1 + exp(-sum(terms, double(self.intercept))))
        return self.baseline.attach(df).select(
            *df.columns, probability.alias("probability")
        )


def _leave_one_out_effects(model: AdditiveModel) -> list[Column]:
    """Return each effect with the current row excluded, to prevent target leakage."""
    effects, residual = [], col("rating") - model.mu
    for name in (effect.name for effect in model.effects):
        effect, weight = col(f"b_{name}"), col(f"n_{name}") + model.penalty
        effects.append((effect * weight - residual) / (weight - 1))
        residual -= effect
    return effects


def fit_like_probability(
    train: DataFrame, rating_range: RatingRange = FULL_RATING_RANGE
) -> LikeProbabilityModel:
    """Fit a logistic regression from additive effects to like probability on all enriched ratings."""
    train = clip_ratings(
        train.withColumn("label", is_liked().cast("double")), rating_range
    )
    baseline = fit(train, LIKING_CHAIN, DEFAULT_PENALTY)
    if not baseline.n:
        return LikeProbabilityModel(baseline, None, [0.0] * len(LIKING_CHAIN))
    features = array_to_vector(array(*_leave_one_out_effects(baseline))).alias(
        "features"
    )
    # Effects and counts repeat across rows, so they compress far better than the derived features.
    input_cols = [
        f"{prefix}_{effect.name}"
        for effect in baseline.effects
        for prefix in ("b", "n")
    ]
    inputs_df = materialize(
        baseline.attach(train).select("label", "rating", *input_cols)
    )
    features_df = inputs_df.select("label", features)
    lr_model = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(features_df)
    return LikeProbabilityModel(
        baseline, lr_model.intercept, lr_model.coefficients.toArray().tolist()
    )
