"""Retrain the model and promote it only if it beats the serving model on the latest ratings.

Output layout::

    current_ratings/   the rating history merged with the events that aren't held out
    catalogue/         the movies with updates applied
    model/             all model versions, and the record of which one is live
    comparison/        error metrics from the latest champion/challenger comparison
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, struct

from halfstar.functions.metrics import rmse
from halfstar.functions.numeric import ceil_div, round_score
from halfstar.jobs.merges import Catalogue, CurrentRatings
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import MOVIE_CHAIN, DEFAULT_PENALTY, fit
from halfstar.operators.features import (
    enrich,
    filter_finite_ratings,
    prepare_training_rows,
)
from halfstar.operators.ordering import with_position
from halfstar.session import run_concurrently
from halfstar.sources.sinks import write_table
from halfstar.sources.tables import SCHEMAS, literal_table
from halfstar.sources.versions import ServedFolder
from halfstar.workspace import intermediate_tables, materialize

TEST_SHARE = Fraction(1, 10)

_COMPARISON_SCHEMA = (
    "model_name STRING, n_train BIGINT, n BIGINT, n_unseen BIGINT, rmse DOUBLE, is_live BOOLEAN, "
    "version STRING"
)


@dataclass(frozen=True)
class Release:
    """A saved model ``version`` with the ``movies`` snapshot used to look up release years."""

    version: str
    model: AdditiveModel
    movies: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, version: str) -> "Release":
        """Read the release from a version directory."""
        movies = spark.read.schema(SCHEMAS["movies"]).parquet(f"{version}/movies")
        return cls(version, AdditiveModel.read(spark, version), movies)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Release":
        """Load the live release under ``path``."""
        return cls.read(spark, ServedFolder(spark, path).live())

    @classmethod
    def train(
        cls,
        registry: ServedFolder,
        ratings: DataFrame,
        movies: DataFrame,
        penalty: float,
    ) -> "Release":
        """Fit the ``MOVIE_CHAIN`` model and save it as a new version without promoting it."""
        with registry.new_version() as version:
            movies = write_table(
                movies.select("movie_id", "title", "genres"), f"{version}/movies"
            )
            fit(prepare_training_rows(ratings, movies), MOVIE_CHAIN, penalty).write(
                version
            )
        return cls.read(registry.spark, version)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` to (user, movie, timestamp) rows. Unseen keys have zero effect."""
        return self.model.transform(enrich(rows, self.movies), fallback=True)

    def measure(self, ratings: DataFrame) -> Row:
        """Return ``n``, ``n_unseen`` (rows with an unseen key), ``rmse`` and ``rounded`` RMSE."""
        n_unseen = count_if(self.model.n_unseen() > 0).alias("n_unseen")
        metrics = self.transform(ratings).agg(
            count("*").alias("n"), n_unseen, rmse().alias("rmse")
        )
        return metrics.withColumn("rounded", round_score("rmse")).first()


def split_by_recency(
    feed: DataFrame, share: Fraction = TEST_SHARE
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate events and return (train, test), holding out the latest ``share``, rounded up."""
    events = materialize(feed.dropDuplicates(["event_id"]))
    order_by = ["logged_at", "event_id"]
    ranked = with_position(
        events.select(*order_by), [], [desc(name) for name in order_by]
    )
    n_holdout = ceil_div(col("group_size") * share.numerator, share.denominator)
    oldest_holdout = materialize(ranked.filter(col("position") == n_holdout - 1))
    cutoff = oldest_holdout.select(struct(*order_by)).scalar()
    is_holdout = coalesce(struct(*order_by) >= cutoff, lit(False))
    return events.filter(~is_holdout), events.filter(is_holdout)


@intermediate_tables()
def retrain(
    history: DataFrame,
    movies: DataFrame,
    feed: DataFrame,
    updates: DataFrame,
    output: str,
    penalty: float = DEFAULT_PENALTY,
    test_share: Fraction = TEST_SHARE,
) -> DataFrame:
    """Evaluate a ``retrained`` model against the ``serving`` one; write and return the comparison.

    The serving model is the live version, which the first run fits on the history. The retrained
    model is promoted only if it has a lower RMSE on the latest events, so a tie or a null RMSE
    keeps the serving model. Promotion is the last step: until then, or if the job is interrupted,
    scoring loads the serving model. A rejected model remains as a version for manual promotion.
    """
    spark = history.sparkSession
    registry = ServedFolder(spark, f"{output}/model")
    current_ratings = CurrentRatings(spark, f"{output}/current_ratings")
    catalogue = Catalogue(spark, f"{output}/catalogue")

    def get_or_train_serving() -> Release:
        if not registry.promotions():
            registry.promote(Release.train(registry, history, movies, penalty).version)
        return Release.read(spark, registry.live())

    def merge_ratings() -> DataFrame:
        train_events, test_events = split_by_recency(feed, test_share)
        current_ratings.initialize(history)
        current_ratings.apply(train_events)
        return filter_finite_ratings(test_events)

    def merge_movies() -> None:
        catalogue.initialize(movies)
        catalogue.apply(updates)

    serving, test, _ = run_concurrently(
        spark, get_or_train_serving, merge_ratings, merge_movies
    )
    merged = materialize(current_ratings.read().drop("event_id"))
    retrained = Release.train(registry, merged, catalogue.read(), penalty)
    old, new = run_concurrently(
        spark, lambda: serving.measure(test), lambda: retrained.measure(test)
    )
    improved = None not in (old.rounded, new.rounded) and new.rounded < old.rounded
    rows = [
        (
            "serving",
            serving.model.n,
            old.n,
            old.n_unseen,
            old.rmse,
            not improved,
            serving.version,
        ),
        (
            "retrained",
            retrained.model.n,
            new.n,
            new.n_unseen,
            new.rmse,
            improved,
            retrained.version,
        ),
    ]
    comparison = write_table(
        literal_table(spark, rows, _COMPARISON_SCHEMA), f"{output}/comparison"
    )
    if improved:
        registry.promote(retrained.version)
    return comparison
