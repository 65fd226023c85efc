"""Incremental updates to a factor model from live ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, zeroifnull

from halfstar.functions.stars import HIGHEST_RATING, LOWEST_RATING
from halfstar.models.factors import FactorModel, FactorSettings, fit_factors, parameters
from halfstar.operators.features import (
    KIND_BY_ID_COLUMN,
    deduplicate_valid_events,
    pair_totals,
    filter_finite_ratings,
    union_by_kind,
    clip_ratings,
)
from halfstar.operators.graph import OPPOSITE_ID_COLUMN
from halfstar.operators.joins import lookup
from halfstar.sources.batches import UpsertTable
from halfstar.sources.tables import literal_table
from halfstar.sources.versions import VersionedTable
from halfstar.streaming.job import StreamJob
from halfstar.workspace import intermediate_tables


class OnlineFactorStream(StreamJob):
    """Incrementally updates the factors of the users and movies in each micro-batch of ratings.

    The accumulated normal equations are stored per user and per movie. Each batch adds to them and
    solves them again, users first, so it never reads the history and a new user has factors after
    one batch. Older terms were computed from the opposite side's factors at the time and go stale,
    so a periodic full refit is still needed.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history: DataFrame,
        settings: FactorSettings = FactorSettings(),
    ):
        super().__init__(spark, output)
        self._settings = settings
        state_schema = "n BIGINT, gram ARRAY<DOUBLE>, moment ARRAY<DOUBLE>, bias DOUBLE, factors ARRAY<DOUBLE>"
        self._tables = {
            key: UpsertTable(
                spark,
                f"{output}/{kind}s",
                f"{key} BIGINT, {state_schema}",
                keys=[key],
                hashed=[key],
            )
            for key, kind in KIND_BY_ID_COLUMN.items()
        }
        mean_table = VersionedTable(spark, f"{output}/mean")
        if not mean_table.committed():
            mean_table.write(
                literal_table(spark, [[self._fit_history(history)]], "mu DOUBLE")
            )
        self._mu = mean_table.read().first().mu or (LOWEST_RATING + HIGHEST_RATING) / 2

    @intermediate_tables()
    def _fit_history(self, history: DataFrame) -> float | None:
        """Initialize the user and movie tables from a full fit, and return the global mean."""
        model = fit_factors(
            filter_finite_ratings(history), self._settings, keep_equations=True
        )
        self._tables["user_id"].initialize(model.users)
        self._tables["movie_id"].initialize(model.movies)
        return model.mu

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_valid_events(stream.drop("ts", "logged_at"))

    def _known(self, key: str, pairs: DataFrame, batch_id: int) -> DataFrame:
        return self._tables[key].read(before=batch_id, among=pairs.select(key))

    def _update(
        self, key: str, pairs: DataFrame, other_factors: DataFrame, batch_id: int
    ) -> DataFrame:
        settings = self._settings
        other_key = OPPOSITE_ID_COLUMN[key]
        cold_start_defaults = {
            "bias": zeroifnull("bias"),
            "factors": coalesce("factors", settings.starting_factors(other_key)),
        }
        edges = lookup(
            pairs, parameters(other_factors, other_key), [other_key]
        ).withColumns(cold_start_defaults)
        previous_equations = self._known(key, pairs, batch_id).drop("bias", "factors")
        equations = previous_equations.unionByName(
            settings.equations(edges, key, self._mu)
        )
        return self._tables[key].write(
            settings.solve(settings.add_up(equations, key)), batch_id
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        pairs = self.staged(
            pair_totals(clip_ratings(batch, self._settings.rating_range))
        )
        users = self._update(
            "user_id", pairs, self._known("movie_id", pairs, batch_id), batch_id
        )
        self._update("movie_id", pairs, users, batch_id)

    def model(self) -> FactorModel:
        """Return the current model, ready for prediction."""
        users = self._tables["user_id"].read()
        movies = self._tables["movie_id"].read()
        return FactorModel(self._mu, self._settings.rank, users, movies)

    def result(self) -> DataFrame:
        model = self.model()
        factor_columns = [
            col("factors")[i].alias(f"factor_{i + 1}") for i in range(model.rank)
        ]
        return union_by_kind(model.movies, model.users).select(
            "kind", "id", "n", "bias", *factor_columns
        )
