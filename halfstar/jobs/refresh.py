"""Incremental refresh of a saved movie and user effects model, equivalent to a full refit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import DEFAULT_PENALTY, extend_path, start_path
from halfstar.operators.features import (
    deduplicate_valid_events,
    pair_totals,
    filter_finite_ratings,
)
from halfstar.sources.sinks import write_table
from halfstar.sources.tables import literal_table
from halfstar.sources.versions import VersionedFolder
from halfstar.workspace import intermediate_tables, materialize


class RefreshableModel:
    """A versioned model that saves the aggregates needed for incremental updates.

    Each version contains the model, the cumulative ``movie_totals``, and only its own delta of
    ``pair_totals`` and ``event_ids``, so a refresh never rewrites the history. It still scans all
    pair totals once, because a change in a movie's effect changes the effect of every user who
    rated that movie.
    """

    def __init__(
        self, spark: SparkSession, path: str, penalty: float = DEFAULT_PENALTY
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._penalty = penalty

    @intermediate_tables()
    def initialize(self, history: DataFrame) -> None:
        """Fit and save the initial model from the rating history, unless a model already exists."""
        if not self._versions.committed():
            self._publish(
                filter_finite_ratings(history),
                literal_table(self._spark, [], "event_id BIGINT"),
            )

    @intermediate_tables()
    def add(self, events: DataFrame) -> None:
        """Publish a new version that includes the unprocessed events, if there are any."""
        events = deduplicate_valid_events(
            events.select("event_id", "user_id", "movie_id", "rating")
        )
        processed_ids = self._read("event_ids", self._versions.committed())
        new_events = materialize(events.join(processed_ids, "event_id", "left_anti"))
        if not new_events.isEmpty():
            self._publish(new_events, new_events.select("event_id"))

    def read(self) -> AdditiveModel:
        """Read the latest version of the model."""
        return AdditiveModel.read(self._spark, self._versions.latest())

    def _read(self, table: str, versions: list[str]) -> DataFrame:
        return self._spark.read.parquet(*[f"{version}/{table}" for version in versions])

    def _publish(self, ratings: DataFrame, event_ids: DataFrame) -> None:
        previous_versions = self._versions.committed()
        with self._versions.new_version() as version:
            write_table(event_ids, f"{version}/event_ids")
            totals = write_table(pair_totals(ratings), f"{version}/pair_totals").drop(
                "user_id"
            )
            if previous_versions:
                totals = totals.unionByName(
                    self._read("movie_totals", previous_versions[-1:])
                )
            totals = totals.groupBy("movie_id").agg(
                F.sum("n").alias("n"), F.sum("total").alias("total")
            )
            totals = write_table(totals, f"{version}/movie_totals")
            movie_reg_path = start_path(totals, "movie_id", [self._penalty])
            all_pair_totals = self._read("pair_totals", [*previous_versions, version])
            extend_path(movie_reg_path, all_pair_totals, ["user_id"]).at(
                self._penalty
            ).write(version)
