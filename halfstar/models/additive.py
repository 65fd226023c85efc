"""Additive rating model: a prediction is the global mean plus one effect per key.

This is the baseline predictor from Koren, "Factor in the Neighbors" (2010), generalized to any
ordered list of keys. Models are fitted by :mod:`halfstar.models.fitting`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from halfstar.functions.numeric import double
from halfstar.operators.joins import is_broadcastable, lookup, lookup_counted
from halfstar.sources.sinks import write_tables
from halfstar.sources.tables import ID_COLUMNS, literal_table
from halfstar.sources.versions import ServedFolder
from halfstar.workspace import intermediate_tables

_SUMMARY_SCHEMA = "mu DOUBLE, n BIGINT, penalty DOUBLE, keys ARRAY<ARRAY<STRING>>"


def key_name(columns: Sequence[str]) -> str:
    """Return the name used for a key's output columns and stored table."""
    return "_".join(columns)


def is_seen(*key_names: str) -> Column:
    """Return whether the row's values for all the given keys were seen in training.

    Requires the columns added by :meth:`AdditiveModel.attach`.
    """
    return reduce(and_, [col(f"n_{name}").isNotNull() for name in key_names])


def is_covered() -> Column:
    """Return whether both the user and the movie were seen in training.

    Requires the columns added by :meth:`AdditiveModel.attach`.
    """
    return is_seen(*ID_COLUMNS)


@dataclass(frozen=True)
class Effect:
    """Fitted table for one key: training count ``n`` and ``effect`` per value of ``columns``."""

    columns: tuple[str, ...]
    table: DataFrame

    @property
    def name(self) -> str:
        return key_name(self.columns)

    def attach(self, df: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add ``b_<name>`` and ``n_<name>``, both null for key values not seen in training.

        Hot keys are detected from ``df``, or ``like`` if given; streams use the training counts.
        Passing ``df`` itself as ``like`` indicates that it is cheap to scan, which lets rows with
        frequent keys skip the shuffle.
        """
        count_col = f"n_{self.name}"
        table = self.table.withColumnsRenamed(
            {"n": count_col, "effect": f"b_{self.name}"}
        )
        if like is df and not df.isStreaming:
            return lookup_counted(df, table, self.columns, count_col, by_sample=True)
        return lookup(
            df, table, self.columns, count_col if df.isStreaming else None, like
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A model fitted on ``n`` rows. If ``n`` is 0, ``mu`` is None and all predictions are null."""

    mu: float | None
    n: int
    penalty: float
    effects: tuple[Effect, ...]

    def table(self, name: str) -> DataFrame:
        """Return the fitted table for the named key."""
        return {effect.name: effect.table for effect in self.effects}[name]

    def truncated(self, n_stages: int) -> "AdditiveModel":
        """Return a model with only the first ``n_stages`` keys.

        Later stages never change earlier ones, so no refit is needed.
        """
        return replace(self, effects=self.effects[:n_stages])

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each key's effect and training count onto a batch or streaming DataFrame.

        Broadcastable tables are joined last, so that their columns are never shuffled.
        """
        joined, added_cols = df, {}
        for effect in sorted(
            self.effects, key=lambda effect: is_broadcastable(effect.table)
        ):
            n_cols = len(joined.columns)
            joined = effect.attach(joined, like=df)
            added_cols[effect.name] = joined.columns[n_cols:]
        output_cols = [
            *df.columns,
            *(name for effect in self.effects for name in added_cols[effect.name]),
        ]
        if output_cols == joined.columns:
            return joined
        return joined.select(*[f"`{name.replace('`', '``')}`" for name in output_cols])

    def prediction(self, fallback: bool = False) -> Column:
        """Return the predicted rating, unclipped and unrounded, for rows from :meth:`attach`.

        An unseen key makes the prediction null, or contributes 0 if ``fallback`` is set.
        """
        terms = [col(f"b_{effect.name}") for effect in self.effects]
        if fallback:
            terms = [coalesce(term, lit(0.0)) for term in terms]
        return sum(terms, double(self.mu))

    def n_unseen(self) -> Column:
        """Return the number of keys not seen in training, for rows from :meth:`attach`."""
        return sum(
            ((~is_seen(effect.name)).cast("int") for effect in self.effects), lit(0)
        )

    def transform(self, df: DataFrame, fallback: bool = False) -> DataFrame:
        """Add the columns from :meth:`attach` and a ``prediction`` column."""
        return self.attach(df).withColumn("prediction", self.prediction(fallback))

    def predict(
        self, df: DataFrame, output_col: str, fallback: bool = True
    ) -> DataFrame:
        """Add only the prediction, as ``output_col``, so several models can score the same rows."""
        return self.attach(df).select(
            *df.columns, self.prediction(fallback).alias(output_col)
        )

    def coefficients(self) -> DataFrame:
        """Return ``stage``, ``key_value``, ``n`` and ``effect`` rows, with ``mu`` as a stage."""
        stage_dfs = [
            effect.table.select(
                lit(effect.name).alias("stage"),
                _key_to_string(effect.columns).alias("key_value"),
                "n",
                "effect",
            )
            for effect in self.effects
        ]
        mean_df = literal_table(
            stage_dfs[0].sparkSession,
            [("mu", None, self.n, self.mu)] if self.n else [],
            "stage STRING, key_value STRING, n BIGINT, effect DOUBLE",
        )
        return reduce(DataFrame.unionByName, stage_dfs, mean_df)

    def write(self, folder: str) -> None:
        """Write a ``summary`` table and one table per key directly to ``folder``."""
        keys = [list(effect.columns) for effect in self.effects]
        summary = literal_table(
            self.effects[0].table.sparkSession,
            [(self.mu, self.n, self.penalty, keys)],
            _SUMMARY_SCHEMA,
        )
        tables = {f"effects/{effect.name}": effect.table for effect in self.effects}
        write_tables({"summary": summary, **tables}, folder)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "AdditiveModel":
        """Read a model written to ``folder`` by :meth:`write`."""
        summary = (
            spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{folder}/summary").first()
        )
        effects = tuple(
            Effect(
                tuple(columns),
                spark.read.parquet(f"{folder}/effects/{key_name(columns)}"),
            )
            for columns in summary["keys"]
        )
        return cls(summary["mu"], summary["n"], summary["penalty"], effects)

    def save(self, path: str) -> None:
        """Publish the model as a new version. The previous one stays live until this completes."""
        with ServedFolder(
            self.effects[0].table.sparkSession, path
        ).new_live_version() as folder:
            self.write(folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load the live version at ``path``. Scoring does not require the training data."""
        return cls.read(spark, ServedFolder(spark, path).live())

    @classmethod
    def load_or_publish(
        cls, spark: SparkSession, path: str, fit: Callable[[], "AdditiveModel"]
    ) -> "AdditiveModel":
        """Load the model at ``path``, fitting it only on first use so that restarts reuse it."""
        if not ServedFolder(spark, path).promotions():
            with intermediate_tables():
                fit().save(path)
        return cls.load(spark, path)


def _key_to_string(columns: Sequence[str]) -> Column:
    return (struct(*columns) if len(columns) > 1 else col(columns[0])).cast("string")
