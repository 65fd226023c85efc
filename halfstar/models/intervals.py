"""Prediction intervals by split conformal calibration (Vovk, Gammerman and Shafer, 2005).

Errors are larger for users and movies with few ratings, so held-out errors are bucketed into
*bands* by that support. Each band gets its own margin: the smallest one that covers a new error in
the band with the target probability, regardless of the error distribution.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, least, length, when, zeroifnull

from halfstar.functions.metrics import error
from halfstar.functions.numeric import ceil_div
from halfstar.models.additive import AdditiveModel
from halfstar.operators.ordering import with_running_sums
from halfstar.sources.sinks import write_table
from halfstar.sources.versions import ServedFolder
from halfstar.workspace import materialize

TARGET_COVERAGE = Fraction(9, 10)

_MARGIN_SCHEMA = "band INT, n_calibration BIGINT, margin DOUBLE"


def support_band() -> Column:
    """Return the number of digits in ``min(n_user_id, n_movie_id)``, or 0 if either is unseen."""
    support = least(zeroifnull("n_user_id"), zeroifnull("n_movie_id"))
    return when(support > 0, length(support.cast("string"))).otherwise(0).alias("band")


@dataclass(frozen=True)
class IntervalModel:
    """A movie and user model with an ``n_calibration`` count and a ``margin`` per ``band``."""

    model: AdditiveModel
    margins: DataFrame

    @classmethod
    def calibrate(
        cls,
        model: AdditiveModel,
        held_out: DataFrame,
        coverage: Fraction = TARGET_COVERAGE,
    ) -> "IntervalModel":
        """Compute the margins from enriched ratings that were held out from training.

        A band's margin is exactly the k-th smallest of its n absolute errors, where k is
        ``ceil(coverage * (n + 1))``. The margin is null for a band with fewer than k errors.
        """
        predictions = model.transform(held_out, fallback=True)
        error_counts = materialize(
            predictions.groupBy(support_band(), F.abs(error()).alias("size")).count()
        )
        k = ceil_div(
            (col("count_total") + 1) * coverage.numerator, coverage.denominator
        )
        margin = F.min(when(col("count_before") + col("count") >= k, col("size")))
        margins = (
            with_running_sums(error_counts, ["band"], ["size"], ["count"])
            .groupBy("band")
            .agg(F.sum("count").alias("n_calibration"), margin.alias("margin"))
        )
        return cls(model, materialize(margins))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``band``, ``n_calibration``, ``prediction``, ``lower_bound`` and ``upper_bound``.

        Unseen keys contribute 0 and values are not clipped. Bounds are null if there is no margin.
        """
        prediction = col("prediction")
        margin = col("margin")
        banded_df = self.model.transform(df, fallback=True).withColumn(
            "band", support_band()
        )
        # Safe to broadcast: a count has at most 19 digits, so there are at most 20 bands.
        return banded_df.join(broadcast(self.margins), "band", "left").select(
            *df.columns,
            "band",
            zeroifnull("n_calibration").alias("n_calibration"),
            prediction,
            (prediction - margin).alias("lower_bound"),
            (prediction + margin).alias("upper_bound"),
        )

    def save(self, path: str) -> None:
        """Publish the model and margins as one version, so that they are always loaded together."""
        with ServedFolder(
            self.margins.sparkSession, path
        ).new_live_version() as version_dir:
            self.model.write(version_dir)
            write_table(self.margins, f"{version_dir}/margins")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IntervalModel":
        """Load the live version at ``path``. Scoring with it doesn't require the ratings data."""
        version_dir = ServedFolder(spark, path).live()
        margins = spark.read.schema(_MARGIN_SCHEMA).parquet(f"{version_dir}/margins")
        return cls(AdditiveModel.read(spark, version_dir), margins)
