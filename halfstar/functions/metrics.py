"""Error metrics that evaluate predictions against the ``rating`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, sqrt, when

from halfstar.functions.numeric import as_column


def error(prediction: Column | str = "prediction") -> Column:
    """Return the signed error per row: prediction minus rating."""
    return as_column(prediction) - col("rating")


def squared_error(prediction: Column | str = "prediction") -> Column:
    """Return the squared error per row."""
    return F.pow(error(prediction), 2)


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return the root mean squared error, or null if any prediction is null.

    Ignoring null predictions, as ``avg`` does, would reward a model for skipping difficult rows.
    """
    all_scored = count(prediction) == count("*")
    return when(all_scored, sqrt(avg(squared_error(prediction))))


def error_metrics() -> list[Column]:
    """Return the aggregates ``n`` (row count), ``n_unscored`` (null predictions) and ``rmse``."""
    n_unscored = count_if(col("prediction").isNull())
    return [count("*").alias("n"), n_unscored.alias("n_unscored"), rmse().alias("rmse")]


def mean_absolute_error(prediction: Column | str = "prediction") -> Column:
    """Return the mean absolute error (MAE)."""
    return avg(F.abs(error(prediction)))


def mean_error(prediction: Column | str = "prediction") -> Column:
    """Return the mean signed error (bias), which is positive when the model overpredicts."""
    return avg(error(prediction))
