"""Least-squares linear blend of two models' predictions, computed in a single aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from halfstar.functions.metrics import rmse

# Below these tolerances, a prediction's variance, or the fraction not explained by the other
# prediction, is floating-point noise, and the blend has no unique solution.
_ZERO_VARIANCE_TOLERANCE = 1e-20
_COLLINEARITY_TOLERANCE = 1e-11


def fit_linear_blend(scored: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return one row with the least-squares ``intercept``, the weights, and all three RMSEs.

    For prediction columns ``x`` and ``y`` these are ``w_x``, ``w_y``, ``x_rmse``, ``y_rmse`` and
    ``blend_rmse``. The blend's coefficients and RMSE are null if there is no unique solution.
    """
    moments = scored.agg(
        count("*").alias("n"),
        *[rmse(name).alias(f"{name}_rmse") for name in (first_col, second_col)],
        avg(first_col).alias("x"),
        avg(second_col).alias("y"),
        avg("rating").alias("r"),
        var_pop(first_col).alias("xx"),
        var_pop(second_col).alias("yy"),
        var_pop("rating").alias("rr"),
        covar_pop(first_col, second_col).alias("xy"),
        covar_pop(first_col, "rating").alias("xr"),
        covar_pop(second_col, "rating").alias("yr"),
    )
    x, y, r, xx, yy, rr, xy, xr, yr = map(col, "x y r xx yy rr xy xr yr".split())
    determinant = xx * yy - xy * xy
    is_unique = (
        (xx > _ZERO_VARIANCE_TOLERANCE)
        & (yy > _ZERO_VARIANCE_TOLERANCE)
        & (determinant > _COLLINEARITY_TOLERANCE * xx * yy)
    )
    w_x = when(is_unique, (xr * yy - yr * xy) / determinant)
    w_y = when(is_unique, (yr * xx - xr * xy) / determinant)
    return moments.select(
        "n",
        (r - w_x * x - w_y * y).alias("intercept"),
        w_x.alias(f"w_{first_col}"),
        w_y.alias(f"w_{second_col}"),
        f"{first_col}_rmse",
        f"{second_col}_rmse",
        sqrt(F.abs(rr - w_x * xr - w_y * yr)).alias("blend_rmse"),
    )
