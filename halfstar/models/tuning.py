"""Regularization penalty tuning. Each search evaluates all its candidates in a single pass."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    var_pop,
    zeroifnull,
)

from halfstar.functions.metrics import error_metrics, rmse
from halfstar.functions.numeric import round_score, double
from halfstar.functions.sqltext import sql_array, sql_double
from halfstar.models.additive import is_covered
from halfstar.models.fitting import (
    MOVIE_USER_KEYS,
    PenaltyPath,
    Stage,
    fit_path,
    explode_penalties,
)
from halfstar.operators.features import count_and_total
from halfstar.operators.joins import lookup
from halfstar.operators.skew import aggregate_wide, build_hot_key_predicate
from halfstar.sources.tables import literal_table
from halfstar.workspace import materialize

# 0, 0.25, ..., 10
PENALTY_GRID = tuple(step / 4 for step in range(41))
DEFAULT_FOLDS = 5


def tuning_curve(path: PenaltyPath, validation: DataFrame) -> DataFrame:
    """Return the validation ``n``, ``n_unscored`` and ``rmse`` for each ``reg_param``.

    Only rows whose user and movie both occur in training are evaluated; both must be keys of the
    path. ``rmse`` is null if any such row is unscored because another of its keys is unseen.
    """
    metrics = (
        path.transform(validation)
        .filter(is_covered())
        .groupBy("slot")
        .agg(*error_metrics())
    )
    grid = literal_table(
        validation.sparkSession,
        list(enumerate(path.penalties)),
        "slot INT, reg_param DOUBLE",
    )
    return (
        grid.join(metrics, "slot", "left").fillna(0, ["n", "n_unscored"]).drop("slot")
    )


def _select_lowest_rmse(
    candidates: DataFrame, tiebreak_cols: Sequence[str]
) -> DataFrame:
    return (
        candidates.dropna(subset="rmse")
        .orderBy(round_score("rmse"), *tiebreak_cols)
        .limit(1)
    )


def select_best_penalty(curve: DataFrame) -> DataFrame:
    """Return the row with the lowest ``rmse``, breaking ties by the smaller penalty.

    The result is empty if every ``rmse`` is null.
    """
    return _select_lowest_rmse(curve.select("reg_param", "rmse"), ["reg_param"])


def mark_best(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_best``, true only for the lowest ``rmse``, breaking ties by the smaller ``keys``."""
    best = _select_lowest_rmse(candidates, keys).select(
        *keys, lit(True).alias("is_best")
    )
    marked = candidates.join(broadcast(best), list(keys), "left")
    return marked.fillna(False, ["is_best"]).select(*candidates.columns, "is_best")


def grid_search_penalties(
    train: DataFrame, validation: DataFrame, penalties: Sequence[int]
) -> DataFrame:
    """Return the movie and user model's ``rmse`` for each integer ``movie_reg`` and ``user_reg``.

    A user's residual sum depends only on the movie penalty, so one path covers the full grid.
    """
    path = fit_path(train, MOVIE_USER_KEYS, penalties)
    movie, user = path.stages
    effects_sql = f"{movie.effect_sql('slot', 'movie_reg')} + {user.effect_sql('slot', 'user_reg')}"
    penalty_array = sql_array(map(str, penalties))
    keys = ["movie_reg", "user_reg"]
    metrics = (
        path.attach(validation)
        .filter(is_covered())
        .select("*", posexplode(penalty_array).alias("slot", "movie_reg"))
        .withColumn("user_reg", explode(penalty_array))
        .groupBy(*keys)
        .agg(rmse(double(path.mu) + expr(effects_sql)).alias("rmse"))
    )
    grid = literal_table(
        train.sparkSession,
        list(product(penalties, repeat=2)),
        "movie_reg INT, user_reg INT",
    )
    return mark_best(materialize(grid.join(metrics, keys, "left")), keys)


def _fold_index(num_folds: int) -> Column:
    """Derive a rating's fold from its ids, so that duplicate user-movie pairs share a fold."""
    return pmod(
        col("user_id") % num_folds + col("movie_id") % num_folds, num_folds
    ).cast("int")


def _compute_out_of_fold_movie_sums(totals: DataFrame, num_folds: int) -> DataFrame:
    """Return each movie's row count ``n_all`` and ``fits``, its out-of-fold sums for every fold."""
    out_of_fold_sums = [
        {
            name: expr(f"sum({name}) FILTER (WHERE own_fold != {fold})")
            for name in ("n", "total")
        }
        for fold in range(num_folds)
    ]
    means = totals.agg(
        *[sums["total"] / sums["n"] for sums in out_of_fold_sums]
    ).first()
    fits = [
        struct(
            lit(fold).alias("fold"),
            double(means[fold]).alias("mu"),
            sums["n"].alias("n_movie_id"),
            (sums["total"] - sums["n"] * double(means[fold])).alias(
                "residual_movie_id"
            ),
        )
        for fold, sums in enumerate(out_of_fold_sums)
    ]
    return totals.groupBy("movie_id").agg(
        F.sum("n").alias("n_all"), array(*fits).alias("fits")
    )


def _compute_movie_squared_errors(
    totals: DataFrame, movie: Stage, penalties: Sequence[float]
) -> DataFrame:
    """Return each movie's held-out row count ``n`` and sum of squared errors ``squares``.

    The errors are those of the movie effect alone, without the user effect.
    """
    held_out = totals.join(movie.table, "movie_id").select("*", inline("fits"))
    effect = zeroifnull(expr(movie.effect_sql("slot", "reg_param")))
    mean_error = col("total") / col("n") - col("mu") - effect
    return explode_penalties(held_out.filter("fold = own_fold"), penalties).select(
        "reg_param",
        "fold",
        "n",
        (col("n") * (col("variance") + mean_error * mean_error)).alias("squares"),
    )


def _compute_user_residual_sums(
    rows: DataFrame, movie: Stage, penalties: Sequence[float]
) -> DataFrame:
    """Return the row count ``n`` and the summed ``residuals`` per user and fold.

    ``fitted`` holds them for the training rows and ``held`` for the held-out rows.
    """
    residuals = sql_array(
        f"sum(rating - mu - coalesce({movie.effect_sql(slot, penalty)}, 0))"
        for slot, penalty in enumerate(penalties)
    )
    return (
        rows.select("user_id", "rating", "own_fold", inline("fits"))
        .groupBy("user_id", "fold", expr("fold = own_fold").alias("is_held"))
        .agg(struct(count("*").alias("n"), residuals.alias("residuals")).alias("sums"))
        .groupBy("user_id", "fold")
        .agg(
            expr("first(sums) FILTER (WHERE NOT is_held)").alias("fitted"),
            expr("first(sums) FILTER (WHERE is_held)").alias("held"),
        )
        .dropna(subset=["fitted", "held"])
    )


def _compute_user_error_corrections(
    rows: DataFrame, movie: Stage, penalties: Sequence[float]
) -> DataFrame:
    """Return the correction that each user's effect ``b`` adds to the movie-only ``squares``.

    The correction is ``b * (n * b - 2 * s)`` for ``n`` held-out rows whose residuals sum to ``s``.
    It needs only the per-user sums, so they are neither materialized nor joined back to the rows.
    """
    joined = lookup(rows, movie.table, ["movie_id"], count="n_all")
    sum_residuals = partial(
        _compute_user_residual_sums, movie=movie, penalties=penalties
    )
    user_sums = aggregate_wide(
        joined, ["user_id"], build_hot_key_predicate(rows, ["user_id"]), sum_residuals
    )
    penalty_array = sql_array(map(sql_double, penalties))
    sums_by_penalty = arrays_zip(penalty_array, "fitted.residuals", "held.residuals")
    return (
        user_sums.select(
            "*", inline(sums_by_penalty).alias("reg_param", "fitted_sum", "held_sum")
        )
        .withColumn("b", expr("fitted_sum / (fitted.n + reg_param)"))
        .selectExpr(
            "reg_param", "fold", "0 AS n", "b * (held.n * b - 2 * held_sum) AS squares"
        )
    )


def cross_validate(
    ratings: DataFrame,
    penalties: Sequence[float] = PENALTY_GRID,
    num_folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Return the movie and user model's RMSE per ``reg_param`` and ``fold``, and pooled over folds.

    All folds and penalties share two passes and one join. Unseen keys have an effect of zero.
    """
    rows = ratings.select(
        *MOVIE_USER_KEYS, "rating", _fold_index(num_folds).alias("own_fold")
    )
    totals = rows.groupBy("movie_id", "own_fold").agg(
        *count_and_total(), var_pop("rating").alias("variance")
    )
    totals = materialize(totals)
    movie = Stage(
        ("movie_id",),
        materialize(_compute_out_of_fold_movie_sums(totals, num_folds)),
        is_first=True,
    )

    def compute_rmse(sse: Column, n: Column) -> Column:
        # Rounding can make the sum of squared errors of a perfect fit slightly negative.
        return sqrt(F.abs(sse) / n)

    window = Window.partitionBy("reg_param")
    return (
        _compute_movie_squared_errors(totals, movie, penalties)
        .unionByName(_compute_user_error_corrections(rows, movie, penalties))
        .groupBy("reg_param", "fold")
        .agg(F.sum("n").alias("n"), F.sum("squares").alias("squares"))
        .withColumn("rmse", compute_rmse(col("squares"), col("n")))
        .withColumn(
            "pooled_rmse",
            compute_rmse(F.sum("squares").over(window), F.sum("n").over(window)),
        )
        .drop("squares")
    )
