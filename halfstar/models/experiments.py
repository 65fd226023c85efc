"""Experiments that refit the additive model to measure the contribution of each component."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from halfstar.functions.metrics import rmse
from halfstar.functions.numeric import round_score
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import Key, fit, fit_path, to_row_totals
from halfstar.operators.features import count_and_total
from halfstar.operators.joins import lookup, semi_join, anti_join
from halfstar.operators.ordering import with_running_sums
from halfstar.operators.skew import (
    SALT_COLUMN,
    choose_partition_count,
    compute_salt_counts,
    salt_rows,
    replicate_for_salts,
)
from halfstar.session import run_concurrently
from halfstar.sources.tables import ID_COLUMNS, literal_table
from halfstar.workspace import materialize

# An account only exceeds this many distinct years if it has outlier timestamps.
MAX_TYPICAL_YEARS = 64


def _compute_stage_train_errors(
    model: AdditiveModel, variance: float | None
) -> list[tuple]:
    """Return each stage's number of fitted values and the training RMSE after that stage.

    A value with ``n`` rows and effect ``b`` lowers the squared error by ``b * b * (n + 2 *
    penalty)``, so the error can be derived from the fitted tables and the rating variance without
    scoring any rows.
    """
    if not model.n:
        return [(0, None)] * len(model.effects)
    explained_variance = (
        F.sum(F.pow("effect", 2) * (col("n") + 2 * model.penalty)) / model.n
    )
    stage_stats = [
        effect.table.agg(lit(step), count("*"), explained_variance)
        for step, effect in enumerate(model.effects)
    ]
    stage_errors = []
    for _, n_values, gain in sorted(reduce(DataFrame.union, stage_stats).collect()):
        variance -= gain
        stage_errors.append((n_values, sqrt(max(variance, 0.0))))
    return stage_errors


def _compute_rating_variance(train: DataFrame) -> float | None:
    return train.agg(var_pop("rating")).first()[0]


def compute_stepwise_errors(
    train: DataFrame, probe: DataFrame, keys: Sequence[Key], penalty: float
) -> DataFrame:
    """Compute training and probe RMSE after each ``step`` of a fit. Unseen keys contribute zero."""
    model = fit(train, keys, penalty)
    steps = range(1, len(keys) + 1)
    rmse_aggs = [
        rmse(model.truncated(step).prediction(fallback=True)) for step in steps
    ]
    train_errors, probe_errors = run_concurrently(
        train.sparkSession,
        lambda: _compute_stage_train_errors(model, _compute_rating_variance(train)),
        model.attach(probe).agg(*rmse_aggs).first,
    )
    return literal_table(
        train.sparkSession,
        [(step, *train_errors[step - 1], probe_errors[step - 1]) for step in steps],
        "step INT, n_keys BIGINT, train_rmse DOUBLE, probe_rmse DOUBLE",
    )


def run_ablation(
    train: DataFrame, probe: DataFrame, keys: Sequence[str], penalty: float
) -> DataFrame:
    """Compute training and probe RMSE for the full model (``none``) and a refit without each key.

    Each refit reuses the stages before the omitted key, since those would not change. Refits that
    keep every id column also share a single join of the id effects to the probe rows.
    """
    spark = train.sparkSession
    full_path, variance = run_concurrently(
        spark,
        lambda: fit_path(train, keys, [penalty]),
        lambda: _compute_rating_variance(train),
    )
    n_shared = max(
        (index + 1 for index, key in enumerate(keys) if key in ID_COLUMNS), default=0
    )
    shared_probe = materialize(full_path.at(penalty).truncated(n_shared).attach(probe))

    def evaluate_variant(index: int, left_out: str) -> tuple:
        if index:
            path = full_path.without(index, to_row_totals(train, keys))
        else:
            path = fit_path(train, keys[1:], [penalty])
        model = path.at(penalty)
        if index < n_shared or not n_shared:
            joined = model.attach(probe)
        else:
            joined = replace(model, effects=model.effects[n_shared:]).attach(
                shared_probe
            )
        _, train_rmse = _compute_stage_train_errors(model, variance)[-1]
        return (
            left_out,
            train_rmse,
            joined.agg(rmse(model.prediction(fallback=True))).first()[0],
        )

    variants = [
        partial(evaluate_variant, index, name)
        for index, name in enumerate([*keys, "none"])
    ]
    schema = "left_out STRING, train_rmse DOUBLE, probe_rmse DOUBLE"
    return literal_table(spark, run_concurrently(spark, *variants), schema)


def _compute_prior_year_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and year in ``totals``, sum ``n`` and ``total`` over prior years, if any exist."""
    sums = [F.sum(name).alias(name) for name in ("n", "total")]
    yearly = materialize(totals.groupBy(*keys, "year_eval").agg(*sums))
    running = with_running_sums(yearly, keys, ["year_eval"], ["n", "total"]).filter(
        "n_before > 0"
    )
    return running.selectExpr(
        *keys, "year_eval", "n_before AS n", "total_before AS total"
    )


def _build_user_histories(ratings: DataFrame, num_partitions: int) -> DataFrame:
    """For each year a user is active, return their prior-year ``n`` and ``total`` per movie."""
    salt_counts = compute_salt_counts(ratings, ["user_id"])
    salt_counts = lit(1) if salt_counts is None else salt_counts
    user_years = replicate_for_salts(
        ratings.select("user_id", "year_eval").distinct(), salt_counts
    )
    return (
        salt_rows(ratings.withColumnRenamed("year_eval", "rated_in"), salt_counts)
        .repartition(num_partitions, "user_id", SALT_COLUMN)
        .join(
            user_years.repartition(num_partitions, "user_id", SALT_COLUMN).hint(
                "merge"
            ),
            ["user_id", SALT_COLUMN],
        )
        .filter(col("rated_in") < col("year_eval"))
        .groupBy("user_id", SALT_COLUMN, "year_eval", "movie_id")
        .agg(*count_and_total())
        .drop(SALT_COLUMN)
    )


def _compute_prior_user_residuals(
    ratings: DataFrame, totals: DataFrame, penalty: float
) -> DataFrame:
    """For each year a user returns, sum their ``n_user`` prior ratings net of movie effects.

    The residual is ``total - n * mu``, since a movie's effect is its shrunk total minus its shrunk
    count times ``mu``. Both terms change only in years in which the movie is rated, so their deltas
    are accumulated as running sums and the cost doesn't depend on how many years a user has.
    """
    pair_keys = ["user_id", "movie_id"]
    n = zeroifnull("own_n")
    pair_years = materialize(
        ratings.groupBy(*pair_keys, "year_eval").agg(*count_and_total())
    )
    pair_years = pair_years.withColumnsRenamed({"n": "own_n", "total": "own_total"})
    movies = with_running_sums(totals, ["movie_id"], ["year_eval"], ["n", "total"])
    changes = collect_list(
        struct("year_eval", "n", "total", "n_before", "total_before")
    )
    movies = materialize(movies.groupBy("movie_id").agg(changes.alias("changes")))
    running_n = F.sum(n).over(Window.partitionBy(*pair_keys).orderBy("year_eval"))

    def compute_residual_delta(name: str) -> Column:
        sum_before = col(f"{name}_before")
        n_before = col("n_before")
        previous = (running_n - n) * zeroifnull(
            try_divide(sum_before, n_before + penalty)
        )
        current = running_n * (sum_before + col(name)) / (n_before + col("n") + penalty)
        return (zeroifnull(f"own_{name}") - (current - previous)).alias(name)

    sum_cols = ["n_user", "n", "total"]
    yearly = materialize(
        lookup(
            pair_years.groupBy(*pair_keys).agg(F.min("year_eval").alias("first")),
            movies,
            ["movie_id"],
        )
        .select(*pair_keys, "first", inline("changes"))
        .filter(col("year_eval") >= col("first"))
        .join(pair_years, [*pair_keys, "year_eval"], "left")
        .select(
            "user_id",
            "year_eval",
            n.alias("n_user"),
            compute_residual_delta("n"),
            compute_residual_delta("total"),
        )
        .groupBy("user_id", "year_eval")
        .agg(*[F.sum(name).alias(name) for name in sum_cols])
    )
    return (
        with_running_sums(yearly, ["user_id"], ["year_eval"], sum_cols)
        .filter("n_user > 0 AND n_user_before > 0")
        .select(
            "user_id",
            "year_eval",
            *[col(f"{name}_before").alias(name) for name in sum_cols],
        )
    )


def run_backtest(ratings: DataFrame, penalty: float) -> DataFrame:
    """Per ``year_eval``, compute the error of the movie and user model fitted on prior years.

    All years are fitted at once. A user's effect is computed only for years in which they rate
    again. A movie's effect is computed from its running sums, only for years in which it is rated
    or one of its raters returns. Outlier years therefore don't fan out the other users and movies,
    and accounts with very many years are handled by :func:`_compute_prior_user_residuals`. Joins
    on ratings and user histories scale by adding partitions, so task size stays bounded.
    """
    ratings = ratings.select("user_id", "movie_id", "rating", "year_eval")
    totals = materialize(
        ratings.groupBy("movie_id", "year_eval").agg(*count_and_total())
    )
    years = _compute_prior_year_totals(totals, []).selectExpr(
        "year_eval", "n AS n_train", "total / n AS mu"
    )
    year_counts = (
        ratings.select("user_id", "year_eval").distinct().groupBy("user_id").count()
    )
    outlier_users = materialize(
        year_counts.filter(col("count") > MAX_TYPICAL_YEARS).select("user_id")
    )
    years, num_partitions = materialize(years), choose_partition_count(ratings)
    histories = materialize(
        _build_user_histories(anti_join(ratings, outlier_users), num_partitions)
    )

    n = col("n")
    centred = col("total") - col("n") * col("mu")
    movie_years = totals.unionByName(
        histories.select("movie_id", "year_eval"), allowMissingColumns=True
    )
    movies = materialize(
        lookup(
            _compute_prior_year_totals(movie_years, ["movie_id"]),
            years,
            ["year_eval"],
            like=movie_years,
        ).select(
            "movie_id",
            "year_eval",
            n.alias("n_movie"),
            (centred / (n + penalty)).alias("b_movie"),
        )
    )

    def with_movie_effect(df: DataFrame, num_partitions: int) -> DataFrame:
        with_year_stats = lookup(df, years, ["year_eval"]).dropna(subset="n_train")
        return lookup(
            with_year_stats,
            movies,
            ["movie_id", "year_eval"],
            like=df,
            partitions=num_partitions,
        )

    residual = F.sum(centred - n * col("b_movie"))
    users = (
        with_movie_effect(histories, choose_partition_count(histories))
        .groupBy("user_id", "year_eval")
        .agg(
            F.sum(n).alias("n_user"), (residual / (F.sum(n) + penalty)).alias("b_user")
        )
    )
    if not outlier_users.isEmpty():
        prior_residuals = materialize(
            _compute_prior_user_residuals(
                semi_join(ratings, outlier_users), totals, penalty
            )
        )
        effects = lookup(prior_residuals, years, ["year_eval"])
        effects = effects.withColumn("b_user", centred / (col("n_user") + penalty))
        users = users.unionByName(effects.select(*users.columns))
    users = materialize(users)

    prediction = col("mu") + zeroifnull("b_movie") + zeroifnull("b_user")
    scored = with_movie_effect(ratings, num_partitions)
    return (
        lookup(
            scored,
            users,
            ["user_id", "year_eval"],
            like=ratings,
            partitions=num_partitions,
        )
        .groupBy("year_eval", "n_train")
        .agg(
            count("*").alias("n"),
            count_if(col("n_movie").isNull() | col("n_user").isNull()).alias("n_cold"),
            rmse(prediction).alias("rmse"),
            rmse("mu").alias("mean_only_rmse"),
        )
    )


def compute_rank_shift(ratings: DataFrame, penalty: float) -> DataFrame:
    """Compute each movie's effect and rank with and without regularization. Ties share a rank."""
    path = fit_path(ratings, ["movie_id"], [0, penalty])
    residual, n = col("residual"), col("n")
    movies = path.stages[0].table.select(
        "movie_id",
        "n",
        (residual / n).alias("raw_effect"),
        (residual / (n + penalty)).alias("shrunk_effect"),
    )
    base_cols = movies.columns
    kinds = ("raw", "shrunk")
    movies = movies.withColumns({kind: round_score(f"{kind}_effect") for kind in kinds})
    scores = movies.unpivot([], list(kinds), "kind", "score")
    score_counts = materialize(scores.groupBy("kind", "score").count())
    running_counts = materialize(
        with_running_sums(score_counts, ["kind"], [desc("score")], ["count"])
    )
    for kind in kinds:
        ranks = running_counts.filter(col("kind") == kind).select(
            col("score").alias(kind),
            "count",
            (col("count_before") + 1).alias(f"{kind}_place"),
        )
        movies = lookup(movies, ranks, [kind], count="count").drop("count")
    rank_shift = (col("raw_place") - col("shrunk_place")).alias("places_gained")
    return movies.select(*base_cols, "raw_place", "shrunk_place", rank_shift)
