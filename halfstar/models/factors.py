"""Matrix factorization with biases (Koren, Bell and Volinsky, 2009), by alternating least squares.

MLlib's ALS supports only 32-bit ids, has no bias terms and gathers each movie's ratings in one
block. Here the normal equations of a user or movie are plain sums. They are partially aggregated
before the shuffle, however popular a movie is, and can be updated incrementally with new ratings.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from halfstar.functions.linalg import (
    MAX_INLINE_UNKNOWNS,
    solve_ridge,
    with_ridge_solution,
)
from halfstar.functions.numeric import double
from halfstar.functions.sqltext import dot, sql_array, sql_double
from halfstar.functions.stars import FULL_RATING_RANGE, RatingRange
from halfstar.models.fitting import DEFAULT_PENALTY, fit
from halfstar.operators.features import clip_ratings
from halfstar.operators.graph import WideRatingGraph
from halfstar.operators.joins import lookup
from halfstar.workspace import IterationCheckpointer, materialize

_NOISE_STEPS = 1 << 20


@dataclass(frozen=True)
class FactorSettings:
    """Model hyperparameters, and the least-squares steps that depend on them."""

    rank: int = 4
    factor_penalty: float = 5.0
    # Added to the factor penalty for each of an id's ratings (Zhou et al., 2008). Without it, the
    # factors increasingly overfit the few most-rated movies as the dataset grows.
    penalty_per_rating: float = 0.05
    bias_penalty: float = DEFAULT_PENALTY
    rounds: int = 4
    rating_range: RatingRange = FULL_RATING_RANGE

    def starting_factors(self, key: str) -> Column:
        """Return initial factors in [-0.5, 0.5), hashed from the id so fits are reproducible."""
        return sql_array(
            f"pmod(xxhash64({i}, {key}), {_NOISE_STEPS}) / {_NOISE_STEPS} - 0.5D"
            for i in range(self.rank)
        )

    def _terms(self, mu: float | None) -> tuple[list[Column], list[Column]]:
        """Return one edge's contribution to the ``gram`` and ``moment`` of an id's equations.

        An edge has its ratings' ``n`` and ``total``, and the neighbour's ``bias`` and ``factors``.
        """
        features = ["1D", *(f"factors[{i}]" for i in range(self.rank))]
        ridge = sql_double(self.penalty_per_rating)
        products = [
            f"{x} * {y} + {ridge}" if x == y != features[0] else f"{x} * {y}"
            for x, y in combinations_with_replacement(features, 2)
        ]
        target = col("total") - col("n") * (double(mu) + col("bias"))
        gram = [expr(f"n * ({product})") for product in products]
        return gram, [target * expr(x) for x in features]

    def sums(self, mu: float | None) -> list[Column]:
        """Return aggregate expressions for ``n``, ``gram`` and ``moment`` over an id's edges."""
        gram, moment = (array(*map(F.sum, terms)) for terms in self._terms(mu))
        return [F.sum("n").alias("n"), gram.alias("gram"), moment.alias("moment")]

    def movie_equations(
        self, graph: WideRatingGraph, edges: DataFrame, mu: float | None
    ) -> DataFrame:
        """Aggregate the graph's ``edges`` into :meth:`sums` per movie."""
        gram, moment = self._terms(mu)
        return graph.movie_sums(edges, gram + moment).select(
            "movie_id",
            # The bias feature is the constant 1, so the first Gram entry is the rating count.
            col("sums")[0].cast("bigint").alias("n"),
            F.slice("sums", 1, len(gram)).alias("gram"),
            F.slice("sums", len(gram) + 1, len(moment)).alias("moment"),
        )

    def equations(self, edges: DataFrame, key: str, mu: float | None) -> DataFrame:
        """Aggregate ``edges`` into the :meth:`sums` that form each ``key``'s normal equations."""
        return edges.groupBy(key).agg(*self.sums(mu))

    def add_up(self, equations: DataFrame, key: str) -> DataFrame:
        """Sum partial normal equations element-wise into one row per ``key``."""
        n_unknowns = self.rank + 1
        lengths = {"gram": n_unknowns * (n_unknowns + 1) // 2, "moment": n_unknowns}
        sums = [
            sql_array(f"sum({name}[{i}])" for i in range(length)).alias(name)
            for name, length in lengths.items()
        ]
        return equations.groupBy(key).agg(F.sum("n").alias("n"), *sums)

    @property
    def solves_in_place(self) -> bool:
        """Whether :meth:`solve` runs without a Python UDF, and so preserves partitioning."""
        return (
            self.rank < MAX_INLINE_UNKNOWNS
            and min(self.bias_penalty, self.factor_penalty) > 0
        )

    def solve(self, equations: DataFrame) -> DataFrame:
        """Solve each row's normal equations, adding ``bias`` and ``factors`` columns."""
        penalties = [self.bias_penalty, *[self.factor_penalty] * self.rank]
        if self.solves_in_place:
            solved = with_ridge_solution(equations, "gram", "moment", penalties)
        else:
            solved = equations.withColumn(
                "solution", solve_ridge("gram", "moment", penalties)
            )
        return (
            solved.withColumn("bias", col("solution")[0])
            .withColumn("factors", F.slice("solution", 2, self.rank))
            .drop("solution")
        )


@dataclass(frozen=True)
class FactorModel:
    """A fitted matrix factorization model.

    ``users`` and ``movies`` hold each id's rating count ``n``, ``bias`` and ``factors``. A model
    whose ``users`` is ``None`` can't predict.
    """

    mu: float | None
    rank: int
    users: DataFrame | None
    movies: DataFrame

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null if the user or the movie is unseen."""
        joined = df
        for key, table in (("movie_id", self.movies), ("user_id", self.users)):
            prefixed_cols = [
                col(column).alias(f"{key}_{column}")
                for column in ("n", "bias", "factors")
            ]
            joined = lookup(
                joined, table.select(key, *prefixed_cols), [key], count=f"{key}_n"
            )
        biases = double(self.mu) + col("movie_id_bias") + col("user_id_bias")
        prediction = biases + dot("movie_id_factors", "user_id_factors", self.rank)
        return joined.select(*df.columns, prediction.alias(output_col))


def parameters(table: DataFrame, key: str) -> DataFrame:
    """Select the user or movie columns needed to build the other side's normal equations."""
    return table.select(key, "bias", "factors")


def fit_factors(
    train: DataFrame,
    settings: FactorSettings = FactorSettings(),
    keep_equations: bool = False,
    keep_users: bool = True,
) -> FactorModel:
    """Fit on ratings clipped to the configured range, initializing biases from the movie effects.

    If ``keep_equations`` is true, the tables also include the last round's ``gram`` and ``moment``.
    If ``keep_users`` is false, the users are still fitted but aren't materialized or returned.
    """
    train = clip_ratings(train, settings.rating_range)
    baseline = fit(train, ["movie_id"], settings.bias_penalty)
    initial_factors = {"factors": settings.starting_factors("movie_id")}
    movies = baseline.table("movie_id").withColumns(
        {"bias": col("effect"), **initial_factors}
    )
    movie_checkpointer = IterationCheckpointer()
    sums = settings.sums(baseline.mu)

    def solve_and_drop_equations(equations: DataFrame) -> DataFrame:
        return settings.solve(equations).drop("gram", "moment")

    with WideRatingGraph(train) as graph:
        for rounds_left in reversed(range(settings.rounds)):
            solve = (
                settings.solve
                if keep_equations and not rounds_left
                else solve_and_drop_equations
            )
            if rounds_left == settings.rounds - 1:
                # The initial factors are derived from the id, so recompute rather than join them.
                biases = movies.select("movie_id", "bias")
                edges = graph.attach(biases, "movie_id").withColumns(initial_factors)
            else:
                edges = graph.attach(parameters(movies, "movie_id"), "movie_id")
            users, edges = graph.fit_users(edges, sums, solve, settings.solves_in_place)
            if not rounds_left:
                users = materialize(users) if keep_users else None
            movies = movie_checkpointer.advance(
                solve(settings.movie_equations(graph, edges, baseline.mu))
            )
    return FactorModel(baseline.mu, settings.rank, users, movies)
