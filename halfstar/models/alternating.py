"""Iterative models that alternate between updating all movies and all users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from halfstar.functions.numeric import double
from halfstar.operators.features import pair_totals, union_by_kind
from halfstar.operators.graph import RatingGraph
from halfstar.workspace import IterationCheckpointer, materialize

ROUNDS = 10


def backfit(ratings: DataFrame, penalty: float, rounds: int = ROUNDS) -> DataFrame:
    """Fit movie and user effects by backfitting, which converges to the ridge regression solution.

    Returns ``kind``, ``id``, ``n``, ``first_effect`` (the estimate after one sequential pass) and
    the final ``effect``.
    """
    with RatingGraph(pair_totals(ratings)) as graph:
        mu = double(graph.edges.agg(F.sum("total") / F.sum("n")).first()[0])
        residual = col("total") - col("n") * (mu + col("effect"))
        aggs = [
            F.sum("n").alias("n"),
            (F.sum(residual) / (F.sum("n") + penalty)).alias("effect"),
        ]

        def fit_movie_effects(users: DataFrame) -> DataFrame:
            return graph.gather(
                graph.attach(users.drop("n"), "user_id"), "movie_id", *aggs
            )

        def fit_user_effects(movies: DataFrame) -> DataFrame:
            return graph.gather(
                graph.attach(movies.drop("n"), "movie_id"), "user_id", *aggs
            )

        initial_edges = graph.edges.withColumn("effect", lit(0.0))
        movies = materialize(initial_edges.groupBy("movie_id").agg(*aggs))
        users = materialize(fit_user_effects(movies))
        first_pass = union_by_kind(movies, users).withColumnRenamed(
            "effect", "first_effect"
        )
        movie_checkpointer = IterationCheckpointer()
        for _ in range(rounds - 1):
            movies = movie_checkpointer.advance(fit_movie_effects(users))
            users = fit_user_effects(movies)
        users = materialize(users)
    return first_pass.join(union_by_kind(movies, users).drop("n"), ["kind", "id"])


def compute_reliability_scores(ratings: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Compute movie scores that down-weight users who deviate from the consensus.

    Uses iterative filtering (de Kerchove and Van Dooren, 2010). A vote is a user's mean rating of
    a movie. Returns ``kind``, ``id``, ``n_votes`` and ``figure``: a movie's weighted mean vote, or
    a user's weight ``1 / (1 + d)``, where ``d`` is their mean squared deviation from the scores.
    """
    vote, estimate = col("vote"), col("figure")
    n_votes = count("*").alias("n_votes")
    score = (F.sum(estimate * vote) / F.sum(estimate)).alias("figure")
    weight = (1 / (1 + avg(F.pow(vote - estimate, 2)))).alias("figure")

    votes = ratings.groupBy("user_id", "movie_id").agg(avg("rating").alias("vote"))
    movie_checkpointer = IterationCheckpointer()
    with RatingGraph(votes) as graph:
        weighted_edges = graph.edges.withColumn("figure", lit(1.0))
        for _ in range(rounds):
            movies = movie_checkpointer.advance(
                weighted_edges.groupBy("movie_id").agg(n_votes, score)
            )
            scored_edges = graph.attach(movies.drop("n_votes"), "movie_id")
            users = graph.gather(scored_edges, "user_id", n_votes, weight)
            weighted_edges = graph.attach(users.drop("n_votes"), "user_id")
        users = materialize(users)
    return union_by_kind(movies, users)
