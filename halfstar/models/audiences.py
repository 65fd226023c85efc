"""Recommendations from implicit feedback: who rated what, ignoring the rating values.

Users are grouped into a few clusters (audiences), each with its own probability distribution over
movies: a mixture of multinomials, fitted by classification EM (Celeux and Govaert, 1992). All users
in a cluster share one movie ranking, so their top-k lists are exact over the whole catalogue at the
cost of a single ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    log,
    pmod,
    posexplode,
    xxhash64,
)

from halfstar.functions.numeric import round_score
from halfstar.models.recommend import DEFAULT_TOP_K, get_top_unrated
from halfstar.operators.features import links
from halfstar.operators.graph import RatingGraph
from halfstar.workspace import IterationCheckpointer

NUM_CLUSTERS = 6
ROUNDS = 6
# Smoothing weight of global popularity in each cluster; it keeps every probability above 0.
POPULARITY_SHARE = 0.2


def _to_cluster_probabilities(counts: DataFrame, num_clusters: int) -> DataFrame:
    """Convert each movie's per-cluster counts (``links``) to probabilities (``chances``)."""
    cluster_counts = [col("links")[cluster] for cluster in range(num_clusters)]
    totals = [total or 0 for total in counts.agg(*map(F.sum, cluster_counts)).first()]
    popularity = col("n") * (POPULARITY_SHARE / max(sum(totals), 1))
    probabilities = [
        count * ((1 - POPULARITY_SHARE) / max(total, 1)) + popularity
        for count, total in zip(cluster_counts, totals, strict=True)
    ]
    return counts.select("movie_id", array(*probabilities).alias("chances"))


def fit_user_clusters(
    ratings: DataFrame, num_clusters: int = NUM_CLUSTERS, rounds: int = ROUNDS
) -> tuple[DataFrame, DataFrame]:
    """Return user clusters (``audience``) and per-cluster movie probabilities (``chances``)."""
    cluster_ids = range(num_clusters)
    cluster_counts = array(*[count_if(col("audience") == i) for i in cluster_ids])
    log_likelihood = array(*[F.sum(log(col("chances")[i])) for i in cluster_ids]).alias(
        "fit"
    )
    best_cluster = (array_position("fit", array_max("fit")) - 1).cast("int")

    user_checkpointer = IterationCheckpointer()
    movie_checkpointer = IterationCheckpointer()
    with RatingGraph(links(ratings)) as graph:
        assigned = graph.edges.withColumn(
            "audience", pmod(xxhash64("user_id"), num_clusters)
        )
        for _ in range(rounds):
            counts = assigned.groupBy("movie_id").agg(
                F.count("*").alias("n"), cluster_counts.alias("links")
            )
            movies = _to_cluster_probabilities(
                movie_checkpointer.advance(counts), num_clusters
            )
            user_scores = graph.gather(
                graph.attach(movies, "movie_id"), "user_id", log_likelihood
            )
            users = user_checkpointer.advance(
                user_scores.select("user_id", best_cluster.alias("audience"))
            )
            assigned = graph.attach(users, "user_id")
    return users, movies


def recommend_from_interactions(
    ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unrated movies, scored by log probability in their cluster."""
    users, movies = fit_user_clusters(ratings)
    scores = movies.select("movie_id", posexplode("chances").alias("ranking", "chance"))
    scores = scores.select(
        "ranking", "movie_id", round_score(log("chance")).alias("score")
    )
    top_k = get_top_unrated(
        users.withColumnRenamed("audience", "ranking"), ratings, scores, k
    )
    return top_k.select("user_id", "place", "movie_id", "score")
