"""Top-k recommendations of movies that a user hasn't rated, and ranking metrics to evaluate them.

Many users share the same movie ranking, so a user's recommendations are the top of that ranking
minus the movies they have rated. This avoids scoring any user against the whole catalogue.
"""

from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    explode,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from halfstar.functions.catalogue import single_genres
from halfstar.functions.numeric import round_score, double
from halfstar.functions.stars import is_liked
from halfstar.models.additive import AdditiveModel
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import get_top_k_per_group, with_position
from halfstar.sources.tables import literal_table
from halfstar.workspace import materialize

DEFAULT_TOP_K = 10
# Number of top movies to broadcast per ranking. Enough to fill the top k for nearly every user.
RANKING_HEAD_SIZE = 200

_PAGE_SIZE = 4096


def _ranking_order() -> list[Column]:
    return [round_score("score").desc(), col("movie_id")]


def _recommend_from_full_ranking(
    users: DataFrame, seen: DataFrame, scores: DataFrame, k: int
) -> DataFrame:
    """Return recommendations for users who have rated nearly all of the ranking's head.

    A user who rated ``d`` movies has ``k`` unrated ones within the top ``d + k``, so the candidate
    set is only slightly larger than these users' own ratings.
    """
    seen = materialize(seen.join(users, "user_id", "left_semi").distinct())
    search_depths = seen.groupBy("user_id").agg((count("*") + k - 1).alias("last"))
    page_start = col("page")
    last_position = col("last")
    candidate_positions = (
        users.join(search_depths, "user_id")
        .withColumn("page", explode(sequence(lit(0), last_position, lit(_PAGE_SIZE))))
        .repartition("user_id", "page")
        .withColumn(
            "position",
            explode(
                sequence(page_start, least(page_start + _PAGE_SIZE - 1, last_position))
            ),
        )
    )
    ranked_df = materialize(with_position(scores, ["ranking"], _ranking_order()))
    candidates = (
        lookup(candidate_positions, ranked_df, ["ranking", "position"])
        .dropna(subset="movie_id")
        .join(seen, ["user_id", "movie_id"], "left_anti")
    )
    return get_top_k_per_group(candidates, ["user_id", "ranking"], ["position"], k)


def _select_unseen_from_head(
    users: DataFrame, seen: DataFrame, head: DataFrame, k: int
) -> DataFrame:
    """Add arrays of the user's ranking ``head`` and its first ``k`` unseen movies (``picks``)."""
    sorted_movie_ids = sort_array(collect_list(struct("place", "movie_id")))["movie_id"]
    heads = head.groupBy("ranking").agg(sorted_movie_ids.alias("movies"))
    head_by_ranking = heads.agg(
        map_from_entries(collect_list(struct(*heads.columns)))
    ).scalar()
    seen_in_head = (
        seen.join(broadcast(head), "movie_id", "left_semi")
        .groupBy("user_id")
        .agg(collect_set("movie_id").alias("seen"))
    )
    seen_ids = coalesce("seen", array().cast("array<bigint>"))
    unseen_ids = array_except(F.slice("head", 1, size(seen_ids) + k), seen_ids)
    return (
        users.join(seen_in_head, "user_id", "left")
        .withColumn("head", try_element_at(head_by_ranking, "ranking"))
        .withColumn("picks", F.slice(unseen_ids, 1, k))
    )


def get_top_unrated(
    users: DataFrame,
    ratings: DataFrame,
    scores: DataFrame,
    k: int = DEFAULT_TOP_K,
    head_size: int = RANKING_HEAD_SIZE,
) -> DataFrame:
    """Return the top ``k`` unrated movies per ``users`` row: ``place``, ``movie_id``, ``score``.

    ``scores`` holds a few rankings as ``ranking``, ``movie_id`` and ``score``. Each row of ``users``
    has a ``user_id`` and the ``ranking`` to use. Ties are broken by ascending movie id.
    """
    head_size = max(head_size, k)
    seen = ratings.select("user_id", "movie_id")
    head = materialize(
        get_top_k_per_group(scores, ["ranking"], _ranking_order(), head_size)
    )
    needs_fallback = ((size("picks") < k) & (size("head") == head_size)).alias(
        "runs_out"
    )
    picks_df = _select_unseen_from_head(users, seen, head, k)
    picks_df = materialize(picks_df.select(*users.columns, "picks", needs_fallback))

    columns = [*users.columns, "place", "movie_id", "score"]
    head_recs = (
        picks_df.filter(~col("runs_out"))
        .select(*users.columns, posexplode("picks").alias("index", "movie_id"))
        .join(broadcast(head), ["ranking", "movie_id"])
        .withColumn("place", col("index") + 1)
        .select(*columns)
    )
    fallback_users = picks_df.filter("runs_out").select(*users.columns)
    if fallback_users.isEmpty():
        return head_recs
    fallback_recs = _recommend_from_full_ranking(
        materialize(fallback_users), seen, scores, k
    )
    return head_recs.unionByName(fallback_recs.select(*columns))


def _build_ranking(model: AdditiveModel, name: str, score_col: str) -> DataFrame:
    return model.table("movie_id").select(
        lit(name).alias("ranking"),
        "movie_id",
        col(score_col).cast("double").alias("score"),
    )


def recommend(
    model: AdditiveModel, train: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unrated movies, ranked by a movie and user model's prediction."""
    users = model.table("user_id").select(
        "user_id", "effect", lit("effect").alias("ranking")
    )
    prediction = double(model.mu) + col("score") + col("effect")
    return get_top_unrated(
        users, train, _build_ranking(model, "effect", "effect"), k
    ).select("user_id", "place", "movie_id", prediction.alias("prediction"))


def get_top_movies_per_genre(
    model: AdditiveModel, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` rated movies per individual genre, by global mean plus movie effect."""
    candidates = (
        model.table("movie_id")
        .join(movies, "movie_id")
        .withColumn("score", double(model.mu) + col("effect"))
        .withColumn("genre", explode(single_genres("genres")))
    )
    return get_top_k_per_group(candidates, ["genre"], _ranking_order(), k).select(
        "genre", "place", "movie_id", "title", "n", "score"
    )


def evaluate_rankings(
    model: AdditiveModel, train: DataFrame, probe: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for the movie effect and popularity rankings.

    A user's relevant movies are those that they liked in ``probe`` and never rated in ``train``.
    """
    join_keys = ["user_id", "movie_id"]
    liked = probe.filter(is_liked()).select(*join_keys).distinct()
    relevant = materialize(
        liked.join(train.select(*join_keys).distinct(), join_keys, "left_anti")
    )

    rankers = {"effect": "effect", "popularity": "n"}
    by_effect, by_popularity = (
        _build_ranking(model, *ranker) for ranker in rankers.items()
    )
    relevant_counts = relevant.groupBy("user_id").agg(count("*").alias("n_relevant"))
    users = relevant_counts.withColumn("ranking", explode(lit(list(rankers))))
    hits = get_top_unrated(users, train, by_effect.unionByName(by_popularity), k).join(
        relevant, join_keys
    )

    ideal_dcg_by_rank = lit(
        list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcg_by_rank, least("n_relevant", lit(k)).cast("int"))
    per_hit_metrics = {
        f"precision_at_{k}": lit(1 / k),
        f"recall_at_{k}": 1 / col("n_relevant"),
        f"ndcg_at_{k}": 1 / F.log2(col("place") + 1) / ideal_dcg,
    }
    metric_sums = hits.groupBy(col("ranking").alias("ranker")).agg(
        *[
            F.sum(contribution).alias(name)
            for name, contribution in per_hit_metrics.items()
        ]
    )
    n_users = lit(relevant_counts.count()).cast("bigint")
    rankers_df = literal_table(
        train.sparkSession, [[name] for name in rankers], "ranker STRING"
    )
    return rankers_df.join(metric_sums, "ranker", "left").select(
        "ranker",
        n_users.alias("n_users"),
        *[
            try_divide(zeroifnull(name), n_users).alias(name)
            for name in per_hit_metrics
        ],
    )
