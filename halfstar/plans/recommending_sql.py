"""DuckDB equivalents of the :mod:`halfstar.plans.recommending` queries expressible in SQL."""

from halfstar.plans.inputs_sql import BASELINE_CTES, build_query, union

_ORDER_BY_EFFECT = "round(effect, 9) DESC, movie_id"


def _top_ten_sql(users_table: str, order_by: str) -> str:
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY position)::INT AS place,
           movie_id, effect
    FROM (SELECT user_id, count(movie_id) + 10 AS depth
          FROM (SELECT DISTINCT user_id FROM {users_table}) LEFT JOIN links USING (user_id) GROUP BY ALL)
    JOIN (SELECT *, row_number() OVER (ORDER BY {order_by}) AS position FROM base_1)
        ON position <= depth
    ANTI JOIN links USING (user_id, movie_id)
    QUALIFY place <= 10"""


RECOMMEND_TOP_MOVIES = build_query(
    BASELINE_CTES,
    f"""SELECT user_id, place, movie_id, mu + lists.effect + base_2.effect AS prediction
        FROM ({_top_ten_sql("links", _ORDER_BY_EFFECT)}) lists JOIN base_2 USING (user_id), base_mu""",
)

BEST_MOVIES_PER_GENRE = build_query(
    BASELINE_CTES,
    """SELECT genre,
              row_number() OVER (
                  PARTITION BY genre ORDER BY round(mu + effect, 9) DESC, movie_id)::INT AS place,
              movie_id, title, base_1.n, mu + effect AS score
       FROM base_1 JOIN movies USING (movie_id) JOIN movie_genres USING (movie_id), base_mu
       QUALIFY place <= 10""",
)


def _ranking_metrics_sql(ranker: str, order_by: str) -> str:
    return f"""
    SELECT '{ranker}' AS ranker, count(*) AS n_users, avg(hits / 10) AS precision_at_10,
           avg(hits / wanted) AS recall_at_10,
           avg(gain / (SELECT sum(1 / log2(i + 1)) FROM range(1, 11) AS places(i)
                       WHERE i <= wanted)) AS ndcg_at_10
    FROM (SELECT count(*) AS wanted, count(place) AS hits,
                 coalesce(sum(1 / log2(place + 1)), 0) AS gain
          FROM relevant LEFT JOIN ({_top_ten_sql("relevant", order_by)}) USING (user_id, movie_id)
          GROUP BY user_id)"""


RANKING_QUALITY = build_query(
    BASELINE_CTES,
    """relevant AS (
        SELECT user_id, movie_id FROM probe WHERE rating >= 4 EXCEPT SELECT * FROM links)""",
    union(
        _ranking_metrics_sql("effect", _ORDER_BY_EFFECT),
        _ranking_metrics_sql("popularity", "n DESC, movie_id"),
    ),
)

_NEIGHBOURS_CTES = """
residuals AS (SELECT user_id, movie_id, avg(rest) AS x FROM base_rest_2 GROUP BY ALL),
similarities AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, count(*) AS n_common,
           sum(a.x * b.x) / sqrt(sum(a.x ^ 2) * sum(b.x ^ 2)) * count(*) / (count(*) + 100)
               AS similarity
    FROM residuals a JOIN residuals b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id
    HAVING n_common >= 5 AND least(sum(a.x ^ 2), sum(b.x ^ 2), similarity) >= 1e-9),
neighbours AS (
    SELECT movie_id,
           row_number() OVER (
               PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id
           )::INT AS place,
           neighbour_id, n_common, similarity
    FROM similarities QUALIFY place <= 10)"""

SIMILAR_MOVIES = build_query(
    BASELINE_CTES, _NEIGHBOURS_CTES, "SELECT * FROM neighbours"
)

NEIGHBOUR_PREDICTIONS = build_query(
    BASELINE_CTES,
    _NEIGHBOURS_CTES,
    """corrections AS (
        SELECT probe_id, count(*) AS n, sum(similarity * x) / (1 + sum(similarity)) AS correction
        FROM probe JOIN neighbours USING (movie_id)
        JOIN residuals r ON r.user_id = probe.user_id AND r.movie_id = neighbour_id
        GROUP BY probe_id)""",
    """SELECT probe_id, coalesce(n, 0)::INT AS n_neighbours, p.prediction AS baseline,
              p.prediction + coalesce(correction, 0) AS prediction
       FROM base_probe_2 p LEFT JOIN corrections USING (probe_id)""",
)

LIKED_TOGETHER_RULES = build_query(
    """all_likes AS (SELECT DISTINCT user_id, movie_id FROM train WHERE rating >= 4),
    likes AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_then,
               (SELECT count(DISTINCT user_id) FROM all_likes) AS n_all
        FROM all_likes QUALIFY n_then >= 20),
    premises AS (
        SELECT *, count(*) OVER (PARTITION BY movie_a, movie_b) AS n_premise
        FROM (SELECT user_id, movie_id AS movie_a, NULL::BIGINT AS movie_b FROM likes
              UNION ALL SELECT user_id, a.movie_id, b.movie_id
              FROM likes a JOIN likes b USING (user_id) WHERE a.movie_id < b.movie_id)
        QUALIFY n_premise >= 20)""",
    """SELECT movie_a, movie_b, movie_id AS then_movie, n_premise, count(*) AS n_users,
              n_users / n_premise AS confidence, confidence / (n_then / n_all) AS lift
       FROM premises JOIN likes USING (user_id)
       WHERE movie_id <> movie_a AND movie_id IS DISTINCT FROM movie_b
       GROUP BY movie_a, movie_b, movie_id, n_premise, n_then, n_all
       HAVING n_users >= 20 AND 5 * n_users >= n_premise
          AND 2 * n_users * n_all >= 3 * n_premise * n_then""",
)
