"""DuckDB SQL equivalents of the :mod:`halfstar.plans.learning` queries expressible in SQL."""

from halfstar.models.fitting import GENRE_USER_KEYS
from halfstar.plans.inputs_sql import (
    BASELINE_CTES,
    fitted,
    build_scoring_ctes,
    build_query,
    union,
)

MODEL_USER_TASTE = build_query(
    BASELINE_CTES,
    """tastes AS (
        SELECT user_id, genre, sum(rest) / (count(*) + 3) AS taste
        FROM base_rest_2 JOIN movie_genres USING (movie_id) GROUP BY user_id, genre)""",
    """SELECT probe_id, p.prediction AS baseline,
              p.prediction + avg(coalesce(taste, 0)) AS prediction
       FROM base_probe_2 p
       LEFT JOIN movie_genres USING (movie_id) LEFT JOIN tastes USING (user_id, genre)
       GROUP BY probe_id, p.prediction""",
)


def _backfit_iteration_ctes(number: int) -> str:
    effect_sql = (
        "count(*) AS n, sum(rest - effect) / (count(*) + 3) AS effect FROM centred"
    )
    return f"""
    movies_{number} AS (
        SELECT movie_id, {effect_sql} JOIN users_{number - 1} USING (user_id) GROUP BY movie_id),
    users_{number} AS (
        SELECT user_id, {effect_sql} JOIN movies_{number} USING (movie_id) GROUP BY user_id)"""


BACKFIT_EFFECTS = build_query(
    "centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER () AS rest FROM train)",
    "users_0 AS (SELECT DISTINCT user_id, 0 AS effect FROM train)",
    *map(_backfit_iteration_ctes, range(1, 11)),
    union(
        *[
            f"""SELECT '{kind}' AS kind, {kind}_id AS id, n, one.effect AS first_effect, ten.effect
                FROM {kind}s_1 one JOIN {kind}s_10 ten USING ({kind}_id, n)"""
            for kind in ("movie", "user")
        ]
    ),
)


def _reliability_iteration_ctes(number: int) -> str:
    return f"""
    scores_{number} AS (
        SELECT movie_id, count(*) AS n_votes, sum(weight * vote) / sum(weight) AS score
        FROM votes JOIN weights_{number - 1} USING (user_id) GROUP BY movie_id),
    weights_{number} AS (
        SELECT user_id, count(*) AS n_votes, 1 / (1 + avg((vote - score) ^ 2)) AS weight
        FROM votes JOIN scores_{number} USING (movie_id) GROUP BY user_id)"""


RATER_RELIABILITY = build_query(
    "votes AS (SELECT user_id, movie_id, avg(rating) AS vote FROM train GROUP BY ALL)",
    "weights_0 AS (SELECT DISTINCT user_id, 1 AS weight FROM train)",
    *map(_reliability_iteration_ctes, range(1, 11)),
    union(
        "SELECT 'movie' AS kind, movie_id AS id, n_votes, score AS figure FROM scores_10",
        "SELECT 'user', * FROM weights_10",
    ),
)

# The second weight comes from partial regression: residualize both the rating and the second
# prediction on the first prediction, then regress the former residual on the latter.
BLEND_MODEL_CHAINS = build_query(
    BASELINE_CTES,
    fitted("g", GENRE_USER_KEYS),
    build_scoring_ctes("g", GENRE_USER_KEYS, "probe", fallback=True),
    """predictions AS (
        SELECT g.rating, g.prediction AS x, m.prediction AS y
        FROM g_probe_2 g JOIN base_probe_2 m USING (probe_id)),
    leftovers AS (
        SELECT *, y - regr_intercept(y, x) OVER () - regr_slope(y, x) OVER () * x AS y_left
        FROM predictions),
    second AS (
        SELECT *, CASE WHEN var_pop(x) OVER () > 1e-20
                        AND avg(y_left ^ 2) OVER () > 1e-11 * var_pop(y) OVER () + 1e-20
                       THEN sum(rating * y_left) OVER () / sum(y_left ^ 2) OVER () END AS w_y
        FROM leftovers),
    weighted AS (
        SELECT *, regr_slope(rating - w_y * y, x) OVER () AS w_x,
               regr_intercept(rating - w_y * y, x) OVER () AS w_0
        FROM second)""",
    """SELECT count(*) AS n, min(w_0) AS intercept, min(w_x) AS w_genre, min(w_y) AS w_movie,
              sqrt(avg((x - rating) ^ 2)) AS genre_rmse, sqrt(avg((y - rating) ^ 2)) AS movie_rmse,
              sqrt(avg((w_0 + w_x * x + w_y * y - rating) ^ 2)) AS blend_rmse
       FROM weighted""",
)
