"""Building blocks for the DuckDB reference queries that the tests compare Spark results against.

The queries express each result as directly as possible and ignore scalability, so that they share
as little logic as possible with the Spark code.
"""

from collections.abc import Sequence

from halfstar.models.fitting import MOVIE_USER_KEYS

RELEASE_YEAR_EXPR = """
    CASE WHEN regexp_full_match(left(right(title, 5), -1), ' *[+-]?[0-9]+ *')
         THEN trim(left(right(title, 5), -1))::INT END"""
RATING_DAY_EXPR = "(DATE '1970-01-01' + floor(ts / 86400)::INT)"
RATING_YEAR_EXPR = f"year({RATING_DAY_EXPR})::INT"

_COMMON_CTES = f"""
catalogue AS (SELECT *, {RELEASE_YEAR_EXPR} AS year_release FROM movies),
movie_genres AS (
    SELECT DISTINCT movie_id, trim(piece, ' ') AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE trim(piece, ' ') <> ''),
history AS (
    SELECT r.*, genres, year_release, {RATING_YEAR_EXPR} AS year_eval, {RATING_DAY_EXPR} AS rating_day
    FROM ratings r LEFT JOIN catalogue USING (movie_id)),
all_probes AS (
    SELECT r.*, genres, year_release, {RATING_YEAR_EXPR} AS year_eval, {RATING_DAY_EXPR} AS rating_day
    FROM probe_ratings r LEFT JOIN catalogue USING (movie_id)),
requests AS (
    SELECT r.*, genres, year_release, {RATING_YEAR_EXPR} AS year_eval
    FROM score_requests r LEFT JOIN catalogue USING (movie_id)),
live AS (
    SELECT DISTINCT r.*, genres, year_release, {RATING_YEAR_EXPR} AS year_eval,
           {RATING_DAY_EXPR} AS rating_day
    FROM rating_feed r LEFT JOIN catalogue USING (movie_id) WHERE isfinite(rating)),
train AS (SELECT * FROM history WHERE isfinite(rating)),
probe AS (SELECT * FROM all_probes WHERE isfinite(rating)),
validation AS (
    SELECT * FROM probe
    WHERE user_id IN (SELECT user_id FROM train) AND movie_id IN (SELECT movie_id FROM train)),
links AS (SELECT DISTINCT user_id, movie_id FROM train)"""

RMSE_EXPR = """
    CASE WHEN count(prediction) = count(*) THEN sqrt(avg((prediction - rating) ^ 2)) END"""


def build_query(*parts: str) -> str:
    """Build a query from the common CTEs and ``parts``: any extra CTEs, then the main query."""
    *ctes, query = parts
    return "WITH RECURSIVE " + ",\n".join([_COMMON_CTES, *ctes]) + "\n" + query


def _join_condition(key: str) -> str:
    columns = ["reg", *key.split(", ")]
    return " AND ".join(
        f"r.{column} IS NOT DISTINCT FROM e.{column}" for column in columns
    )


def fitted(
    model: str,
    keys: Sequence[str],
    penalties: Sequence[float] = (3,),
    rows: str = "train",
) -> str:
    """Build CTEs ``<model>_mu`` and ``<model>_1``, ``_2``, ... with effects per penalty ``reg``."""
    ctes = [
        f"""{model}_mu AS (
            SELECT unnest({list(penalties)})::DOUBLE AS reg, mu, n
            FROM (SELECT avg(rating) AS mu, count(*) AS n FROM {rows}))""",
        f"{model}_rest_0 AS (SELECT r.*, reg, rating - mu AS rest FROM {rows} r, {model}_mu)",
    ]
    for step, key in enumerate(keys, start=1):
        ctes.append(
            f"""{model}_{step} AS (
                SELECT reg, {key}, count(*) AS n, sum(rest) / (count(*) + reg) AS effect
                FROM {model}_rest_{step - 1} GROUP BY reg, {key}),
            {model}_rest_{step} AS (
                SELECT r.* REPLACE (rest - effect AS rest)
                FROM {model}_rest_{step - 1} r JOIN {model}_{step} e ON {_join_condition(key)})"""
        )
    return ",\n".join(ctes)


def build_scoring_ctes(
    model: str, keys: Sequence[str], rows: str, fallback: bool = False
) -> str:
    """Build CTEs ``<model>_<rows>_0``, ``_1``, ... with the ``prediction`` after each key."""
    prefix = f"{model}_{rows}"
    effect_expr = "coalesce(e.effect, 0)" if fallback else "e.effect"
    ctes = [
        f"{prefix}_0 AS (SELECT r.*, reg, mu AS prediction FROM {rows} r, {model}_mu)"
    ]
    for step, key in enumerate(keys, start=1):
        ctes.append(
            f"""{prefix}_{step} AS (
                SELECT r.* REPLACE (prediction + {effect_expr} AS prediction),
                       e.effect AS effect_{step}, e.n AS n_{step}
                FROM {prefix}_{step - 1} r LEFT JOIN {model}_{step} e ON {_join_condition(key)})"""
        )
    return ",\n".join(ctes)


def union(*queries: str) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


BASELINE_CTES = (
    fitted("base", MOVIE_USER_KEYS)
    + ",\n"
    + build_scoring_ctes("base", MOVIE_USER_KEYS, "probe", fallback=True)
)
