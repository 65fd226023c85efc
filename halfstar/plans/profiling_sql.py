"""DuckDB SQL equivalents of the queries in :mod:`halfstar.plans.profiling`."""

from halfstar.plans.inputs_sql import build_query, union

_NUMERIC_COLUMNS = ("user_id", "movie_id", "rating", "year_release", "year_eval")
_DATASET_TABLES = {"train": "history", "validation": "all_probes"}
_ID_COUNTS_CTE = """ids AS (
    SELECT 'movie' AS kind, movie_id AS id, count(*) AS n FROM ratings GROUP BY movie_id
    UNION ALL SELECT 'user', user_id, count(*) FROM ratings GROUP BY user_id)"""


def _column_summary_sql(dataset: str, column: str) -> str:
    value_expr, missing_expr = "NULL", "NULL"
    if column in _NUMERIC_COLUMNS:
        value_expr = f"CASE WHEN isfinite({column}::DOUBLE) THEN {column} END"
        missing_expr = "n - count(x)"
    return f"""
    SELECT '{dataset}' AS dataset, '{column}' AS column_name, count(*) AS n,
           ({missing_expr})::BIGINT AS n_missing, min(x) AS minimum, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, avg(x) AS mean, quantile_cont(x, 0.75) AS q3,
           max(x) AS maximum
    FROM (SELECT ({value_expr})::DOUBLE AS x FROM {_DATASET_TABLES[dataset]})"""


def _histogram_sql(measure: str, values_sql: str) -> str:
    return f"""SELECT * FROM (
    WITH xs AS (SELECT x::DOUBLE AS x FROM ({values_sql}) AS given(x) WHERE isfinite(x::DOUBLE)),
    grid AS (SELECT (max(x) - min(x)) / 29 AS w,
                    CASE WHEN w > 0 THEN w / 2 + floor((min(x) - w / 2) / w) * w
                         ELSE min(x) END AS o
             FROM xs HAVING count(*) > 0),
    binned AS (SELECT CASE WHEN w > 0 THEN greatest(0, ceil((x - o) / w - 1e-8) - 1) ELSE 0 END AS b
               FROM xs, grid)
    SELECT '{measure}' AS measure, bin::INT AS bin, o + bin * w AS lower_edge,
           o + bin * w + w AS upper_edge, (SELECT count(*) FROM binned WHERE b = bin) AS n
    FROM grid, range(30) AS bins(bin) WHERE w > 0 OR bin = 0)"""


def _top(column: str, sql_type: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, {column} NULLS LAST)::INT AS place,
           history.{column}::{sql_type} AS {column}, count(*) AS n
    FROM history GROUP BY history.{column} QUALIFY place <= 5"""


def _top_list_sql(column: str, sql_type: str) -> str:
    alias_by_type = {
        "BIGINT": "int_value",
        "DOUBLE": "rating_value",
        "VARCHAR": "text_value",
    }
    value_exprs = [
        f"{column if dtype == sql_type else 'NULL'}::{dtype} AS {alias_by_type[dtype]}"
        for dtype in alias_by_type
    ]
    return f"""SELECT '{column}' AS dimension, place, {", ".join(value_exprs)}, n
               FROM ({_top(column, sql_type)})"""


_SUMMARY_SQL = union(
    *[
        _column_summary_sql(dataset, column)
        for dataset in _DATASET_TABLES
        for column in (*_NUMERIC_COLUMNS, "genres")
    ]
)
_DISTINCT_COUNTS_SQL = """
    SELECT count(DISTINCT [genres]) AS n_genres, count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT user_id) AS n_users, count(DISTINCT [year_release]) AS n_release_years,
           count(DISTINCT [year_eval]) AS n_rating_years
    FROM history"""
_ACTIVITY_HISTOGRAM_SQL = {
    entity: _histogram_sql(
        f"{entity}_activity",
        f"SELECT log10(count(*)) FROM ratings GROUP BY {entity}_id",
    )
    for entity in ("movie", "user")
}
_VALUE_HISTOGRAM_SQL = {
    column: _histogram_sql(column, f"SELECT {column} FROM history")
    for column in ("rating", "year_release", "year_eval")
}
_TOP_LISTS_SQL = union(
    *[
        _top_list_sql(column, "BIGINT")
        for column in ("movie_id", "user_id", "year_release", "year_eval")
    ],
    _top_list_sql("rating", "DOUBLE"),
    _top_list_sql("genres", "VARCHAR"),
)

COLUMN_SUMMARY = build_query(_SUMMARY_SQL)
DISTINCT_COUNTS = build_query(_DISTINCT_COUNTS_SQL)
ACTIVITY_HISTOGRAMS = build_query(union(*_ACTIVITY_HISTOGRAM_SQL.values()))
HIST_MOVIE_ACTIVITY = build_query(_ACTIVITY_HISTOGRAM_SQL["movie"])
HIST_USER_ACTIVITY = build_query(_ACTIVITY_HISTOGRAM_SQL["user"])
VALUE_HISTOGRAMS = build_query(union(*_VALUE_HISTOGRAM_SQL.values()))
HIST_RATING = build_query(_VALUE_HISTOGRAM_SQL["rating"])
HIST_RELEASE_YEAR = build_query(_VALUE_HISTOGRAM_SQL["year_release"])
HIST_RATING_YEAR = build_query(_VALUE_HISTOGRAM_SQL["year_eval"])
TOP_FIVE_LISTS = build_query(_TOP_LISTS_SQL)
TOP_MOVIES = build_query(_top("movie_id", "BIGINT"))
TOP_USERS = build_query(_top("user_id", "BIGINT"))
TOP_RATINGS = build_query(_top("rating", "DOUBLE"))
TOP_RELEASE_YEARS = build_query(_top("year_release", "BIGINT"))
TOP_RATING_YEARS = build_query(_top("year_eval", "BIGINT"))
TOP_GENRES = build_query(_top("genres", "VARCHAR"))

PROFILE_REPORT = build_query(
    f"summaries AS ({_SUMMARY_SQL})",
    union(
        *[
            f"""SELECT 'summary' AS section, dataset || '.' || column_name AS subject,
                       '{stat}' AS item, {stat}::DOUBLE AS figure FROM summaries"""
            for stat in (
                "n",
                "n_missing",
                "minimum",
                "q1",
                "median",
                "mean",
                "q3",
                "maximum",
            )
        ],
        f"SELECT 'distinct', name, 'n', value FROM (UNPIVOT ({_DISTINCT_COUNTS_SQL}) ON COLUMNS(*))",
        f"""SELECT 'histogram', measure, bin::VARCHAR, n
            FROM ({union(*_ACTIVITY_HISTOGRAM_SQL.values(), *_VALUE_HISTOGRAM_SQL.values())})""",
        f"SELECT 'top', dimension, place::VARCHAR, n FROM ({_TOP_LISTS_SQL})",
    ),
)

MOVIE_COUNTS = """
SELECT movie_id, title, count(*) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) FILTER (isfinite(rating)) AS mean_rating
FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title"""

USER_COUNTS = """
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
       avg(rating) FILTER (isfinite(rating)) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings GROUP BY user_id"""

RELEASE_BY_RATING_YEAR = build_query(
    """SELECT ['cell', 'release', 'eval', 'all'][grouping(year_release, year_eval) + 1] AS grain,
              year_release, year_eval, count(*) AS n, count(DISTINCT movie_id) AS n_movies,
              avg(rating) AS mean_rating
       FROM train GROUP BY CUBE (year_release, year_eval) HAVING count(*) > 0"""
)

LONG_TAIL_SHARES = build_query(
    _ID_COUNTS_CTE,
    """deciles AS (
        SELECT *, 10 * (row_number() OVER (PARTITION BY kind ORDER BY n DESC) - 1)
                  // count(*) OVER (PARTITION BY kind) + 1 AS decile
        FROM ids)""",
    """SELECT kind, decile::INT AS decile, count(*) AS n_ids, sum(n)::BIGINT AS n_ratings,
              min(n) AS min_count,
              sum(sum(n)) OVER (PARTITION BY kind ORDER BY decile) / (SELECT count(*) FROM ratings)
                  AS cumulative_share
       FROM deciles GROUP BY kind, decile""",
)

SINGLE_GENRE_TRENDS = build_query(
    """dated AS (
        SELECT *, count(*) OVER (PARTITION BY year_eval) AS n_year
        FROM train WHERE ts IS NOT NULL)""",
    """SELECT genre, year_eval, count(*) AS n, count(DISTINCT user_id) AS n_users,
              avg(rating) AS mean_rating, count(*) / n_year AS share
       FROM dated JOIN movie_genres USING (movie_id) GROUP BY genre, year_eval, n_year""",
)

APPROX_HEAVY_HITTERS = build_query(
    _ID_COUNTS_CTE,
    """SELECT kind, id, n AS estimate, n_total
       FROM ids, (SELECT count(*) AS n_total FROM ratings) WHERE n * 200 >= n_total""",
)
