"""DuckDB SQL reference queries for :mod:`halfstar.plans.ingestion`."""

from halfstar.plans.inputs_sql import (
    RELEASE_YEAR_EXPR,
    RATING_YEAR_EXPR,
    build_query,
    union,
)


def _trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9))"


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


CLASSIFIED_LINES_CTES = f"""
cut AS (
    SELECT *, [{_trim_sql("field")} FOR field IN string_split(line, '::')] AS f FROM rating_lines),
typed AS (
    SELECT *, {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS movie_id,
           CASE WHEN regexp_full_match(f[3], '-?[0-9]+([.][0-9]+)?')
                THEN try_cast(f[3] AS DOUBLE) END AS rating,
           {_parse_integer_sql("f[4]")} AS ts
    FROM cut),
classified AS (
    SELECT *, CASE WHEN coalesce({_trim_sql("line")}, '') = '' THEN 'blank'
                   WHEN len(f) <> 4 THEN 'field_count'
                   WHEN user_id IS NULL THEN 'user_id'
                   WHEN movie_id IS NULL THEN 'movie_id'
                   WHEN rating IS NULL AND f[3] <> 'NA' THEN 'rating'
                   WHEN ts IS NULL AND f[4] <> 'NA' THEN 'ts'
                   ELSE 'good' END AS verdict
    FROM typed)"""

_MOVIE_LINES_CTES = f"""
parsed_movies AS (
    SELECT line_id, {_parse_integer_sql(_trim_sql("f[1]"))} AS movie_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT line_id, string_split(line, '::') AS f FROM movie_lines WHERE line IS NOT NULL)),
delivered_movies AS (
    SELECT movie_id, title, genres FROM parsed_movies WHERE movie_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id))"""

READ_RATINGS = build_query(
    CLASSIFIED_LINES_CTES,
    "SELECT line_id, user_id, movie_id, rating, ts FROM classified WHERE verdict = 'good'",
)

READ_MOVIES = build_query(_MOVIE_LINES_CTES, "SELECT * FROM parsed_movies")

CAST_MOVIES = build_query(_MOVIE_LINES_CTES, "SELECT * FROM delivered_movies")

QUARANTINE_RATING_LINES = build_query(
    CLASSIFIED_LINES_CTES,
    """SELECT line_id, file_name, line, verdict AS reason
       FROM classified WHERE verdict NOT IN ('good', 'blank')""",
)

LOAD_TEXT_DELIVERY = build_query(
    CLASSIFIED_LINES_CTES,
    _MOVIE_LINES_CTES,
    f"""SELECT line_id, user_id, movie_id, rating, ts, title, genres, {RATING_YEAR_EXPR} AS year_eval
        FROM classified LEFT JOIN delivered_movies USING (movie_id) WHERE verdict = 'good'""",
)

_QUALITY_CHECKS = {
    "total": "true",
    "no_rating": "rating IS NULL OR NOT isfinite(rating)",
    "off_scale": "isfinite(rating) AND NOT (rating BETWEEN 0.5 AND 5 AND rating % 0.5 = 0)",
    "no_time": "ts IS NULL OR ts <= 0",
    "unlisted_movie": "movie_id NOT IN (SELECT movie_id FROM movies)",
    "no_release_year": "movie_id IN (SELECT movie_id FROM movies) AND year_release IS NULL",
    "before_release": "ts > 0 AND year_eval < year_release",
}

VALIDATE_RATINGS = build_query(
    union(
        *[
            f"SELECT '{name}' AS check_name, count(*) AS n FROM history WHERE {condition}"
            for name, condition in _QUALITY_CHECKS.items()
        ],
        """SELECT 'exact_repeat', count(*) - count(DISTINCT (user_id, movie_id, rating, ts))
           FROM ratings""",
        "SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings",
    )
)

RELEASE_YEAR = build_query("SELECT * FROM catalogue")

RATING_YEAR = build_query(
    "SELECT user_id, movie_id, rating, ts, year_eval FROM history"
)

ENRICH_RATINGS = build_query("SELECT * EXCLUDE (ts, rating_day) FROM history")

DROP_COLUMNS = build_query("SELECT * EXCLUDE (ts, rating_day) FROM all_probes")


def current_ratings(events_table: str) -> str:
    """Build a query for the latest rating per user and movie across the history and the events."""
    return f"""
        SELECT * FROM (SELECT user_id, movie_id, rating, ts, NULL::BIGINT AS event_id FROM train
                       UNION ALL SELECT user_id, movie_id, rating, ts, event_id FROM {events_table})
        QUALIFY row_number() OVER (
            PARTITION BY user_id, movie_id
            ORDER BY ts DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1
        AND isfinite(rating)"""


MERGE_RATING_FEED = build_query(current_ratings("rating_feed"))

MERGED_MOVIES_CTES = f"""
last_updates AS (
    SELECT * FROM movie_updates QUALIFY change_id = max(change_id) OVER (PARTITION BY movie_id)),
merged AS (
    SELECT *, {RELEASE_YEAR_EXPR} AS year_release
    FROM (SELECT * FROM movies ANTI JOIN last_updates USING (movie_id)
          UNION ALL SELECT movie_id, title, genres FROM last_updates WHERE NOT is_removed))"""

MERGE_MOVIE_UPDATES = build_query(
    MERGED_MOVIES_CTES,
    """SELECT merged.*,
              CASE WHEN movies.movie_id IS NULL THEN 'inserted'
                   WHEN movies.title IS DISTINCT FROM merged.title
                     OR movies.genres IS DISTINCT FROM merged.genres THEN 'updated'
                   ELSE 'unchanged' END AS status
       FROM merged LEFT JOIN movies ON merged.movie_id = movies.movie_id""",
)

MERGE_DUPLICATE_MOVIES = build_query(
    """tidied AS (
        SELECT movie_id, translate(regexp_replace(trim(title, ' '), ' +', ' ', 'g'),
                                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
        FROM movies),
    films AS (
        SELECT movie_id, min(movie_id) OVER (PARTITION BY t) AS first_id,
               count(*) OVER (PARTITION BY t) AS n_ids
        FROM tidied WHERE regexp_matches(t, '[(][0-9]{4}[)]$')),
    ids AS (
        SELECT movie_id, coalesce(first_id, movie_id) AS canonical_id, coalesce(n_ids, 1) AS n_ids
        FROM (SELECT movie_id FROM movies UNION SELECT movie_id FROM ratings)
        LEFT JOIN films USING (movie_id)),
    moved AS (
        SELECT canonical_id, count(*) AS n_merged,
               sum(rating - (SELECT avg(rating) FROM train)) FILTER (isfinite(rating))
               / (count(*) FILTER (isfinite(rating)) + 3) AS effect
        FROM ratings JOIN ids USING (movie_id) GROUP BY canonical_id)""",
    """SELECT ids.*, (SELECT count(*) FROM ratings WHERE movie_id = ids.movie_id) AS n,
              coalesce(n_merged, 0) AS n_merged, effect
       FROM ids LEFT JOIN moved USING (canonical_id)""",
)
