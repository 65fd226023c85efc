"""DuckDB SQL batch queries that reproduce the final results of :mod:`halfstar.plans.live`."""

from halfstar.models.fitting import GENRE_USER_KEYS, MOVIE_USER_KEYS
from halfstar.plans.ingestion_sql import CLASSIFIED_LINES_CTES
from halfstar.plans.inputs_sql import RMSE_EXPR, fitted, build_scoring_ctes, build_query

STREAM_RATING_FILES = build_query(
    CLASSIFIED_LINES_CTES,
    """SELECT file_name, count(*) FILTER (verdict = 'good') AS n_good,
              count(*) FILTER (verdict = 'blank') AS n_blank,
              count(*) - n_good - n_blank AS n_rejected,
              avg(rating) FILTER (verdict = 'good' AND isfinite(rating)) AS mean_rating
       FROM classified GROUP BY file_name""",
)

STREAM_ENRICH_RATINGS = build_query(
    "SELECT * EXCLUDE (ts, logged_at, rating_day) FROM live"
)

STREAM_RATING_SESSIONS = build_query(
    """paused AS (
        SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
        FROM live WHERE ts IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS sitting
        FROM paused)""",
    """SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
              count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
       FROM numbered GROUP BY user_id, sitting""",
)

STREAM_CURRENT_RATINGS = """
SELECT movie_id, count(*) FILTER (isfinite(rating)) AS n_current,
       count(*) - n_current AS n_withdrawn, avg(rating) FILTER (isfinite(rating)) AS mean_rating
FROM (SELECT * FROM rating_feed
      QUALIFY row_number() OVER (
          PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, event_id DESC) = 1)
GROUP BY movie_id"""

STREAM_MOVIE_EFFECTS = build_query(
    """everything AS (
        SELECT movie_id, rating, false AS is_live FROM train
        UNION ALL SELECT movie_id, rating, true FROM live)""",
    """SELECT movie_id, count(*) FILTER (NOT is_live) AS n_history,
              count(*) FILTER (is_live) AS n_live, mu, sum(rating - mu) / (count(*) + 3) AS effect
       FROM everything, (SELECT avg(rating) AS mu FROM everything) GROUP BY movie_id, mu""",
)

STREAM_TRENDING_MOVIES = build_query(
    """counts AS (
        SELECT rating_day - age::INT AS window_start, movie_id, count(*) AS n,
               avg(rating) AS mean_rating
        FROM live, range(7) AS ages(age) WHERE ts IS NOT NULL GROUP BY ALL)""",
    """SELECT window_start,
              row_number() OVER (PARTITION BY window_start ORDER BY n DESC, movie_id)::INT AS place,
              movie_id, n, mean_rating
       FROM counts QUALIFY place <= 5""",
)

STREAM_RATING_SHIFT_ALERTS = build_query(
    fitted("m", ["movie_id"]),
    build_scoring_ctes("m", ["movie_id"], "live", fallback=True),
    """SELECT movie_id, rating_day, count(*) AS n, avg(rating) AS mean_rating,
              min(prediction) AS expected
       FROM m_live_1 WHERE ts IS NOT NULL GROUP BY movie_id, rating_day
       HAVING n >= 10 AND round(abs(mean_rating - expected), 9) >= 1""",
)

STREAM_SCORE_REQUESTS = build_query(
    fitted("m", MOVIE_USER_KEYS),
    build_scoring_ctes("m", MOVIE_USER_KEYS, "requests", fallback=True),
    fitted("g", GENRE_USER_KEYS),
    build_scoring_ctes("g", GENRE_USER_KEYS, "requests", fallback=True),
    """SELECT request_id, CASE WHEN m.n_1 IS NULL THEN 'genre' ELSE 'movie' END AS model_used,
              CASE WHEN m.n_1 IS NULL THEN g.prediction ELSE m.prediction END AS prediction
       FROM m_requests_2 m JOIN g_requests_2 g USING (request_id)""",
)

STREAM_DAILY_RMSE = build_query(
    fitted("m", MOVIE_USER_KEYS),
    build_scoring_ctes("m", MOVIE_USER_KEYS, "live", fallback=True),
    f"""SELECT rating_day, count(*) AS n, count(*) - count(n_1 + n_2) AS n_cold,
               count(*) FILTER (epoch_us(logged_at) > (ts::HUGEINT + 3600) * 1000000) AS n_late,
               {RMSE_EXPR} AS rmse, avg(prediction - rating) AS mean_error
        FROM m_live_2 GROUP BY rating_day""",
)

STREAM_REQUEST_OUTCOMES = build_query(
    """SELECT request_id, event_id, rating, e.ts - r.ts AS wait_seconds
       FROM score_requests r LEFT JOIN live e
           ON e.user_id = r.user_id AND e.movie_id = r.movie_id AND e.ts - r.ts BETWEEN 0 AND 86400
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY e.ts, event_id) = 1"""
)
