"""DuckDB SQL equivalents of :mod:`halfstar.plans.modelling`. Each penalty is fitted separately."""

from collections.abc import Sequence

from halfstar.models.fitting import GENRE_CHAIN, MOVIE_CHAIN, MOVIE_USER_KEYS
from halfstar.models.leaderboard import MODEL_NAMES
from halfstar.plans.ingestion_sql import MERGED_MOVIES_CTES, current_ratings
from halfstar.plans.inputs_sql import (
    RMSE_EXPR,
    RATING_YEAR_EXPR,
    fitted,
    build_scoring_ctes,
    build_query,
    union,
)
from halfstar.plans.splitting_sql import SPLIT_CTES

_PENALTY_GRID = [i / 4 for i in range(41)]
_ERROR_METRICS = (
    f"count(*) AS n, count(*) - count(prediction) AS n_unscored, {RMSE_EXPR} AS rmse"
)

_TUNED_MODEL_CTES = f"""
{fitted("tuned", MOVIE_CHAIN, _PENALTY_GRID)},
{build_scoring_ctes("tuned", MOVIE_CHAIN, "validation")},
curve AS (
    SELECT reg AS reg_param, coalesce(e.n, 0) AS n, coalesce(n_unscored, 0) AS n_unscored, rmse
    FROM tuned_mu
    LEFT JOIN (SELECT reg, {_ERROR_METRICS} FROM tuned_validation_4 GROUP BY reg) e USING (reg)),
best AS (
    SELECT reg_param, rmse FROM curve WHERE rmse IS NOT NULL
    ORDER BY round(rmse, 9), reg_param LIMIT 1)"""


def _model(keys: Sequence[str], scoring_table: str, penalty: float = 0) -> str:
    return (
        fitted("m", keys, [penalty])
        + ",\n"
        + build_scoring_ctes("m", keys, scoring_table)
    )


def _validation_error_query(keys: Sequence[str], penalty: float = 0) -> str:
    query = f"SELECT {_ERROR_METRICS} FROM m_validation_{len(keys)}"
    return build_query(_model(keys, "validation", penalty), query)


def _coefficients_query(keys: Sequence[str]) -> str:
    return union(
        "SELECT 'mu' AS stage, NULL::VARCHAR AS key_value, n, mu AS effect FROM m_mu WHERE n > 0",
        *[
            f"SELECT '{key}', {key}::VARCHAR, n, effect FROM m_{step}"
            for step, key in enumerate(keys, start=1)
        ],
    )


_NESTED_MODELS = [
    *[f"g_validation_{step}" for step in range(5)],
    *[f"m_validation_{step}" for step in range(1, 5)],
]

RMSE_REPORT = build_query(
    fitted("g", GENRE_CHAIN, [0]),
    build_scoring_ctes("g", GENRE_CHAIN, "validation"),
    _model(MOVIE_CHAIN, "validation"),
    _TUNED_MODEL_CTES,
    union(
        *[
            f"""SELECT {step} AS step, '{MODEL_NAMES[step]}' AS method, 0::DOUBLE AS reg_param,
                       {RMSE_EXPR} AS rmse FROM {scored_table}"""
            for step, scored_table in enumerate(_NESTED_MODELS)
        ],
        f"SELECT 9, '{MODEL_NAMES[9]}', min(reg_param), min(rmse) FROM best",
    ),
)

GLOBAL_MEAN = build_query("SELECT count(*) AS n, avg(rating) AS mu FROM train")

MODEL_BASELINE = build_query(
    _model([], "validation"),
    f"SELECT m_mu.n AS n_train, mu, e.n, rmse FROM m_mu, (SELECT {_ERROR_METRICS} FROM m_validation_0) e",
)

MODEL_GENRE = _validation_error_query(GENRE_CHAIN[:1])
MODEL_GENRE_USER = _validation_error_query(GENRE_CHAIN[:2])
MODEL_GENRE_USER_RELEASE = _validation_error_query(GENRE_CHAIN[:3])
MODEL_GENRE_USER_RELEASE_EVAL = _validation_error_query(GENRE_CHAIN)
MODEL_MOVIE = _validation_error_query(MOVIE_CHAIN[:1])
MODEL_MOVIE_USER_RELEASE = _validation_error_query(MOVIE_CHAIN[:3])
MODEL_MOVIE_USER_RELEASE_EVAL = _validation_error_query(MOVIE_CHAIN)
MODEL_REGULARIZED = _validation_error_query(MOVIE_CHAIN, penalty=3)

MODEL_MOVIE_USER = build_query(
    SPLIT_CTES,
    "kept AS (SELECT * FROM repaired WHERE NOT validates)",
    "held_out AS (SELECT * FROM repaired WHERE validates)",
    fitted("m", MOVIE_USER_KEYS, [0], rows="kept"),
    build_scoring_ctes("m", MOVIE_USER_KEYS, "held_out"),
    f"""SELECT m_mu.n AS n_train, e.n AS n_validation, mu,
               (SELECT sqrt(avg(rest ^ 2)) FROM m_rest_2) AS train_rmse, rmse
        FROM m_mu, (SELECT {_ERROR_METRICS} FROM m_held_out_2) e""",
)

RESIDUAL_EFFECT = build_query(
    fitted("m", MOVIE_CHAIN, [0]), _coefficients_query(MOVIE_CHAIN)
)
GENRE_CHAIN_EFFECTS = build_query(
    fitted("m", GENRE_CHAIN, [0]), _coefficients_query(GENRE_CHAIN)
)
SHRUNK_EFFECTS = build_query(fitted("m", MOVIE_CHAIN), _coefficients_query(MOVIE_CHAIN))
SHRUNK_EFFECT = build_query(
    fitted("m", ["movie_id"]), "SELECT movie_id, n, effect FROM m_1"
)

ATTACH_EFFECTS = build_query(
    _model(MOVIE_CHAIN, "probe"),
    """SELECT probe_id, effect_1 AS b_movie_id, effect_2 AS b_user_id, effect_3 AS b_year_release,
              effect_4 AS b_year_eval
       FROM m_probe_4""",
)

PREDICT_RATINGS = build_query(
    _model(MOVIE_CHAIN, "probe"),
    """SELECT probe_id, rating, mu + effect_1 AS after_movie, after_movie + effect_2 AS after_user,
              after_user + effect_3 AS after_release, prediction
       FROM m_probe_4, m_mu""",
)

RMSE = build_query(
    _model(MOVIE_CHAIN, "validation"),
    f"""SELECT m_mu.n AS n_train, e.n AS n_validation,
               (SELECT sqrt(avg(rest ^ 2)) FROM m_rest_4) AS train_rmse, rmse
        FROM m_mu, (SELECT {_ERROR_METRICS} FROM m_validation_4) e""",
)

SCORE_NEW_MOVIES = build_query(
    _model(GENRE_CHAIN, "probe"),
    """SELECT probe_id, movie_id, rating, mu + effect_1 AS genre_prediction, prediction
       FROM m_probe_4, m_mu WHERE movie_id NOT IN (SELECT movie_id FROM train)""",
)

LAMBDA_SWEEP = build_query(_TUNED_MODEL_CTES, "SELECT * FROM curve")

BEST_LAMBDA = build_query(_TUNED_MODEL_CTES, "SELECT * FROM best")

CROSS_VALIDATED_LAMBDA = build_query(
    """folded AS (
        SELECT user_id, movie_id, rating, ((user_id::HUGEINT + movie_id) % 5 + 5) % 5 AS own
        FROM train),
    means AS (
        SELECT fold, quarters / 4 AS reg, (SELECT avg(rating) FROM folded WHERE own <> fold) AS mu
        FROM range(5) AS folds(fold), range(41) AS grid(quarters)),
    others AS (SELECT * FROM folded JOIN means ON own <> fold),
    by_movie AS (
        SELECT fold, reg, movie_id, sum(rating - mu) / (count(*) + reg) AS b_movie
        FROM others GROUP BY fold, reg, movie_id),
    by_user AS (
        SELECT fold, reg, user_id, sum(rating - mu - b_movie) / (count(*) + reg) AS b_user
        FROM others JOIN by_movie USING (fold, reg, movie_id) GROUP BY fold, reg, user_id),
    errors AS (
        SELECT reg, fold, count(*) AS n,
               sum((mu + coalesce(b_movie, 0) + coalesce(b_user, 0) - rating) ^ 2) AS squares
        FROM folded JOIN means ON own = fold
        LEFT JOIN by_movie USING (fold, reg, movie_id) LEFT JOIN by_user USING (fold, reg, user_id)
        GROUP BY reg, fold)""",
    """SELECT reg AS reg_param, fold::INT AS fold, n, sqrt(squares / n) AS rmse,
              sqrt(sum(squares) OVER pooled / sum(n) OVER pooled) AS pooled_rmse
       FROM errors WINDOW pooled AS (PARTITION BY reg)""",
)

SEPARATE_LAMBDA_GRID = build_query(
    fitted("m", ["movie_id"], range(11)),
    build_scoring_ctes("m", ["movie_id"], "validation"),
    """by_user AS (
        SELECT reg, user_reg, user_id, sum(rest) / (count(*) + user_reg) AS b_user
        FROM m_rest_1, range(11) AS regs(user_reg) GROUP BY reg, user_reg, user_id),
    errors AS (
        SELECT reg, user_reg, sqrt(avg((prediction + b_user - rating) ^ 2)) AS rmse
        FROM m_validation_1 JOIN by_user USING (reg, user_id) GROUP BY reg, user_reg)""",
    """SELECT reg::INT AS movie_reg, user_reg::INT AS user_reg, rmse,
              rmse IS NOT NULL
              AND row_number() OVER (ORDER BY round(rmse, 9), reg, user_reg) = 1 AS is_best
       FROM m_mu CROSS JOIN range(11) AS regs(user_reg) LEFT JOIN errors USING (reg, user_reg)""",
)

PUBLISH_BEST_MODEL = build_query(
    _TUNED_MODEL_CTES,
    """SELECT probe_id, rating, reg_param, prediction
       FROM tuned_validation_4 JOIN best ON reg = reg_param""",
)

WRITE_SUBMISSION = build_query(
    fitted("m", MOVIE_CHAIN),
    build_scoring_ctes("m", MOVIE_CHAIN, "requests", fallback=True),
    """SELECT request_id, (4 - list_count([n_1, n_2, n_3, n_4]))::INT AS n_unseen,
              CASE WHEN n_unseen = 0 THEN r.prediction END AS prediction,
              r.prediction AS fallback_prediction
       FROM m_requests_4 r""",
)

WRITE_RESULTS = build_query(
    fitted("m", MOVIE_CHAIN),
    union(
        f"SELECT 'effects' AS table_name, count(*) AS n FROM ({_coefficients_query(MOVIE_CHAIN)})",
        "SELECT 'predictions', count(*) FROM validation",
        "SELECT 'error', 1",
    ),
)

REFRESH_MODEL_INCREMENTALLY = build_query(
    """everything AS (
        SELECT user_id, movie_id, rating FROM train
        UNION ALL SELECT user_id, movie_id, rating FROM live)""",
    fitted("m", MOVIE_USER_KEYS, rows="everything"),
    union(
        "SELECT 'movie' AS kind, movie_id AS id, n, effect FROM m_1",
        "SELECT 'user', user_id, n, effect FROM m_2",
        "SELECT 'mu', 0, n, mu FROM m_mu WHERE n > 0",
    ),
)


def _with_years_sql(ratings_table: str, movies_table: str) -> str:
    return f"""SELECT r.*, year_release, {RATING_YEAR_EXPR} AS year_eval
               FROM {ratings_table} r LEFT JOIN {movies_table} USING (movie_id)"""


RETRAIN_AND_PROMOTE = build_query(
    MERGED_MOVIES_CTES,
    f"""events AS (
        SELECT *, row_number() OVER (ORDER BY logged_at DESC, event_id DESC)
                  <= (count(*) OVER () + 9) // 10 AS held
        FROM (SELECT DISTINCT * FROM rating_feed)),
    earlier AS (SELECT * FROM events WHERE NOT held),
    newest AS (SELECT * FROM events WHERE held AND isfinite(rating)),
    merged_ratings AS ({current_ratings("earlier")}),
    merged_train AS ({_with_years_sql("merged_ratings", "merged")}),
    old_test AS ({_with_years_sql("newest", "catalogue")}),
    new_test AS ({_with_years_sql("newest", "merged")})""",
    fitted("serving", MOVIE_CHAIN),
    build_scoring_ctes("serving", MOVIE_CHAIN, "old_test", fallback=True),
    fitted("retrained", MOVIE_CHAIN, rows="merged_train"),
    build_scoring_ctes("retrained", MOVIE_CHAIN, "new_test", fallback=True),
    *[
        f"""{name} AS (
            SELECT '{name}' AS model_name, (SELECT n FROM {name}_mu) AS n_train, count(*) AS n,
                   count(*) - count(n_1 + n_2 + n_3 + n_4) AS n_unseen, {RMSE_EXPR} AS rmse
            FROM {name}_{test_table}_4)"""
        for name, test_table in {"serving": "old_test", "retrained": "new_test"}.items()
    ],
    """verdict AS (
        SELECT coalesce(round(retrained.rmse, 9) < round(serving.rmse, 9), false) AS wins
        FROM serving, retrained)""",
    union(
        "SELECT serving.*, NOT wins AS is_live FROM serving, verdict",
        "SELECT retrained.*, wins FROM retrained, verdict",
    ),
)

_SUPPORT_BAND_SQL = (
    "if(n_1 + n_2 IS NULL, 0, length(least(n_1, n_2)::VARCHAR))::INT AS band"
)

PUBLISH_PREDICTION_INTERVALS = build_query(
    fitted("m", MOVIE_CHAIN),
    build_scoring_ctes("m", MOVIE_CHAIN, "probe", fallback=True),
    build_scoring_ctes("m", MOVIE_CHAIN, "requests", fallback=True),
    f"""margins AS (
        SELECT {_SUPPORT_BAND_SQL}, count(*) AS n,
               list_sort(list(abs(prediction - rating)))[(9 * (count(*) + 1) + 9) // 10] AS margin
        FROM m_probe_4 GROUP BY band)""",
    f"""SELECT request_id, band, coalesce(n, 0) AS n_calibration, prediction,
               prediction - margin AS lower_bound, prediction + margin AS upper_bound
        FROM (SELECT *, {_SUPPORT_BAND_SQL} FROM m_requests_4) LEFT JOIN margins USING (band)
        WHERE prediction IS NOT NULL""",
)
