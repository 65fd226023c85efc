"""DuckDB SQL reference queries for :mod:`halfstar.plans.diagnostics`."""

from halfstar.models.fitting import MOVIE_CHAIN, MOVIE_USER_KEYS
from halfstar.plans.inputs_sql import (
    BASELINE_CTES,
    RMSE_EXPR,
    fitted,
    build_scoring_ctes,
    build_query,
    union,
)

ERROR_BY_SUPPORT = build_query(
    BASELINE_CTES,
    f"""SELECT coalesce(length(n_1::VARCHAR), 0)::INT AS movie_band,
               coalesce(length(n_2::VARCHAR), 0)::INT AS user_band, count(*) AS n,
               {RMSE_EXPR} AS rmse, avg(abs(prediction - rating)) AS mae,
               avg(prediction - rating) AS mean_error
        FROM base_probe_2 WHERE prediction IS NOT NULL GROUP BY movie_band, user_band""",
)

ERROR_BY_SEGMENT = build_query(
    BASELINE_CTES,
    union(
        *[
            f"""SELECT '{key}' AS dimension, {key}::VARCHAR AS key_value, count(*) AS n,
                       {RMSE_EXPR} AS rmse, avg(prediction - rating) AS mean_error
                FROM base_probe_2 WHERE prediction IS NOT NULL GROUP BY {key}"""
            for key in ("genres", "year_release", "year_eval")
        ]
    ),
)

PREDICTION_CALIBRATION = build_query(
    BASELINE_CTES,
    f"""SELECT floor(2 * prediction + 0.5)::BIGINT AS half_stars, count(*) AS n,
               avg(prediction) AS mean_prediction, avg(rating) AS mean_rating,
               {RMSE_EXPR} AS rmse,
               sqrt(avg((least(greatest(prediction, 0.5), 5) - rating) ^ 2)) AS clipped_rmse
        FROM base_probe_2 WHERE prediction IS NOT NULL GROUP BY half_stars""",
)

PAIRED_MODEL_COMPARISON = build_query(
    fitted("m", MOVIE_USER_KEYS, [0, 3]),
    build_scoring_ctes("m", MOVIE_USER_KEYS, "validation"),
    """gains AS (
        SELECT avg((prediction - rating) ^ 2) FILTER (reg = 0)
               - avg((prediction - rating) ^ 2) FILTER (reg = 3) AS gain
        FROM m_validation_2 GROUP BY user_id)""",
    """SELECT count(*) AS n_users, count(*) FILTER (gain > 1e-9) AS n_better,
              avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(*)) AS std_error,
              mean_gain / nullif(std_error, 0) AS t_value
       FROM gains""",
)


def _stage_errors_sql(model: str, step: int) -> str:
    return f"""(SELECT sqrt(avg(rest ^ 2)) FROM {model}_rest_{step}) AS train_rmse,
               (SELECT {RMSE_EXPR} FROM {model}_probe_{step}) AS probe_rmse"""


_ABLATIONS = {
    name: [key for key in MOVIE_CHAIN if key != name] for name in ("none", *MOVIE_CHAIN)
}

EFFECT_ABLATION = build_query(
    *[fitted(f"no_{name}", keys) for name, keys in _ABLATIONS.items()],
    *[
        build_scoring_ctes(f"no_{name}", keys, "probe", fallback=True)
        for name, keys in _ABLATIONS.items()
    ],
    union(
        *[
            f"SELECT '{name}' AS left_out, {_stage_errors_sql(f'no_{name}', len(keys))}"
            for name, keys in _ABLATIONS.items()
        ]
    ),
)

_DRIFT_KEYS = [*MOVIE_USER_KEYS, "movie_id, year_eval", "user_id, rating_day"]

MODEL_TIME_DRIFT = build_query(
    fitted("m", _DRIFT_KEYS),
    build_scoring_ctes("m", _DRIFT_KEYS, "probe", fallback=True),
    union(
        *[
            f"SELECT {step} AS step, count(*) AS n_keys, {_stage_errors_sql('m', step)} FROM m_{step}"
            for step in range(1, 5)
        ]
    ),
)

YEARLY_BACKTEST = build_query(
    """past AS (
        SELECT years.year_eval, user_id, movie_id, rating,
               avg(rating) OVER (PARTITION BY years.year_eval) AS mu
        FROM (SELECT DISTINCT year_eval FROM train) years
        JOIN train ON train.year_eval < years.year_eval),
    means AS (SELECT year_eval, count(*) AS n_train, min(mu) AS mu FROM past GROUP BY year_eval),
    by_movie AS (
        SELECT year_eval, movie_id, sum(rating - mu) / (count(*) + 3) AS b_movie
        FROM past GROUP BY year_eval, movie_id),
    by_user AS (
        SELECT year_eval, user_id, sum(rating - mu - b_movie) / (count(*) + 3) AS b_user
        FROM past JOIN by_movie USING (year_eval, movie_id) GROUP BY year_eval, user_id)""",
    """SELECT year_eval, n_train, count(*) AS n, count(*) - count(b_movie + b_user) AS n_cold,
              sqrt(avg((mu + coalesce(b_movie, 0) + coalesce(b_user, 0) - rating) ^ 2)) AS rmse,
              sqrt(avg((mu - rating) ^ 2)) AS mean_only_rmse
       FROM train JOIN means USING (year_eval)
       LEFT JOIN by_movie USING (year_eval, movie_id) LEFT JOIN by_user USING (year_eval, user_id)
       GROUP BY year_eval, n_train""",
)

SHRINKAGE_RANK_SHIFT = build_query(
    fitted("raw", ["movie_id"], [0]),
    fitted("shrunk", ["movie_id"]),
    """SELECT movie_id, n, raw_1.effect AS raw_effect, shrunk_1.effect AS shrunk_effect,
              rank() OVER (ORDER BY round(raw_1.effect, 9) DESC) AS raw_place,
              rank() OVER (ORDER BY round(shrunk_1.effect, 9) DESC) AS shrunk_place,
              raw_place - shrunk_place AS places_gained
       FROM raw_1 JOIN shrunk_1 USING (movie_id, n)""",
)
