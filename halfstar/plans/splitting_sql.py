"""DuckDB SQL equivalents of the queries in :mod:`halfstar.plans.splitting`."""

from halfstar.plans.inputs_sql import build_query, union

SPLIT_CTES = """
cuts AS (SELECT DISTINCT unnest(q) AS cut
         FROM (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]) AS q FROM train)),
strata AS (
    SELECT user_id, movie_id, rating, ts,
           greatest((SELECT count(*) FROM cuts WHERE cut < rating) - 1, 0)::INT AS stratum
    FROM train),
tagged AS (
    SELECT *, row_number() OVER (
                  PARTITION BY stratum
                  ORDER BY md5(concat_ws('|', 1, user_id, movie_id, trunc(rating * 2)::BIGINT, ts)),
                           rating)
              <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS held
    FROM strata),
repaired AS (
    SELECT *, held AND user_id IN (SELECT user_id FROM tagged WHERE NOT held)
                   AND movie_id IN (SELECT movie_id FROM tagged WHERE NOT held) AS validates
    FROM tagged)"""

_COVERAGE_FLAGS_CTE = """marked AS (
    SELECT probe_id, user_id, movie_id, rating, ts,
           user_id IN (SELECT user_id FROM train) AS user_known,
           movie_id IN (SELECT movie_id FROM train) AS movie_known
    FROM probe)"""


def _dataset_label_sql(is_validation: str) -> str:
    return f"CASE WHEN {is_validation} THEN 'validation' ELSE 'train' END AS dataset"


STRATIFIED_HOLDOUT = build_query(SPLIT_CTES, "SELECT * FROM tagged")

PARTITION_ROWS = build_query(
    SPLIT_CTES,
    f"SELECT user_id, movie_id, rating, ts, {_dataset_label_sql('held')} FROM tagged",
)

COVERAGE_SPLIT = build_query(
    SPLIT_CTES,
    f"""SELECT user_id, movie_id, rating, ts, {_dataset_label_sql("validates")},
               held AND NOT validates AS moved_back
        FROM repaired""",
)

LATEST_RATING_HOLDOUT = build_query(
    """numbered AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
               row_number() OVER (
                   PARTITION BY user_id ORDER BY ts NULLS FIRST, movie_id, rating) AS i
        FROM train)""",
    f"""SELECT user_id, movie_id, rating, ts, {_dataset_label_sql("n >= 2 AND i > n - (n + 9) // 10")}
        FROM numbered""",
)

KNOWN_ENTITIES = build_query(
    "SELECT probe_id, user_id, movie_id, rating, ts FROM validation"
)

REJECTED_ROWS = build_query(
    _COVERAGE_FLAGS_CTE, "SELECT * FROM marked ANTI JOIN validation USING (probe_id)"
)

RESTORE_REJECTED = build_query(
    union(
        "SELECT user_id, movie_id, rating, ts FROM train",
        "SELECT user_id, movie_id, rating, ts FROM probe ANTI JOIN validation USING (probe_id)",
    )
)

REPAIR_PROBE_COVERAGE = build_query(
    _COVERAGE_FLAGS_CTE,
    f"""SELECT probe_id, user_known, movie_known, {_dataset_label_sql("user_known AND movie_known")}
        FROM marked""",
)


def _split_balance_sql(dimension: str) -> str:
    return f"""
    SELECT '{dimension}' AS dimension, count(*) AS n_values,
           count(*) FILTER (in_train = 0) AS n_probe_only, sum(gap) / 2 AS distance,
           max(gap) AS max_gap
    FROM (SELECT sum(t) AS in_train,
                 abs(sum(t) / nullif((SELECT count(*) FROM train), 0)
                     - sum(1 - t) / nullif((SELECT count(*) FROM probe), 0)) AS gap
          FROM (SELECT {dimension}, 1 AS t FROM train UNION ALL SELECT {dimension}, 0 FROM probe)
          GROUP BY {dimension})"""


SPLIT_BALANCE = build_query(
    union(*map(_split_balance_sql, ["rating", "genres", "year_release", "year_eval"]))
)

PRIOR_MOVIE_MEAN = build_query(
    """SELECT user_id, movie_id, rating, ts,
              count(*) OVER earlier AS n_prior, avg(rating) OVER earlier AS prior_mean
       FROM train WHERE ts IS NOT NULL
       WINDOW earlier AS (
           PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
)
