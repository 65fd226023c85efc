"""Test query shuffles, materialization and task sizing when broadcast joins are disabled."""

import re

import pytest

from halfstar.plans.registry import QUERIES
from tests.support import settings, write_tables

USERS, RATINGS = 300, 3600
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture
def plans_of(spark, tmp_path, written_tables):
    """Return a function that runs a query on unskewed ratings and concatenates its write plans."""
    ratings = [
        (i % USERS, i % 41, i % 9 / 2 + 1, 10**9 + i % 7 * 10**7)
        for i in range(RATINGS)
    ]
    genres = ["Drama", "Comedy|Drama", "War", "Comedy|War"]
    data_dir = write_tables(
        tmp_path,
        ratings=ratings,
        probe_ratings=[(i, *rating) for i, rating in enumerate(ratings[:50])],
        movies=[(i, f"Film ({1990 + i % 2})", genres[i % 4]) for i in range(41)],
    )

    def collect_plans(name):
        with settings(spark, NO_BROADCAST_CONF):
            QUERIES[name](spark, data_dir).write.parquet(f"{data_dir}/result")
        return "\n".join(plan for plan, _ in written_tables)

    return collect_plans


@pytest.mark.parametrize(
    "name",
    [
        "stream_online_factors",
        "factor_model_predictions",
        "rater_reliability",
        "backfit_effects",
    ],
)
def test_iterations_aggregate_by_user_without_shuffle(plans_of, name):
    agg_pattern = r"HashAggregate\(keys=\[user_id#\d+L, _block#\d+\].*"
    assert re.search(rf"{agg_pattern}\n.*{agg_pattern}partial_", plans_of(name))


def test_year_effect_ablation_does_not_rejoin_ratings(plans_of, written_tables):
    plans_of("effect_ablation")
    year_plans = [
        plan for plan, _ in written_tables if re.search(r"keys=\[year_eval#\d+\]", plan)
    ]
    assert year_plans and not any("user_id" in plan for plan in year_plans)


@pytest.mark.parametrize(
    "name",
    [
        "yearly_backtest",
        "single_genre_trends",
        "user_taste_clusters",
    ],
)
def test_partition_count_scales_with_row_count(spark, plans_of, name):
    with settings(spark, {"spark.halfstar.taskRows": str(RATINGS // 12)}):
        assert re.search(
            r"Exchange hashpartitioning\(user_id[^)]*, 12\)", plans_of(name)
        )


@pytest.mark.parametrize(
    "name",
    [
        "rmse",
        "retrain_and_promote",
        "write_results",
        "model_movie_user_release_eval",
        "model_genre_user_release_eval",
        "predict_ratings",
        "model_movie_user_release",
        "attach_effects",
        "model_genre_user_release",
    ],
)
def test_user_effects_are_fitted_and_subtracted_in_one_shuffle(plans_of, name):
    plans = plans_of(name)
    assert "MapInArrow" in plans
    assert not re.search(
        r"keys=\[user_id#\d+L\], functions=\[partial_sum.*residual", plans
    )


def test_shuffle_includes_single_residual_column_for_prior_effects(plans_of):
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", plans_of("model_time_drift")
    )
    assert not any(
        "residual_movie_id#" in node and "day#" in node
        for node in map(_strip_plan_expressions, shuffle_inputs)
    )


def _strip_plan_expressions(step):
    """Remove parenthesized expressions from the text of a physical plan node."""
    while (stripped := re.sub(r"\([^()]*\)", "", step)) != step:
        step = stripped
    return step


def test_feature_vectors_are_not_materialized_per_rating(plans_of, written_tables):
    plans_of("liked_probability")
    assert not any("features" in rows.column_names for _, rows in written_tables)
