"""Tests that fitting a penalty grid gives the same effects as fitting each penalty separately."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from halfstar.models import grid_pass
from halfstar.models.fitting import MOVIE_CHAIN, fit, fit_path
from halfstar.models.tuning import PENALTY_GRID
from halfstar.operators.skew import HOT_KEY_ROWS_CONF, build_hot_key_predicate
from tests.support import assert_same_rows, settings

ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.mark.parametrize(
    "hot_rows, chunk_rows", [(50, 1000), (50_000, 1000), (50_000, 8)]
)
def test_effects_match_reference_with_skewed_user(
    spark, monkeypatch, hot_rows, chunk_rows
):
    monkeypatch.setattr(grid_pass, "CHUNK_ROWS", chunk_rows)
    rng = np.random.default_rng(0)
    ratings = pd.DataFrame(
        rng.integers(1, [20, 60, 5, 4], (600, 4)), columns=list(MOVIE_CHAIN)
    )
    ratings.loc[::3, "user_id"] = 0
    ratings["rating"] = rng.integers(1, 11, len(ratings)) / 2
    train = spark.createDataFrame(ratings)
    with settings(
        spark, {HOT_KEY_ROWS_CONF: str(hot_rows), ARROW_BATCH_SIZE_CONF: "5"}
    ):
        assert (build_hot_key_predicate(train, ["user_id"]) is not None) == (
            hot_rows < len(ratings)
        )
        penalty_path = fit_path(train, MOVIE_CHAIN, PENALTY_GRID)

    for penalty in (0.0, 4.75):
        residual = ratings.rating - ratings.rating.mean()
        for key, effect in zip(
            MOVIE_CHAIN, penalty_path.at(penalty).effects, strict=True
        ):
            groups = residual.groupby(ratings[key])
            expected = groups.sum() / (groups.size() + penalty)
            fitted = effect.table.toPandas().sort_values(key)
            assert list(fitted.n) == list(groups.size())
            assert list(fitted.effect) == pytest.approx(list(expected), abs=1e-12)
            residual -= ratings[key].map(expected)


def test_null_key_handling_matches_single_penalty_fit(spark):
    rows = [
        (1, 1, 1999, 5.0),
        (1, None, 1999, 1.0),
        (2, 1, None, 2.0),
        (2, None, 2000, 4.5),
    ]
    train = spark.createDataFrame(
        rows, "movie_id BIGINT, user_id BIGINT, year INT, rating DOUBLE"
    )
    keys = train.columns[:-1]
    grid_model = fit_path(train, keys, PENALTY_GRID).at(2.0)
    single_model = fit(train, keys, 2.0)
    assert_same_rows(grid_model.effects[-1].table, single_model.effects[-1].table)


def test_rows_with_null_movie_id_are_counted_but_add_no_residual(spark):
    rows = [
        (1, 1, "a", 5.0),
        (None, 1, "a", 1.0),
        (None, 2, "b", 2.0),
        (2, 0, None, 4.5),
    ]
    rows += [(1, 0, "a", 3.0), (2, None, "c", 0.5)]
    train = spark.createDataFrame(
        rows, "movie_id BIGINT, user_id INT, site STRING, rating DOUBLE"
    )
    keys = train.columns[:-1]
    grid_model = fit_path(train, keys, PENALTY_GRID).at(2.0)
    single_model = fit(train, keys, 2.0)
    for actual, expected in zip(grid_model.effects, single_model.effects, strict=True):
        assert_same_rows(actual.table, expected.table)


def test_grid_fit_materializes_no_per_rating_data(
    spark, written_tables, nothing_is_small
):
    columns = [
        f"id % {n} AS {key}" for n, key in zip((7, 101, 3, 2), MOVIE_CHAIN, strict=True)
    ]
    train = spark.range(0, 50_000, 1, 2).selectExpr(*columns, "id % 11 / 2 AS rating")
    fit_path(train, MOVIE_CHAIN, PENALTY_GRID)
    assert max(len(rows) for _, rows in written_tables) <= 101 + 8 * 3 * 2
    assert max(rows.nbytes for _, rows in written_tables) < 2 * 50_000


@examples(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 5), st.integers(1, 9))
def test_chunks_are_bounded_and_flag_ids_split_across_chunks(
    ids, batch_rows, chunk_rows
):
    batches = pa.table({"id": pa.array(sorted(ids), pa.int64())}).to_batches(batch_rows)
    chunks = grid_pass._iter_chunks(iter(batches), "id", chunk_rows)
    chunks = [(rows["id"].to_pylist(), n_split_rows) for rows, n_split_rows in chunks]
    assert [key for chunk, _ in chunks for key in chunk] == sorted(ids)
    for chunk, n_split_rows in chunks:
        assert len(chunk) <= chunk_rows + 2 * batch_rows
        split_ids = {key for key in chunk if chunk.count(key) < ids.count(key)}
        assert split_ids <= set(chunk[:n_split_rows])
