"""Tests for model promotion after retraining and for prediction intervals from saved models."""

import pyarrow.parquet as pq
import pytest

from halfstar.jobs import promotion
from halfstar.jobs.promotion import Release, split_by_recency
from halfstar.models.additive import AdditiveModel
from halfstar.models.fitting import MOVIE_CHAIN, fit
from halfstar.models.intervals import IntervalModel
from halfstar.operators.features import enrich
from halfstar.plans.inputs import read_enriched_probe, read_enriched_train
from halfstar.plans.modelling import publish_prediction_intervals, retrain_and_promote
from halfstar.sources.versions import ServedFolder
from tests.support import assert_same_rows, table, write_tables


def write_serving_data(data_dir, train_rating, holdout_rating):
    """Write a history of 3.0 ratings and a feed of nine training events and one holdout event."""
    history = [(user, 1, 3.0, 0) for user in range(9)]
    feed = [
        (i, 100 + i, 1, train_rating if i < 9 else holdout_rating, 0, i)
        for i in range(10)
    ]
    movies = [(1, "Old (1990)", "Drama")]
    updates = [(1, 1, "New (1999)", "Drama", False)]
    return write_tables(
        data_dir,
        ratings=history,
        rating_feed=feed * 2,
        movies=movies,
        movie_updates=updates,
    )


@pytest.mark.parametrize(
    "earlier, newest, errors, live_mean",
    [
        (5.0, 5.0, (2.0, 1.0), 4.0),
        (5.0, 2.0, (1.0, 2.0), 3.0),
        (5.0, 3.5 + 1e-11, (0.5, 0.5), 3.0),
        (5.0, None, (None, None), 3.0),
    ],
    ids=["better", "worse", "tied", "untested"],
)
def test_promotes_retrained_model_only_if_better(
    spark, tmp_path, earlier, newest, errors, live_mean
):
    result = retrain_and_promote(
        spark, write_serving_data(tmp_path, earlier, newest), f"{tmp_path}/out"
    )
    n = int(newest is not None)
    promoted = live_mean == 4.0
    path = f"{tmp_path}/out/model"
    expected = [
        ("serving", 9, n, n, errors[0], not promoted),
        ("retrained", 18, n, n, errors[1], promoted),
    ]
    assert_same_rows(result, expected)
    assert len(ServedFolder(spark, path).committed()) == 2
    assert len(pq.read_table(tmp_path / "out/comparison")) == 2
    assert AdditiveModel.load(spark, path).mu == live_mean
    assert (
        Release.load(spark, path)
        .movies.first()
        .title.startswith("New" if promoted else "Old")
    )


def test_failed_run_keeps_serving_model_and_promotion_can_be_rolled_back(
    spark, tmp_path, monkeypatch
):
    data_dir = write_serving_data(tmp_path, 5.0, 5.0)
    versions = ServedFolder(spark, f"{tmp_path}/out/model")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(promotion, "literal_table", lambda *_: 1 / 0)
        retrain_and_promote(spark, data_dir, f"{tmp_path}/out")
    assert (
        versions.latest() != versions.live()
        and AdditiveModel.load(spark, versions.path).mu == 3
    )

    retrain_and_promote(spark, data_dir, f"{tmp_path}/out")
    assert AdditiveModel.load(spark, versions.path).mu == 4
    versions.promote(versions.promotions()[0])
    assert AdditiveModel.load(spark, versions.path).mu == 3
    with pytest.raises(FileNotFoundError, match="no finished version"):
        versions.promote(f"{versions.path}/v00000009")


def test_holds_out_latest_tenth_of_deduplicated_events(
    spark, tmp_path, nothing_is_small
):
    events = [(i, 1, 1, None, None, 5 if i == 3 else 1) for i in range(21)]
    write_tables(tmp_path, rating_feed=events + events[:9])
    train, holdout = split_by_recency(
        spark.read.parquet(f"{tmp_path}/rating_feed.parquet")
    )
    assert train.count() == 18 and sorted(
        row.event_id for row in holdout.collect()
    ) == [3, 19, 20]


def test_interval_margin_is_exact_order_statistic_per_band(spark, tmp_path):
    history = [(1, 1, 3.0, 0)] * 10 + [(2, 1, 3.0, 0)] * 9
    probe = [(i, 1, 1, 3 - i / 10, 0) for i in range(1, 20)] + [(99, 1, 1, None, 0)]
    probe += [(100 + i, 2, 1, 4.0, 0) for i in range(8)]
    requests = [(1, 1, 1, 0), (2, 2, 1, 0), (3, None, 1, 0)]
    data_dir = write_tables(
        tmp_path, ratings=history, probe_ratings=probe, score_requests=requests
    )
    expected = [
        (1, 2, 19, 3.0, 1.2, 4.8),
        (2, 1, 8, 3.0, None, None),
        (3, 0, 0, 3.0, None, None),
    ]
    assert_same_rows(
        publish_prediction_intervals(spark, data_dir, f"{tmp_path}/out"), expected
    )

    write_tables(tmp_path)
    requests_df = enrich(
        table(spark, "score_requests", requests[:1]), table(spark, "movies", [])
    )
    prediction = (
        IntervalModel.load(spark, f"{tmp_path}/out/model")
        .transform(requests_df)
        .first()
    )
    assert (prediction.lower_bound, prediction.upper_bound) == pytest.approx((1.2, 4.8))


def test_intervals_cover_90_percent_of_unseen_ratings(spark, medium_dir):
    probe = read_enriched_probe(spark, medium_dir)
    model = fit(read_enriched_train(spark, medium_dir), MOVIE_CHAIN, 3.0)
    calibrated = IntervalModel.calibrate(model, probe.filter("hash(probe_id) < 0"))
    predictions = calibrated.transform(probe.filter("hash(probe_id) >= 0"))
    coverage = predictions.selectExpr(
        "avg(int(rating BETWEEN lower_bound AND upper_bound))"
    ).first()[0]
    assert coverage == pytest.approx(0.9, abs=0.02)
