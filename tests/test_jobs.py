"""Test batch job outputs, idempotent reruns and recovery after an interruption."""

from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from halfstar.cli import main
from halfstar.jobs import datasets, study
from halfstar.jobs.refresh import RefreshableModel
from halfstar.models.additive import AdditiveModel
from halfstar.plans import modelling, splitting
from halfstar.plans.registry import QUERIES
from halfstar.sources.sinks import ReconciliationError
from halfstar.sources.tables import read_table
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    connect_duckdb,
    reference_archive_lines,
    statement_of,
    write_tables,
    build_zip,
)


def stored(directory):
    return pq.read_table(directory).to_pylist()


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def stop(*_):
    raise KeyboardInterrupt


def read_archive_lines(data_dir):
    archives = (
        connect_duckdb(data_dir)
        .sql("SELECT archive_id, zip_bytes FROM rating_archives")
        .fetchall()
    )
    lines = list(
        enumerate(
            sorted(
                line
                for archive in archives
                for line in reference_archive_lines(*archive)
            )
        )
    )
    rating_lines = [
        (line_id, "", text)
        for line_id, (_, name, _, text) in lines
        if "ratings.dat" in name
    ]
    return rating_lines, [
        (line_id, text) for line_id, (_, name, _, text) in lines if "movies.dat" in name
    ]


def build_expected_leaderboard(connection):
    leaderboard = connection.sql(statement_of("rmse_report")).fetchall()
    row_counts = [
        len(connection.table(name).fetchall()) for name in ("ratings", "probe_ratings")
    ]
    ranked = sorted(
        (round(rmse, 9), step) for step, _, _, rmse in leaderboard if rmse is not None
    )
    best_step = ranked[0][1] if ranked else None
    return [(*row, *row_counts, row[0] == best_step) for row in leaderboard]


def test_interrupted_study_resumes_and_skips_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(study, "compare_models", stop)
        modelling.run_full_study(spark, awkward_dir, str(tmp_path))
    partial_mtimes = get_parquet_mtimes(tmp_path)
    assert {path.relative_to(tmp_path).parts[0] for path in partial_mtimes} == {
        "datasets",
        "profile",
    }

    resumed_rows = modelling.run_full_study(spark, awkward_dir, str(tmp_path)).collect()
    final_mtimes = get_parquet_mtimes(tmp_path)
    assert len(resumed_rows) == 10 and partial_mtimes.items() < final_mtimes.items()
    assert len(stored(tmp_path / "models/tuning_curve")) == 41
    assert len(AdditiveModel.load(spark, f"{tmp_path}/models/regularized").effects) == 4

    assert_same_rows(
        modelling.run_full_study(spark, awkward_dir, str(tmp_path)), resumed_rows
    )
    assert get_parquet_mtimes(tmp_path) == final_mtimes

    quarantine_dir = tmp_path / "datasets/quarantine"
    assert sorted(row["archive_id"] for row in stored(quarantine_dir / "archives")) == [
        4,
        5,
    ]
    assert all(
        stored(quarantine_dir / name)
        for name in ("rating_lines", "movie_lines", "unrated")
    )


def test_study_is_recomputed_when_zip_file_is_added(spark, tmp_path):
    source_dir = tmp_path / "zips"
    source_dir.mkdir()
    for n_files in (1, 2):
        (source_dir / f"{n_files}.zip").write_bytes(
            build_zip(("ratings.dat", "1::1::4::0\n" * 10))
        )
        leaderboard_df = study.run_study(
            spark, str(source_dir), f"{tmp_path}/out", "zip", share=Fraction(1, 5)
        )
        assert leaderboard_df.select("n_train", "n_validation").first() == (
            8 * n_files,
            2 * n_files,
        )


def test_text_and_zip_inputs_produce_same_leaderboard(spark, small_dir, tmp_path):
    members = {
        f"{entity}s.dat": "\n".join(
            line for (line,) in connect_duckdb(small_dir).sql(query).fetchall()
        )
        for entity in ("rating", "movie")
        for query in [
            f"SELECT line FROM {entity}_lines WHERE line IS NOT NULL ORDER BY line_id"
        ]
    }
    (tmp_path / "in/below").mkdir(parents=True)
    (tmp_path / "in/all.zip").write_bytes(build_zip(*members.items()))
    for name, content in members.items():
        (tmp_path / "in/below" / name).write_text(content)
    zip_rows, text_rows = (
        study.run_study(
            spark, f"{tmp_path}/in", f"{tmp_path}/{input_format}", input_format
        ).collect()
        for input_format in ("zip", "text")
    )
    assert text_rows[0].n_validation > 0
    assert_same_rows(text_rows, zip_rows)


def test_repaired_split_writes_train_and_validation_tables(spark, tmp_path):
    history = [(1, 1, 4.0, 0), (2, 2, 3.0, 0)]
    probe = [(7, 1, 2, 5.0, 1), (8, 3, 2, 2.0, 1), (9, 1, 1, None, 1)]
    data_dir = write_tables(tmp_path / "in", ratings=history, probe_ratings=probe)
    splitting.repair_probe_coverage(spark, data_dir, f"{tmp_path}/out")
    train_df, validation_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}").select(
            "user_id", "movie_id", "rating", "ts"
        )
        for name in ("train", "validation")
    )
    assert_same_rows(train_df, [*history, (3, 2, 2.0, 1)])
    assert_same_rows(validation_df, [(1, 2, 5.0, 1)])


def test_write_results_outputs_effects_predictions_and_rmse(spark, tmp_path):
    history = [(1, 1, 5.0, 0), (1, 2, 1.0, 0)]
    probe = [(7, 1, 1, 4.0, 0), (8, 1, 3, 4.0, 0)]
    data_dir = write_tables(tmp_path / "in", ratings=history, probe_ratings=probe)
    modelling.write_results(spark, data_dir, f"{tmp_path}/out")
    effects = {
        tuple(row.values()) for row in stored(tmp_path / "out/effects") if row["effect"]
    }
    assert effects == {
        ("mu", None, 2, 3.0),
        ("movie_id", "1", 1, 0.5),
        ("movie_id", "2", 1, -0.5),
    }
    assert stored(tmp_path / "out/predictions") == [
        {"probe_id": 7, "rating": 4, "prediction": 3.5}
    ]
    assert [(row["n"], row["rmse"]) for row in stored(tmp_path / "out/error")] == [
        (1, 0.5)
    ]


def test_split_that_drops_rows_fails_reconciliation(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(datasets, "side", lambda df, _: df.drop("dataset").limit(1))
    with pytest.raises(ReconciliationError):
        splitting.repair_probe_coverage(spark, awkward_dir)


def test_incremental_refresh_applies_each_event_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    model = RefreshableModel(spark, str(tmp_path))
    model.initialize(read_table(spark, awkward_dir, "ratings"))
    feed_df = read_table(spark, awkward_dir, "rating_feed")
    model.add(feed_df.filter(col("event_id") < 200))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AdditiveModel, "write", stop)
        model.add(feed_df)
    result_df = modelling.refresh_model_incrementally(spark, awkward_dir, str(tmp_path))
    assert_matches_statement(result_df, "refresh_model_incrementally", awkward_dir)

    mtimes_before = get_parquet_mtimes(tmp_path)
    model.add(feed_df)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_published_model_is_kept_when_no_best_model_is_found(
    spark, awkward_dir, empty_dir, tmp_path
):
    best_penalty = (
        modelling.publish_best_model(spark, awkward_dir, str(tmp_path))
        .first()
        .reg_param
    )
    assert modelling.publish_best_model(spark, empty_dir, str(tmp_path)).isEmpty()
    assert AdditiveModel.load(spark, f"{tmp_path}/model").penalty == best_penalty


def test_cli_lists_all_queries(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_cli_loads_text_files_and_keeps_latest_movie_record(spark, tmp_path):
    (tmp_path / "movies").mkdir()
    (tmp_path / "movies/1.dat").write_text("2::Old::Drama\n")
    (tmp_path / "movies/2.dat").write_text(
        "2::Renamed at Greater Length (1999)::Drama\n"
    )
    (tmp_path / "ratings.dat").write_text(
        "user::movie::rating::time\n1::2::3.5::946684800\n"
    )
    main(["load", f"{tmp_path}/ratings.dat", f"{tmp_path}/movies", f"{tmp_path}/out"])
    [row] = stored(tmp_path / "out/ratings")
    assert (row["title"], row["year_eval"]) == (
        "Renamed at Greater Length (1999)",
        2000,
    )
    assert len(stored(tmp_path / "out/quarantine/rating_lines")) == 1
