"""Lines, archives and stored results. Damaged lines and archives are made up for the tests."""

import pickle
import random
import subprocess
import sys
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from halfstar.session import run_concurrently
from halfstar.sources.archives import (
    _blocks,
    explode_archive_lines,
    extract_archives,
    extract_archive_folder,
    get_unreadable_archives,
)
from halfstar.sources.lines import (
    classify_rating_lines,
    parse_movies,
    parse_ratings,
    read_text_lines,
)
from halfstar.sources.sinks import write_delimited, write_table
from halfstar.sources.tables import literal_table
from halfstar.sources.versions import VersionedTable
from halfstar.workspace import (
    IterationCheckpointer,
    intermediate_tables,
    materialize,
    get_shared_folder,
)
from tests.support import (
    assert_same_rows,
    reference_archive_lines,
    table,
    build_zip,
)


def build_lines_df(spark, *lines):
    return table(spark, "movie_lines", list(enumerate(lines)))


def archives(spark, *contents):
    rows = [(index, f"{index}.zip", content) for index, content in enumerate(contents)]
    return table(spark, "rating_archives", rows)


def test_rejected_rating_line_reports_first_validation_error(spark):
    expected = {
        " 01 ::\t-2::3.50::NA": ("good", None),
        " \t": ("blank", None),
        None: ("blank", None),
        "x::y::z": ("rejected", "field_count"),
        "x::y::z::w": ("rejected", "user_id"),
        "1::9223372036854775808::z::w": ("rejected", "movie_id"),
        "1::2::3,5::w": ("rejected", "rating"),
        "1::2::NA::2019-04-07": ("rejected", "ts"),
    }
    classified = (
        classify_rating_lines(build_lines_df(spark, *expected))
        .orderBy("line_id")
        .collect()
    )
    assert [(row.status, row.reason) for row in classified] == list(expected.values())


def test_standard_and_edge_case_rating_lines_parse_consistently(spark):
    max_18_digit_id = 10**18 - 1
    expected = {
        f"{max_18_digit_id}::007::4.50::0": (max_18_digit_id, 7, 4.5, 0),
        f"{max_18_digit_id + 1}::7::4::{2**63 - 1}": (
            max_18_digit_id + 1,
            7,
            4.0,
            2**63 - 1,
        ),
        "1::2::10.5::-4": (1, 2, 10.5, -4),
    }
    malformed = [
        "1::2::3.::4",
        "1::2::3::4\n",
        "1:::2::3::4",
        "1::2::3::4::",
        "1::2::٣::4",
    ]
    parsed = parse_ratings(build_lines_df(spark, *expected, *malformed))
    assert_same_rows(parsed.drop("line_id"), expected.values())


def test_parse_movies_preserves_quotes_and_extra_delimiters(spark):
    parsed = parse_movies(
        build_lines_df(
            spark, "4::A::B::C", "5::Only", ' 6::"Q" x, y:: Z', "x", "", None
        )
    )
    expected = [(4, "A", "B::C"), (5, "Only", ""), (6, '"Q" x, y', " Z")] + [
        (None, "", "")
    ] * 2
    assert_same_rows(parsed.drop("line_id"), expected)


def test_parses_ratings_from_text_file_directory(spark, tmp_path):
    (tmp_path / "a.dat").write_bytes(b"1::2::3::4\r\nbad\r\n")
    (tmp_path / "b c+").mkdir()
    (tmp_path / "b c+/a.dat").write_bytes(b"5::6::NA::7")
    parsed = parse_ratings(read_text_lines(spark, str(tmp_path)))
    assert parsed.select("line_id").distinct().count() == 2
    expected = [("a.dat", 1, 2, 3.0, 4), ("b c+/a.dat", 5, 6, None, 7)]
    assert_same_rows(parsed.drop("line_id"), expected)


@pytest.mark.parametrize("block_characters", [1, 3, 1000])
def test_archive_lines_are_independent_of_block_size(spark, block_characters):
    content = build_zip(
        ("x/ratings.dat", b"replaced by the next member of this name"),
        ("x/ratings.dat", b"a\r\n\r\n b \rc\xff\n\n\xc3\xa9\x0b\xe2\x80\xa8"),
        ("movies.dat", b"\n"),
        ("empty/movies.dat", b""),
        ("my-ratings.dat", b"ignored"),
        ("Ratings.dat", b"ignored"),
    )
    lines = ["a", "", " b ", "c�", "", "é\x0b "]
    expected = [
        (0, "x/ratings.dat", number, line) for number, line in enumerate(lines, start=1)
    ]
    actual = explode_archive_lines(
        extract_archives(archives(spark, content), block_characters)
    )
    assert_same_rows(actual, [*expected, (0, "movies.dat", 1, "")])


def test_corrupt_data_member_invalidates_whole_archive(spark):
    def build_corrupt_zip(name):
        members = [("ratings.dat", "fine"), (name, "original")]
        return build_zip(*members, compression=zipfile.ZIP_STORED).replace(
            b"original", b"tampered"
        )

    blocks = extract_archives(
        archives(
            spark,
            build_corrupt_zip("notes.txt"),
            build_corrupt_zip("movies.dat"),
            None,
            b"",
        )
    )
    assert_same_rows(explode_archive_lines(blocks), [(0, "ratings.dat", 1, "fine")])
    assert_same_rows(
        get_unreadable_archives(blocks).select("archive_id"), [[1], [2], [3]]
    )


def test_corrupt_archives_do_not_fail_job(spark):
    rng = random.Random(0)
    members = [("é/ratings.dat", "1::2::3::4\n" * 3), ("movies.dat", "1")]
    contents = []
    for method in (zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA):
        valid_zip = build_zip(*members, compression=method)
        for offset in range(len(valid_zip)):
            patches = [bytes([rng.randrange(256)]), b"\xff\xff\xff\xff", b"\x01"]
            contents += [
                valid_zip[:offset] + patch + valid_zip[offset + len(patch) :]
                for patch in patches
            ]
            contents.append(valid_zip[:offset])
    expected = [
        line for pair in enumerate(contents) for line in reference_archive_lines(*pair)
    ]
    assert_same_rows(
        explode_archive_lines(extract_archives(archives(spark, *contents))), expected
    )


def test_archive_ids_are_assigned_in_path_order(spark, tmp_path):
    for name in ("b.zip", "a.zip", "c.txt"):
        (tmp_path / name).write_bytes(build_zip(("movies.dat", name)))
    actual = explode_archive_lines(extract_archive_folder(spark, str(tmp_path)))
    assert_same_rows(actual.select("archive_id", "line"), [(1, "a.zip"), (2, "b.zip")])


def test_every_zip_file_is_read_or_reported_unreadable(spark, tmp_path):
    valid_zip = build_zip(("movies.dat", "line"))
    files = {
        "B 1+%.ZIP": valid_zip,
        "cut.zip": valid_zip[:-9],
        "empty.zip": b"",
        "huge.zip": valid_zip * 9,
    }
    (tmp_path / "below").mkdir()
    for name, content in {**files, "below/a.zip": valid_zip}.items():
        (tmp_path / name).write_bytes(content)
    blocks = extract_archive_folder(spark, str(tmp_path), max_bytes=len(valid_zip))
    assert_same_rows(
        explode_archive_lines(blocks).select("archive_id", "line"),
        [(1, "line"), (2, "line")],
    )
    errors = dict(get_unreadable_archives(blocks).drop("archive_id").collect())
    assert errors.pop("cut.zip") and errors == {
        "empty.zip": "empty file",
        "huge.zip": "too large",
    }


@pytest.mark.parametrize("n_zips", [0, 2, 40])
def test_archives_are_decompressed_in_scan_stage_without_shuffle(
    spark, tmp_path, n_zips, nothing_is_small, written_tables
):
    for number in range(n_zips):
        (tmp_path / f"{number:02}.zip").write_bytes(
            build_zip(("movies.dat", str(number)))
        )
    actual = explode_archive_lines(extract_archive_folder(spark, str(tmp_path))).select(
        "archive_id", "line"
    )
    assert_same_rows(actual, [(number + 1, str(number)) for number in range(n_zips)])
    (plan,) = [plan for plan, _ in written_tables if "content" in plan]
    assert "MapInArrow" in plan and "Exchange" not in plan.partition("MapInArrow")[2]


def test_each_member_is_decompressed_once(monkeypatch):
    content = build_zip(("ratings.dat", "a\nb"), ("movies.dat", "c"))
    opened_members = []
    original_open = zipfile.ZipFile.open

    def record_and_open(archive, member):
        opened_members.append(member.filename)
        return original_open(archive, member)

    monkeypatch.setattr(zipfile.ZipFile, "open", record_and_open)
    assert [block["text"] for block in _blocks(content, 1)] == ["a", "b", "c"]
    assert opened_members == ["ratings.dat", "movies.dat"]


def test_write_delimited_preserves_precision_and_nulls(spark, tmp_path):
    rows = [(2**63 - 1, 0.1 + 0.2), (1, None), (2, 1e-300)]
    stored = write_delimited(
        literal_table(spark, rows, "id BIGINT, x DOUBLE"), f"{tmp_path}/out"
    )
    assert sorted(map(tuple, stored.collect())) == sorted(rows)
    assert {path.read_text().split("\n")[0] for path in tmp_path.glob("out/*.csv")} == {
        "id,x"
    }


def test_write_table_overwrites_all_partitions(spark, tmp_path):
    for rows in ([(1999, 1), (2000, 2)], [(None, 3)]):
        stored = write_table(
            literal_table(spark, rows, "year INT, x INT"), f"{tmp_path}/t", "year"
        )
        assert_same_rows(stored, rows)


def test_uncommitted_version_is_never_read(spark, tmp_path):
    versions = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.read()
    versions.write(spark.range(1))
    with pytest.raises(KeyboardInterrupt), versions.new_version() as path:
        spark.range(2).write.parquet(path)
        raise KeyboardInterrupt
    assert versions.read().count() == 1
    versions.write(spark.range(3))
    assert versions.read().count() == 3


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def is_on_disk(stored):
    return any(
        Path(file.removeprefix("file:")).exists() for file in stored.inputFiles()
    )


def test_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first = checkpointer.advance(spark.range(3))
    second = checkpointer.advance(first.filter("id > 0"))
    assert (is_on_disk(first), second.count()) == (False, 2)


def test_intermediate_tables_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with intermediate_tables():
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
        assert all(map(is_on_disk, scoped_dfs))
    assert not any(map(is_on_disk, scoped_dfs))
    assert is_on_disk(outer_df) and is_on_disk(materialize(outer_df))
