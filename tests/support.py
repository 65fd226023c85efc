"""Helpers for building inputs and comparing results."""

import importlib
import io
import math
import re
import warnings
import zipfile
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from halfstar.plans.registry import QUERIES
from halfstar.sources.tables import SCHEMAS, literal_table

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.halfstar.hotKeyRows": "3",
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def build_arrow_table(name, rows):
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in fields})
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **tables):
    """Write each table as Parquet and return the directory. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def table(spark, name, rows):
    """Create a DataFrame from rows using the named table's schema."""
    return literal_table(spark, rows, SCHEMAS[name])


def build_zip(*members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive containing the given (name, content) pairs."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def reference_archive_lines(archive_id, content):
    """Return an archive's expected lines by reading each matching member fully into memory."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member_pattern = re.compile(r"(.*/)?(ratings|movies)\.dat", re.DOTALL)
        names = filter(member_pattern.fullmatch, archive.namelist())
        members = {name: archive.read(name) for name in names}
    except Exception:
        return []
    return [
        (archive_id, name, line_number, line.decode(errors="replace"))
        for name, member in members.items()
        for line_number, line in enumerate(member.splitlines(), start=1)
    ]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in SCHEMAS:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def statement_of(name):
    """Return the query's reference DuckDB SQL from its companion `_sql` module, or None."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def _sort_key(row):
    """Sort by non-float values first so that rounding differences cannot reorder the rows."""
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        f"{round(value, 7) + 0.0:.7f}" for value in row if isinstance(value, float)
    ]
    return exact_values, [value is None for value in row], rounded_floats


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists have equal rows in any order, with 1e-9 float tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected, strict=True):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_statement(result, name, data_dir):
    """Assert that the result matches the schema and rows of the query's reference DuckDB SQL."""
    expected = connect_duckdb(data_dir).sql(statement_of(name))
    duckdb_to_spark_types = {"VARCHAR": "string", "INTEGER": "int"}
    types = [
        duckdb_to_spark_types.get(str(dtype), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result, expected.fetchall())


def get_executed_plan(df):
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_user_movie_edges(data_dir):
    """Return the distinct (user_id, movie_id) pairs that have a finite rating in `ratings`."""
    query = "SELECT DISTINCT user_id, movie_id FROM ratings WHERE isfinite(rating)"
    return connect_duckdb(data_dir).sql(query).fetchall()
