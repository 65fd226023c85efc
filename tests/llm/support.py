"""Synthetic documents and helpers for testing the corpus operators."""

import os
import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from halfstar.llm.tables import COLUMNS
from halfstar.sources.tables import literal_table
from tests.support import assert_same_rows

# Output and temporary column names used by the operators, plus a few edge-case names.
CONFLICTING_COLUMNS = (
    "score predicted spans kept removed words fingerprint component_id text_key row shard slot "
    "weight ticket n_tokens start length offset url headers node count _salt ___ a.b"
).split()


def generate_text(seed, n_words, syllables="ta ko mi ne su ra lé ön"):
    """Generate random words from the given syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


# Synthetic edge cases: null IDs and texts, duplicate rows and IDs, unusual whitespace, a long text.
EDGE_CASE_DOCUMENTS = [
    (-5, None),
    (900, ""),
    (901, " \t\r\n\v\f "),
    (902, "word"),
    (903, "12 ... 34 !!"),
    (904, "Zwei Wörter\x00 İß 漢字かな 🙂  x  \n\n y's <|endoftext|>."),
    (905, generate_text(905, 30)),
    (905, generate_text(905, 30)),
    (905, generate_text(906, 30)),
    (None, generate_text(905, 30)),
    (None, None),
    (907, "a" * 3000),
    (2**62, generate_text(908, 70_000)),
]


def documents(spark, rows, schema="doc_id BIGINT, text STRING"):
    """Build a three-partition DataFrame from the rows, adding any missing CONFLICTING_COLUMNS."""
    df = literal_table(spark, rows, schema).repartition(3)
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def read_rows(data_dir, name, *columns):
    table = pq.read_table(
        os.path.join(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def assert_matches_sql(result_df, query, data_dir):
    connection = duckdb.connect()
    for name in COLUMNS:
        if os.path.exists(path := f"{data_dir}/{name}.parquet"):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    expected = connection.sql(query)
    types = [
        str(dtype).lower().replace("varchar", "string") for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(result_df, expected.fetchall())


def reference_connected_components(ids, edges):
    """Return the smallest non-null ID in each node's connected component."""
    components = {node: {node} for node in range(len(ids))}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        min(
            (ids[member] for member in components[node] if ids[member] is not None),
            default=None,
        )
        for node in range(len(ids))
    ]
