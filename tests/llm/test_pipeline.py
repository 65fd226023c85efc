"""Test that each pipeline stage removes its target documents and preserves the rest."""

import pytest

import corpus_pipeline
from halfstar.llm.tables import COLUMNS, read_table
from halfstar.workspace import materialize
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qi ro su tä ve wi xo zu"
TOXIC, COPY, NEAR_COPY, QUOTING, EXCERPT, LEAKING = range(200, 206)


def text(seed, n_words=60):
    return generate_text(seed, n_words, SYLLABLES)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    # All data is synthetic, including the insult "grobnik".
    texts = {i: text(i) + " grobnik" * (i >= 100) for i in range(130)}
    texts |= {
        1: text(1, 5000),
        TOXIC: f"{text(TOXIC)} grobnik",
        COPY: text(0),
        NEAR_COPY: f"{text(1, 5000)} The end",
        QUOTING: f"{text(QUOTING)}«{text(2)}»{text(-1000)}",
        EXCERPT: text(1, 40),
        LEAKING: f"{text(LEAKING)} {text(300, 12)}",
    }
    rows = [
        (i, t, None, None, t and len(t) or None)
        for i, t in [*texts.items(), *EDGE_CASE_DOCUMENTS]
    ]
    labels = [(i, None, int(i >= 100)) for i in range(130)] + [
        (None, 1, 1),
        (3, 1, None),
    ]
    tables = {
        "documents": (rows, DOCUMENT_SCHEMA),
        "labels": (labels, "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": ([(1, text(300))], "item_id BIGINT, text STRING"),
    }
    data_dir = tmp_path_factory.mktemp("planted")
    for name, table in tables.items():
        documents(spark, *table).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, planted_dir):
    docs, removed_ids = spark.read.parquet(f"{planted_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        docs = materialize(stage(spark, docs, planted_dir))
        assert docs.dtypes == read_table(spark, planted_dir, "documents").dtypes
        removed_ids.append(
            input_ids - {row.doc_id for row in docs.select("doc_id").collect()}
        )
    duplicate_ids = {COPY, NEAR_COPY, 900, 901, None}
    assert removed_ids == [
        {TOXIC, *range(100, 130)},
        duplicate_ids,
        {EXCERPT},
        {LEAKING},
    ]

    retained = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    unquoted = f"{text(QUOTING)}«»{text(-1000)}"
    assert retained[QUOTING] == (unquoted, len(unquoted)) and retained[-5] == (
        None,
        None,
    )
    assert all(retained[i][0] == text(i) for i in range(2, 100))

    packed_df = corpus_pipeline.run(spark, planted_dir)
    assert_same_rows(packed_df, corpus_pipeline.pack(spark, docs, planted_dir))
    assert {row.doc_id for row in packed_df.collect()} == set(retained)


def test_every_stage_handles_empty_input(spark, planted_dir):
    docs = documents(spark, [], DOCUMENT_SCHEMA).select(*COLUMNS["documents"])
    assert all(
        stage(spark, docs, planted_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


def test_near_duplicate_detection_does_not_broadcast_variants(spark, written_tables):
    docs = spark.createDataFrame(
        [(i, text(i // 2), "xx", "web", 0) for i in range(10)], DOCUMENT_SCHEMA
    )
    assert corpus_pipeline.keep_one_per_group(spark, docs, "").count() == 5
    plan_lines = [line for plan, _ in written_tables for line in plan.splitlines()]
    joins = [line for line in plan_lines if "Join" in line and "wildcard" in line]
    assert joins and not any("Broadcast" in join for join in joins)
