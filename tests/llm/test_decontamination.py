"""Test that prefix filtering finds every match that a brute-force window comparison finds."""

import random
import re

import pytest

from halfstar.llm.bloom import may_match
from halfstar.llm.decontamination import (
    benchmark_hits,
    contamination_report,
    drop_contaminated,
)
from halfstar.llm.queries import benchmark_contamination
from halfstar.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, get_executed_plan

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def reference_report(docs, items, window_words, shingle_words, containment):
    for doc_id, text in docs:
        words, hit_positions, matched_ids = text.split(), set(), set()
        for item_id, item in ((item_id, item.split()) for item_id, item in items):
            n = min(window_words, len(item))
            k = min(shingle_words, n)
            for item_start in range(len(item) - n + 1):
                for doc_start in range(len(words) - n + 1):
                    matches = [
                        item[item_start + i :][:k] == words[doc_start + i :][:k]
                        for i in range(n - k + 1)
                    ]
                    if sum(matches) >= containment * len(matches):
                        hit_positions.update(range(doc_start, doc_start + n))
                        matched_ids.add(item_id)
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids)


def test_partial_containment_with_undersized_bloom_filter(spark, nothing_is_small):
    rng = random.Random(0)
    docs = [
        (i, " ".join(rng.choices("aaabcd", k=rng.randrange(30)))) for i in range(60)
    ]
    items = [(i, " ".join(rng.choices("aabcde", k=4 + i))) for i in range(7)]
    options = {"window_words": 6, "shingle_words": 2, "containment": 0.6}
    input_dfs = documents(spark, docs), documents(spark, items, ITEM_SCHEMA)
    report_df = contamination_report(*input_dfs, filter_bytes=1, **options)
    expected = list(reference_report(docs, items, **options))
    assert_same_rows(report_df, expected)
    assert (
        0 < sum(bool(hit_positions) for _, _, hit_positions, _ in expected) < len(docs)
    )


def test_edge_case_documents_and_benchmark_items(spark, tmp_path):
    suffix = " ".join(EDGE_CASE_DOCUMENTS[-1][1].split()[-14:])
    uppercased = re.sub(
        "[a-z]", lambda match: match[0].upper(), generate_text(905, 12)
    ).replace(" ", ", ")
    items = [
        (1, None),
        (2, "?!"),
        (3, "WORD"),
        (4, "y s"),
        (10, suffix),
        (9, suffix),
        (9, suffix),
    ]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (1, generate_text(905, 9)),
        (2, generate_text(905, 10)),
        (3, generate_text(905, 12).upper()),
    ]
    documents(spark, [*items, (None, uppercased)], ITEM_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = documents(spark, docs).selectExpr(
        "*", "'' AS lang", "'' AS source", "0 AS n_chars"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = benchmark_contamination(spark, str(tmp_path))
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION, tmp_path)
    contaminated_ids = {
        row.doc_id for row in result_df.filter("contaminated").collect()
    }
    assert contaminated_ids == {2, 902, 904, 905, None, 2**62}


def test_duplicate_ids_are_checked_independently_and_empty_tables_match_nothing(spark):
    docs_df = documents(spark, [(1, "the Answer is 42"), (1, "clean"), (None, None)])
    benchmark_df = documents(spark, [(7, "answer is")], ITEM_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df).select("text", "words")
    assert_same_rows(clean_df, [("clean", "extra"), (None, "extra")])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3
    assert contamination_report(docs_df.limit(0), benchmark_df).collect() == []


@pytest.mark.parametrize("n_items", [1, 300])
def test_scans_twice_and_materializes_only_excerpts_for_any_benchmark_size(
    spark, n_items, written_tables
):
    items = [
        (i, " ".join(f"w{i}x{position}" for position in range(40)))
        for i in range(n_items)
    ]
    docs_df = documents(
        spark,
        [(i, f"{generate_text(i, 500)} {items[0][1] * (i == 3)}") for i in range(9)],
    )
    hits_df = benchmark_hits(
        docs_df, documents(spark, items, ITEM_SCHEMA), filter_bytes=2000
    )
    assert_same_rows(hits_df.drop("text_key"), [(3, list(range(500, 540)), [0])])
    # Tokenization runs once for the benchmark and once per scan of the documents.
    assert sum(plan.count("ArrowEvalPython") for plan, _ in written_tables) == 3
    (excerpts,) = [
        table for _, table in written_tables if "words" in table.column_names
    ]
    assert max(map(len, excerpts["words"])) <= 17


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10)
    probe_df = spark.range(200_000)
    for max_bytes, max_false_positives in [(10**6, 5), (50_000, 1800)]:
        filtered_df = may_match(probe_df, keys_df, "id", max_bytes)
        assert "hashpartitioning" not in get_executed_plan(filtered_df)
        assert filtered_df.filter("id % 10 = 0").count() == 20_000
        assert filtered_df.count() <= 20_000 + max_false_positives


def test_sample_documents_match_sql_reference(spark, small_dir):
    result_df = benchmark_contamination(spark, small_dir)
    assert_matches_sql(result_df, BENCHMARK_CONTAMINATION, small_dir)
