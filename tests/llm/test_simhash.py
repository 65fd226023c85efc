"""Test SimHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from halfstar.llm.components import with_components
from halfstar.llm.queries import simhash_groups
from halfstar.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from halfstar.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_rows,
    reference_connected_components,
)
from tests.support import assert_same_rows, get_executed_plan


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    majority_bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(majority_bits) or "0", 2)


def find_pairs_within_distance(fingerprints, distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    components = reference_connected_components(
        ids, find_pairs_within_distance(fingerprints, 3)
    )
    return list(zip(ids, fingerprints, components, strict=True))


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_fingerprint_edges_preserve_components_with_skewed_segments(spark, distance):
    rng, values = random.Random(distance), {0, -1, -(2**63)}
    for _ in range(250):
        value = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        values |= {value - 2**63, (value ^ flip_mask) - 2**63, rng.getrandbits(18)}
    values = sorted(values)
    fingerprints_df = literal_table(
        spark, [[value] for value in values], "fingerprint BIGINT"
    )
    edges = build_fingerprint_edges(fingerprints_df, distance, cell_size=16).collect()
    actual = reference_connected_components(
        values, [map(values.index, edge) for edge in edges]
    )
    assert actual == reference_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_connected_components_span_multiple_blocks(spark):
    edges = [
        *pairwise(range(200)),
        *[(300, leaf) for leaf in range(250, 350)],
        (7, 7),
        (1, 0),
    ]
    ids = [1000 - node for node in range(360)]
    nodes = literal_table(spark, list(enumerate(ids)), "node BIGINT, first_id BIGINT")
    actual = with_components(
        nodes, literal_table(spark, edges, "a BIGINT, b BIGINT"), 40
    )
    assert_same_rows(
        actual.drop("first_id"), enumerate(reference_connected_components(ids, edges))
    )


def test_groups_edge_case_documents_and_near_duplicates(spark, nothing_is_small):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *[
            (i, f"{generate_text(0, 900).upper()} {generate_text(i, i)}")
            for i in range(30)
        ],
    ]
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert_same_rows(actual, reference_groups(rows))
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in actual
                if component_id == 0
            }
        )
        > 1
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 50)
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (None, text),
        (None, "alone"),
        (5, None),
        (4, ""),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text", "text_key"
    )
    assert_same_rows(
        deduplicated_df,
        [(2, text, "extra"), (None, "alone", "extra"), (4, "", "extra")],
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_matches_reference_on_sample_documents(spark, small_dir):
    groups = reference_groups(read_rows(small_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    ]
    assert_same_rows(simhash_groups(spark, small_dir), expected)


def test_fingerprint_search_does_not_broadcast(spark):
    fingerprints_df = literal_table(
        spark, [[value] for value in range(100)], "fingerprint BIGINT"
    )
    edges = build_fingerprint_edges(fingerprints_df)
    assert edges.collect()
    assert "BroadcastExchange" not in get_executed_plan(edges)
