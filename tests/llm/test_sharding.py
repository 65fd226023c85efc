"""Test that shards are balanced, slots are contiguous and linked documents are co-located."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from halfstar.llm.queries import document_shards
from halfstar.llm.sharding import (
    assign_shards,
    build_group_edges,
    compute_move_quotas,
    write_shards,
)
from halfstar.sources.tables import literal_table
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, read_rows
from tests.support import assert_same_rows, settings

LINK = "a BIGINT, b BIGINT"


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    sizes = list(map(len, slots_by_shard))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_quotas_allow_swaps_then_moves_into_spare_or_freed_capacity():
    demand = {(0, 1): 5, (1, 0): 2, (2, 1): 4, (1, 2): 0, (0, 2): 3}
    assert compute_move_quotas(demand, room=[0, 4, 0]) == {
        (0, 1): 5,
        (1, 0): 2,
        (2, 1): 1,
        (0, 2): 1,
    }


def test_quotas_allow_cyclic_moves_between_full_shards():
    cycle = {(0, 1): 5, (1, 2): 3, (2, 3): 4, (3, 0): 9}
    assert compute_move_quotas(cycle | {(1, 4): 7}, room=[0] * 5) == dict.fromkeys(
        cycle, 3
    )


@pytest.mark.parametrize("seed", range(20))
def test_quotas_respect_capacity_and_exhaust_feasible_moves(seed):
    rng = np.random.default_rng(seed)
    demand = (
        rng.integers(0, 9, (8, 8))
        * (rng.random((8, 8)) < 0.35)
        * ~np.eye(8, dtype=bool)
    )
    spare_capacity = rng.integers(-1, 2, 8)
    quotas = np.zeros((8, 8), int)
    for shard_pair, quota in compute_move_quotas(
        dict(np.ndenumerate(demand)), spare_capacity
    ).items():
        quotas[shard_pair] = quota
    residual = demand - quotas
    net_inflow = quotas.sum(axis=0) - quotas.sum(axis=1)
    assert (
        (quotas >= 0).all()
        and (residual >= 0).all()
        and (net_inflow <= np.maximum(spare_capacity, 0)).all()
    )
    assert (
        not np.linalg.matrix_power(residual > 0, 8).any()
        and not residual[:, net_inflow < spare_capacity].any()
    )


def test_small_groups_are_colocated_when_all_shards_are_full(spark):
    docs = documents(spark, [(i, f"t{i % 640}") for i in range(3210)])
    rows = assign_shards(docs, build_group_edges(docs, "text"), 16).collect()
    assert_balanced_and_contiguous(rows, 16)
    assert len({(row.text, row.shard) for row in rows}) < 640 + 16


def test_edge_cut_matches_exhaustive_search_on_small_graph(spark):
    edges = [(a, b) for a, b in combinations(range(9), 2) if a % 3 == b % 3] + [
        (0, 1),
        (4, 5),
    ]

    def count_cut_edges(assignment):
        return sum(assignment[a] != assignment[b] for a, b in edges)

    balanced_assignments = (
        x for x in product(range(3), repeat=9) if set(Counter(x).values()) == {3}
    )
    docs = documents(spark, [(doc_id, "") for doc_id in range(9)])
    rows = assign_shards(docs, literal_table(spark, edges, LINK), 3).collect()
    assert_balanced_and_contiguous(rows, 3)
    assert count_cut_edges({row.doc_id: row.shard for row in rows}) == min(
        map(count_cut_edges, balanced_assignments)
    )


def test_communities_are_colocated_when_all_shards_are_full(spark):
    rng = random.Random(0)
    edges = [(a, rng.randrange(40) * 4 + a % 4) for a in range(160) for _ in range(8)]
    edges += [(rng.randrange(160), rng.randrange(160)) for _ in range(20)]
    docs = documents(spark, [(doc_id, "") for doc_id in range(160)])
    rows = assign_shards(docs, literal_table(spark, edges, LINK), 4).collect()
    assert_balanced_and_contiguous(rows, 4)
    assignment = {row.doc_id: row.shard for row in rows}
    assert sum(assignment[a] != assignment[b] for a, b in edges) < 0.25 * len(edges)


def test_handles_edge_case_rows_and_group_larger_than_shard(spark, nothing_is_small):
    input_rows = [
        *EDGE_CASE_DOCUMENTS,
        *[(i, "copy" if i % 2 else str(i)) for i in range(70)],
    ]
    docs = documents(spark, input_rows)
    irregular_edges = literal_table(
        spark, [(2, 2), (2, None), (2, 12345), (3, 1), (905, 4)], LINK
    )
    rows = assign_shards(
        docs, build_group_edges(docs, "text").union(irregular_edges), 5, max_steps=2
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in rows], input_rows)
    assert_balanced_and_contiguous(rows, 5)
    assert max(Counter(row.shard for row in rows if row.text == "copy").values()) >= 14
    assert {row.weight for row in rows} == {"extra"}


def test_balances_shards_by_weight(spark):
    input_rows = [(i, [None, 0, 5, 30, 100][i % 5]) for i in range(600)]
    docs = documents(spark, input_rows, "doc_id BIGINT, size INT")
    edges = literal_table(spark, [(4, i) for i in range(9, 150, 5)], LINK)
    sizes = Counter()
    for row in assign_shards(docs, edges, 3, weight="size").collect():
        sizes[row.shard] += row.size or 1
    assert list(sizes.values()) == pytest.approx([sizes.total() / 3] * 3, abs=100)


@pytest.mark.parametrize("n", [0, 3])
def test_handles_fewer_rows_than_shards(spark, n):
    docs = documents(spark, [(doc_id, None) for doc_id in range(n)])
    rows = assign_shards(docs, literal_table(spark, [], LINK), 16).collect()
    assert len(rows) == n
    assert_balanced_and_contiguous(rows, 16)


def test_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    sharded_df = spark.range(200).selectExpr(
        "int(id % 2) AS shard", "id DIV 2 * 37 % 100 AS slot"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(100))


def test_duplicate_sample_texts_share_a_shard(spark, medium_dir):
    texts = {
        i: text.encode()
        for i, text in read_rows(medium_dir, "documents", "doc_id", "text")
    }
    rows = document_shards(spark, medium_dir).collect()
    assert_balanced_and_contiguous(rows, 16)
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "rows") for i, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert len(shards_by_text) < len(rows) and {
        len(shards) for shards in shards_by_text.values()
    } == {1}
