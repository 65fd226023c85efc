"""Test that sorted projection passes find the same near-duplicates as an all-pairs comparison."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.embeddings import near_duplicate_vectors
from halfstar.llm.projection_passes import ProjectionPasses
from halfstar.llm.queries import embedding_groups
from halfstar.llm.queries_sql import EMBEDDING_GROUPS
from tests.llm.support import (
    assert_matches_sql,
    documents,
    reference_connected_components,
)
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def test_finds_all_edges_in_clusters_larger_than_window(spark, nothing_is_small):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(100, 16))[[*range(100), *range(100), *[0] * 100]]
    vectors = (centroids + 0.13 * rng.normal(size=centroids.shape)).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[-10:]]).astype(float)
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(ids, np.argwhere(adjacency))

    df = documents(
        spark,
        [(i, list(v), 1) for i, v in zip(ids, vectors, strict=True)],
        VECTOR_SCHEMA,
    )
    result_df = near_duplicate_vectors(df, window=16, passes_at_once=8)
    expected = zip(ids, adjacency.sum(axis=1).tolist(), components, strict=True)
    assert_same_rows(
        result_df,
        [(i, n, component_id, i == component_id) for i, n, component_id in expected],
    )


def test_deduplicates_pairs_across_passes(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(60, 8)).astype(np.float32).astype(float)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    df = documents(
        spark, [(i, list(vector), 1) for i, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    result_df = near_duplicate_vectors(
        df, threshold=0.5, miss_probability=0.6, passes_at_once=8
    )
    degrees = (unit_vectors @ unit_vectors.T >= 0.5).sum(axis=1) - 1
    assert_same_rows(result_df.select("vec_id", "n_links"), enumerate(degrees.tolist()))


@pytest.fixture
def sorted_rows(monkeypatch):
    """Record the number of rows sorted by each ProjectionPasses.sweep call."""
    row_counts = []
    original_sweep = ProjectionPasses.sweep

    def count_and_sweep(passes, points_df, pass_ids):
        row_counts.append(points_df.count() * len(pass_ids))
        return original_sweep(passes, points_df, pass_ids)

    monkeypatch.setattr(ProjectionPasses, "sweep", count_and_sweep)
    return row_counts


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def search(spark, vectors, **options):
    n, dim = vectors.shape
    embeddings = pa.ListArray.from_arrays(np.arange(n + 1) * dim, vectors.ravel())
    table = pa.table(
        {"vec_id": np.arange(n), "embedding": embeddings, "label": np.zeros(n, int)}
    )
    result = near_duplicate_vectors(spark.createDataFrame(table), **options).toArrow()
    return [
        result.sort_by("vec_id")[name].to_numpy()
        for name in ("n_links", "component_id")
    ]


def measure_synthetic_recall(spark, n, **options):
    """Return recall on 500 pairs just above the threshold, in data with mean cosine similarity 0.9."""
    rng = np.random.default_rng(n)
    vectors = unit(rng.normal(size=(n, 64)) + 3)
    noise = rng.normal(size=(500, 64))
    noise = unit(
        noise - vectors[:500] * (noise * vectors[:500]).sum(axis=1, keepdims=True)
    )
    vectors[500:1000] = 0.9801 * vectors[:500] + np.sqrt(1 - 0.9801**2) * noise
    _, components = search(spark, vectors.astype(np.float32), **options)
    return np.mean(components[:500] == components[500:1000])


def test_cost_scales_linearly_for_anisotropic_vectors(spark, sorted_rows):
    assert measure_synthetic_recall(spark, 5_000, passes_at_once=8) >= 0.98
    baseline_rows = sum(sorted_rows)
    assert measure_synthetic_recall(spark, 20_000, passes_at_once=8) >= 0.98
    assert sum(sorted_rows) - baseline_rows <= 4 * baseline_rows


def test_adds_passes_until_measured_miss_rate_is_low(spark, sorted_rows):
    options = {
        "window": 24,
        "min_passes": 4,
        "passes_at_once": 4,
        "miss_probability": 0.05,
    }
    assert (
        measure_synthetic_recall(spark, 2_000, **options) >= 0.92
        and len(sorted_rows) > 2
    )


def test_dense_cluster_with_outliers_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    noise_scale = np.append(rng.uniform(0.05, 0.2, 2500), np.full(1500, 0.5))[:, None]
    vectors = unit(1 + noise_scale * rng.normal(size=(4000, 64)))
    adjacency = vectors @ vectors.T >= 0.98
    n_links, components = search(spark, vectors, passes_at_once=8)
    assert n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert n_links.max() > 2000 and (components[:, None] == components)[adjacency].all()


def test_cosine_threshold_is_inclusive(spark):
    vectors = np.array([[3, 0, 0, 0], [49, 7, 7, 1], [49, -7, -7, -1 - 1e-12]])
    assert search(spark, vectors, min_passes=1)[0].tolist() == [1, 1, 0]


def test_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [inf, 1]]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(5, [1, 0], 1), (5, [1, 0], 1), (3, [1e30, -0.0], 1), (None, [1, 0.1], 1)]
    rows += [(1, [1, 0], None), (2, [1, 0], None), (6, [1, 0], 2), (7, [1, 0, 0], 1)]
    rows += [(8, [1, 0.3], 1), (8, [0, 1], 1), (None, None, None)]
    documents(spark, rows, VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = embedding_groups(spark, str(tmp_path))
    assert_matches_sql(result_df, EMBEDDING_GROUPS, tmp_path)
    expected = [(3, 3, 3), (5, 3, 3), (5, 3, 3), (None, 4, 3), (8, 1, 3)]
    assert_same_rows(result_df.filter("n_links > 0").drop("kept"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(
            documents(spark, [], VECTOR_SCHEMA), passes_at_once=99
        ).collect()
        == []
    )
