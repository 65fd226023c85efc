"""Test that k-NN search is exact and its cost per vector does not grow with table size."""

import numpy as np
import pytest

from halfstar.operators import nearest
from halfstar.sources.tables import literal_table
from tests.support import assert_same_rows


@pytest.fixture
def visits(monkeypatch):
    """Record the number of cells probed by each query vector, as one list per search call."""
    probe_counts = []
    original_search = nearest._search

    def count_and_search(queries_df, *args):
        probe_counts.append([n for _, n in queries_df.groupBy("id").count().collect()])
        return original_search(queries_df, *args)

    monkeypatch.setattr(nearest, "_search", count_and_search)
    return probe_counts


def assert_matches_exact_knn(spark, angles, k, cell_size):
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    vectors_df = literal_table(
        spark, [*enumerate(vectors.tolist())], "key BIGINT, v ARRAY<DOUBLE>"
    )
    unit_vectors, expected = vectors.round(9), []
    for key, scores in enumerate((unit_vectors @ unit_vectors.T).round(9)):
        neighbours = [
            int(other) for other in np.argsort(-scores, kind="stable") if other != key
        ]
        expected += [
            (key, i + 1, id_, float(scores[id_]))
            for i, id_ in enumerate(neighbours[:k])
        ]
    assert_same_rows(
        nearest.find_cosine_neighbours(vectors_df, "key", "v", 2, k, cell_size),
        expected,
    )


def test_vector_in_sparse_cell_does_not_probe_all_cells(spark, visits):
    assert_matches_exact_knn(
        spark, np.random.default_rng(0).uniform(0, 6, 2000), k=4, cell_size=24
    )
    assert max(visits[-1]) < 2000 / 24


def test_vectors_in_dense_cluster_do_not_probe_all_cells(spark, visits):
    assert_matches_exact_knn(
        spark, np.random.default_rng(0).uniform(1, 1.002, 600), k=2, cell_size=48
    )
    assert np.mean(visits[-1]) < 600 / 48


def test_knn_handles_duplicate_vectors_without_broadcast(spark, nothing_is_small):
    angles = np.random.default_rng(0).uniform(0, 6, 40)
    assert_matches_exact_knn(
        spark, np.concatenate([angles, angles[:5], [angles[7]] * 20]), k=3, cell_size=24
    )
