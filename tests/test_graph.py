"""Pure-Python reference graph algorithms, and tests on graphs that are slow to converge."""

from collections import Counter
from itertools import pairwise, product

import pytest

from halfstar.operators import core, graph
from halfstar.sources.tables import literal_table
from halfstar.workspace import IterationCheckpointer
from tests.support import assert_same_rows

EDGE_SCHEMA = "user_id BIGINT, movie_id BIGINT"


def reference_k_core(edges, min_degree):
    while True:
        user_degrees, movie_degrees = Counter(user for user, _ in edges), Counter(
            movie for _, movie in edges
        )
        remaining_edges = [
            edge
            for edge in edges
            if min(user_degrees[edge[0]], movie_degrees[edge[1]]) >= min_degree
        ]
        if remaining_edges == edges:
            degrees = {"user": user_degrees, "movie": movie_degrees}
            return [
                (node_type, *node)
                for node_type, nodes in degrees.items()
                for node in nodes.items()
            ]
        edges = remaining_edges


def reference_connected_components(edges):
    rows = []
    while edges:
        users, movies, previous_size = set(), {edges[0][1]}, 0
        while previous_size < len(movies):
            previous_size = len(movies)
            users = {user for user, movie in edges if movie in movies}
            movies = {movie for user, movie in edges if user in users}
        component = (min(movies), len(movies), len(users))
        rows += [(movie, *component) for movie in movies]
        edges = [edge for edge in edges if edge[0] not in users]
    return rows


def build_path_graph(length):
    return [(user, user + offset) for user in range(length) for offset in (0, 1)]


@pytest.mark.parametrize(
    "block_links, most_rounds", [(core.EDGES_PER_BLOCK, 1), (1500, 8)]
)
def test_k_core_prunes_path_graph_in_few_iterations(
    spark, monkeypatch, block_links, most_rounds
):
    edge_counts = []
    original_advance = IterationCheckpointer.advance

    def advance_and_count(checkpointer, df):
        checkpoint_df = original_advance(checkpointer, df)
        if checkpoint_df.columns == ["user_id", "movie_id"]:
            edge_counts.append(checkpoint_df.count())
        return checkpoint_df

    monkeypatch.setattr(IterationCheckpointer, "advance", advance_and_count)
    edges = build_path_graph(1000) + list(product([-1, -2], [0, -1]))
    core_df = core.find_k_core(literal_table(spark, edges, EDGE_SCHEMA), 2, block_links)
    assert_same_rows(
        core_df, [("user", -1, 2), ("user", -2, 2), ("movie", 0, 2), ("movie", -1, 2)]
    )
    assert len(edge_counts) <= most_rounds + 1 and all(
        a > b for a, b in pairwise(edge_counts)
    )


def test_long_path_graph_is_one_connected_component(spark):
    edges = build_path_graph(2000) + [(-5, -6), (-6, -5)]
    components_df = graph.find_movie_components(
        literal_table(spark, edges, EDGE_SCHEMA)
    )
    expected = [(movie, 0, 2001, 2000) for movie in range(2001)] + [
        (-5, -5, 1, 1),
        (-6, -6, 1, 1),
    ]
    assert_same_rows(components_df, expected)
