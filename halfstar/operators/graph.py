"""The bipartite user-movie rating graph, and iterative algorithms on it.

Each iteration is a join followed by an aggregation, so a node's edges are never collected in one
task. Each iteration's result is materialized, so losing an executor costs at most one iteration.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from halfstar.operators.features import pair_totals
from halfstar.operators.joins import (
    BLOCK_COLUMN,
    RepeatedLookup,
    is_broadcastable,
    lookup,
    lookup_in_blocks,
)
from halfstar.operators.skew import (
    SALT_COLUMN,
    compute_salt_counts,
    replicate_for_salts,
)
from halfstar.session import get_shuffle_partitions
from halfstar.sources.tables import ID_COLUMNS
from halfstar.workspace import IterationCheckpointer, materialize

OPPOSITE_ID_COLUMN = {"user_id": "movie_id", "movie_id": "user_id"}

# A movie's row is replicated to every block that has one of its edges, so use few, large blocks.
EDGES_PER_BLOCK = 1 << 24

# Edge count at which a movie's edges in a block are larger than one wide row of partial sums.
_PREAGGREGATION_THRESHOLD = 4


class RatingGraph:
    """Cached ``edges``, one per user-movie pair, for repeated joins with per-node tables.

    The edges are partitioned into blocks by user once, then cached. After that, per-user
    aggregations need no shuffle, and a movie's row and partial sums are shuffled once per block
    that contains it, regardless of its edge count there. Only hot users are salted across several
    blocks. A lost block is recomputed from the materialized edges.

    Use it as a context manager, and materialize any result that is needed after it exits.
    """

    def __init__(self, edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK):
        spark = edges.sparkSession
        materialized = self._stored(edges)
        parallelism = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        self._blocks = max(parallelism, materialized.count() // edges_per_block + 1)
        salt_counts = compute_salt_counts(materialized, ["user_id"])
        self._is_hot = None if salt_counts is None else salt_counts > 1
        self._salts = (
            lit(1) if salt_counts is None else least(salt_counts, lit(self._blocks))
        )
        blocked_edges = materialized.withColumn(
            BLOCK_COLUMN, self._block(pmod(F.hash("movie_id"), self._salts))
        )
        self._by_movie: DataFrame | None = None
        self._routes: RepeatedLookup | None = None
        self.edges = self._cached(
            blocked_edges.repartitionById(self._blocks, BLOCK_COLUMN)
        )

    def _stored(self, edges: DataFrame) -> DataFrame:
        return materialize(edges)

    def _cached(self, blocked_edges: DataFrame) -> DataFrame:
        return _cache_sorted_edges(blocked_edges, "user_id")

    def _block(self, salt: Column) -> Column:
        return pmod(
            F.hash(col("user_id").cast("string")) % self._blocks + salt, self._blocks
        )

    def attach(self, nodes: DataFrame, key: str) -> DataFrame:
        """Left-join the edges with ``nodes`` on ``key``.

        A movie table should be materialized. A user table is read only once, so it need not be.
        """
        if key == "user_id":
            users = replicate_for_salts(nodes, self._salts).withColumn(
                BLOCK_COLUMN, self._block(col(SALT_COLUMN))
            )
            # Force a sort-merge join: an unmaterialized table's size estimate is too unreliable
            # to decide on a broadcast.
            return lookup_in_blocks(
                self.edges, users.drop(SALT_COLUMN).hint("merge"), [key], self._blocks
            )
        if is_broadcastable(nodes):
            return lookup(self.edges, nodes, [key])
        if self._by_movie is None:
            self._by_movie = _cache_sorted_edges(self.edges, key)
        if self._routes is None:
            routing_table = self.edges.select(key, BLOCK_COLUMN).distinct().groupBy(key)
            routing_table = materialize(
                routing_table.agg(collect_list(BLOCK_COLUMN).alias(BLOCK_COLUMN))
            )
            self._routes = RepeatedLookup(routing_table, key)
        movies = self._routes.attach(nodes).withColumn(
            BLOCK_COLUMN, explode(BLOCK_COLUMN)
        )
        return lookup_in_blocks(
            self._by_movie, movies.hint("merge"), [key], self._blocks
        )

    def gather(self, edges: DataFrame, key: str, *aggregates: Column) -> DataFrame:
        """Compute ``aggregates`` per ``key`` over this graph's edges and any attached columns."""
        if key == "movie_id":
            return edges.groupBy(key).agg(*aggregates)
        cold_edges = edges if self._is_hot is None else edges.filter(~self._is_hot)
        users = (
            cold_edges.groupBy(key, BLOCK_COLUMN).agg(*aggregates).drop(BLOCK_COLUMN)
        )
        if self._is_hot is None:
            return users
        return users.unionByName(
            edges.filter(self._is_hot).groupBy(key).agg(*aggregates)
        )

    def __enter__(self) -> "RatingGraph":
        return self

    def __exit__(self, *_) -> None:
        if self._routes is not None:
            self._routes.close()
        if self._by_movie is not None:
            self._by_movie.unpersist()
        self.edges.unpersist()


class WideRatingGraph(RatingGraph):
    """A graph over materialized ratings, for aggregates that are several times wider than an edge.

    An edge holds the ``n`` and ``total`` of its ratings, and a user-movie pair may have several
    edges. Users stay in their block between steps. A movie's edges in a block are pre-aggregated
    before the shuffle or, if there are few, shuffled as they are. Regardless of the block count, an
    iteration therefore shuffles at most about one edge's worth of data per rating in each direction.
    """

    _users: DataFrame | None = None

    def _stored(self, edges: DataFrame) -> DataFrame:
        # Only a hot user can have enough ratings of one movie to justify a shuffle to merge them.
        if compute_salt_counts(edges, ["user_id"]) is not None:
            return materialize(pair_totals(edges))
        return edges.select(
            *ID_COLUMNS, lit(1).alias("n"), col("rating").alias("total")
        )

    def _cached(self, blocked_edges: DataFrame) -> DataFrame:
        should_preaggregate = (
            F.count("*").over(Window.partitionBy("movie_id", BLOCK_COLUMN))
            >= _PREAGGREGATION_THRESHOLD
        )
        self._by_movie = _cache_sorted_edges(
            blocked_edges.withColumn("_is_summed", should_preaggregate), "movie_id"
        )
        return super()._cached(self._by_movie)

    def fit_users(
        self,
        edges: DataFrame,
        aggregates: Sequence[Column],
        solve: Callable[[DataFrame], DataFrame],
        preserves_partitioning: bool,
    ) -> tuple[DataFrame, DataFrame]:
        """Apply ``solve`` to per-user ``aggregates``; return the result and the edges joined with it.

        ``solve`` must pass through columns it does not use. On a name conflict, the edge column is
        kept. Users are repartitioned by block unless ``preserves_partitioning`` is set and there
        are no hot users. Both results are cached until the next call.
        """
        self._release_users()
        if self._is_hot is None:
            users = solve(edges.groupBy("user_id", BLOCK_COLUMN).agg(*aggregates))
        else:
            cold_users = solve(
                edges.filter(~self._is_hot)
                .groupBy("user_id", BLOCK_COLUMN)
                .agg(*aggregates)
            )
            hot_users = solve(
                edges.filter(self._is_hot).groupBy("user_id").agg(*aggregates)
            )
            hot_users = replicate_for_salts(hot_users, self._salts).withColumn(
                BLOCK_COLUMN, self._block(col(SALT_COLUMN))
            )
            users = cold_users.unionByName(hot_users.drop(SALT_COLUMN))
        if self._is_hot is not None or not preserves_partitioning:
            users = users.repartitionById(self._blocks, BLOCK_COLUMN)
        self._users = users = _cache_sorted_edges(users, "user_id")
        unique_users = users.filter(col(BLOCK_COLUMN) == self._block(lit(0))).drop(
            BLOCK_COLUMN
        )
        join_keys = ["user_id", BLOCK_COLUMN]
        user_attributes = users.drop(*self.edges.drop(*join_keys).columns)
        return unique_users, self.edges.join(
            user_attributes.hint("merge"), join_keys, "left"
        )

    def movie_sums(self, edges: DataFrame, terms: Sequence[Column]) -> DataFrame:
        """Sum each of the ``terms`` over every movie's edges into the array column ``sums``."""
        partial_sums = edges.filter("_is_summed").groupBy("movie_id", BLOCK_COLUMN)
        partial_sums = partial_sums.agg(array(*map(F.sum, terms)).alias("sums"))
        combined = edges.filter(~col("_is_summed")).unionByName(
            partial_sums, allowMissingColumns=True
        )
        sums = [F.sum(coalesce(col("sums")[i], term)) for i, term in enumerate(terms)]
        repartitioned = combined.repartition(
            get_shuffle_partitions(edges.sparkSession), "movie_id"
        )
        return repartitioned.groupBy("movie_id").agg(array(*sums).alias("sums"))

    def _release_users(self) -> None:
        if self._users is not None:
            self._users.unpersist()

    def __exit__(self, *_) -> None:
        self._release_users()
        super().__exit__()


def _cache_sorted_edges(edges: DataFrame, key: str) -> DataFrame:
    cached = edges.sortWithinPartitions(key, BLOCK_COLUMN).persist()
    # Populate the cache eagerly: the planner only sees its partitioning once it is populated.
    cached.count()
    return cached


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _relabel_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = lookup(
        df, leaders.withColumnRenamed("node", column), [column], count="degree"
    )
    return joined.withColumn(column, coalesce("leader", column)).drop(
        "leader", "degree"
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the node with the lowest hash within two hops."""
    node_pairs = [
        struct(col(x).alias("node"), col(y).alias("near")) for x in "ab" for y in "ab"
    ]
    neighbours = edges.select(inline(array(*node_pairs)))
    leader = min_by("near", xxhash64(lit(seed), "near")).alias("leader")
    aggregates = [leader, F.count("*").alias("degree")]
    one_hop_leaders = materialize(neighbours.groupBy("node").agg(*aggregates))
    return materialize(
        _relabel_with_leaders(neighbours, "near", one_hop_leaders)
        .groupBy("node")
        .agg(*aggregates)
    )


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Contract every component to a single node and return the leaders of each iteration.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each iteration removes a
    constant fraction of the nodes, so even a long path takes a logarithmic number of iterations.
    """
    checkpointer = IterationCheckpointer()
    leader_tables = []
    for seed in count():
        edges = checkpointer.advance(_simplify_edges(edges))
        if edges.isEmpty():
            break
        leader_tables.append(_elect_leaders(edges, seed))
        edges = _relabel_with_leaders(
            _relabel_with_leaders(edges, "a", leader_tables[-1]), "b", leader_tables[-1]
        )
    return leader_tables


def find_movie_components(ratings: DataFrame) -> DataFrame:
    """Return each movie's connected component, identified by its smallest movie id, and its size."""
    ratings = ratings.select("user_id", "movie_id")
    # Linking a user's movies to one anchor movie preserves connectivity without the user node.
    anchors = materialize(
        ratings.groupBy("user_id").agg(
            F.min("movie_id").alias("a"), F.count("*").alias("n")
        )
    )
    edges = lookup(ratings, anchors, ["user_id"], count="n").withColumnRenamed(
        "movie_id", "b"
    )
    leader_tables = _contract_graph(edges)

    movies = (
        anchors.select(col("a").alias("movie_id"), lit(1).alias("n_users"))
        .unionByName(ratings.select("movie_id", lit(0).alias("n_users")))
        .groupBy("movie_id")
        .agg(F.sum("n_users").alias("n_users"))
        .withColumn("root", col("movie_id"))
    )
    for leaders in leader_tables:
        movies = _relabel_with_leaders(movies, "root", leaders)
    movies = materialize(movies)
    components = movies.groupBy("root").agg(
        F.min("movie_id").alias("component_id"),
        F.count("*").alias("n_movies"),
        F.sum("n_users").alias("n_users"),
    )
    members = movies.select("movie_id", "root")
    return lookup(members, materialize(components), ["root"], count="n_movies").drop(
        "root"
    )
