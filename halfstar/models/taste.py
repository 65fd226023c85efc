"""Per-genre user preferences, used as a prediction term and as features for user clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    from_json,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    to_json,
    transform_values,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from halfstar.models.additive import AdditiveModel
from halfstar.operators.features import with_single_genres
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import with_position
from halfstar.operators.skew import (
    aggregate_wide,
    choose_partition_count,
    build_hot_key_predicate,
    get_max_task_rows,
)
from halfstar.workspace import materialize

_KMEANS_ITERATIONS = 30
_KMEANS_TOLERANCE = 1e-3


def predict_with_genre_affinity(
    df: DataFrame,
    row_id_col: str,
    baseline: AdditiveModel,
    train: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Return each row's ``baseline`` and a ``prediction`` that adds the user's mean genre affinity.

    An affinity is the regularized mean of the baseline residuals over the user's ratings in one
    genre. The prediction averages the affinities for the genres of the row's movie.
    """
    residual_sum = F.sum(col("rating") - col("baseline"))
    affinities = (
        baseline.predict(with_single_genres(train, movies), "baseline")
        .withColumn("genre", explode("single_genres"))
        .groupBy("user_id", "genre")
        .agg(
            count("*").alias("n"),
            (residual_sum / (count("*") + baseline.penalty)).alias("taste"),
        )
    )
    genre_rows = baseline.predict(with_single_genres(df, movies), "baseline").select(
        row_id_col, "user_id", "baseline", explode_outer("single_genres").alias("genre")
    )
    return (
        lookup(genre_rows, materialize(affinities), ["user_id", "genre"], count="n")
        .groupBy(row_id_col, "baseline")
        .agg((col("baseline") + avg(zeroifnull("taste"))).alias("prediction"))
    )


def compute_genre_shares(
    edges: DataFrame, movies: DataFrame, min_movies: int
) -> DataFrame:
    """Return ``n_movies`` and the per-genre ``shares`` of users with at least ``min_movies`` movies."""
    # Append a null genre to every edge, so that its count is the user's total.
    genres = array_append(
        coalesce("single_genres", array().cast("array<string>")),
        lit(None).cast("string"),
    )
    genre_counts = collect_list(
        when(col("genre").isNotNull(), struct("genre", "count"))
    )

    def aggregate_by_user(df: DataFrame) -> DataFrame:
        return (
            df.select("user_id", explode(genres).alias("genre"))
            .groupBy("user_id", "genre")
            .count()
            .groupBy("user_id")
            .agg(
                F.max("count").alias("n_movies"),
                map_from_entries(genre_counts).alias("shares"),
            )
            .filter(col("n_movies") >= min_movies)
            .withColumn(
                "shares", transform_values("shares", lambda _, n: n / col("n_movies"))
            )
        )

    edges = materialize(edges)
    if edges.count() <= get_max_task_rows(edges.sparkSession):
        return aggregate_by_user(with_single_genres(edges, movies))
    # Each edge explodes into several groups, so partition by user to bound the users per task.
    is_hot = build_hot_key_predicate(edges, ["user_id"])
    num_partitions = choose_partition_count(edges)
    return aggregate_wide(
        with_single_genres(edges, movies),
        ["user_id"],
        is_hot,
        aggregate_by_user,
        num_partitions,
    )


def _add_feature_vectors(users: DataFrame, genres: DataFrame) -> DataFrame:
    """Add the genre shares as a sparse ``features`` vector with one dimension per genre."""
    genre_indices = materialize(with_position(genres, [], ["genre"]))
    shares = users.select("user_id", explode("shares").alias("genre", "share"))
    entries = (
        lookup(shares, genre_indices, ["genre"], count="count")
        .groupBy("user_id")
        .agg(sort_array(collect_list(struct("position", "share"))).alias("entries"))
    )
    vector = struct(
        lit(0).alias("type"),
        lit(genres.count()).alias("size"),
        coalesce("entries.position", array()).alias("indices"),
        coalesce("entries.share", array()).alias("values"),
    )
    # A JSON round trip is the only way to build an MLlib vector from these fields without a UDF.
    vector_json = to_json(struct(vector.alias("features")))
    features = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return (
        users.join(entries, "user_id", "left")
        .withColumn("features", features)
        .drop("entries")
    )


def _assign_clusters(users: DataFrame, num_clusters: int) -> DataFrame:
    genres = (
        users.select(explode(map_keys("shares")).alias("genre"))
        .groupBy("genre")
        .count()
    )
    genres = materialize(genres)
    if genres.isEmpty():
        return users.withColumn("cluster_id", lit(0))
    vectors = materialize(_add_feature_vectors(users, genres))
    kmeans = KMeans(
        k=num_clusters,
        maxIter=_KMEANS_ITERATIONS,
        tol=_KMEANS_TOLERANCE,
        seed=1,
        # The block solver fails when there are fewer distinct users than clusters.
        solver="row",
        predictionCol="cluster_id",
    )
    return materialize(kmeans.fit(vectors).transform(vectors).drop("features"))


def cluster_users(users: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster the output of :func:`compute_genre_shares` with k-means.

    ``distance`` is the squared Euclidean distance to the cluster centroid.
    """
    assignments = _assign_clusters(materialize(users), num_clusters)
    member_cols = ["user_id", "n_movies", "cluster_id"]
    shares = assignments.select(
        *member_cols, explode_outer("shares").alias("genre", "share")
    )
    centroids = materialize(
        shares.groupBy("cluster_id", "genre")
        .agg(F.sum("share").alias("total"), count("*").alias("n"))
        .join(assignments.groupBy("cluster_id").count(), "cluster_id")
        .select(
            "cluster_id", "genre", "n", (col("total") / col("count")).alias("centre")
        )
    )
    share, centroid = col("share"), col("centre")
    squared_norms = centroids.groupBy("cluster_id").agg(
        F.sum(centroid * centroid).alias("length")
    )
    distance = greatest(zeroifnull("own") + col("length"), lit(0.0))
    return (
        lookup(shares, centroids, ["cluster_id", "genre"], count="n")
        .groupBy(*member_cols)
        .agg(F.sum(share * (share - 2 * centroid)).alias("own"))
        # Safe to broadcast: one row per cluster.
        .join(broadcast(squared_norms), "cluster_id")
        .select(*member_cols, distance.alias("distance"))
    )
