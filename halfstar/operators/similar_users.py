"""Find users who rated largely the same movies, without an all-pairs comparison.

MinHash LSH banding (Broder, 1997) generates candidate pairs, which are then verified with exact
Jaccard similarity. Users with identical movie sets are deduplicated before the search.
"""

from itertools import count
from math import ceil, comb, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from halfstar.operators.cooccurrence import co_occurrences
from halfstar.operators.joins import lookup
from halfstar.operators.skew import (
    SALT_COLUMN,
    compute_salt_counts,
    salt_rows,
    replicate_for_salts,
)
from halfstar.session import get_shuffle_partitions
from halfstar.workspace import materialize

# Probability of missing a pair right at the threshold; it is far lower for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 0.005

# Candidate pairs must collide in at least this many bands, as most single collisions are random.
_MIN_BAND_COLLISIONS = 2
_MIN_HASHES_PER_BAND = 4


def false_negative_probability(
    similarity: float, hashes_per_band: int, num_bands: int
) -> float:
    """Return the probability that two users with this similarity are not a candidate pair."""
    collision_prob = similarity**hashes_per_band
    return sum(
        comb(num_bands, n) * collision_prob**n * (1 - collision_prob) ** (num_bands - n)
        for n in range(_MIN_BAND_COLLISIONS)
    )


def choose_lsh_parameters(n_sets: int, threshold: float) -> tuple[int, int]:
    """Return the hashes per band and the number of bands for searching ``n_sets`` sets.

    Unrelated users match on about one hash in twenty. Adding one hash for every 20x increase in
    ``n_sets`` therefore keeps random collisions linear in the number of sets, not quadratic.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    hashes_per_band = max(_MIN_HASHES_PER_BAND, ceil(log(n_sets + 1, 20)))
    valid_band_counts = (
        n
        for n in count(_MIN_BAND_COLLISIONS)
        if false_negative_probability(threshold, hashes_per_band, n)
        <= MAX_FALSE_NEGATIVE_RATE
    )
    return hashes_per_band, next(valid_band_counts)


def _compute_lsh_buckets(
    interactions: DataFrame, hashes_per_band: int, num_bands: int
) -> DataFrame:
    """Compute each user's ``bucket`` per band by hashing that band's MinHash values."""
    min_hashes = [
        F.min(xxhash64("digest", lit(seed))) for seed in range(hashes_per_band)
    ]
    return (
        interactions.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .withColumn("digest", xxhash64("band", "movie_id"))
        .groupBy("user_id", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
    )


def _group_identical_sets(interactions: DataFrame, min_movies: int) -> DataFrame:
    """Map each user with at least ``min_movies`` movies to a representative with the same set.

    ``size`` is the set size and ``twin`` is the lowest user ID with that set. The ``n`` users that
    share a set are spread over ``sqrt(n)`` values of the salt column ``page``.
    """
    fingerprint_cols = ["size", "low", "high"]
    user_sets = materialize(
        interactions.groupBy("user_id")
        .agg(
            F.count("*").alias("size"),
            bit_xor(xxhash64("movie_id")).alias("low"),
            bit_xor(xxhash64(lit(1), "movie_id")).alias("high"),
        )
        .filter(col("size") >= min_movies)
    )
    distinct_sets = user_sets.groupBy(*fingerprint_cols).agg(
        F.min("user_id").alias("twin"), F.count("*").alias("n")
    )
    salt = pmod(xxhash64("user_id"), floor(sqrt("n"))).alias("page")
    return materialize(
        lookup(user_sets, distinct_sets, fingerprint_cols).select(
            "user_id", "size", "twin", salt
        )
    )


def _find_verified_pairs(
    interactions: DataFrame, set_sizes: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs (``twin_a``, ``twin_b``) that meet the Jaccard threshold."""
    buckets = materialize(
        _compute_lsh_buckets(
            interactions, *choose_lsh_parameters(set_sizes.count(), threshold)
        )
    )
    size_a, size_b = col("size_a"), col("size_b")
    candidate_pairs = materialize(
        co_occurrences(
            buckets.select("bucket", "user_id", lit(1.0)), _MIN_BAND_COLLISIONS
        )
        .join(set_sizes.toDF("item_a", "size_a"), "item_a")
        .join(set_sizes.toDF("item_b", "size_b"), "item_b")
        .filter(least(size_a, size_b) / greatest(size_a, size_b) >= threshold)
        .select("item_a", "item_b", size_a + size_b)
        .toDF("twin_a", "twin_b", "sizes")
    )
    salt_counts = compute_salt_counts(
        set_sizes.toDF("twin_a", "size"), ["twin_a"], "size"
    )
    salt_counts = lit(1) if salt_counts is None else salt_counts
    return (
        replicate_for_salts(candidate_pairs, salt_counts)
        .join(
            salt_rows(interactions.withColumnRenamed("user_id", "twin_a"), salt_counts),
            ["twin_a", SALT_COLUMN],
        )
        .join(
            interactions.withColumnRenamed("user_id", "twin_b"),
            ["twin_b", "movie_id"],
            "left_semi",
        )
        .groupBy("twin_a", "twin_b", "sizes")
        .agg(F.count("*").alias("n_common"))
        .withColumn("jaccard", col("n_common") / (col("sizes") - col("n_common")))
        .filter(col("jaccard") >= threshold)
    )


def _expand_matches_to_users(
    matches: DataFrame, users: DataFrame, side: str
) -> DataFrame:
    """Expand one ``side`` of each match to all users with that set, salting the join by ``page``."""
    representative_col = f"twin_{side}"
    members = users.select(
        col("twin").alias(representative_col), "page", col("user_id").alias(side)
    )
    salted_matches = matches.join(
        members.select(representative_col, "page").distinct(), representative_col
    )
    salted_matches = salted_matches.repartition(
        get_shuffle_partitions(users.sparkSession), representative_col, "page"
    )
    return salted_matches.join(members, [representative_col, "page"]).drop("page")


def find_similar_users(
    interactions: DataFrame, min_movies: int, threshold: float
) -> DataFrame:
    """Return ``user_a``, ``user_b``, ``n_common`` and ``jaccard`` for pairs meeting ``threshold``.

    Only users with at least ``min_movies`` movies are considered. The metrics are exact and there
    are no false positives, but about ``MAX_FALSE_NEGATIVE_RATE`` of borderline pairs are missed.
    """
    interactions = materialize(interactions)
    users = _group_identical_sets(interactions, min_movies)
    representatives = users.filter(col("user_id") == col("twin")).select(
        "user_id", "size"
    )
    # Cluster rows by user so that MinHash values are aggregated before the shuffle.
    representative_interactions = (
        lookup(interactions, representatives, ["user_id"], count="size")
        .dropna(subset="size")
        .drop("size")
        .repartitionByRange(
            get_shuffle_partitions(interactions.sparkSession), "user_id", "movie_id"
        )
        .sortWithinPartitions("user_id")
    )
    matches = _find_verified_pairs(
        materialize(representative_interactions), representatives, threshold
    ).drop("sizes")
    # Add a self-match for each duplicated set so that the users who share it are paired.
    duplicate_sets = (
        users.filter(col("user_id") != col("twin")).select("twin", "size").distinct()
    )
    matches = matches.union(duplicate_sets.select("twin", "twin", "size", lit(1.0)))
    for side in "ab":
        matches = _expand_matches_to_users(matches, users, side)
    return matches.filter(
        (col("twin_a") != col("twin_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("user_a"),
        greatest("a", "b").alias("user_b"),
        "n_common",
        "jaccard",
    )
