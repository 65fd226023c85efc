"""Vector similarity search using sorted random projection passes (Charikar, 2002).

Each pass builds a sort key per vector from the sign bits of random projections, sorts the vectors
by key, and compares each one with a bounded window of its neighbours. Keys are long enough that
when many vectors share a prefix, as real embeddings do, the remaining bits still separate them. The
cost of a pass is therefore independent of skew: one shuffle and one window comparison per vector.

The number of passes is determined empirically. Each vector in a sample gets a *probe*, a synthetic
neighbour at exactly the similarity threshold, and passes continue until nearly every probe has
shared a window with its source vector.

A vector whose degree reaches an eighth of the window size is flagged as *crowded*: it may have more
neighbours than a window can hold. Its edges are reported only as a spanning forest, and the caller
is responsible for counting them exactly.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, posexplode_outer, xxhash64

from halfstar.llm.arrays import mark_run_starts, to_binary_array
from halfstar.llm.components import stars
from halfstar.session import get_shuffle_partitions
from halfstar.workspace import IterationCheckpointer, materialize

log = logging.getLogger(__name__)

NUM_PROBES = 1024
# Match kinds, in order: ``a`` and ``b`` share an edge, they are connected through crowded vectors,
# ``a`` is crowded, or ``a`` shared a window with its probe. For the last two, ``b`` equals ``a``.
LINKED, CONNECTED, CROWDED, PROBED = range(4)

_KEY_BYTES = 32
_MIN_WINDOWS_PER_TASK = 16
_SORT_KEYS = ["pass", "space", "key", "node"]
_MATCH_SCHEMA = "a BIGINT, b BIGINT, kind BIGINT"


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaled exactly so squares can't overflow."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between each row of ``left`` and each row of ``right``."""
    products = left @ right.T
    products /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return products


def _prefilter_candidates(
    vectors: np.ndarray, n_previous: int, threshold: float
) -> np.ndarray:
    """Return the indices of rows that may match another row, using a float32 approximation.

    Pairs in which both rows are among the first ``n_previous`` are skipped.
    """
    normalized = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    tolerance = (normalized.shape[1] + 4) * np.finfo(np.float32).eps
    is_candidate = normalized[n_previous:] @ normalized.T >= threshold - tolerance
    np.fill_diagonal(is_candidate[:, n_previous:], False)
    new_candidates = np.flatnonzero(is_candidate.any(axis=1)) + n_previous
    return np.union1d(new_candidates, np.flatnonzero(is_candidate.any(axis=0)))


def _stack_matches(a: np.ndarray, b: np.ndarray, kind: int) -> np.ndarray:
    return np.stack([np.minimum(a, b), np.maximum(a, b), np.full(len(a), kind)])


def _generate_probes(points: DataFrame, threshold: float, seed: int) -> DataFrame:
    """Sample points and rotate each in a random direction to a cosine similarity of ``threshold``."""

    def rotate_vector(vector: np.ndarray, row_hash: int) -> np.ndarray:
        vector /= np.linalg.norm(vector)
        orthogonal = np.random.default_rng(abs(row_hash)).normal(size=len(vector))
        orthogonal -= vector * (vector @ orthogonal)
        sine = np.sqrt(1 - threshold**2)
        return threshold * vector + sine * orthogonal / (
            np.linalg.norm(orthogonal) or 1
        )

    @arrow_udf("ARRAY<DOUBLE>")
    def rotate_embeddings(embeddings: pa.Array, row_hashes: pa.Array) -> pa.Array:
        vectors = (as_matrix(embeddings[i : i + 1])[0] for i in range(len(embeddings)))
        return pa.array(
            map(rotate_vector, vectors, row_hashes.to_pylist()), pa.list_(pa.float64())
        )

    row_hash = xxhash64(lit(seed), "space", "embedding")
    probe = rotate_embeddings("embedding", row_hash).cast(
        points.schema["embedding"].dataType
    )
    return materialize(
        points.orderBy(row_hash).limit(NUM_PROBES).withColumn("embedding", probe)
    )


def _with_projection_keys(points: DataFrame, pass_ids: range, seed: int) -> DataFrame:
    """Explode each point into one row per pass, with its sort ``key`` for that pass."""

    @arrow_udf("ARRAY<BINARY>")
    def compute_keys(embeddings: pa.Array) -> pa.Array:
        dimensions = embeddings.value_lengths().to_numpy()
        keys = np.empty((len(embeddings), len(pass_ids), _KEY_BYTES), np.uint8)
        for dim in np.unique(dimensions):
            vectors = as_matrix(embeddings.filter(dimensions == dim))
            for i, pass_id in enumerate(pass_ids):
                rng = np.random.default_rng([seed, pass_id])
                sign_bits = vectors @ rng.normal(size=(dim, 8 * _KEY_BYTES)) > 0
                keys[dimensions == dim, i] = np.packbits(sign_bits, axis=1)
        flat_keys = to_binary_array(
            keys.ravel(), np.arange(0, keys.size + 1, _KEY_BYTES)
        )
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat_keys) + 1, len(pass_ids)), flat_keys
        )

    keyed = points.withColumn("keys", compute_keys("embedding"))
    return keyed.select(*points.columns, posexplode_outer("keys").alias("pass", "key"))


def _compare_vectors(
    rows: pa.RecordBatch, n_previous: int, threshold: float, window: int
) -> np.ndarray:
    """Compare each row after the first ``n_previous`` with all preceding rows and return matches."""
    nodes = rows["node"].to_numpy()
    is_probe = rows["is_probe"].to_numpy(zero_copy_only=False)
    vectors = as_matrix(rows["embedding"])
    candidates = _prefilter_candidates(vectors, n_previous, threshold)
    candidates = candidates[~is_probe[candidates]]
    new_rows = candidates[candidates >= n_previous]
    i, j = np.nonzero(
        pairwise_cosine_similarity(vectors[new_rows], vectors[candidates]) >= threshold
    )
    pairs = np.stack([new_rows[i], candidates[j]])[:, new_rows[i] > candidates[j]]
    is_crowded = 8 * np.bincount(pairs.ravel(), minlength=len(rows)) >= window
    has_crowded_node = is_crowded[pairs].any(axis=0)
    members, roots = stars(*pairs[:, has_crowded_node])
    probed_nodes = np.intersect1d(nodes[is_probe], nodes[~is_probe], assume_unique=True)
    matches = [
        _stack_matches(*nodes[pairs[:, ~has_crowded_node]], LINKED),
        _stack_matches(nodes[members], nodes[roots], CONNECTED),
        _stack_matches(nodes[is_crowded], nodes[is_crowded], CROWDED),
        _stack_matches(probed_nodes, probed_nodes, PROBED),
    ]
    return np.concatenate(matches, axis=1)


def _scan_sliding_window(
    batches: Iterator[pa.RecordBatch], threshold: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition for matches, buffering at most two windows of rows."""
    current_group = previous_rows = None
    for batch in batches:
        space_ids = batch["space"].dictionary_encode().indices.to_numpy()
        is_block_start = mark_run_starts(batch["pass"].to_numpy()) | mark_run_starts(
            space_ids
        )
        is_block_start[::window] = True
        for start, end in pairwise([*np.flatnonzero(is_block_start), len(batch)]):
            block = batch[start:end]
            group = (batch["pass"][start], batch["space"][start])
            rows = (
                pa.concat_batches([previous_rows, block])
                if group == current_group
                else block
            )
            matches = _compare_vectors(rows, len(rows) - len(block), threshold, window)
            yield pa.record_batch(list(matches), ["a", "b", "kind"])
            current_group = group
            previous_rows = rows[-window:]


@dataclass(frozen=True)
class ProjectionPasses:
    """Search for pairs with cosine similarity >= ``threshold`` within ``window`` sorted rows."""

    threshold: float
    window: int
    seed: int

    def sweep(self, points: DataFrame, pass_ids: range) -> DataFrame:
        """Run the given passes in a single sort and return their matches."""
        # Windows don't span partitions, so cap the partition count to keep boundary misses rare.
        max_partitions = (
            points.count() * len(pass_ids) // (_MIN_WINDOWS_PER_TASK * self.window) + 1
        )
        scan_partition = partial(
            _scan_sliding_window, threshold=self.threshold, window=self.window
        )
        return (
            _with_projection_keys(points, pass_ids, self.seed)
            .repartitionByRange(
                min(get_shuffle_partitions(points.sparkSession), max_partitions),
                *_SORT_KEYS,
            )
            .sortWithinPartitions(*_SORT_KEYS)
            .drop("key")
            .mapInArrow(scan_partition, _MATCH_SCHEMA)
        )

    def search(
        self,
        points: DataFrame,
        min_passes: int,
        miss_probability: float,
        passes_at_once: int,
    ) -> DataFrame:
        """Run passes until the target miss rate is met and return distinct ``a``, ``b``, ``kind``.

        ``points`` is a materialized table with ``node`` and ``embedding`` columns. Points are only
        compared within the same ``space``, whose vectors must all have the same dimension.
        """
        points = points.select(
            "node", "space", "embedding", lit(False).alias("is_probe")
        )
        probes = _generate_probes(points, self.threshold, self.seed).withColumn(
            "is_probe", lit(True)
        )
        checkpointer = IterationCheckpointer()
        matches = None
        for n_passes in count(passes_at_once, passes_at_once):
            new_matches = self.sweep(
                points.unionByName(probes), range(n_passes - passes_at_once, n_passes)
            )
            matches = checkpointer.advance(
                (
                    new_matches if matches is None else matches.union(new_matches)
                ).distinct()
            )
            if (
                n_passes >= min_passes
                and (miss_rate := _estimate_miss_rate(probes, matches))
                <= miss_probability
            ):
                log.info(
                    "After %d passes, %.2f%% of the probes are missed",
                    n_passes,
                    100 * miss_rate,
                )
                return matches


def _estimate_miss_rate(probes: DataFrame, matches: DataFrame) -> float:
    """Return the fraction of probes never matched to their source vector, excluding crowded ones."""
    flags = matches.filter(col("kind").isin(CROWDED, PROBED)).withColumnRenamed(
        "a", "node"
    )
    outcomes = (
        probes.join(flags, "node", "left")
        .groupBy("node")
        .agg(F.min("kind").alias("kind"))
    )
    is_missed = col("kind").isNull().cast("int")
    return (
        outcomes.filter(~col("kind").eqNullSafe(CROWDED)).agg(avg(is_missed)).first()[0]
        or 0.0
    )
