"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each n-gram is a binary feature scaled by
its log-count ratio between toxic and non-toxic texts. Regularizing the weights therefore favors
the naive Bayes evidence unless the labels contradict it.

N-grams are hashed into a fixed number of *buckets*, so the model size is independent of the
vocabulary and no n-gram is dropped. As in the paper, the regression is interpolated with naive
Bayes: the mean ratio over all of a text's n-grams is a feature. Each *significant* bucket (see
``Features.is_telling``), whose counts depend on the label more than chance would explain, also gets
its own weight. An n-gram must be significant under a second, independent hash too; otherwise long
texts would pick up those weights through hash collisions alone.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.arrays import flatten, mark_run_starts
from halfstar.llm.scratch import scratch_space
from halfstar.llm.texts import (
    WORD_BOUNDARY,
    BatchFunction,
    iter_chunk_slices,
    to_code_points,
    release_memory,
    valid_text_bytes,
    with_computed_columns,
    hash_word_ngrams,
)
from halfstar.workspace import materialize

NGRAM_SIZES = (4, 6, 8)
THRESHOLD = 0.3
MAX_LABELS = 1_000_000

_BUCKET_BITS = 21
_BUCKETS = 1 << _BUCKET_BITS
# Document frequencies are indexed by (hash function, label, bucket).
_COUNTS_SHAPE = (2, 2, _BUCKETS)
# Counts and ratios are transferred in slices of this many buckets. Only tasks hold the full arrays.
_BUCKETS_PER_SLICE = 8_192
_COUNT_ROWS_PER_TASK = 5_000
_FIT_ROWS_PER_TASK = 100_000
# Smaller than the default, because every character produces one hash per n-gram size.
_CHUNK_BYTES = 64 * 1024


def _hash_ngrams(
    texts: pa.Array, sizes: Sequence[int]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-grams that end at each character of a word or at its trailing space.

    Returns one array of hashes per n-gram size, and the text index of each position.
    """
    code_points, offsets = to_code_points(texts)
    code_points = np.where(code_points <= ord(" "), WORD_BOUNDARY, code_points)
    in_word = (code_points != WORD_BOUNDARY) | (
        np.roll(code_points, 1) != WORD_BOUNDARY
    )
    offsets -= np.searchsorted(np.flatnonzero(~in_word), offsets)
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return list(hash_word_ngrams(code_points[in_word], sizes)), text_idx


def _hashes_to_buckets(hashes: np.ndarray, hash_idx: int) -> np.ndarray:
    """Map n-gram hashes to buckets using the first (0) or second (1) hash function."""
    return (hashes >> np.uint64(64 - (hash_idx + 1) * _BUCKET_BITS)).view(
        np.int64
    ) & _BUCKETS - 1


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of non-negative 32-bit integers."""
    pairs = np.sort(left << 32 | right, axis=None)
    pairs = pairs[mark_run_starts(pairs)]
    return pairs >> 32, pairs & 2**32 - 1


@dataclass(frozen=True)
class Features:
    """Per-bucket log-count ``ratios`` and a significance mask per hash function, ``is_telling``."""

    sizes: tuple[int, ...]
    ratios: np.ndarray
    is_telling: np.ndarray

    def read(
        self, texts: pa.Array, bucket_ratios: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extract features from the texts.

        Returns the distinct (text index, significant bucket) pairs as two arrays, and the mean of
        ``bucket_ratios`` over each text's n-grams.
        """
        ngrams, text_idx = _hash_ngrams(texts, self.sizes)
        matches = []
        ratio_sums = np.zeros(len(text_idx), np.float32)
        for hashes in ngrams:
            buckets = _hashes_to_buckets(hashes, 0)
            ratio_sums += bucket_ratios.take(buckets)
            positions = np.flatnonzero(self.is_telling[0].take(buckets))
            positions = positions[
                self.is_telling[1, _hashes_to_buckets(hashes[positions], 1)]
            ]
            matches.append([text_idx[positions], buckets[positions]])
        n_ngrams = len(ngrams) * np.diff(
            np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )
        means = np.bincount(text_idx, ratio_sums, len(texts)) / np.maximum(n_ngrams, 1)
        return *_distinct_pairs(*np.concatenate(matches, axis=1)), means


def _decompress_ratios(slices: Sequence[bytes]) -> np.ndarray:
    """Decompress the slices into a single array with one ratio per bucket."""
    ratios = np.empty((len(slices), _BUCKETS_PER_SLICE), np.float32)
    for i, compressed in enumerate(slices):
        ratios[i] = np.frombuffer(zlib.decompress(compressed), np.float32)
    return ratios.ravel()


@dataclass(frozen=True)
class PackedFeatures:
    """Compact form of :class:`Features` for storage and serialization.

    ``ratios`` holds compressed slices, and ``telling`` the significant buckets per hash function.
    """

    sizes: tuple[int, ...]
    ratios: tuple[bytes, ...]
    telling: tuple[np.ndarray, ...]

    def unpack(self) -> Features:
        """Expand to dense arrays over all buckets, which take 12 MB."""
        is_significant = np.zeros((2, _BUCKETS), bool)
        for hash_idx, buckets in enumerate(self.telling):
            is_significant[hash_idx, buckets] = True
        return Features(self.sizes, _decompress_ratios(self.ratios), is_significant)


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: ``weights`` for significant ``buckets``, ``mean_weight`` for the mean ratio."""

    packed: PackedFeatures
    buckets: np.ndarray
    weights: np.ndarray
    mean_weight: float
    intercept: float

    @property
    def features(self) -> Features:
        """The dense features, unpacked on every access."""
        return self.packed.unpack()

    def _scorer(self) -> BatchFunction:
        return partial(self._score, self.features)

    def _score(self, features: Features, texts: pa.Array) -> list[np.ndarray]:
        ratios = features.ratios
        text_idx, buckets, means = features.read(texts, ratios)
        contributions = (
            ratios[buckets] * self.weights[np.searchsorted(self.buckets, buckets)]
        )
        margins = (
            self.intercept
            + self.mean_weight * means
            + np.bincount(text_idx, contributions, len(texts))
        )
        return [np.exp(-np.logaddexp(0, -margins))]

    def transform(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` in [0, 1] for ``text``, and ``predicted``: 1 if ``score >= threshold``.

        Null and empty texts get the intercept-only score. Rows are scored independently and without
        truncation, so duplicates are preserved and empty input gives empty output. Existing columns
        with these names are replaced. There is no shuffle: the model (a few MB) is sent to tasks.
        """
        schema = "score DOUBLE"
        scored = with_computed_columns(
            docs, valid_text_bytes(), schema, self._scorer, _CHUNK_BYTES
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _iter_chunks_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(label, texts)`` chunks in which all texts have the same label."""
    release_memory()
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            yield from (
                (label, texts[chunk])
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            )


def _count_document_frequencies(examples: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Compute per-bucket document frequencies, materialized as slices of ``_COUNTS_SHAPE``.

    Each row is one slice, with its first bucket ``start``, its compressed ``counts``, and the
    per-label totals ``clean`` and ``toxic`` under the first hash function.
    """
    schema = "start BIGINT, counts BINARY"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTS_SHAPE, np.uint32)
        for label, texts in _iter_chunks_by_label(batches):
            ngrams, text_idx = _hash_ngrams(texts, sizes)
            for hash_idx in (0, 1):
                buckets, _ = _distinct_pairs(
                    _hashes_to_buckets(np.stack(ngrams), hash_idx), text_idx
                )
                run_starts = np.flatnonzero(mark_run_starts(buckets))
                n_texts = np.diff(run_starts, append=len(buckets))
                counts[hash_idx, label, buckets[run_starts]] += n_texts.astype(
                    np.uint32
                )
        for starts in np.arange(0, _BUCKETS, _BUCKETS_PER_SLICE).reshape(-1, 16):
            slices = [
                counts[..., start : start + _BUCKETS_PER_SLICE].tobytes()
                for start in starts
            ]
            yield pa.record_batch({"start": starts, "counts": slices})

    def merge_counts(partials: pa.Table) -> pa.Table:
        counts = (
            flatten(partials["counts"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(len(partials), -1)
        )
        sums = counts.sum(axis=0, dtype=np.uint32)
        clean, toxic = sums.reshape(2, 2, _BUCKETS_PER_SLICE)[0].sum(
            axis=1, dtype=np.int64
        )
        merged = {"start": partials["start"][:1], "counts": [zlib.compress(sums, 1)]}
        return pa.table(merged | {"clean": [clean], "toxic": [toxic]})

    slices = examples.mapInArrow(count_partition, schema).groupBy("start")
    return materialize(
        slices.applyInArrow(merge_counts, f"{schema}, clean BIGINT, toxic BIGINT")
    )


def _log_count_ratios(
    counts: np.ndarray, class_priors: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute the smoothed log-count ratio of each bucket.

    Smoothing in proportion to the priors shrinks rare n-grams toward 0 despite class imbalance.
    """
    clean, toxic = counts.astype(np.float32) / class_priors + np.float32(smoothing)
    return np.log(toxic / clean)


def _g_statistic(counts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Compute the G-test statistic for independence between each bucket and the label."""
    observed = counts.astype(np.float32)
    expected = np.maximum(observed.sum(axis=0), 1) * class_priors
    return 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=0)


def _fit_features(
    slices: DataFrame, sizes: Sequence[int], smoothing: float, min_g_statistic: float
) -> tuple[PackedFeatures, list[tuple[bytes, ...]]]:
    """Return the fitted features and, per label, the leave-one-out ratios for that label."""
    totals = (
        np.array(tuple(slices.agg(F.sum("clean"), F.sum("toxic")).first()))[:, None] + 1
    )
    class_priors = (totals / totals.sum()).astype(np.float32)
    holdout_counts = np.array([[0, 0], [1, 0], [0, 1]], np.uint32)[..., None]
    significant, ratios = {}, {}
    for start, compressed in slices.select("start", "counts").toLocalIterator():
        counts = np.frombuffer(zlib.decompress(compressed), np.uint32).reshape(
            2, 2, _BUCKETS_PER_SLICE
        )
        significant[start] = [
            start
            + np.flatnonzero(_g_statistic(hash_counts, class_priors) >= min_g_statistic)
            for hash_counts in counts
        ]
        ratios[start] = [
            zlib.compress(
                _log_count_ratios(
                    np.maximum(counts[0], holdout) - holdout, class_priors, smoothing
                ),
                1,
            )
            for holdout in holdout_counts
        ]
    buckets = zip(*map(significant.get, sorted(significant)), strict=True)
    full_ratios, *loo_ratios = zip(*map(ratios.get, sorted(ratios)), strict=True)
    return (
        PackedFeatures(tuple(sizes), full_ratios, tuple(map(np.concatenate, buckets))),
        loo_ratios,
    )


def _vectorize_examples(
    examples: DataFrame, packed: PackedFeatures, loo_ratios: Sequence[Sequence[bytes]]
) -> DataFrame:
    """Build ``label`` and sparse ``features``: significant buckets' ratios, then the overall mean.

    A text's rare n-grams would leak its label, so the mean uses the leave-one-out ``loo_ratios``
    for that label. This matches what an unseen text gets at inference time.
    """
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)
    significant = packed.telling[0]

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = packed.unpack()
        ratios_by_label = list(map(_decompress_ratios, loo_ratios))
        for label, texts in _iter_chunks_by_label(batches):
            text_idx, buckets, means = features.read(texts, ratios_by_label[label])
            row_idx = np.arange(len(texts) + 1)
            offsets = np.searchsorted(text_idx, row_idx)
            indices = np.insert(
                np.searchsorted(significant, buckets), offsets[1:], len(significant)
            )
            values = np.insert(features.ratios[buckets], offsets[1:], means)
            vectors = {
                "type": np.zeros(len(texts), np.int8),
                "size": np.full(len(texts), len(significant) + 1, np.int32),
                "indices": pa.ListArray.from_arrays(offsets + row_idx, indices),
                "values": pa.ListArray.from_arrays(offsets + row_idx, values),
            }
            columns = [
                np.full(len(texts), label),
                pa.record_batch(vectors).to_struct_array(),
            ]
            yield pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    return examples.mapInArrow(vectorize, schema)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Return ``text`` and the ``toxic`` label for up to ``max_labels`` ids, sampled by id hash.

    The limit keeps the labels small enough to broadcast, so the join does not shuffle any text.
    Null ids and labels are dropped, and an id with multiple labels is toxic if any of them is.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def fit_toxicity_model(
    labelled: DataFrame,
    sizes: Sequence[int] = NGRAM_SIZES,
    smoothing: float = 0.5,
    min_g_statistic: float = 10.0,
    penalty: float = 5.0,
    toxic_weight: float = 2.0,
    max_iterations: int = 60,
) -> ToxicityModel:
    """Fit the classifier on ``text`` and ``toxic`` (0 or 1), skipping rows with a null label.

    Every bucket whose G statistic is at least ``min_g_statistic`` is significant, with no cap on
    their number. ``penalty`` is the L2 regularization strength on the summed loss. Toxic examples
    are rarer and costlier to miss, so they are weighted by ``toxic_weight``.

    Rows are not deduplicated, and null text is treated as empty. If the input is empty, has only
    one class or has no significant n-grams, every text scores the smoothed toxic rate, capped at
    0.1 so that no text is rejected without evidence.
    """
    label = col("toxic").cast("boolean").cast("int").alias("label")
    with scratch_space(labelled.sparkSession):
        examples = labelled.select(valid_text_bytes().alias("text"), label).dropna(
            subset="label"
        )
        examples = materialize(examples)
        n, n_toxic = examples.agg(count("*"), count_if(col("label") == 1)).first()
        examples = examples.coalesce(n // _COUNT_ROWS_PER_TASK + 1)
        features, loo_ratios = _fit_features(
            _count_document_frequencies(examples, sizes),
            sizes,
            smoothing,
            min_g_statistic,
        )
        buckets = features.telling[0]
        if not (0 < n_toxic < n and len(buckets)):
            prior_log_odds = log(min((n_toxic + 0.1) / (n - n_toxic + 0.9), 1 / 9))
            return ToxicityModel(
                features, buckets, np.zeros(len(buckets)), 0.0, prior_log_odds
            )

        vectors = materialize(_vectorize_examples(examples, features, loo_ratios))
        vectors = vectors.withColumn("weight", 1 + col("label") * (toxic_weight - 1.0))
        # Standardization would undo the naive Bayes feature scaling.
        lr_model = LogisticRegression(
            regParam=penalty / (n + n_toxic * (toxic_weight - 1)),
            weightCol="weight",
            standardization=False,
            maxIter=max_iterations,
        ).fit(vectors.coalesce(n // _FIT_ROWS_PER_TASK + 1))
    weights = lr_model.coefficients.toArray()
    return ToxicityModel(
        features, buckets, weights[:-1], weights[-1], lr_model.intercept
    )
