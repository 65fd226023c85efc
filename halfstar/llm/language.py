"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script, including combining marks. Its candidate languages
are those that use the script, and each candidate is scored with character n-grams. Viterbi decoding
then finds the label sequence that maximizes a text's total score, minus a penalty for each language
switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from halfstar.llm.arrays import ragged_indices, lengths_to_offsets, mark_run_starts
from halfstar.llm.scratch import scratch_space
from halfstar.llm.scripts import NO_LETTER, SCRIPTS, build_script_table, lookup_scripts
from halfstar.llm.texts import (
    WORD_BOUNDARY,
    BatchFunction,
    iter_chunk_slices,
    to_code_points,
    valid_text_bytes,
    with_computed_columns,
    hash_word_ngrams,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

_NGRAM_SIZES = (1, 2, 4)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Weight of the uniform distribution mixed into each language, so no n-gram has zero probability.
_SMOOTHING = 0.01
# Size of one decoding batch, as bytes of text times the number of languages.
_TRELLIS_SIZE = 36 * 1024**2
_RESULT_SCHEMA = "lang_pred STRING, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"


class _WordBatch(NamedTuple):
    """Parallel arrays of each word's text index, character offset, length and script."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray


def _extract_word_features(
    texts: pa.Array, scripts: np.ndarray
) -> tuple[_WordBatch, list, np.ndarray]:
    """Return the words, the hash buckets for each n-gram size, and each word's offset into them."""
    code_points, offsets = to_code_points(texts)
    script_ids = lookup_scripts(code_points, scripts)
    is_letter = script_ids != NO_LETTER
    is_run_start = mark_run_starts(script_ids)
    run_starts = np.flatnonzero(is_run_start)
    word_runs = np.flatnonzero(is_letter[run_starts])
    starts = run_starts[word_runs]
    ends = run_starts[word_runs + 1]
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    fields = (text_idx, starts - offsets[text_idx], ends - starts, script_ids[starts])

    keep_mask = is_letter | np.roll(is_letter, 1)
    ngram_hashes = hash_word_ngrams(
        np.where(is_letter, code_points, WORD_BOUNDARY)[keep_mask], _NGRAM_SIZES
    )
    buckets = [
        (hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
        for hashes in ngram_hashes
    ]
    words = _WordBatch(*(field.astype(np.int32) for field in fields))
    return words, buckets, np.flatnonzero((is_run_start & is_letter)[keep_mask])


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Decode each word's language from a (languages, words) ``scores`` matrix of several texts.

    ``lengths`` holds each text's word count. Decoding is vectorized across texts, one word per
    step. Ties prefer not switching language, then the lowest language index.
    """
    text_idx, step = ragged_indices(lengths)
    step_offsets = lengths_to_offsets(np.bincount(step))
    # Sort each step by descending text length, so the texts with a next word form a prefix.
    packed_idx = step_offsets[step] + np.argsort(np.argsort(-lengths))[text_idx]
    trellis = np.empty_like(scores)
    trellis[:, packed_idx] = scores
    step_offsets = step_offsets.tolist()
    transitions = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            step_offsets, step_offsets[1:], step_offsets[2:], strict=False
        )
    ]
    for prev, curr in transitions:
        trellis[:, curr] += np.maximum(
            trellis[:, prev], trellis[:, prev].max(axis=0) - penalty
        )

    path = trellis.argmax(axis=0)
    positions = np.arange(len(packed_idx))
    can_stay = trellis >= trellis.max(axis=0) - penalty
    for prev, curr in reversed(transitions):
        np.copyto(path[prev], path[curr], where=can_stay[path[curr], positions[prev]])
    return path[packed_idx]


@dataclass(frozen=True)
class LanguageModel:
    """N-gram ``log_probabilities`` and script usage per language, most frequent language first."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def transform(
        self, docs: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add ``spans``, ``lang_pred`` and ``score``, replacing existing columns with those names.

        Each span assigns a ``lang`` to the character range ``[start, end)``. ``lang_pred`` is the
        language with the most letters, with ties going to the more frequent language. ``score`` is
        its fraction of all letters, each weighted by the probability of its span's label. A text
        that is null or has no letters gets ``UNDETERMINED``, a score of 0 and no spans. Rows are
        labelled independently and without truncation, so duplicates are preserved and empty input
        produces empty output. No shuffle is required.
        """

        def make_batch_fn() -> BatchFunction:
            return partial(
                self._label, scripts=build_script_table(), penalty=switch_penalty
            )

        chunk_bytes = _TRELLIS_SIZE // max(len(self.languages), 4)
        return with_computed_columns(
            docs, valid_text_bytes(), _RESULT_SCHEMA, make_batch_fn, chunk_bytes
        )

    def _score_words(
        self, texts: pa.Array, scripts: np.ndarray
    ) -> tuple[_WordBatch, np.ndarray]:
        """Return words and log-likelihoods relative to each word's max; non-candidates get -inf."""
        is_known_script = self.uses_script.any(axis=0)
        all_words, all_scores = [], []
        for chunk in iter_chunk_slices(texts):
            words, buckets, ngram_offsets = _extract_word_features(
                texts[chunk], scripts
            )
            is_candidate = self.uses_script.take(words.script, axis=1)
            scores = np.full(is_candidate.shape, -np.inf, np.float32)
            for lang_idx in np.flatnonzero(is_candidate.any(axis=1)):
                log_probs = sum(
                    self.log_probabilities[lang_idx].take(bucket) for bucket in buckets
                )
                word_scores = np.add.reduceat(log_probs, ngram_offsets) / len(buckets)
                np.copyto(scores[lang_idx], word_scores, where=is_candidate[lang_idx])
            scores[:, ~is_known_script[words.script]] = 0
            all_words.append(words._replace(text=words.text + chunk.start))
            all_scores.append(scores - scores.max(axis=0))
        return _WordBatch(*np.concatenate(all_words, axis=1)), np.concatenate(
            all_scores, axis=1
        )

    def _label(self, texts: pa.Array, scripts: np.ndarray, penalty: float) -> list:
        words, scores = self._score_words(texts, scripts)
        # Clip candidate scores so that a single word never justifies switching language and back.
        np.maximum(scores, -penalty, out=scores, where=np.isfinite(scores))
        path = viterbi(scores, np.bincount(words.text, minlength=len(texts)), penalty)

        is_span_start = mark_run_starts(path) | mark_run_starts(words.text)
        first_word = np.flatnonzero(is_span_start)
        last_word = np.flatnonzero(np.roll(is_span_start, -1))
        text_idx = words.text[first_word]
        lang_idx = path[first_word]
        span_scores = np.add.reduceat(scores, first_word, axis=1, dtype=np.float64)
        confidence = np.exp(
            span_scores[lang_idx, np.arange(len(first_word))]
            - np.logaddexp.reduce(span_scores)
        )
        span_letters = np.add.reduceat(words.length, first_word)
        letter_counts, weighted_counts = np.zeros((2, len(texts), len(self.languages)))
        np.add.at(letter_counts, (text_idx, lang_idx), span_letters)
        np.add.at(weighted_counts, (text_idx, lang_idx), span_letters * confidence)

        dominant_lang = letter_counts.argmax(axis=1)
        n_letters = letter_counts.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        spans = {
            "start": words.start[first_word],
            "end": words.start[last_word] + words.length[last_word],
            "lang": labels.take(lang_idx),
        }
        span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return [
            labels.take(np.where(n_letters > 0, dominant_lang, len(self.languages))),
            weighted_counts[np.arange(len(texts)), dominant_lang]
            / np.maximum(n_letters, 1),
            pa.ListArray.from_arrays(
                span_offsets, pa.record_batch(spans).to_struct_array()
            ),
        ]


def _count_features(examples: DataFrame, languages: list[str]) -> np.ndarray:
    """Return one row per language: n-gram bucket counts followed by letter counts per script."""
    shape = (len(languages), _BUCKETS + len(SCRIPTS))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scripts = build_script_table()
        counts = np.zeros(shape)
        for batch in batches:
            for language in pc.unique(batch["lang"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                lang_counts = counts[languages.index(language)]
                for chunk in iter_chunk_slices(texts):
                    words, buckets, _ = _extract_word_features(texts[chunk], scripts)
                    lang_counts[:_BUCKETS] += sum(
                        np.bincount(b, minlength=_BUCKETS) for b in buckets
                    )
                    lang_counts[_BUCKETS:] += np.bincount(
                        words.script, words.length, len(SCRIPTS)
                    )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts.flat[nonzero_idx]})

    partial_counts = examples.mapInArrow(count_partition, "cell BIGINT, n DOUBLE")
    with scratch_space(examples.sparkSession):
        summed = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(shape)
    totals.flat[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return totals


def fit_language_model(
    labelled_docs: DataFrame, min_script_share: float = 0.02, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    A language uses a script if it accounts for at least ``min_script_share`` of the language's
    letters. Words in a script that no language uses take the label of neighbouring words. The model
    needs half a megabyte per language, so more than ``max_languages`` raises ``ValueError``. Empty
    input produces a model whose only language is ``UNDETERMINED``.
    """
    examples = labelled_docs.select(
        col("lang").cast("string"), valid_text_bytes().alias("text")
    )
    examples = examples.dropna(subset="lang")
    lang_counts = examples.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in lang_counts.take(max_languages + 1)] or [
        UNDETERMINED
    ]
    if len(languages) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values")

    ngram_shares, script_shares = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in np.hsplit(_count_features(examples, languages), [_BUCKETS])
    )
    log_probabilities = np.log((1 - _SMOOTHING) * ngram_shares + _SMOOTHING / _BUCKETS)
    return LanguageModel(
        tuple(languages),
        log_probabilities.astype(np.float32),
        script_shares >= min_script_share,
    )
