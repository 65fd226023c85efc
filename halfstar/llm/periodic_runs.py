"""Detect and collapse periodic runs (consecutively repeated word sequences) in text."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from halfstar.llm.arrays import span_coverage_mask, flatten
from halfstar.llm.synchronizing_sets import MIN_REPEATS, find_runs
from halfstar.llm.texts import (
    extract_words,
    byte_membership_mask,
    text_bytes,
    with_computed_columns,
)

MIN_WORDS = 6

_WHITE_SPACE = b" \t\n\v\f\r"
_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed BINARY"


def _find_and_collapse(
    texts: pa.Array, min_words: int, min_repeats: int
) -> list[pa.Array]:
    data, offsets = flatten(texts)
    words, word_starts = extract_words(
        data, offsets, ~byte_membership_mask(data, _WHITE_SPACE)
    )
    word_offsets = np.searchsorted(word_starts, offsets)
    runs = find_runs(words.dictionary_encode().indices.to_numpy(), word_offsets)
    starts, lengths, periods = runs[
        :, runs[1] >= np.maximum(min_words, min_repeats * runs[2])
    ]

    run_offsets = np.searchsorted(starts, word_offsets)
    relative_starts = starts - np.repeat(word_offsets[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], _RUN_FIELDS
    )
    is_dropped = span_coverage_mask(starts + periods, starts + lengths, len(words))
    collapsed_offsets = word_offsets - np.searchsorted(
        np.flatnonzero(is_dropped), word_offsets
    )
    collapsed_words = pa.ListArray.from_arrays(
        collapsed_offsets, words.filter(~is_dropped)
    )
    return [
        pa.ListArray.from_arrays(run_offsets, run_structs),
        pc.binary_join(collapsed_words, b" "),
    ]


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Add the ``runs`` in each ``text`` and a ``collapsed`` text that keeps one period of each run.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal span of ``length``
    words from ``start`` whose smallest period is ``period``. It is reported if it has at least
    ``min_words`` words and ``min_repeats`` periods. Runs may overlap or nest, and are sorted by
    start, then period. A word is dropped if it falls after the first period of any run containing
    it; the remaining words are joined with single spaces.

    A null or empty text has no runs and collapses to an empty string. Rows are processed
    independently and without truncation, in ``O(n log n)`` time for n words, so duplicates are
    preserved and empty input produces empty output. Existing ``runs`` and ``collapsed`` columns are
    replaced. No shuffle is required.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"Expected at least {MIN_REPEATS} repeats, not {min_repeats}")
    batch_fn = partial(_find_and_collapse, min_words=min_words, min_repeats=min_repeats)
    result = with_computed_columns(docs, text_bytes(), _RESULT_SCHEMA, lambda: batch_fn)
    return result.withColumn("collapsed", col("collapsed").cast("string"))


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats, or null if there are no runs.

    Repeat counts are compared as exact fractions, and ties go to the first run.
    """

    def max_by_repeats(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repeats, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)
