"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., 2008).

A benchmark *window* is represented as a set of (shingle, offset) pairs. A document span of the same
length contains the window if it matches a given fraction of them. With the shingles sorted by
ascending corpus frequency, such a span must match at least one of the first few, the *prefix*. Only
prefixes are indexed, so a common phrase never generates candidates for a window with a rare one.

The corpus is scanned twice regardless of benchmark size: once to count shingles and once to find
the prefixes. In both scans a Bloom filter drops nearly all shingles before the shuffle. Rows that
pass the second filter are trimmed to the words a window could cover and joined to the index once.
"""

import string
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from halfstar.functions.numeric import ceil_div
from halfstar.llm.arrays import flatten
from halfstar.llm.bloom import FILTER_BYTES, may_match
from halfstar.llm.scratch import stored_result
from halfstar.llm.texts import (
    TEXT_KEY,
    extract_words,
    text_bytes,
    text_key,
    with_computed_columns,
)
from halfstar.operators.joins import lookup, anti_join
from halfstar.operators.skew import (
    SALT_COLUMN,
    compute_skew_threshold,
    compute_salt_counts,
    salt_rows,
    replicate_for_salts,
)
from halfstar.workspace import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_LOWER_OR_ZERO = bytes(
    byte if byte in _WORD_BYTES else 0 for byte in range(256)
).lower()


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    data, offsets = flatten(texts)
    data = np.frombuffer(data.tobytes().translate(_LOWER_OR_ZERO), np.uint8)
    words, starts = extract_words(data, offsets, data != 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), words.view(pa.string())
    )


def _with_words(df: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array) -> list[pa.Array]:
        return [_split_words(texts)]

    return with_computed_columns(
        df, text_bytes(), "words ARRAY<STRING>", lambda: tokenize
    )


def _hash_shingle(
    words_column: str, position_column: str, shingle_words: int
) -> Column:
    """Hash the ``size`` words starting at ``position_column``."""
    start = col(position_column)
    size = col("size")
    return xxhash64(
        *[when(size > i, get(words_column, start + i)) for i in range(shingle_words)]
    )


def _explode_window_shingles(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Explode each distinct ``window`` and its ``item_ids`` by ``shingle`` and ``offset``."""
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    return (
        _with_words(benchmark.select("item_id", "text"))
        .filter(F.size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("size", least(F.size("window"), lit(shingle_words)))
        .withColumn("n_shingles", F.size("window") - col("size") + 1)
        .withColumn("offset", explode(sequence(lit(0), col("n_shingles") - 1)))
        .withColumn("shingle", _hash_shingle("window", "offset", shingle_words))
    )


def _explode_corpus_shingles(
    docs: DataFrame, shingle_sizes: list[int], shingle_words: int
) -> DataFrame:
    """Return a row per ``shingle`` of each ``size``, with its ``position`` in the ``words``."""
    return (
        _with_words(docs.select("doc_id", text_key(), "text"))
        .select("doc_id", TEXT_KEY, "words", explode(lit(shingle_sizes)).alias("size"))
        .select("*", posexplode("words").alias("position", "word"))
        .withColumn("shingle", _hash_shingle("words", "position", shingle_words))
        .filter(col("position") + col("size") <= F.size("words"))
    )


def _extract_excerpts(
    occurrences: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Trim ``words`` to the range, starting at ``base``, that a window with the shingle can cover."""
    position, size = col("position"), col("size")
    context_words = when(size == shingle_words, window_words - shingle_words).otherwise(
        0
    )
    words_before = least(position, context_words)
    return occurrences.select(
        "doc_id",
        TEXT_KEY,
        "shingle",
        (position - words_before).alias("base"),
        words_before.alias("position"),
        F.slice(
            "words", position - words_before + 1, words_before + size + context_words
        ).alias("words"),
    )


def _find_candidates(excerpts: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Join materialized excerpts to the prefix index on ``shingle``, salting skewed keys."""
    salt_counts = compute_salt_counts(
        excerpts, ["shingle"], least_rows=compute_skew_threshold(excerpts)
    )
    if salt_counts is None:
        return excerpts.join(prefix_index, "shingle")
    return salt_rows(excerpts, salt_counts).join(
        replicate_for_salts(prefix_index, salt_counts), ["shingle", SALT_COLUMN]
    )


def _select_prefix_shingles(
    windows: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles, one more than a matching span is allowed to miss."""
    threshold = Fraction(containment).limit_denominator()
    min_overlap = ceil_div(
        col("n_shingles").cast("long") * threshold.numerator, threshold.denominator
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        lookup(windows, frequencies, ["shingle"])
        .withColumns({"needed": min_overlap, "rank": row_number().over(by_frequency)})
        .filter(col("rank") <= col("n_shingles") - col("needed") + 1)
        .filter(col("count").isNotNull())
        .drop("rank", "count")
    )


def _verify_candidates(candidates: DataFrame, max_shingles: int) -> DataFrame:
    """Keep in-bounds candidates that meet the overlap threshold when compared word for word."""
    start = col("position") - col("offset")
    length = F.size("window")
    is_long_enough = F.size("words") >= length
    is_in_bounds = (start >= 0) & (start + length <= F.size("words"))
    overlap = sum(
        when(
            (col("n_shingles") > i)
            & (
                F.slice("words", start + i + 1, "size")
                == F.slice("window", i + 1, "size")
            ),
            1,
        ).otherwise(0)
        for i in range(max_shingles)
    )
    is_match = when(is_long_enough & is_in_bounds, overlap) >= col("needed")
    match_start = col("base") + start
    hit_words = sequence(match_start, match_start + length - 1).alias("hit_words")
    return candidates.filter(is_match).select("doc_id", TEXT_KEY, hit_words, "item_ids")


@stored_result
def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    shingle_words: int = SHINGLE_WORDS,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Return sorted ``hit_words`` and ``item_ids`` per contaminated ``doc_id`` and ``text_key``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    ``hit_words`` holds the zero-based positions of words in spans that match at least the fraction
    ``containment`` of a window's shingles; 1 requires an exact match. ``filter_bytes`` should be at
    least two per benchmark word; a smaller Bloom filter only increases the shuffle size.

    Texts are never truncated. Null texts, texts without words and empty tables match nothing.
    Duplicate items count once, and an item with a null id contributes to ``hit_words`` but is
    omitted from ``item_ids``.
    """
    if not 0 < containment <= 1:
        raise ValueError(
            f"Expected a containment above 0 and up to 1, not {containment}"
        )
    shingle_words = min(shingle_words, window_words)
    windows = materialize(
        _explode_window_shingles(benchmark, window_words, shingle_words)
    )
    shingle_sizes = [row[0] for row in windows.select("size").distinct().collect()] or [
        shingle_words
    ]
    corpus_shingles = _explode_corpus_shingles(docs, shingle_sizes, shingle_words)
    frequencies = (
        may_match(corpus_shingles, windows, "shingle", filter_bytes)
        .groupBy("shingle")
        .count()
    )
    prefix_index = materialize(
        _select_prefix_shingles(windows, materialize(frequencies), containment)
    )
    occurrences = may_match(corpus_shingles, prefix_index, "shingle", filter_bytes)
    excerpts = materialize(_extract_excerpts(occurrences, window_words, shingle_words))
    matches = _verify_candidates(
        _find_candidates(excerpts, prefix_index), window_words - shingle_words + 1
    )
    aggregations = [
        sort_array(array_distinct(F.flatten(collect_set(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return matches.groupBy("doc_id", TEXT_KEY).agg(*aggregations)


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the two :func:`benchmark_hits` arrays for every row.

    The arrays are empty for uncontaminated rows. Ids may be null or duplicated; each row is checked
    using its own text. Other columns are ignored, and empty input gives empty output.
    """

    def count_words(texts: pa.Array) -> list[pa.Array]:
        return [_split_words(texts).value_lengths()]

    keyed_docs = docs.select("doc_id", text_key(), "text")
    word_counts = with_computed_columns(
        keyed_docs, text_bytes(), "n_words BIGINT", lambda: count_words
    ).drop("text")
    hits = benchmark_hits(docs, benchmark, **options)
    hit_columns = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    report = lookup(word_counts, hits, ["doc_id", TEXT_KEY], like=keyed_docs)
    return report.select("doc_id", "n_words", *hit_columns)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`benchmark_hits` and return the rest unchanged."""
    hits = benchmark_hits(docs, benchmark, **options).select("doc_id", TEXT_KEY)
    keyed_docs = docs.select("doc_id", text_key(), struct("*").alias("row"))
    return anti_join(keyed_docs, hits).select("row.*")
