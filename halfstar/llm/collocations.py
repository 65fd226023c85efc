"""Extract collocations: phrases whose words occur together far more often than separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    desc,
    explode,
    lit,
    sequence,
    size,
    struct,
    when,
)

from halfstar.functions.numeric import truncating_div
from halfstar.llm.phrase_counts import count_phrases
from halfstar.llm.scratch import stored_result
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import with_position
from halfstar.operators.skew import compute_skew_threshold
from halfstar.workspace import materialize

MAX_WORDS = 3
MIN_COUNT = 10
SUBSUMPTION_PERCENT = 50
MAX_SCORE = 1_000_000


def cohesion_score(count: Column, left_count: Column, right_count: Column) -> Column:
    """Compute ``MAX_SCORE * (count / left_count) * (count / right_count)``, rounded down.

    Decimal arithmetic keeps the result exact when the products would overflow 64 bits.
    """
    joint, left, right = (
        n.cast("decimal(38, 0)") for n in (count, left_count, right_count)
    )
    return truncating_div(joint * joint * MAX_SCORE, left * right)


def _subphrase(start: Column | int, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _drop_subsumed_phrases(
    phrases: DataFrame, max_words: int, min_percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase with at least ``min_percent`` of their count."""
    n_words = size("words")
    subphrases = [
        when(
            (length < n_words) & (start + length - 1 <= n_words),
            _subphrase(start, lit(length)),
        )
        for length in range(2, max_words + 1)
        for start in range(1, max_words - length + 2)
    ]
    superphrase_counts = (
        phrases.select(
            "lang", explode(array_compact(array(*subphrases))).alias("phrase"), "count"
        )
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    is_subsumed = 100 * col("longer") >= min_percent * col("count")
    joined = phrases.join(superphrase_counts, ["lang", "phrase"], "left")
    return materialize(joined.filter(~is_subsumed.eqNullSafe(True)).drop("longer"))


def _score_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each phrase with the ``score`` and counts of its first lowest-scoring split."""
    n_words = size("words")
    split_point = col("cut")
    joined = splits = (
        phrases.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
        .withColumns(
            {
                "left": _subphrase(1, split_point),
                "right": _subphrase(split_point + 1, n_words),
            }
        )
        .drop("words")
    )
    for side in ("left", "right"):
        side_counts = counts.select("lang", "phrase", "count").toDF(
            "lang", side, f"{side}_count"
        )
        joined = lookup(joined, side_counts, ["lang", side], like=splits)
    score = cohesion_score(*map(col, ["count", "left_count", "right_count"])).alias(
        "score"
    )
    weakest_split = F.min(struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    group_keys = ["lang", "phrase", "count", "lang_words"]
    return (
        joined.groupBy(*group_keys).agg(weakest_split).select(*group_keys, "weakest.*")
    )


@stored_result
def find_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    absorbing_percent: int = SUBSUMPTION_PERCENT,
    **options,
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words that occur at least ``min_count`` times per language.

    Returns one row per ``lang`` and ``phrase``, with its ``count``. ``score`` is the minimum
    :func:`cohesion_score` over all two-way splits of the phrase, with ties going to the first.
    ``cut`` is the number of words before that split, and ``left_count`` and ``right_count`` are the
    counts of its two sides. A phrase is dropped if a longer frequent phrase contains it and has at
    least ``absorbing_percent`` of its count.

    Tokenization, ``lang_words`` and the options follow
    :func:`~halfstar.llm.phrase_counts.count_phrases`: a null language becomes ``und``, null and
    empty texts are skipped, texts are neither truncated nor deduplicated, other columns are
    ignored, and empty input gives empty output.
    """
    counts = count_phrases(docs, max_words, min_count, **options)
    counts = counts.withColumn("phrase", array_join("words", " "))
    phrases = _drop_subsumed_phrases(
        counts.filter(size("words") > 1), max_words, absorbing_percent
    )
    return _score_weakest_splits(phrases, counts)


def rank_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` collocations per language, with a one-based ``rank``.

    Rows are ranked by descending score, then descending count, then phrase in byte order.
    """
    order_by = [desc("score"), desc("count"), "phrase"]
    numbered = with_position(
        collocations,
        ["lang"],
        order_by,
        least_rows=compute_skew_threshold(collocations),
    )
    ranked = numbered.select(*collocations.columns, (col("position") + 1).alias("rank"))
    return ranked.filter(col("rank") <= top_n)
