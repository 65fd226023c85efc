"""Split ratings into training and validation sets without dropping or duplicating rows."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil, floor, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    md5,
    substring,
    when,
)

from halfstar.functions.numeric import ceil_div
from halfstar.operators.joins import lookup
from halfstar.operators.ordering import with_position
from halfstar.operators.quantiles import QUARTILES, compute_exact_quantiles
from halfstar.sources.tables import ID_COLUMNS
from halfstar.workspace import materialize, materialize_all

HOLDOUT_SHARE = Fraction(1, 10)
SEED = 1
TRAIN = "train"
VALIDATION = "validation"

# Number of leading hex digits of the sampling hash used as the bucket: 4096 buckets per stratum.
_BUCKET_DIGITS = 3
_BUCKETS = 16**_BUCKET_DIGITS
# Bounds on the extra rows an estimated cutoff may materialize, as a fraction of the holdout size.
_LEAST_SPARE, _MOST_SPARE = 0.02, 0.05
# Safety margin of the estimated cutoff, in standard deviations.
_DEVIATIONS = 4


def dataset(is_validation: Column) -> Column:
    """Return the split label for a row: ``VALIDATION`` or ``TRAIN``."""
    return when(is_validation, VALIDATION).otherwise(TRAIN)


def side(df: DataFrame, split_name: str) -> DataFrame:
    """Select the training or validation rows of a DataFrame with a ``dataset`` column."""
    return df.filter(col("dataset") == split_name).drop("dataset")


def union_splits(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Union both splits on the training columns and add ``dataset``; inverse of :func:`side`."""
    return train.withColumn("dataset", lit(TRAIN)).unionByName(
        validation.select(*train.columns, lit(VALIDATION).alias("dataset"))
    )


def _to_fraction(share: Fraction | float) -> Fraction:
    """Convert ``share`` to an exact fraction. As a float, 0.07 of 100 rows would round up to 8."""
    if not 0 <= share <= 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {share}")
    return Fraction(share).limit_denominator()


def _compute_strata(ratings: DataFrame) -> tuple[Column, dict[int, int]]:
    """Return the stratum column (right-closed bins between distinct quartiles) and row counts."""
    counts = ratings.groupBy(
        lit("rating").alias("column"), col("rating").alias("value")
    )
    counts = materialize(counts.agg(count("*").alias("n")))
    quartiles = (
        compute_exact_quantiles(counts, ["column"], QUARTILES).drop("column").first()
        or ()
    )
    inner_edges = sorted(set(quartiles))[1:-1]
    stratum = sum(((col("rating") > edge).cast("int") for edge in inner_edges), lit(0))
    binned = counts.withColumnRenamed("value", "rating").withColumn("stratum", stratum)
    return stratum, dict(binned.groupBy("stratum").sum("n").collect())


def _lot(seed: int) -> Column:
    """Return a row's sampling hash, derived from its content and independent of partitioning."""
    half_stars = col("rating") * 2
    half_stars_str = coalesce(
        half_stars.try_cast("bigint").cast("string"), format_string("%.0f", half_stars)
    )
    return md5(concat_ws("|", lit(seed), "user_id", "movie_id", half_stars_str, "ts"))


def _bucket_sizes(drawn: DataFrame) -> dict[int, dict[str, int]]:
    """Collect row counts per stratum and bucket: at most 4 * 4096 values for any input size."""
    sizes = defaultdict(dict)
    for stratum, bucket, n in drawn.groupBy("stratum", "_bucket").count().collect():
        sizes[stratum][bucket] = n
    return dict(sizes)


def _value_for_stratum(values: Mapping[int, int | str], default: int | str) -> Column:
    cases = [
        when(col("stratum") == stratum, value) for stratum, value in values.items()
    ]
    return coalesce(*cases, lit(default))


def _compute_sampling_cutoffs(
    sizes: Mapping[int, Mapping[str, int]], quotas: Mapping[int, int]
) -> tuple[Column, Column]:
    """Return the bucket that fills each stratum's quota and the number of rows to take from it."""
    cutoff_buckets, remainders = {}, dict(quotas)
    for stratum, bucket_counts in sizes.items():
        for bucket in sorted(bucket_counts):
            if bucket_counts[bucket] >= remainders[stratum]:
                cutoff_buckets[stratum] = bucket
                break
            remainders[stratum] -= bucket_counts[bucket]
    return _value_for_stratum(cutoff_buckets, ""), _value_for_stratum(remainders, 0)


def _estimate_cutoff_bucket(
    stratum_sizes: Mapping[int, int], quotas: Mapping[int, int]
) -> Column | None:
    """Estimate each stratum's cutoff bucket assuming uniform hashes; None if rows are too few."""
    cutoffs, total_margin = {}, 0
    for stratum, quota in quotas.items():
        margin = max(_LEAST_SPARE * quota, _DEVIATIONS * (sqrt(quota) + _DEVIATIONS))
        bucket = min(
            floor((quota + margin) / stratum_sizes[stratum] * _BUCKETS), _BUCKETS - 1
        )
        cutoffs[stratum] = f"{bucket:0{_BUCKET_DIGITS}x}"
        total_margin += margin
    return (
        _value_for_stratum(cutoffs, "")
        if total_margin < _MOST_SPARE * sum(quotas.values())
        else None
    )


def _count_holdout_buckets(
    drawn: DataFrame, stratum_sizes: Mapping[int, int], share: Fraction
) -> tuple[DataFrame, Column, Column]:
    """Return the materialized holdout buckets and the :func:`_compute_sampling_cutoffs` columns.

    For large tables, the cutoff is estimated and only the buckets up to it are counted, which
    avoids hashing every row again. Falls back to counting all buckets if heavy duplication makes
    the estimate too low.
    """
    bucket = col("_bucket")
    quotas = {stratum: ceil(n * share) for stratum, n in stratum_sizes.items()}
    estimated_cutoff = _estimate_cutoff_bucket(stratum_sizes, quotas)
    if estimated_cutoff is not None:
        candidates = materialize(drawn.filter(bucket <= estimated_cutoff))
        sizes = _bucket_sizes(candidates)
        if all(
            sum(sizes.get(stratum, {}).values()) >= n for stratum, n in quotas.items()
        ):
            return candidates, *_compute_sampling_cutoffs(sizes, quotas)
    cutoff_bucket, remainder = _compute_sampling_cutoffs(_bucket_sizes(drawn), quotas)
    return materialize(drawn.filter(bucket <= cutoff_bucket)), cutoff_bucket, remainder


def stratified_holdout(
    ratings: DataFrame, share: Fraction | float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``stratum`` and a ``held`` flag, true for exactly ``share`` of each stratum, rounded up.

    Strata are the ranges between rating quartiles, and the rows with the lowest sampling hashes are
    held out. Bucket counts resolve all but one bucket per stratum, so only about one row in 4096 is
    sorted. The input is neither shuffled nor copied: little more than the holdout is materialized,
    and the rest is re-read from ``ratings``, so pass a materialized table or a cheap view.
    """
    share = _to_fraction(share)
    stratum, stratum_sizes = _compute_strata(ratings)
    bucket = substring(_lot(seed), 1, _BUCKET_DIGITS)
    bucketed = ratings.withColumns({"stratum": stratum, "_bucket": bucket})
    candidates, cutoff_bucket, remainder = _count_holdout_buckets(
        bucketed, stratum_sizes, share
    )

    bucket = col("_bucket")
    boundary_df = candidates.filter(bucket == cutoff_bucket).withColumn(
        "_lot", _lot(seed)
    )
    boundary_df = with_position(boundary_df, ["stratum"], ["_lot", "rating"])

    def with_holdout_flag(df: DataFrame, is_holdout: Column) -> DataFrame:
        return df.select(*ratings.columns, "stratum", is_holdout.alias("held"))

    return (
        with_holdout_flag(bucketed.filter(bucket > cutoff_bucket), lit(False))
        .unionByName(
            with_holdout_flag(candidates.filter(bucket < cutoff_bucket), lit(True))
        )
        .unionByName(
            materialize(with_holdout_flag(boundary_df, col("position") < remainder))
        )
    )


def ensure_coverage(
    flagged_df: DataFrame,
    keys: Sequence[str] = ID_COLUMNS,
    untagged: DataFrame | None = None,
) -> DataFrame:
    """Replace ``held`` with ``dataset`` and ``moved_back`` so that validation has no unseen keys.

    A holdout row moves back to training if any of its keys appears only in the holdout. This is
    checked once, before any rows move. Only holdout rows are joined, and only to the unseen keys.
    If given, ``untagged`` is used to count keys: the same rows without the flag, cheaper to read.
    """
    flag_columns = {key: f"_unseen_{key}" for key in keys}
    holdout_df = flagged_df.filter("held")
    unseen_key_dfs = [
        (untagged or flagged_df)
        .select(key, lit(1).alias("unheld"))
        .union(holdout_df.select(key, lit(-1)))
        .groupBy(key)
        .agg((F.sum("unheld") == 0).alias(flag))
        .filter(flag)
        for key, flag in flag_columns.items()
    ]
    for key, unseen_df in zip(keys, materialize_all(unseen_key_dfs), strict=True):
        holdout_df = lookup(holdout_df, unseen_df, [key])
    moved_back = coalesce(*flag_columns.values(), lit(False))

    columns = flagged_df.drop("held").columns
    holdout_df = holdout_df.select(
        *columns, dataset(~moved_back).alias("dataset"), moved_back.alias("moved_back")
    )
    train_df = flagged_df.filter(~col("held")).select(
        *columns, lit(TRAIN).alias("dataset"), lit(False).alias("moved_back")
    )
    return train_df.unionByName(holdout_df)


def split_with_coverage(
    ratings: DataFrame, share: Fraction | float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Return a stratified split in which every validation user and movie is also in training."""
    flagged_df = stratified_holdout(ratings, share, seed).drop("stratum")
    return ensure_coverage(flagged_df, untagged=ratings)


def flag_known_ids(probe: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``user_known``, ``movie_known`` and the resulting ``dataset`` label.

    A row qualifies for validation if its user and movie both appear in training, not necessarily
    together. Rows are joined to the ids missing from training, which are usually few enough to
    broadcast. ``probe`` is read several times, so pass a materialized table or a cheap view of one.
    """
    flag_columns = {"user_id": "user_known", "movie_id": "movie_known"}
    unseen_key_dfs = [
        probe.groupBy(key)
        .agg(count("*").alias(flag))
        .join(train.select(key).distinct(), key, "left_anti")
        for key, flag in flag_columns.items()
    ]
    for (key, flag), unseen_df in zip(
        flag_columns.items(), materialize_all(unseen_key_dfs), strict=True
    ):
        is_known = isnotnull(key) & isnull(flag)
        probe = lookup(probe, unseen_df, [key], count=flag).withColumn(flag, is_known)
    return probe.withColumn("dataset", dataset(col("user_known") & col("movie_known")))


def append_unscorable_rows(train: DataFrame, flagged_probe: DataFrame) -> DataFrame:
    """Append the probe rows flagged as unscorable to the training set, keeping duplicates."""
    return train.unionByName(side(flagged_probe, TRAIN).select(*train.columns))


def temporal_holdout(
    ratings: DataFrame, share: Fraction | float = HOLDOUT_SHARE
) -> DataFrame:
    """Add ``dataset``, holding out the latest ``share`` of each user's ratings, rounded up.

    Each user's earliest rating always stays in training, so every validation user is known.
    """
    share = _to_fraction(share)
    ranked = with_position(ratings, ["user_id"], ["ts", "movie_id", "rating"])
    size = col("group_size")
    n_train = greatest(
        size - ceil_div(size * share.numerator, share.denominator), lit(1)
    )
    return ranked.select(
        *ratings.columns, dataset(col("position") >= n_train).alias("dataset")
    )
