"""Jobs that write ``train`` and ``validation`` tables and reconcile row counts with the input."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.functions.numeric import is_finite
from halfstar.jobs.ingest import get_latest_movies, quarantine_archives
from halfstar.operators.features import TRAINING_COLUMNS, enrich, filter_finite_ratings
from halfstar.operators.split import (
    HOLDOUT_SHARE,
    SEED,
    TRAIN,
    VALIDATION,
    union_splits,
    split_with_coverage,
    flag_known_ids,
    side,
)
from halfstar.session import run_concurrently
from halfstar.sources.archives import (
    LINE_ORDER_COLUMNS,
    MOVIES_MEMBER,
    RATINGS_MEMBER,
    extract_archives,
    get_member_lines,
)
from halfstar.sources.lines import (
    RATING_FIELDS,
    classify_rating_lines,
    get_valid_rows,
    get_rejected_lines,
    get_rejected_movie_lines,
)
from halfstar.sources.sinks import reconcile_row_counts, write_tables
from halfstar.workspace import intermediate_tables, materialize


def _write_split(split: DataFrame, source: DataFrame, output: str) -> DataFrame:
    written = write_tables(
        {name: side(split, name) for name in (TRAIN, VALIDATION)}, output
    )
    combined = union_splits(written[TRAIN], written[VALIDATION])
    counts = run_concurrently(combined.sparkSession, source.count, combined.count)
    reconcile_row_counts("Training and validation rows", *counts)
    return combined


@intermediate_tables()
def prepare(
    archives: DataFrame, output: str, share: Fraction = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Write both splits from zip archives and return their union with a ``dataset`` column.

    All archives are treated as one dataset, so a rating may reference a movie in any of them.
    """
    return prepare_blocks(extract_archives(archives), output, share, seed)


def prepare_blocks(
    blocks: DataFrame, output: str, share: Fraction = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Write and return both splits from archives that have already been extracted."""
    quarantine_archives(blocks, output)
    lines = [get_member_lines(blocks, name) for name in (RATINGS_MEMBER, MOVIES_MEMBER)]
    return prepare_lines(*lines, LINE_ORDER_COLUMNS, output, share, seed)


@intermediate_tables()
def prepare_lines(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    order: Sequence[str],
    output: str,
    share: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write and return both splits from raw lines, keeping each movie's last line by ``order``."""
    classified = materialize(classify_rating_lines(rating_lines))
    parsed = get_valid_rows(classified)
    valid_ratings = filter_finite_ratings(parsed).select(*RATING_FIELDS)
    quarantine_tables = {
        "rating_lines": get_rejected_lines(classified),
        "movie_lines": get_rejected_movie_lines(movie_lines),
        "unrated": parsed.filter(~is_finite("rating")),
    }
    split, catalogue, _ = run_concurrently(
        classified.sparkSession,
        lambda: split_with_coverage(valid_ratings, share, seed),
        lambda: get_latest_movies(movie_lines, order),
        lambda: write_tables(quarantine_tables, f"{output}/quarantine"),
    )
    enriched = enrich(split, catalogue).select(*TRAINING_COLUMNS, "dataset")
    return _write_split(enriched, valid_ratings, output)


def repair_coverage(train: DataFrame, probe: DataFrame, output: str) -> DataFrame:
    """Write an existing split after moving probe rows with an unseen user or movie to training.

    Returns the probe rows with ``user_known``, ``movie_known`` and their assigned ``dataset``.
    """
    flagged = materialize(flag_known_ids(probe, train))
    split = train.withColumn("dataset", lit(TRAIN)).unionByName(
        flagged.select(*probe.columns, "dataset"), allowMissingColumns=True
    )
    _write_split(split, train.unionByName(probe, allowMissingColumns=True), output)
    return flagged
