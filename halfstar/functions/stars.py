"""Rating scale constants and helpers. Input data may contain ratings that are not on the scale."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit

# 0.5, 1, ..., 5
RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]
LOWEST_RATING = RATING_SCALE[0]
HIGHEST_RATING = RATING_SCALE[-1]
LIKE_THRESHOLD = 4.0

# The (min, max) bounds on training ratings, or None to use all ratings unchanged.
RatingRange = tuple[float, float] | None
FULL_RATING_RANGE = (LOWEST_RATING, HIGHEST_RATING)


def clip_rating(
    rating: Column | str, bounds: tuple[float, float] = FULL_RATING_RANGE
) -> Column:
    """Clip a finite rating or prediction to ``bounds``."""
    return least(greatest(rating, lit(bounds[0])), lit(bounds[1]))


def is_liked() -> Column:
    """Return whether ``rating`` is at least ``LIKE_THRESHOLD``."""
    return col("rating") >= LIKE_THRESHOLD
