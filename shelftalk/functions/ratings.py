"""Star ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import when

STARS = (1, 2, 3, 4, 5)
LOW_RATINGS, HIGH_RATINGS = (1, 2), (4, 5)


def rating_label(rating: Column) -> Column:
    """Map a rating to a binary label: 1 for 4 or 5 stars, 0 for 1 or 2, otherwise null."""
    return when(rating.isin(*HIGH_RATINGS), 1).when(rating.isin(*LOW_RATINGS), 0)
