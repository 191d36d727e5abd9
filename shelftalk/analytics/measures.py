"""Review metrics shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from shelftalk.functions.text import ANONYMOUS


def has_named_reviewer() -> Column:
    """Return whether a cleaned review has a non-anonymous reviewer."""
    return col("reviewer_name") != ANONYMOUS


def review_total_aggs() -> list[Column]:
    """Return additive aggregates over cleaned reviews that can be rolled up to a coarser grain."""
    return [
        count("*").alias("reviews"),
        count("review_rating").alias("ratings"),
        F.sum("review_rating").alias("rating_sum"),
    ]


def review_rollup_aggs() -> list[Column]:
    """Return rollups of ``review_total_aggs``: ``reviews`` (0 if none) and ``avg_rating``."""
    return [
        coalesce(F.sum("reviews"), lit(0)).alias("reviews"),
        try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
    ]


def with_review_totals(products: DataFrame, clean_reviews: DataFrame) -> DataFrame:
    """Left join the ``review_total_aggs`` columns onto distinct products; null if unreviewed."""
    totals = clean_reviews.groupBy(col("product_sku").alias("sku")).agg(
        *review_total_aggs()
    )
    return products.join(totals, "sku", "left")
