"""Extract complaint terms, product keywords and brand mentions."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.analytics import sketches, terms
from shelftalk.operators import forum
from shelftalk.plans.inputs import (
    load_catalog,
    load_clean,
    load_posts,
    load_reviews,
    load_threads,
)


def complaint_terms(
    spark: SparkSession, data_dir: str, *, top: int = 20, min_low_reviews: int = 3
) -> DataFrame:
    """Find the terms that best distinguish low-rated from high-rated reviews in each category."""
    return terms.find_complaint_terms(load_clean(spark, data_dir), top, min_low_reviews)


def product_keywords(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Extract the most distinctive keywords from each product's reviews."""
    return terms.extract_product_keywords(load_reviews(spark, data_dir), top)


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each product's most representative positive and negative review for quoting."""
    return terms.representative_reviews(load_reviews(spark, data_dir))


def brand_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's review ratings with its forum mention count."""
    return terms.compute_brand_mentions(
        load_reviews(spark, data_dir),
        load_catalog(spark, data_dir),
        load_posts(spark, data_dir),
        forum.get_latest_comments(load_threads(spark, data_dir, "body"), ["body"]),
    )


def approx_frequent_phrases(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Find the most frequent bigrams in all review comments, with approximate counts."""
    return sketches.estimate_frequent_phrases(load_reviews(spark, data_dir), min_share)
