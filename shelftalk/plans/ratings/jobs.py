"""Summarize, rank and compare the ratings in the clean reviews."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.analytics import categories, co_reviews, products, reviews, sketches
from shelftalk.plans.inputs import load_catalog, load_clean, load_raw, load_reviews
from shelftalk.sources.output import Output


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's reviews: volume, rating, stars, reviewers and time span."""
    return products.build_product_scorecard(load_clean(spark, data_dir))


def top_products_per_category(
    spark: SparkSession, data_dir: str, *, top: int = 10, prior_ratings: int = 10
) -> DataFrame:
    """Rank the top-rated products per main category, smoothing averages based on few ratings."""
    return products.get_top_products_per_category(
        load_clean(spark, data_dir), top, prior_ratings
    )


def running_product_rating(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Compute each product's cumulative and rolling ``days``-day rating as of every review."""
    return products.compute_running_rating(load_reviews(spark, data_dir), days)


def review_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    prior_days: int = 28,
    min_reviews: int = 5,
    factor: int = 5,
) -> DataFrame:
    """Detect spikes in a product's daily review volume, e.g. from review campaigns."""
    return products.detect_review_bursts(
        load_reviews(spark, data_dir), prior_days, min_reviews, factor
    )


def rating_declines(
    spark: SparkSession, data_dir: str, *, min_ratings: int = 5
) -> DataFrame:
    """Find the strongest downward change point in each product's ratings, e.g. from a bad batch."""
    return products.detect_rating_declines(load_reviews(spark, data_dir), min_ratings)


def co_reviewed_products(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """For each product, find the products that share the most reviewers with it."""
    return co_reviews.find_co_reviewed_products(load_reviews(spark, data_dir), top)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product variants into families based on shared reviews."""
    return products.find_product_families(*load_raw(spark, data_dir))


def category_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track review volume and rating per main category and month, including empty months."""
    return categories.compute_monthly_trend(load_clean(spark, data_dir))


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reviews and ratings at every level of the category hierarchy."""
    return categories.build_category_rollup(load_clean(spark, data_dir))


def price_band_ratings(
    spark: SparkSession, data_dir: str, *, bands: int = 4
) -> DataFrame:
    """Compare ratings across price bands within each main category."""
    clean = load_reviews(spark, data_dir)
    return categories.compute_ratings_by_price_band(
        clean, load_catalog(spark, data_dir), bands
    )


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review length by rating, with exact quartiles."""
    return reviews.compute_length_by_rating(load_reviews(spark, data_dir))


def review_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between rating, comment length, price and catalog review statistics."""
    return reviews.compute_correlations(load_clean(spark, data_dir))


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each named reviewer: activity, typical rating, top category and most active day."""
    return reviews.build_reviewer_profiles(load_clean(spark, data_dir))


def reviewer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention and ratings over time for monthly cohorts of new reviewers."""
    return reviews.build_reviewer_cohorts(load_reviews(spark, data_dir))


def approx_distinct_reviewers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable sketches of reviewer names and estimate distinct counts from them."""
    output = Output(spark, output_dir, "approx_distinct_reviewers")
    sketch_df = sketches.reviewer_sketches(load_clean(spark, data_dir))
    return sketches.estimate_distinct_reviewers(
        output.parquet("reviewer_sketches", sketch_df)
    )


def approx_review_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of comment length and price per main category."""
    return sketches.estimate_review_quantiles(load_clean(spark, data_dir))
