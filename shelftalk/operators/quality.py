"""Data quality checks for invalid, duplicate, conflicting or missing raw and clean reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    struct,
    when,
)

from shelftalk.functions.products import normalize_sku, is_valid_sku
from shelftalk.functions.ratings import STARS
from shelftalk.functions.text import ANONYMOUS, digest
from shelftalk.functions.times import parse_timestamp
from shelftalk.operators.catalog import distinct_skus
from shelftalk.operators.joins import lookup_join
from shelftalk.schemas import REVIEWS_RAW
from shelftalk.sources.scratch import materialize

QUALITY_CHECKS = (
    "missing_id",
    "repeated_id",
    "missing_sku",
    "unknown_sku",
    "bad_rating",
    "bad_time",
)


def compute_join_counts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row with the review, joined and orphan row counts for a left join to products.

    The join cardinality is derived by multiplying per-SKU counts, which avoids the row-level join.
    """
    review_counts = reviews.groupBy(col("product_sku").alias("sku")).agg(
        count("*").alias("reviews")
    )
    listing_counts = products.groupBy("sku").agg(count("*").alias("listings"))
    num_reviews = col("reviews")
    num_listings = col("listings")
    counts = review_counts.join(listing_counts, "sku", "left").agg(
        F.sum(num_reviews).alias("review_rows"),
        F.sum(num_reviews * coalesce(num_listings, lit(1))).alias("joined_rows"),
        F.sum(when(num_listings.isNull(), num_reviews)).alias("orphan_rows"),
    )
    return counts.fillna(0)


def audit_duplicates(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Extend ``compute_join_counts`` with counts of rows kept and removed by ID deduplication."""
    distinct_count = reviews.select("review_id").distinct().agg(count("*")).scalar()
    audit = compute_join_counts(reviews, products).withColumn(
        "kept_rows", distinct_count
    )
    return audit.withColumn("removed_rows", col("joined_rows") - col("kept_rows"))


def check_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``problems`` to raw reviews: a comma-separated list of failed ``QUALITY_CHECKS``."""
    review_id = col("review_id")
    sku = col("product_sku")
    id_counts = reviews.filter(review_id.isNotNull()).groupBy(review_id).count()
    duplicate_ids = id_counts.filter(col("count") > 1).select(
        review_id, lit(True).alias("repeated")
    )
    known_skus = distinct_skus(products).select(col("sku").alias("product_sku"), "sku")
    joined = lookup_join(
        lookup_join(reviews, duplicate_ids, ["review_id"]), known_skus, ["product_sku"]
    )
    failure_conditions = {
        "missing_id": review_id.isNull(),
        "repeated_id": col("repeated"),
        "missing_sku": ~is_valid_sku(sku),
        "unknown_sku": is_valid_sku(sku) & col("sku").isNull(),
        "bad_rating": col("review_rating").isNull()
        | ~col("review_rating").isin(*STARS),
        "bad_time": parse_timestamp(col("submission_time")).isNull(),
    }
    problems = concat_ws(
        ",", *(when(failure_conditions[check], check) for check in QUALITY_CHECKS)
    )
    return joined.select(*REVIEWS_RAW.names, problems.alias("problems"))


def find_repairable_skus(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Find unknown SKUs in raw reviews that match a product once normalized, with review counts."""
    skus = distinct_skus(products)
    review_counts = reviews.groupBy("product_sku").agg(count("*").alias("reviews"))
    unmatched = review_counts.join(skus.toDF("product_sku"), "product_sku", "left_anti")
    normalized = unmatched.withColumn("sku", normalize_sku(col("product_sku")))
    return lookup_join(normalized, skus, ["sku"], "left_semi").select(
        "product_sku", "sku", "reviews"
    )


def find_review_conflicts(reviews: DataFrame) -> DataFrame:
    """Find review IDs with conflicting raw records and list the columns that differ."""
    compare_cols = [name for name in REVIEWS_RAW.names if name != "review_id"]
    versions = (
        reviews.filter(col("review_id").isNotNull())
        .withColumn("review_comment", digest("review_comment"))
        .groupBy(*REVIEWS_RAW.names)
        .count()
    )
    # Wrap each value in a struct so that `min` and `max` do not skip nulls.
    diff_cols = (
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in compare_cols
    )
    return (
        versions.groupBy("review_id")
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            concat_ws(",", *diff_cols).alias("differing_columns"),
        )
        .filter(col("versions") > 1)
    )


def reconcile_catalog(clean_reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each SKU's declared review count and average rating with the collected reviews."""
    declared = catalog.select(
        "sku",
        lit(True).alias("listed"),
        col("customer_review_count").alias("declared_count"),
        col("customer_review_average").alias("declared_average"),
    )
    collected = (
        clean_reviews.filter(col("product_sku").isNotNull())
        .groupBy(col("product_sku").alias("sku"))
        .agg(
            count("*").alias("reviews"), avg("review_rating").alias("collected_average")
        )
    )
    review_count = coalesce("reviews", lit(0))
    status = (
        when(review_count == 0, "no_reviews")
        .when(col("listed").isNull(), "no_product")
        .otherwise("matched")
    )
    return declared.join(collected, "sku", "full").select(
        "sku",
        status.alias("status"),
        "declared_count",
        review_count.alias("collected_count"),
        (col("declared_count") - review_count).alias("missing_reviews"),
        "declared_average",
        "collected_average",
    )


def find_reposted_reviews(clean_reviews: DataFrame) -> DataFrame:
    """Find reviews that duplicate a non-anonymous reviewer's own earlier comment under a new ID."""
    candidates = clean_reviews.filter(
        col("review_id").isNotNull()
        & (col("reviewer_name") != ANONYMOUS)
        & (col("review_comment") != "")
    )
    reviews = materialize(
        candidates.select(
            "review_id",
            "reviewer_name",
            "product_sku",
            "submission_time",
            digest("reviewer_name", "review_comment").alias("wording"),
        )
    )
    sort_key = struct(
        isnull("submission_time"), "submission_time", "review_id", "product_sku"
    )
    duplicate_groups = (
        reviews.groupBy("wording")
        .agg(F.min(sort_key).alias("original"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )
    return (
        lookup_join(reviews, duplicate_groups, ["wording"], "inner")
        .filter(col("review_id") != col("original.review_id"))
        .select(
            "review_id",
            col("original.review_id").alias("original_id"),
            "reviewer_name",
            "product_sku",
            col("product_sku")
            .eqNullSafe(col("original.product_sku"))
            .alias("same_product"),
            "group_size",
        )
    )
