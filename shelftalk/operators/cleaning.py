"""Build the clean review table from raw reviews and products."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from shelftalk.functions.products import main_category
from shelftalk.functions.text import ANONYMOUS, canonical_reviewer, normalize_text
from shelftalk.functions.times import date_parts, parse_timestamp
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ranking import first_per_key
from shelftalk.schemas import PRODUCTS_RAW, REVIEWS_CLEAN, REVIEWS_RAW

REVIEW_TEXT_COLUMNS = ("review_title", "review_comment")

# Partition columns of the stored clean review table.
MONTH_PARTITION_COLUMNS = ("review_year", "review_month")

PRODUCT_MEASURES = {
    "customer_review_average": "double",
    "customer_review_count": "int",
    "regular_price": "double",
}


def key_to_string(df: DataFrame, key: str) -> DataFrame:
    """Cast a join key to string so that '7', '007' and 'nan' stay distinct and compare safely."""
    return df.withColumn(key, col(key).cast("string"))


def cast_numeric(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to numeric types; integer casts truncate and failed casts return null."""
    return df.withColumns(
        {
            name: col(name).try_cast("double").try_cast(dtype)
            for name, dtype in types.items()
        }
    )


def fill_text(
    reviews: DataFrame, columns: Sequence[str] = REVIEW_TEXT_COLUMNS
) -> DataFrame:
    """Replace nulls in text columns with empty strings."""
    return reviews.fillna("", list(columns))


def fill_reviewer(reviews: DataFrame) -> DataFrame:
    """Replace null reviewer names with ``ANONYMOUS``."""
    return reviews.fillna(ANONYMOUS, ["reviewer_name"])


def fill_numeric(
    df: DataFrame, columns: Sequence[str] = tuple(PRODUCT_MEASURES)
) -> DataFrame:
    """Replace null and NaN measures with 0."""
    return df.fillna(0, list(columns))


def join_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Left join reviews to products, keeping reviews with an unmatched or null SKU."""
    product_lookup = products.filter(col("sku").isNotNull()).withColumn(
        "product_sku", col("sku")
    )
    return lookup_join(reviews, product_lookup, ["product_sku"])


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate by review ID, keeping the row that sorts first by the other raw columns."""
    raw = key_to_string(reviews.select(*REVIEWS_RAW.names), "product_sku")
    return first_per_key(raw, ["review_id"])


def standardize_reviews(reviews: DataFrame) -> DataFrame:
    """Fill, normalize and cast the review columns, and derive review length and date parts."""
    filled = cast_numeric(fill_reviewer(fill_text(reviews)), {"review_rating": "int"})
    converted = filled.withColumns(
        {
            name: normalize_text(col(name))
            for name in [*REVIEW_TEXT_COLUMNS, "reviewer_name"]
        }
        | {"submission_time": parse_timestamp(col("submission_time"))}
    )
    return converted.withColumns(
        {
            "reviewer_name": canonical_reviewer(col("reviewer_name")),
            "review_length": length("review_comment"),
            **date_parts(col("submission_time")),
        }
    )


def get_product_details(products: DataFrame) -> DataFrame:
    """Return one row per SKU, with product columns standardized for the clean review table."""
    raw = key_to_string(products.select(*PRODUCTS_RAW.names), "sku")
    return first_per_key(cast_numeric(raw, PRODUCT_MEASURES), ["sku"]).withColumns(
        {
            "name": normalize_text(col("name")),
            "main_category": main_category(col("category_path")),
        }
    )


def enrich_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Standardize and enrich already deduplicated raw reviews to the ``REVIEWS_CLEAN`` schema."""
    joined = join_products(standardize_reviews(reviews), get_product_details(products))
    return fill_numeric(joined).select(*REVIEWS_CLEAN.names)


def clean_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Build the clean review table: one standardized row per review ID, with product details.

    Both sides are deduplicated first, so duplicate products cannot cause join fan-out.
    """
    return enrich_reviews(deduplicate_reviews(reviews), products)
