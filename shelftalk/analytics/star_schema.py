"""Star schema fact and dimension tables built from cleaned reviews for dashboards."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    explode,
    lit,
    month,
    quarter,
    sequence,
    unix_date,
    year,
)

from shelftalk.functions.times import to_date_key, utc_date
from shelftalk.operators.cleaning import PRODUCT_MEASURES
from shelftalk.operators.joins import lookup_join, union_batches
from shelftalk.operators.ranking import number_rows

PRODUCT_ATTRIBUTES = (
    "name",
    "main_category",
    "category_path",
    *PRODUCT_MEASURES,
    "url",
)
FACT_KEYS = ("product_key", "reviewer_key", "date_key")

# Date key for reviews with no submission timestamp.
UNKNOWN_DATE_KEY = 0


def build_product_dimension(clean_reviews: DataFrame) -> DataFrame:
    """Build one row per reviewed SKU. Surrogate keys are sequential, as hashes collide at scale."""
    products = clean_reviews.select("product_sku", *PRODUCT_ATTRIBUTES).distinct()
    return number_rows(products, ["product_sku"], "product_key")


def build_reviewer_dimension(clean_reviews: DataFrame) -> DataFrame:
    """Build one row per reviewer name, with a surrogate key."""
    return number_rows(
        clean_reviews.select("reviewer_name").distinct(),
        ["reviewer_name"],
        "reviewer_key",
    )


def build_date_dimension(clean_reviews: DataFrame) -> DataFrame:
    """Build one row per day from the first review to the last, plus one for undated reviews."""
    epoch_day = unix_date(utc_date(col("submission_time")))
    date = col("review_date")
    epoch_days = array_append(
        coalesce(sequence(F.min(epoch_day), F.max(epoch_day)), array()), None
    )
    dates = (
        clean_reviews.agg(epoch_days.alias("days"))
        .select(explode("days").alias("day"))
        .select(date_from_unix_date("day").alias("review_date"))
    )
    return dates.select(
        coalesce(to_date_key(date), lit(UNKNOWN_DATE_KEY)).alias("date_key"),
        date,
        year(date).alias("review_year"),
        quarter(date).alias("review_quarter"),
        month(date).alias("review_month"),
        dayofweek(date).alias("review_day_of_week"),
        dayofmonth(date).alias("review_day_of_month"),
    )


def build_review_facts(
    clean_reviews: DataFrame, product_dim: DataFrame, reviewer_dim: DataFrame
) -> DataFrame:
    """Build one fact row per review, with foreign keys to the dimensions."""
    with_product_key = lookup_join(
        clean_reviews, product_dim.select("product_sku", "product_key"), ["product_sku"]
    )
    date_key = coalesce(
        to_date_key(utc_date(col("submission_time"))), lit(UNKNOWN_DATE_KEY)
    )
    return (
        lookup_join(with_product_key, reviewer_dim, ["reviewer_name"])
        .withColumn("date_key", date_key)
        .select("review_id", *FACT_KEYS, "review_rating", "review_length")
    )


def count_key_violations(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> dict[str, dict[str, int]]:
    """Count duplicated dimension key values and orphaned foreign key values per key column."""
    dimension_keys = (
        dimension.select(
            lit(key).alias("key"), col(key).alias("value"), lit(1).alias("listed")
        )
        for key, dimension in dimensions.items()
    )
    foreign_keys = facts.unpivot([], list(dimensions), "key", "value")
    violations = (
        union_batches(foreign_keys, *dimension_keys)
        .groupBy("key", "value")
        .agg(count("listed").alias("listed"))
        .groupBy("key")
        .agg(count_if(col("listed") > 1), count_if(col("listed") == 0))
    )
    return {
        key: dict(zip(("repeated", "missing"), counts))
        for key, *counts in violations.collect()
    }
