"""Individual profiling and cleaning steps, each applied to a full raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import NumericType

from shelftalk.functions import products, text, times
from shelftalk.operators import catalog, cleaning, profiling, ranking
from shelftalk.plans.inputs import load_clean, load_raw, load_reviews
from shelftalk.schemas import REVIEWS_CLEAN
from shelftalk.sources.tables import read_table


def head_rows(spark: SparkSession, data_dir: str, *, rows: int = 7) -> DataFrame:
    """Preview the first raw reviews, sorted by all columns in ascending order."""
    reviews = read_table(spark, data_dir, "reviews_raw")
    return ranking.head_rows(reviews, ranking.ascending(*reviews.columns), rows)


def row_count(
    spark: SparkSession, data_dir: str, *, table: str = "reviews_raw"
) -> DataFrame:
    """Count the rows in the given table."""
    return read_table(spark, data_dir, table).agg(count("*").alias("row_count"))


def null_profile(
    spark: SparkSession, data_dir: str, *, table: str = "reviews_raw"
) -> DataFrame:
    """Count the nulls in each column of the given table."""
    return profiling.profile_columns(read_table(spark, data_dir, table))


def describe_numeric(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "products_raw",
    columns: list[str] | None = None,
) -> DataFrame:
    """Compute summary statistics for ``columns``, defaulting to all numeric columns."""
    df = read_table(spark, data_dir, table)
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return profiling.describe_numeric(df, columns or numeric_columns)


def sort_by_count(
    spark: SparkSession, data_dir: str, *, column: str = "product_sku"
) -> DataFrame:
    """Rank the values of a raw review column by frequency, e.g. to find hot keys."""
    reviews = read_table(spark, data_dir, "reviews_raw")
    return profiling.ranked_frequencies(reviews, column, "reviews")


def filter_valid_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw products whose SKU is a valid key for looking up reviews."""
    return catalog.filter_valid_skus(read_table(spark, data_dir, "products_raw"))


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid SKUs in the raw products."""
    return catalog.distinct_skus(read_table(spark, data_dir, "products_raw"))


def filter_by_sku(spark: SparkSession, data_dir: str, *, sku: str) -> DataFrame:
    """Return all raw reviews for one product."""
    return read_table(spark, data_dir, "reviews_raw").filter(col("product_sku") == sku)


def join_reviews_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw reviews to raw products; unmatched reviews are kept and duplicate SKUs fan out."""
    return cleaning.join_products(*load_raw(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join product details to the raw reviews and drop the redundant ``sku`` join key."""
    reviews, raw_products = load_raw(spark, data_dir)
    return cleaning.join_products(
        reviews, cleaning.get_product_details(raw_products)
    ).drop("sku")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw reviews by review id."""
    return cleaning.deduplicate_reviews(read_table(spark, data_dir, "reviews_raw"))


def fill_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing titles and comments in the raw reviews with empty strings."""
    return cleaning.fill_text(read_table(spark, data_dir, "reviews_raw"))


def fill_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing reviewer names in the raw reviews with the anonymous placeholder."""
    return cleaning.fill_reviewer(read_table(spark, data_dir, "reviews_raw"))


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric measures in the raw products with 0."""
    return cleaning.fill_numeric(read_table(spark, data_dir, "products_raw"))


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw review ratings to integers, truncating fractional stars."""
    reviews = read_table(spark, data_dir, "reviews_raw")
    return cleaning.cast_numeric(reviews, {"review_rating": "int"})


def key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw review ids to strings, for tools that lack 64-bit integers."""
    return cleaning.key_to_string(
        read_table(spark, data_dir, "reviews_raw"), "review_id"
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase the title, comment and reviewer name of each raw review."""
    text_columns = [*cleaning.REVIEW_TEXT_COLUMNS, "reviewer_name"]
    reviews = read_table(spark, data_dir, "reviews_raw")
    return reviews.withColumns(
        {name: text.normalize_text(col(name)) for name in text_columns}
    )


def canonical_reviewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw reviewer name with its review count and canonical form."""
    canonical_name = text.canonical_reviewer(text.normalize_text(col("reviewer_name")))
    reviews = read_table(spark, data_dir, "reviews_raw")
    return profiling.frequencies(reviews, "reviewer_name", "reviews").withColumn(
        "counted_as", canonical_name
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw submission time with its parsed timestamp."""
    reviews = read_table(spark, data_dir, "reviews_raw").select(
        "review_id", "submission_time"
    )
    return reviews.withColumn(
        "parsed_time", times.parse_timestamp(col("submission_time"))
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw submission time with its UTC date parts."""
    return parse_timestamp(spark, data_dir).withColumns(
        times.date_parts(col("parsed_time"))
    )


def review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean comment with its length in code points."""
    return load_reviews(spark, data_dir).select(
        "review_id", "review_comment", "review_length"
    )


def main_category(
    spark: SparkSession, data_dir: str, *, level: int = products.MAIN_CATEGORY_LEVEL
) -> DataFrame:
    """Return each raw product's category path with the category name at ``level``."""
    paths = read_table(spark, data_dir, "products_raw").select("sku", "category_path")
    return paths.withColumn(
        "main_category", products.main_category(col("category_path"), level)
    )


def order_columns(
    spark: SparkSession, data_dir: str, *, columns: list[str] | None = None
) -> DataFrame:
    """Select ``columns`` from the clean reviews, defaulting to all columns in schema order."""
    return load_clean(spark, data_dir).select(*(columns or REVIEWS_CLEAN.names))
