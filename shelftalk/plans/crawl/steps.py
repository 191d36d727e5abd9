"""Individual extraction steps, each run over all landed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelftalk.operators import extraction, paging
from shelftalk.operators.extraction import ITEM_POSITION_COLUMNS
from shelftalk.operators.ranking import top_per_key
from shelftalk.plans.crawl import landed
from shelftalk.plans.crawl.jobs import scan_product_pages, scan_review_pages
from shelftalk.schemas import PRODUCTS_RAW, REVIEWS_RAW
from shelftalk.sources.tables import read_table

_LISTED_PRODUCT_COLUMNS = (*ITEM_POSITION_COLUMNS, *PRODUCTS_RAW.names)


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's error class, or its item count if it decoded successfully."""
    item_count = when(paging.is_successful(), col("items")).alias("items")
    summaries = landed.load_response_summaries(spark, data_dir)
    return summaries.select("source", "response_id", "error_class", item_count)


def json_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful response's reported totals, defaulting to 0 items and 1 page."""
    successful = landed.load_response_summaries(spark, data_dir).filter(
        paging.is_successful()
    )
    return successful.select("source", "response_id", "total", "total_pages")


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running item totals per listing, including pages after a pagination gap."""
    pages = paging.get_latest_successful_pages(
        landed.load_response_summaries(spark, data_dir)
    )
    return paging.with_running_totals(pages, running_items=col("items"))


def select_fields(
    spark: SparkSession, data_dir: str, *, fields: list[str] | None = None
) -> DataFrame:
    """Select the given raw API fields from each listed product. Nested fields are supported."""
    items = landed.load_items(spark, data_dir, "products")
    return extraction.select_fields(
        items, fields or ["sku", "name", "categoryPath.name"]
    )


def project_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw products from successful responses, including retries and pages after a gap."""
    items = _load_all_items(spark, data_dir, "products")
    return extraction.project_products(items).select(
        "response_id", *_LISTED_PRODUCT_COLUMNS
    )


def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw reviews from successful responses, including retries and pages after a gap."""
    items = _load_all_items(spark, data_dir, "reviews")
    return extraction.project_reviews(items).select(
        "response_id", *ITEM_POSITION_COLUMNS, *REVIEWS_RAW.names
    )


def join_category_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed product's category nodes concatenated into a path."""
    return scan_product_pages(spark, data_dir).select(
        *ITEM_POSITION_COLUMNS, "sku", "category_path"
    )


def reviewer_from_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's extracted reviewer name, set only when the reviewer is a JSON object."""
    return scan_review_pages(spark, data_dir).select(
        *ITEM_POSITION_COLUMNS, "review_id", "reviewer_name"
    )


def reviewer_from_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's reviewer name, parsed from either a JSON object or an array."""
    return scan_review_pages(spark, data_dir).select(
        *ITEM_POSITION_COLUMNS, "review_id", "display_name"
    )


def filter_has_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products for which the API reports at least one review."""
    items = extraction.filter_has_reviews(
        landed.load_items(spark, data_dir, "products")
    )
    return extraction.project_products(items).select(*_LISTED_PRODUCT_COLUMNS)


def filter_category_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in any target category, with or without reviews."""
    categories = read_table(spark, data_dir, "categories")
    items = extraction.filter_categories(
        landed.load_items(spark, data_dir, "products"), categories
    )
    return extraction.project_products(items).select(*_LISTED_PRODUCT_COLUMNS)


def filter_category_eq(
    spark: SparkSession, data_dir: str, *, category_id: str
) -> DataFrame:
    """Return the products under the given category ID."""
    items = landed.load_items(spark, data_dir, "products")
    matched_items = extraction.filter_category_in(items, [category_id])
    return extraction.project_products(matched_items).select(*_LISTED_PRODUCT_COLUMNS)


def join_category_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the target categories to their products and those products' reviews."""
    return extraction.join_category_reviews(
        read_table(spark, data_dir, "categories"),
        landed.load_items(spark, data_dir, "products"),
        landed.load_items(spark, data_dir, "reviews"),
    )


def reviews_for_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed reviews whose request key matches a SKU in the raw product table."""
    products = read_table(spark, data_dir, "products_raw")
    return extraction.filter_by_products(scan_review_pages(spark, data_dir), products)


def first_n_per_parent(
    spark: SparkSession, data_dir: str, *, reviews: int = 2
) -> DataFrame:
    """Return the first N reviews from each landed review listing."""
    all_reviews = scan_review_pages(spark, data_dir)
    return top_per_key(all_reviews, ["request_key"], ["page", "pos"], reviews)


def _load_all_items(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return paging.explode_response_items(landed.load_decoded(spark, data_dir, source))
