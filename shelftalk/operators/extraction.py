"""Extract raw product and review rows from API page items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    exists,
    explode,
    to_json,
    when,
)

from shelftalk.functions.numbers import decimal_number, truncated, whole_number
from shelftalk.functions.payloads import reviewer_from_any, reviewer_from_object
from shelftalk.functions.products import join_category_path
from shelftalk.operators.catalog import distinct_skus
from shelftalk.operators.joins import lookup_join, append_childless_parents
from shelftalk.operators.paging import (
    LISTING_KEYS,
    get_page_items,
    filter_pages_under_cap,
    valid_pages,
)
from shelftalk.operators.ranking import first_per_key, top_per_key
from shelftalk.schemas import PRODUCTS_RAW, REVIEWS_RAW, TEXT
from shelftalk.sources.scratch import materialize

# Columns that identify an item's position in a listing.
ITEM_POSITION_COLUMNS = ("request_key", "page", "pos")

# Maximum number of target categories to inline in an IN filter; larger sets use a join.
MAX_INLINE_CATEGORIES = 1000


def select_fields(items: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select the given item fields as strings, serializing arrays and objects to JSON.

    A nested path such as 'categoryPath.name' becomes the column categoryPath_name.
    """
    fields = {path.replace(".", "_"): col(f"item.{path}") for path in paths}
    selected = items.withColumns(fields).select(*ITEM_POSITION_COLUMNS, *fields)
    nested_columns = [name for name in fields if selected.schema[name].dataType != TEXT]
    return selected.withColumns({name: to_json(name) for name in nested_columns})


def project_products(items: DataFrame) -> DataFrame:
    """Replace ``item`` with the raw product columns."""
    item = col("item")
    return items.withColumns(
        {
            "sku": item["sku"],
            "name": item["name"],
            "customer_review_average": decimal_number(item["customerReviewAverage"]),
            "customer_review_count": truncated(
                decimal_number(item["customerReviewCount"])
            ),
            "regular_price": decimal_number(item["regularPrice"]),
            "category_path": join_category_path(item["categoryPath"]),
            "url": item["url"],
        }
    ).drop("item")


def project_reviews(items: DataFrame) -> DataFrame:
    """Replace ``item`` with the raw review columns and the reviewer's ``display_name``."""
    item = col("item")
    return items.withColumns(
        {
            "review_id": whole_number(item["id"]),
            "product_sku": item["sku"],
            "review_title": item["title"],
            "review_comment": item["comment"],
            "review_rating": decimal_number(item["rating"]),
            "reviewer_name": reviewer_from_object(item["reviewer"]),
            "submission_time": item["submissionTime"],
            "display_name": reviewer_from_any(item["reviewer"]),
        }
    ).drop("item")


def _category_ids() -> Column:
    return col("item.categoryPath.id")


def has_reviews(item: Column) -> Column:
    """Return whether a product item's reported review count is positive."""
    return decimal_number(item["customerReviewCount"]) > 0


def in_categories(item: Column, ids: Sequence[str]) -> Column:
    """Return whether a product item's category path contains any of ``ids``."""
    return exists(
        item["categoryPath"]["id"], lambda category_id: category_id.isin(list(ids))
    )


def filter_has_reviews(items: DataFrame) -> DataFrame:
    """Keep product items whose reported review count is positive."""
    return items.filter(has_reviews(col("item")))


def filter_category_in(items: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Keep product items whose category path contains any of ``ids``."""
    return items.filter(in_categories(col("item"), ids))


def collect_inline_category_ids(
    categories: DataFrame, max_inline: int = MAX_INLINE_CATEGORIES
) -> list[str] | None:
    """Collect the category IDs, or return None if there are too many to inline in a filter."""
    rows = categories.select("category_id").take(max_inline + 1)
    return [row.category_id for row in rows] if len(rows) <= max_inline else None


def filter_categories(
    items: DataFrame, categories: DataFrame, max_inline: int = MAX_INLINE_CATEGORIES
) -> DataFrame:
    """Filter like ``filter_category_in``, taking the IDs from a DataFrame of any size."""
    ids = collect_inline_category_ids(categories, max_inline)
    if ids is not None:
        return filter_category_in(items, ids)
    item_categories = items.select(
        *ITEM_POSITION_COLUMNS, explode(_category_ids()).alias("category_id")
    )
    matched = lookup_join(
        item_categories, categories.select("category_id"), ["category_id"], "left_semi"
    )
    return items.join(matched, list(ITEM_POSITION_COLUMNS), "left_semi")


def cap_items(items: DataFrame, cap: int) -> DataFrame:
    """Keep whole pages of ``items`` until each listing's running item count reaches ``cap``."""
    pages = items.groupBy(*LISTING_KEYS, "page").agg(count("*").alias("items"))
    return items.join(
        filter_pages_under_cap(pages, cap), [*LISTING_KEYS, "page"], "left_semi"
    )


def detect_listing_drift(items: DataFrame, key: str) -> DataFrame:
    """Return each listing's item count, duplicate count by ``key``, and min and max ``total``."""
    item_key = col("item")[key]
    return items.groupBy(*LISTING_KEYS).agg(
        count("*").alias("items"),
        (count(item_key) - count_distinct(item_key)).alias("repeated_items"),
        F.min("total").alias("lowest_total"),
        F.max("total").alias("highest_total"),
    )


def find_complete_listings(
    decoded: DataFrame, pages: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the ``request_key`` and latest ``fetched_at`` of each fully fetched listing.

    A listing qualifies if all its valid ``pages`` report a total equal to its ``items`` row count.
    """
    reported_totals = (
        pages.join(decoded.select("response_id", "fetched_at"), "response_id")
        .groupBy("request_key")
        .agg(
            when(F.min("total") == F.max("total"), F.min("total")).alias("total"),
            F.max("fetched_at").alias("fetched_at"),
        )
    )
    with_counts = reported_totals.join(
        items.groupBy("request_key").count(), "request_key", "left"
    )
    complete = with_counts.fillna(0, ["count"]).filter(col("count") == col("total"))
    return complete.select("request_key", "fetched_at")


def get_review_request_keys(products: DataFrame) -> DataFrame:
    """Return the ``request_key`` of each product's review listing."""
    return distinct_skus(products).select(col("sku").alias("request_key"))


def filter_by_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep review pages or items whose ``request_key`` is a valid SKU in ``products``."""
    return lookup_join(
        df, get_review_request_keys(products), ["request_key"], "left_semi"
    )


def extract_reviews(decoded: DataFrame, products: DataFrame) -> DataFrame:
    """Extract raw reviews from the valid pages of the given products' review listings."""
    pages = filter_by_products(valid_pages(decoded), products)
    return project_reviews(get_page_items(decoded, pages)).select(*REVIEWS_RAW.names)


def count_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``reviews``, the raw review count per SKU, to raw products."""
    sku = col("product_sku")
    counts = reviews.filter(sku.isNotNull()).groupBy(sku.alias("sku")).count()
    with_counts = lookup_join(
        products, counts.withColumnRenamed("count", "reviews"), ["sku"]
    )
    return with_counts.fillna(0, ["reviews"])


def join_category_products(categories: DataFrame, items: DataFrame) -> DataFrame:
    """Join each labelled category to the products listed under it at any level."""
    item_categories = items.withColumn(
        "category_id", explode(array_distinct(_category_ids()))
    )
    return project_products(
        lookup_join(item_categories, categories, ["category_id"], "inner")
    )


def join_category_reviews(
    categories: DataFrame, product_items: DataFrame, review_items: DataFrame
) -> DataFrame:
    """Join each category to its distinct SKUs, and each SKU to all its ingested reviews.

    A category without products, or a product without reviews, keeps one row.
    """
    category_products = join_category_products(categories, product_items)
    deduplicated = first_per_key(
        category_products, ["category", "sku"], ITEM_POSITION_COLUMNS
    ).select("category", "sku", "name")
    products = append_childless_parents(
        materialize(deduplicated), categories.select("category"), ["category"]
    )
    reviews = project_reviews(review_items).select(
        col("request_key").alias("sku"), "page", "pos", "review_id", "review_rating"
    )
    matched = lookup_join(reviews, products, ["sku"], "inner")
    joined = append_childless_parents(matched, products, ["sku"])
    return joined.select(*products.columns, *reviews.drop("sku").columns)


def sample_products(
    categories: DataFrame, product_items: DataFrame, n: int
) -> DataFrame:
    """Return the first ``n`` reviewed products per category, numbered in ``product_no``."""
    category_products = join_category_products(categories, product_items)
    reviewed = category_products.filter(col("customer_review_count") > 0)
    return top_per_key(
        reviewed, ["category"], ITEM_POSITION_COLUMNS, n, "product_no"
    ).select("category", "product_no", *PRODUCTS_RAW.names)


def build_category_sample(
    categories: DataFrame,
    products: DataFrame,
    review_items: DataFrame,
    max_reviews: int,
) -> DataFrame:
    """Join each category to its ``sample_products`` and the first ``max_reviews`` reviews of each.

    A category without products, or a product without reviews, keeps one row.
    """
    # Filter before ranking: only the first max_reviews reviews on any page can qualify.
    candidates = project_reviews(review_items.filter(col("pos") <= max_reviews))
    reviews = top_per_key(
        candidates, ["request_key"], ["page", "pos"], max_reviews, "review_no"
    ).select(
        col("request_key").alias("sku"),
        "review_no",
        "review_id",
        "review_title",
        "review_comment",
        "review_rating",
        "display_name",
        "submission_time",
    )
    sample = categories.join(products, "category", "left").join(reviews, "sku", "left")
    return sample.select(*products.columns, *reviews.drop("sku").columns)
