"""Extract raw tables from landed API responses and report ingestion progress per listing."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelftalk.operators import extraction, paging
from shelftalk.operators.extraction import ITEM_POSITION_COLUMNS
from shelftalk.operators.joins import union_batches
from shelftalk.plans.crawl import landed
from shelftalk.plans.crawl.extractor import Extractor, quarantine
from shelftalk.plans.staging.jobs import publish_folder
from shelftalk.schemas import PRODUCTS_RAW, REVIEWS_RAW
from shelftalk.sources.filesystem import read_text_file, write_text_file
from shelftalk.sources.output import Output
from shelftalk.sources.scratch import materialize
from shelftalk.sources.tables import fingerprint_tables, read_table

log = logging.getLogger(__name__)

PRODUCT_CAP = 1000


def extract_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    category_ids: list[str] | None = None,
    product_cap: int | None = None,
) -> DataFrame:
    """Extract reviewed products in the target categories and write them to CSV.

    ``category_ids`` defaults to the IDs in the ``categories`` table. If ``product_cap`` is set,
    each listing is truncated after the page that reaches the cap. If no products are found, the
    previous export is not overwritten.
    """
    output = Output(spark, output_dir, "extract_products")
    return Extractor(data_dir, output, category_ids, product_cap).products()


def extract_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    category_ids: list[str] | None = None,
    product_cap: int | None = None,
) -> DataFrame:
    """Extract products and all their reviews, write both to CSV and return the reviews.

    A failed page truncates only that product's review listing.
    """
    output = Output(spark, output_dir, "extract_reviews")
    reviews, _ = Extractor(
        data_dir, output, category_ids, product_cap
    ).reviews_and_products()
    return reviews


def extract_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    category_ids: list[str] | None = None,
    product_cap: int | None = None,
) -> DataFrame:
    """Run the full extraction and return the products with their review counts."""
    output = Output(spark, output_dir, "extract_catalog")
    extractor = Extractor(data_dir, output, category_ids, product_cap)
    return extraction.count_reviews(*extractor.reviews_and_products())


def responses_to_clean_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    category_ids: list[str] | None = None,
    product_cap: int | None = None,
) -> DataFrame:
    """Extract products and reviews from landed responses, then publish the clean review table.

    When extraction completes, a marker file records a fingerprint of the input files and settings.
    Later runs skip to cleaning if the fingerprint matches, and otherwise rerun the extraction.
    """
    output = Output(spark, output_dir, "responses_to_clean_reviews")
    inputs = [
        *landed.RESPONSE_TABLES.values(),
        *(["categories"] if category_ids is None else []),
    ]
    fingerprint = json.dumps(
        [fingerprint_tables(spark, data_dir, inputs), category_ids, product_cap]
    )
    marker_path = output.path("_EXTRACTED")
    if read_text_file(spark, marker_path) == fingerprint:
        log.info("the extract in %s is complete and up to date", output.folder)
    else:
        write_text_file(spark, marker_path, "")
        Extractor(
            data_dir, output, category_ids, product_cap, staged=True
        ).reviews_and_products()
        write_text_file(spark, marker_path, fingerprint)
    return publish_folder(output.folder, output)


def category_sample(
    spark: SparkSession, data_dir: str, *, products: int = 2, reviews: int = 2
) -> DataFrame:
    """Sample each category's first reviewed products and their first reviews to spot-check a crawl.

    Only the review listings of the sampled products are read.
    """
    categories = read_table(spark, data_dir, "categories")
    _, items = landed.load_target_products(spark, data_dir, category_ids=None)
    sampled = materialize(extraction.sample_products(categories, items, products))
    listings = sampled.select(col("sku").alias("request_key"))
    responses = landed.store(landed.decode(spark, data_dir, "reviews", listings))
    return extraction.build_category_sample(
        categories, sampled, landed.get_valid_items(responses), reviews
    )


def scan_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all product listings to one row per product with its page and position."""
    products = extraction.project_products(
        landed.load_items(spark, data_dir, "products")
    )
    return products.select(*ITEM_POSITION_COLUMNS, "response_id", *PRODUCTS_RAW.names)


def scan_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all review listings to one row per review with its page and position."""
    reviews = extraction.project_reviews(landed.load_items(spark, data_dir, "reviews"))
    return reviews.select(*ITEM_POSITION_COLUMNS, *REVIEWS_RAW.names, "display_name")


def cap_by_page(
    spark: SparkSession, data_dir: str, *, product_cap: int = PRODUCT_CAP
) -> DataFrame:
    """Return each listing's products up to and including the page that reaches the cap."""
    decoded = landed.load_decoded(spark, data_dir, "products")
    pages = paging.filter_pages_under_cap(
        materialize(paging.valid_pages(decoded)), product_cap
    )
    items = paging.get_page_items(decoded, pages, ["items_before"])
    return items.select(*ITEM_POSITION_COLUMNS, "item.sku", "item.name", "items_before")


def response_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every failed API response and quarantine it with its body."""
    output = Output(spark, output_dir, "response_errors")
    with paging.allow_duplicate_json_keys(spark):
        return quarantine(landed.decode_all(spark, data_dir), "responses", output)


def crawl_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which error classes recover on retry, and how quickly, to help tune the fetcher."""
    return paging.summarize_retries(landed.load_response_summaries(spark, data_dir))


def valid_page_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages reachable by sequential pagination, with running item totals."""
    pages = materialize(
        paging.valid_pages(landed.load_response_summaries(spark, data_dir))
    )
    return paging.with_running_totals(pages, running_items=col("items"))


def ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's ingested item count with the total reported by the API."""
    return paging.compute_ingest_coverage(
        landed.load_response_summaries(spark, data_dir)
    )


def listing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that returned duplicate items or whose total changed during pagination.

    Their items shifted between pages, so others may have been skipped even if every page landed.
    """
    drift_stats = (
        extraction.detect_listing_drift(
            landed.load_items(spark, data_dir, source, ["total"]), key
        )
        for source, key in {"products": "sku", "reviews": "id"}.items()
    )
    has_drift = (col("repeated_items") > 0) | (
        col("lowest_total") < col("highest_total")
    )
    return union_batches(*drift_stats).filter(has_drift)


def crawl_resume_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    category_ids: list[str] | None = None,
) -> DataFrame:
    """Write the fetcher's resume plan: the next page to request for each incomplete listing.

    Covers all product listings and the review listing of every product ingested so far.
    """
    products, items = landed.load_target_products(spark, data_dir, category_ids)
    with paging.allow_duplicate_json_keys(spark):
        reviews = materialize(
            landed.decode(spark, data_dir, "reviews").drop("body", "entries")
        )
    raw_products = landed.to_raw_products(items)
    listings = union_batches(
        products.select(*paging.LISTING_KEYS).distinct(),
        extraction.get_review_request_keys(raw_products).withColumn(
            "source", lit("reviews")
        ),
    )
    plan = paging.resume_plan(
        listings, reviews.unionByName(products.select(*reviews.columns))
    )
    return Output(spark, output_dir, "crawl_resume_plan").parquet("resume_plan", plan)
