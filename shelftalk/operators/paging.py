"""Error classification and pagination checks for landed API responses.

A listing is one ``request_key`` of a source, 'products' or 'reviews'. Its pages land out of order
and may be retried, so sequential pagination rules are expressed as set-based operations.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    try_variant_get,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType

from shelftalk.functions.payloads import (
    parse_wrapped_json,
    unwrap_json_value,
    number_or_default,
)
from shelftalk.operators.columns import with_column_once
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordered import with_window_columns
from shelftalk.operators.ranking import first_per_key
from shelftalk.schemas import PRODUCT_ITEM, REVIEW_ITEM
from shelftalk.session import configured

# The source name is also the key of the item array in its response bodies.
ITEM_SCHEMAS = {"products": PRODUCT_ITEM, "reviews": REVIEW_ITEM}

ERROR_CLASSES = (
    "connection",
    "timeout",
    "request",
    "http",
    "bad_json",
    "missing_items",
)

LISTING_KEYS = ("source", "request_key")
PAGE_COLUMNS = (*LISTING_KEYS, "page", "response_id", "total", "total_pages", "items")

_PAGES_PER_BLOCK = 256


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that allows duplicate JSON keys while decoding responses.

    The last value of a duplicate key is kept. Spark only supports this through a session config.
    """
    return configured(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def decode_responses(responses: DataFrame, source: str) -> DataFrame:
    """Parse each response body once and add its fields. Supports batch and streaming input.

    ``error_class`` is null on success. ``total`` and ``total_pages`` come from the body,
    ``entries`` holds its items cast to the source's schema, and ``items`` is the item count.
    Evaluate the result inside ``allow_duplicate_json_keys``, because Spark may read that config
    again during query optimization.
    """
    with allow_duplicate_json_keys(responses.sparkSession):
        parsed = with_column_once(
            responses, "_enclosed", parse_wrapped_json(col("body"))
        )
    document = col("_document")
    error = col("error")
    # Only the count is needed, and casting an object to boolean cheaply produces null.
    item_count = array_size(try_variant_get(document, f"$.{source}", "array<boolean>"))
    entries_type = ArrayType(ITEM_SCHEMAS[source]).simpleString()
    error_class = (
        when(error.isin("connection", "timeout"), error)
        .when(error.isNotNull(), "request")
        .when(col("status").between(400, 599), "http")
        .when(document.isNull(), "bad_json")
        .when(item_count.isNull(), "missing_items")
    )
    return parsed.withColumn("_document", unwrap_json_value(col("_enclosed"))).select(
        lit(source).alias("source"),
        *responses.columns,
        error_class.alias("error_class"),
        number_or_default(document, "total", "bigint", 0).alias("total"),
        number_or_default(document, "totalPages", "int", 1).alias("total_pages"),
        item_count.alias("items"),
        try_variant_get(document, f"$.{source}", entries_type).alias("entries"),
    )


def is_successful() -> Column:
    """Return a predicate that matches decoded responses with no error."""
    return col("error_class").isNull()


def get_failed_responses(decoded: DataFrame) -> DataFrame:
    """Return all failed responses with error class and full body, even if a retry succeeded."""
    return decoded.filter(~is_successful()).select(
        "source", "response_id", "request_key", "page", "status", "error_class", "body"
    )


def summarize_retries(decoded: DataFrame) -> DataFrame:
    """Summarize retry outcomes for pages whose first fetch failed, by source and initial error.

    A page is retried if it was fetched again, and recovered if any fetch succeeded. Recovery time
    runs from the first fetch to the first success. Timestamp ties are broken by response ID.
    """
    fetch = struct("fetched_at", "response_id", "error_class")
    pages = decoded.groupBy(*LISTING_KEYS, "page").agg(
        F.min(fetch).alias("first"),
        F.min(when(is_successful(), col("fetched_at"))).alias("good_at"),
        count("*").alias("fetches"),
    )
    retried_count = count_if(col("fetches") > 1)
    recovered_count = count("good_at")
    recovery_seconds = (unix_micros("good_at") - unix_micros("first.fetched_at")) / 1e6
    return (
        pages.withColumn("error_class", col("first.error_class"))
        .filter(~is_successful())
        .groupBy("source", "error_class")
        .agg(
            count("*").alias("failed_pages"),
            retried_count.alias("retried_pages"),
            recovered_count.alias("recovered_pages"),
            try_divide(recovered_count, retried_count).alias("recovery_rate"),
            avg(recovery_seconds).alias("avg_recovery_seconds"),
            F.max(recovery_seconds).alias("max_recovery_seconds"),
        )
    )


def get_latest_successful_pages(decoded: DataFrame) -> DataFrame:
    """Return the latest successful response for each listing and page number."""
    successful = decoded.filter(is_successful()).select(*PAGE_COLUMNS)
    return first_per_key(successful, [*LISTING_KEYS, "page"], [desc("response_id")])


def with_running_totals(pages: DataFrame, **sums: Column) -> DataFrame:
    """Add running sums over each listing's pages, including the current page."""
    blocks = pages.withColumn("block", floor(col("page") / _PAGES_PER_BLOCK))
    return with_window_columns(blocks, LISTING_KEYS, ["page"], sums=sums).drop("block")


def count_valid_pages(pages: DataFrame) -> DataFrame:
    """Count each listing's successful pages reachable by sequential pagination, as ``valid_pages``.

    Pagination starts at page 1 and continues while the page number is below that page's
    ``total_pages``. It stops at a page that reports being the last, or before the first gap.
    """
    page = col("page")
    is_present = col("step") == 0
    candidate_pages = (
        pages.filter(page >= 1)
        .withColumn("step", explode(lit([0, 1])))
        .groupBy(*LISTING_KEYS, (page.cast("long") + col("step")).alias("number"))
        .agg(
            bool_or(is_present).alias("there"),
            bool_or(is_present & (page >= col("total_pages"))).alias("last"),
        )
    )
    page_num = col("number")
    last_valid_page = F.min(
        when(col("last"), page_num).when(~col("there"), page_num - 1)
    )
    return candidate_pages.groupBy(*LISTING_KEYS).agg(
        when(F.min(page_num) == 1, last_valid_page).otherwise(0).alias("valid_pages")
    )


def flag_valid_pages(pages: DataFrame) -> DataFrame:
    """Flag successful pages as ``valid`` if they are reachable from page 1 without gaps."""
    joined = lookup_join(pages, count_valid_pages(pages), LISTING_KEYS)
    is_valid = col("page").between(1, coalesce("valid_pages", lit(0)))
    return joined.withColumn("valid", is_valid).drop("valid_pages")


def valid_pages(decoded: DataFrame) -> DataFrame:
    """Return the pages reachable by sequential pagination."""
    return (
        flag_valid_pages(get_latest_successful_pages(decoded))
        .filter("valid")
        .drop("valid")
    )


def compute_listing_progress(pages: DataFrame) -> DataFrame:
    """Compute valid and unreachable page counts, item counts and completion status per listing."""
    is_valid, page = col("valid"), col("page")
    return (
        flag_valid_pages(pages)
        .groupBy(*LISTING_KEYS)
        .agg(
            count_if(is_valid).alias("valid_pages"),
            F.sum(when(is_valid, col("items")).otherwise(0)).alias("collected"),
            coalesce(max_by("total", when(is_valid, page)), lit(0)).alias("declared"),
            count_if(~is_valid).alias("stranded_pages"),
            bool_or(is_valid & (page >= col("total_pages"))).alias("finished"),
        )
    )


def with_progress(listings: DataFrame, pages: DataFrame) -> DataFrame:
    """Join ``compute_listing_progress`` to distinct listings, which may have no successful page."""
    progress = listings.join(
        compute_listing_progress(pages), list(LISTING_KEYS), "left"
    )
    count_cols = ["valid_pages", "collected", "declared", "stranded_pages"]
    return progress.fillna(0, count_cols).fillna(False, ["finished"])


def explode_response_items(
    decoded: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode decoded responses to one row per ``item``, with its 1-based position in ``pos``."""
    exploded = posexplode("entries").alias("pos", "item")
    items = decoded.select(*LISTING_KEYS, "page", "response_id", *extra_cols, exploded)
    return items.withColumn("pos", col("pos") + 1)


def get_page_items(
    decoded: DataFrame, pages: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the items on the given pages of one source, with ``extra_cols`` from ``pages``."""
    return explode_response_items(
        decoded.join(pages.select("response_id", *extra_cols), "response_id"),
        extra_cols,
    )


def filter_pages_under_cap(pages: DataFrame, cap: int) -> DataFrame:
    """Keep pages preceded by fewer than ``cap`` items in their listing.

    The cap is checked at page boundaries, so a listing may exceed it by part of a page.
    """
    with_totals = with_running_totals(pages, items_before=col("items"))
    with_offsets = with_totals.withColumn(
        "items_before", col("items_before") - col("items")
    )
    return with_offsets.filter(col("items_before") < cap)


def compute_ingest_coverage(decoded: DataFrame) -> DataFrame:
    """Compare each listing's collected items with the total declared by its last valid page."""
    response_counts = decoded.groupBy(*LISTING_KEYS).agg(
        count("*").alias("responses"), count("error_class").alias("failed")
    )
    coverage = when(col("declared") > 0, col("collected") / col("declared"))
    progress = with_progress(response_counts, get_latest_successful_pages(decoded))
    return progress.drop("stranded_pages", "finished").withColumn("coverage", coverage)


def resume_plan(listings: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return the next page to fetch for each unfinished listing and the reason it is missing."""
    unfinished = (
        with_progress(listings, get_latest_successful_pages(decoded))
        .filter(~col("finished"))
        .select(*LISTING_KEYS, (col("valid_pages") + 1).cast("int").alias("next_page"))
    )
    failed_attempts = (
        decoded.filter(~is_successful())
        .groupBy(*LISTING_KEYS, col("page").alias("next_page"))
        .agg(
            count("*").alias("attempts"),
            max_by("error_class", "response_id").alias("reason"),
        )
    )
    plan = unfinished.join(failed_attempts, [*LISTING_KEYS, "next_page"], "left")
    return plan.fillna({"attempts": 0, "reason": "not_landed"})
