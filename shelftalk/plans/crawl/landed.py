"""Load landed crawl responses, parsing each response body only once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelftalk.operators import extraction, paging
from shelftalk.operators.joins import build_key_filter, union_batches
from shelftalk.schemas import PRODUCTS_RAW
from shelftalk.sources.scratch import materialize, drop_scratch_tables
from shelftalk.sources.tables import read_table, repartition_small_scan

RESPONSE_TABLES = {"products": "product_responses", "reviews": "review_responses"}


def decode(
    spark: SparkSession, data_dir: str, source: str, listings: DataFrame | None = None
) -> DataFrame:
    """Decode one source's responses, optionally filtered to ``listings`` by ``request_key``."""
    responses = read_table(spark, data_dir, RESPONSE_TABLES[source])
    if listings is not None:
        return paging.decode_responses(build_key_filter(listings)(responses), source)
    return paging.decode_responses(
        repartition_small_scan(responses, "response_id"), source
    )


def decode_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and union the responses from both sources, dropping the ``entries`` column."""
    return union_batches(
        *(decode(spark, data_dir, s).drop("entries") for s in RESPONSE_TABLES)
    )


def store(
    decoded: DataFrame, wanted: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Materialize decoded responses, keeping ``body`` for failures and ``entries`` for successes.

    The optional ``wanted`` predicate filters the entries; ``items`` remains the unfiltered count.
    """
    entries = F.filter("entries", wanted) if wanted else col("entries")
    payload_columns = {
        "entries": when(paging.is_successful(), entries),
        "body": when(~paging.is_successful(), col("body")),
    }
    with paging.allow_duplicate_json_keys(decoded.sparkSession):
        return materialize(decoded.withColumns(payload_columns))


def load_response_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize one summary row per response, for jobs that need neither bodies nor items."""
    with paging.allow_duplicate_json_keys(spark):
        return materialize(decode_all(spark, data_dir).drop("body"))


def load_decoded(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Decode and materialize one source's responses without filtering their items."""
    return store(decode(spark, data_dir, source))


def get_valid_items(decoded: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return the items on valid pages of materialized responses, with ``extra`` page columns."""
    return paging.get_page_items(
        decoded.drop(*extra), paging.valid_pages(decoded), extra
    )


def load_items(
    spark: SparkSession, data_dir: str, source: str, extra: Sequence[str] = ()
) -> DataFrame:
    """Load all items on one source's valid pages. See ``get_valid_items``."""
    return get_valid_items(load_decoded(spark, data_dir, source), extra)


def load_target_products(
    spark: SparkSession, data_dir: str, category_ids: list[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Return materialized product responses and their valid, reviewed items in target categories.

    ``category_ids`` defaults to the IDs in ``categories``. Other items are filtered out before
    materialization; with too many IDs for a literal filter, categories are filtered afterwards.
    """
    ids = category_ids
    if ids is None:
        ids = extraction.collect_inline_category_ids(
            read_table(spark, data_dir, "categories")
        )

    def is_target_product(item: Column) -> Column:
        has_reviews = extraction.has_reviews(item)
        return (
            has_reviews
            if ids is None
            else extraction.in_categories(item, ids) & has_reviews
        )

    decoded = store(decode(spark, data_dir, "products"), is_target_product)
    items = get_valid_items(decoded)
    if ids is None:
        items = extraction.filter_categories(
            items, read_table(spark, data_dir, "categories")
        )
    return decoded, items


def to_raw_products(items: DataFrame, cap: int | None = None) -> DataFrame:
    """Convert items to raw products, truncating each listing after the page reaching ``cap``."""
    if cap is not None:
        items = extraction.cap_items(materialize(items), cap)
    return extraction.project_products(items).select(*PRODUCTS_RAW.names)


def load_extract(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Extract raw reviews and raw products from the crawl without exporting them."""
    product_responses, items = load_target_products(spark, data_dir, category_ids=None)
    products = materialize(to_raw_products(items))
    drop_scratch_tables(product_responses)
    return (
        extraction.extract_reviews(load_decoded(spark, data_dir, "reviews"), products),
        products,
    )
