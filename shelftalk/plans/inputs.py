"""Input loaders shared across jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from shelftalk.operators import cards, catalog, cleaning, forum
from shelftalk.operators.card_markup import CardMarkup
from shelftalk.operators.joins import lookup_join
from shelftalk.schemas import COMMUNITIES, TEXT, THREAD_ENTRY, TIME, struct
from shelftalk.sources.filesystem import exists, read_text_file
from shelftalk.sources.scratch import materialize
from shelftalk.sources.tables import (
    fingerprint_tables,
    read_table,
    repartition_small_scan,
    table_path,
)

log = logging.getLogger(__name__)

RAW_TABLES = ("reviews_raw", "products_raw")


def has_raw_tables(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` contains the raw tables needed to build the clean reviews."""
    return all(exists(spark, table_path(data_dir, name)) for name in RAW_TABLES)


def get_fingerprint_path(data_dir: str) -> str:
    """Return the path of the file holding the fingerprint of the clean table's raw inputs."""
    return f"{table_path(data_dir, 'reviews_clean')}/_MADE_FROM"


def _is_published(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the clean table exists and is up to date with the raw tables, if present."""
    if not exists(spark, f"{table_path(data_dir, 'reviews_clean')}/_SUCCESS"):
        return False
    if not has_raw_tables(spark, data_dir):
        return True
    is_current = read_text_file(
        spark, get_fingerprint_path(data_dir)
    ) == fingerprint_tables(spark, data_dir, RAW_TABLES)
    if not is_current:
        log.warning(
            "the clean table in %s is out of date; using the raw tables", data_dir
        )
    return is_current


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published clean reviews if up to date, otherwise derive them from the raw tables.

    Publishing the table once avoids shuffling all review text in every downstream job.
    """
    if _is_published(spark, data_dir):
        return read_table(spark, data_dir, "reviews_clean")
    return cleaning.clean_reviews(*load_raw(spark, data_dir))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews like ``load_clean``, skipping the join for jobs that need no product details."""
    if _is_published(spark, data_dir):
        return read_table(spark, data_dir, "reviews_clean")
    raw = read_table(spark, data_dir, "reviews_raw")
    return cleaning.standardize_reviews(cleaning.deduplicate_reviews(raw))


def load_product_reviews(spark: SparkSession, data_dir: str, sku: str) -> DataFrame:
    """Load reviews like ``load_reviews``, filtered to one SKU.

    Only review IDs seen under the SKU are deduplicated. The retained record may belong to another
    SKU, so the filter is applied again afterwards.
    """
    matches_sku = col("product_sku") == sku
    if _is_published(spark, data_dir):
        return read_table(spark, data_dir, "reviews_clean").filter(matches_sku)
    raw = read_table(spark, data_dir, "reviews_raw")
    review_ids = materialize(raw.filter(matches_sku).select("review_id").distinct())
    candidates = lookup_join(raw, review_ids, ["review_id"], "left_semi")
    return cleaning.standardize_reviews(
        cleaning.deduplicate_reviews(candidates)
    ).filter(matches_sku)


def load_raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw review and raw product tables."""
    return read_table(spark, data_dir, "reviews_raw"), read_table(
        spark, data_dir, "products_raw"
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw products, deduplicated to one row per valid SKU."""
    return catalog.deduplicate_products(read_table(spark, data_dir, "products_raw"))


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest snapshot of each forum post."""
    return forum.get_latest_posts(read_table(spark, data_dir, "posts_landed"))


def load_threads(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Load thread snapshots, reading only ``kind``, ``tree_path`` and the given entry fields.

    Spark cannot prune nested fields accessed in lambdas, so an explicit read schema is used.
    """
    entry_schema = StructType(
        [THREAD_ENTRY[name] for name in ("kind", "tree_path", *fields)]
    )
    schema = struct(
        submission_id=TEXT, comments=ArrayType(entry_schema), fetched_at=TIME
    )
    return spark.read.schema(schema).parquet(table_path(data_dir, "threads"))


def load_communities(
    spark: SparkSession, data_dir: str, names: list[str] | None
) -> DataFrame:
    """Return the named communities, or the ``communities`` table if ``names`` is None."""
    if names is None:
        return read_table(spark, data_dir, "communities")
    return spark.createDataFrame([(name,) for name in sorted(set(names))], COMMUNITIES)


def load_listing(
    spark: SparkSession,
    data_dir: str,
    listing: str,
    limit: int,
    names: list[str] | None = None,
) -> DataFrame:
    """Load the first ``limit`` raw posts from each community's 'top', 'new' or 'hot' listing."""
    snapshots = read_table(spark, data_dir, "posts_landed")
    return forum.list_posts(
        snapshots, load_communities(spark, data_dir, names), listing, limit
    )


def load_pages(
    spark: SparkSession, data_dir: str, markup: CardMarkup = CardMarkup()
) -> DataFrame:
    """Load the landed HTML pages and parse their product containers."""
    return cards.parse_pages(
        repartition_small_scan(read_table(spark, data_dir, "html_pages"), "page_id"),
        markup,
    )
