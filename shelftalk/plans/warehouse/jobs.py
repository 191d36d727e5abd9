"""Upsert new crawls into warehouse tables and publish the tables that dashboards read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from shelftalk.analytics import categories, star_schema
from shelftalk.operators import catalog, cleaning, extraction, merging, paging
from shelftalk.operators.joins import lookup_join, union_batches
from shelftalk.operators.profiling import observe_metrics
from shelftalk.plans.crawl.jobs import scan_product_pages
from shelftalk.plans.crawl.landed import load_decoded, load_extract
from shelftalk.plans.inputs import load_catalog, load_clean
from shelftalk.schemas import INT, PRODUCTS_RAW, REVIEWS_CLEAN, TIME, extend_schema
from shelftalk.sources.output import Output
from shelftalk.sources.scratch import materialize
from shelftalk.sources.stored_table import StoredTable, hash_bucket

LISTING_STATUSES = ("listed", "withdrawn", "unchecked")


def upsert_clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the landed crawl into the clean review table, partitioned by year and month.

    The first run initializes the table from the raw tables. Reviews with a null id are dropped.
    Returns the merged table with each row's change type in ``change``.
    """
    output = Output(spark, output_dir, "upsert_clean_reviews")
    table = _load_or_init_reviews(data_dir, output)
    batch = cleaning.clean_reviews(*load_extract(spark, data_dir)).dropna(
        subset=["review_id"]
    )
    return _upsert_batch(batch, table, output).select(*REVIEWS_CLEAN.names, "change")


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 16,
) -> DataFrame:
    """Upsert the landed crawl into the product catalog and return it with each row's change type.

    The first run initializes the catalog from the raw products. The table is hash-partitioned by
    SKU into ``buckets`` partitions.
    """
    output = Output(spark, output_dir, "upsert_products")
    schema = extend_schema(PRODUCTS_RAW, bucket=INT)
    table = output.stored_table("products_current", schema, ["sku"], ["bucket"])
    bucket = hash_bucket("sku", buckets)
    if not table.exists():
        table.create(load_catalog(spark, data_dir).withColumn("bucket", bucket))
    batch = catalog.get_latest_products(scan_product_pages(spark, data_dir))
    previous_price = when(col("change").isin("kept", "unchanged"), col("regular_price"))
    previous_price = previous_price.otherwise(col("stored.regular_price"))
    merged = _upsert_batch(batch.withColumn("bucket", bucket), table, output)
    return merged.select(
        *PRODUCTS_RAW.names, "change", previous_price.alias("previous_price")
    )


def retire_withdrawn_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Move reviews that the retailer no longer lists from the clean review table to an archive.

    A review counts as withdrawn only if its product's listing was fully crawled and it appears in
    no listing. Returns the rows of both the table and the archive with their ``status``.
    """
    output = Output(spark, output_dir, "retire_withdrawn_reviews")
    table = _load_or_init_reviews(data_dir, output)
    schema = extend_schema(REVIEWS_CLEAN, withdrawn_at=TIME)
    archive = output.stored_table(
        "reviews_withdrawn", schema, table.keys, table.partition_by
    )

    decoded = load_decoded(spark, data_dir, "reviews")
    pages = materialize(paging.valid_pages(decoded))
    items = extraction.project_reviews(paging.get_page_items(decoded, pages))
    crawled_keys = materialize(
        items.select("request_key", "review_id").dropna().distinct()
    )
    complete_listings = extraction.find_complete_listings(decoded, pages, crawled_keys)
    complete_listings = complete_listings.toDF("product_sku", "withdrawn_at")
    listed = crawled_keys.select("review_id", lit("listed").alias("status")).distinct()

    candidates = lookup_join(table.read(), complete_listings, ["product_sku"], "inner")
    withdrawn = materialize(candidates.join(listed, "review_id", "left_anti"))
    # Write the archive first. Rows left in both tables by an interrupted run are re-evaluated.
    overlap_ids = (
        archive.read().select("review_id").join(table.read(), "review_id", "left_semi")
    )
    archive.merge(
        union_batches(withdrawn.select("review_id"), overlap_ids), lambda _: withdrawn
    )
    table.merge(withdrawn, lambda existing: existing.limit(0))
    for modified_table in (archive, table):
        modified_table.compact()

    retained = (
        table.read().join(listed, "review_id", "left").fillna("unchecked", ["status"])
    )
    combined = union_batches(
        retained, archive.read().withColumn("status", lit("withdrawn"))
    )
    counts = {status: count_if(col("status") == status) for status in LISTING_STATUSES}
    statuses, observation = observe_metrics(
        combined.select(
            "review_id", "product_sku", "review_rating", "status", "withdrawn_at"
        ),
        **counts,
    )
    written = output.parquet("review_statuses", statuses)
    output.report("statuses", observation.get)
    return written


def publish_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish review facts with product, reviewer and date dimensions, and return them joined.

    Raises ``ValueError`` if a dimension has duplicate keys or lacks a key that the facts reference.
    """
    output = Output(spark, output_dir, "publish_star_schema")
    clean = materialize(load_clean(spark, data_dir).drop(*cleaning.REVIEW_TEXT_COLUMNS))
    products = output.parquet("dim_product", star_schema.build_product_dimension(clean))
    reviewers = output.parquet(
        "dim_reviewer", star_schema.build_reviewer_dimension(clean)
    )
    dates = output.parquet("dim_date", star_schema.build_date_dimension(clean))
    facts = output.parquet(
        "fact_review", star_schema.build_review_facts(clean, products, reviewers)
    )

    dimensions = dict(zip(star_schema.FACT_KEYS, [products, reviewers, dates]))
    violations = star_schema.count_key_violations(facts, dimensions)
    output.report("key_checks", violations)
    if any(any(counts.values()) for counts in violations.values()):
        raise ValueError(
            f"the star schema in {output.folder} has faulty keys: {violations}"
        )

    joined = facts
    for key, dimension in dimensions.items():
        joined = lookup_join(joined, dimension, [key])
    attribute_columns = ["product_sku", "name", "main_category", "reviewer_name"]
    return joined.select(
        *facts.columns, *attribute_columns, "review_date", "review_quarter"
    )


def review_dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of review measures by main category, year and weekday."""
    cube = categories.build_dashboard_cube(load_clean(spark, data_dir))
    return Output(spark, output_dir, "review_dashboard_cube").parquet(
        "review_cube", cube
    )


def _load_or_init_reviews(data_dir: str, output: Output) -> StoredTable:
    """Return the stored clean review table, initializing it from raw data on the first run."""
    table = output.stored_table(
        "reviews_current",
        REVIEWS_CLEAN,
        ["review_id"],
        cleaning.MONTH_PARTITION_COLUMNS,
    )
    if not table.exists():
        table.create(load_clean(output.spark, data_dir).dropna(subset=["review_id"]))
    return table


def _upsert_batch(batch: DataFrame, table: StoredTable, output: Output) -> DataFrame:
    """Upsert the batch and return the table with added ``change`` and ``stored`` columns."""
    counts = {
        change: count_if(col("change") == change) for change in merging.CHANGE_TYPES
    }
    with merging.upserting(batch, table) as changes:
        changes, observation = observe_metrics(changes, **counts)
        changes = output.parquet("last_merge", changes)
        output.report("merge", observation.get)
    return (
        table.read().join(changes, list(table.keys), "left").fillna("kept", ["change"])
    )
