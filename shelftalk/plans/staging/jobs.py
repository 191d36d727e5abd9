"""Profile, clean and publish reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, lit

from shelftalk.functions.text import text_preview
from shelftalk.operators import cleaning, profiling, quality
from shelftalk.operators.joins import union_batches
from shelftalk.operators.profiling import observe_metrics
from shelftalk.operators.ranking import head_rows
from shelftalk.plans import inputs
from shelftalk.plans.inputs import (
    load_catalog,
    load_clean,
    load_product_reviews,
    load_raw,
)
from shelftalk.schemas import PRODUCTS_RAW, REVIEWS_CLEAN, REVIEWS_RAW
from shelftalk.sources.csv_files import read_csv, unpack_csv_files
from shelftalk.sources.filesystem import write_text_file
from shelftalk.sources.output import Output
from shelftalk.sources.scratch import materialize
from shelftalk.sources.tables import fingerprint_tables, read_table

COMMENT_PREVIEW_LENGTH = 150


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the clean, deduplicated review table from the raw reviews and products."""
    return publish_folder(data_dir, Output(spark, output_dir, "clean_reviews"))


def clean_csv_folders(
    spark: SparkSession,
    reviews_dir: str,
    products_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Profile directories of raw review and product CSVs and publish the clean review table."""
    output = Output(spark, output_dir, "clean_csv_folders")
    reviews = materialize(read_csv(spark, reviews_dir, REVIEWS_RAW).drop("malformed"))
    products = materialize(
        read_csv(spark, products_dir, PRODUCTS_RAW).drop("malformed")
    )
    output.report_table("input_profile", _profile_raw_tables(reviews, products))
    _report_frequencies(reviews, products, output)
    return publish_clean(reviews, products, output)


def clean_reviews_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and clean the raw CSV export stored in the ``csv_files`` table."""
    csv_dirs = [
        unpack_csv_files(spark, data_dir, dataset)
        for dataset in ("reviews", "products")
    ]
    return clean_csv_folders(spark, *csv_dirs, output_dir)


def profile_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute null counts for all raw columns and summary statistics for the numeric ones.

    Category path and rating frequencies are written as reports.
    """
    reviews, products = load_raw(spark, data_dir)
    _report_frequencies(reviews, products, Output(spark, output_dir, "profile_inputs"))
    return _profile_raw_tables(reviews, products)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw products per full category path, most frequent first."""
    products = read_table(spark, data_dir, "products_raw")
    return profiling.ranked_frequencies(products, "category_path", "products")


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews per rating value, most frequent first."""
    reviews = read_table(spark, data_dir, "reviews_raw")
    return profiling.ranked_frequencies(reviews, "review_rating", "reviews")


def unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw products into a catalog with one row per valid SKU."""
    return load_catalog(spark, data_dir)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows produced by the review-product join and those removed by deduplication."""
    return quality.audit_duplicates(*load_raw(spark, data_dir))


def clean_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that remain in each column of the clean review table."""
    return profiling.profile_columns(load_clean(spark, data_dir))


def product_review_preview(
    spark: SparkSession, data_dir: str, *, sku: str, reviews: int = 10
) -> DataFrame:
    """Preview the latest clean reviews for one product."""
    clean = load_product_reviews(spark, data_dir, sku)
    newest_first = [desc_nulls_last("submission_time"), asc_nulls_last("review_id")]
    preview = text_preview(col("review_comment"), COMMENT_PREVIEW_LENGTH, "...")
    return head_rows(clean, newest_first, reviews).select(
        "position",
        "review_id",
        "submission_time",
        "reviewer_name",
        "review_rating",
        "review_title",
        preview.alias("comment_preview"),
    )


def publish_folder(data_dir: str, output: Output) -> DataFrame:
    """Publish the clean review table from the raw tables in ``data_dir``.

    If the output directory contains raw tables, also write a fingerprint of the source files.
    """
    spark = output.spark
    output_has_raw = inputs.has_raw_tables(spark, output.folder)
    fingerprint = (
        fingerprint_tables(spark, data_dir, inputs.RAW_TABLES)
        if output_has_raw
        else None
    )
    published = publish_clean(*load_raw(spark, data_dir), output)
    if fingerprint:
        write_text_file(spark, inputs.get_fingerprint_path(output.folder), fingerprint)
    return published


def publish_clean(reviews: DataFrame, products: DataFrame, output: Output) -> DataFrame:
    """Write ``reviews_clean`` as Parquet, export that to CSV, and report duplicates and nulls."""
    clean, observation = observe_metrics(
        cleaning.clean_reviews(reviews, products),
        kept_rows=count("*"),
        **profiling.null_counts(REVIEWS_CLEAN.names),
    )
    written = output.parquet("reviews_clean", clean)
    output.csv("reviews_clean", written)

    null_counts = dict(observation.get)
    row_counts = quality.compute_join_counts(reviews, products).first().asDict()
    row_counts["kept_rows"] = null_counts.pop("kept_rows")
    row_counts["removed_rows"] = row_counts["joined_rows"] - row_counts["kept_rows"]
    output.report("deduplication", row_counts)
    output.report("nulls_after_filling", null_counts)
    return written


def _profile_raw_tables(reviews: DataFrame, products: DataFrame) -> DataFrame:
    profiles = {
        "reviews_raw": profiling.profile_columns(reviews, ["review_rating"]),
        "products_raw": profiling.profile_columns(
            products, list(cleaning.PRODUCT_MEASURES)
        ),
    }
    return union_batches(
        *(
            df.select(lit(name).alias("table_name"), "*")
            for name, df in profiles.items()
        )
    )


def _report_frequencies(
    reviews: DataFrame, products: DataFrame, output: Output
) -> None:
    categories = profiling.sorted_frequencies(products, "category_path", "products")
    ratings = profiling.sorted_frequencies(reviews, "review_rating", "reviews")
    output.report_table("category_counts", categories)
    output.report_table("rating_counts", ratings)
