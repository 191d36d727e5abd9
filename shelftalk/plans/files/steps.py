"""Individual full-table read and write steps. Write steps return the data they wrote."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.operators import joins
from shelftalk.plans.files.jobs import export_and_read, scan_product_csv
from shelftalk.plans.inputs import load_catalog, load_clean
from shelftalk.schemas import PRODUCTS_RAW, REVIEWS_CLEAN, REVIEWS_RAW
from shelftalk.sources import csv_files
from shelftalk.sources.output import Output
from shelftalk.sources.tables import read_table


def scan_csv_infer(
    spark: SparkSession, data_dir: str, *, dataset: str = "products"
) -> DataFrame:
    """Load a dataset's CSV files using their headers and Spark's schema inference."""
    return csv_files.read_csv_inferred(
        spark, csv_files.unpack_csv_files(spark, data_dir, dataset)
    )


def scan_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the review CSV files into raw string fields, for debugging malformed records."""
    csv_dir = csv_files.unpack_csv_files(spark, data_dir, "reviews")
    return csv_files.read_csv_fields(spark, csv_dir, REVIEWS_RAW.names)


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw product table with the product CSV export, keeping duplicates."""
    products = read_table(spark, data_dir, "products_raw")
    return joins.union_batches(products, scan_product_csv(spark, data_dir))


def sink_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw products as CSV."""
    output = Output(spark, output_dir, "sink_raw_csv")
    output.csv("products_raw", read_table(spark, data_dir, "products_raw"))
    return csv_files.read_exported_csv(
        spark, output.path("products_raw.csv"), PRODUCTS_RAW
    )


def sink_if_nonempty(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the product catalog as CSV. If it is empty, preserve the previous export."""
    output = Output(spark, output_dir, "sink_if_nonempty")
    return export_and_read(load_catalog(spark, data_dir), "catalog", output)


def sink_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean reviews as Parquet partitioned by year."""
    output = Output(spark, output_dir, "sink_parquet")
    return output.parquet(
        "reviews_by_year", load_clean(spark, data_dir), ["review_year"]
    )


def sink_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean reviews as CSV."""
    output = Output(spark, output_dir, "sink_csv")
    output.csv("reviews_clean", load_clean(spark, data_dir))
    return csv_files.read_exported_csv(
        spark, output.path("reviews_clean.csv"), REVIEWS_CLEAN
    )
