"""Load, validate and export raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelftalk.operators import forum, profiling
from shelftalk.operators.joins import union_batches
from shelftalk.plans.crawl.jobs import scan_review_pages
from shelftalk.schemas import POSTS_LANDED, PRODUCTS_RAW, REVIEWS_RAW
from shelftalk.sources.csv_files import (
    DATASETS,
    read_csv,
    read_csv_fields,
    read_exported_csv,
    unpack_csv_files,
)
from shelftalk.sources.json_lines import read_json_lines, write_json_lines
from shelftalk.sources.output import Output
from shelftalk.sources.tables import read_table


def scan_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review CSV files into typed rows, flagging malformed records."""
    return read_csv(spark, unpack_csv_files(spark, data_dir, "reviews"), REVIEWS_RAW)


def scan_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw product CSV files into typed rows, preserving inch marks and commas in names."""
    csv_dir = unpack_csv_files(spark, data_dir, "products")
    return read_csv(spark, csv_dir, PRODUCTS_RAW).drop("malformed")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all raw CSV files and flag drift from the declared schema."""
    inferred = []
    for dataset, schema in DATASETS.items():
        fields = read_csv_fields(
            spark, unpack_csv_files(spark, data_dir, dataset), schema.names
        )
        types = profiling.infer_types(fields, schema)
        inferred.append(types.select(lit(dataset).alias("dataset"), "*"))
    return union_batches(*inferred)


def export_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw reviews as CSV and read the exported files back."""
    output = Output(spark, output_dir, "export_raw_csv")
    return export_and_read(
        read_table(spark, data_dir, "reviews_raw"), "reviews_raw", output
    )


def union_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw reviews from the table, CSV export and API pages, tagged by origin."""
    batches = {
        "table": read_table(spark, data_dir, "reviews_raw"),
        "csv": scan_review_csv(spark, data_dir),
        "api": scan_review_pages(spark, data_dir).select(
            *REVIEWS_RAW.names, "request_key"
        ),
    }
    return union_batches(
        *(df.select(lit(origin).alias("origin"), "*") for origin, df in batches.items())
    )


def scan_post_files(spark: SparkSession, posts_dir: str) -> DataFrame:
    """Load a directory of JSON Lines post snapshots into the post schema."""
    snapshots = read_json_lines(spark, posts_dir, POSTS_LANDED)
    return forum.project_posts(snapshots, ["hot_rank", "fetched_at"])


def scan_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all post snapshots as JSON Lines and load those files into the post schema."""
    posts_dir = Output(spark, output_dir, "scan_posts").path("posts_landed.json")
    write_json_lines(read_table(spark, data_dir, "posts_landed"), posts_dir)
    return scan_post_files(spark, posts_dir)


def export_and_read(df: DataFrame, name: str, output: Output) -> DataFrame:
    """Export ``df`` as CSV and read it back. Empty input does not overwrite a previous export."""
    if not output.csv_if_nonempty(name, df):
        return df
    return read_exported_csv(output.spark, output.path(f"{name}.csv"), df.schema)
