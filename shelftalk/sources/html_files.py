"""Reader for saved HTML pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, xxhash64


def read_html_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory recursively into the ``html_pages`` schema, one row per file.

    The file path becomes ``url``, its hash ``page_id``, and the modification time ``fetched_at``.
    Invalid UTF-8 bytes become replacement characters.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        xxhash64("path").alias("page_id"),
        col("path").alias("url"),
        make_valid_utf8(col("content").cast("string")).alias("html"),
        col("modificationTime").alias("fetched_at"),
    )
