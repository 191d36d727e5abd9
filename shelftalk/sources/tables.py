"""Read named tables from a data directory. Each is a ``<name>.parquet`` file or directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from shelftalk.schemas import TABLES
from shelftalk.sources.filesystem import is_file


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's existing and new files as a stream with its declared schema."""
    path = table_path(data_dir, table_name)
    if is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = path.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores by a unique key, before expensive per-row work.

    A small table may have a single Parquet row group and so run as one task. A scan with more
    splits than the cluster has cores is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, key)
    )


def fingerprint_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> str:
    """Return a fingerprint that changes when any table file is added, removed or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table_path(data_dir, name) for name in table_names])
    metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(concat_ws(":", count("*"), metadata_hash)).first()[0]
