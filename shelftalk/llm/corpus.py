"""Corpus table readers and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from shelftalk.sources.tables import table_path

# Only ASCII whitespace is treated as a word delimiter.
ASCII_WHITESPACE = " \t\n\v\f\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sentinel that replaces a null doc_id in ID comparisons.
MAX_DOC_ID = 2**63 - 1

ROW_KEY = ("id", "version")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``source`` and any other columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: a ``quality`` of 1 (good) or 0 (bad) per labelled ``doc_id``."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text"), lit(""))


def sortable_doc_id() -> Column:
    """Return ``doc_id`` as a long, replacing null with ``MAX_DOC_ID``."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns that join results to documents, even with duplicate IDs."""
    return [sortable_doc_id().alias("id"), xxhash64(text_or_empty()).alias("version")]


def nest_input_columns(documents: DataFrame, *temp_cols: Column) -> DataFrame:
    """Add temporary columns, nesting the input in a ``row`` struct to avoid name collisions."""
    return documents.select(struct("*").alias("row"), *temp_cols)


def restore_input_columns(nested_df: DataFrame, /, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``nest_input_columns``, adding or replacing result columns."""
    row = col("row")
    for name, result_col in result_cols.items():
        row = row.withField(name, result_col)
    return nested_df.select(row.alias("row")).select("row.*")
