"""Read and write CSV in one dialect: header row, UTF-8, doubled quotes, multiline quoted fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    rtrim,
    substr,
    when,
)
from pyspark.sql.types import StructType

from shelftalk.functions.numbers import parse_as_type
from shelftalk.operators.profiling import observe_metrics
from shelftalk.schemas import PRODUCTS_RAW, REVIEWS_RAW, TEXT, struct
from shelftalk.sources.json_lines import TIMESTAMP_OPTIONS
from shelftalk.sources.scratch import create_scratch_dir
from shelftalk.sources.tables import read_table

DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    **TIMESTAMP_OPTIONS,
}

# Without charToEscapeQuoteEscaping, the reader drops NUL characters from quoted fields.
_READ_OPTIONS = {**DIALECT, "multiLine": True, "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each), so cap the records per file.
MAX_RECORDS_PER_FILE = 100_000

# File schema for each dataset in the `csv_files` table.
DATASETS = {"products": PRODUCTS_RAW, "reviews": REVIEWS_RAW}

_CORRUPT_RECORD_COLUMN = "_ragged_record"

# Matches files that are safe to concatenate: unquoted header, closed quotes, LF-terminated records.
_WELL_FORMED_CSV_PATTERN = (
    r'\A([^"\r\n]++\n)(?:(?:(?:"[^"]*+")++|[^",\r\n]*+)[,\n])*+(?<=\n)\z'
)

# Matches files that end inside a quoted field.
_TRUNCATED_CSV_PATTERN = (
    r'\A(?:(?:(?:"[^"]*+")++|[^",\r\n][^,\r\n]*+)?+[,\r\n])*+(?:"[^"]*+")*+"[^"]*+\z'
)

# Up to this many well-formed files below this size are concatenated into one output file.
_FILES_PER_PACK, _SMALL_FILE_BYTES = 64, 2**20


def read_csv_fields(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read CSV files as string columns; ``ragged`` flags records with the wrong field count.

    Empty and missing fields are null and extra fields are ignored. Multiline CSV is not splittable,
    so a large export should be delivered as many files.
    """
    schema = struct(**dict.fromkeys([*columns, _CORRUPT_RECORD_COLUMN], TEXT))
    reader = spark.read.schema(schema).options(
        **_READ_OPTIONS,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        columnPruning=False,
    )
    return reader.csv(path).select(
        *columns, col(_CORRUPT_RECORD_COLUMN).isNotNull().alias("ragged")
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, without dropping any records.

    Values that cannot be parsed as their column's type become null. Those records, and records with
    the wrong field count, are flagged in an extra ``malformed`` column.
    """
    parsed_columns = {
        field.name: parse_as_type(col(field.name), field.dataType) for field in schema
    }
    is_malformed = col("ragged")
    for name, value in parsed_columns.items():
        if schema[name].dataType != TEXT:
            is_malformed |= col(name).isNotNull() & value.isNull()
    raw_df = read_csv_fields(spark, path, schema.names)
    return raw_df.withColumns({**parsed_columns, "malformed": is_malformed}).drop(
        "ragged"
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output, including NaN and timestamps; fail on malformed records."""
    return spark.read.schema(schema).options(**_READ_OPTIONS, mode="FAILFAST").csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with schema inference, which takes an extra pass over all the data."""
    return spark.read.options(**_READ_OPTIONS, inferSchema=True).csv(path)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a CSV directory or, with ``partition_by``, only the partitions that receive rows.

    Values round-trip, except that '' reads back as null. Each file holds at most
    ``MAX_RECORDS_PER_FILE`` records, or the session's limit if that is lower.
    """
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    max_records = (
        session_limit
        if 0 < session_limit < MAX_RECORDS_PER_FILE
        else MAX_RECORDS_PER_FILE
    )
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    writer.options(
        **_WRITE_OPTIONS,
        maxRecordsPerFile=max_records,
        partitionOverwriteMode="dynamic",
    ).csv(path)


def unpack_csv_files(spark: SparkSession, data_dir: str, dataset: str) -> str:
    """Extract a dataset from the ``csv_files`` table to a scratch directory as CSV with headers.

    Small files with adjacent ids are concatenated under their shared header. Malformed files are
    written separately, so an unclosed quote cannot consume the next file's records. Large files are
    not shuffled.
    """
    files_df = read_table(spark, data_dir, "csv_files").filter(
        col("dataset") == dataset
    )
    is_small = octet_length("content") < _SMALL_FILE_BYTES
    header = col("header")
    file_id = col("file_id")
    content = col("content")
    group_id = when(header == "", file_id).otherwise(
        file_id - pmod(file_id, _FILES_PER_PACK)
    )
    records = concat_ws("", collect_list(substr(content, length(header) + 1)))
    compacted_df = (
        files_df.filter(is_small)
        .withColumn("header", regexp_extract(content, _WELL_FORMED_CSV_PATTERN, 1))
        .groupBy(header, group_id)
        .agg(concat(header, records).alias("content"))
        .select(content, (header != "").alias("sound"))
    )
    contents_df = compacted_df.union(
        files_df.filter(~is_small).select(content, lit(False))
    )
    contents_df = contents_df.select(
        content,
        (~col("sound") & content.rlike(_TRUNCATED_CSV_PATTERN)).alias("cut_off"),
    )
    observed_df, observation = observe_metrics(contents_df, cut_off=count_if("cut_off"))
    scratch_dir = create_scratch_dir(spark)

    def write_files(df: DataFrame, line_sep: str) -> None:
        df.write.options(maxRecordsPerFile=1, lineSep=line_sep).mode("append").text(
            scratch_dir
        )

    # The text writer always appends a separator. Inside an open quote, a newline would become data.
    write_files(
        observed_df.filter(~col("cut_off")).select(rtrim(content, lit("\n"))), "\n"
    )
    if observation.get["cut_off"]:
        write_files(contents_df.filter("cut_off").select(content), '"')
    return scratch_dir
