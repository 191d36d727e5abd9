"""Partition sizing for text processing, so task count rather than task size grows with the data."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from shelftalk.session import SHUFFLE_PARTITIONS, configured, get_fixed_partition_count

# Tokenized text takes about ten times its raw size in a sort or a hash table.
TEXT_BYTES_PER_TASK = 2**24

# Approximate compression ratio of text in Parquet.
_COMPRESSION_RATIO = 4


def size_partitions_for_text(rows: DataFrame, text: Column) -> AbstractContextManager:
    """Return a context manager sizing partitions and row groups for the ``text`` in stored rows.

    Spark caps an aggregation at the session's shuffle partition count and reads each Parquet row
    group in one task. Neither accounts for how much rows expand during tokenization.
    """
    spark = rows.sparkSession
    text_bytes = rows.agg(F.sum(octet_length(text))).first()[0] or 0
    settings = {
        SHUFFLE_PARTITIONS: max(
            get_fixed_partition_count(spark), text_bytes // TEXT_BYTES_PER_TASK + 1
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TEXT_BYTES_PER_TASK // 2,
        "spark.sql.files.maxPartitionBytes": TEXT_BYTES_PER_TASK // _COMPRESSION_RATIO,
        "parquet.block.size": TEXT_BYTES_PER_TASK // _COMPRESSION_RATIO,
    }
    return configured(spark, {name: str(value) for name, value in settings.items()})
