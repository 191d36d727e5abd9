"""Top-N selection, deduplication and row numbering without shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from shelftalk.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_SLICES_MERGED = 32

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def ascending(*columns: str) -> list[Column]:
    """Return an ascending sort order: strings by code point, with NaN and then null last."""
    return [asc_nulls_last(name) for name in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_col``.

    For small ``n``, Spark applies the window group limit before the shuffle, so a hot key shuffles
    at most ``n`` rows per task. At or above the optimizer's threshold, keys are salted and the top
    rows of each salt bucket are merged into progressively fewer buckets.
    """
    conf = df.sparkSession.conf
    has_limit_pushdown = n < int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    num_buckets = (
        1 if has_limit_pushdown else int(conf.get("spark.sql.shuffle.partitions"))
    )
    while num_buckets > 1:
        salted = df.withColumn("_slice", pmod(xxhash64(*df.columns), num_buckets))
        df = _filter_by_row_number(salted, [*keys, "_slice"], order, n, rank_col).drop(
            "_slice", rank_col
        )
        num_buckets //= _SLICES_MERGED
    return _filter_by_row_number(df, keys, order, n, rank_col)


def _filter_by_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in sort order. Null keys form one group.

    By default rows are sorted by all non-key columns, so the result is deterministic regardless of
    input partitioning.
    """
    order = order or ascending(*(name for name in df.columns if name not in keys))
    if not order:
        return df.distinct()
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def head_rows(
    df: DataFrame, order: SortOrder, n: int, rank_col: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. The single-task window sees only those rows."""
    top_rows = df.orderBy(*order).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def number_rows(
    df: DataFrame, order: SortOrder, rank_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition.

    Rows are range-sorted and materialized with their partition ID and index within the partition.
    The row number is that index plus an offset computed from the sizes of preceding partitions.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn(rank_col, monotonically_increasing_id())
    )
    partition_id = shiftright(rank_col, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_index = col(rank_col).bitwiseAND(2**_ROW_BITS - 1)
    return indexed.withColumn(
        rank_col, get(lit(list(offsets)), partition_id) + row_index
    )
