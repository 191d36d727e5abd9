"""Running sums, lag and lead over window partitions too large for a single task.

Each key's rows are split into contiguous ranges by a ``block`` column, which must be non-decreasing
in the sort order. Use ``assign_range_blocks`` if the data has no suitable column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from shelftalk.operators.joins import union_batches
from shelftalk.sources.scratch import materialize

NamedColumns = Mapping[str, Column] | None

_BEFORE, _INSIDE, _AFTER = -1, 0, 1


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order`` and add the partition ID as ``block``.

    A block is at most one partition in size, regardless of key skew. The result is materialized to
    pin the range boundaries, which Spark estimates by sampling.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(partitioned.withColumn("block", spark_partition_id()))


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: NamedColumns = None,
    previous: NamedColumns = None,
    following: NamedColumns = None,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` and ascending by ``order``, computed per block.

    ``sums`` are running sums including the current row. ``previous`` and ``following`` are lag and
    lead values, null at the window boundaries. Each maps an output column name to its expression.

    The first window runs over one summary row per block. Its results become boundary rows around
    each block, which a second window reads. A task therefore holds one block or one key's summaries
    but never all rows of a key. ``df`` is scanned twice.
    """
    sums, previous, following = sums or {}, previous or {}, following or {}
    df = df.withColumns({**sums, **previous, **following})

    sort_key = struct(*order)
    summaries = df.groupBy(*keys, "block").agg(
        *(F.sum(name).alias(name) for name in sums),
        *(max_by(name, sort_key).alias(name) for name in previous),
        *(min_by(name, sort_key).alias(name) for name in following),
    )
    summary_window = Window.partitionBy(*keys).orderBy("block")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary_rows = summaries.withColumns(
        {name: F.sum(name).over(preceding_window) for name in sums}
        | {name: lag(name).over(summary_window) for name in previous}
        | {name: lead(name).over(summary_window) for name in following}
    )
    sides = [_BEFORE, _AFTER] if following else [_BEFORE]
    padded = union_batches(
        df.withColumn("_side", lit(_INSIDE)),
        boundary_rows.withColumn("_side", explode(lit(sides))),
    )

    block_window = Window.partitionBy(*keys, "block").orderBy("_side", *order)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = padded.withColumns(
        {name: F.sum(name).over(running_window) for name in sums}
        | {name: lag(name).over(block_window) for name in previous}
        | {name: lead(name).over(block_window) for name in following}
    )
    return windowed.filter(col("_side") == _INSIDE).drop("_side")


def position_in_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each key."""
    blocks = assign_range_blocks(df, keys, order)
    return with_window_columns(blocks, keys, order, sums={"position": lit(1)}).drop(
        "block"
    )
