"""Joins and unions."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, explode, lit, pmod, sequence, xxhash64

TILE_ROWS = 256

# Maximum number of key values to inline in an IN filter.
MAX_INLINE_VALUES = 500


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    Null keys match each other; filter them out of ``lookup`` to prevent this.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if the join shares its partitioning with neither the
    aggregation that built ``lookup`` nor a downstream one. Null-safe equality shuffles on its own
    expressions, which keeps the join eligible for skew optimization in any plan.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps rows matching a row of ``keys`` on all its columns.

    If the first column has low cardinality, its values are inlined in an IN filter. Unlike a join,
    this can be pushed down to a Parquet scan to skip row groups and pages.
    """
    first_column = keys.columns[0]
    # Only run distinct() if the sample is inconclusive: it has duplicates and more rows may follow.
    sample = keys.select(first_column).take(MAX_INLINE_VALUES + 1)
    if len(set(sample)) <= MAX_INLINE_VALUES < len(sample):
        sample = keys.select(first_column).distinct().take(MAX_INLINE_VALUES + 1)
    values = [value for (value,) in dict.fromkeys(sample)]
    can_inline = len(values) <= MAX_INLINE_VALUES

    def filter_by_keys(rows: DataFrame) -> DataFrame:
        if can_inline:
            in_values = col(first_column).isin(
                [value for value in values if value is not None]
            )
            rows = rows.filter(
                in_values | col(first_column).isNull() if None in values else in_values
            )
        if can_inline and len(keys.columns) == 1:
            return rows
        return lookup_join(rows, keys.distinct(), keys.columns, "left_semi")

    return filter_by_keys


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def append_childless_parents(
    children: DataFrame, parents: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``children`` plus one row for each parent without children.

    This replaces a left join from the parents, where Spark could not split a skewed right side.
    """
    childless = parents.join(children.select(*keys).distinct(), list(keys), "left_anti")
    return union_batches(children, childless)


def pairs_in_tiles(
    rows: DataFrame, key: str, item: str, size: str, passive: Column | None = None
) -> DataFrame:
    """Return each unordered pair of distinct items per key: one item's row plus ``other_<item>``.

    Two ``passive`` rows are never paired. The ``size`` column holds the key's row count. Rows are
    hashed into tiles of about ``TILE_ROWS``, with passive tiles last, and each non-passive row is
    replicated to its own tile and all later ones. This salting balances the self-join by output
    size, which AQE cannot do because it only sees the size of a join's input.
    """
    num_tiles = ceil(col(size) / TILE_ROWS)
    assigned_tile = col("_home")
    tile = col("_tile")
    passive, num_groups = (lit(False), 1) if passive is None else (passive, 2)
    salted = rows.withColumn(
        "_home", pmod(xxhash64(item), num_tiles) + num_tiles * passive.cast("int")
    )
    right = salted.select(
        key, col(item).alias(f"other_{item}"), assigned_tile.alias("_tile")
    )
    target_tiles = sequence(assigned_tile, num_groups * num_tiles - 1)
    left = salted.filter(~passive).withColumn("_tile", explode(target_tiles))
    is_canonical_pair = (tile > assigned_tile) | (col(item) < col(f"other_{item}"))
    return (
        left.join(right, [key, "_tile"])
        .filter(is_canonical_pair)
        .drop("_tile", "_home")
    )
