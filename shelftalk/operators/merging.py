"""Upsert and merge operators for writing a batch into a stored table."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    count_if,
    first,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelftalk.operators.joins import union_batches
from shelftalk.operators.profiling import observe_metrics
from shelftalk.operators.ranking import SortOrder, first_per_key
from shelftalk.sources.scratch import materialize
from shelftalk.sources.stored_table import StoredTable

CHANGE_TYPES = ("inserted", "updated", "unchanged")


@contextmanager
def upserting(
    batch: DataFrame,
    table: StoredTable,
    complete: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Upsert a batch with unique keys, or ``complete(batch, stored rows)`` if provided.

    Yields each key with its ``change`` type and, for updates, the previous row in ``stored``. Until
    the context exits successfully, a rerun with the same batch yields the same changes, even though
    the table has already been updated.
    """
    checksum = concat_ws(":", count("*"), bit_xor(xxhash64(to_json(struct("*")))))
    batch, observation = observe_metrics(batch, mark=checksum)
    batch = materialize(batch)
    changes = table.merge(
        batch, partial(complete, batch) if complete else None, observation.get["mark"]
    )
    table.compact()

    keys = list(table.keys)
    row = struct(*table.schema.names)
    versions = union_batches(batch.select(*keys), changes).groupBy(*keys)
    changes_by_key = versions.agg(
        count_if("is_new").alias("new_rows"),
        first(when(~col("is_new"), row), ignorenulls=True).alias("stored"),
    )
    change_type = (
        when(col("new_rows") == 0, "unchanged")
        .when(col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    yield changes_by_key.select(*keys, change_type.alias("change"), "stored")
    table.forget_mark()


def upsert_first_per_key(
    batch: DataFrame, batch_id: int, table: StoredTable, order: SortOrder | None = None
) -> DataFrame:
    """Upsert a batch, keeping the first row per key by ``order``; return new or changed rows."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(df, table.keys, order)

    changes = merge_aggregates(
        batch.select(*table.schema.names), batch_id, table, deduplicate
    )
    return changes.filter("is_new").drop("is_new")


def merge_aggregates(
    batch: DataFrame,
    batch_id: int,
    table: StoredTable,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``combine`` to a batch and the stored rows for its keys, and merge exactly once."""
    return table.merge(
        batch,
        lambda existing: combine(batch.unionByName(existing.select(*batch.columns))),
        batch_id,
    )
