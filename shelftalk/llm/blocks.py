"""Block-based grouping and joins for records too numerous to store as individual Spark rows.

Several operators produce a record for nearly every word of the corpus. As rows, these would be many
times the size of the text. Instead, documents are stored once in *blocks* of a few megabytes. Each
block pre-aggregates its records by key, so a hot key yields one record per block. It then routes
them to *shards* of the key space, packing all records for a shard into one row, a *message*. Spark
groups the messages by shard and cogroups the responses with the requesting blocks. Blocks are
bucketed and never shuffled. There are as many shards as blocks, so task size does not grow with
the corpus.
"""

import pickle
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftalk.llm.arrays import Ragged, find_run_starts, lengths_to_offsets
from shelftalk.sources.scratch import materialize_bucketed

BLOCK_BYTES = 8 * 2**20

# Lower bound on a row's estimated size, which caps the number of rows per block.
_MIN_ROW_BYTES = 128

MESSAGE_SCHEMA = "to long, sender long, records binary"

Columns = Mapping[str, Any]
Schema = StructType | str


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so sorted hashes map to sorted shard ids."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def pack_messages(
    dtype: np.dtype, to: np.ndarray, sender: int, **fields: np.ndarray
) -> Columns:
    """Pack records into ``MESSAGE_SCHEMA`` rows, one per run of equal destinations in ``to``."""
    records = np.empty(len(to), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    starts = find_run_starts(to)
    packed = Ragged(records, np.append(starts, len(to))).to_arrow()
    return {"to": to[starts], "sender": np.full(len(starts), sender), "records": packed}


def unpack_messages(messages: pa.Table, dtype: np.dtype) -> SimpleNamespace:
    """Unpack messages into one array per record field plus ``sender``, ordered by sender.

    If shards respond to each record in order, a block therefore gets responses in request order.
    """
    messages = messages.sort_by("sender")
    records = Ragged.from_arrow(messages["records"], dtype)
    fields = {name: np.ascontiguousarray(records.values[name]) for name in dtype.names}
    sender = np.repeat(messages["sender"].to_numpy(), records.lengths)
    return SimpleNamespace(sender=sender, **fields)


def per_address(
    df: DataFrame,
    func: Callable[[int, pa.Table], Columns],
    schema: Schema = MESSAGE_SCHEMA,
) -> DataFrame:
    """Group by the ``to`` column and apply ``func(destination, messages)`` to each group."""
    make_table = _make_table_factory(schema)

    def apply(messages: pa.Table) -> pa.Table:
        return make_table(func(messages["to"][0].as_py(), messages))

    return df.groupBy("to").applyInArrow(apply, schema)


@dataclass(frozen=True)
class Blocks:
    """A scratch table with one row per ``block``, whose ``content`` is a pickled Python object."""

    table: DataFrame

    @classmethod
    def cut(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Materialize a DataFrame as Arrow tables of about ``block_bytes``, without a shuffle."""
        blocks_df = df.mapInArrow(
            partial(_split_into_blocks, block_bytes), "share double, content binary"
        )
        indexed_df = blocks_df.withColumn("block", monotonically_increasing_id())
        return cls(materialize_bucketed(indexed_df, "block"))

    @classmethod
    def gather(
        cls, df: DataFrame, build_content: Callable[[pa.Table], Any]
    ) -> "Blocks":
        """Group by the ``to`` column and store each ``build_content(messages)`` as a block."""

        def build_block(destination: int, messages: pa.Table) -> Columns:
            return {
                "block": [destination],
                "content": [_serialize_block(build_content(messages))],
            }

        return cls(
            materialize_bucketed(
                per_address(df, build_block, "block long, content binary"), "block"
            )
        )

    def count_shards(self) -> int:
        """Return the shard count: the size of ``cut``'s input in blocks, rounded up, at least 1."""
        return self.table.agg(ceil(F.sum("share"))).first()[0] or 1

    def map(
        self, func: Callable[[int, Any], Columns], schema: Schema = MESSAGE_SCHEMA
    ) -> DataFrame:
        """Apply ``func(block, content)`` to each block and return the resulting rows."""
        make_table = _make_table_factory(schema)

        def apply(block_row: pa.Table) -> pa.Table:
            return make_table(func(*_deserialize_block(block_row)))

        return self.table.groupBy("block").applyInArrow(apply, schema)

    def receive(
        self,
        df: DataFrame,
        func: Callable[[int, Any, pa.Table], Columns],
        schema: Schema = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Cogroup blocks with ``df`` on ``to`` and apply ``func(block, content, messages)``."""
        make_table = _make_table_factory(schema)

        def apply(block_row: pa.Table, messages: pa.Table) -> pa.Table:
            return make_table(func(*_deserialize_block(block_row), messages))

        return (
            self.table.groupBy("block")
            .cogroup(df.groupBy("to"))
            .applyInArrow(apply, schema)
        )


def _make_table_factory(schema: Schema) -> Callable[[Columns], pa.Table]:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return partial(pa.table, schema=to_arrow_schema(struct_type))


def _serialize_block(content: Any) -> bytes:
    return zstandard.compress(pickle.dumps(content, pickle.HIGHEST_PROTOCOL))


def _deserialize_block(block_row: pa.Table) -> tuple[int, Any]:
    content = zstandard.decompress(block_row["content"][0].as_buffer())
    return block_row["block"][0].as_py(), pickle.loads(content)


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_batch_slices() -> Iterator[tuple[int, int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in filter(len, batches):
            offsets = total_bytes + lengths_to_offsets(_estimate_row_bytes(batch))
            total_bytes = offsets[-1]
            block_ids = offsets[:-1] // block_bytes
            for indices in np.split(
                np.arange(len(batch)), find_run_starts(block_ids)[1:]
            ):
                yield block_ids[indices[0]], offsets[indices[-1] + 1] - offsets[
                    indices[0]
                ], batch.take(indices)

    for _, block_slices in groupby(iter_batch_slices(), itemgetter(0)):
        _, sizes, block_batches = zip(*block_slices)
        content = _serialize_block(pa.Table.from_batches(block_batches))
        yield pa.record_batch(
            {"share": [sum(sizes) / block_bytes], "content": [content]}
        )


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate row sizes: exact for strings, 8 bytes per primitive, the batch average otherwise."""
    sizes = np.zeros(len(batch), np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type):
            sizes += pc.fill_null(pc.binary_length(column), 0).to_numpy()
        else:
            sizes += (
                8 if pa.types.is_primitive(column.type) else column.nbytes // len(batch)
            )
    return np.maximum(sizes, _MIN_ROW_BYTES)
