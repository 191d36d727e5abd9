"""Group sequences into length-bucketed batches to minimize padding.

Every sequence is padded to the length of its bucket. Bucket lengths are chosen from the histogram
of sequence lengths, which has at most ``max_length`` entries regardless of corpus size. Sequences
are numbered within each bucket using range partitioning, so heavily skewed buckets are supported.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
)

from shelftalk.llm.corpus import WORD_PATTERN, sortable_doc_id, text_or_empty
from shelftalk.operators.joins import union_batches
from shelftalk.operators.ordered import position_in_group
from shelftalk.sources.scratch import materialize

MAX_LENGTH = 2048
NUM_BUCKETS = 16
TOKEN_BUDGET = 65536


def find_optimal_buckets(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket lengths that minimize padding for a histogram.

    Uses dynamic programming: ``min_cost[j]`` is the minimum padded token count for sequences with
    the j shortest lengths. Each pass allows one more bucket and records where the last one starts.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    min_cost = cum_counts * [0, *lengths]
    backpointers = [np.zeros_like(cum_counts)]
    for _ in range(1, min(n_buckets, len(lengths))):
        prev_cost = min_cost.copy()
        starts = np.zeros_like(cum_counts)
        for end, length in enumerate(lengths, 1):
            split_costs = (
                prev_cost[:end] + (cum_counts[end] - cum_counts[:end]) * length
            )
            starts[end] = split_costs.argmin()
            min_cost[end] = split_costs[starts[end]]
        backpointers.append(starts)

    bucket_lengths, end = [], len(lengths)
    while end:
        bucket_lengths.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return bucket_lengths[::-1]


def assign_bucketed_batches(
    documents: DataFrame,
    n_tokens: Column | None = None,
    max_length: int = MAX_LENGTH,
    n_buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Assign all document tokens to length-bucketed batches, returning one row per sequence.

    ``n_tokens`` is the document length and defaults to the word count. Documents longer than
    ``max_length`` are split into multiple sequences. Returns ``doc_id``, ``first_token``,
    ``n_tokens``, ``bucket_length``, ``padding``, and the zero-based ``batch_id`` and ``slot``.
    No batch exceeds ``token_budget``, including padding. Only a bucket's last batch may be partial.

    Buckets are filled in ID order. A document with a zero, null or negative token count produces
    one row with 0 tokens and no bucket or batch. Duplicate rows each get their own slots.
    """
    n_tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if n_tokens is None
        else n_tokens
    )
    sequences = _split_into_sequences(
        documents.select("doc_id", n_tokens.alias("total")), max_length
    )
    return _assign_batch_slots(sequences, max_length, n_buckets, token_budget)


def build_padded_batches(
    encoded: DataFrame,
    pad_id: int,
    max_length: int = MAX_LENGTH,
    n_buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Build padded batches from ``doc_id`` and token ``ids``, returning one row per batch.

    Sequences are assigned as in ``assign_bucketed_batches``. Returns ``batch_id``,
    ``bucket_length`` and arrays ordered by slot: ``doc_ids``, ``first_tokens``, the unpadded
    ``lengths`` and the ``ids`` padded with ``pad_id``. No row exceeds ``token_budget`` tokens.

    Rows with null or empty ``ids`` are dropped. A null ``doc_id`` is preserved in ``doc_ids``.
    """
    non_empty = encoded.select(
        "doc_id", "ids", array_size("ids").alias("total")
    ).filter("total > 0")
    token_ids = F.slice("ids", col("first_token").cast("int") + 1, max_length)
    sequences = _split_into_sequences(non_empty, max_length).withColumn(
        "ids", token_ids
    )
    sequence_struct = struct(
        "slot", "doc_id", "first_token", "n_tokens", "padding", "ids"
    )

    def pad_sequence(sequence: Column) -> Column:
        return concat(
            sequence["ids"], array_repeat(lit(pad_id), sequence["padding"].cast("int"))
        )

    return (
        _assign_batch_slots(sequences, max_length, n_buckets, token_budget)
        .groupBy("batch_id", "bucket_length")
        .agg(sort_array(collect_list(sequence_struct)).alias("members"))
        .select(
            "batch_id",
            "bucket_length",
            col("members.doc_id").alias("doc_ids"),
            col("members.first_token").alias("first_tokens"),
            col("members.n_tokens").alias("lengths"),
            transform("members", pad_sequence).alias("ids"),
        )
    )


def _assign_batch_slots(
    sequences: DataFrame, max_length: int, n_buckets: int, token_budget: int
) -> DataFrame:
    """Compute optimal bucket lengths and assign each sequence a bucket, batch and slot."""
    if not (n_buckets >= 1 and 1 <= max_length <= token_budget):
        raise ValueError(
            "there must be a bucket, and the budget must hold the longest sequence"
        )
    sequences = materialize(sequences)
    length = col("n_tokens")
    non_empty = sequences.filter(length > 0)
    histogram = dict(non_empty.groupBy(length).count().collect())

    bucket = _lookup_bucket(
        length, histogram, find_optimal_buckets(histogram, n_buckets), token_budget
    )
    numbered = position_in_group(
        non_empty.withColumn("bucket_length", bucket["length"]),
        ["bucket_length"],
        ["id", "first_token", "n_tokens", "serial"],
    )
    index_in_bucket = col("position") - 1
    assigned = numbered.withColumns(
        {
            "padding": col("bucket_length") - length,
            "batch_id": bucket["first_batch"]
            + floor(index_in_bucket / bucket["slots"]),
            "slot": index_in_bucket % bucket["slots"],
        }
    )
    return union_batches(assigned, sequences.filter(length == 0)).drop(
        "id", "serial", "position"
    )


def _split_into_sequences(documents: DataFrame, max_length: int) -> DataFrame:
    """Split each document of ``total`` tokens into sequences, preserving its other columns."""
    total_tokens = greatest(col("total").cast("long"), lit(0))
    starts = F.sequence(lit(0), greatest(total_tokens - 1, lit(0)), lit(max_length))
    return (
        documents.withColumn("first_token", explode(starts))
        .withColumns(
            {
                "n_tokens": least(total_tokens - col("first_token"), lit(max_length)),
                "id": sortable_doc_id(),
                "serial": monotonically_increasing_id(),
            }
        )
        .drop("total")
    )


def _lookup_bucket(
    length: Column,
    histogram: Mapping[int, int],
    bucket_lengths: list[int],
    token_budget: int,
) -> Column:
    """Return a sequence's bucket as a struct: ``length``, ``slots`` per batch, ``first_batch``."""
    bucket = lit(None).cast("struct<length: long, slots: long, first_batch: long>")
    first_batch = 0
    for low, high in zip([0, *bucket_lengths], bucket_lengths):
        batch_size = token_budget // high
        fields = {"length": high, "slots": batch_size, "first_batch": first_batch}
        bucket_struct = struct(
            *(lit(value).cast("long").alias(name) for name, value in fields.items())
        )
        bucket = when(length.between(low + 1, high), bucket_struct).otherwise(bucket)
        n_sequences = sum(
            count for size, count in histogram.items() if low < size <= high
        )
        first_batch += -(-n_sequences // batch_size)
    return bucket
