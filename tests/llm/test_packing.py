"""Test length bucketing against a brute-force search, and batching within each bucket."""

from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelftalk.llm.packing import (
    assign_bucketed_batches,
    find_optimal_buckets,
    build_padded_batches,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import create_documents_df, make_edge_case_documents, words


def padding(histogram: dict[int, int], bounds) -> int:
    return sum(
        n * (min(b for b in bounds if b >= size) - size)
        for size, n in histogram.items()
    )


def brute_force_min_padding(histogram: dict[int, int], max_buckets: int) -> int:
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(max_buckets - 1, len(shorter)))
    return min(padding(histogram, (*bounds, longest)) for bounds in candidates)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**10), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, max_buckets):
    bounds = find_optimal_buckets(histogram, max_buckets)
    assert len(bounds) <= max_buckets and bounds == sorted(set(bounds))
    assert padding(histogram, bounds) == brute_force_min_padding(histogram, max_buckets)


def test_assigns_each_token_to_one_batch_within_token_budget(spark):
    documents_df = create_documents_df(spark, make_edge_case_documents())
    assignments = assign_bucketed_batches(
        documents_df, None, 64, 3, token_budget=200
    ).toArrow()
    sequences = [
        (doc_id, start, min(64, len(words(text)) - start))
        for doc_id, text, _ in make_edge_case_documents()
        for start in range(0, len(words(text)) or 1, 64)
    ]
    assert_rows_equal(
        collect_rows(assignments, "doc_id", "first_token", "n_tokens"), sequences
    )

    batches = defaultdict(list)
    for row in assignments.to_pylist():
        assert (row["batch_id"] is None) == (row["n_tokens"] == 0)
        if row["n_tokens"]:
            batches[row["batch_id"], row["bucket_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    partial_batch_buckets = [
        size for (_, size), slots in batches.items() if len(slots) < 200 // size
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))
    for (_, size), slots in batches.items():
        assert sorted(slots) == list(range(len(slots))) and size * len(slots) <= 200
    histogram = Counter(length for _, _, length in sequences if length)
    assert sum(
        assignments["padding"].drop_null().to_pylist()
    ) == brute_force_min_padding(histogram, 3)


def test_assigns_batches_using_length_column(spark):
    table = pa.table({"doc_id": [1, 2, 3, 4, 5, 6], "n_tokens": [2, 9, None, -1, 2, 1]})
    assert_rows_equal(
        assign_bucketed_batches(
            spark.createDataFrame(table), col("n_tokens"), 5, 2, token_budget=5
        ),
        [
            *((1, 0, 2, 2, 0, 0, 0), (5, 0, 2, 2, 0, 0, 1), (6, 0, 1, 2, 1, 1, 0)),
            *((2, 0, 5, 5, 0, 2, 0), (2, 5, 4, 5, 1, 3, 0)),
            *((doc_id, 0, 0, None, None, None, None) for doc_id in (3, 4)),
        ],
    )


def test_batches_contain_padded_token_ids_in_slot_order(spark):
    token_ids = [[7, 8], [1, 2, 3, 4, 5, 6, 7, 8, 9], None, [], [7, 8], [3]]
    table = pa.table(
        {"doc_id": [1, 2, 3, 4, 1, None], "ids": token_ids, "total": ["clash"] * 6}
    )
    batches_df = build_padded_batches(
        spark.createDataFrame(table), -1, 5, 2, token_budget=5
    )
    assert [tuple(row) for row in batches_df.orderBy("batch_id").collect()] == [
        (0, 2, [1, 1], [0, 0], [2, 2], [[7, 8], [7, 8]]),
        (1, 2, [None], [0], [1], [[3, -1]]),
        (2, 5, [2], [0], [5], [[1, 2, 3, 4, 5]]),
        (3, 5, [2], [5], [4], [[6, 7, 8, 9, -1]]),
    ]


def test_documents_can_be_reconstructed_from_batches(spark):
    documents = {
        doc_id: list(range(doc_id, doc_id + doc_id**2)) for doc_id in range(1, 90)
    }
    df = spark.createDataFrame(
        pa.table({"doc_id": [*documents], "ids": [*documents.values()]})
    )
    chunks = []
    for batch in build_padded_batches(
        df.repartition(3), -1, 64, 4, token_budget=300
    ).collect():
        assert len(batch.ids) * batch.bucket_length <= 300
        for *chunk_key, length, ids in zip(
            batch.doc_ids, batch.first_tokens, batch.lengths, batch.ids
        ):
            assert ids[length:] == [-1] * (batch.bucket_length - length)
            chunks.append((*chunk_key, ids[:length]))
    reconstructed = defaultdict(list)
    for doc_id, _, ids in sorted(chunks):
        reconstructed[doc_id] += ids
    assert reconstructed == documents
