"""Test the generic operators against plain Python reference implementations."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, when

from shelftalk.operators import joins, ordered, quantiles, ranking
from tests.builders import create_df
from tests.comparison import assert_rows_equal, collect_rows

ROW_SCHEMA = "k string, v int, id int"


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_skewed_rows(num_rows):
    rng = Random(3)
    keys = ["hot", "hot", "hot", "cold", None]
    return [
        (rng.choice(keys), rng.randint(-40, 40), row_id) for row_id in range(num_rows)
    ]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", *row[1:]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@pytest.mark.parametrize("n", [3, 1200])
def test_top_per_key(spark, n):
    rows = generate_skewed_rows(9000)
    top_df = ranking.top_per_key(
        create_df(spark, ROW_SCHEMA, rows), ["k"], ["v", "id"], n
    )
    assert_rows_equal(
        top_df,
        [
            (*row, i + 1)
            for group in group_by_key(rows)
            for i, row in enumerate(group[:n])
        ],
    )


def test_first_per_key_sorts_nan_then_null_last(spark):
    nan = float("nan")
    rows = [(1, None), (1, nan), (None, nan), (None, float("inf"))]
    deduped_df = ranking.first_per_key(create_df(spark, "k int, v double", rows), ["k"])
    assert_rows_equal(deduped_df, [(1, nan), (None, float("inf"))])


def test_number_rows_is_consecutive_across_partitions(spark):
    rows = generate_skewed_rows(2000)
    numbered_df = ranking.number_rows(
        create_df(spark, ROW_SCHEMA, rows), [desc("v"), "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    assert_rows_equal(
        numbered_df,
        [(*row, row_num) for row_num, row in enumerate(sorted_rows, start=1)],
    )


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_with_window_columns_matches_standard_window(spark, block_width):
    rows = generate_skewed_rows(400)
    windowed_df = ordered.with_window_columns(
        create_df(spark, ROW_SCHEMA, rows).withColumn(
            "block", floor(col("v") / block_width)
        ),
        ["k"],
        ["v", "id"],
        sums={"sum": col("id")},
        previous={"before": when(col("id") > 99, col("id"))},
        following={"after": col("id")},
    )
    expected = []
    for group in group_by_key(rows):
        ids = [row[2] for row in group]
        lagged_ids = [None, *(value if value > 99 else None for value in ids)]
        for i, row in enumerate(group):
            expected.append(
                (*row, sum(ids[: i + 1]), lagged_ids[i], [*ids, None][i + 1])
            )
    assert_rows_equal(windowed_df.drop("block"), expected)


def test_range_blocks_split_hot_key_with_tied_sort_values(spark):
    df = create_df(spark, ROW_SCHEMA, [("hot", 0, row_id) for row_id in range(3000)])
    block_sizes_df = (
        ordered.assign_range_blocks(df, ["k"], ["v", "id"]).groupBy("block").count()
    )
    assert max(collect_rows(block_sizes_df, "count")) < (1500,)
    numbered_df = ordered.position_in_group(df, ["k"], ["v", "id"])
    assert_rows_equal(
        numbered_df.select("id", "position"),
        [(row_id, row_id + 1) for row_id in range(3000)],
    )


@pytest.mark.parametrize("fraction", [0.0, 0.1, 0.5, 1.0])
def test_quantiles_are_exact(spark, fraction):
    rows = [
        (key, value * 1.5**value) for key, value, _ in generate_skewed_rows(500)
    ] + [("single", 2.0)]
    histogram_df = (
        create_df(spark, "k string, value double", rows).groupBy("k", "value").count()
    )
    actual_df = (
        quantiles.rank_values(histogram_df, ["k"])
        .groupBy("k")
        .agg(quantiles.quantile(fraction))
    )
    expected = [
        (group[0][0], np.quantile([row[1] for row in group], fraction))
        for group in group_by_key(rows)
    ]
    assert_rows_equal(actual_df, expected)


def test_lookup_join_matches_null_keys(spark):
    df = create_df(spark, "k string", [("a",), (None,), ("b",)])
    lookup_df = create_df(spark, "k string, label int", [("a", 1), (None, 2), ("", 3)])
    assert_rows_equal(
        joins.lookup_join(df, lookup_df, ["k"]), [("a", 1), (None, 2), ("b", None)]
    )


@pytest.mark.parametrize("active", [None, 100])
def test_tiled_self_join_emits_each_pair_once_unless_both_are_passive(spark, active):
    rows = [(size, item, size) for size in (1, 3, 600) for item in range(size)]
    is_passive = col("a") >= active if active else None
    pairs_df = joins.pairs_in_tiles(
        create_df(spark, "k int, a int, n int", rows), "k", "a", "n", is_passive
    )
    actual = sorted(
        (key, *sorted(pair))
        for key, *pair in collect_rows(pairs_df, "k", "a", "other_a")
    )
    assert actual == [
        (k, a, b) for k, a, _ in rows if a < (active or k) for b in range(a + 1, k)
    ]
