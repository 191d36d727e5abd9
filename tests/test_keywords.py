"""Tests for product keyword extraction when comments span many shuffle partitions."""

import re
from math import log

from shelftalk.operators import sizing
from shelftalk.plans.language.jobs import product_keywords
from tests.builders import create_data_dir, review
from tests.comparison import assert_rows_equal


def test_shuffle_partitions_scale_with_text_size(
    spark, tmp_path, shuffles, monkeypatch
):
    monkeypatch.setattr(sizing, "TEXT_BYTES_PER_TASK", 4096)
    reviews = [
        review(i, "1", review_comment="the " * 100 + "glow" + "!" * i)
        for i in range(200)
    ]
    reviews += [
        review(200, "2", review_comment="the hum"),
        review(201, "3", review_comment="?"),
    ]
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert_rows_equal(
        product_keywords(spark, create_data_dir(tmp_path, reviews_raw=reviews)),
        [
            ("1", 1, "glow", 200, 1, 200 * log(2)),
            ("1", 2, "the", 20_000, 2, 0.0),
            ("2", 1, "hum", 1, 1, log(2)),
            ("2", 2, "the", 1, 2, 0.0),
        ],
    )
    word_exchanges = [
        exchange for columns, exchange in shuffles if {"product_sku", "word"} <= columns
    ]
    assert word_exchanges and all(
        int(re.search(r", (\d+)\), [A-Z]", exchange)[1]) > 20
        for exchange in word_exchanges
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
