"""Test representative reviews with a product's comments in one task or many. All text is synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from shelftalk.analytics import terms
from shelftalk.operators import sizing
from shelftalk.plans.language.jobs import representative_reviews
from shelftalk.statements import render_statement
from tests.builders import create_data_dir, review
from tests.comparison import assert_matches_sql, assert_rows_equal


@pytest.fixture
def popular_product(tmp_path):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)]
    reviews = [
        review(
            review_id,
            "popular" if review_id % 5 else str(review_id % 7),
            review_rating=rng.choice([1, 4, 5, 5]),
            review_comment=" ".join(
                [*rng.choices(vocabulary, k=review_id % 9), f"own{review_id}"]
            ),
        )
        for review_id in range(600)
    ]
    return create_data_dir(tmp_path, reviews_raw=reviews)


def test_per_review_words_are_not_shuffled(spark, popular_product, shuffles, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    representative_reviews(spark, popular_product)
    assert shuffles and not any(
        {"review_id", "word"} <= columns for columns, _ in shuffles
    )


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_hot_product_is_split_across_tasks_and_matches_sql(
    spark, popular_product, configure, monkeypatch, broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    monkeypatch.setattr(sizing, "TEXT_BYTES_PER_TASK", 2048)
    partition_sizes = []
    original_similarities = terms._similarities

    def spy_similarities(*args):
        df = original_similarities(*args)
        partition_sizes.extend(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr(terms, "_similarities", spy_similarities)
    actual_df = representative_reviews(spark, popular_product)
    assert_matches_sql(
        actual_df, render_statement("representative_reviews"), popular_product
    )
    assert (
        sum(partition_sizes) == 600
        and len(partition_sizes) > 8
        and max(partition_sizes) < 150
    )


@pytest.mark.parametrize("other_text", [".", "." * 10_000], ids=["cut", "whole"])
def test_handles_nulls_duplicates_and_comments_without_words(
    spark, tmp_path, other_text
):
    comments = [None, "", "?!", "É 2 é", "2, é", "z"]
    reviews = [
        review(review_id, review_comment=text)
        for review_id, text in enumerate(comments)
    ] * 2
    reviews += [review(None), review(10, None), review(11, review_rating=None)]
    reviews += [
        review(12, "2", review_comment=other_text),
        review(13, "", review_comment="Alone"),
    ]
    assert_rows_equal(
        representative_reviews(spark, create_data_dir(tmp_path, reviews_raw=reviews)),
        [("1", "high", 3, 3, "é 2 é", 0.5), ("", "high", 1, 13, "alone", None)],
    )
