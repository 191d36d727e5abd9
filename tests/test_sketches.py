"""Test that sketch estimates are within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest

from shelftalk.plans.language.jobs import approx_frequent_phrases
from shelftalk.plans.ratings.jobs import (
    approx_distinct_reviewers,
    approx_review_quantiles,
)
from tests.builders import create_data_dir, review
from tests.comparison import query_clean_reviews, tokenize_words, collect_rows
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Write the edge-case tables, adding enough distinct names and phrases to exceed sketch capacity."""
    rng = Random(6)
    tables = generate_edge_case_tables()
    for review_id in range(10_000, 40_000):
        words = (f"w{int(2 ** (rng.random() * 14))}" for _ in range(rng.randint(0, 20)))
        fields = {
            "review_comment": ", ".join(words),
            "reviewer_name": str(rng.randrange(25_000)),
        }
        tables["reviews_raw"].append(
            review(review_id, str(rng.randint(1, 12)), **fields)
        )
    return create_data_dir(tmp_path_factory.mktemp("sketches"), **tables)


def test_distinct_reviewers(spark, data, out):
    names_by_group = defaultdict(list)
    for row in query_clean_reviews(data):
        category = row["main_category"]
        year = row["review_year"]
        if None not in (category, year) and row["reviewer_name"] != "anonymous":
            for group in [(category, year), (category, None), (None, None)]:
                names_by_group[group].append(row["reviewer_name"])

    actual = collect_rows(approx_distinct_reviewers(spark, data, str(out)))
    assert (
        len(actual) == len(names_by_group)
        and (out / "reviewer_sketches.parquet").is_dir()
    )
    for category, year, review_count, estimate in actual:
        assert review_count == len(names_by_group[category, year])
        assert estimate == pytest.approx(
            len(set(names_by_group[category, year])), rel=0.05, abs=2
        )


def test_quantiles(spark, data):
    values_by_group = defaultdict(list)
    for row in query_clean_reviews(data):
        values_by_group[row["main_category"], "review_length"].append(
            row["review_length"]
        )
        if row["regular_price"] > 0:
            values_by_group[row["main_category"], "regular_price"].append(
                row["regular_price"]
            )

    actual = collect_rows(approx_review_quantiles(spark, data))
    assert len(actual) == len(values_by_group)
    for category, measure, n, *estimates in actual:
        sorted_values = sorted(values_by_group[category, measure])
        assert n == len(sorted_values) and estimates == sorted(estimates)
        for fraction, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * n <= max_rank + tolerance
            )


def test_frequent_phrases(spark, data, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    exact_counts = Counter()
    for row in query_clean_reviews(data):
        words = tokenize_words(row["review_comment"])
        exact_counts.update(map(" ".join, zip(words, words[1:])))
    total = exact_counts.total()

    actual = collect_rows(approx_frequent_phrases(spark, data))
    frequent_phrases = {
        phrase for phrase, count in exact_counts.items() if count >= 0.002 * total
    }
    assert frequent_phrases and frequent_phrases <= {phrase for phrase, _, _ in actual}
    for phrase, estimate, total_phrases in actual:
        assert total_phrases == total and exact_counts[phrase] >= 0.001 * total
        assert abs(estimate - exact_counts[phrase]) <= 0.0005 * total


@pytest.mark.parametrize(
    "job", [approx_distinct_reviewers, approx_review_quantiles, approx_frequent_phrases]
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert collect_rows(job(spark, create_data_dir(tmp_path))) == []
