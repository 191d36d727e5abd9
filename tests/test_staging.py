"""Test the cleaning rules and the output files of the staging and quality jobs."""

from datetime import datetime

import pytest

from shelftalk.operators import cleaning
from shelftalk.plans.quality.jobs import validate_reviews
from shelftalk.plans.ratings.jobs import product_scorecard
from shelftalk.plans.staging import jobs, steps
from shelftalk.schemas import REVIEWS_CLEAN
from tests.builders import (
    add_table_file,
    read_csv_records,
    create_data_dir,
    product,
    report,
    review,
    table,
)
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture
def clean(spark):
    def run_cleaning(reviews, products, *columns):
        raw_dfs = table(spark, "reviews_raw", reviews), table(
            spark, "products_raw", products
        )
        return collect_rows(cleaning.clean_reviews(*raw_dfs), *columns)

    return run_cleaning


def test_cleaning_produces_expected_values_in_all_columns(clean):
    raw_review = review(
        7,
        review_title=None,
        review_comment=" Très 👍\n ",
        review_rating=4.7,
        reviewer_name=" N/A",
        submission_time="2024-03-03T23:30:00-05:00",
    )
    product_fields = ("1", "acme lamp", "Lamps", "Shop, Home, Lamps", 0.0)
    review_fields = (7, "anonymous", "", "très 👍\n", 4, 7, 4.0, 3)
    time_fields = (datetime(2024, 3, 4, 4, 30), 2024, 3, 2, 4)
    assert clean([raw_review], [product("1", regular_price=float("nan"))]) == [
        (*product_fields, *review_fields, *time_fields, "https://shop.example/p/1")
    ]


def test_deduplication_orders_by_raw_values_and_groups_null_ids(clean):
    titles = [(1, "a"), (1, "B"), (1, None), (None, "y"), (None, "x")]
    reviews = [review(review_id, review_title=title) for review_id, title in titles]
    assert_rows_equal(
        clean(reviews, [], "review_id", "review_title"), [(1, "b"), (None, "x")]
    )


def test_sku_join_matches_exact_strings_and_keeps_unmatched_reviews(clean):
    reviews = [review(1, "7"), review(2, "007"), review(3, None)]
    products = [product("7", name="B"), product("7", name="A"), product(None)]
    actual = clean(reviews, products, "review_id", "name", "customer_review_count")
    assert_rows_equal(actual, [(1, "a", 3), (2, None, 0), (3, None, 0)])


def test_publishing_writes_both_formats_and_reports(spark, tmp_path, out):
    reviews = [
        review(1, review_comment='say "hi",\nbye'),
        review(1, "2"),
        review(2, "9"),
    ]
    data_dir = create_data_dir(
        tmp_path, reviews_raw=reviews, products_raw=[product("1")] * 2
    )
    for _ in range(2):
        published_df = jobs.clean_reviews(spark, data_dir, str(out))

    assert published_df.count() == 2
    records = read_csv_records(out / "reviews_clean.csv")
    assert list(records[0]) == REVIEWS_CLEAN.names
    assert sorted(record["review_comment"] for record in records) == [
        "comment",
        'say "hi",\nbye',
    ]
    assert report(out, "deduplication") == {
        "review_rows": 3,
        "joined_rows": 4,
        "orphan_rows": 2,
        "kept_rows": 2,
        "removed_rows": 2,
    }
    null_counts = report(out, "nulls_after_filling")
    assert (null_counts["name"], null_counts["regular_price"]) == (1, 0)


def test_reports_run_on_published_table_without_raw_tables(spark, tmp_path, out):
    data_dir = create_data_dir(
        tmp_path, reviews_raw=[review(1), review(2)], products_raw=[product("1")]
    )
    jobs.clean_reviews(spark, data_dir, str(out))
    assert_rows_equal(
        product_scorecard(spark, str(out)),
        collect_rows(product_scorecard(spark, data_dir)),
    )


def test_published_table_is_reused_until_new_raw_rows_arrive(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path, reviews_raw=[review(1)], products_raw=[product("1")]
    )
    jobs.clean_reviews(spark, data_dir, data_dir)
    assert all(
        "reviews_clean" in file
        for file in product_scorecard(spark, data_dir).inputFiles()
    )

    add_table_file(data_dir, "reviews_raw", [review(2), review(3)])
    assert collect_rows(product_scorecard(spark, data_dir), "reviews") == [(3,)]


def test_describe_numeric_accepts_any_numeric_column(spark, tmp_path):
    data_dir = create_data_dir(
        tmp_path, reviews_raw=[review(i, review_rating=i) for i in (1, 3, 5)]
    )
    stats_df = steps.describe_numeric(
        spark, data_dir, table="reviews_raw", columns=["review_rating"]
    )
    assert_rows_equal(stats_df, [("review_rating", 3, 3.0, 2.0, 1.0, 5.0)])


def test_csv_folders_are_profiled_and_cleaned(spark, tmp_path, out):
    files = {
        "reviews": 'header\n1,7,T,"a\nb",4.0,Bo,2024-03-03\nx,7\n',
        "products": 'header\n7,"TV 55"", black",4,12.0,9,"a, b, c",u\n',
    }
    for name, content in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(content)
    clean_df = jobs.clean_csv_folders(
        spark, *(str(tmp_path / name) for name in files), str(out)
    )

    actual = collect_rows(
        clean_df, "review_id", "review_comment", "name", "customer_review_count"
    )
    assert_rows_equal(
        actual, [(1, "a\nb", 'tv 55", black', 12), (None, "", 'tv 55", black', 12)]
    )
    assert len(read_csv_records(out / "reports/input_profile.csv")) == 14
    assert read_csv_records(out / "reports/rating_counts.csv") == [
        {"review_rating": "4.0", "reviews": "1"},
        {"review_rating": "", "reviews": "1"},
    ]


def test_validation_separates_invalid_rows_and_counts_failures_per_check(
    spark, tmp_path, out
):
    reviews = [review(1), review(2), review(2), review(None, "0", review_rating=4.5)]
    data_dir = create_data_dir(
        tmp_path, reviews_raw=reviews, products_raw=[product("1")]
    )
    invalid_df = validate_reviews(spark, data_dir, str(out))

    expected = [
        (2, "repeated_id"),
        (2, "repeated_id"),
        (None, "missing_id,missing_sku,bad_rating"),
    ]
    assert_rows_equal(collect_rows(invalid_df, "review_id", "problems"), expected)
    assert collect_rows(
        spark.read.parquet(str(out / "reviews_valid.parquet")), "review_id"
    ) == [(1,)]
    counts = report(out, "failed_checks")
    assert (counts["repeated_id"], counts["bad_rating"], counts["bad_time"]) == (
        2,
        1,
        0,
    )
