"""Test report edge cases against hand-computed results."""

from datetime import date

from shelftalk.plans.discussion.jobs import post_score_history
from shelftalk.plans.quality.jobs import impute_product_measures
from shelftalk.plans.ratings import jobs
from tests.builders import at, create_data_dir, post, product, review
from tests.comparison import assert_rows_equal, collect_rows


def written(review_id, rating=5, **time_offset):
    return review(
        review_id, review_rating=rating, submission_time=at(**time_offset).isoformat()
    )


def test_correlation_is_null_for_constant_measure(spark, tmp_path):
    reviews = [
        review(n, review_rating=n, review_comment="a" * (9 - n)) for n in range(1, 6)
    ]
    data_dir = create_data_dir(
        tmp_path, reviews_raw=reviews, products_raw=[product("1")]
    )
    correlations = collect_rows(jobs.review_correlations(spark, data_dir))
    assert len(correlations) == 10
    non_null_correlations = [row for row in correlations if row[-1] is not None]
    assert_rows_equal(
        non_null_correlations, [("review_length", "review_rating", 5, -1.0)]
    )


def test_trailing_window_includes_both_bounds_and_ties(spark, tmp_path):
    reviews = [written(9, 1), written(2, 3, days=30), written(1, 5, days=30)]
    data_dir = create_data_dir(
        tmp_path, reviews_raw=[*reviews, written(3, 1, days=30, microseconds=1)]
    )
    assert_rows_equal(
        jobs.running_product_rating(spark, data_dir).drop(
            "product_sku", "submission_time"
        ),
        [
            (9, 1, 1.0, 1, 1.0),
            (1, 2, 3.0, 3, 3.0),
            (2, 3, 3.0, 3, 3.0),
            (3, 4, 2.5, 3, 3.0),
        ],
    )


def test_burst_lookback_window_is_exactly_four_weeks(spark, tmp_path):
    days = [0] * 29 + [28] * 5 + [29] * 5
    data_dir = create_data_dir(
        tmp_path, reviews_raw=[written(n, days=day) for n, day in enumerate(days)]
    )
    bursts_df = jobs.review_bursts(spark, data_dir).select(
        "review_date", "reviews", "prior_reviews"
    )
    assert_rows_equal(bursts_df, [(date(2024, 3, 1), 29, 0), (date(2024, 3, 30), 5, 5)])


def test_imputes_missing_prices_with_category_median_or_global_fallback(
    spark, tmp_path
):
    prices = {"1": 0.0, "2": 3.0, "3": None}
    products = [product(sku, regular_price=price) for sku, price in prices.items()]
    products.append(product("4", regular_price=50.0, category_path=None))
    products.append(product("5", regular_price=float("nan"), category_path=None))
    result_df = impute_product_measures(
        spark, create_data_dir(tmp_path, products_raw=products)
    )
    imputed_df = result_df.filter("price_imputed").select("sku", "regular_price")
    assert_rows_equal(imputed_df, [("3", 1.5), ("5", 3.0)])


def test_reverting_to_earlier_values_starts_new_version(spark, tmp_path):
    snapshots = [
        post("p", hour, score=score) for hour, score in enumerate([1, 1, None, 1])
    ]
    history_df = post_score_history(
        spark, create_data_dir(tmp_path, posts_landed=snapshots * 2)
    )
    assert_rows_equal(
        history_df.select("version", "score", "snapshots", "valid_to"),
        [(1, 1, 2, at(hours=2)), (2, None, 1, at(hours=3)), (3, 1, 1, None)],
    )
