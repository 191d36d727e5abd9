"""Job tests on small input tables with hand-computed expected results."""

from datetime import date

from shelftalk.plans.crawl.jobs import (
    category_sample,
    crawl_resume_plan,
    crawl_retry_outcomes,
)
from shelftalk.plans.discussion import jobs as discussion
from shelftalk.plans.files.jobs import infer_csv_types
from shelftalk.plans.forum.jobs import forum_hot_preview
from shelftalk.plans.language import jobs as language
from shelftalk.plans.ratings.jobs import rating_declines, reviewer_cohorts
from shelftalk.plans.staging.jobs import profile_inputs
from shelftalk.plans.warehouse.jobs import review_dashboard_cube
from shelftalk.streaming.jobs import stream_daily_ratings
from tests.builders import (
    START,
    create_data_dir,
    entry,
    failed_response,
    landed,
    page,
    post,
    product,
    product_item,
    review,
    comment_thread,
)
from tests.comparison import assert_rows_equal, collect_rows

CATEGORIES = [
    {"category": name.title(), "category_id": name} for name in ("lamps", "kites")
]


def test_profile_inputs(spark, tmp_path):
    ratings = [1.0, 3.0, 5.0, None, float("nan"), float("inf")]
    reviews = [
        review(1, None, review_rating=rating, review_title="") for rating in ratings
    ]
    profile_df = profile_inputs(spark, create_data_dir(tmp_path, reviews_raw=reviews))
    stats_by_column = {row[1]: row[2:] for row in collect_rows(profile_df)}
    assert len(stats_by_column) == 14
    assert stats_by_column["review_rating"] == (6, 1, 3, 3.0, 2.0, 1.0, 5.0)
    assert stats_by_column["product_sku"] == (6, 6, *[None] * 5)
    assert stats_by_column["review_title"] == (6, 0, *[None] * 5)
    assert stats_by_column["regular_price"] == (0, 0, 0, *[None] * 4)


def test_category_sample(spark, tmp_path):
    first_page_items = [
        product_item(1, reviews=0),
        product_item(2, reviews=0.5),
        product_item(3),
    ]
    review_items = [{"id": 8, "reviewer": [{"name": "Bo"}]}, {"id": 9}]
    data_dir = create_data_dir(
        tmp_path,
        categories=CATEGORIES,
        product_responses=landed(
            page("b", 1, products=[product_item(4)]),
            page("a", 2, 2, products=[product_item(None), product_item(5)]),
            page("a", 1, 2, products=first_page_items),
        ),
        review_responses=landed(
            page("3", 2, 2, reviews=review_items),
            page("3", 1, 2, reviews=[{"id": 7}]),
            page("4", 1, reviews=review_items),
        ),
    )
    columns = [
        "category",
        "product_no",
        "sku",
        "review_no",
        "review_id",
        "display_name",
    ]
    assert_rows_equal(
        category_sample(spark, data_dir).select(columns),
        [
            ("Lamps", 1, "3", 1, 7, "Anonymous"),
            ("Lamps", 1, "3", 2, 8, "Bo"),
            ("Lamps", 2, None, None, None, None),
            ("Kites", None, None, None, None, None),
        ],
    )


def test_crawl_resume_plan(spark, tmp_path):
    items = [product_item(sku) for sku in (0, 1, 1, 2, 3)] + [
        product_item(4, reviews=0)
    ]
    data_dir = create_data_dir(
        tmp_path,
        categories=CATEGORIES,
        product_responses=landed(
            page("open", 1, 3, products=items),
            failed_response("open", 2),
            failed_response("open", 2, status=None, error="timeout"),
            page("open", 3, 3, products=[product_item(5)]),
            page("done", 1, products=[]),
        ),
        review_responses=landed(
            failed_response("1", 1),
            page("1", 1, reviews=[]),
            page("2", 1, 2, reviews=[]),
        ),
    )
    assert_rows_equal(
        crawl_resume_plan(spark, data_dir),
        [
            ("products", "open", 2, 2, "timeout"),
            ("reviews", "2", 2, 0, "not_landed"),
            ("reviews", "3", 1, 0, "not_landed"),
        ],
    )


def test_forum_hot_preview(spark, tmp_path):
    posts = [
        post("a", title="unranked"),
        post("c", hot_rank=2, title="👍" * 51, selftext="x" * 201),
        post("b", hot_rank=2, selftext="", num_comments=0),
        *(post("d", hot_rank=1), post("d", hour=1)),
    ]
    replies = [
        entry("x", 0, author=None),
        entry("deep", 0, 0),
        entry("y", 1, body=None),
    ]
    data_dir = create_data_dir(
        tmp_path,
        posts_landed=posts,
        threads=[comment_thread("c", *replies), comment_thread("b", *replies)],
    )
    preview_df = forum_hot_preview(
        spark, data_dir, communities=["Lamps", "Empty"], posts=3
    )
    assert_rows_equal(
        preview_df.drop("subreddit", "url", "score", "num_comments"),
        [
            ("b", 1, None, "[No selftext]", None, None, None),
            ("c", 2, "👍" * 50 + "...", "x" * 200, 1, "[deleted]", "x..."),
            ("c", 2, "👍" * 50 + "...", "x" * 200, 2, "bo", None),
            ("a", 3, "unranked...", "[No selftext]", None, None, None),
        ],
    )


def test_infer_csv_types(spark, tmp_path):
    content = "header\n7,a,nan,12.0,1e3,,2024-01-01\n+8,5,4,3,,,\n"
    csv_file = {"file_id": 1, "dataset": "products", "content": content}
    data_dir = create_data_dir(tmp_path, csv_files=[csv_file])
    types_by_column = {
        row[1]: row[2:] for row in collect_rows(infer_csv_types(spark, data_dir))
    }
    assert types_by_column["sku"] == (2, "bigint", "string", False)
    assert types_by_column["customer_review_average"] == (2, "string", "double", True)
    assert types_by_column["customer_review_count"] == (2, "double", "int", True)
    assert types_by_column["regular_price"] == (1, "double", "double", False)
    assert types_by_column["url"] == (1, "string", "string", False)
    assert types_by_column["review_id"] == (0, "string", "bigint", True)


def test_review_dashboard_cube(spark, tmp_path):
    reviews = [
        review(1, review_comment="abcd"),
        review(2, review_comment=None, review_rating=2.0, reviewer_name="N/A"),
        review(
            3, None, review_comment="ab", review_rating=None, submission_time="never"
        ),
    ]
    data_dir = create_data_dir(
        tmp_path, reviews_raw=reviews, products_raw=[product("1")]
    )
    dated_review_groups = [
        *(
            ("Lamps", 2024, 1),
            ("Lamps", 2024, None),
            ("Lamps", None, 1),
            ("Lamps", None, None),
        ),
        *((None, 2024, 1), (None, 2024, None), (None, None, 1)),
    ]
    assert_rows_equal(
        review_dashboard_cube(spark, data_dir),
        [
            *(
                (grouping_id, *keys, 2, 1, 1, 3.5, 2.0)
                for grouping_id, keys in enumerate(dated_review_groups)
            ),
            *(
                (grouping_id, None, None, None, 1, 0, 0, None, 2.0)
                for grouping_id in range(7)
            ),
            (7, None, None, None, 3, 1, 1, 3.5, 2.0),
        ],
    )


def test_complaint_terms(spark, tmp_path):
    rated_texts = [
        (1, "dim dim loud lamp"),
        (2, "Loud, dim lamp"),
        (1, "dim loud lamp rare"),
        (1, None),
    ]
    rated_texts += [(5, "lamp"), (4, "bright lamp"), (3, "rare rare"), (None, "rare")]
    reviews = [
        review(i, review_rating=rating, review_comment=text)
        for i, (rating, text) in enumerate(rated_texts)
    ]
    reviews += [
        review(10 + i, "unknown", review_rating=1, review_comment="rare")
        for i in range(3)
    ]
    data_dir = create_data_dir(
        tmp_path, reviews_raw=reviews, products_raw=[product("1")]
    )
    assert_rows_equal(
        language.complaint_terms(spark, data_dir),
        [
            ("Lamps", 1, "dim", 3, 0, (4 / 6) / (1 / 4)),
            ("Lamps", 2, "loud", 3, 0, (4 / 6) / (1 / 4)),
            ("Lamps", 3, "lamp", 3, 2, (4 / 6) / (3 / 4)),
        ],
    )


def test_brand_voice(spark, tmp_path):
    names_by_sku = {"1": "Acme Lamp", "2": " ACME-2", "3": "Éclat fan", "4": "***"}
    data_dir = create_data_dir(
        tmp_path,
        products_raw=[product(sku, name=name) for sku, name in names_by_sku.items()],
        reviews_raw=[
            review(1),
            review(2, "2", review_rating=2),
            review(3, review_rating=None),
        ],
        posts_landed=[
            post("p", title="Éclat"),
            post("p", hour=1, title="Acme", selftext="acme's"),
            post("q", selftext="acmes eclat"),
        ],
        threads=[
            comment_thread(
                "lost", entry("c", 0, body="ÉCLAT, éclat"), entry("d", 1, body=None)
            )
        ],
    )
    expected = [("acme", 2, 3, 3.5, 1, 0), ("éclat", 1, 0, None, 0, 1)]
    assert_rows_equal(language.brand_voice(spark, data_dir), expected)


def test_representative_reviews(spark, tmp_path):
    rated_texts = [
        (5, "a b c d"),
        (4, "a a"),
        (5, "a"),
        (5, "z"),
        (5, "!"),
        (3, "a"),
        (1, "alone"),
    ]
    reviews = [
        review(i, review_rating=rating, review_comment=text)
        for i, (rating, text) in enumerate(rated_texts)
    ]
    assert_rows_equal(
        language.representative_reviews(
            spark, create_data_dir(tmp_path, reviews_raw=reviews)
        ),
        [
            ("1", "high", 4, 1, "a a", (0.5 + 1 + 0) / 3),
            ("1", "low", 1, 6, "alone", None),
        ],
    )


def test_rating_declines(spark, tmp_path):
    daily_ratings = {
        "falls": [5, 5, 3, 1, 1],
        "level": [3, 3, 3],
        "rises": [1, 5],
        "odd": [5, 0, 9],
    }
    rows = [
        (sku, day, rating)
        for sku, ratings in daily_ratings.items()
        for day, rating in enumerate(ratings, 1)
    ]
    reviews = [
        review(review_id, sku, review_rating=rating, submission_time=f"2024-01-0{day}")
        for review_id, (sku, day, rating) in enumerate(rows * 5)
    ]
    # Days 3 and 4 tie as the change point.
    assert_rows_equal(
        rating_declines(spark, create_data_dir(tmp_path, reviews_raw=reviews)),
        [("falls", date(2024, 1, 3), 10, 15, 5.0, 5 / 3, 10 / 3 * 6**0.5)],
    )


def test_thread_stats_reply_edges_and_community_overlap(spark, tmp_path):
    entries = [
        entry("a", 0, author="ann", created_utc=START.timestamp() + 90),
        entry("b", 0, 0, author="bo", created_utc=START.timestamp() + 60),
        entry("c", 0, 0, 0, author="bo"),
        entry("d", 0, 1, author=None),
        entry("e", 0, 2, author="bo"),
        entry("twin", 0, author="cy"),
        entry("stub", 1, kind="more", author="cy"),
        entry("f", 1, 0, author="ann"),
    ]
    data_dir = create_data_dir(
        tmp_path,
        posts_landed=[
            post("p", num_comments=0),
            post("q", subreddit="Kites", author="cy"),
        ],
        threads=[
            comment_thread("p"),
            comment_thread("p", *entries, hour=1),
            comment_thread("lost", *entries[:2]),
        ],
    )
    assert_rows_equal(
        discussion.thread_stats(spark, data_dir),
        [
            ("p", "Lamps", 0, 7, 2, 3, 3, 1, 60.0),
            ("q", "Kites", 1, 0, 0, 0, 0, 0, None),
        ],
    )
    assert_rows_equal(discussion.reply_edges(spark, data_dir), [("bo", "ann", 3, 2)])
    assert_rows_equal(
        discussion.community_overlap(spark, data_dir),
        [("Kites", "Lamps", 1, 3, 1, 1 / 3)],
    )


def test_stream_daily_ratings(spark, tmp_path):
    reviews = [
        *[review(1)] * 2,
        review(1, review_rating=2.9),
        review(2, "unknown", review_rating=None),
        review(3, submission_time="2024-03-03T23:00:00-02:00"),
        review(4, submission_time="soon"),
    ]
    data_dir = create_data_dir(
        tmp_path, reviews_raw=reviews, products_raw=[product("1")]
    )
    assert_rows_equal(
        stream_daily_ratings(spark, data_dir),
        [
            (date(2024, 3, 3), "Lamps", 2, 1, 3.5),
            (date(2024, 3, 3), None, 1, 0, None),
            (date(2024, 3, 4), "Lamps", 1, 0, 5.0),
        ],
    )


def test_crawl_retry_outcomes(spark, tmp_path):
    responses = landed(
        *(
            failed_response("a", 1),
            failed_response("a", 1, error="timeout"),
            page("a", 1, products=[]),
        ),
        *(
            failed_response("a", 2),
            page("a", 2, products=[]),
            page("a", 2, products=[]),
        ),
        *(failed_response("a", 3), failed_response("a", 3), failed_response("b", 1)),
        *(page("b", 2, products=[]), failed_response("b", 2)),
        failed_response("b", 3, error="timeout"),
    )
    same_timestamp = {"fetched_at": START}
    tied_responses = landed(
        failed_response("a", 1) | same_timestamp,
        page("a", 1, reviews=[]) | same_timestamp,
    )
    data_dir = create_data_dir(
        tmp_path, product_responses=responses, review_responses=tied_responses
    )
    assert_rows_equal(
        crawl_retry_outcomes(spark, data_dir),
        [
            ("products", "http", 4, 3, 2, 2 / 3, 630.0, 840.0),
            ("products", "timeout", 1, 0, 0, None, None, None),
            ("reviews", "http", 1, 1, 1, 1.0, 0.0, 0.0),
        ],
    )


def test_reviewer_cohorts(spark, tmp_path):
    submissions = [
        ("Ann", "2023-12-01", 5.0),
        ("ANN", "2024-01-01T00:30:00+01:00", 3.0),
        ("Ann", "2024-02-29", None),
        ("Bo", "2023-12-31", 1.0),
        ("Cy", "never", 1.0),
        ("Cy", "2024-02-01", 2.0),
        (None, "2023-11-01", 5.0),
    ]
    reviews = [
        review(
            review_id,
            reviewer_name=name,
            submission_time=submitted_at,
            review_rating=rating,
        )
        for review_id, (name, submitted_at, rating) in enumerate(submissions)
    ]
    assert_rows_equal(
        reviewer_cohorts(
            spark, create_data_dir(tmp_path, reviews_raw=reviews + reviews[:1])
        ),
        [
            (date(2023, 12, 1), 0, 2, 3, 3.0, 1.0),
            (date(2023, 12, 1), 2, 1, 1, None, 0.5),
            (date(2024, 2, 1), 0, 1, 1, 2.0, 1.0),
        ],
    )
