"""Tests for pagination rules, extraction outputs and restart recovery."""

import json
from random import Random

import pytest

from shelftalk.operators import extraction, paging
from shelftalk.plans.crawl import jobs
from shelftalk.sources.output import Output
from tests.builders import (
    SimulatedCrash,
    add_table_file,
    read_csv_records,
    create_data_dir,
    failed_response,
    landed,
    page,
    product_item,
    report,
    table,
)
from tests.comparison import assert_rows_equal, collect_rows

LAMP_CATEGORIES = [{"category": "Lamps", "category_id": "lamps"}]


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def crawl(tmp_path):
    items = [
        product_item(5),
        product_item("5"),
        product_item(0),
        product_item(6, reviews=0),
    ]
    reviews = [{"id": 1, "sku": 5, "title": ""}, {"id": 2, "sku": "other"}]
    return create_data_dir(
        tmp_path,
        categories=LAMP_CATEGORIES,
        product_responses=landed(
            failed_response("all", 1, body="busy"), page("all", 1, products=items)
        ),
        review_responses=landed(
            *(page(sku, 1, reviews=reviews) for sku in ("5", "0", "6"))
        ),
    )


def test_valid_pages_match_sequential_pagination(spark, tmp_path):
    rng = Random(2)
    responses = [page("long", n, 900, products=[{}]) for n in range(1, 700) if n != 600]
    for key in map(str, range(200)):
        for page_num in rng.choices(range(6), k=10):
            items = [{}] * rng.randint(0, 2)
            success = page(
                key, page_num, rng.choice([None, 2, 4, 9, 9]), products=items
            )
            responses.append(
                rng.choice([success, success, success, failed_response(key, page_num)])
            )
    rng.shuffle(responses)
    responses = landed(*responses)

    latest_responses = {
        (r["request_key"], r["page"]): r for r in responses if r["status"] == 200
    }
    expected = []
    for key in {key for key, _ in latest_responses}:
        page_num, total_pages, items = 1, 1, 0
        while page_num <= total_pages and (key, page_num) in latest_responses:
            body = json.loads(latest_responses[key, page_num]["body"])
            items += len(body["products"])
            expected.append(
                (key, page_num, latest_responses[key, page_num]["response_id"], items)
            )
            page_num = page_num + 1
            total_pages = body.get("totalPages", 1)

    pages_df = jobs.valid_page_prefix(
        spark, create_data_dir(tmp_path, product_responses=responses)
    )
    assert_rows_equal(
        collect_rows(pages_df, "request_key", "page", "response_id", "running_items"),
        expected,
    )


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    body = '{"products": null, "products": [{"sku": 1, "sku": 2}]}'
    data_dir = create_data_dir(
        tmp_path, product_responses=landed(page("all", 1) | {"body": body})
    )
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert collect_rows(jobs.scan_product_pages(session, data_dir), "sku") == [("2",)]
    assert jobs.response_errors(session, data_dir).isEmpty()
    assert session.conf.getAll == original_conf


def test_body_with_trailing_content_is_invalid_json(spark, tmp_path):
    # These synthetic bodies mimic the wrapper array used to parse a response body.
    bodies = [
        f'{{"products":[]}}{suffix}'
        for suffix in (',"end of landed body"] junk', ",42]", "]")
    ]
    responses = landed(*(page("all", 1) | {"body": body} for body in bodies))
    errors_df = jobs.response_errors(
        spark, create_data_dir(tmp_path, product_responses=responses)
    )
    assert collect_rows(errors_df, "error_class") == [("bad_json",)] * 3


def test_catalog_is_uncapped_by_default(spark, tmp_path):
    items = [product_item(sku) for sku in range(1, 1301)]
    pages = [
        page("all", n + 1, 13, products=items[100 * n : 100 * n + 100])
        for n in range(13)
    ]
    reviews = [
        {"id": 1, "sku": 1300},
        {"id": 1, "sku": 1300},
        {"id": 2, "sku": 7},
        {"id": 3},
    ]
    data_dir = create_data_dir(
        tmp_path,
        categories=LAMP_CATEGORIES,
        product_responses=landed(*pages),
        review_responses=landed(
            page("1300", 1, reviews=reviews), page("x", 1, reviews=reviews)
        ),
    )
    expected_counts = {str(sku): 0 for sku in range(1, 1301)} | {"1300": 2, "7": 1}
    assert_rows_equal(
        jobs.extract_catalog(spark, data_dir).select("sku", "reviews"),
        list(expected_counts.items()),
    )


def test_cap_applies_at_page_boundaries_and_counts_only_matching_products(
    spark, tmp_path
):
    items = [product_item(1), product_item(2), product_item(3, category="sofas")]
    pages = landed(
        *(page("all", page_num, 4, products=items) for page_num in range(1, 5))
    )
    data_dir = create_data_dir(tmp_path, product_responses=pages)

    capped_df = jobs.cap_by_page(spark, data_dir, product_cap=6)
    assert_rows_equal(
        capped_df.select("page", "items_before").distinct(), [(1, 0), (2, 3)]
    )
    assert (
        jobs.extract_products(
            spark, data_dir, category_ids=["lamps"], product_cap=5
        ).count()
        == 6
    )


def test_category_join_matches_inline_filter(spark):
    items = [product_item(1), product_item(2, category="sofas"), {"sku": 3}]
    items[0]["categoryPath"] *= 2
    responses_df = table(
        spark, "product_responses", landed(page("all", 1, products=items))
    )
    items_df = paging.explode_response_items(
        paging.decode_responses(responses_df, "products")
    )
    for inline_limit in (0, 10):
        filtered_df = extraction.filter_categories(
            items_df, table(spark, "categories", LAMP_CATEGORIES), inline_limit
        )
        assert_rows_equal(filtered_df.select("item.sku"), [("1",)])


def test_extraction_writes_products_reviews_and_failed_responses(spark, crawl, out):
    reviews_df = jobs.extract_reviews(spark, crawl, str(out))

    assert_rows_equal(
        reviews_df.select("product_sku", "review_title"), [("5", ""), ("other", None)]
    )
    assert [record["sku"] for record in read_csv_records(out / "products_raw.csv")] == [
        "5",
        "5",
        "0",
    ]
    assert report(out, "products_collected") == {"products": 3}
    assert report(out, "reviews_collected") == {"reviews": 2}
    outcomes = report(out, "product_responses")
    assert (outcomes["good"], outcomes["http"], outcomes["timeout"]) == (1, 1, 0)
    failed_df = spark.read.parquet(str(out / "failed_product_responses.parquet"))
    assert_rows_equal(failed_df.select("error_class", "body"), [("http", "busy")])

    assert (
        jobs.extract_reviews(spark, crawl, str(out), category_ids=["none"]).count() == 0
    )
    assert len(read_csv_records(out / "products_raw.csv")) == 3
    assert len(read_csv_records(out / "reviews_raw.csv")) == 2


def test_restart_skips_completed_extract(spark, crawl, out, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(jobs, "publish_folder", stop)
        jobs.responses_to_clean_reviews(spark, crawl, str(out))

    monkeypatch.setattr(jobs, "Extractor", stop)
    assert jobs.responses_to_clean_reviews(spark, crawl, str(out)).count() == 2


def test_stale_or_partial_extract_is_rebuilt(spark, crawl, out, monkeypatch):
    baseline_rows = collect_rows(
        jobs.responses_to_clean_reviews(spark, crawl, str(out))
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Output, "csv_if_nonempty", stop)
        jobs.responses_to_clean_reviews(spark, crawl, str(out), category_ids=["none"])
    assert_rows_equal(
        jobs.responses_to_clean_reviews(spark, crawl, str(out)), baseline_rows
    )

    retry = landed(page("5", 1, reviews=[{"id": 9}]))[0] | {"response_id": 99}
    add_table_file(crawl, "review_responses", [retry])
    assert collect_rows(
        jobs.responses_to_clean_reviews(spark, crawl, str(out)), "review_id"
    ) == [(9,)]
