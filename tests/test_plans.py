"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelftalk.models.biases import compute_debiased_ratings
from shelftalk.operators import cleaning, extraction, graphs, paging
from shelftalk.plans.cards.jobs import card_catalog_match
from shelftalk.plans.crawl import landed
from shelftalk.plans.crawl.jobs import category_sample
from shelftalk.plans.discussion import jobs as discussion
from shelftalk.plans.inputs import load_clean
from shelftalk.plans.staging.jobs import duplicate_audit
from shelftalk.plans.staging.steps import filter_by_sku
from tests.builders import product, table
from tests.comparison import collect_rows

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_cleaning_runs_in_jvm_and_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(load_clean(spark, sample_dir))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_skew_join_splits_hot_sku_between_aggregations_on_join_key(
    spark, configure, plan_of
):
    configure(SKEW_JOIN_CONF)
    reviews_df = spark.range(150_000).selectExpr(
        "id", "string(if(id % 3 = 0, 1, id)) AS product_sku"
    )
    products_df = cleaning.get_product_details(
        table(spark, "products_raw", [product("1"), product("2")])
    )
    joined_df = cleaning.join_products(reviews_df, products_df)
    totals_df = (
        joined_df.groupBy("product_sku")
        .agg(F.sum("id"), F.max("name").alias("name"))
        .dropna()
    )
    assert len(totals_df.collect()) == 2
    assert "skew=true" in plan_of(totals_df)


def test_skew_join_splits_pagerank_pool_node(spark, configure, plan_of):
    configure(SKEW_JOIN_CONF)
    edges_df = spark.range(40_000).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS weight"
    )
    rank_sum_df = graphs.page_rank(edges_df, 1, 0.85).agg(F.sum("rank"))
    assert rank_sum_df.collect()[0][0] == pytest.approx(1)
    assert "skew=true" in plan_of(rank_sum_df)


def test_bias_fitting_excludes_anonymous_ratings_from_joins(spark, capsys):
    name_expr = "if(id % 3 = 0, 'anonymous', string(id)) AS reviewer_name"
    clean_df = spark.range(90).selectExpr(
        "string(id) AS product_sku", name_expr, "3 AS review_rating"
    )
    compute_debiased_ratings(clean_df, 2, 5).explain("formatted")
    pushed_filters = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert (
        sum("Not(EqualTo(reviewer_name,anonymous))" in line for line in pushed_filters)
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        discussion.reply_edges,
        discussion.author_influence,
        discussion.thread_stats,
        discussion.forum_daily_activity,
        discussion.forum_top_authors,
        discussion.community_overlap,
    ],
)
def test_forum_reports_prune_comment_body_column(
    spark, odd_dir, capsys, monkeypatch, job
):
    for module in ("shelftalk.analytics.discussion", "shelftalk.operators.graphs"):
        monkeypatch.setattr(f"{module}.materialize", lambda df: df)
    options = {"iterations": 0} if job is discussion.author_influence else {}
    job(spark, odd_dir, **options).explain("formatted")
    scans = re.findall("ReadSchema: .*tree_path.*", capsys.readouterr().out)
    assert scans and not any("body" in scan for scan in scans)
    assert job is not discussion.reply_edges or len(scans) == 1


def test_category_sample_decodes_only_listings_of_sampled_products(
    spark, sample_dir, plan_of, monkeypatch
):
    store_calls, original_store = [], landed.store

    def spy_store(decoded_df, *args):
        store_calls.append((plan_of(decoded_df), original_store(decoded_df, *args)))
        return store_calls[-1][1]

    monkeypatch.setattr(landed, "store", spy_store)
    skus = set(collect_rows(category_sample(spark, sample_dir), "sku"))
    plan, reviews_df = store_calls[-1]
    assert "In(request_key" in plan
    assert set() < set(collect_rows(reviews_df.select("request_key"))) <= skus


def test_documents_are_parsed_once(spark, sample_dir, plan_of):
    successful_df = landed.decode(spark, sample_dir, "reviews").filter(
        paging.is_successful()
    )
    assert (
        plan_of(
            extraction.project_reviews(paging.explode_response_items(successful_df))
        ).count("parseJson")
        == 1
    )
    assert plan_of(card_catalog_match(spark, sample_dir)).count("ArrowEvalPython") == 1


def test_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    assert "EqualTo(product_sku,17)" in plan_of(
        filter_by_sku(spark, sample_dir, sku="17")
    )
    assert "review_comment" not in plan_of(duplicate_audit(spark, sample_dir))
