"""Test that streaming results match batch results regardless of arrival order, batch size or restarts."""

import pytest
from shelftalk.sources.tables import stream_table
from shelftalk.streaming import jobs
from shelftalk.streaming.runner import run_stream
from tests.builders import (
    add_table_file,
    create_data_dir,
    landed,
    live_comment,
    page,
    post,
)
from tests.comparison import assert_rows_equal, collect_rows

STREAMED_TABLES = {
    "stream_clean_reviews": ["reviews_raw"],
    "stream_daily_ratings": ["reviews_raw"],
    "stream_crawl_progress": ["review_responses"],
    "stream_response_health": ["product_responses", "review_responses"],
    "stream_current_posts": ["posts_landed"],
    "stream_comment_sessions": ["comment_feed"],
    "stream_early_comments": ["posts_landed", "comment_feed"],
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def test_late_comment_merges_two_existing_sessions(spark, tmp_path, out):
    comments = [live_comment("a", "p", -1), live_comment("c", "p", 3599)]
    data_dir = create_data_dir(tmp_path, comment_feed=comments)
    assert jobs.stream_comment_sessions(spark, data_dir, str(out)).count() == 2

    add_table_file(
        data_dir,
        "comment_feed",
        [live_comment("b", "p", 1799, parent_id="a", score=4), *comments],
    )
    sessions_df = jobs.stream_comment_sessions(spark, data_dir, str(out))
    assert_rows_equal(
        sessions_df.select("comments", "replies", "total_score"), [(3, 1, 4)]
    )


def test_comment_is_buffered_until_post_arrives(spark, tmp_path, out):
    comments = [live_comment("last", "p", 86400), live_comment("late", "p", 86400.5)]
    data_dir = create_data_dir(tmp_path, comment_feed=comments)
    assert jobs.stream_early_comments(spark, data_dir, str(out), lanes=97).count() == 0
    with pytest.raises(ValueError, match="97 lanes"):
        jobs.stream_early_comments(spark, data_dir, str(out), lanes=2)

    add_table_file(data_dir, "posts_landed", [post("p"), post("p", hour=1)])
    add_table_file(data_dir, "comment_feed", comments)
    assert collect_rows(
        jobs.stream_early_comments(spark, data_dir, str(out)), "comment_id"
    ) == [("last",)]


def read_join_state(spark, output_dir, join_side):
    reader = spark.read.format("statestore").option("joinSide", join_side)
    return reader.load(str(output_dir / "early_comments.parquet.checkpoint"))


def test_salting_spreads_hot_post_across_partitions_with_few_replicas(
    spark, tmp_path, out, configure
):
    configure({"spark.sql.shuffle.partitions": "12"})
    posts = [post("viral"), *(post(f"quiet{i}") for i in range(49))]
    comments = [live_comment(f"c{i}", "viral", i) for i in range(400)]
    data_dir = create_data_dir(tmp_path, posts_landed=posts, comment_feed=comments)
    assert jobs.stream_early_comments(spark, data_dir, str(out)).count() == len(
        comments
    )

    assert read_join_state(spark, out, "right").count() == 4 * len(posts)
    partition_sizes = dict(
        read_join_state(spark, out, "left").groupBy("partition_id").count().collect()
    )
    assert sum(partition_sizes.values()) == len(comments) and max(
        partition_sizes.values()
    ) < 0.6 * len(comments)


def test_early_comments_handles_duplicates_nulls_and_conflicting_post_timestamps(
    spark, tmp_path
):
    backdated_post = post("p", hour=2, created_utc=post("p")["created_utc"] - 10)
    posts = [post("p"), post("p"), post("p", hour=1), backdated_post, post(None)]
    posts.append(post("undated", created_utc=None))
    comments = [
        live_comment("twice", "p", 5, author="bo"),
        live_comment("twice", "p", 5, author="bo"),
        live_comment("between", "p", -10),
        live_comment("undated", "p", 0, created_utc=None),
        *(
            live_comment(f"of {post_id}", post_id, 5)
            for post_id in (None, "unknown", "undated")
        ),
    ]
    data_dir = create_data_dir(tmp_path, posts_landed=posts, comment_feed=comments)
    assert_rows_equal(
        jobs.stream_early_comments(spark, data_dir).select(
            "comment_id", "delay_seconds", "author"
        ),
        [("twice", 5.0, "bo"), ("twice", 15.0, "bo"), ("between", 0.0, "[deleted]")],
    )


def test_stream_restores_session_conf_and_stops_queries(spark, tmp_path):
    original_conf = spark.conf.getAll
    duplicate_key_page = page("1", 1) | {"body": '{"reviews": null, "reviews": [{}]}'}
    data_dir = create_data_dir(tmp_path, review_responses=landed(duplicate_key_page))
    assert collect_rows(jobs.stream_crawl_progress(spark, data_dir), "collected") == [
        (1,)
    ]
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_state_store_disk_preallocation_is_disabled(spark, tmp_path, out):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    conf_values = []
    posts_df = stream_table(
        spark, create_data_dir(tmp_path, posts_landed=[post("p")]), "posts_landed"
    )

    def record_conf_value(batch_df, _):
        conf_values.append(batch_df.sparkSession.conf.get(conf_key, None))

    run_stream(
        spark,
        posts_df.writeStream.foreachBatch(record_conf_value),
        str(out),
        follow=False,
    )
    assert conf_values == ["false"]
