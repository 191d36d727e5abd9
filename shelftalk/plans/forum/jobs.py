"""Extract the top, newest and hot posts of the target communities, with their first comments.

Each extraction job accepts ``communities``, which defaults to those in the ``communities`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftalk.functions.text import default_if_empty, text_preview
from shelftalk.operators import forum
from shelftalk.operators.forum import COMMENT_COLUMNS, POST_COLUMNS
from shelftalk.operators.profiling import frequencies, null_counts, observe_metrics
from shelftalk.plans.inputs import (
    load_communities,
    load_listing,
    load_posts,
    load_threads,
)
from shelftalk.sources.output import Output
from shelftalk.sources.scratch import materialize
from shelftalk.sources.tables import read_table

TOP_POSTS = 5000

# Truncation lengths for the hot post preview, in Unicode code points.
TITLE_PREVIEW_LENGTH = 50
SELFTEXT_PREVIEW_LENGTH = 200
COMMENT_PREVIEW_LENGTH = 150


def forum_top_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    communities: list[str] | None = None,
    posts: int = TOP_POSTS,
) -> DataFrame:
    """Export each community's all-time top posts as CSV, with raw and trimmed text."""
    output = Output(spark, output_dir, "forum_top_posts")
    ranked_posts = load_listing(spark, data_dir, "top", posts, communities)
    top = materialize(forum.project_posts(ranked_posts, ["post_rank"]))
    output.report(
        "top_posts", {"posts": output.csv("top_posts", top.select(*POST_COLUMNS))}
    )
    output.report_table("posts_per_community", frequencies(top, "subreddit", "posts"))
    return top


def forum_top_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    communities: list[str] | None = None,
    posts: int = TOP_POSTS,
    comments: int = 10,
) -> DataFrame:
    """Export each community's top posts and their first comments, and return the comments."""
    output = Output(spark, output_dir, "forum_top_comments")
    return _extract_top_posts(data_dir, output, communities, posts, comments)[1]


def forum_top_harvest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    communities: list[str] | None = None,
    posts: int = TOP_POSTS,
    comments: int = 10,
) -> DataFrame:
    """Export each community's top posts and their first comments, and return them joined."""
    output = Output(spark, output_dir, "forum_top_harvest")
    return _join_posts_and_comments(
        *_extract_top_posts(data_dir, output, communities, posts, comments)
    )


def forum_new_harvest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    communities: list[str] | None = None,
    posts: int = 100,
    comments: int = 5,
) -> DataFrame:
    """Export the newest posts and their first comments as CSV, partitioned by community.

    Only the target communities' directories are overwritten; empty ones get a header-only file.
    """
    output = Output(spark, output_dir, "forum_new_harvest")
    ranked_posts = load_listing(spark, data_dir, "new", posts, communities)
    new_posts = materialize(forum.project_posts(ranked_posts, ["post_rank"]))
    threads = read_table(spark, data_dir, "threads")
    post_comments = materialize(
        forum.get_comments_for_posts(new_posts, threads, comments)
    )
    targets = load_communities(spark, data_dir, communities)
    row_counts = {
        "posts": output.csv_per_group(
            "new_posts", new_posts.drop("post_rank"), targets
        ),
        "comments": output.csv_per_group(
            "new_comments", post_comments.drop("position"), targets
        ),
    }
    output.report("new_harvest", row_counts)
    return _join_posts_and_comments(new_posts, post_comments)


def forum_hot_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    communities: list[str] | None = None,
    posts: int = 5,
    comments: int = 2,
) -> DataFrame:
    """Preview each community's hot posts and their first comments, with text truncated."""
    hot_posts = materialize(load_listing(spark, data_dir, "hot", posts, communities))
    post_comments = forum.get_comments_for_posts(
        hot_posts, read_table(spark, data_dir, "threads"), comments
    )
    selftext = text_preview(col("selftext"), SELFTEXT_PREVIEW_LENGTH)
    return forum.join_comments(hot_posts, post_comments).select(
        "subreddit",
        "id",
        "post_rank",
        text_preview(col("title"), TITLE_PREVIEW_LENGTH, "...").alias("title_preview"),
        "url",
        "score",
        "num_comments",
        default_if_empty(selftext, "[No selftext]").alias("selftext_preview"),
        "position",
        "comment_author",
        text_preview(col("body_raw"), COMMENT_PREVIEW_LENGTH, "...").alias(
            "comment_preview"
        ),
    )


def flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten comment trees to rows in breadth-first order, each with its parent ID."""
    comments = forum.flatten_threads(read_table(spark, data_dir, "threads"))
    with_parent_ids = forum.with_parent(comments, parent_id="comment_id")
    return forum.project_comments(with_parent_ids, ["position", "depth", "parent_id"])


def clean_forum_texts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate all posts and comments and publish them as one clean table in Parquet and CSV.

    Covers every community. Text is trimmed and lowercased; missing or deleted text becomes empty.
    """
    output = Output(spark, output_dir, "clean_forum_texts")
    feed = read_table(spark, data_dir, "comment_feed")
    threads = read_table(spark, data_dir, "threads")
    posts = load_posts(spark, data_dir)
    cleaned = forum.standardize_texts(forum.get_distinct_texts(posts, threads, feed))
    cleaned, null_metrics = observe_metrics(cleaned, **null_counts(cleaned.columns))
    published = output.parquet("forum_clean", cleaned)
    counts = {
        "post_rows": read_table(spark, data_dir, "posts_landed").count(),
        "thread_rows": forum.get_latest_comments(
            load_threads(spark, data_dir), ["kind"]
        ).count(),
        "feed_rows": feed.count(),
    }
    input_count = sum(counts.values())
    output_count = output.csv("forum_clean", published)
    output.report(
        "deduplication",
        counts
        | {"kept_rows": output_count, "removed_rows": input_count - output_count},
    )
    output.report("nulls_after_filling", null_metrics.get)
    return published


def community_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    communities: list[str] | None = None,
    posts: int = TOP_POSTS,
) -> DataFrame:
    """Count landed and extracted posts per community, including targets with no posts."""
    targets = load_communities(spark, data_dir, communities)
    return forum.count_posts_by_community(load_posts(spark, data_dir), targets, posts)


def _extract_top_posts(
    data_dir: str,
    output: Output,
    communities: list[str] | None,
    posts: int,
    comments: int,
) -> tuple[DataFrame, DataFrame]:
    spark = output.spark
    top = forum_top_posts(
        spark, data_dir, output.folder, communities=communities, posts=posts
    )
    threads = read_table(spark, data_dir, "threads")
    post_comments = materialize(forum.get_comments_for_posts(top, threads, comments))
    rows_written = output.csv(
        "top_comments", post_comments.select(*COMMENT_COLUMNS, "subreddit")
    )
    output.report("top_comments", {"comments": rows_written})
    return top, post_comments


def _join_posts_and_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    return forum.join_comments(posts, comments).select(
        "subreddit",
        "id",
        "post_rank",
        "title",
        "created_utc",
        "author",
        "selftext_cleaned_basic",
        "position",
        "comment_id",
        "comment_author",
        "body_cleaned_basic",
    )
