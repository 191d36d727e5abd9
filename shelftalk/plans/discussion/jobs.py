"""Compute metrics for forum threads, authors and communities, and link posts to products."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.analytics import discussion
from shelftalk.plans.inputs import load_catalog, load_posts, load_reviews, load_threads
from shelftalk.sources.output import Output
from shelftalk.sources.tables import read_table


def thread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute thread statistics and ingestion coverage for each post."""
    threads = load_threads(spark, data_dir, "author", "created_utc")
    return discussion.compute_thread_stats(load_posts(spark, data_dir), threads)


def forum_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, comments, active authors and new authors per community and day."""
    return discussion.compute_daily_activity(_load_contributions(spark, data_dir))


def forum_top_authors(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the top authors in each community, ranked by post and comment score."""
    return discussion.get_top_authors(_load_contributions(spark, data_dir), top)


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors shared between communities, to identify more communities to ingest."""
    return discussion.compute_community_overlap(_load_contributions(spark, data_dir))


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge list of the author reply graph from the landed threads."""
    return discussion.build_reply_edges(load_threads(spark, data_dir, "author"))


def author_influence(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank authors by PageRank over the reply graph."""
    return discussion.compute_author_pagerank(
        load_threads(spark, data_dir, "author"), iterations, damping
    )


def rebuild_comment_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild comment trees from the live feed, where each comment references only its parent."""
    return discussion.build_comment_trees(read_table(spark, data_dir, "comment_feed"))


def post_score_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each post's score, comment count and text history with validity intervals (SCD2)."""
    history = discussion.build_score_history(
        read_table(spark, data_dir, "posts_landed")
    )
    return Output(spark, output_dir, "post_score_history").parquet(
        "post_history", history
    )


def product_forum_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products and their review metrics to the forum posts that link to them."""
    return discussion.link_posts_to_products(
        load_posts(spark, data_dir),
        load_catalog(spark, data_dir),
        load_reviews(spark, data_dir),
    )


def _load_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    threads = load_threads(spark, data_dir, "author", "score", "created_utc")
    return discussion.union_posts_and_comments(load_posts(spark, data_dir), threads)
