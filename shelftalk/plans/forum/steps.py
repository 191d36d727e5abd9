"""Individual forum extraction steps, each run over all landed posts or comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelftalk.functions import text
from shelftalk.operators import forum, ordered
from shelftalk.plans.forum.jobs import TITLE_PREVIEW_LENGTH, TOP_POSTS
from shelftalk.plans.inputs import load_communities, load_listing, load_posts
from shelftalk.sources.tables import read_table


def filter_communities(
    spark: SparkSession, data_dir: str, *, communities: list[str] | None = None
) -> DataFrame:
    """Return the latest snapshot of each post in the target communities."""
    targets = load_communities(spark, data_dir, communities)
    return forum.filter_communities(load_posts(spark, data_dir), targets)


def filter_has_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose latest snapshot reports at least one comment."""
    return forum.filter_has_comments(load_posts(spark, data_dir))


def top_posts(
    spark: SparkSession, data_dir: str, *, posts: int = TOP_POSTS
) -> DataFrame:
    """Return the highest-scoring raw posts in each target community."""
    return load_listing(spark, data_dir, "top", posts)


def newest_posts(spark: SparkSession, data_dir: str, *, posts: int = 100) -> DataFrame:
    """Return the newest raw posts in each target community."""
    return load_listing(spark, data_dir, "new", posts)


def hot_posts(spark: SparkSession, data_dir: str, *, posts: int = 5) -> DataFrame:
    """Return the highest-ranked raw posts in each target community's hot listing."""
    return load_listing(spark, data_dir, "hot", posts)


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the latest snapshot of each post to the output schema."""
    return forum.project_posts(load_posts(spark, data_dir))


def project_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project live feed comments to the output schema and drop duplicate rows."""
    feed = read_table(spark, data_dir, "comment_feed")
    return forum.project_comments(feed, ["subreddit"]).distinct()


def drop_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments in the latest thread snapshots, excluding load-more placeholders."""
    fields = ["comment_id", "kind", "author", "body", "score", "created_utc"]
    return forum.get_latest_comments(read_table(spark, data_dir, "threads"), fields)


def first_comments(
    spark: SparkSession, data_dir: str, *, comments: int = 10
) -> DataFrame:
    """Return the first N comments of each thread in breadth-first order."""
    flattened = forum.flatten_threads(read_table(spark, data_dir, "threads"), comments)
    return forum.project_comments(flattened, ["position"])


def comments_for_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all comments, with their community, for posts whose latest snapshot reports any."""
    threads = read_table(spark, data_dir, "threads")
    return forum.get_comments_for_posts(load_posts(spark, data_dir), threads)


def position_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each post's live feed comments, ordered by creation time."""
    order_by = ["created_utc", "comment_id"]
    feed = (
        read_table(spark, data_dir, "comment_feed")
        .select("submission_id", *order_by)
        .distinct()
    )
    return ordered.position_in_group(feed, ["submission_id"], order_by)


def author_or_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post snapshot's author, with a placeholder for deleted accounts."""
    author = text.author_or_deleted(col("author")).alias("author")
    return read_table(spark, data_dir, "posts_landed").select(
        "id", "fetched_at", author
    )


def default_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post snapshot's text, or a placeholder if it is empty."""
    selftext = text.default_if_empty(col("selftext"), "[No selftext]").alias("selftext")
    return read_table(spark, data_dir, "posts_landed").select(
        "id", "fetched_at", selftext
    )


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post snapshot's text with leading and trailing Unicode whitespace removed."""
    selftext = text.strip_whitespace(col("selftext")).alias("selftext")
    return read_table(spark, data_dir, "posts_landed").select(
        "id", "fetched_at", selftext
    )


def text_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post snapshot's title and its truncated preview."""
    titles = read_table(spark, data_dir, "posts_landed").select(
        "id", "fetched_at", "title"
    )
    preview = text.text_preview(col("title"), TITLE_PREVIEW_LENGTH, "...")
    return titles.withColumn("title_preview", preview)
