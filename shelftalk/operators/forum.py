"""Forum posts and comment threads: latest snapshots, listings and flattened comments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline,
    least,
    length,
    lit,
    lower,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from shelftalk.functions.text import (
    DELETED,
    author_or_deleted,
    default_if_empty,
    strip_whitespace,
)
from shelftalk.functions.times import date_parts, epoch_to_timestamp
from shelftalk.operators.joins import lookup_join, union_batches
from shelftalk.operators.ranking import first_per_key, top_per_key
from shelftalk.sources.scratch import materialize

POST_COLUMNS = (
    "id",
    "title",
    "url",
    "score",
    "num_comments",
    "created_utc",
    "author",
    "subreddit",
    "selftext_raw",
    "selftext_cleaned_basic",
)

COMMENT_COLUMNS = (
    "comment_id",
    "submission_id",
    "author",
    "body_raw",
    "body_cleaned_basic",
    "score",
    "created_utc",
)

# Markers the forum substitutes for deleted or removed text.
REMOVED_TEXT_MARKERS = (DELETED, "[removed]")

# Sort column and direction for each forum listing.
LISTING_SORT_ORDERS = {
    "top": ("score", desc_nulls_last),
    "new": ("created_utc", desc_nulls_last),
    "hot": ("hot_rank", asc_nulls_last),
}


def get_latest_posts(snapshots: DataFrame) -> DataFrame:
    """Return the most recently fetched snapshot of each post."""
    return first_per_key(snapshots, ["id"], [desc("fetched_at")])


def get_latest_threads(snapshots: DataFrame) -> DataFrame:
    """Return the most recently fetched snapshot of each post's comment forest."""
    return first_per_key(snapshots, ["submission_id"], [desc("fetched_at")])


def filter_communities(posts: DataFrame, communities: DataFrame) -> DataFrame:
    """Keep posts from the given communities."""
    return lookup_join(
        posts, communities.select("subreddit"), ["subreddit"], "left_semi"
    )


def filter_has_comments(posts: DataFrame) -> DataFrame:
    """Keep posts whose reported comment count is positive."""
    return posts.filter(col("num_comments") > 0)


def list_posts(
    snapshots: DataFrame, communities: DataFrame, listing: str, n: int
) -> DataFrame:
    """Return the first ``n`` posts of a listing per community, numbered in ``post_rank``.

    Ranking uses only the keys and sort column. The top keys are materialized so that Spark knows
    they are small and can join back the post text without shuffling all snapshots.
    """
    sort_column, direction = LISTING_SORT_ORDERS[listing]
    latest = get_latest_posts(
        snapshots.select("id", "fetched_at", "subreddit", sort_column)
    )
    community_posts = filter_communities(latest, communities)
    ranked = top_per_key(
        community_posts, ["subreddit"], [direction(sort_column), "id"], n, "post_rank"
    )
    top_keys = materialize(ranked.select("id", "fetched_at", "post_rank"))
    return get_latest_posts(
        lookup_join(snapshots, top_keys, ["id", "fetched_at"], "inner")
    )


def project_posts(posts: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select ``POST_COLUMNS``, with raw and stripped text, followed by ``extra_columns``."""
    text = default_if_empty(col("selftext"))
    return posts.withColumns(
        {
            "author": author_or_deleted(col("author")),
            "selftext_raw": text,
            "selftext_cleaned_basic": strip_whitespace(text),
        }
    ).select(*POST_COLUMNS, *extra_columns)


def project_comments(
    comments: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``COMMENT_COLUMNS``, with raw and stripped text, followed by ``extra_columns``."""
    return comments.withColumns(
        {
            "author": author_or_deleted(col("author")),
            "body_raw": col("body"),
            "body_cleaned_basic": strip_whitespace(col("body")),
        }
    ).select(*COMMENT_COLUMNS, *extra_columns)


def is_placeholder(entry: Column) -> Column:
    """Return whether a thread entry is a load-more link."""
    return entry["kind"].eqNullSafe("more")


def filter_valid_comments(entries: Column) -> Column:
    """Remove placeholders and entries with a null or empty ``tree_path`` from a thread."""
    return F.filter(
        entries,
        lambda entry: ~is_placeholder(entry) & (array_size(entry["tree_path"]) > 0),
    )


def get_latest_comments(threads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the given fields of every comment in the latest threads, unordered.

    Entries are pruned to these fields before the threads are shuffled.
    """
    pruned = transform(
        filter_valid_comments(col("comments")),
        lambda entry: struct(*(entry[name].alias(name) for name in fields)),
    )
    latest = get_latest_threads(threads.withColumn("comments", pruned))
    return latest.select("submission_id", inline("comments"))


def flatten_threads(threads: DataFrame, max_per_thread: int | None = None) -> DataFrame:
    """Explode the latest threads into comment rows, optionally limited to ``max_per_thread`` each.

    ``position`` follows breadth-first order: ``depth``, then sibling positions, then array index.
    Each thread is a single row, so its comment array is sorted without a shuffle.
    """
    keyed = transform(
        filter_valid_comments(col("comments")),
        lambda entry, index: struct(
            array_size(entry["tree_path"]).alias("depth"),
            entry["tree_path"].alias("path"),
            index.alias("index"),
            entry.alias("entry"),
        ),
    )
    ordered = sort_array(keyed)
    if max_per_thread is not None:
        ordered = F.slice(ordered, 1, max_per_thread)
    nodes = get_latest_threads(threads).select(
        "submission_id", posexplode(ordered).alias("offset", "node")
    )
    position = (col("offset") + 1).alias("position")
    return nodes.select("submission_id", position, "node.depth", "node.entry.*")


def with_parent(comments: DataFrame, **parent_columns: str) -> DataFrame:
    """Add columns from each flattened comment's parent, e.g. ``parent_id='comment_id'``.

    The parent is the thread's first comment whose path equals the child's minus its last element.
    Each comment is duplicated into a source row keyed by its own path and a lookup row keyed by its
    parent's. Both stay in the thread's partition, avoiding another shuffle or flattening pass.
    """
    path = col("tree_path")
    is_lookup = col("_asks")
    path_key = when(is_lookup, F.slice(path, 1, col("depth") - 1)).otherwise(path)
    path_window = Window.partitionBy("submission_id", "_under")
    parent_values = {
        name: min_by(source, when(~is_lookup, col("position"))).over(path_window)
        for name, source in parent_columns.items()
    }
    duplicated = comments.withColumn("_asks", explode(lit([False, True])))
    return (
        duplicated.withColumn("_under", path_key)
        .withColumns(parent_values)
        .filter(is_lookup)
        .drop("_asks", "_under")
    )


def get_comments_for_posts(
    posts: DataFrame, threads: DataFrame, max_per_post: int | None = None
) -> DataFrame:
    """Return comments, with ``subreddit`` and ``position``, for posts that report having any.

    ``posts`` must be distinct.
    """
    post_keys = filter_has_comments(posts).select(
        col("id").alias("submission_id"), "subreddit"
    )
    matched_threads = lookup_join(threads, post_keys, ["submission_id"], "left_semi")
    comments = lookup_join(
        flatten_threads(matched_threads, max_per_post),
        post_keys,
        ["submission_id"],
        "inner",
    )
    return project_comments(comments, ["subreddit", "position"])


def join_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Left join posts to their comments; a post without comments keeps one row."""
    replies = comments.select(
        col("submission_id").alias("id"),
        "position",
        "comment_id",
        col("author").alias("comment_author"),
        "body_raw",
        "body_cleaned_basic",
    )
    return posts.join(replies, "id", "left")


def count_posts_by_community(
    posts: DataFrame, targets: DataFrame, limit: int
) -> DataFrame:
    """Count posts per community and how many would be extracted at ``limit`` posts per target."""
    post_counts = posts.groupBy("subreddit").agg(
        count("*").alias("posts"),
        count_if(col("num_comments") > 0).alias("posts_with_comments"),
    )
    communities = targets.withColumn("targeted", lit(True)).join(
        post_counts, "subreddit", "full"
    )
    harvested_count = when(col("targeted"), least("posts", lit(limit))).otherwise(0)
    return communities.fillna(0).fillna(False).withColumn("harvested", harvested_count)


def union_posts_and_comments(posts: DataFrame, threads: DataFrame) -> DataFrame:
    """Union current posts and all comments, adding ``kind`` and the full ``text``."""
    posts = posts.withColumnRenamed("id", "submission_id")
    post_communities = posts.select("submission_id", "subreddit")
    comments = lookup_join(
        flatten_threads(threads), post_communities, ["submission_id"]
    )
    post_text = concat_ws("\n", "title", "selftext")
    return union_batches(
        posts.withColumns({"kind": lit("post"), "position": lit(0), "text": post_text}),
        comments.withColumns({"kind": lit("comment"), "text": col("body")}),
    ).select(
        "kind",
        "submission_id",
        "position",
        "comment_id",
        "subreddit",
        author_or_deleted(col("author")).alias("author"),
        "score",
        "created_utc",
        "text",
    )


def get_distinct_texts(
    posts: DataFrame, threads: DataFrame, feed: DataFrame
) -> DataFrame:
    """Union current posts with deduplicated comments from the threads and the feed.

    A comment's first occurrence in its thread takes precedence over the feed. Its community comes
    from its post, falling back to the feed's value if the post is unknown.
    """
    fields = ["submission_id", "comment_id", "author", "body", "score", "created_utc"]
    all_comments = union_batches(
        flatten_threads(threads).select(*fields, "position"),
        feed.select(*fields, "subreddit"),
    ).dropna(subset=["comment_id"])
    comments = first_per_key(all_comments, fields[:2], [asc_nulls_last("position")])
    post_communities = posts.select("id", "subreddit").toDF("submission_id", "home")
    post_ids = dict.fromkeys(["submission_id", "item_id"], col("id"))
    return union_batches(
        posts.withColumns({"kind": lit("post"), **post_ids, "text": col("selftext")}),
        lookup_join(comments, post_communities, ["submission_id"]).withColumns(
            {
                "kind": lit("comment"),
                "item_id": col("comment_id"),
                "subreddit": coalesce("home", "subreddit"),
                "text": col("body"),
            }
        ),
    )


def standardize_texts(texts: DataFrame) -> DataFrame:
    """Fill and normalize ``get_distinct_texts`` output, and derive text length and date parts."""

    def normalize_column(name: str) -> Column:
        text = lower(strip_whitespace(col(name)))
        return when(~text.isin(*REMOVED_TEXT_MARKERS), text).otherwise("")

    converted = texts.withColumns(
        {
            "author": author_or_deleted(col("author")),
            "title": normalize_column("title"),
            "text": normalize_column("text"),
            "created_time": epoch_to_timestamp(col("created_utc")),
        }
    )
    date_columns = date_parts(col("created_time"), "created")
    return converted.withColumns(
        {"text_length": length("text"), **date_columns}
    ).select(
        *("kind", "submission_id", "item_id", "subreddit", "author", "title", "text"),
        *("text_length", "score", "created_time", *date_columns),
    )
