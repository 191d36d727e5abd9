"""Forum activity reports on threads, authors, communities and product links.

``posts`` holds the latest snapshot of each post; ``threads`` holds all ingested thread snapshots.
``contributions`` is the output of ``union_posts_and_comments``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_size,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelftalk.analytics.measures import with_review_totals
from shelftalk.functions.text import DELETED, digest, split_on_whitespace
from shelftalk.functions.times import epoch_date
from shelftalk.operators import forum, graphs
from shelftalk.operators.joins import lookup_join, pairs_in_tiles, union_batches
from shelftalk.operators.ordered import with_window_columns, assign_range_blocks
from shelftalk.operators.ranking import top_per_key
from shelftalk.sources.scratch import materialize


def _is_known_author(author: Column) -> Column:
    """Return whether an author is neither null nor marked as deleted."""
    return author != DELETED


def compute_thread_stats(posts: DataFrame, threads: DataFrame) -> DataFrame:
    """Compute size, depth and participation metrics for each post's latest ingested thread.

    Metrics are computed within each thread's row to avoid shuffling the comment arrays.
    """
    valid_comments = col("real")
    depths = transform(valid_comments["tree_path"], array_size)
    arrays_to_count = {
        "landed": valid_comments,
        "top_level": F.filter(depths, lambda depth: depth == 1),
        "participants": array_distinct(
            F.filter(valid_comments["author"], _is_known_author)
        ),
        "placeholders": F.filter("comments", forum.is_placeholder),
    }
    snapshot_stats = threads.withColumn(
        "real", forum.filter_valid_comments(col("comments"))
    ).select(
        "submission_id",
        "fetched_at",
        *(
            array_size(entries).cast("long").alias(name)
            for name, entries in arrays_to_count.items()
        ),
        array_max(depths).alias("max_depth"),
        array_min(valid_comments["created_utc"]).alias("first_comment"),
    )
    latest_stats = forum.get_latest_threads(snapshot_stats).drop("fetched_at")
    return (
        posts.join(latest_stats, col("id") == col("submission_id"), "left")
        .fillna(0, [*arrays_to_count, "max_depth"])
        .select(
            "id",
            "subreddit",
            "num_comments",
            "landed",
            "top_level",
            "participants",
            "max_depth",
            "placeholders",
            (col("first_comment") - col("created_utc")).alias("first_comment_seconds"),
        )
    )


def union_posts_and_comments(posts: DataFrame, threads: DataFrame) -> DataFrame:
    """Union posts and their comments into one table, setting deleted authors to null."""
    fields = ["author", "score", "created_utc"]
    post_subreddits = posts.select(col("id").alias("submission_id"), "subreddit")
    comments = lookup_join(
        forum.get_latest_comments(threads, fields),
        post_subreddits,
        ["submission_id"],
        "inner",
    )
    contributions = union_batches(
        posts.select("subreddit", *fields, lit(True).alias("is_post")),
        comments.select("subreddit", *fields, lit(False).alias("is_post")),
    )
    return contributions.withColumn(
        "author", when(_is_known_author(col("author")), col("author"))
    )


def _post_and_comment_counts() -> list[Column]:
    return [
        count_if("is_post").alias("posts"),
        count_if(~col("is_post")).alias("comments"),
    ]


def compute_daily_activity(contributions: DataFrame) -> DataFrame:
    """Count posts, comments, authors and new authors per community and UTC day."""
    day = col("activity_date")
    author_days = (
        contributions.withColumn("activity_date", epoch_date(col("created_utc")))
        .filter(day.isNotNull())
        .groupBy("subreddit", "author", day)
        .agg(*_post_and_comment_counts())
    )
    # Each window partition has at most one row per day, which limits skew from active authors.
    first_day = F.min(day).over(Window.partitionBy("subreddit", "author"))
    return (
        author_days.withColumn("newcomer", when(day == first_day, col("author")))
        .groupBy("subreddit", day)
        .agg(
            F.sum("posts").alias("posts"),
            F.sum("comments").alias("comments"),
            count("author").alias("authors"),
            count("newcomer").alias("new_authors"),
        )
    )


def get_top_authors(contributions: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` authors by total score in each community."""
    totals = (
        contributions.dropna(subset=["author"])
        .fillna(0, ["score"])
        .groupBy("subreddit", "author")
        .agg(*_post_and_comment_counts(), F.sum("score").alias("total_score"))
    )
    return top_per_key(
        totals, ["subreddit"], [desc("total_score"), "author"], n
    ).select("subreddit", "position", "author", "posts", "comments", "total_score")


def compute_community_overlap(contributions: DataFrame) -> DataFrame:
    """Compute shared author counts and Jaccard similarity for overlapping community pairs.

    Authors active in the same set of communities, identified by a 128-bit hash, are pre-aggregated
    into one group. Every community pair within a group appears in the result, so no generated
    pair is discarded.
    """
    memberships = materialize(
        contributions.select("author", "subreddit").dropna().distinct()
    )
    hash_parts = (bit_xor(xxhash64(lit(seed), "subreddit")) for seed in range(2))
    author_groups = (
        memberships.groupBy("author")
        .agg(count("*").alias("size"), array(*hash_parts).alias("digest"))
        .groupBy("size", "digest")
        .agg(F.min("author").alias("author"), count("*").alias("authors"))
    )
    group_memberships = materialize(
        lookup_join(memberships, author_groups.drop("digest"), ["author"], "inner")
    )
    pair_cols = "subreddit", "other_subreddit"
    overlap = (
        pairs_in_tiles(group_memberships, "author", "subreddit", "size")
        .groupBy(
            least(*pair_cols).alias("subreddit_a"),
            greatest(*pair_cols).alias("subreddit_b"),
        )
        .agg(F.sum("authors").alias("shared"))
    )
    member_counts = group_memberships.groupBy("subreddit").agg(F.sum("authors"))
    for side in "ab":
        join_key = f"subreddit_{side}"
        overlap = lookup_join(
            overlap, member_counts.toDF(join_key, f"members_{side}"), [join_key]
        )
    shared_count = col("shared")
    jaccard = shared_count / (col("members_a") + col("members_b") - shared_count)
    return overlap.select(
        "subreddit_a",
        "subreddit_b",
        "members_a",
        "members_b",
        shared_count,
        jaccard.alias("jaccard"),
    )


def build_reply_edges(threads: DataFrame) -> DataFrame:
    """Build directed reply edges between known authors, with reply and distinct thread counts."""
    comments = forum.with_parent(forum.flatten_threads(threads), to_author="author")
    author = col("author")
    to_author = col("to_author")
    return (
        comments.filter(
            _is_known_author(author)
            & _is_known_author(to_author)
            & (author != to_author)
        )
        .groupBy(author.alias("from_author"), to_author)
        .agg(
            count("*").alias("replies"),
            count_distinct("submission_id").alias("threads"),
        )
    )


def compute_author_pagerank(
    threads: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each author's PageRank in the reply graph."""
    edges = (
        build_reply_edges(threads).drop("threads").toDF("source", "target", "weight")
    )
    return graphs.page_rank(edges, iterations, damping).toDF("author", "influence")


def build_comment_trees(comment_feed: DataFrame) -> DataFrame:
    """Derive each comment's root, depth and descendant count from parent IDs."""
    comments = comment_feed.select(
        "submission_id", "comment_id", "parent_id"
    ).distinct()
    tree_metrics = graphs.compute_tree_metrics(comments.toDF("tree", "node", "parent"))
    return tree_metrics.select("node", "tree", "root", "depth", "descendants").toDF(
        "comment_id", "submission_id", "root_id", "depth", "descendants"
    )


def build_score_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each post's score, comment count and text.

    Consecutive snapshots with equal values form one version. Changes are detected on a hash of
    the three columns, and the values are joined back at the end.
    """
    tracked_cols = ["score", "num_comments", "selftext"]
    deduplicated = snapshots.select("id", "fetched_at", *tracked_cols).distinct()
    fetched_at = col("fetched_at")
    window_keys = (["id"], ["fetched_at"])
    deduplicated = assign_range_blocks(
        deduplicated.withColumn("state", digest(*tracked_cols)), *window_keys
    )

    with_lag_lead = with_window_columns(
        deduplicated.drop(*tracked_cols),
        *window_keys,
        previous={"state_before": col("state")},
        following={"next_fetch": fetched_at},
    )
    is_new_version = ~col("state").eqNullSafe(col("state_before"))
    flagged = materialize(
        with_lag_lead.withColumn("starts_run", is_new_version).drop(
            "state", "state_before"
        )
    )
    versions = (
        with_window_columns(
            flagged, *window_keys, sums={"version": col("starts_run").cast("int")}
        )
        .groupBy("id", col("version").cast("int").alias("version"))
        .agg(
            count("*").alias("snapshots"),
            F.min(fetched_at).alias("valid_from"),
            max_by("next_fetch", fetched_at).alias("valid_to"),
        )
    )
    snapshot_values = deduplicated.withColumnRenamed("fetched_at", "valid_from")
    return versions.join(snapshot_values, ["id", "valid_from"]).select(
        "id", "version", *tracked_cols, "snapshots", "valid_from", "valid_to"
    )


def link_posts_to_products(
    posts: DataFrame, catalog: DataFrame, clean_reviews: DataFrame
) -> DataFrame:
    """Return post and review metrics for each product linked from a post's URL or text."""
    products = materialize(catalog.filter(col("url") != "").select("sku", "url"))
    tokens = array_append(
        split_on_whitespace(coalesce("selftext", lit(""))), col("url")
    )
    # Drop tokens shorter than the shortest product URL (nearly all words) before the shuffle.
    min_url_length = products.agg(F.min(octet_length("url"))).scalar()
    mentions = (
        posts.select("subreddit", "score", explode(array_distinct(tokens)).alias("url"))
        .filter(octet_length("url") >= min_url_length)
        .fillna(0, ["score"])
        .groupBy("url")
        .agg(
            count("*").alias("posts"),
            count_distinct("subreddit").alias("communities"),
            F.sum("score").alias("total_score"),
        )
    )
    linked_products = lookup_join(products, mentions, ["url"], "inner").drop("url")
    return with_review_totals(linked_products, clean_reviews).select(
        *linked_products.columns,
        coalesce("reviews", lit(0)).alias("reviews"),
        try_divide("rating_sum", "ratings").alias("avg_rating"),
    )
