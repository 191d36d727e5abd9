"""Incrementally update stored tables as files arrive in the data directory.

Each job processes new files, at most ``files_per_batch`` per micro-batch, and returns its table;
with ``follow`` it keeps waiting for more. Rerunning with the same ``output_dir`` resumes from the
checkpoint. Results are independent of arrival order and batch boundaries.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from shelftalk.functions.times import (
    SECONDS_PER_DAY,
    epoch_date,
    to_month_key,
    parse_timestamp,
    utc_date,
)
from shelftalk.operators import cleaning, forum, paging
from shelftalk.operators.joins import union_batches
from shelftalk.operators.merging import merge_aggregates, upsert_first_per_key
from shelftalk.plans.crawl.landed import RESPONSE_TABLES
from shelftalk.plans.inputs import load_catalog
from shelftalk.schemas import (
    COMMENT_SESSIONS,
    CRAWL_PROGRESS,
    DAILY_RATINGS,
    REVIEWS_CLEAN,
)
from shelftalk.session import get_fixed_partition_count
from shelftalk.sources.filesystem import exists, read_state, write_state
from shelftalk.sources.output import Output
from shelftalk.sources.stored_table import hash_bucket
from shelftalk.sources.tables import read_table, stream_table
from shelftalk.streaming import transforms
from shelftalk.streaming.runner import merge_stream, run_stream


def stream_clean_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Update the clean review table as raw reviews arrive.

    Late duplicates are ranked by their raw values, which cleaning discards, so the deduplicated raw
    rows are stored in a second table.
    """
    output = Output(spark, output_dir, "stream_clean_reviews")
    month = to_month_key(utc_date(parse_timestamp(col("submission_time"))))
    raw_df = stream_table(spark, data_dir, "reviews_raw", files_per_batch).withColumn(
        "month", month
    )
    deduped_table = output.stored_table(
        "review_survivors", raw_df.schema, ["review_id"], ["month"]
    )
    table = output.stored_table(
        "reviews_live", REVIEWS_CLEAN, ["review_id"], cleaning.MONTH_PARTITION_COLUMNS
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = upsert_first_per_key(batch_df, batch_id, deduped_table)
        clean_df = cleaning.enrich_reviews(
            upserted_df, read_table(spark, data_dir, "products_raw")
        )
        table.merge(upserted_df, lambda _: clean_df, batch_id)

    merge_stream(raw_df, merge_batch, table, follow)
    return table.read()


def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain daily review counts and ratings per main category, ignoring exact duplicates."""
    output = Output(spark, output_dir, "stream_daily_ratings")
    keys = ["review_date", "main_category"]
    table = output.stored_table("daily_ratings", DAILY_RATINGS, keys, ["year"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        categories_df = load_catalog(spark, data_dir).select("sku", "main_category")
        daily_ratings_df = transforms.aggregate_daily_ratings(batch_df, categories_df)
        merge_aggregates(
            daily_ratings_df, batch_id, table, transforms.sum_category_days
        )

    reviews_df = stream_table(spark, data_dir, "reviews_raw", files_per_batch)
    merge_stream(
        transforms.extract_dated_ratings(reviews_df), merge_batch, table, follow
    )
    return table.read().select(*keys, "reviews", "low_reviews", "avg_rating")


def stream_crawl_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 16,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track review crawl progress per product, handling out-of-order and retried pages.

    A second table stores the latest response for each page, preferring successful ones. Progress is
    recomputed from that table for the listings affected by each batch.
    """
    output = Output(spark, output_dir, "stream_crawl_progress")
    responses_df = stream_table(spark, data_dir, "review_responses", files_per_batch)
    summaries_df = paging.decode_responses(responses_df, "reviews").select(
        *paging.PAGE_COLUMNS,
        "error_class",
        hash_bucket("request_key", buckets).alias("bucket"),
    )
    keys = ["request_key"]
    pages_table = output.stored_table(
        "crawl_pages", summaries_df.schema, [*keys, "page"], ["bucket"]
    )
    table = output.stored_table("crawl_progress", CRAWL_PROGRESS, keys, ["bucket"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_by = [paging.is_successful().desc(), desc("response_id")]
        upserted_df = upsert_first_per_key(batch_df, batch_id, pages_table, order_by)
        affected_df = upserted_df.select(*paging.LISTING_KEYS, "bucket").distinct()
        successful_df = pages_table.matching(affected_df.select(*keys)).filter(
            paging.is_successful()
        )
        table.merge(
            affected_df,
            lambda _: paging.with_progress(affected_df, successful_df),
            batch_id,
        )

    with paging.allow_duplicate_json_keys(spark):
        merge_stream(summaries_df, merge_batch, table, follow)
    return table.read().drop("bucket")


def stream_response_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Monitor API failures and rate limiting over sliding one-hour windows."""
    output = Output(spark, output_dir, "stream_response_health")
    decoded_dfs = (
        paging.decode_responses(
            stream_table(spark, data_dir, table_name, files_per_batch), source
        )
        for source, table_name in RESPONSE_TABLES.items()
    )
    health_df = transforms.response_health(
        union_batches(*(df.drop("entries") for df in decoded_dfs))
    )
    keys = ["source", "window_start"]
    table = output.stored_table("response_health", health_df.schema, keys, ["month"])
    with paging.allow_duplicate_json_keys(spark):
        merge_stream(
            health_df, lambda batch_df, _: table.merge(batch_df), table, follow
        )
    return table.read().select(
        *keys, "responses", "failed", "throttled", "failure_rate"
    )


def stream_current_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Upsert the latest snapshot of each forum post, handling duplicates and out-of-order data."""
    output = Output(spark, output_dir, "stream_current_posts")
    snapshots_df = stream_table(spark, data_dir, "posts_landed", files_per_batch)
    posts_df = forum.project_posts(snapshots_df, ["fetched_at"]).withColumn(
        "month", to_month_key(epoch_date(col("created_utc")))
    )
    table = output.stored_table("posts_current", posts_df.schema, ["id"], ["month"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_first_per_key(batch_df, batch_id, table, [desc("fetched_at")])

    merge_stream(posts_df, merge_batch, table, follow)
    return table.read().drop("month")


def stream_comment_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_seconds: int = 1800,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Sessionize each post's comment stream, splitting on gaps longer than ``gap_seconds``.

    A late-arriving comment can merge two stored sessions into one.
    """
    output = Output(spark, output_dir, "stream_comment_sessions")
    table = output.stored_table(
        "comment_sessions", COMMENT_SESSIONS, ["submission_id"], ["month"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions_df = transforms.aggregate_comment_windows(
            batch_df, gap_seconds
        )
        merge_aggregates(
            partial_sessions_df,
            batch_id,
            table,
            partial(transforms.join_spells, gap=gap_seconds),
        )

    feed_df = stream_table(spark, data_dir, "comment_feed", files_per_batch)
    comments_df = feed_df.select(
        "comment_id", "submission_id", "parent_id", "score", "created_utc"
    )
    merge_stream(
        transforms.deduplicate_stream(comments_df, ["comment_id"]),
        merge_batch,
        table,
        follow,
    )
    return table.read().drop("month")


def stream_early_comments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_seconds: int = SECONDS_PER_DAY,
    lanes: int | None = None,
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Join the comment and post streams to find comments made ``within_seconds`` of their post.

    ``lanes`` is the number of shards a post's comments are spread across; the post is replicated to
    each. It defaults to the square root of the state partition count and cannot change on restart.
    """
    path = Output(spark, output_dir, "stream_early_comments").table_path(
        "early_comments"
    )
    joined_df = transforms.early_comments(
        stream_table(spark, data_dir, "posts_landed", files_per_batch),
        stream_table(spark, data_dir, "comment_feed", files_per_batch),
        within_seconds,
        _get_or_init_shard_count(spark, path, lanes),
    )
    run_stream(
        spark,
        joined_df.writeStream.format("parquet").option("path", path),
        path,
        follow,
    )
    return spark.read.schema(joined_df.schema).parquet(path)


def _get_or_init_shard_count(
    spark: SparkSession, table_path: str, requested_shards: int | None
) -> int:
    """Return the shard count stored with a stream's checkpoint, initializing it on the first run."""
    state_dir = f"{table_path}.checkpoint/lanes"
    num_shards = read_state(spark, state_dir).get("lanes")
    if num_shards is None:
        if requested_shards is None and exists(
            spark, f"{table_path}.checkpoint/offsets"
        ):
            raise ValueError(
                "the checkpoint does not record its lanes; give the number it has"
            )
        # Each shard stores a copy of every post. Shards are hashed to partitions, so beyond the
        # square root of the partition count they start to collide and barely reduce hot-key skew.
        num_shards = requested_shards or math.ceil(
            math.sqrt(get_fixed_partition_count(spark))
        )
        write_state(spark, state_dir, {"lanes": num_shards})
    if requested_shards not in (None, num_shards):
        raise ValueError(
            f"the stream was started with {num_shards} lanes and cannot change them"
        )
    return num_shards
