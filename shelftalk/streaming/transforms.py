"""Streaming transformations, independent of sources and sinks.

None uses a watermark: reviews arrive up to a year late and must still be counted.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    try_divide,
    window,
    year,
)

from shelftalk.analytics.measures import review_total_aggs
from shelftalk.functions.numbers import truncated
from shelftalk.functions.ratings import LOW_RATINGS
from shelftalk.functions.text import author_or_deleted, digest
from shelftalk.functions.times import (
    epoch_date,
    to_month_key,
    parse_timestamp,
    utc_date,
)
from shelftalk.operators.joins import lookup_join
from shelftalk.schemas import REVIEWS_RAW

TOO_MANY_REQUESTS = 429


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row for each key, treating rows with equal keys as duplicates.

    Spark shuffles every duplicate to the task that holds the key's state. Deduplicating within
    each Arrow batch first prevents a frequently redelivered row from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deduped = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from deduped.cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def extract_dated_ratings(reviews: DataFrame) -> DataFrame:
    """Return the date, SKU and truncated rating of distinct raw reviews with a valid timestamp."""
    ratings = reviews.select(
        digest(*REVIEWS_RAW.names).alias("row"),
        utc_date(parse_timestamp(col("submission_time"))).alias("review_date"),
        col("product_sku").alias("sku"),
        truncated(col("review_rating")).alias("review_rating"),
    )
    return (
        deduplicate_stream(ratings, ["row"]).dropna(subset=["review_date"]).drop("row")
    )


def aggregate_daily_ratings(ratings: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate a batch from ``extract_dated_ratings`` by day and SKU and add the main category."""
    low_reviews = count_if(col("review_rating").isin(*LOW_RATINGS)).alias("low_reviews")
    totals = ratings.groupBy("review_date", "sku").agg(
        *review_total_aggs(), low_reviews
    )
    return lookup_join(totals, categories, ["sku"]).drop("sku")


def sum_category_days(days: DataFrame) -> DataFrame:
    """Roll up review totals by day and main category."""
    sums = (
        F.sum(name).alias(name)
        for name in ("reviews", "low_reviews", "ratings", "rating_sum")
    )
    return (
        days.groupBy("review_date", "main_category")
        .agg(*sums)
        .withColumn("avg_rating", try_divide("rating_sum", "ratings"))
        .withColumn("year", year("review_date"))
    )


def response_health(responses: DataFrame) -> DataFrame:
    """Count failures and throttling per source in one-hour windows sliding every 15 minutes."""
    window_start = col("window.start")
    return (
        responses.groupBy("source", window("fetched_at", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("responses"),
            count("error_class").alias("failed"),
            count_if(col("status") == TOO_MANY_REQUESTS).alias("throttled"),
        )
        .withColumns(
            {
                "window_start": window_start,
                "failure_rate": col("failed") / col("responses"),
                "month": to_month_key(utc_date(window_start)),
            }
        )
        .drop("window")
    )


def aggregate_comment_windows(comments: DataFrame, gap: int) -> DataFrame:
    """Aggregate deduplicated comments per post in tumbling windows of ``gap`` seconds.

    A window is too short to contain a session boundary.
    """
    windows = comments.groupBy(
        "submission_id", floor(col("created_utc") / gap).alias("slot")
    )
    return windows.agg(
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
        count("*").alias("comments"),
        count("parent_id").alias("replies"),
        coalesce(F.sum("score"), lit(0)).alias("total_score"),
    ).drop("slot")


def join_spells(spells: DataFrame, gap: int) -> DataFrame:
    """Merge each post's activity intervals that are at most ``gap`` seconds apart into sessions.

    The input has at most two intervals per post per ``gap`` seconds, regardless of comment volume.
    """
    post_window = Window.partitionBy("submission_id").orderBy("first_utc")
    previous_end = F.max("last_utc").over(
        post_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn("after_break", col("first_utc") - previous_end > gap)
        .withColumn("session", count_if("after_break").over(post_window))
        .groupBy("submission_id", "session")
        .agg(
            F.min("first_utc").alias("first_utc"),
            F.max("last_utc").alias("last_utc"),
            *(
                F.sum(name).alias(name)
                for name in ("comments", "replies", "total_score")
            ),
        )
        .withColumn("month", to_month_key(epoch_date(col("first_utc"))))
    )


def early_comments(
    posts: DataFrame, feed: DataFrame, max_delay: int, num_salts: int
) -> DataFrame:
    """Return comments written within ``max_delay`` seconds after their post was created.

    Either side of the stream-stream join may arrive first. The join key is salted to spread a
    viral post's state: posts are replicated to all ``num_salts`` buckets, and comments go to one.
    """
    post_times = posts.select("id", "created_utc").toDF(
        "submission_id", "post_created_utc"
    )
    post_times = deduplicate_stream(post_times, post_times.columns).withColumn(
        "lane", explode(lit(list(range(num_salts))))
    )
    comments = deduplicate_stream(
        feed.drop("parent_id", "body", "fetched_at"), ["comment_id"]
    )
    comments = comments.withColumn("lane", pmod(F.hash("comment_id"), lit(num_salts)))
    delay = col("created_utc") - col("post_created_utc")
    return (
        comments.join(post_times, ["submission_id", "lane"])
        .filter(delay.between(0, max_delay))
        .select(
            "comment_id",
            "submission_id",
            "post_created_utc",
            delay.alias("delay_seconds"),
            "subreddit",
            author_or_deleted(col("author")).alias("author"),
            "score",
        )
    )
