"""Product-level rating metrics, overall and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from shelftalk.analytics.measures import has_named_reviewer, review_total_aggs
from shelftalk.functions.numbers import round_for_sorting
from shelftalk.functions.ratings import HIGH_RATINGS, LOW_RATINGS, STARS
from shelftalk.functions.times import SECONDS_PER_DAY, utc_date
from shelftalk.operators.catalog import distinct_skus
from shelftalk.operators.graphs import connected_components
from shelftalk.operators.joins import lookup_join, union_batches
from shelftalk.operators.ordered import with_window_columns, assign_range_blocks
from shelftalk.operators.ranking import first_per_key, top_per_key
from shelftalk.sources.scratch import materialize


def build_product_scorecard(clean_reviews: DataFrame) -> DataFrame:
    """Summarize volume, rating, star counts, named reviewers, length and date range per product."""
    rating = col("review_rating")
    return clean_reviews.groupBy("product_sku", "name", "main_category").agg(
        F.count("*").alias("reviews"),
        avg(rating).alias("avg_rating"),
        *(count_if(rating == stars).alias(f"stars_{stars}") for stars in STARS),
        count_distinct(when(has_named_reviewer(), col("reviewer_name"))).alias(
            "reviewers"
        ),
        avg("review_length").alias("avg_length"),
        F.min("submission_time").alias("first_review"),
        F.max("submission_time").alias("last_review"),
    )


def get_top_products_per_category(
    clean_reviews: DataFrame, n: int, prior_weight: int
) -> DataFrame:
    """Return the top ``n`` products in each main category by Bayesian average rating.

    Each product is smoothed with ``prior_weight`` pseudo-ratings at its category's mean, so that a
    few very high ratings do not outrank many good ones.
    """
    rated_reviews = clean_reviews.dropna(subset=["main_category", "review_rating"])
    product_totals = materialize(
        rated_reviews.groupBy("main_category", "product_sku", "name").agg(
            *review_total_aggs()
        )
    )
    rating_sum = col("rating_sum")
    rating_count = col("ratings")
    category_means = product_totals.groupBy("main_category").agg(
        (F.sum(rating_sum) / F.sum(rating_count)).alias("mean")
    )
    scored = lookup_join(product_totals, category_means, ["main_category"]).withColumns(
        {
            "avg_rating": rating_sum / rating_count,
            "score": (rating_sum + prior_weight * col("mean"))
            / (rating_count + prior_weight),
        }
    )
    sort_order = [
        round_for_sorting(col("score")).desc(),
        rating_count.desc(),
        "product_sku",
    ]
    return top_per_key(scored, ["main_category"], sort_order, n).select(
        "main_category",
        "position",
        "product_sku",
        "name",
        "ratings",
        "avg_rating",
        "score",
    )


def compute_running_rating(clean_reviews: DataFrame, window_days: int) -> DataFrame:
    """Compute each product's cumulative and rolling average rating as of every review.

    A review enters the rolling window at submission and exits ``window_days`` later, so rolling
    metrics are running sums over these events and need no sliding frame. Results are emitted at a
    third event, ordered after all entries and before all exits with the same timestamp.
    """
    required_cols = ["review_id", "product_sku", "submission_time", "review_rating"]
    reviews = materialize(clean_reviews.select(*required_cols).dropna())
    is_entry, is_output, is_exit = (col("event") == event for event in range(3))
    offset_micros = when(is_exit, window_days * SECONDS_PER_DAY * 1_000_000).otherwise(
        0
    )
    events = reviews.withColumn("event", explode(lit([0, 1, 2]))).withColumn(
        "submission_time",
        timestamp_micros(unix_micros("submission_time") + offset_micros),
    )
    count_delta = when(is_entry, 1).when(is_exit, -1)
    rating = col("review_rating").cast("long")
    sums = {
        "review_no": when(is_output, 1),
        "rating_sum": when(is_output, rating),
        "trailing": count_delta,
        "trailing_sum": count_delta * rating,
    }
    window_keys = (["product_sku"], ["submission_time", "event", "review_id"])
    running_totals = with_window_columns(
        assign_range_blocks(events, *window_keys), *window_keys, sums=sums
    )
    return running_totals.filter(is_output).select(
        "review_id",
        "product_sku",
        "submission_time",
        "review_no",
        (col("rating_sum") / col("review_no")).alias("running_avg"),
        col("trailing").alias(f"reviews_{window_days}d"),
        (col("trailing_sum") / col("trailing")).alias(f"avg_{window_days}d"),
    )


def detect_review_bursts(
    clean_reviews: DataFrame, lookback_days: int, min_reviews: int, factor: int
) -> DataFrame:
    """Find days when a product's review count reached ``factor`` times its trailing daily mean."""
    daily = (
        clean_reviews.dropna(subset=["product_sku", "submission_time"])
        .groupBy("product_sku", utc_date(col("submission_time")).alias("review_date"))
        .agg(F.count("*").alias("reviews"), avg("review_rating").alias("avg_rating"))
    )
    # Each window partition has at most one row per day, which limits skew from popular products.
    product_window = Window.partitionBy("product_sku").orderBy(unix_date("review_date"))
    prior_count = coalesce(
        F.sum("reviews").over(product_window.rangeBetween(-lookback_days, -1)), lit(0)
    )
    review_count = col("reviews")
    return daily.select(
        "product_sku",
        "review_date",
        review_count,
        prior_count.alias("prior_reviews"),
        "avg_rating",
    ).filter(
        (review_count >= min_reviews)
        & (lookback_days * review_count >= factor * col("prior_reviews"))
    )


def detect_rating_declines(clean_reviews: DataFrame, min_ratings: int) -> DataFrame:
    """Find the strongest downward change point, if any, in each product's average rating.

    Both sides of the split need at least ``min_ratings`` ratings. ``strength`` is the drop divided
    by its standard error, assuming a standard deviation of one star.
    """
    daily = (
        clean_reviews.dropna(subset=["product_sku", "submission_time"])
        .filter(col("review_rating").isin(*STARS))
        .groupBy("product_sku", utc_date(col("submission_time")).alias("decline_date"))
        .agg(F.count("*").alias("ratings"), F.sum("review_rating").alias("stars"))
    )
    # Each window partition has at most one row per day, which limits skew from popular products.
    product_window = Window.partitionBy("product_sku").orderBy("decline_date")
    preceding_window = product_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_totals = {}
    for name in ("ratings", "stars"):
        split_totals[f"{name}_before"] = F.sum(name).over(preceding_window)
        split_totals[f"{name}_after"] = (
            F.sum(name).over(full_window) - split_totals[f"{name}_before"]
        )
    n_before, n_after, sum_before, sum_after = map(col, split_totals)

    has_declined = (
        sum_after.cast("decimal(19)") * n_before
        < sum_before.cast("decimal(19)") * n_after
    )
    rating_drop = sum_before / n_before - sum_after / n_after
    splits = daily.withColumns(split_totals).filter(
        has_declined & (least(n_before, n_after) >= min_ratings)
    )
    scored_splits = splits.select(
        "product_sku",
        "decline_date",
        n_before,
        n_after,
        (sum_before / n_before).alias("avg_before"),
        (sum_after / n_after).alias("avg_after"),
        (
            rating_drop * sqrt(n_before.cast("double") * n_after / (n_before + n_after))
        ).alias("strength"),
    )
    sort_order = [round_for_sorting(col("strength")).desc(), "decline_date"]
    return first_per_key(scored_splits, ["product_sku"], sort_order)


def topic_sentiment(enriched_reviews: DataFrame, num_topics: int) -> DataFrame:
    """Aggregate sentiment and rating counts for every product and topic combination."""
    rating = col("review_rating")
    sentiment = col("sentiment")
    count_aggs = {
        "reviews": F.count("*"),
        "praise": count_if(sentiment == "positive"),
        "complaints": count_if(sentiment == "negative"),
        "high_rated": count_if(rating.isin(*HIGH_RATINGS)),
        "low_rated": count_if(rating.isin(*LOW_RATINGS)),
    }
    # Include reviews with a null SKU, since a topic may appear only in those reviews.
    topic_counts = materialize(
        enriched_reviews.dropna(subset=["topic"])
        .groupBy("product_sku", "topic", "topic_words")
        .agg(*(count.alias(name) for name, count in count_aggs.items()))
    )
    product_topic_counts = topic_counts.dropna(subset=["product_sku"]).drop(
        "topic_words"
    )
    product_topic_grid = (
        product_topic_counts.groupBy("product_sku")
        .agg(F.sum("reviews").alias("product_reviews"))
        .withColumn("topic", explode(sequence(lit(0), lit(num_topics - 1))))
    )
    zero_filled = product_topic_grid.join(
        product_topic_counts, ["product_sku", "topic"], "left"
    ).fillna(0, list(count_aggs))
    net_sentiment = try_divide(col("praise") - col("complaints"), "reviews").alias(
        "net_sentiment"
    )
    return lookup_join(
        zero_filled, topic_counts.select("topic", "topic_words").distinct(), ["topic"]
    ).select(
        "product_sku",
        "topic",
        "topic_words",
        *count_aggs,
        net_sentiment,
        "product_reviews",
    )


def find_product_families(raw_reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Group catalog SKUs into connected components, linking SKUs that share a raw review.

    Each SKU is linked only to the review's lowest SKU, which avoids generating all pairs.
    """
    skus = distinct_skus(products)
    review_skus = (
        raw_reviews.select("review_id", col("product_sku").alias("sku"))
        .dropna()
        .distinct()
    )
    review_skus = materialize(lookup_join(review_skus, skus, ["sku"], "left_semi"))
    min_skus = review_skus.groupBy("review_id").agg(
        F.min("sku").alias("low"), F.count("*").alias("skus")
    )
    shared_reviews = lookup_join(
        review_skus, min_skus.filter(col("skus") > 1), ["review_id"], "inner"
    )
    edges = shared_reviews.filter(col("sku") != col("low")).withColumnRenamed(
        "sku", "high"
    )
    components = connected_components(edges).withColumnRenamed("node", "sku")

    # A review's SKUs all belong to one family, so count it once, under its lowest SKU.
    review_counts = min_skus.groupBy(col("low").alias("sku")).agg(
        F.count("*").alias("reviews")
    )
    members = (
        union_batches(skus, components, review_counts)
        .groupBy("sku")
        .agg(
            coalesce(F.max("component"), "sku").alias("family_sku"),
            coalesce(F.sum("reviews"), lit(0)).alias("reviews"),
        )
    )
    members = materialize(members)
    family_totals = members.groupBy("family_sku").agg(
        F.count("*").alias("family_size"), F.sum("reviews").alias("family_reviews")
    )
    return lookup_join(members.drop("reviews"), family_totals, ["family_sku"])
