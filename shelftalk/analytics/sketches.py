"""Approximate aggregations using fixed-size sketches, for metrics that need not be exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from shelftalk.analytics.measures import has_named_reviewer
from shelftalk.functions.text import word_pairs, words

# 2^15 registers give distinct counts a standard error of 0.6 percent.
_REGISTER_BITS = 15

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000

# A phrase's count error is less than 3 / _MAX_TRACKED_PHRASES of all occurrences.
_MAX_TRACKED_PHRASES = 12_000

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 128


def reviewer_sketches(clean_reviews: DataFrame) -> DataFrame:
    """Count named reviews and build a HyperLogLog reviewer sketch per main category and year."""
    group_cols = ["main_category", "review_year"]
    return (
        clean_reviews.dropna(subset=group_cols)
        .filter(has_named_reviewer())
        .groupBy(*group_cols)
        .agg(
            count("*").alias("reviews"),
            hll_sketch_agg("reviewer_name", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers from sketches per category and year, per category and overall."""
    return sketches.rollup("main_category", "review_year").agg(
        F.sum("reviews").alias("reviews"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_reviewers"),
    )


def estimate_review_quantiles(clean_reviews: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of review length and known prices per main category."""
    percentiles = (50, 90, 99)
    price = col("regular_price")
    measures = clean_reviews.select(
        "main_category", "review_length", when(price > 0, price).alias("regular_price")
    )
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        measures.unpivot("main_category", None, "measure", "value")
        .dropna(subset=["value"])
        .groupBy("main_category", "measure")
        .agg(
            count("*").alias("value_count"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_frequent_phrases(clean_reviews: DataFrame, min_share: float) -> DataFrame:
    """Return bigrams whose estimated share of all occurrences is at least ``min_share``.

    Each task builds a frequent-items sketch, so the long tail of rare phrases is never shuffled.
    """
    tokenized = clean_reviews.select(words(col("review_comment")).alias("words"))
    phrases = tokenized.select(inline(word_pairs(col("words")))).select(
        concat("first", lit(" "), "second").alias("phrase"),
        (spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    max_tracked = lit(_MAX_TRACKED_PHRASES)
    partial_sketches = phrases.groupBy("group").agg(
        call_function("approx_top_k_accumulate", "phrase", max_tracked).alias(
            "summary"
        ),
        count("*").alias("phrases"),
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", "summary", max_tracked).alias("summary"),
        F.sum("phrases").alias("total_phrases"),
    )
    estimates = inline(call_function("approx_top_k_estimate", "summary", max_tracked))
    phrase_counts = merged_sketch.select(
        estimates.alias("phrase", "approx_count"), "total_phrases"
    )
    return phrase_counts.filter(col("approx_count") >= min_share * col("total_phrases"))
