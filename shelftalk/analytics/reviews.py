"""Reviewer profiles and cohorts, review length distributions, and metric correlations."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    covar_pop,
    grouping,
    inline,
    lit,
    months_between,
    nullif,
    stddev_pop,
    struct,
    trunc,
    try_divide,
    when,
)

from shelftalk.analytics.measures import (
    has_named_reviewer,
    review_total_aggs,
    review_rollup_aggs,
)
from shelftalk.functions.numbers import finite
from shelftalk.functions.times import utc_date
from shelftalk.operators.cleaning import PRODUCT_MEASURES
from shelftalk.operators.joins import union_batches
from shelftalk.operators.quantiles import quantile, rank_values


def compute_length_by_rating(clean_reviews: DataFrame) -> DataFrame:
    """Compute the review length distribution per rating, with exact quartiles."""
    length_counts = clean_reviews.groupBy(
        "review_rating", col("review_length").alias("value")
    ).count()
    length, count = col("value"), col("count")
    return (
        rank_values(length_counts, ["review_rating"])
        .groupBy("review_rating")
        .agg(
            F.sum(count).alias("reviews"),
            F.sum(when(length == 0, count).otherwise(0)).alias("empty_reviews"),
            (F.sum(length * count) / F.sum(count)).alias("mean_length"),
            *(
                quantile(percentile / 100).alias(f"p{percentile}")
                for percentile in (25, 50, 75)
            ),
            F.max(length).alias("max_length"),
        )
    )


def compute_correlations(clean_reviews: DataFrame) -> DataFrame:
    """Compute the Pearson correlation for each pair of measures over reviews that have both.

    Cleaning imputes missing product measures with 0, so those zeros are treated as null.
    """
    measures = {name: nullif(finite(col(name)), lit(0)) for name in PRODUCT_MEASURES}
    measures |= {name: finite(col(name)) for name in ("review_length", "review_rating")}
    measure_values = clean_reviews.select(
        *(expr.alias(name) for name, expr in measures.items())
    )
    pair_structs = (
        struct(lit(a), lit(b), col(a).alias("x"), col(b).alias("y"))
        for a, b in combinations(measures, 2)
    )
    # Add an all-null row so that every pair appears in the output, even for empty input.
    paired_values = union_batches(
        measure_values, clean_reviews.sparkSession.range(1).select()
    ).select(inline(array(*pair_structs)).alias("measure_a", "measure_b", "x", "y"))
    both_not_null = col("x").isNotNull() & col("y").isNotNull()
    x = when(both_not_null, col("x"))
    y = when(both_not_null, col("y"))
    # Spark's `corr` raises on a constant column, and rounding can leave its variance just above 0.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return paired_values.groupBy("measure_a", "measure_b").agg(
        count_if(both_not_null).alias("reviews"),
        when(both_vary, pearson).alias("correlation"),
    )


def build_reviewer_profiles(clean_reviews: DataFrame) -> DataFrame:
    """Summarize activity, mean rating, top category, date range and daily peak per named reviewer.

    The first aggregation uses grouping sets to total each reviewer by product, category and day.
    The second combines the three sets into one row per reviewer.
    """
    dimensions = ["product_sku", "main_category", "day"]
    subtotals = (
        clean_reviews.filter(has_named_reviewer())
        .withColumn("day", utc_date(col("submission_time")))
        .groupingSets(
            [["reviewer_name", dim] for dim in dimensions], "reviewer_name", *dimensions
        )
        .agg(
            *review_total_aggs(),
            F.min("submission_time").alias("first_review"),
            F.max("submission_time").alias("last_review"),
            (grouping("product_sku") == 0).alias("by_product"),
        )
    )
    review_count = col("reviews")
    category = col("main_category")
    top_category = F.min(when(category.isNotNull(), struct(-review_count, category)))
    return subtotals.groupBy("reviewer_name").agg(
        F.sum(when(col("by_product"), review_count)).alias("reviews"),
        F.count("product_sku").alias("products"),
        # Each grouping set counts every rating once, so combining all three preserves the mean.
        try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_rating"),
        top_category["main_category"].alias("top_category"),
        F.min("first_review").alias("first_review"),
        F.max("last_review").alias("last_review"),
        F.max(when(col("day").isNotNull(), review_count).otherwise(0)).alias(
            "max_daily_reviews"
        ),
    )


def build_reviewer_cohorts(clean_reviews: DataFrame) -> DataFrame:
    """Compute monthly retention of named reviewers, grouped into cohorts by first review month.

    Reviews without a timestamp are excluded, and months with no cohort activity have no row.
    Both windows run over monthly totals, so partition size is bounded by the number of months.
    """
    month = col("month")
    cohort = col("cohort_month")
    cohort_activity = (
        clean_reviews.filter(has_named_reviewer() & col("submission_time").isNotNull())
        .groupBy(
            "reviewer_name",
            trunc(utc_date(col("submission_time")), "MM").alias("month"),
        )
        .agg(*review_total_aggs())
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("reviewer_name"))
        )
        .groupBy(
            cohort, months_between(month, cohort).cast("int").alias("months_later")
        )
        .agg(F.count("*").alias("reviewers"), *review_rollup_aggs())
    )
    cohort_size = F.max("reviewers").over(Window.partitionBy(cohort))
    return cohort_activity.withColumn("retention", col("reviewers") / cohort_size)
