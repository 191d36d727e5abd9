"""Review and rating metrics by category, time and price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping_id,
    lag,
    lead,
    lit,
    make_date,
    sequence,
    when,
)

from shelftalk.analytics.measures import (
    has_named_reviewer,
    review_total_aggs,
    review_rollup_aggs,
    with_review_totals,
)
from shelftalk.functions.products import PATH_SEPARATOR, split_category_path
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.quantiles import rank_values
from shelftalk.sources.scratch import materialize

CUBE_DIMENSIONS = ("main_category", "review_year", "review_day_of_week")


def compute_monthly_trend(clean_reviews: DataFrame) -> DataFrame:
    """Compute monthly review count and average rating per main category, filling month gaps."""
    months_since_year_zero = col("review_year") * 12 + col("review_month") - 1
    monthly = (
        clean_reviews.dropna(subset=["submission_time"])
        .groupBy("main_category", months_since_year_zero.alias("reviewed"))
        .agg(count("*").alias("reviews"), avg("review_rating").alias("avg_rating"))
    )
    # Fill gaps by generating a row for each empty month before the next month with reviews.
    month = col("month")
    active_month = col("reviewed")
    next_active_month = lead(active_month).over(
        Window.partitionBy("main_category").orderBy(active_month)
    )
    gap_filled = (
        monthly.withColumn("until", coalesce(next_active_month - 1, active_month))
        .withColumn("month", explode(sequence(active_month, "until")))
        .select(
            "main_category",
            add_months(make_date(lit(0), lit(1), lit(1)), month).alias("month_start"),
            when(month == active_month, col("reviews")).otherwise(0).alias("reviews"),
            when(month == active_month, col("avg_rating")).alias("avg_rating"),
        )
    )
    category_window = Window.partitionBy("main_category").orderBy("month_start")
    return gap_filled.withColumns(
        {
            "previous_reviews": lag("reviews").over(category_window),
            "previous_avg_rating": lag("avg_rating").over(category_window),
            "cumulative_reviews": F.sum("reviews").over(category_window),
        }
    )


def build_category_rollup(clean_reviews: DataFrame) -> DataFrame:
    """Roll up review and product counts, average rating and share of parent per category node."""
    segments = split_category_path(col("category_path"))
    level = col("level")
    # Each product has one category path, so counting these rows counts distinct products.
    product_totals = (
        clean_reviews.filter(col("category_path") != "")
        .groupBy("category_path", "product_sku")
        .agg(*review_total_aggs())
    )
    nodes = materialize(
        product_totals.withColumn(
            "level", explode(sequence(lit(1), array_size(segments)))
        )
        .groupBy(
            array_join(F.slice(segments, 1, level), PATH_SEPARATOR).alias("node_path"),
            array_join(F.slice(segments, 1, level - 1), PATH_SEPARATOR).alias(
                "parent_path"
            ),
            level,
        )
        .agg(*review_rollup_aggs(), count("product_sku").alias("products"))
    )
    parents = nodes.select("node_path", "reviews").toDF("parent_path", "parent_reviews")
    share = when(level > 1, col("reviews") / col("parent_reviews"))
    return lookup_join(nodes, parents, ["parent_path"]).select(
        "node_path",
        level,
        "reviews",
        "products",
        "avg_rating",
        share.alias("share_of_parent"),
    )


def build_dashboard_cube(clean_reviews: DataFrame) -> DataFrame:
    """Aggregate review metrics for every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID bitmask, which distinguishes subtotal nulls from null data.
    """
    partial_totals = clean_reviews.groupBy(*CUBE_DIMENSIONS, "product_sku").agg(
        *review_total_aggs(),
        count_if(~has_named_reviewer()).alias("anonymous"),
        F.sum("review_length").alias("length"),
    )
    review_count, avg_rating = review_rollup_aggs()
    cube = partial_totals.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        review_count,
        F.sum("anonymous").alias("anonymous_reviews"),
        count_distinct("product_sku").alias("products"),
        avg_rating,
        (F.sum("length") / F.sum("reviews")).alias("avg_length"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def compute_ratings_by_price_band(
    clean_reviews: DataFrame, catalog: DataFrame, num_bands: int
) -> DataFrame:
    """Aggregate ratings by main category and equal-frequency price band; ties share a band."""
    priced_products = catalog.filter(
        col("main_category").isNotNull() & (col("regular_price") > 0)
    )
    totals_by_price = (
        with_review_totals(priced_products, clean_reviews)
        .groupBy("main_category", col("regular_price").alias("value"))
        .agg(
            count("*").alias("count"),
            *(F.sum(name).alias(name) for name in ("reviews", "ratings", "rating_sum")),
        )
    )
    band = (floor(num_bands * col("below") / col("total")) + 1).cast("int")
    return (
        rank_values(totals_by_price, ["main_category"])
        .groupBy("main_category", band.alias("band"))
        .agg(
            F.sum("count").alias("products"),
            F.min("value").alias("min_price"),
            F.max("value").alias("max_price"),
            *review_rollup_aggs(),
        )
    )
