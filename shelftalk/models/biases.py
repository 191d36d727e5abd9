"""Decompose ratings into a global mean, a product bias and a reviewer bias (Koren, 2010)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from shelftalk.analytics.measures import has_named_reviewer, review_total_aggs
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.profiling import observe_metrics
from shelftalk.sources.scratch import materialize, drop_scratch_tables

_ITERATIONS_PER_WRITE = 3


def compute_debiased_ratings(
    reviews: DataFrame, iterations: int, damping: int
) -> DataFrame:
    """Return each product's mean rating and its rating adjusted for reviewer bias.

    Product and reviewer biases are fitted alternately, each regularized with ``damping`` zero-bias
    pseudo-observations. Anonymous reviews come from many people, so they get no reviewer bias.
    """
    rated_reviews = reviews.dropna(subset=["product_sku", "review_rating"])
    rating_count = col("ratings")
    rating_sum = col("rating_sum")
    pairs, observation = observe_metrics(
        rated_reviews.groupBy("product_sku", "reviewer_name")
        .agg(*review_total_aggs())
        .drop("reviews"),
        mean=try_divide(F.sum(rating_sum), F.sum(rating_count)),
    )
    pairs = materialize(pairs)
    global_mean = observation.get["mean"] or 0.0

    # Optimal bias for a group of product-reviewer pairs, holding the other side's `bias` fixed.
    fitted_bias = F.sum(rating_sum - rating_count * (global_mean + col("bias"))) / (
        F.sum(rating_count) + damping
    )
    with_reviewer_bias = pairs.withColumn("bias", lit(0.0))
    checkpoints = []
    # Exclude anonymous pairs from the joins to avoid skew: they would be by far the hottest key.
    named_pairs = pairs.filter(has_named_reviewer())
    anonymous_pairs = with_reviewer_bias.filter(~has_named_reviewer())
    for iteration in range(1, iterations):
        product_biases = with_reviewer_bias.groupBy("product_sku").agg(
            fitted_bias.alias("bias")
        )
        reviewer_biases = (
            lookup_join(named_pairs, product_biases, ["product_sku"], "inner")
            .groupBy("reviewer_name")
            .agg(fitted_bias.alias("bias"))
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            reviewer_biases = materialize(reviewer_biases)
            drop_scratch_tables(*checkpoints)
            checkpoints = [reviewer_biases]
        with_reviewer_bias = lookup_join(
            named_pairs, reviewer_biases, ["reviewer_name"], "inner"
        ).union(anonymous_pairs)
    return with_reviewer_bias.groupBy("product_sku").agg(
        F.sum(rating_count).alias("ratings"),
        (F.sum(rating_sum) / F.sum(rating_count)).alias("avg_rating"),
        (global_mean + fitted_bias).alias("adjusted_rating"),
    )
