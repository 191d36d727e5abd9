"""K-means segmentation of products by price, review volume and rating."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, ln, stddev_pop, struct

from shelftalk.functions.numbers import finite
from shelftalk.sources.scratch import materialize

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.01
_SEED = 1


def segment_products(reviews: DataFrame, num_segments: int) -> DataFrame:
    """Cluster rated, priced products on their standardized log price, log volume and rating."""
    valid_reviews = reviews.filter(
        col("review_rating").isNotNull() & (finite(col("regular_price")) > 0)
    )
    products = materialize(
        valid_reviews.groupBy("product_sku", "regular_price").agg(
            count("*").alias("ratings"), avg("review_rating").alias("avg_rating")
        )
    )
    features = [ln("regular_price"), ln("ratings"), col("avg_rating")]
    num_products, *feature_stats = products.agg(
        count("*"),
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    if not num_products:
        return products.withColumn("segment", lit(0))
    scaled_features = [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, feature_stats)
    ]
    features_df = products.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The default solver fails when there are fewer distinct points than segments.
    k_means = KMeans(
        k=num_segments,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        seed=_SEED,
        solver="row",
    )
    return (
        k_means.setPredictionCol("segment")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )
