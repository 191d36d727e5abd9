"""Exact top-N related products, ranked by number of shared reviewers.

A self-join on reviewer would be quadratic for the most active reviewers. Instead, a reviewer is a
*frequent reviewer* of a product they reviewed (the ``regular`` and ``regulars`` columns) if their
product count exceeds both ``MAX_CASUAL_REVIEWER_PRODUCTS`` and that product's reviewer count. Two
products are never joined directly on a frequent reviewer of both:

* Other shared reviewers are counted with a join. Its fan-out per review is bounded by
  ``MAX_CASUAL_REVIEWER_PRODUCTS`` or the product's reviewer count, following the degree ordering
  of Chiba and Nishizeki (1985).
* Shared frequent reviewers are added by intersecting the two products' lists. A product with k
  frequent reviewers implies k * k reviews, so list size stays below the square root of the row count.
* Products that share only frequent reviewers must share at least two. Products with identical lists
  are interchangeable here, so they form an equivalence class in which only the lowest SKUs can rank.
  Classes are paired once per shared frequent reviewer, except one who is the most active in both.

Combined, these joins never produce more rows than the naive self-join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from shelftalk.analytics.measures import has_named_reviewer
from shelftalk.operators.joins import lookup_join, pairs_in_tiles, union_batches
from shelftalk.operators.ranking import top_per_key
from shelftalk.sources.scratch import materialize

MAX_CASUAL_REVIEWER_PRODUCTS = 100


def find_co_reviewed_products(
    clean_reviews: DataFrame,
    n: int,
    max_casual_products: int = MAX_CASUAL_REVIEWER_PRODUCTS,
) -> DataFrame:
    """Return each product's top ``n`` related products by shared named reviewers (minimum two)."""
    reviews = materialize(_build_edges_with_degrees(clean_reviews, max_casual_products))
    products = materialize(
        reviews.groupBy("sku", "audience").agg(
            sort_array(collect_list(when(col("regular"), col("name")))).alias(
                "regulars"
            )
        )
    )
    sku, other_sku = col("sku"), col("other_sku")
    pairs = (
        union_batches(
            _find_direct_pairs(reviews), _find_pairs_via_frequent_reviewers(products, n)
        )
        .groupBy(
            least(sku, other_sku).alias("sku"),
            greatest(sku, other_sku).alias("other_sku"),
        )
        .agg(count("name").alias("direct"))
    )
    other_products = products.toDF(*(f"other_{name}" for name in products.columns))
    shared_count = col("direct") + array_size(
        array_intersect("regulars", "other_regulars")
    )
    union_size = col("audience") + col("other_audience") - col("shared")
    symmetric_pairs = array(
        struct(sku.alias("product_sku"), other_sku),
        struct(other_sku.alias("product_sku"), sku.alias("other_sku")),
    )
    related = (
        lookup_join(
            lookup_join(pairs, products, ["sku"]), other_products, ["other_sku"]
        )
        .withColumn("shared", shared_count)
        .filter(col("shared") >= 2)
        .select(
            inline(symmetric_pairs),
            "shared",
            (col("shared") / union_size).alias("jaccard"),
        )
    )
    return top_per_key(related, ["product_sku"], [desc("shared"), other_sku], n).select(
        "product_sku", "position", other_sku, "shared", "jaccard"
    )


def _build_edges_with_degrees(
    clean_reviews: DataFrame, max_casual_products: int
) -> DataFrame:
    """Return distinct (``name``, ``sku``) edges with their degrees (``activity``, ``audience``)."""
    named_reviews = clean_reviews.filter(
        has_named_reviewer() & col("product_sku").isNotNull()
    )
    edges = materialize(
        named_reviews.select("reviewer_name", "product_sku")
        .toDF("name", "sku")
        .distinct()
    )
    reviewer_degrees = edges.groupBy("name").agg(count("*").alias("activity"))
    product_degrees = edges.groupBy("sku").agg(count("*").alias("audience"))
    return (
        lookup_join(
            lookup_join(edges, reviewer_degrees, ["name"]), product_degrees, ["sku"]
        )
        .filter((col("activity") >= 2) & (col("audience") >= 2))
        .withColumn(
            "regular", col("activity") > greatest("audience", lit(max_casual_products))
        )
    )


def _find_direct_pairs(reviews: DataFrame) -> DataFrame:
    """Return one row per product pair and shared reviewer, excluding frequent reviewers of both."""
    return pairs_in_tiles(reviews, "name", "sku", "activity", passive=col("regular"))


def _find_pairs_via_frequent_reviewers(products: DataFrame, n: int) -> DataFrame:
    """Return at least the top ``n`` candidates per product, by shared frequent reviewers then SKU.

    These candidates also outrank, in the final order, any remaining product that shares only
    frequent reviewers, so such products can safely be pruned.
    """
    members = products.filter(array_size("regulars") >= 2).select("sku", "regulars")
    classes = members.groupBy("regulars").agg(F.min("sku").alias("class"))
    members = materialize(lookup_join(members, classes, ["regulars"]))
    class_overlap = _count_shared_frequent_reviewers(
        members.filter(col("sku") == col("class"))
    )

    # Keep n + 1 because a product can appear among its own class's candidates.
    eligible_skus = top_per_key(members, ["class"], ["sku"], n + 1).select(
        col("class").alias("other_class"), col("sku").alias("other_sku")
    )
    candidates = lookup_join(class_overlap, eligible_skus, ["other_class"], "inner")
    top_candidates = top_per_key(
        candidates, ["class"], [desc("count"), "other_sku"], n + 1
    )
    pairs = lookup_join(members, top_candidates, ["class"], "inner").select(
        "sku", "other_sku"
    )
    return pairs.filter(col("sku") != col("other_sku"))


def _count_shared_frequent_reviewers(classes: DataFrame) -> DataFrame:
    """Count shared frequent reviewers (minimum two) per class pair, including self-pairs."""
    edges = classes.select("class", explode("regulars").alias("name"))
    edges = materialize(lookup_join(edges, edges.groupBy("name").count(), ["name"]))
    top_reviewers = edges.groupBy("class").agg(
        F.max(struct("count", "name"))["name"].alias("busiest")
    )
    is_top_reviewer = col("name") == col("busiest")
    pairs = pairs_in_tiles(
        lookup_join(edges, top_reviewers, ["class"]),
        "name",
        "class",
        "count",
        is_top_reviewer,
    )

    class_id = col("class")
    other_class_id = col("other_class")
    pair_counts = pairs.groupBy(
        least(class_id, other_class_id).alias("class"),
        greatest(class_id, other_class_id).alias("other_class"),
    ).count()
    other_top_reviewers = top_reviewers.toDF("other_class", "other_busiest")
    skipped_count = (col("busiest") == col("other_busiest")).cast("int")
    reversed_pair = struct(other_class_id.alias("class"), class_id.alias("other_class"))
    overlap = (
        lookup_join(
            lookup_join(pair_counts, top_reviewers, ["class"]),
            other_top_reviewers,
            ["other_class"],
        )
        .withColumn("count", col("count") + skipped_count)
        .filter(col("count") >= 2)
        .select(inline(array(struct(class_id, other_class_id), reversed_pair)), "count")
    )
    return overlap.union(classes.select(class_id, class_id, array_size("regulars")))
