"""Product recommendations based on reviewer-product interactions.

The model assumes a reviewer picks a main category by personal preference, then a product within it
by popularity. Both are estimated from all training pairs, with the global category distribution as
the preference prior. Within a category, the more popular product always scores higher, so a
reviewer's top products must be among the most popular unseen ones in their own categories or in the
whole catalog. Only those candidates are scored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
)

from shelftalk.analytics.measures import has_named_reviewer
from shelftalk.operators.joins import lookup_join, union_batches
from shelftalk.operators.ordered import position_in_group
from shelftalk.operators.ranking import number_rows, top_per_key
from shelftalk.sources.scratch import materialize

# Reviewers with at least this many products get recommendations, with their latest one held out.
MIN_ACTIVE_REVIEWER_PRODUCTS = 3

# Pseudo-count that smooths each reviewer's preferences toward the global category distribution.
_PRIOR_PRODUCTS = 3


class Recommender:
    """Recommender trained on all (named reviewer, product) pairs except the held-out ones.

    Products are identified by ``item``, their rank by training pair count with ties broken by SKU.
    ``place`` is the same rank within a category. Uncategorized products count as one category.
    """

    def __init__(self, reviews: DataFrame) -> None:
        valid_reviews = reviews.filter(has_named_reviewer()).dropna(
            subset=["product_sku", "submission_time"]
        )
        first_review_time = F.min("submission_time").alias("time")
        pairs = materialize(
            valid_reviews.groupBy("reviewer_name", "product_sku", "main_category").agg(
                first_review_time
            )
        )
        latest_sku = max_by("product_sku", struct("time", "product_sku")).alias(
            "held_out_sku"
        )
        reviewers = pairs.groupBy("reviewer_name").agg(
            latest_sku, count("*").alias("products")
        )
        self.active = materialize(
            reviewers.filter(col("products") >= MIN_ACTIVE_REVIEWER_PRODUCTS).drop(
                "products"
            )
        )
        held_out_sku = col("held_out_sku")
        training_pairs = lookup_join(pairs, self.active, ["reviewer_name"]).filter(
            ~col("product_sku").eqNullSafe(held_out_sku)
        )
        product_counts = training_pairs.groupBy("product_sku", "main_category").count()
        global_ranks = number_rows(
            product_counts, [desc("count"), "product_sku"], "item"
        )
        category_ranks = position_in_group(global_ranks, ["main_category"], ["item"])
        self.items = materialize(category_ranks.withColumnRenamed("position", "place"))
        active_pairs = training_pairs.filter(held_out_sku.isNotNull()).select(
            "reviewer_name", "product_sku"
        )
        self.owned = materialize(
            lookup_join(active_pairs, self.items.drop("count"), ["product_sku"])
        )

    def recommend(self, n: int) -> DataFrame:
        """Return each active reviewer's top ``n`` unseen products and their ``held_out_sku``."""
        candidates = union_batches(
            *(
                lookup_join(
                    self._first_new(group_cols, rank_col, n),
                    self.items,
                    [*group_cols, rank_col],
                    "inner",
                )
                for group_cols, rank_col in (([], "item"), (["main_category"], "place"))
            )
        ).distinct()
        join_keys = ["reviewer_name", "main_category"]
        preferences = self.owned.groupBy(*join_keys).agg(count("*").alias("own"))
        category_totals = self.items.groupBy("main_category").agg(
            F.sum("count").alias("pairs")
        )
        enriched = lookup_join(
            candidates,
            lookup_join(preferences, category_totals, ["main_category"]),
            join_keys,
        )

        prior = _PRIOR_PRODUCTS / self.items.agg(F.sum("count")).scalar()
        score = col("count") * (prior + coalesce(col("own") / col("pairs"), lit(0)))
        scored = enriched.select(
            "reviewer_name", "product_sku", "item", score.alias("score")
        )
        top_products = top_per_key(
            scored, ["reviewer_name"], [desc("score"), "item"], n
        )
        return top_products.join(self.active, "reviewer_name").select(
            "reviewer_name", "position", "held_out_sku", "product_sku"
        )

    def baseline_hit_rate(self, n: int) -> float | None:
        """Return the hit rate of recommending each reviewer's ``n`` most popular unseen products."""
        item_ranks = self.items.select("product_sku", "item").toDF(
            "held_out_sku", "hidden"
        )
        targets = lookup_join(self.active, item_ranks, ["held_out_sku"])
        held_out_ranks = (
            lookup_join(self.owned, targets, ["reviewer_name"], "inner")
            .groupBy("reviewer_name", "hidden")
            .agg((col("hidden") - count_if(col("item") < col("hidden"))).alias("place"))
        )
        return held_out_ranks.agg(
            try_divide(count_if(col("place") <= n), count("*"))
        ).first()[0]

    def hit_rate(self, recommendations: DataFrame) -> float | None:
        """Return the fraction of active reviewers whose held-out product was recommended."""
        num_hits = recommendations.filter(
            col("product_sku") == col("held_out_sku")
        ).count()
        num_reviewers = self.active.count()
        return num_hits / num_reviewers if num_reviewers else None

    def _first_new(self, group_cols: list[str], rank_col: str, n: int) -> DataFrame:
        """Return a reviewer's first ``n`` unseen ranks in each group they have reviewed in.

        Each is at most ``n`` past a seen rank or rank 0, so no row has to hold a full history.
        """
        keys = ["reviewer_name", *group_cols]
        seen_ranks = self.owned.select(*keys, rank_col)
        seen_counts = seen_ranks.groupBy(*keys).count()
        start_ranks = lookup_join(seen_ranks, seen_counts, keys).filter(
            col(rank_col) <= col("count") + n
        )
        rank_offsets = union_batches(
            start_ranks, seen_counts.withColumn(rank_col, lit(0))
        ).withColumn("step", explode(sequence(lit(0), lit(n))))
        grouped_by_rank = rank_offsets.groupBy(
            *keys, (col(rank_col) + col("step")).alias(rank_col)
        )
        unseen_ranks = grouped_by_rank.agg(F.min("step").alias("step")).filter(
            col("step") > 0
        )
        return top_per_key(unseen_ranks, keys, [rank_col], n).select(*keys, rank_col)
