"""Term analysis of reviews and forum texts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    get,
    lit,
    ln,
    lower,
    octet_length,
    pmod,
    posexplode,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from shelftalk.analytics.measures import review_rollup_aggs, with_review_totals
from shelftalk.functions.numbers import round_for_sorting
from shelftalk.functions.ratings import HIGH_RATINGS, LOW_RATINGS
from shelftalk.functions.text import WORD_PATTERN, words
from shelftalk.models.word_counts import join_vocabulary
from shelftalk.operators.columns import with_column_once
from shelftalk.operators.joins import lookup_join, union_batches
from shelftalk.operators.profiling import observe_metrics
from shelftalk.operators.ranking import first_per_key, top_per_key
from shelftalk.operators.sizing import size_partitions_for_text
from shelftalk.session import get_fixed_partition_count
from shelftalk.sources.scratch import materialize, drop_scratch_tables

# Slices of a product's reviews are hash-partitioned, so each task needs several to avoid skew.
SLICES_PER_TASK = 8

_SIDE_KEYS = ("product_sku", "side")
_SLICE_KEYS = (*_SIDE_KEYS, "slice")


def find_complaint_terms(reviews: DataFrame, n: int, min_low_reviews: int) -> DataFrame:
    """Return the ``n`` words most over-represented in low-rated reviews per main category.

    ``lift`` is the ratio of the word's smoothed share of low-rated reviews to its smoothed share
    of high-rated reviews.
    """
    rating = col("review_rating")
    word = col("word")
    low = col("low_reviews")
    high = col("high_reviews")
    # Append a null word to every review so the same aggregation yields the category totals.
    words_with_null = array_append(array_distinct(words(col("review_comment"))), None)
    counts = materialize(
        reviews.filter(
            col("main_category").isNotNull() & rating.isin(*LOW_RATINGS, *HIGH_RATINGS)
        )
        .select("main_category", rating, explode(words_with_null).alias("word"))
        .groupBy("main_category", word)
        .agg(
            count_if(rating.isin(*LOW_RATINGS)).alias("low_reviews"),
            count_if(rating.isin(*HIGH_RATINGS)).alias("high_reviews"),
        )
        .filter(low >= min_low_reviews)
    )
    totals = (
        counts.filter(word.isNull())
        .drop(word)
        .toDF("main_category", "all_low", "all_high")
    )
    # 25 decimal places distinguish any two ratios of counts below 10^12; a double does not.
    exact_ratio = (low + 1).cast("decimal(24,12)") / (high + 1).cast("decimal(12,0)")
    top_terms = top_per_key(
        counts.dropna(), ["main_category"], [exact_ratio.desc(), word], n
    )
    lift = ((low + 1) / (col("all_low") + 2)) / ((high + 1) / (col("all_high") + 2))
    return top_terms.join(totals, "main_category").select(
        "main_category", "position", word, low, high, lift.alias("lift")
    )


def extract_product_keywords(reviews: DataFrame, n: int) -> DataFrame:
    """Return each product's top ``n`` words by TF-IDF, treating its comments as one document."""
    comment = col("review_comment")
    comments = materialize(reviews.select("product_sku", comment).dropna())
    with size_partitions_for_text(comments, comment):
        # Range partitioning colocates a product's comments but splits popular ones across tasks.
        term_freq = materialize(
            comments.repartitionByRange("product_sku", xxhash64(comment))
            .select("product_sku", explode(words(comment)).alias("word"))
            .groupBy("product_sku", "word")
            .agg(count("*").alias("occurrences"))
        )
        doc_freq = materialize(
            term_freq.groupBy("word").agg(count("*").alias("products_with_word"))
        )
        num_products = term_freq.agg(count_distinct("product_sku")).scalar()
        weighted = join_vocabulary(
            term_freq, doc_freq, "products_with_word"
        ).withColumn(
            "weight", col("occurrences") * ln(num_products / col("products_with_word"))
        )
        order_by = [round_for_sorting(col("weight")).desc(), "word"]
        top_terms = materialize(top_per_key(weighted, ["product_sku"], order_by, n))
    drop_scratch_tables(comments, term_freq, doc_freq)
    return top_terms.select(
        "product_sku", "position", "word", "occurrences", "products_with_word", "weight"
    )


def representative_reviews(reviews: DataFrame) -> DataFrame:
    """Return the most representative review per product and rating ``side`` (high or low).

    ``typicality`` is the mean cosine similarity between a review's word set and those of the other
    reviews in its group. It is computed against the sum of the group's unit vectors, which avoids
    pairwise comparisons.

    Each group's comments are shuffled before tokenization. Large groups are salted into slices,
    which exchange only their per-word sums.
    """
    rating = col("review_rating")
    comment = col("review_comment")
    side = when(rating.isin(*HIGH_RATINGS), "high").when(
        rating.isin(*LOW_RATINGS), "low"
    )
    labeled = reviews.select(
        "product_sku", side.alias("side"), "review_id", "review_comment"
    ).dropna()
    labeled, observation = observe_metrics(labeled, size=F.sum(octet_length(comment)))
    labeled = materialize(labeled)

    slice_window = Window.partitionBy(*_SLICE_KEYS)
    with size_partitions_for_text(labeled, comment):
        # Twice as many tasks as usual, since each sorts its words twice: by word and by review.
        tasks = 2 * get_fixed_partition_count(reviews.sparkSession)
        texts = _assign_slices(
            labeled, (observation.get["size"] or 0) // (tasks * SLICES_PER_TASK) + 1
        )
        other_slice_weights = _sum_other_slice_weights(
            texts.filter(col("slices") > 1), tasks
        )
        top_per_slice = materialize(
            _similarities(union_batches(texts, other_slice_weights), tasks)
            .withColumn("reviews", coalesce("reviews", count("*").over(slice_window)))
            .withColumn(
                "typicality", F.round(try_divide("similarity", col("reviews") - 1), 9)
            )
            .withColumn(
                "leads",
                col("typicality").eqNullSafe(F.max("typicality").over(slice_window)),
            )
            .filter("leads")
            .select(*_SIDE_KEYS, "reviews", "review_id", "review_comment", "typicality")
        )
    drop_scratch_tables(labeled)
    return first_per_key(top_per_slice, _SIDE_KEYS, [desc("typicality"), "review_id"])


def _assign_slices(labeled: DataFrame, slice_bytes: int) -> DataFrame:
    """Salt each (product, side) group into slices of about ``slice_bytes``.

    Each review gets a ``slice`` and a ``weight`` of 1. ``slices`` and ``reviews`` (the number of
    reviews containing words) are null unless the group is split.
    """
    comment = col("review_comment")
    is_split = col("slices") > 1
    group_sizes = labeled.groupBy(*_SIDE_KEYS).agg(
        count_if(comment.rlike(WORD_PATTERN)).alias("reviews"),
        ceil(F.sum(octet_length(comment)) / slice_bytes).alias("slices"),
    )
    slice_id = when(is_split, pmod(xxhash64("review_id"), "slices")).otherwise(0)
    with_sizes = lookup_join(
        labeled, materialize(group_sizes.filter(is_split)), _SIDE_KEYS
    )
    return with_sizes.withColumns({"slice": slice_id, "weight": lit(1.0)})


def _explode_word_weights(texts: DataFrame, tasks: int) -> DataFrame:
    """Repartition by slice, then explode each text into one row per distinct ``word``.

    ``unit`` is the word's component in the text's unit vector, times the text's ``weight``. Only a
    text's first row keeps the comment.
    """
    # An explicit count stops AQE from coalescing partitions that look small before the explode.
    partitioned = texts.repartition(tasks, *_SLICE_KEYS)
    comment = col("review_comment")
    tokenized = with_column_once(partitioned, "words", array_distinct(words(comment)))
    return tokenized.select("*", posexplode("words").alias("place", "word")).select(
        *_SLICE_KEYS,
        "reviews",
        "review_id",
        when(col("place") == 0, comment).alias("review_comment"),
        "word",
        (col("weight") / sqrt(size("words"))).alias("unit"),
    )


def _sum_other_slice_weights(texts: DataFrame, tasks: int) -> DataFrame:
    """Return a synthetic text (no id) per slice and word, weighted by its sum in other slices."""
    slice_sums = (
        _explode_word_weights(texts, tasks)
        .groupBy(*_SLICE_KEYS, "word")
        .agg(F.sum("unit").alias("sum"))
    )
    other_slices_sum = F.sum("sum").over(Window.partitionBy(*_SIDE_KEYS, "word")) - col(
        "sum"
    )
    shared_words = slice_sums.withColumn("weight", other_slices_sum).filter(
        col("weight") > 0
    )
    return shared_words.select(
        *_SLICE_KEYS, col("word").alias("review_comment"), "weight"
    )


def _similarities(texts: DataFrame, tasks: int) -> DataFrame:
    """Sum each review's cosine ``similarity`` to the other texts in its slice.

    Reviews without words are dropped.
    """
    unit = col("unit")
    other_texts_sum = F.sum(unit).over(Window.partitionBy(*_SLICE_KEYS, "word")) - unit
    return (
        _explode_word_weights(texts, tasks)
        .withColumn("similarity", other_texts_sum * unit)
        .filter(col("review_id").isNotNull())
        .groupBy(*_SLICE_KEYS, "review_id", "reviews")
        .agg(
            F.sum("similarity").alias("similarity"),
            first("review_comment", ignorenulls=True).alias("review_comment"),
        )
    )


def compute_brand_mentions(
    reviews: DataFrame, catalog: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Aggregate ratings and forum mention counts per brand (the first word of a product name)."""
    sku_brands = catalog.select(
        "sku", get(words(lower("name")), 0).alias("brand")
    ).dropna()
    brands = (
        with_review_totals(sku_brands, reviews)
        .groupBy("brand")
        .agg(count("*").alias("products"), *review_rollup_aggs())
    )
    post_counts = _compute_document_frequency(
        posts, concat_ws(" ", "title", "selftext")
    ).toDF("brand", "posts")
    comment_counts = _compute_document_frequency(comments, col("body")).toDF(
        "brand", "comments"
    )
    mentions = brands.join(post_counts, "brand", "left").join(
        comment_counts, "brand", "left"
    )
    return mentions.fillna(0, ["posts", "comments"])


def _compute_document_frequency(rows: DataFrame, text: Column) -> DataFrame:
    """Count the rows containing each word.

    Aggregating before any join shuffles only each task's vocabulary instead of its texts.
    """
    word = explode(array_distinct(words(lower(text))))
    return rows.select(word.alias("word")).groupBy("word").count()
