"""Fallback model that labels reviews when no language model is supplied.

This is a word-level naive Bayes classifier rather than a text generator, and it is retrained on each
run's reviews. It uses only DataFrames and joins, so the vocabulary is never truncated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    first,
    ln,
    sort_array,
    struct,
    when,
)

from shelftalk.functions.ratings import HIGH_RATINGS, LOW_RATINGS
from shelftalk.models.word_counts import (
    join_vocabulary,
    explode_word_counts,
    build_bag_of_words,
    compute_word_statistics,
)
from shelftalk.operators.sizing import size_partitions_for_text
from shelftalk.sources.scratch import (
    materialize,
    materialize_bucketed,
    drop_scratch_tables,
)

# Texts with absolute log odds below this threshold are classified as mixed.
_NEUTRAL_THRESHOLD = 1.0

# Minimum ratio of observed to expected repeats for a word to qualify as a topic.
_MIN_TOPIC_BURSTINESS = 2.0
_MAX_TOPICS = 3

_RATING_CLASSES = ("low", "high")


def label_texts(reviews: DataFrame, key_col: str, text: Column) -> DataFrame:
    """Return ``sentiment`` and ``topics`` for each distinct text, identified by ``key_col``."""
    rating = col("review_rating")
    texts = reviews.groupBy(key_col).agg(
        first(text).alias("text"),
        count_if(rating.isin(*LOW_RATINGS)).alias("low"),
        count_if(rating.isin(*HIGH_RATINGS)).alias("high"),
    )
    with size_partitions_for_text(reviews, text):
        bags = materialize_bucketed(build_bag_of_words(texts, "text"), key_col)
        term_counts = explode_word_counts(bags)
        class_counts = materialize(
            term_counts.groupBy("word").agg(
                *((F.sum(c) + 1).alias(c) for c in _RATING_CLASSES)
            )
        )
        model = materialize(
            _compute_log_odds(class_counts).join(
                compute_word_statistics(term_counts), "word"
            )
        )
        labels = materialize(
            _predict_labels(bags, join_vocabulary(term_counts, model, "texts"), key_col)
        )
    drop_scratch_tables(bags, class_counts, model)
    return labels


def _predict_labels(
    bags: DataFrame, weighted_terms: DataFrame, key_col: str
) -> DataFrame:
    """Predict each text's sentiment from word ``evidence`` and its topics from ``burstiness``."""
    log_odds = F.sum("evidence")
    burstiness = col("burstiness")
    sentiment = when(log_odds >= _NEUTRAL_THRESHOLD, "positive").when(
        log_odds <= -_NEUTRAL_THRESHOLD, "negative"
    )
    sentiments = weighted_terms.groupBy(key_col).agg(sentiment.alias("sentiment"))

    # collect_list makes Spark sort the rows, so filter to topic words before aggregating.
    sort_key = struct(-col("uses") * burstiness, "word")
    top_words = F.slice(sort_array(collect_list(sort_key))["word"], 1, _MAX_TOPICS)
    topic_terms = weighted_terms.filter(burstiness >= _MIN_TOPIC_BURSTINESS)
    topics = topic_terms.groupBy(key_col).agg(
        array_join(top_words, ", ").alias("topics")
    )
    labels = (
        bags.select(key_col)
        .join(sentiments, key_col, "left")
        .join(topics, key_col, "left")
    )
    return labels.fillna({"sentiment": "mixed", "topics": ""})


def _compute_log_odds(class_counts: DataFrame) -> DataFrame:
    """Compute each word's log odds of a positive review.

    Class priors are uniform, so the majority of positive reviews does not bias individual labels.
    Counts are normalized by each class's word total rather than its review count. Otherwise, longer
    negative reviews would skew every word negative.
    """
    p_low, p_high = (
        col(c) / class_counts.agg(F.sum(c)).scalar() for c in _RATING_CLASSES
    )
    return class_counts.select("word", ln(p_high / p_low).alias("evidence"))
