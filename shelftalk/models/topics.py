"""Unsupervised topic modeling of review comments.

Comments are clustered with a mixture of word distributions. Each pass estimates per-topic weights
for the full vocabulary from the current assignments, then reassigns every comment to its
highest-scoring topic. Instead of random initialization, the first pass uses seed words: the
burstiest words, clustered by co-occurrence. Seeds get no special treatment after that.

Bags of words and topic assignments are bucketed identically, so no pass shuffles either table.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    ln,
    pmod,
    posexplode,
    rint,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelftalk.models.word_counts import (
    join_vocabulary,
    explode_word_counts,
    build_bag_of_words,
    compute_word_statistics,
)
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.profiling import observe_metrics
from shelftalk.operators.ranking import top_per_key
from shelftalk.operators.sizing import size_partitions_for_text
from shelftalk.sources.scratch import (
    materialize,
    materialize_bucketed,
    drop_scratch_tables,
)

SEEDS_PER_TOPIC = 25
NUM_PASSES = 2
TOP_WORDS_PER_TOPIC = 3

# A word is distinctive for a topic if it appears in at least this fraction of the topic's comments,
# with at least this lift over its rate in all other comments.
TELLING_SHARE, TELLING_LIFT = 0.05, 2

_MIN_WEIGHT = 0.01

# Pseudo-count of comments added to each word, split across topics in proportion to their word totals.
_PRIOR_COMMENTS = 10

# Weights are summed as fixed-point integers so that summation order cannot change an assignment.
_FIXED_POINT_SCALE = 1_000_000


def with_topics(reviews: DataFrame, num_topics: int) -> DataFrame:
    """Add a zero-based ``topic`` and its ``topic_words`` to materialized reviews.

    Review IDs must be unique and non-null. Both columns are null for comments without words.
    """
    with size_partitions_for_text(reviews, col("review_comment")):
        comments = reviews.select("review_id", "review_comment").repartition(
            "review_id"
        )
        bags = materialize_bucketed(
            build_bag_of_words(comments, "review_comment"), "review_id"
        )
        if bags.filter(col("length") > 0).isEmpty():
            drop_scratch_tables(bags)
            return reviews.selectExpr(
                "*", "int(NULL) AS topic", "string(NULL) AS topic_words"
            )
        assignments, descriptions = _cluster_reviews(bags, num_topics)
    drop_scratch_tables(bags)
    return _join_topic_assignments(reviews, assignments).select(
        *reviews.columns, "topic", get(lit(descriptions), "topic").alias("topic_words")
    )


def _cluster_reviews(bags: DataFrame, num_topics: int) -> tuple[DataFrame, list[str]]:
    """Return materialized ``topic`` assignments for reviews with words, and topic descriptions."""
    term_counts = explode_word_counts(bags)
    rounded_burstiness = F.round("burstiness", 9)
    word_stats = materialize(
        compute_word_statistics(term_counts).withColumn(
            "burstiness", rounded_burstiness
        )
    )
    assignments = _assign_topics(
        _compute_seed_weights(term_counts, word_stats, num_topics), num_topics
    )
    for _ in range(NUM_PASSES):
        counts, totals = _count_words_by_topic(bags, assignments, num_topics)
        drop_scratch_tables(assignments)
        assignments = _assign_topics(
            join_vocabulary(
                term_counts, _compute_topic_weights(counts, totals), "texts"
            ),
            num_topics,
        )
        drop_scratch_tables(counts)
    counts, _ = _count_words_by_topic(bags, assignments, num_topics)
    descriptions = _describe_topics(
        counts.drop("texts").join(word_stats, "word"), assignments, num_topics
    )
    drop_scratch_tables(counts, word_stats)
    return assignments, descriptions


def _join_topic_assignments(reviews: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add ``topic``. Each bucket's assignments are small, so a hash join avoids sorting reviews."""
    return reviews.join(assignments.hint("shuffle_hash"), "review_id", "left")


def _assign_topics(weighted_terms: DataFrame, num_topics: int) -> DataFrame:
    """Assign each review the topic with the highest total ``evidence`` and materialize the result."""
    scaled_weights = (
        rint(col("evidence")[topic] * _FIXED_POINT_SCALE).cast("long")
        for topic in range(num_topics)
    )
    scores = array(*map(F.sum, scaled_weights))
    topic = (array_position(scores, array_max(scores)) - 1).cast("int")
    return materialize_bucketed(
        weighted_terms.groupBy("review_id").agg(topic.alias("topic")), "review_id"
    )


def _count_words_by_topic(
    bags: DataFrame, assignments: DataFrame, num_topics: int
) -> tuple[DataFrame, list[int]]:
    """Return materialized per-topic document frequencies (``comments``) and their topic totals."""
    doc_freqs = array(*(count_if(col("topic") == topic) for topic in range(num_topics)))
    term_counts = explode_word_counts(_join_topic_assignments(bags, assignments))
    counts, observation = observe_metrics(
        term_counts.groupBy("word").agg(
            count("*").alias("texts"), doc_freqs.alias("comments")
        ),
        **{
            f"topic_{topic}": F.sum(col("comments")[topic])
            for topic in range(num_topics)
        },
    )
    return materialize(counts), [
        observation.get[f"topic_{topic}"] for topic in range(num_topics)
    ]


def _compute_topic_weights(counts: DataFrame, totals: list[int]) -> DataFrame:
    """Compute each word's smoothed log lift in each topic, relative to all topics combined.

    A small hash-based jitter breaks ties for words that appear in no assigned comment. This keeps
    their comments in the same topic, so the next pass can learn from them.
    """
    doc_freq = sum(col("comments")[topic] for topic in range(len(totals)))
    evidence = []
    for topic, total in enumerate(totals):
        scaled_freq = col("comments")[topic] * (sum(totals) / max(total, 1))
        lift = (scaled_freq + _PRIOR_COMMENTS) / (doc_freq + _PRIOR_COMMENTS)
        evidence.append(
            ln(lift) + pmod(xxhash64("word", lit(topic)), 1000) / _FIXED_POINT_SCALE
        )
    return counts.select("word", "texts", array(*evidence).alias("evidence"))


def _compute_seed_weights(
    term_counts: DataFrame, word_stats: DataFrame, num_topics: int
) -> DataFrame:
    """Return the seed word rows, each with ``evidence`` for its seed's topic only."""
    seeds = word_stats.orderBy(desc("burstiness"), "word").take(
        num_topics * SEEDS_PER_TOPIC
    )
    seed_words = [seed.word for seed in seeds]
    seed_rows = term_counts.filter(col("word").isin(seed_words)).withColumn(
        "seed", (array_position(lit(seed_words), col("word")) - 1).cast("int")
    )
    weights = np.maximum([seed.burstiness - 1 for seed in seeds], _MIN_WEIGHT)
    cooccurrences = materialize(_count_cooccurrences(seed_rows))
    similarity = _compute_seed_similarity(
        _compute_cooccurrence_zscores(cooccurrences, word_stats), len(seeds)
    ) * np.outer(weights, weights)
    drop_scratch_tables(cooccurrences)

    eigenvalues, eigenvectors = np.linalg.eigh(similarity)
    embeddings = eigenvectors[:, -num_topics:] * np.sqrt(
        np.maximum(eigenvalues[-num_topics:], 0)
    )
    seed_topic = get(lit(_cluster_vectors(embeddings, num_topics).tolist()), "seed")
    weight = get(lit(weights.tolist()), "seed") * col("uses")
    evidence = (
        when(seed_topic == topic, weight).otherwise(0) for topic in range(num_topics)
    )
    return seed_rows.withColumn("evidence", array(*evidence))


def _count_cooccurrences(seed_rows: DataFrame) -> DataFrame:
    """Count the comments in which each seed co-occurs with each other word."""
    return (
        seed_rows.select(
            "seed", col("word").alias("name"), explode("words").alias("word")
        )
        .filter(col("word") != col("name"))
        .groupBy("seed", "word")
        .count()
    )


def _compute_cooccurrence_zscores(
    cooccurrences: DataFrame, word_stats: DataFrame
) -> DataFrame:
    """Return z-scores for the (seed, word) pairs that co-occur more than expected by chance."""
    seed_totals = cooccurrences.groupBy("seed").agg(F.sum("count").alias("meetings"))
    expected_count = (
        col("texts") / word_stats.agg(F.sum("texts")).scalar() * col("meetings")
    )
    zscore = (col("count") - expected_count) / sqrt("count")
    joined = lookup_join(
        lookup_join(cooccurrences, seed_totals, ["seed"]), word_stats, ["word"]
    )
    return joined.select("word", "seed", zscore.alias("excess")).filter(
        col("excess") > 0
    )


def _compute_seed_similarity(zscores: DataFrame, num_seeds: int) -> np.ndarray:
    """Return dot products of the seeds' full-vocabulary z-score vectors, with a zero diagonal."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_seeds, num_seeds))
        for batch in batches:
            matrix = np.zeros((len(batch), num_seeds))
            indices = batch["seeds"].value_parent_indices(), batch["seeds"].flatten()
            matrix[tuple(map(np.asarray, indices))] = batch["excesses"].flatten()
            gram += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(num_seeds**2), "product": gram.ravel()}
        )

    entries = (
        zscores.groupBy("word")
        .agg(collect_list(struct("seed", "excess")).alias("met"))
        .select(col("met.seed").alias("seeds"), col("met.excess").alias("excesses"))
        .mapInArrow(compute_partial_gram, "cell long, product double")
        .groupBy("cell")
        .agg(F.round(F.sum("product"), 6).alias("product"))
    )
    entries = entries.toArrow()
    similarity = np.zeros((num_seeds, num_seeds))
    similarity.flat[entries["cell"].to_numpy()] = entries["product"].to_numpy()
    np.fill_diagonal(similarity, 0)
    return similarity


def _cluster_vectors(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return a cluster label for each vector using agglomerative clustering.

    Each step merges the two clusters whose vector sums minimize ``|a| + |b| - |a + b|``. Clusters
    are numbered by the norm of their sum, in descending order.
    """
    labels = np.arange(len(vectors))
    cluster_sums = vectors.copy()
    while len(cluster_sums) > num_clusters:
        gram = cluster_sums @ cluster_sums.T
        squared_norms = np.diag(gram)
        norms = np.sqrt(squared_norms)
        merged_norms = np.sqrt(
            np.maximum(squared_norms[:, None] + squared_norms + 2 * gram, 0)
        )
        merge_cost = norms[:, None] + norms - merged_norms
        np.fill_diagonal(merge_cost, np.inf)
        target, source = sorted(np.unravel_index(merge_cost.argmin(), merge_cost.shape))
        cluster_sums[target] += cluster_sums[source]
        cluster_sums = np.delete(cluster_sums, source, axis=0)
        labels = np.where(labels == source, target, labels - (labels > source))
    return np.argsort(np.argsort(-np.linalg.norm(cluster_sums, axis=1)))[labels]


def _describe_topics(
    counts: DataFrame, assignments: DataFrame, num_topics: int
) -> list[str]:
    """Return the words that best distinguish each topic's comments from the rest.

    Bursty words are preferred, since comments without a subject cluster by their stock phrases.
    """
    topic_sizes = dict(assignments.groupBy("topic").count().collect())
    topic_size = get(
        lit([topic_sizes.get(topic, 0) for topic in range(num_topics)]), "topic"
    )
    doc_freq = sum(col("comments")[topic] for topic in range(num_topics))
    topic_rate = col("using") / greatest(topic_size, lit(1))
    background_rate = (doc_freq - col("using")) / greatest(
        sum(topic_sizes.values()) - topic_size, lit(1)
    )
    is_distinctive = (topic_rate >= TELLING_SHARE) & (
        topic_rate >= TELLING_LIFT * background_rate
    )
    score = (topic_rate - background_rate) * col("burstiness")
    scored_words = counts.select(
        "*", posexplode("comments").alias("topic", "using")
    ).select("topic", "word", is_distinctive.alias("telling"), score.alias("lead"))
    order_by = [desc("telling"), desc("lead"), "word"]
    top_words = top_per_key(
        scored_words, ["topic"], order_by, TOP_WORDS_PER_TOPIC
    ).collect()
    top_words.sort(key=lambda row: row.position)
    return [
        " ".join(row.word for row in top_words if row.topic == topic)
        for topic in range(num_topics)
    ]
