"""Word statistics stored as DataFrames, so they scale to any vocabulary size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    transform,
)

from shelftalk.functions.text import words
from shelftalk.operators.columns import with_column_once
from shelftalk.operators.joins import lookup_join

# Size limit for broadcasting a vocabulary, and the estimated bytes per row excluding the word itself.
BROADCAST_BYTES, _ROW_BYTES = 2**25, 128


def build_bag_of_words(rows: DataFrame, text: str) -> DataFrame:
    """Replace a text column with its ``length`` in words, distinct ``words`` and their ``counts``.

    Words are counted by run-length encoding each row's sorted words, which avoids a shuffle.
    """
    sorted_words = col("_ordered")
    ends = col("_ends")
    length = array_size("_ordered")
    run_ends = F.filter(
        sequence(lit(1), length),
        lambda end: ~get(sorted_words, end - 1).eqNullSafe(get(sorted_words, end)),
    )
    counts = transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0)))
    tokenized = with_column_once(rows, "_ordered", sort_array(words(col(text))))
    return with_column_once(tokenized, "_ends", run_ends).select(
        *rows.drop(text).columns,
        length.alias("length"),
        transform(ends, lambda end: get(sorted_words, end - 1)).alias("words"),
        counts.alias("counts"),
    )


def explode_word_counts(bags: DataFrame) -> DataFrame:
    """Explode each bag of words into one row per ``word``, with its term frequency as ``uses``."""
    exploded = bags.select("*", posexplode("words").alias("_place", "word"))
    return exploded.withColumn("uses", get("counts", "_place").cast("long")).drop(
        "_place"
    )


def join_vocabulary(
    term_counts: DataFrame, vocabulary: DataFrame, frequency: str
) -> DataFrame:
    """Join on ``word`` to a materialized vocabulary whose ``frequency`` is each word's row count.

    The most frequent words are broadcast, up to ``BROADCAST_BYTES``. Only the rows for the
    remaining rare words are shuffled.
    """
    frequency_bin = floor(log2(frequency))
    bin_sizes = (
        vocabulary.groupBy(frequency_bin)
        .agg(F.sum(octet_length("word") + _ROW_BYTES))
        .collect()
    )
    remaining_bytes = BROADCAST_BYTES
    for current_bin, size_bytes in sorted(bin_sizes, reverse=True):
        remaining_bytes -= size_bytes
        if remaining_bytes < 0:
            common_vocab = vocabulary.filter(frequency_bin > current_bin)
            rare_vocab = vocabulary.filter(frequency_bin <= current_bin)
            unmatched = term_counts.join(
                broadcast(common_vocab.select("word")), "word", "left_anti"
            )
            rare_matches = lookup_join(unmatched, rare_vocab, ["word"], "inner")
            return term_counts.join(broadcast(common_vocab), "word").unionByName(
                rare_matches
            )
    return term_counts.join(broadcast(vocabulary), "word")


def compute_word_statistics(term_counts: DataFrame) -> DataFrame:
    """Compute the document frequency (``texts``) and ``burstiness`` of each ``word``.

    Burstiness is the ratio of observed to expected repeats within a text. Topical words tend to
    recur, while stock phrases occur at random (Church and Gale, 1995).
    This needs no stop word list and works in any language.
    """
    term_freq = col("uses")
    # Normalize by length so that a few very long texts do not dominate.
    repeats = F.sum(term_freq * (term_freq - 1) / greatest(col("length") - 1, lit(1)))
    expected_repeats = col("uses") ** 2 / term_counts.agg(F.sum(term_freq)).scalar()
    return (
        term_counts.groupBy("word")
        .agg(
            count("*").alias("texts"),
            F.sum(term_freq).alias("uses"),
            repeats.alias("repeats"),
        )
        .select(
            "word",
            "texts",
            ((col("repeats") + 0.5) / (expected_repeats + 0.5)).alias("burstiness"),
        )
    )
