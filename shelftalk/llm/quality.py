"""Filter out low-quality documents with interpretable rules learned from labels.

Two fixed base rules first reject documents that are too short or too repetitive. For the rest, a
decision list is learned over text statistics and applied as a single CASE expression. Training
uses only the statistics of a bounded sample of labelled documents; texts are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, pmod, when, xxhash64

from shelftalk.llm.corpus import restore_input_columns, nest_input_columns
from shelftalk.llm.decision_list import Rule, first_matching_rule, learn_rules
from shelftalk.llm.text_statistics import RATIO_FEATURES, ratio_columns, text_counts
from shelftalk.operators.joins import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_LABELLED = 50_000

FEATURES = ("n_words", *RATIO_FEATURES)


def measure(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``text_statistics`` counts for each row."""
    with_counts = documents.select("doc_id", text_counts(col("text")).alias("counts"))
    return with_counts.select("doc_id", "counts.*")


def fit_rules(
    doc_stats: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> list[Rule]:
    """Learn rules that predict ``quality`` 0 for documents that pass the base rules.

    Trains on at most ``max_labelled`` documents, sampled by a hash of their id. A document with
    multiple labels is bad if a majority of them say so. Labels with a null id or quality are
    ignored. Returns no rules unless both classes are present.
    """
    majority_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((avg(col("quality").cast("double")) < 0.5).alias("bad"))
    )
    # Downsample first so each task feeds few rows into the limit, regardless of the label count.
    sample_hash = xxhash64("doc_id")
    sampled_labels = majority_labels.filter(
        pmod(sample_hash, majority_labels.count() + 1) <= 2 * max_labelled
    )
    features = (
        doc_stats.filter(~_fails_base_rules())
        .withColumns(ratio_columns())
        .select("doc_id", *FEATURES)
    )
    examples = lookup_join(features, sampled_labels, ["doc_id"], "inner").distinct()
    table = examples.orderBy(sample_hash, *FEATURES).limit(max_labelled).toArrow()
    return learn_rules(
        {name: table[name].to_numpy() for name in FEATURES}, table["bad"].to_numpy()
    )


def apply_quality_rules(doc_stats: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the first learned ``rule`` that rejects the document.

    Null and empty texts fail the base rules.
    """
    base_failed = col("base_failed")
    return (
        doc_stats.withColumns({**ratio_columns(), "base_failed": _fails_base_rules()})
        .withColumn("rule", when(~base_failed, first_matching_rule(rules)))
        .withColumn("kept", ~base_failed & col("rule").isNull())
        .drop(*RATIO_FEATURES)
    )


def drop_rejected(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the documents that pass both the base and learned rules, unchanged."""
    with_counts = nest_input_columns(
        documents, text_counts(col("text")).alias("counts")
    )
    return restore_input_columns(
        apply_quality_rules(with_counts.select("row", "counts.*"), rules).filter("kept")
    )


def _fails_base_rules() -> Column:
    word_count = col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
