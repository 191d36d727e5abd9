"""Jobs that each apply one operator to the full ``documents`` table in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from shelftalk.llm import (
    byte_pairs,
    exact_dedup,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    pitman_yor,
    quality,
    substring_dedup,
    suffix_array_dedup,
)
from shelftalk.llm.corpus import WORD_PATTERN, read_documents, read_labels
from shelftalk.llm.decision_list import Rule
from shelftalk.sources.scratch import materialize

log = logging.getLogger(__name__)


def language_model_scores(
    spark: SparkSession, data_dir: str, folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on all but the held-out fold.

    Folds are assigned by the CRC-32 of ``doc_id``. Documents with a null ID belong to no fold and
    are always included in the training set.
    """
    fold = crc32(col("doc_id").cast("string")) % folds
    documents = read_documents(spark, data_dir)
    return pitman_yor.score_documents(
        documents, training=~fold.eqNullSafe(held_out_fold)
    )


def repeated_word_report(
    spark: SparkSession, data_dir: str, min_words: int = substring_dedup.MIN_WORDS
) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining words."""
    deduped = substring_dedup.remove_repeated_words(
        _read_texts(spark, data_dir), min_words
    )
    kept_text = array_join(regexp_extract_all("text", lit(WORD_PATTERN), 0), " ")
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(kept_text, 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and hash both outputs."""
    vocabulary = byte_pairs.Vocabulary.read(rank_file)
    return byte_pairs.encode(
        read_documents(spark, data_dir), vocabulary, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_byte_report(
    spark: SparkSession, data_dir: str, min_bytes: int = suffix_array_dedup.MIN_BYTES
) -> DataFrame:
    """Count the bytes each document duplicates from earlier ones and hash the remaining bytes."""
    return suffix_array_dedup.remove_repeated_bytes(
        _read_texts(spark, data_dir), min_bytes
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def length_batches(
    spark: SparkSession,
    data_dir: str,
    max_length: int = packing.MAX_LENGTH,
    buckets: int = packing.NUM_BUCKETS,
    token_budget: int = packing.TOKEN_BUDGET,
) -> DataFrame:
    """Assign documents to batches bucketed by word count to minimize padding."""
    documents = read_documents(spark, data_dir)
    return packing.assign_bucketed_batches(
        documents, None, max_length, buckets, token_budget
    )


def token_batches(
    spark: SparkSession,
    data_dir: str,
    rank_file: str | None = None,
    pad_id: int = -1,
    max_length: int = packing.MAX_LENGTH,
    buckets: int = packing.NUM_BUCKETS,
    token_budget: int = packing.TOKEN_BUDGET,
) -> DataFrame:
    """Encode all documents and return them as padded batches of token IDs, ready for training."""
    vocabulary = byte_pairs.Vocabulary.read(rank_file)
    encoded = byte_pairs.encode(read_documents(spark, data_dir), vocabulary)
    return packing.build_padded_batches(
        encoded, pad_id, max_length, buckets, token_budget
    )


def license_matches(
    spark: SparkSession,
    data_dir: str,
    min_containment: float = licenses.MIN_CONTAINMENT,
) -> DataFrame:
    """List the licenses whose notices each document contains."""
    return licenses.find_licenses(
        read_documents(spark, data_dir), min_containment=min_containment
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and pick one to keep per group."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def without_boilerplate(
    spark: SparkSession, data_dir: str, min_sites: int = line_dedup.MIN_SITES
) -> DataFrame:
    """Remove boilerplate lines that appear in at least ``min_sites`` distinct sources."""
    documents = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate_lines(documents, min_sites=min_sites)


def near_copies(spark: SparkSession, data_dir: str, min_percent: int = 85) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return near_dedup.find_near_duplicates(
        read_documents(spark, data_dir), min_percent
    ).drop("version")


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_labelled: int = quality.MAX_LABELLED,
    reject_if: list[str] | None = None,
) -> DataFrame:
    """Fit quality rules on the ``labels`` table and report whether each document passes them.

    The rules are logged. Pass them back as ``reject_if``, optionally edited, to apply them directly
    without fitting or reading labels.
    """
    features = quality.measure(read_documents(spark, data_dir))
    if reject_if is None:
        features = materialize(features)
        rules = quality.fit_rules(features, read_labels(spark, data_dir), max_labelled)
    else:
        rules = [Rule.parse(text, quality.FEATURES) for text in reject_if]
    for rule in rules:
        log.info("reject if %s", rule)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.apply_quality_rules(features, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")
