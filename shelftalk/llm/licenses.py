"""Detect license notices with MinHash LSH over sliding windows, using only Spark built-ins.

Each document is split into short overlapping windows of three-word shingles. Each window gets one
MinHash per band, and templates that collide with it in any band become candidates. Candidates are
then verified by computing exact containment in the text around the window. The cost does not grow
with the number of templates, and only candidate text spans are shuffled.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

from shelftalk.functions.text import WORD_PATTERN
from shelftalk.llm.corpus import text_or_empty
from shelftalk.llm.license_notices import NOTICES
from shelftalk.operators.ranking import first_per_key

MIN_CONTAINMENT = 0.8
FALSE_NEGATIVE_RATE = 1e-4

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
WINDOW_STEP = 6

# Templates are broadcast, so their size is capped.
MAX_TEMPLATES = 10_000
MAX_TEMPLATE_CHARACTERS = 5_000_000


def compute_required_bands(
    n_shingles: int, min_containment: float, miss_chance: float
) -> int:
    """Return the number of single-row bands that caps the false negative rate at ``miss_chance``.

    A band collides when a shared shingle has the minimum hash in both the template (of size
    ``n_shingles``) and its window. These events are mutually exclusive, so their probabilities add.
    """
    min_shared = max(1, min_containment * n_shingles)
    collision_prob = min_shared / (n_shingles + WINDOW_SHINGLES - 1)
    return math.ceil(math.log(miss_chance) / math.log1p(-collision_prob))


def find_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    miss_chance: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Return one row per ``doc_id`` and detected ``license``, with the highest ``containment``.

    ``notices`` maps each license to its templates. Containment is the fraction of a template's
    distinct shingles found in a window extended by the template's length on each side. Case,
    punctuation and line breaks are ignored. A template-length span that meets ``min_containment``
    is missed with probability below ``miss_chance``.

    As evidence, ``notice`` holds the lowercased words of the best match from its first shared
    shingle to its last, and ``first_word`` is their zero-based word offset. Ties are broken by
    longest template, then earliest span.

    Documents without a notice, including null or empty ones, produce no rows. Rows with the same
    ``doc_id``, including null, are reported together.
    """
    if not (0 < min_containment <= 1 and 0 < miss_chance < 1):
        raise ValueError("min_containment and miss_chance must lie between 0 and 1")
    templates = _build_templates(documents.sparkSession, notices)
    template_sizes = templates.agg(collect_set(F.size("shingles"))).first()[0]
    if not template_sizes or 0 in template_sizes:
        raise ValueError(
            f"there must be templates, each of {SHINGLE_WORDS} words or more"
        )
    n_bands = max(
        compute_required_bands(size, min_containment, miss_chance)
        for size in template_sizes
    )
    seeds = array(*(xxhash64(lit(band)) for band in range(n_bands)))

    lsh_index = templates.withColumn("seed", explode(seeds)).select(
        array_min(transform("shingles", _permute_hash)).alias("minhash"),
        "template",
        "reach",
    )
    span_start = greatest(col("start") - col("reach"), lit(0))
    span_end = col("start") + WINDOW_SHINGLES + SHINGLE_WORDS - 1 + col("reach")
    candidates = (
        _compute_window_minhashes(documents, seeds)
        .join(broadcast(lsh_index), "minhash")
        .groupBy(
            "doc_id",
            "template",
            F.slice("words", span_start + 1, span_end - span_start).alias("words"),
        )
        .agg(F.min(span_start).alias("first"))
    )
    n_shared = F.size(array_intersect("shingles", _distinct_shingles(col("words"))))
    verified = (
        candidates.join(broadcast(templates), "template")
        .withColumn("containment", n_shared / F.size("shingles"))
        .filter(col("containment") >= min_containment)
    )
    order_by = [desc("containment"), desc("reach"), "first", "template", "words"]
    return _with_evidence_span(first_per_key(verified, ["doc_id", "license"], order_by))


def _with_evidence_span(matches: DataFrame) -> DataFrame:
    """Trim each match's ``words`` to the span from its first shared shingle to its last."""

    def offset_if_shared(_: Column, start: Column) -> Column:
        return when(
            array_contains("shingles", _hash_shingle(col("words"), start)), start
        )

    start = array_min("shared")
    end = array_max("shared") + SHINGLE_WORDS
    return matches.withColumn("shared", transform("words", offset_if_shared)).select(
        "doc_id",
        "license",
        "containment",
        (col("first") + start).cast("long").alias("first_word"),
        array_join(F.slice("words", start + 1, end - start), " ").alias("notice"),
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _hash_shingle(words: Column, start: Column) -> Column:
    return xxhash64(*(get(words, start + offset) for offset in range(SHINGLE_WORDS)))


def _distinct_shingles(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(F.size(words) - SHINGLE_WORDS + 1, lit(0)))
    return array_distinct(
        transform(start_words, lambda _, start: _hash_shingle(words, start))
    )


def _permute_hash(shingle: Column) -> Column:
    return xxhash64(shingle.bitwiseXOR(col("seed")))


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    names = [name for name, texts in notices.items() for _ in texts]
    texts = [text for texts in notices.values() for text in texts]
    if len(texts) > MAX_TEMPLATES or sum(map(len, texts)) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            "the templates are too large to broadcast; scan for them in parts"
        )
    names, texts = (lit(values).cast("array<string>") for values in (names, texts))
    return (
        spark.range(1, numPartitions=1)
        .select(posexplode(transform(texts, _tokenize)).alias("template", "words"))
        .select(
            "template",
            get(names, "template").alias("license"),
            _distinct_shingles(col("words")).alias("shingles"),
            F.size("words").alias("reach"),
        )
    )


def _compute_window_minhashes(documents: DataFrame, seeds: Column) -> DataFrame:
    """Return one row per window and band, pipelined through codegen and never materialized."""
    last_start = greatest(F.size("words") - SHINGLE_WORDS, lit(0))
    shingle_cols = {
        f"shingle_{offset}": _hash_shingle(col("words"), col("start") + offset)
        for offset in range(WINDOW_SHINGLES)
    }
    minhash = least(*(_permute_hash(col(name)) for name in shingle_cols))
    return (
        documents.select("doc_id", _tokenize(text_or_empty()).alias("words"))
        .withColumn("start", explode(sequence(lit(0), last_start, lit(WINDOW_STEP))))
        .withColumns(shingle_cols)
        .withColumn("seed", explode(seeds))
        .select("doc_id", "words", "start", minhash.alias("minhash"))
    )
