"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition is a leaf that stores its digests as sorted runs. In each round, ``FAN_IN``
adjacent nodes of a binomial tree merge their runs and keep one entry per text. A node covering
``FAN_IN`` times as many leaves splits its digests into ``FAN_IN`` times as many ranges, which keeps
run length steady across levels and distributes the root over the cluster. A duplicate group of any
size takes at most one entry per run. Texts are read once and never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    explode,
    flatten,
    get,
    inline_outer,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelftalk.llm.corpus import (
    MAX_DOC_ID,
    WHITESPACE_PATTERN,
    sortable_doc_id,
    text_or_empty,
)
from shelftalk.operators.joins import lookup_join
from shelftalk.sources.scratch import materialize

_BITS_PER_ROUND = 2
FAN_IN = 2**_BITS_PER_ROUND
RUN_LENGTH = 8192

_RANGE_DIGITS = 15


def text_without_whitespace() -> Column:
    """Return the document text with all ASCII whitespace removed."""
    return regexp_replace(text_or_empty(), f"{WHITESPACE_PATTERN}+", "")


def exact_duplicates(
    documents: DataFrame, normalized: Column | None = None, run_length: int = RUN_LENGTH
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Rows are duplicates if their ``normalized`` texts are equal; the default normalization removes
    whitespace. SHA-256 matches are verified by length and a second, independent hash. The row with
    the most code points in its original text is kept, with ties broken by the smallest ID.

    Null, empty and blank texts form one group. Exactly one row per group is ``kept``, even among
    identical rows. A row with a null ID is kept only if no equally long duplicate has an ID.
    """
    normalized = (
        text_without_whitespace()
        if normalized is None
        else coalesce(normalized, lit(""))
    )
    rows = materialize(_compute_fingerprints(documents, normalized))
    max_leaf_id, max_rows = (
        rows.groupBy("node").count().agg(F.max("node"), F.max("count")).first()
    )
    prefix_bits = ((max_rows or 0) // run_length).bit_length()

    runs_df = _build_leaf_runs(rows, prefix_bits)
    max_node_id = max_leaf_id
    while max_node_id:
        prefix_bits += _BITS_PER_ROUND
        runs_df = _merge_runs(runs_df, prefix_bits)
        max_node_id = max_node_id // FAN_IN

    groups_df = runs_df.select(inline_outer("run")).withColumnRenamed("claim", "winner")
    return lookup_join(rows, groups_df, ["text"]).select(
        "doc_id",
        nullif(col("winner.id"), lit(MAX_DOC_ID)).alias("keep_id"),
        col("copies").alias("group_size"),
        (col("claim.serial") == col("winner.serial")).alias("kept"),
        lower(F.hex("text.digest")).alias("text_sha256"),
    )


def _compute_fingerprints(documents: DataFrame, normalized: Column) -> DataFrame:
    """Compute each row's fingerprint (``text``), ranking key (``claim``) and leaf ID (``node``).

    Among duplicates, the row with the smallest ranking key is kept.
    """
    normalized_df = documents.select(
        "doc_id",
        sortable_doc_id().alias("id"),
        (-length(text_or_empty())).alias("brevity"),
        normalized.alias("normalized"),
    )
    fingerprint = struct(
        unhex(sha2("normalized", 256)).alias("digest"),
        octet_length("normalized").alias("bytes"),
        xxhash64("normalized").alias("witness"),
    )
    rank_key = struct("brevity", "id", monotonically_increasing_id().alias("serial"))
    return normalized_df.select(
        "doc_id",
        fingerprint.alias("text"),
        rank_key.alias("claim"),
        spark_partition_id().alias("node"),
    )


def _digest_prefix(text: Column, prefix_bits: int) -> Column:
    """Return the leading ``prefix_bits`` bits of a fingerprint's digest."""
    prefix = conv(substring(F.hex(text["digest"]), 1, _RANGE_DIGITS), 16, 10).cast(
        "long"
    )
    return shiftright(prefix, 4 * _RANGE_DIGITS - prefix_bits)


def _build_leaf_runs(rows: DataFrame, prefix_bits: int) -> DataFrame:
    entries_df = rows.groupBy("node", "text").agg(
        F.min("claim").alias("claim"), count("*").alias("copies")
    )
    run = sort_array(collect_list(struct("text", "claim", "copies")))
    digest_range = _digest_prefix(col("text"), prefix_bits).alias("range")
    return entries_df.groupBy("node", digest_range).agg(run.alias("run"))


def _merge_runs(runs_df: DataFrame, prefix_bits: int) -> DataFrame:
    """Split each run by its parent node's finer digest ranges and merge the segments per range."""
    first_range = col("range") * FAN_IN
    exploded_df = runs_df.select(
        shiftright("node", _BITS_PER_ROUND).alias("node"),
        explode(sequence(first_range, first_range + FAN_IN - 1)).alias("range"),
        "run",
    )
    segment = F.filter(
        "run", lambda x: _digest_prefix(x["text"], prefix_bits) == col("range")
    )
    # sort_array uses a natural merge sort, so it takes advantage of the already sorted segments.
    merged_df = exploded_df.groupBy("node", "range").agg(
        sort_array(flatten(collect_list(segment))).alias("run")
    )
    return _deduplicate_sorted_entries(merged_df)


def _deduplicate_sorted_entries(merged_df: DataFrame) -> DataFrame:
    """Keep the first (best-ranked) entry among adjacent duplicates and sum their ``copies``."""
    run, group_starts = col("run"), col("heads")

    def mark_group_start(entry: Column, index: Column) -> Column:
        return when(~entry["text"].eqNullSafe(get(run, index - 1)["text"]), index)

    def merge_group(start: Column, group_index: Column) -> Column:
        end = coalesce(get(group_starts, group_index + 1), size(run))
        duplicates = F.slice(run, start + 1, end - start)
        copies = aggregate(
            duplicates, lit(0).cast("long"), lambda acc, x: acc + x["copies"]
        )
        return get(run, start).withField("copies", copies)

    marked_df = merged_df.withColumn(
        "heads", array_compact(transform(run, mark_group_start))
    )
    return marked_df.select(
        "node", "range", transform(group_starts, merge_group).alias("run")
    )
