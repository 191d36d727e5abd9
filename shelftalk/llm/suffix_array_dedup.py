"""Deduplicate byte substrings across documents using one suffix array per shard.

``passages`` co-locates all occurrences of a substring in one shard. Suffixes that share their first
``min_bytes`` bytes are adjacent in that shard's suffix array, and longest common prefix (LCP)
lengths mark the group boundaries. Occurrences outside a group's earliest document are duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftalk.llm.arrays import Ragged, spans_to_mask, find_true_runs, sum_by_group
from shelftalk.llm.blocks import BLOCK_BYTES, Blocks, Columns
from shelftalk.llm.corpus import MAX_DOC_ID
from shelftalk.llm.induced_sorting import build_plcp_array, build_suffix_array
from shelftalk.llm.passages import (
    WindowSearch,
    deduplicate_passages,
    find_repeated_spans,
    rewrite_documents,
    find_shared_passages,
    build_span_lists,
)
from shelftalk.sources.scratch import drop_scratch_tables

MIN_BYTES = 50
SHARD_BYTES = 2**19

_RESULT_SCHEMA = (
    "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>,"
    " kept_bytes binary"
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove runs of at least ``min_bytes`` UTF-8 bytes that also occur in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` as byte offsets, and
    ``kept_bytes``, the exact remaining bytes. If a span boundary splits a character, the whole
    character is dropped from the new ``text``.

    Duplicates are detected on the original input and never cross document boundaries. Repeats
    within a document, or between rows with the same id, are kept. A null text becomes an empty
    string. Rows with a null id are deduplicated against all rows with a non-null id.
    """
    search = WindowSearch(
        min_bytes, np.uint8, Ragged.from_arrow, _find_repeated_starts, shard_bytes
    )
    blocks = Blocks.cut(documents, block_bytes)
    passages, num_bytes = find_shared_passages(search, blocks)
    spans = find_repeated_spans(search, passages, num_bytes)
    drop_scratch_tables(passages)
    return rewrite_documents(documents, blocks, spans, _remove_spans, _RESULT_SCHEMA)


def _find_repeated_starts(passages: Ragged, docs: np.ndarray, width: int) -> np.ndarray:
    unique, first_doc_ids, codes = deduplicate_passages(passages, docs)
    suffix_array = build_suffix_array(unique.values)
    group_starts = np.flatnonzero(
        build_plcp_array(unique.values, suffix_array)[suffix_array] < width
    )

    # Windows that cross a passage boundary belong to no document, so give them a sentinel id.
    window_doc_ids = np.where(
        unique.window_starts(width),
        np.repeat(first_doc_ids, unique.lengths),
        MAX_DOC_ID,
    )
    min_doc_ids = np.empty_like(window_doc_ids)
    min_doc_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(window_doc_ids[suffix_array], group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    return Ragged(min_doc_ids, unique.offsets).take(codes).values < np.repeat(
        docs, passages.lengths
    )


def _remove_spans(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> Columns:
    starts, ends = find_true_runs(
        spans_to_mask(len(texts.values), starts, ends), texts.offsets
    )
    deduplicated = texts.without(
        _align_to_char_boundary(texts, starts, -1),
        _align_to_char_boundary(texts, ends, 1),
    )
    return {
        "text": deduplicated.to_arrow().view(pa.string()),
        "n_bytes": texts.lengths,
        "n_removed": sum_by_group(
            texts.row_of(starts), ends - starts, len(texts.lengths)
        ),
        "removed_spans": build_span_lists(texts, starts, ends),
        "kept_bytes": texts.without(starts, ends).to_arrow(),
    }


def _align_to_char_boundary(
    texts: Ragged, positions: np.ndarray, step: int
) -> np.ndarray:
    """Move positions inside a UTF-8 character to its start (``step=-1``) or end (``step=1``)."""
    for _ in range(3):
        is_continuation = (positions > 0) & (positions < len(texts.values))
        is_continuation[is_continuation] = (
            texts.values[positions[is_continuation]] >> 6 == 0b10
        )
        positions = positions + step * is_continuation
    return positions
