"""Deduplicate word sequences across documents using one suffix automaton per reference shard.

The reference set holds all candidate duplicate passages (see ``passages``), partitioned into
shards. Each shard's automaton is built on an executor. If the reference set is within the broadcast
threshold, the automata are broadcast and every document is matched against them. Otherwise, each
automaton stays on the executor that built it and is matched only against its shard's candidate
passages. Both strategies give the same result.
"""

import pickle
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from shelftalk.llm.arrays import (
    Ragged,
    spans_to_mask,
    find_true_runs,
    sum_by_group,
    tokenize_words,
)
from shelftalk.llm.blocks import BLOCK_BYTES, Blocks, Columns, per_address
from shelftalk.llm.passages import (
    SPAN_SCHEMA,
    WindowSearch,
    get_doc_ids,
    assign_shards,
    find_repeated_spans,
    rewrite_documents,
    find_shared_passages,
    build_span_lists,
)
from shelftalk.llm.suffix_automaton import SuffixAutomaton
from shelftalk.sources.scratch import drop_scratch_tables

MIN_WORDS = 13
SHARD_WORDS = 2**17
MAX_BROADCAST_WORDS = 2**18

_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove runs of at least ``min_words`` words that also occur in a document with a smaller id.

    Adds ``n_words``, ``n_removed`` and the maximal ``removed_spans`` as word offsets. Words are
    compared by 64-bit hash without normalization, ignoring the whitespace between them. Whitespace
    outside the removed spans is preserved in ``text``.

    Duplicates are detected on the original input. Repeats within a document, or between rows with
    the same id, are kept. A null text becomes an empty string. Rows with a null id are deduplicated
    against all rows with a non-null id.
    """
    search = WindowSearch(
        min_words, np.uint64, _hash_words, _find_repeated_starts, shard_words
    )
    blocks = Blocks.cut(documents, block_bytes)
    reference, num_words = find_shared_passages(search, blocks)
    if num_words <= broadcast_words:
        automata_df = per_address(
            assign_shards(search, reference, num_words),
            _build_serialized_automaton,
            "automaton binary",
        )
        automata = [bytes(row.automaton) for row in automata_df.collect()]
        broadcast_automata = documents.sparkSession.sparkContext.broadcast(automata)
        spans = blocks.map(
            partial(_match_documents, broadcast_automata, min_words), SPAN_SCHEMA
        )
    else:
        spans = find_repeated_spans(search, reference, num_words)
    drop_scratch_tables(reference)
    return rewrite_documents(documents, blocks, spans, _remove_spans, _RESULT_SCHEMA)


def _hash_words(texts: pa.ChunkedArray) -> Ragged:
    return tokenize_words(Ragged.from_arrow(texts)).hashes


def _build_automaton(
    passages: Ragged, docs: np.ndarray
) -> tuple[SuffixAutomaton, np.ndarray]:
    """Build a shard's automaton and compute its passages' matching statistics in the same pass."""
    automaton, match_lengths = SuffixAutomaton(), []
    for words, doc_id in zip(passages.sequences(), docs.tolist()):
        words = words.tolist()
        match_lengths += automaton.matching_statistics(words, doc_id)
        if match_lengths[-1] < len(words):
            automaton.add(words, doc_id)
    return automaton, np.array(match_lengths)


def _find_match_starts(match_lengths: np.ndarray, width: int) -> np.ndarray:
    return np.roll(match_lengths >= width, 1 - width)


def _find_repeated_starts(passages: Ragged, docs: np.ndarray, width: int) -> np.ndarray:
    return _find_match_starts(_build_automaton(passages, docs)[1], width)


def _build_serialized_automaton(_: int, received: pa.Table) -> Columns:
    received = received.sort_by("doc")
    passages = Ragged.from_arrow(received["symbols"], np.uint64)
    return {
        "automaton": [
            cloudpickle.dumps(_build_automaton(passages, received["doc"].to_numpy())[0])
        ]
    }


def _match_documents(
    automata: Broadcast, width: int, block: int, documents: pa.Table
) -> Columns:
    words = _hash_words(documents["text"])
    match_lengths = Ragged(np.zeros(len(words.values), np.int64), words.offsets)
    for automaton in map(pickle.loads, automata.value):
        for doc_words, max_lengths, doc_id in zip(
            words.sequences(), match_lengths.sequences(), get_doc_ids(documents)
        ):
            max_lengths[:] = np.maximum(
                max_lengths,
                automaton.matching_statistics(doc_words.tolist(), int(doc_id)),
            )
    starts, ends = find_true_runs(
        _find_match_starts(match_lengths.values, width), words.offsets
    )
    return {"to": np.full(len(starts), block), "start": starts, "end": ends + width - 1}


def _remove_spans(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> Columns:
    hashes, byte_starts, byte_ends = tokenize_words(texts)
    starts, ends = find_true_runs(
        spans_to_mask(len(hashes.values), starts, ends), hashes.offsets
    )
    deduplicated = texts.without(byte_starts[starts], byte_ends[ends - 1])
    return {
        "text": deduplicated.to_arrow().view(pa.string()),
        "n_words": hashes.lengths,
        "n_removed": sum_by_group(
            hashes.row_of(starts), ends - starts, len(texts.lengths)
        ),
        "removed_spans": build_span_lists(hashes, starts, ends),
    }
