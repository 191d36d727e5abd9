"""Test suffix arrays, suffix automata and substring deduplication against brute force."""

import os
import random
from collections.abc import Callable

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from shelftalk.llm import jobs
from shelftalk.llm.arrays import Ragged
from shelftalk.llm.blocks import Blocks
from shelftalk.llm.induced_sorting import build_plcp_array, build_suffix_array
from shelftalk.llm.passages import WindowSearch, assign_shards, find_shared_passages
from shelftalk.llm.substring_dedup import remove_repeated_words
from shelftalk.llm.suffix_array_dedup import remove_repeated_bytes
from shelftalk.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    Document,
    replace_random_words,
    create_documents_df,
    make_documents,
    generate_text,
    rank,
    sha256,
    words,
)


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def expected_deduplicated_rows(
    rows: list[Document], tokenize: Callable, window_size: int
) -> list[tuple]:
    """Return (doc_id, original symbols, retained symbols, removed spans) for each row."""
    sequences = [(doc_id, tokenize(text)) for doc_id, text, _ in rows]
    first_doc_ids = {}
    for doc_id, symbols in sorted(sequences, key=lambda row: rank(row[0])):
        for i in range(len(symbols) - window_size + 1):
            first_doc_ids.setdefault(symbols[i : i + window_size], doc_id)
    results = []
    for doc_id, symbols in sequences:
        starts = (
            i
            for i in range(len(symbols) - window_size + 1)
            if first_doc_ids[symbols[i : i + window_size]] != doc_id
        )
        removed_positions = {
            pos for start in starts for pos in range(start, start + window_size)
        }
        bounds = sorted(removed_positions ^ {pos + 1 for pos in removed_positions})
        spans = [
            {"start": start, "end": end}
            for start, end in zip(bounds[::2], bounds[1::2])
        ]
        results.append(
            (
                doc_id,
                symbols,
                [x for i, x in enumerate(symbols) if i not in removed_positions],
                spans,
            )
        )
    return results


def make_duplicate_heavy_documents() -> list[Document]:
    """Build exact duplicates, near-duplicates and documents sharing a passage, plus edge cases."""
    rng = random.Random(1)
    base_text = generate_text(rng, 80)
    passage = generate_text(rng, 14)
    texts = [
        replace_random_words(rng, base_text, n_edits)
        for n_edits in (0, 0, 1, 3)
        for _ in range(15)
    ]
    texts += [
        f"{generate_text(rng, 12)} {passage} {generate_text(rng, 12)}"
        for _ in range(80)
    ]
    return make_documents(texts) + corpora.make_edge_case_documents()


@settings(deadline=None, database=None)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([0, 1, 255]), max_size=200).map(bytes)
)
@example(b"abaab" * 300 + b"a" * 500)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    symbols = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(symbols)
    assert suffix_array.tolist() == expected
    adjacent_pairs = zip([len(text), *expected], expected)
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
    ]
    assert (
        build_plcp_array(symbols, suffix_array)[suffix_array].tolist() == expected_lcp
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), max_size=15).map(bytes), min_size=1, max_size=5
    )
)
def test_matching_statistics_count_only_earlier_documents(texts):
    automaton = SuffixAutomaton()
    for doc_id, text in enumerate(texts):
        automaton.add(text, doc_id)
    for doc_id, text in enumerate(texts):
        preceding_text = b"|".join(texts[:doc_id])
        expected = [
            max(n for n in range(end + 1) if text[end - n : end] in preceding_text)
            for end in range(1, len(text) + 1)
        ]
        assert automaton.matching_statistics(text, doc_id) == expected


def test_repeated_byte_report_matches_brute_force_on_sample(spark, sample_dir):
    rows = corpora.stored_documents(sample_dir)
    expected = [
        (
            doc_id,
            len(original),
            len(original) - len(retained),
            len(spans),
            sha256(bytes(retained)),
        )
        for doc_id, original, retained, spans in expected_deduplicated_rows(
            rows, utf8, 50
        )
    ]
    assert_rows_equal(jobs.repeated_byte_report(spark, sample_dir), expected)


def test_removes_repeated_bytes_across_blocks_shards_and_slices(spark):
    rows = make_duplicate_heavy_documents()
    deduped = remove_repeated_bytes(
        create_documents_df(spark, rows), shard_bytes=3000, block_bytes=20_000
    ).toArrow()
    expected = expected_deduplicated_rows(rows, utf8, 50)
    assert_rows_equal(
        collect_rows(deduped, "doc_id", "kept_bytes", "removed_spans", "block"),
        [
            (doc_id, bytes(retained), spans, "block")
            for doc_id, _, retained, spans in expected
        ],
    )

    def decode_retained_bytes(original: bytes, spans: list[dict]) -> str:
        bounds = [0, *(pos for span in spans for pos in span.values()), len(original)]
        return "".join(
            original[a:b].decode(errors="ignore")
            for a, b in zip(bounds[::2], bounds[1::2])
        )

    assert_rows_equal(
        collect_rows(deduped, "doc_id", "text"),
        [
            (doc_id, decode_retained_bytes(original, spans))
            for doc_id, original, _, spans in expected
        ],
    )


@pytest.mark.parametrize("broadcast_words", [0, 10**6])
def test_removes_repeated_words_with_and_without_broadcast(spark, broadcast_words):
    rows = make_duplicate_heavy_documents()
    deduped_df = remove_repeated_words(
        create_documents_df(spark, rows), 13, 700, broadcast_words, block_bytes=20_000
    )
    actual = collect_rows(deduped_df, "doc_id", "n_words", "text", "removed_spans")
    expected = expected_deduplicated_rows(rows, lambda text: tuple(words(text)), 13)
    assert_rows_equal(
        [
            (doc_id, n_words, words(text), spans)
            for doc_id, n_words, text, spans in actual
        ],
        [
            (doc_id, len(original), retained, spans)
            for doc_id, original, retained, spans in expected
        ],
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_removes_nothing_when_all_texts_are_shorter_than_window(spark, remove):
    rows = [(1, None, None), (2, "", None), (3, "short", None), (4, "short", None)]
    deduped_df = remove(create_documents_df(spark, rows), block_bytes=1).select(
        "doc_id", "text", "n_removed"
    )
    assert_rows_equal(deduped_df, [(doc_id, text or "", 0) for doc_id, text, _ in rows])


def test_deduplicates_very_long_repetitive_texts(spark):
    rows = [(doc_id, "again " * 200_000, None) for doc_id in (1, 1, 2)]
    deduped_df = remove_repeated_bytes(create_documents_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert_rows_equal(deduped_df, [(1, 0), (1, 0), (2, 1_200_000)])


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 12)
    rows = make_documents([f"{generate_text(rng, 5)} {passage}" for _ in range(2000)])
    search = WindowSearch(50, np.uint8, Ragged.from_arrow, None, shard_symbols=10_000)
    passages, total_size = find_shared_passages(
        search, Blocks.cut(create_documents_df(spark, rows))
    )
    shard_sizes_df = (
        assign_shards(search, passages, total_size)
        .groupBy("to")
        .agg(F.sum(length("symbols")))
    )
    assert (
        total_size > 150_000
        and max(shard_size for _, shard_size in shard_sizes_df.collect()) < 30_000
    )
