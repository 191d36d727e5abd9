"""Property-based tests comparing the array helpers with plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftalk.llm.arrays import (
    Ragged,
    iter_chunk_slices,
    spans_to_mask,
    distinct,
    hash_windows,
    lowercase_ascii,
    tokenize_words,
)
from tests.llm.corpora import tokenize_lowercase

texts = st.lists(st.none() | st.text("abZ é\t\n\x00\x1c", max_size=30), max_size=6)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(texts)
def test_word_hashes_match_iff_words_are_equal(texts):
    data = lowercase_ascii(
        Ragged.from_arrow(pa.array(["skipped", *texts], pa.string())[1:])
    )
    hashes, starts, ends = tokenize_words(data)
    words = [bytes(data.values[start:end]).decode() for start, end in zip(starts, ends)]
    assert words == [word for text in texts for word in tokenize_lowercase(text)]
    assert hashes.lengths.tolist() == [len(tokenize_lowercase(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@no_deadline
@given(texts)
def test_chunks_contain_each_text_exactly_once(texts):
    chunks = iter_chunk_slices(pa.array(texts, pa.string()), 16)
    assert [text for chunk in chunks for text in texts[chunk]] == texts


@no_deadline
@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 13))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    hashes = hash_windows(np.array(values, np.uint8), width)
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


@no_deadline
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_distinct_preserves_hashes_that_differ_in_low_bits(values):
    keys, codes = distinct(np.array(values, np.uint64))
    assert keys.tolist() == sorted(set(values)) and keys[codes].tolist() == values


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 10))))
def test_spans_to_mask_handles_overlapping_and_empty_spans(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    expected = [
        any(start <= i < start + length for start, length in spans) for i in range(30)
    ]
    assert spans_to_mask(30, starts, starts + lengths).tolist() == expected
