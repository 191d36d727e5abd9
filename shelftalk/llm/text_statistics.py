"""Character, line and word counts for a text, and the ratio features derived from them."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, expr, lit, try_divide

from shelftalk.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    Words,
    iter_chunk_slices,
    spans_to_mask,
    distinct,
    hash_spans,
    hash_windows,
    mix64,
    find_true_runs,
    sum_by_group,
    tokenize_words,
)
from shelftalk.llm.corpus import ASCII_WHITESPACE

REPEAT_WINDOW = 5

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
    "n_sentence_ends": ".!?",
}
COUNT_FIELDS = (
    *("n_words", "word_chars", *_CHARACTER_CLASSES),
    *("n_lines", "n_dup_lines", "n_distinct_words", "n_top_word", "n_repeat_words"),
)

# Maps each feature to its (numerator, denominator) SQL expressions over the count fields.
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    # The raw type-token ratio decreases with length and would penalize long texts.
    "word_variety": ("ln(n_distinct_words)", "ln(n_words)"),
    "top_word_share": ("n_top_word", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_FIELDS`` for a text, all 0 if it is null or blank.

    ``word_chars`` counts code points in words. Capital, digit and punctuation counts are ASCII-only.
    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_top_word`` is the count of the most frequent word. ``n_repeat_words`` counts the words
    covered by any n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    """
    fields = ", ".join(f"{name}: long" for name in COUNT_FIELDS)
    # Mark the UDF nondeterministic so Spark does not inline it into every filter on its result.
    return arrow_udf(_count_batch, f"struct<{fields}>").asNondeterministic()(text)


def ratio_columns() -> dict[str, Column]:
    """Build ``RATIO_FEATURES`` from the ``COUNT_FIELDS`` columns. A zero denominator yields 0."""
    return {
        name: coalesce(try_divide(expr(numerator), expr(denominator)), lit(0.0))
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }


def _count_batch(texts: pa.Array) -> pa.Array:
    chunk_counts = [
        _compute_counts(Ragged.from_arrow(texts[chunk]))
        for chunk in iter_chunk_slices(texts)
    ]
    columns = [
        np.concatenate([counts[name] for counts in chunk_counts])
        for name in COUNT_FIELDS
    ]
    return pa.StructArray.from_arrays(columns, COUNT_FIELDS)


def _compute_counts(texts: Ragged) -> dict[str, np.ndarray]:
    words = tokenize_words(texts)
    return (
        _compute_character_counts(texts)
        | _compute_line_counts(texts, words)
        | _compute_word_counts(words.hashes)
    )


def _compute_character_counts(texts: Ragged) -> dict[str, np.ndarray]:
    histograms = np.stack(
        [np.bincount(text, minlength=256) for text in texts.sequences()]
    )

    def count_bytes(byte_values: Iterable[int]) -> np.ndarray:
        return histograms[:, list(byte_values)].sum(axis=1)

    continuation_bytes = count_bytes(range(0x80, 0xC0))
    return {
        "word_chars": texts.lengths
        - count_bytes(ASCII_WHITESPACE.encode())
        - continuation_bytes,
        **{
            name: count_bytes(characters.encode())
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }


def _compute_line_counts(texts: Ragged, words: Words) -> dict[str, np.ndarray]:
    starts, ends = find_true_runs(texts.values != ord("\n"), texts.offsets)
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    row_ids = texts.row_of(starts[has_words])
    num_rows = len(texts.lengths)
    occurrences = _count_occurrences(
        hash_spans(texts.values, starts[has_words], ends[has_words]), row_ids
    )
    line_counts = np.bincount(row_ids, minlength=num_rows)
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts - sum_by_group(row_ids, 1 / occurrences, num_rows),
    }


def _compute_word_counts(word_hashes: Ragged) -> dict[str, np.ndarray]:
    num_rows = len(word_hashes.lengths)
    row_ids = np.repeat(np.arange(num_rows), word_hashes.lengths)
    occurrences = _count_occurrences(word_hashes.values, row_ids)
    top_word_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(top_word_counts, row_ids, occurrences)

    starts = np.flatnonzero(word_hashes.window_starts(REPEAT_WINDOW))
    starts = starts[
        _count_occurrences(
            hash_windows(word_hashes.values, REPEAT_WINDOW)[starts], row_ids[starts]
        )
        > 1
    ]
    repeat_mask = spans_to_mask(len(row_ids), starts, starts + REPEAT_WINDOW)
    return {
        "n_words": word_hashes.lengths,
        "n_distinct_words": sum_by_group(row_ids, 1 / occurrences, num_rows),
        "n_top_word": top_word_counts,
        "n_repeat_words": np.bincount(row_ids[repeat_mask], minlength=num_rows),
    }


def _count_occurrences(hashes: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return the number of times each hash occurs within its own text."""
    _, codes = distinct(mix64(hashes) + row_ids.view(np.uint64) * GOLDEN_RATIO_64)
    return np.bincount(codes)[codes]
