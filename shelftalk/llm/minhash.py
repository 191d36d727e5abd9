"""Compute word shingle sets and their MinHash signatures."""

import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa

from shelftalk.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    find_run_starts,
    iter_chunk_slices,
    hash_windows,
    lowercase_ascii,
    mix64,
    lengths_to_offsets,
    tokenize_words,
)

NUM_PERMUTATIONS = 128

_SEEDS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
_PERMUTATION_MULTIPLIERS = (_SEEDS.astype(np.uint32) | 1)[:, None]
_SHINGLE_BATCH_SIZE = 2048


def iter_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct word shingles.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words produces a single
    shingle, and a text with no words produces an empty array.
    """
    for chunk_slice in iter_chunk_slices(texts):
        word_hashes = tokenize_words(
            lowercase_ascii(Ragged.from_arrow(texts[chunk_slice]))
        ).hashes
        padding = np.where(
            word_hashes.lengths > 0,
            np.maximum(shingle_words - word_hashes.lengths, 0),
            0,
        )
        padded = np.insert(
            word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0
        )
        lengths = word_hashes.lengths + padding
        window_hashes = mix64(hash_windows(padded, shingle_words))
        for start, length in zip(
            lengths_to_offsets(lengths).tolist(), lengths.tolist()
        ):
            shingles = np.sort(
                window_hashes[start : start + max(length - shingle_words + 1, 0)]
            )
            yield shingles[find_run_starts(shingles)]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that identifies a shingle set."""
    return hashlib.blake2b(shingles, digest_size=16).digest()


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set.

    Each entry hashes a permutation's seed with its minimum shingle to form a posting list key.
    """
    if not len(shingles):
        return shingles
    while len(shingles) > _SHINGLE_BATCH_SIZE:
        batches = np.array_split(shingles, len(shingles) // _SHINGLE_BATCH_SIZE + 1)
        shingles = np.sort(
            np.concatenate([_find_min_shingles(batch) for batch in batches])
        )
    return mix64(_find_min_shingles(shingles) + _SEEDS)


def min_collisions(similarity: float, miss_chance: float) -> int:
    """Return the number of matching signature entries to require of a candidate pair.

    A pair with the given Jaccard similarity has fewer with probability at most ``miss_chance``.
    """
    binomial_pmf = (
        math.comb(NUM_PERMUTATIONS, n)
        * similarity**n
        * (1 - similarity) ** (NUM_PERMUTATIONS - n)
        for n in range(NUM_PERMUTATIONS)
    )
    return sum(
        cumulative_prob <= miss_chance for cumulative_prob in accumulate(binomial_pmf)
    )


def _find_min_shingles(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle per permutation. Odd multipliers permute the 32-bit hashes."""
    return shingles[
        (_PERMUTATION_MULTIPLIERS * shingles.astype(np.uint32)).argmin(axis=1)
    ]
