"""Sharded unigram and bigram counts for a language model.

A bigram (pair) is a ``context`` token and the next token, ``dish``. Most pairs are singletons and
need no further statistics. An initial shuffle therefore only tells each block whether each of its
pairs occurs zero, one or multiple times in the training texts. Repeated pairs are then aggregated
in pair shards, while singletons only contribute to the counts of their two words. Each shard
records which blocks requested which entries, so it can respond once the model is fitted.
"""

from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelftalk.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    distinct,
    lowercase_ascii,
    mix64,
    sum_by_group,
    tokenize_words,
)
from shelftalk.llm.blocks import (
    Blocks,
    Columns,
    unpack_messages,
    pack_messages,
    per_address,
    hash_to_shard,
)
from shelftalk.sources.scratch import materialize

ONCE, REPEATEDLY = 1, 2
FREQUENCY_DTYPE = np.dtype([("frequency", "u1")])

# End-of-text token, also used as the context of each text's first word.
_END_TOKEN = 0

_KEY_FREQUENCY_DTYPE = np.dtype([("key", "u8"), ("frequency", "u1")])
_PAIR_DTYPE = np.dtype([("context", "u8"), ("dish", "u8"), ("count", "u4")])
_WORD_DTYPE = np.dtype(
    [("key", "u8"), ("count", "u4"), ("as_context", "u4"), ("as_dish", "u4")]
)


class BlockTokens:
    """Token hashes and distinct pair keys for a block of (``text``, ``training``) rows."""

    def __init__(self, documents: pa.Table) -> None:
        words = tokenize_words(
            lowercase_ascii(Ragged.from_arrow(documents["text"]))
        ).hashes
        self.hashes = np.insert(words.values, words.offsets[1:], _END_TOKEN)
        self.per_text = words.lengths + 1
        self.training = np.repeat(documents["training"].to_numpy(), self.per_text)
        self.pair_keys, self.pair = distinct(
            _hash_pair(np.roll(self.hashes, 1), self.hashes)
        )
        # Token index of one occurrence of each pair. The preceding token is its context.
        self.example = np.empty(len(self.pair_keys), np.int32)
        self.example[self.pair] = np.arange(len(self.pair), dtype=np.int32)

    def pair_counts(self) -> np.ndarray:
        """Count the occurrences of each pair in the block's training texts."""
        return np.bincount(self.pair[self.training], minlength=len(self.pair_keys))


@dataclass(frozen=True)
class BigramCounts:
    """Materialized unigram and bigram counts of the training texts.

    ``frequencies`` holds messages to each block, with one ``FREQUENCY_DTYPE`` record per pair.

    A ``pairs`` shard stores each repeated pair's count (``customers``), and its ``context`` and
    ``dish`` as indices into the shard's ``words``. A ``words`` shard stores each word's ``key``,
    its ``count``, and the number of singleton pairs it starts (``as_context``) and ends
    (``as_dish``). In both, the parallel arrays ``asked`` and ``askers`` hold the requested entries
    and the requesting blocks, in request order.
    """

    frequencies: DataFrame
    pairs: Blocks
    words: Blocks

    @classmethod
    def of(cls, blocks: Blocks, shards: int) -> "BigramCounts":
        """Compute the counts from blocks of (``text``, ``training``) rows."""
        frequencies = materialize(
            per_address(
                blocks.map(partial(_emit_pair_keys, shards)), _classify_key_frequencies
            )
        )
        pair_messages = blocks.receive(
            frequencies, partial(_emit_repeated_pairs, shards)
        )
        word_messages = blocks.receive(frequencies, partial(_emit_word_counts, shards))
        pair_shards = Blocks.gather(pair_messages, _build_pair_shard)
        return cls(
            frequencies, pair_shards, Blocks.gather(word_messages, _build_word_shard)
        )


def _hash_pair(context: np.ndarray, next_token: np.ndarray) -> np.ndarray:
    return mix64(context * GOLDEN_RATIO_64 + next_token)


def _emit_pair_keys(shards: int, block: int, documents: pa.Table) -> Columns:
    tokens = BlockTokens(documents)
    keys = tokens.pair_keys
    frequency = np.minimum(tokens.pair_counts(), REPEATEDLY)
    return pack_messages(
        _KEY_FREQUENCY_DTYPE,
        hash_to_shard(keys, shards),
        block,
        key=keys,
        frequency=frequency,
    )


def _classify_key_frequencies(shard: int, received: pa.Table) -> Columns:
    records = unpack_messages(received, _KEY_FREQUENCY_DTYPE)
    keys, inverse = distinct(records.key)
    frequency = np.minimum(
        sum_by_group(inverse, records.frequency, len(keys)), REPEATEDLY
    ).astype(np.uint8)
    return pack_messages(
        FREQUENCY_DTYPE, records.sender, shard, frequency=frequency[inverse]
    )


def _emit_repeated_pairs(
    shards: int, block: int, documents: pa.Table, told: pa.Table
) -> Columns:
    tokens = BlockTokens(documents)
    is_repeated = unpack_messages(told, FREQUENCY_DTYPE).frequency == REPEATEDLY
    positions = tokens.example[is_repeated]
    return pack_messages(
        _PAIR_DTYPE,
        hash_to_shard(tokens.pair_keys[is_repeated], shards),
        block,
        context=tokens.hashes[positions - 1],
        dish=tokens.hashes[positions],
        count=tokens.pair_counts()[is_repeated],
    )


def _emit_word_counts(
    shards: int, block: int, documents: pa.Table, told: pa.Table
) -> Columns:
    tokens = BlockTokens(documents)
    keys, word_ids = distinct(tokens.hashes)
    # A singleton pair may also appear in other blocks' held-out texts. Count it only in the block
    # that holds its training occurrence.
    is_singleton = unpack_messages(told, FREQUENCY_DTYPE).frequency == ONCE
    singleton_positions = tokens.example[is_singleton & (tokens.pair_counts() > 0)]
    count_words = partial(np.bincount, minlength=len(keys))
    return pack_messages(
        _WORD_DTYPE,
        hash_to_shard(keys, shards),
        block,
        key=keys,
        count=count_words(word_ids[tokens.training]),
        as_context=count_words(word_ids[singleton_positions - 1]),
        as_dish=count_words(word_ids[singleton_positions]),
    )


def _build_pair_shard(received: pa.Table) -> SimpleNamespace:
    records = unpack_messages(received, _PAIR_DTYPE)
    keys, inverse = distinct(_hash_pair(records.context, records.dish))
    record_indices = np.empty(len(keys), np.int64)
    record_indices[inverse] = np.arange(len(inverse))
    words, word_ids = distinct(
        np.append(records.context[record_indices], records.dish[record_indices])
    )
    return SimpleNamespace(
        words=words,
        context=word_ids[: len(keys)],
        dish=word_ids[len(keys) :],
        customers=sum_by_group(inverse, records.count, len(keys)),
        asked=inverse,
        askers=records.sender,
    )


def _build_word_shard(received: pa.Table) -> SimpleNamespace:
    records = unpack_messages(received, _WORD_DTYPE)
    keys, inverse = distinct(records.key)
    totals = {
        name: sum_by_group(inverse, getattr(records, name), len(keys))
        for name in _WORD_DTYPE.names[1:]
    }
    return SimpleNamespace(key=keys, **totals, asked=inverse, askers=records.sender)
