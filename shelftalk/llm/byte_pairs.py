"""Byte-level BPE tokenization using recursive queries in one in-memory DuckDB per partition.

Texts are pre-tokenized into words with the vocabulary's pattern. Each distinct word in a batch is
expanded to one row per byte. A recursive query joins these rows to the merge table and merges each
word's leftmost lowest-rank pair until no merge applies. Decoding is an ordered aggregation. There
is no shuffle, and each task holds one Arrow batch at a time.
"""

import base64
import os
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from shelftalk.llm.arrays import (
    CHUNK_BYTES,
    Ragged,
    find_run_starts,
    iter_chunk_slices,
    lengths_to_offsets,
)
from shelftalk.llm.corpus import text_or_empty

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern that the rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limit the vocabulary size because it is broadcast.
MAX_VOCABULARY_BYTES = 2**24

_LONG_WORD_BYTES = 64

# Each row is a token spanning bytes [start, stop). A merge drops the pair's left row, extends the
# right row to span both, and updates next_token on the preceding row.
MERGE_LEFTMOST_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank) AS rank,
                   arg_min(start, (rank::BIGINT << 32) + start) AS start,
                   arg_min(stop, (rank::BIGINT << 32) + start) AS stop
            FROM state JOIN merges USING (token, next_token)
            GROUP BY word
        )
        SELECT word,
               if(state.start = best.stop, best.start, state.start),
               state.stop,
               if(state.start = best.stop, rank, token),
               if(state.stop = best.start, rank, next_token),
               rank IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT done AND state.start IS DISTINCT FROM best.start
    )
)
SELECT start, token FROM state WHERE done
"""

# Merging one pair per iteration is quadratic for long words. If the new token is not part of any
# lower-rank merge, the next iterations would always merge its other occurrences left to right, so
# merge them all at once. Where occurrences overlap, merge every other one.
MERGE_EQUAL_PAIRS_SQL = """
WITH RECURSIVE state(word, start, token, done) AS (
    SELECT word, start, token, false FROM letters
    UNION ALL (
        WITH neighbours AS (
            SELECT *, lead(token) OVER along AS next_token, row_number() OVER along AS place
            FROM state WHERE NOT done
            WINDOW along AS (PARTITION BY word ORDER BY start)
        ), pairs AS (
            SELECT *, min(rank) OVER (PARTITION BY word) AS best_rank
            FROM neighbours LEFT JOIN merges USING (token, next_token)
        ), chosen AS (
            SELECT *, rank = best_rank
                   AND (settled OR count_if(rank = best_rank) OVER along = 1)
                   AND (place - max(if(rank = best_rank, 0, place)) OVER along) % 2 = 1 AS contracts
            FROM pairs
            WINDOW along AS (PARTITION BY word ORDER BY place)
        )
        SELECT word, start, if(contracts, rank, token), best_rank IS NULL
        FROM chosen
        QUALIFY lag(contracts) OVER (PARTITION BY word ORDER BY place) IS NOT true
    )
)
SELECT start, token FROM state WHERE done
"""

CONCAT_TOKEN_BYTES_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS bytes
FROM ids LEFT JOIN tokens USING (token)
GROUP BY text
HAVING count(digits) = count(*)
"""


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: its ``tokens``, derived ``merges`` and split pattern."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def read(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a local rank file, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        rank_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        lines = (
            line.rpartition(b" ")
            for line in rank_file.read_bytes().splitlines()
            if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, _, rank in lines}, pattern
        )

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Build a vocabulary from token ranks, which also serve as token IDs.

        Two tokens can merge if their concatenated bytes are also a token.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to broadcast")
        merge_rules = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, rank = np.array(merge_rules, np.int32).reshape(-1, 3).T
        can_batch_merge = ~np.isin(
            rank, np.append(left[rank < left], right[rank < right])
        )
        tokens = {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        merges = {
            "token": left,
            "next_token": right,
            "rank": rank,
            "settled": can_batch_merge,
        }
        return cls(pa.table(tokens), pa.table(merges), pattern)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``, without special tokens.

    Null or empty text produces no IDs, and invalid UTF-8 is replaced with U+FFFD. If ``round_trip``
    is set, the same task also decodes the IDs into a binary ``decoded`` column.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BytePairCodec(Vocabulary(**broadcast_vocab.value))) as codec:
            for batch in batches:
                for chunk, ids in codec.encode(batch["text"]):
                    decoded = {"decoded": codec.decode(ids)} if round_trip else {}
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][chunk], "ids": ids, **decoded}
                    )

    text = make_valid_utf8(text_or_empty()).alias("text")
    input_df = documents.select(col("doc_id").cast("long"), text)
    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return input_df.mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and ``decoded`` bytes.

    A null or empty list decodes to empty bytes. A list with a null or unknown ID decodes to null.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(BytePairCodec(Vocabulary(**broadcast_vocab.value))) as codec:
            for batch in batches:
                starts = find_run_starts(
                    batch["ids"].offsets.to_numpy()[:-1] // CHUNK_BYTES
                )
                for chunk in map(slice, starts, [*starts[1:], len(batch)]):
                    decoded = codec.decode(batch["ids"][chunk])
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][chunk], "decoded": decoded}
                    )

    input_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").try_cast("array<int>")
    )
    return input_df.mapInArrow(decode_partition, "doc_id long, decoded binary")


class BytePairCodec:
    """A per-task BPE encoder and decoder backed by DuckDB vocabulary tables."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._split = regex.compile(vocabulary.pattern).findall
        self._tokens = vocabulary.tokens
        self._byte_tokens = self._look_up(
            pa.array([bytes([byte]) for byte in range(256)])
        )

        token_bytes = Ragged.from_arrow(self._tokens["bytes"])
        pair_starts = np.flatnonzero(token_bytes.window_starts(2))
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[
            token_bytes.values[pair_starts], token_bytes.values[pair_starts + 1]
        ] = True

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        self._database.from_arrow(self._tokens).select(
            "token, hex(bytes) digits"
        ).create("tokens")

    def close(self) -> None:
        """Close the database connection."""
        self._database.close()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Encode texts in consecutive chunks, yielding each slice and its token IDs per text."""
        chunks = list(iter_chunk_slices(texts))
        word_counts = []
        words = []
        for chunk in chunks:
            split_texts = [self._split(text) for text in texts[chunk].to_pylist()]
            word_counts.append(
                np.array([len(text_words) for text_words in split_texts])
            )
            words.append(pa.array(list(chain.from_iterable(split_texts)), pa.string()))
        words = (
            pa.chunked_array(words, pa.string()).combine_chunks().dictionary_encode()
        )
        word_tokens = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()

        for chunk, chunk_word_counts in zip(chunks, word_counts):
            word_offsets = lengths_to_offsets(chunk_word_counts)
            ids = word_tokens.take(codes[: word_offsets[-1]])
            codes = codes[word_offsets[-1] :]
            yield chunk, pa.ListArray.from_arrays(ids.offsets[word_offsets], ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it contains an unknown ID."""
        token_counts = pc.fill_null(ids.value_lengths(), 0).to_numpy()
        text_indices = np.arange(len(ids), dtype=np.int32)
        columns = {
            "text": np.repeat(text_indices, token_counts),
            "place": np.arange(token_counts.sum(), dtype=np.int32),
            "token": ids.flatten(),
        }
        result = self._query(CONCAT_TOKEN_BYTES_SQL, "ids", pa.table(columns))
        decoded = result["bytes"].take(
            pc.index_in(text_indices, result["text"].combine_chunks())
        )
        return pc.if_else(
            token_counts == 0, b"", decoded.combine_chunks().cast(pa.binary())
        )

    def _query(self, query: str, view_name: str, table: pa.Table) -> pa.Table:
        self._database.register(view_name, table)
        return pa.table(self._database.sql(query).arrow())

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's token ID, or -1 if it is not in the vocabulary."""
        indices = pc.index_in(
            words.cast(pa.binary()), self._tokens["bytes"].combine_chunks()
        )
        return pc.fill_null(self._tokens["token"].take(indices), -1).to_numpy()

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Return each word's token IDs. An exact vocabulary match takes precedence over merges."""
        exact_match_ids = self._look_up(words)
        word_bytes = Ragged.from_arrow(words)
        ids_by_offset = np.full(len(word_bytes.values), -1, np.int32)
        ids_by_offset[word_bytes.offsets[:-1]] = exact_match_ids
        for chunk in iter_chunk_slices(words):
            byte_rows = self._letters(
                Ragged.from_arrow(words[chunk]), exact_match_ids[chunk] < 0
            )
            for query, input_rows in (
                (
                    MERGE_LEFTMOST_PAIRS_SQL,
                    byte_rows.filter(pc.invert(byte_rows["long"])),
                ),
                (MERGE_EQUAL_PAIRS_SQL, byte_rows.filter(byte_rows["long"])),
            ):
                if len(input_rows):
                    merged = self._query(query, "letters", input_rows)
                    starts = (
                        word_bytes.offsets[chunk.start] + merged["start"].to_numpy()
                    )
                    ids_by_offset[starts] = merged["token"].to_numpy()
        starts = np.flatnonzero(ids_by_offset >= 0)
        return Ragged(
            ids_by_offset[starts], np.searchsorted(starts, word_bytes.offsets)
        )

    def _letters(self, words: Ragged, word_mask: np.ndarray) -> pa.Table:
        """Expand the selected words to one row per byte, splitting at byte pairs in no token."""
        is_start = np.append(True, ~self._may_join[words.values[:-1], words.values[1:]])
        is_start[words.offsets[:-1]] = True
        word_ids = np.cumsum(is_start, dtype=np.int32)
        token_ids = self._byte_tokens[words.values]
        columns = {
            "word": word_ids,
            "start": np.arange(len(token_ids), dtype=np.int32),
            "token": token_ids,
            "next_token": np.roll(np.where(is_start, -1, token_ids), -1),
            "long": np.bincount(word_ids)[word_ids] > _LONG_WORD_BYTES,
        }
        return pa.table(columns).filter(np.repeat(word_mask, words.lengths))
