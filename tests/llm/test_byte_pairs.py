"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random

import pyarrow as pa
import pytest
import tiktoken

from shelftalk.llm import jobs
from shelftalk.llm.byte_pairs import BytePairCodec, Vocabulary, decode, encode
from tests.comparison import assert_rows_equal
from tests.llm.corpora import sha256, stored_documents


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


def build_reference_encoder(vocabulary: Vocabulary):
    ranks = dict(
        zip(*(vocabulary.tokens[name].to_pylist() for name in ("bytes", "token")))
    )
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_matches_reference_encoder(vocabulary: Vocabulary, texts: list[str]) -> None:
    codec = BytePairCodec(vocabulary)
    reference_encode = build_reference_encoder(vocabulary)
    ids = pa.concat_arrays([ids for _, ids in codec.encode(pa.array(texts))])
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("data", ["odd_corpus", "sample_dir"])
def test_round_trips_every_document(request, spark, vocabulary, data):
    data_dir = request.getfixturevalue(data)
    reference_encode = build_reference_encoder(vocabulary)
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text or ""))
        for doc_id, text, _ in stored_documents(data_dir)
        for ids in [reference_encode(text or "")]
    ]
    assert_rows_equal(jobs.token_round_trip(spark, data_dir), expected)


def test_encodes_unusual_characters_and_very_long_words(vocabulary):
    rng = random.Random(0)
    alphabet = "ab'st 1٣\n\t\x00\x1c\x85\xa0\u200b\u2028é\u0301語😀.-"
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(200)]
    texts += [
        "<|endoftext|>",
        "a" * 100_001,
        " " * 20_000 + "x",
        "=-" * 5000,
        "語" * 999,
    ]
    texts += ["".join(rng.choices(chars, k=600)) for chars in ("ab", "aeinrst", ".-=")]
    assert_matches_reference_encoder(vocabulary, texts)


def test_encodes_empty_strings(vocabulary):
    assert_matches_reference_encoder(vocabulary, ["", ""])


@pytest.mark.parametrize("seed", range(3))
def test_supports_arbitrary_merge_ranks(seed):
    # Unlike a trained vocabulary, this synthetic one has long tokens that outrank their parts.
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = {
        token: i for i, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    texts = [
        "".join(rng.choices("ab", k=length)) for length in [*range(1, 40), 70, 100, 130]
    ]
    assert_matches_reference_encoder(Vocabulary.of(ranks), [*texts, "a" * 99])


def test_decode_handles_null_and_unknown_ids(spark, vocabulary):
    hello_ids = build_reference_encoder(vocabulary)("héllo there")
    ids = [hello_ids, None, [], [*hello_ids, 10**7], [None], hello_ids]
    encoded = spark.createDataFrame(pa.table({"doc_id": range(6), "ids": ids}))
    expected = ["héllo there".encode(), b"", b"", None, None, "héllo there".encode()]
    assert_rows_equal(decode(encoded, vocabulary), list(enumerate(expected)))


def test_replaces_invalid_utf8_bytes(spark, vocabulary):
    # This synthetic text deliberately contains invalid UTF-8.
    documents = spark.sql("SELECT 1 AS doc_id, string(x'61FF62') AS text")
    decoded = encode(documents, vocabulary, round_trip=True).select("decoded")
    assert_rows_equal(decoded, [("a\ufffdb".encode(),)])


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.of({b"a": 0})
