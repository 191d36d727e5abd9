"""Tests for word counts and vocabulary joins that avoid shuffling one row per word occurrence."""

from collections import Counter

import pytest

from shelftalk.models import word_counts
from shelftalk.plans.learning.jobs import generative_review_insights
from tests.builders import create_data_dir, create_df, review
from tests.comparison import assert_rows_equal, tokenize_words


def test_bag_of_words_counts_every_word(spark):
    texts = ["b a, b! b", "one", "", "?!", None, "écran 箱 4k 箱", "so " * 50_000]
    bow_df = word_counts.build_bag_of_words(
        create_df(spark, "id int, text string", [*enumerate(texts)]), "text"
    )
    expected = [
        (text_id, len(words), word, count)
        for text_id, words in enumerate(tokenize_words(text or "") for text in texts)
        for word, count in Counter(words).items()
    ]
    assert bow_df.count() == len(texts)
    assert_rows_equal(
        word_counts.explode_word_counts(bow_df).select("id", "length", "word", "uses"),
        expected,
    )


@pytest.mark.parametrize("room", [0, 300, 10_000])
def test_join_vocabulary_includes_words_beyond_broadcast_limit(
    spark, monkeypatch, room
):
    monkeypatch.setattr(word_counts, "BROADCAST_BYTES", room)
    frequencies = Counter(the=9, lamp=4, glow=2, watt=1, hum=1)
    tokens_df = create_df(
        spark, "id int, word string", [*enumerate(frequencies.elements())]
    )
    vocabulary_df = create_df(spark, "word string, texts long", [*frequencies.items()])
    assert_rows_equal(
        word_counts.join_vocabulary(tokens_df, vocabulary_df, "texts").select(
            "id", "word", "texts"
        ),
        [
            (row_id, word, frequencies[word])
            for row_id, word in enumerate(frequencies.elements())
        ],
    )


def test_builtin_model_does_not_shuffle_prompt_tokens(spark, tmp_path, shuffles):
    data_dir = create_data_dir(
        tmp_path, reviews_raw=[review(1), review(2, review_comment="dim, so dim")]
    )
    assert generative_review_insights(spark, data_dir).count() == 2
    prompt_shuffles = [columns for columns, _ in shuffles if "prompt_key" in columns]
    assert prompt_shuffles and not any(
        columns & {"word", "words"} for columns in prompt_shuffles
    )
