"""Tests for the Pitman-Yor model using enumeration, exact distributions and held-out text."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelftalk.llm import jobs
from shelftalk.llm.pitman_yor import score_documents
from shelftalk.llm.seating import Prior, log_stirling_numbers
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    tokenize_lowercase,
    make_edge_case_documents,
)


def compute_seating_weights(num_customers: int, discount: float) -> Counter:
    """Enumerate all Chinese restaurant process seatings and sum their weights by table count."""
    seatings = [((1,), 1.0)]
    for _ in range(num_customers - 1):
        seatings = [((*sizes, 1), weight) for sizes, weight in seatings] + [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - discount))
            for sizes, weight in seatings
            for i, size in enumerate(sizes)
        ]
    weights = Counter()
    for sizes, weight in seatings:
        weights[len(sizes)] += weight
    return weights


def test_sampled_table_counts_match_seating_weights():
    weights = np.array(
        [w * 1.7**t for t, w in sorted(compute_seating_weights(6, 0.6).items())]
    )
    customers = np.tile([6, 0, 1, 3], 20_000)
    samples = (
        Prior(0.6, 1)
        .draw_tables(customers, 1.7, np.random.default_rng(0))
        .reshape(-1, 4)
    )
    assert np.bincount(samples[:, 0])[1:] / 20_000 == pytest.approx(
        weights / weights.sum(), abs=0.01
    )
    assert [set(column) for column in samples.T[1:]] == [{0}, {1}, {1, 2, 3}]


@pytest.mark.parametrize("rate", [0.05, 3, 80, 5000])
def test_sampling_approximates_exact_distribution_for_large_counts(rate):
    tables = np.arange(601)
    log_weights = log_stirling_numbers(600, 0.8)[600] + tables * math.log(rate)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ tables
    samples = Prior(0.8, 1).draw_tables(
        np.full(5000, 600), rate, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (tables - mean) ** 2), rel=0.1
    )


def test_gibbs_sampler_converges_to_exact_posterior():
    prior = Prior(0.7, 2)
    customers = np.array([5, 3])
    parent_probs = np.array([0.3, 0.05])
    posterior = {
        (a, b): math.prod(prior.parent_mass(t) for t in range(a + b))
        * u
        * v
        * 0.3**a
        * 0.05**b
        for (a, u), (b, v) in itertools.product(
            *(compute_seating_weights(c, 0.7).items() for c in (5, 3))
        )
    }
    rng = np.random.default_rng(0)
    chain = [np.ones(2, int)]
    for _ in range(2000):
        rate = prior.draw_opening_rate(chain[-1].sum(), rng) * parent_probs
        chain.append(prior.draw_tables(customers, rate, rng))
    exact_mean = np.average(list(posterior), axis=0, weights=list(posterior.values()))
    assert np.mean(chain, axis=0) == pytest.approx(exact_mean, abs=0.12)


def test_counts_and_base_scores_for_edge_case_documents(spark, odd_corpus):
    rows = [
        (
            i,
            i is not None and zlib.crc32(str(i).encode()) % 7 == 2,
            [*tokenize_lowercase(text), ""],
        )
        for i, text, _ in make_edge_case_documents()
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    expected = [
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in rows
    ]
    scores = jobs.language_model_scores(spark, odd_corpus)
    assert_rows_equal(scores.drop("score", "perplexity"), expected)
    for score, perplexity, n_tokens in collect_rows(
        scores, "score", "perplexity", "n_tokens"
    ):
        assert -math.inf < score < 0 and perplexity == pytest.approx(
            10 ** (-score / n_tokens)
        )


WORDS = [f"w{number}" for number in range(12)]


@pytest.fixture(scope="module")
def chain_documents() -> list[tuple]:
    """Generate Markov chain texts with two likely successors per word, plus shuffled controls."""
    rng = random.Random(0)

    def generate_walk() -> list[str]:
        steps = (
            rng.choices([1, 5, rng.randrange(12)], [6, 3, 1])[0] for _ in range(30)
        )
        return [WORDS[position % 12] for position in itertools.accumulate(steps)]

    splits = {
        "training": [generate_walk() for _ in range(300)],
        "held out": [generate_walk() for _ in range(20)],
        "shuffled": [rng.sample(generate_walk(), 30) for _ in range(20)],
    }
    texts = [
        (" ".join(text), split) for split, texts in splits.items() for text in texts
    ]
    return [(doc_id, text, split) for doc_id, (text, split) in enumerate(texts)]


def compute_chain_scores(spark, rows, partitions):
    documents = create_documents_df(spark, rows, partitions)
    scores = score_documents(
        documents, col("source") == "training", burn_in=1, block_bytes=9000
    )
    return [score for _, score in sorted(collect_rows(scores, "doc_id", "score"))]


@pytest.fixture(scope="module")
def scores(spark, chain_documents) -> list[float]:
    return compute_chain_scores(spark, chain_documents, partitions=2)


def test_held_out_perplexity_is_close_to_true_chain_perplexity(chain_documents, scores):
    def compute_perplexity(split: str) -> float:
        return 10 ** -np.mean(
            [scores[i] / 31 for i, _, source in chain_documents if source == split]
        )

    assert 2.7 < compute_perplexity("held out") < 3.8
    assert compute_perplexity("shuffled") > 30


def test_document_probabilities_sum_to_one(spark):
    training = (
        ["", "a", "a a", "b a", "b"] * 3
        + [""] * 200
        + ["a"] * 150
        + ["b"] * 40
        + ["a b"]
    )
    texts = [
        " ".join(t)
        for n in range(7)
        for t in itertools.product(["a", "b", "new"], repeat=n)
    ]
    rows = [(0, text, "training") for text in training] + [
        (1, text, None) for text in texts
    ]
    priors = Prior(0.5, 1), Prior(0.5, 1)
    documents = create_documents_df(spark, rows)
    scores = score_documents(
        documents, col("doc_id") == 0, *priors, burn_in=0, samples=2
    )
    total = scores.filter("held_out").agg(F.sum(F.pow(10, "score"))).first()[0]
    assert total == pytest.approx(1, abs=1e-5)


def test_scores_do_not_depend_on_partitioning(spark, chain_documents, scores):
    assert compute_chain_scores(
        spark, chain_documents[::-1], partitions=3
    ) == pytest.approx(scores)


def test_scores_are_exact_when_only_one_seating_is_possible(spark):
    # No word occurs twice in training, so every table has exactly one customer.
    rows = [
        (1, "a b c", "training"),
        (2, "a c", None),
        (3, "new", None),
        (4, None, None),
    ]
    result = score_documents(
        create_documents_df(spark, rows),
        col("source") == "training",
        Prior(0.5, 1),
        Prior(0.25, 2),
        0,
        1,
    )
    p_unknown = (2 + 0.25 * 4) / 5 / (2 + 4)
    p_known = p_unknown + 0.75 / (2 + 4)
    p_seen = (0.5 + 1.5 * p_known) / 2
    p_unseen = 1.5 * p_known / 2
    probs = [
        p_seen**4,
        p_seen * p_unseen * p_seen,
        1.5 * p_unknown / 2 * p_known,
        p_unseen,
    ]
    scores = [score for _, score in sorted(collect_rows(result, "doc_id", "score"))]
    assert scores == pytest.approx(np.log10(probs), rel=1e-6)


def test_scores_are_zero_without_training_rows(spark):
    rows = [(1, "a b", None), (2, None, None)]
    scores = score_documents(
        create_documents_df(spark, rows), lit(False), burn_in=0, samples=1
    )
    assert_rows_equal(
        scores.select("n_known", "base_score", "score"), [(0, 0.0, 0.0)] * 2
    )
