"""Test quality metrics against a pure-Python reference, and learned rules on held-out data."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr

from shelftalk.llm import jobs, quality
from shelftalk.llm.corpus import read_documents, read_labels
from shelftalk.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    create_corpus_dir,
    create_documents_df,
    make_edge_case_documents,
    stored_documents,
    words,
)


def expected_base_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        *(len(tokens), sum(map(len, tokens)), sum(map((text or "").count, "#*$%&|<>"))),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


@pytest.mark.parametrize("data", ["odd_corpus", "sample_dir"])
def test_base_metrics_match_reference(request, spark, data):
    data_dir = request.getfixturevalue(data)
    result_df = jobs.quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *expected_base_metrics(text))
        for doc_id, text, _ in stored_documents(data_dir)
    ]
    assert_rows_equal(result_df.drop("kept", "rule"), expected)
    for base_failed, is_kept, rule in collect_rows(
        result_df, "base_failed", "kept", "rule"
    ):
        assert is_kept == (not base_failed and rule is None)


def test_learned_rules_generalize_to_held_out_labels(spark, sample_dir):
    metrics_df = quality.measure(read_documents(spark, sample_dir))
    labels_df = read_labels(spark, sample_dir)
    rules = quality.fit_rules(metrics_df, labels_df.filter("doc_id % 2 = 0"))
    predictions_df = quality.apply_quality_rules(metrics_df, rules).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates = dict(
        predictions_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert rules and pass_rates[1] > 0.95 and pass_rates[0] < 0.2


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_dataset() -> tuple[dict, np.ndarray]:
        x, y, z, noise = rng.random((4, 3000))
        return {"x": x, "y": y, "z": z, "noise": noise}, (x > 0.9) | (
            (y <= 0.3) & (z > 0.6)
        )

    features, labels = generate_dataset()
    rules = learn_rules(features, labels ^ (rng.random(3000) < 0.02))
    features, labels = generate_dataset()
    predictions = np.any([rule.covers(features) for rule in rules], axis=0)
    assert (predictions == labels).mean() > 0.99 and len(rules) <= 4


@pytest.mark.parametrize("positive", [[], [True] * 9, [False] * 9, [True, False] * 9])
def test_learns_no_rules_from_uninformative_data(positive):
    assert learn_rules({"x": np.ones(len(positive))}, np.array(positive, bool)) == []


def test_first_matching_rule_returns_sql_predicate(spark):
    high_x = Condition("x", True, 2.5)
    low_y = Condition("y", False, 1.0)
    rules = [Rule((high_x, low_y)), Rule((high_x,))]
    df = spark.createDataFrame(pa.table({"x": [3, 3, 2], "y": [1, 2, 0]}))
    assert_rows_equal(
        df.select("y", first_matching_rule(rules), expr(str(rules[0]))),
        [(1, "x > 2.5 AND y <= 1.0", True), (2, "x > 2.5", False), (0, None, False)],
    )


def test_drop_rejected_leaves_passing_documents_unchanged(spark):
    documents_df = create_documents_df(spark, make_edge_case_documents())
    filtered_df = quality.drop_rejected(
        documents_df, [Rule((Condition("n_words", True, 100),))]
    )
    expected = [
        (*row, "kept")
        for row in make_edge_case_documents()
        if len(words(row[1])) <= 100 and not expected_base_metrics(row[1])[-1]
    ]
    assert filtered_df.columns == documents_df.columns
    assert_rows_equal(filtered_df.select("doc_id", "text", "source", "kept"), expected)


@pytest.mark.parametrize("threshold", [0.0, 0.1 + 0.2, -3.5, 1e-07, 2.5e20])
def test_rule_round_trips_through_string(threshold):
    rule = Rule((Condition("x", True, threshold), Condition("y", False, 7.0)))
    assert Rule.parse(str(rule), ("x", "y")) == rule


@pytest.mark.parametrize("text", ["", "z > 1", "x >= 1", "x > nan", "x > 1 OR x > 2"])
def test_parse_rejects_invalid_rules(text):
    with pytest.raises(ValueError, match="does not compare"):
        Rule.parse(text, ("x", "y"))


def test_explicit_rules_do_not_require_labels(spark, tmp_path):
    data_dir = create_corpus_dir(tmp_path, make_edge_case_documents())
    (tmp_path / "labels.parquet").unlink()
    result_df = jobs.quality_verdicts(spark, data_dir, reject_if=["n_words > 100"])
    expected = [
        (doc_id, len(words(text)) <= 100 and not expected_base_metrics(text)[-1])
        for doc_id, text, _ in make_edge_case_documents()
    ]
    assert_rows_equal(result_df.select("doc_id", "kept"), expected)
