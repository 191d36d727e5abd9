"""Tests for exact and line deduplication, including deep merge trees and sketch error margins."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lower

from shelftalk.llm import exact_dedup, licenses, line_dedup
from shelftalk.sources.scratch import materialize
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    sha256,
)


def test_merge_tree_finds_duplicates_across_partitions(spark):
    rng = random.Random(0)
    texts = [f"text{rng.randrange(150)}" for _ in range(400)] + ["popular"] * 200
    rows = make_documents([text + " " * rng.randrange(3) for text in texts])
    keep_ids = {}
    for doc_id, raw_text, _ in sorted(rows, key=lambda row: (-len(row[1]), row[0])):
        keep_ids.setdefault(raw_text.strip(), doc_id)
    group_sizes = Counter(texts)
    expected = [
        (
            doc_id,
            keep_ids[text],
            group_sizes[text],
            doc_id == keep_ids[text],
            sha256(text),
        )
        for (doc_id, _, _), text in zip(rows, texts)
    ]
    assert_rows_equal(
        exact_dedup.exact_duplicates(
            create_documents_df(spark, rows, 19), run_length=8
        ),
        expected,
    )


def test_supports_custom_normalization(spark):
    rows = [(1, "Ab", None), (2, "aB", None), (3, "a b", None), (4, None, None)]
    result = exact_dedup.exact_duplicates(
        create_documents_df(spark, rows), lower("text")
    )
    assert_rows_equal(
        collect_rows(result, "doc_id", "keep_id"), [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_uses_exact_site_counts_near_threshold(spark):
    # Sketches with 256 registers have an error of several percent at 1000 sites.
    site_counts = [3, *range(990, 1011), 3000]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(3000)
    ]
    rows += [(5000 + i, "one busy site", "site0") for i in range(1500)]
    cleaned = line_dedup.remove_boilerplate_lines(
        create_documents_df(spark, rows), "source", 1000, sketch_bits=8
    )
    remaining = {
        line for (text,) in collect_rows(cleaned, "text") for line in text.split("\n")
    }
    assert remaining == {
        "",
        "one busy site",
        *(f"on {n} sites" for n in site_counts if n < 1000),
    }


def test_preserves_other_columns_and_non_boilerplate_text(spark):
    rows = [
        (1, " menu\r\n\nown\n", "a"),
        (2, "menu", None),
        (3, None, "a"),
        (4, "own", "a"),
    ]
    cleaned = line_dedup.remove_boilerplate_lines(
        create_documents_df(spark, rows), min_sites=2
    )
    assert cleaned.columns == [
        *create_documents_df(spark, rows).columns,
        "n_removed_lines",
    ]
    assert_rows_equal(
        cleaned.where("line = 'line'").select("text", "n_lines", "n_removed_lines"),
        [("\nown\n", 4, 1), ("", 1, 1), (None, 1, 0), ("own", 1, 0)],
    )


def test_join_and_broadcast_strategies_match(spark):
    documents = create_documents_df(spark, make_edge_case_documents())
    broadcast_result = line_dedup.remove_boilerplate_lines(documents, min_sites=3)
    join_result = line_dedup.remove_boilerplate_lines(
        documents, min_sites=3, broadcast_lines=0
    )
    assert not broadcast_result.where("n_removed_lines > 0").isEmpty()
    assert_rows_equal(join_result, collect_rows(broadcast_result))


def test_removes_many_boilerplate_lines_without_shuffling_documents(spark, capsys):
    def make_page(site: int, topic: int) -> str:
        return "\n".join(
            f"shared {topic} {n}\nown {site} {topic} {n}" for n in range(500)
        )

    rows = [
        (topic, make_page(site, topic), f"site{site}")
        for site in range(2)
        for topic in range(60)
    ]
    documents = materialize(create_documents_df(spark, rows))
    cleaned = line_dedup.remove_boilerplate_lines(documents, min_sites=2)
    expected = [("\n".join(text.split("\n")[1::2]), 500) for _, text, _ in rows]
    assert_rows_equal(cleaned.select("text", "n_removed_lines"), expected)
    cleaned.explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize(
    "operator",
    [
        exact_dedup.exact_duplicates,
        line_dedup.remove_boilerplate_lines,
        licenses.find_licenses,
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch, capsys, operator):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    for module in (exact_dedup, line_dedup):
        monkeypatch.setattr(module, "materialize", explain_and_materialize)
    operator(create_documents_df(spark, make_documents(["some text"]))).explain()
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans
    assert not [
        n
        for n in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        if n in plans
    ]
