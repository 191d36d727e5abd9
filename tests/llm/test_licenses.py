"""Tests for license detection on synthetic documents with embedded notices."""

import random

import pytest

from shelftalk.llm.license_notices import NOTICES
from shelftalk.llm.licenses import compute_required_bands, find_licenses
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


def test_detects_all_notices_at_any_position_without_false_positives(spark):
    rng = random.Random(0)
    cases = [
        (
            name,
            f"{generate_text(rng, words_before)} {notice} {generate_text(rng, words_after)}",
        )
        for name, notices in NOTICES.items()
        for notice in (*notices, notices[0].upper().replace(" ", "\n * "))
        for words_before, words_after in [
            (0, 0),
            *((n, n % 3) for n in range(1, 7)),
            (400, 400),
        ]
    ]
    rows = [(1000 + i, text, None) for i, (_, text) in enumerate(cases)]
    rows += [(None, "All rights reserved. Under the MIT license.", None)] * 2
    rows += [
        (999, "All rights of the GNU General Public are reserved under MIT.", None)
    ]
    expected = [(1000 + i, name, 1.0) for i, (name, _) in enumerate(cases)]
    expected += [(None, "MIT", 1.0), (None, "All-Rights-Reserved", 1.0)]
    matches = find_licenses(
        create_documents_df(spark, rows + make_edge_case_documents())
    )
    assert_rows_equal(
        collect_rows(matches, "doc_id", "license", "containment"), expected
    )


def test_returns_text_and_word_offset_of_best_match(spark):
    # Synthetic notices.
    short = "free to share"
    long = "you may copy this page if you name its maker and keep this line"
    filler = "other " * 100
    texts = [
        f"{filler}Free to SHARE! {filler}{short}",
        f"{short} {filler}{long}",
        f"{long.replace('line', 'note')} {filler}",
    ]
    rows = [(i, text, None) for i, text in enumerate(texts)]
    matches = find_licenses(create_documents_df(spark, rows), {"Own": [short, long]})
    assert_rows_equal(
        collect_rows(matches, "doc_id", "first_word", "notice"),
        [(0, 100, short), (1, 103, long), (2, 0, long.removesuffix(" line"))],
    )


def test_containment_is_exact_within_a_local_window(spark):
    # A synthetic notice with 30 shingles.
    notice = [f"term{i}" for i in range(32)]
    filler = ["other"] * 200
    texts = [
        [*filler, *notice[:10], "changed", *notice[11:]],
        notice[:26],
        notice[:25],
        [*notice[:17], *filler, *notice[15:]],
    ]
    rows = [(i, " ".join(text), None) for i, text in enumerate(texts)]
    matches = find_licenses(
        create_documents_df(spark, rows), {"Own": [" ".join(notice)]}
    )
    assert_rows_equal(
        collect_rows(matches, "doc_id", "containment"), [(0, 0.9), (1, 0.8)]
    )


def test_shorter_templates_need_more_bands():
    assert (7 / 8) ** compute_required_bands(1, 0.8, 1e-4) <= 1e-4
    assert (
        compute_required_bands(50, 0.8, 1e-4)
        < compute_required_bands(3, 0.8, 1e-4)
        < compute_required_bands(1, 0.8, 1e-4)
    )


@pytest.mark.parametrize("notices", [{}, {"Short": ["two words"]}])
def test_rejects_templates_without_shingles(spark, notices):
    with pytest.raises(ValueError, match="templates"):
        find_licenses(create_documents_df(spark, []), notices)
