"""Test near-duplicate connected components against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from shelftalk.llm import inverted_join, jobs
from shelftalk.llm.blocks import per_address
from shelftalk.llm.minhash import NUM_PERMUTATIONS, min_collisions
from shelftalk.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpora
from tests.llm.corpora import (
    Document,
    replace_random_words,
    create_documents_df,
    tokenize_lowercase,
    make_documents,
    generate_text,
    rank,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = tokenize_lowercase(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def components(rows: list[Document], threshold_pct: int) -> list[set[int]]:
    """Return each row's connected component as a set of row indices."""
    shingle_sets = [shingles(text) for _, text, _ in rows]
    inverted_index = defaultdict(list)
    for row_idx, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row_idx)
    row_components = [{row_idx} for row_idx in range(len(rows))]
    for a, b in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= threshold_pct * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = row_components[a] | row_components[b]
            for row_idx in merged:
                row_components[row_idx] = merged
    return row_components


def expected_rows(rows: list[Document], threshold_pct: int) -> list[tuple]:
    component_ids = [
        min((rows[i][0] for i in members), key=rank)
        for members in components(rows, threshold_pct)
    ]
    return [
        (doc_id, len(shingles(text)), component_id, doc_id == component_id)
        for (doc_id, text, _), component_id in zip(rows, component_ids)
    ]


@pytest.mark.parametrize("data", ["odd_corpus", "sample_dir"])
def test_components_match_brute_force(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = expected_rows(corpora.stored_documents(data_dir), 85)
    assert_rows_equal(jobs.near_copies(spark, data_dir), expected)


@pytest.mark.parametrize("tile_shingles", [2048, 8192])
def test_finds_clusters_chains_and_threshold_pairs_across_tiles(spark, tile_shingles):
    rng = random.Random(3)
    base_text = generate_text(rng, 120)
    chain = [generate_text(rng, 70)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    cluster = [
        replace_random_words(rng, base_text, rng.randint(1, 4)) for _ in range(120)
    ]
    # Pairs sharing 80 and 79 of 100 shingles: at and just below the similarity threshold.
    boundary_texts = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in zip("aabb", (104, 84, 104, 83))
    ]
    rows = make_documents([*cluster, *chain, *boundary_texts, *[base_text] * 100])
    result_df = find_near_duplicates(
        create_documents_df(spark, rows),
        tile_shingles=tile_shingles,
        block_bytes=40_000,
    )
    assert_rows_equal(result_df.drop("version"), expected_rows(rows, 80))


def test_large_cluster_avoids_comparing_all_tile_pairs(spark, monkeypatch):
    rng, row_counts = random.Random(4), []

    def per_address_spy(df, *args):
        if "text" in df.columns:
            row_counts.append(df.count())
        return per_address(df, *args)

    monkeypatch.setattr(inverted_join, "per_address", per_address_spy)
    base_text = generate_text(rng, 300)
    rows = make_documents([replace_random_words(rng, base_text, 1) for _ in range(400)])
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), tile_shingles=8192
    )
    assert set(collect_rows(result_df, "component_id")) == {(0,)}
    assert 400 < sum(row_counts) <= 3 * 400


def test_keeps_exactly_one_row_per_component(spark):
    rows = corpora.make_edge_case_documents()
    documents_df = create_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(documents_df)
    unique_components = set(map(frozenset, components(rows, 80)))
    expected = [
        min((rows[i] for i in members), key=lambda row: rank(row[0]))
        for members in unique_components
    ]
    assert deduped_df.columns == documents_df.columns
    assert_rows_equal(deduped_df.select("doc_id", "text", "source"), expected)


def test_min_collisions_allows_for_sampling_error():
    assert min_collisions(1.0, 1e-7) == NUM_PERMUTATIONS
    assert 70 < min_collisions(0.8, 1e-7) < min_collisions(0.85, 1e-7) < 90
