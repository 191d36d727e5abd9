"""Tests comparing graph algorithms and co-reviewed products with brute-force results."""

from collections import Counter, defaultdict
from random import Random

import pytest

from shelftalk.analytics import co_reviews
from shelftalk.analytics.co_reviews import find_co_reviewed_products
from shelftalk.operators import graphs
from shelftalk.operators.joins import pairs_in_tiles
from tests.builders import create_df
from tests.comparison import assert_rows_equal


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = Random(1).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600))]
    edges += [(300, 301), (301, 302), (302, 300), (300, 301)]
    components_df = graphs.connected_components(
        create_df(spark, "low int, high int", [*map(sorted, edges)])
    )
    members = {0: range(1, 150), 500: [*range(501, 600), 999], 300: [301, 302]}
    assert_rows_equal(
        components_df,
        [(node, min_node) for min_node, nodes in members.items() for node in nodes],
    )


@pytest.mark.parametrize("depth", [1, 2, 4, 5, 70])
def test_tree_metrics_handle_deep_chains_orphans_and_cycles(spark, depth):
    parents = {0: None} | {node: node - 1 for node in range(1, depth)}
    parents |= {100: 101, 101: 102, 102: 100, 103: 100, 104: 104, 105: 999, 106: 105}
    rows = [("a", node, parent) for node, parent in parents.items()] + [("b", 200, 0)]
    metrics_df = graphs.compute_tree_metrics(
        create_df(spark, "tree string, node int, parent int", rows)
    )
    expected = [("a", node, 0, node + 1, depth - node - 1) for node in range(depth)]
    expected += [
        (tree, node, None, None, None) for tree, node, _ in rows if node >= 100
    ]
    assert_rows_equal(metrics_df, expected)


@pytest.mark.parametrize("edges", [["ab", "bc", "ca", "ba"], ["ab", "ac", "bd", "eb"]])
def test_page_rank_with_and_without_dangling_nodes(spark, edges):
    weighted_edges = [
        (source, target, weight)
        for weight, (source, target) in enumerate(edges, start=1)
    ]
    nodes = set("".join(edges))
    out_weights = {
        node: sum(w for source, _, w in weighted_edges if source == node)
        for node in nodes
    }
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        contribs = dict.fromkeys(
            nodes, sum(ranks[n] for n in nodes if not out_weights[n]) / len(nodes)
        )
        for source, target, weight in weighted_edges:
            contribs[target] += ranks[source] * weight / out_weights[source]
        ranks = {
            node: 0.2 / len(nodes) + 0.8 * contrib for node, contrib in contribs.items()
        }
    edges_df = create_df(
        spark, "source string, target string, weight long", weighted_edges
    )
    assert_rows_equal(graphs.page_rank(edges_df, 7, 0.8), list(ranks.items()))


@pytest.mark.parametrize("casual", [1, 6, 1000])
def test_co_reviewed_products_are_exact_for_any_activity_threshold(spark, casual):
    rng = Random(casual)
    skus = [f"s{i}" for i in range(300)]
    review_counts = [
        300,
        280,
        150,
        60,
        60,
        25,
        *(rng.randint(1, 9) for _ in range(120)),
    ]
    reviewers_by_sku = defaultdict(set)
    for reviewer_id, count in enumerate(review_counts):
        for sku in rng.sample(skus[: count * 5], count):
            reviewers_by_sku[sku].add(f"n{reviewer_id}")
    rows = [(name, sku) for sku, names in reviewers_by_sku.items() for name in names]
    rows += [
        *rows[:50],
        ("n0", None),
        ("n1", None),
        *(("anonymous", sku) for sku in skus),
    ]

    expected = []
    for sku, reviewers in reviewers_by_sku.items():
        other_skus = sorted(reviewers_by_sku.keys() - {sku})
        shared_counts = Counter(
            {other: len(reviewers & reviewers_by_sku[other]) for other in other_skus}
        )
        for rank, (other, count) in enumerate(shared_counts.most_common(5), start=1):
            if count >= 2:
                expected.append(
                    (
                        sku,
                        rank,
                        other,
                        count,
                        count / len(reviewers | reviewers_by_sku[other]),
                    )
                )
    reviews_df = create_df(spark, "reviewer_name string, product_sku string", rows)
    assert_rows_equal(find_co_reviewed_products(reviews_df, 5, casual), expected)


def test_reviewers_of_every_product_do_not_cause_pair_explosion(spark):
    """A self-join on reviewer would produce 7.5 billion rows."""
    reviews_df = spark.range(150_000).selectExpr(
        "concat('bot', id % 3) AS reviewer_name",
        "string(100000 + id div 3) AS product_sku",
    )
    counts_df = (
        find_co_reviewed_products(reviews_df, 2).groupBy("other_sku", "shared").count()
    )
    assert_rows_equal(
        counts_df, [("100000", 3, 49_999), ("100001", 3, 49_999), ("100002", 3, 2)]
    )


def test_heavy_reviewers_with_distinct_histories_do_not_exceed_self_join_size(
    spark, monkeypatch
):
    rng, pair_counts = Random(4), []
    rows = [
        (f"n{i}", f"s{sku}") for i in range(60) for sku in rng.sample(range(300), 150)
    ]

    def spy_pairs_in_tiles(*args, **kwargs):
        pairs_df = pairs_in_tiles(*args, **kwargs)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(co_reviews, "pairs_in_tiles", spy_pairs_in_tiles)
    result_df = find_co_reviewed_products(
        create_df(spark, "reviewer_name string, product_sku string", rows), 5
    )
    assert result_df.count() == 300 * 5
    assert 0 < sum(pair_counts) <= 60 * 150 * 149 // 2
