"""Graph algorithms implemented as iterative joins.

Intermediate results are materialized, so executor loss only repeats work since the last checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shelftalk.operators.joins import lookup_join, union_batches
from shelftalk.operators.profiling import observe_metrics
from shelftalk.sources.scratch import materialize, drop_scratch_tables

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    ``edges`` holds (``high``, ``low``) pairs with high > low. Returns (``node``, ``component``) for
    all nodes except the smallest of each component. Large-star and small-star steps alternate
    (Kiveris et al., 2014), so a chain of n nodes takes about log n iterations and the edge count
    never grows.
    """
    high = col("high")
    low = col("low")
    min_neighbor = col("smallest")

    def with_min_neighbor(df: DataFrame, endpoint: str) -> DataFrame:
        min_neighbors = df.groupBy(high.alias(endpoint)).agg(
            F.min(low).alias("smallest")
        )
        return lookup_join(df, min_neighbors, [endpoint])

    def deduplicate_edges(df: DataFrame) -> DataFrame:
        return df.groupBy(high, low).agg(bool_or("moved").alias("moved"))

    edges = materialize(edges.select(high, low).distinct())
    while True:
        large_star = with_min_neighbor(edges, "low").select(
            high,
            coalesce(min_neighbor, low).alias("low"),
            min_neighbor.isNotNull().alias("moved"),
        )
        small_star = with_min_neighbor(deduplicate_edges(large_star), "high").select(
            when(low == min_neighbor, high).otherwise(low).alias("high"),
            min_neighbor.alias("low"),
            (col("moved") | (low != min_neighbor)).alias("moved"),
        )
        updated, observation = observe_metrics(
            deduplicate_edges(small_star), moved=count_if("moved")
        )
        previous, edges = edges, materialize(updated)
        drop_scratch_tables(previous)
        if not observation.get["moved"]:
            return edges.select(high.alias("node"), low.alias("component"))


def compute_tree_metrics(nodes: DataFrame) -> DataFrame:
    """Compute ``root``, ``depth`` and ``descendants`` for each node.

    ``nodes`` holds distinct (``tree``, ``node``, ``parent``) rows. Roots have a null parent and
    depth 1. All three metrics are null if a node's ancestors lead to a missing node or a cycle.

    Uses pointer jumping: each iteration propagates partial subtree sizes along ancestor pointers
    and doubles the jump distance, so depth d takes log d iterations. A node with no incoming or
    outgoing pointer is finished and leaves the active set.
    """
    is_root = col("parent").isNull()
    active = materialize(
        nodes.select(
            "tree",
            "node",
            col("parent").alias("up"),
            when(is_root, col("node")).alias("root"),
            when(is_root, 1).alias("depth"),
            lit(1).cast("long").alias("size"),
        )
    )
    previous, finished, distance = active, [], 1
    while True:
        updated, observation = observe_metrics(
            _jump_pointers(active, distance),
            pointing=count("up"),
            newly_rooted=count_if(col("depth") > distance),
        )
        updated = materialize(updated)
        drop_scratch_tables(previous)
        # If no node resolved its root in this iteration, the remaining pointers never will
        # (e.g. they form a cycle).
        if not (observation.get["pointing"] and observation.get["newly_rooted"]):
            break
        finished.append(materialize(updated.filter(~col("needed"))))
        previous = updated
        active = updated.filter("needed").drop("needed")
        distance = distance * 2
    descendants = when(col("root").isNotNull(), col("size") - 1).alias("descendants")
    return union_batches(*finished, updated).select(
        "tree", "node", "root", "depth", descendants
    )


def _jump_pointers(active: DataFrame, distance: int) -> DataFrame:
    propagated_sizes = (
        active.filter(col("up").isNotNull())
        .groupBy("tree", col("up").alias("node"))
        .agg(F.sum("size").alias("received"))
    )
    ancestors = active.select(
        "tree", col("node").alias("up"), struct("up", "root", "depth").alias("target")
    )
    joined = lookup_join(
        active.join(propagated_sizes, ["tree", "node"], "left"),
        ancestors,
        ["tree", "up"],
    )
    return joined.select(
        "tree",
        "node",
        "target.up",
        coalesce("root", "target.root").alias("root"),
        coalesce("depth", col("target.depth") + distance).alias("depth"),
        (col("size") + coalesce("received", lit(0))).alias("size"),
        (col("target.up").isNotNull() | col("received").isNotNull()).alias("needed"),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank as (``node``, ``rank``) from (``source``, ``target``, ``weight``) edges.

    Ranks start uniform and sum to 1. Dangling nodes distribute their rank evenly to all nodes.
    """
    previous = materialize(edges)
    transitions = materialize(_compute_transition_probabilities(previous))
    drop_scratch_tables(previous)
    is_virtual_node = col("source").isNull()
    ranks = (
        transitions.filter(is_virtual_node)
        .select("target", "share")
        .toDF("source", "rank")
    )
    outgoing_rank = damping * col("rank") + when(
        is_virtual_node, 1 - damping
    ).otherwise(0)
    for iteration in range(1, iterations + 1):
        ranks = (
            lookup_join(transitions, ranks, ["source"], "inner")
            .groupBy(col("target").alias("source"))
            .agg(F.sum(outgoing_rank * col("share")).alias("rank"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            ranks = materialize(ranks)
            drop_scratch_tables(previous)
            previous = ranks
    return ranks.filter(~is_virtual_node).withColumnRenamed("source", "node")


def _compute_transition_probabilities(edges: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each source to each target.

    A virtual node with a null ID links uniformly to all nodes. It receives a copy of all rank sent
    to dangling nodes and so always holds their total, which avoids a global sum per iteration.
    """
    endpoints = array(
        struct(col("source").alias("node"), col("weight").alias("sent")),
        struct(col("target").alias("node"), lit(0).alias("sent")),
    )
    nodes = (
        edges.select(inline(endpoints)).groupBy("node").agg(F.sum("sent").alias("sent"))
    )
    edge_transitions = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).select("source", "target", (col("weight") / col("sent")).alias("share"))
    uniform_share = nodes.agg(try_divide(lit(1.0), count("*"))).scalar()
    from_virtual_node = nodes.select(
        col("node").alias("target"), uniform_share.alias("share")
    )
    transitions = union_batches(edge_transitions, from_virtual_node)

    is_dangling = col("sent") == 0
    to_virtual_node = (
        lookup_join(transitions, nodes.withColumnRenamed("node", "target"), ["target"])
        .filter(is_dangling | col("source").isNull())
        .groupBy("source")
        .agg(F.sum(when(is_dangling, col("share")).otherwise(0)).alias("share"))
    )
    return union_batches(transitions, to_virtual_node)
