"""Iterative graph algorithms. State is checkpointed to scratch storage, so recovering from executor loss is cheap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from chatlake.operators.joins import (
    lookup_join,
    materialize_with_size,
    estimate_row_bytes,
)
from chatlake.session import get_broadcast_threshold
from chatlake.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 7
_SHRINK_SHARE = 0.1


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the edges ``(a, b)``, ignoring self-loops.

    The label is an arbitrary node of the component. Each iteration contracts every node into the
    neighbour with the lowest pseudo-random priority. This shrinks even a long path by a constant
    fraction, so the number of iterations is logarithmic and each runs on a smaller graph (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(_simplify_edges(edges))
    contractions = []
    # Upper bound for any label table: one row per edge endpoint, each at most twice as wide as an edge row.
    (max_label_bytes,) = edges.agg(
        2 * count("*") * 2 * F.max(estimate_row_bytes(edges))
    ).first()
    while not edges.isEmpty():
        contraction = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        edges = materialize(
            _simplify_edges(
                _relabel(
                    _relabel(edges, "a", contraction, max_label_bytes),
                    "b",
                    contraction,
                    max_label_bytes,
                )
            )
        )
        contractions.append(contraction)

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = materialize(
            _relabel(contraction, "component", labels, max_label_bytes)
        )
    return labels.select("node", "component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def priority_key(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("priority"), col(node_col).alias("node")
        )

    min_endpoint = least(priority_key("a"), priority_key("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(rows: DataFrame, name: str, labels: DataFrame, size: int) -> DataFrame:
    """Replace the nodes in column ``name`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(name), col("component").alias("_label")
    )
    labelled = lookup_join(rows, label_lookup, [name], "left", at_most=size)
    return labelled.withColumn(name, coalesce("_label", name)).drop("_label")


def hop_distances(memberships: DataFrame, source_group: str) -> DataFrame:
    """Run a breadth-first search over ``(member, group)`` rows, where members of the same group are neighbours.

    Returns each reachable ``member``, its ``hops`` from the members of ``source_group``, and the
    lowest group id ``via`` which it is reached at that distance. Groups are traversed as nodes of
    a bipartite graph and never expanded into member pairs. While the frontier is small enough to
    broadcast, a hop only scans the multi-member groups and does not shuffle them. Visited groups are
    pruned whenever the visited count reaches a fixed fraction of the edges, so later hops scan less.
    """

    def with_hops(rows: DataFrame, hops: int) -> DataFrame:
        return rows.select("member", lit(hops).alias("hops"), col("group").alias("via"))

    memberships, size = materialize_with_size(
        memberships.select("member", "group").distinct()
    )
    multi_member_groups = memberships.groupBy("group").count().filter("count > 1")
    edges = materialize(
        lookup_join(memberships, multi_member_groups, ["group"], "semi", at_most=size)
    )
    levels = [with_hops(memberships.filter(col("group") == source_group), 0)]
    edge_count = edges.count()
    visited_levels = []
    visited_count = 0
    while frontier_count := levels[-1].count():
        frontier_groups = lookup_join(
            edges, levels[-1], ["member"], "semi", at_most=size
        )
        neighbours = lookup_join(
            edges, frontier_groups, ["group"], "semi", at_most=size
        )
        # Any previously visited neighbour of the frontier is in one of the last two levels.
        candidates = reduce(
            DataFrame.unionByName, levels[-2:], with_hops(neighbours, len(levels))
        )
        min_distances = candidates.groupBy("member").agg(
            F.min("hops").alias("hops"), F.min("via").alias("via")
        )
        visited_levels = [*visited_levels, levels[-1]]
        visited_count = visited_count + frontier_count
        levels.append(materialize(min_distances.filter(col("hops") == len(levels))))
        if visited_count >= _SHRINK_SHARE * edge_count:
            visited_groups = lookup_join(
                edges,
                reduce(DataFrame.unionByName, visited_levels),
                ["member"],
                "semi",
                at_most=size,
            )
            edges = materialize(
                lookup_join(edges, visited_groups, ["group"], "anti", at_most=size)
            )
            edge_count = edges.count()
            visited_levels = []
            visited_count = 0
    return reduce(DataFrame.unionByName, levels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` over edges ``(source, target, weight)``.

    Scores are initialized uniformly. Dangling nodes distribute their score equally to all nodes.
    Scores that are small enough to broadcast are checkpointed only every few iterations.
    """
    nodes, size = materialize_with_size(
        nodes.select(array("node").alias("node"), lit(0.0).alias("score"))
    )
    edges = edges.select(
        array("source").alias("node"), array("target").alias("target"), "weight"
    )
    transitions = materialize(
        _build_transitions_with_hub(
            nodes.drop("score"), materialize(edges), damping, size
        )
    )
    checkpoint_interval = (
        _CHECKPOINT_INTERVAL
        if size <= get_broadcast_threshold(nodes.sparkSession)
        else 1
    )

    # The hub's outgoing transition probabilities give the uniform initial scores.
    scores = (
        transitions.filter(F.size("node") == 0)
        .select("target", "share")
        .toDF("node", "score")
    )
    for iteration in range(1, iterations + 1):
        contributions = lookup_join(transitions, scores, ["node"], at_most=size)
        scores = (
            contributions.groupBy("target")
            .agg(F.sum(col("score") * col("share")))
            .toDF("node", "score")
        )
        if iteration % checkpoint_interval == 0:
            scores = materialize(scores)
    return scores.select(explode("node").alias("node"), "score")


def _build_transitions_with_hub(
    nodes: DataFrame, edges: DataFrame, damping: float, size: int
) -> DataFrame:
    """Return the ``share`` of its score that each ``node`` sends to each ``target``. Ids are single-element arrays.

    Teleport and dangling-node mass is routed through a virtual hub (the empty array), so an
    iteration is one join and one sum. The hub must redistribute this mass in the same iteration in
    which the nodes release it, so its score is computed one step ahead: each contribution to a node
    also credits the hub with the portion that node will release.
    """
    out_weights = materialize(edges.groupBy("node").agg(F.sum("weight").alias("total")))
    edge_transitions = lookup_join(edges, out_weights, ["node"], at_most=size).select(
        "node", "target", (col("weight") / col("total") * damping).alias("share")
    )
    from_hub = nodes.toDF("target").withColumns(
        {"node": array(), "share": lit(1 / max(nodes.count(), 1))}
    )
    to_nodes = edge_transitions.unionByName(from_hub)

    teleport_prob = when(isnull("total"), 1.0).otherwise(1 - damping)
    to_hub = (
        lookup_join(
            to_nodes,
            out_weights.toDF("target", "total"),
            ["target"],
            "left",
            at_most=size,
        )
        .groupBy("node")
        .agg(
            array().alias("target"), F.sum(col("share") * teleport_prob).alias("share")
        )
    )
    return to_nodes.unionByName(to_hub)
