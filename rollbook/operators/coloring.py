"""Join-based greedy graph coloring, in which no node can be moved to a lower color.

In each iteration, every node that is uncolored or could lower its color proposes a color (its
``bid``) that no neighbor uses. Conflicts between neighbors are resolved in favor of the higher
degree, so the winners of a color form an independent set and can be updated together. Colors only
decrease and the highest-priority proposal is always accepted, so the algorithm converges, leaving
every node with the lowest color not used by its neighbors.

In the first iteration a node skips one available color per higher-priority neighbor, which colors a
clique of any size in one iteration. Later iterations choose pseudo-randomly from the same range of
candidates (cf. Johansson, 1999).

A broadcast would go through the driver on every iteration, so for large graphs the links are
bucketed and the nodes are shuffled to them. Once few nodes make proposals, an iteration joins only
the links of the nodes that are still active.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.portions import get_partition_count
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import (
    discard,
    get_materialized_count,
    materialize,
    materialize_counted,
    materialize_in_buckets,
)

MAX_BROADCAST_NODES = 100_000


def greedy_coloring(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` the lowest ``color``, starting at 1, that none of its neighbors uses.

    ``nodes`` has columns ``node``, ``degree`` and ``color``, which is null unless preassigned.
    ``edges`` lists each undirected edge once, as ``src``, ``dst``. Random choices are hash-based, so
    the result does not depend on partitioning. The neighbors of a high-degree node are never
    collected in one task; only a bitmap of their colors is.
    """
    state = materialize(
        nodes.selectExpr(
            "node",
            "int(color) AS color",
            "color IS NOT NULL AS is_fixed",
            "color IS NULL AS has_bid",
        )
    )
    links = _materialize_links(nodes, edges, state)
    bids = None
    for iteration in count():
        active_nodes = _find_active_nodes(state, links, bids)
        bids, bid_count = materialize_counted(
            _propose_colors(state, links, active_nodes, iteration), replacing=bids
        )
        discard(active_nodes)
        if not bid_count:
            discard(links, bids)
            return state.select("node", "color")
        state = materialize(_awarded(state, links, bids), replacing=state)


def _is_broadcastable(nodes: DataFrame | None) -> bool:
    return nodes is not None and get_materialized_count(nodes) <= MAX_BROADCAST_NODES


def _apply_join_hint(rows: DataFrame, sized_by: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the materialized table ``sized_by`` is too large to broadcast."""
    return rows if _is_broadcastable(sized_by) else rows.hint("shuffle_hash")


def _find_active_nodes(
    state: DataFrame, links: DataFrame, bids: DataFrame | None
) -> DataFrame | None:
    """Return the nodes that may propose a color next, or None if pruning is not worth the cost.

    A node that made no proposal becomes active again only when a neighbor releases a color.
    """
    if _is_broadcastable(state) or not _is_broadcastable(bids):
        return None
    recoloring_nodes = bids.where("has_color").selectExpr("node AS rival")
    affected_links = skew_safe_join(links, recoloring_nodes, "rival", "semi")
    return materialize(
        affected_links.select("node").union(bids.select("node")).distinct()
    )


def _materialize_links(
    nodes: DataFrame, edges: DataFrame, state: DataFrame
) -> DataFrame:
    links = _build_ranked_links(_apply_join_hint(nodes, state), edges)
    if _is_broadcastable(state):
        return materialize(links)
    bucket_count = get_partition_count(links.sparkSession, 2 * edges.count())
    return materialize_in_buckets(
        links.repartition(bucket_count, "rival"), bucket_count, "rival"
    )


def _build_ranked_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Link each node without a preassigned color to each of its neighbors (``rival``).

    ``is_ahead`` flags higher-priority neighbors. Priorities never change, so it is computed once.
    """
    priority_expr = "struct(degree, xxhash64(node) AS tie)"
    links = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, rival)")
    uncolored_nodes = nodes.where("color IS NULL").selectExpr(
        "node", f"{priority_expr} AS turn"
    )
    neighbors = nodes.selectExpr("node AS rival", f"{priority_expr} AS rival_turn")
    joined = skew_safe_join(
        skew_safe_join(links, uncolored_nodes, "node"), neighbors, "rival"
    )
    return joined.selectExpr("node", "rival", "rival_turn > turn AS is_ahead")


def _aggregate_neighbours(
    nodes: DataFrame, state: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each node's neighbor colors (``taken``) and higher-priority bidder count (``ahead``)."""
    neighbors = state.selectExpr(
        "node AS rival", "coalesce(color, 0) AS color", "has_bid"
    )
    bitmap_words = (
        links.join(_apply_join_hint(neighbors, state), "rival")
        .groupBy("node", F.expr("shiftright(color, 6) AS word"))
        .agg(
            F.expr("bit_or(shiftleft(1L, color)) AS bits"),
            F.expr("count_if(has_bid AND is_ahead) AS ahead"),
        )
        .union(nodes.selectExpr("node", "0", "0L", "0L"))
    )
    colors_expr = (
        "filter(sequence(64 * word, 64 * word + 63), own -> getbit(bits, own % 64) = 1)"
    )
    return bitmap_words.groupBy("node").agg(
        F.expr(f"flatten(collect_list(IF(bits = 0, NULL, {colors_expr}))) AS taken"),
        F.expr("int(sum(ahead)) AS ahead"),
    )


def _propose_colors(
    state: DataFrame, links: DataFrame, active_nodes: DataFrame | None, iteration: int
) -> DataFrame:
    """Propose an available color (``bid``) for each node that is uncolored or can lower its color."""
    nodes = state.where("NOT (is_fixed OR color <=> 1)")
    if _is_broadcastable(active_nodes):
        nodes, links = (
            skew_safe_join(df, active_nodes, "node", "semi") for df in (nodes, links)
        )
    neighborhoods = _apply_join_hint(nodes, state).join(
        _aggregate_neighbours(nodes, state, links), "node"
    )
    available_expr = (
        "slice(array_except(sequence(1, size(taken) + ahead + 1), taken), 1, ahead + 1)"
    )
    candidates = neighborhoods.selectExpr(
        "*", f"filter({available_expr}, own -> color IS NULL OR own < color) AS free"
    )
    index_expr = f"hash(node, {iteration})" if iteration else "ahead"
    bid_expr = f"free[pmod({index_expr}, size(free))] AS bid"
    return candidates.where("size(free) > 0").selectExpr(
        "node", bid_expr, "isnotnull(color) AS has_color"
    )


def _awarded(state: DataFrame, links: DataFrame, bids: DataFrame) -> DataFrame:
    node_bids = _apply_join_hint(bids.select("node", "bid"), bids)
    higher_priority_bids = links.where("is_ahead").join(
        node_bids.toDF("rival", "bid"), "rival"
    )
    conflicts = skew_safe_join(higher_priority_bids, node_bids, ["node", "bid"], "semi")
    rejected_bids = conflicts.selectExpr("node", "bid", "false AS wins")
    grouped_bids = (
        bids.selectExpr("node", "bid", "true AS wins")
        .union(rejected_bids)
        .groupBy("node", "bid")
    )
    return (
        state.join(
            _apply_join_hint(grouped_bids.agg(F.every("wins").alias("wins")), bids),
            "node",
            "left",
        )
        .withColumns(
            {"color": F.expr("IF(wins, bid, color)"), "has_bid": F.isnotnull("bid")}
        )
        .drop("bid", "wins")
    )
