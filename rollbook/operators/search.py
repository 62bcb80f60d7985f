"""Batched reachability searches over a directed graph, each with its own blocked nodes.

A search is identified by its ``owner`` and ``start``. Its frontier is the set of nodes that it has
reached but not yet expanded.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import union_all
from rollbook.operators.components import connected_components
from rollbook.operators.pairs import large_groups, many_to_many
from rollbook.operators.paths import transitive_closure
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import materialize, materialize_counted

_SEARCH_KEY = ["owner", "start"]
_STOP_KEY = ["owner", "dst"]

STEPS_PER_PASS = 3

# Searches still active after this many iterations also skip ahead, which needs a transitive closure.
WALKING_PASSES = 6


def find_reachable_nodes(
    searches: DataFrame, edges: DataFrame, stops: DataFrame
) -> DataFrame:
    """Return one row per search and reachable ``node``, including the start node.

    ``searches`` has distinct ``owner``, ``start`` pairs and ``edges`` has distinct ``src``, ``dst``
    pairs. ``stops`` lists the nodes (``dst``) that are blocked for each ``owner``.

    Completed searches are excluded from later iterations, so the working set shrinks over time.
    """
    edges = materialize(edges)
    for df, key in zip((searches, edges), _STOP_KEY):
        stops = skew_safe_join(stops, df.select(key).distinct(), key, "semi")
    stops = materialize(stops.distinct())

    visited = searches.selectExpr(
        *_SEARCH_KEY, "start AS node", "true AS at_front", "true AS is_new"
    )
    results = [visited]
    closure = None
    hot_nodes = large_groups(edges, ["src"])
    for iteration in count():
        frontier = visited.where("at_front").selectExpr(*_SEARCH_KEY, "node AS src")
        if iteration == WALKING_PASSES:
            closure = transitive_closure(_get_frontier_subgraph(frontier, edges))
        reached = _expand_frontier(frontier, edges, hot_nodes, stops)
        if closure is not None:
            reached = reached.unionByName(
                _expand_via_closure(frontier, edges, closure, stops)
            )
        visited, frontier_count = materialize_counted(
            _merge_visited(visited, reached), F.col("at_front")
        )
        results.append(visited.where("is_new"))
        if not frontier_count:
            return union_all(results).select(*_SEARCH_KEY, "node")
        visited = skew_safe_join(
            visited,
            visited.where("at_front").select(*_SEARCH_KEY).distinct(),
            _SEARCH_KEY,
            "semi",
        )


def _get_frontier_subgraph(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges of the connected components that contain a frontier node.

    Sink nodes do not connect components, regardless of how many paths end in them.
    """
    sources = edges.select("src").distinct()
    components = connected_components(
        skew_safe_join(edges, sources.toDF("dst"), "dst", "semi")
    )
    labeled_sources = skew_safe_join(
        sources, components.toDF("src", "part"), "src", "left"
    )
    labeled_sources = materialize(
        labeled_sources.withColumn("part", F.coalesce("part", "src"))
    )
    active_components = (
        skew_safe_join(labeled_sources, frontier.select("src").distinct(), "src")
        .select("part")
        .distinct()
    )
    return skew_safe_join(
        edges, skew_safe_join(labeled_sources, active_components, "part"), "src", "semi"
    )


def _expand_frontier(
    frontier: DataFrame, edges: DataFrame, hot_nodes: DataFrame | None, stops: DataFrame
) -> DataFrame:
    """Expand breadth-first for ``STEPS_PER_PASS`` hops. The last level becomes the new frontier."""
    levels = []
    for step in range(1, STEPS_PER_PASS + 1):
        allowed_edges = skew_safe_join(
            many_to_many(frontier, edges, ["src"], hot_nodes), stops, _STOP_KEY, "anti"
        )
        frontier = allowed_edges.selectExpr(*_SEARCH_KEY, "dst AS src").distinct()
        frontier_flag_expr = f"{step == STEPS_PER_PASS} AS at_front"
        levels.append(
            frontier.selectExpr(*_SEARCH_KEY, "src AS node", frontier_flag_expr)
        )
    return union_all(levels)


def _expand_via_closure(
    frontier: DataFrame, edges: DataFrame, closure: DataFrame, stops: DataFrame
) -> DataFrame:
    """Use the transitive closure to expand as far as the nearest blocked node with outgoing edges.

    This is safe because no path within that distance can pass through a blocked node.
    """
    descendants = many_to_many(
        frontier, closure, ["src"], large_groups(closure, ["src"])
    )
    origin_keys = [*_SEARCH_KEY, "src"]
    non_sink_stops = skew_safe_join(
        stops, edges.selectExpr("src AS dst").distinct(), "dst", "semi"
    )
    blocked_paths = skew_safe_join(descendants, non_sink_stops, _STOP_KEY, "semi")
    distance_limits = blocked_paths.groupBy(*origin_keys).agg(
        F.min("distance").alias("free_steps")
    )
    paths_in_range = skew_safe_join(
        descendants, distance_limits, origin_keys, "left"
    ).where("(distance > free_steps) IS NOT TRUE")
    allowed_paths = skew_safe_join(paths_in_range, stops, _STOP_KEY, "anti")
    return allowed_paths.selectExpr(
        *_SEARCH_KEY, "dst AS node", "distance <=> free_steps AS at_front"
    )


def _merge_visited(visited: DataFrame, reached: DataFrame) -> DataFrame:
    """Merge and deduplicate visits per search. A node stays on the frontier only if never expanded."""
    previous_visits = visited.selectExpr(
        *_SEARCH_KEY, "node", "false AS at_front", "false AS is_new"
    )
    visits = previous_visits.unionByName(reached.selectExpr("*", "true AS is_new"))
    return visits.groupBy(*_SEARCH_KEY, "node").agg(
        F.expr("every(at_front) AS at_front"), F.expr("every(is_new) AS is_new")
    )
