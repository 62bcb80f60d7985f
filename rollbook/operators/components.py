"""Connected and strongly connected components of a graph with ``src`` and ``dst`` edge columns.

No step collects all of a node's edges, so neither a high-degree node nor a giant component ends up
in a single task.
"""

from collections.abc import Callable, Iterable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import union_all
from rollbook.operators.paths import longest_chains
from rollbook.operators.skew import skew_safe_join
from rollbook.session import run_concurrently
from rollbook.sources.scratch import materialize, materialize_counted

Batches = Iterable[pa.RecordBatch]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that is connected to another with the minimum id in its ``component``.

    Uses randomized contraction (Boegeholz, Brand and Todor, 2020). Each node is mapped to the node
    with the minimum hash among those connected to it within any one batch of edges, which include
    its neighbors. Nodes with the same label are then merged. The graph shrinks by a constant factor
    per iteration, even for long chains, and much faster when related edges are colocated.
    """
    edges = edges.where("src <> dst")
    mappings = []
    remaining_edges = True
    while remaining_edges:
        hash_exprs = [
            f"xxhash64({len(mappings)}, {endpoint}) AS {endpoint}_hash"
            for endpoint in ("src", "dst")
        ]
        candidate_labels = edges.selectExpr("src", "dst", *hash_exprs).mapInArrow(
            _make_batch_union_find(), "node bigint, label bigint, hash bigint"
        )
        mapping = materialize(
            candidate_labels.groupBy("node").agg(F.expr("min_by(label, hash) AS label"))
        )
        mappings.append(mapping)
        labeled_edges = skew_safe_join(
            skew_safe_join(edges, mapping.toDF("src", "a"), "src"),
            mapping.toDF("dst", "b"),
            "dst",
        )
        contracted = labeled_edges.where("a <> b").selectExpr(
            "least(a, b) AS src", "greatest(a, b) AS dst"
        )
        edges, remaining_edges = materialize_counted(
            contracted.distinct(), replacing=edges
        )
    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = skew_safe_join(
            previous_mapping, labels.toDF("label", "later"), "label", "left"
        )
        labels = joined.selectExpr("node", "coalesce(later, label) AS label")
    return _relabel_by_min_id(materialize(labels) if mappings else labels)


def cyclic_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with the minimum id in its strongly connected component.

    Each iteration first trims nodes that cannot reach a cycle or cannot be reached from one. It then
    computes the minimum hash over each node's descendants and over its ancestors. If the two are
    equal, they identify the node's component. Nodes that differ in either value cannot be in the
    same component, so the edges between them are dropped.
    """
    self_loops = edges.where("src = dst").selectExpr("src AS node", "src AS component")
    edges = edges.where("src <> dst").distinct()
    components = []
    for iteration in count():
        edges, remaining_edges = materialize_counted(_trim_acyclic_edges(edges))
        if not remaining_edges:
            break
        min_hashes = _propagate_min_hashes(edges, iteration)
        resolved = min_hashes.where("below = above").selectExpr(
            "node", "below AS label"
        )
        components.append(_relabel_by_min_id(resolved))
        unresolved = min_hashes.where("below <> above")
        outgoing_edges = skew_safe_join(
            edges, unresolved.withColumnRenamed("node", "src"), "src"
        )
        matching_edges = skew_safe_join(
            outgoing_edges,
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "below", "above"],
        )
        edges, remaining_edges = materialize_counted(
            matching_edges.select("src", "dst")
        )
        if not remaining_edges:
            break
    return (
        union_all([self_loops, *components])
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _make_batch_union_find() -> Callable[[Batches], Batches]:
    """Build a function that runs union-find on each Arrow batch.

    It is defined locally so that it is pickled by value and runs on executors without this package.
    """

    def label_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        endpoints, hashes = (
            np.concatenate(batch.columns[offset : offset + 2]) for offset in (0, 2)
        )
        # Hashing a 64-bit id is collision-free, so nodes can be indexed in hash order.
        hashes, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes, roots, (left, right) = (
            endpoints[first_indices],
            np.arange(len(hashes)),
            node_indices.reshape(2, -1),
        )
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        return pa.record_batch(
            {"node": nodes, "label": nodes[roots], "hash": hashes[roots]}
        )

    return lambda batches: (label_batch(batch) for batch in batches if batch.num_rows)


def _trim_acyclic_edges(edges: DataFrame) -> DataFrame:
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst")
    forward_depths, backward_depths = run_concurrently(
        edges.sparkSession,
        [partial(longest_chains, graph) for graph in (edges, reversed_edges)],
    )
    edges_to_cycles = skew_safe_join(
        edges, forward_depths.where("depth IS NULL").toDF("dst", "depth"), "dst", "semi"
    )
    return skew_safe_join(
        edges_to_cycles,
        backward_depths.where("depth IS NULL").toDF("src", "depth"),
        "src",
        "semi",
    )


def _propagate_min_hashes(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum hash over each node's descendants (``below``) and ancestors (``above``).

    Both include the node's own hash. Besides its neighbors, each node reads from a ``far`` node
    whose distance doubles on every iteration (pointer jumping).
    """
    adjacency = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (down, node, next)"
    )
    nodes = adjacency.selectExpr(
        "down", "stack(2, node, next, next, NULL) AS (node, far)"
    )
    state = nodes.groupBy("down", "node").agg(F.max("far").alias("far"))
    state = state.withColumn("mark", F.xxhash64(F.lit(seed), "node"))
    changed_count = 1
    while changed_count:
        jump_edges = state.selectExpr("down", "node", "far AS next", "true AS jumped")
        lookup_edges = adjacency.unionByName(jump_edges, allowMissingColumns=True)
        target_state = state.selectExpr("down", "node AS next", "far", "mark")
        messages = skew_safe_join(
            lookup_edges, target_state, ["down", "next"]
        ).selectExpr("down", "node", "IF(jumped, far, NULL) AS far", "mark")
        current_hashes = state.selectExpr("down", "node", "mark", "mark AS old_mark")
        state, changed_count = materialize_counted(
            messages.unionByName(current_hashes, allowMissingColumns=True)
            .groupBy("down", "node")
            .agg(*(F.min(name).alias(name) for name in ("far", "mark", "old_mark"))),
            F.expr("mark < old_mark"),
            replacing=state,
        )
    return state.groupBy("node").agg(
        F.expr("min(mark) FILTER (WHERE down) AS below"),
        F.expr("min(mark) FILTER (WHERE NOT down) AS above"),
    )


def _relabel_by_min_id(labels: DataFrame) -> DataFrame:
    """Drop singleton groups and relabel each remaining group with its minimum node id."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("n")
    )
    return skew_safe_join(labels, groups.where("n > 1"), "label").select(
        "node", "component"
    )
