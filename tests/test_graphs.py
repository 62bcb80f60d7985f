"""Tests for the graph operators against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import combinations
from unittest.mock import Mock

import pytest

from rollbook.operators import coloring, paths, search
from rollbook.operators.components import connected_components, cyclic_components
from rollbook.plans.curriculum.prerequisites import gateway_course_rank
from rollbook.sources.tables import create_summary_df
from tests.comparison import fetch_sql_rows
from tests.datasets import collect_sorted
from tests.scans import collect_task_metrics

_rng = random.Random(5)
_shuffled_nodes = _rng.sample(range(-500, 500), 150)

GRAPHS = {
    "random": [(_rng.randrange(60), _rng.randrange(60)) for _ in range(80)] * 2,
    "long chain": list(zip(_shuffled_nodes, _shuffled_nodes[1:])),
    "long ring with a tail": [(n, (n + 1) % 70) for n in range(70)]
    + [(100, 5), (9, 101)],
    "rings in a row": [
        (0, 1),
        (1, 0),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 3),
        (5, 6),
        (6, 6),
    ],
    "ladder under a hub": [(n, n + step) for n in range(6) for step in (1, 2)]
    + [(n, 0) for n in range(10, 200)],
}


@pytest.fixture(params=GRAPHS)
def graph(request):
    return GRAPHS[request.param]


@pytest.fixture
def edges(spark, graph):
    return create_summary_df(spark, graph, "src bigint, dst bigint")


def build_adjacency(graph):
    adjacency = defaultdict(set)
    for src, dst in graph:
        adjacency[src].add(dst)
    return adjacency


def reference_distances(graph):
    adjacency, distances = build_adjacency(graph), {}
    for start in list(adjacency):
        frontier, hops = {start}, 0
        while frontier:
            hops += 1
            frontier = {
                n
                for node in frontier
                for n in adjacency[node]
                if (start, n) not in distances
            }
            distances.update({(start, node): hops for node in frontier})
    return distances


def reference_strong_components(graph):
    distances = reference_distances(graph)
    components = build_adjacency(pair for pair in distances if pair[::-1] in distances)
    return sorted((node, min(component)) for node, component in components.items())


def test_transitive_closure(graph, edges):
    expected = sorted(
        (*pair, hops) for pair, hops in reference_distances(graph).items()
    )
    assert collect_sorted(paths.transitive_closure(edges)) == expected


def test_longest_chains(graph, edges):
    distances = reference_distances(graph)
    adjacency = build_adjacency(graph)
    reaches_cycle = {src for src, dst in distances if (dst, dst) in distances}

    def depth(node):
        return max((1 + depth(dst) for dst in adjacency.get(node, ())), default=0)

    expected = [
        (node, None if node in reaches_cycle else depth(node))
        for node in sorted(adjacency)
    ]
    assert collect_sorted(paths.longest_chains(edges)) == expected


def test_cyclic_components(graph, edges):
    assert collect_sorted(cyclic_components(edges)) == reference_strong_components(
        graph
    )


def test_connected_components_across_arrow_batches(graph, edges, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    undirected_edges = [
        pair for src, dst in graph if src != dst for pair in [(src, dst), (dst, src)]
    ]
    assert collect_sorted(connected_components(edges)) == reference_strong_components(
        undirected_edges
    )


@pytest.mark.parametrize("operator", [paths.transitive_closure, paths.longest_chains])
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, operator):
    materialize_spy = Mock(wraps=paths.materialize_counted)
    monkeypatch.setattr(paths, "materialize_counted", materialize_spy)
    operator(create_summary_df(spark, GRAPHS["long chain"], "src bigint, dst bigint"))
    assert materialize_spy.call_count <= 10


def run_reachability_search(spark, graph, start_nodes, stop_nodes):
    return search.find_reachable_nodes(
        create_summary_df(spark, sorted(start_nodes), "owner bigint, start bigint"),
        create_summary_df(spark, sorted(set(graph)), "src bigint, dst bigint"),
        create_summary_df(spark, sorted(stop_nodes), "owner bigint, dst bigint"),
    )


def test_closure_based_search_respects_each_owners_stop_nodes(spark, monkeypatch):
    monkeypatch.setattr(search, "WALKING_PASSES", 0)
    graph = [
        (src + 1000 * index, dst + 1000 * index)
        for index, subgraph in enumerate(GRAPHS.values())
        for src, dst in subgraph
    ]
    rng = random.Random(7)
    nodes = sorted({node for edge in graph for node in edge})
    start_nodes = {
        (owner, node) for owner in range(5) for node in rng.sample(nodes, 150)
    }
    stop_nodes = {
        (owner, node) for owner in range(5) for node in rng.sample(nodes, 20 * owner)
    }
    expected = {(owner, start, start) for owner, start in start_nodes}
    for owner in range(5):
        distances = reference_distances(
            [edge for edge in graph if (owner, edge[1]) not in stop_nodes]
        )
        expected |= {
            (owner, start, node)
            for start, node in distances
            if (owner, start) in start_nodes
        }
    assert collect_sorted(
        run_reachability_search(spark, graph, start_nodes, stop_nodes)
    ) == sorted(expected)


def test_search_on_long_chain_converges_in_few_iterations(spark, monkeypatch):
    materialize_spy = Mock(wraps=search.materialize_counted)
    monkeypatch.setattr(search, "materialize_counted", materialize_spy)
    chain_with_hub = [(src, dst) for src in range(200) for dst in (src + 1, -1)]
    reachable_df = run_reachability_search(
        spark, chain_with_hub, [(1, 0)], [(1, -1), (1, 180)]
    )
    assert collect_sorted(reachable_df, "node") == [(node,) for node in range(180)]
    assert materialize_spy.call_count <= search.WALKING_PASSES + 1


def test_deep_search_excludes_unreachable_chains_from_closure(spark, monkeypatch):
    monkeypatch.setattr(search, "WALKING_PASSES", 1)
    closure_spy = Mock(wraps=paths.transitive_closure)
    monkeypatch.setattr(search, "transitive_closure", closure_spy)
    chains = [(offset + n, offset + n + 1) for offset in (0, 100) for n in range(9)]
    assert (
        run_reachability_search(
            spark, [*chains, (9, -1), (109, -1)], [(1, 0)], []
        ).count()
        == 11
    )
    assert collect_sorted(closure_spy.call_args.args[0], "src") == [
        (node,) for node in range(10)
    ]


def test_clique_is_colored_in_one_iteration(spark, monkeypatch):
    assign_colors_spy = Mock(wraps=coloring._awarded)
    monkeypatch.setattr(coloring, "_awarded", assign_colors_spy)
    nodes_df = spark.range(100).selectExpr("id AS node", "99 AS degree")
    nodes_df = nodes_df.selectExpr("*", "CAST(NULL AS INT) AS color")
    clique_df = create_summary_df(
        spark, list(combinations(range(100), 2)), "src bigint, dst bigint"
    )
    assert collect_sorted(coloring.greedy_coloring(nodes_df, clique_df), "color") == [
        (n + 1,) for n in range(100)
    ]
    assert assign_colors_spy.call_count == 1


def test_coloring_preserves_preassigned_colors_and_fills_gaps(spark, either_size):
    preassigned = {color: color for color in range(1, 201) if color not in (64, 128)}
    nodes = [(node, 0, preassigned.get(node)) for node in (*preassigned, 300, 301, 302)]
    edges = [(300, 301), *((hub, node) for hub in (300, 301) for node in preassigned)]
    colored_df = coloring.greedy_coloring(
        create_summary_df(spark, nodes, "node bigint, degree bigint, color int"),
        create_summary_df(spark, edges, "src bigint, dst bigint"),
    )
    colors = dict(colored_df.collect())
    assert {colors.pop(300), colors.pop(301)} == {64, 128}
    assert colors == {**preassigned, 302: 1}


def test_dense_graph_coloring_takes_fewer_iterations_than_colors(spark, monkeypatch):
    materialize_spy = Mock(wraps=coloring.materialize_counted)
    monkeypatch.setattr(coloring, "materialize_counted", materialize_spy)
    edges = random.Random(1).sample(list(combinations(range(150), 2)), 10_000)
    adjacency = build_adjacency([*edges, *((dst, src) for src, dst in edges)])
    node_rows = [(node, len(adjacency[node]), None) for node in range(150)]
    nodes_df = create_summary_df(
        spark, node_rows, "node bigint, degree bigint, color int"
    )
    colored_df = coloring.greedy_coloring(
        nodes_df, create_summary_df(spark, edges, "src bigint, dst bigint")
    )
    colors = dict(colored_df.collect())
    for node, color in colors.items():
        assert color == min(
            set(range(1, 151)) - {colors[neighbor] for neighbor in adjacency[node]}
        )
    assert 2 * materialize_spy.call_count < max(colors.values())


def test_large_graph_gets_same_colors_without_large_broadcasts(
    spark, monkeypatch, tmp_path
):
    ids_df, results = spark.range(0, 12_000, 1, 1), []
    nodes_df = ids_df.selectExpr(
        "id AS node", "4 AS degree", "CAST(NULL AS INT) AS color"
    )
    edges_df = ids_df.selectExpr(
        "id AS src", "stack(2, (id + 1) % 12000, (id + 7) % 12000) AS dst"
    )

    def run_coloring():
        results.append(coloring.greedy_coloring(nodes_df, edges_df))

    run_coloring()
    monkeypatch.setattr(coloring, "MAX_BROADCAST_NODES", 1000)
    tasks = collect_task_metrics(spark, tmp_path / "log", run_coloring)
    assert max(task["Result Size"] for task in tasks) < 40_000
    assert collect_sorted(results[0]) == collect_sorted(results[1])


@pytest.mark.parametrize("dataset", ["sample", "messy"])
def test_gateway_rank_matches_reference_pagerank(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    scores = {
        row[0]: 1.0
        for row in fetch_sql_rows(dataset_dir, "SELECT course_id FROM course")
    }
    valid_edges = [
        (src, dst)
        for src, dst in fetch_sql_rows(
            dataset_dir, "SELECT DISTINCT * FROM course_prerequisite"
        )
        if src != dst and src in scores and dst in scores
    ]
    prerequisites = dict(build_adjacency(valid_edges))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in prerequisites
        )
        contributions = dict.fromkeys(scores, dangling_mass / len(scores))
        for src, dst in valid_edges:
            contributions[dst] += scores[src] / len(prerequisites[src])
        scores = {
            node: 0.15 + 0.85 * contribution
            for node, contribution in contributions.items()
        }

    dependents = build_adjacency((dst, src) for src, dst in valid_edges)
    assert collect_sorted(gateway_course_rank(spark, dataset_dir)) == [
        (node, len(dependents[node]), pytest.approx(score, rel=1e-11))
        for node, score in sorted(scores.items())
    ]
