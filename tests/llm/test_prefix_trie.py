"""Prefix trie tests against a tuple-based reference. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import md5, sha256

import pyarrow as pa
import pytest

from rollbook.llm.count_min import CountMinSketch, find_singletons
from rollbook.llm.prefix_trie import prefix_trie, with_ending_digests
from tests.comparison import get_physical_plan
from tests.llm.samples import table, with_clashing_columns


def make_turns_df(spark, rows):
    return table(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def generate_conversations(seed, count):
    """Generate conversations that mostly share a prefix, some duplicates or prefixes of others."""
    rng = random.Random(seed)
    return [
        (conv_id * 977 - 9000, 2 * turn, "ua"[turn % 2], rng.choice(texts))
        for conv_id in range(count)
        for turn in range(rng.randint(1, 7))
        for texts in [["hi"] * 4 + ["hé 😀", f"own {rng.random()}"]]
    ]


def reference_trie(rows, extra_conv_ids=()):
    def turn_sort_key(row):
        role, text = row[2] or "", row[3] or ""
        digest = sha256(f"{len(role)}:{role}{text}".encode()).digest()
        return row[1] is not None, row[1] or 0, digest

    conversations = defaultdict(tuple, dict.fromkeys(extra_conv_ids, ()))
    members = defaultdict(list)
    for conv_id, _, role, text in sorted(rows, key=turn_sort_key):
        conversations[conv_id] += ((role or "", text or ""),)
    for conv_id in sorted(conversations, key=lambda cid: (cid is None, cid or 0)):
        for depth in range(len(conversations[conv_id]) + 1):
            members[conversations[conv_id][:depth]].append(conv_id)
    child_counts = Counter(node[:-1] for node in members if node)

    def summarize_node(node):
        subtree = [other for other in members if other[: len(node)] == node]
        ending_ids = [
            "null" if cid is None else str(cid)
            for cid in members[node]
            if conversations[cid] == node
        ]
        return (
            members[node][0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(members[node]),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(members[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            sha256(",".join(ending_ids).encode()).hexdigest(),
        )

    return Counter(map(summarize_node, members))


def collect_nodes(trie):
    return Counter(
        map(tuple, with_ending_digests(trie).drop("node", "parent").collect())
    )


@pytest.mark.parametrize(("max_bytes", "least_proven"), [(1 << 20, 0.99), (1000, 0.0)])
def test_sketch_detects_singletons_without_false_positives(
    spark, max_bytes, least_proven
):
    digests = [md5(str(number).encode()).digest() for number in range(100_000)]
    inputs = [*digests, *digests[:500], *[digests[0]] * 50_000]
    sketch = CountMinSketch(
        table(spark, zip(inputs), "node binary"), len(inputs), max_bytes
    )
    estimates = sketch.estimates(pa.array(digests))
    assert (estimates[:500] == 2).all() and (
        estimates[500:] == 1
    ).mean() >= least_proven
    assert sketch.width * 4 <= max_bytes * 8


@pytest.mark.parametrize("count", [3000, 300_000])
def test_partitioned_sketch_maintains_recall_across_input_sizes(spark, count):
    # A third of the rows share one digest; 200 other digests each appear in two distant rows.
    key_expr = f"CASE WHEN id % 3 = 0 THEN -1 WHEN id < 300 THEN id + {count} - 300 ELSE id END"
    df = spark.range(count, numPartitions=5).selectExpr(
        f"unhex(md5(string({key_expr})))", "id"
    )
    expected = {row_id for row_id in range(300, count - 300) if row_id % 3}
    actual = [
        row_id for (row_id,) in find_singletons(df, count, part_digests=1000).collect()
    ]
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= 0.99 * len(
        expected
    )
    assert find_singletons(df.limit(0), 0).isEmpty()


@pytest.mark.parametrize("sketch_bytes", [1 << 20, 0])
@pytest.mark.parametrize("counters_per_turn", [4, 0.6, 0.004])
def test_trie_is_exact_regardless_of_sketch_error_rate(
    spark, sketch_bytes, counters_per_turn
):
    rows = generate_conversations(1, 120)
    conv_ids = [-9000, 5, -70_000, 5]
    ids_df = table(spark, zip(conv_ids), "conv_id bigint")
    trie = prefix_trie(
        make_turns_df(spark, rows), ids_df, sketch_bytes, counters_per_turn
    )
    assert collect_nodes(trie) == reference_trie(rows, conv_ids)


def test_conversations_too_long_for_one_task(spark, as_if_huge):
    long_conv_rows = [
        (cid, turn, "u", str(turn // (40 + cid)))
        for cid in (1, 2)
        for turn in range(60)
    ]
    rows = [*long_conv_rows, *generate_conversations(2, 10)]
    assert collect_nodes(prefix_trie(make_turns_df(spark, rows))) == reference_trie(
        rows
    )


def test_unshared_suffixes_skip_aggregation_and_joins(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [
        (cid, turn, "u", f"{turn} {cid * turn}")
        for cid in range(200)
        for turn in range(6)
    ]
    trie = prefix_trie(make_turns_df(spark, rows))
    assert (
        trie.endings.count() == 200 and trie.endings.where("maybe_shared").count() <= 2
    )
    assert (
        trie.nodes.count() == 2 + 5 * 200
        and get_physical_plan(trie.nodes).count("Exchange") == 2
    )
    end_nodes_df = trie.endings.join(trie.nodes.drop("conv_id"), "node")
    assert end_nodes_df.where("depth = 6 AND n_children = 0").count() == 200


def test_unshared_suffixes_skip_aggregation_when_sketch_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.delattr("rollbook.llm.prefix_trie.share")
    rows = [
        (cid, turn, "u", f"{turn} {cid * turn}")
        for cid in range(200)
        for turn in range(6)
    ]
    trie = prefix_trie(make_turns_df(spark, rows), sketch_bytes=100)
    assert trie.endings.count() == 200 and trie.endings.where("maybe_shared").isEmpty()


@pytest.mark.parametrize("sketch_bytes", [1 << 20, 0])
def test_edge_case_rows(spark, sketch_bytes):
    rows = [
        *[(cid, None, None, None) for cid in (1, None)],
        (2, 7, "", ""),
        *[(cid, 8, "a", "x" * 400_000) for cid in (1, 2, None)],
        *[(3, 0, "u", "twice")] * 2,
        *[
            (cid, 0, role, text)
            for cid in (4, 5)
            for role, text in (("a", "b"), ("ab", ""))
        ],
        (6, 0, "u", "one"),
        (6, 1, "u", "two"),
        (7, 0, "u", "two"),
        (7, 1, "u", "one"),
    ]
    turns_df = with_clashing_columns(make_turns_df(spark, rows)).selectExpr(
        "*", "0 AS depth", "0 AS node"
    )
    assert collect_nodes(
        prefix_trie(turns_df, turns_df, sketch_bytes)
    ) == reference_trie(rows)


def test_empty_turns_table(spark):
    empty_df = make_turns_df(spark, [])
    assert not collect_nodes(prefix_trie(empty_df))
    ids_df = table(spark, [(3,)], "conv_id int")
    assert collect_nodes(prefix_trie(empty_df, ids_df)) == reference_trie([], [3])
