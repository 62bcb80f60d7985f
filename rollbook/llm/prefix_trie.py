"""Build a prefix trie over conversation turns and compute the savings from prefix sharing.

Most prefixes are singletons, i.e. belong to one conversation. A count-min sketch of the prefix
digests identifies them, so their nodes are built map-side. Only potentially shared prefixes are
shuffled and aggregated exactly. Texts are hashed in the task that reads them. If the sketch is too
large to broadcast, one join gives each conversation the depth of its first singleton prefix.

Neither turns per conversation nor conversations per prefix are limited: sums within a conversation
use running totals, and sums across conversations are partially aggregated before each shuffle.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import Batches, iter_rows, with_columns
from rollbook.llm.corpus import (
    NULL_ID_KEY,
    map_batches,
    share,
    sanitize_text,
    write_step,
)
from rollbook.llm.count_min import (
    COUNTERS_PER_DIGEST,
    MAX_SKETCH_BYTES,
    CountMinSketch,
    sketch_size_bytes,
    find_singletons,
)
from rollbook.operators import union_all
from rollbook.operators.ordered import add_row_number, add_running_totals
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import get_materialized_count

_METRIC_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE_COLUMNS = ["node", "parent", "conv_key", "depth", *_METRIC_COLUMNS]
_ROOT_DIGEST = bytes(16)

# A prefix is identified by four running sums of 32-bit hashes of each turn's depth and content.
_LANE_COLUMNS = [f"lane_{number}" for number in range(4)]

# The ids of conversations that end at a node are sorted in runs of up to this many.
_IDS_PER_RUN = 4096


class Trie(NamedTuple):
    """The nodes of a prefix trie and the terminal node of each conversation.

    ``nodes`` has one row per distinct prefix of turns, including the empty prefix:

    - ``node`` and ``parent`` are digests, and ``depth`` is the number of turns;
    - ``conv_id`` is the lowest id with this prefix, so the node's text is that conversation's turn
      ``depth``, and ``parent_conv_id`` is the parent's ``conv_id``;
    - ``n_convs`` counts the conversations with this prefix, ``n_children`` the child nodes, and
      ``n_leaves`` the leaves in the node's subtree, including the node itself;
    - ``saved_tokens`` is the sum, over that subtree, of each node's text length in code points
      times ``n_convs - 1``.

    ``endings`` has conv_id, node, and the ``maybe_shared`` flag from the sketch.
    """

    nodes: DataFrame
    endings: DataFrame


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    sketch_bytes: int = MAX_SKETCH_BYTES,
    counters_per_turn: float = COUNTERS_PER_DIGEST,
) -> Trie:
    """Build a prefix trie from rows with conv_id, turn, role and text.

    ``conversations`` optionally lists ids, so that those without turns are assigned to the root.
    Each sketch row has ``counters_per_turn`` counters per turn, and the sketch is broadcast if it
    fits in ``sketch_bytes``. Neither setting affects the resulting nodes.

    Turns are ordered by ``turn``, nulls first, with ties broken by the SHA-256 of
    ``<length of role>:<role>`` followed by the text. Duplicate rows count as separate turns, and a
    null role or text is treated as empty. Rows with a null conv_id form one conversation, which
    sorts last. Other columns are ignored. With no conversations there are no nodes, not even a root.
    """
    prefixes = write_step(_compute_prefix_digests(turns))
    if (
        sketch_size_bytes(get_materialized_count(prefixes), counters_per_turn)
        <= sketch_bytes
    ):
        prefixes = write_step(
            _flag_prefixes_map_side(prefixes, sketch_bytes, counters_per_turn)
        )
    else:
        prefixes = write_step(_flag_prefixes_by_join(prefixes, counters_per_turn))

    maybe_shared = prefixes.where("maybe_shared")
    branches = prefixes.where("branches_off")
    grouped_nodes = write_step(_build_grouped_nodes(maybe_shared, branches))
    tail_nodes = _build_singleton_nodes(
        prefixes.where("NOT maybe_shared AND NOT branches_off")
    )
    empty_convs = write_step(_find_empty_conversations(conversations, prefixes))
    root = write_step(
        _build_root_node(grouped_nodes.unionByName(tail_nodes), empty_convs)
    )
    root_key = F.lit(root.agg(F.min("conv_key")).first()[0]).cast("bigint")

    parents = grouped_nodes.where("n_convs > 1").selectExpr(
        "node AS parent", "conv_key AS parent_key"
    )
    joined = skew_safe_join(
        grouped_nodes.unionByName(_build_singleton_nodes(branches)),
        parents,
        "parent",
        "left",
    )
    non_root_parent_key = F.when(
        F.col("depth") > 1, F.coalesce("parent_key", "conv_key")
    )
    parent_key = non_root_parent_key.when(F.col("depth") == 1, root_key)
    nodes = joined.unionByName(
        tail_nodes.unionByName(root), allowMissingColumns=True
    ).select(
        _to_conv_id(F.col("conv_key")).alias("conv_id"),
        "depth",
        _to_conv_id(parent_key).alias("parent_conv_id"),
        *_METRIC_COLUMNS,
        "node",
        "parent",
    )
    root_endings = empty_convs.withColumns(
        {"node": F.lit(_ROOT_DIGEST), "maybe_shared": F.lit(True)}
    )
    endings = (
        prefixes.where("is_last")
        .select(*root_endings.columns)
        .unionByName(root_endings)
    )
    return Trie(
        nodes,
        endings.select(
            _to_conv_id(F.col("conv_key")).alias("conv_id"), "node", "maybe_shared"
        ),
    )


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with an ``ends_sha256`` checksum for comparing the endings of two tries.

    The checksum covers the ids that end at the node, sorted ascending and comma-separated, with
    ``null`` for a null id. Hashing is sequential, so a single task streams through a node's ids
    after upstream tasks have sorted and formatted them in runs.
    """
    keys = trie.endings.where("maybe_shared").select("node", _to_conv_key("conv_id"))
    sorted_keys = F.sort_array(F.collect_list("conv_key"))
    runs = keys.groupBy("node", F.expr(f"conv_key DIV {_IDS_PER_RUN} AS run")).agg(
        F.array_join(
            F.transform(sorted_keys, lambda key: _format_conv_id(_to_conv_id(key))), ","
        ).alias("ids")
    )
    sorted_runs = (
        runs.repartition("node").sortWithinPartitions("node", "run").drop("run")
    )
    digests = map_batches(sorted_runs, _hash_runs, "node binary, ends_sha256 string")
    shared_nodes = trie.nodes.where("n_convs > 1").join(digests, "node", "left")
    ending_id = F.when(
        F.col("n_children") == 0, _format_conv_id(F.col("conv_id"))
    ).otherwise("")
    singleton_nodes = trie.nodes.where("n_convs = 1").withColumn(
        "ends_sha256", F.sha2(ending_id, 256)
    )
    return singleton_nodes.unionByName(
        shared_nodes.fillna({"ends_sha256": sha256().hexdigest()})
    )


def _compute_prefix_digests(turns: DataFrame) -> DataFrame:
    """Return the digests of the prefix ending at each turn and of its parent prefix."""
    role = sanitize_text("role")
    text = sanitize_text()
    content_hash = F.sha2(
        F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256
    )
    hashed_turns = write_step(
        turns.select(
            _to_conv_key("conv_id"),
            "turn",
            F.unhex(content_hash).alias("content"),
            F.length(text).cast("bigint").alias("chars"),
        )
    )
    partition_cols = ["conv_key"]
    lane_hashes = {
        lane: F.expr(f"xxhash64('{lane}', depth, content) & {2**32 - 1}")
        for lane in _LANE_COLUMNS
    }
    with_depth = add_row_number(
        hashed_turns, partition_cols, ["turn", "content"], "depth"
    )
    with_totals = add_running_totals(
        with_depth, partition_cols, ["depth"], lane_hashes, sized_by=hashed_turns
    )
    reverse_ranked = add_row_number(
        with_totals,
        partition_cols,
        [F.desc("depth")],
        "from_end",
        sized_by=hashed_turns,
    )
    return reverse_ranked.select(
        "conv_key",
        "depth",
        "chars",
        _combine_lanes([F.col(lane) for lane in _LANE_COLUMNS]).alias("node"),
        _combine_lanes(
            [F.col(lane) - turn_hash for lane, turn_hash in lane_hashes.items()]
        ).alias("parent"),
        F.expr("from_end = 1 AS is_last"),
    ).withColumn(
        "parent",
        F.when(F.col("depth") > 1, F.col("parent")).otherwise(F.lit(_ROOT_DIGEST)),
    )


def _flag_prefixes_map_side(
    prefixes: DataFrame, sketch_bytes: int, counters_per_turn: float
) -> DataFrame:
    sketch = CountMinSketch(
        prefixes.select("node"),
        get_materialized_count(prefixes),
        sketch_bytes,
        counters_per_turn,
    )
    flag_batches = partial(
        map, partial(_flag_prefix_batch, share(prefixes.sparkSession, sketch))
    )
    output_schema = (
        f"{prefixes.schema.toDDL()}, maybe_shared boolean, branches_off boolean"
    )
    return map_batches(prefixes, flag_batches, output_schema)


def _flag_prefixes_by_join(prefixes: DataFrame, counters_per_turn: float) -> DataFrame:
    """Derive the ``_flag_prefix_batch`` flags from each conversation's first known singleton prefix."""
    keyed_digests = prefixes.selectExpr("node", "conv_key", "bigint(depth) AS depth")
    singletons = find_singletons(
        keyed_digests, get_materialized_count(prefixes), counters_per_turn
    )
    tail_depths = write_step(
        singletons.groupBy("conv_key").agg(F.min("depth").alias("tail_depth"))
    )
    return skew_safe_join(prefixes, tail_depths, "conv_key", "left").selectExpr(
        *prefixes.columns,
        "tail_depth IS NULL OR depth < tail_depth AS maybe_shared",
        "depth <=> tail_depth AND depth > 1 AS branches_off",
    )


def _flag_prefix_batch(sketch: Broadcast, prefixes: pa.RecordBatch) -> pa.RecordBatch:
    """Flag potentially shared prefixes, and singletons with a potentially shared non-root parent.

    A prefix is also a singleton if its parent is one.
    """
    node_maybe_shared, parent_maybe_shared = (
        sketch.value.estimates(prefixes[name]) > 1 for name in ("node", "parent")
    )
    is_first = prefixes["depth"].to_numpy() == 1
    return with_columns(
        prefixes,
        maybe_shared=node_maybe_shared & (parent_maybe_shared | is_first),
        branches_off=~node_maybe_shared & parent_maybe_shared & ~is_first,
    )


def _build_singleton_nodes(prefixes: DataFrame) -> DataFrame:
    """Convert singleton prefixes to nodes row by row, without aggregation."""
    metric_values = [F.lit(1), ~F.col("is_last"), F.lit(1), F.lit(0)]
    metrics = {
        name: value.cast("bigint")
        for name, value in zip(_METRIC_COLUMNS, metric_values)
    }
    return prefixes.withColumns(metrics).select(*_NODE_COLUMNS)


def _build_grouped_nodes(prefixes: DataFrame, branches: DataFrame) -> DataFrame:
    """Group prefixes into nodes and compute subtree totals, including the singleton ``branches``.

    Each node's contribution is attributed to its lowest conv_key, whose prefixes include the node's
    ancestors. A subtree total is therefore the sum of the contributions attributed to the subtree
    root's conversations at that depth or deeper.
    """
    groups = write_step(
        prefixes.groupBy("node", "parent", "depth", "chars").agg(
            F.min("conv_key").alias("conv_key"),
            F.count("*").alias("n_convs"),
            F.bool_and("is_last").alias("is_leaf"),
        )
    )
    key_cols = ["conv_key", "depth"]
    contributions = groups.selectExpr(
        *key_cols, "bigint(is_leaf) AS leaf", "(n_convs - 1) * chars AS saved"
    )
    contributions = contributions.union(branches.selectExpr(*key_cols, "1L", "0L"))
    members = prefixes.selectExpr(*key_cols, "0L AS leaf", "0L AS saved", "node")
    running_totals = add_running_totals(
        members.unionByName(contributions, allowMissingColumns=True),
        ["conv_key"],
        [F.desc("depth"), F.asc_nulls_first("node")],
        {"leaves_below": F.col("leaf"), "saved_tokens": F.col("saved")},
    )
    # Cap at one leaf: a sketch false positive in a tail makes a conversation branch off twice.
    member_totals = running_totals.where("node IS NOT NULL").selectExpr(
        "node", "0L AS n_children", "least(leaves_below, 1) AS n_leaves", "saved_tokens"
    )
    child_counts = [
        df.selectExpr("parent", "1L", "0L", "0L") for df in (groups, branches)
    ]
    sum_exprs = [F.sum(name).alias(name) for name in _METRIC_COLUMNS[1:]]
    totals = (
        member_totals.union(child_counts[0])
        .union(child_counts[1])
        .groupBy("node")
        .agg(*sum_exprs)
    )
    return groups.join(totals, "node").select(*_NODE_COLUMNS)


def _find_empty_conversations(
    conversations: DataFrame | None, prefixes: DataFrame
) -> DataFrame:
    non_empty_keys = prefixes.where("depth = 1").select("conv_key")
    if conversations is None:
        return non_empty_keys.limit(0)
    return (
        conversations.select(_to_conv_key("conv_id"))
        .distinct()
        .join(non_empty_keys, "conv_key", "anti")
    )


def _build_root_node(nodes: DataFrame, empty_convs: DataFrame) -> DataFrame:
    children = nodes.where("depth = 1").withColumn("n_children", F.lit(1))
    empty_conv_metrics = empty_convs.withColumns(
        {name: F.lit(int(name == "n_convs")) for name in _METRIC_COLUMNS}
    )
    totals = union_all(
        [children.select(*empty_conv_metrics.columns), empty_conv_metrics]
    ).agg(
        F.min("conv_key").alias("conv_key"),
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS),
    )
    root_cols = {
        "node": F.lit(_ROOT_DIGEST),
        "parent": F.lit(None).cast("binary"),
        "depth": F.lit(0).cast("bigint"),
        "n_leaves": F.greatest("n_leaves", F.lit(1)),
    }
    return totals.where("n_convs > 0").withColumns(root_cols).select(*_NODE_COLUMNS)


def _hash_runs(batches: Batches) -> Batches:
    def hash_node_runs(node: bytes, runs: Iterator[tuple]) -> dict:
        digest = sha256(next(runs)[1].encode())
        for _, ids in runs:
            digest.update(f",{ids}".encode())
        return {"node": node, "ends_sha256": digest.hexdigest()}

    rows = (
        hash_node_runs(node, runs)
        for node, runs in groupby(iter_rows(batches), itemgetter(0))
    )
    while chunk := list(islice(rows, _IDS_PER_RUN)):
        yield pa.RecordBatch.from_pylist(chunk)


def _combine_lanes(lanes: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(":", *lanes)))


def _to_conv_key(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("bigint"), F.lit(NULL_ID_KEY)).alias(
        "conv_key"
    )


def _to_conv_id(key: Column) -> Column:
    return F.when(key != NULL_ID_KEY, key)


def _format_conv_id(conv_id: Column) -> Column:
    return F.coalesce(conv_id.cast("string"), F.lit("null"))
