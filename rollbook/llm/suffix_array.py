"""A distributed sparse suffix array that covers every sufficiently long repeated substring.

1. Select an anchor for each byte window, such that identical windows select the same one. Keep only
   the suffixes at anchors, each limited to its context: the windows that selected the anchor.
2. Drop suffixes whose seed (leading bytes) is unique in the corpus, as they cannot be in a repeat.
3. Deduplicate contexts by 128-bit hash, so that all copies share one entry. Only the first copy's
   bytes are fetched, so each additional copy costs just a few integers.
4. Bucket the entries by seed and sort each bucket by suffix bytes. Identical windows always land in
   the same bucket. Hot buckets are split using longer seeds.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.anchors import compute_anchor_contexts, seed_hashes
from rollbook.llm.arrays import concat_aranges, rebatch_by_key, with_columns
from rollbook.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    aggregate_mark_bitmaps,
    map_batches,
    map_blocks,
    decode_mark_bitmaps,
    write_step,
)
from rollbook.llm.texts import TextBuffer
from rollbook.operators import union_all
from rollbook.operators.skew import (
    find_hot_groups,
    skew_safe_join,
    split_hot_groups,
    repartition_across_tasks,
)
from rollbook.sources.scratch import discard

ENTRY_KEY = ["bucket", "entry"]

# Start position of a context. It is ``size`` bytes long, with ``lead`` bytes before its anchor.
_POSITION_COLUMNS = [*KEY_COLUMNS, "start"]

# Maximum windows per context after the first and second split of a hot bucket.
_SPLIT_WINDOWS = (8, 1)


class SuffixArray:
    """Suffix array for repeats of at least ``window`` bytes in the output of ``materialize_texts``.

    The texts are not shuffled. Each bucket has at most ``max_bucket_size`` entries.
    """

    def __init__(self, texts: DataFrame, window: int, max_bucket_size: int) -> None:
        shared_contexts = write_step(_find_shared_contexts(texts, window))
        self._contexts = shared_contexts.withColumn("has_copies", F.lit(False))
        self._firsts = write_step(_deduplicate_entries(self._contexts, "size", "lead"))
        pending = write_step(_add_context_bytes(self._firsts, texts))
        finalized = []
        self._entry_tables = [self._firsts, pending]
        self._place_tables = [shared_contexts]
        for max_windows in _SPLIT_WINDOWS:
            entries = pending.select(*ENTRY_KEY).distinct() if finalized else pending
            hot_buckets = find_hot_groups(entries, ["bucket"], max_bucket_size)
            if hot_buckets is None:
                break
            cold_entries, pending = split_hot_groups(pending, ["bucket"], hot_buckets)
            finalized.append(cold_entries)
            pending = write_step(_split_contexts(pending, window, max_windows))
            self._place_tables.append(pending)
        # Unsplit contexts are already distinct, but splitting them can produce duplicate parts.
        self._whole, *self._parts = *finalized, pending

    def scan(
        self, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``batch_fn`` to the sorted entries in batches of complete buckets.

        Each entry has ``ENTRY_KEY``, its first copy's key and start, has_copies, lead and context.
        """
        levels = [
            self._whole,
            *(_deduplicate_entries(parts, "lead", "context") for parts in self._parts),
        ]
        columns = [*ENTRY_KEY, *_POSITION_COLUMNS, "has_copies", "lead", "context"]
        entries = repartition_across_tasks(
            union_all(level.select(columns) for level in levels), "bucket"
        )
        suffix = F.expr("substring(context, lead + 1)")
        sorted_entries = entries.sortWithinPartitions("bucket", suffix, "entry")
        return map_batches(
            sorted_entries,
            lambda batches: map(batch_fn, rebatch_by_key(batches, "bucket")),
            schema,
        )

    def later_copies(self) -> DataFrame:
        """Return the document key, start and end of every copy of an entry except the first."""
        levels = [
            (self._contexts, self._firsts),
            *((parts, _deduplicate_entries(parts)) for parts in self._parts),
        ]
        return union_all(
            skew_safe_join(copies, first_copies, _POSITION_COLUMNS, "anti").selectExpr(
                *_POSITION_COLUMNS, "start + size AS end"
            )
            for copies, first_copies in levels
        )

    def places(self) -> DataFrame:
        """Return ``ENTRY_KEY``, document key and start for every copy, including split entries."""
        copies = self._contexts.select(*ENTRY_KEY, *_POSITION_COLUMNS)
        if not self._parts:
            return copies
        parts = union_all(self._parts).selectExpr(
            *ENTRY_KEY, "origin.seed", "origin.content", "start - origin.start AS shift"
        )
        part_copies = skew_safe_join(
            copies.toDF("seed", "content", *_POSITION_COLUMNS),
            parts,
            ["seed", "content"],
        )
        return copies.union(
            part_copies.selectExpr(*ENTRY_KEY, *KEY_COLUMNS, "start + shift AS start")
        )

    def discard_entries(self) -> None:
        """Delete the scratch tables that ``places`` does not need."""
        discard(*self._entry_tables)

    def discard(self) -> None:
        """Delete all of the suffix array's scratch tables."""
        discard(*self._entry_tables, *self._place_tables)


def _find_shared_contexts(texts: DataFrame, window: int) -> DataFrame:
    """Return position, size, lead and ``ENTRY_KEY`` of contexts whose seed occurs more than once.

    Only unique seeds are joined back to their documents, so a seed is never a join key.
    """
    seeds = map_blocks(
        texts, partial(_extract_seeds, window), f"{KEY_SCHEMA}, place int, seed bigint"
    )
    seed_counts = seeds.groupBy("seed").agg(
        F.count("*").alias("n"),
        *(F.min(name).alias(name) for name in [*KEY_COLUMNS, "place"]),
    )
    unique_seed_bitmaps = write_step(aggregate_mark_bitmaps(seed_counts.where("n = 1")))
    return map_blocks(
        texts.join(unique_seed_bitmaps, KEY_COLUMNS, "left"),
        partial(_extract_shared_contexts, window),
        f"{KEY_SCHEMA}, start int, size int, lead int, bucket bigint, entry bigint",
    )


def _deduplicate_entries(df: DataFrame, *columns: str) -> DataFrame:
    """Keep the first occurrence of each entry. ``columns`` must be constant within an entry."""
    entries = df.groupBy(*ENTRY_KEY, *columns).agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first"),
        F.expr("max(has_copies) OR count(*) > 1 AS has_copies"),
    )
    return entries.select("*", "first.*").drop("first")


def _add_context_bytes(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``context`` bytes and an ``origin`` struct for joining split parts to its copies."""
    entry_list = F.collect_list(
        F.struct("start", "size", "lead", *ENTRY_KEY, "has_copies")
    ).alias("wanted")
    binary_texts = texts.withColumn("text", F.col("text").cast("binary"))
    contexts_expr = "transform(wanted, own -> struct(own, substring(text, own.start + 1, own.size)))"
    joined = binary_texts.join(
        entries.groupBy(*KEY_COLUMNS).agg(entry_list), KEY_COLUMNS
    )
    return joined.selectExpr(
        *KEY_COLUMNS, f"inline({contexts_expr}) AS (own, context)"
    ).selectExpr(
        *KEY_COLUMNS,
        "own.*",
        "context",
        "struct(own.bucket AS seed, own.entry AS content, own.start AS start) AS origin",
    )


def _split_contexts(contexts: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Split contexts into parts, bucketed by the bytes common to all windows in a part.

    Part p contains the windows that start ``p * max_windows`` to ``(p + 1) * max_windows - 1``
    bytes before the anchor, so identical windows fall into the same part. If ``max_windows`` is 1,
    each bucket has a single entry.
    """
    min_lead_expr = f"lead - size + {window}"
    parts = contexts.selectExpr(
        "*",
        f"explode(sequence(({min_lead_expr}) DIV {max_windows}, lead DIV {max_windows})) AS part",
    ).selectExpr(
        "*",
        f"int(greatest(lead - (part + 1) * {max_windows} + 1, 0)) AS first_window",
        f"int(least(lead - part * {max_windows}, size - {window})) AS last_window",
    )
    seed_expr = f"substring(context, int(lead - part * {max_windows} + 1), {window - max_windows + 1})"
    return parts.selectExpr(
        *KEY_COLUMNS,
        "has_copies",
        "origin",
        "start + first_window AS start",
        "lead - first_window AS lead",
        f"xxhash64(bucket, part, {seed_expr}) AS bucket",
        f"substring(context, first_window + 1, last_window - first_window + {window}) AS context",
    ).withColumns({"entry": F.xxhash64("lead", "context"), "size": F.length("context")})


def _extract_seeds(window: int, block: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer(block["text"])
    contexts = compute_anchor_contexts(texts, window)
    return with_columns(
        block.select(KEY_COLUMNS).take(texts.owners(contexts.starts)),
        place=concat_aranges(np.diff(texts.bounds(contexts.starts))).astype(np.int32),
        seed=seed_hashes(texts, contexts.anchors, window),
    )


def _extract_shared_contexts(window: int, block: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer(block["text"])
    contexts = compute_anchor_contexts(texts, window)
    is_shared = ~decode_mark_bitmaps(block["marks"], texts.bounds(contexts.starts))
    starts, ends, anchors = (column[is_shared] for column in contexts)
    text_indices = texts.owners(starts)
    return with_columns(
        block.select(KEY_COLUMNS).take(text_indices),
        start=(starts - texts.starts[text_indices]).astype(np.int32),
        size=(ends - starts).astype(np.int32),
        lead=(anchors - starts).astype(np.int32),
        bucket=seed_hashes(texts, anchors, window),
        entry=texts.hashes(starts, ends).view(np.int64),
    )
