"""Find and deduplicate exact substrings using the LCP intervals of a distributed suffix array."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import group_bounds, with_columns
from rollbook.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    doc_id_from_key,
    select_keyed_texts,
    map_blocks,
    read_table,
    write_step,
    materialize_texts,
)
from rollbook.llm.cutting import REMOVAL_SCHEMA, remove_byte_ranges
from rollbook.llm.interval_tree import (
    Suffix,
    check_left_right_diversity,
    scan_repeats,
    scan_window_repeats,
)
from rollbook.llm.layout_hashes import LAYOUT, layout_of, united_layout
from rollbook.llm.repeat_extension import maximal_groups
from rollbook.llm.suffix_array import ENTRY_KEY, SuffixArray
from rollbook.llm.texts import TextBuffer
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import compressed_scratch, discard, get_materialized_count

MIN_LENGTH = 100
SUFFIXES_PER_BUCKET = 2048

# A piece of a repeat is keyed by its first occurrence: document key hash, start offset and length.
_PIECE_COLUMNS = ["owner", "low", "length"]
_DIVERSITY_COLUMNS = ["left_diverse", "right_diverse"]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Remove all but the first occurrence of every repeat of at least ``min_length`` bytes.

    A byte is removed if it is in a substring of that length that also starts earlier, either in a
    lower ``doc_id`` or in the same text, overlaps included. Repeats never span documents.
    ``bucket_suffixes`` bounds the memory use of one scan and does not affect the result.

    Returns doc_id, n_bytes, n_removed, the removed ``spans`` and ``kept``, which is binary because
    a removal can split a multi-byte character. Nothing is removed from null, empty or short texts.
    Rows with the same id and text count as one document and get the same result. Null ids sort
    last, and different texts with the same id are ordered by hash. Other columns are ignored.
    Empty input gives empty output.
    """
    texts = materialize_texts(docs)
    suffix_array = SuffixArray(texts, min_length, bucket_suffixes)
    scanned = suffix_array.scan(
        partial(_find_duplicate_ranges, min_length), f"{KEY_SCHEMA}, start int, end int"
    )
    ranges = write_step(scanned).unionByName(suffix_array.later_copies())
    # Ranges starting in the same min_length-byte bin always overlap, so any task can merge them.
    merged = ranges.groupBy(*KEY_COLUMNS, F.expr(f"start DIV {min_length}")).agg(
        F.expr("named_struct('start', min(start), 'end', max(end)) AS range")
    )
    ranges_by_doc = write_step(
        merged.groupBy(*KEY_COLUMNS).agg(F.collect_list("range").alias("ranges"))
    )
    suffix_array.discard()
    has_duplicate_rows = get_materialized_count(texts) < docs.count()
    if has_duplicate_rows:
        with_ranges = skew_safe_join(
            select_keyed_texts(docs), ranges_by_doc, KEY_COLUMNS, "left"
        )
    else:
        with_ranges = texts.join(ranges_by_doc, KEY_COLUMNS, "left")
    deduplicated = map_blocks(
        with_ranges, _remove_block_ranges, f"{KEY_SCHEMA}, {REMOVAL_SCHEMA}"
    )
    return deduplicated.select(
        doc_id_from_key(), "n_bytes", "n_removed", "spans", "kept"
    )


@compressed_scratch()
def repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """List the maximal repeat containing each repeated substring of ``min_length`` bytes.

    The maximal repeat has the same occurrences as the substring, extended in both directions while
    they all match. A passage that also occurs elsewhere is therefore listed alongside the longer
    repeat containing it. Overlaps of listed repeats that have no such substring of their own are
    omitted, because a run of a single character would otherwise produce quadratic output.

    Returns one row per occurrence: repeat_id, length, n_occurrences, doc_id, start (in bytes) and
    is_first. ``bucket_suffixes`` and edge cases are handled as in ``remove_repeats``.
    """
    texts = materialize_texts(docs)
    suffix_array = SuffixArray(texts, min_length, bucket_suffixes)
    scanned = suffix_array.scan(
        partial(_list_piece_memberships, min_length),
        f"{KEY_SCHEMA}, low int, length int, left_diverse boolean, right_diverse boolean, "
        "bucket bigint, entry bigint, offset int",
    )
    memberships = write_step(
        scanned.withColumn("owner", F.xxhash64(*KEY_COLUMNS)).drop(*KEY_COLUMNS)
    )
    suffix_array.discard_entries()
    positions = suffix_array.places()
    parts = write_step(_merge_overlapping_pieces(memberships, positions))
    piece_entries = memberships.select(
        F.xxhash64(*_PIECE_COLUMNS).alias("part"), *ENTRY_KEY, "offset"
    )
    occurrences = write_step(
        skew_safe_join(
            positions, skew_safe_join(piece_entries, parts, "part"), ENTRY_KEY
        ).selectExpr(
            "part",
            "length",
            *_DIVERSITY_COLUMNS,
            *KEY_COLUMNS,
            "start + offset AS start",
        )
    )
    suffix_array.discard()
    discard(memberships)
    groups = maximal_groups(parts, occurrences, texts)
    discard(texts)
    return groups


def maximal_repeat_groups(spark: SparkSession, folder: str) -> DataFrame:
    """List every occurrence of the documents' maximal repeats of 100 bytes or more."""
    return repeat_groups(read_table(spark, folder, "documents"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 100 bytes or more and return per-document counts and an output checksum."""
    return remove_repeats(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _merge_overlapping_pieces(
    memberships: DataFrame, positions: DataFrame
) -> DataFrame:
    """Merge the overlapping pieces, one per anchor, that the scans emit for a long repeat.

    Two pieces belong together if their occurrences have the same layout relative to the first one.
    Layouts are compared by hashing entry positions, which avoids exploding a piece into one row per
    copy. Each resulting ``part`` is keyed by its leftmost piece.
    """
    entry_layouts = positions.groupBy(*ENTRY_KEY).agg(*layout_of("start"))
    # An entry is in at most one piece per window, so there are no hot keys and the entries can keep
    # their partitioning.
    pieces = (
        memberships.join(entry_layouts, ENTRY_KEY)
        .groupBy(*_PIECE_COLUMNS, *_DIVERSITY_COLUMNS)
        .agg(*united_layout(F.expr("offset - low")))
        .withColumn("high", F.expr("low + length"))
    )
    # Each window partition is bounded by the length of a single text.
    window_spec = Window.partitionBy("owner", *LAYOUT).orderBy("low", "high")
    prev_max_end = F.max("high").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = pieces.withColumn("opens", F.col("low") > prev_max_end)
    chains = with_gap_flags.withColumn("chain", F.count_if("opens").over(window_spec))
    merged = chains.groupBy("owner", *LAYOUT, "chain").agg(
        F.min_by(F.xxhash64(*_PIECE_COLUMNS), "low").alias("part"),
        F.min("low").alias("low"),
        F.expr("max(high) - min(low) AS length"),
        *(F.some(name).alias(name) for name in _DIVERSITY_COLUMNS),
    )
    return merged.selectExpr(
        "part", *_PIECE_COLUMNS, *_DIVERSITY_COLUMNS, "n_places AS n_occurrences"
    )


def _iter_buckets(entries: pa.RecordBatch) -> Iterator[tuple[int, list[Suffix]]]:
    """Yield the starting row index and the suffixes of each bucket that may contain a repeat."""
    rows = zip(
        *(entries[name].to_pylist() for name in ("context", "lead", "has_copies"))
    )
    suffixes = [
        Suffix(text[lead:], text[:lead][::-1], 1 + has_copies)
        for text, lead, has_copies in rows
    ]
    for start, end in pairwise(group_bounds(entries["bucket"].to_numpy()).tolist()):
        if end - start > 1 or suffixes[start].copies > 1:
            yield start, suffixes[start:end]


def _ranks(entries: pa.RecordBatch) -> list[int]:
    """Rank the entries by the corpus position of their first copy."""
    return np.argsort(
        np.lexsort([entries[name] for name in ("start", *reversed(KEY_COLUMNS))])
    ).tolist()


def _find_duplicate_ranges(window: int, entries: pa.RecordBatch) -> pa.RecordBatch:
    """Return the byte range of each entry's first copy that duplicates earlier text, if any.

    All of an entry's repeats contain its anchor, so those that also occur earlier form one range.
    """
    ranks = _ranks(entries)
    left_extents = [0] * len(ranks)
    right_extents = [0] * len(ranks)
    for bucket_start, suffixes in _iter_buckets(entries):
        for before, after, members in scan_repeats(suffixes, window):
            rows = [bucket_start + member for member in members]
            rows.remove(min(rows, key=ranks.__getitem__))
            for row in rows:
                left_extents[row] = max(left_extents[row], before)
                right_extents[row] = max(right_extents[row], after)
    anchors = entries["start"].to_numpy() + entries["lead"].to_numpy()
    start = anchors - np.array(left_extents, np.int32)
    end = anchors + np.array(right_extents, np.int32)
    return with_columns(entries.select(KEY_COLUMNS), start=start, end=end).filter(
        end > start
    )


def _list_piece_memberships(window: int, entries: pa.RecordBatch) -> pa.RecordBatch:
    """Pair each piece's first occurrence with every entry containing it and its ``offset`` there."""
    ranks = _ranks(entries)
    pieces = []
    member_rows = []
    for bucket_start, suffixes in _iter_buckets(entries):
        for repeat in scan_window_repeats(suffixes, window):
            rows = [bucket_start + member_idx for member_idx in repeat.members]
            first_idx = min(rows, key=ranks.__getitem__)
            diversity = check_left_right_diversity(suffixes, repeat)
            pieces.append(
                (len(rows), first_idx, repeat.before, repeat.after, *diversity)
            )
            member_rows += rows
    sizes, *columns = np.array(pieces, np.int32).reshape(-1, 6).T
    first_idx, before, after, left_diverse, right_diverse = (
        np.repeat(column, sizes) for column in columns
    )
    member_idx = np.array(member_rows, np.int32)
    leads = entries["lead"].to_numpy()
    return with_columns(
        entries.select(KEY_COLUMNS).take(first_idx),
        low=(entries["start"].to_numpy() + leads)[first_idx] - before,
        length=before + after,
        left_diverse=left_diverse > 0,
        right_diverse=right_diverse > 0,
        **{name: entries[name].take(member_idx) for name in ENTRY_KEY},
        offset=leads[member_idx] - before,
    )


def _remove_block_ranges(block: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer(block["text"])
    ranges = block["ranges"]
    text_offsets = texts.starts[ranges.value_parent_indices().to_numpy()]
    starts, ends = (
        text_offsets + column.to_numpy() for column in ranges.flatten().flatten()
    )
    return with_columns(
        block.select(KEY_COLUMNS), **remove_byte_ranges(texts, starts, ends)
    )
