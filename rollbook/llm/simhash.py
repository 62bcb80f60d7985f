"""Near-duplicate document grouping by Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rollbook.llm.arrays import Batches, group_bounds, rebatch_by_key, with_columns
from rollbook.llm.bit_slices import to_bits, find_pairs_within_radius, from_bits
from rollbook.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    doc_id_from_key,
    select_keyed_rows,
    select_keyed_texts,
    map_batches,
    map_blocks,
    read_table,
    exclude_documents,
    write_step,
)
from rollbook.operators.components import connected_components
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import get_materialized_count

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
TILE_SIZE = 16_384

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``radius`` bits.

    A fingerprint bit is set if it is set in more than half of the text's XXH64 shingle hashes.
    Words are split on ASCII whitespace and only A to Z are lowercased. A text with too few words
    forms a single shingle. Null, empty and blank texts have fingerprint 0 and are linked as usual.
    ``tile_size`` limits how many fingerprints are compared at once and does not affect the result.

    Returns doc_id, fingerprint and component_id (the group's lowest id) for every input row,
    including duplicates. component_id is null only if all ids in the group are null. Other columns
    are ignored, and empty input produces empty output.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, radius, tile_size)
    return grouped.selectExpr("doc_id", "fingerprint", "first.doc_id AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept. If that document has several rows, the lowest hash
    breaks the tie. Only those rows are aggregated; the rest are filtered by an anti join against
    the keys to drop.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, radius, TILE_SIZE)
    is_canonical = F.expr(
        "doc_key = first.doc_key AND text_hash = first.text_hash AS stays"
    )
    duplicate_keys = write_step(
        grouped.groupBy(*KEY_COLUMNS, is_canonical)
        .count()
        .where("NOT stays OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    tied_keys = write_step(duplicate_keys.where("stays"))
    if not get_materialized_count(tied_keys):
        return unique_docs
    tied_groups = skew_safe_join(
        select_keyed_rows(docs), tied_keys, KEY_COLUMNS, "semi"
    ).groupBy(*KEY_COLUMNS)
    deduped = tied_groups.agg(F.expr("min_by(row, xxhash64(to_json(row))) AS row"))
    return unique_docs.union(deduped.select("row.*"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def build_fingerprint_edges(
    df: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``src``, ``dst`` edges that connect all ``fingerprint`` values within the radius.

    Fingerprints within the radius match in at least one of ``radius + 1`` bands of bits, so only
    those sharing a bucket are compared. Buckets larger than ``tile_size`` are split into tiles, and
    each pair of tiles is compared in its own cell. A cell emits at most one edge per fingerprint
    rather than every matching pair.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be 0 to 63 bits")
    band_masks = from_bits(
        np.arange(64) % (radius + 1) == np.arange(radius + 1)[:, None]
    )
    bucket_cols = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in band_masks.view(np.int64).tolist()
    ]
    fingerprints = df.select("fingerprint").distinct()
    bucketed = fingerprints.withColumn("bucket", F.explode(F.array(*bucket_cols)))
    bucket_sizes = bucketed.groupBy("bucket").count().where("count > 1")
    tiled = skew_safe_join(bucketed, bucket_sizes, "bucket").selectExpr(
        "fingerprint",
        "bucket",
        f"ceil(count / {tile_size}) AS tiles",
        "pmod(xxhash64(fingerprint), tiles) AS own",
    )
    tile_pairs = tiled.selectExpr("*", "explode(sequence(0, tiles - 1)) AS other")
    cells = tile_pairs.where("other <> own OR tiles = 1").selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS cell",
        "fingerprint",
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return map_batches(
        sorted_cells,
        partial(_link_fingerprints_in_cells, radius),
        "src bigint, dst bigint",
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, and its group's canonical document ``first``."""
    fingerprint_fn = partial(_fingerprint_block, shingle_words)
    fingerprints = write_step(
        map_blocks(
            select_keyed_texts(docs),
            fingerprint_fn,
            f"{KEY_SCHEMA}, fingerprint bigint",
        )
    )
    edges = write_step(build_fingerprint_edges(fingerprints, radius, tile_size))
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = write_step(
        skew_safe_join(fingerprints, components, "fingerprint", "left").withColumns(
            {
                "component": F.coalesce("component", "fingerprint"),
                "doc_id": doc_id_from_key(),
            }
        )
    )
    canonical_docs = labelled.groupBy("component").agg(
        F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first")
    )
    return skew_safe_join(labelled, canonical_docs, "component")


def _fingerprint_block(shingle_words: int, block: pa.RecordBatch) -> pa.RecordBatch:
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    simhash_bits = np.array(
        [_compute_simhash_bits(text, shingle_words) for text in texts]
    )
    return with_columns(
        block.select(KEY_COLUMNS), fingerprint=from_bits(simhash_bits).view(np.int64)
    )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += to_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)


def _link_fingerprints_in_cells(radius: int, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy()
        bounds = group_bounds(batch["cell"].to_numpy())
        cell_ends = np.repeat(bounds[1:], np.diff(bounds))
        roots = np.arange(len(fingerprints))
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), cell_ends, radius
        ):
            roots = _union_pairs(roots, left, right)
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"src": fingerprints[has_edge], "dst": fingerprints[roots[has_edge]]}
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with vectorized union-find and return every element's root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
