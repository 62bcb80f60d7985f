"""Benchmark decontamination: find documents containing exact or lightly edited benchmark items.

1. Executors fingerprint each item's windows and write an index of their Hamming blocking keys.
2. A single scan fingerprints the corpus. Keys that pass a Bloom filter are joined with the index,
   and fingerprints within the Hamming radius produce candidate (document, item) pairs.
3. Edits can break every window of a match, so the index and scan also cover each item's signature
   (highest-weight) shingles. Every match contains a known fraction of these, and reaching that
   fraction also produces a candidate pair.
4. Candidate pairs are verified by comparing the text with the item's weighted shingles.

The benchmark stays distributed, so it can be any size. Only the Bloom filter is broadcast.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    Batches,
    mix64,
    concat_aranges,
    window_hashes,
    with_columns,
)
from rollbook.llm.bloom_filter import MAX_FILTER_BYTES, BloomFilter
from rollbook.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    key_columns,
    select_keyed_texts,
    map_batches,
    map_blocks,
    read_table,
    share,
    sanitize_text,
    exclude_documents,
    write_step,
)
from rollbook.llm.texts import blocks, hash_terms
from rollbook.llm.window_index import (
    ROUNDING_TOLERANCE,
    MatchRule,
    WordHashes,
    compute_blocking_keys,
    iter_item_segments,
    select_signature_shingles,
    weighted_containment,
    window_size,
)
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import get_materialized_count, materialize_with_metrics

_WINDOW_COLUMNS = ["wording", "span", "opening", "fingerprint", "key"]


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: MatchRule = MatchRule(),
    filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the document key, item_id and similarity for each benchmark item found in a document.

    Matching ignores case and punctuation. In scripts without spaces, each character is a word.
    Similarity is the weighted fraction of the item's distinct shingles that occur in the document.
    A shingle shared by n distinct item texts has weight 1/n, which downweights boilerplate. An item
    shorter than a shingle is treated as a single shingle and must match in full. Items with no
    words, including null and empty ones, match nothing. Duplicate items count once.

    Every pair that reaches ``min_similarity`` is found, however the item was edited or scattered.
    ``filter_bytes`` caps the size of the broadcast Bloom filter and does not affect the result.
    """
    hashed_df = map_blocks(
        benchmark_df.select(F.col("item_id").cast("bigint"), sanitize_text()),
        partial(_hash_items, rule.shingle_words),
        "item_id bigint, words array<bigint>, shingles array<bigint>",
    )
    nonempty_df = write_step(
        hashed_df.where("size(words) > 0").withColumn("wording", F.xxhash64("words"))
    )
    items_df = write_step(_weight_item_shingles(nonempty_df, rule))
    texts_df = select_keyed_texts(docs_df)
    candidates_df = write_step(
        _find_candidate_pairs(texts_df, items_df, rule, filter_bytes)
    )
    item_ids_df = nonempty_df.select("wording", "item_id").distinct()
    matches_df = skew_safe_join(
        _verify_candidate_pairs(texts_df, items_df, candidates_df, rule),
        item_ids_df,
        "wording",
    )
    return write_step(matches_df.select(*KEY_COLUMNS, "item_id", "similarity"))


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return doc_id, contaminated, the sorted item_ids and the maximum similarity (0 if no match).

    The output has one row per input row, regardless of its id, so empty input gives empty output.
    Null and empty texts are never flagged, and an empty benchmark flags nothing. A matching item
    with a null id flags the document but is omitted from item_ids. Other columns are ignored.
    """
    matches_by_doc = find_benchmark_matches(docs_df, benchmark_df, rule).groupBy(
        *KEY_COLUMNS
    )
    summary_df = matches_by_doc.agg(
        F.collect_set("item_id").alias("ids"), F.max("similarity").alias("best")
    )
    return skew_safe_join(
        docs_df.select("doc_id", *key_columns()), summary_df, KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "sort_array(coalesce(ids, array())) AS item_ids",
        "coalesce(best, 0) AS similarity",
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the documents matched by ``find_benchmark_matches``, preserving all columns."""
    return exclude_documents(
        docs_df, find_benchmark_matches(docs_df, benchmark_df, rule)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus tables and report which benchmark items each document contains."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs_df, benchmark_df)


def _weight_item_shingles(items_df: DataFrame, rule: MatchRule) -> DataFrame:
    """Deduplicate items by ``wording`` and return their words, shingles, weights and shingle width."""
    deduped_df = items_df.dropDuplicates(["wording"])
    shingles_df = items_df.select(
        "wording", F.explode("shingles").alias("shingle")
    ).distinct()
    shingles_by_item = skew_safe_join(
        shingles_df, shingles_df.groupBy("shingle").count(), "shingle"
    ).groupBy("wording")
    weights_df = shingles_by_item.agg(
        F.expr("sort_array(collect_list(struct(shingle, 1 / count AS weight))) own")
    )
    return deduped_df.join(weights_df, "wording").selectExpr(
        "wording",
        "words",
        "own.shingle AS shingles",
        "own.weight AS weights",
        f"least(size(words), {rule.shingle_words}) AS width",
    )


def _find_candidate_pairs(
    texts_df: DataFrame, items_df: DataFrame, rule: MatchRule, max_bytes: int
) -> DataFrame:
    """Return (document key, wording) pairs with a similar window or enough signature shingles."""
    schema = ", ".join(f"{name} bigint" for name in _WINDOW_COLUMNS)
    windows_df = map_batches(items_df, partial(_index_item_windows, rule), schema)
    # Single-shingle items must match in full, so the window index always finds them.
    signatures_df = map_batches(
        items_df.where("size(words) > width").select("wording", "shingles", "weights"),
        partial(_index_signature_shingles, rule),
        "wording bigint, key bigint, evidence double",
    )
    entries_df = windows_df.withColumn("evidence", F.lit(1.0)).unionByName(
        signatures_df.selectExpr(
            "*", "NULL AS span", "key AS opening", "0L AS fingerprint"
        )
    )
    # Each span is at least 1.5x the previous one, so at most a few dozen are collected.
    index_df, metrics = materialize_with_metrics(
        entries_df, spans=F.collect_set("span")
    )
    keys_df = index_df.select(F.explode(F.array("key", "opening")))
    broadcast_filter = share(
        texts_df.sparkSession,
        BloomFilter(keys_df, get_materialized_count(index_df), max_bytes),
    )
    emit_keys = partial(
        _emit_candidate_keys, rule, sorted(metrics["spans"] or []), broadcast_filter
    )
    hits_df = map_batches(
        texts_df, emit_keys, f"{KEY_SCHEMA}, found bigint, key bigint"
    )
    within_radius_df = skew_safe_join(hits_df, index_df, "key").where(
        f"bit_count(found ^ fingerprint) <= {rule.radius}"
    )
    pairs_df = within_radius_df.groupBy(*KEY_COLUMNS, "wording").agg(
        F.sum("evidence").alias("evidence")
    )
    return pairs_df.where("evidence >= 1").drop("evidence")


def _verify_candidate_pairs(
    texts_df: DataFrame, items_df: DataFrame, pairs_df: DataFrame, rule: MatchRule
) -> DataFrame:
    """Return the candidate pairs that reach ``min_similarity``.

    Each text is sorted ahead of its candidate items, so it is sent once instead of once per pair.
    """
    candidate_texts_df = skew_safe_join(
        texts_df, pairs_df.select(*KEY_COLUMNS).distinct(), KEY_COLUMNS, "semi"
    ).dropDuplicates(KEY_COLUMNS)
    candidate_items_df = skew_safe_join(
        pairs_df, items_df.drop("words"), "wording"
    ).withColumn("text", F.lit(""))
    combined_df = candidate_texts_df.unionByName(
        candidate_items_df, allowMissingColumns=True
    ).repartition(*KEY_COLUMNS)
    sorted_df = combined_df.sortWithinPartitions(
        *KEY_COLUMNS, F.asc_nulls_first("wording")
    )
    scored_df = map_batches(
        sorted_df,
        _compute_similarities,
        f"{KEY_SCHEMA}, wording bigint, similarity double",
    )
    return scored_df.where(
        F.col("similarity") >= rule.min_similarity - ROUNDING_TOLERANCE
    )


def _shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    return window_hashes(words, width).view(np.int64)


def _sorted_shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    return np.sort(_shingle_hashes(words, width))


def _hash_items(shingle_words: int, block: pa.RecordBatch) -> pa.RecordBatch:
    hashes, bounds = hash_terms(block["text"])
    words_by_item = [hashes[start:end] for start, end in pairwise(bounds)]
    return with_columns(
        block.select(["item_id"]),
        words=[words.view(np.int64) for words in words_by_item],
        shingles=[
            _shingle_hashes(words, min(len(words), shingle_words))
            for words in words_by_item
        ],
    )


def _index_item_windows(rule: MatchRule, batches: Batches) -> Batches:
    for batch in batches:
        list_columns = (
            _to_numpy_arrays(batch[name]) for name in ("words", "shingles", "weights")
        )
        windows = [
            (
                np.full(len(prefix_keys), item_hash),
                np.full(len(prefix_keys), span),
                prefix_keys,
                fingerprints,
            )
            for item_hash, *item in zip(batch["wording"].to_pylist(), *list_columns)
            for span, prefix_keys, fingerprints in _item_windows(rule, *item)
        ]
        if windows:
            columns = list(map(np.concatenate, zip(*windows)))
            keys = compute_blocking_keys(*columns[2:], rule.radius).ravel()
            output_columns = [
                *(np.repeat(column, rule.radius + 1) for column in columns),
                keys,
            ]
            yield pa.record_batch(
                [column.view(np.int64) for column in output_columns], _WINDOW_COLUMNS
            )


def _item_windows(
    rule: MatchRule, hashes: np.ndarray, shingles: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    words = WordHashes(hashes.view(np.uint64))
    width = min(len(hashes), rule.shingle_words)
    position_weights = (
        weights[np.searchsorted(shingles, _shingle_hashes(words.hashes, width))]
        / weights.sum()
    )
    for span, start_mask in iter_item_segments(
        position_weights, width, rule.min_similarity
    ):
        starts, prefix_keys = words.windows(span, start_mask)
        yield span, prefix_keys, words.fingerprints(starts, window_size(span))


def _index_signature_shingles(rule: MatchRule, batches: Batches) -> Batches:
    for batch in batches:
        list_columns = (
            _to_numpy_arrays(batch[name]) for name in ("shingles", "weights")
        )
        entries = []
        for item_hash, shingles, weights in zip(
            batch["wording"].to_pylist(), *list_columns
        ):
            selected, evidence = select_signature_shingles(weights, rule.min_similarity)
            keys = mix64(shingles[selected].view(np.uint64)).view(np.int64)
            entries.append((np.full(len(keys), item_hash), keys, evidence))
        if entries:
            columns = list(map(np.concatenate, zip(*entries)))
            yield pa.record_batch(columns, ["wording", "key", "evidence"])


def _emit_candidate_keys(
    rule: MatchRule, spans: list[int], known: Broadcast, batches: Batches
) -> Batches:
    """Yield the join keys that pass the Bloom filter, with their window fingerprint (0 for shingles)."""
    for block in blocks(batches):
        hashes, bounds = hash_terms(block["text"])
        words = WordHashes(hashes)
        lengths = np.diff(bounds)
        remaining_words = np.repeat(lengths, lengths) - concat_aranges(lengths)
        for span in spans:
            starts, prefix_keys = words.windows(span, remaining_words >= span)
            prefix_hits = known.value.passing(prefix_keys)
            starts = starts[prefix_hits]
            prefix_keys = prefix_keys[prefix_hits]
            fingerprints = words.fingerprints(starts, window_size(span))
            keys = compute_blocking_keys(prefix_keys, fingerprints, rule.radius).ravel()
            if len(hits := known.value.passing(keys)):
                window_indices = hits // (rule.radius + 1)
                yield with_columns(
                    block.select(KEY_COLUMNS).take(
                        np.searchsorted(bounds, starts[window_indices], "right") - 1
                    ),
                    found=fingerprints[window_indices].view(np.int64),
                    key=keys[hits].view(np.int64),
                )
        keys = mix64(window_hashes(hashes, rule.shingle_words))
        hits = known.value.passing(keys)
        if len(hits := hits[remaining_words[hits] >= rule.shingle_words]):
            doc_indices = np.searchsorted(bounds, hits, "right") - 1
            doc_indices, keys = np.unique(
                [doc_indices, keys[hits].view(np.int64)], axis=1
            )
            yield with_columns(
                block.select(KEY_COLUMNS).take(doc_indices),
                found=np.zeros_like(keys),
                key=keys,
            )


def _compute_similarities(batches: Batches) -> Batches:
    """Compute each item row's similarity to the closest preceding document row."""
    for block in blocks(batches):
        hashes, bounds = hash_terms(block["text"])
        similarities = np.zeros(block.num_rows)
        items = zip(
            _to_numpy_arrays(block["shingles"]), _to_numpy_arrays(block["weights"])
        )
        for i, (width, item) in enumerate(zip(block["width"].to_pylist(), items)):
            if width is None:
                get_doc_shingles = cache(
                    partial(_sorted_shingle_hashes, hashes[bounds[i] : bounds[i + 1]])
                )
            else:
                similarities[i] = weighted_containment(*item, get_doc_shingles(width))
        yield with_columns(
            block.select([*KEY_COLUMNS, "wording"]), similarity=similarities
        )


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(list_array.offsets.to_pylist())
    ]
