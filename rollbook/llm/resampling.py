"""Select documents similar to a target corpus by importance resampling (DSIR; Xie et al., 2023).

Word n-grams are hashed into buckets and counted in both corpora. A document's weight is the log
likelihood ratio of its n-grams under the target and source distributions. Taking the top weights
after adding Gumbel noise samples without replacement, in proportion to that likelihood ratio.

The texts are read twice, to count features and to compute weights, and are never shuffled.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import Batches, byte_slices, with_columns
from rollbook.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    doc_id_from_key,
    select_keyed_rows,
    select_keyed_texts,
    map_batches,
    map_blocks,
    read_table,
    share,
    sanitize_text,
)
from rollbook.llm.crc_matrices import batch_crc32
from rollbook.llm.texts import TextBuffer, blocks, make_byte_class
from rollbook.operators.ordered import assign_ids
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.scratch import materialize_counted

# Log ratios and noise are stored as integer thousandths, so their sums are order-independent.
_FIXED_POINT_SCALE = 1000

_WORD_BYTES = make_byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

# Each distinct feature is hashed once per block, so larger blocks avoid more redundant hashing.
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Features:
    """Feature hashing settings: n-grams of up to ``max_words`` words map to ``buckets`` buckets."""

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.buckets <= 1 << 24:
            raise ValueError("Features need at least one word, and 1 to 2**24 buckets")


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("A draw takes 0 to 100 percent")


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the document key, doc_id, n_words, n_features, weight, score and rank of every row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Sampled
    rows are ranked from 1 by descending score, and the rest have a null rank. Ties are broken by
    ascending doc_id, then by ascending text hash.

    Null and empty texts have no features and weight 0. A null id sorts last and gets the same noise
    as an empty id. Duplicate rows each count and get consecutive ranks. An empty target is treated
    as uniform over the buckets, and empty ``docs`` gives empty output. Other columns are ignored.
    """
    log_ratios = bucket_log_ratios(
        count_features_by_bucket(docs, features),
        count_features_by_bucket(target, features),
    )
    weighted = map_blocks(
        select_keyed_texts(docs),
        partial(_compute_block_weights, features, share(docs.sparkSession, log_ratios)),
        f"{KEY_SCHEMA}, n_words bigint, n_features bigint, weight bigint",
        _BLOCK_BYTES,
    ).select("*", doc_id_from_key())
    is_eligible = F.col("n_words") >= config.min_words
    scored, n_eligible = materialize_counted(
        weighted.withColumn("score", F.col("weight") + _gumbel_noise(config.seed)),
        is_eligible,
    )
    ranked = assign_ids(
        scored.where(is_eligible),
        "rank",
        [F.desc("score"), *KEY_COLUMNS],
        1,
        n_eligible,
    )
    sampled_rank = F.when(
        F.col("rank") <= config.percent * n_eligible // 100, F.col("rank")
    )
    ineligible = scored.where(~is_eligible)
    return ranked.withColumn("rank", sampled_rank).unionByName(
        ineligible, allowMissingColumns=True
    )


def sample_documents(
    docs: DataFrame,
    target: DataFrame,
    features: Features = Features(),
    config: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows selected by ``resample``, and any duplicates of them, with all columns."""
    sampled_keys = (
        resample(docs, target, features, config)
        .where("rank IS NOT NULL")
        .select(*KEY_COLUMNS)
    )
    return skew_safe_join(
        select_keyed_rows(docs), sampled_keys.distinct(), KEY_COLUMNS, "semi"
    ).select("row.*")


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark texts and sample 10%."""
    docs, target = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return resample(docs, target).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def count_features_by_bucket(
    texts: DataFrame, features: Features = Features()
) -> np.ndarray:
    """Count the features of all rows by bucket. Each task emits at most one row per bucket."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(features.buckets, np.int64)
        for block in blocks(batches, _BLOCK_BYTES):
            buckets, _, _ = hash_features(block["text"], features)
            counts += np.bincount(buckets, minlength=features.buckets)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = map_batches(
        texts.select(sanitize_text()), count_partition, "bucket bigint, n bigint"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def bucket_log_ratios(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-source log ratio in fixed point, with add-one smoothing."""
    source_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (source, target)
    )
    ratios = (target + 1.0) * source_total / ((source + 1.0) * target_total)
    return np.array(
        [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def hash_features(
    column: pa.Array, features: Features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature's bucket, each feature's text index, and each text's word count."""
    texts = TextBuffer(pc.ascii_lower(column))
    starts, ends = texts.runs_of(_WORD_BYTES)
    word_bytes = texts.bytes[texts.where(_WORD_BYTES)]
    words = byte_slices(word_bytes, np.append(0, np.cumsum(ends - starts)))
    word_counts = np.diff(texts.bounds(starts))
    text_indices = np.repeat(np.arange(len(column)), word_counts)
    ngrams = words
    ngram_arrays = [words]
    ngram_text_indices = [text_indices]
    for offset in range(1, min(features.max_words, len(words))):
        ngrams = pc.binary_join_element_wise(
            ngrams[:-1], words[offset:], pa.scalar(b" ", words.type)
        )
        within_text = text_indices[:-offset] == text_indices[offset:]
        ngram_arrays.append(ngrams.filter(within_text))
        ngram_text_indices.append(text_indices[offset:][within_text])
    encoded = pa.concat_arrays(ngram_arrays).dictionary_encode()
    buckets = batch_crc32(encoded.dictionary) % np.uint32(features.buckets)
    return (
        buckets.take(encoded.indices.to_numpy()),
        np.concatenate(ngram_text_indices),
        word_counts,
    )


def _compute_block_weights(
    features: Features, gains: Broadcast, block: pa.RecordBatch
) -> pa.RecordBatch:
    buckets, text_indices, word_counts = hash_features(block["text"], features)
    weights = np.zeros(block.num_rows, np.int64)
    np.add.at(weights, text_indices, gains.value.take(buckets))
    return with_columns(
        block.select(KEY_COLUMNS),
        n_words=word_counts,
        n_features=np.bincount(text_indices, minlength=block.num_rows),
        weight=weights,
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived from the seed and ``doc_id``, so task retries are deterministic."""
    digest = F.sha2(F.expr(f"concat('{seed:d}:', coalesce(string(doc_id), ''))"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-_FIXED_POINT_SCALE * F.ln(-F.ln(uniform)))
