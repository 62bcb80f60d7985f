"""Corpus-wide deduplication of sentence spans."""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import GOLDEN_RATIO_64, mix64, concat_aranges, with_columns
from rollbook.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    doc_id_from_key,
    aggregate_mark_bitmaps,
    select_keyed_texts,
    map_blocks,
    decode_mark_bitmaps,
    read_table,
    write_step,
)
from rollbook.llm.cutting import REMOVAL_SCHEMA, remove_byte_ranges
from rollbook.llm.texts import TextBuffer
from rollbook.operators.skew import skew_safe_join

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")


@dataclass(frozen=True)
class SpanConfig:
    """Size thresholds for the spans of consecutive sentences to compare.

    Each sentence starts a span of ``sentences`` sentences. The span is extended to at least
    ``min_words`` words, because a few short sentences can repeat by chance. If fewer sentences
    already contain ``long_words`` words, the shortest such sequence is an additional span.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30


class _Spans(NamedTuple):
    """Hashes and byte ranges of a block's spans, ordered by position."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove every sentence that belongs to a duplicate of an earlier span.

    A sentence ends at a newline or at a word ending in ``.``, ``!`` or ``?``, optionally followed
    by a quote or bracket. Spans are compared by a 64-bit hash of their sentences' bytes, ignoring
    whitespace between sentences. The first occurrence is determined by ``doc_id``, then position.
    Each sentence is removed along with its trailing whitespace.

    Returns doc_id, the remaining text, n_bytes, n_removed and the removed ``spans``, in bytes.
    Nothing is removed from texts that are null, empty or too short for a span. Rows with the same
    id and text count as one document and get the same result. Null ids sort last, other columns
    are ignored, and empty input produces empty output.

    Only first occurrences are joined back to their documents, and all other spans are treated as
    duplicates. This avoids skew: a very common span costs one row per task and is never a join key.
    """
    texts = select_keyed_texts(docs)
    spans = map_blocks(
        texts, partial(_list_spans, rule), f"{KEY_SCHEMA}, place int, span bigint"
    )
    first_occurrences = spans.groupBy("span").agg(
        F.min(F.struct(*KEY_COLUMNS, "place")).alias("first")
    )
    bitmaps = write_step(aggregate_mark_bitmaps(first_occurrences.select("first.*")))
    marked_texts = skew_safe_join(texts, bitmaps, KEY_COLUMNS, "left")
    deduped = map_blocks(
        marked_texts,
        partial(_remove_block_repeats, rule),
        f"{KEY_SCHEMA}, {REMOVAL_SCHEMA}",
    )
    text_col = F.col("kept").cast("string").alias("text")
    return deduped.select(doc_id_from_key(), text_col, "n_bytes", "n_removed", "spans")


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicate sentence spans removed, plus removal counts."""
    deduped = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduped.withColumn("n_spans", F.size("spans").cast("bigint")).drop("spans")


def _list_spans(rule: SpanConfig, block: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer(block["text"])
    spans = _compute_spans(texts, rule)
    return with_columns(
        block.select(KEY_COLUMNS).take(texts.owners(spans.starts)),
        place=concat_aranges(np.diff(texts.bounds(spans.starts))).astype(np.int32),
        span=spans.hashes.view(np.int64),
    )


def _remove_block_repeats(rule: SpanConfig, block: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer(block["text"])
    spans = _compute_spans(texts, rule)
    is_duplicate = ~decode_mark_bitmaps(block["marks"], texts.bounds(spans.starts))
    removal_columns = remove_byte_ranges(
        texts, spans.starts[is_duplicate], spans.ends[is_duplicate]
    )
    return with_columns(block.select(KEY_COLUMNS), **removal_columns)


def _compute_spans(texts: TextBuffer, rule: SpanConfig) -> _Spans:
    starts, ends, word_offsets = _split_sentences(texts)
    text_indices, first_sentence = texts.owners(starts), np.arange(len(starts))

    def count_sentences_needed(min_words: int) -> np.ndarray:
        return (
            np.searchsorted(word_offsets, word_offsets[:-1] + min_words)
            - first_sentence
        )

    default_sizes = np.maximum(count_sentences_needed(rule.min_words), rule.sentences)
    sizes = np.column_stack([count_sentences_needed(rule.long_words), default_sizes])
    is_valid = (
        sizes <= (texts.bounds(starts)[text_indices + 1] - first_sentence)[:, None]
    )
    is_valid[:, 0] &= sizes[:, 0] < rule.sentences
    first_sentence, sizes = np.nonzero(is_valid)[0], sizes[is_valid]

    index_in_span = concat_aranges(sizes)
    sentence_hashes = texts.hashes(starts, ends)[
        np.repeat(first_sentence, sizes) + index_in_span
    ]
    salted_hashes = mix64(
        sentence_hashes + index_in_span.astype(np.uint64) * GOLDEN_RATIO_64
    )
    next_starts = np.append(starts, len(texts.raw))[first_sentence + sizes]
    return _Spans(
        np.add.reduceat(salted_hashes, np.cumsum(sizes) - sizes),
        starts[first_sentence],
        np.minimum(next_starts, texts.starts[text_indices[first_sentence] + 1] - 1),
    )


def _split_sentences(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sentence start and end byte offsets, and cumulative word counts starting at 0."""
    starts, ends = texts.words()
    last_byte = ends - 1
    last_byte -= np.isin(texts.bytes[last_byte], _CLOSING_PUNCTUATION)
    is_boundary = np.append(
        True, np.isin(texts.bytes[last_byte], _SENTENCE_TERMINATORS)
    )
    is_boundary[
        np.searchsorted(ends, np.flatnonzero(texts.bytes == ord("\n")), "right")
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    return starts[word_offsets[:-1]], ends[word_offsets[1:] - 1], word_offsets
