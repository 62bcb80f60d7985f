"""Packing tokenized documents into fixed-length training sequences."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import Batches, iter_rows
from rollbook.llm.corpus import map_batches, read_table, share, sanitize_text
from rollbook.llm.sum_of_squares import SumOfSquaresPacker, Piece, Window
from rollbook.llm.texts import blocks
from rollbook.llm.tokens import BYTES_PER_ENCODING, ID_TYPE, Encoder, load_tokenizer
from rollbook.operators.skew import get_shuffle_partitions

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "padded_length",
)

_WINDOWS_PER_BATCH = 256

# Per-row overhead added to the text size, so that streams of empty documents are bounded too.
_BYTES_PER_ROW = 16


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id and partitioning settings.

    Documents are hash-partitioned into streams of about ``stream_bytes`` of text, each with its own
    packer, and a task processes streams totalling up to about ``task_bytes``. A packer keeps at most
    ``max_open`` windows open. At the end of a stream, gaps of more than ``tolerated_gap`` tokens are
    filled by splitting documents. With ``special_as_text``, special-token strings in the input are
    tokenized as ordinary text.
    """

    capacity: int = 2048
    end_id: int = 1
    stream_bytes: int = 16 << 20
    task_bytes: int = 1 << 30
    max_open: int = 4096
    tolerated_gap: int = 16
    special_as_text: bool = False


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str | None = None,
    rule: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize all documents and pack them with the sum-of-squares bin-packing algorithm.

    Returns one row per piece: doc_id, start (token offset in the document), length, doc_tokens,
    sequence_id, offset (contiguous from 0), padded_length and ``ids`` (little-endian uint32 token
    ids). Each token belongs to exactly one piece. A sequence is padded to capacity unless its
    length is a power of two. The result is independent of input partitioning and row order, so a
    retried task produces the same sequences.

    Null or empty text yields only the end-of-document token. Every input row is packed with its
    doc_id, even if null, and duplicates are not removed. Other columns are ignored. Empty input
    produces no rows.
    """
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), sanitize_text())
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + _BYTES_PER_ROW)).first()[0] or 1
    )
    num_streams, num_tasks = plan_streams_and_tasks(
        total_bytes, get_shuffle_partitions(docs_df.sparkSession), rule
    )
    # The vocabulary has a fixed size. Each worker reuses its copy and word cache across tasks.
    tokenizer_json = load_tokenizer(tokenizer_path).to_str()
    encoder = share(docs_df.sparkSession, Encoder(tokenizer_json, rule.special_as_text))
    doc_hash = F.xxhash64("doc_id", "text")
    partitioned_df = (
        texts_df.withColumn("stream", F.pmod(doc_hash, F.lit(num_streams)))
        .repartitionById(num_tasks, (F.col("stream") % num_tasks).cast("int"))
        .sortWithinPartitions("stream", doc_hash, "doc_id")
    )
    return map_batches(
        partitioned_df,
        lambda batches: _windows_to_batches(
            _pack_streams(encoder.value, batches, rule), rule
        ),
        ", ".join([*(f"{name} bigint" for name in _NUMERIC_COLUMNS), "ids binary"]),
    )


def plan_streams_and_tasks(
    total_bytes: int, default_tasks: int, rule: PackingConfig
) -> tuple[int, int]:
    """Return the number of streams and tasks to use for ``total_bytes`` of text."""
    num_streams = ceil(total_bytes / rule.stream_bytes)
    return num_streams, min(
        num_streams, max(default_tasks, ceil(total_bytes / rule.task_bytes))
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Assemble ``pack_documents`` pieces into rows of sequence_id, zero-padded ids and offsets.

    Pieces with a null doc_id are included. Other columns are ignored. Empty input produces no
    sequences.
    """
    sequences_df = pieces_df.groupBy("sequence_id", "padded_length").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.expr("sort_array(collect_list(offset)) AS offsets"),
    )
    padded_ids = f"rpad(ids, int(padded_length * {ID_TYPE.itemsize})) AS ids"
    return sequences_df.selectExpr("sequence_id", padded_ids, "offsets")


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add the CRC-32 of each piece's token ids after the ``length`` column."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        *_NUMERIC_COLUMNS[:3], checksum, *_NUMERIC_COLUMNS[3:], "ids"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document piece within the packed 2,048-token sequences."""
    return with_checksums(pack_documents(read_table(spark, folder, "documents"))).drop(
        "ids"
    )


def _tokenize_batches(
    encoder: Encoder, batches: Batches, end_id: int
) -> Iterator[tuple[int, Piece]]:
    end_token_bytes = np.array([end_id], ID_TYPE).tobytes()
    for block in blocks(batches, BYTES_PER_ENCODING):
        keys = iter_rows([block.select(["stream", "doc_id"])])
        for (stream, doc_id), encoded in zip(keys, encoder.encode(block["text"])):
            ids = np.frombuffer(encoded + end_token_bytes, ID_TYPE)
            yield stream, Piece(doc_id, 0, len(ids), ids)


def _pack_streams(
    encoder: Encoder, batches: Batches, rule: PackingConfig
) -> Iterator[tuple[int, Window]]:
    """Yield ``(sequence_id, window)`` for a task's streams, numbering windows within each stream."""
    for stream, group in groupby(
        _tokenize_batches(encoder, batches, rule.end_id), itemgetter(0)
    ):
        packer = SumOfSquaresPacker(rule.capacity, rule.max_open)
        closed_windows = (
            window for _, document in group for window in packer.add(document)
        )
        yield from enumerate(
            chain(closed_windows, packer.flush(rule.tolerated_gap)), stream << 32
        )


def _windows_to_batches(
    indexed_windows: Iterator[tuple[int, Window]], rule: PackingConfig
) -> Batches:
    while chunk := list(islice(indexed_windows, _WINDOWS_PER_BATCH)):
        rows = [
            row
            for sequence_id, window in chunk
            for row in _rows(sequence_id, window, rule.capacity)
        ]
        *numeric_columns, ids = zip(*rows)
        columns = [
            *(pa.array(column, pa.int64()) for column in numeric_columns),
            pa.array(ids),
        ]
        yield pa.record_batch(columns, [*_NUMERIC_COLUMNS, "ids"])


def _rows(sequence_id: int, window: Window, capacity: int) -> Iterator[tuple]:
    num_tokens = sum(len(piece.ids) for piece in window)
    offset = 0
    padded_length = num_tokens if num_tokens.bit_count() == 1 else capacity
    for doc_id, start, doc_tokens, ids in window:
        yield doc_id, start, len(
            ids
        ), doc_tokens, sequence_id, offset, padded_length, ids.tobytes()
        offset += len(ids)
