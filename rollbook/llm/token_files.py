"""Write a corpus as files of bit-packed token ids, and read them back.

An output folder contains ``shards``, with one file per shard (see ``token_shards``), and
``manifest``, a Parquet table with one row per shard. The manifest is written last, so it also
serves as the completion marker.

Shards are written and read as Spark rows. They therefore work on any file system the cluster
supports, and files from failed or duplicate task attempts are never visible.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.arrays import Batches, byte_slices, chunk_by_size
from rollbook.llm.bit_packing import required_bit_width
from rollbook.llm.corpus import (
    KEY_COLUMNS,
    doc_id_from_key,
    select_keyed_texts,
    map_batches,
    read_table,
    share,
)
from rollbook.llm.texts import blocks
from rollbook.llm.token_shards import IDS_PER_BLOCK, Shard, ShardWriter
from rollbook.llm.tokens import BYTES_PER_ENCODING, ID_TYPE, Encoder, load_tokenizer
from rollbook.operators.ordered import add_running_total
from rollbook.operators.skew import skew_safe_join, get_shuffle_partitions
from rollbook.sources.scratch import materialize, new_scratch_path

_SHARD_SUMMARY_COLUMNS = ("shard", "bits", "n_docs", "n_ids", "first_doc", "last_doc")
_IDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class TokenFormat:
    """Token file settings: the end-of-document token id, and the shard and block sizes in tokens.

    A shard is closed after the document that brings it to ``shard_ids`` tokens, or after the task's
    last document. With ``special_as_text``, special token strings are tokenized as ordinary text.
    """

    end_id: int = 2
    shard_ids: int = 1 << 23
    block_ids: int = IDS_PER_BLOCK
    special_as_text: bool = False


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    layout: TokenFormat = TokenFormat(),
) -> DataFrame:
    """Tokenize all documents and write them in doc_id order to a folder with no existing output.

    Token ids use the smallest bit width that fits the vocabulary and the end-of-document id.
    Returns the manifest: file, shard, bits, n_docs, n_ids, first_doc, last_doc and start (the
    shard's global token offset).

    A null or empty text produces only the end-of-document id, and no document spans two files.
    Rows are not deduplicated. Rows with the same doc_id are ordered by text hash, and null doc_ids
    sort last. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    bits = required_bit_width(max(layout.end_id, *tokenizer.get_vocab().values()))
    encoder = share(spark, Encoder(tokenizer.to_str(), layout.special_as_text))
    partitioned = select_keyed_texts(docs).repartitionByRange(
        get_shuffle_partitions(spark), *KEY_COLUMNS
    )
    encode_fn = partial(_encode_shards, encoder, bits, layout)
    shards = map_batches(
        partitioned.sortWithinPartitions(*KEY_COLUMNS), encode_fn, "content binary"
    )
    # The text writer outputs each value's bytes unchanged and appends a newline.
    writer = shards.selectExpr("string(content)").write.option("maxRecordsPerFile", 1)
    writer.text(f"{folder}/shards", compression="none")

    schema = ", ".join(
        ["file string", *(f"{name} bigint" for name in _SHARD_SUMMARY_COLUMNS)]
    )
    summaries = map_batches(_read_shard_files(spark, folder), _summarise_shards, schema)
    shard_stats = materialize(summaries.withColumn("corpus", F.lit(0)))
    with_offsets = add_running_total(
        shard_stats, ["corpus"], ["shard"], F.col("n_ids"), "end"
    )
    with_offsets.selectExpr(
        "file", *_SHARD_SUMMARY_COLUMNS, "end - n_ids AS start"
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a ``write_tokens`` output folder."""
    return spark.read.parquet(f"{folder}/manifest")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return doc_id, shard, ``offset`` within the shard, n_tokens and ``ids`` for each document.

    Token ids are little-endian unsigned 32-bit integers. No shuffle is required.
    """
    schema = "doc_key bigint, shard bigint, offset bigint, n_tokens bigint, ids binary"
    docs = map_batches(_read_shard_files(spark, folder), _unpack_documents, schema)
    return docs.select(doc_id_from_key(), *docs.columns[1:])


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return doc_id, start (global token offset), n_tokens and ids_crc32 for each document."""
    checksums = read_tokens(spark, folder).withColumn("ids_crc32", F.crc32("ids"))
    with_offsets = skew_safe_join(checksums, read_manifest(spark, folder), "shard")
    return with_offsets.selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "ids_crc32"
    )


def packed_token_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token files (to scratch by default) and return their checksums."""
    output = output or new_scratch_path(spark)
    write_tokens(read_table(spark, folder, "documents"), output)
    return read_checksums(spark, output)


class TokenFolderReader:
    """Random-access reader for an output folder on a mounted file system, for training jobs."""

    def __init__(self, folder: str | Path) -> None:
        self._folder = Path(folder)
        manifest = pq.read_table(self._folder / "manifest").sort_by("shard")
        self._files = manifest["file"].to_pylist()
        self._last_docs = manifest["last_doc"].to_numpy()
        self._starts = np.append(0, np.cumsum(manifest["n_ids"].to_numpy()))

    def __len__(self) -> int:
        return int(self._starts[-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)``, which may span documents and shards."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"There are no ids {start} to {end}")
        chunks = [np.zeros(0, ID_TYPE)]
        while start < end:
            shard_index = np.searchsorted(self._starts, start, "right") - 1
            shard_start = self._starts[shard_index]
            stop = min(end, self._starts[shard_index + 1])
            chunks.append(
                self._shard(shard_index).ids(start - shard_start, stop - shard_start)
            )
            start = stop
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``, or raise ``KeyError``."""
        shard_index = np.searchsorted(self._last_docs, doc_id)
        if shard_index == len(self._files):
            raise KeyError(doc_id)
        return self._shard(shard_index).document(doc_id)

    def _shard(self, index: int) -> Shard:
        return Shard(np.memmap(self._folder / "shards" / self._files[index], mode="r"))


def _encode_shards(
    encoder: Broadcast, bits: int, layout: TokenFormat, batches: Batches
) -> Batches:
    """Encode a sorted partition as shards. Shard numbers increase with the partition id."""

    def finalize_shard(writer: ShardWriter) -> pa.RecordBatch:
        return pa.record_batch({"content": pa.array([writer.finish()], pa.binary())})

    writer = ShardWriter(TaskContext.get().partitionId() << 32, bits, layout.block_ids)
    end_token = np.array([layout.end_id], ID_TYPE).tobytes()
    for block in blocks(batches, BYTES_PER_ENCODING):
        keys, encoded = block["doc_key"].to_pylist(), encoder.value.encode(
            block["text"]
        )
        lengths = [len(ids) // ID_TYPE.itemsize + 1 for ids in encoded]
        offsets, start = np.cumsum([0, *lengths]), 0
        while start < len(keys):
            remaining_capacity = max(layout.shard_ids - writer.n_ids, 1)
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining_capacity), len(keys)
            )
            ids = np.frombuffer(end_token.join([*encoded[start:end], b""]), ID_TYPE)
            writer.add(keys[start:end], lengths[start:end], ids)
            if writer.n_ids >= layout.shard_ids:
                yield finalize_shard(writer)
                writer = ShardWriter(writer.number + 1, bits, layout.block_ids)
            start = end
    if writer.n_ids:
        yield finalize_shard(writer)


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/shards").where("length > 0")
    return files.selectExpr("substring_index(path, '/', -1) AS file", "content")


def _opened(batches: Batches) -> Iterator[tuple[str, Shard]]:
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            yield file, Shard(content.as_buffer())


def _summarise_shards(batches: Batches) -> Batches:
    for file, shard in _opened(batches):
        doc_ids = shard.doc_ids
        stats = (
            shard.number,
            shard.bits,
            len(doc_ids),
            shard.n_ids,
            int(doc_ids[0]),
            int(doc_ids[-1]),
        )
        yield pa.RecordBatch.from_pylist(
            [{"file": file, **dict(zip(_SHARD_SUMMARY_COLUMNS, stats))}]
        )


def _unpack_documents(batches: Batches) -> Batches:
    for _, shard in _opened(batches):
        for doc_slice in chunk_by_size(np.diff(shard.doc_starts), _IDS_PER_BATCH):
            starts = shard.doc_starts[doc_slice.start : doc_slice.stop + 1]
            ids = shard.ids(starts[0], starts[-1])
            columns = {
                "doc_key": shard.doc_ids[doc_slice].copy(),
                "shard": np.full(len(starts) - 1, shard.number),
                "offset": starts[:-1].copy(),
                "n_tokens": np.diff(starts),
                "ids": byte_slices(ids, (starts - starts[0]) * ID_TYPE.itemsize).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(columns)
