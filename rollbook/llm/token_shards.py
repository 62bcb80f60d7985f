"""Shard file format: bit-packed token ids with indexes for random access.

All integers are little-endian, and each section is aligned to eight bytes::

    header          "TOKBITS1", then 64 bits each: shard number, bits per token, tokens per block,
                    document count, token count
    document ids    64 bits each, ascending; the maximum value represents null
    document starts 64 bits each: each document's token offset in the shard, then the token count
    block offsets   64 bits each: each block's byte offset in the file, then the end offset
    blocks          the concatenated token ids of all documents, packed by ``bit_packing``

Trailing bytes after the last block are ignored.
"""

import struct

import numpy as np

from rollbook.llm.bit_packing import GROUP_SIZE, pack, packed_size, unpack

IDS_PER_BLOCK = 1024

_MAGIC = b"TOKBITS1"
_HEADER_FORMAT = "<8s5q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_TYPE = np.dtype("<i8")


class ShardWriter:
    """Builds a shard from sorted documents, leaving only the last partial group of ids unpacked."""

    def __init__(
        self, number: int, bits: int, ids_per_block: int = IDS_PER_BLOCK
    ) -> None:
        if ids_per_block < 1 or ids_per_block % GROUP_SIZE:
            raise ValueError(f"A block must hold a multiple of {GROUP_SIZE} ids")
        self.number, self.n_ids = number, 0
        self._bits, self._block_ids = bits, ids_per_block
        self._doc_ids: list[int] = []
        self._lengths: list[int] = []
        self._packed: list[bytes] = []
        self._waiting = np.zeros(0, np.uint32)

    def add(self, doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> None:
        """Append documents, given their concatenated token ids."""
        self._doc_ids += doc_ids
        self._lengths += lengths
        self.n_ids += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_groups, self._waiting = np.split(
            ids, [len(ids) // GROUP_SIZE * GROUP_SIZE]
        )
        self._packed.append(pack(full_groups, self._bits))

    def finish(self) -> bytes:
        """Return the serialized shard."""
        n_docs = len(self._doc_ids)
        n_blocks = -(-self.n_ids // self._block_ids)
        header = (_MAGIC, self.number, self._bits, self._block_ids, n_docs, self.n_ids)
        data_offset = _HEADER_BYTES + _INDEX_TYPE.itemsize * (2 * n_docs + n_blocks + 2)
        token_offsets = np.minimum(
            np.arange(n_blocks + 1) * self._block_ids, self.n_ids
        )
        byte_offsets = data_offset + packed_size(token_offsets, self._bits)
        indexes = (self._doc_ids, np.cumsum([0, *self._lengths]), byte_offsets)
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, *header),
                *(np.asarray(index, _INDEX_TYPE).tobytes() for index in indexes),
                *self._packed,
                pack(self._waiting, self._bits),
            ]
        )


class Shard:
    """A view of a shard's bytes, optionally memory-mapped. Reads access only the blocks they need."""

    def __init__(self, content: object) -> None:
        self._bytes = np.frombuffer(content, np.uint8)
        if (
            len(self._bytes) < _HEADER_BYTES
            or self._bytes[: len(_MAGIC)].tobytes() != _MAGIC
        ):
            raise ValueError("This is no token shard")
        header = struct.unpack_from(_HEADER_FORMAT, self._bytes)
        _, self.number, self.bits, self._block_ids, n_docs, self.n_ids = header
        n_entries = 2 * n_docs + -(-self.n_ids // self._block_ids) + 2
        indexes = np.frombuffer(self._bytes, _INDEX_TYPE, n_entries, _HEADER_BYTES)
        self.doc_ids, self.doc_starts, self._offsets = np.split(
            indexes, [n_docs, 2 * n_docs + 1]
        )
        if self._offsets[-1] > len(self._bytes):
            raise ValueError(f"Shard {self.number} is cut short")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)``, which may span documents."""
        if not 0 <= start <= end <= self.n_ids:
            raise IndexError(f"Shard {self.number} has no ids {start} to {end}")
        first_block, offset = divmod(start, self._block_ids)
        packed = self._bytes[
            self._offsets[first_block] : self._offsets[-(-end // self._block_ids)]
        ]
        return unpack(packed, self.bits)[offset : offset + end - start]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with ``doc_id``."""
        index = np.searchsorted(self.doc_ids, doc_id)
        if index == len(self.doc_ids) or self.doc_ids[index] != doc_id:
            raise KeyError(doc_id)
        return self.ids(*self.doc_starts[index : index + 2])
