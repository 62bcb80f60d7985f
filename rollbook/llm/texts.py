"""A contiguous UTF-8 buffer for a block of texts, with words and lines as byte ranges."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    mix64,
    chunk_by_size,
    concat_aranges,
    find_true_runs,
)

# Small enough for the arrays derived from one block to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

Ranges = tuple[np.ndarray, np.ndarray]


def make_byte_class(members: bytes) -> bytes:
    """Build the lookup table that ``TextBuffer.where`` uses to match the given bytes."""
    return bytes(value in members for value in range(256))


WORD_BYTES = make_byte_class(
    bytes(range(256)).translate(None, string.whitespace.encode())
)
_TERM_BYTES = make_byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

# Code point ranges of three-byte punctuation: general, CJK and full-width.
_PUNCTUATION_RANGES = [
    (0x2000, 0x206F),
    (0x3000, 0x303F),
    (0xFF00, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
]

# Code point ranges of unspaced scripts: Thai, Lao, Tibetan, Myanmar, Khmer, kana, CJK ideographs.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def blocks(
    batches: Batches, target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about ``target_bytes`` of ``text``, never splitting a text."""
    for batch in batches:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


class TextBuffer:
    """Concatenated texts, each newline-terminated so no word or line crosses a text boundary."""

    def __init__(self, column: pa.Array) -> None:
        self.each: list[bytes] = column.cast(pa.large_binary()).to_pylist()
        self.sizes = np.array([len(text) for text in self.each], np.int64)
        self.starts = np.append(0, np.cumsum(self.sizes + 1))
        self.raw = b"\n".join([*self.each, b"\n" * 8])
        self.bytes = np.frombuffer(self.raw, np.uint8)
        # Overlapping view that reads the eight bytes at each offset as a little-endian uint64.
        self.wide = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=1)

    def where(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a table from ``make_byte_class``."""
        return np.frombuffer(self.raw.translate(byte_class), np.bool_)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count the bytes that match ``byte_class`` in each text."""
        return np.add.reduceat(self.where(byte_class), self.starts, dtype=np.int64)[:-1]

    def runs_of(self, byte_class: bytes) -> Ranges:
        """Return the ranges of consecutive bytes that match ``byte_class``."""
        return find_true_runs(self.where(byte_class))

    def words(self) -> Ranges:
        """Return the byte ranges of words, split on ASCII whitespace."""
        return self.runs_of(WORD_BYTES)

    def terms(self) -> Ranges:
        """Return the byte ranges of terms, split on whitespace and punctuation.

        Each four-byte character and each character of an unspaced script is a separate term.
        """
        term_mask = self.where(_TERM_BYTES).copy()
        lead_offsets = np.flatnonzero(self.bytes >= 0xE0)
        byte1, byte2, byte3 = (
            self.bytes[lead_offsets + i].astype(np.int32) for i in range(3)
        )
        code_points = (byte1 & 0xF) << 12 | (byte2 & 0x3F) << 6 | byte3 & 0x3F
        is_four_byte = byte1 >= 0xF0
        is_standalone = is_four_byte | _in_ranges(code_points, _UNSPACED_SCRIPT_RANGES)
        delimiters = lead_offsets[
            is_standalone | _in_ranges(code_points, _PUNCTUATION_RANGES)
        ]
        latin1_symbols = np.flatnonzero(self.bytes == 0xC2)
        for offsets in (
            latin1_symbols,
            latin1_symbols + 1,
            delimiters,
            delimiters + 1,
            delimiters + 2,
        ):
            term_mask[offsets] = False
        term_mask[lead_offsets[is_four_byte] + 3] = False
        starts, ends = find_true_runs(term_mask)
        insert_at = np.searchsorted(starts, lead_offsets[is_standalone])
        standalone_ends = (lead_offsets + 3 + is_four_byte)[is_standalone]
        return np.insert(starts, insert_at, lead_offsets[is_standalone]), np.insert(
            ends, insert_at, standalone_ends
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def bounds(self, positions: np.ndarray) -> np.ndarray:
        """Return each text's start index in the sorted ``positions``, plus the final end index."""
        return np.searchsorted(positions, self.starts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, eight bytes at a time."""
        hashes = self._lane_hashes(starts, ends)
        long_ranges = np.flatnonzero(ends - starts > 8)
        extra_lanes = (ends[long_ranges] - starts[long_ranges] - 1) // 8
        lane_starts = np.repeat(
            starts[long_ranges] + 8, extra_lanes
        ) + 8 * concat_aranges(extra_lanes)
        extra_hashes = self._lane_hashes(
            lane_starts, np.repeat(ends[long_ranges], extra_lanes)
        )
        hashes[long_ranges] += np.add.reduceat(
            extra_hashes, np.cumsum(extra_lanes) - extra_lanes
        )
        return hashes

    def _lane_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = ends - starts
        content = self.wide[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(content + remaining.astype(np.uint64) * GOLDEN_RATIO_64)


def _in_ranges(code_points: np.ndarray, ranges: list[tuple[int, int]]) -> np.ndarray:
    return (
        np.searchsorted(np.add(ranges, [0, 1]).ravel(), code_points, "right") % 2 == 1
    )


def hash_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased terms and the offsets that delimit each text's hashes."""
    texts = TextBuffer(pc.utf8_lower(column))
    starts, ends = texts.terms()
    return texts.hashes(starts, ends), texts.bounds(starts)
