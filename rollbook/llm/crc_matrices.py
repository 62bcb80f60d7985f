"""Vectorized CRC-32 for batches of byte strings.

Strings of equal length form the rows of a byte matrix. One table lookup per column then updates
the checksums of all rows, so the number of numpy calls depends on the distinct string lengths
rather than the number of strings.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import group_bounds

# The reflected (LSB-first) CRC-32 polynomial, as used by zlib.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)

# Longer strings are split into chunks of this width, so even a very long one needs few numpy calls.
_MAX_COLUMNS = 64


def _build_byte_table() -> np.ndarray:
    states = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        states = (states >> 1) ^ (states & 1) * _POLYNOMIAL
    return states


_BYTE_TABLE = _build_byte_table()


def batch_crc32(strings: pa.Array) -> np.ndarray:
    """Return the unsigned CRC-32 of each string. The input must not contain nulls."""
    if not len(strings):
        return np.zeros(0, np.uint32)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)
    lengths = np.diff(offsets)
    length_order = np.argsort(lengths)
    checksums = np.empty(len(strings), np.uint32)
    for start, end in pairwise(group_bounds(lengths[length_order])):
        indices = length_order[start:end]
        length = lengths[indices[0]]
        matrix = np.lib.stride_tricks.sliding_window_view(data, length)[
            offsets[indices]
        ]
        if length <= _MAX_COLUMNS:
            checksums[indices] = ~_update_crc(np.full(len(matrix), _ALL_ONES), matrix)
        else:
            checksums[indices] = ~_update_crc_folded(matrix)
    return checksums


def _update_crc(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Update each CRC state with its row of bytes, one column at a time."""
    for column in np.ascontiguousarray(matrix.T):
        states = _BYTE_TABLE.take(states.astype(np.uint8) ^ column) ^ (states >> 8)
    return states


def _update_crc_folded(matrix: np.ndarray) -> np.ndarray:
    """Compute ``_update_crc`` from the standard initial state, splitting each row into chunks.

    A CRC is linear. From state 0, leading zeros have no effect, and the state after two chunks is
    the second chunk's state XOR the first chunk's state advanced by one zero byte per byte of the
    second. The standard all-ones initial state is equivalent to inverting the first four bytes.
    """
    num_rows = len(matrix)
    padding = -matrix.shape[1] % _MAX_COLUMNS
    padded = np.pad(matrix, ((0, 0), (padding, 0)))
    padded[:, padding : padding + 4] ^= 0xFF
    chunks = padded.reshape(-1, _MAX_COLUMNS)
    states = _update_crc(np.zeros(len(chunks), np.uint32), chunks).reshape(num_rows, -1)
    carry_table = _CARRY_TABLE
    while states.shape[1] > 1:
        states = np.pad(states, ((0, 0), (states.shape[1] % 2, 0)))
        states = _carried(states[:, ::2], carry_table) ^ states[:, 1::2]
        carry_table = _carried(carry_table, carry_table)
    return states[:, 0]


def _carried(states: np.ndarray, carry_table: np.ndarray) -> np.ndarray:
    """Apply a linear map, given as one 256-entry lookup table per byte of the CRC state."""
    return np.bitwise_xor.reduce(
        [carry_table[byte][(states >> 8 * byte) & 0xFF] for byte in range(4)]
    )


def _build_carry_table() -> np.ndarray:
    states = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * byte for byte in range(4)]
    )
    return _update_crc(states, np.zeros((len(states), _MAX_COLUMNS), np.uint8)).reshape(
        4, 256
    )


_CARRY_TABLE = _build_carry_table()
