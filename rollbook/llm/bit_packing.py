"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of 64 values fills exactly ``bit_width`` 64-bit words. Every group has the same bit layout,
so all groups can be packed or unpacked with a few vectorized operations.
"""

import numpy as np

GROUP_SIZE = 64
WORD_TYPE = np.dtype("<u8")
MAX_BITS = 32


def required_bit_width(max_value: int) -> int:
    """Return the minimum bit width, at least 1, for values from 0 to ``max_value``."""
    if not 0 <= max_value < 1 << MAX_BITS:
        raise ValueError(
            f"Only numbers of up to {MAX_BITS} bits can be packed, not {max_value}"
        )
    return max(max_value.bit_length(), 1)


def packed_size(num_values: int, bit_width: int) -> int:
    """Return the size in bytes of the output of ``pack`` for ``num_values`` values."""
    return -(-num_values // GROUP_SIZE) * bit_width * WORD_TYPE.itemsize


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack unsigned integers, zero-padding the last group."""
    if int(values.max(initial=0)) >> bit_width:
        raise ValueError(f"{values.max()} does not fit {bit_width} bits")
    word_idx, shifts, straddle_idx = _bit_layout(bit_width)
    groups = (
        np.pad(values, (0, -len(values) % GROUP_SIZE))
        .reshape(-1, GROUP_SIZE)
        .astype(WORD_TYPE)
    )
    words = np.bitwise_or.reduceat(
        groups << shifts, np.searchsorted(word_idx, range(bit_width)), axis=1
    )
    words[:, word_idx[straddle_idx] + 1] |= groups[:, straddle_idx] >> (
        GROUP_SIZE - shifts[straddle_idx]
    )
    return words.astype(WORD_TYPE, copy=False).tobytes()


def unpack(packed: bytes | np.ndarray, bit_width: int) -> np.ndarray:
    """Unpack complete groups into uint32 values, including any trailing zero padding."""
    word_idx, shifts, straddle_idx = _bit_layout(bit_width)
    words = np.frombuffer(packed, WORD_TYPE).reshape(-1, bit_width)
    groups = words.take(word_idx, axis=1) >> shifts
    groups[:, straddle_idx] |= words[:, word_idx[straddle_idx] + 1] << (
        GROUP_SIZE - shifts[straddle_idx]
    )
    return (groups & np.uint64((1 << bit_width) - 1)).astype("<u4").ravel()


def _bit_layout(bit_width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a group's word indices, bit shifts and indices of values that straddle two words."""
    word_idx, shifts = np.divmod(np.arange(GROUP_SIZE) * bit_width, GROUP_SIZE)
    return (
        word_idx,
        shifts.astype(np.uint64),
        np.flatnonzero(shifts + bit_width > GROUP_SIZE),
    )
