"""Bit-sliced Hamming distance search, comparing a 64-bit fingerprint with 64 others at a time.

Fingerprints are transposed into bit planes: each word of plane b holds bit b of a block of 64
fingerprints, one per lane. Bit-sliced counters accumulate the distances of all lanes in parallel.
"""

from collections.abc import Iterator

import numpy as np

from rollbook.llm.arrays import chunk_by_size, concat_aranges

LANES = 64

_COMPARISONS_PER_CHUNK = 1 << 15
_PLANES_BETWEEN_CHECKS = 8
_LOW_LANE_MASKS = np.array([(1 << count) - 1 for count in range(LANES + 1)], np.uint64)


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits into a uint64, least significant bit first."""
    return np.packbits(bits.ravel(), bitorder="little").view(np.uint64)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 bit planes, with one word per block of 64 fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return from_bits(to_bits(padded).T).reshape(64, -1)


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(ends > starts, (ends - 1) // LANES - starts // LANES + 1, 0)
    for chunk in chunk_by_size(block_counts, _COMPARISONS_PER_CHUNK):
        query = np.repeat(starts[chunk] - 1, block_counts[chunk])
        block = starts[query] // LANES + concat_aranges(block_counts[chunk])
        lanes = _lane_mask_before(ends[query], block) & ~_lane_mask_before(
            starts[query], block
        )
        matched, lanes = _compare_hamming(
            fingerprints[query], planes, block, lanes, radius
        )
        match_idx, lane = np.nonzero(to_bits(lanes))
        yield query[matched[match_idx]], block[matched[match_idx]] * LANES + lane


def _lane_mask_before(positions: np.ndarray, block: np.ndarray) -> np.ndarray:
    return _LOW_LANE_MASKS[np.clip(positions - block * LANES, 0, LANES)]


def _compare_hamming(
    queries: np.ndarray,
    planes: np.ndarray,
    block: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the comparisons with a match within the radius.

    The counters start ``radius`` below their maximum, so a lane exceeds the radius exactly when its
    counter overflows. A block is pruned once all its lanes have overflowed.
    """
    levels = max(radius.bit_length(), 1)
    initial = (1 << levels) - 1 - radius
    counters = [
        np.full_like(lanes, _LOW_LANE_MASKS[LANES * (initial >> i & 1)])
        for i in range(levels)
    ]
    indices = np.arange(len(queries))
    for start_bit in range(0, 64, _PLANES_BETWEEN_CHECKS):
        for bit in range(start_bit, start_bit + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[i][block] ^ -(queries >> i & 1) for i in (bit, bit + 1)
            )
            # A carry-save adder sums two planes at once and propagates a single carry.
            parity = diff_a ^ diff_b
            counters[0], carry = (
                counters[0] ^ parity,
                diff_a & diff_b | counters[0] & parity,
            )
            for level in range(1, levels):
                counters[level], carry = (
                    counters[level] ^ carry,
                    counters[level] & carry,
                )
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        state = (indices, queries, block, lanes, *counters)
        indices, queries, block, lanes, *counters = (values[active] for values in state)
    return indices, lanes
