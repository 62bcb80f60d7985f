"""Minimizer sampling: select a sparse set of suffixes sufficient to find every long repeat.

The anchor of a byte window is the start position of its lowest-hash seed, with ties going to the
leftmost (a minimizer; Roberts et al., 2004). It depends only on the window's bytes, so identical
windows have their anchors at the same offset. Adjacent windows usually share an anchor, and their
union is that anchor's context.
"""

from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import GOLDEN_RATIO_64, range_coverage_mask
from rollbook.llm.texts import TextBuffer

# Windows are processed in chunks of _STRIDE, with the in-chunk offset in the low bits of the hash.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class AnchorContexts(NamedTuple):
    """Byte ranges that contain each window of a block exactly once, with their anchor positions."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def seed_length(window_size: int) -> int:
    """Return the seed length in bytes. Longer seeds give fewer chance matches but more anchors."""
    if not 16 <= window_size <= _STRIDE:
        raise ValueError(f"A window must have 16 to {_STRIDE} bytes")
    return window_size // 2


def compute_anchor_contexts(texts: TextBuffer, window_size: int) -> AnchorContexts:
    """Group windows by anchor, excluding those that cross a text boundary."""
    anchors = np.full(len(texts.raw), -1, np.int32)
    num_windows = texts.starts[-1] - window_size
    for start in range(0, num_windows, _STRIDE):
        end = min(start + _STRIDE, num_windows)
        anchors[start:end] = start + _find_minimizers(
            texts.wide[start : end + window_size - 8], window_size
        )
    cross_boundary_starts = np.maximum(
        texts.starts[1:] - window_size, texts.starts[:-1]
    )
    anchors[
        range_coverage_mask(cross_boundary_starts, texts.starts[1:], len(anchors))
    ] = -1
    run_starts = np.flatnonzero(np.diff(anchors, prepend=np.int32(-1)) != 0)
    valid_runs = np.flatnonzero(anchors[run_starts] >= 0)
    starts = run_starts[valid_runs]
    return AnchorContexts(
        starts,
        run_starts[valid_runs + 1] + window_size - 1,
        anchors[starts].astype(np.int64),
    )


def seed_hashes(texts: TextBuffer, anchors: np.ndarray, window_size: int) -> np.ndarray:
    """Return a signed 64-bit hash of the seed at each anchor."""
    return texts.hashes(anchors, anchors + seed_length(window_size)).view(np.int64)


def _find_minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's anchor, computing seed hashes and sliding minima by doubling."""
    seed_len = seed_length(window_size)
    ranks, bytes_hashed = words * GOLDEN_RATIO_64, 8
    while bytes_hashed < seed_len:
        step = min(bytes_hashed, seed_len - bytes_hashed)
        ranks = ranks[:-step] * GOLDEN_RATIO_64 + ranks[step:]
        bytes_hashed = bytes_hashed + step
    ranks = ranks & ~_POSITION_MASK | np.arange(len(ranks), dtype=np.uint64)
    seeds_compared = 1
    while seeds_compared <= window_size - seed_len:
        step = min(seeds_compared, window_size - seed_len + 1 - seeds_compared)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        seeds_compared = seeds_compared + step
    return (ranks & _POSITION_MASK).astype(np.int32)
