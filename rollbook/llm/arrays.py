"""NumPy and Arrow helpers for vectorized batch processing within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, window_size):
        combined = combined * GOLDEN_RATIO_64 + hashes[offset : offset + num_windows]
    return combined


def concat_aranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any range. Ranges may overlap."""
    order = np.argsort(starts, kind="stable")
    running_max_end = np.maximum.accumulate(np.append(0, ends[order]))
    edges = np.column_stack(
        [
            running_max_end,
            np.append(np.maximum(starts[order], running_max_end[:-1]), size),
        ]
    )
    return np.repeat(np.arange(edges.size - 1) % 2 == 1, np.diff(edges.ravel()))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive bounds. Empty segments sum to 0."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``target_size`` by at most their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(sizes)]))


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by ``len(keys)``."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def rebatch_by_key(batches: Batches, key_col: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = group_bounds(batch[key_col].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        if batch.num_rows:
            pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row of the batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def byte_slices(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices between consecutive 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def with_columns(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    """Return a new batch with the given columns added or replaced."""
    return pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **columns})
