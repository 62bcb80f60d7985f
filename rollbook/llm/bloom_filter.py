"""A size-bounded Bloom filter for dropping rows with no matching join key before a shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.bitmaps import get_bits, build_count_bitmap

MAX_FILTER_BYTES = 128 << 20

# These settings give a false positive rate below 0.1%.
_BITS_PER_KEY = 32
_NUM_PROBES = 3


class BloomFilter:
    """A Bloom filter over a column of at most ``count`` uniformly distributed 64-bit keys.

    Its size scales with ``count`` up to ``max_bytes``. Beyond that, the false positive rate rises.
    """

    def __init__(
        self, keys_df: DataFrame, count: int, max_bytes: int = MAX_FILTER_BYTES
    ) -> None:
        target_log2_size = (count * _BITS_PER_KEY).bit_length()
        self._size = size = 1 << min(target_log2_size, (max_bytes * 8).bit_length() - 1)

        def compute_bit_indices(batch: pa.RecordBatch) -> np.ndarray:
            keys = batch.column(0).to_numpy().view(np.uint64)
            return np.concatenate(
                [_bit_indices(keys, probe, size) for probe in range(_NUM_PROBES)]
            )

        self._bitmap = build_count_bitmap(keys_df, compute_bit_indices, size)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned keys that the filter might contain."""
        candidates = np.flatnonzero(
            get_bits(self._bitmap, _bit_indices(keys, 0, self._size))
        )
        for probe in range(1, _NUM_PROBES):
            candidates = candidates[
                get_bits(
                    self._bitmap, _bit_indices(keys[candidates], probe, self._size)
                )
            ]
        return candidates


def _bit_indices(keys: np.ndarray, probe: int, size: int) -> np.ndarray:
    return ((keys + probe * (keys >> 32)) & np.uint64(size - 1)).view(np.int64)
