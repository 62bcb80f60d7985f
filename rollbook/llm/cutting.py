"""Byte range removal for blocks of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import range_coverage_mask, segment_sums, find_true_runs
from rollbook.llm.texts import TextBuffer

REMOVAL_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_byte_ranges(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> dict[str, object]:
    """Remove byte ranges from the texts and return the ``REMOVAL_SCHEMA`` columns.

    Ranges may overlap but must not cross text boundaries. ``spans`` holds the merged removed
    ranges as end-exclusive byte offsets from the start of each text.
    """
    removal_mask = range_coverage_mask(starts, ends, len(texts.bytes))
    starts, ends = find_true_runs(removal_mask)
    bounds = texts.bounds(starts)
    text_offsets = texts.starts[texts.owners(starts)]
    n_removed = segment_sums(ends - starts, bounds)
    cleaned_texts = [
        (
            texts.bytes[start : end - 1][~removal_mask[start : end - 1]].tobytes()
            if removed_count
            else text
        )
        for text, removed_count, (start, end) in zip(
            texts.each, n_removed, pairwise(texts.starts)
        )
    ]
    spans = pa.StructArray.from_arrays(
        [starts - text_offsets, ends - text_offsets], ["start", "end"]
    )
    return {
        "n_bytes": texts.sizes,
        "n_removed": n_removed,
        "spans": pa.ListArray.from_arrays(bounds.astype(np.int32), spans),
        "kept": pa.array(cleaned_texts, pa.binary()),
    }
