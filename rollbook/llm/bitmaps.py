"""Distributed construction of fixed-size bitmaps for Bloom filters and sketches."""

from collections.abc import Callable
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import Batches, group_bounds, iter_rows
from rollbook.llm.corpus import map_batches

# Number of cells that a task aggregates at a time.
_SEGMENT_SIZE = 1 << 20


def build_count_bitmap(
    df: DataFrame,
    cells_of: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    times: int = 1,
) -> np.ndarray:
    """Build a bitmap of ``size`` cells, setting those whose hit count is at least ``times``.

    Counts are capped at ``times`` in each batch before the shuffle, so hot cells do not cause
    skew. Only the final bits are collected to the driver.
    """
    schema = "segment bigint, cells binary"
    hits_df = map_batches(df, partial(_group_cells_by_segment, cells_of, times), schema)
    sorted_df = hits_df.repartition("segment").sortWithinPartitions("segment")
    bitmap = np.zeros((-(-size // _SEGMENT_SIZE), _SEGMENT_SIZE // 8), np.uint8)
    for segment, bits in map_batches(
        sorted_df, partial(_merge_segment_counts, times), schema
    ).collect():
        bitmap[segment] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()[: -(-size // 8)]


def get_bits(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return whether each of the given cells is set in the bitmap."""
    return (bitmap.take(cells >> 3) >> (cells & 7).astype(np.uint8) & 1).view(np.bool_)


def _group_cells_by_segment(
    cells_of: Callable[[pa.RecordBatch], np.ndarray], times: int, batches: Batches
) -> Batches:
    for batch in batches:
        cells, counts = np.unique(cells_of(batch), return_counts=True)
        if len(cells):
            segments, offsets = np.divmod(
                np.repeat(cells, np.minimum(counts, times)), _SEGMENT_SIZE
            )
            offsets, bounds = offsets.astype(np.int32), group_bounds(segments)
            buffers = [offsets[start:end].tobytes() for start, end in pairwise(bounds)]
            yield pa.record_batch({"segment": segments[bounds[:-1]], "cells": buffers})


def _merge_segment_counts(times: int, batches: Batches) -> Batches:
    for segment, rows in groupby(iter_rows(batches), itemgetter(0)):
        counts = np.zeros(_SEGMENT_SIZE, np.int64)
        for _, offsets in rows:
            np.add.at(counts, np.frombuffer(offsets, np.int32), 1)
        bits = np.packbits(counts >= times, bitorder="little").tobytes()
        yield pa.record_batch({"segment": [segment], "cells": [bits]})
