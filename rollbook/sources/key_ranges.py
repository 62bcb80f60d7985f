"""Build range filters from a batch's ids for predicate pushdown into Parquet scans.

A join scans the whole table to find a few keys. With a pushed-down filter, the reader uses min/max
statistics to skip row groups and pages, which prunes nearly all of them in sorted files. Filters
use ranges because the reader checks only the minimum and maximum of a long ``IN`` list. When there
are too many keys for one filter, they are split across several scans.
"""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Filters on two columns with this many ranges each still compile into a single generated method.
MAX_RANGES = 128

# Inclusive (min, max) bounds of an id range.
Range = tuple[int, int]


def build_scan_filters(
    columns: Sequence[str], keys: np.ndarray, most: int
) -> list[Column]:
    """Build 1 to ``most`` mutually exclusive filters that together cover all the keys.

    ``keys`` has one row of ids per key. Each filter covers a contiguous chunk of keys in file sort
    order, so keys sharing a leading id, such as those of one very large course, are also split.
    """
    keys = keys[np.lexsort(keys.T[::-1])]
    keys = keys[np.diff(keys, axis=0, prepend=~keys[:1]).any(axis=1)]
    chunks = np.array_split(keys, max(min(ceil(len(keys) / MAX_RANGES), most), 1))
    filters = [
        reduce(and_, map(in_ranges, columns, map(covering_ranges, chunk.T)))
        for chunk in chunks
    ]
    for i, chunk in enumerate(chunks[1:], 1):
        boundary = ", ".join(
            f"{value}L AS {column}" for column, value in zip(columns, chunk[0])
        )
        at_or_after_boundary = F.struct(*columns) >= F.expr(f"struct({boundary})")
        filters[i - 1] &= ~at_or_after_boundary
        filters[i] &= at_or_after_boundary
    return filters


def covering_ranges(ids: np.ndarray, most: int = MAX_RANGES) -> list[Range]:
    """Return up to ``most`` ascending ranges that cover the ids, split at the largest gaps."""
    ids = np.unique(ids.astype(np.int64))
    if not len(ids):
        return []
    gaps = np.diff(ids.view(np.uint64))
    largest_gap_idx = np.argsort(gaps, kind="stable")[::-1][: most - 1]
    end_idx = np.sort(largest_gap_idx[gaps[largest_gap_idx] > 1])
    return list(
        zip(
            ids[np.append(0, end_idx + 1)].tolist(),
            ids[np.append(end_idx, -1)].tolist(),
        )
    )


def in_ranges(column: str, ranges: Sequence[Range]) -> Column:
    """Build a predicate that checks whether a column falls in any of the ascending ranges.

    The predicate is nested like a binary search to minimize comparisons per scanned row.
    """

    def build_predicate(ranges: Sequence[Range]) -> str:
        if len(ranges) == 1:
            return "true"
        lower = ranges[: len(ranges) // 2]
        upper = ranges[len(ranges) // 2 :]
        return (
            f"({column} <= {lower[-1][1]}L AND {build_predicate(lower)}"
            f" OR {column} >= {upper[0][0]}L AND {build_predicate(upper)})"
        )

    if not ranges:
        return F.lit(False)
    return F.col(column).between(ranges[0][0], ranges[-1][1]) & F.expr(
        build_predicate(ranges)
    )
