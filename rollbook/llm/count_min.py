"""A count-min sketch (Cormode and Muthukrishnan, 2005) for detecting singleton digests.

Each digest increments one counter in each of a few rows, and its estimate is the minimum of those
counters. The sketch never underestimates, so an estimate of one guarantees that a counted digest
occurs exactly once.

``CountMinSketch`` saturates its counters at two, so only one bit per counter is broadcast. When the
sketch is too large to broadcast, ``find_singletons`` keeps it partitioned across the executors and
returns only the singletons.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    group_bounds,
    mix64,
    with_columns,
)
from rollbook.llm.bitmaps import get_bits, build_count_bitmap
from rollbook.llm.corpus import map_batches

MAX_SKETCH_BYTES = 64 << 20

# With this many counters per digest in each row, about 1 in 400 singletons goes undetected.
COUNTERS_PER_DIGEST = 4

# Number of distinct digests that a task counts at a time, using about 32 MB.
DIGESTS_PER_PARTITION = 1 << 16

_SKETCH_DEPTH = 4


class CountMinSketch:
    """A count-min sketch over a column of ``count`` uniformly distributed 16-byte digests.

    Its size scales with ``count`` up to ``max_bytes``. Beyond that it detects fewer singletons,
    but never reports a duplicate as a singleton.
    """

    def __init__(
        self,
        digests_df: DataFrame,
        count: int,
        max_bytes: int = MAX_SKETCH_BYTES,
        counters_per_digest: float = COUNTERS_PER_DIGEST,
    ) -> None:
        self.width = width = min(
            _sketch_width(count, counters_per_digest),
            max(max_bytes * 8 // _SKETCH_DEPTH, 1),
        )
        self._above_one = build_count_bitmap(
            digests_df,
            lambda batch: _counter_indices(_keys(batch.column(0)), width),
            _SKETCH_DEPTH * width,
            times=2,
        )

    def estimates(self, digests: pa.Array) -> np.ndarray:
        """Return 1 for each counted digest that is a guaranteed singleton, and 2 otherwise."""
        return 1 + get_bits(
            self._above_one, _counter_indices(_keys(digests), self.width)
        ).min(axis=0)


def sketch_size_bytes(
    count: int, counters_per_digest: float = COUNTERS_PER_DIGEST
) -> int:
    """Return the uncapped size in bytes of a ``CountMinSketch`` for ``count`` digests."""
    return ceil(_SKETCH_DEPTH * _sketch_width(count, counters_per_digest) / 8)


def find_singletons(
    rows: DataFrame,
    count: int,
    counters_per_digest: float = COUNTERS_PER_DIGEST,
    part_digests: int = DIGESTS_PER_PARTITION,
) -> DataFrame:
    """Return the labels of the rows whose digest has an estimated count of one.

    The input has ``count`` rows. The first column is the digest, and the rest are non-null
    ``bigint`` label columns. The number of sketch partitions scales with ``count``, and all
    counters for a digest are in the same partition. Each counter stores the last label that
    incremented it, so a counter equal to one identifies its row. Nothing is collected to the
    driver, and digests are pre-aggregated so that each is shuffled only once per batch.
    """
    label_schema = rows.schema[1:]
    parts = max(ceil(count / part_digests), 1)
    schema = f"{label_schema.toDDL()}, key bigint, part bigint, hits bigint"
    probes_df = map_batches(rows, partial(map, partial(_build_probes, parts)), schema)
    sorted_df = probes_df.repartition("part").sortWithinPartitions("part")
    emit_labels = partial(
        _emit_singleton_labels,
        _sketch_width(count / parts, counters_per_digest),
        label_schema.names,
    )
    return map_batches(sorted_df, emit_labels, label_schema.toDDL())


def _build_probes(parts: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    keys, first_indices, counts = np.unique(
        _keys(rows.column(0)), return_index=True, return_counts=True
    )
    return with_columns(
        rows.remove_column(0).take(first_indices),
        key=keys.view(np.int64),
        part=(keys % parts).view(np.int64),
        hits=counts,
    )


def _emit_singleton_labels(width: int, names: list[str], batches: Batches) -> Batches:
    for _, slices in groupby(
        _split_by_partition(batches), lambda probes: probes["part"][0].as_py()
    ):
        counts = np.zeros(_SKETCH_DEPTH * width, np.int64)
        last_seen = {name: np.zeros_like(counts) for name in ("key", *names)}
        for probes in slices:
            for indices in _counter_indices(
                probes["key"].to_numpy().view(np.uint64), width
            ):
                np.add.at(counts, indices, probes["hits"].to_numpy())
                for name, values in last_seen.items():
                    values[indices] = probes[name].to_numpy()
        singleton_indices = np.flatnonzero(counts == 1)
        unique_indices = singleton_indices[
            np.unique(last_seen["key"][singleton_indices], return_index=True)[1]
        ]
        yield pa.record_batch({name: last_seen[name][unique_indices] for name in names})


def _split_by_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for start, end in pairwise(group_bounds(batch["part"].to_numpy()).tolist()):
            yield batch[start:end]


def _sketch_width(num_digests: float, counters_per_digest: float) -> int:
    return max(ceil(num_digests * counters_per_digest), 1)


def _keys(digests: pa.Array) -> np.ndarray:
    """Return the first 8 bytes of each digest as a key. Collisions can only increase estimates."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8")[::2]


def _counter_indices(keys: np.ndarray, width: int) -> np.ndarray:
    """Return each key's counter index in each sketch row."""
    rows = np.arange(_SKETCH_DEPTH, dtype=np.uint64)[:, None]
    return (rows * width + mix64(keys + rows * GOLDEN_RATIO_64) % width).astype(
        np.int64
    )
