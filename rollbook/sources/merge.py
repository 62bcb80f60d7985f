"""Merge a batch into a store's tables at a cost that scales with batch size, not table size.

Matching rows are found in three steps: prune to the partitions the batch touches, push down id
range filters so the Parquet reader skips pages, and join the remaining rows with the batch's keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators import union_all
from rollbook.operators.portions import rows_per_task
from rollbook.operators.skew import skew_safe_join
from rollbook.sources.key_ranges import build_scan_filters
from rollbook.sources.layout import Layout
from rollbook.sources.scratch import (
    estimate_size_bytes,
    get_materialized_count,
    materialize,
    materialize_with_metrics,
)
from rollbook.sources.store import Store

MAX_BROADCAST_IDS = 2_000_000

# Minimum table bytes per batch row for pruning by the batch's ids to be worthwhile.
_MIN_PRUNING_RATIO = 100

# Each additional scan is worthwhile only if the table has this many bytes for it to skip.
_BYTES_PER_SCAN = 4 << 20
MAX_SCANS = 16

# Batches up to this size use one writer per partition. Larger ones are range-partitioned by key.
_MAX_SINGLE_WRITER_ROWS = 250_000

_ROW_ID_COLUMN = "_row_no"


@dataclass(frozen=True)
class Batch:
    """A DataFrame with its row count and the ``partitions`` it touches under each given layout."""

    rows: DataFrame
    count: int
    partitions: Mapping[Layout, list[str]]
    _keys: dict[tuple[str, ...], np.ndarray] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def scanned(cls, rows: DataFrame, *layouts: Layout) -> "Batch":
        """Compute batch metrics without materializing, for rows that are cheap to reread."""
        metric_exprs = [
            expr.alias(name) for name, expr in _build_batch_metrics(layouts).items()
        ]
        return cls._from(rows, layouts, rows.agg(*metric_exprs).first().asDict())

    @classmethod
    def written(cls, rows: DataFrame, *layouts: Layout) -> "Batch":
        """Materialize rows and compute batch metrics in the same pass."""
        rows, metrics = materialize_with_metrics(rows, **_build_batch_metrics(layouts))
        return cls._from(rows, layouts, metrics)

    def narrow(self, table: DataFrame, *key: str) -> DataFrame:
        """Prefilter a table to the batch's keys without shuffling it.

        No rows are dropped if the batch is too large to broadcast its keys, or if the table's files
        are not much larger than the batch. Use this only where unmatched rows are harmless.
        """
        return self.matching(table, *key) if self._is_small_beside(table) else table

    def near(self, table: DataFrame, *key: str) -> DataFrame:
        """Prune a table to ranges covering the batch's ids, using predicate pushdown.

        Rows whose key is in the batch are always kept. As in ``narrow``, pruning may be skipped.
        """
        id_columns = tuple(
            column
            for column, dtype in self.rows.select(*key).dtypes
            if dtype == "bigint"
        )
        if not id_columns or not self._is_small_beside(table):
            return table
        max_scans = min(estimate_size_bytes(table) // _BYTES_PER_SCAN, MAX_SCANS)
        return union_all(
            map(
                table.where,
                build_scan_filters(id_columns, self._keys_of(id_columns), max_scans),
            )
        )

    def matching(
        self,
        table: DataFrame,
        *key: str,
        where: Column | None = None,
        is_sorted: bool = True,
    ) -> DataFrame:
        """Semi-join a table with the batch, keeping exactly the rows with a matching key.

        ``where`` is an additional join condition. It brings the batch's other columns into the
        join, so fewer keys fit in a broadcast. A table that is not sorted by the key cannot benefit
        from page skipping and is read in a single scan.
        """
        pruned_df = self.near(table, *key) if is_sorted else table
        keys_df = self.rows.select(*key) if where is None else self.rows
        # Rebalance because Spark cannot split a skewed key when joining directly to an aggregation.
        can_broadcast = self.count * len(keys_df.columns) <= MAX_BROADCAST_IDS * len(
            key
        )
        keys_df = (
            F.broadcast(keys_df)
            if can_broadcast
            else keys_df.distinct().hint("rebalance")
        )
        on = (
            list(key)
            if where is None
            else [*(pruned_df[name] == keys_df[name] for name in key), where]
        )
        return pruned_df.join(keys_df, on, "semi").select(*table.columns)

    def read_touched(self, store: Store, name: str, *key: str) -> DataFrame:
        """Read the partitions the batch touches, or the whole table if it uses another layout.

        With a ``key``, only the ``matching`` rows are read.
        """
        partitions = self.partitions.get(store.layout(name))
        return store.read(
            name, partitions, lambda rows: self.matching(rows, *key) if key else rows
        )

    def upsert_to(
        self, store: Store, name: str, rows: DataFrame, key: list[str]
    ) -> None:
        """Upsert rows that fall in the batch's partitions. The batch must have a single layout."""
        (layout,) = self.partitions
        rows, partitions = self._for_writing(rows, layout)
        store.upsert(name, rows, key, layout, partitions)

    def append_to(
        self, store: Store, name: str, rows: DataFrame, layout: Layout | None = None
    ) -> None:
        """Append rows that are derived from the batch and therefore fall in its partitions.

        A missing table is created with ``layout``.
        """
        layout = store.layout(name) if name in store else layout
        rows, partitions = self._for_writing(rows, layout)
        store.append(name, rows, layout, partitions)

    def _for_writing(
        self, rows: DataFrame, layout: Layout | None
    ) -> tuple[DataFrame, list[str] | None]:
        """Avoid overlapping key ranges in sorted files, as a lookup would read a page from each."""
        partitions = self.partitions.get(layout)
        if partitions is None or not layout.order:
            return rows, partitions
        if self.count > _MAX_SINGLE_WRITER_ROWS:
            return rows, None
        if len(partitions) > 1:
            return rows.repartition(F.expr(layout.expression)), partitions
        return rows.coalesce(1), partitions

    def _is_small_beside(self, table: DataFrame) -> bool:
        can_broadcast = self.count <= MAX_BROADCAST_IDS
        return (
            can_broadcast
            and estimate_size_bytes(table) >= _MIN_PRUNING_RATIO * self.count
        )

    def _keys_of(self, columns: tuple[str, ...]) -> np.ndarray:
        """Collect and cache the batch's ids on the driver. They are within the broadcast limit."""
        if columns not in self._keys:
            arrow_table = self.rows.select(*columns).dropna().toArrow()
            self._keys[columns] = np.column_stack(
                [ids.to_numpy() for ids in arrow_table.columns]
            )
        return self._keys[columns]

    @classmethod
    def _from(
        cls, rows: DataFrame, layouts: Sequence[Layout], metrics: dict[str, Any]
    ) -> "Batch":
        partitions = {layout: metrics[f"in_{i}"] for i, layout in enumerate(layouts)}
        return cls(rows, metrics["count"], partitions)


@dataclass(frozen=True)
class Delivery(Batch):
    """A raw input batch with its min and max key and a row id that distinguishes duplicates."""

    low: Any
    high: Any

    @classmethod
    def of(cls, rows: DataFrame, key: str, *layouts: Layout) -> "Delivery":
        """Materialize rows and compute metrics in one pass, so the source is read only once.

        Rows with a null key are treated as duplicates, and only the first is kept.
        """
        rows, metrics = materialize_with_metrics(
            rows.withColumn(_ROW_ID_COLUMN, F.monotonically_increasing_id()),
            low=F.min(key),
            high=F.max(key),
            first_null=F.min(F.when(F.isnull(key), F.col(_ROW_ID_COLUMN))),
            **_build_batch_metrics(layouts),
        )
        if metrics["first_null"] is not None:
            rows = rows.where(
                F.isnotnull(key) | (F.col(_ROW_ID_COLUMN) == metrics["first_null"])
            )
        batch = Batch._from(rows, layouts, metrics)
        return cls(rows, batch.count, batch.partitions, metrics["low"], metrics["high"])


def written_ids(ids: DataFrame) -> DataFrame:
    """Materialize distinct ids, and broadcast them if small enough so joins avoid a shuffle."""
    ids_df = materialize(ids)
    return (
        F.broadcast(ids_df)
        if get_materialized_count(ids_df) <= MAX_BROADCAST_IDS
        else ids_df
    )


def find_new_rows(
    store: Store, table_names: Sequence[str], rows: DataFrame | Delivery, key: str
) -> DataFrame:
    """Deduplicate rows by key and drop keys already stored in the given partitioned tables.

    Missing tables are ignored. A duplicate falls in the same partition as its original, so only the
    input's partitions and key ranges are scanned. This is exact however late a duplicate arrives,
    with no state to expire. A ``Delivery`` built with the tables' layouts needs fewer scans.
    """
    table_names = [name for name in table_names if name in store]
    if isinstance(rows, Delivery):
        batch, min_key, max_key = rows, rows.low, rows.high
    else:
        layouts = [store.layout(name) for name in table_names]
        metric_exprs = (
            F.count("*"),
            F.min(key),
            F.max(key),
            *(layout.values() for layout in layouts),
        )
        count, min_key, max_key, *partitions = rows.agg(*metric_exprs).first()
        batch = Batch(rows, count, dict(zip(layouts, partitions)))
    seen = batch.rows.select(key).limit(0)
    if table_names:
        seen = union_all(
            batch.read_touched(store, name).select(key) for name in table_names
        )
        seen = batch.near(seen, key).where(
            F.col(key).between(F.lit(min_key), F.lit(max_key))
        )
    if batch.count > rows_per_task(store.spark):
        deduplicate = (
            _find_new_rows_by_row_id
            if isinstance(batch, Delivery)
            else _find_new_rows_large_batch
        )
        return deduplicate(batch.rows, seen, key)
    # Deduplicating on the join key alone lets the anti join reuse the same partitioning.
    return batch.rows.drop(_ROW_ID_COLUMN).dropDuplicates([key]).join(seen, key, "anti")


def _find_new_rows_by_row_id(rows: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Keep the first row per new key, shuffling only keys. Stored keys rank first as row id -1."""
    keys_df = rows.select(key, _ROW_ID_COLUMN).union(seen.select(key, F.lit(-1)))
    counts_df = keys_df.groupBy(key).agg(
        F.min(_ROW_ID_COLUMN).alias("_first"), F.count("*").alias("copies")
    )
    duplicate_keys = written_ids(counts_df.where("copies > 1").drop("copies"))
    flagged_df = skew_safe_join(rows, duplicate_keys, key, "left")
    new_df = flagged_df.where(f"_first IS NULL OR _first = {_ROW_ID_COLUMN}").drop(
        "_first", _ROW_ID_COLUMN
    )
    # Materialize if there are too many keys to broadcast, or each consumer repeats the shuffle.
    return (
        materialize(new_df)
        if (get_materialized_count(duplicate_keys) or 0) > MAX_BROADCAST_IDS
        else new_df
    )


def _find_new_rows_large_batch(rows: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Keep one row per new key, shuffling full rows only for new keys that have duplicates."""
    keys_df = rows.selectExpr(key, "true AS is_new").union(
        seen.selectExpr(key, "false")
    )
    counts_df = keys_df.groupBy(key).agg(
        F.count_if("is_new").alias("copies"), F.every("is_new").alias("is_new")
    )
    duplicate_keys = written_ids(
        counts_df.where("copies > IF(is_new, 1, 0)").drop("copies")
    )
    unique_df = skew_safe_join(
        rows, duplicate_keys.select(key), key, "anti", match_nulls=True
    )
    duplicates_df = skew_safe_join(
        rows, duplicate_keys.where("is_new").select(key), key, "semi", match_nulls=True
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates([key]))


def _build_batch_metrics(layouts: Sequence[Layout]) -> dict[str, Column]:
    partition_metrics = {f"in_{i}": layout.values() for i, layout in enumerate(layouts)}
    return {"count": F.count("*"), **partition_metrics}
