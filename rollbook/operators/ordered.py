"""Skew-safe row numbers, running totals and sequential ids.

A window function sorts each group in a single task. Here, groups that are too large for one task
are range-partitioned into slices by their sort order. Each slice is processed independently and
then adjusted using one summary row per preceding slice.

In all functions, ``order`` must uniquely order the rows within a group.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollbook.functions import ColumnOrName
from rollbook.operators.skew import (
    GROUP_ROWS_COLUMN,
    get_group_limit,
    find_hot_groups,
    skew_safe_join,
    split_hot_groups,
)
from rollbook.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"

# Config key for the largest per-group limit that Spark pushes down before a shuffle.
_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# monotonically_increasing_id puts the row number in this many low bits and the partition id above.
_ROW_BITS = 33


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the given columns."""
    return [F.asc_nulls_last(column) for column in columns]


def add_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of a non-null ``value`` within each group, including the current row.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with at least as many rows per key
    as ``sized_by``. It is then used to estimate group sizes.
    """
    return add_running_totals(rows, keys, order, {name: value}, sized_by)


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    values: Mapping[str, Column],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a running total for each entry in ``values``, named by its key. See ``add_running_total``."""

    def build_cumulative_sums(*partition_cols: str) -> dict[str, Column]:
        window = _cumulative_window(0, partition_cols, order)
        return {name: F.sum(value).over(window) for name, value in values.items()}

    regular_rows, sliced_rows = _range_partition_hot_groups(rows, keys, order, sized_by)
    result = regular_rows.withColumns(build_cumulative_sums(*keys))
    if sliced_rows is None:
        return result
    offset_cols = {name: f"{_CARRY_COLUMN}_{name}" for name in values}
    slice_totals = sliced_rows.groupBy(*keys, _SLICE_COLUMN).agg(
        *(F.sum(value).alias(offset_cols[name]) for name, value in values.items())
    )
    preceding_window = _cumulative_window(-1, keys, [_SLICE_COLUMN])
    offsets = {
        column: F.coalesce(F.sum(column).over(preceding_window), F.lit(0))
        for column in offset_cols.values()
    }
    adjusted = _join_slice_summaries(
        sliced_rows, slice_totals.withColumns(offsets), keys
    ).withColumns(
        {
            name: F.col(offset_cols[name]) + total
            for name, total in build_cumulative_sums(*keys, _SLICE_COLUMN).items()
        }
    )
    return result.unionByName(adjusted.drop(_SLICE_COLUMN, *offset_cols.values()))


def add_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return add_running_total(rows, keys, order, F.lit(1), name, sized_by)


def add_previous_value(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the lag of ``column`` in ascending order within each group, or null for the first row.

    ``column`` must be non-null and unique within each group.
    """

    def build_lag(*partition_cols: str) -> Column:
        return F.lag(column).over(Window.partitionBy(*partition_cols).orderBy(column))

    regular_rows, sliced_rows = _range_partition_hot_groups(
        rows, keys, [column], sized_by
    )
    result = regular_rows.withColumn(name, build_lag(*keys))
    if sliced_rows is None:
        return result
    slice_maxima = sliced_rows.groupBy(*keys, _SLICE_COLUMN).agg(
        F.max(column).alias(column)
    )
    joined = _join_slice_summaries(
        sliced_rows,
        slice_maxima.withColumn(_CARRY_COLUMN, build_lag(*keys)).drop(column),
        keys,
    )
    adjusted = joined.withColumn(
        name, F.coalesce(build_lag(*keys, _SLICE_COLUMN), _CARRY_COLUMN)
    )
    return result.unionByName(adjusted.drop(_SLICE_COLUMN, _CARRY_COLUMN))


def assign_ids(
    rows: DataFrame,
    name: str,
    order: Sequence[ColumnOrName],
    start: int = 1,
    at_most: int | None = None,
) -> DataFrame:
    """Assign consecutive ids beginning at ``start``, using a single shuffle.

    The sorted rows are materialized before they are counted: range boundaries are sampled, so
    recomputing could partition the rows differently. ``at_most`` is an optional upper bound on the
    row count. If that many rows fit in one task, they are sorted and numbered in a single partition.
    """
    if at_most is not None and at_most <= get_group_limit(rows.sparkSession):
        sorted_rows = rows.coalesce(1).sortWithinPartitions(*order)
        numbered = sorted_rows.withColumn(name, F.monotonically_increasing_id() + start)
        return materialize(numbered).coalesce(1)
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(
        sorted_rows.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    first_id = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return numbered.withColumn(
        name, first_id + F.col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def next_id(rows: DataFrame, name: str) -> int:
    """Return the maximum id plus one, or 1 if there are no rows."""
    return (rows.agg(F.max(name)).first()[0] or 0) + 1


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    name: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and add their 1-based row number.

    Spark pushes a small limit down before the shuffle, so a hot group is never sent whole to one
    task. Above the pushdown threshold, hot groups are range-partitioned as in ``add_row_number``.
    """
    if limit <= int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        ranked = rows.withColumn(
            name, F.row_number().over(_cumulative_window(0, keys, order))
        )
    else:
        ranked = add_row_number(materialize(rows), keys, order, name)
    return ranked.where(f"{name} <= {limit}")


def top_n_by_capacity(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    capacity: Column,
    max_capacity: int,
) -> DataFrame:
    """Keep the first ``capacity`` rows of each group and add their 1-based row number as ``place``.

    ``max_capacity`` is an upper bound on ``capacity``. Only groups whose capacity exceeds Spark's
    limit pushdown threshold are materialized and fully sorted.
    """
    pushdown_limit = min(
        max_capacity, int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING))
    )
    ranked = top_n_per_group(
        rows.where(capacity.between(1, pushdown_limit)),
        keys,
        order,
        pushdown_limit,
        "place",
    )
    if max_capacity > pushdown_limit:
        high_capacity_rows = top_n_per_group(
            rows.where(capacity > pushdown_limit), keys, order, max_capacity, "place"
        )
        ranked = ranked.unionByName(high_capacity_rows)
    return ranked.where(F.col("place") <= capacity)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row of each group."""
    return top_n_per_group(rows, keys, order, 1, "_position").drop("_position")


def _range_partition_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    sized_by: DataFrame | None,
) -> tuple[DataFrame, DataFrame | None]:
    hot_groups = find_hot_groups(
        rows if sized_by is None else sized_by, keys, get_group_limit(rows.sparkSession)
    )
    if hot_groups is None:
        return rows, None
    rows = rows if sized_by is None else materialize(rows)
    regular_rows, hot_rows = split_hot_groups(
        rows, keys, hot_groups.drop(GROUP_ROWS_COLUMN)
    )
    partitioned = hot_rows.repartitionByRange(*keys, *order)
    return regular_rows, materialize(
        partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )


def _join_slice_summaries(
    sliced_rows: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return skew_safe_join(
        sliced_rows, materialize(summaries), [*keys, _SLICE_COLUMN], match_nulls=True
    )


def _cumulative_window(
    end_offset: int, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end_offset)
    )
