"""Ordered string aggregation by group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN_BITS = 12


def concat_in_id_order(
    df: DataFrame,
    key: str,
    id_column: str,
    text_column: str,
    separator: str,
    output_column: str,
) -> DataFrame:
    """Return each key's ``row_count`` and its non-null strings concatenated in unique id order.

    Buckets of consecutive ids, at most 4,096 rows each, are sorted and concatenated in parallel,
    so the final aggregation only combines partial results. ``output_column`` is null for groups
    with no non-null strings.
    """

    def concat_sorted(sort_column: str, value_column: str) -> Column:
        entries = F.collect_list(
            F.when(F.isnotnull(value_column), F.struct(sort_column, value_column))
        )
        return F.when(
            F.count(value_column) > 0,
            F.array_join(F.sort_array(entries)[value_column], separator),
        )

    buckets = df.groupBy(key, F.shiftright(id_column, _RUN_BITS).alias("_run")).agg(
        F.count("*").alias("row_count"),
        concat_sorted(id_column, text_column).alias("_piece"),
    )
    return buckets.groupBy(key).agg(
        F.sum("row_count").alias("row_count"),
        concat_sorted("_run", "_piece").alias(output_column),
    )
