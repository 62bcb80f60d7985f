"""Size partitions by row count, so that larger tables produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes and partially aggregates each file split before the shuffle.
With narrow rows and high-cardinality keys, a task can hold many millions of rows while partial
aggregation barely reduces them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.skew import get_group_limit, find_hot_groups, split_hot_groups

ROWS_PER_TASK_SETTING = "spark.rollbook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for a task to sort or aggregate."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows, with at least enough to use every core."""
    return max(
        ceil(row_count / rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about ``row_count`` rows by non-skewed ``keys``, unless they fit in one task."""
    spark = df.sparkSession
    if row_count <= rows_per_task(spark):
        return df
    return df.repartition(get_partition_count(spark, row_count), *keys)


@dataclass(frozen=True)
class Portions:
    """A plan for partitioning about ``count`` rows by ``key``, with any skewed values in ``hot``."""

    key: str
    count: int
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Portions":
        """Build a plan from a cheap DataFrame with at least as many rows per key as the target data."""
        spark, row_count = df.sparkSession, df.count()
        is_large = row_count > rows_per_task(spark)
        return cls(
            key,
            row_count,
            find_hot_groups(df, [key], get_group_limit(spark)) if is_large else None,
        )

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return ``transform(df)``, where ``transform`` processes each key value independently.

        All of its aggregations and windows that include the key share one shuffle. Rows with hot keys
        are not repartitioned, so Spark partially aggregates them in place as usual.
        """
        if self.hot is None:
            return transform(repartition_by_row_count(df, self.count, self.key))
        regular_rows, hot_rows = split_hot_groups(
            df, [self.key], self.hot.select(self.key)
        )
        return transform(
            repartition_by_row_count(regular_rows, self.count, self.key)
        ).unionByName(transform(hot_rows))
