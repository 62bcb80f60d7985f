"""Partitioning and sort order of stored tables."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.sources.scratch import estimate_size_bytes

# Up to this many partitions or bytes, every task may write a file to each partition.
_SMALL_PARTITION_COUNT = 32
_FEW_BYTES = 32 << 20

# Salting lets several tasks write a partition that is too small for Spark to split by itself.
_NUM_SALTS = 16

# Readers skip row groups and pages in sorted files, so a key lookup reads one page of this size.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1024",
    "parquet.block.size": str(32 << 20),
}

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_value(folder_name: str) -> str:
    """Parse the partition value from a ``label=value`` folder name, matching ``Layout.value``."""
    return folder_name.partition("=")[2].replace(_NULL_PARTITION_VALUE, "null")


class Layout(NamedTuple):
    """Partitions a table into ``label=value`` folders by a low-cardinality SQL expression.

    Each file is sorted by the ``order`` columns, so filters on them can skip most of its data.
    """

    label: str
    expression: str
    order: tuple[str, ...] = ()

    @classmethod
    def by_day(cls, column: str, *sort_columns: str) -> "Layout":
        """Partition by the calendar day of a date or timestamp column."""
        return cls("day", f"CAST({column} AS DATE)", sort_columns)

    @classmethod
    def by_id_range(
        cls, *sort_columns: str, run: int = 1 << 20, num_buckets: int = 1024
    ) -> "Layout":
        """Sort by id columns, and bucket the first one round-robin in ranges of ``run`` ids.

        Activity is concentrated on recent ids, so a batch touches few of these buckets, whereas it
        would touch every hash bucket.
        """
        return cls(
            "bucket", f"pmod({sort_columns[0]} DIV {run}, {num_buckets})", sort_columns
        )

    @property
    def write_options(self) -> dict[str, str]:
        """Return the Parquet writer options."""
        return _SMALL_PAGE_OPTIONS if self.order else {}

    def value(self) -> Column:
        """Return an expression for a row's partition value as a string."""
        return F.expr(f"coalesce(CAST({self.expression} AS STRING), 'null')")

    def values(self) -> Column:
        """Return an aggregate expression for the sorted, distinct partition values."""
        non_null_values = f"CAST(collect_set({self.expression}) AS ARRAY<STRING>)"
        null_marker = f"IF(count({self.expression}) < count(*), array('null'), array())"
        return F.expr(f"sort_array(concat({non_null_values}, {null_marker}))")

    def sort(self, df: DataFrame, *leading_columns: str) -> DataFrame:
        """Sort rows within each Spark partition if the layout has a sort order."""
        return (
            df.sortWithinPartitions(*leading_columns, *self.order) if self.order else df
        )

    def arrange(self, df: DataFrame, partitions: Collection[str] | None) -> DataFrame:
        """Add the partition column and repartition by it, unless ``partitions`` lists only a few.

        Repartitioning costs a shuffle but stops each task writing a small file to every folder.
        Sorted layouts are range-partitioned, so a key lands in one file unless it fills several.
        """
        df = df.withColumn(self.label, F.expr(self.expression))
        if partitions is not None and len(partitions) <= _SMALL_PARTITION_COUNT:
            return self.sort(df, self.label)
        if self.order:
            partitioned_df = df.repartitionByRange(
                self.label, *self.order, F.xxhash64(*df.columns)
            )
            return self.sort(partitioned_df, self.label)
        if estimate_size_bytes(df) <= _FEW_BYTES:
            return df
        salted_df = df.selectExpr(
            "*", f"pmod(xxhash64({df.columns[0]}), {_NUM_SALTS}) AS _salt"
        )
        return salted_df.hint("rebalance", self.label, "_salt").drop("_salt")
