"""Merge-on-read upserts: writers append revisions, and readers take the latest for each key.

A batch writes only the rows it changes, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOMBSTONE_COLUMN = "_removed"
_REVISION_COLUMN = "_revision"


def with_revision(df: DataFrame, revision: int) -> DataFrame:
    """Add the revision number, and default the tombstone column to false if it is missing."""
    is_tombstone = (
        F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
    )
    return df.withColumns(
        {
            TOMBSTONE_COLUMN: is_tombstone,
            _REVISION_COLUMN: F.lit(revision).cast("bigint"),
        }
    )


def latest(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest revision for each key, preferring a live row to a tombstone on ties."""
    window = Window.partitionBy(*key).orderBy(
        F.desc(_REVISION_COLUMN), TOMBSTONE_COLUMN
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .where("_age = 1")
        .drop("_age")
    )


def resolve_current_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the current snapshot: the latest row for each key, excluding tombstones."""
    return (
        latest(df, key)
        .where(~F.col(TOMBSTONE_COLUMN))
        .drop(TOMBSTONE_COLUMN, _REVISION_COLUMN)
    )


def compute_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Diff two sets of distinct rows, returning added rows and tombstones for removed rows."""
    old_df = before_df.withColumn(TOMBSTONE_COLUMN, F.lit(True))
    new_df = after_df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
    grouped = old_df.unionByName(new_df).groupBy(*after_df.columns)
    counts_df = grouped.agg(
        F.max(TOMBSTONE_COLUMN).alias(TOMBSTONE_COLUMN), F.count("*").alias("_n")
    )
    return counts_df.where("_n = 1").drop("_n")
