"""Helpers for data skew: skew-safe joins and hot key detection and isolation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.scratch import get_materialized_count, materialize
from rollbook.sources.tables import create_summary_df

GROUP_LIMIT_SETTING = "spark.rollbook.maxGroupRows"
DEFAULT_GROUP_LIMIT = 500_000

GROUP_ROWS_COLUMN = "_group_rows"

# Maximum number of hot keys to inline in the query plan. Larger sets are materialized to a table.
MAX_INLINE_KEYS = 1000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join like ``left.join(right, on, how)``, ensuring Spark can split skewed partitions.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle and no downstream step relies on the join's partitioning. An aggregation on the same
    key, before or after the join, silently disables this. Joining on ``least(key, key)`` returns
    the same rows but prevents the partitioning from being reused. There is no overhead when Spark
    broadcasts ``right``.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Pass the skewed DataFrame as ``left``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    equality_op = "<=>" if match_nulls else "="
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    condition = " AND ".join(
        f"least({key}, {key}) {equality_op} least({alias}, {alias})"
        for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def flag_matches(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    flag_column: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Add a non-null boolean column indicating whether each row's join key exists in ``lookup``."""
    lookup_keys = lookup.select(*on).distinct().withColumn(flag_column, F.lit(True))
    return skew_safe_join(df, lookup_keys, on, "left", match_nulls).withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def repartition_across_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small, compute-heavy data with an explicit count so AQE does not coalesce it."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def find_hot_groups(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame | None:
    """Return the keys and ``GROUP_ROWS_COLUMN`` of groups with more than ``limit`` rows.

    Returns None if no group exceeds the limit.
    """
    row_count = get_materialized_count(df)
    if row_count is not None and row_count <= limit:
        return None
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias(GROUP_ROWS_COLUMN))
    hot_groups = group_sizes.where(f"{GROUP_ROWS_COLUMN} > {limit}")
    hot_keys = hot_groups.take(MAX_INLINE_KEYS + 1)
    if len(hot_keys) > MAX_INLINE_KEYS:
        return materialize(hot_groups)
    return (
        create_summary_df(df.sparkSession, hot_keys, hot_groups.schema.toDDL())
        if hot_keys
        else None
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], hot_groups: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular and hot-key rows, adding ``GROUP_ROWS_COLUMN`` to the latter."""
    return (
        skew_safe_join(df, hot_groups, keys, "anti", match_nulls=True),
        skew_safe_join(df, hot_groups, keys, match_nulls=True),
    )
