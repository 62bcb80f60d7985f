"""Domain-agnostic DataFrame operators that are robust to key skew."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must have the same columns, in any order."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
