"""Approximate distinct student counts from HyperLogLog sketches that merge into any subtotal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.skew import skew_safe_join
from rollbook.sources.tables import Folder, Source, open_tables, open_output_store

SKETCH_TABLE = "student_sketch"

_GROUP_KEY = ["department_id", "semester_id"]

# A HyperLogLog sketch with 2^13 registers uses at most 8 KB and has about 1.1% relative error.
_REGISTER_BITS = 13


def approx_distinct_students(
    spark: SparkSession, source: Source, output_dir: Folder | None = None
) -> DataFrame:
    """Store a sketch per department and semester, and return estimated distinct student counts."""
    tables = open_tables(spark, source)
    store = open_output_store(spark, output_dir)
    enrollments = skew_safe_join(tables["enrollment"], tables["course"], "course_id")
    sketches = (
        enrollments.dropna(subset=["student_id", *_GROUP_KEY])
        .groupBy(*_GROUP_KEY)
        .agg(
            F.count("*").alias("enrollment_rows"),
            F.hll_sketch_agg("student_id", _REGISTER_BITS).alias("students"),
        )
    )
    store.replace(SKETCH_TABLE, sketches)
    store.commit()
    return estimates_with_subtotals(store[SKETCH_TABLE])


def estimates_with_subtotals(sketches: DataFrame) -> DataFrame:
    """Merge sketches into estimates over a department and semester cube. Null keys mark totals."""
    return sketches.cube(*_GROUP_KEY).agg(
        F.sum("enrollment_rows").alias("enrollment_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("students")).alias("approx_students"),
    )
