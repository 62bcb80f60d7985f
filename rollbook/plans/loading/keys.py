"""Surrogate key generation for an entire table."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.ordered import assign_ids, nulls_last
from rollbook.sources.tables import Source, open_tables


def assign_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Map each enrollment id to a gapless ``new_id`` starting at 1, ordered by enrollment date."""
    enrollments = open_tables(spark, source)["enrollment"].select(
        "enrollment_id", "enrollment_date"
    )
    return assign_ids(
        enrollments, "new_id", nulls_last("enrollment_date", "enrollment_id")
    )
