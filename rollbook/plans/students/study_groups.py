"""Find students with similar course sets."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.similarity import find_similar_sets
from rollbook.sources.tables import Source, open_tables


def similar_students(
    spark: SparkSession, source: Source, min_jaccard: float = 0.5, min_shared: int = 6
) -> DataFrame:
    """List all student pairs meeting the Jaccard and shared-course thresholds (exact search)."""
    enrollments = open_tables(spark, source)["enrollment"]
    student_courses = enrollments.selectExpr(
        "student_id AS owner", "course_id AS item"
    ).dropna()
    threshold = Fraction(min_jaccard).limit_denominator(1000)
    return find_similar_sets(student_courses, threshold, min_shared).toDF(
        "student_id_a", "student_id_b", "shared_courses", "jaccard"
    )
