"""Research export of pseudonymized grades with k-anonymous quasi-identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.crypto import hmac_sha256
from rollbook.operators.anonymity import suppress_quasi_identifiers
from rollbook.operators.skew import skew_safe_join
from rollbook.policy import MIN_RESEARCH_GROUP_SIZE
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import (
    Folder,
    Source,
    Tables,
    open_tables,
    open_output_store,
)

EXPORT_TABLE = "research_grade"

# Insecure placeholder key, accepted only for trial runs that write to scratch space.
DEMO_KEY = b"not-a-real-key-3"

_QUASI_IDENTIFIERS = ["major_id", "department_id", "entry_year"]


def export_research_grades(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    key: bytes | None = None,
    least_group: int = MIN_RESEARCH_GROUP_SIZE,
) -> DataFrame:
    """Export each student's latest grade per course under an HMAC pseudonym and return the table.

    The major, then the department, is suppressed when fewer than ``least_group`` students share
    those values and an entry year. Students whose group is still too small are excluded. Output is
    partitioned and sorted by pseudonym and course, so the file layout does not leak student ids.
    Students can still be re-identified from their courses, so the export must not be published.
    """
    if not key and output_dir is not None:
        raise ValueError("An export to an output folder needs a key")
    store = open_output_store(spark, output_dir)
    sort_columns = ["pseudonym", "course_id"]
    with store.transaction():
        export_df = build_research_export(
            open_tables(spark, source), key or DEMO_KEY, least_group
        )
        store.replace(
            EXPORT_TABLE,
            export_df.repartition(*sort_columns).sortWithinPartitions(*sort_columns),
        )
    return store[EXPORT_TABLE]


def build_research_export(tables: Tables, key: bytes, least_group: int) -> DataFrame:
    """Build the export DataFrame, including only enrollments of known students and courses."""
    latest_grades = (
        tables["enrollment"]
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            F.max_by("grade_id", "enrollment_id").alias("grade_id"),
            F.year(F.min("enrollment_date")).alias("year"),
        )
    )
    courses = tables["course"].select("course_id", "semester_id")
    enrollments = materialize(skew_safe_join(latest_grades, courses, "course_id"))
    entry_years = enrollments.groupBy("student_id").agg(
        F.min("year").alias("entry_year")
    )
    students = tables["student"].select("student_id", "major_id").distinct()
    enriched_students = skew_safe_join(
        entry_years.join(students, "student_id"), tables["major"], "major_id", "left"
    )
    student_attributes = materialize(
        enriched_students.select("student_id", *_QUASI_IDENTIFIERS)
    )
    pseudonym = hmac_sha256(
        enrollments.sparkSession, key, F.col("student_id").cast("string")
    )
    masked_students = suppress_quasi_identifiers(
        student_attributes, _QUASI_IDENTIFIERS, _QUASI_IDENTIFIERS[:2], least_group
    )
    pseudonymized = skew_safe_join(
        enrollments, masked_students.withColumn("pseudonym", pseudonym), "student_id"
    )
    with_grades = skew_safe_join(pseudonymized, tables["grade"], "grade_id", "left")
    return with_grades.select(
        "pseudonym", "course_id", *_QUASI_IDENTIFIERS, "semester_id", "grade_point"
    )
