"""Basic listings over one or two tables, shared by the reports and many other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import format_time
from rollbook.functions.rules import full_name
from rollbook.functions.text import pad_right
from rollbook.operators.conform import coerce_types
from rollbook.operators.skew import skew_safe_join
from rollbook.operators.strings import concat_in_id_order
from rollbook.schema import STORED_SPECS, id_column
from rollbook.sources.tables import Source, Tables, open_tables


def get_full_names(tables: Tables, table_name: str) -> DataFrame:
    """Return distinct ``student`` or ``instructor`` ids and full names (``<table_name>_name``)."""
    return (
        tables[table_name]
        .select(id_column(table_name), full_name().alias(f"{table_name}_name"))
        .distinct()
    )


def count_rows_per_course(df: DataFrame, output_col: str) -> DataFrame:
    """Count rows per non-null course id, including duplicates and rows with a null student id."""
    return (
        df.dropna(subset="course_id")
        .groupBy("course_id")
        .agg(F.count("*").alias(output_col))
    )


def count_by_course(spark: SparkSession, source: Source) -> DataFrame:
    """Count enrollment and waitlist rows per referenced course id, including unknown courses."""
    tables = open_tables(spark, source)
    enrolled = tables["enrollment"].selectExpr("course_id", "true AS seated")
    waitlisted = tables["waitlist"].selectExpr("course_id", "false AS seated")
    return (
        enrolled.unionByName(waitlisted)
        .dropna(subset="course_id")
        .groupBy("course_id")
        .agg(
            F.expr("count_if(seated) AS enrolled_count"),
            F.expr("count_if(NOT seated) AS waitlist_count"),
        )
    )


def course_seats(spark: SparkSession, source: Source) -> DataFrame:
    """List every course with its ``enrolled_count`` and ``remaining_seats`` (may be negative)."""
    tables = open_tables(spark, source)
    return (
        tables["course"]
        .join(
            count_rows_per_course(tables["enrollment"], "enrolled_count"),
            "course_id",
            "left",
        )
        .fillna({"enrolled_count": 0})
        .withColumn("remaining_seats", F.expr("capacity - enrolled_count"))
    )


def course_offerings(spark: SparkSession, source: Source) -> DataFrame:
    """List the courses that have a known semester and instructor, with the names of both."""
    tables = open_tables(spark, source)
    courses = tables["course"].join(tables["semester"], "semester_id")
    offerings = courses.join(get_full_names(tables, "instructor"), "instructor_id")
    return offerings.select(
        "course_id", "course_name", "semester_name", "instructor_name"
    )


def typed_meetings(spark: SparkSession, source: Source) -> DataFrame:
    """List distinct course-slot pairs with times in seconds. Invalid times are null.

    Stores normalize slots into a separate table; raw extracts repeat them as strings in every row.
    """
    tables = open_tables(spark, source)
    if "schedule" in tables:
        meetings = tables["course_schedule"].join(tables["schedule"], "schedule_id")
    else:
        meetings = coerce_types(
            tables["course_schedule"], STORED_SPECS["schedule"]
        ).distinct()
    return meetings.select("course_id", *STORED_SPECS["schedule"].columns)


def course_meetings(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per known course and time slot, omitting unscheduled courses."""
    tables = open_tables(spark, source)
    courses = tables["course"].select("course_id", "semester_id", "instructor_id")
    return skew_safe_join(typed_meetings(spark, tables), courses, "course_id")


def printed_meetings(spark: SparkSession, source: Source) -> DataFrame:
    """List distinct course-slot pairs with times formatted as ``HH:MM``."""
    formatted_times = {
        col_name: format_time(col_name) for col_name in ("start_time", "end_time")
    }
    return typed_meetings(spark, source).withColumns(formatted_times)


def enrollment_grades(spark: SparkSession, source: Source) -> DataFrame:
    """List every enrollment row with its padded grade letter and grade point (null if ungraded)."""
    tables = open_tables(spark, source)
    grades = tables["grade"].withColumn("grade_letter", pad_right("grade_letter", 2))
    return skew_safe_join(tables["enrollment"], grades, "grade_id", "left")


def department_courses(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per department and course, with nulls for departments without courses.

    Spark cannot split a skewed key on the nullable side of an outer join, so departments without
    courses are found with a separate anti join.
    """
    tables = open_tables(spark, source)
    courses = tables["course"].select("department_id", "course_id", "course_name")
    unmatched = tables["department"].join(
        courses.select("department_id").distinct(), "department_id", "anti"
    )
    matched = skew_safe_join(courses, tables["department"], "department_id")
    return unmatched.unionByName(matched, allowMissingColumns=True)


def department_course_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each department's courses across all semesters, returning 0 if it has none."""
    by_department = department_courses(spark, source).groupBy(
        "department_id", "department_name"
    )
    return by_department.agg(F.count("course_id").alias("course_count"))


def department_course_lists(spark: SparkSession, source: Source) -> DataFrame:
    """Count courses per non-null department id and concatenate their names in course id order."""
    courses = open_tables(spark, source)["course"].dropna(subset="department_id")
    return concat_in_id_order(
        courses, "department_id", "course_id", "course_name", ", ", "course_list"
    ).withColumnRenamed("row_count", "course_count")
