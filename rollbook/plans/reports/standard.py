"""The five standard reports, available as DataFrames, SQL views and exported tables.

The reports use plain equi-joins so Spark can push a filter on a join key down to both sides. No
join is adjacent to an aggregation on the same key, so Spark can still split skewed partitions.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.rules import full_name, registration_status
from rollbook.operators import union_all
from rollbook.plans.reports import listings
from rollbook.policy import REPORT_TIME
from rollbook.session import run_per_table
from rollbook.sources.tables import Folder, Source, open_tables, open_output_store


def student_basic_info(spark: SparkSession, source: Source) -> DataFrame:
    """Report the name and email of each student with a known major and department."""
    tables = open_tables(spark, source)
    students = tables["student"].select(
        "student_id", "major_id", full_name().alias("full_name"), "email"
    )
    majors = tables["major"].join(tables["department"], "department_id")
    return (
        students.distinct()
        .join(majors, "major_id")
        .select("student_id", "full_name", "email", "major_name", "department_name")
    )


def department_course_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Report each department's course count and course names (0 and null if it has none)."""
    tables = open_tables(spark, source)
    course_lists = listings.department_course_lists(spark, tables)
    return (
        tables["department"]
        .join(course_lists, "department_id", "left")
        .fillna({"course_count": 0})
    )


def course_schedule_details(spark: SparkSession, source: Source) -> DataFrame:
    """Report the timetable: one row per course and weekly meeting, including invalid meetings."""
    tables = open_tables(spark, source)
    offerings = listings.course_offerings(spark, tables)
    meetings = listings.printed_meetings(spark, tables).join(offerings, "course_id")
    return meetings.select(*offerings.columns, "day_of_week", "start_time", "end_time")


def course_registration_status(
    spark: SparkSession, source: Source, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Report each course's seat counts and whether it is open, full or closed at ``as_of``."""
    tables = open_tables(spark, source)
    return (
        listings.course_seats(spark, tables)
        .join(tables["semester"], "semester_id")
        .select(
            "course_id",
            "course_name",
            "semester_name",
            "capacity",
            "enrolled_count",
            "remaining_seats",
            registration_status(as_of).alias("registration_status"),
        )
    )


def enrollment_details(spark: SparkSession, source: Source) -> DataFrame:
    """Report every enrollment with its student, course, semester, instructor and grade letter."""
    tables = open_tables(spark, source)
    # Join course offerings last to avoid carrying their three wide name columns through a shuffle.
    enrollments = listings.enrollment_grades(spark, tables)
    enrollments = enrollments.join(
        listings.get_full_names(tables, "student"), "student_id"
    )
    return enrollments.join(
        listings.course_offerings(spark, tables), "course_id"
    ).select(
        "enrollment_id",
        "student_id",
        "student_name",
        "course_name",
        "semester_name",
        "instructor_name",
        "enrollment_date",
        "grade_letter",
    )


def create_report_views(
    spark: SparkSession, source: Source, as_of: datetime = REPORT_TIME
) -> list[str]:
    """Register the five reports as temporary views and return the view names."""
    tables = open_tables(spark, source)
    reports = {
        "student_basic_info": student_basic_info(spark, tables),
        "department_course_summary": department_course_summary(spark, tables),
        "course_schedule_details": course_schedule_details(spark, tables),
        "course_registration_status": course_registration_status(spark, tables, as_of),
        "enrollment_details": enrollment_details(spark, tables),
    }
    for name, report in reports.items():
        report.createOrReplaceTempView(name)
    return list(reports)


def publish_reports(
    spark: SparkSession,
    source: Source,
    output_dir: Folder | None = None,
    as_of: datetime = REPORT_TIME,
) -> DataFrame:
    """Export each report to its own store directory and return row counts read from the output.

    All five exports are replaced in one atomic commit, so readers never see mixed versions.
    """
    report_names = create_report_views(spark, source, as_of)
    store = open_output_store(spark, output_dir)
    with store.transaction():
        run_per_table(
            spark, report_names, lambda name: store.replace(name, spark.table(name))
        )
    return union_all(
        store[name].selectExpr(f"'{name}' AS report_name", "count(*) AS row_count")
        for name in report_names
    )
