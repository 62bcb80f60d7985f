"""Enrollment and waitlist audits: duplicates, overbooking, late enrollments and queue errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.ordered import nulls_last, add_row_number
from rollbook.operators.portions import Portions
from rollbook.operators.skew import flag_matches, skew_safe_join
from rollbook.plans.reports.listings import course_seats, count_rows_per_course
from rollbook.policy import WAITLIST_LIMIT, WAITLIST_ORDER
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.sources.tables import Source, open_tables


def repeated_pairs_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return student-course pairs that appear more than once across enrollment and waitlist."""
    tables = open_tables(spark, source)
    enrollments = tables["enrollment"].selectExpr(
        *STUDENT_COURSE_KEY, "grade_id", "enrollment_date AS entered", "true AS seated"
    )
    waitlist = tables["waitlist"].selectExpr(
        *STUDENT_COURSE_KEY, "request_date AS entered", "false AS seated"
    )
    rows = enrollments.unionByName(waitlist, allowMissingColumns=True).dropna(
        subset=STUDENT_COURSE_KEY
    )
    return Portions.of(rows, "student_id").apply(rows, _find_duplicate_pairs)


def _find_duplicate_pairs(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*STUDENT_COURSE_KEY)
        .agg(
            F.expr("count_if(seated) AS enrollment_rows"),
            F.expr("count_if(NOT seated) AS waitlist_rows"),
            F.count_distinct("grade_id").alias("distinct_grades"),
            F.min("entered").alias("first_date"),
            F.max("entered").alias("last_date"),
        )
        .where("enrollment_rows + waitlist_rows > 1")
    )


def overbooked_enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrollments made after a course was full. Only overbooked courses are sorted."""
    tables = open_tables(spark, source)
    overbooked = course_seats(spark, tables).where("remaining_seats < 0")
    enrollments = skew_safe_join(
        tables["enrollment"], overbooked.select("course_id", "capacity"), "course_id"
    )
    sort_order = nulls_last("enrollment_date", "enrollment_id")
    ranked = add_row_number(
        enrollments, ["course_id"], sort_order, "seat_no", sized_by=tables["enrollment"]
    )
    return ranked.where("seat_no > capacity").select(
        "enrollment_id", "course_id", "student_id", "capacity", "seat_no"
    )


def late_enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrollments dated after their semester, with the semester of that date, if any."""
    tables = open_tables(spark, source)
    semester_by_date = (
        tables["semester"]
        .where("start_date <= end_date")
        .selectExpr("*", "explode(sequence(0, datediff(end_date, start_date))) AS day")
        .groupBy(F.expr("date_add(start_date, day) AS enrollment_date"))
        .agg(F.min("semester_id").alias("dated_in_semester_id"))
    )
    courses = skew_safe_join(tables["course"], tables["semester"], "semester_id")
    late_df = skew_safe_join(tables["enrollment"], courses, "course_id").where(
        "enrollment_date > end_date"
    )
    return skew_safe_join(
        late_df, semester_by_date, "enrollment_date", "left"
    ).selectExpr(
        "enrollment_id",
        "student_id",
        "semester_id",
        "datediff(enrollment_date, end_date) AS days_late",
        "dated_in_semester_id",
    )


def waitlist_queue(
    spark: SparkSession, source: Source, limit: int = WAITLIST_LIMIT
) -> DataFrame:
    """Compute queue positions and flag wrong priorities and over-limit or already enrolled rows."""
    tables = open_tables(spark, source)
    waitlist = tables["waitlist"].dropna(subset="course_id")
    queue = add_row_number(
        waitlist, ["course_id"], nulls_last(*WAITLIST_ORDER), "queue_position"
    )
    queue = skew_safe_join(
        queue, count_rows_per_course(waitlist, "queue_length"), "course_id"
    )
    return flag_matches(
        queue, tables["enrollment"], STUDENT_COURSE_KEY, "already_enrolled"
    ).selectExpr(
        "waitlist_id",
        "course_id",
        "student_id",
        "queue_position",
        "queue_length",
        "priority <=> queue_position AS priority_ok",
        f"queue_position > {limit} AS over_limit",
        "already_enrolled",
    )
