"""Weekly timetable analysis: scheduling conflicts, instructor workload and occupancy.

Only valid meetings are included: those with a known course, a non-null semester, a valid day of the
week, and a valid start time that precedes a valid end time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.clock import (
    WEEKDAYS,
    weekday_name,
    format_time,
    to_week_seconds,
    weekday,
)
from rollbook.operators.intervals import join_points_to_intervals
from rollbook.operators.pairs import large_groups
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.reports.listings import course_meetings
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import Source, Tables, open_tables

_HALF_HOUR_SECONDS = 1800
_CLASH_BIN_SECONDS = 7200


def valid_meetings(spark: SparkSession, source: Source) -> DataFrame:
    """List valid meetings with normalized day names (e.g. ``Monday``) and times in seconds."""
    meetings = course_meetings(spark, source).withColumn(
        "day_of_week", weekday("day_of_week")
    )
    return meetings.dropna(subset=["semester_id", "day_of_week"]).where(
        "start_time < end_time"
    )


def materialize_weekly_meetings(tables: Tables) -> DataFrame:
    """Materialize the valid meetings with ``begins`` and ``ends`` in seconds since Monday 00:00."""
    meetings = valid_meetings(tables["course"].sparkSession, tables)
    time_cols = {"begins": "start_time", "ends": "end_time"}
    week_offsets = {
        output_col: to_week_seconds("day_of_week", time_col)
        for output_col, time_col in time_cols.items()
    }
    return materialize(meetings.withColumns(week_offsets))


def instructor_time_clashes(spark: SparkSession, source: Source) -> DataFrame:
    """List overlapping meetings of different courses with the same instructor and semester."""
    meetings = materialize_weekly_meetings(open_tables(spark, source))
    return _find_overlapping_meetings(
        meetings, "instructor_id", large_groups(meetings, ["instructor_id"])
    )


def find_student_time_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List each student's overlapping course pairs, with the weekly overlap in seconds."""
    tables = open_tables(spark, source)
    enrollments = tables["enrollment"].select(*STUDENT_COURSE_KEY).dropna()
    student_meetings = skew_safe_join(
        enrollments.distinct(), materialize_weekly_meetings(tables), "course_id"
    )
    return (
        _find_overlapping_meetings(
            student_meetings, "student_id", large_groups(enrollments, ["student_id"])
        )
        .groupBy("student_id", "course_id_a", "course_id_b", "semester_id")
        .agg(F.sum("overlap_seconds").alias("overlap_seconds"))
    )


def instructor_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Report each instructor's courses, credits, students and weekly seconds per semester."""
    tables = open_tables(spark, source)
    group_cols = ["instructor_id", "semester_id"]
    courses = tables["course"].dropna(subset=group_cols)
    course_totals = courses.groupBy(*group_cols).agg(
        F.count("*").alias("courses"), F.expr("sum(greatest(credits, 0)) AS credits")
    )
    enrollment_totals = (
        skew_safe_join(tables["enrollment"], courses, "course_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("enrollment_rows"),
            F.count_distinct("student_id").alias("students"),
        )
    )
    grouped_meetings = valid_meetings(spark, tables).groupBy(*group_cols)
    teaching_time = grouped_meetings.agg(
        F.expr("sum(end_time - start_time) AS weekly_seconds")
    )
    return (
        course_totals.join(enrollment_totals, group_cols, "left")
        .join(teaching_time, group_cols, "left")
        .fillna(0)
    )


def timetable_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct courses and students in class per semester, day and half-hour slot.

    Each day is encoded as a 48-bit mask with one bit per half hour. A student's masks are the
    bitwise OR of their course masks, which counts overlaps once and avoids shuffling a row per
    student and half hour.
    """
    tables = open_tables(spark, source)
    start_slot = f"start_time DIV {_HALF_HOUR_SECONDS}"
    end_slot_exclusive = f"(end_time - 1) DIV {_HALF_HOUR_SECONDS} + 1"
    slot_mask = f"shiftleft(1L, CAST({end_slot_exclusive} AS INT)) - shiftleft(1L, CAST({start_slot} AS INT))"
    day_masks = [
        F.expr(f"bit_or(IF(day_of_week = '{day}', {slot_mask}, 0)) AS {day}")
        for day in WEEKDAYS
    ]
    course_masks = (
        valid_meetings(spark, tables)
        .groupBy("course_id", "semester_id")
        .agg(*day_masks)
    )
    student_masks = (
        skew_safe_join(
            tables["enrollment"].dropna(subset="student_id"), course_masks, "course_id"
        )
        .groupBy("student_id", "semester_id")
        .agg(*(F.bit_or(day).alias(day) for day in WEEKDAYS))
    )
    stack_args = ", ".join(f"'{day}', {day}" for day in WEEKDAYS)
    return (
        course_masks.unionByName(student_masks, allowMissingColumns=True)
        .selectExpr(
            *STUDENT_COURSE_KEY,
            "semester_id",
            f"stack(7, {stack_args}) AS (day_of_week, busy)",
        )
        .where("busy <> 0")
        .groupBy("semester_id", "day_of_week", "busy")
        .agg(
            F.count("course_id").alias("courses"),
            F.count("student_id").alias("students"),
        )
        .selectExpr("*", "explode(sequence(0, 47)) AS half_hour")
        .where("bit_get(busy, half_hour) = 1")
        .groupBy("semester_id", "day_of_week", "half_hour")
        .agg(F.sum("courses").alias("courses"), F.sum("students").alias("students"))
        .withColumn("half_hour", format_time(F.col("half_hour") * _HALF_HOUR_SECONDS))
    )


def _find_overlapping_meetings(
    meetings: DataFrame, person_col: str, hot_keys: DataFrame | None
) -> DataFrame:
    """Pair each person's overlapping meetings of different courses, lower course id first.

    Two meetings overlap if one starts during the other, so this uses a point-in-interval join.
    """
    join_keys = [person_col, "semester_id"]
    meeting_cols = ["course_id", "schedule_id", "begins", "ends"]
    intervals, start_points = (
        meetings.selectExpr(
            *join_keys,
            *(f"{col_name} AS {col_name}_{side}" for col_name in meeting_cols),
        )
        for side in "xy"
    )
    bounds = (F.col("begins_x"), F.col("ends_x"))
    overlaps = join_points_to_intervals(
        start_points,
        intervals,
        join_keys,
        F.col("begins_y"),
        bounds,
        _CLASH_BIN_SECONDS,
        hot_keys,
    )
    is_ordered = "course_id_x < course_id_y"
    return overlaps.where(
        f"IF(begins_x = begins_y, {is_ordered}, course_id_x <> course_id_y)"
    ).select(
        F.expr("least(course_id_x, course_id_y) AS course_id_a"),
        F.expr(f"IF({is_ordered}, schedule_id_x, schedule_id_y) AS schedule_id_a"),
        F.expr("greatest(course_id_x, course_id_y) AS course_id_b"),
        F.expr(f"IF({is_ordered}, schedule_id_y, schedule_id_x) AS schedule_id_b"),
        *join_keys,
        weekday_name("begins_y").alias("day_of_week"),
        F.expr("least(ends_x, ends_y) - begins_y AS overlap_seconds"),
    )
