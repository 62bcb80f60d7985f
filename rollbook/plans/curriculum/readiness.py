"""Unmet prerequisites per student. A course is passed if any attempt has a grade point above 0."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.pairs import large_groups, many_to_many
from rollbook.operators.search import find_reachable_nodes
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.curriculum.prerequisites import get_direct_prerequisites
from rollbook.plans.reports.listings import enrollment_grades
from rollbook.schema import STUDENT_COURSE_KEY
from rollbook.sources.tables import Source, Tables, open_tables

_ATTEMPT_KEY = ["student_id", "prerequisite_course_id"]


def missing_prerequisites(spark: SparkSession, source: Source) -> DataFrame:
    """Return the direct prerequisites each enrolled student has not passed, with the reason."""
    tables = open_tables(spark, source)
    enrollments = tables["enrollment"].select(*STUDENT_COURSE_KEY).dropna().distinct()
    prerequisites = get_direct_prerequisites(tables)
    requirements = many_to_many(
        enrollments,
        prerequisites,
        ["course_id"],
        large_groups(prerequisites, ["course_id"]),
    )
    return (
        skew_safe_join(
            requirements, _summarise_course_results(spark, tables), _ATTEMPT_KEY, "left"
        )
        .selectExpr(
            *STUDENT_COURSE_KEY,
            "prerequisite_course_id",
            "coalesce(result, 'NEVER_TAKEN') AS reason",
        )
        .where("reason <> 'PASSED'")
    )


def remaining_prerequisites(spark: SparkSession, source: Source) -> DataFrame:
    """Count the unmet prerequisite courses and credits for each waitlisted student-course pair.

    The traversal follows unmet prerequisites to any depth and prunes a branch at a passed course.
    """
    tables = open_tables(spark, source)
    waitlist = tables["waitlist"].select(*STUDENT_COURSE_KEY).dropna().distinct()
    passed_courses = (
        enrollment_grades(spark, tables)
        .where("grade_point > 0")
        .select(*STUDENT_COURSE_KEY)
    )
    reachable_courses = find_reachable_nodes(
        searches=waitlist.toDF("owner", "start"),
        edges=get_direct_prerequisites(tables).toDF("src", "dst"),
        stops=passed_courses.toDF("owner", "dst"),
    ).toDF(*STUDENT_COURSE_KEY, "reached")
    credits = tables["course"].selectExpr("course_id AS reached", "credits")
    return (
        skew_safe_join(reachable_courses, credits, "reached", "left")
        .groupBy(*STUDENT_COURSE_KEY)
        .agg(
            F.expr("count_if(reached <> course_id) AS missing_courses"),
            F.expr(
                "sum(IF(reached <> course_id AND credits > 0, credits, 0)) AS missing_credits"
            ),
        )
    )


def _summarise_course_results(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate attempts per student and course into a ``result``: PASSED, FAILED or UNGRADED."""
    return (
        enrollment_grades(spark, tables)
        .groupBy("student_id", F.col("course_id").alias("prerequisite_course_id"))
        .agg(F.expr("any(grade_point > 0) AS passed"))
        .selectExpr(
            *_ATTEMPT_KEY,
            "CASE WHEN passed THEN 'PASSED' WHEN NOT passed THEN 'FAILED' ELSE 'UNGRADED' END"
            " AS result",
        )
    )
