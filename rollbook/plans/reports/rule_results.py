"""Apply the four scalar business rules to entire tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions import rules
from rollbook.operators import union_all
from rollbook.operators.skew import skew_safe_join
from rollbook.plans.reports.listings import enrollment_grades, get_full_names
from rollbook.schema import PERSON_TABLES
from rollbook.sources.tables import Source, open_tables


def people_directory(spark: SparkSession, source: Source) -> DataFrame:
    """List distinct students and instructors with their full names."""
    tables = open_tables(spark, source)
    return union_all(
        get_full_names(tables, table_name).selectExpr(
            f"'{table_name}' AS person_type",
            f"{table_name}_id AS person_id",
            f"{table_name}_name AS full_name",
        )
        for table_name in PERSON_TABLES
    )


def course_levels(spark: SparkSession, source: Source) -> DataFrame:
    """List every course with the level derived from its credits."""
    courses = open_tables(spark, source)["course"]
    return courses.select(
        "course_id", "credits", rules.course_level().alias("course_level")
    )


def capacity_validity(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each course has a valid capacity."""
    is_valid = rules.is_valid_capacity().alias("valid_capacity")
    return open_tables(spark, source)["course"].select(
        "course_id", "capacity", is_valid
    )


def grade_point_validity(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each enrollment row has a grade point in the valid range."""
    is_valid = rules.is_valid_grade_point().alias("valid_grade_point")
    return enrollment_grades(spark, source).select(
        "enrollment_id", "grade_point", is_valid
    )


def sql_rule_functions(spark: SparkSession, source: Source) -> DataFrame:
    """Register the four rules as SQL functions and evaluate them for every enrollment row."""
    tables = open_tables(spark, source)
    rules.register_sql_functions(spark)
    instructors = tables["instructor"].select(
        "instructor_id", "first_name", "last_name"
    )
    courses = skew_safe_join(
        tables["course"], instructors.distinct(), "instructor_id", "left"
    )
    return skew_safe_join(
        enrollment_grades(spark, tables), courses, "course_id", "left"
    ).selectExpr(
        "enrollment_id",
        "full_name(first_name, last_name) AS instructor_name",
        "course_level(credits) AS course_level",
        "is_valid_capacity(capacity) AS valid_capacity",
        "is_valid_grade_point(grade_point) AS valid_grade_point",
    )
